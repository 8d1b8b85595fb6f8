"""Exact search for the vectors with the highest inner product, by a uniform threshold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from conceptlens.llm.tables import read_table, stored

SCALE = 256
TOP = 5
EVERY = 50
#: A query is scored in so many lists, each over its own components.
LISTS = 4
#: Queries that are sent to all tasks at once.
BLOCK = 2048
RESULT = "query_id long, vec_id long, score long"


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and components as floor(256 * x); vectors that are null, or hold a null or non-finite component, go."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = F.transform(x, lambda v: F.floor(v * SCALE))
    return embeddings.where("vec_id is not null and embedding is not null").where(sound).select(F.col("vec_id").cast("long"), scaled.alias("v"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, padded with zeros or cut to `width`; in floating point as long as sums stay exact."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), width), np.int64)
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = place < width
    rows[row[inside], place[inside]] = values[inside]
    return rows


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; those beyond 64 bits become the nearest 64-bit number."""
    most = float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(vectors.astype(float)).max(initial=0))
    if most * max(1, queries.shape[1]) < 2**53:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def best(found: list[np.ndarray], top: int) -> list[np.ndarray]:
    """Of query, vector and score, the `top` of each query by score, then smaller vector id."""
    query, vector, score = found
    order = np.lexsort((vector, ~score, query))
    query = query[order]
    new = np.append(True, query[1:] != query[:-1]) if len(query) else np.zeros(0, bool)
    place = np.arange(len(query)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    order = order[place < top]
    return [x[order] for x in found]


def search_block(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, cutoff: np.ndarray | None, top: int) -> DataFrame:
    """Each task's best candidates for a block of queries.

    Without a cutoff these come from the `top` entries of every list. With one they are all
    vectors with an entry of at least their query's share of the cutoff in some list: a total of
    the cutoff or more can't be reached otherwise.
    """
    slices = np.array_split(np.arange(queries.shape[1]), LISTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                names = part.column(0).to_numpy()
                rows = matrix(part.column(1), queries.shape[1])
                lists = [products(queries[:, s], rows[:, s]) for s in slices]
                if cutoff is None:
                    chosen = np.zeros(lists[0].shape, bool)
                    for scores in lists:
                        n = min(top + 1, len(names))
                        np.put_along_axis(chosen, np.argpartition(-scores, n - 1, axis=1)[:, :n], True, axis=1)
                else:
                    share = np.floor(cutoff / LISTS)[:, None]
                    chosen = np.logical_or.reduce([scores >= share for scores in lists])
                q, v = np.nonzero(chosen & (ids[:, None] != names[None, :]))
                # What the other lists hold of the chosen entries is looked up and added.
                total = sum(scores[q, v] for scores in lists)
                if cutoff is not None:
                    enough = total >= cutoff[q]
                    q, v, total = q[enough], v[enough], total[enough]
                held = best([np.concatenate(x) for x in zip(held, (ids[q], names[v], total))], top)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, RESULT)


def top_products(embeddings: DataFrame, every: int = EVERY, top: int = TOP) -> DataFrame:
    """For each vec_id divisible by `every`, the `top` other vectors of highest integer inner product.

    Ties go to the smaller vec_id; with fewer candidates all are returned. Shorter vectors count as
    filled up with zeros. Rows that repeat a vec_id are one candidate only if they are equal. An
    empty table gives no rows. Queries go through all vectors in blocks of bounded size.
    """
    vectors = stored(whole_vectors(embeddings).distinct())
    queries = vectors.where(F.col("vec_id") % every == 0)
    blocks = -(-queries.count() // BLOCK)
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).dropDuplicates(["vec_id"]).toArrow()
        if not rows.num_rows:
            continue
        ids, column = rows["vec_id"].to_numpy(), rows["v"].combine_chunks()
        known = matrix(column, int(np.diff(column.offsets.to_numpy()).max()))
        by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        first = search_block(vectors, ids, known, None, top).withColumn("rank", F.row_number().over(by_score))
        least = dict(first.where(F.col("rank") == top).select("query_id", "score").collect())
        cutoff = np.array([least.get(x, -(2.0**63)) for x in ids.tolist()])
        last = search_block(vectors, ids, known, cutoff, top).withColumn("rank", F.row_number().over(by_score))
        last = stored(last.where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score"))
        found = last if found is None else found.union(last)
    return found if found is not None else embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    return top_products(read_table(spark, data_dir, "embeddings"))
