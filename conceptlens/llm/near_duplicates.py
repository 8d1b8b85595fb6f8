"""Join documents whose sets of word n-grams are alike (Jaccard), by rare-first prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptlens.llm import arrays
from conceptlens.llm.links import linked_components, similar_pairs
from conceptlens.llm.repeats import Named, bucket_count, repeated_names
from conceptlens.llm.tables import map_texts, read_table, stored, text_bytes
from conceptlens.session import bounded_broadcast

N_WORDS = 5
PERCENT = 80
#: Shingles are ordered by how often they occur; their counts are kept in so many cells, by name.
COUNTERS = 1 << 20
PARTS = 32
#: Parts of the name space over which the sets of a pair may differ by so much only.
CELLS = 16

PROFILE = "doc_id long, n_shingles long, set_name string, cells array<int>, part int, counts binary"


def word_shingles(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names and owners of all shingles of five words; A-Z count as a-z.

    A text of fewer words has one shingle, all its words.
    """
    begin, end, owner = arrays.words(data, starts)
    names = arrays.span_names(arrays.FOLDED[data], begin, end)
    at, shingles = arrays.windows(names, owner, N_WORDS)
    first = np.searchsorted(owner, np.arange(len(starts)))
    size = np.diff(first)
    short = np.flatnonzero((size > 0) & (size < N_WORDS))
    whole = arrays.span_names(names, first[short], first[short] + size[short])
    return np.concatenate((shingles, whole)), np.concatenate((owner[at], short))


def profiles(texts: DataFrame) -> DataFrame:
    """Rows of PROFILE: one per document, and some per task with the counts of all its shingles."""
    fields = [field.split()[0] for field in PROFILE.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()), pa.int32(), pa.binary()]

    def rows(*columns: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            ids = batch.column(0)
            for row, data, starts in arrays.slices(batch.column(1)):
                n = len(starts) - 1
                names, owner = arrays.distinct(*word_shingles(data, starts))
                counts += np.bincount((names % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
                edges = np.searchsorted(owner, np.arange(n + 1))
                sums = [np.append(np.uint64(0), np.cumsum(x)) for x in (names, arrays.mix(names))]
                whole = np.stack([s[edges[1:]] - s[edges[:-1]] for s in sums], 1)
                cells = np.bincount(owner * CELLS + (names >> np.uint64(60)).astype(np.int64), minlength=n * CELLS)
                none = [None] * n
                yield rows(
                    ids.slice(row, n), np.diff(edges), [x.tobytes().hex() for x in whole], list(cells.reshape(n, CELLS)), none, none
                )
        if counts.any():
            none = [None] * PARTS
            yield rows(none, none, none, none, range(PARTS), [x.astype(np.int64).tobytes() for x in np.split(counts, PARTS)])

    return map_texts(texts, run, PROFILE)


def shingle_counts(rows: DataFrame) -> np.ndarray:
    """Documents per counter, over the whole corpus: a table of fixed size, up to 65535."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in table["counts"].to_pylist())
        return pa.table({"part": table["part"][:1], "counts": pa.array([np.minimum(total, 65535).astype(np.uint16).tobytes()])})

    counts = np.zeros((PARTS, COUNTERS // PARTS), np.uint16)
    for part, values in rows.where("part is not null").groupBy("part").applyInArrow(add, "part int, counts binary").collect():
        counts[part] = np.frombuffer(values, np.uint16)
    return counts.ravel()


def prefix_entries(texts: DataFrame, counts: np.ndarray, buckets: int) -> DataFrame:
    """Shingles that alike documents must share: key, id, size of the set, place in rare-first order.

    Of n shingles in a common order, two sets that are alike share one of the first n - 0.8 n + 1.
    Keys of a single document are left out.
    """

    def name(batch: pa.RecordBatch) -> Iterator[Named]:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for row, data, starts in arrays.slices(batch.column(1)):
            names, owner = arrays.distinct(*word_shingles(data, starts))
            often = counts[names % np.uint64(COUNTERS)]
            order = np.argsort(often, kind="stable")
            order = order[np.argsort(owner[order], kind="stable")]
            first = np.searchsorted(owner, np.arange(len(starts)))
            size = np.diff(first)
            place = np.arange(len(owner)) - first[owner]
            chosen = place <= (size - (PERCENT * size + 99) // 100)[owner]
            yield ids[row + owner[chosen]], place[chosen], names[order][chosen]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [np.frombuffer(x, np.int32) for x in batch.column(1).to_pylist()]
            ids = np.repeat(batch.column(0).to_numpy(), [len(x) for x in places])
            keys = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids), pa.array(np.concatenate(places))], ["key", "id", "place"])

    return repeated_names(texts, name, buckets).mapInArrow(rows, "key long, id long, place int")


def may_link(x: str, y: str) -> Column:
    """Length, positional and suffix filter for two entries of one key."""
    a, b = F.col(f"{x}.size"), F.col(f"{y}.size")
    shared = F.ceil((a + b) * PERCENT / (100 + PERCENT))
    rest = F.least(a - F.col(f"{x}.place"), b - F.col(f"{y}.place"))
    return (100 * F.least(a, b) >= PERCENT * F.greatest(a, b)) & (rest >= shared)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Each document's number of shingles and the smallest doc_id it is linked with, over any steps.

    Two documents link when their sets of five-word shingles have 80 % of their union in common.
    Texts without words are linked with nothing, not even each other; null texts count as empty.
    Rows without a doc_id are left out; rows that repeat one count as one document.
    """
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    buckets = bucket_count(text_bytes(texts))
    rows = stored(profiles(texts))
    sets = rows.where("part is null").drop("part", "counts")

    # Documents with equal sets are one class; its smallest id stands for all of them.
    classes = sets.where("n_shingles > 0").groupBy("set_name", "n_shingles").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    members = sets.join(classes.where("n > 1"), ["set_name", "n_shingles"])
    copies = stored(members.where("doc_id > first").select("doc_id", "first"))

    single = texts.join(bounded_broadcast(copies.select("doc_id").distinct()), "doc_id", "left_anti")
    entries = prefix_entries(single, shingle_counts(rows), buckets)
    known = sets.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "cells").dropDuplicates(["id"])

    def similar(pairs: DataFrame) -> DataFrame:
        a, b = known.toDF("a", "size_a", "cells_a"), known.toDF("b", "size_b", "cells_b")
        apart = F.aggregate(F.zip_with("cells_a", "cells_b", lambda p, q: F.abs(p - q)), F.lit(0), lambda s, d: s + d)
        total = F.col("size_a") + F.col("size_b")
        near = pairs.join(a, "a").join(b, "b").where(apart <= total - 2 * F.ceil(total * PERCENT / (100 + PERCENT)))

        def by_id(ids: DataFrame) -> DataFrame:
            wanted = texts.withColumnRenamed("doc_id", "id").join(bounded_broadcast(ids, 500_000), "id", "left_semi")
            return stored(wanted.select("id", "text"))

        return similar_pairs(stored(near.select("a", "b")), by_id, word_shingles, PERCENT)

    linked = linked_components(stored(entries.join(known.select("id", "size"), "id")), may_link, similar)
    whole = copies.join(linked, copies["first"] == linked["id"], "left")
    labels = linked.union(whole.select("doc_id", F.coalesce("component", "first")))
    return sets.join(labels.toDF("doc_id", "component_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without those that are linked to one of a smaller doc_id.

    Of rows that repeat both doc_id and text, one stays.
    """
    grouped = near_duplicates(documents)
    gone = grouped.where("component_id < doc_id").select("doc_id").distinct()
    left = documents.join(bounded_broadcast(gone), "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in documents.columns))
    # Only rows of a repeated doc_id are compared, so that the other texts need no shuffle.
    repeated = stored(left.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return left
    again = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(again)


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near duplicates among all documents of the corpus."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
