"""Exact top-n similarity join between query vectors and item vectors.

No (query, item) pair is ever a row. Queries with equal vectors are compared in blocks once.

For the plain dot product, a score is at most the product of both lengths. So the longest items, a
fixed number, are sent to all tasks and scored against every query where it lies, the longest of them
first. The score of a query's nth hit tells how long another item must be to matter, and most queries
end after a few items. If few remain after all of these, they are sent to the other items.

What is left, and all of a cosine search, is cut into large blocks on both sides, so that few copies
of a row move. A task takes one pair of blocks. It groups the items by direction and leaves out the
groups that can't reach the score of a query's nth hit. Each query's hits in a block are one row, and
these rows are merged. Block sizes bound the memory of a task.

Ties: scores are compared after rounding to 9 decimals, and equal rounded scores go to the smaller
item key, in the local and global stages alike.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conceptlens.operators.latent import ZERO_NORM, vector_norm
from conceptlens.session import keep

# The block scorer runs in Python workers; shipping this module's code by value
# means workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows of the item side per block, and queries per block.
ITEM_BLOCK_ROWS = 500_000
QUERY_BLOCK_ROWS = 400_000
# Pairs of a query and an item for which another task is worth its start.
PAIRS_PER_TASK = 50_000_000
# Items, the longest ones, that every query is scored against first.
LONGEST_ROWS = 65_536
# Of these, so many at first, and then three times as many as before for the queries that need more.
FIRST_ROWS = 1_024
# Queries that may be sent to all items after that.
FEW_QUERIES = 2_048
# Partitions of one join for each core or shuffle partition.
TASKS_PER_CORE = 8
# Groups of items by direction in a block at most, and queries scored against them at once.
MOST_GROUPS = 1_024
QUERIES_AT_ONCE = 4_096
# Entries of one score matrix chunk held in memory at once.
CHUNK_ENTRIES = 1 << 22
SCORE_DECIMALS = 9


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as one matrix."""
    if not len(column):
        return np.zeros((0, 0))
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _slack(scores: np.ndarray) -> np.ndarray:
    """What rounding may hide of a score."""
    return 2 * 10.0**-SCORE_DECIMALS + 1e-12 * np.abs(scores)


def _local_top(scores: np.ndarray, ids: np.ndarray, ns: np.ndarray):
    """Per row of ``scores``: indices of the best ``ns[row]`` columns, best first.

    Ordering is by score rounded to ``SCORE_DECIMALS`` descending, then id
    ascending. Returns (row index, column index) pairs in rank order.
    """
    rows_out, cols_out = [], []
    n_items = scores.shape[1]
    if n_items == 0 or scores.shape[0] == 0:
        return np.zeros(0, dtype=int), np.zeros(0, dtype=int)
    key = np.round(scores, SCORE_DECIMALS)
    nmax = int(min(max(int(ns.max()), 1), n_items))
    if nmax < n_items:
        part = np.argpartition(-key, nmax - 1, axis=1)[:, :nmax]
    else:
        part = np.tile(np.arange(n_items), (scores.shape[0], 1))
    sel_key = np.take_along_axis(key, part, axis=1)
    thr = sel_key.min(axis=1)
    n_at_least = (key >= thr[:, None]).sum(axis=1)
    order = np.lexsort((ids[part], -sel_key), axis=1)
    ranked = np.take_along_axis(part, order, axis=1)
    for r in range(scores.shape[0]):
        n = int(min(ns[r], n_items))
        if n <= 0:
            continue
        if n_at_least[r] > nmax:
            # Ties at the boundary reach beyond the partial selection: rank
            # every item at or above the boundary score.
            cand = np.flatnonzero(key[r] >= thr[r])
            o = np.lexsort((ids[cand], -key[r, cand]))
            best = cand[o][:n]
        else:
            best = ranked[r, :n]
        rows_out.append(np.full(best.size, r))
        cols_out.append(best)
    if not rows_out:
        return np.zeros(0, dtype=int), np.zeros(0, dtype=int)
    return np.concatenate(rows_out), np.concatenate(cols_out)


def _first_hits(rows: np.ndarray, cols: np.ndarray, scores: np.ndarray, ids: np.ndarray, ns: np.ndarray):
    """Of hits in any order, the best ``ns[row]`` of each row, in rank order."""
    order = np.lexsort((ids[cols], -np.round(scores, SCORE_DECIMALS), rows))
    rows, cols, scores = rows[order], cols[order], scores[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    first = place < ns[rows]
    return rows[first], cols[first], scores[first]


class _Groups:
    """Item vectors grouped by direction, to score queries only against groups that may hold a hit."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        length = np.linalg.norm(vectors, axis=1)
        some = np.flatnonzero(length > 0)
        n = min(MOST_GROUPS, max(1, math.isqrt(len(vectors))))
        sample = some[np.linspace(0, len(some) - 1, min(len(some), 20 * n)).astype(int)] if len(some) else some
        points = vectors[sample] / length[sample, None]
        centers = points[:: max(1, len(points) // n)][:n] if len(points) else np.eye(1, vectors.shape[1])
        for _ in range(3):
            # Centres move to the mean direction of their sample points; one without points stays.
            nearest = (points @ centers.T).argmax(axis=1) if len(points) else np.zeros(0, dtype=int)
            sums = np.stack([np.bincount(nearest, points[:, c], len(centers)) for c in range(centers.shape[1])], axis=1)
            size = np.linalg.norm(sums, axis=1)[:, None]
            centers = np.where(size > ZERO_NORM, sums / np.where(size > ZERO_NORM, size, 1), centers)

        # An item of length 0 fits any group, as its score is 0.
        group, cosine = np.zeros(len(vectors), dtype=int), np.ones(len(vectors))
        step = max(1, CHUNK_ENTRIES // len(centers))
        for at in range(0, len(some), step):
            part = some[at : at + step]
            near = (vectors[part] / length[part, None]) @ centers.T
            group[part] = near.argmax(axis=1)
            cosine[part] = near.max(axis=1)
        order = np.argsort(group, kind="stable")
        used, starts = np.unique(group[order], return_index=True)
        self.centers, self.starts, self.ends = centers[used], starts, np.append(starts[1:], len(order))
        self.order, self.vectors, self.ids = order, vectors[order], ids[order]
        self.widest = np.clip(np.minimum.reduceat(cosine[order], starts), -1, 1)
        self.longest, self.shortest = np.maximum.reduceat(length[order], starts), np.minimum.reduceat(length[order], starts)
        self.apart = np.sqrt(np.maximum(2 - 2 * self.centers @ self.centers.T, 0))

    def _reach(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score that each query can reach in each group at most, and the group nearest to it."""
        size = np.linalg.norm(asked, axis=1)[:, None]
        near = np.clip(asked / np.where(size > 0, size, 1) @ self.centers.T, -1, 1)
        own = near.argmax(axis=1)
        # Not nearer than the group's edge, seen from its centre.
        edge = near * self.widest + np.sqrt((1 - near**2) * (1 - self.widest**2))
        most = np.where(near >= self.widest, 1.0, edge)
        # Nor than the plane halfway between the centres of this group and the query's own.
        apart = self.apart[own]
        beyond = (near[np.arange(len(own)), own][:, None] - near) / np.where(apart > 1e-6, apart, np.inf)
        most = np.minimum(most, 1 - beyond**2 / 2) + 1e-9
        return size * most * np.where(most > 0, self.longest, self.shortest), own

    def best(self, asked: np.ndarray, ns: np.ndarray, least: np.ndarray):
        """Each query's best ``ns`` items of those that score ``least`` or more: query, item and score in rank order."""
        if not len(asked) or not len(self.order):
            return np.zeros(0, dtype=int), np.zeros(0, dtype=int), np.zeros(0)
        reach, own = self._reach(asked)
        least = least.copy()
        for g in np.unique(own):
            # The nth score near a query is a first bound for its other hits.
            rows = np.flatnonzero(own == g)
            close = np.argsort(-(self.centers @ self.centers[g]), kind="stable")[:3]
            near = np.concatenate([np.arange(self.starts[c], min(self.ends[c], self.starts[c] + 2_000)) for c in close])
            most = int(ns[rows].max())
            if len(near) >= most:
                for at in range(0, len(rows), max(1, CHUNK_ENTRIES // len(near))):
                    part = rows[at : at + max(1, CHUNK_ENTRIES // len(near))]
                    scores = asked[part] @ self.vectors[near].T
                    least[part] = np.maximum(least[part], np.partition(scores, len(near) - most, axis=1)[:, len(near) - most])
        found, held = [], 0
        for g in range(len(self.starts)):
            rows = np.flatnonzero(reach[:, g] >= least - _slack(least))
            for at in range(self.starts[g], self.ends[g] if len(rows) else 0, max(1, CHUNK_ENTRIES // max(1, len(rows)))):
                end = min(self.ends[g], at + max(1, CHUNK_ENTRIES // len(rows)))
                scores = asked[rows] @ self.vectors[at:end].T
                r, c = np.nonzero(scores >= (least - _slack(least))[rows, None])
                if len(r) > 4 * ns[rows].sum():
                    r, c = _local_top(scores, self.ids[at:end], ns[rows])
                found.append((rows[r], c + at, scores[r, c]))
                held += len(r)
                if held > CHUNK_ENTRIES:
                    found = [_first_hits(*(np.concatenate(x) for x in zip(*found)), self.ids, ns)]
                    held = 0
        if not found:
            return np.zeros(0, dtype=int), np.zeros(0, dtype=int), np.zeros(0)
        rows, cols, scores = _first_hits(*(np.concatenate(x) for x in zip(*found)), self.ids, ns)
        return rows, self.order[cols], scores


def hits_type(items: T.StructType, item_key: str, carry: tuple[str, ...]) -> T.ArrayType:
    """A query's hits, best first. Their order is that of ``behind``, the negative rounded score, and the item key."""
    hit = T.StructType().add("behind", "double").add(items[item_key]).add("score", "double")
    return T.ArrayType(T.StructType([*hit.fields, *[items[c] for c in carry]]))


def _hit_lists(rows: np.ndarray, cols: np.ndarray, scores: np.ndarray, items: pa.Table, names: list[str]) -> tuple[np.ndarray, pa.Array]:
    """The rows that have hits, and their hits as lists. ``names``: item key and carried columns."""
    taken = items.select(names).take(pa.array(cols)).combine_chunks()
    taken = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in taken.columns]
    hits = pa.StructArray.from_arrays([pa.array(0.0 - np.round(scores, SCORE_DECIMALS)), taken[0], pa.array(scores), *taken[1:]], ["behind", names[0], "score", *names[1:]])
    found, starts = np.unique(rows, return_index=True)
    return found, pa.ListArray.from_arrays(pa.array(np.append(starts, len(rows)), pa.int32()), hits)


def _unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of those with a direction, and which these are."""
    norms = np.linalg.norm(vectors, axis=1)
    some = np.flatnonzero(norms >= ZERO_NORM)
    return vectors[some] / norms[some, None], some


def _block_scorer(query_key: str, names: list[str], ks: list[int], metric: str):
    def score_block(queries: pa.Table, items: pa.Table) -> pa.Table:
        hit = [("behind", pa.float64()), (names[0], items.schema.field(names[0]).type), ("score", pa.float64())]
        hit += [(c, items.schema.field(c).type) for c in names[1:]]
        schema = pa.schema([(query_key, queries.schema.field(query_key).type), ("k", pa.int32()), ("n", pa.int32()), ("hits", pa.list_(pa.struct(hit)))])
        parts = [schema.empty_table()]
        if not queries.num_rows or not items.num_rows:
            return parts[0]
        qmat, imat = _matrix(queries.column("qvec")), _matrix(items.column("vec"))
        ns, lengths = queries.column("n").to_numpy(), queries.column("least").to_numpy()
        ids = items.column(names[0]).to_numpy()
        for k in ks:
            q, d, q_idx, d_idx = qmat[:, :k], imat[:, :k], np.arange(len(qmat)), np.arange(len(imat))
            if metric == "cosine":
                (q, q_idx), (d, d_idx) = _unit(q), _unit(d)
            if not len(q) or not len(d):
                continue
            groups = _Groups(d, ids[d_idx])
            # Queries that lie close to each other need the same groups.
            near = np.concatenate([(q[at : at + QUERIES_AT_ONCE] @ groups.centers.T).argmax(axis=1) for at in range(0, len(q), QUERIES_AT_ONCE)])
            order = np.argsort(near, kind="stable")
            for at in range(0, len(q), QUERIES_AT_ONCE):
                part = order[at : at + QUERIES_AT_ONCE]
                size = np.linalg.norm(q[part], axis=1)
                # An item as long as ``least`` scores no more than this.
                least = np.where(size > 0, lengths[q_idx[part]] * np.where(size > 0, size, 1), -np.inf)
                rows, cols, scores = groups.best(q[part], ns[q_idx[part]], least)
                found, hits = _hit_lists(rows, d_idx[cols], scores, items, names)
                asked = queries.select([query_key, "n"]).take(pa.array(q_idx[part][found]))
                columns = [asked.column(query_key), pa.array(np.full(len(found), k), pa.int32()), asked.column("n"), hits]
                parts.append(pa.table(columns, names=schema.names).cast(schema))
        return pa.concat_tables(parts)

    return score_block


def block_join(
    queries: DataFrame, items: DataFrame, *, query_key: str, item_key: str, ks: list[int], metric: str = "dot",
    carry: tuple[str, ...] = (), group: str | None = None, item_block_rows: int = ITEM_BLOCK_ROWS, query_block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame | None:
    """Each query's best ``n`` items in every block as (query_key, k, n, hits); None if there is nothing to compare.

    ``group``: optional column on both sides; a query is then compared only with the items of its
    groups (it may appear in several). Each group is cut into blocks by its own size, so one large
    group is spread over many tasks. ``least``: optional column of the queries, the length that an
    item needs to matter.
    """
    spark = queries.sparkSession
    g = group or "_group"
    gcol = F.col(group).cast("int") if group else F.lit(0)
    least = F.col("least") if "least" in queries.columns else F.lit(float("-inf"))
    q = keep(queries.select(query_key, "qvec", "n", least.alias("least"), gcol.alias(g)))
    d = items.select(item_key, "vec", *carry, gcol.alias(g))

    # Block plan per group (one row per group: bounded by the number of groups).
    q_sizes = {r[g]: r["c"] for r in q.groupBy(g).agg(F.count(F.lit(1)).alias("c")).collect()}
    d_sizes = {r[g]: r["c"] for r in d.groupBy(g).agg(F.count(F.lit(1)).alias("c")).collect()}
    live = sorted(set(q_sizes) & set(d_sizes))
    if not live or not ks:
        return None
    parallelism = spark.sparkContext.defaultParallelism
    plan = []
    for key in live:
        n_items, n_queries = d_sizes[key], q_sizes[key]
        ib, qb = math.ceil(n_items / item_block_rows), math.ceil(n_queries / query_block_rows)
        wanted = min(2 * parallelism, math.ceil(n_items * n_queries / PAIRS_PER_TASK)) if len(live) == 1 else 1
        if ib * qb < wanted:
            # About the cut that copies least; a query counts more, as it has hits in every block of items.
            ib = max(ib, min(n_items, wanted, round(math.sqrt(wanted * n_items / (3 * n_queries)))))
            qb = max(qb, min(n_queries, math.ceil(wanted / ib)))
        plan.append((int(key), int(ib), int(qb)))
    most = TASKS_PER_CORE * max(parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # With more partitions than pairs of blocks, few partitions get several.
    n_tasks = min(most, 4 * sum(ib * qb for _, ib, qb in plan))
    plan_df = F.broadcast(spark.createDataFrame(plan, f"{g} int, ib int, qb_n int"))

    qx = q.join(plan_df, g).select(
        query_key, "qvec", "n", "least", g,
        F.pmod(F.xxhash64(query_key), F.col("qb_n")).cast("int").alias("qb"),
        F.explode(F.sequence(F.lit(0), F.col("ib") - 1).cast("array<int>")).alias("db"),
    )
    dx = d.join(plan_df, g).select(
        item_key, "vec", *carry, g,
        F.explode(F.sequence(F.lit(0), F.col("qb_n") - 1).cast("array<int>")).alias("qb"),
        F.pmod(F.xxhash64(item_key), F.col("ib")).cast("int").alias("db"),
    )
    # Explicit partition counts keep these small but costly partitions apart; AQE would merge them.
    keys = [g, "qb", "db"]
    qx = qx.repartition(n_tasks, *keys)
    dx = dx.repartition(n_tasks, *keys)
    out_schema = T.StructType([q.schema[query_key], T.StructField("k", T.IntegerType()), q.schema["n"], T.StructField("hits", hits_type(d.schema, item_key, carry))])
    scorer = _block_scorer(query_key, [item_key, *carry], sorted(set(ks)), metric)
    return qx.groupBy(*keys).cogroup(dx.groupBy(*keys)).applyInArrow(scorer, out_schema)


def _best_by_length(asked: np.ndarray, ns: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, ids: np.ndarray):
    """Each query's best ``ns`` items, of items in descending order of ``lengths``: query, item and score in rank order.

    Also the score that another item must reach to matter, -inf for a query with fewer hits.
    """
    size = np.linalg.norm(asked, axis=1)
    last = np.full(len(asked), -np.inf)
    rows, cols, scores = np.zeros(0, dtype=int), np.zeros(0, dtype=int), np.zeros(0)
    start = 0
    while start < len(vectors):
        end = min(len(vectors), max(FIRST_ROWS, 4 * start))
        left = np.flatnonzero(size * lengths[start] >= last)
        if not len(left):
            break
        found = [(rows, cols, scores)]
        step = max(1, CHUNK_ENTRIES // (end - start))
        for at in range(0, len(left), step):
            part = left[at : at + step]
            near = asked[part] @ vectors[start:end].T
            most = int(ns[part].max())
            least = last[part]
            if most < end - start:
                nth = np.partition(near, end - start - most, axis=1)[:, end - start - most]
                least = np.maximum(least, nth - _slack(nth))
            r, c = np.nonzero(near >= least[:, None])
            if len(r) > 4 * most * len(part):
                r, c = _local_top(near, ids[start:end], ns[part])
            found.append((part[r], c + start, near[r, c]))
        rows, cols, scores = _first_hits(*(np.concatenate(x) for x in zip(*found)), ids, ns)
        last[rows] = scores - _slack(scores)
        last[np.bincount(rows, minlength=len(ns)) < ns] = -np.inf
        start = end
    return rows, cols, scores, last


def _longest_scorer(longest: pa.Table, ks: list[int], names: list[str]):
    """Score queries (qvec, n) against the longest items, and say how long others must be to matter."""
    vectors, ids, lengths = _matrix(longest.column("vec")), longest.column(names[0]).to_numpy(), longest.column("length").to_numpy()

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, QUERIES_AT_ONCE):
                part = batch.slice(at, QUERIES_AT_ONCE)
                asked, ns = _matrix(part.column("qvec")), part.column("n").to_numpy()
                least = np.full(len(ns), np.inf)
                lists = []
                for k in ks:
                    rows, cols, scores, last = _best_by_length(asked[:, :k], ns, vectors[:, :k], lengths, ids)
                    # The last hit's score, less what rounding may hide, over the query's length.
                    size = np.linalg.norm(asked[:, :k], axis=1)
                    least = np.minimum(least, np.where(size > 0, last / np.where(size > 0, size, 1), -np.inf))
                    # Every query has hits here, as there is at least one item.
                    lists.append(_hit_lists(rows, cols, scores, longest, names)[1])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(least), *lists], [*part.schema.names, "least", *[f"hits_{k}" for k in ks]])

    return run


def _few_scorer(asked: pa.Table, ks: list[int], names: list[str]):
    """Score a few queries (vector, qvec, n) against a task's items and keep their best there."""
    vectors, ns = _matrix(asked.column("qvec")), asked.column("n").to_numpy()

    def run(batches):
        best = dict.fromkeys(ks)
        for batch in batches:
            for at in range(0, batch.num_rows, max(1, CHUNK_ENTRIES // len(ns))):
                part = pa.Table.from_batches([batch.slice(at, max(1, CHUNK_ENTRIES // len(ns)))])
                items = _matrix(part.column("vec"))
                for k in ks:
                    scores = vectors[:, :k] @ items[:, :k].T
                    rows, cols = _local_top(scores, part.column(names[0]).to_numpy(), ns)
                    scores, hits = scores[rows, cols], part.select(names).take(pa.array(cols))
                    if best[k] is not None:
                        rows, scores = np.concatenate([best[k][0], rows]), np.concatenate([best[k][1], scores])
                        hits = pa.concat_tables([best[k][2], hits])
                    rows, cols, scores = _first_hits(rows, np.arange(len(rows)), scores, hits.column(names[0]).to_numpy(), ns)
                    best[k] = rows, scores, hits.take(pa.array(cols)).combine_chunks()
        for k, held in best.items():
            if held is not None:
                found, lists = _hit_lists(held[0], np.arange(len(held[0])), held[1], held[2], names)
                query = asked.select(["vector", "n"]).take(pa.array(found)).combine_chunks()
                columns = [query.column("vector"), pa.array(np.full(len(found), k), pa.int32()), query.column("n"), lists]
                yield from pa.table(columns, names=["vector", "k", "n", "hits"]).to_batches()

    return run


def search_longest(queries: DataFrame, items: DataFrame, item_key: str, ks: list[int], carry: tuple[str, ...], rows: int, summary: Callable[[Column], Column] | None = None):
    """Search about ``rows`` longest items for every query (qvec, n and any other columns).

    Returns the queries with their hits so far, ``hits_k`` for each k, and the length ``least`` that
    another item needs to matter, the length that no other item exceeds, and the other items with
    their ``length``. With a ``summary``, queries that need no other item have ``answer_k`` instead of hits.
    """
    sized = items.withColumn("length", vector_norm("vec"))
    n_items = sized.count()
    long_enough = sized
    if n_items > 2 * rows:
        # So that not every task sends its own longest items to be sorted.
        cut = sized.agg(F.percentile_approx("length", 1 - rows / n_items)).first()[0]
        long_enough = sized.where(F.col("length") >= cut)
    longest = long_enough.orderBy(F.desc("length"), item_key).limit(rows).toArrow()
    if not longest.num_rows:
        return None, 0.0, sized
    schema = T.StructType([*queries.schema.fields]).add("least", "double")
    for k in ks:
        schema = schema.add(f"hits_{k}", hits_type(items.schema, item_key, carry))
    scored = queries.mapInArrow(_longest_scorer(longest, ks, [item_key, *carry]), schema)
    most = longest.column("length")[-1].as_py() if longest.num_rows < n_items else -1.0
    if summary is not None:
        # Nearly all queries end here, so most hits needn't be kept.
        ended = F.col("least") > most
        open_ = [F.when(~ended, F.col(c)).alias(c) for c in ["qvec", *[f"hits_{k}" for k in ks]]]
        scored = scored.select(*[c for c in queries.columns if c != "qvec"], "least", *open_, *[F.when(ended, summary(F.col(f"hits_{k}"))).alias(f"answer_{k}") for k in ks])
    scored = keep(scored)
    bound, last = (F.lit(longest.column(c)[-1].as_py()) for c in ("length", item_key))
    others = sized.where((F.col("length") < bound) | ((F.col("length") == bound) & (F.col(item_key) > last)))
    return scored, most, others


def search_others(left: DataFrame, others: DataFrame, item_key: str, ks: list[int], carry: tuple[str, ...], **blocks: int) -> DataFrame | None:
    """Compare the queries that are left with the items that are long enough for any of them.

    A few queries go to all items. More are compared in blocks.
    """
    few = left.select("vector", "qvec", "n", "least").limit(FEW_QUERIES + 1).toArrow()
    if not few.num_rows:
        return None
    shortest = left.agg(F.min("least")).first()[0]
    others = others.where(F.col("length") >= shortest).drop("length")
    if few.num_rows <= FEW_QUERIES:
        schema = T.StructType([left.schema["vector"], T.StructField("k", T.IntegerType()), left.schema["n"], T.StructField("hits", hits_type(others.schema, item_key, carry))])
        return others.mapInArrow(_few_scorer(few, ks, [item_key, *carry]), schema)
    return block_join(left.select("vector", "qvec", "n", "least"), others, query_key="vector", item_key=item_key, ks=ks, carry=carry, **blocks)


def top_n_join(
    queries: DataFrame,
    items: DataFrame,
    *,
    query_key: str,
    item_key: str,
    ks: list[int],
    metric: str = "dot",
    carry: tuple[str, ...] = (),
    item_block_rows: int = ITEM_BLOCK_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
    longest_rows: int = LONGEST_ROWS,
    summary: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """For every query and every k in ``ks``: its best ``n`` items by score on the first k concepts.

    ``queries``: ``query_key``, ``qvec`` (array<double>), ``n`` (int, hits wanted).
    ``items``: ``item_key``, ``vec`` (array<double>) and the ``carry`` columns.
    ``metric``: ``"dot"`` (plain dot product) or ``"cosine"`` (vectors are
    normalised on their first k concepts; zero vectors are skipped on both sides).

    Returns ``query_key, k, rank, item_key, score`` plus ``carry``; ``rank``
    starts at 1. Queries with no candidate have no rows.

    With ``summary``, an expression of the array of a query's hits in rank order, it returns
    ``query_key, k, answer`` instead, and no hit is a row.
    """
    if metric not in ("dot", "cosine"):
        raise ValueError(f"unknown metric {metric!r}")
    ks = sorted(set(ks))
    asked = queries.select(query_key, "qvec", F.col("n").cast("int").alias("n")).where(F.col("qvec").isNotNull() & (F.col("n") > 0))
    # Equal vectors share a name of 128 bits.
    name = F.concat_ws(" ", F.xxhash64("qvec"), F.xxhash64(F.lit(1), "qvec"), "n").alias("vector")
    d = items.select(item_key, "vec", *carry).where(F.col("vec").isNotNull())

    blocks = {"item_block_rows": item_block_rows, "query_block_rows": query_block_rows}
    found = None
    answer = summary or (lambda hits: hits)
    if metric == "cosine":
        named = asked.select("*", name)
        distinct = keep(named.groupBy("vector").agg(F.first("qvec").alias("qvec"), F.first("n").alias("n")))
        local = block_join(distinct, d, query_key="vector", item_key=item_key, ks=ks, metric=metric, carry=carry, **blocks)
        if local is not None:
            answers = merge_hits(local, "vector").select("vector", "k", answer(F.col("hits")).alias("answer"))
            found = named.select(query_key, "vector").join(answers, "vector").select(query_key, "k", "answer")
    else:
        scored, bound, others = search_longest(asked, d, item_key, ks, carry, longest_rows, summary) if ks else (None, 0.0, d)
        if scored is not None:
            by_k = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"hits_{k}").alias("hits"), F.col(f"answer_{k}" if summary else f"hits_{k}").alias("answer")) for k in ks])).alias("by_k")
            found = scored.where(F.col("least") > bound).select(query_key, by_k).select(query_key, "by_k.k", "by_k.answer")
            left = scored.where(F.col("least") <= bound).select("*", name)
            distinct = keep(left.dropDuplicates(["vector"]))
            far = search_others(distinct, others, item_key, ks, carry, **blocks)
            near = distinct.select("vector", "n", by_k).select("vector", "by_k.k", "n", "by_k.hits")
            rest = near if far is None else merge_hits(near.union(far), "vector")
            rest = rest.select("vector", "k", answer(F.col("hits")).alias("answer"))
            found = found.union(left.select(query_key, "vector").join(rest, "vector").select(query_key, "k", "answer"))
    if found is None and summary:
        none = queries.sparkSession.createDataFrame([], T.StructType([asked.schema[query_key], T.StructField("k", T.IntegerType()), T.StructField("hits", hits_type(d.schema, item_key, carry))]))
        return none.select(query_key, "k", summary(F.col("hits")).alias("answer"))
    if found is None:
        fields = [asked.schema[query_key], T.StructField("k", T.IntegerType()), T.StructField("rank", T.IntegerType()), items.schema[item_key]]
        fields += [T.StructField("score", T.DoubleType()), *[items.schema[c] for c in carry]]
        return queries.sparkSession.createDataFrame([], T.StructType(fields))
    if summary:
        return found
    return ranked(found.withColumnRenamed("answer", "hits"), query_key, "k").select(query_key, "k", "rank", item_key, "score", *carry)


def merge_hits(local: DataFrame, query_key: str) -> DataFrame:
    """The best ``n`` of each query's hits (query_key, k, n, hits) in all blocks, in rank order."""
    merged = local.groupBy(query_key, "k").agg(F.max("n").alias("n"), F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"))
    return merged.select(query_key, "k", F.slice("hits", 1, F.col("n")).alias("hits"))


def ranked(found: DataFrame, *keys: str) -> DataFrame:
    """One row for each hit of ``hits``, ranked from 1."""
    rows = found.select(*keys, F.posexplode("hits").alias("place", "hit"))
    return rows.select(*keys, (F.col("place") + 1).alias("rank"), "hit.*").drop("behind")
