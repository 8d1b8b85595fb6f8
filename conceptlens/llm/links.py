"""Link texts that are alike, given keys that alike texts share.

Comparing all members of a key with each other would cost the square of its size. So each member
is first compared with one centre per key; only where that leaves a key's members in different
components are members of different components compared with each other, as pairs or, where many
unlike members may share a key, in blocks. The components are those that all comparisons would give.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conceptlens.llm import arrays
from conceptlens.llm.components import components
from conceptlens.llm.tables import map_texts, stored

#: Members of a key in one block, on average; a long text counts once more for every LONG bytes.
BLOCK = 512
LONG = 2048
#: Shingles that are counted at once when the members of two blocks are compared.
COLUMNS = 4096

Shingles = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def similar_pairs(pairs: DataFrame, texts: Callable[[DataFrame], DataFrame], shingles: Shingles, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets of shingles are alike: 100 * shared >= percent * all.

    `texts` gives id and text for at least the ids of a table, from a stored copy; `shingles` the
    names and owners of all shingles of texts laid end to end.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, starts in arrays.slices(batch.column(2)):
                n = len(starts) - 1
                mine, owner = arrays.distinct(*shingles(data, starts))
                others = [shingles(d, s)[0:2] + (r,) for r, d, s in arrays.slices(batch.column(3).slice(row, n))]
                theirs, other = arrays.distinct(
                    np.concatenate([x[0] for x in others]), np.concatenate([x[1] + x[2] for x in others])
                )
                both = np.concatenate((mine, theirs)), np.concatenate((owner, other))
                whole = np.bincount(arrays.distinct(*both)[1], minlength=n)
                shared = np.bincount(both[1], minlength=n) - whole
                alike = (100 * shared >= percent * whole) & (shared > 0)
                yield batch.slice(row, n).select(["a", "b"]).filter(pa.array(alike))

    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    found = texts(ids).select("id", "text")
    left, right = found.toDF("a", "text_a"), found.toDF("b", "text_b")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return map_texts(both, compare, "a long, b long")


def alike_members(texts: pa.Array, shingles: Shingles, percent: int) -> np.ndarray:
    """For each of some texts, the first one that it is linked with, over any steps."""
    n = len(texts)
    parts = [arrays.distinct(*shingles(data, starts)) + (row,) for row, data, starts in arrays.slices(texts)]
    names, owner = np.concatenate([x[0] for x in parts]), np.concatenate([x[1] + x[2] for x in parts])
    size = np.bincount(owner, minlength=n)
    order = np.argsort(names)
    names, owner = names[order], owner[order]
    column = np.cumsum(np.append(False, names[1:] != names[:-1])[: len(names)])
    # What a single text has adds nothing to what two have in common.
    common = np.bincount(column, minlength=1)[column] > 1
    owner, column = owner[common], column[common]
    column = np.cumsum(np.append(False, column[1:] != column[:-1])[: len(column)])
    shared = np.zeros((n, n), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, (first, first + COLUMNS)))
        holds = np.zeros((n, int(column[part][-1]) - first + 1), np.float32)
        holds[owner[part], column[part] - first] = 1
        shared += holds @ holds.T
    shared = shared.astype(np.int64)
    alike = (100 * shared >= percent * (size[:, None] + size - shared)) & (shared > 0)
    np.fill_diagonal(alike, True)
    least = np.arange(n)
    while True:
        lower = np.where(alike, least, n).min(1)
        if (lower == least).all():
            return least
        least = lower


def similar_members(members: DataFrame, texts: Callable[[DataFrame], DataFrame], shingles: Shingles, percent: int) -> DataFrame:
    """Links (a, b) that join all alike members of a key, for keys with many unlike members.

    `members` has key, id and component; members of one component need no comparing. The members of
    a key are dealt into blocks of bounded size, and every two blocks are compared by one product of
    matrices, so that no pair is a row. A component that fills a block has blocks of its own, which
    are compared with all others but not with each other. `texts` and `shingles` are those of
    `similar_pairs`.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows).combine_chunks()
            ids = table["id"].to_numpy()
            least = alike_members(table["text"].combine_chunks(), shingles, percent)
            new = least != np.arange(len(ids))
            return pa.RecordBatch.from_arrays([pa.array(ids[least[new]]), pa.array(ids[new])], ["a", "b"])

        held, last = [], None
        for batch in batches:
            deal = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(deal[1:] != deal[:-1]) + 1), len(deal)]
            for begin, end in zip(edges[:-1], edges[1:]):
                if begin < end:
                    if held and deal[begin] != last:
                        yield links(held)
                        held = []
                    held.append(batch.slice(begin, end - begin))
                    last = deal[begin]
        if held:
            yield links(held)

    found = texts(members.select("id").distinct()).select("id", "text")
    weights = found.select("id", (1 + F.floor(F.octet_length("text") / LONG)).alias("weight"))
    members = stored(members.select("key", "id", "component").join(weights, "id"))
    sizes = members.groupBy("key", "component").agg(F.sum("weight").alias("weight"))
    part = F.when(F.col("weight") >= BLOCK, F.col("component").cast("string")).otherwise("")
    sizes = sizes.withColumn("part", part)
    counts = sizes.groupBy("key", "part").agg(F.ceil(F.sum("weight") / BLOCK).alias("blocks"))
    blocks = counts.select("key", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    dealt = members.drop("weight").join(sizes.drop("weight"), ["key", "component"]).join(counts, ["key", "part"])
    dealt = dealt.select("key", "part", F.pmod(F.xxhash64("id"), "blocks").alias("block"), "id")

    apart = (F.col("x.part") == "") | (F.col("x.part") != F.col("y.part"))
    ordered = F.struct("x.part", "x.block") <= F.struct("y.part", "y.block")
    couples = blocks.alias("x").join(blocks.alias("y"), "key").where(apart & ordered)
    both = F.array_distinct(F.array(F.struct("x.part", "x.block"), F.struct("y.part", "y.block")))
    deal = F.xxhash64("key", "x.part", "x.block", "y.part", "y.block").alias("deal")
    sides = couples.select("key", deal, F.explode(both).alias("side")).select("key", "deal", "side.*")
    rows = sides.join(dealt, ["key", "part", "block"]).join(found, "id").select("deal", "id", "text")
    return map_texts(rows.repartition("deal").sortWithinPartitions("deal"), compare, "a long, b long")


def linked_components(
    entries: DataFrame,
    compatible: Callable[[str, str], Column],
    similar: Callable[[DataFrame], DataFrame],
    among: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Components of the ids that `similar` links among those that share a key: id, component.

    `entries`, a stored table, has key, id and whatever `compatible` looks at to rule out pairs early; `similar`
    keeps the alike ones of a table of pairs (a, b). `among` gives links for the members (key, id,
    component) of keys with several components, instead of a table of all their pairs.
    """
    pair = [F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")]
    rest = [c for c in entries.columns if c != "key"]
    centres = entries.groupBy("key").agg(F.min_by(F.struct(*rest), "id").alias("c")).select("key", "c.*")
    spokes = entries.alias("x").join(centres.alias("y"), "key").where(F.col("x.id") != F.col("y.id"))
    links = stored(similar(stored(spokes.where(compatible("x", "y")).select(*pair).distinct())))
    joined = components(links)

    # Every member was compared with its centre, so only the others can still hide a link.
    labelled = entries.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    others = labelled.join(centres.select("key", F.col("id").alias("centre")), "key").where("id <> centre").drop("centre")
    mixed = others.groupBy("key").agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("id")).alias("set_name"),
    )
    mixed = mixed.where("low < high")
    if among:
        # Keys with the same members need one comparison.
        mixed = mixed.groupBy("set_name", "n").agg(F.min("key").alias("key"))
        more = stored(among(stored(others.join(mixed.select("key"), "key"))))
    else:
        open_ = stored(others.join(mixed.select("key"), "key"))
        across = open_.alias("x").join(open_.alias("y"), "key").where("x.id < y.id and x.component <> y.component")
        more = stored(similar(stored(across.where(compatible("x", "y")).select(*pair).distinct())))
    # Of the components found so far, each member's link to the smallest id is enough.
    return components(joined.select("component", "id").union(more)) if more.take(1) else joined
