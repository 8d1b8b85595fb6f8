"""A Merkle tree over the rows of a dataset, so that any row can be checked against one root digest.

Rows are leaves. The leaves of each group form a tree, and the groups' roots form another one on top.
To find the parents of a level, one grouping spreads each parent's children into slot columns; all
slots joined are hashed to the parent, and those beside a child are what its proof needs. As one
grouping fills up to 16 slots, it yields several levels at once. No step brings a group together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from conceptlens.llm.tables import stored
from conceptlens.session import bounded_broadcast

FANOUT = 2
SLOTS = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_STEPS = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Hex SHA-256 of all parts that aren't null, one after the other."""
    return F.sha2(F.concat_ws("", *parts), 256)


def row_digest(*fields: Column) -> Column:
    """A row's digest. Each field counts with its length in bytes, so that none can run into the next."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's `place` in its `part` by the given order, from 0, and the part's `size`.

    Rows are sorted over all tasks; a place is what earlier tasks hold of the part and the row's
    number in its own task.
    """
    ordered = stored(rows.orderBy("part", *order).withColumn("at", F.monotonically_increasing_id())).withColumn("task", F.shiftright("at", 33))
    runs = ordered.groupBy("part", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    part = Window.partitionBy("part")
    earlier = F.sum("n").over(part.orderBy("task")) - F.col("n") - F.col("first")
    runs = runs.select("part", "task", earlier.alias("shift"), F.sum("n").over(part).alias("size"))
    found = ordered.join(bounded_broadcast(runs), ["part", "task"]).withColumn("place", F.col("at") + F.col("shift"))
    return found.drop("at", "task", "shift")


def levels_at_once(fanout: int) -> int:
    return max(n for n in range(1, SLOTS) if n == 1 or fanout**n <= SLOTS)


def parents(nodes: DataFrame, fanout: int, base: int) -> DataFrame:
    """The ancestors, several levels up, of nodes at level `base`.

    `steps` holds for each level passed, and each node of it below this ancestor, the digests beside
    that node. A tree that ends within these levels keeps its root and has no further steps.
    """
    levels = levels_at_once(fanout)
    width = fanout**levels
    slot = F.pmod("place", F.lit(width))
    above = nodes.groupBy("part", F.floor(F.col("place") / width).alias("place")).agg(
        F.max("height").alias("height"), *[F.max(F.when(slot == i, F.col("digest"))).alias(f"n0_{i}") for i in range(width)]
    )
    steps = []
    for level in range(levels):
        slots = [F.col(f"n{level}_{i}") for i in range(fanout ** (levels - level))]
        going = F.col("height") > base + level
        beside, ups = [], []
        for first in range(0, len(slots), fanout):
            children = slots[first : first + fanout]
            beside += [F.struct(F.concat_ws("", *children[:i]).alias("before"), F.concat_ws("", *children[i + 1 :]).alias("after")) for i in range(fanout)]
            parent = F.when(going, F.when(children[0].isNotNull(), digest(*children))).otherwise(children[0])
            ups.append(parent.alias(f"n{level + 1}_{first // fanout}"))
        steps.append(f"s{level}")
        above = above.select("part", "place", "height", *steps[:-1], F.when(going, F.array(*beside)).alias(steps[-1]), *ups)
    return above.select("part", "place", "height", F.array(*steps).alias("steps"), F.col(f"n{levels}_0").alias("digest"))


def climb(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """All ancestors from the bottom up, and the root of each part."""
    nodes = leaves.select("part", "place", "height", "digest")
    tallest = nodes.agg(F.max("height")).first()[0] or 0
    found = []
    for base in range(0, tallest, levels_at_once(fanout)):
        nodes = stored(parents(nodes, fanout, base))
        found.append(nodes)
    return found, nodes.select("part", "digest")


def descend(leaves: DataFrame, ancestors: list[DataFrame], roots: DataFrame, fanout: int) -> DataFrame:
    """Add to the leaves what `roots` holds for their part, and put the steps to that root before its `proof`."""
    levels = levels_at_once(fanout)
    known, carried = roots, [c for c in roots.columns if c not in ("part", "proof")]
    tables = [*reversed(ancestors), leaves]
    for i, table in enumerate(tables):
        own = [c for c in table.columns if c not in ("digest", "height")] if i + 1 < len(tables) else table.columns
        if i == 0:
            # The highest nodes are one for each part.
            known = table.select(*own).join(known, "part")
            continue
        up = known.select("part", F.col("place").alias("up"), F.col("steps").alias("passed"), "proof", *carried)
        near = table.select(*own, F.floor(F.col("place") / fanout**levels).alias("up")).join(up, ["part", "up"])
        slot = F.pmod("place", F.lit(fanout**levels))
        steps = [F.get(F.col("passed")[n], F.floor(slot / fanout**n).cast("int")) for n in range(levels)]
        known = near.select(*own, *carried, F.concat(F.array_compact(F.array(*steps)), F.col("proof")).alias("proof"))
    return known


def tree(rows: DataFrame, fanout: int, *order: str) -> tuple[DataFrame, list[DataFrame], DataFrame]:
    """The leaves with place and height, all ancestors, and the roots, of rows with `part` and `digest`."""
    height = sum(F.when(F.col("size") > fanout**n, 1).otherwise(0) for n in range(63) if fanout**n < 2**63)
    leaves = placed(rows, *order).withColumn("height", height).drop("size")
    return leaves, *climb(leaves, fanout)


def dataset_manifest(rows: DataFrame, group: str = "lang", order: str = "doc_id", fanout: int = FANOUT) -> DataFrame:
    """Add `subroot`, `root` and `proof` to rows that have a `leaf` digest.

    The leaves of a group lie by `order` (nulls first), rows with an equal one by their digest. While
    a level has more than one node, each `fanout` consecutive ones, or what is left at the end, are
    hashed to one. The groups' roots, in the order of the groups as text (null first), are hashed
    to `root` in the same way. `proof` holds for each level the digests before and after a row's own.
    Repeated rows are leaves of their own. Columns of the caller with the names of new ones give way.
    An empty table gives no rows.
    """
    # A mark before each group's text keeps null apart from all texts, and first.
    part = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("subroot", "root", "proof")])
    rows = rows.select(kept.alias("row"), part.alias("part"), F.col(order).alias("by"), F.col("leaf").alias("digest"))
    leaves, ancestors, subroots = tree(rows, fanout, "by", "digest")

    groups, above, roots = tree(subroots.select(F.lit("").alias("part"), F.col("part").alias("of"), "digest"), fanout, "of")
    groups = descend(groups, above, roots.select("part", F.col("digest").alias("root"), F.array().cast(NO_STEPS).alias("proof")), fanout)
    groups = groups.select(F.col("of").alias("part"), F.col("digest").alias("subroot"), "root", "proof")
    return descend(leaves, ancestors, groups, fanout).select("row.*", "subroot", "root", "proof")


def verified_documents(documents: DataFrame, delivered: dict[str, str]) -> DataFrame:
    """Check documents as delivered against the manifest of the documents as recorded.

    `delivered` names, for fields that may have changed on the way, the column with what arrived.
    Returns for each document its leaf, subroot and root, the digest of its proof's siblings, the root
    that the delivered fields lead to and whether that is the recorded one. Null fields and texts
    count as such, so a null that became empty is found.
    """
    arrived = row_digest(*[F.col(delivered.get(f, f)) for f in FIELDS])
    leaves = documents.select("doc_id", "lang", row_digest(*[F.col(f) for f in FIELDS]).alias("leaf"), arrived.alias("arrived"))
    siblings = F.transform("proof", lambda step: F.concat(step["before"], step["after"]))
    found = dataset_manifest(leaves).withColumn("folded_root", folded(F.col("arrived"), F.col("proof")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
