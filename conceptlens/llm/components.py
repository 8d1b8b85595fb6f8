"""Connected components of a large graph, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conceptlens.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Each linked id with the smallest id of its component: id, component.

    `links` has the columns a and b. Every round hangs the larger neighbours of each id, then the
    smaller ones, on the smallest id around it, until each component is a star. The number of
    rounds grows with the logarithm of the longest chain. Ids without links don't appear.
    """
    edge = lambda a, b: F.struct(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
    edges = stored(links.toDF("a", "b").where("a <> b").select(edge(F.col("a"), F.col("b")).alias("e")).select("e.*").distinct())
    state = None
    while True:
        both = edges.union(edges.select("high", "low")).toDF("id", "other")
        least = both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("least"))
        large = both.where("other > id").join(least, "id").select(F.col("least").alias("low"), F.col("other").alias("high")).distinct()
        floor = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(floor, "high")
        hung = small.select(F.col("least").alias("low"), F.col("low").alias("high")).union(small.select("least", "high"))
        edges = stored(hung.where("low <> high").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                edges.select(F.col("low"), F.col("low")).distinct()
            )
        state = now
