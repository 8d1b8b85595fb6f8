"""A stored search index over document vectors, for searches that read only part of a large corpus.

Documents are grouped into clusters by MLlib's k-means, fitted on a sample of bounded size, and
written with one partition for each cluster. A small table holds every cluster's centre, its radius
and the length of its longest document. They bound the dot product that any of its documents can
reach, so a search leaves out the clusters that can't hold one of a query's top n and finds exactly
what a full scan finds.

Nearby in k-means' sense has to mean a similar dot product. So documents are first mapped to the unit
sphere with one extra coordinate (Bachrach et al., "Speeding up the Xbox recommender system using a
Euclidean transformation for inner-product spaces", RecSys 2014).
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptlens.operators import latent
from conceptlens.operators.similarity import SCORE_DECIMALS, block_join, merge_hits, ranked
from conceptlens.session import bounded_broadcast, keep

# The routing function runs in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Documents that the clusters are fitted on, and clusters at most.
SAMPLE_ROWS = 100_000
MOST_CLUSTERS = 1_024
# Clusters searched first, to learn which score a query's nth document reaches at least.
FIRST_CLUSTERS = 4


def _on_sphere(vec: str, longest: float) -> F.Column:
    """``[x / R, sqrt(1 - |x / R|^2)]`` for documents of length at most R."""
    scaled = F.transform(F.col(vec), lambda x: x / F.lit(longest))
    square = F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x * x)
    return F.concat(scaled, F.array(F.sqrt(F.greatest(F.lit(0.0), F.lit(1.0) - square))))


def _router(clusters: pd.DataFrame, columns: list[str]):
    """Name the clusters of each query: its likeliest ones while ``least`` is null, then all others that may score that much."""
    ids = clusters["cluster"].to_numpy()
    centers = np.vstack(clusters["center"].to_numpy())
    radii, longest = clusters["radius"].to_numpy(), clusters["longest"].to_numpy()

    def route(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                asked = np.vstack(part["qvec"].to_numpy())
                size = np.linalg.norm(asked, axis=1)[:, None]
                scores = asked @ centers.T
                reach = np.minimum(scores + size * radii, size * longest)
                likely = np.argsort(np.argsort(-scores, axis=1, kind="stable"), axis=1) < FIRST_CLUSTERS
                least = part["least"].to_numpy(dtype=float)[:, None]
                # A little slack covers rounding, also that of the scores that are compared.
                more = ~likely & (reach + 1e-9 * np.abs(reach) + 2 * 10.0**-SCORE_DECIMALS >= least)
                rows, found = np.nonzero(np.where(np.isnan(least), likely, more))
                yield part[columns].iloc[rows].assign(cluster=ids[found].astype("int32"))

    return route


class SearchIndex:
    """Documents (``doc_id``, ``vec`` and any other columns) by ``cluster``, and the table of clusters."""

    def __init__(self, documents: DataFrame, clusters: pd.DataFrame) -> None:
        self.documents, self.clusters = documents, clusters

    @classmethod
    def build(cls, docs: DataFrame, n_clusters: int | None = None, seed: int = 11) -> "SearchIndex":
        """Cluster all documents. The default number of clusters is the root of theirs, up to MOST_CLUSTERS."""
        n_docs, longest = docs.agg(F.count("*"), F.max(latent.vector_norm("vec"))).first()
        if not n_docs:
            return cls(docs.withColumn("cluster", F.lit(0)), pd.DataFrame({c: [] for c in ("cluster", "center", "radius", "longest")}))
        points = docs.withColumn("_point", array_to_vector(_on_sphere("vec", longest or 1.0)))
        sample = points if n_docs <= SAMPLE_ROWS else points.sample(SAMPLE_ROWS / n_docs, seed=seed)
        k = n_clusters or min(MOST_CLUSTERS, max(1, math.isqrt(n_docs)))
        fitted = KMeans(k=k, seed=seed, featuresCol="_point", predictionCol="cluster", maxIter=20).fit(sample.select("_point"))
        assigned = keep(fitted.transform(points).drop("_point").withColumn("cluster", F.col("cluster").cast("int")))

        # Centres in the documents' own space; one row for each cluster.
        centers = [(i, (np.asarray(c)[:-1] * (longest or 1.0)).tolist()) for i, c in enumerate(fitted.clusterCenters())]
        table = docs.sparkSession.createDataFrame(centers, "cluster int, center array<double>")
        apart = F.aggregate(F.zip_with("vec", "center", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda t, x: t + x)
        clusters = assigned.join(bounded_broadcast(table), "cluster").groupBy("cluster").agg(
            F.first("center").alias("center"), F.max(F.sqrt(apart)).alias("radius"), F.max(latent.vector_norm("vec")).alias("longest")
        )
        return cls(assigned, clusters.toPandas())

    def save(self, path: str) -> None:
        """Store the index in ``path``, a new folder, with one partition for each cluster."""
        # Rebalancing splits large clusters over several files and tasks.
        self.documents.hint("rebalance", "cluster").write.partitionBy("cluster").parquet(f"{path}/documents")
        spark = self.documents.sparkSession
        rows = [(int(r.cluster), [float(x) for x in r.center], float(r.radius), float(r.longest)) for r in self.clusters.itertuples()]
        spark.createDataFrame(rows, "cluster int, center array<double>, radius double, longest double").write.parquet(f"{path}/clusters")
        self.documents.limit(0).write.parquet(f"{path}/columns")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SearchIndex":
        """The index stored in ``path``. Only the table of clusters is read here."""
        columns = spark.read.parquet(f"{path}/columns").schema
        clusters = spark.read.parquet(f"{path}/clusters").toPandas()
        documents = spark.read.schema(columns).parquet(f"{path}/documents") if len(clusters) else spark.createDataFrame([], columns)
        return cls(documents.select(*columns.names), clusters)

    def of_clusters(self, wanted: list[int]) -> DataFrame:
        """The documents of some clusters; of a stored index, only their partitions are read."""
        return self.documents.where(F.col("cluster").isin(wanted))

    def search(self, queries: DataFrame, query_key: str, carry: tuple[str, ...] = ()) -> DataFrame:
        """Top-n documents by dot product: ``(query_key, rank, doc_id, score)`` and ``carry``.

        ``queries``: ``query_key``, ``qvec``, ``n``. A first search of each query's likeliest clusters
        gives a score that its nth document reaches at least; a second one takes those of the other
        clusters that may hold a document with that score.
        """
        q = keep(queries.select(query_key, "qvec", F.col("n").cast("int").alias("n")).where("qvec is not null and n > 0"))
        result = [query_key, "rank", "doc_id", "score", *carry]
        found = self._search(q.withColumn("least", F.lit(None).cast("double")), query_key, carry)
        if found is None:
            fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in (q.schema[query_key], *[self.documents.schema[c] for c in carry]))
            return q.sparkSession.createDataFrame([], f"{fields}, rank int, doc_id long, score double").select(*result)
        found = keep(merge_hits(found, query_key))
        reached = found.select(query_key, F.size("hits").alias("hits"), (-F.element_at("hits", -1)["behind"]).alias("low"))
        least = F.when(F.col("hits") >= F.col("n"), F.col("low")).otherwise(F.lit(float("-inf")))
        more = self._search(q.join(reached, query_key, "left").withColumn("least", least).drop("hits", "low"), query_key, carry)
        if more is not None:
            found = merge_hits(found.join(q.select(query_key, "n"), query_key).select(*more.columns).union(more), query_key)
        return ranked(found, query_key).select(*result)

    def _search(self, queries: DataFrame, query_key: str, carry: tuple[str, ...]) -> DataFrame | None:
        if self.clusters.empty:
            return None
        schema = queries.select(query_key, "qvec", "n").schema.add("cluster", "integer")
        routed = keep(queries.mapInPandas(_router(self.clusters, [query_key, "qvec", "n"]), schema))
        wanted = [r["cluster"] for r in routed.select("cluster").distinct().collect()]  # at most all clusters
        if not wanted:
            return None
        width = len(self.clusters["center"].iloc[0])
        return block_join(routed, self.of_clusters(wanted), query_key=query_key, item_key="doc_id", ks=[width], carry=carry, group="cluster")
