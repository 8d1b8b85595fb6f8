"""Term counts that are stored by day and add up, so that new documents don't need a count of all."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptlens.session import bounded_broadcast, keep

COUNTS = "term string, total_count long, doc_freq long, day date"


class TermCounts:
    """Counts in ``folder``, one partition for each day; a row without a term counts the day's documents.

    Days are only added, and each once, so a job that is repeated changes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def stored(self) -> DataFrame:
        try:
            return self.spark.read.schema(COUNTS).parquet(self.folder)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COUNTS)

    def new_days(self, rows: DataFrame) -> DataFrame:
        """The rows of days that aren't counted yet, by their ``day``."""
        return rows.join(bounded_broadcast(self.stored().select("day").distinct()), "day", "left_anti")

    def add(self, docs: DataFrame) -> None:
        """Count the documents (day, doc_id, terms) of new days. A day has to be complete when it is added."""
        docs = keep(self.new_days(docs.select("day", "doc_id", "terms")))
        per_doc = docs.select("day", "doc_id", F.explode("terms").alias("term")).groupBy("day", "doc_id", "term").count()
        terms = per_doc.groupBy("term", "day").agg(F.sum("count").alias("total_count"), F.count("*").alias("doc_freq"))
        # A day's documents, with or without terms.
        whole = docs.groupBy("day").agg(F.count("*").alias("doc_freq")).select(
            F.lit(None).cast("string").alias("term"), "day", F.lit(0).cast("long").alias("total_count"), "doc_freq"
        )
        terms.union(whole.select("term", "day", "total_count", "doc_freq")).hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(self.folder)

    def weights(self) -> DataFrame:
        """``(term, total_count, doc_freq, idf)`` over all days, with idf = ln((N+1)/(df+1))."""
        n_docs = self.stored().where("term is null").agg(F.sum("doc_freq")).first()[0] or 0
        total = self.stored().where("term is not null").groupBy("term").agg(F.sum("total_count").alias("total_count"), F.sum("doc_freq").alias("doc_freq"))
        return total.withColumn("idf", F.log(F.lit(n_docs + 1.0) / (F.col("doc_freq") + F.lit(1.0))))
