"""Readers for the corpus tables, always with a fixed schema (nothing inferred).

Each reader takes the folder that holds the Parquet tables. Raw comment lines
can be delivered more than once; ``comment_lines`` keeps one row per
``line_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conceptlens.session import bounded_broadcast

COMMENT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("thread_id", T.LongType()),
        T.StructField("author", T.StringType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)

TOKEN_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("doc_ref", T.LongType()),
        T.StructField("top_n", T.IntegerType()),
    ]
)

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])
ROOT_WORDS = T.StructType([T.StructField("line", T.StringType())])
LEMMA_FORMS = T.StructType(
    [T.StructField("form", T.StringType()), T.StructField("lemma", T.StringType())]
)

SCHEMAS = {
    "comment_lines": COMMENT_LINES,
    "token_lines": TOKEN_LINES,
    "search_requests": SEARCH_REQUESTS,
    "stop_words": STOP_WORDS,
    "root_words": ROOT_WORDS,
    "lemma_forms": LEMMA_FORMS,
    "tagged_lines": "line_id bigint, label string, split string, tokens array<struct<word: string, tag: string>>",
    "tagged_lemmas": "form string, tag string, lemma string",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def comment_lines(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """Raw comment lines, one row per ``line_id``, of those for which ``where`` holds.

    Re-delivered lines are identical in every column, so any copy may stand for
    the line. Only ids and names of places are shuffled, to find the few lines
    that were delivered again; texts stay in the task that reads them.
    """
    lines = read_table(spark, data_dir, "comment_lines")
    lines = lines if where is None else lines.where(where)
    # A row's file and number there, as a name of 64 bits.
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place")
    copies = lines.select(F.col("line_id").alias("_id"), place).groupBy("_id").agg(F.min("_place").alias("_first"), F.count("*").alias("_copies"))
    repeated = bounded_broadcast(copies.where(F.col("_copies") > 1).drop("_copies"))
    found = lines.select("*", place).join(repeated, F.col("line_id").eqNullSafe(F.col("_id")), "left")
    return found.where(F.col("_first").isNull() | (F.col("_first") == F.col("_place"))).select(*lines.columns)


def token_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-cleaned lines; ``line_id`` is unique."""
    return read_table(spark, data_dir, "token_lines")


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests")


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def root_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "root_words")


def lemma_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lemma_forms")


def with_default_n(df: DataFrame, column: str = "top_n", default: int = 10) -> DataFrame:
    """Fill a null hit count with the default."""
    return df.withColumn("n", F.coalesce(F.col(column), F.lit(default)).cast("int"))
