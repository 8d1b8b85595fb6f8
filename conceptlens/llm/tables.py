"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXT_ROWS = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_plain_names(documents: DataFrame) -> DataFrame:
    """All columns but doc_id and text named c0, c1, ..., for steps that add columns under names of their own."""
    return documents.toDF(*(c if c in ("doc_id", "text") else f"c{i}" for i, c in enumerate(documents.columns)))


def map_texts(texts: DataFrame, run: Callable, schema: str) -> DataFrame:
    """mapInArrow over rows that may hold long texts.

    Sets the session's Arrow batches to at most TEXT_ROWS rows, as Spark has no such setting for a
    single step and its default of 10,000 rows can be a gigabyte of text.
    """
    conf = texts.sparkSession.conf
    if int(conf.get(BATCH_ROWS)) > TEXT_ROWS or int(conf.get(BATCH_ROWS)) <= 0:
        conf.set(BATCH_ROWS, TEXT_ROWS)

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        # The worker process lives on for other tasks; what Arrow holds for reuse would stay with it.
        pa.default_memory_pool().release_unused()

    return texts.mapInArrow(run_and_release, schema)


def stored(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and go on from there.

    The folder is the one that `spark.checkpoint.dir` or `setCheckpointDir` names; Spark raises
    an error if there is none.
    """
    return df.checkpoint()


def text_bytes(documents: DataFrame, column: str = "text") -> int:
    """Bytes of all texts together, by which work is dealt into parts of bounded size."""
    return documents.agg(F.sum(F.octet_length(column))).first()[0] or 0
