"""From raw documents to packed training sequences, in stages that each work on what is left."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from conceptlens.llm.lines import without_repeated_lines
from conceptlens.llm.near_duplicates import one_of_each_group
from conceptlens.llm.packing import packed_documents
from conceptlens.llm.quality import keep_good_documents
from conceptlens.llm.substrings import without_repeated_passages
from conceptlens.llm.tables import read_table, stored
from conceptlens.session import caches_released, release_caches


def finished(stage: Callable[[], DataFrame]) -> DataFrame:
    """Store a stage's result at once, so that its caches are gone before the next stage needs the memory."""
    release_caches()
    with caches_released():
        return stored(stage())


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short or repeat themselves."""
    release_caches()
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that nearly repeat an earlier line."""
    release_caches()
    return without_repeated_lines(docs)


def near_duplicate_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return finished(lambda: one_of_each_group(docs))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out long passages that occur more than once."""
    return finished(lambda: without_repeated_passages(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    return finished(lambda: packed_documents(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicate_join),
    ("substring dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each result is stored before the next stage begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage(spark, docs, sf_dir)
        # The later stages store their results themselves.
        if name in ("quality rules", "line dedup"):
            docs = stored(docs)
    return docs
