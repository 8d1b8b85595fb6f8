"""Line-oriented corpus sources and sinks: labelled lines, stop list, root dictionary,
and the writer for cleaned line files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptlens.functions.text import split_terms


def read_labeled_lines(lines: DataFrame) -> DataFrame:
    """A labelled corpus from de-duplicated raw lines, text exactly as stored.

    ``lines`` is a ``comment_lines`` frame with one row per ``line_id``.
    """
    return lines.select(
        F.col("line_id").alias("doc_id"), "label", "split", "line_no", "text"
    )


def read_class_files(spark: SparkSession, files: dict[tuple[str, str], str]) -> DataFrame:
    """Lines of plain UTF-8 text as a labelled corpus (label, split, line).

    ``files`` gives the file or folder of each label and split. A line ends at a line feed, a carriage
    return or both; blank lines are rows.
    """
    parts = [
        spark.read.text(path).select(F.lit(label).alias("label"), F.lit(split).alias("split"), F.col("value").alias("line"))
        for (label, split), path in files.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def read_stopwords(words: DataFrame, column: str = "word") -> DataFrame:
    """The stop set: one row per distinct entry, verbatim (no trim, no case folding)."""
    return words.select(F.col(column).alias("word")).where(F.col("word").isNotNull()).distinct()


def read_dictionary(lines: DataFrame, column: str = "line") -> DataFrame:
    """Root set: the text before the first U+0020 of each line, one row per distinct root.

    An empty line or one starting with a blank gives the empty root.
    """
    return (
        lines.select(F.substring_index(F.col(column), " ", 1).alias("root"))
        .where(F.col("root").isNotNull())
        .distinct()
    )


def token_lines_round_trip(lines: DataFrame) -> DataFrame:
    """Split each cleaned line into terms and join them again with one blank."""
    return lines.select("line_id", "label", "split", F.array_join(split_terms("text"), " ").alias("text"))


def write_line_files(lines: DataFrame, path: str, partition_cols=("label", "split")) -> None:
    """Write one UTF-8 text output per (label, split), one document per line.

    Earlier output at ``path`` is replaced; write failures raise. The line order
    inside an output is not promised.
    """
    (
        lines.select(*partition_cols, F.coalesce(F.col("text"), F.lit("")).alias("value"))
        .write.mode("overwrite")
        .option("encoding", "UTF-8")
        .partitionBy(*partition_cols)
        .text(path)
    )


def read_line_files(spark, path: str) -> DataFrame:
    """Read line files written by ``write_line_files`` back, with their partition columns."""
    return spark.read.text(path).withColumnRenamed("value", "text")
