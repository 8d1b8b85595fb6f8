"""Cleaning of a corpus that is kept as plain text files, with its stop list and dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptlens.operators import cleaning, weighting
from conceptlens.session import cut_lineage
from conceptlens.sources import lines


def clean_text_files(
    spark: SparkSession, class_files: dict[tuple[str, str], str], stop_file: str, root_file: str, lemma_forms: DataFrame, target: str
) -> DataFrame:
    """Clean every line of the class files and write the results as one text output per class and split.

    ``class_files`` gives the file or folder of each label and split. The stop list has one word per
    line, taken as it stands; of a dictionary line, the part before the first blank counts. The
    output replaces an earlier one in ``target``. Returns label, split, the line as read and its cleaned text;
    blank and repeated lines are rows like all others.
    """
    stop = lines.read_stopwords(spark.read.text(stop_file), "value")
    roots = lines.read_dictionary(spark.read.text(root_file), "value")
    # Lines have no key of their own, and equal ones must stay apart.
    read = cut_lineage(weighting.assign_doc_ids(lines.read_class_files(spark, class_files)))
    cleaned = cleaning.clean_text(read.select("doc_id", F.col("line").alias("text")), stop, roots=roots, lemma_forms=lemma_forms)
    found = cut_lineage(read.join(cleaned, "doc_id").select("label", "split", "line", F.array_join("terms", " ").alias("text")))
    lines.write_line_files(found, target)
    return found
