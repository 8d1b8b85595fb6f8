"""A stored word-to-stem dictionary, so that the candidate search runs once for each word ever seen."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptlens.functions import stemming
from conceptlens.operators.cleaning import stem_table
from conceptlens.session import bounded_broadcast, keep

STEMS = "word string, stem string, dictionary string"


class StemDictionary:
    """Stems in ``folder`` by the roots they were found with; other roots start a dictionary of their own."""

    def __init__(self, spark: SparkSession, folder: str, roots: DataFrame, rules: stemming.AffixRules = stemming.INDONESIAN) -> None:
        self.spark, self.folder, self.roots, self.rules = spark, folder, roots, rules
        # The rules' values and the set of roots, in any order, name the dictionary.
        names = roots.select(F.xxhash64("root").cast("decimal(38,0)").alias("name")).distinct()
        self.name = "-".join(map(str, names.select(F.count("*"), F.sum("name"), F.xxhash64(F.lit(repr(rules)))).first()))

    def known(self) -> DataFrame:
        """``(word, stem)`` for all words looked up so far; words without a root are their own stem."""
        try:
            stored = self.spark.read.schema(STEMS).parquet(self.folder)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            stored = self.spark.createDataFrame([], STEMS)
        # Jobs that ran side by side may have added a word twice.
        return stored.where(F.col("dictionary") == F.lit(self.name)).select("word", "stem").dropDuplicates(["word"])

    def stems(self, words: DataFrame) -> DataFrame:
        """``(word, stem)`` for those of the distinct ``words`` whose stem differs. New words are looked up and stored."""
        words = keep(words)
        new = keep(words.join(self.known(), "word", "left_anti"))
        if not new.isEmpty():
            found = new.join(bounded_broadcast(stem_table(new, self.roots, self.rules)), "word", "left")
            found = found.select("word", F.coalesce("stem", "word").alias("stem"), F.lit(self.name).alias("dictionary"))
            found.write.mode("append").partitionBy("dictionary").parquet(self.folder)
        return self.known().where(F.col("stem") != F.col("word")).join(words, "word", "left_semi")
