"""Quality rules: word counts, and repetition within a text found from its suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptlens.llm import arrays
from conceptlens.llm.suffixes import repeat_lengths
from conceptlens.llm.tables import map_texts, read_table

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Bytes that continue a character of UTF-8; all others begin one.
INNER = (np.arange(256) & 0xC0) == 0x80

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A repeated stretch counts from this many words on.
MIN_STRETCH = 8
#: Share of the words that repeated stretches may cover, in percent.
MAX_COVERED_PERCENT = 30
#: Share of the words that the longest repeated stretch may have, in percent.
MAX_LONGEST_PERCENT = 20

#: Counts of one text, in words unless named otherwise.
MEASURES = ", ".join(
    f"{name}: bigint"
    for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat"
    )
)


def repeated_lines(data: np.ndarray, starts: np.ndarray, begin: np.ndarray, n: int) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of that text."""
    cut = np.zeros(len(data) + 1, bool)
    cut[starts] = True
    cut[1:] |= np.append(data, 0)[:-1] == 10 if len(data) else False
    first = np.flatnonzero(cut[:-1])
    last = np.append(first[1:], len(data))
    last = last - ((last > first) & (data[last - 1] == 10)) if len(first) else last
    filled = np.zeros(len(first), bool)
    filled[np.searchsorted(first, begin, "right") - 1] = True
    first, last = first[filled], last[filled]
    names = arrays.span_names(arrays.LETTERS[data], first, last)
    owner = np.searchsorted(starts, first, "right") - 1
    order = np.lexsort((names, owner))
    again = (owner[order][1:] == owner[order][:-1]) & (names[order][1:] == names[order][:-1])
    return np.bincount(owner[order][1:][again], minlength=n)


def measure(data: np.ndarray, starts: np.ndarray, min_stretch: int) -> list[np.ndarray]:
    """The counts of MEASURES for texts laid end to end."""
    n = len(starts) - 1
    begin, end, owner = arrays.words(data, starts)
    per_text = lambda values: np.bincount(owner, values, minlength=n).astype(np.int64)
    n_words = np.bincount(owner, minlength=n)
    characters = np.concatenate(([0], np.cumsum(~INNER[data])))
    symbols = np.concatenate(([0], np.cumsum(SYMBOLS[data])))

    # A word's letter also holds its text, so that a repeat never reaches into another text.
    names = arrays.span_names(arrays.LETTERS[data], begin, end)
    stretch = repeat_lengths(arrays.mix(names + owner.astype(np.uint64) * np.uint64(arrays.BASE)))
    covers = lambda at, length: arrays.covered(len(names), at, at + length)
    triple = np.flatnonzero(stretch >= 3)
    long = np.flatnonzero(stretch >= min_stretch)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, owner, stretch)
    return [
        n_words,
        per_text(characters[end] - characters[begin]),
        symbols[starts[1:]] - symbols[starts[:-1]],
        repeated_lines(data, starts, begin, n),
        per_text(covers(triple, 3)),
        per_text(covers(long, stretch[long])),
        longest,
    ]


def repetition_measures(documents: DataFrame, carried: list[str], min_stretch: int = MIN_STRETCH) -> DataFrame:
    """The `carried` columns of each document and a struct `measures` of counts.

    Words are runs of anything but ASCII white space. `n_repeat_words` counts words in a window
    of three that occurs twice or more, `n_covered_words` those in repeated stretches of at least
    `min_stretch` words. A null, empty or blank text has zeros everywhere.
    """
    names = [field.split(":")[0] for field in MEASURES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, starts in arrays.slices(batch.column(0)):
                rows = batch.slice(row, len(starts) - 1)
                counts = [pa.array(c.astype(np.int64)) for c in measure(data, starts, min_stretch)]
                measures = pa.StructArray.from_arrays(counts, names)
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], measures], [*carried, "measures"])

    kept = documents.select(*(F.col(f"`{c}`") for c in carried))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), f"measures struct<{MEASURES}>"])
    text = F.col("text").cast("string").alias("measured text")
    return map_texts(documents.select(text, *(F.col(f"`{c}`") for c in carried)), run, schema)


def base_failed(m: str = "measures", min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT) -> Column:
    """Whether a text is short or mostly made of repeated windows of three words."""
    words = F.col(f"{m}.n_words")
    return (words < min_words) | (100 * F.col(f"{m}.n_repeat_words") > max_repeat_percent * words)


def repetitive(
    m: str = "measures", max_covered_percent: int = MAX_COVERED_PERCENT, max_longest_percent: int = MAX_LONGEST_PERCENT
) -> Column:
    """Whether repeated stretches cover much of a text, or one of them is long."""
    words = F.col(f"{m}.n_words")
    return (100 * F.col(f"{m}.n_covered_words") > max_covered_percent * words) | (
        100 * F.col(f"{m}.longest_repeat") > max_longest_percent * words
    )


def quality_rules(documents: DataFrame) -> DataFrame:
    """Judge each document by its length and by what it repeats of itself.

    `documents` needs doc_id and text; other columns are ignored and every row is judged on its
    own, also where a doc_id repeats or is null. `kept` is false for a text without words.
    """
    measured = repetition_measures(documents, ["doc_id"])
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measured.select(
        "doc_id",
        *(F.col(f"measures.{c}") for c in first),
        base_failed().alias("base_failed"),
        (~base_failed() & ~repetitive()).alias("kept"),
        F.col("measures.n_covered_words"),
        F.col("measures.longest_repeat"),
    )


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass the rules, with the columns they came with."""
    plain = documents.toDF(*(f"c{i}" for i in range(len(documents.columns))))
    text = plain.columns[documents.columns.index("text")]
    measured = repetition_measures(plain.withColumn("text", F.col(text)), plain.columns)
    return measured.where(~base_failed() & ~repetitive()).drop("measures").toDF(*documents.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of the corpus."""
    return quality_rules(read_table(spark, data_dir, "documents"))
