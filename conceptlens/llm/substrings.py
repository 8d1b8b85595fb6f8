"""Remove passages that occur more than once in a corpus, by level-wise doubling of windows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptlens.llm import arrays
from conceptlens.llm.repeats import Named, bucket_count, places_of, repeated_windows
from conceptlens.llm.tables import map_texts, read_table, text_bytes, with_plain_names

WINDOW_WORDS = 35
#: No level has shorter windows: those repeat by chance in ordinary prose.
SHORTEST = 16


def levels(length: int) -> list[int]:
    """Window lengths, each at most twice the one before, that end at `length`."""
    found = [length]
    while found[0] >= 2 * SHORTEST:
        found.insert(0, -(-found[0] // 2))
    return found


def repeated_passages(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """Where windows of `length` words begin that also occur elsewhere: doc_id, places.

    `texts` has doc_id first and text second. The first level names a sample of the short windows
    such that every window of the next level holds one, the same in all of its copies. Each later
    level names only windows that hold a survivor of the level before.
    """
    steps = levels(length)
    found = None
    for step, size in enumerate(steps):
        span = steps[step + 1] - size + 1 if step + 1 < len(steps) else 1
        before = steps[step - 1] if step else 0

        def name(batch: pa.RecordBatch, size=size, span=span, before=before) -> Iterator[Named]:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, starts in arrays.slices(batch.column(1)):
                begin, end, owner = arrays.words(data, starts)
                at, names = arrays.windows(arrays.span_names(arrays.LETTERS[data], begin, end), owner, size)
                chosen = arrays.sampled(names, owner[at], span) if span > 1 else np.ones(len(at), bool)
                first = np.searchsorted(owner, np.arange(len(starts)))
                if before:
                    rows, places = places_of(batch.column(batch.num_columns - 1), slice(row, row + len(starts) - 1))
                    places = places + first[rows]
                    low = np.maximum(places - (size - before), first[rows])
                    near = arrays.covered(len(begin) + 1, np.minimum(low, len(begin)), np.minimum(places + 1, len(begin)))
                    chosen &= near[at]
                at, names = at[chosen], names[chosen]
                yield ids[row + owner[at]], at - first[owner[at]], names

        source = texts if found is None else texts.join(found, "doc_id")
        found = repeated_windows(source, name, buckets)
    return found


def substring_dedup(documents: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word that lies in a window of `length` words which also starts anywhere else.

    Windows never cross documents and are judged on the input. Returns the columns of `documents`
    with `kept_text` (the other words, joined by one blank), `n_words` and `n_removed` appended;
    columns that already have these names are replaced. A null text counts as empty. Rows without
    a doc_id are left out. Rows that repeat a doc_id count as copies of each other.
    """
    carried = [c for c in documents.columns if c not in ("doc_id", "text", "kept_text", "n_words", "n_removed", "places")]
    texts = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *(F.col(f"`{c}`") for c in carried)
    )
    found = repeated_passages(texts, length, bucket_count(text_bytes(documents)))
    names = [*texts.columns, "kept_text", "n_words", "n_removed"]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, starts in arrays.slices(batch.column(1)):
                n = len(starts) - 1
                begin, end, owner = arrays.words(data, starts)
                first = np.searchsorted(owner, np.arange(n + 1))
                rows, places = places_of(batch.column(batch.num_columns - 1), slice(row, row + n))
                low = np.minimum(places + first[rows], first[rows + 1])
                gone = arrays.covered(len(begin), low, np.minimum(low + length, first[rows + 1]))
                touched = np.bincount(owner[gone], minlength=n)
                kept = []
                for i in range(n):
                    raw = data[starts[i] : starts[i + 1]].tobytes().split()
                    if touched[i]:
                        raw = [raw[k] for k in np.flatnonzero(~gone[first[i] : first[i + 1]])]
                    kept.append(b" ".join(raw))
                columns = batch.slice(row, n).columns[:-1]
                extra = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(np.diff(first)), pa.array(touched)]
                yield pa.RecordBatch.from_arrays([*columns, *extra], names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema)
    marked = texts.join(found, "doc_id", "left")
    return map_texts(marked, remove, f"{schema}, kept_text string, n_words long, n_removed long")


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """The documents with their repeated passages taken out, as long as words are left.

    Documents that lose nothing keep their text as it is, line breaks included, and so do rows
    without a doc_id. Other columns are kept, whatever their names; `n_chars`, if there is one, is the
    length of what is left.
    """
    plain = with_plain_names(documents)
    cleaned = substring_dedup(plain)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    left = cleaned.where("n_removed < n_words or n_words = 0").withColumn("text", text)
    if "n_chars" in documents.columns:
        left = left.withColumn(plain.columns[documents.columns.index("n_chars")], F.length("text").cast("long"))
    return left.select(*plain.columns).unionByName(plain.where("doc_id is null")).toDF(*documents.columns)


def corpus_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that repeat anywhere in the corpus."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = substring_dedup(documents)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
