"""Remove lines that nearly repeat an earlier line of the corpus, found by MinHash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptlens.llm import arrays
from conceptlens.llm.links import linked_components, similar_members, similar_pairs
from conceptlens.llm.repeats import Named, bucket_count, repeated_names
from conceptlens.llm.tables import map_texts, read_table, stored, text_bytes, with_plain_names
from conceptlens.session import bounded_broadcast

#: Shorter lines have too few shingles to tell near copies, and count as alike only if they are equal.
MIN_CHARS = 30
#: Letters and digits. Short lines without any (brackets, list marks, rules) have no words and stay.
WORDED = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
SHINGLE_CHARS = 7
PERCENT = 80
#: Lines that are alike in 80 % of their shingles share a band with a chance of 99.5 %.
BANDS = 10
ROWS = 4

_draw = np.random.default_rng(7)
FACTORS = _draw.integers(0, 2**31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)


def leading(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text begin a character."""
    return data & 0xC0 != 0x80


def line_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end (without the line feed) of each line, its text, and its number in that text."""
    feeds = np.flatnonzero(data == 10)
    begin = np.sort(np.concatenate((starts[:-1], feeds + 1)))
    owner = np.concatenate((np.arange(len(starts) - 1), np.searchsorted(starts, feeds, "right") - 1))
    owner.sort()
    end = np.append(begin[1:], len(data))
    last = np.append(owner[1:] != owner[:-1], True) if len(owner) else np.zeros(0, bool)
    end = np.where(last, starts[1:][owner], end - 1)
    # A text that begins where a line feed ends the text before sorts behind that text's last line.
    first = np.searchsorted(owner, np.arange(len(starts)))
    return begin, end, owner, np.arange(len(owner)) - first[owner]


def named_lines(data: np.ndarray, starts: np.ndarray, short: bool) -> tuple[np.ndarray, ...]:
    """Names, begins, ends, texts and numbers of the long lines, and of `short` ones that have words."""
    begin, end, owner, number = line_spans(data, starts)
    size = np.concatenate(([0], np.cumsum(leading(data))))
    chosen = size[end] - size[begin] >= MIN_CHARS
    if short:
        worded = np.concatenate(([0], np.cumsum(WORDED[data])))
        chosen |= worded[end] > worded[begin]
    begin, end, owner, number = (x[chosen] for x in (begin, end, owner, number))
    return arrays.span_names(arrays.LETTERS[data], begin, end), begin, end, owner, number


def shingles(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names and owners of the runs of seven characters in each span, in order."""
    characters = np.append(np.flatnonzero(leading(data)), len(data))
    first, last = np.searchsorted(characters, begin), np.searchsorted(characters, end)
    count = np.maximum(last - first - SHINGLE_CHARS + 1, 0)
    at = arrays.ranges(first, count)
    names = arrays.step_names(arrays.LETTERS[data], characters, SHINGLE_CHARS)[at]
    return names, np.repeat(np.arange(len(begin)), count)


def band_keys(names: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The keys of each of n lines, one column per band."""
    first = np.searchsorted(owner, np.arange(n))
    values = (names >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((n, BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(n, band + 1, np.uint64)
        for factor in FACTORS[band * ROWS : (band + 1) * ROWS]:
            key = arrays.mix(key + np.minimum.reduceat(values * factor, first))
        keys[:, band] = key
    return keys


def bands(batch: pa.RecordBatch) -> Iterator[Named]:
    """Line names as ids, and their band keys, each different line of a slice once."""
    for _, data, starts in arrays.slices(batch.column(1)):
        names, begin, end, _, _ = named_lines(data, starts, False)
        names, at = np.unique(names, return_index=True)
        if len(at):
            begin, order = np.sort(begin[at]), np.argsort(begin[at])
            keys = band_keys(*shingles(data, begin, end[at][order]), len(at))
            ids = np.repeat(names[order].view(np.int64), BANDS)
            yield ids, np.tile(np.arange(BANDS, dtype=np.int32), len(at)), keys.ravel()


def line_table(texts: DataFrame, with_text: bool) -> DataFrame:
    """Lines as ids by content, with the text of the long ones, or with document and number of all that have words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, starts in arrays.slices(batch.column(1)):
                names, begin, end, owner, number = named_lines(data, starts, not with_text)
                if with_text:
                    names, at = np.unique(names, return_index=True)
                    begin, size = begin[at], (end - begin)[at]
                    ends = np.append(0, np.cumsum(size)).astype(np.int32)
                    raw = data[arrays.ranges(begin, size)]
                    lines = pa.StringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(raw))
                    yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), lines], ["id", "text"])
                else:
                    docs = batch.column(0).slice(row, len(starts) - 1).take(pa.array(owner))
                    columns = [pa.array(names.view(np.int64)), docs, pa.array(number.astype(np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "doc_id", "number"])

    return map_texts(texts, run, "id long, text string" if with_text else "id long, doc_id long, number int")


def whole_shingles(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return shingles(data, starts[:-1], starts[1:])


def line_groups(texts: DataFrame) -> DataFrame:
    """Lines that are alike, as ids of their content with the smallest id of their component."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.frombuffer(x, np.int64) for x in batch.column(2).to_pylist()]
            ids = np.repeat(batch.column(0).to_numpy(), [len(x) for x in keys])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(ids)], ["key", "id"])

    entries = repeated_names(texts, bands, bucket_count(text_bytes(texts))).mapInArrow(rows, "key long, id long")
    entries = stored(entries.distinct())
    ids = bounded_broadcast(entries.select("id").distinct())
    found = stored(line_table(texts, True).join(ids, "id", "left_semi").dropDuplicates(["id"]))

    by_id = lambda ids: found
    similar = lambda pairs: similar_pairs(pairs, by_id, whole_shingles, PERCENT)
    among = lambda members: similar_members(members, by_id, whole_shingles, PERCENT)
    return linked_components(entries, lambda x, y: F.lit(True), similar, among)


def line_dedup(documents: DataFrame) -> DataFrame:
    """Keep one line of each group of lines that are alike: the first, by doc_id and line.

    Lines are alike if they share 80 % of their seven-character shingles with each other or with
    lines that link them; lines of fewer than 30 characters if they are equal, and without letters
    and digits those stay. Returns the columns of `documents` with `kept_text`, `n_lines` and `n_removed` appended; columns that already have
    these names are replaced. A null text counts as empty: one line, which stays. Rows without a
    doc_id are left out; rows that repeat one lose the same lines.
    """
    own = ("doc_id", "text", "kept_text", "n_lines", "n_removed", "numbers")
    carried = [c for c in documents.columns if c not in own]
    texts = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *(F.col(f"`{c}`") for c in carried)
    )
    plain = texts.select("doc_id", "text")
    grouped = line_table(plain, False).join(line_groups(plain), "id", "left")
    grouped = stored(grouped.select(F.coalesce("component", "id").alias("line"), "doc_id", "number"))
    kept = grouped.groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.count("*").alias("n"))
    gone = grouped.join(kept.where("n > 1"), "line").where(F.struct("doc_id", "number") > F.col("first"))
    gone = gone.groupBy("doc_id").agg(F.collect_set("number").alias("numbers"))
    names = [*texts.columns, "kept_text", "n_lines", "n_removed"]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, lines, removed = [], [], []
            for text, numbers in zip(batch.column(1).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                parts = (text or "").split("\n")
                out = set(numbers or ())
                kept.append("\n".join(x for i, x in enumerate(parts) if i not in out) if out else text or "")
                lines.append(len(parts))
                removed.append(len(out))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, (kept, lines, removed))], names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema)
    marked = texts.join(bounded_broadcast(gone, 300_000), "doc_id", "left")
    return map_texts(marked, remove, f"{schema}, kept_text string, n_lines long, n_removed long")


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without lines that nearly repeat an earlier one, as long as text is left.

    Rows without a doc_id stay as they are. Other columns are kept, whatever their names; `n_chars`,
    if there is one, is the length of what is left.
    """
    plain = with_plain_names(documents)
    cleaned = line_dedup(plain)
    left = cleaned.where((F.col("n_removed") == 0) | F.col("kept_text").rlike(r"[^\x20\x09-\x0D]")).withColumn("text", F.col("kept_text"))
    if "n_chars" in documents.columns:
        left = left.withColumn(plain.columns[documents.columns.index("n_chars")], F.length("text").cast("long"))
    return left.select(*plain.columns).unionByName(plain.where("doc_id is null")).toDF(*documents.columns)


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document when one line of each group of alike lines stays."""
    cleaned = line_dedup(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "kept_text")
