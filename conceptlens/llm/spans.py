"""Remove long byte strings that occur earlier in a corpus, found in suffix order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptlens.llm import arrays
from conceptlens.llm.repeats import Named, bucket_count, places_of, repeated_windows
from conceptlens.llm.suffixes import difference_cover_order, equal_prefixes
from conceptlens.llm.tables import map_texts, read_table, text_bytes

LENGTH = 100
#: Bytes whose suffixes are sorted at once.
SORTED = 1 << 18
#: Low bits of a name that make room for its place, while anchors are chosen.
PLACE_BITS = 24

PASSAGES = "bucket int, anchors binary, docs binary, begins binary, sizes binary, wholes binary, content binary"
RUNS = "doc_id long, places binary"


def anchors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places, names and texts of short strings such that every string of `length` bytes holds one.

    Also returns, for every place where a string of `length` bytes begins, which of them is its
    own: the first of the least name. Equal strings hold equal ones at equal distances. The
    places of other bytes have -1.
    """
    short = length // 2
    span = length - short + 1
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    at, names = arrays.windows(arrays.LETTERS[data], owner, short)
    mine = np.full(len(data), -1)
    if len(names) < span:
        return at[:0], names[:0], owner[:0], mine
    # With its place in the low bits, a least name says where it stands; of equal names the first is least.
    bits = np.uint64(max(PLACE_BITS, len(names).bit_length()))
    keys = names >> bits << bits | np.arange(len(names), dtype=np.uint64)
    least = arrays.running(keys, span, np.minimum)
    whole = owner[at[: len(least)]] == owner[at[span - 1 :]]
    own = (least[whole] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    # The first of the least names never moves back from one string to the next.
    new = np.append(True, own[1:] != own[:-1])[: len(own)]
    mine[at[: len(least)][whole]] = np.cumsum(new) - 1
    chosen = own[new]
    places = at[chosen]
    return places, names[chosen], owner[places], mine


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2] - edges[::2]


def later_strings(names: np.ndarray, docs: np.ndarray, begins: np.ndarray, sizes: np.ndarray, wholes: np.ndarray, content: bytes, length: int):
    """Where strings begin that also begin earlier, in passages of which equal strings share the anchor.

    Yields document ids, places and how many strings begin there in a row.
    """
    text = np.frombuffer(content, np.uint8)
    at = np.cumsum(sizes) - sizes
    order = np.lexsort((begins, docs, names))
    names, docs, begins, sizes, whole, at = (x[order] for x in (names, docs, begins, sizes, wholes, at))
    # Passages that are equal as a whole need no sorting: all but the first are copies.
    first = np.zeros(len(whole), bool)
    first[np.unique(whole, return_index=True)[1]] = True
    yield docs[~first], begins[~first], sizes[~first] - length + 1
    names, docs, begins, sizes, at = (x[first] for x in (names, docs, begins, sizes, at))
    new = np.append(True, names[1:] != names[:-1]) if len(names) else np.zeros(0, bool)
    group = np.cumsum(new) - 1
    shared = np.bincount(group, minlength=1)[group] > 1 if len(group) else new
    names, docs, begins, sizes, at, group = (x[shared] for x in (names, docs, begins, sizes, at, group))
    if not len(names):
        return
    filled = np.cumsum(sizes)
    start = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    block = np.repeat(filled[start] // SORTED, np.diff(np.append(start, len(group))))
    for b in np.unique(block):
        part = block == b
        length_, from_ = sizes[part] + 1, at[part]
        # Passages stand in the order of documents and places; a zero ends each.
        rank = np.lexsort((begins[part], docs[part]))
        length_, from_, ids, places = length_[rank], from_[rank], docs[part][rank], begins[part][rank]
        base = np.cumsum(length_) - length_
        joined = text[np.minimum(arrays.ranges(from_, length_), len(text) - 1)].copy()
        letters = joined.astype(np.int64) + 2
        letters[base + length_ - 1] = 1
        owned = np.zeros(len(joined), bool)
        owned[arrays.ranges(base, length_ - length)] = True
        suffixes = difference_cover_order(letters)
        suffixes = suffixes[owned[suffixes]]
        same = equal_prefixes(np.append(joined, np.zeros(8, np.uint8)), suffixes, length)
        class_ = np.cumsum(~same) - 1
        earliest = np.minimum.reduceat(suffixes, np.flatnonzero(~same))
        later = np.zeros(len(joined), bool)
        later[suffixes] = suffixes != earliest[class_]
        begin, count = runs(later)
        passage = np.searchsorted(base, begin, "right") - 1
        yield ids[passage], places[passage] + begin - base[passage], count


def found_runs(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    """Rows of RUNS: per document, pairs of place and count."""
    docs, places, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(docs, kind="stable")
    docs, pairs = docs[order], np.stack((places, counts), 1)[order].astype(np.int32)
    edges = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.zeros(0, np.int64)
    packed = [pairs[a:b].tobytes() for a, b in zip(edges, np.append(edges[1:], len(docs)))]
    return pa.table({"doc_id": pa.array(docs[edges], pa.int64()), "places": pa.array(packed, pa.binary())})


def later_runs(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """Where strings of `length` bytes begin that also begin earlier in the corpus."""

    def name(batch: pa.RecordBatch) -> Iterator[Named]:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for row, data, starts in arrays.slices(batch.column(1)):
            places, names, owner, _ = anchors(data, starts, length)
            yield ids[row + owner], places - starts[owner], names

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What surrounds each repeated anchor: all strings of which it is the own one."""
        fields = [field.split()[0] for field in PASSAGES.split(", ")]
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, starts in arrays.slices(batch.column(1)):
                places, names, owner, mine = anchors(data, starts, length)
                rows, found = places_of(batch.column(2), slice(row, row + len(starts) - 1))
                repeated = np.isin(places, found + starts[rows])
                begins = np.flatnonzero(mine >= 0)
                begins = begins[repeated[mine[begins]]]
                own = mine[begins]
                first = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else own
                sizes = np.diff(np.append(first, len(own))) + length - 1
                begins, own = begins[first], own[first]
                wholes = arrays.span_names(arrays.LETTERS[data], begins, begins + sizes)
                to = (names[own] >> np.uint64(32)) % np.uint64(buckets)
                for b in np.unique(to):
                    k = to == b
                    content = data[arrays.ranges(begins[k], sizes[k])].tobytes()
                    docs, places_ = ids[row + owner[own[k]]], begins[k] - starts[owner[own[k]]]
                    columns = [names[own[k]], docs, places_, sizes[k].astype(np.int64), wholes[k]]
                    values = [int(b), *(x.tobytes() for x in columns), content]
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, [pa.int32()] + [pa.binary()] * 6)], fields)

    def compare(table: pa.Table) -> pa.Table:
        joined = {c: b"".join(table[c].to_pylist()) for c in table.column_names if c != "bucket"}
        docs, begins, sizes = (np.frombuffer(joined[c], np.int64) for c in ("docs", "begins", "sizes"))
        names, wholes = (np.frombuffer(joined[c], np.uint64) for c in ("anchors", "wholes"))
        return found_runs(list(later_strings(names, docs, begins, sizes, wholes, joined["content"], length)))

    near = texts.join(repeated_windows(texts, name, buckets), "doc_id")
    found = map_texts(near, passages, PASSAGES).groupBy("bucket").applyInArrow(compare, RUNS)
    return found.groupBy("doc_id").agg(F.collect_list("places").alias("places"))


def span_dedup(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte in a string of `length` bytes (16 or more) that also starts earlier in the corpus.

    Earlier means a smaller doc_id, or a smaller place in the same document; strings never cross
    documents and are judged on the input. Returns doc_id, n_bytes, n_removed, n_spans and `kept`,
    the remaining bytes. A null text counts as empty. Rows without a doc_id are left out; rows that
    repeat one lose the same places.
    """
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = later_runs(texts, length, bucket_count(text_bytes(texts)))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, parts in zip(pc.fill_null(batch.column(1).cast(pa.binary()), b""), batch.column(2)):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                pairs = np.frombuffer(b"".join(parts.as_py() or ()), np.int32).reshape(-1, 2)
                if len(pairs):
                    begin = np.minimum(pairs[:, 0], len(data))
                    gone = arrays.covered(len(data), begin, np.minimum(begin + pairs[:, 1] + length - 1, len(data)))
                    rows.append((len(data), int(gone.sum()), len(runs(gone)[0]), data[~gone].tobytes()))
                else:
                    rows.append((len(data), 0, 0, data.tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return map_texts(texts.join(found, "doc_id", "left"), remove, schema)


def corpus_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the long strings that an earlier place holds."""
    left = span_dedup(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
