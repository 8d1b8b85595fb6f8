"""Find named windows that occur more than once in a corpus.

Tasks send the names of their windows to buckets by content. Each task first settles what repeats
among its own texts, so that however often a window occurs, its bucket hears of it at most once
from each task. Only whole arrays travel, one row for each task and bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conceptlens.llm.tables import map_texts

#: Text bytes whose windows meet in one bucket, on average.
BUCKET_BYTES = 12 << 20
#: Windows that a task gathers before it sends them on.
GATHERED = 1 << 18

SENT = "bucket int, names binary, docs binary, counts binary, places binary, known binary"
FOUND = "doc_id long, places binary, names binary"

Named = tuple[np.ndarray, np.ndarray, np.ndarray]


def bucket_count(total_bytes: int) -> int:
    return max(24, -(-total_bytes // BUCKET_BYTES))


def packed(docs: np.ndarray, places: np.ndarray) -> list[bytes]:
    """Document ids, how many places each has, and the places; equal ids must be neighbours."""
    first = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(docs)))
    return [docs[first].tobytes(), counts.astype(np.int32).tobytes(), places.astype(np.int32).tobytes()]


def unpacked(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def send(docs: np.ndarray, places: np.ndarray, names: np.ndarray, buckets: int, named: bool) -> pa.RecordBatch:
    """Rows of SENT: what is known to repeat goes out as found, the rest as questions by bucket."""
    order = np.argsort(names)
    same = names[order][1:] == names[order][:-1]
    repeated = np.zeros(len(names), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    known = np.unique(names[repeated])
    to_known = (known >> np.uint64(32)) % np.uint64(buckets)
    to = ((names >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    rows = []
    if repeated.any():
        told = names[repeated].tobytes() if named else b""
        rows.append((int(docs[repeated][0] % buckets), told, *packed(docs[repeated], places[repeated]), None))
    docs, places, names, to = (x[~repeated] for x in (docs, places, names, to))
    order = np.argsort(to, kind="stable")
    docs, places, names = docs[order], places[order], names[order]
    edges = np.searchsorted(to[order], np.arange(buckets + 1))
    known = known[np.argsort(to_known, kind="stable")]
    known_edges = np.searchsorted(np.sort(to_known), np.arange(buckets + 1))
    for b in range(buckets):
        part, told = slice(edges[b], edges[b + 1]), known[known_edges[b] : known_edges[b + 1]]
        if part.start < part.stop or len(told):
            rows.append((b, names[part].tobytes(), *packed(docs[part], places[part]), told.tobytes()))
    fields = [field.split()[0] for field in SENT.split(", ")]
    kinds = [pa.int32()] + [pa.binary()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], fields)


def answer(table: pa.Table, named: bool) -> pa.Table:
    """Rows of FOUND for the windows of one bucket that occur more than once."""
    settled = pc.is_null(table["known"])
    given, asks = table.filter(settled), table.filter(pc.invert(settled))
    names, known = unpacked(asks, "names", np.uint64), np.unique(unpacked(asks, "known", np.uint64))
    repeated = np.isin(names, known)
    order = np.argsort(names)
    same = names[order][1:] == names[order][:-1]
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    parts = []
    for rows, chosen in ((asks, repeated), (given, slice(None))):
        owners = np.repeat(unpacked(rows, "docs", np.int64), unpacked(rows, "counts", np.int32))
        parts.append((owners[chosen], unpacked(rows, "places", np.int32)[chosen], unpacked(rows, "names", np.uint64)[chosen]))
    docs, places, names = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(docs, kind="stable")
    docs, places = docs[order], places[order]
    names = names[order] if named else names
    edges = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.zeros(0, np.int64)
    spans = [slice(a, b) for a, b in zip(edges, np.append(edges[1:], len(docs)))]
    binary = lambda values: pa.array([values[x].tobytes() if named or values is places else b"" for x in spans], pa.binary())
    return pa.table({"doc_id": pa.array(docs[edges]), "places": binary(places), "names": binary(names)})


def repeated_names(
    texts: DataFrame, name: Callable[[pa.RecordBatch], Iterator[Named]], buckets: int, named: bool = True
) -> DataFrame:
    """Rows of FOUND, several for a document: its windows that occur more than once, as packed arrays.

    `name` yields document ids, places and names of the windows of a batch, document by document.
    The names come back only if `named`.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in name(batch):
                held.append(part)
                size += len(part[2])
                if size >= GATHERED:
                    yield send(*(np.concatenate(x) for x in zip(*held)), buckets, named)
                    held, size = [], 0
        if size:
            yield send(*(np.concatenate(x) for x in zip(*held)), buckets, named)

    return map_texts(texts, ask, SENT).groupBy("bucket").applyInArrow(lambda table: answer(table, named), FOUND)


def repeated_windows(texts: DataFrame, name: Callable[[pa.RecordBatch], Iterator[Named]], buckets: int) -> DataFrame:
    """One row per document that has repeated windows: doc_id and `places`, a list of packed int32 arrays."""
    found = repeated_names(texts, name, buckets, named=False)
    return found.groupBy("doc_id").agg(F.collect_list("places").alias("places"))


def places_of(lists: pa.Array, rows: slice) -> tuple[np.ndarray, np.ndarray]:
    """Row index and place of everything found in some rows of a `places` column."""
    rows_, places = [], []
    for i, parts in enumerate(lists[rows].to_pylist()):
        if parts:
            here = np.frombuffer(b"".join(parts), np.int32)
            rows_.append(np.full(len(here), i))
            places.append(here)
    if not rows_:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(rows_), np.concatenate(places).astype(np.int64)
