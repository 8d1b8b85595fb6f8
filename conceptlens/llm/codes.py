"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors lie in chunks of a few thousand. Within a chunk, each part is sorted along a Hilbert curve
and cut into flat blocks, which keep the box around their points and the points' sum. A codebook
entry that is farther from every place in a box than another entry can't be nearest to a point
inside. So each block is compared with a short list of entries only, and a block with a single entry
left adds its stored sum. All distances are whole numbers, so results don't depend on how the rows
are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conceptlens.llm.tables import read_table, stored
from conceptlens.llm.vectors import matrix

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Vectors that are sorted together, and points of one part in a block.
CHUNK = 8192
BLOCK = 32
#: Squares and sums of components below this fit 64 bits; larger ones are computed with Python's whole numbers.
SMALL = 2**24
LARGEST = 2**63 - 1
TOTALS = "part int, entry int, place int, n long, total decimal(38,0)"


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """The components as floor(256 * x) in `v`, all columns but the vector in `row`.

    Vectors that are null, or hold a null or non-finite component, go.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rest = F.struct(*[F.col(f"`{c}`") for c in embeddings.columns if c != "embedding"]).alias("row")
    return embeddings.where(F.col("embedding").isNotNull() & sound).select(rest, F.transform(x, lambda v: F.floor(v * SCALE)).alias("v"))


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Each point's place along a Hilbert curve through the box around all (Skilling, 2004)."""
    axes = points.astype(float).T[:62]
    bits = max(1, min(10, 62 // len(axes)))
    low = axes.min(axis=1, keepdims=True)
    x = ((axes - low) / max(1.0, float((axes - low).max())) * (2**bits - 1)).astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(x)):
            turned = (x[i] >> bit) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[i] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit) & 1
    return key


def exact(numbers: np.ndarray) -> np.ndarray:
    """The same numbers in a type in which squared distances and sums of a block stay exact."""
    return numbers if not numbers.size or -SMALL < numbers.min() and numbers.max() < SMALL else numbers.astype(object)


def in_blocks(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """One row per chunk: its rows, and for each part the points in Hilbert order with their boxes and sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                chunk = batch.slice(at, CHUNK)
                rows = pa.concat_arrays([chunk.column(0)])
                starts = np.arange(0, len(rows), BLOCK)
                columns = [[] for _ in range(5)]
                for part in np.split(matrix(chunk.column(1), width), parts, axis=1):
                    order = np.argsort(hilbert_keys(part), kind="stable")
                    points = part[order]
                    boxes = [f.reduceat(points, starts) for f in (np.minimum, np.maximum, np.add)]
                    for column, numbers in zip(columns, (order, points, *boxes)):
                        column.append(numbers.astype(np.int64).tobytes())
                found = [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)]
                yield pa.RecordBatch.from_arrays([*found, *[pa.array([c], pa.list_(pa.binary())) for c in columns]], schema.names)

    schema = T.StructType().add("rows", T.ArrayType(vectors.schema["row"].dataType))
    for name in ("order", "points", "low", "high", "sums"):
        schema = schema.add(name, T.ArrayType(T.BinaryType()))
    return vectors.select("row", "v").mapInArrow(run, schema)


def short_lists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """For each block and entry, whether the entry may be nearest to a point in the block's box.

    Each block has a likely entry, the one whose farthest point of the box is nearest. By how much
    another entry is nearer than that one changes evenly along each axis, so it is most at a corner.
    """
    farthest = (np.maximum(abs(low[:, None] - book), abs(high[:, None] - book)) ** 2).sum(axis=2)
    likely = book[farthest.argmin(axis=1)]
    apart = 2 * (book - likely[:, None])
    nearer = np.maximum(low[:, None] * apart, high[:, None] * apart).sum(axis=2)
    return nearer + (likely**2).sum(axis=1)[:, None] >= (book**2).sum(axis=1)


def parts_of(chunk: dict, books: list[np.ndarray]) -> Iterator[tuple]:
    """A chunk's parts: number, order, points, sums of blocks, codebook and the entries to compare with."""
    for k, book in enumerate(books):
        points, low, high = (exact(np.frombuffer(chunk[c][k], np.int64).reshape(-1, book.shape[1])) for c in ("points", "low", "high"))
        sums = np.frombuffer(chunk["sums"][k], np.int64).reshape(low.shape)
        if points.dtype == object:
            sums = np.add.reduceat(points, np.arange(0, len(points), BLOCK))
        yield k, np.frombuffer(chunk["order"][k], np.int64), points, sums, book, short_lists(low, high, book)


def nearest(points: np.ndarray, book: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry among those listed, the first of equals, and the squared distance."""
    apart = ((points[:, None] - book[listed]) ** 2).sum(axis=2)
    chosen = apart.argmin(axis=1)
    return listed[chosen], apart[np.arange(len(points)), chosen]


def chunks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array | None, dict]]:
    for batch in batches:
        names = batch.schema.names
        for i in range(batch.num_rows):
            rows = batch.column(0).slice(i, 1).flatten() if names[0] == "rows" else None
            yield rows, {c: batch.column(c)[i].as_py() for c in names if c != "rows"}


def totals(chunks: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Number and sum of the points that each entry is nearest to, as parts of the whole by task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(b), np.int64) for b in books]
        added = [np.zeros(b.shape, object) for b in books]
        for _, chunk in chunks_of(batches):
            for k, _, points, sums, book, lists in parts_of(chunk, books):
                for block, may in enumerate(lists):
                    inside = points[block * BLOCK : (block + 1) * BLOCK]
                    listed = np.flatnonzero(may)
                    if len(listed) == 1:
                        counts[k][listed] += len(inside)
                        added[k][listed] += sums[block].astype(object)
                        continue
                    entry, _ = nearest(inside, book, listed)
                    counts[k] += np.bincount(entry, minlength=len(book))
                    for e in np.unique(entry):
                        added[k][e] += inside[entry == e].sum(axis=0).astype(object)
        rows = [(k, e, p, int(counts[k][e]), Decimal(int(x))) for k, a in enumerate(added) for (e, p), x in np.ndenumerate(a) if counts[k][e]]
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["part", "entry", "place", "n", "total"])

    found = chunks.select("order", "points", "low", "high", "sums").mapInArrow(run, TOTALS)
    return found.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def encoded(chunks: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Each vector's row with the entries nearest to its parts and the sum of their squared distances."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in chunks_of(batches):
            codes = np.zeros((len(rows), len(books)), np.int32)
            error = np.zeros(len(rows), object)
            for k, order, points, _, book, lists in parts_of(chunk, books):
                for block, may in enumerate(lists):
                    inside = slice(block * BLOCK, (block + 1) * BLOCK)
                    codes[order[inside], k], apart = nearest(points[inside], book, np.flatnonzero(may))
                    error[order[inside]] += apart.astype(object)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(books), pa.int32()), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([rows, flat, pa.array([min(e, LARGEST) for e in error], pa.int64())], ["row", "code", "error"])

    schema = T.StructType().add("row", chunks.schema["rows"].dataType.elementType)
    return chunks.mapInArrow(run, schema.add("code", T.ArrayType(T.IntegerType())).add("error", T.LongType()))


def compress(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebook of each part.

    Vectors are cut into `parts` equal parts. The codebooks start as the parts of the `entries`
    vectors of smallest vec_id. In each round every part goes to its nearest entry (ties: the first),
    and each entry moves to the rounded-down mean of its parts; entries without parts stay.

    Returns `row` (all columns but the vector), `code` (an entry's number for each part) and `error`
    (the squared distances' sum; beyond 64 bits the largest number). Vectors that are null, or hold a
    null or non-finite component, go. Shorter vectors count as filled up with zeros. Repeated rows
    each count and each get their code; rows without a vec_id come last. An empty table gives no
    codes and empty codebooks.
    """
    vectors = whole_vectors(embeddings)
    longest = vectors.agg(F.max(F.size("v"))).first()[0] or 0
    width = max(1, -(-longest // parts)) * parts
    first = vectors.orderBy(F.asc_nulls_last("row.vec_id"), "v").limit(entries).select("v").toArrow()["v"].combine_chunks()
    books = [exact(b) for b in np.split(matrix(first, width), parts, axis=1)]
    chunks = stored(in_blocks(vectors, parts, width))
    for _ in range(rounds):
        moved = [b.astype(object) for b in books]
        for r in totals(chunks, books).collect():  # one row per component of an entry
            moved[r["part"]][r["entry"], r["place"]] = int(r["total"]) // r["n"]
        books = [exact(b.astype(np.int64)) for b in moved]
    return encoded(chunks, books), books


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each vector and of all vectors of its label."""
    codes, books = compress(read_table(spark, data_dir, "embeddings"))
    listed = ",".join(str(int(x)) for book in books for x in book.ravel())
    digits = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    codes = stored(codes.select("row.vec_id", "row.label", digits.alias("code"), "error"))
    total = F.sum(F.col("error").cast("decimal(38,0)"))
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.least(total, F.lit(LARGEST)).cast("long").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256")
    )
