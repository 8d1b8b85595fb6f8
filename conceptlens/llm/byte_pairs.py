"""Byte-level BPE: encode texts by merge ranks, many pieces at a time, and decode ids."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptlens.llm.tables import map_texts, read_table

#: Splits a text into the pieces that are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "\t-\r \x85\xa0  -     　"
#: No piece reaches from the end of a word over the white space that follows, so texts fall into these parts.
PARTS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
REMEMBERED = 150_000
NONE = np.int32(2**31 - 1)
#: Pieces are padded to the next of these lengths, then to powers of two.
LENGTHS = [2, 3, 4, 5, 6, 7, 8, 10, 12, 16, 24, 32]
LONG = 256
SHORT = [next(x for x in LENGTHS if x >= n) for n in range(33)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks, one base64 string and number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PairTable:
    """Hash table from two neighbouring ids to the id that they merge into."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        keys, values = (np.array(x) for x in zip(*pairs)) if pairs else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        self.probes = 0
        while len(keys):
            slots = self.slot(keys, self.probes)
            free = np.flatnonzero(self.keys[slots] == -1)
            slots_free, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots_free], self.values[slots_free] = keys[placed], values[placed]
            keys, values = np.delete(keys, placed), np.delete(values, placed)
            self.probes += 1

    def slot(self, keys: np.ndarray, probe: int) -> np.ndarray:
        hashed = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)
        return (hashed.astype(np.int64) + probe) & ((1 << self.bits) - 1)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id, which is also its rank, or NONE."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        found = np.full(keys.shape, NONE, np.int32)
        for probe in range(self.probes):
            slots = self.slot(keys, probe)
            hit = self.keys[slots] == keys
            found[hit] = self.values[slots[hit]]
        return found


class ByteEncoder:
    """Encodes texts, remembering the ids of frequent parts."""

    def __init__(self, path: str) -> None:
        self.ranks = read_ranks(path)
        self.pairs = PairTable(self.ranks)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.split = regex.compile(PATTERN)
        self.known: dict[str, bytes] = {}

    def merge(self, ids: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
        """Final ids of each row of a matrix, of which row i begins with size[i] ids.

        Each round merges the leftmost pair of least rank in every row and closes the gap.
        """
        result: list[np.ndarray] = [None] * len(ids)
        rows, ids = np.arange(len(ids)), ids.copy()
        ranks = self.pairs.merged(ids[:, :-1], ids[:, 1:])
        ranks[np.arange(ranks.shape[1]) >= size[:, None] - 1] = NONE
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE)
            done = best == NONE
            if done.any():
                for row, values, n in zip(rows[done], ids[done], size[done]):
                    result[row] = values[:n]
                rows, ids, ranks, size, at, best = (x[~done] for x in (rows, ids, ranks, size, at, best))
                if not len(rows):
                    break
            every, width = np.arange(len(rows)), ids.shape[1]
            ids[every, at] = best
            keep = np.ones(ids.shape, bool)
            keep[every, at + 1] = False
            ids = ids[keep].reshape(len(rows), width - 1)
            ranks = ranks[keep[:, 1:]].reshape(len(rows), width - 2)
            size = size - 1
            for side in (at - 1, at):
                near = np.flatnonzero((side >= 0) & (side + 1 < size))
                ranks[near, side[near]] = self.pairs.merged(ids[near, side[near]], ids[near, side[near] + 1])
            last = np.flatnonzero((at + 1 >= size) & (at < width - 2))
            ranks[last, at[last]] = NONE
        return result

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """The same for one long piece, taking as many rounds at once as merge one kind of pair.

        That is allowed up to the first merge that makes a new pair of no higher rank.
        """
        while len(ids) > 1:
            ranks = self.pairs.merged(ids[:-1], ids[1:])
            best = ranks.min()
            if best == NONE:
                break
            at = np.flatnonzero(ranks == best)
            run = np.flatnonzero(np.append(True, np.diff(at) > 1))
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            padded = np.concatenate(([-1, -1], ids, [-1]))
            before = np.where(np.isin(at - 2, at), best, padded[at + 1])
            new = np.full(len(at), best)
            early = np.minimum(self.pairs.merged(before, new), self.pairs.merged(new, padded[at + 4])) <= best
            at = at[: early.argmax() + 1] if early.any() else at
            ids = ids.copy()
            ids[at] = best
            ids = np.delete(ids, at + 1)
        return ids

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        found: list[bytes] = [b""] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                found[i] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > LONG:
                found[i] = self.merge_long(self.single[np.frombuffer(piece, np.uint8)]).tobytes()
            else:
                n = len(piece)
                buckets.setdefault(SHORT[n] if n < len(SHORT) else 1 << (n - 1).bit_length(), []).append(i)
        for length, members in buckets.items():
            step = max(1, (1 << 18) // length)
            for at in range(0, len(members), step):
                part = members[at : at + step]
                padded = np.frombuffer(b"".join(pieces[i].ljust(length, b"\0") for i in part), np.uint8).reshape(-1, length)
                size = np.fromiter((len(pieces[i]) for i in part), np.int64, len(part))
                for i, ids in zip(part, self.merge(self.single[padded], size)):
                    found[i] = ids.tobytes()
        return found

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        parts = [PARTS.findall(text or "") for text in texts]
        new = {p for text in parts for p in text if p not in self.known}
        # Most parts are a blank and letters, which is one piece.
        split = {p: [p] if p[0] == " " and p[1:].isalpha() else self.split.findall(p) for p in new}
        pieces = list({x for xs in split.values() for x in xs})
        pieces = dict(zip(pieces, self.encode_pieces([x.encode() for x in pieces])))
        full = len(self.known) > REMEMBERED
        self.known.update((p, b"".join(map(pieces.__getitem__, xs))) for p, xs in split.items())
        ids = self.known.__getitem__
        yield from [b"".join(map(ids, text)) for text in parts]
        if full:
            for part in new:
                del self.known[part]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Each document's ids, as little-endian unsigned 32-bit integers, and the bytes they decode to.

    Returns doc_id, n_tokens, ids and decoded. Other columns than doc_id and text are ignored; a null text
    counts as empty and has no ids. Special tokens in a text are ordinary text.
    """
    return _encoded(documents, ranks_path, lambda x: x, "binary")


def _encoded(documents: DataFrame, ranks_path: str, shape: type, kind: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(ranks_path)
        for batch in batches:
            for row in range(0, batch.num_rows, 200):
                part = batch.slice(row, 200)
                ids = list(encoder.encode(part.column(1).to_pylist()))
                columns = [[len(x) // 4 for x in ids], [shape(x) for x in ids], [shape(encoder.decode(x)) for x in ids]]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns)], ["doc_id", "n_tokens", "ids", "decoded"])

    schema = f"doc_id long, n_tokens long, ids {kind}, decoded {kind}"
    return map_texts(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, schema)


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids, and of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    digests = _encoded(read_table(spark, data_dir, "documents"), path, lambda x: hashlib.sha256(x).hexdigest(), "string")
    return digests.toDF("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
