"""Cut and pack tokenised documents into sequences of fixed length, by minimum bin slack."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from conceptlens.llm.tables import map_texts, read_table, stored

CAPACITY = 4096
END_OF_TEXT = 2
#: Different words whose ids a Python worker remembers.
REMEMBERED = 150_000
#: Unicode's white space, which the vocabulary's tokenizer drops between words.
SPACE = "\t-\r \x85\xa0  -     　"
#: A character of a private area, set between words that are encoded together.
MARK = ""

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space, remembering frequent words."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.words = re.compile(f"[^{SPACE}]+")
        self.known: dict[str, bytes] = {}
        self.closing = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closing[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.mark = np.array(self.encode_ids(MARK), np.uint32)

    def encode_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers.

        A run of letters and a full stop or comma after it are encoded apart by the tokenizer too.
        """
        bodies = {w: w[:-1] if w[-1] in ".," else w for w in words}
        bodies = {w: body.lower() if body.isascii() else body for w, body in bodies.items() if body.isalpha()}
        found = self.learn_letters(list(set(bodies.values())))
        stops = {x: np.array(self.encode_ids(x), "<u4").tobytes() for x in ".,"}
        whole = {w: found[body] + stops.get(w[-1], b"") for w, body in bodies.items() if body in found}
        return whole | self.learn_marked([w for w in words if w not in whole])

    def learn_letters(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words of letters: each ends at the only id that ends a word. Words for which that fails are left out."""
        found = {}
        for i in range(0, len(words), 2000):
            part = words[i : i + 2000]
            ids = np.array(self.encode_ids(" ".join(part)), "<u4")
            ends = np.flatnonzero(self.closing[ids]) + 1
            if len(ends) == len(part):
                found.update((w, ids[a:b].tobytes()) for w, a, b in zip(part, np.append(0, ends[:-1]), ends))
        return found

    def learn_marked(self, words: list[str]) -> dict[str, bytes]:
        """Ids of any words, encoded with marks between them."""
        plain = [w for w in words if MARK not in w]
        found = {w: np.array(self.encode_ids(w), "<u4").tobytes() for w in words if MARK in w}
        for i in range(0, len(plain), 2000):
            part = plain[i : i + 2000]
            ids = np.array(self.encode_ids(f" {MARK} ".join(part)), "<u4")
            hit = np.ones(max(len(ids) - len(self.mark) + 1, 0), bool)
            for k, value in enumerate(self.mark):
                hit &= ids[k : k + len(hit)] == value
            marks = np.flatnonzero(hit)
            begins = np.concatenate(([0], marks + len(self.mark)))
            ends = np.append(marks, len(ids))
            found.update((w, ids[a:b].tobytes()) for w, a, b in zip(part, begins, ends))
        return found

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        parts = [self.words.findall(text or "") for text in texts]
        new = list({w for words in parts for w in words if w not in self.known})
        full = len(self.known) > REMEMBERED
        self.known.update(self.learn(new))
        ids = self.known.__getitem__
        yield from [b"".join(map(ids, words)) for words in parts]
        if full:
            for word in new:
                del self.known[word]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps the words it has learned from one task to the next."""
    return WordEncoder(path)


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut each document's ids into pieces of at most `capacity`: rows of PIECES.

    Every document ends with an end-of-text id, so an empty or null text has one piece of one id.
    """
    fields = [field.split()[0] for field in PIECES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            for row in range(0, batch.num_rows, 200):
                part = batch.slice(row, 200)
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    ids += end
                    for at in range(0, len(ids), 4 * capacity):
                        piece = ids[at : at + 4 * capacity]
                        rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], fields)

    return map_texts(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, PIECES)


def best_fill(counts: dict[int, int], largest: int, capacity: int) -> dict[int, int]:
    """The lengths, with `largest` among them, that fill one sequence with the least padding.

    Bit s of `sums` says that the lengths looked at so far can add up to s; the steps are kept to
    read the chosen lengths back.
    """
    sums, steps, room = 1 << largest, [], (1 << capacity + 1) - 1
    for length in sorted(counts, reverse=True):
        left, take = min(counts[length] - (length == largest), (capacity - largest) // length), 1
        while left > 0 and not sums >> capacity & 1:
            take = min(take, left)
            steps.append((length, take, sums))
            sums |= sums << length * take & room
            left, take = left - take, take * 2
        if sums >> capacity & 1:
            break
    total = sums.bit_length() - 1
    chosen = {largest: 1}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Which pieces of each length go where: length, first, last, each, sequence, offset.

    The pieces of a length are numbered from 0. Those from `first` to `last` fill sequences from
    `sequence` on, `each` to a sequence, side by side from `offset`. The plan's size depends on
    the number of different lengths only.
    """
    left, used, plan, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        fill = best_fill(left, max(left), capacity)
        times, offset = min(left[length] // n for length, n in fill.items()), 0
        for length, n in fill.items():
            plan.append((length, used[length], used[length] + n * times - 1, n, sequence, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece its sequence_id and its offset there.

    Pieces of one length are interchangeable: a plan over the counts of lengths, at most one per
    length up to `capacity`, says where the nth piece of a length goes. Numbering them needs no
    more than the pieces of one length and one of many shares at a time in a task.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "start"), F.lit(1 << 16))))
    total = pieces.count()
    shares = max(1, min(1 << 16, total // 20_000))
    pieces = pieces.withColumn("share", F.col("share") % shares)
    sizes = pieces.groupBy("length", "share").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select("length", "share", F.coalesce(before, F.lit(0)).alias("base"))
    number = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "start")) - 1
    numbered = pieces.withColumn("number", number).join(bases, ["length", "share"]).withColumn("number", F.col("number") + F.col("base"))

    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    columns = "of_length long, first long, last long, each long, sequence long, offset_there long"
    plan = F.broadcast(spark.createDataFrame(packing_plan(counts, capacity), columns))
    there = (F.col("length") == F.col("of_length")) & F.col("number").between(F.col("first"), F.col("last"))
    nth = F.col("number") - F.col("first")
    return numbered.join(plan, there).select(
        *[field.split()[0] for field in PIECES.split(", ")],
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("offset_there") + nth % F.col("each") * F.col("length")).alias("offset"),
    )


def packed_documents(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenise documents and pack them into sequences of 4096 ids: one row per piece.

    `tokenizer_path` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names. Other
    columns than doc_id and text are ignored; rows that repeat a doc_id are packed one by one. An
    empty table gives no rows.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(documents, path))


def corpus_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return packed_documents(read_table(spark, data_dir, "documents"))
