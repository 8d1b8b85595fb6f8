"""Find toxic passages as maximum-scoring segments of token log-odds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptlens.llm import arrays
from conceptlens.llm.tables import map_texts, read_table, stored
from conceptlens.session import bounded_broadcast

#: Everything in ASCII but letters separates tokens.
BREAKS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: Besides each word, its first bytes are tokens, so that inflected forms count together.
STEMS = (4, 5, 6)
#: Weight of the Dirichlet prior, in documents; it is spread as the tokens are in all documents.
PRIOR = 2.0
#: Log-odds count as far as they surely exceed a margin, so that a language or topic with slightly
#: more toxic texts doesn't add up: so many standard deviations, and the margin.
SURE = 2.0
MARGIN = 1.0
#: Labelled documents to learn from, about; of more, a sample by doc_id is used.
LABELLED = 1_000_000
#: What each token without a weight takes off a segment's score.
DRIFT = 0.25
PREDICTED = 0.3
BINS = 400


def tokens(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of each word and its stems, one row per word, and the words' texts."""
    begin, end, owner = arrays.words(data, starts, BREAKS)
    letters = arrays.FOLDED[data]
    ends = [end, *(np.minimum(begin + size, end) for size in STEMS)]
    return np.stack([arrays.span_names(letters, begin, e) for e in ends], 1), owner


def token_counts(labelled: DataFrame) -> DataFrame:
    """Documents with and without the label that hold each token: token, toxic, clean."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(0).to_numpy()
            found = []
            for row, data, starts in arrays.slices(batch.column(1)):
                names, owner = tokens(data, starts)
                names, owner = arrays.distinct(names.ravel(), np.repeat(owner, names.shape[1]))
                found.append((names, marks[row + owner]))
            if found:
                names, toxic = (np.concatenate(x) for x in zip(*found))
                names, at = np.unique(names, return_inverse=True)
                counts = [np.bincount(at, toxic == k, len(names)).astype(np.int64) for k in (1, 0)]
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), *map(pa.array, counts)], ["token", "toxic", "clean"])

    counts = map_texts(labelled.select("toxic", "text"), run, "token long, toxic long, clean long")
    return counts.groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def log_odds(counts: DataFrame, n_toxic: int, n_clean: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that surely speak for the label, sorted, and their log-odds less the doubt."""
    share = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    # Half a document more keeps tokens that one side never saw from looking certain.
    seen = {side: F.col(side) + PRIOR * share + 0.5 for side in ("toxic", "clean")}
    odds = lambda side, total: F.log(seen[side] / (total + PRIOR + 1 - seen[side]))
    doubt = F.sqrt(1 / seen["toxic"] + 1 / seen["clean"])
    weight = odds("toxic", n_toxic) - odds("clean", n_clean) - SURE * doubt - MARGIN
    best = counts.where("toxic > 1").select("token", weight.alias("weight")).where("weight > 0")
    rows = best.toArrow()
    names, weights = rows["token"].to_numpy().view(np.uint64), rows["weight"].to_numpy()
    order = np.argsort(names)
    return names[order], weights[order]


def segments(places: np.ndarray, weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a text, in one pass over its weighted tokens: first, last, score.

    Tokens in between take DRIFT off each. A segment is maximal if no longer one that holds it
    scores more and none within it does. Each one found keeps the index of the last before it that
    begins at a lower total, so that no search passes the same ones twice.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, before = 0.0, -1
    for place, weight in zip(places.tolist(), weights.tolist()):
        left = total - DRIFT * (place - before - 1)
        total, before = left + weight, place
        first, low, high, j = place, left, total, len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            first, _, low, _, lower = found[j]
            del found[j:]
            j = lower
        found.append((first, place, low, high, j))
    return [(first, last, high - low) for first, last, low, high, _ in found]


def passages(texts: DataFrame, names: np.ndarray, weights: np.ndarray) -> DataFrame:
    """Replace `text` by its number of words and its segments, with first word, last word and score."""
    carried = [c for c in texts.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            sizes = np.zeros(batch.num_rows, np.int64)
            for row, data, starts in arrays.slices(batch.column(0)):
                seen, owner = tokens(data, starts)
                at = np.minimum(np.searchsorted(names, seen), max(len(names) - 1, 0))
                known = np.where(names[at] == seen, weights[at], 0).max(1) if len(names) else np.zeros(len(seen))
                first = np.searchsorted(owner, np.arange(len(starts)))
                sizes[row : row + len(starts) - 1] = np.diff(first)
                hits = np.flatnonzero(known > 0)
                edges = np.searchsorted(hits, first)
                for i in np.flatnonzero(np.diff(edges)):
                    mine = hits[edges[i] : edges[i + 1]]
                    found[row + i] = [
                        {"first": a, "last": b, "score": score} for a, b, score in segments(mine - first[i], known[mine])
                    ]
            kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))
            columns = [*batch.columns[1:], pa.array(sizes), pa.array(found, kind)]
            yield pa.RecordBatch.from_arrays(columns, [*carried, "n_words", "passages"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.select(*carried).schema)
    added = "n_words long, passages array<struct<first: bigint, last: bigint, score: double>>"
    return map_texts(texts.select("text", *carried), run, f"{schema}, {added}")


def chance_of_scores(clean: DataFrame) -> tuple[float, float]:
    """How often segments turn up in clean text, per word, and the rate at which higher ones get rarer.

    The best of many chance segments follows an extreme-value distribution with these parameters:
    n words hold a segment of score s or more about n * often * exp(-rate * s) times.
    """
    total = F.aggregate("passages", F.lit(0.0), lambda t, p: t + p["score"])
    words, count, score = clean.agg(F.sum("n_words"), F.sum(F.size("passages")), F.sum(total)).first()
    count, score = (count or 0) + 1, (score or 0) + 1
    return count / max(words or 0, count), count / score


def with_surprise(found: DataFrame, often: float, rate: float) -> DataFrame:
    """Keep the passages that chance doesn't explain, and add up by how much: `surprise`."""
    above = lambda p: rate * p["score"] - F.log(F.col("n_words") * often)
    kept = found.withColumn("passages", F.filter("passages", lambda p: above(p) > 0))
    return kept.withColumn("surprise", F.aggregate("passages", F.lit(0.0), lambda t, p: t + above(p)))


def surprise_bin() -> Column:
    return F.least(F.floor(4 * F.col("surprise")), F.lit(BINS - 1)).cast("int")


def calibration(scored: DataFrame) -> np.ndarray:
    """Probability of the label by bin of surprise, never falling, from all scored rows."""
    counts = np.zeros((BINS, 2))
    for bin_, toxic, n in scored.groupBy(surprise_bin().alias("bin")).agg(F.sum("toxic"), F.count("*")).collect():
        counts[bin_] = toxic, n
    # Neighbouring bins are joined until their shares rise; an empty bin counts for next to nothing.
    blocks: list[list[float]] = []
    overall = counts[:, 0].sum() / max(counts[:, 1].sum(), 1)
    for toxic, n in counts:
        blocks.append([toxic + 0.02 * overall, n + 0.02, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.concatenate([np.full(int(size), toxic / n) for toxic, n, size in blocks])


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: doc_id, held_out, score, predicted, passages.

    `labels` has doc_id and toxic (0 or 1; null is no label). Documents whose crc32(doc_id) leaves
    2 when divided by 4 are held out and no labels of theirs are used; of the others, those that
    leave 3 calibrate the scores and the rest give the log-odds. Null and empty texts have no
    passages and the lowest score, as all texts have if there are no labels to learn from. Every row
    is scored, also those that repeat a doc_id.
    """
    part = lambda c: F.crc32(F.col(c).cast("string")) % 4
    marks = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    marks = marks.where(part("doc_id") != 2).select(F.col("doc_id").cast("long").alias("labelled_id"), "toxic")
    parts = max(1, -(-marks.count() // LABELLED))
    marks = marks.where(F.pmod(F.xxhash64("labelled_id"), F.lit(parts)) == 0)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    labelled = texts.join(bounded_broadcast(marks), F.col("doc_id") == F.col("labelled_id")).drop("labelled_id")

    learned = labelled.where(part("doc_id") != 3)
    totals = dict(marks.where(part("labelled_id") != 3).groupBy("toxic").count().collect())
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    counts = stored(token_counts(learned))
    names, weights = log_odds(counts, max(n_toxic, 1), max(n_clean, 1))

    tried = stored(passages(labelled.where(part("doc_id") == 3), names, weights))
    often, rate = chance_of_scores(tried.where("toxic = 0"))
    chance = calibration(with_surprise(tried, often, rate))
    score = F.element_at(F.array(*(F.lit(float(x)) for x in chance)), surprise_bin() + 1)
    scored = with_surprise(passages(texts, names, weights), often, rate).withColumn("score", score)
    held_out, predicted = part("doc_id") == 2, (F.col("score") >= PREDICTED).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "passages")


def corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of the corpus, learned from its labels."""
    scored = toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.drop("passages")
