"""Term weighting: training documents, vocabulary, term counts, idf, tf-idf and
the sparse document-term matrix.

Everything stays in long form (one row per document and term) until the matrix
is needed; nothing corpus-sized is collected. The vocabulary is capped, so it
is the only side ever broadcast (behind a row-count check).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conceptlens.functions.text import split_terms
from conceptlens.session import bounded_broadcast, keep

DEFAULT_VOCAB_SIZE = 200_000


def split_lines(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Cleaned lines to term arrays (single-blank split, trailing empties dropped)."""
    return lines.withColumn("terms", split_terms(text_col)).drop(text_col)


def drop_short_docs(docs: DataFrame, min_terms: int = 2) -> DataFrame:
    """Keep documents with at least ``min_terms`` elements; repeats and empty strings count."""
    return docs.where(F.size("terms") >= F.lit(min_terms))


def training_documents(lines: DataFrame, train_value: str = "train", min_terms: int = 2) -> DataFrame:
    """``(doc_id, label, terms)`` for training lines with enough terms; doc_id is line_id."""
    split = split_lines(lines.where(F.col("split") == F.lit(train_value)))
    return drop_short_docs(split.select(F.col("line_id").alias("doc_id"), "label", "terms"), min_terms)


def assign_doc_ids(corpus: DataFrame) -> DataFrame:
    """Give every row of an unkeyed corpus a unique, stable ``doc_id``.

    Ids come from ``monotonically_increasing_id`` (partition index in the high
    bits), so no shuffle is needed. They are only stable if the rows are not
    recomputed differently, so the result is cut from its lineage by the caller
    (``session.cut_lineage``) before the ids are used twice.
    """
    return corpus.select(F.monotonically_increasing_id().alias("doc_id"), *corpus.columns)


def term_totals(docs: DataFrame) -> DataFrame:
    """``(term, total_count, doc_freq)`` over all documents: how often a term occurs, and in how many of them.

    Each task adds up its own documents, so no row for each document and term is shuffled.
    """
    counted = lambda of, use, doc: F.transform(of, lambda t: F.struct(t.alias("term"), F.lit(use).alias("use"), F.lit(doc).alias("doc")))
    rows = docs.select(F.explode(F.concat(counted("terms", 1, 0), counted(F.array_distinct("terms"), 0, 1))).alias("t")).select("t.*")
    return rows.groupBy("term").agg(F.sum("use").alias("total_count"), F.sum("doc").alias("doc_freq"))


def build_vocabulary(docs: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """The ``vocab_size`` terms with the largest total count, ids by rank from 0.

    Equal counts are ordered by term (code-point order), also at the cut. The
    cut count is found from the histogram of counts (few distinct values), so
    only the candidate terms at or above it reach the final ranking, which
    holds at most ``vocab_size`` rows plus the ties at the cut. ``doc_freq``: documents with the term.
    """
    totals = keep(term_totals(docs))
    hist = totals.groupBy("total_count").agg(F.count(F.lit(1)).alias("n_terms"))
    running = hist.withColumn(
        "covered",
        F.sum("n_terms").over(
            Window.orderBy(F.desc("total_count")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    cut_row = running.where(F.col("covered") >= F.lit(vocab_size)).agg(F.max("total_count")).first()
    cut = cut_row[0] if cut_row is not None and cut_row[0] is not None else 0
    order = [F.desc("total_count"), F.asc("term")]
    top = totals.where(F.col("total_count") >= F.lit(cut)).orderBy(*order).limit(vocab_size)
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) - F.lit(1)).cast("int").alias("term_id"),
        "term",
        F.col("total_count").cast("long").alias("total_count"),
        "doc_freq",
    )


def term_counts(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(doc_id, term_id, tf)`` for vocabulary terms; other terms are ignored.

    With ``docs`` hash-partitioned by ``doc_id`` the grouping needs no shuffle.
    """
    v = bounded_broadcast(vocab.select("term", "term_id"))
    return (
        docs.select("doc_id", F.explode("terms").alias("term"))
        .join(v, "term")
        .groupBy("doc_id", "term_id")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def inverse_doc_freq(vocab: DataFrame, n_docs: int) -> DataFrame:
    """The vocabulary with ``idf`` = ln((N+1)/(df+1))."""
    return vocab.withColumn("idf", F.log((F.lit(n_docs) + F.lit(1.0)) / (F.col("doc_freq") + F.lit(1.0))))


def tfidf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """``(doc_id, term_id, tf, weight)`` with weight = tf * idf, no length normalisation."""
    w = bounded_broadcast(idf.select("term_id", "idf"))
    return tf.join(w, "term_id").select(
        "doc_id", "term_id", "tf", (F.col("tf") * F.col("idf")).alias("weight")
    )


def sparse_rows(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per document: ascending ``term_ids`` and matching ``weights``.

    Documents with no vocabulary term get two empty arrays.
    """
    rows = weights.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("term_id", "weight"))).alias("entries")
    )
    return docs.select("doc_id", "label").join(rows, "doc_id", "left").select(
        "doc_id",
        "label",
        F.coalesce(F.transform("entries", lambda e: e["term_id"]), F.array().cast("array<int>")).alias("term_ids"),
        F.coalesce(F.transform("entries", lambda e: e["weight"]), F.array().cast("array<double>")).alias("weights"),
    )
