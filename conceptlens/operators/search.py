"""Searches against a fitted model: query vectors, fold-in, concept leaders, and the
term, document and free-text similarity searches.

All searches take a DataFrame of requests and answer them in one batch through
``similarity.top_n_join``; none runs a job per request.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conceptlens.operators import latent
from conceptlens.operators.similarity import top_n_join
from conceptlens.plans.model import LsaModel
from conceptlens.session import bounded_broadcast

SCORE_DECIMALS = 9


def query_vectors(requests: DataFrame, vocabulary: DataFrame, key: str, words_col: str = "words", binary: bool = False) -> DataFrame:
    """``(key, term_id, weight)``: each known word occurrence adds its term's idf.

    With ``binary=True`` a term counts once however often it occurs. Requests
    with no known word have no rows.
    """
    vocab = bounded_broadcast(vocabulary.select("term", "term_id", "idf"))
    occ = requests.select(key, F.explode(words_col).alias("term")).join(vocab, "term")
    if binary:
        return occ.groupBy(key, "term_id").agg(F.first("idf").alias("weight"))
    return occ.groupBy(key, "term_id").agg(F.sum("idf").alias("weight"))


def fold_in(qvecs: DataFrame, model: LsaModel, key: str) -> DataFrame:
    """``(key, qvec)`` with qvec = V^T q over the model's concepts."""
    v = bounded_broadcast(model.term_vectors.select("term_id", "vec"))
    return (
        qvecs.join(v, "term_id")
        .groupBy(key)
        .agg(latent.unrolled_weighted_sum("weight", "vec", model.k).alias("qvec"))
    )


def fold_in_terms(requests: DataFrame, model: LsaModel, key: str, words_col: str) -> DataFrame:
    """Terms to folded-in concept vectors in one pass (idf per known occurrence).

    A vector is a sum over the request's words. So each task adds up its own, and no row for each word is shuffled.
    """
    weighted = model.term_vectors.select("term_id", "term", "vec").join(model.vocabulary.select("term_id", "idf"), "term_id")
    words = requests.select(key, F.explode(words_col).alias("term")).join(bounded_broadcast(weighted.drop("term_id")), "term")
    return words.groupBy(key).agg(latent.unrolled_weighted_sum("idf", "vec", model.k).alias("qvec"))


def fold_in_rows(requests: DataFrame, model: LsaModel, words_col: str) -> DataFrame:
    """``qvec`` instead of ``words_col``, null without a known word. Each row is a request of its own, so nothing is shuffled."""
    return latent.added_vectors(requests, words_col, *model.weighted_terms)


def _top_by_value(exploded: DataFrame, part: str, key: str, n: int) -> DataFrame:
    w = Window.partitionBy(part).orderBy(F.desc(F.round("value", SCORE_DECIMALS)), F.asc(key))
    return exploded.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(n))


def top_terms_per_concept(model: LsaModel, n: int = 10) -> DataFrame:
    """Per concept, the n terms with the largest signed V entry.

    ``row_number <= literal`` lets Spark limit each partition before the shuffle
    by concept (a partial window group limit), so at most n rows per concept and
    partition move.
    """
    exploded = model.term_concepts()
    ranked = _top_by_value(exploded, "concept", "term_id", n)
    return ranked.select("concept", F.col("rank").cast("int"), "term_id", "term", "value")


def top_docs_per_concept(model: LsaModel, n: int = 10) -> DataFrame:
    """Per concept, the n training documents with the largest signed U entry."""
    exploded = model.left_vectors().select(
        "doc_id", "label", F.posexplode("vec").alias("concept", "value")
    ).withColumn("concept", F.col("concept").cast("int"))
    ranked = _top_by_value(exploded, "concept", "doc_id", n)
    return ranked.select("concept", F.col("rank").cast("int"), "doc_id", "label", "value")


def concept_summary(model: LsaModel, n: int = 10, topic: str = "sara") -> DataFrame:
    """Per concept: sigma, its leading terms and documents in rank order, and the
    share of those documents carrying ``topic``."""
    terms = top_terms_per_concept(model, n).groupBy("concept").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "term"))), lambda s: s["term"]).alias("top_terms")
    )
    docs = top_docs_per_concept(model, n).groupBy("concept").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "doc_id"))), lambda s: s["doc_id"]).alias("top_docs"),
        F.avg(F.when(F.col("label") == F.lit(topic), 1.0).otherwise(0.0)).alias("sara_share"),
    )
    return (
        model.sigma_frame()
        .join(terms, "concept", "left")
        .join(docs, "concept", "left")
        .select("concept", "sigma", "top_terms", "top_docs", "sara_share")
    )


def top_docs_for_query(
    model: LsaModel,
    requests: DataFrame,
    key: str,
    words_col: str = "words",
    metric: str = "dot",
    ks: list[int] | None = None,
    binary: bool = False,
    summary: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Free-text search: ``(key, k, rank, doc_id, label, score)``.

    ``requests`` holds ``key``, an array of words and ``n``. The query is folded
    in as V^T q and scored against U S by plain dot product (``metric="dot"``)
    or cosine. ``ks`` lists the concept counts to score with (default: all).
    ``summary``: see ``top_n_join``; each row is then a request of its own.
    """
    if summary is not None and not binary and model.k:
        queries = fold_in_rows(requests.select(key, "n", words_col), model, words_col)
    elif binary:
        qv = fold_in(query_vectors(requests, model.vocabulary, key, words_col, binary), model, key)
        queries = qv.join(requests.select(key, "n"), key)
    else:
        queries = fold_in_terms(requests, model, key, words_col).join(requests.select(key, "n"), key)
    ks = [model.k_for(k) for k in (ks or [model.k])]
    return top_n_join(
        queries, model.doc_vectors, query_key=key, item_key="doc_id", ks=[k for k in ks if k > 0],
        metric=metric, carry=("label",), summary=summary,
    )


def top_docs_for_term(model: LsaModel, requests: DataFrame, key: str, term_col: str = "term") -> DataFrame:
    """Rank-k estimate of a term's weight in each document: U S · V[t]."""
    queries = requests.join(
        bounded_broadcast(model.term_vectors.select(F.col("term").alias(term_col), F.col("vec").alias("qvec"))),
        term_col,
    ).select(key, "qvec", "n")
    return top_n_join(
        queries, model.doc_vectors, query_key=key, item_key="doc_id", ks=[model.k], carry=("label",)
    )


def top_terms_for_term(model: LsaModel, requests: DataFrame, key: str, term_col: str = "term") -> DataFrame:
    """Cosine between the normalised V S rows of the request term and every term."""
    normed = model.normalized_terms().persist()
    queries = requests.join(
        bounded_broadcast(normed.select(F.col("term").alias(term_col), F.col("vec").alias("qvec"))),
        term_col,
    ).select(key, "qvec", "n")
    return top_n_join(
        queries, normed, query_key=key, item_key="term_id", ks=[model.k], carry=("term",)
    )


def top_docs_for_doc(model: LsaModel, requests: DataFrame, key: str, doc_col: str = "doc_ref", summary: Callable[[Column], Column] | None = None, metric: str = "dot") -> DataFrame:
    """Cosine between the normalised U S rows of the named document and every document.

    Their dot product is the cosine. For very many requests, ``metric="cosine"`` gives the same without a
    first look at the longest vectors, as all are equally long. ``summary``: see ``top_n_join``.
    """
    normed = model.normalized_docs().persist()
    queries = requests.join(
        normed.select(F.col("doc_id").alias(doc_col), F.col("vec").alias("qvec")), doc_col
    ).select(key, "qvec", "n")
    return top_n_join(
        queries, normed, query_key=key, item_key="doc_id", ks=[model.k], metric=metric, carry=("label",), summary=summary
    )
