"""Shared inputs of the query plans: the cleaned-line corpus, the raw-comment
corpus and the fitted model, memoised per session and input folder.

Fitting the model costs one SVD; every search, classification and tuning query
of a session reuses the same fitted model for the same input files (the key
includes the files' lengths and times, so changed inputs refit).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptlens.operators import cleaning, weighting
from conceptlens.operators.index import SearchIndex
from conceptlens.plans import output
from conceptlens.plans.model import DEFAULT_K, LsaModel
from conceptlens.session import cut_lineage
from conceptlens.sources import lines, tables

TOPIC = "sara"
OTHER = "normal"

_MODELS: dict[tuple, LsaModel] = {}
_INDEXES: dict[LsaModel, str] = {}
_RAW_MODELS: dict[tuple, tuple[LsaModel, DataFrame]] = {}


def _stamp(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> tuple:
    """Names, lengths and times of the tables' files, which change with the input on any file system."""
    found = []
    for name in names:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(tables.table_path(data_dir, name))
        # Only the listing is read, as no file's content is asked for.
        seen = files.select(F.xxhash64("path", "length", "modificationTime").alias("file"))
        found.append(tuple(seen.agg(F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))).first()))
    return tuple(found)


def _session_key(spark: SparkSession) -> str:
    return spark.sparkContext.applicationId


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """``token_lines`` with ``terms`` from the single-blank split."""
    return weighting.split_lines(tables.token_lines(spark, data_dir))


def train_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighting.training_documents(tables.token_lines(spark, data_dir))


def test_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out cleaned lines with their terms (not filtered by length)."""
    return token_corpus(spark, data_dir).where(F.col("split") == F.lit("test")).select("line_id", "label", "terms")


def fitted_model(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                 vocab_size: int = weighting.DEFAULT_VOCAB_SIZE) -> LsaModel:
    """The model fitted on the training documents of ``token_lines`` (memoised)."""
    key = ("token_lines", _session_key(spark), os.path.abspath(data_dir), _stamp(spark, data_dir, ("token_lines",)), k, vocab_size)
    model = _MODELS.get(key)
    if model is None:
        model = LsaModel.fit(train_docs(spark, data_dir), k=k, vocab_size=vocab_size)
        _MODELS[key] = model
    return model


def search_index(spark: SparkSession, data_dir: str) -> SearchIndex:
    """The stored search index over the fitted model's documents, built at its first use in a session."""
    model = fitted_model(spark, data_dir)
    if model not in _INDEXES:
        path = output.call_dir(spark, "search_index", data_dir)
        SearchIndex.build(model.doc_vectors).save(path)
        _INDEXES[model] = path
    return SearchIndex.load(spark, _INDEXES[model])


def resources(spark: SparkSession, data_dir: str):
    """Stop set, root dictionary and lemma table."""
    stop = lines.read_stopwords(tables.stop_words(spark, data_dir))
    roots = lines.read_dictionary(tables.root_words(spark, data_dir))
    lemmas = tables.lemma_forms(spark, data_dir)
    return stop, roots, lemmas


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated raw comments as ``(doc_id, label, split, line_no, text)``."""
    return lines.read_labeled_lines(tables.comment_lines(spark, data_dir))


def cleaned_raw(spark: SparkSession, data_dir: str, keys=("doc_id", "label", "split"), lemmas=True,
                letters=True, stems=True) -> DataFrame:
    """Raw comments cleaned by the full (or a reduced) cleaning job."""
    stop, roots, lemma_forms = resources(spark, data_dir)
    docs = raw_lines(spark, data_dir).select(*keys, "text")
    return cleaning.clean_text(
        docs,
        stop,
        roots=roots if stems else None,
        lemma_forms=lemma_forms if lemmas else None,
        strip_non_letters=letters,
    )


_CLEANED: dict[tuple, DataFrame] = {}


def cleaned_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw comments cleaned by the full job, stored once per session and input.

    Columns: doc_id (= line_id), label, split, line_no, thread_id, terms. Every
    raw-comment job of a session reads this copy instead of cleaning again.
    """
    names = ("comment_lines", "stop_words", "root_words", "lemma_forms")
    key = (_session_key(spark), os.path.abspath(data_dir), _stamp(spark, data_dir, names))
    hit = _CLEANED.get(key)
    if hit is None:
        stop, roots, lemma_forms = resources(spark, data_dir)
        raw = tables.comment_lines(spark, data_dir).select(
            F.col("line_id").alias("doc_id"), "label", "split", "line_no", "thread_id", "text"
        )
        hit = cut_lineage(cleaning.clean_text(raw, stop, roots=roots, lemma_forms=lemma_forms))
        _CLEANED[key] = hit
    return hit


def fitted_raw_model(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                     vocab_size: int = weighting.DEFAULT_VOCAB_SIZE) -> tuple[LsaModel, DataFrame]:
    """Model fitted on cleaned raw training comments, and the cleaned corpus (memoised)."""
    names = ("comment_lines", "stop_words", "root_words", "lemma_forms")
    key = ("comment_lines", _session_key(spark), os.path.abspath(data_dir), _stamp(spark, data_dir, names), k, vocab_size)
    hit = _RAW_MODELS.get(key)
    if hit is None:
        cleaned = cleaned_comments(spark, data_dir).select("doc_id", "label", "split", "terms")
        train = weighting.drop_short_docs(
            cleaned.where(F.col("split") == F.lit("train")).select("doc_id", "label", "terms")
        )
        model = LsaModel.fit(train, k=k, vocab_size=vocab_size)
        hit = (model, cleaned)
        _RAW_MODELS[key] = hit
    return hit
