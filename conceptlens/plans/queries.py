"""Ready-made jobs over a folder of corpus tables, one function per job.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame. Jobs that fit the model share one fitted
model per session and input (see ``plans.corpus``).

Cleaned-line jobs read ``token_lines``; raw-comment jobs read
``comment_lines`` (de-duplicated by ``line_id``) and the three resource tables;
search jobs also read ``search_requests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptlens.functions import text as textf
from conceptlens.operators import approximate, classify, cleaning, latent, search, spelling, weighting
from conceptlens.operators.counts import TermCounts
from conceptlens.plans import corpus, output
from conceptlens.plans.corpus import OTHER, TOPIC
from conceptlens.plans.model import DEFAULT_K, LsaModel
from conceptlens.session import bounded_broadcast, caches_released, cut_lineage, keep
from conceptlens.sources import lines, tables

NEIGHBOURS = 10
THRESHOLD = 0.5

# ---------------------------------------------------------------- sources


def read_labeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw comment lines as a labelled corpus, one row per distinct line."""
    return corpus.raw_lines(spark, data_dir)


def union_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of the per-class training corpora of the raw comments."""
    # Copies of a line are equal in every column, so the filter may come before they are dropped,
    # and one pass over both classes is their bag union.
    wanted = (F.col("split") == F.lit("train")) & F.col("label").isin(TOPIC, OTHER)
    train = tables.comment_lines(spark, data_dir, wanted)
    return lines.read_labeled_lines(train).select("doc_id", "label", "text")


def read_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.read_stopwords(tables.stop_words(spark, data_dir))


def read_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.read_dictionary(tables.root_words(spark, data_dir))


def write_token_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines split and re-joined with one blank, written one output per
    label and split; returns the rows as written."""
    joined = lines.token_lines_round_trip(tables.token_lines(spark, data_dir))
    path = output.job_dir(spark, "token_line_files", data_dir)
    lines.write_line_files(joined.select("label", "split", "text"), path + "/text")
    # The line files carry no ids; the keyed copy is stored beside them.
    return output.write_and_reload(joined, output.call_dir(spark, "token_line_rows", data_dir))


# ---------------------------------------------------------------- text


def split_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.token_corpus(spark, data_dir).select("line_id", "label", "split", "terms")


def _raw_tokens(spark: SparkSession, data_dir: str, lower: bool = False) -> DataFrame:
    raw = corpus.raw_lines(spark, data_dir)
    text = F.lower("text") if lower else F.col("text")
    return raw.select("doc_id", "label", textf.tokenize(text).alias("tokens"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw_tokens(spark, data_dir)


def lemmatize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.lemmatize_tokens(_raw_tokens(spark, data_dir), tables.lemma_forms(spark, data_dir))


def letters_only(spark: SparkSession, data_dir: str) -> DataFrame:
    toks = _raw_tokens(spark, data_dir)
    return toks.select("doc_id", "label", textf.letters_only_all("tokens").alias("terms"))


def stem_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    roots = lines.read_dictionary(tables.root_words(spark, data_dir))
    return cleaning.stem_words(_raw_tokens(spark, data_dir), roots)


def filter_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_tokens(_raw_tokens(spark, data_dir), read_stopwords(spark, data_dir))


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.cleaned_comments(spark, data_dir).select("doc_id", "label", "split", "terms")


def clean_corpus_stem_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.cleaned_raw(spark, data_dir, lemmas=False, letters=False).select("doc_id", "label", "split", "terms")


def clean_corpus_lemma_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.cleaned_raw(spark, data_dir, letters=False, stems=False).select("doc_id", "label", "split", "terms")


def clean_comment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every raw line and write one cleaned line file per label and split."""
    cleaned = corpus.cleaned_comments(spark, data_dir)
    out = cleaned.select(
        F.col("doc_id").alias("line_id"), "label", "split", "line_no", F.array_join("terms", " ").alias("text")
    )
    path = output.job_dir(spark, "clean_comment_files", data_dir)
    if path is None:
        return out
    stored = output.write_and_reload(out, output.call_dir(spark, "clean_comment_rows", data_dir))
    lines.write_line_files(stored.select("label", "split", "text"), path + "/text")
    return stored


# ---------------------------------------------------------------- weighting


def drop_short_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.train_docs(spark, data_dir)


def assign_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    train = tables.token_lines(spark, data_dir).where(F.col("split") == F.lit("train")).select("label", "text")
    return cut_lineage(weighting.assign_doc_ids(train))


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.fitted_model(spark, data_dir).vocabulary.select("term_id", "term", "total_count")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.fitted_model(spark, data_dir).weights.select("doc_id", "term_id", "tf")


def inverse_doc_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.fitted_model(spark, data_dir).vocabulary.select("term_id", "term", "doc_freq", "idf")


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.fitted_model(spark, data_dir).weights.select("doc_id", "term_id", "tf", "weight")


def document_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    m = corpus.fitted_model(spark, data_dir)
    return weighting.sparse_rows(m.documents, m.weights)


def document_term_matrix_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    m, _ = corpus.fitted_raw_model(spark, data_dir)
    return weighting.sparse_rows(m.documents, m.weights)


def update_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the training comments of each new day of collection (UTC) to the stored term counts.

    Only comments of days that aren't counted yet are cleaned. Returns the weights over all days.
    """
    counts = TermCounts(spark, output.call_dir(spark, "term_counts", data_dir))
    day = F.to_date(F.to_utc_timestamp("ingested_at", F.current_timezone())).alias("day")
    train = tables.comment_lines(spark, data_dir, F.col("split") == F.lit("train"))
    new = counts.new_days(train.select(F.col("line_id").alias("doc_id"), day, "text"))
    stop, roots, lemma_forms = corpus.resources(spark, data_dir)
    counts.add(weighting.drop_short_docs(cleaning.clean_text(new, stop, roots=roots, lemma_forms=lemma_forms)))
    return counts.weights().select("term", "total_count", "doc_freq", "idf")


def find_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the raw comments that cleaning can't reduce to a root, with roots one typing error away."""
    return spelling.unknown_words(corpus.raw_lines(spark, data_dir), *corpus.resources(spark, data_dir))


# ---------------------------------------------------------------- model


def truncated_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.fitted_model(spark, data_dir).sigma_frame()


def term_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.fitted_model(spark, data_dir).term_concepts()


def term_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.fitted_model(spark, data_dir).term_embeddings()


def doc_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.fitted_model(spark, data_dir).doc_embeddings()


def normalize_term_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.fitted_model(spark, data_dir).normalized_terms()


def normalize_doc_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.fitted_model(spark, data_dir).normalized_docs()


def build_lsa_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model and store its tables; returns one row per concept."""
    m = corpus.fitted_model(spark, data_dir)
    m.save(output.call_dir(spark, "lsa_model", data_dir))
    return m.sigma_frame().select(
        "concept",
        "sigma",
        F.lit(m.n_docs).cast("long").alias("n_docs"),
        F.lit(m.n_terms).cast("long").alias("n_terms"),
    )


def approx_truncated_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading singular values by randomized subspace iteration (a few passes over A)."""
    m = corpus.fitted_model(spark, data_dir)
    sigma = approximate.randomized_singular_values(m.weights, m.n_terms, m.n_docs, DEFAULT_K)
    rows = [(i, float(s)) for i, s in enumerate(sigma)]
    return spark.createDataFrame(rows, "concept int, sigma double")


def top_terms_per_concept(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.top_terms_per_concept(corpus.fitted_model(spark, data_dir), NEIGHBOURS)


def top_docs_per_concept(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.top_docs_per_concept(corpus.fitted_model(spark, data_dir), NEIGHBOURS)


def concept_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.concept_summary(corpus.fitted_model(spark, data_dir), NEIGHBOURS, TOPIC)


# ---------------------------------------------------------------- search


def _requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    reqs = tables.search_requests(spark, data_dir).where(F.col("kind") == F.lit(kind))
    return tables.with_default_n(reqs, default=NEIGHBOURS)


def _term_requests(spark, data_dir):
    return _requests(spark, data_dir, "terms").where(F.col("text").isNotNull()).select(
        "request_id", "n", textf.search_words("text").alias("words")
    )


def query_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    m = corpus.fitted_model(spark, data_dir)
    return search.query_vectors(_term_requests(spark, data_dir), m.vocabulary, "request_id")


def query_vectors_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    m = corpus.fitted_model(spark, data_dir)
    return search.query_vectors(_term_requests(spark, data_dir), m.vocabulary, "request_id", binary=True)


def _doc_hits(hits: DataFrame, key: str = "request_id", label: bool = False) -> DataFrame:
    cols = [key, "rank", "doc_id"] + (["label"] if label else []) + ["score"]
    return hits.select(*cols)


def top_docs_for_query(spark: SparkSession, data_dir: str) -> DataFrame:
    m = corpus.fitted_model(spark, data_dir)
    return _doc_hits(search.top_docs_for_query(m, _term_requests(spark, data_dir), "request_id"))


def top_docs_for_query_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    m = corpus.fitted_model(spark, data_dir)
    return _doc_hits(search.top_docs_for_query(m, _term_requests(spark, data_dir), "request_id", metric="cosine"))


def approx_top_docs_for_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text search that reads only the document clusters which may hold a hit, from a stored index."""
    m = corpus.fitted_model(spark, data_dir)
    reqs = _term_requests(spark, data_dir)
    qv = search.fold_in(search.query_vectors(reqs, m.vocabulary, "request_id"), m, "request_id")
    queries = qv.join(reqs.select("request_id", "n"), "request_id")
    return corpus.search_index(spark, data_dir).search(queries, "request_id")


def _single_term_requests(spark, data_dir):
    return _requests(spark, data_dir, "term").where(F.col("text").isNotNull()).select(
        "request_id", "n", textf.search_term("text").alias("term")
    ).where(F.col("term") != F.lit(""))


def top_docs_for_term(spark: SparkSession, data_dir: str) -> DataFrame:
    m = corpus.fitted_model(spark, data_dir)
    return _doc_hits(search.top_docs_for_term(m, _single_term_requests(spark, data_dir), "request_id"), label=True)


def top_terms_for_term(spark: SparkSession, data_dir: str) -> DataFrame:
    m = corpus.fitted_model(spark, data_dir)
    hits = search.top_terms_for_term(m, _single_term_requests(spark, data_dir), "request_id")
    return hits.select("request_id", "rank", "term_id", "term", "score")


def _doc_requests(spark, data_dir):
    return _requests(spark, data_dir, "doc").where(F.col("doc_ref").isNotNull()).select("request_id", "n", "doc_ref")


def top_docs_for_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    m = corpus.fitted_model(spark, data_dir)
    return _doc_hits(search.top_docs_for_doc(m, _doc_requests(spark, data_dir), "request_id"), label=True)


def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request answered by the search its kind names, from one model."""
    m = corpus.fitted_model(spark, data_dir)
    parts = [
        ("terms", search.top_docs_for_query(m, _term_requests(spark, data_dir), "request_id")),
        ("term", search.top_docs_for_term(m, _single_term_requests(spark, data_dir), "request_id")),
        ("doc", search.top_docs_for_doc(m, _doc_requests(spark, data_dir), "request_id")),
    ]
    out = None
    for kind, hits in parts:
        h = hits.select("request_id", F.lit(kind).alias("kind"), "rank", "doc_id", "label", "score")
        out = h if out is None else out.unionByName(h)
    path = output.call_dir(spark, "search_answers", data_dir)
    return output.write_and_reload(out, path)


# ---------------------------------------------------------------- classification


def _neighbours(model: LsaModel, queries: DataFrame, key: str, ks, metric: str = "dot", summary=None) -> DataFrame:
    """Top-10 training neighbours of each query line for each effective k, or a ``summary`` of them."""
    req = queries.select(key, F.col("terms").alias("words"), F.lit(NEIGHBOURS).alias("n"))
    return search.top_docs_for_query(model, req, key, words_col="words", metric=metric, ks=list(ks), summary=summary)


def _settings(model: LsaModel, ks) -> list[tuple[int, int]]:
    return [(k, model.k_for(k)) for k in ks]


def scores_by_k(model: LsaModel, queries: DataFrame, key: str, ks, metric: str = "dot") -> DataFrame:
    """Topic score of every query line for every requested k."""
    settings = _settings(model, ks)
    votes = _neighbours(model, queries, key, sorted({ku for _, ku in settings if ku > 0}), metric, lambda hits: classify.hits_votes(hits, TOPIC))
    return classify.voted_score(queries, votes.select(key, F.col("k").alias("k_used"), "answer.*"), key, settings)


def labeled_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    m = corpus.fitted_model(spark, data_dir)
    nb = _neighbours(m, corpus.test_lines(spark, data_dir), "line_id", [m.k_for(DEFAULT_K)])
    return nb.select("line_id", "rank", "doc_id", "label", "score")


def topic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    m = corpus.fitted_model(spark, data_dir)
    s = scores_by_k(m, corpus.test_lines(spark, data_dir), "line_id", [DEFAULT_K])
    return s.select("line_id", "label", "prediction_score")


def _predictions(spark, data_dir, unscorable_positive: bool) -> DataFrame:
    m = corpus.fitted_model(spark, data_dir)
    test = corpus.test_lines(spark, data_dir)
    s = scores_by_k(m, test, "line_id", [DEFAULT_K]).select("line_id", "prediction_score")
    scored = test.join(s, "line_id", "left")
    p = classify.predict(scored, THRESHOLD, TOPIC, OTHER, unscorable_positive=unscorable_positive)
    return p.select("line_id", "label", "terms", "prediction_score", "predicted_label")


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir, False)


def predict_label_nan_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir, True)


def unscorable_test_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    m = corpus.fitted_model(spark, data_dir)
    test = corpus.test_lines(spark, data_dir)
    vocab = m.vocabulary.select("term")
    known = test.select("line_id", F.explode("terms").alias("term")).join(F.broadcast(vocab), "term", "left_semi")
    return test.join(known.select("line_id"), "line_id", "left_anti").select(
        "line_id", "label", F.size("terms").cast("int").alias("n_terms")
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.confusion_counts(predict_label(spark, data_dir), None, TOPIC)


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    pr = classify.precision_recall(confusion_counts(spark, data_dir))
    return pr.select("tp", "fp", "fn", "precision", "recall")


def topic_scores_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    m = corpus.fitted_model(spark, data_dir)
    s = scores_by_k(m, corpus.test_lines(spark, data_dir), "line_id", classify.DEFAULT_KS)
    return s.select("line_id", "k", "label", "prediction_score")


def _grid_predictions(model: LsaModel, test: DataFrame, metric: str = "dot") -> DataFrame:
    s = scores_by_k(model, test, "line_id", classify.DEFAULT_KS, metric)
    return classify.settings_predictions(s, classify.DEFAULT_THRESHOLDS, TOPIC)


def predictions_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    m = corpus.fitted_model(spark, data_dir)
    p = _grid_predictions(m, corpus.test_lines(spark, data_dir))
    return p.select("line_id", "k", "threshold", "label", "prediction_score", "predicted_label")


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    m = corpus.fitted_model(spark, data_dir)
    return classify.grid_search(_grid_predictions(m, corpus.test_lines(spark, data_dir)), topic=TOPIC)


def grid_search_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    m = corpus.fitted_model(spark, data_dir)
    return classify.grid_search(_grid_predictions(m, corpus.test_lines(spark, data_dir), "cosine"), TOPIC)


def rank_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = classify.rank_settings(grid_search(spark, data_dir))
    return ranked.select("k", "threshold", "recall", "precision", "rank")


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall on the held-out lines at every threshold that changes a prediction, to choose one from."""
    curve = classify.precision_recall_curve(topic_score(spark, data_dir), TOPIC)
    return curve.select("lowest_score", "tp", "fp", "fn", "tn", "precision", "recall")


def audit_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each training document's nearest neighbours share its class; a low share marks a doubtful label."""
    m = corpus.fitted_model(spark, data_dir)
    asked = m.doc_vectors.select(F.col("doc_id").alias("key"), F.col("doc_id").alias("doc_ref"), F.lit(NEIGHBOURS + 1).alias("n"))
    near = search.top_docs_for_doc(m, asked, "key", summary=lambda hits: hits, metric="cosine")
    others = F.filter("answer", lambda h: h["doc_id"] != F.col("key"))
    return classify.hits_agreement(m.doc_vectors, near.select("key", F.slice(others, 1, NEIGHBOURS).alias("hits")))


def _ranked_grid(predictions: DataFrame) -> DataFrame:
    grid = classify.grid_search(predictions, TOPIC)
    return classify.rank_settings(grid).select(
        "k", "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "rank"
    )


def train_classify_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, classify the held-out lines under every setting, rank the settings.

    With an output folder the per-setting predictions and the ranked grid are
    written; the grid is then computed from the stored predictions.
    """
    m = corpus.fitted_model(spark, data_dir)
    preds = _grid_predictions(m, corpus.test_lines(spark, data_dir)).select(
        "line_id", "k", "threshold", "label", "prediction_score", "predicted_label"
    )
    path = output.call_dir(spark, "train_classify_tune", data_dir)
    preds = output.write_and_reload(preds, path + "/predictions")
    grid = _ranked_grid(preds)
    return output.write_and_reload(grid, path + "/grid")


def _raw_test_queries(spark, data_dir) -> DataFrame:
    _, cleaned = corpus.fitted_raw_model(spark, data_dir)
    return cleaned.where(F.col("split") == F.lit("test")).select(F.col("doc_id").alias("line_id"), "label", "terms")


def classify_raw_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw comments to predictions: clean, fit on the training split, classify the test split."""
    m, _ = corpus.fitted_raw_model(spark, data_dir)
    test = _raw_test_queries(spark, data_dir)
    s = scores_by_k(m, test, "line_id", [DEFAULT_K])
    p = classify.predict(s, THRESHOLD, TOPIC, OTHER).select("line_id", "label", "prediction_score", "predicted_label")
    return output.write_and_reload(p, output.call_dir(spark, "raw_predictions", data_dir))


def tune_raw_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    m, _ = corpus.fitted_raw_model(spark, data_dir)
    grid = _ranked_grid(_grid_predictions(m, _raw_test_queries(spark, data_dir)))
    return output.write_and_reload(grid, output.call_dir(spark, "raw_tuning", data_dir))


def score_lines(model: LsaModel, cleaned: DataFrame) -> DataFrame:
    """Predictions for cleaned lines ``(line_id, thread_id, terms)`` against a fitted model."""
    queries = cleaned.select("line_id", F.lit(None).cast("string").alias("label"), "terms", "thread_id")
    s = scores_by_k(model, queries, "line_id", [DEFAULT_K]).select("line_id", "prediction_score")
    scored = cleaned.select("line_id", "thread_id").join(s, "line_id", "left")
    return classify.predict(scored, THRESHOLD, TOPIC, OTHER).select(
        "line_id", "thread_id", "prediction_score", "predicted_label"
    )


def _scored_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    m = corpus.fitted_model(spark, data_dir)
    cleaned = corpus.cleaned_comments(spark, data_dir).select(F.col("doc_id").alias("line_id"), "thread_id", "terms")
    return score_lines(m, cleaned)


def score_comment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw comment of any split, cleaned and classified with the cleaned-line model."""
    out = _scored_comments(spark, data_dir)
    return output.write_and_reload(out, output.call_dir(spark, "scored_comment_lines", data_dir))


def thread_topic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per discussion thread: distinct comments, how many the cleaned-line model
    classifies as the topic class, and that share.

    A hot thread is only a hot grouping key: the counts are partial aggregates
    combined map-side, so no task holds a thread's rows.
    """
    scored = _scored_comments(spark, data_dir)
    return scored.groupBy("thread_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("predicted_label") == F.lit(TOPIC)).alias("n_sara"),
    ).withColumn("sara_share", F.col("n_sara") / F.col("n_lines"))


def author_topic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author, the distinct comments posted, how many are classified as the topic class, and that share.

    Comments of deleted accounts, which have no author, form one row.
    """
    authors = tables.comment_lines(spark, data_dir).select("line_id", "author")
    scored = authors.join(_scored_comments(spark, data_dir).select("line_id", "predicted_label"), "line_id")
    return scored.groupBy("author").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("predicted_label") == F.lit(TOPIC)).alias("n_sara"),
    ).withColumn("sara_share", F.col("n_sara") / F.col("n_lines"))


def monitor_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a stored model classifies the comments posted in each month (UTC), to decide when to retrain.

    The model is stored, loaded again and applied without refitting. Labels other than the topic
    class count as the other class.
    """
    path = output.call_dir(spark, "monitored_model", data_dir)
    corpus.fitted_model(spark, data_dir).save(path)
    cleaned = corpus.cleaned_comments(spark, data_dir).select(F.col("doc_id").alias("line_id"), "thread_id", "terms")
    scored = score_lines(LsaModel.load(spark, path), cleaned).select("line_id", "predicted_label")
    posted = F.to_date(F.to_utc_timestamp("posted_at", F.current_timezone()))
    lines_ = tables.comment_lines(spark, data_dir).select("line_id", "label", F.trunc(posted, "month").alias("month"))
    counts = classify.confusion_counts(lines_.join(scored, "line_id"), ["month"], TOPIC)
    n_lines = (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n_lines")
    return classify.precision_recall(counts).select("month", n_lines, "tp", "fp", "fn", "tn", "precision", "recall")


def _new_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned raw training comments as documents (doc_id, label, terms)."""
    cleaned = corpus.cleaned_comments(spark, data_dir).where(F.col("split") == F.lit("train"))
    return weighting.drop_short_docs(cleaned.select("doc_id", "label", "terms"))


def word_contributions(model: LsaModel, cleaned: DataFrame, neighbours: DataFrame) -> DataFrame:
    """What each known word of a line adds to the summed score of its neighbours of the topic class.

    ``cleaned`` has line_id and terms, ``neighbours`` line_id, doc_id and label. A score is a sum over
    the line's words, so the contributions of a line add up to it. Lines without such a neighbour
    have no rows.
    """
    near = neighbours.where(F.col("label") == F.lit(TOPIC)).select("line_id", "doc_id", F.lit(1.0).alias("one"))
    near = near.join(model.doc_vectors.select("doc_id", "vec"), "doc_id")
    pull = near.groupBy("line_id").agg(latent.unrolled_weighted_sum("one", "vec", model.k).alias("pull"))
    words = search.query_vectors(cleaned, model.vocabulary, "line_id", "terms").join(pull, "line_id")
    words = words.join(bounded_broadcast(model.term_vectors), "term_id")
    toward = F.aggregate(F.zip_with("vec", "pull", lambda v, p: v * p), F.lit(0.0), lambda total, x: total + x)
    return words.select("line_id", "term", (F.col("weight") * toward).alias("contribution"))


def explain_flagged_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each raw comment classified as the topic class, how much each of its words contributed."""
    m = corpus.fitted_model(spark, data_dir)
    cleaned = corpus.cleaned_comments(spark, data_dir).select(F.col("doc_id").alias("line_id"), "label", "terms")
    scored = classify.predict(scores_by_k(m, cleaned, "line_id", [DEFAULT_K]), THRESHOLD, TOPIC, OTHER)
    flagged = scored.where(F.col("predicted_label") == F.lit(TOPIC)).select("line_id")
    flagged = output.write_and_reload(flagged, output.call_dir(spark, "flagged_comments", data_dir))
    # Only the neighbours of flagged comments are needed one by one.
    cleaned = keep(cleaned.join(flagged, "line_id", "left_semi"))
    return word_contributions(m, cleaned, _neighbours(m, cleaned, "line_id", [m.k_for(DEFAULT_K)]))


def pos_lemmatize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged comments with each token replaced by the lemma its form has under its part of speech."""
    lemmas = tables.read_table(spark, data_dir, "tagged_lemmas")
    return cleaning.lemmatize_tagged(tables.read_table(spark, data_dir, "tagged_lines"), lemmas)
