"""A hand-checked eight-document corpus: weights, SVD, searches and votes.

Expected values were computed independently with NumPy at k = 2 (signs fixed so
each concept's largest V entry is positive) and checked within 1e-6.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conceptlens.operators import classify, search, weighting
from conceptlens.plans.model import LsaModel

DOCS = [
    (1, "neg", "rice soup rice tea"),
    (2, "neg", "soup tea cake"),
    (3, "neg", "cake rice market"),
    (4, "pos", "troll spam troll scam"),
    (5, "pos", "spam scam market"),
    (6, "pos", "troll scam scam tea"),
    (7, "neg", "tea"),
    (8, "pos", ""),
]

VOCAB = [
    (0, "scam", 4, 3, 0.559616, (0.460433, -0.206796), 0.997010),
    (1, "rice", 3, 2, 0.847298, (0.309679, 0.711509), -0.037692),
    (2, "tea", 3, 3, 0.559616, (0.230222, 0.211055), 0.379286),
    (3, "troll", 3, 2, 0.847298, (0.663067, -0.364730), 1.000000),
    (4, "cake", 2, 2, 0.847298, (0.133231, 0.271746), 0.009637),
    (5, "market", 2, 2, 0.847298, (0.178964, 0.133416), 0.469633),
    (6, "soup", 2, 2, 0.847298, (0.173016, 0.390181), -0.030519),
    (7, "spam", 2, 2, 0.847298, (0.346016, -0.171847), 0.999190),
]

DOC_US = {
    1: (0.800213, 1.654429, -0.072826, 1.000000),
    2: (0.388318, 0.678959, 0.009844, 0.997619),
    3: (0.526913, 0.946152, 0.004288, 0.998340),
    4: (1.674474, -0.879402, 1.431033, -0.033077),
    5: (0.702481, -0.148289, 0.519877, 0.240098),
    6: (1.205982, -0.422378, 0.953701, 0.113377),
}

ALL_SIGMA = [2.412572, 2.251015, 1.412802, 1.175055, 0.915550, 0.799002]

QUERIES = [
    (101, "pos", "troll scam", [4, 6, 5], [1.745736, 1.167689, 0.638657], 1.0),
    (102, "neg", "rice cake", [1, 3, 2], [1.678622, 0.985987, 0.711374], 0.0),
    (103, "neg", "market tea", [1, 3, 4], [0.606863, 0.366490, 0.266366], 0.214860),
    (104, "pos", "spam rice spam", [1, 4, 6], [1.194779, 1.147143, 0.891942], 0.630541),
    (105, "pos", "market soup scam", [1, 4, 3], [0.987351, 0.642466, 0.603169], 0.287716),
    (106, "neg", "unknown words", [], [], None),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(
        [(i, lab, "train", t) for i, lab, t in DOCS], "line_id long, label string, split string, text string"
    )


@pytest.fixture(scope="module")
def model(spark, lines):
    m = LsaModel.fit(weighting.training_documents(lines), k=2)
    yield m
    m.release()


@pytest.fixture(scope="module")
def queries(spark):
    df = spark.createDataFrame(
        [(q, lab, t) for q, lab, t, *_ in QUERIES], "query_id long, label string, text string"
    )
    return weighting.split_lines(df).withColumn("n", F.lit(3))


def test_training_documents_drop_short(lines):
    ids = sorted(r.doc_id for r in weighting.training_documents(lines).collect())
    assert ids == [1, 2, 3, 4, 5, 6]


def test_vocabulary_and_idf(model):
    rows = {r.term_id: r for r in model.vocabulary.collect()}
    assert model.n_docs == 6 and model.n_terms == 8
    for tid, term, total, dfreq, idf, _, _ in VOCAB:
        r = rows[tid]
        assert (r.term, r.total_count, r.doc_freq) == (term, total, dfreq)
        assert r.idf == pytest.approx(idf, abs=1e-6)


def test_singular_values_and_vectors(model):
    assert model.sigma == pytest.approx(ALL_SIGMA[:2], abs=1e-6)
    v = {r.term_id: r.vec for r in model.term_vectors.collect()}
    for tid, *_, vec, _ in VOCAB:
        assert v[tid] == pytest.approx(list(vec), abs=1e-6)


def test_all_singular_values(spark, lines):
    m = LsaModel.fit(weighting.training_documents(lines), k=10)
    try:
        assert m.sigma == pytest.approx(ALL_SIGMA, abs=1e-6)
    finally:
        m.release()


def test_doc_embeddings(model):
    us = {r.doc_id: r.vec for r in model.doc_vectors.collect()}
    for d, exp in DOC_US.items():
        assert us[d] == pytest.approx(list(exp[:2]), abs=1e-6)
    # Law: the column norms of U S are the singular values.
    mat = np.array(list(us.values()))
    assert np.sqrt((mat**2).sum(axis=0)) == pytest.approx(model.sigma, abs=1e-9)


def test_top_docs_for_term(spark, model):
    req = spark.createDataFrame([(1, "troll", 10)], "rid long, term string, n int")
    hits = {r.doc_id: r.score for r in search.top_docs_for_term(model, req, "rid").collect()}
    for d, exp in DOC_US.items():
        assert hits[d] == pytest.approx(exp[2], abs=1e-6)


def test_top_terms_for_term(spark, model):
    req = spark.createDataFrame([(1, "troll", 10)], "rid long, term string, n int")
    hits = search.top_terms_for_term(model, req, "rid").collect()
    got = {r.term: r.score for r in hits}
    for _, term, *_, cos in VOCAB:
        assert got[term] == pytest.approx(cos, abs=1e-6)
    assert [r.term for r in sorted(hits, key=lambda r: r.rank)][:2] == ["troll", "spam"]


def test_top_docs_for_doc(spark, model):
    req = spark.createDataFrame([(1, 1, 10)], "rid long, doc_ref long, n int")
    hits = {r.doc_id: r.score for r in search.top_docs_for_doc(model, req, "rid").collect()}
    for d, exp in DOC_US.items():
        assert hits[d] == pytest.approx(exp[3], abs=1e-6)


def test_concept_leaders(model):
    terms = search.top_terms_per_concept(model, 2).orderBy("concept", "rank").collect()
    assert [(r.concept, r.term) for r in terms] == [(0, "troll"), (0, "scam"), (1, "rice"), (1, "soup")]
    docs = search.top_docs_per_concept(model, 2).orderBy("concept", "rank").collect()
    assert [(r.concept, r.doc_id) for r in docs] == [(0, 4), (0, 6), (1, 1), (1, 3)]


def test_free_text_search_and_vote(model, queries):
    hits = search.top_docs_for_query(model, queries.withColumnRenamed("terms", "words"), "query_id").collect()
    by_q = {}
    for r in hits:
        by_q.setdefault(r.query_id, []).append(r)
    for q, _, _, docs, scores, _ in QUERIES:
        got = sorted(by_q.get(q, []), key=lambda r: r.rank)
        assert [r.doc_id for r in got] == docs
        assert [r.score for r in got] == pytest.approx(scores, abs=1e-6)
    scored = classify.topic_score(
        queries.select("query_id", "label"), search.top_docs_for_query(
            model, queries.withColumnRenamed("terms", "words"), "query_id"
        ), "query_id", [(2, 2)], topic="pos"
    ).collect()
    got = {r.query_id: r.prediction_score for r in scored}
    for q, *_, c1 in QUERIES:
        if c1 is None:
            assert got[q] is None
        else:
            assert got[q] == pytest.approx(c1, abs=1e-6)


@pytest.mark.parametrize(
    "threshold,positive,expected",
    [
        (0.5, False, (2, 0, 1, 3, 1.0, 2 / 3)),
        (0.65, False, (1, 0, 2, 3, 1.0, 1 / 3)),
        (0.5, True, (2, 1, 1, 2, 2 / 3, 2 / 3)),
        (1.0, False, (0, 0, 3, 3, None, 0.0)),
    ],
)
def test_confusion_and_metrics(model, queries, threshold, positive, expected):
    nb = search.top_docs_for_query(model, queries.withColumnRenamed("terms", "words"), "query_id")
    scored = classify.topic_score(queries.select("query_id", "label"), nb, "query_id", [(2, 2)], topic="pos")
    pred = classify.predict(scored, threshold, topic="pos", other="neg", unscorable_positive=positive)
    row = classify.precision_recall(classify.confusion_counts(pred, topic="pos")).collect()[0]
    tp, fp, fn, tn, precision, recall = expected
    assert (row.tp, row.fp, row.fn, row.tn) == (tp, fp, fn, tn)
    if precision is None:
        assert row.precision is None
    else:
        assert row.precision == pytest.approx(precision)
    assert row.recall == pytest.approx(recall)


def test_full_rank_search_equals_tfidf_dot(spark, lines, queries):
    """With every concept kept, the folded-in score is the plain tf-idf dot product."""
    m = LsaModel.fit(weighting.training_documents(lines), k=10)
    try:
        hits = search.top_docs_for_query(m, queries.withColumnRenamed("terms", "words"), "query_id").collect()
        weights = {}
        for r in m.weights.collect():
            weights.setdefault(r.doc_id, {})[r.term_id] = r.weight
        idf = {r.term: (r.term_id, r.idf) for r in m.vocabulary.collect()}
        texts = {q: t for q, _, t, *_ in QUERIES}
        for r in hits:
            q = {}
            for w in texts[r.query_id].split(" "):
                if w in idf:
                    tid, v = idf[w]
                    q[tid] = q.get(tid, 0.0) + v
            exp = sum(v * weights[r.doc_id].get(t, 0.0) for t, v in q.items())
            assert r.score == pytest.approx(exp, abs=1e-6)
    finally:
        m.release()
