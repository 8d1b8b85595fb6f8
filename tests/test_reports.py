"""Jobs that classify comments and answer requests, against plain scores over a small corpus."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from conceptlens.plans import corpus, queries
from conceptlens.sources import tables
from conceptlens.streaming import comments

WORDS = {"sara": "api marah benci musuh racun".split(), "normal": "kopi pagi taman hujan buku".split()}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Made-up comments; those of one class prefer its words. One line comes twice, some have no known word."""
    folder, draw = str(tmp_path_factory.mktemp("corpus")), random.Random(6)

    def text(label):
        other = WORDS["normal" if label == "sara" else "sara"]
        return " ".join(draw.choice(WORDS[label] if draw.random() < 0.75 else other) for _ in range(draw.randint(1, 7)))

    label = lambda: draw.choice(["sara", "normal", "normal"])
    clean = [(i, c := label(), draw.choice(["train", "train", "test"]), i, text(c)) for i in range(60)]
    posted = dt.datetime(2026, 1, 20)
    raw = []
    for i in range(100, 150):
        c, at = label(), posted + dt.timedelta(days=i - 100)
        raw.append((i, c, draw.choice(["train", "test"]), i, i % 4, draw.choice(["ann", None]), at, at, text(c).upper() if i % 9 else "??"))
    requests = [(1, "terms", "API marah", None, 3), (2, "terms", "unknown", None, 3), (3, "term", " Kopi ", None, None), (4, "doc", None, clean[0][0], 5)]
    requests += [(5, "doc", None, -1, 5), (6, "other", "api", None, 5)]
    found = {
        "token_lines": clean, "comment_lines": raw + raw[:1], "search_requests": [(r[0], posted, *r[1:]) for r in requests],
        "stop_words": [("dan",)], "root_words": [(w,) for ws in WORDS.values() for w in ws], "lemma_forms": [("x", "y")],
    }
    for name, rows in found.items():
        spark.createDataFrame(rows, tables.SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def plain(spark, data_dir):
    """Documents, their vectors, and a function that scores a list of words against them."""
    model = corpus.fitted_model(spark, data_dir)
    docs = sorted(model.doc_vectors.collect(), key=lambda r: r.doc_id)
    vectors = np.array([r.vec for r in docs])
    terms = {r.term: np.array(r.vec) for r in model.term_vectors.collect()}
    idf = {r.term: r.idf for r in model.vocabulary.collect()}

    def hits(words, n):
        known = [w for w in words if w in terms]
        if not known:
            return []
        scores = vectors @ sum(idf[w] * terms[w] for w in known)
        return [(docs[i].doc_id, docs[i].label, scores[i]) for i in np.argsort(-np.round(scores, 9), kind="stable")[:n]]

    return docs, vectors, terms, hits


@pytest.fixture(scope="module")
def predicted(spark, data_dir, plain):
    """Each raw comment with the class that its ten best documents give it."""
    found = {}
    for r in tables.comment_lines(spark, data_dir).collect():
        near = plain[3](r.text.lower().split(), 10)
        total = sum(h[2] for h in near)
        score = sum(h[2] for h in near if h[1] == "sara") / total if total else None
        found[r.line_id] = (r, score, "sara" if score is not None and score > 0.5 else "normal")
    return found


def test_search_answers(spark, data_dir, plain):
    docs, vectors, terms, hits = plain
    found = defaultdict(list)
    for r in sorted(queries.answer_search_requests(spark, data_dir).collect(), key=lambda r: r["rank"]):
        found[r.request_id].append((r.doc_id, r.label, pytest.approx(r.score, abs=1e-9)))
    ranked = lambda scores, n: [(docs[i].doc_id, docs[i].label, scores[i]) for i in np.argsort(-np.round(scores, 9), kind="stable")[:n]]
    assert hits(["api", "marah"], 3) == found[1]
    assert ranked(vectors @ terms["kopi"], 10) == found[3]
    own = [i for i, d in enumerate(docs) if d.doc_id == 0]
    if own:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        assert ranked(unit @ unit[own[0]], 5) == found[4]
    assert set(found) <= {1, 3, 4}


def test_scored_comments_and_shares(spark, data_dir, predicted):
    scored = {r.line_id: (r.prediction_score, r.predicted_label) for r in queries.score_comment_lines(spark, data_dir).collect()}
    assert scored == {i: (pytest.approx(score, abs=1e-9), label) for i, (_, score, label) in predicted.items()}
    streamed = comments.score_comment_stream(spark, data_dir).collect()
    assert {r.line_id: (r.prediction_score, r.predicted_label) for r in streamed} == {i: (pytest.approx(s), label) for i, (s, label) in scored.items()}
    for job, column in ((queries.thread_topic_share, "thread_id"), (queries.author_topic_share, "author")):
        groups = defaultdict(list)
        for row, _, label in predicted.values():
            groups[row[column]].append(label == "sara")
        found = {r[column]: (r.n_lines, r.n_sara, r.sara_share) for r in job(spark, data_dir).collect()}
        assert found == {g: (len(x), sum(x), sum(x) / len(x)) for g, x in groups.items()}


def test_months_of_a_stored_model(spark, data_dir, predicted):
    months = defaultdict(lambda: [0, 0, 0, 0])
    for row, _, label in predicted.values():
        months[row.posted_at.date().replace(day=1)][2 * (label != "sara") + (row.label != "sara")] += 1
    found = {r.month: [r.tp, r.fp, r.fn, r.tn] for r in queries.monitor_stored_model(spark, data_dir).collect()}
    assert found == dict(months) and len(found) > 1
