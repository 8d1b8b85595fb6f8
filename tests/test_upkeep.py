"""What keeps a corpus and its model in order: daily counts, curves, doubtful labels and unknown words."""

import datetime as dt
import math
import random
from collections import Counter

import pytest

from conceptlens import session
from conceptlens.operators import classify, cleaning, spelling, weighting
from conceptlens.functions import stemming
from conceptlens.operators.counts import TermCounts
from conceptlens.operators.stems import StemDictionary


def test_days_add_up_to_one_count(spark, tmp_path):
    draw = random.Random(1)
    first = dt.date(2026, 1, 1)
    rows = [(first + dt.timedelta(days=i % 4), i, draw.choices("abcde", k=draw.randint(0, 5))) for i in range(60)]
    docs = spark.createDataFrame(rows, "day date, doc_id long, terms array<string>")
    counts = TermCounts(spark, str(tmp_path / "counts"))
    assert counts.weights().count() == 0
    for last in (1, 1, 3):  # the first two days come twice
        counts.add(docs.where(docs.day <= first + dt.timedelta(days=last)))
    total, holding = Counter(t for *_, ts in rows for t in ts), Counter(t for *_, ts in rows for t in set(ts))
    found = {r.term: (r.total_count, r.doc_freq, r.idf) for r in counts.weights().collect()}
    assert found == {t: (total[t], holding[t], pytest.approx(math.log(61 / (holding[t] + 1)))) for t in total}
    assert counts.new_days(docs).count() == 0


def test_curve_holds_every_threshold(spark):
    draw = random.Random(2)
    rows = [(draw.choice(["sara", "normal", "other"]), draw.choice([None, round(draw.uniform(-0.2, 1.1), 2) + 1e-8])) for _ in range(500)]
    found = classify.precision_recall_curve(spark.createDataFrame(rows, "label string, prediction_score double").repartition(7)).collect()
    assert sorted(r.lowest_score for r in found) == sorted({round(s, 6) for _, s in rows if s is not None})
    for r in found:
        flagged = [label == "sara" for label, s in rows if s is not None and round(s, 6) >= r.lowest_score]
        positives = sum(label == "sara" for label, _ in rows)
        assert (r.tp, r.fp, r.fn) == (sum(flagged), len(flagged) - sum(flagged), positives - sum(flagged))
        assert r.tp + r.fp + r.fn + r.tn == 500 and r.precision == r.tp / len(flagged)
    none = spark.createDataFrame([("sara", None)], "label string, prediction_score double")
    assert classify.precision_recall_curve(none).count() == 0


def test_label_agreement(spark):
    documents = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, "a")], "doc_id long, label string")
    # The first is its own best hit, the second isn't among its own hits, the third has no others.
    hits = [(1, 1, 1, "a", 1.0), (1, 2, 2, "b", 0.5), (1, 3, 4, "a", 0.25), (2, 1, 1, "a", 0.5), (2, 2, 3, "b", 0.5), (2, 3, 4, "a", 0.4), (3, 1, 3, "b", 1.0)]
    near = spark.createDataFrame(hits, "key long, rank int, doc_id long, label string, score double")
    found = {r.doc_id: r.own_class_share for r in classify.label_agreement(documents, near, 2).collect()}
    assert found == {1: pytest.approx(1 / 3), 2: 0.5, 3: None, 4: None}


def test_unknown_words(spark):
    # Made-up comments; "rumsh" and "rmah" are typing errors of "rumah".
    lines = spark.createDataFrame([(1, "Rumsh rumsh RUMAH the 123 ab"), (2, "rmah menyapu rumsh xyzzy"), (3, None)], "doc_id long, text string")
    stop = spark.createDataFrame([("the",)], "word string")
    roots = spark.createDataFrame([("rumah",), ("sapu",), ("ramah",), ("",)], "root string")
    lemmas = spark.createDataFrame([("rmah", "Rumahh")], "form string, lemma string")
    found = {r.form: tuple(r)[1:] for r in spelling.unknown_words(lines, stop, roots, lemmas).collect()}
    assert found == {"rumsh": ("rumsh", 3, 2, ["rumah"]), "rmah": ("rumahh", 1, 1, ["rumah"]), "xyzzy": ("xyzzy", 1, 1, [])}


def test_one_edit_away_equals_comparing_all(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abü", k=draw.randint(0, 5))) for _ in range(150)]
    terms, roots = (spark.createDataFrame([(w,) for w in ws], f"{c} string") for c, ws in (("term", words[:70]), ("root", words[70:])))
    found = {r.term: r.suggestions for r in spelling.one_edit_away(terms, roots).collect()}

    def one_edit(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    expected = {t: sorted({r for r in words[70:] if one_edit(t, r)}) for t in set(words[:70])}
    assert found == {t: near for t, near in expected.items() if near}


def test_lemmas_with_capitals_are_reduced_and_filtered(spark):
    docs = spark.createDataFrame([(1, "mnyapu skolah")], "doc_id long, text string")
    lemmas = spark.createDataFrame([("mnyapu", "Menyapu"), ("skolah", "Sekolah")], "form string, lemma string")
    stop, roots = spark.createDataFrame([("sekolah",)], "word string"), spark.createDataFrame([("sapu",)], "root string")
    assert cleaning.clean_text(docs, stop, roots=roots, lemma_forms=lemmas).first().terms == ["sapu"]


def test_assigned_ids_are_unique_and_stay(spark):
    corpus = spark.createDataFrame([("sara", "same")] * 20 + [("normal", "")] * 5, "label string, text string").repartition(4)
    numbered = session.cut_lineage(weighting.assign_doc_ids(corpus))
    first, again = ([(r.doc_id, r.label, r.text) for r in numbered.collect()] for _ in range(2))
    assert first == again and len({r[0] for r in first}) == 25
    assert Counter(r[1] for r in first) == {"sara": 20, "normal": 5}


def test_broadcasts_are_bounded_and_released(spark):
    table = spark.createDataFrame([(i, "x" * 1000, [1.0] * 10) for i in range(100)], "id long, text string, vec array<double>")
    hinted = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    with session.caches_released():
        assert hinted(session.bounded_broadcast(table))
        assert not hinted(session.bounded_broadcast(table, max_rows=99))
        assert not hinted(session.bounded_broadcast(table, max_bytes=100_000))
        assert table.storageLevel.useMemory
    assert not table.storageLevel.useMemory


def test_stems_are_searched_once(spark, tmp_path, monkeypatch):
    searched = []
    whole = stemming.stem_candidates
    monkeypatch.setattr(stemming, "stem_candidates", lambda words, rules: searched.append({r.word for r in words.collect()}) or whole(words, rules))
    roots = spark.createDataFrame([("sapu",), ("rumah",)], "root string")
    words = lambda *found: spark.createDataFrame([(w,) for w in found], "word string")
    stems = lambda roots, *found: {tuple(r) for r in StemDictionary(spark, str(tmp_path / "stems"), roots).stems(words(*found)).collect()}
    assert stems(roots, "menyapu", "rumah", "xyz") == {("menyapu", "sapu")}
    assert stems(roots, "menyapu", "rumahku", "xyz") == {("menyapu", "sapu"), ("rumahku", "rumah")}
    assert stems(roots, "xyz", "rumahku") == {("rumahku", "rumah")}
    # Other roots: what was found before doesn't count.
    assert stems(roots.where("root = 'sapu'"), "rumahku") == set()
    assert searched == [{"menyapu", "rumah", "xyz"}, {"rumahku"}, {"rumahku"}]
