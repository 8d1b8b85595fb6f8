"""Model stages, settings grid and output folders."""

import re

import pytest
from pyspark.sql import functions as F

from conceptlens.functions.stemming import stem_candidates
from conceptlens.operators import classify, cleaning, latent, search
from conceptlens.plans import model as fitting
from conceptlens.plans import output, queries
from conceptlens.plans.model import LsaModel


def test_weighting_runs_without_decomposition(spark, monkeypatch):
    def fail(*args, **kwargs):
        raise AssertionError("decomposed")

    monkeypatch.setattr(latent, "truncated_svd", fail)
    docs = spark.createDataFrame([(1, "sara", ["a", "b", "a"]), (2, "normal", ["b", "c"])], "doc_id long, label string, terms array<string>")
    model = LsaModel.fit(docs)
    assert [r.term for r in model.vocabulary.orderBy("term_id").collect()] == ["a", "b", "c"]
    assert {(r.doc_id, r.term_id): r.tf for r in model.weights.collect()} == {(1, 0): 2, (1, 1): 1, (2, 1): 1, (2, 2): 1}
    with pytest.raises(AssertionError, match="decomposed"):
        model.sigma


def predictions(spark, rows):
    return spark.createDataFrame(rows, "k int, threshold double, label string, predicted_label string")


def test_grid_has_every_setting_without_test_lines(spark):
    grid = classify.grid_search(predictions(spark, [])).collect()
    assert len(grid) == 10
    assert all((r.tp, r.fp, r.fn, r.tn, r.precision, r.recall) == (0, 0, 0, 0, None, None) for r in grid)


def test_grid_and_ranking(spark):
    rows = [(17, 0.5, "sara", "sara"), (17, 0.5, "normal", "sara"), (17, 0.5, "sara", "normal")]
    rows += [(18, 0.5, "sara", "sara"), (18, 0.55, "sara", "sara"), (18, 0.6, "normal", "normal")]
    grid = classify.grid_search(predictions(spark, rows))
    found = {(r.k, r.threshold): (r.tp, r.fp, r.fn, r.tn, r.precision, r.recall) for r in grid.collect()}
    assert found[17, 0.5] == (1, 1, 1, 0, 0.5, 0.5)
    assert found[18, 0.6] == (0, 0, 0, 1, None, None)
    ranked = [(r.k, r.threshold) for r in classify.rank_settings(grid).orderBy("rank").collect()]
    # Equal recall: larger k and threshold first; settings without a recall come last.
    assert ranked[:4] == [(18, 0.55), (18, 0.5), (17, 0.5), (18, 0.7)]


def test_prefix_is_the_longest_match_even_if_too_little_is_left(spark):
    words = spark.createDataFrame([("menea",), ("menulis",)], "word string")
    found = {(r.word, r.candidate) for r in stem_candidates(words).collect()}
    assert {c for w, c in found if w == "menea"} == {"menea"}
    assert ("menulis", "tulis") in found


def test_results_of_an_earlier_call_stay(spark, tmp_path):
    spark.conf.set(output.OUTPUT_CONF, str(tmp_path))
    try:
        frames = [output.write_and_reload(spark.range(n), output.call_dir(spark, "job", "/data")) for n in (3, 5)]
        assert [f.count() for f in frames] == [3, 5]
        assert output.job_dir(spark, "job", "/data") == output.job_dir(spark, "job", "/data")
    finally:
        spark.conf.unset(output.OUTPUT_CONF)


def test_tagged_lemmas(spark):
    lines = spark.createDataFrame(
        [(1, [("Saw", "VB"), ("saw", "NN"), ("odd", None)]), (2, [])], "line_id long, tokens array<struct<word: string, tag: string>>"
    )
    lemmas = spark.createDataFrame([("saw", "VB", "see"), ("SAW", "VB", "sew"), ("odd", "JJ", "even")], "form string, tag string, lemma string")
    found = {r.line_id: r.terms for r in cleaning.lemmatize_tagged(lines, lemmas).collect()}
    assert found == {1: ["see", "saw", "odd"], 2: []}


def test_stored_model_and_word_contributions(spark, tmp_path):
    # Made-up training lines.
    texts = [("sara", "api marah api"), ("sara", "marah benci"), ("normal", "kopi pagi"), ("normal", "pagi api kopi")]
    docs = [(i, label, text.split()) for i, (label, text) in enumerate(texts)]
    fitted = LsaModel.fit(spark.createDataFrame(docs, "doc_id long, label string, terms array<string>"), k=3)
    fitted.save(str(tmp_path / "model"))
    loaded = LsaModel.load(spark, str(tmp_path / "model"))
    assert (loaded.sigma, loaded.n_docs, loaded.n_terms) == (fitted.sigma, 4, 5)

    rows = [(1, ["api", "marah", "api", "unknown"]), (2, ["kopi"]), (3, [])]
    lines = spark.createDataFrame(rows, "line_id long, terms array<string>").withColumn("label", F.lit("sara"))
    near = [queries._neighbours(m, lines, "line_id", [3]) for m in (fitted, loaded)]
    expected, found = ({(r.line_id, r.doc_id): r.score for r in n.collect()} for n in near)
    assert found == pytest.approx(expected)

    parts = queries.word_contributions(loaded, lines, near[1]).collect()
    assert sorted((r.line_id, r.term) for r in parts) == [(1, "api"), (1, "marah"), (2, "kopi")]
    for line in (1, 2):
        whole = sum(score for (i, doc), score in found.items() if i == line and doc < 2)
        assert sum(r.contribution for r in parts if r.line_id == line) == pytest.approx(whole, abs=1e-9)


def test_words_are_added_up_before_they_are_shuffled(spark, capsys):
    texts = [(1, "sara", ["api", "marah", "api"]), (2, "normal", ["kopi", "pagi"]), (3, "normal", ["pagi", "api", "kopi"])]
    docs = spark.createDataFrame(texts, "doc_id long, label string, terms array<string>")
    model = LsaModel.fit(docs, k=2)
    folded = search.fold_in_terms(docs, model, "doc_id", "terms")
    by_term = search.fold_in(search.query_vectors(docs, model.vocabulary, "doc_id", "terms"), model, "doc_id")
    found, expected = ({r.doc_id: r.qvec for r in f.collect()} for f in (folded, by_term))
    assert found.keys() == {1, 2, 3}
    assert all(found[i] == pytest.approx(expected[i], abs=1e-9) for i in expected)
    capsys.readouterr()
    folded.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(doc_id" in plan
    assert not re.search(r"hashpartitioning\(doc_id#\w+, term_id", plan)


def test_partitions_of_the_decomposition_are_bounded(spark, monkeypatch):
    seen = []
    whole = latent.truncated_svd
    monkeypatch.setattr(latent, "truncated_svd", lambda vectors, *size: seen.append(vectors.rdd.getNumPartitions()) or whole(vectors, *size))
    monkeypatch.setattr(fitting, "SVD_NONZEROS_PER_PARTITION", 1)
    most = fitting.SVD_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    rows = [(i, "sara", [f"w{i % 7}", f"w{i % 5}"]) for i in range(4 * most)]
    docs = spark.createDataFrame(rows, "doc_id long, label string, terms array<string>").repartition(3 * most)
    assert len(LsaModel.fit(docs, k=2).sigma) == 2
    assert seen == [most]
