"""What is shuffled and stored: ids and sums, not texts, vectors or a row for each word."""

import datetime as dt

import numpy as np
import pytest

from conceptlens.operators import search, similarity
from conceptlens.plans.model import LsaModel
from conceptlens.session import cut_lineage
from conceptlens.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def model(spark):
    texts = [(1, "sara", ["api", "marah", "api"]), (2, "normal", ["kopi", "pagi"]), (3, "normal", ["pagi", "api", "kopi"])]
    return LsaModel.fit(spark.createDataFrame(texts, "doc_id long, label string, terms array<string>"), k=2)


def test_texts_stay_where_they_are_read(spark, tmp_path):
    day = dt.datetime(2026, 3, 1)
    # Made-up comments: the first came three times, one has no id and came twice.
    rows = [(i, "sara", "train", 1, 7, "u", day, day, f"text {i}") for i in (1, 2, None, 1, 3, None, 1)]
    spark.createDataFrame(rows, tables.COMMENT_LINES).repartition(3).write.parquet(str(tmp_path / "comment_lines.parquet"))
    lines = tables.comment_lines(spark, str(tmp_path))
    assert sorted((r.line_id or 0, r.text) for r in lines.collect()) == [(0, "text None"), (1, "text 1"), (2, "text 2"), (3, "text 3")]
    assert lines.columns == tables.COMMENT_LINES.names
    # The ids that came again are a cached table with a shuffle of its own, in which no text takes part.
    shuffled = [x for x in plan(lines).splitlines() if "Exchange hashpartitioning" in x]
    assert shuffled and all("line_id" in x or "_id" in x for x in shuffled)
    assert "SortAggregate" not in plan(lines) and "first(text" not in plan(lines)


def test_words_of_documents_are_not_stored(model):
    assert not model.weights.is_cached


def test_stored_tables_are_read_by_column(spark):
    stored = cut_lineage(spark.createDataFrame([(1, "a"), (2, None)], "n long, s string"))
    assert [tuple(r) for r in stored.orderBy("n").collect()] == [(1, "a"), (2, None)]
    assert "ReadSchema: struct<n:bigint>" in plan(stored.select("n"))


@pytest.mark.parametrize("entries", [60, 1 << 22])
def test_longest_items_in_steps_miss_nothing(monkeypatch, entries):
    monkeypatch.setattr(similarity, "FIRST_ROWS", 8)
    monkeypatch.setattr(similarity, "CHUNK_ENTRIES", entries)
    rng = np.random.default_rng(8)
    items = rng.standard_normal((300, 3)) * np.exp(rng.uniform(-3, 1, (300, 1)))
    items[40:70] = items[0]  # copies
    items = items[np.argsort(-np.linalg.norm(items, axis=1), kind="stable")]
    asked = np.vstack([rng.standard_normal((30, 3)), np.zeros((1, 3))])
    ids, ns = rng.permutation(300), 1 + np.arange(31) % 12
    rows, cols, scores, last = similarity._best_by_length(asked, ns, items, np.linalg.norm(items, axis=1), ids)
    for i, own in enumerate(np.round(asked @ items.T, 9)):
        best = np.lexsort((ids, -own))[: ns[i]]
        assert cols[rows == i].tolist() == best.tolist()
        assert own[best[-1]] - 1e-6 < last[i] <= own[best[-1]]
