"""The blocked top-n join and the approximate operators against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conceptlens.operators import approximate, similarity
from conceptlens.operators.index import SearchIndex
from conceptlens.operators.similarity import top_n_join


def _frames(spark, rng, n_q, n_d, width, ties=False):
    qv = rng.standard_normal((n_q, width))
    dv = rng.standard_normal((n_d, width))
    if ties:
        # Made-up duplicate rows and zero rows, so rankings have exact ties.
        dv[5:15] = dv[0]
        dv[20:30] = 0.0
    q = spark.createDataFrame(
        [(int(i), qv[i].tolist(), int(1 + i % 7)) for i in range(n_q)], "qid long, qvec array<double>, n int"
    )
    d = spark.createDataFrame(
        [(int(1000 + j), dv[j].tolist(), "x" if j % 2 else "y") for j in range(n_d)],
        "did long, vec array<double>, tag string",
    )
    return qv, dv, q, d


def _brute(qv, dv, ns, k, metric):
    out = {}
    qk, dk = qv[:, :k], dv[:, :k]
    ids = np.arange(1000, 1000 + len(dv))
    if metric == "cosine":
        qn = np.linalg.norm(qk, axis=1)
        dn = np.linalg.norm(dk, axis=1)
        ok = dn >= 1e-12
        dk, ids = dk[ok] / dn[ok, None], ids[ok]
        qk = qk / qn[:, None]
    s = qk @ dk.T
    for i in range(len(qv)):
        key = np.round(s[i], 9)
        order = np.lexsort((ids, -key))[: ns[i]]
        out[i] = [(int(ids[j]), s[i, j]) for j in order]
    return out


@pytest.mark.parametrize("metric", ["dot", "cosine"])
def test_top_n_join_matches_brute_force(spark, metric):
    rng = np.random.default_rng(3)
    qv, dv, q, d = _frames(spark, rng, 37, 211, 6, ties=True)
    ns = [1 + i % 7 for i in range(37)]
    got = top_n_join(
        q, d, query_key="qid", item_key="did", ks=[4, 6], metric=metric, carry=("tag",),
        item_block_rows=50, query_block_rows=10,
    ).collect()
    for k in (4, 6):
        exp = _brute(qv, dv, ns, k, metric)
        rows = {}
        for r in got:
            if r.k == k:
                rows.setdefault(r.qid, []).append(r)
        for i, hits in exp.items():
            mine = sorted(rows.get(i, []), key=lambda r: r.rank)
            assert [r.did for r in mine] == [h[0] for h in hits]
            assert [r.score for r in mine] == pytest.approx([h[1] for h in hits], abs=1e-9)
            assert [r.rank for r in mine] == list(range(1, len(hits) + 1))
            assert all(r.tag == ("x" if (r.did - 1000) % 2 else "y") for r in mine)


def test_approximate_singular_values(spark):
    rng = np.random.default_rng(5)
    n, m = 300, 120
    a = rng.random((n, m)) * (rng.random((n, m)) < 0.08)
    rows = [(int(i), int(j), float(a[i, j])) for i, j in zip(*np.nonzero(a))]
    weights = spark.createDataFrame(rows, "doc_id long, term_id int, weight double")
    exact = np.linalg.svd(a, compute_uv=False)[:10]
    approx = approximate.randomized_singular_values(weights, m, n, 10)
    assert len(approx) == 10
    assert np.all(np.abs(approx - exact) / exact < 1e-3)
    assert approx[0] <= exact[0] * (1 + 1e-9)


def test_approximate_singular_values_of_low_rank(spark):
    """Fewer directions than asked for, and terms that occur nowhere."""
    a = np.outer([1.0, 2.0, 0.0, 1.0], [3.0, 0.0, 1.0]) + np.outer([0.0, 1.0, 1.0, 0.0], [0.0, 0.0, 2.0])
    rows = [(int(i), int(j), float(a[i, j])) for i, j in zip(*np.nonzero(a))]
    weights = spark.createDataFrame(rows, "doc_id long, term_id int, weight double")
    found = approximate.randomized_singular_values(weights, 5, 4, 10)
    assert found == pytest.approx(np.linalg.svd(a, compute_uv=False)[:2], rel=1e-6)


def test_clustered_search_recall_and_exact_scores(spark):
    rng = np.random.default_rng(8)
    qv, dv, q, d = _frames(spark, rng, 40, 2500, 5)
    ns = [1 + i % 7 for i in range(40)]
    exp = _brute(qv, dv, ns, 5, "dot")
    got = SearchIndex.build(d.withColumnRenamed("did", "doc_id")).search(q, "qid").collect()
    found = {}
    for r in got:
        found.setdefault(r.qid, {})[r.doc_id] = r.score
    recalls = []
    for i, hits in exp.items():
        mine = found.get(i, {})
        assert len(mine) <= ns[i]
        truth = dict(hits)
        recalls.append(sum(1 for h in truth if h in mine) / len(truth))
        for doc, score in mine.items():
            assert score == pytest.approx(float(qv[i] @ dv[doc - 1000]), rel=1e-6, abs=1e-9)
    assert np.mean(recalls) >= 0.9


@pytest.mark.parametrize("n_docs", [60, 900])
def test_clustered_search_misses_nothing(spark, n_docs):
    rng = np.random.default_rng(5)
    vecs = rng.standard_normal((n_docs, 4)) * rng.uniform(0.1, 3, (n_docs, 1))
    asked = rng.standard_normal((6, 4))
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "doc_id long, vec array<double>")
    queries = spark.createDataFrame([(i, v.tolist(), 7) for i, v in enumerate(asked)], "request_id long, qvec array<double>, n int")
    hits = SearchIndex.build(docs).search(queries, "request_id").collect()
    for i, scores in enumerate(asked @ vecs.T):
        mine = [r.doc_id for r in sorted(hits, key=lambda r: r["rank"]) if r.request_id == i]
        assert mine == np.argsort(-scores)[:7].tolist()


@pytest.mark.parametrize("few", [0, 1000])
@pytest.mark.parametrize("longest_rows", [1, 20, 60])
def test_long_items_first(spark, monkeypatch, longest_rows, few):
    """Items of different lengths: all hits are found, and short items are compared with few queries."""
    monkeypatch.setattr(similarity, "FEW_QUERIES", few)
    rng = np.random.default_rng(9)
    qv, dv = rng.standard_normal((50, 6)), rng.standard_normal((400, 6)) * np.exp(rng.uniform(-5, 2, (400, 1)))
    qv[10:20] = qv[0]  # requests that repeat
    qv[20] = 0.0  # ties with all items
    ns = [1 + i % 7 for i in range(50)]
    q = spark.createDataFrame([(i, v.tolist(), n) for i, (v, n) in enumerate(zip(qv, ns))], "qid long, qvec array<double>, n int")
    d = spark.createDataFrame([(1000 + i, v.tolist()) for i, v in enumerate(dv)], "did long, vec array<double>")
    got = top_n_join(q, d, query_key="qid", item_key="did", ks=[4, 6], longest_rows=longest_rows, item_block_rows=50).collect()
    for k in (4, 6):
        for i, hits in _brute(qv, dv, ns, k, "dot").items():
            mine = sorted((r for r in got if r.qid == i and r.k == k), key=lambda r: r["rank"])
            assert [r.did for r in mine] == [h[0] for h in hits]

    named = q.where("qid != 20").select(F.col("qid").cast("string").alias("vector"), "qvec", "n")
    scored, bound, others = similarity.search_longest(named, d, "did", [6], (), longest_rows)
    compared = scored.where(F.col("least") <= bound).join(others, F.col("length") >= F.col("least")).count()
    # One long item can't tell what the seventh hit of a query scores.
    assert compared < {1: 1, 20: 0.3, 60: 0.05}[longest_rows] * 49 * 400


def test_stored_index_reads_only_needed_clusters(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(4)
    centers = rng.standard_normal((12, 5)) * 10
    dv = np.vstack([c + rng.standard_normal((60, 5)) * 0.1 for c in centers])
    docs = spark.createDataFrame([(i, "x", v.tolist()) for i, v in enumerate(dv)], "doc_id long, label string, vec array<double>")
    SearchIndex.build(docs, 12).save(str(tmp_path / "index"))

    monkeypatch.setattr("conceptlens.operators.index.KMeans", None)  # loading and searching fit nothing
    index = SearchIndex.load(spark, str(tmp_path / "index"))
    read = []
    whole = SearchIndex.of_clusters
    monkeypatch.setattr(SearchIndex, "of_clusters", lambda self, wanted: read.append(whole(self, wanted)) or read[-1])
    asked = spark.createDataFrame([(1, centers[3].tolist(), 9), (2, centers[3].tolist(), 3)], "rid long, qvec array<double>, n int")
    hits = index.search(asked, "rid", carry=("label",)).collect()
    for rid, n in ((1, 9), (2, 3)):
        mine = [r.doc_id for r in sorted(hits, key=lambda r: r["rank"]) if r.rid == rid]
        assert mine == np.argsort(-(dv @ centers[3]))[:n].tolist()
    files = {row[0] for part in read for row in part.select(F.input_file_name()).distinct().collect()}
    assert 0 < len({f.split("cluster=")[1].split("/")[0] for f in files}) < 12


def test_empty_index(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, vec array<double>")
    SearchIndex.build(docs).save(str(tmp_path / "index"))
    asked = spark.createDataFrame([(1, [1.0], 9)], "rid long, qvec array<double>, n int")
    assert SearchIndex.load(spark, str(tmp_path / "index")).search(asked, "rid").count() == 0


def test_hits_of_a_block_are_one_row(spark):
    """Few copies of rows and hits move: a small search is one block, and a query's hits there are one row."""
    _, _, q, d = _frames(spark, np.random.default_rng(2), 40, 900, 5)
    found = similarity.block_join(q, d, query_key="qid", item_key="did", ks=[5], metric="cosine").collect()
    assert sorted((r.qid, len(r.hits)) for r in found) == [(i, 1 + i % 7) for i in range(40)]


@pytest.mark.parametrize("entries", [50, 1 << 22])
def test_groups_by_direction_miss_nothing(monkeypatch, entries):
    monkeypatch.setattr(similarity, "CHUNK_ENTRIES", entries)
    rng = np.random.default_rng(6)
    items = (rng.standard_normal((20, 4))[rng.integers(0, 20, 600)] + rng.standard_normal((600, 4)) * 0.1) * rng.uniform(0, 3, (600, 1))
    items[50:150] = items[0]  # copies
    items[200:220] = 0.0
    asked = np.vstack([rng.standard_normal((30, 4)), items[:5], -items[:5], np.zeros((1, 4))])
    ns = 1 + np.arange(len(asked)) % 12
    rows, cols, scores = similarity._Groups(items, np.arange(600)).best(asked, ns, np.full(len(asked), -np.inf))
    for i, hits in _brute(asked, items, ns, 4, "dot").items():
        assert [c + 1000 for c in cols[rows == i]] == [h[0] for h in hits]
        assert scores[rows == i] == pytest.approx([h[1] for h in hits], abs=1e-9)


@pytest.mark.parametrize("metric", ["dot", "cosine"])
@pytest.mark.parametrize("longest_rows", [20, 1_000])
def test_summary_of_hits_needs_no_row_for_each(spark, metric, longest_rows):
    rng = np.random.default_rng(5)
    # The last queries repeat the first ones' vectors, but want fewer hits.
    asked = np.tile(rng.normal(size=(30, 4)), (2, 1)).tolist()
    q = spark.createDataFrame([(i, v, 7 if i < 30 else 3) for i, v in enumerate(asked)], "qid long, qvec array<double>, n int")
    items = [(i, v) for i, v in enumerate(rng.normal(size=(300, 4)).tolist())]
    d = spark.createDataFrame(items, "did long, vec array<double>")
    search = lambda **more: top_n_join(q, d, query_key="qid", item_key="did", ks=[3, 4], metric=metric, longest_rows=longest_rows, **more)
    expected = {}
    for r in search().orderBy("qid", "k", "rank").collect():
        expected.setdefault((r.qid, r.k), []).append(r.did)
    summed = search(summary=lambda hits: F.transform(hits, lambda h: h["did"]))
    assert {(r.qid, r.k): r.answer for r in summed.collect()} == expected
    assert "Generate posexplode" not in summed._jdf.queryExecution().executedPlan().toString()
