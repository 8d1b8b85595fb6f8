"""Vector codes against plain distances to every entry."""

import numpy as np
import pytest

from conceptlens.llm import codes

SCHEMA = "vec_id long, embedding array<double>, label int, v string, code string"


def plain_codes(vectors, parts, entries, rounds):
    """Whole-numbered vectors, in order of id: codes, errors and codebooks."""
    cut = [[[int(x) for x in p] for p in np.split(np.array(v, object), parts)] for v in vectors]
    books = [[v[k] for v in cut[:entries]] for k in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    pick = lambda p, book: min(range(len(book)), key=lambda e: (far(p, book[e]), e))
    for _ in range(rounds):
        for k in range(parts):
            of = [pick(v[k], books[k]) for v in cut]
            for e in set(of):
                mine = [v[k] for v, o in zip(cut, of) if o == e]
                books[k][e] = [sum(x) // len(mine) for x in zip(*mine)]
    code = [[pick(v[k], books[k]) for k in range(parts)] for v in cut]
    return code, [sum(far(v[k], books[k][c[k]]) for k in range(parts)) for v, c in zip(cut, code)], books


@pytest.mark.parametrize("scale", [1.0, 2.0**40])
def test_codes_equal_those_by_all_distances(spark, scale):
    draw = np.random.default_rng(5)
    # Made-up vectors on a coarse grid, so that distances tie; every fifth is the same.
    vectors = draw.integers(-6, 7, (1500, 12)) / 256 * scale
    vectors[::5] = vectors[0]
    rows = [(i, v.tolist(), i % 3 or None, "clash", "clash") for i, v in enumerate(vectors)]
    odd = [(-3, None, 1, "", ""), (-2, [float("nan")] * 12, 1, "", ""), (-1, [None] * 12, 1, "", "")]
    found, books = codes.compress(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), 4, 8, 2)
    code, error, plain = plain_codes(np.floor(vectors * 256).astype(np.int64), 4, 8, 2)
    assert [b.tolist() for b in books] == plain
    found = {r.row.vec_id: (r.code, r.error, r.row.v) for r in found.collect()}
    assert found == {i: (c, min(e, codes.LARGEST), "clash") for i, (c, e) in enumerate(zip(code, error))}


def test_short_lists_leave_out_most_entries():
    draw = np.random.default_rng(1)
    points, book = draw.integers(-150, 150, (8192, 4)), draw.integers(-150, 150, (64, 4))
    points = points[np.argsort(codes.hilbert_keys(points), kind="stable")]
    starts = np.arange(0, len(points), codes.BLOCK)
    lists = codes.short_lists(np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts), book)
    assert lists.mean() < 0.5
    nearest, _ = codes.nearest(points, book, np.arange(64))
    assert lists[np.arange(len(points)) // codes.BLOCK, nearest].all()


def test_hilbert_neighbours_touch():
    points = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)]) * 1023 // 7
    order = np.argsort(codes.hilbert_keys(points), kind="stable")
    steps = abs(np.diff(points[order] * 7 / 1023, axis=0)).sum(axis=1)
    assert steps.max() < 1.1


def test_few_or_no_vectors(spark):
    none, books = codes.compress(spark.createDataFrame([], SCHEMA))
    assert none.count() == 0 and all(b.size == 0 for b in books)
    # Rows without an id, of different lengths, and a repeated one.
    rows = [(None, [1.0], 1, "", ""), (7, [1.0, 2.0], 1, "", ""), (7, [1.0, 2.0], 1, "", ""), (8, [], 1, "", "")]
    found, _ = codes.compress(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.row.vec_id or 0, r.error) for r in found.collect()) == [(0, 0), (7, 0), (7, 0), (8, 0)]
