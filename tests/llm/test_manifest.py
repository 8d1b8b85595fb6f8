"""The manifest's tree against one built node by node."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from conceptlens.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, arrived long, part string, proof string, digest string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return h(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def climb(nodes, fanout):
    """The root of a list of digests, and for each the digests before and after it on every level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for proof, i in zip(proofs, at):
            run, slot = runs[i // fanout], i % fanout
            proof.append(("".join(run[:slot]), "".join(run[slot + 1 :])))
        nodes, at = [h(*run) for run in runs], [i // fanout for i in at]
    return nodes[0], proofs


@pytest.fixture(scope="module")
def rows():
    # Made-up documents: groups of 1 to 70, one without a name, nulls, a repeated row and a repeated id.
    found = [(i, f"text {i}", lang, None, i) for lang, n in (("de", 1), ("en", 70), (None, 17), ("é", 16), ("", 2)) for i in range(n)]
    found += [(3, "text 3", "en", None, 3), (3, "other", "en", "s", None), (None, None, "en", None, None)]
    return [(*r, (r[4] or 0) + (r[0] == 5) if r[4] is not None else None, "x", "y", "z") for r in found]


@pytest.mark.parametrize("fanout", [2, 3, 20])
def test_manifest(spark, rows, fanout):
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    fields = [F.col(f) for f in manifest.FIELDS]
    found = manifest.dataset_manifest(table.withColumn("leaf", manifest.row_digest(*fields)), fanout=fanout).collect()

    leaves = [(r[2] or "", r[2] is not None, -1 if r[0] is None else r[0], leaf(r[0], r[3], r[2], r[4], r[1])) for r in rows]
    groups = [(key, [r[3] for r in g]) for key, g in groupby(sorted(leaves, key=lambda r: (r[1], r[0].encode(), r[2], r[3])), lambda r: r[:2])]
    trees = [climb(g, fanout) for _, g in groups]
    root, tops = climb([t[0] for t in trees], fanout)
    expected = [
        (own, subroot, root, proof + top) for (_, g), (subroot, proofs), top in zip(groups, trees, tops) for own, proof in zip(g, proofs)
    ]
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found) == sorted(expected)
    assert {(r.part, r.digest) for r in found} == {("x", "z")}


def test_altered_documents_are_found(spark, rows):
    found = manifest.verified_documents(spark.createDataFrame(rows, SCHEMA), {"n_chars": "arrived"}).collect()
    assert len(found) == len(rows)
    assert all(r.verified == (r.doc_id != 5) == (r.folded_root == r.root) for r in found)
    assert len({r.root for r in found}) == 1


def test_empty_table(spark):
    assert manifest.verified_documents(spark.createDataFrame([], SCHEMA), {}).count() == 0
