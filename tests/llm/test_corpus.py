"""Corpus operators against brute force, on small invented texts with odd rows."""

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from conceptlens.llm import archives, byte_pairs, lines, links, near_duplicates, packing, quality, spans, substrings, suffixes, toxicity, vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, places string, size long"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: prose of random syllables, copies, near copies, shared passages, odd rows."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choice(["ka", "lo", "mi", "té", "ru", "sen"]) for _ in range(draw.randint(1, 5)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage = prose(60)
    found = [prose(draw.randint(40, 160)) for _ in range(20)]
    found += [found[0], found[0], found[1].replace(found[1].split()[70 % len(found[1].split())], "Other", 1)]
    found += [f"{prose(30)} {passage} {prose(20)}" for _ in range(4)] + [f"{passage}\n{passage}"]
    return [*found, None, "", " \n\t ", "one two", "ONE two", "ab" * 30_000, "x " * 3_000, "line\n" * 20]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, "clash", 1) for i, t in enumerate(texts)], SCHEMA)


def later_bytes(texts, length):
    seen, left = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, int)
        for k in range(len(raw) - length + 1):
            if raw[k : k + length] in seen:
                gone[k] += 1
                gone[k + length] -= 1
            seen.add(raw[k : k + length])
        left[i] = bytes(b for b, g in zip(raw, np.cumsum(gone)) if not g)
    return left


def test_spans(documents, texts):
    assert {r.doc_id: bytes(r.kept) for r in spans.span_dedup(documents).collect()} == later_bytes(texts, 100)


def test_suffix_order():
    draw = random.Random(1)
    for _ in range(300):
        letters = np.array([draw.randint(1, 3) for _ in range(draw.randint(0, 40))], np.int64)
        plain = sorted(range(len(letters)), key=lambda i: letters[i:].tolist())
        assert suffixes.difference_cover_order(letters).tolist() == plain
        assert suffixes.suffix_order(letters)[0].tolist() == plain


def test_substrings(documents, texts):
    words = [WORD.findall(t or "") for t in texts]
    count = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = {}
    for k, w in enumerate(words):
        gone = {j for i in range(len(w) - 34) if count[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected[k] = " ".join(x for i, x in enumerate(w) if i not in gone)
    assert {r.doc_id: r.kept_text for r in substrings.substring_dedup(documents).collect()} == expected


def test_near_duplicates(documents, texts):
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(documents).collect()}
    assert found == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_stages_keep_one_of_repeated_rows(spark, texts):
    # Made-up rows: the first comes twice, as in a second delivery; another text has the id of the second.
    rows = [(1, texts[3]), (1, texts[3]), (2, texts[4]), (2, texts[5]), (3, texts[6])]
    left = spark.createDataFrame(rows, "doc_id long, text string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, "")
    assert sorted((r.doc_id, r.text) for r in left.collect()) == sorted(set(rows))


def test_stages_keep_rows_without_id(spark, texts):
    rows = [(None, texts[3]), (None, texts[3]), (1, texts[4])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (lines.without_repeated_lines, substrings.without_repeated_passages):
        assert Counter(map(tuple, stage(table).collect())) == Counter(rows)


def test_stages_keep_columns_of_any_name(spark, texts):
    own = ["places", "numbers", "n_words", "n_lines", "n_removed", "kept_text"]
    rows = [(i, texts[i], *range(len(own))) for i in (3, 4, 5)]
    left = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} long" for c in own)]))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, "")
    assert left.columns == ["doc_id", "text", *own]
    assert sorted(map(tuple, left.collect())) == rows


def test_lines(spark):
    # Made-up lines: a near copy, an exact copy, a short line that repeats, and one without words that may.
    line = "the harbour master counts every crate before the evening tide comes in again, and lamps are lit along the whole of the old sea wall"
    rows = [(1, f"{line}\nshort\n}}"), (2, line.replace("evening", "morning") + "\nshort\n}\n" + line), (3, None), (4, "")]
    found = lines.line_dedup(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.kept_text, r.n_removed) for r in found} == {1: (rows[0][1], 0), 2: ("}", 3), 3: ("", 0), 4: ("", 0)}


def test_variants_of_a_template_line(spark, monkeypatch):
    # Made-up lines: variants of one template that are too far from each other, each with a near copy.
    draw = random.Random(3)
    letters = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    template = letters(170)
    rows = []
    for i in range(150):
        own = letters(24)
        rows += [(2 * i, f"{template}{own}{letters(3)}"), (2 * i + 1, f"{template}{own}{letters(3)}")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    shingled = [{t[k : k + 7] for k in range(len(t) - 6)} for _, t in rows]
    alike = lambda a, b: 100 * len(shingled[a] & shingled[b]) >= 80 * len(shingled[a] | shingled[b])
    assert all(alike(a, b) == (a // 2 == b // 2) for a in range(300) for b in range(a))
    # Small blocks, so that one key fills several.
    monkeypatch.setattr(links, "BLOCK", 64)
    assert {r.doc_id for r in lines.line_dedup(table).where("n_removed = 1").collect()} == set(range(1, 300, 2))


def test_quality(documents, texts):
    found = {r.doc_id: r for r in quality.quality_rules(documents).collect()}
    for i, text in enumerate(texts):
        w = WORD.findall(text or "")
        count = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        covered = {j for k in range(len(w) - 2) if count[tuple(w[k : k + 3])] > 1 for j in range(k, k + 3)}
        assert (found[i].n_words, found[i].n_repeat_words) == (len(w), len(covered))
        assert found[i].base_failed == (len(w) < 50 or 2 * len(covered) > len(w))
    assert quality.keep_good_documents(documents).columns == documents.columns


def test_packing(documents, texts):
    tokenizers = pytest.importorskip("tokenizers")
    rows = packing.packed_documents(documents).collect()
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = {(r.doc_id, r.start): (r.length, r.ids_crc32, r.doc_tokens) for r in rows}
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        while at < len(ids):
            length, crc, total = pieces.pop((i, at))
            assert (crc, total) == (zlib.crc32(ids[at : at + length].tobytes()), len(ids))
            at += length
    assert not pieces
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 4096
    assert packing.best_fill({5: 1, 4: 2, 3: 3}, 5, 11) == {5: 1, 3: 2}


def test_byte_pairs(documents, texts):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_pairs.read_ranks(path)
    plain = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in byte_pairs.encode_documents(documents, path).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_archives(spark, tmp_path):
    # The third page is made up to look like a record of its own.
    rows = [(1, "http://a", "x"), (2, None, "x"), (3, "http://c", "WARC/1.1\r\n\r\n"), (4, "http://d", None), (5, "http://e", "")]
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    captures = archives.assemble_captures(archives.read_records(spark, str(tmp_path / "w"))).collect()
    kinds = {r.metadata.page_id: (r.response.record_type, r.response.payload_bytes) for r in captures}
    assert kinds == {1: ("revisit", 1), 2: ("response", 1), 3: ("response", 12), 4: ("revisit", 0), 5: ("response", 0)}
    assert all(r.request.target_uri == r.response.target_uri for r in captures)


def test_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, -1.0]), (3, None), (4, [float("nan"), 1.0]), (50, [-1.0, 0.1])]
    found = vectors.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0] == [(1, 32768), (2, 32768), (50, -65536)]


def test_vectors_with_ties(spark):
    draw = np.random.default_rng(5)
    plain = draw.integers(-3, 4, (300, 8))
    rows = [(i, (v / 256).tolist()) for i, v in enumerate(plain)]
    found = vectors.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    expected = set()
    for q in range(0, 300, 50):
        order = sorted((-int(plain[q] @ v), i) for i, v in enumerate(plain) if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(order, 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == expected


def best_segments(scores, start=0):
    """The segment of highest score, then those on either side of it."""
    spans = [(sum(scores[a:b]), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    score, a, b = max(spans, default=(0, 0, 0))
    if score <= 0:
        return []
    return [*best_segments(scores[:a], start), (start + a, start + b - 1, score), *best_segments(scores[b:], start + b)]


def test_toxic_segments():
    draw = np.random.default_rng(6)
    for _ in range(100):
        places = np.flatnonzero(draw.random(30) < 0.4)
        weights = draw.random(len(places)) * 1.5
        scores = np.full(30, -toxicity.DRIFT)
        scores[places] = weights
        found = toxicity.segments(places, weights)
        expected = best_segments(scores.tolist())
        assert [x[:2] for x in found] == [x[:2] for x in expected]
        assert np.allclose([x[2] for x in found], [x[2] for x in expected])


def test_toxic_segments_of_a_long_text():
    # Spaced tokens that never join took the square of their number when each search began anew.
    began = time.process_time()
    assert len(toxicity.segments(np.arange(200_000) * 20, np.ones(200_000))) == 200_000
    assert time.process_time() - began < 5


def test_toxicity(spark):
    # Made-up comments; "scum" stands for abuse.
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices("a quiet walk along the river bank today".split(), k=30)) + " scum" * (i % 5 == 0)) for i in range(900)]
    documents = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(900)], "doc_id long, toxic int")
    found = toxicity.toxicity(documents, labels).where("held_out and doc_id < 900").collect()
    assert found and all(r.predicted == (r.doc_id % 5 == 0) for r in found)


def test_empty_tables(spark, documents):
    none = documents.where("false")
    for operator in (spans.span_dedup, substrings.substring_dedup, near_duplicates.near_duplicates, lines.line_dedup, packing.packed_documents):
        assert operator(none).count() == 0
