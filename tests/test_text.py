"""Text operators on hand-written edge cases."""

import pytest
from pyspark.sql import functions as F

from conceptlens.functions import text as textf
from conceptlens.operators import cleaning, weighting
from conceptlens.sources import lines


def _one(spark, values, schema="v string"):
    return spark.createDataFrame([(v,) for v in values], schema)


def test_split_terms(spark):
    df = _one(spark, ["a  b  ", " a", "", "  ", None])
    got = [r.t for r in df.select(textf.split_terms("v").alias("t")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], []]


def test_tokenize(spark):
    df = _one(spark, ["Anak-anak don't go, b4gus!", "a--b", "", "  \t", "zero​width é́x"])
    got = [r.t for r in df.select(textf.tokenize("v").alias("t")).collect()]
    assert got[0] == ["Anak-anak", "don't", "go", "b4gus"]
    assert got[1] == ["a", "b"]
    assert got[2] == [] and got[3] == []
    # Zero-width spaces and combining marks separate tokens.
    assert got[4] == ["zero", "width", "é", "x"]


def test_letters_only(spark):
    df = spark.createDataFrame([(["b4gus", "anak-anak", "123", "été", "don't"],)], "v array<string>")
    assert df.select(textf.letters_only_all("v").alias("t")).first().t == ["bgus", "anakanak", "", "été", "dont"]


def test_lemmatize(spark):
    toks = spark.createDataFrame([(1, ["went", "home", "Went"])], "doc_id long, tokens array<string>")
    forms = spark.createDataFrame([("went", "go"), ("went", "gone"), ("went", "go")], "form string, lemma string")
    got = cleaning.lemmatize_tokens(toks, forms).first().terms
    # Several lemmas for one form: the smallest wins; matching is case-sensitive.
    assert got == ["go", "home", "Went"]


def test_stem(spark):
    roots = _one(spark, ["makan", "buku", "tulis", "sapu", "main", "baca"], "root string")
    words = "makan makanan bukunya menulis menyapu bermain dibaca bacalah xyzzy".split()
    toks = spark.createDataFrame([(1, words)], "doc_id long, tokens array<string>")
    got = cleaning.stem_words(toks, roots).first().terms
    assert got == "makan makan buku tulis sapu main baca baca xyzzy".split()


def test_filter_terms(spark):
    toks = spark.createDataFrame([(1, "The the go b4gus Rice Rice".split()), (2, [])], "doc_id long, tokens array<string>")
    stop = _one(spark, ["the"], "word string")
    got = {r.doc_id: r.terms for r in cleaning.filter_tokens(toks, stop).collect()}
    assert got == {1: ["the", "rice", "rice"], 2: []}


def test_clean_text(spark):
    docs = spark.createDataFrame([(1, "The b4gus Rice!"), (2, "12 !!"), (3, "")], "doc_id long, text string")
    stop = _one(spark, ["the"], "word string")
    roots = _one(spark, ["rice"], "root string")
    forms = spark.createDataFrame([("x", "y")], "form string, lemma string")
    got = {r.doc_id: r.terms for r in cleaning.clean_text(docs, stop, roots=roots, lemma_forms=forms).collect()}
    assert got == {1: ["bgus", "rice"], 2: [], 3: []}


def test_clean_text_case_does_not_matter(spark):
    docs = spark.createDataFrame([(1, "MeNyApu Rumah-rumah"), (2, "menyapu rumah-rumah")], "doc_id long, text string")
    stop = _one(spark, ["zzz"], "word string")
    roots = _one(spark, ["sapu"], "root string")
    got = {r.doc_id: r.terms for r in cleaning.clean_text(docs, stop, roots=roots).collect()}
    assert got[1] == got[2] == ["sapu", "rumahrumah"]


@pytest.mark.parametrize("most", [500_000, 1])
def test_tokens_are_replaced_in_place(spark, monkeypatch, most):
    monkeypatch.setattr(cleaning, "REPLACED_WORDS", most)
    rows = [(1, "Went İstanbul ΟΔΟΣ don't a1b2c3 the RICE rice"), (2, None), (3, "the"), (4, "x" * 40 + " went")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    stop, roots = _one(spark, ["the", "rice"], "word string"), _one(spark, ["pergi"], "root string")
    forms = spark.createDataFrame([("went", "Pergi"), ("rice", "nasi")], "form string, lemma string")
    cleaned = cleaning.clean_text(docs, stop, roots=roots, lemma_forms=forms)
    assert {r.doc_id: r.terms for r in cleaned.collect()} == {
        1: ["pergi", "stanbul", "οδος", "dont", "abc", "nasi", "nasi"], 2: [], 3: [], 4: ["x" * 40, "pergi"]
    }
    if most > 1:
        # No row for each token, which would have to be sorted back into its document.
        assert "Generate" not in cleaned._jdf.queryExecution().executedPlan().toString()


def test_drop_short_docs(spark):
    df = spark.createDataFrame([(["a"],), (["a", "a"],), (["a", "", "b"],)], "terms array<string>")
    assert [r.terms for r in weighting.drop_short_docs(df).collect()] == [["a", "a"], ["a", "", "b"]]


def test_read_dictionary(spark):
    df = _one(spark, ["makan 120", "makan 7", "buku", "", " lead", "Buku x"], "line string")
    got = sorted(r.root for r in lines.read_dictionary(df).collect())
    assert got == ["", "Buku", "buku", "makan"]


def test_read_stopwords_verbatim(spark):
    df = _one(spark, ["cun", "Cun", "cun ", "cun", ""], "word string")
    assert sorted(r.word for r in lines.read_stopwords(df).collect()) == ["", "Cun", "cun", "cun "]


def test_line_files_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, "sara", "train", "a  b  "), (2, "normal", "test", " "), (3, "sara", "train", "x")],
        "line_id long, label string, split string, text string",
    )
    joined = lines.token_lines_round_trip(df)
    assert {r.line_id: r.text for r in joined.collect()} == {1: "a  b", 2: "", 3: "x"}
    path = str(tmp_path / "out")
    lines.write_line_files(joined.select("label", "split", "text"), path)
    back = lines.read_line_files(spark, path)
    got = sorted((r.label, r.split, r.text) for r in back.collect())
    assert got == [("normal", "test", ""), ("sara", "train", "a  b"), ("sara", "train", "x")]
    # Overwrite replaces earlier output.
    lines.write_line_files(joined.where(F.col("line_id") == 3).select("label", "split", "text"), path)
    assert lines.read_line_files(spark, path).count() == 1


def test_search_words(spark):
    df = _one(spark, ["  Rara  Desi ", "", None, "ONE"])
    got = [r.w for r in df.select(textf.search_words("v").alias("w")).collect()]
    assert got == [["rara", "desi"], [], [], ["one"]]


@pytest.mark.parametrize("n_parts", [1, 5])
def test_vocabulary_ties_and_partitioning(spark, n_parts):
    docs = spark.createDataFrame(
        [(1, ["b", "a", "c", "c"]), (2, ["a", "b", ""]), (3, ["d", "d", "d"])], "doc_id long, terms array<string>"
    ).repartition(n_parts)
    vocab = weighting.build_vocabulary(docs, vocab_size=3).orderBy("term_id").collect()
    assert [(r.term_id, r.term, r.total_count) for r in vocab] == [(0, "d", 3), (1, "a", 2), (2, "b", 2)]


def test_tokenize_long_hyphen_chain(spark):
    chain = "-".join(["a"] * 15_000)  # made up: one "word" of 30,000 characters
    row = spark.createDataFrame([(f"x {chain}- y",)], "text string").select(textf.tokenize("text").alias("t")).first()
    assert row.t == ["x", chain, "y"]
