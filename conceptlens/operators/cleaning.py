"""Text cleaning: tokenise, lemmatise, strip non-letters, stem and filter.

What becomes of a token depends on the token alone. So it is found out once for each
distinct word. Most words follow a plain rule, and only the others are sent to the
tasks. These replace the tokens inside each document's array, so that no token is a
row that would have to be sorted back into its document. If too many words break the
rule, the words are joined instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conceptlens.functions import stemming
from conceptlens.functions.text import MIN_TERM_LENGTH, is_plain_word, letters_only, tokenize
from conceptlens.session import DEFAULT_BROADCAST_ROWS, bounded_broadcast, is_small, keep

# Words, and bytes of them, that each task may hold to replace tokens by.
REPLACED_WORDS = 500_000
REPLACED_BYTES = 64 << 20


def lemma_table(lemma_forms: DataFrame) -> DataFrame:
    """One lemma per form: the smallest in code-point order; repeated rows collapse."""
    return (
        lemma_forms.where(F.col("form").isNotNull() & F.col("lemma").isNotNull())
        .groupBy("form")
        .agg(F.min("lemma").alias("lemma"))
    )


def stem_table(
    words: DataFrame,
    roots: DataFrame,
    rules: stemming.AffixRules = stemming.INDONESIAN,
) -> DataFrame:
    """``(word, stem)`` for the distinct words whose first dictionary candidate differs.

    ``words`` has one row per distinct word (column ``word``); ``roots`` is the
    dictionary (column ``root``). Words found nowhere, or that are roots
    themselves, are absent: they keep their own form.
    """
    cands = stemming.stem_candidates(words, rules)
    dictionary = bounded_broadcast(roots.select(F.col("root").alias("candidate")).distinct())
    hits = cands.join(dictionary, "candidate", "left_semi")
    best = hits.groupBy("word").agg(F.min_by("candidate", "priority").alias("stem"))
    return best.where(F.col("stem") != F.col("word"))


def stem_words(tokens: DataFrame, roots: DataFrame, rules: stemming.AffixRules = stemming.INDONESIAN) -> DataFrame:
    """Per-document stemming of an array column ``tokens`` (lower-cased first)."""
    lowered = tokens.withColumn("tokens", F.transform("tokens", F.lower))
    stems = stem_table(_distinct_words(lowered), roots, rules)
    return replace_tokens(lowered, stems.select("word", F.col("stem").alias("term")))


def _distinct_words(docs: DataFrame) -> DataFrame:
    return docs.select(F.explode("tokens").alias("word")).where(F.col("word").isNotNull()).distinct()


def _apply_stems(exploded: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace tokens by what ``find`` returns for their distinct words."""
    words = exploded.select(F.col("tok").alias("word")).where(F.col("word").isNotNull()).distinct()
    stems = bounded_broadcast(find(words), DEFAULT_BROADCAST_ROWS)
    return (
        exploded.join(stems, exploded["tok"] == stems["word"], "left")
        .withColumn("tok", F.coalesce(F.col("stem"), F.col("tok")))
        .drop("word", "stem")
    )


def _apply_lemmas(exploded: DataFrame, lemma_forms: DataFrame) -> DataFrame:
    lemmas = bounded_broadcast(lemma_table(lemma_forms))
    return (
        exploded.join(lemmas, exploded["tok"] == lemmas["form"], "left")
        .withColumn("tok", F.coalesce(F.col("lemma"), F.col("tok")))
        .drop("form", "lemma")
    )


def _stop_flag(exploded: DataFrame, stop_set: DataFrame) -> DataFrame:
    stops = bounded_broadcast(stop_set.select(F.col("word").alias("stop_word")).distinct())
    return exploded.join(stops, exploded["tok"] == stops["stop_word"], "left").withColumn(
        "is_stop", F.col("stop_word").isNotNull()
    ).drop("stop_word")


def _same(word: str) -> str:
    return word


def _letters_rule(strip: bool) -> Callable[[str], str | None]:
    """What becomes of most words: lower-cased if they are long enough and all letters, or are so once stripped."""

    def rule(word: str) -> str | None:
        if not word.isalpha():
            word = "".join(filter(str.isalpha, word)) if strip else ""
        return word.lower() if len(word) >= MIN_TERM_LENGTH else None

    return rule


def _rule_breaker(rule: Callable[[str], str | None]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, terms = (column.to_pylist() for column in batch.columns)
            yield batch.filter(pa.array([rule(w) != t for w, t in zip(words, terms)], pa.bool_()))

    return run


def _replacer(found: dict[str, str | None], rule: Callable[[str], str | None]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *keys, tokens = batch.columns
            words = tokens.flatten().dictionary_encode()
            distinct = words.dictionary.to_pylist()
            terms = pa.array([found[w] if w in found else rule(w) for w in distinct], words.type.value_type).take(words.indices)
            kept = np.append(0, np.cumsum(terms.is_valid().to_numpy(zero_copy_only=False)))
            ends = tokens.offsets.to_numpy()
            terms = pa.ListArray.from_arrays(pa.array(kept[ends - ends[0]], pa.int32()), terms.drop_null())
            yield pa.RecordBatch.from_arrays([*keys, terms], [*batch.schema.names[:-1], "terms"])

    return run


def replace_tokens(docs: DataFrame, table: DataFrame, rule: Callable[[str], str | None] = _same) -> DataFrame:
    """``terms`` instead of the array ``tokens``: for each token its ``term`` in ``table`` (word, term), a word once.

    Where that is null, the token is left out; one that isn't in the table stays. ``rule`` says what becomes of
    most words, and has no influence on the result if all words are in the table. Order is kept; no tokens, or
    null for them, give an empty array.
    """
    keys = [c for c in docs.columns if c != "tokens"]
    docs = docs.select(*keys, F.array_compact(F.coalesce("tokens", F.array().cast("array<string>"))).alias("tokens"))
    table = table.select("word", "term")
    others = keep(table.mapInArrow(_rule_breaker(rule), table.schema))
    if is_small(others, REPLACED_WORDS, REPLACED_BYTES):
        entries = others.toArrow().to_pydict()
        found = dict(zip(entries["word"], entries["term"]))
        return docs.mapInArrow(_replacer(found, rule), docs.withColumnRenamed("tokens", "terms").schema)
    placed = docs.select(*keys, F.posexplode_outer("tokens").alias("pos", "tok"))
    joined = placed.join(table.withColumn("found", F.lit(True)), F.col("tok") == F.col("word"), "left")
    term = F.when(F.col("found"), F.col("term")).otherwise(F.col("tok"))
    # collect_list skips the nulls of tokens that are left out.
    kept = F.collect_list(F.when(term.isNotNull(), F.struct("pos", term.alias("t"))))
    return joined.groupBy(*keys).agg(F.transform(F.sort_array(kept), lambda s: s["t"]).alias("terms"))


def _plain_term(token: Column) -> Column:
    """The token in lower case if it is long enough and all letters, else null."""
    return F.when(is_plain_word(token), F.lower(token))


def filter_tokens(tokens: DataFrame, stop_set: DataFrame) -> DataFrame:
    """Keep tokens longer than two code points, not stop words (exact match) and all
    letters, then lower-case them. Order and repeats are kept."""
    words = _stop_flag(_distinct_words(tokens).withColumn("tok", F.col("word")), stop_set)
    terms = words.select("word", F.when(~F.col("is_stop"), _plain_term(F.col("tok"))).alias("term"))
    return replace_tokens(tokens, terms, _letters_rule(strip=False))


def lemmatize_tokens(tokens: DataFrame, lemma_forms: DataFrame) -> DataFrame:
    """Replace each token found as a form by its lemma; others pass through unchanged."""
    return replace_tokens(tokens, lemma_table(lemma_forms).select(F.col("form").alias("word"), F.col("lemma").alias("term")))


def clean_text(
    docs: DataFrame,
    stop_set: DataFrame,
    roots: DataFrame | None = None,
    lemma_forms: DataFrame | None = None,
    strip_non_letters: bool = True,
    lowercase_first: bool = True,
    rules: stemming.AffixRules = stemming.INDONESIAN,
    text_col: str = "text",
    stems: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The whole cleaning job, one output row per input row.

    Stages, each optional except tokenising and filtering: lower-case the text,
    tokenize, replace lemma forms, delete non-letters, stem against ``roots``,
    then keep terms longer than two code points that are all letters and not
    stop words, lower-cased. All other input columns are kept; the text column is
    replaced by ``terms``.

    ``stems`` may give the stems of distinct words from elsewhere, such as a stored dictionary, instead
    of a search in ``roots``.
    """
    if stems is None and roots is not None:
        stems = lambda words: stem_table(words, roots, rules)
    text = F.lower(F.col(text_col)) if lowercase_first else F.col(text_col)
    docs = docs.select(*[c for c in docs.columns if c != text_col], tokenize(text).alias("tokens"))
    words = _distinct_words(docs).withColumn("tok", F.col("word")).withColumnRenamed("word", "token")
    if lemma_forms is not None:
        words = _apply_lemmas(words, lemma_forms)
    if strip_non_letters:
        words = words.withColumn("tok", letters_only(F.col("tok")))
    if stems is not None:
        # A lemma may have a capital, but roots and stop words are looked up in lower case.
        words = _apply_stems(keep(words.withColumn("tok", F.lower("tok"))), stems)
    words = _stop_flag(words, stop_set)
    words = words.select(F.col("token").alias("word"), F.when(~F.col("is_stop"), _plain_term(F.col("tok"))).alias("term"))
    return replace_tokens(docs, words, _letters_rule(strip_non_letters))


def lemmatize_tagged(lines: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Replace ``tokens`` (word, tag) by ``terms``: each word's lemma under its tag, in order.

    ``lemmas`` holds form, tag and lemma. Forms are compared in lower case; of several lemmas the
    first by alphabet is taken. Words without an entry, or without a tag, stay as they are.
    """
    table = lemmas.groupBy(F.lower("form").alias("form"), "tag").agg(F.min("lemma").alias("lemma"))
    tokens = lines.select("line_id", F.posexplode("tokens").alias("place", "token")).select(
        "line_id", "place", "token.word", "token.tag", F.lower("token.word").alias("form")
    )
    found = tokens.join(bounded_broadcast(table), ["form", "tag"], "left")
    placed = F.struct("place", F.coalesce("lemma", "word").alias("term"))
    terms = found.groupBy("line_id").agg(F.transform(F.sort_array(F.collect_list(placed)), lambda t: t["term"]).alias("terms"))
    return lines.drop("tokens").join(terms, "line_id", "left").withColumn(
        "terms", F.coalesce("terms", F.array().cast("array<string>"))
    )
