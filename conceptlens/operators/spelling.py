"""Words that cleaning can't reduce to a dictionary root, and roots that they may be meant for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conceptlens.functions.text import tokenize
from conceptlens.operators import cleaning
from conceptlens.session import bounded_broadcast, keep


def word_forms(lines: DataFrame) -> DataFrame:
    """``(form, n_uses, n_lines)`` for every token of the lower-cased lines (doc_id, text)."""
    tokens = lines.select(tokenize(F.lower("text")).alias("tokens"))
    # Each use is a row, and so is each line with the form; tasks add them up before any row moves.
    counted = lambda of, use, line: F.transform(of, lambda t: F.struct(t.alias("form"), F.lit(use).alias("use"), F.lit(line).alias("line")))
    rows = tokens.select(F.explode(F.concat(counted("tokens", 1, 0), counted(F.array_distinct("tokens"), 0, 1))).alias("t")).select("t.*")
    return rows.groupBy("form").agg(F.sum("use").alias("n_uses"), F.sum("line").alias("n_lines"))


def _shortened(words: DataFrame, word: str) -> DataFrame:
    """Each word with itself and all it becomes when one character goes."""
    places = F.sequence(F.lit(1), F.length(word))
    less = F.transform(places, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return words.select(word, F.explode(F.array_distinct(F.when(F.length(word) > 0, F.concat(F.array(word), less)).otherwise(F.array(word)))).alias("shared"))


def one_edit_away(words: DataFrame, roots: DataFrame) -> DataFrame:
    """``(term, suggestions)``: for each ``term``, the roots from which one character inserted, deleted or replaced leads to it.

    Two such words have a form in common once each may lose a character, so they meet in an equi-join.
    """
    near = _shortened(words.select("term").distinct(), "term").join(bounded_broadcast(_shortened(roots.select("root").distinct(), "root")), "shared")
    near = near.where(F.levenshtein("term", "root") == 1)
    return near.groupBy("term").agg(F.sort_array(F.collect_set("root")).alias("suggestions"))


def unknown_words(lines: DataFrame, stop_set: DataFrame, roots: DataFrame, lemma_forms: DataFrame) -> DataFrame:
    """Forms of which cleaning keeps a term that is no root: ``(form, term, n_uses, n_lines, suggestions)``.

    Each distinct form is cleaned once, however often it is used.
    """
    forms = keep(word_forms(lines))
    once = forms.select(F.col("form").alias("doc_id"), F.col("form").alias("text"))
    cleaned = cleaning.clean_text(once, stop_set, roots=roots, lemma_forms=lemma_forms)
    terms = cleaned.select(F.col("doc_id").alias("form"), F.explode("terms").alias("term"))
    unknown = keep(terms.join(bounded_broadcast(roots.select(F.col("root").alias("term"))), "term", "left_anti"))
    found = unknown.join(forms, "form").join(one_edit_away(unknown, roots), "term", "left")
    return found.select("form", "term", "n_uses", "n_lines", F.coalesce("suggestions", F.array().cast("array<string>")).alias("suggestions"))
