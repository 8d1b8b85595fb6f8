"""Column expressions for text: splitting, tokenising and token tests.

All of them are built-in Spark expressions, so they run inside the JVM and take
part in whole-stage code generation (apart from the higher-order array forms,
which Spark interprets per element).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: letters or digits, optionally joined by single hyphens or apostrophes.
# Everything else (blanks, punctuation, symbols, emoji, combining marks,
# zero-width characters) separates tokens. The quantifiers never give back what they
# matched, so a long chain of hyphens doesn't use up the stack.
TOKEN_PATTERN = r"[\p{L}\p{N}]++(?:[-'][\p{L}\p{N}]++)*+"
NON_LETTER_PATTERN = r"[^\p{L}]"
ALL_LETTERS_PATTERN = r"^\p{L}+$"
# Terms must be longer than this many code points to be kept.
MIN_TERM_LENGTH = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_terms(text: Column | str) -> Column:
    """Split cleaned text on single blanks the way ``String.split(" ")`` does.

    Leading and inner empty strings are kept and trailing ones dropped, so
    ``"a  b  "`` gives ``["a", "", "b"]``, ``""`` gives ``[""]`` and an
    all-blank text gives ``[]``. Only U+0020 separates. Null text gives ``[]``.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return (
        F.when(t.isNull(), F.array().cast("array<string>"))
        .when(t == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def tokenize(text: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Every maximal token match, left to right; null text gives an empty array."""
    t = F.coalesce(_col(text), F.lit(""))
    return F.regexp_extract_all(t, F.lit(pattern), 0)


def letters_only(token: Column | str) -> Column:
    """Delete every character that is not a letter (Unicode category L)."""
    return F.regexp_replace(_col(token), NON_LETTER_PATTERN, "")


def letters_only_all(tokens: Column | str) -> Column:
    """``letters_only`` applied to every element of an array, keeping order and count."""
    return F.transform(_col(tokens), lambda t: letters_only(t))


def is_plain_word(token: Column | str, min_length: int = MIN_TERM_LENGTH) -> Column:
    """Long enough (in code points) and made of letters only."""
    t = _col(token)
    return (F.length(t) >= F.lit(min_length)) & t.rlike(ALL_LETTERS_PATTERN)


def search_words(text: Column | str) -> Column:
    """Lower-case a free-text request and split it on runs of white space."""
    t = F.lower(F.coalesce(_col(text), F.lit("")))
    parts = F.split(t, r"\s+", -1)
    return F.filter(parts, lambda w: w != F.lit(""))


def search_term(text: Column | str) -> Column:
    """A single search word: surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(_col(text), r"^\s+|\s+$", ""))
