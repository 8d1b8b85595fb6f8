"""Affix rules and candidate generation for dictionary-based stemming.

A word is reduced by testing candidate forms against a root dictionary in a
fixed priority order; the first candidate found in the dictionary is the stem.
Candidates come from stripping inflectional suffixes and then up to three
prefixes. The rules are data (``AffixRules``), so another language's affixes can
be supplied without touching the operator.

Candidate generation is pure column arithmetic (``regexp_replace``,
``startswith``, ``substr``); the dictionary test is a join done by the caller.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AffixRules:
    """Suffix groups stripped in turn, then prefixes with their recodings.

    ``suffix_groups``: each group removes one final match, longest first; the
    resulting forms are tested before any prefix is removed.
    ``prefixes``: the longest leading match is removed, up to ``max_prefixes``
    times, never leaving fewer than ``min_rest`` code points.
    ``recodings``: letters to put in front of the rest after a given prefix;
    ``""`` stands for the plain rest. Prefixes not listed test the plain rest.
    """

    suffix_groups: tuple[tuple[str, ...], ...]
    prefixes: tuple[str, ...]
    recodings: dict[str, tuple[str, ...]] = field(default_factory=dict)
    max_prefixes: int = 3
    min_rest: int = 3


# Indonesian affixes for confix-stripping stemming: particles, possessive
# pronouns, derivational suffixes, then derivational prefixes. After a nasal
# prefix the dropped first consonant of the root is restored by the recodings.
INDONESIAN = AffixRules(
    suffix_groups=(("lah", "kah", "tah", "pun"), ("ku", "mu", "nya"), ("kan", "an", "i")),
    prefixes=(
        "meny", "meng", "mem", "men", "me",
        "peny", "peng", "pem", "pen", "per", "pe",
        "ber", "be", "ter", "te", "di", "ke", "se",
    ),
    recodings={
        "meny": ("s",),
        "peny": ("s",),
        "meng": ("", "k", "p", "t"),
        "mem": ("", "k", "p", "t"),
        "men": ("", "k", "p", "t"),
        "peng": ("", "k", "p", "t"),
        "pem": ("", "k", "p", "t"),
        "pen": ("", "k", "p", "t"),
    },
)


def suffix_bases(word: Column, rules: AffixRules) -> list[Column]:
    """The word, then the word after each suffix group in turn (unchanged when absent)."""
    forms = [word]
    current = word
    for group in rules.suffix_groups:
        alternatives = "|".join(re.escape(s) for s in sorted(group, key=len, reverse=True))
        current = F.regexp_replace(current, f"(?:{alternatives})$", "")
        forms.append(current)
    return forms


def _longest_prefix(x: Column, rules: AffixRules) -> Column:
    """The longest listed prefix of ``x``, or null if it leaves too few letters or there is none."""
    ordered = sorted(rules.prefixes, key=len, reverse=True)
    expr = None
    for p in ordered:
        enough = F.when(F.length(x) - F.lit(len(p)) >= F.lit(rules.min_rest), F.lit(p))
        expr = F.when(x.startswith(p), enough) if expr is None else expr.when(x.startswith(p), enough)
    return expr


def _variants(prefix: Column, rest: Column, rules: AffixRules) -> Column:
    """Forms to test after removing ``prefix``: the rest with any recoded letters."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for p, letters in rules.recodings.items():
        groups.setdefault(tuple(letters), []).append(p)
    expr = None
    for letters, plist in groups.items():
        arr = F.array(*[F.concat(F.lit(c), rest) if c else rest for c in letters])
        cond = prefix.isin(*plist)
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    plain = F.array(rest)
    return plain if expr is None else expr.otherwise(plain)


def stem_candidates(words: DataFrame, rules: AffixRules = INDONESIAN, word_col: str = "word") -> DataFrame:
    """One row per (word, candidate) with its ``priority`` (lower is tested first).

    All suffix forms come first; then, for each suffix form in turn, the
    candidates after one, two and three prefixes.
    """
    w = F.col(word_col)
    bases = suffix_bases(w, rules)
    n_bases = len(bases)
    staged = words.select(w.alias("word"), F.posexplode(F.array(*bases)).alias("base_no", "base"))
    # Base forms are candidates with priorities 0 .. n_bases-1.
    plain = staged.select("word", F.col("base_no").alias("priority"), F.col("base").alias("candidate"))

    cur = "base"
    step_cols = []
    for step in range(1, rules.max_prefixes + 1):
        pfx, rest = f"p{step}", f"r{step}"
        x = F.col(cur)
        staged = staged.withColumn(pfx, _longest_prefix(x, rules))
        staged = staged.withColumn(
            rest,
            F.when(F.col(pfx).isNotNull(), x.substr(F.length(F.col(pfx)) + F.lit(1), F.length(x))),
        )
        step_cols.append(
            F.when(F.col(pfx).isNotNull(), _variants(F.col(pfx), F.col(rest), rules)).otherwise(
                F.array().cast("array<string>")
            )
        )
        cur = rest
    stripped = staged.select(
        "word",
        "base_no",
        F.posexplode(F.flatten(F.array(*step_cols))).alias("pos", "candidate"),
    ).select(
        "word",
        (F.lit(n_bases) + F.col("base_no") * F.lit(1000) + F.col("pos")).alias("priority"),
        "candidate",
    )
    return plain.unionByName(stripped)
