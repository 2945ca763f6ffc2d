"""Recoding rules for channels and lender names (as Spark SQL text)."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from ..feeds import FREDDIE
from .values import raw_literal

# Freddie reports third-party originations as T or 9; both are published as N.
FREDDIE_CHANNEL_RECODE = {"T": "N", "9": "N"}

# Lender-name folding rules, applied in order: a whole name that matches the
# pattern (case ignored) is replaced by the canonical name.
SELLER_RULES = (
    (r"(?i)^\s*wells?[\s._-]*fargo", "WELLS FARGO"),
)


def recode_channel(x: str, agency: str) -> str:
    """Channel as published: Freddie's T and 9 read N; other codes and Fannie's pass through."""
    if agency != FREDDIE:
        return x
    cases = " ".join(f"WHEN {x} = '{old}' THEN '{new}'" for old, new in FREDDIE_CHANNEL_RECODE.items())
    return f"(CASE {cases} ELSE {x} END)"


def canonical_seller(x: str, rules=SELLER_RULES) -> str:
    """Fold spellings of one lender into its canonical name; other names stay unchanged."""
    cases = " ".join(f"WHEN {x} RLIKE {raw_literal(pattern)} THEN '{name}'" for pattern, name in rules)
    return f"(CASE {cases} ELSE {x} END)"


@lru_cache(maxsize=1)
def accented_letters() -> tuple[str, str]:
    """All upper-case letters that Unicode composes of a letter and accents, and those letters without them."""
    accented = []
    for code in range(0x80, sys.maxunicode + 1):
        first, *marks = unicodedata.normalize("NFD", chr(code))
        if marks and first.isalpha() and first.isupper() and all(unicodedata.category(m) == "Mn" for m in marks):
            accented.append((chr(code), first))
    return "".join(a for a, _ in accented), "".join(b for _, b in accented)


def plain_name(x: str) -> str:
    """A name in upper case without accents, white space and punctuation: only letters and digits stay."""
    accented, plain = accented_letters()
    return f"regexp_replace(translate(upper({x}), '{accented}', '{plain}'), {raw_literal(r'[^\p{L}\p{Nd}]')}, '')"


def folding_rule(x: str, rules: tuple[tuple[str, str], ...]) -> str:
    """Number of the first rule that fits a lender's name; null if none does.

    Rule 0 is the library's own (`SELLER_RULES`). The others are the caller's (beginning, name), from 1: a
    name fits if it starts with the beginning, both taken as plain names.
    """
    cases = [f"WHEN {x} RLIKE {raw_literal(pattern)} THEN 0" for pattern, _ in SELLER_RULES]
    for number, (beginning, _) in enumerate(rules, 1):
        if not any(c.isalnum() for c in beginning):
            raise ValueError(f"rule {number} fits every name: {beginning!r} has no letter or digit")
        cases.append(f"WHEN startswith({plain_name(x)}, {plain_name(text_literal(beginning))}) THEN {number}")
    return f"(CASE {' '.join(cases)} END)"


def folded_seller(x: str, rules: tuple[tuple[str, str], ...] = ()) -> str:
    """The name that the first fitting rule gives; a name that fits none stays as it is."""
    if not rules:
        return canonical_seller(x)
    names = ", ".join(text_literal(name) for _, name in rules)
    return (f"(CASE WHEN {folding_rule(x, rules)} > 0 THEN element_at(array({names}), {folding_rule(x, rules)}) "
            f"ELSE {canonical_seller(x)} END)")


def text_literal(text: str) -> str:
    """Any text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
