"""Keyword matching over post text and links.

A post's tokens are the maximal runs of Unicode letters and digits in its
lower-cased text and in every non-null expanded URL. A phrase is split the
same way; the post matches the phrase when every phrase token is one of the
post's tokens. A post matches a phrase list when it matches any phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token: a maximal run of letters and digits (Java and Python spelling).
TOKEN_CLASS = r"\p{L}\p{N}"


def phrase_tokens(phrase: str) -> list[str]:
    """Tokens of a phrase: lower-cased, split into letter-or-digit runs."""
    return [t for t in re.split(r"[^\w]|_", phrase.lower()) if t]


def searchable_text(text: Column, urls: Column) -> Column:
    """Lower-cased text and all non-null expanded URLs, space separated.

    ``urls`` is an array of URL strings; nulls are skipped by concat_ws, and a
    null text contributes nothing.
    """
    return F.lower(F.concat_ws(" ", text, F.coalesce(urls, F.array().cast("array<string>"))))


def token_pattern(token: str) -> str:
    """Matches the token as a whole run: the literal comes first (so the
    regex engine can skip ahead to candidate positions), then a lookbehind
    checks the character before it and a lookahead the one after. Tokens are
    letters and digits only, so they need no escaping."""
    return rf"{token}(?<![{TOKEN_CLASS}]{token})(?![{TOKEN_CLASS}])"


def matches_phrases(text: Column, urls: Column, phrases: Iterable[str]) -> Column:
    """True when the text and URLs contain all tokens of at least one phrase.

    Evaluated as one regular-expression search per phrase token over the
    lower-cased text; no token array is materialised, which keeps long posts
    cheap. An empty phrase list matches nothing.
    """
    haystack = searchable_text(text, urls)
    any_phrase = None
    for phrase in phrases:
        tokens = sorted(set(phrase_tokens(phrase)))
        if not tokens:
            continue
        all_tokens = None
        for token in tokens:
            test = haystack.rlike(token_pattern(token))
            all_tokens = test if all_tokens is None else (all_tokens & test)
        any_phrase = all_tokens if any_phrase is None else (any_phrase | all_tokens)
    if any_phrase is None:
        return F.lit(False)
    return F.coalesce(any_phrase, F.lit(False))


def tokens(text: Column, urls: Column) -> Column:
    """The post's token array (for inspection and tests)."""
    return F.regexp_extract_all(searchable_text(text, urls), F.lit(f"[{TOKEN_CLASS}]+"), 0)
