"""Text column expressions: space-separated words, letter tokens, match terms and baskets.

All of these are built-in Spark SQL expressions (array higher-order functions included),
so they run inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators for letter tokens: any run of characters that is not a Unicode letter.
NON_LETTER_RUN = r"\P{L}+"
# Separators for match terms: anything but Unicode letters, numbers and underscore.
NON_TERM_RUN = r"[^\p{L}\p{N}_]+"


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_words(line: Column | str) -> Column:
    """Words of a line split at U+0020 only.

    An empty line has one empty word; a line of only spaces has none; otherwise trailing
    spaces are dropped and every space splits, so leading or doubled spaces give empty
    words. Tabs, no-break spaces, punctuation and case stay inside words.
    """
    line = _col(line)
    stripped = F.rtrim(line)  # trims U+0020 only
    return (F.when(line.isNull(), F.lit(None).cast("array<string>"))
            .when(line == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), _empty_strings())
            .otherwise(F.split(stripped, " ", -1)))


def letter_tokens(text: Column | str) -> Column:
    """Lowercase runs of Unicode letters, in text order with repeats (null for null text)."""
    parts = F.split(_col(text), NON_LETTER_RUN, -1)
    return F.transform(F.filter(parts, lambda t: t != F.lit("")), lambda t: F.lower(t))


def match_terms(text: Column | str) -> Column:
    """Lowercased terms for keyword matching: runs of letters, digits and underscore."""
    parts = F.split(_col(text), NON_TERM_RUN, -1)
    return F.transform(F.filter(parts, lambda t: t != F.lit("")), lambda t: F.lower(t))


def long_tokens(tokens: Column, min_len: int = 3) -> Column:
    """Tokens of at least ``min_len`` code points."""
    return F.filter(tokens, lambda t: F.length(t) >= F.lit(min_len))


def without_words(tokens: Column, words: Iterable[str]) -> Column:
    """Drop every token found in ``words`` (a bounded literal set, compiled to a hash set)."""
    words = sorted(set(words))
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def basket_items(author: Column | str, text: Column | str, stop_words: Iterable[str],
                 min_len: int = 3) -> Column:
    """The item basket of a post.

    Letter tokens of the text, lowercased, of at least ``min_len`` code points, without
    stop words, each kept at its first occurrence; the author's exact screen name goes
    first unless it already equals a token. Null text gives ``[author]``.
    """
    author = _col(author)
    toks = F.coalesce(letter_tokens(text), _empty_strings())
    toks = F.array_distinct(without_words(long_tokens(toks, min_len), stop_words))
    return F.when(F.array_contains(toks, author), toks).otherwise(
        F.concat(F.array(author), toks))
