"""Sentence tokenizing and word normalizing as JVM-side column expressions.

A sentence is split at every single space (U+0020) after its trailing spaces are removed:

* consecutive or leading spaces give empty tokens,
* a non-empty text made only of spaces gives no token,
* the empty text gives one empty token,
* a null text gives no token.

Tabs, carriage returns and newlines are ordinary characters.  A word is a token lowercased by
Unicode rules with every character outside ``a``-``z`` deleted; a token left empty is the word "".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a normalized word may hold; everything else is deleted after lowercasing.
NOT_WORD_CHARS = "[^a-z]"
# The same class with the separator kept, for normalizing a whole line before splitting.
NOT_WORD_OR_SPACE_CHARS = "[^a-z ]"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(text: Column | str) -> Column:
    """Array of the space-separated tokens of ``text`` (null text gives null, i.e. no tokens)."""
    text = _as_col(text)
    stripped = F.rtrim(text)
    return (
        F.when(text.isNull(), F.lit(None))
        .when((F.length(stripped) == 0) & (F.length(text) > 0), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def normalize_word(token: Column | str) -> Column:
    """Lowercase a token and keep only the letters a-z."""
    return F.regexp_replace(F.lower(_as_col(token)), NOT_WORD_CHARS, "")


def split_words(text: Column | str) -> Column:
    """Array of normalized words of ``text``, position for position equal to ``split_tokens``.

    Lowercasing never turns a character into a space and the deleted characters never include
    the space, so normalizing the whole trimmed line once and then splitting gives the same words
    as splitting first and normalizing every token, with one regular expression per line instead
    of one per token.
    """
    text = _as_col(text)
    stripped = F.rtrim(text)
    cleaned = F.regexp_replace(F.lower(stripped), NOT_WORD_OR_SPACE_CHARS, "")
    return (
        F.when(text.isNull(), F.lit(None))
        .when((F.length(stripped) == 0) & (F.length(text) > 0), F.array().cast("array<string>"))
        .otherwise(F.split(cleaned, " ", -1))
    )
