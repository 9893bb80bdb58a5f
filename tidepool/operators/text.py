"""Text operators: tokenizing, word normalizing and word counting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import normalize_word, split_tokens, split_words


def tokenize_text(df: DataFrame, column: str, keys: Sequence[str] = (), token: str = "token", pos: str = "pos") -> DataFrame:
    """One row per space-separated token of ``column``: the ``keys`` columns, ``pos`` (0-based) and ``token``."""
    return df.select(*keys, F.posexplode(split_tokens(column)).alias(pos, token))


def normalize_tokens(df: DataFrame, column: str = "token", word: str = "word") -> DataFrame:
    """Replace the token column by its normalized word (lowercase a-z only; empty results kept)."""
    cols = [F.col(c) for c in df.columns if c != column]
    return df.select(*cols, normalize_word(column).alias(word))


def words(df: DataFrame, column: str, keys: Sequence[str] = (), word: str = "word", drop_empty: bool = False) -> DataFrame:
    """One row per normalized word of ``column`` (no positions), for counting."""
    out = df.select(*keys, F.explode(split_words(column)).alias(word))
    return out.where(F.col(word) != "") if drop_empty else out


def count_by_key(df: DataFrame, keys: str | Sequence[str], name: str = "n") -> DataFrame:
    """Occurrences per key; Spark combines partial counts before the shuffle, so hot keys stay cheap."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sort_by_count(df: DataFrame, key: str, count: str = "n", limit: int | None = None) -> DataFrame:
    """Most frequent first, ties by key ascending; ``limit`` keeps only the top rows."""
    out = df.orderBy(F.col(count).desc(), F.col(key).asc())
    return out.limit(limit) if limit is not None else out


def word_frequency(df: DataFrame, column: str, drop_empty: bool = False) -> DataFrame:
    """``word, n`` over every sentence of ``column``, most frequent first, ties by word."""
    return sort_by_count(count_by_key(words(df, column, drop_empty=drop_empty), "word"), "word")


def top_words_per_group(df: DataFrame, column: str, group: str, k: int, drop_empty: bool = True) -> DataFrame:
    """The ``k`` most frequent words of ``column`` within each ``group`` value, ranked 1..k.

    Counting happens per (group, word) with map-side partial aggregation; the ranking window then
    only sees one row per distinct (group, word).
    """
    from pyspark.sql import Window

    counts = count_by_key(words(df, column, keys=[group], drop_empty=drop_empty), [group, "word"])
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col("word").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
