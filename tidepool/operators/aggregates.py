"""Aggregations: key sets, latest-row dedup and rounded means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_keys(df: DataFrame, by: str | Sequence[str], column: str, name: str | None = None) -> DataFrame:
    """Distinct non-null values of ``column`` per group, ascending.

    The set of one group is built in one task; the value is bounded by the number of distinct keys
    of that group, not by its rows, since duplicates are merged map-side.
    """
    by = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*by).agg(F.array_sort(F.collect_set(column)).alias(name or column))


def latest_by_key(df: DataFrame, keys: str | Sequence[str], order_by: Sequence[str], columns: Sequence[str] | None = None, keep: str = "last") -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple (the smallest with ``keep="first"``).

    Done as one aggregation with ``max_by`` / ``min_by`` over a struct, so partial extremes are taken
    before the shuffle and no per-key row lists are built.  Rows are sorted by key within tasks.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    order = F.struct(*order_by)
    pick = F.min_by if keep == "first" else F.max_by
    picked = df.groupBy(*keys).agg(pick(F.struct(*columns), order).alias("_latest"))
    return picked.select(*keys, *[F.col("_latest").getField(c).alias(c) for c in columns])


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None, keep: str = "last") -> DataFrame:
    """Keep one whole row per key: any one, or the last (or ``keep="first"``) by ``order_by``."""
    if order_by:
        return latest_by_key(df, keys, order_by, keep=keep)
    return df.dropDuplicates(list(keys))


def rounded_mean(column: Column | str, digits: int = 2) -> Column:
    """Mean of non-null values, rounded half up."""
    return F.round(F.avg(column), digits)


def average_rating(df: DataFrame, column: str = "star_rating", name: str = "avg_star_rating") -> DataFrame:
    """One row: the mean of the non-null ratings rounded half up to 2 decimals (null if none)."""
    return df.agg(rounded_mean(column).alias(name))


def rank_top(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank, as a top-k (no full sort)."""
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank, F.row_number().over(w))
