"""Joins: full outer equi-join keeping both keys, and stateful stream-stream joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def full_outer_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None, unique_keys: bool = False) -> DataFrame:
    """Equi-join keeping unmatched rows of both sides; both key columns survive, null keys never match.

    If both sides name the key alike, the right key is renamed ``<key>_right``.  A key may hold a
    large share of either side.  Spark joins each key of a full outer join in one task, so the result
    is put together from an inner join and the rows without a partner on each side, which are joins
    whose large partitions Spark splits.  With ``unique_keys`` (no key repeats on either side) no key
    can be large, and one full outer join is run.
    """
    right_key = right_key or left_key
    if right_key == left_key:
        right = right.withColumnRenamed(right_key, f"{right_key}_right")
        right_key = f"{right_key}_right"
    if unique_keys:
        return left.join(right, left[left_key] == right[right_key], "full_outer")

    def alone(side: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
        keys = other.select(other[other_key].alias("_other_key")).distinct()
        return side.join(keys, side[key] == keys["_other_key"], "left_anti")

    def nulls(side: DataFrame) -> list[Column]:
        return [F.lit(None).cast(field.dataType).alias(field.name) for field in side.schema.fields]

    both = left.join(right, left[left_key] == right[right_key], "inner")
    left_only = alone(left, left_key, right, right_key).select("*", *nulls(right))
    return both.union(left_only).union(alone(right, right_key, left, left_key).select(*nulls(left), "*"))


def join_streams(
    left: DataFrame,
    right: DataFrame,
    key: str,
    within: str | None = None,
    left_time: str | None = None,
    right_time: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Stateful equi-join of two streams (or tables) on ``key``, one key column in the output.

    Without ``within`` rows match across all micro-batches and the join state grows with the
    streams.  With ``within`` (such as ``"1 hour"``) both time columns get a watermark of that
    delay and rows match only within that time of each other, which lets Spark drop older state.
    On batch tables the watermarks change nothing.
    """
    if within is None:
        return left.join(right, key, how)
    lk = left.withWatermark(left_time, within).alias("l")
    rk = right.withWatermark(right_time, within).alias("r")
    cond: Column = (F.col(f"l.{key}") == F.col(f"r.{key}")) & F.col(f"r.{right_time}").between(
        F.col(f"l.{left_time}") - F.expr(f"INTERVAL {within}"), F.col(f"l.{left_time}") + F.expr(f"INTERVAL {within}")
    )
    joined = lk.join(rk, cond, how)
    others = [F.col(f"r.{c}") for c in right.columns if c != key]
    return joined.select(F.col(f"l.{key}").alias(key), *[F.col(f"l.{c}") for c in left.columns if c != key], *others)
