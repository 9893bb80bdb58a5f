"""Partition-level operators: co-locating keys and running a function once per partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def partition_by_key(df: DataFrame, *keys: str, num_partitions: int | None = None) -> DataFrame:
    """Hash-partition so that equal keys share a partition (a partition may hold several keys)."""
    return df.repartition(num_partitions, *keys) if num_partitions else df.repartition(*keys)


def partition_layout(df: DataFrame, key: str) -> DataFrame:
    """Per key value (null included): ``n_rows`` and ``n_partitions``, the partitions holding its rows."""
    tagged = df.select(F.col(key), F.spark_partition_id().alias("_pid"))
    return tagged.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("_pid").alias("n_partitions"))


def map_partitions(
    df: DataFrame,
    fn: Callable[[int, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: T.StructType | str,
) -> DataFrame:
    """Run ``fn(partition_id, batches)`` once per partition over Arrow record batches.

    Arrow batches keep bigint columns exact (no float conversion on nulls) and avoid per-row Python
    objects.  ``fn`` receives the id of the partition that runs it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        yield from fn(ctx.partitionId() if ctx is not None else 0, batches)

    return df.mapInArrow(run, schema)
