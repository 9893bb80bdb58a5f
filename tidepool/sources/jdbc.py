"""Reading a whole database table over JDBC in parallel key ranges.

Connection address and credentials always come from the caller.  The key bounds are read with one
small aggregate query that the database answers; Spark then issues ``num_partitions`` range
queries on the key column in parallel.  Errors propagate to the caller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None, driver: str | None = None, **extra: str) -> dict[str, str]:
    opts = {"url": url, "dbtable": table}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def key_bounds(spark: SparkSession, options: Mapping[str, str], key: str) -> tuple[int | None, int | None]:
    """Smallest and largest ``key`` of the table, computed by the database."""
    q = dict(options)
    table = q.pop("dbtable")
    q["query"] = f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}"
    row = spark.read.format("jdbc").options(**q).load().first()
    return (row["lo"], row["hi"]) if row else (None, None)


def read_jdbc_table(spark: SparkSession, options: Mapping[str, str], key: str, num_partitions: int) -> DataFrame:
    """The whole table with the database's schema, read as ``num_partitions`` key ranges.

    Spark's range split leaves the first and last ranges open, so rows outside the sampled bounds
    (inserted meanwhile) are still read exactly once.
    """
    lo, hi = key_bounds(spark, options, key)
    reader = spark.read.format("jdbc").options(**options)
    if lo is None:
        return reader.load()
    return (
        reader.option("partitionColumn", key)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi + 1))
        .option("numPartitions", str(max(1, int(num_partitions))))
        .load()
    )
