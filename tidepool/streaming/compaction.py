"""Compacting the review table that stream ingestion writes: few large files, one review month in each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.reviews import utc_day

# Size of old files whose rows go into one new file.  New files hold more rows each and so compress
# better, which leaves them well above a quarter of this.
BYTES_PER_FILE = 128 * 1024 * 1024


def _row_digests(table: DataFrame, columns: list[str]) -> DataFrame:
    return table.select(F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns])), 256).alias("digest"))


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether two tables hold the same rows, each as often; only a digest of each row is shuffled."""
    columns = sorted(left.columns)
    if columns != sorted(right.columns):
        return False
    signed = _row_digests(left, columns).withColumn("n", F.lit(1)).unionByName(_row_digests(right, columns).withColumn("n", F.lit(-1)))
    return signed.groupBy("digest").agg(F.sum("n").alias("n")).where("n <> 0").isEmpty()


def compact_by_month(table: DataFrame, path: str, bytes_per_file: int = BYTES_PER_FILE) -> None:
    """Write the rows of a Parquet ``table`` to the new folder ``path``, one ``month=`` folder per review month.

    A month is written by as many tasks as its share of the old files' size asks for, so neither a
    small month gives many files nor a large one a single long task.  Raises if the rows differ.
    ``table`` may itself be a compacted one; its ``month`` column is made anew.
    """
    columns = [c for c in table.columns if c != "month"]
    month = F.trunc(utc_day("review_date"), "month")
    rows = table.select(*columns, month.alias("month"), F.col("_metadata.file_path").alias("_file"))
    files = table.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"), month.alias("month"))
    per_file = files.groupBy("file", "size", "month").agg(F.count(F.lit(1)).alias("n"))
    total = per_file.groupBy("file", "size").agg(F.sum("n").alias("n")).agg(F.sum("size").alias("size"), F.sum("n").alias("n")).first()
    row_size = (total["size"] or 0) / (total["n"] or 1)
    # One row per calendar month, so it is small whatever the table's size.
    months = per_file.groupBy("month").agg(F.greatest(F.lit(1), F.floor(F.sum("n") * row_size / bytes_per_file)).alias("_files"))
    months = months.withColumnRenamed("month", "_month")
    spread = rows.join(F.broadcast(months), F.col("month").eqNullSafe(F.col("_month")))
    part = F.pmod(F.xxhash64("review_id", "review_date", "customer_id", "_file"), F.col("_files"))  # rows of nulls differ by file only
    dealt = spread.withColumn("_part", part).repartition("month", "_part").drop("_month", "_files", "_part", "_file")
    dealt.write.partitionBy("month").parquet(path)
    written = table.sparkSession.read.parquet(path)
    if not same_rows(table.select(*columns), written.select(*columns)):
        raise ValueError(f"the rows written to {path} differ from the table's")


def publish(spark: SparkSession, view: str, path: str, columns: list[str]) -> None:
    """Point ``view`` at the table in ``path`` in one step.

    Queries that have begun go on reading the old files, which stay.
    """
    names = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {names}, month FROM parquet.`{path}`")


def month_files(table: DataFrame) -> DataFrame:
    """Rows, files that hold rows and their total size per ``month`` of a compacted table."""
    files = table.select("month", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
    per_file = files.groupBy("month", "file", "size").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("month").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_files"), F.sum("size").alias("n_bytes"))
