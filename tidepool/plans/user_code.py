"""Jobs that run user code: a registered SQL string function and a per-partition formatter."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.partitions import map_partitions
from tidepool.operators.udfs import apply_scalar_udf, register_string_udf, upper_unicode
from tidepool.plans.reviews import parsed
from tidepool.session import ship_package

# SQL name of the example upper-casing function; the built-in ``upper`` stays untouched.
UPPER_UDF_NAME = "tidepool_upper"


def headline_upper_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's headline upper-cased by a registered, SQL-callable vectorized function."""
    ship_package(spark)
    register_string_udf(spark, UPPER_UDF_NAME, upper_unicode)
    p = parsed(spark, tables_dir, "review_headline").select("partition_id", "msg_offset", "review_headline")
    return apply_scalar_udf(p, "review_headline", UPPER_UDF_NAME, "headline_upper").select("partition_id", "msg_offset", "headline_upper")


def format_review_lines(partition_no: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``review_id: product_category`` per row (a null part as empty text), tagged with the partition number."""
    import pyarrow.compute as pc

    for b in batches:
        rid = pc.fill_null(b.column(0), "")
        cat = pc.fill_null(b.column(1), "")
        line = pc.binary_join_element_wise(rid, cat, ": ")
        part = pa.array([partition_no] * b.num_rows, pa.int32())
        yield pa.RecordBatch.from_arrays([line, part], names=["line", "partition_no"])


def review_line_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One formatted text line per message, produced by a function run once per partition."""
    ship_package(spark)
    p = parsed(spark, tables_dir, "review_id", "product_category").select("review_id", "product_category")
    return map_partitions(p, format_review_lines, "line string, partition_no int")
