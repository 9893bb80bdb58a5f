"""JSON-lines input: files read with an inferred schema, or a text column whose schema is inferred on Spark."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read JSON-lines files; without ``schema`` Spark infers a nested one from the data.

    Quoted numbers and dates stay strings; a broken line lands in ``_corrupt_record``.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def infer_json_schema(df: DataFrame, column: str) -> str:
    """The merged schema of all JSON texts of ``column``, as DDL, computed by a distributed aggregate.

    Each line is parsed into a variant; ``schema_of_variant_agg`` merges the per-line schemas with
    partial aggregation, and only the schema text comes back to the driver.
    """
    objects = df.select(F.try_parse_json(F.col(column)).alias("_v")).where(F.col("_v").isNotNull())
    row = objects.agg(F.schema_of_variant_agg("_v").alias("s")).first()
    return row["s"] if row and row["s"] else "STRUCT<>"


def parse_json_lines(df: DataFrame, column: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``column`` with a schema inferred from the data itself; the parsed fields become columns.

    A field whose JSON type differs between lines is read as text (its JSON text for numbers), as
    Spark's JSON reader widens conflicting types.  Lines that are not JSON objects give a row of nulls.
    """
    ddl = re.sub(r"\bVARIANT\b", "STRING", infer_json_schema(df, column).replace("OBJECT<", "STRUCT<"))
    if not ddl.upper().startswith("STRUCT<"):
        return df.select(*keep, F.col(column))
    parsed = df.select(*keep, F.from_json(F.col(column), ddl, {"mode": "PERMISSIVE"}).alias("_j"))
    return parsed.select(*keep, "_j.*")
