"""User functions: registering vectorized string functions under their own SQL names."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _refuse_builtin(spark: SparkSession, name: str) -> None:
    if name.lower() in {row[0] for row in spark.sql("SHOW SYSTEM FUNCTIONS").collect()}:
        raise ValueError(f"{name!r} would replace a built-in SQL function; choose another name")


def register_string_udf(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series]):
    """Register a vectorized string -> string function as SQL function ``name`` and return it.

    The function gets whole Arrow batches as pandas Series.  Names of built-in functions are refused
    so a registration never changes what existing SQL means.
    """
    _refuse_builtin(spark, name)
    vectorized = F.pandas_udf(fn, T.StringType())
    return spark.udf.register(name, vectorized)


def apply_scalar_udf(df: DataFrame, column: str, sql_name: str, out: str) -> DataFrame:
    """Apply a registered SQL function to ``column`` as new column ``out``."""
    return df.withColumn(out, F.call_function(sql_name, F.col(column)))


def apply_records_udf(
    spark: SparkSession,
    df: DataFrame,
    column: str,
    fn: Callable[[pd.Series], pd.Series],
    element_schema: T.StructType,
    sql_name: str,
    out: str,
) -> DataFrame:
    """Register ``fn`` (array -> array of structs, vectorized) as ``sql_name`` and apply it to ``column``."""
    _refuse_builtin(spark, sql_name)
    vectorized = F.pandas_udf(fn, T.ArrayType(element_schema))
    spark.udf.register(sql_name, vectorized)
    return df.withColumn(out, F.call_function(sql_name, F.col(column)))


def upper_unicode(s: pd.Series) -> pd.Series:
    """Example function: full Unicode upper-casing without locale (``ß`` -> ``SS``); nulls stay null."""
    return s.str.upper()
