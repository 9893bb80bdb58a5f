"""Tag-set reports: membership flags, unnesting and nested upper-casing (``tag_sets``)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.records import derive_when, explode_records, flag_array_member, transform_strings
from tidepool.operators.udfs import apply_records_udf
from tidepool.session import ship_package
from tidepool.sources.tables import read_table

# The match code the reports look for.
MATCH_ITEM = "aa"


def tag_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tag_sets")


def tag_member_flag(spark: SparkSession, tables_dir: str, item: str = MATCH_ITEM) -> DataFrame:
    """Per tag set: does its match list hold ``item`` exactly (null when unknowable)."""
    return flag_array_member(tag_sets(spark, tables_dir), "column_match", item).select("tag_set_id", "has_item")


def tag_type_when_member(spark: SparkSession, tables_dir: str, item: str = MATCH_ITEM) -> DataFrame:
    """Per tag set: its parameter type when the match list holds ``item``, else ``not found``."""
    t = tag_sets(spark, tables_dir)
    hit = F.coalesce(F.array_contains("column_match", F.lit(item)), F.lit(False))
    return derive_when(t, "output", hit, F.col("parameter_type")).select("tag_set_id", "output")


def tag_codes_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per code of every tag set, with its 0-based position."""
    out = explode_records(tag_sets(spark, tables_dir), "codes", keys=["tag_set_id"], pos="pos", name="code")
    return out.select("tag_set_id", F.col("pos").cast("int"), "code")


def tag_sets_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every string of the table upper-cased at any depth, schema kept."""
    return transform_strings(tag_sets(spark, tables_dir), F.upper)


def tag_match_counts(spark: SparkSession, tables_dir: str, item: str = MATCH_ITEM) -> DataFrame:
    """Per parameter type: tag sets and tag sets whose match list holds ``item``."""
    t = tag_sets(spark, tables_dir)
    hit = F.coalesce(F.array_contains("column_match", F.lit(item)), F.lit(False))
    return t.groupBy("parameter_type").agg(F.count(F.lit(1)).alias("n_sets"), F.count(F.when(hit, True)).alias("n_match"))


def summarize_codes(lists: pd.Series) -> pd.Series:
    """For each list, its distinct codes in order of appearance, with their number and first position."""

    def summary(codes) -> list[dict] | None:
        if codes is None:
            return None
        found: dict[str | None, dict] = {}
        for pos, code in enumerate(codes):
            found.setdefault(code, {"code": code, "n": 0, "first_pos": pos})["n"] += 1
        return list(found.values())

    return lists.map(summary)


def tag_code_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often every tag set lists each of its codes and where first, by a user function from a list to records."""
    ship_package(spark)
    record = T.StructType.fromDDL("code string, n int, first_pos int")
    summed = apply_records_udf(spark, tag_sets(spark, tables_dir).select("tag_set_id", "codes"), "codes", summarize_codes, record, "tidepool_summarize_codes", "summary")
    return explode_records(summed, "summary", keys=["tag_set_id"])
