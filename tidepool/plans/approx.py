"""Approximate review reports with stated error bounds, built on mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import split_words
from tidepool.plans.reviews import current, parsed

# Relative standard deviation of the distinct-count sketch; the report promises 5% at most.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most 1/accuracy (the report promises 0.01).
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_reviewers_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per product category (HyperLogLog++ sketches merged per category)."""
    p = parsed(spark, tables_dir, "customer_id", "product_category").where(F.col("customer_id").isNotNull())
    return p.groupBy("product_category").agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers"))


def approx_top_words(spark: SparkSession, tables_dir: str, top: int = 100, counters: int = 10_000) -> DataFrame:
    """Up to ``top`` most frequent non-empty body words of all messages, each count within T/``counters``."""
    bodies = parsed(spark, tables_dir, "review_body").select(F.explode(split_words("review_body")).alias("word")).where(F.col("word") != "")
    found = bodies.agg(F.expr(f"approx_top_k(word, {int(top)}, {int(counters)})").alias("top")).select(F.inline("top"))
    return found.select(F.col("item").alias("word"), F.col("count").cast("double").alias("approx_n"))


def approx_body_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current review body length (code points) per category."""
    cur = current(spark, tables_dir, "product_category", "review_body").where(F.col("review_body").isNotNull())
    q = cur.groupBy("product_category").agg(
        F.percentile_approx(F.char_length("review_body"), list(QUANTILES), QUANTILE_ACCURACY).alias("q")
    )
    return q.select("product_category", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
