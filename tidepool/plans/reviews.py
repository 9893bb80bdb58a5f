"""Review reports over the JSON review topic (``review_messages``).

Every report parses payloads with the declared 15-field schema (see ``tidepool.functions.reviews``).
"Current" reports first keep one version per review: the message with the greatest
(msg_ts, partition_id, msg_offset) among payloads that parse as JSON objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.payload import decode_utf8, utf8_flag
from tidepool.functions.reviews import parse_review_messages, utc_day, valid_rating
from tidepool.operators.aggregates import average_rating as mean_rating
from tidepool.operators.aggregates import collect_keys, rank_top
from tidepool.operators.partitions import partition_by_key, partition_layout
from tidepool.operators.records import filter_rows, select_fields
from tidepool.operators.reviews import current_reviews, quarantine_reason, redelivery_groups
from tidepool.operators.text import count_by_key, top_words_per_group, word_frequency
from tidepool.sources.tables import read_table

ENVELOPE = ("partition_id", "msg_offset", "msg_ts")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_messages")


def parsed(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """All messages with the envelope, the parsed review ``fields`` (default all 15) and ``parse_ok``."""
    return parse_review_messages(messages(spark, tables_dir).select(*ENVELOPE, "value"), keep=ENVELOPE, fields=list(fields) or None)


def current(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The current version of every review, with the version columns and ``columns``."""
    return current_reviews(parsed(spark, tables_dir, "review_id", *columns), columns)


def average_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean star rating of every message (redeliveries and edits included), rounded half up to 2 decimals."""
    return mean_rating(parsed(spark, tables_dir, "star_rating"))


def average_rating_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: number of current reviews with a 1-5 rating and their mean rating."""
    cur = current(spark, tables_dir, "product_id", "star_rating")
    rated = cur.where(F.col("product_id").isNotNull()).select("product_id", valid_rating().alias("r")).where(F.col("r").isNotNull())
    return rated.groupBy("product_id").agg(F.count("r").alias("n_reviews"), F.avg("r").alias("avg_rating"))


def average_rating_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product category and UTC month of the review date: rated current reviews and their mean."""
    cur = current(spark, tables_dir, "product_category", "review_date", "star_rating")
    rated = cur.where(F.col("review_date").isNotNull()).select(
        "product_category", F.trunc(utc_day("review_date"), "month").alias("month"), valid_rating().alias("r")
    ).where(F.col("r").isNotNull())
    return rated.groupBy("product_category", "month").agg(F.count("r").alias("n_reviews"), F.avg("r").alias("avg_rating"))


def rating_distribution_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews per product category and star rating (1 to 5)."""
    cur = current(spark, tables_dir, "product_category", "star_rating")
    rated = cur.where(F.col("star_rating").between(1, 5))
    return count_by_key(rated, ["product_category", "star_rating"])


def reviews_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews per UTC day of their review date."""
    cur = current(spark, tables_dir, "review_date")
    days = cur.where(F.col("review_date").isNotNull()).select(utc_day("review_date").alias("review_day"))
    return count_by_key(days, "review_day", "n_reviews")


def reviews_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct review ids per product over all messages; redeliveries and edits count once."""
    p = parsed(spark, tables_dir, "product_id", "review_id").where(F.col("product_id").isNotNull())
    return p.groupBy("product_id").agg(F.count_distinct("review_id").alias("n_reviews"))


def top_products_by_reviews(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` products with the most distinct reviews, ties by product id, ranked from 1."""
    counts = reviews_per_product(spark, tables_dir)
    top = rank_top(counts, [F.col("n_reviews").desc(), F.col("product_id").asc()], k)
    return top.select(F.col("rank").cast("int"), "product_id", "n_reviews")


def top_reviewers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most current reviews, ties by customer id, ranked from 1."""
    cur = current(spark, tables_dir, "customer_id").where(F.col("customer_id").isNotNull())
    counts = count_by_key(cur, "customer_id", "n_reviews")
    top = rank_top(counts, [F.col("n_reviews").desc(), F.col("customer_id").asc()], k)
    return top.select(F.col("rank").cast("int"), "customer_id", "n_reviews")


def marketplace_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews per (marketplace, product category); nulls are their own groups."""
    cur = current(spark, tables_dir, "marketplace", "product_category")
    return count_by_key(cur, ["marketplace", "product_category"], "n_reviews")


def helpful_votes_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: summed helpful and total votes of current reviews and the helpful share."""
    cur = current(spark, tables_dir, "product_id", "helpful_votes", "total_votes").where(F.col("product_id").isNotNull())
    sums = cur.groupBy("product_id").agg(
        F.coalesce(F.sum("helpful_votes"), F.lit(0)).cast("bigint").alias("helpful"),
        F.coalesce(F.sum("total_votes"), F.lit(0)).cast("bigint").alias("total"),
    )
    ratio = F.when(F.col("total") != 0, F.col("helpful") / F.col("total"))
    return sums.select("product_id", "helpful", "total", ratio.alias("helpful_ratio"))


def verified_share_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product category: current reviews, verified-purchase ones (``Y`` in any case, trimmed) and the share."""
    cur = current(spark, tables_dir, "product_category", "verified_purchase")
    verified = F.upper(F.trim(F.col("verified_purchase"))) == "Y"
    agg = cur.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count(F.when(verified, True)).alias("n_verified")
    )
    return agg.withColumn("share", F.col("n_verified") / F.col("n_reviews"))


def vine_vs_nonvine_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated current reviews and their mean rating per vine flag (trimmed, upper-cased; null kept)."""
    cur = current(spark, tables_dir, "vine", "star_rating")
    rated = cur.select(F.upper(F.trim(F.col("vine"))).alias("vine"), valid_rating().alias("r")).where(F.col("r").isNotNull())
    return rated.groupBy("vine").agg(F.count("r").alias("n_reviews"), F.avg("r").alias("avg_rating"))


def product_parent_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product parent: distinct products, current reviews and mean valid rating."""
    cur = current(spark, tables_dir, "product_parent", "product_id", "star_rating").where(F.col("product_parent").isNotNull())
    return cur.groupBy("product_parent").agg(
        F.count_distinct("product_id").alias("n_products"),
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg(valid_rating()).alias("avg_rating"),
    )


def customers_per_review_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC review day: the distinct customers of that day's messages, ascending."""
    p = parsed(spark, tables_dir, "review_date", "customer_id").where(F.col("review_date").isNotNull() & F.col("customer_id").isNotNull())
    days = p.select(utc_day("review_date").alias("review_day"), "customer_id")
    return collect_keys(days, "review_day", "customer_id", "customer_ids")


def review_dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest message of every review with its position, time, rating and votes."""
    cur = current(spark, tables_dir, "star_rating", "helpful_votes", "total_votes")
    return cur.select("review_id", "partition_id", "msg_offset", "msg_ts", "star_rating", "helpful_votes", "total_votes")


def reviews_filter_range(spark: SparkSession, tables_dir: str, min_rating: int = 2, max_total_votes: int = 4) -> DataFrame:
    """Messages with ``star_rating >= min_rating`` and ``total_votes <= max_total_votes`` (nulls fail)."""
    p = parsed(spark, tables_dir, "review_id", "star_rating", "total_votes")
    kept = filter_rows(p, F.col("star_rating") >= min_rating, F.col("total_votes") <= max_total_votes)
    return select_fields(kept, ["partition_id", "msg_offset", "review_id", "star_rating", "total_votes"])


def late_review_report(spark: SparkSession, tables_dir: str, max_lag_days: int = 30) -> DataFrame:
    """Messages whose review date lies more than ``max_lag_days`` days before the message time."""
    p = parsed(spark, tables_dir, "review_id", "review_date").where(F.col("review_date").isNotNull())
    lag_us = F.unix_micros("msg_ts") - F.unix_micros("review_date")
    late = p.where(lag_us > F.lit(max_lag_days * 86_400_000_000))
    return late.select(
        "partition_id", "msg_offset", "review_id", "review_date", "msg_ts",
        F.floor(lag_us / F.lit(86_400_000_000)).cast("int").alias("lag_days"),
    )


def review_body_word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over current review bodies, most frequent first; empty words kept."""
    return word_frequency(current(spark, tables_dir, "review_body"), "review_body")


def headline_word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over current review headlines, most frequent first; empty words kept."""
    return word_frequency(current(spark, tables_dir, "review_headline"), "review_headline")


def top_words_by_rating(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-empty words of current review bodies per star rating 1-5."""
    cur = current(spark, tables_dir, "star_rating", "review_body").where(F.col("star_rating").between(1, 5))
    top = top_words_per_group(cur, "review_body", "star_rating", k)
    return top.select("star_rating", F.col("rank").cast("int"), "word", "n")


def review_json_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message as 15 typed fields and ``parse_ok``, keyed by partition and offset."""
    return parsed(spark, tables_dir).drop("msg_ts")


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads as text (null unless valid UTF-8) and the UTF-8 flag; the envelope is dropped."""
    return messages(spark, tables_dir).select(decode_utf8("value").alias("value"), utf8_flag("value").alias("valid_utf8"))


def classify_messages(raw: DataFrame) -> DataFrame:
    """The envelope, the raw payload, the 15 parsed fields, ``parse_ok`` and the quarantine ``reason``."""
    keep = [c for c in raw.columns if c != "value"]
    p = parse_review_messages(raw.select(*keep, "value", F.col("value").alias("_raw")), keep=keep + ["_raw"])
    return p.withColumn("reason", quarantine_reason("_raw", "parse_ok")).withColumnRenamed("_raw", "value")


def message_quarantine_rows(raw: DataFrame) -> DataFrame:
    """The bad messages of ``raw``: partition, offset, original payload and the first reason that applies."""
    c = classify_messages(raw)
    return c.where(F.col("reason").isNotNull()).select("partition_id", "msg_offset", "value", "reason")


def review_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per parsed message and broken field rule."""
    p = parsed(spark, tables_dir, "review_id", "customer_id", "star_rating", "helpful_votes", "total_votes", "vine", "verified_purchase").where(F.col("parse_ok"))
    flags = ("Y", "N")
    rules = [
        ("missing_review_id", F.col("review_id").isNull() | (F.col("review_id") == "")),
        ("missing_customer_id", F.col("customer_id").isNull()),
        ("rating_range", F.col("star_rating").isNull() | ~F.col("star_rating").between(1, 5)),
        ("votes", F.col("helpful_votes") > F.col("total_votes")),
        ("flag", ~F.coalesce(F.col("vine").isin(*flags), F.lit(False)) | ~F.coalesce(F.col("verified_purchase").isin(*flags), F.lit(False))),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return p.select("partition_id", "msg_offset", F.explode(broken).alias("rule"))


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered messages: groups of identical messages stored at several offsets."""
    return redelivery_groups(messages(spark, tables_dir))


def category_partition_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition messages by product category and report rows and partitions per category."""
    p = parsed(spark, tables_dir, "product_category").select("product_category")
    return partition_layout(partition_by_key(p, "product_category"), "product_category")



def review_edit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews edited after first publication: versions (distinct message times), messages, first and
    last message time, and helpful/total votes of the first and of the current version.

    Redeliveries of a version share its message time, so they count as one version.  One
    aggregation keyed by review id, with ``min_by`` / ``max_by`` picking the first and current version.
    """
    p = parsed(spark, tables_dir, "review_id", "helpful_votes", "total_votes").where(F.col("parse_ok") & F.col("review_id").isNotNull())
    order = F.struct("msg_ts", "partition_id", "msg_offset")
    votes = F.struct("helpful_votes", "total_votes")
    agg = p.groupBy("review_id").agg(
        F.count_distinct("msg_ts").alias("n_versions"),
        F.count(F.lit(1)).alias("n_messages"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
        F.min_by(votes, order).alias("_first"),
        F.max_by(votes, order).alias("_last"),
    )
    return agg.where(F.col("n_versions") > 1).select(
        "review_id", "n_versions", "n_messages", "first_ts", "last_ts",
        F.col("_first.helpful_votes").alias("first_helpful_votes"), F.col("_first.total_votes").alias("first_total_votes"),
        F.col("_last.helpful_votes").alias("helpful_votes"), F.col("_last.total_votes").alias("total_votes"),
    )
