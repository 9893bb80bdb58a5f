"""Reports joining the review topic with the user store (``user_cells``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.payload import decode_utf8
from tidepool.functions.reviews import valid_rating
from tidepool.operators.joins import full_outer_join
from tidepool.operators.records import parse_dates
from tidepool.plans.reviews import current, parsed
from tidepool.session import work_dir
from tidepool.sources.tables import read_table
from tidepool.sources.user_store import MAIL_FAMILY, current_mail, store_row_keys, stored_values, value_periods

# Joins with the user store name the sort-merge join.  Its exported file is far smaller than its rows, so that Spark would
# otherwise send a store of many users to the driver and to every task.

# White space removed around a stored mail address before its domain is taken.
MAIL_PADDING = " \t\r\n"


def cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_cells")


def user_mail_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row key with a mail cell and the newest mail version, as stored."""
    return current_mail(cells(spark, tables_dir))


def user_mail_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per mail domain: text after the last ``@``, trimmed and lowercased; null if none."""
    mail = F.btrim(F.col("mail"), F.lit(MAIL_PADDING))
    after = F.substring_index(mail, "@", -1)
    domain = F.when(F.instr(mail, "@") > 0, F.when(F.length(after) > 0, F.lower(after)))
    m = current_mail(cells(spark, tables_dir)).select(domain.alias("domain"))
    return m.groupBy("domain").agg(F.count(F.lit(1)).alias("n_users"))


def _customer_text(col: str = "customer_id"):
    return F.col(col).cast("string")


def customer_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: current reviews, mean valid rating and stored mail.

    Reviews are aggregated per customer before the join, so a customer who writes a large share of
    all reviews is one row by the time the join shuffles.
    """
    cur = current(spark, tables_dir, "customer_id", "star_rating").where(F.col("customer_id").isNotNull())
    per_customer = cur.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg(valid_rating()).alias("avg_rating"))
    mail = current_mail(cells(spark, tables_dir))
    joined = per_customer.join(mail.hint("merge"), _customer_text() == mail["row_key"], "left")
    return joined.select("customer_id", "n_reviews", "avg_rating", "mail")


def enrichment_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per customer id that the user store does not know (plus the null id), redeliveries included."""
    p = parsed(spark, tables_dir, "customer_id").select("customer_id")
    per_customer = p.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_messages"))
    known = store_row_keys(cells(spark, tables_dir))
    return per_customer.join(known.hint("merge"), _customer_text() == known["row_key"], "left_anti")


def reviewers_users_full_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers seen in reviews matched with store row keys, keeping both sides' unmatched keys."""
    p = parsed(spark, tables_dir, "customer_id").where(F.col("customer_id").isNotNull())
    left = p.groupBy(_customer_text().alias("review_customer_id")).agg(F.count(F.lit(1)).alias("n_reviews"))
    right = store_row_keys(cells(spark, tables_dir)).withColumnRenamed("row_key", "store_row_key")
    joined = full_outer_join(left, right, "review_customer_id", "store_row_key", unique_keys=True)
    return joined.select("review_customer_id", "store_row_key", "n_reviews")


def user_mail_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored mail of every distinct customer id in the topic; ids without a row are left out."""
    ids = parsed(spark, tables_dir, "customer_id").where("customer_id is not null").select(_customer_text().alias("customer_id")).distinct()
    users = stored_values(cells(spark, tables_dir))
    joined = ids.join(users.hint("merge"), F.col("customer_id").cast("binary") == users["row_key"])
    return joined.select("customer_id", F.col("cell_value").cast("string").alias("mail"))


def review_enrich_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of a known customer with the mail address stored when the message was sent.

    Each message falls into exactly one period of its customer's address, so the join neither repeats
    nor loses a message; Spark splits the join partition of a customer who writes very many.
    """
    reviews = parsed(spark, tables_dir).where(F.col("customer_id").isNotNull()).drop("parse_ok")
    periods = value_periods(cells(spark, tables_dir))
    held = (F.col("since").isNull() | (F.col("since") <= F.col("msg_ts"))) & (F.col("until").isNull() | (F.col("msg_ts") < F.col("until")))
    joined = reviews.join(periods.hint("merge"), (_customer_text().cast("binary") == F.col("row_key")) & held, "inner")
    return joined.select(*reviews.columns, decode_utf8("cell_value").alias("mail"), F.col("since").alias("mail_since"))


def product_contact_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored mail address of every known customer who ever reviewed a product, as a recall needs it.

    Reviewers are made distinct per product before the join, so a customer who writes very many
    messages counts once for each product.
    """
    pairs = parsed(spark, tables_dir, "product_id", "customer_id").where("product_id is not null and customer_id is not null")
    pairs = pairs.select("product_id", _customer_text().alias("customer_id")).distinct()
    users = stored_values(cells(spark, tables_dir))
    joined = pairs.join(users.hint("merge"), F.col("customer_id").cast("binary") == users["row_key"])
    return joined.select("product_id", "customer_id", decode_utf8("cell_value").alias("mail"))


# Row keys that a customer id written as plain decimal text can equal.
DECIMAL_KEY = r"\A(0|[1-9][0-9]*)\z"


def user_mail_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored row key with a mail cell and broken rule of its current mail.

    Rules: ``empty`` (nothing but white space), ``padded`` (white space around the address),
    ``upper_case`` (capital letters), ``no_domain`` (no ``@`` or nothing after the last one) and
    ``key_not_decimal`` (the row key is not plain decimal text, so no customer id can match it).
    """
    m = current_mail(cells(spark, tables_dir))
    trimmed = F.btrim(F.col("mail"), F.lit(MAIL_PADDING))
    after = F.substring_index(trimmed, "@", -1)
    rules = [
        ("empty", F.length(trimmed) == 0),
        ("padded", (F.length(trimmed) > 0) & (trimmed != F.col("mail"))),
        ("upper_case", F.col("mail") != F.lower(F.col("mail"))),
        ("no_domain", (F.length(trimmed) > 0) & ((F.instr(trimmed, "@") == 0) | (F.length(after) == 0))),
        ("key_not_decimal", ~F.col("row_key").rlike(DECIMAL_KEY)),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return m.select("row_key", F.explode(broken).alias("rule"))


def user_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every user as a typed row with the time it held, written as a table.

    A row begins with each stored change of mail, name or creation date and carries on what did not
    change, so the user as of any time is the one row whose period holds that time.  Texts that are not
    UTF-8 and dates that do not exist are null, never an older value.
    """
    names = ["mail", "name", "created"]
    changes = cells(spark, tables_dir).where((F.col("family") == MAIL_FAMILY) & F.col("qualifier").isin(names))
    # A value lies in a struct, so that a change to nothing readable differs from no change.
    stored = [F.max(F.when(F.col("qualifier") == name, F.struct("cell_value"))).alias(name) for name in names]
    by_time = Window.partitionBy("row_key").orderBy("cell_ts")
    versions = changes.groupBy("row_key", "cell_ts").agg(*stored).select(
        "row_key", F.col("cell_ts").alias("valid_from"), F.lead("cell_ts").over(by_time).alias("valid_to"),
        *(decode_utf8(F.last(name, ignorenulls=True).over(by_time)["cell_value"]).alias(name) for name in names),
    )
    path = work_dir(spark, "user-profile-history")
    parse_dates(versions, "created", "yyyy-MM-dd", pattern=r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z").write.parquet(path)
    return spark.read.parquet(path)
