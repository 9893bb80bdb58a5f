"""Reports over a JSON-lines event feed (``status_events``: file name and line text).

A line is ``{"data": {"amount", "createdAt", "percentage", "status"}, "id", "publishedAt"}``.
Lines are parsed once into Spark's variant type, so each field can be read with its JSON type:
an ``id`` is a JSON integer or a quoted string of digits, ``publishedAt`` is valid only as eight
digits naming a real date, and a data field that is a number is read as its JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.payload import json_kind, parse_object, strip_json_whitespace
from tidepool.operators.aggregates import latest_by_key
from tidepool.operators.records import filter_rows, flatten_struct, parse_dates, select_fields
from tidepool.sources.json_lines import parse_json_lines
from tidepool.sources.tables import read_table

# Compact publication dates: exactly eight digits, read as year, month, day.
COMPACT_DATE = r"\A[0-9]{8}\z"
COMPACT_DATE_FORMAT = "yyyyMMdd"
CREATED_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "status_events")


# A JSON text up to its next number outside strings, and that number.
BARE_NUMBER = r'\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


def data_fields(line: str) -> Column:
    """The line's ``data`` object as a map of texts: strings as they are, numbers as written, null for
    a missing or null data object."""
    quoted = F.regexp_replace(F.col(line), BARE_NUMBER, '$1"$2"')
    return F.from_json(quoted, "data map<string,string>").getField("data")


def parse_events(lines: DataFrame) -> DataFrame:
    """Lines that are JSON objects: ``line``, ``id`` (null unless valid), ``published_raw`` (string
    publishedAt), ``published_date`` and the raw ``status``, ``amount``, ``createdAt`` texts."""
    event = parse_object("value", {"id": "variant", "publishedAt": "variant"})
    # Parsed as a generator's output so that predicates on parsed values stay above the parse.
    parsed = lines.select(F.inline(F.array(F.struct(F.col("value").alias("line"), event.alias("_e"), data_fields("value").alias("_d")))))
    ident, published = F.col("_e.id"), F.col("_e.publishedAt")
    id_text = F.try_variant_get(ident, "$", "string")
    valid_id = (json_kind(ident) == "BIGINT") | ((json_kind(ident) == "STRING") & id_text.rlike(r"\A[0-9]+\z"))
    pub_raw = F.when(json_kind(published) == "STRING", F.try_variant_get(published, "$", "string"))
    typed = filter_rows(parsed, F.col("_e").isNotNull()).withColumns({"id": F.when(valid_id, id_text.try_cast("bigint")), "published_raw": pub_raw})
    fields = select_fields(typed, ["line", "id", "published_raw", "_d.status", "_d.amount", "_d.createdAt"])
    return parse_dates(fields, "published_raw", COMPACT_DATE_FORMAT, "published_date", pattern=COMPACT_DATE)


def latest_events(lines: DataFrame) -> DataFrame:
    """The kept version of every id: greatest valid publication date (invalid lowest), then greatest line."""
    ev = parse_events(lines).where(F.col("id").isNotNull())
    return latest_by_key(ev, "id", ["published_date", "line"])


def status_latest_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event id: status and amount as written in its kept version and its publication date."""
    return latest_events(events(spark, tables_dir)).select("id", "status", "amount", "published_date")


def status_published_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct string publishedAt and its date (null when not a real ``yyyyMMdd`` date)."""
    ev = parse_events(events(spark, tables_dir)).where(F.col("published_raw").isNotNull())
    return ev.select("published_raw", "published_date").distinct()


def status_amount_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and total amount per normalized status and creation day, over kept versions."""
    kept = latest_events(events(spark, tables_dir))
    status = F.lower(F.trim(F.col("status")))
    created = F.when(F.col("createdAt").rlike(CREATED_DATE), F.try_to_date(F.col("createdAt"), "yyyy-MM-dd"))
    amount = F.col("amount").try_cast("decimal(28,10)")
    rows = kept.select(status.alias("status"), created.alias("created_day"), amount.alias("amount"))
    agg = rows.groupBy("status", "created_day").agg(F.count(F.lit(1)).alias("n_events"), F.sum("amount").alias("total_amount"))
    return agg.select("status", "created_day", "n_events", F.col("total_amount").cast("decimal(20,2)"))


def data_keys(lines: DataFrame) -> list[str]:
    """Sorted distinct keys of the ``data`` objects of all lines (a schema-sized list)."""
    keys = lines.select(F.explode(F.json_object_keys(F.get_json_object("value", "$.data"))).alias("k")).distinct()
    return sorted(r["k"] for r in keys.collect())


def status_events_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-empty line with the data object's keys as string columns, sorted by name."""
    lines = events(spark, tables_dir).where(F.length(strip_json_whitespace("value")) > 0)
    keys = data_keys(lines)
    rows = lines.select(F.when(parse_object("value", {"id": "variant"}).isNotNull(), data_fields("value")).alias("_d"))
    return flatten_struct(rows.select(F.struct(*[F.col("_d").getItem(k).alias(k) for k in keys]).alias("data")), "data")


def status_events_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event lines parsed with a schema inferred from the data itself, with their file name."""
    return parse_json_lines(events(spark, tables_dir), "value", keep=("file_name",))
