"""Streaming jobs over message envelope streams (Kafka or a replayed topic archive).

Each job takes a streaming DataFrame with the envelope columns, its output location, a checkpoint
folder and a trigger, and returns the running ``StreamingQuery``.  The ``*_stream`` functions build
the transformation only, so it can be inspected, tested on a batch DataFrame or sent to any sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.payload import decode_utf8
from tidepool.functions.reviews import REVIEW_FIELDS, REVIEW_SCHEMA, parse_review_lines, parse_review_messages
from tidepool.functions.text import split_words
from tidepool.operators.aggregates import latest_by_key
from tidepool.operators.joins import join_streams
from tidepool.operators.reviews import VERSION_ORDER
from tidepool.sources.user_store import MAIL_FAMILY, MAIL_QUALIFIER, lookup_by_key, stored_values
from tidepool.streaming.sinks import append_by_batch, append_parquet, for_each_batch, restate_table

INGEST_TRIGGER = "10 seconds"
RELAY_TRIGGER = "5 seconds"
INGEST_TIME = "current_tsp"

# Columns of the ingested review table: the 15 review fields and the ingest time.
REVIEW_TABLE_SCHEMA = T.StructType(REVIEW_SCHEMA.fields + [T.StructField(INGEST_TIME, T.TimestampType())])


def stamp_ingest_time(df: DataFrame, name: str = INGEST_TIME) -> DataFrame:
    """Add the micro-batch's processing time: one value for all rows of a batch."""
    return df.withColumn(name, F.current_timestamp())


def bound_lateness(df: DataFrame, column: str, delay: str = "0 seconds") -> DataFrame:
    """Declare a watermark on ``column`` so later stateful steps can close groups and drop old state."""
    return df.withWatermark(column, delay)


def decode_messages(stream: DataFrame) -> DataFrame:
    """Keep only the payload, as UTF-8 text (null when not valid); the envelope is dropped."""
    return stream.select(decode_utf8("value").alias("value"))


def typed_reviews_stream(stream: DataFrame) -> DataFrame:
    """Reviews parsed with the declared 15-field schema, stamped with the ingest time (16 columns)."""
    parsed = parse_review_messages(stream, keep=())
    return stamp_ingest_time(parsed.select(*REVIEW_FIELDS))


def ingest_reviews(stream: DataFrame, table_path: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER) -> StreamingQuery:
    """Type every message (broken ones as a row of nulls), stamp it and append it to a Parquet table."""
    return append_parquet(typed_reviews_stream(stream), table_path, checkpoint, trigger)


def ingest_reviews_by_batch(stream: DataFrame, table_path: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER) -> StreamingQuery:
    """``ingest_reviews`` writing one folder per micro-batch, so each row carries its ``batch_id``."""
    return append_by_batch(typed_reviews_stream(stream), table_path, checkpoint, trigger)


def identity(df: DataFrame) -> DataFrame:
    """The default relay transform: rows pass unchanged."""
    return df


def ingest_stream(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    sink: str | Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str | None = INGEST_TRIGGER,
) -> StreamingQuery:
    """Decode message payloads to text, apply a DataFrame -> DataFrame ``transform`` and append the
    result to a Parquet folder or hand each micro-batch to a function of (batch, batch id)."""
    out = transform(decode_messages(stream))
    if callable(sink):
        return for_each_batch(out, sink, checkpoint, trigger)
    return append_parquet(out, sink, checkpoint, trigger)


def relay_topic(
    stream: DataFrame,
    sink: str | Callable[[DataFrame, int], None],
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] = identity,
    trigger: str | None = RELAY_TRIGGER,
) -> StreamingQuery:
    """Decode payloads to text, apply ``transform`` and append the rows to a sink, never revising them.

    ``sink`` is a Parquet folder or a function of (micro-batch, batch id).
    """
    return ingest_stream(stream, transform, sink, checkpoint, trigger)


def ingest_tsv(stream: DataFrame, table_path: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER) -> StreamingQuery:
    """Split tab-separated review lines into 15 typed columns and append them to a Parquet table."""
    return append_parquet(parse_review_lines(stream, keep=()), table_path, checkpoint, trigger)


def replay_log(stream: DataFrame, table_path: str, checkpoint: str, trigger: str | None) -> StreamingQuery:
    """Record which micro-batch processed every message: ``partition_id, msg_offset, batch_id``."""
    return append_by_batch(stream.select("partition_id", "msg_offset"), table_path, checkpoint, trigger)


def copy_topic(stream: DataFrame, table_path: str, checkpoint: str, trigger: str | None) -> StreamingQuery:
    """Append every message with its full envelope, bytes untouched, to a Parquet table."""
    from tidepool.sources.topic import TOPIC_COLUMNS

    return append_parquet(stream.select(*TOPIC_COLUMNS), table_path, checkpoint, trigger)


def enrich_reviews_by_lookup(stream: DataFrame, store_factory: Callable[[], object], batch_size: int = 1000) -> DataFrame:
    """Reviews of known customers with their mail from a store that can only be read by key.

    Distinct ids are looked up in batches.  Output: ``customer_id``, the other 14 fields, ``current_tsp`` and ``mail``.  Rows of customers
    without a stored row are dropped; a known customer without a mail cell gets a null mail.
    """
    reviews = typed_reviews_stream(stream).where(F.col("customer_id").isNotNull())
    ordered = reviews.select("customer_id", *[c for c in REVIEW_FIELDS if c != "customer_id"], INGEST_TIME)
    return lookup_by_key(ordered, "customer_id", store_factory, "mail", batch_size)


def enrich_reviews_stream(stream: DataFrame, cells: DataFrame) -> DataFrame:
    """Reviews of known customers with their stored mail, as a join of the stream with the cell table.

    Same output as ``enrich_reviews_by_lookup``.  The static side holds one row per stored row key
    with its newest mail; Spark re-reads it every micro-batch, so store changes are picked up.  It is
    sorted and merged, never broadcast, so that a store of any size can be joined.
    """
    users = stored_values(cells).select(F.col("row_key").cast("string").alias("row_key"), F.col("cell_value").cast("string").alias("mail"))
    reviews = typed_reviews_stream(stream).where(F.col("customer_id").isNotNull())
    joined = reviews.join(users.hint("merge"), F.col("customer_id").cast("string") == users["row_key"], "inner")
    return joined.select("customer_id", *[c for c in REVIEW_FIELDS if c != "customer_id"], INGEST_TIME, "mail")


def enrich_reviews(stream: DataFrame, cells: DataFrame, sink: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER) -> StreamingQuery:
    """Append every known customer's reviews with their stored mail to a Parquet table."""
    return append_parquet(enrich_reviews_stream(stream, cells), sink, checkpoint, trigger)


def collect_keys_stream(df: DataFrame, time: str, column: str, name: str | None = None, delay: str = "0 seconds") -> DataFrame:
    """Stateful key sets: per value of ``time``, the ascending distinct non-null ``column`` values.

    A watermark of ``delay`` on ``time`` closes each group; in append mode every group is emitted
    once, when the watermark passes it, and its state is dropped.
    """
    grouped = bound_lateness(df.select(time, column), time, delay).groupBy(time)
    return grouped.agg(F.array_sort(F.collect_set(column)).alias(name or column))


def customers_per_batch_stream(stream: DataFrame) -> DataFrame:
    """Per micro-batch (its ingest time), the ascending distinct customer ids, closed by a zero-delay watermark."""
    customers = stamp_ingest_time(parse_review_messages(stream, keep=(), fields=["customer_id"]).select("customer_id"))
    return collect_keys_stream(customers, INGEST_TIME, "customer_id", "customer_ids")


def customers_per_batch(stream: DataFrame, table_path: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER) -> StreamingQuery:
    """Append one row per closed micro-batch group; rows are never revised."""
    return append_parquet(customers_per_batch_stream(stream), table_path, checkpoint, trigger)


def average_rating_stream(stream: DataFrame) -> DataFrame:
    """Running mean of all non-null ratings, rounded half up to 2 decimals (one row, complete mode)."""
    ratings = parse_review_messages(stream, keep=(), fields=["star_rating"])
    return ratings.agg(F.round(F.avg("star_rating"), 2).alias("avg_star_rating"))


def average_rating_running(stream: DataFrame, table_path: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER) -> StreamingQuery:
    """Restate the running mean rating after every micro-batch; its last version equals the batch mean."""
    return restate_table(average_rating_stream(stream), table_path, checkpoint, trigger)


def rating_running_average_stream(stream: DataFrame) -> DataFrame:
    """Running count and mean (rounded half up to 2 decimals) of non-null ratings per category."""
    reviews = parse_review_messages(stream, keep=(), fields=["product_category", "star_rating"]).where(F.col("star_rating").isNotNull())
    return reviews.groupBy("product_category").agg(
        F.count("star_rating").alias("n_ratings"), F.round(F.avg("star_rating"), 2).alias("avg_star_rating")
    )


def rating_running_average(stream: DataFrame, table_path: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER) -> StreamingQuery:
    """Restate the per-category running averages in full after every micro-batch (complete mode)."""
    return restate_table(rating_running_average_stream(stream), table_path, checkpoint, trigger)


def word_counts_stream(stream: DataFrame) -> DataFrame:
    """Running counts of normalized review-body words (empty words kept)."""
    reviews = parse_review_messages(stream, keep=(), fields=["review_body"])
    return reviews.select(F.explode(split_words("review_body")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_counts(stream: DataFrame, table_path: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER) -> StreamingQuery:
    """Write the words whose count changed after every micro-batch; ``read_word_counts`` gives the current counts."""
    return append_by_batch(word_counts_stream(stream), table_path, checkpoint, trigger, mode="update")


def read_word_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest count of every word that ``word_counts`` wrote."""
    return spark.read.parquet(table_path).groupBy("word").agg(F.max_by("n", "batch_id").alias("n"))


def drop_redeliveries_stream(stream: DataFrame, delay: str) -> DataFrame:
    """Messages with copies (equal key, payload and time) removed; state is bounded by a watermark.

    Copies share ``msg_ts``, so deduplicating on the event time plus digests of key and payload
    keeps each state entry small and lets the watermark on ``msg_ts`` evict it.  A message older
    than the watermark (``delay`` behind the newest time seen) would be dropped as late, so
    ``delay`` must cover how far message times run backwards in the topic.
    """
    marked = bound_lateness(stream, "msg_ts", delay).select(
        "msg_key", "value", "msg_ts", F.sha2(F.col("msg_key"), 256).alias("_kd"), F.sha2(F.col("value"), 256).alias("_vd")
    )
    return marked.dropDuplicates(["msg_ts", "_kd", "_vd"]).select("msg_key", "value", "msg_ts")


def drop_redeliveries(stream: DataFrame, delay: str, table_path: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER) -> StreamingQuery:
    return append_parquet(drop_redeliveries_stream(stream, delay), table_path, checkpoint, trigger)


def tsv_review_ids(stream: DataFrame) -> DataFrame:
    """``review_id`` of tab-separated messages: the third field exactly, empty meaning null."""
    lines = parse_review_lines(stream, keep=("partition_id", "msg_offset", "msg_ts"))
    return lines.select("review_id", "partition_id", "msg_offset", "msg_ts")


def join_review_topics_stream(json_stream: DataFrame, tsv_stream: DataFrame, within: str | None = None) -> DataFrame:
    """Pairs of JSON and tab-separated messages with equal non-null review id, across all batches.

    Without ``within`` the join keeps all rows of both streams in state.  With ``within`` (such as
    ``"2 hours"``) both sides get a watermark of that delay on ``msg_ts`` and pairs must lie within
    that time of each other, so Spark can evict state.
    """
    left = parse_review_messages(json_stream, keep=("partition_id", "msg_offset", "msg_ts"), fields=["review_id"]).where(F.col("review_id").isNotNull())
    left = left.select("review_id", F.col("partition_id").alias("json_partition"), F.col("msg_offset").alias("json_offset"), F.col("msg_ts").alias("json_ts"))
    right = tsv_review_ids(tsv_stream).where(F.col("review_id").isNotNull())
    right = right.select("review_id", F.col("partition_id").alias("tsv_partition"), F.col("msg_offset").alias("tsv_offset"), F.col("msg_ts").alias("tsv_ts"))
    joined = join_streams(left, right, "review_id", within, "json_ts", "tsv_ts")
    return joined.select("review_id", "json_partition", "json_offset", "tsv_partition", "tsv_offset")


def join_review_topics(json_stream: DataFrame, tsv_stream: DataFrame, table_path: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER, within: str | None = None) -> StreamingQuery:
    return append_parquet(join_review_topics_stream(json_stream, tsv_stream, within), table_path, checkpoint, trigger)


# Hidden columns of the upsert table that make "newer" a total order.
UPSERT_ORDER = ("updated_at", "_partition_id", "_msg_offset")


def upsert_batch_rows(batch: DataFrame) -> DataFrame:
    """The newest version of every review in one micro-batch, in upsert-table columns."""
    p = parse_review_messages(batch, keep=VERSION_ORDER).where(F.col("parse_ok") & F.col("review_id").isNotNull())
    rows = p.select(
        *REVIEW_FIELDS,
        F.col("msg_ts").alias("updated_at"),
        F.col("partition_id").alias("_partition_id"),
        F.col("msg_offset").alias("_msg_offset"),
    )
    return latest_by_key(rows, "review_id", list(UPSERT_ORDER))


def upsert_reviews(stream: DataFrame, table_path: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER) -> StreamingQuery:
    """Merge every micro-batch into a review table keyed by ``review_id``, newest version winning.

    The table is merge-on-read: each batch writes its newest version of every review it touched to
    ``table_path/batch_id=<id>`` (a replayed batch overwrites its own folder, so it changes
    nothing), and ``read_upsert_table`` keeps, per review, the newest row over all batches.  The
    result is the same however messages are batched, replayed or restarted; ``compact_upsert_table``
    folds the batches into one base.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_batch_rows(batch).write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    return for_each_batch(stream, merge, checkpoint, trigger)


def read_upsert_table(spark: SparkSession, table_path: str, base_path: str | None = None, base_upto: int | None = None) -> DataFrame:
    """The current table: per review id, the newest row over all merged batches (15 fields + updated_at).

    With a compacted base (see ``compact_upsert_table``), only batches after ``base_upto`` are read
    besides the base; the filter on the ``batch_id`` folder column prunes the older folders.
    """
    rows = spark.read.parquet(table_path)
    if base_path is not None:
        rows = rows.where(F.col("batch_id") > F.lit(base_upto)).drop("batch_id").unionByName(spark.read.parquet(base_path))
    else:
        rows = rows.drop("batch_id")
    return latest_by_key(rows, "review_id", list(UPSERT_ORDER)).select(*REVIEW_FIELDS, "updated_at")


def quarantine_stream(stream: DataFrame, reviews_path: str, quarantine_path: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER) -> StreamingQuery:
    """Route every micro-batch: good messages to the review table, bad ones to the quarantine.

    Each message is classified once per batch; the two writes go to ``<table>/batch_id=<id>`` so a
    replayed batch overwrites its own output and no message lands in both tables or neither.
    """
    from tidepool.plans.reviews import classify_messages

    def route(batch: DataFrame, batch_id: int) -> None:
        c = classify_messages(batch).persist()
        try:
            good = c.where(F.col("reason").isNull()).select(*REVIEW_FIELDS).withColumn(INGEST_TIME, F.current_timestamp())
            good.write.mode("overwrite").parquet(f"{reviews_path}/batch_id={batch_id}")
            bad = c.where(F.col("reason").isNotNull()).select("partition_id", "msg_offset", "value", "reason")
            bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        finally:
            c.unpersist()

    return for_each_batch(stream, route, checkpoint, trigger)


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType = REVIEW_TABLE_SCHEMA, replace: bool = False) -> DataFrame:
    """Expose a Parquet folder as SQL table ``name`` without copying or owning its files.

    The table is external: dropping it keeps the files.  New files appear after ``REFRESH TABLE``.
    With ``replace`` an existing external table of that name is dropped first (its files stay).
    """
    if replace and spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"table {name} is {kind}; refusing to drop a table this job does not own")
        spark.sql(f"DROP TABLE {name}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    path_literal = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{path_literal}'")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


def batch_audit(table: DataFrame) -> DataFrame:
    """Per micro-batch of an ingestion run: rows and distinct ingest stamps (1 when stamping is right)."""
    return table.groupBy(F.col("batch_id").cast("bigint").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(INGEST_TIME).alias("n_stamps")
    )


def compact_upsert_table(spark: SparkSession, table_path: str, base_path: str, previous_base: str | None = None, previous_upto: int | None = None) -> int:
    """Fold the merged batches (and a previous base) into a new base folder with one row per review.

    Returns the last batch id folded in; pass it as ``base_upto`` to ``read_upsert_table``.
    """
    rows = spark.read.parquet(table_path)
    upto = rows.agg(F.max("batch_id")).first()[0]
    rows = rows.where(F.col("batch_id") <= F.lit(upto))
    if previous_base is not None:
        rows = rows.where(F.col("batch_id") > F.lit(previous_upto)).drop("batch_id").unionByName(spark.read.parquet(previous_base))
    else:
        rows = rows.drop("batch_id")
    latest_by_key(rows, "review_id", list(UPSERT_ORDER)).write.mode("errorifexists").parquet(base_path)
    return int(upto)


def traffic_by_hour_stream(stream: DataFrame) -> DataFrame:
    """Messages, payloads that are not one JSON object and payload bytes per UTC hour of ``msg_ts``.

    State is one row per hour.  There is no watermark, so a message counts in its own hour however
    late it comes.
    """
    us = F.unix_micros("msg_ts")
    hour = F.timestamp_micros(us - F.pmod(us, F.lit(3_600_000_000)))
    sized = stream.select(hour.alias("hour"), F.coalesce(F.octet_length("value"), F.lit(0)).alias("_bytes"), "value")
    parsed = parse_review_messages(sized, keep=("hour", "_bytes"), fields=["review_id"])
    return parsed.groupBy("hour").agg(F.count(F.lit(1)).alias("n_messages"), F.count_if(~F.col("parse_ok")).alias("n_broken"), F.sum("_bytes").alias("n_bytes"))


def traffic_by_hour(stream: DataFrame, table_path: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER) -> StreamingQuery:
    """Write the hours that changed after every micro-batch; ``read_traffic`` gives the current figures."""
    return append_by_batch(traffic_by_hour_stream(stream), table_path, checkpoint, trigger, mode="update")


def read_traffic(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest figures of every hour that ``traffic_by_hour`` wrote."""
    return latest_by_key(spark.read.parquet(table_path), "hour", ["batch_id"], columns=["n_messages", "n_broken", "n_bytes"])


def current_mail_stream(updates: DataFrame) -> DataFrame:
    """The newest mail cell of every row key in a stream of store updates; state is one cell per user."""
    mails = updates.where((F.col("family") == MAIL_FAMILY) & (F.col("qualifier") == MAIL_QUALIFIER))
    newest = mails.groupBy("row_key").agg(F.max_by("cell_value", "cell_ts").alias("_value"), F.max("cell_ts").alias("cell_ts"))
    return newest.select("row_key", decode_utf8("_value").alias("mail"), "cell_ts")


def follow_user_store(updates: DataFrame, table_path: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER) -> StreamingQuery:
    """Write the users that updates touched after every micro-batch; ``read_current_mail`` gives all users."""
    return append_by_batch(current_mail_stream(updates), table_path, checkpoint, trigger, mode="update")


def read_current_mail(spark: SparkSession, table_path: str) -> DataFrame:
    """Every user's newest mail so far, for enrichment to join with while updates go on."""
    return latest_by_key(spark.read.parquet(table_path), "row_key", ["cell_ts"], columns=["mail", "cell_ts"])
