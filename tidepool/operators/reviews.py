"""Review-message operators: current versions, message classification and redelivery detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.reviews import REVIEW_FIELDS
from tidepool.operators.aggregates import latest_by_key

# A review's versions are ordered by message time, then position in the topic.
VERSION_ORDER = ("msg_ts", "partition_id", "msg_offset")


def current_reviews(parsed: DataFrame, columns: Sequence[str] = REVIEW_FIELDS) -> DataFrame:
    """The current version of every review: per non-null ``review_id`` among payloads that parse as
    JSON objects, the message with the greatest (msg_ts, partition_id, msg_offset).

    Output: ``review_id``, the version columns and ``columns``.  One aggregation keyed by review id;
    edits and redeliveries of a review are few, so no key is hot.
    """
    wanted = [c for c in columns if c != "review_id"]
    extra = [c for c in VERSION_ORDER if c not in wanted]
    ok = parsed.where(F.col("parse_ok") & F.col("review_id").isNotNull()).select("review_id", *extra, *wanted)
    # Few reviews have versions to merge before the shuffle; partitioned first, the rows are sorted once.
    return latest_by_key(ok.repartition("review_id"), "review_id", list(VERSION_ORDER), columns=extra + wanted)


def quarantine_reason(value: Column | str = "value", parse_ok: Column | str = "parse_ok") -> Column:
    """Why a message is bad, the first that applies, or null for a good message.

    ``null`` (no payload), ``empty`` (zero bytes or only white space), ``not_utf8`` and
    ``not_object`` (not exactly one JSON object, such as an array or truncated text).
    """
    value = F.col(value) if isinstance(value, str) else value
    parse_ok = F.col(parse_ok) if isinstance(parse_ok, str) else parse_ok
    raw = value.cast("string")
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(raw.rlike(r"^\s*$"), F.lit("empty"))
        .when(~F.is_valid_utf8(raw), F.lit("not_utf8"))
        .when(~parse_ok, F.lit("not_object"))
    )


def redelivery_groups(messages: DataFrame) -> DataFrame:
    """Groups of two or more identical messages (same partition, key, payload and time; null equals null).

    Key and payload enter the shuffle as SHA-256 digests (a null stays null, the empty payload has
    its own digest), so the shuffle carries 64 bytes per message instead of whole payloads.
    Output: ``partition_id``, ``first_offset``, ``n_copies``.
    """
    fp = messages.select(
        "partition_id", "msg_ts", "msg_offset",
        F.sha2(F.col("msg_key"), 256).alias("_kd"), F.sha2(F.col("value"), 256).alias("_vd"),
    )
    grouped = fp.groupBy("partition_id", "msg_ts", "_kd", "_vd").agg(
        F.min("msg_offset").alias("first_offset"), F.count(F.lit(1)).alias("n_copies")
    )
    return grouped.where(F.col("n_copies") >= 2).select("partition_id", "first_offset", "n_copies")

