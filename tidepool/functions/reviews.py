"""The review record: its 15-field schema and a JVM-side parser for JSON payloads.

A payload is parsed as one JSON object.  A field that is missing, null, of another JSON type
(a quoted number included) or out of range for its type is null; unknown fields are ignored.
``review_date`` is an ISO date-time with offset (that instant) or a bare date (midnight UTC).

``parse_ok`` tells a payload holding exactly one JSON object, possibly surrounded by white space,
from everything else: null, empty, non-UTF-8, truncated text, a JSON array or a scalar.  When it is
false all 15 fields are null, so a broken payload can never pass for an empty object ``{}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.payload import decode_utf8, json_kind, parse_object, strip_line_end

# The review fields in wire order, with their types in the JSON form.
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("marketplace", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("review_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_parent", T.IntegerType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("star_rating", T.IntegerType()),
        T.StructField("helpful_votes", T.IntegerType()),
        T.StructField("total_votes", T.IntegerType()),
        T.StructField("vine", T.StringType()),
        T.StructField("verified_purchase", T.StringType()),
        T.StructField("review_headline", T.StringType()),
        T.StructField("review_body", T.StringType()),
        T.StructField("review_date", T.TimestampType()),
    ]
)
REVIEW_FIELDS = [f.name for f in REVIEW_SCHEMA.fields]

# The tab-separated form keeps the ids and the date as text; only the three counts are integers.
TSV_INT_FIELDS = ("star_rating", "helpful_votes", "total_votes")
TSV_REVIEW_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.IntegerType() if f.name in TSV_INT_FIELDS else T.StringType())
        for f in REVIEW_SCHEMA.fields
    ]
)

# A date, or a date-time with its offset from UTC.
REVIEW_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}:?[0-9]{2}))?\z"


def typed_value(value: Column, kind: T.DataType) -> Column:
    """A field's variant as its declared type; null if it is of another JSON type or out of range."""
    if isinstance(kind, (T.IntegerType, T.LongType)):
        return F.when(json_kind(value) == "BIGINT", F.try_variant_get(value, "$", kind.simpleString()))
    text = F.when(json_kind(value) == "STRING", F.try_variant_get(value, "$", "string"))
    if isinstance(kind, T.StringType):
        return text
    instant = F.when(F.char_length(text) == 10, F.concat(text, F.lit("T00:00:00Z"))).otherwise(text)
    return F.when(text.rlike(REVIEW_DATE), instant.try_cast(kind))


def parse_review_json(
    df: DataFrame, text: str = "_text", keep: tuple[str, ...] | list[str] = (), fields: tuple[str, ...] | list[str] | None = None
) -> DataFrame:
    """Parse the JSON text column ``text`` into review fields plus ``parse_ok``.

    Output columns: ``keep`` columns, the review ``fields`` (default all 15, in wire order),
    ``parse_ok``.  Only the requested fields are converted, so a report that needs two small fields
    never materializes review bodies.  Every payload is parsed once.
    """
    keep = list(keep)
    wanted = [f for f in REVIEW_SCHEMA.fields if fields is None or f.name in set(fields)]
    # The parse is the output of a generator: predicates on parsed fields cannot be pushed below a
    # generator, so Catalyst never copies the JSON parse into a filter and each payload is parsed once.
    review = parse_object(text, {f.name: "variant" for f in wanted})
    parsed = df.select(*keep, F.inline(F.array(F.struct(review.alias("_j")))))
    return parsed.select(*keep, *[typed_value(F.col("_j")[f.name], f.dataType).alias(f.name) for f in wanted], F.col("_j").isNotNull().alias("parse_ok"))


def parse_review_messages(
    messages: DataFrame, keep: tuple[str, ...] | list[str] = ("partition_id", "msg_offset", "msg_ts"), fields: tuple[str, ...] | list[str] | None = None
) -> DataFrame:
    """Decode binary ``value`` payloads as UTF-8 and parse them as reviews (see ``parse_review_json``)."""
    keep = list(keep)
    texts = messages.select(*keep, decode_utf8("value").alias("_text"))
    return parse_review_json(texts, "_text", keep, fields)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def valid_rating(rating: Column | str = "star_rating") -> Column:
    """The rating when it is 1 to 5, else null (nulls and out-of-range values are ignored in means)."""
    rating = F.col(rating) if isinstance(rating, str) else rating
    return F.when(rating.between(1, 5), rating)


# A base-10 integer field of the tab-separated form.
TSV_INTEGER = r"\A[+-]?[0-9]+\z"


def tsv_fields(text: Column | str) -> Column:
    """The tab-separated fields of a review line: one trailing ``\\n`` or ``\\r\\n`` removed, split at
    every tab with no quoting (a double quote is an ordinary character)."""
    return F.split(strip_line_end(text), "\t", -1)


def parse_review_tsv(df: DataFrame, text: str = "_text", keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """The 15 review columns of tab-separated lines: missing or empty fields are null, extra fields
    dropped, the three counts integers (null unless base-10 text), everything else text as written."""
    keep = list(keep)
    split = df.select(*keep, tsv_fields(text).alias("_f"))

    def field(i: int, name: str) -> Column:
        raw = F.get(F.col("_f"), i)
        v = F.when(raw != "", raw)
        if name in TSV_INT_FIELDS:
            return F.when(v.rlike(TSV_INTEGER), v.try_cast("int")).alias(name)
        return v.alias(name)

    return split.select(*keep, *[field(i, f.name) for i, f in enumerate(TSV_REVIEW_SCHEMA.fields)])


def parse_review_lines(messages: DataFrame, keep: tuple[str, ...] | list[str] = ("partition_id", "msg_offset", "msg_ts")) -> DataFrame:
    """Decode tab-separated review payloads as UTF-8 and split them into the 15 text columns."""
    keep = list(keep)
    texts = messages.select(*keep, decode_utf8("value").alias("_text"))
    return parse_review_tsv(texts, "_text", keep)
