"""Review payload parsing: JSON objects with wrong-typed fields versus broken payloads, and TSV lines.

All payloads here, the broken and non-UTF-8 ones included, are made up for the tests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tidepool.functions.payload import decode_utf8, utf8_flag
from tidepool.functions.reviews import parse_review_lines, parse_review_messages
from tidepool.operators.reviews import quarantine_reason

ENVELOPE = "partition_id int, msg_offset bigint, msg_ts timestamp, value binary"
TS = datetime.datetime(2026, 3, 1, 12, 0)


def _messages(spark, payloads):
    rows = [(0, i, TS, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_json_fields_and_parse_ok(spark):
    payloads = [
        b'{"review_id": "R1", "star_rating": 5, "customer_id": 12, "review_date": "2026-02-11T00:00:00-06:00"}',
        b'{"review_id": "R2", "star_rating": "5", "product_parent": 99999999999, "review_date": "2026-02-11", "extra": 1}',
        b"{}",
        b'[{"review_id": "R3"}]',
        b'{"review_id": "R4"',
        b"",
        b"   \n",
        None,
        b'{"review_id": "caf\xe9"}',
        b'  {"review_id": "R5", "star_rating": null}  \n',
    ]
    out = {r["msg_offset"]: r for r in parse_review_messages(_messages(spark, payloads)).collect()}
    assert out[0]["parse_ok"] and out[0]["star_rating"] == 5 and out[0]["customer_id"] == 12
    assert out[0]["review_date"] == datetime.datetime(2026, 2, 11, 6, 0)
    assert out[1]["parse_ok"] and out[1]["star_rating"] is None and out[1]["product_parent"] is None
    assert out[1]["review_date"] == datetime.datetime(2026, 2, 11, 0, 0)
    assert out[2]["parse_ok"] and out[2]["review_id"] is None
    for broken in (3, 4, 5, 6, 7, 8):
        assert not out[broken]["parse_ok"] and out[broken]["review_id"] is None
    assert out[9]["parse_ok"] and out[9]["review_id"] == "R5"


def test_quarantine_reasons_first_that_applies(spark):
    payloads = [None, b"", b" \t", b"\xff\xfe", b"[1]", b'{"a"', b'{"review_id": "R1", "star_rating": "x"}']
    parsed = parse_review_messages(_messages(spark, payloads).withColumn("_raw", F.col("value")), keep=("msg_offset", "_raw"))
    got = [r[0] for r in parsed.orderBy("msg_offset").select(quarantine_reason("_raw", "parse_ok")).collect()]
    assert got == ["null", "empty", "empty", "not_utf8", "not_object", "not_object", None]


def test_decode_and_flag(spark):
    df = spark.createDataFrame([(b"ok",), (b"",), (b"\xc3\x28",), (None,)], "value binary")
    got = df.select(decode_utf8("value").alias("v"), utf8_flag("value").alias("f")).collect()
    assert [(r["v"], r["f"]) for r in got] == [("ok", True), ("", True), (None, False), (None, None)]


def test_tsv_lines(spark):
    fields = ["US", "0012", "R1", "P1", "99999999999", 'a "quoted\ttitle', "Books", "5", "x", "", "N", "Y", "h", "b", "2026-02-01"]
    line = "\t".join(fields) + "\r\n"
    short = "UK\t7\tR2\r"
    extra = "\t".join(["x"] * 17) + "\n"
    payloads = [line.encode(), short.encode(), extra.encode(), b"", None, b"\xff"]
    out = {r["msg_offset"]: r for r in parse_review_lines(_messages(spark, payloads)).collect()}
    r = out[0]
    assert (r["customer_id"], r["product_parent"], r["product_title"]) == ("0012", "99999999999", 'a "quoted')
    assert r["product_category"] == "title"
    assert out[1]["review_id"] == "R2\r" and out[1]["product_id"] is None
    assert out[2]["review_date"] == "x" and out[2]["star_rating"] is None
    for empty in (3, 4, 5):
        assert all(out[empty][c] is None for c in ("marketplace", "review_id", "star_rating", "review_date"))


def test_tsv_integer_fields(spark):
    base = ["US", "1", "R", "P", "1", "t", "c"]
    lines = ["\t".join(base + [v, "1", "1"]) for v in ["5", "+5", "-2", "5.0", " 5", "99999999999", ""]]
    out = [r["star_rating"] for r in parse_review_lines(_messages(spark, [x.encode() for x in lines])).orderBy("msg_offset").collect()]
    assert out == [5, 5, -2, None, None, None, None]


def test_pruned_parse_still_rejects_broken_text(spark):
    payloads = [
        b'{"review_id": "R1", "review_body": "cut here',
        b'{"review_id": "R2", "star_rating": "5"}',
        b'[{"review_id": "R3"}]',
        b'{"review_id": "R4", "extra": [1, 2, {"deep": null}]}',
    ]
    out = {r["msg_offset"]: r for r in parse_review_messages(_messages(spark, payloads), fields=["review_id"]).collect()}
    assert [out[i]["parse_ok"] for i in range(4)] == [False, True, False, True]
    assert out[0]["review_id"] is None and out[1]["review_id"] == "R2" and out[3]["review_id"] == "R4"
    assert set(out[0].asDict()) == {"partition_id", "msg_offset", "msg_ts", "review_id", "parse_ok"}
