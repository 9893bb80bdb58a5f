"""Broken and odd JSON texts, made up for these tests, with results written by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from tidepool.functions.reviews import parse_review_json, parse_review_tsv
from tidepool.plans.status import status_amount_by_status, status_events_flatten, status_latest_per_id

UTC_DAY = datetime.datetime(2026, 2, 11)
PAYLOADS = [
    ('{"review_id":"R1"}{"review_id":"R2"}', None),
    ('{"review_id":"R1"},{"review_id":"R2"}', None),
    ('{"review_id":"R1"} junk }', None),
    ("{'review_id':'R1'}", None),
    ('{"review_id":"R1","x":NaN}', None),
    ('{"a":1}], "x":[{}', None),
    ('[{"review_id":"R1"}]', None),
    ('{"review_id":"R1"', None),
    ("", None),
    (None, None),
    (' \n{"review_id":"R1"}\t', {"review_id": "R1"}),
    ("{}", {}),
    ('{"review_id":5,"product_title":true,"vine":[1],"marketplace":"US"}', {"marketplace": "US"}),
    ('{"review_id":"R1","review_date":1700000000}', {"review_id": "R1"}),
    ('{"review_id":"R1","review_date":"12:30"}', {"review_id": "R1"}),
    ('{"review_date":"2026-02-11"}', {"review_date": UTC_DAY}),
    ('{"review_date":"2026-02-10T18:00:00-06:00"}', {"review_date": UTC_DAY}),
    ('{"review_date":"2026-02-31"}', {}),
    ('{"star_rating":"5","total_votes":1,"total_votes":2}', {"total_votes": 2}),
    ('{"star_rating":5.5,"helpful_votes":3000000000,"customer_id":3000000000}', {"customer_id": 3000000000}),
    ('{"a":1}],"_objects":[{"review_id":"R"}', None),
    ('{"a":1},{"_last":true}],"x":[{"a":1}', None),
    ('{"vine":{"a":1,"a":2},"review_id":"R"}', {"review_id": "R"}),
    ('{"review_id":"R","x":{"a":1,"a":2},"vine":[{"a":{"b":1,"b":2}}],"marketplace":"US"}', {"review_id": "R", "marketplace": "US"}),
    ('{"vine":{"a":1,"a":2},"review_id":"R"', None),
    ('{"vine":tru,"review_id":"R"}', None),
    ('{"vine":01,"review_id":"R"}', None),
    ('{"vine":"a\\q","review_id":"R"}', None),
    ('{"vine":{"a":1,"a":2},"x":tru,"review_id":"R"}', None),
    ('{"vine":{"a":1,"a":2} "review_id":"R"}', None),
    ('{"review_id":"{\\"x\\":1}, ]}","other":{"a":[1,2]}}', {"review_id": '{"x":1}, ]}'}),
]


def test_only_whole_objects_are_reviews_and_only_wrong_fields_are_null(spark):
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(PAYLOADS)], "i int, _text string")
    for row in parse_review_json(rows, keep=["i"]).collect():
        text, expected = PAYLOADS[row["i"]]
        found = {name: value for name, value in row.asDict().items() if value is not None and name not in ("i", "parse_ok")}
        assert (row["parse_ok"], found) == (expected is not None, expected or {}), text


def test_digits_and_a_line_end_are_no_integer(spark):
    line = "\t".join(["US", "1", "R1", "P1", "1", "t", "c", "7\n", "7", "+7", "Y", "Y", "h", "b", "2026-01-01"])
    row = parse_review_tsv(spark.createDataFrame([(line,)], "_text string")).first()
    assert (row["star_rating"], row["helpful_votes"], row["total_votes"]) == (None, 7, 7)


@pytest.fixture()
def events_dir(spark, scratch):
    lines = [
        '{"id":1,"data":{"status":"a","amount":42.50,"createdAt":"2026-01-01"},"publishedAt":"20260101"}',
        '{"id":2,"data":{"status":"b 1.0","amount":1e2},"publishedAt":"20260101"}',
        '{"id":3,"data":{"status":"half","amount":0.005},"publishedAt":"20260101"}',
        '{"id":4,"data":{"status":"half","amount":"0.005"},"publishedAt":"20260101"}',
        '{"id":5} {"id":6}',
        '{"id":7,"id":8,"data":{"amount":-3.0}}',
        '{"id":"12\\n","data":{"status":"a"}}',
    ]
    spark.createDataFrame([("f", line) for line in lines], "file_name string, value string").write.parquet(f"{scratch}/status_events.parquet")
    return scratch


def test_event_numbers_stay_as_written(spark, events_dir):
    latest = {row["id"]: (row["status"], row["amount"]) for row in status_latest_per_id(spark, events_dir).collect()}
    assert latest == {1: ("a", "42.50"), 2: ("b 1.0", "1e2"), 3: ("half", "0.005"), 4: ("half", "0.005"), 8: (None, "-3.0")}
    amounts = sorted(row["amount"] for row in status_events_flatten(spark, events_dir).collect() if row["amount"])
    assert amounts == ["-3.0", "0.005", "0.005", "1e2", "42.50"]


def test_amounts_are_rounded_after_summing(spark, events_dir):
    totals = {row["status"]: row["total_amount"] for row in status_amount_by_status(spark, events_dir).collect()}
    assert totals["half"] == Decimal("0.01") and totals["b 1.0"] == Decimal("100.00")
