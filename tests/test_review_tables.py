"""Merged, indexed and compacted review tables, and enrichment with changing users, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidepool.plans import model, search, users
from tidepool.streaming import compaction, jobs
from tidepool.streaming.sinks import AVAILABLE_NOW, await_done

CELLS = "row_key binary, family string, qualifier string, cell_ts timestamp, cell_value binary"
ENVELOPE = "partition_id int, msg_offset bigint, msg_ts timestamp, value binary"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def message(offset: int, when: dt.datetime, text: str | None) -> tuple:
    return 0, offset, when, None if text is None else text.encode()


def test_mail_is_that_of_the_message_time(spark, scratch):
    ids = [(1, 5), (2, 10), (3, 19), (4, 20)]
    reviews = [message(o, at(day), json.dumps({"customer_id": 7})) for o, day in ids]
    reviews += [message(5, at(5), json.dumps({"customer_id": 8})), message(6, at(5), json.dumps({"customer_id": 9})), message(7, at(5), None)]
    cells = [
        (b"7", "f1", "mail", at(10), b"first"), (b"7", "f1", "mail", at(20), b"\xff"), (b"7", "f1", "name", at(1), b"x"),
        (b"8", "f1", "name", at(30), b"x"), (b"09", "f1", "mail", at(1), b"other key"),
    ]
    spark.createDataFrame(reviews, ENVELOPE).write.parquet(f"{scratch}/review_messages.parquet")
    spark.createDataFrame(cells, CELLS).write.parquet(f"{scratch}/user_cells.parquet")
    rows = users.review_enrich_as_of(spark, scratch).select("msg_offset", "mail", F.dayofmonth("mail_since")).collect()
    assert sorted(map(tuple, rows)) == [(1, None, None), (2, "first", 10), (3, "first", 10), (4, None, 20), (5, None, None)]


def test_reports_never_broadcast_the_user_store(spark, scratch):
    spark.createDataFrame([message(1, at(1), '{"customer_id":1,"product_id":"P","review_id":"A"}')], ENVELOPE).write.parquet(f"{scratch}/review_messages.parquet")
    spark.createDataFrame([(b"1", "f1", "mail", at(1), b"x")], CELLS).write.parquet(f"{scratch}/user_cells.parquet")
    for report in (users.review_enrich_as_of, users.customer_review_summary, users.user_mail_lookup, users.product_contact_list, users.enrichment_misses):
        found = report(spark, scratch)
        assert len(found.collect()) == (report is not users.enrichment_misses)
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_phrases_are_found_in_the_written_index(spark, scratch):
    bodies = [("A", "Good  tea, good TEA!"), ("B", "tea good"), ("C", None), ("D", "7 !"), ("E", "")]
    search.write_index(search.index_words(spark.createDataFrame(bodies, "review_id string, review_body string")), f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    assert {(r["word"], r["review_id"]): r["positions"] for r in index.collect()} == {
        ("good", "A"): [0, 3], ("tea", "A"): [2, 4], ("tea", "B"): [0], ("good", "B"): [1],
    }
    assert [r[0] for r in search.find_phrase(index, "good tea").collect()] == ["A"]
    assert sorted(r[0] for r in search.find_phrase(index, "tea").collect()) == ["A", "B"]
    plan = index.where("word = 'tea'")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(word,tea)" in plan


def test_index_entries_are_made_without_gathering_words(spark):
    body = " ".join(["b", "", "a1", "A", "7"] * 2_000)
    found = search.index_words(spark.createDataFrame([("R", body)], "review_id string, review_body string"))
    assert {r["word"]: r["positions"] for r in found.collect()} == {
        "a": [i for i in range(10_000) if i % 5 in (2, 3)], "b": list(range(0, 10_000, 5)),
    }
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan


def test_reviews_are_parsed_once_for_the_rating_model(spark, scratch):
    texts = [json.dumps({"review_id": f"R{i}", "star_rating": 1 + i % 2 * 4, "review_body": ["bad", "good"][i % 2]}) for i in range(60)]
    spark.createDataFrame([message(i, at(1), text) for i, text in enumerate(texts)], ENVELOPE).write.parquet(f"{scratch}/review_messages.parquet")
    found = model.rating_from_text_model(spark, scratch)
    assert "from_json" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == found.where("star_rating = predicted_rating").count() == 60


def test_compaction_keeps_rows_and_months_apart(spark, scratch):
    rows = [("A", at(1), 1), ("A", at(1), 1), ("B", dt.datetime(2025, 1, 31, 23, tzinfo=dt.timezone.utc), None), (None, None, 3)]
    spark.createDataFrame(rows, "review_id string, review_date timestamp, customer_id bigint").repartition(4).write.parquet(f"{scratch}/old")
    old = spark.read.parquet(f"{scratch}/old")
    compaction.compact_by_month(old, f"{scratch}/new")
    new = spark.read.parquet(f"{scratch}/new")
    months = {r["month"]: (r["n_rows"], r["n_files"]) for r in compaction.month_files(new).collect()}
    assert months == {dt.date(2026, 3, 1): (2, 1), dt.date(2025, 1, 1): (1, 1), None: (1, 1)}
    compaction.compact_by_month(new, f"{scratch}/again")
    again = compaction.month_files(spark.read.parquet(f"{scratch}/again")).collect()
    assert {r["month"]: (r["n_rows"], r["n_files"]) for r in again} == months
    assert not compaction.same_rows(old, old.dropDuplicates())


@pytest.mark.parametrize("per_batch", [1, 3])
def test_newest_mail_wins_in_any_order(spark, scratch, per_batch):
    updates = [(b"1", "f1", "mail", at(3), b"new"), (b"1", "f1", "mail", at(1), b"old"), (b" 1", "f1", "mail", at(2), b""), (b"2", "f1", "name", at(9), b"n")]
    for update in updates:
        spark.createDataFrame([update], CELLS).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    stream = spark.readStream.schema(CELLS).option("maxFilesPerTrigger", per_batch).parquet(f"{scratch}/feed")
    await_done(jobs.follow_user_store(stream, f"{scratch}/out", f"{scratch}/checkpoint", AVAILABLE_NOW))
    rows = jobs.read_current_mail(spark, f"{scratch}/out").select("row_key", "mail").collect()
    assert sorted((bytes(r[0]), r[1]) for r in rows) == [(b" 1", ""), (b"1", "new")]
