"""Properties of the physical plans and of streaming state that row comparisons cannot see."""

from __future__ import annotations

import datetime
import json
import re

from pyspark.sql import functions as F

from tidepool.operators.reviews import redelivery_groups
from tidepool.plans import corpus, reviews, status
from tidepool.session import ship_package
from tidepool.sources.tables import read_table
from tidepool.sources.topic import TOPIC_SCHEMA, read_topic_archive
from tidepool.streaming import jobs
from tidepool.streaming.sinks import AVAILABLE_NOW, await_done


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_plans_have_no_python_and_combine_partially(spark, sf001):
    for df in (corpus.word_frequency(spark, sf001), reviews.review_body_word_frequency(spark, sf001)):
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "partial_count" in plan


def test_each_payload_is_parsed_once(spark, sf001):
    """After the test for braces one parse goes first; further ones belong to texts that it rejects."""
    for df in (reviews.review_body_word_frequency(spark, sf001), reviews.review_dedup_latest(spark, sf001), status.status_amount_by_status(spark, sf001)):
        plan = plan_of(df)
        assert len(re.findall(r"\}\)+ THEN from_json\(", plan)) == 1
    # An event line is read once for its own fields and once, with numbers as texts, for its data.
    assert len(re.findall(r"from_json\(StructField\(data,", plan)) == 1


def test_scans_read_only_needed_columns_and_push_filters(spark, sf001):
    plan = plan_of(reviews.reviews_per_day(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "msg_key" not in schema and "topic" not in schema and "ts_type" not in schema
    picked = read_table(spark, sf001, "review_messages").where(F.col("partition_id") == 3).select("msg_offset")
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(partition_id,3\)", plan_of(picked))


def test_redelivery_shuffle_carries_digests_not_payloads(spark, sf001):
    plan = plan_of(redelivery_groups(read_table(spark, sf001, "review_messages")))
    exchange = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchange and all("value" not in line and "msg_key" not in line for line in exchange)


def test_top_words_limit_is_applied_before_the_shuffle(spark, sf001):
    plan = plan_of(reviews.top_words_by_rating(spark, sf001))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def _msg(offset, minutes, body):
    value = json.dumps({"review_id": f"R{offset}", "review_body": body}).encode()
    return (str(offset).encode(), value, "reviews", 0, offset, datetime.datetime(2026, 3, 1) + datetime.timedelta(minutes=minutes), 0)


def test_dedup_state_is_evicted_by_the_watermark(spark, scratch):
    src = f"{scratch}/src"
    for start in range(0, 5):
        rows = [_msg(start * 10 + i, start * 600 + i, "x") for i in range(10)]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    q = jobs.drop_redeliveries(read_topic_archive(spark, src, 1), "30 minutes", f"{scratch}/out", f"{scratch}/cp", AVAILABLE_NOW)
    await_done(q, 300)
    state_rows = [p["stateOperators"][0]["numRowsTotal"] for p in q.recentProgress if p["stateOperators"]]
    assert spark.read.parquet(f"{scratch}/out").count() == 50
    assert max(state_rows) < 50


def test_dedup_keeps_rows_late_within_the_delay(spark, scratch):
    src = f"{scratch}/src"
    spark.createDataFrame([_msg(0, 100, "a"), _msg(1, 101, "b")], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    spark.createDataFrame([_msg(2, 200, "c")], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    # Runs backwards by 150 minutes, inside the 3-hour delay: kept.
    spark.createDataFrame([_msg(3, 50, "d"), _msg(0, 100, "a")], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    q = jobs.drop_redeliveries(read_topic_archive(spark, src, 1), "3 hours", f"{scratch}/out", f"{scratch}/cp", AVAILABLE_NOW)
    await_done(q, 300)
    assert sorted(r["msg_key"] for r in spark.read.parquet(f"{scratch}/out").collect()) == [b"0", b"1", b"2", b"3"]


class SizeEchoStore:
    """A store that answers every key with the size of the request it came in (made up for the test)."""

    def open(self):
        return self

    def get_many(self, keys):
        return {k: str(len(keys)).encode() for k in keys}

    def close(self):
        pass


def test_lookup_requests_respect_the_batch_size(spark):
    from tidepool.sources.user_store import lookup_by_key

    ship_package(spark)
    keys = spark.createDataFrame([(str(i % 37),) for i in range(500)], "customer_id string").repartition(3)
    sizes = {int(r["mail"]) for r in lookup_by_key(keys, "customer_id", SizeEchoStore, "mail", batch_size=5).collect()}
    assert max(sizes) <= 5


def test_bounded_topic_join_matches_and_evicts_state(spark, scratch):
    js, ts = f"{scratch}/j", f"{scratch}/t"
    line = lambda rid: f"US\t1\t{rid}\tP\t1\tt\tc\t5\t1\t1\tN\tY\th\tb\t2026-03-01\n".encode()
    base = datetime.datetime(2026, 3, 1)
    for step in range(4):
        at = base + datetime.timedelta(hours=6 * step)
        left = [(b"k", json.dumps({"review_id": f"R{step}-{i}"}).encode(), "reviews", 0, step * 10 + i, at, 0) for i in range(5)]
        right = [(b"k", line(f"R{step}-{i}"), "reviews", 1, step * 10 + i, at + datetime.timedelta(minutes=10), 0) for i in range(5)]
        spark.createDataFrame(left, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(js)
        spark.createDataFrame(right, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(ts)
    q = jobs.join_review_topics(read_topic_archive(spark, js, 1), read_topic_archive(spark, ts, 1), f"{scratch}/out", f"{scratch}/cp", AVAILABLE_NOW, within="1 hour")
    await_done(q, 300)
    assert spark.read.parquet(f"{scratch}/out").count() == 20
    state = [p["stateOperators"][0]["numRowsTotal"] for p in q.recentProgress if p["stateOperators"]]
    assert state and state[-1] < 40


def test_join_streams_operator_on_event_streams(spark, scratch):
    from tidepool.operators.joins import join_streams

    clicks, buys = f"{scratch}/clicks", f"{scratch}/buys"
    base = datetime.datetime(2026, 3, 1)
    for step in range(3):
        at = base + datetime.timedelta(hours=4 * step)
        spark.createDataFrame([(u, at) for u in range(5)], "user_id bigint, click_ts timestamp").coalesce(1).write.mode("append").parquet(clicks)
        spark.createDataFrame([(u, at + datetime.timedelta(minutes=20)) for u in range(0, 5, 2)], "user_id bigint, buy_ts timestamp").coalesce(1).write.mode("append").parquet(buys)
    left = spark.readStream.schema("user_id bigint, click_ts timestamp").option("maxFilesPerTrigger", 1).parquet(clicks)
    right = spark.readStream.schema("user_id bigint, buy_ts timestamp").option("maxFilesPerTrigger", 1).parquet(buys)
    joined = join_streams(left, right, "user_id", within="1 hour", left_time="click_ts", right_time="buy_ts")
    q = (joined.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/cp")
         .trigger(availableNow=True).start())
    await_done(q, 300)
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == 9 and out.columns[0] == "user_id"


def test_current_reviews_are_sorted_once(spark, sf001):
    plan = plan_of(reviews.review_dedup_latest(spark, sf001))
    assert len(re.findall(r"Sort \[review_id", plan)) == 1
    assert len(re.findall(r"hashpartitioning\(review_id", plan)) == 1
