"""Streaming jobs on small built message files: batching, restarts, state and sinks.

The review payloads, keys and mail addresses below are made up for the tests.
"""

from __future__ import annotations

import datetime
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidepool.session import ship_package
from tidepool.sources.topic import TOPIC_SCHEMA, archive_topic, read_topic_archive
from tidepool.streaming import jobs
from tidepool.streaming.sinks import AVAILABLE_NOW, await_done, latest_version, run_micro_batches, state_partitions, watch_late_rows

T0 = datetime.datetime(2026, 3, 1, 0, 0)


def review(rid, customer, rating=5, body="good thing", votes=(1, 2)):
    return json.dumps({"marketplace": "US", "customer_id": customer, "review_id": rid, "product_id": "P1", "product_parent": 7,
                       "product_title": "t", "product_category": "Books", "star_rating": rating, "helpful_votes": votes[0],
                       "total_votes": votes[1], "vine": "N", "verified_purchase": "Y", "review_headline": "h",
                       "review_body": body, "review_date": "2026-02-11T00:00:00-06:00"}).encode()


def msg(offset, value, minutes=0, key=None, partition=0):
    return (key, value, "reviews", partition, offset, T0 + datetime.timedelta(minutes=minutes), 0)


def add_file(spark, folder, rows):
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def stream_of(spark, folder, per_batch=1):
    return read_topic_archive(spark, folder, max_segments_per_batch=per_batch)


def test_ingest_restart_loses_and_repeats_nothing(spark, scratch):
    src, out, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    add_file(spark, src, [msg(0, review("R1", 1)), msg(1, None), msg(2, b"[1]")])
    add_file(spark, src, [msg(3, review("R2", 2))])
    await_done(jobs.ingest_reviews(stream_of(spark, src), out, cp, AVAILABLE_NOW), 300)
    add_file(spark, src, [msg(4, review("R3", 3)), msg(5, review("R1", 1, rating=1))])
    await_done(jobs.ingest_reviews(stream_of(spark, src), out, cp, AVAILABLE_NOW), 300)
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 6
    assert sorted(r["review_id"] for r in rows if r["review_id"]) == ["R1", "R1", "R2", "R3"]
    assert sum(1 for r in rows if r["review_id"] is None and r["marketplace"] is None) == 2
    assert len({r["current_tsp"] for r in rows}) == 3
    assert spark.read.parquet(out).columns == [f.name for f in jobs.REVIEW_TABLE_SCHEMA.fields]


def test_throttled_replay_and_batch_ids(spark, scratch):
    src, out, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    msgs = spark.createDataFrame([msg(i, review(f"R{i}", i)) for i in range(23)], TOPIC_SCHEMA)
    archive_topic(msgs, src, messages_per_segment=3, num_partitions=2)
    await_done(jobs.replay_log(stream_of(spark, src), out, cp, AVAILABLE_NOW), 300)
    rows = spark.read.parquet(out).collect()
    assert sorted(r["msg_offset"] for r in rows) == list(range(23))
    sizes = {}
    for r in rows:
        sizes[r["batch_id"]] = sizes.get(r["batch_id"], 0) + 1
    assert max(sizes.values()) <= 3
    assert sorted(sizes) == list(range(len(sizes)))


def test_customers_per_batch_each_group_once(spark, scratch):
    src, out, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    add_file(spark, src, [msg(0, review("R1", 5)), msg(1, review("R2", 3)), msg(2, review("R3", 5))])
    add_file(spark, src, [msg(3, review("R4", 9)), msg(4, b"{}")])
    add_file(spark, src, [msg(5, review("R5", 3))])
    await_done(jobs.customers_per_batch(stream_of(spark, src), out, cp, AVAILABLE_NOW), 300)
    rows = spark.read.parquet(out).orderBy("current_tsp").collect()
    assert [r["customer_ids"] for r in rows] == [[3, 5], [9], [3]]


def test_running_average_restated(spark, scratch):
    src, out, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    add_file(spark, src, [msg(0, review("R1", 1, rating=5)), msg(1, review("R2", 1, rating=1))])
    add_file(spark, src, [msg(2, review("R1", 1, rating=5))])
    await_done(jobs.rating_running_average(stream_of(spark, src), out, cp, AVAILABLE_NOW), 300)
    final = latest_version(spark, out).collect()
    assert [(r["product_category"], r["n_ratings"], r["avg_star_rating"]) for r in final] == [("Books", 3, 3.67)]


def test_dedup_drops_copies_across_batches(spark, scratch):
    src, out, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    a, b = review("R1", 1), review("R2", 2)
    add_file(spark, src, [msg(0, a, 0, b"1"), msg(1, b, 5, b"2"), msg(2, None, 6)])
    add_file(spark, src, [msg(3, a, 0, b"1"), msg(4, a, 7, b"1"), msg(5, None, 6)])
    add_file(spark, src, [msg(6, b, 5, b"2"), msg(7, b, 5, None)])
    await_done(jobs.drop_redeliveries(stream_of(spark, src), "1 hour", out, cp, AVAILABLE_NOW), 300)
    got = sorted((r["msg_key"] or b"", r["msg_ts"].minute, r["value"] is None) for r in spark.read.parquet(out).collect())
    assert got == sorted([(b"1", 0, False), (b"2", 5, False), (b"", 6, True), (b"1", 7, False), (b"", 5, False)])


def test_one_late_message_among_many_batches_fails_the_run(spark, scratch):
    """A hundred batches and more, of which Spark's own report keeps one hundred."""
    os.makedirs(src := f"{scratch}/src")
    minutes = [0, 600, 601, 5, *range(602, 706)]
    schema = pa.schema([("msg_key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition_id", pa.int32()), ("msg_offset", pa.int64()), ("msg_ts", pa.timestamp("us", tz="UTC")), ("ts_type", pa.int32())])
    for i, minute in enumerate(minutes):
        row = dict(zip(schema.names, msg(i, b"{}", minute), strict=True))
        pq.write_table(pa.Table.from_pylist([row], schema=schema), f"{src}/{i:03}.parquet")
        os.utime(f"{src}/{i:03}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))

    def run(name, delay):
        with watch_late_rows(spark) as watch, state_partitions(spark, 1):
            watch.await_done(jobs.drop_redeliveries(stream_of(spark, src), delay, f"{scratch}/{name}", f"{scratch}/{name}-cp", AVAILABLE_NOW), 300)

    with pytest.raises(ValueError, match="1 rows came later"):
        run("short", "1 hour")
    run("long", "11 hours")
    assert spark.read.parquet(f"{scratch}/long").count() == len(minutes) > 100


def test_stream_join_matches_across_batches(spark, scratch):
    js, ts, out, cp = f"{scratch}/j", f"{scratch}/t", f"{scratch}/out", f"{scratch}/cp"
    line = lambda rid: f"US\t1\t{rid}\tP1\t7\tt\tBooks\t5\t1\t2\tN\tY\th\tb\t2026-02-11\n".encode()
    add_file(spark, js, [msg(0, review("R1", 1)), msg(1, review("R2", 2))])
    add_file(spark, js, [msg(2, review("R1", 1))])
    add_file(spark, ts, [msg(10, line("R1"))])
    add_file(spark, ts, [msg(11, line("R2")), msg(12, line("")), msg(13, line("R9"))])
    await_done(jobs.join_review_topics(stream_of(spark, js), stream_of(spark, ts), out, cp, AVAILABLE_NOW), 300)
    got = sorted((r["review_id"], r["json_offset"], r["tsv_offset"]) for r in spark.read.parquet(out).collect())
    assert got == [("R1", 0, 10), ("R1", 2, 10), ("R2", 1, 11)]


def test_upsert_newest_wins_and_replay_changes_nothing(spark, scratch):
    src, table, cp = f"{scratch}/src", f"{scratch}/table", f"{scratch}/cp"
    add_file(spark, src, [msg(0, review("R1", 1, votes=(1, 1)), 10), msg(1, review("R2", 2), 10)])
    add_file(spark, src, [msg(2, review("R1", 1, votes=(9, 9)), 20), msg(3, review("R2", 2, votes=(0, 0)), 5), msg(4, b"[]", 30)])
    await_done(jobs.upsert_reviews(stream_of(spark, src), table, cp, AVAILABLE_NOW), 300)
    first = sorted((r["review_id"], r["helpful_votes"], r["updated_at"].minute) for r in jobs.read_upsert_table(spark, table).collect())
    assert first == [("R1", 9, 20), ("R2", 1, 10)]
    batch = spark.read.parquet(src)
    jobs.upsert_batch_rows(batch).write.mode("overwrite").parquet(f"{table}/batch_id=1")
    again = sorted((r["review_id"], r["helpful_votes"], r["updated_at"].minute) for r in jobs.read_upsert_table(spark, table).collect())
    assert again == first
    upto = jobs.compact_upsert_table(spark, table, f"{scratch}/base")
    add_file(spark, src, [msg(5, review("R3", 3), 40), msg(6, review("R1", 1, votes=(4, 4)), 50)])
    await_done(jobs.upsert_reviews(stream_of(spark, src), table, cp, AVAILABLE_NOW), 300)
    merged = sorted((r["review_id"], r["helpful_votes"]) for r in jobs.read_upsert_table(spark, table, f"{scratch}/base", upto).collect())
    assert merged == sorted((r["review_id"], r["helpful_votes"]) for r in jobs.read_upsert_table(spark, table).collect())
    assert merged == [("R1", 4), ("R2", 1), ("R3", 1)]


def _cells(path):
    ts = lambda d: datetime.datetime(2025, 1, d)
    rows = [
        (b"1", "f1", "mail", ts(1), b"old@example.com"),
        (b"1", "f1", "mail", ts(2), b" New@Example.com "),
        (b"1", "f1", "name", ts(1), b"One"),
        (b"2", "f1", "name", ts(1), b"Two"),
        (b"03", "f1", "mail", ts(1), b"zero@example.com"),
    ]
    schema = pa.schema([("row_key", pa.binary()), ("family", pa.string()), ("qualifier", pa.string()), ("cell_ts", pa.timestamp("us", tz="UTC")), ("cell_value", pa.binary())])
    os.makedirs(path, exist_ok=True)
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema), f"{path}/cells.parquet")


class CellStore:
    """Answers requests by key from the made-up cells, as a client of a real store does."""

    def open(self):
        return self

    def get_many(self, keys):
        stored = {b"1": b" New@Example.com ", b"2": None, b"03": b"zero@example.com"}
        return {key: stored[key] for key in keys if key in stored}

    def close(self):
        pass


def test_enrich_one_row_per_message(spark, scratch):
    src, out, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    _cells(f"{scratch}/cells")
    add_file(spark, src, [msg(0, review("R1", 1)), msg(1, review("R2", 2)), msg(2, review("R3", 3))])
    add_file(spark, src, [msg(3, review("R4", 1)), msg(4, review("R5", 1)), msg(5, b"{}")])
    await_done(jobs.enrich_reviews(stream_of(spark, src), spark.read.parquet(f"{scratch}/cells"), out, cp, AVAILABLE_NOW), 300)
    df = spark.read.parquet(out)
    assert df.columns[0] == "customer_id" and df.columns[-2:] == ["current_tsp", "mail"] and len(df.columns) == 17
    got = sorted((r["review_id"], r["mail"]) for r in df.collect())
    assert got == [("R1", " New@Example.com "), ("R2", None), ("R4", " New@Example.com "), ("R5", " New@Example.com ")]


def test_enrichment_never_broadcasts_the_user_store(spark, scratch):
    _cells(f"{scratch}/cells")
    messages = spark.createDataFrame([msg(0, review("R1", 1))], TOPIC_SCHEMA)
    joined = jobs.enrich_reviews_stream(messages, spark.read.parquet(f"{scratch}/cells"))
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_lookup_does_not_depend_on_batch_size(spark, scratch):
    from tidepool.sources.user_store import lookup_by_key

    ship_package(spark)
    keys = spark.createDataFrame([("1",), ("2",), ("3",), ("03",), (None,)], "customer_id string").repartition(3)
    for size in (1, 2, 100):
        got = sorted((r["customer_id"], r["mail"]) for r in lookup_by_key(keys, "customer_id", CellStore, "mail", size).collect())
        assert got == [("03", "zero@example.com"), ("1", " New@Example.com "), ("2", None)]


def test_quarantine_routes_every_message_once(spark, scratch):
    src, good, bad, cp = f"{scratch}/src", f"{scratch}/good", f"{scratch}/bad", f"{scratch}/cp"
    add_file(spark, src, [msg(0, review("R1", 1)), msg(1, None), msg(2, b"")])
    add_file(spark, src, [msg(3, b"\xff"), msg(4, b'{"review_id": 5}'), msg(5, b'{"a":')])
    await_done(jobs.quarantine_stream(stream_of(spark, src), good, bad, cp, AVAILABLE_NOW), 300)
    reasons = {r["msg_offset"]: r["reason"] for r in spark.read.parquet(bad).collect()}
    assert reasons == {1: "null", 2: "empty", 3: "not_utf8", 5: "not_object"}
    assert spark.read.parquet(good).count() == 2


def test_external_table_refresh_and_drop_keeps_files(spark, scratch):
    src, out, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    add_file(spark, src, [msg(0, review("R1", 1))])
    await_done(jobs.ingest_reviews(stream_of(spark, src), out, cp, AVAILABLE_NOW), 300)
    table = jobs.register_table(spark, "test_reviews_ext", out, replace=True)
    assert table.count() == 1 and len(table.columns) == 16
    add_file(spark, src, [msg(1, review("R2", 2))])
    await_done(jobs.ingest_reviews(stream_of(spark, src), out, cp, AVAILABLE_NOW), 300)
    spark.sql("REFRESH TABLE test_reviews_ext")
    assert spark.table("test_reviews_ext").count() == 2
    spark.sql("DROP TABLE test_reviews_ext")
    assert spark.read.parquet(out).count() == 2


def test_relay_identity_and_transform(spark, scratch):
    src = f"{scratch}/src"
    add_file(spark, src, [msg(0, b"a\tb\r\n"), msg(1, None), msg(2, b"\xff"), msg(3, b"a\tb\r\n")])
    await_done(jobs.relay_topic(stream_of(spark, src), f"{scratch}/o1", f"{scratch}/c1", trigger=AVAILABLE_NOW), 300)
    assert sorted(spark.read.parquet(f"{scratch}/o1").collect(), key=str) == sorted([("a\tb\r\n",), (None,), (None,), ("a\tb\r\n",)], key=str)
    seen = []
    upper = lambda df: df.select(F.upper("value").alias("value"))
    q = jobs.relay_topic(stream_of(spark, src), lambda b, i: seen.extend(r["value"] for r in b.collect()), f"{scratch}/c2", upper, AVAILABLE_NOW)
    await_done(q, 300)
    assert sorted(v for v in seen if v) == ["A\tB\r\n", "A\tB\r\n"]


def test_kafka_options():
    from tidepool.sources.topic import kafka_options

    opts = kafka_options("broker:9092", "reviews", max_offsets_per_trigger=10)
    assert opts["subscribe"] == "reviews" and opts["startingOffsets"] == "earliest" and opts["maxOffsetsPerTrigger"] == "10"


def test_enrichment_by_lookup_equals_the_join(spark, scratch):
    ship_package(spark)
    _cells(f"{scratch}/cells")
    add_file(spark, f"{scratch}/src", [msg(i, review(f"R{i}", 1 + i % 4)) for i in range(12)] + [msg(12, b"{}")])
    messages = spark.read.parquet(f"{scratch}/src")
    joined = jobs.enrich_reviews_stream(messages, spark.read.parquet(f"{scratch}/cells")).drop("current_tsp")
    looked_up = jobs.enrich_reviews_by_lookup(messages, CellStore, batch_size=1).drop("current_tsp")
    assert sorted(map(str, joined.collect())) == sorted(map(str, looked_up.collect())) and joined.count() == 6


def test_ingest_stream_with_transform(spark, scratch):
    src = f"{scratch}/src"
    add_file(spark, src, [msg(0, b"x y"), msg(1, b"\xff")])
    add_file(spark, src, [msg(2, b"z")])
    count_words = lambda df: df.select(F.size(F.split("value", " ")).alias("n_words"))
    await_done(jobs.ingest_stream(stream_of(spark, src), count_words, f"{scratch}/out", f"{scratch}/cp", AVAILABLE_NOW), 300)
    got = [r["n_words"] for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert sorted(n for n in got if n is not None) == [1, 2] and got.count(None) == 1


def test_running_average_rating_ends_at_batch_value(spark, scratch):
    src, out, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    add_file(spark, src, [msg(0, review("R1", 1, rating=5))])
    add_file(spark, src, [msg(1, review("R2", 2, rating=1)), msg(2, b"[]")])
    add_file(spark, src, [msg(3, review("R3", 3, rating=5))])
    await_done(jobs.average_rating_running(stream_of(spark, src), out, cp, AVAILABLE_NOW), 300)
    assert latest_version(spark, out).first()["avg_star_rating"] == 3.67
    versions = sorted(r["v"] for r in spark.read.parquet(out).select("v").distinct().collect())
    assert len(versions) == 3


def test_state_partitions_fixed_for_the_query_and_setting_restored(spark, scratch):
    from tidepool.streaming.sinks import state_partitions

    src = f"{scratch}/src"
    add_file(spark, src, [msg(0, review("R1", 1)), msg(1, review("R2", 2))])
    add_file(spark, src, [msg(2, review("R3", 3))])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with state_partitions(spark, 3):
        q = jobs.customers_per_batch(stream_of(spark, src), f"{scratch}/out", f"{scratch}/cp", AVAILABLE_NOW)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    await_done(q, 300)
    ops = [p["stateOperators"][0] for p in q.recentProgress if p["stateOperators"]]
    assert ops and all(op["numShufflePartitions"] == 3 for op in ops)


def test_tsv_ingest_restart_loses_and_repeats_nothing(spark, scratch):
    src, out, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    line = lambda rid, stars: f"US\t1\t{rid}\tP1\t7\tt\tBooks\t{stars}\t1\t2\tN\tY\th\tb\t2026-02-11\r\n".encode()
    add_file(spark, src, [msg(0, line("R1", "5")), msg(1, None)])
    await_done(jobs.ingest_tsv(stream_of(spark, src), out, cp, AVAILABLE_NOW), 300)
    add_file(spark, src, [msg(2, line("R2", "x")), msg(3, line("R1", "4"))])
    await_done(jobs.ingest_tsv(stream_of(spark, src), out, cp, AVAILABLE_NOW), 300)
    rows = sorted((r["review_id"] or "", r["star_rating"]) for r in spark.read.parquet(out).collect())
    assert rows == [("", None), ("R1", 4), ("R1", 5), ("R2", None)]


def test_lookup_cache_size_does_not_change_answers(spark, scratch):
    from tidepool.sources.user_store import lookup_by_key

    ship_package(spark)
    rows = [(str(k),) for k in [1, 2, 3, 1, 1, 2, 3, 3, 1, 2] * 30]
    keys = spark.createDataFrame(rows, "customer_id string").repartition(2)
    runs = []
    for size in (1, 2, 100_000):
        got = lookup_by_key(keys, "customer_id", CellStore, "mail", batch_size=2, cache_size=size)
        runs.append(sorted((r["customer_id"], r["mail"] or "") for r in got.collect()))
    # Keys 1 and 2 have rows (7 of every 10 rows), key 3 has none.
    assert runs[0] == runs[1] == runs[2] and len(runs[0]) == 210


def test_micro_batches_run_on_a_cadence_until_stopped(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    add_file(spark, src, [msg(0, review("R1", 1))])
    writer = stream_of(spark, src).select("msg_offset").writeStream.format("parquet").option("path", out)
    query = run_micro_batches(writer, f"{scratch}/cp", every="1 second")
    try:
        query.processAllAvailable()
        add_file(spark, src, [msg(1, review("R2", 2))])
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert sorted(row[0] for row in spark.read.parquet(out).collect()) == [0, 1]


def test_word_counts_write_changed_words_only(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    add_file(spark, src, [msg(0, review("R1", 1, body="good thing"))])
    add_file(spark, src, [msg(1, review("R2", 1, body="good day"))])
    await_done(jobs.word_counts(stream_of(spark, src), out, f"{scratch}/cp", AVAILABLE_NOW))
    written = sorted((row["batch_id"], row["word"], row["n"]) for row in spark.read.parquet(out).collect())
    assert written == [(0, "good", 1), (0, "thing", 1), (1, "day", 1), (1, "good", 2)]
    assert sorted(map(tuple, jobs.read_word_counts(spark, out).collect())) == [("day", 1), ("good", 2), ("thing", 1)]
