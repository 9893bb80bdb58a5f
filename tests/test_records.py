"""Record operators, joins, dedup and user functions on small built tables."""

from __future__ import annotations

import datetime
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.aggregates import average_rating, collect_keys, dedup_by_key, latest_by_key
from tidepool.operators.joins import full_outer_join, join_streams
from tidepool.operators.partitions import map_partitions, partition_by_key, partition_layout
from tidepool.operators.records import (
    derive_when,
    explode_records,
    filter_rows,
    flag_array_member,
    flatten_struct,
    select_fields,
    transform_strings,
)
from tidepool.operators.udfs import apply_scalar_udf, register_string_udf, upper_unicode
from tidepool.session import ship_package


def test_flatten_and_select_fields(spark):
    df = spark.createDataFrame([(1, ("42.50", "2026-01-01"), "x")], "id bigint, data struct<amount:string,createdAt:string>, p string")
    assert flatten_struct(df, "data").columns == ["amount", "createdAt"]
    assert select_fields(df, ["data.amount", "id"]).columns == ["amount", "id"]
    assert select_fields(df, {"when": "data.createdAt"}).first()["when"] == "2026-01-01"


def test_filter_rows_inclusive_and_null(spark):
    reviews = [("low", 3, 0), ("kept", 4, 12), ("busy", 5, 13), ("unrated", None, 1), ("unvoted", 5, None)]
    df = spark.createDataFrame(reviews, "review_id string, star_rating int, total_votes int")
    found = filter_rows(df, F.col("star_rating") >= 4, F.col("total_votes") <= 12).collect()
    assert [row["review_id"] for row in found] == ["kept"]


def test_array_flag_and_when(spark):
    rows = [(1, "t1", ["aa", "bb"]), (2, "t2", ["Aa", "aa "]), (3, None, ["aa"]), (4, "t4", ["x", None]), (5, "t5", []), (6, "t6", None)]
    df = spark.createDataFrame(rows, "id int, parameter_type string, column_match array<string>")
    flags = {r["id"]: r["has_item"] for r in flag_array_member(df, "column_match", "aa").collect()}
    assert flags == {1: True, 2: False, 3: True, 4: None, 5: False, 6: None}
    hit = F.coalesce(F.array_contains("column_match", F.lit("aa")), F.lit(False))
    out = {r["id"]: r["output"] for r in derive_when(df, "output", hit, F.col("parameter_type")).collect()}
    assert out == {1: "t1", 2: "not found", 3: None, 4: "not found", 5: "not found", 6: "not found"}


def test_explode_records(spark):
    df = spark.createDataFrame([(1, ["a", "a", None]), (2, []), (3, None)], "id int, codes array<string>")
    got = [(r["id"], r["pos"], r["code"]) for r in explode_records(df, "codes", keys=["id"], pos="pos", name="code").collect()]
    assert got == [(1, 0, "a"), (1, 1, "a"), (1, 2, None)]
    structs = spark.createDataFrame([(1, [("k1", "m1"), ("k2", None)])], "n int, recs array<struct<customer_id:string,mail:string>>")
    assert [tuple(r) for r in explode_records(structs, "recs").collect()] == [("k1", "m1"), ("k2", None)]


def test_transform_strings_nested(spark):
    schema = "id bigint, t string, codes array<string>, meta struct<owner:string,weight:int,aliases:array<string>>, m map<string,string>"
    rows = [(1, "straße", ["abc", None, "éte"], ("team", 3, ["x"]), {"k": "v"}), (2, None, [], None, None)]
    df = spark.createDataFrame(rows, schema)
    out = transform_strings(df)
    assert out.schema.simpleString() == df.schema.simpleString()
    a, b = out.orderBy("id").collect()
    assert a["t"] == "STRASSE" and a["codes"] == ["ABC", None, "ÉTE"]
    assert a["meta"]["owner"] == "TEAM" and a["meta"]["weight"] == 3 and a["meta"]["aliases"] == ["X"]
    assert a["m"] == {"K": "V"}
    assert b["t"] is None and b["codes"] == [] and b["meta"] is None and b["m"] is None


def test_full_outer_join_keeps_both_keys(spark):
    reviewers = spark.createDataFrame([(7000007, 40), (81, 1), (None, 3)], "customer_id long, n_reviews int")
    users = spark.createDataFrame([(7000007, "hot@example.org"), (99, "idle@example.org")], "customer_id long, mail string")
    out = full_outer_join(reviewers, users, "customer_id")
    assert out.columns == ["customer_id", "n_reviews", "customer_id_right", "mail"]
    expected = {(7000007, 40, 7000007, "hot@example.org"), (81, 1, None, None), (None, 3, None, None), (None, None, 99, "idle@example.org")}
    assert {tuple(row) for row in out.collect()} == expected


def test_full_outer_join_splits_a_hot_key(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    reviews = spark.range(40_000).repartition(8).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("customer_id"), F.sha2(F.col("id").cast("string"), 256).alias("body"))
    users = spark.range(0, 60_000, 3).repartition(8).select(F.when(F.col("id") < 9, 7).otherwise(F.col("id")).alias("user_id"), F.lit("m").alias("mail"))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = full_outer_join(reviews, users, "customer_id", "user_id").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    found = Counter((row["customer_id"], row["user_id"]) for row in rows)
    left, right = ({7: 20_001} | {i: 1 for i in range(1, 40_000, 2) if i != 7}), ({7: 3} | {i: 1 for i in range(9, 60_000, 3)})
    expected = {(k, k if k in right else None): n * right.get(k, 1) for k, n in left.items()} | {(None, k): n for k, n in right.items() if k not in left}
    assert found == expected
    assert len({row["task"] for row in rows if row["customer_id"] == 7}) > 2


def test_join_streams_batch_equivalent(spark):
    ts = datetime.datetime(2026, 3, 1)
    left = spark.createDataFrame([(1, "x", ts), (2, "y", ts)], "k int, a string, lt timestamp")
    right = spark.createDataFrame([(1, "p", ts + datetime.timedelta(minutes=30)), (1, "q", ts + datetime.timedelta(hours=5))], "k int, b string, rt timestamp")
    assert sorted(r["b"] for r in join_streams(left, right, "k").collect()) == ["p", "q"]
    bounded = join_streams(left, right, "k", within="1 hour", left_time="lt", right_time="rt").collect()
    assert [r["b"] for r in bounded] == ["p"] and bounded[0]["k"] == 1


def test_dedup_and_latest(spark):
    cells = [("42", "mail", 10, "old@example.org"), ("42", "mail", 30, "new@example.org"), ("42", "name", 20, "Ann"), ("43", "mail", 5, None)]
    df = spark.createDataFrame(cells, "row_key string, qualifier string, cell_ts int, cell_value string")
    assert dedup_by_key(df, ["row_key", "qualifier"]).count() == 3
    newest = dedup_by_key(df, ["row_key", "qualifier"], order_by=["cell_ts"]).where("qualifier = 'mail'")
    assert {row["row_key"]: row["cell_value"] for row in newest.collect()} == {"42": "new@example.org", "43": None}
    resent = spark.createDataFrame([("R1", 8, 1, "first"), ("R1", 8, 2, "second")], "review_id string, msg_ts int, msg_offset int, body string")
    assert latest_by_key(resent, "review_id", ["msg_ts", "msg_offset"]).first()["body"] == "second"


def test_collect_keys_sorted_distinct(spark):
    df = spark.createDataFrame([("d", 3), ("d", 1), ("d", 3), ("d", None), ("e", None)], "day string, c int")
    got = {r["day"]: r["c"] for r in collect_keys(df, "day", "c").collect()}
    assert got == {"d": [1, 3], "e": []}


def test_average_rating_fixture(spark):
    df = spark.createDataFrame([(5,), (1,), (5,), (None,)], "star_rating int")
    assert average_rating(df).first()["avg_star_rating"] == 3.67
    assert average_rating(df.where("false")).first()["avg_star_rating"] is None


def test_equal_keys_share_a_partition(spark):
    messages = spark.range(900).select(F.when(F.col("id") % 5 > 0, F.col("id") * F.col("id") % 11).alias("customer_id"), "id").repartition(6)
    expected = Counter(row["customer_id"] for row in messages.collect())
    layout = partition_layout(partition_by_key(messages, "customer_id", num_partitions=4), "customer_id").collect()
    assert {row["customer_id"]: row["n_rows"] for row in layout} == expected and {row["n_partitions"] for row in layout} == {1}
    assert max(row["n_partitions"] for row in partition_layout(messages, "customer_id").collect()) > 1


def test_map_partitions_sees_partition_number(spark):
    import pyarrow as pa
    import pyarrow.compute as pc

    ship_package(spark)
    df = spark.createDataFrame([(i,) for i in range(40)], "i bigint").repartition(4)

    def fmt(pid, batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pc.cast(b.column(0), pa.string()), pa.array([pid] * b.num_rows, pa.int32())], names=["s", "p"])

    out = map_partitions(df, fmt, "s string, p int")
    got = out.collect()
    assert sorted(int(r["s"]) for r in got) == list(range(40))
    assert {r["p"] for r in got} <= set(range(4))
    by_id = out.groupBy("p").count().collect()
    assert sum(r["count"] for r in by_id) == 40


def test_registered_udf_keeps_builtin_upper(spark):
    ship_package(spark)
    register_string_udf(spark, "test_upper_fn", upper_unicode)
    df = spark.createDataFrame([("straße ",), (None,), ("é",)], "h string")
    got = [r["u"] for r in apply_scalar_udf(df, "h", "test_upper_fn", "u").collect()]
    assert got == ["STRASSE ", None, "É"]
    assert spark.sql("SELECT upper('ab')").first()[0] == "AB"
    with pytest.raises(ValueError):
        register_string_udf(spark, "upper", upper_unicode)


def test_parsed_records_lose_wrong_fields_only(spark):
    from tidepool.operators.records import parse_json_records

    cases = {
        '{"review_id":"R7","total_votes":12,"review_date":"2026-03-01T10:00:00"}': ("R7", 12, datetime.datetime(2026, 3, 1, 10)),
        '{"total_votes":9000000000,"review_id":"R8"}': ("R8", None, None),
        ' {"review_date":"soon","total_votes":"3","vine":"N"}\n': (None, None, None),
        '{"review_id":"R9"': (None, None, None),
        " ": None,
    }
    df = spark.createDataFrame([(text,) for text in cases], "value string")
    rows = parse_json_records(df, "value", "review_id string, total_votes int, review_date timestamp", corrupt="_text").collect()
    assert {row["value"]: row["record"] and tuple(row["record"])[:3] for row in rows} == cases
    assert {row["value"]: row["record"]["_text"] for row in rows if row["record"]}['{"review_id":"R9"'] == '{"review_id":"R9"'


def test_parse_tsv_records_generic(spark):
    from tidepool.operators.records import parse_tsv_records

    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.IntegerType()), T.StructField("d", T.DateType())])
    df = spark.createDataFrame([('"x\t7\t2026-01-02\r\n',), ("y\tseven",), ("\t\t\textra",)], "value string")
    got = [tuple(r) for r in parse_tsv_records(df, "value", schema).collect()]
    assert got == [('"x', 7, datetime.date(2026, 1, 2)), ("y", None, None), (None, None, None)]


def test_parse_compact_dates(spark):
    from tidepool.operators.records import parse_dates

    published = [("20240229", datetime.date(2024, 2, 29)), ("20230229", None), ("2026-03-31", None), ("", None), (None, None)]
    df = spark.createDataFrame([(text,) for text, _ in published], "published string")
    assert [row["published"] for row in parse_dates(df, "published").collect()] == [date for _, date in published]


def test_scanned_files_get_the_types_of_their_values(spark, scratch):
    from tidepool.sources.json_lines import infer_json_schema, scan_json

    spark.sql("SELECT CAST(id AS STRING) AS row_key, named_struct('mail', concat('u', id, '@example.org'), 'logins', id * 3, 'tags', array('a')) AS profile FROM range(40)").write.json(f"{scratch}/users")
    with open(f"{scratch}/users/broken.json", "w") as file:
        file.write('{"row_key": "41", "profile": {\n')
    users = scan_json(spark, f"{scratch}/users")
    assert dict(users.dtypes) == {"_corrupt_record": "string", "profile": "struct<logins:bigint,mail:string,tags:array<string>>", "row_key": "string"}
    profiles = flatten_struct(users.where("row_key is not null"), "profile")
    assert profiles.columns == ["logins", "mail", "tags"] and profiles.agg(F.sum("logins")).first()[0] == 3 * sum(range(40))
    assert scan_json(spark, f"{scratch}/users", "row_key int").where("row_key is null").count() == 41
    assert "logins: BIGINT" in infer_json_schema(spark.read.text(f"{scratch}/users"), "value")


def test_records_udf_as_table_function(spark):
    from tidepool.operators.udfs import apply_records_udf

    ship_package(spark)
    element = T.StructType([T.StructField("customer_id", T.StringType()), T.StructField("mail", T.StringType())])

    def to_records(keys: pd.Series) -> pd.Series:
        return keys.apply(lambda ks: [{"customer_id": str(k), "mail": f"user{k}@example.com"} for k in ks] if ks is not None else None)

    df = spark.createDataFrame([(1, [3, 5]), (2, []), (3, None)], "nation int, keys array<bigint>")
    out = apply_records_udf(spark, df, "keys", to_records, element, "test_to_records", "recs")
    rows = sorted(tuple(r) for r in explode_records(out, "recs").collect())
    assert rows == [("3", "user3@example.com"), ("5", "user5@example.com")]


def test_inferred_json_lines_widen_mixed_types_to_text(spark):
    from tidepool.sources.json_lines import parse_json_lines

    lines = ['{"id": 1, "data": {"amount": "4.50"}}', '{"id": "2", "data": {"amount": 7.25}}', "not json", '{"id": 3, "data": null}']
    out = parse_json_lines(spark.createDataFrame([(x,) for x in lines], "value string"), "value")
    assert "variant" not in out.schema.simpleString()
    got = [(r["id"], r["data"]["amount"] if r["data"] else None) for r in out.collect()]
    assert got == [("1", "4.50"), ("2", "7.25"), (None, None), ("3", None)]
