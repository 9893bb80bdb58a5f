"""Generic operators run over the shared sf0.01 tables and compared with DuckDB."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidepool.operators.aggregates import dedup_by_key
from tidepool.operators.joins import full_outer_join
from tidepool.operators.partitions import partition_by_key, partition_layout
from tidepool.operators.records import filter_rows, flatten_struct, parse_dates, select_fields, transform_strings
from tidepool.sources.json_lines import scan_json
from tidepool.sources.tables import read_table


def test_nested_json_round_trip(spark, sf001, scratch):
    orders = read_table(spark, sf001, "orders")
    nested = orders.select(
        "o_orderkey",
        F.struct("o_custkey", "o_orderstatus", "o_totalprice", F.date_format("o_orderdate", "yyyy-MM-dd").alias("o_orderdate")).alias("data"),
    )
    nested.write.json(f"{scratch}/orders")
    back = scan_json(spark, f"{scratch}/orders")
    flat = select_fields(back, ["o_orderkey", "data.o_custkey", "data.o_orderstatus", "data.o_totalprice", "data.o_orderdate"])
    assert_same_rows(flat, sf001, "SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, strftime(o_orderdate, '%Y-%m-%d') FROM orders")
    assert flatten_struct(back, "data").columns == ["o_custkey", "o_orderdate", "o_orderstatus", "o_totalprice"]


def test_range_filter_on_lineitem(spark, sf001):
    li = read_table(spark, sf001, "lineitem")
    out = filter_rows(li, F.col("l_quantity") >= 10, F.col("l_discount") <= 0.05).select("l_orderkey", "l_linenumber", "l_quantity", "l_discount")
    assert_same_rows(out, sf001, "SELECT l_orderkey, l_linenumber, l_quantity, l_discount FROM lineitem WHERE l_quantity >= 10 AND l_discount <= 0.05")


def test_full_outer_join_customers_orders(spark, sf001):
    cust = read_table(spark, sf001, "customer").where(F.col("c_custkey") % 3 != 0).select("c_custkey", "c_name")
    orders = read_table(spark, sf001, "orders").where(F.col("o_custkey") % 5 != 0).select("o_orderkey", "o_custkey")
    out = full_outer_join(cust, orders, "c_custkey", "o_custkey")
    sql = """SELECT c.c_custkey, c.c_name, o.o_orderkey, o.o_custkey
             FROM (SELECT c_custkey, c_name FROM customer WHERE c_custkey % 3 <> 0) c
             FULL JOIN (SELECT o_orderkey, o_custkey FROM orders WHERE o_custkey % 5 <> 0) o ON c.c_custkey = o.o_custkey"""
    assert_same_rows(out, sf001, sql)


def test_first_event_per_user_and_type(spark, sf001):
    ev = read_table(spark, sf001, "events").select("event_id", "ts", "user_id", "event_type")
    first = dedup_by_key(ev, ["user_id", "event_type"], order_by=["ts", "event_id"], keep="first")
    sql = """SELECT event_id, ts, user_id, event_type FROM events
             QUALIFY row_number() OVER (PARTITION BY user_id, event_type ORDER BY ts, event_id) = 1"""
    assert_same_rows(first.select("event_id", "ts", "user_id", "event_type"), sf001, sql)


def test_compact_order_dates(spark, sf001):
    orders = read_table(spark, sf001, "orders").select("o_orderkey", F.date_format("o_orderdate", "yyyyMMdd").alias("d"))
    assert_same_rows(parse_dates(orders, "d"), sf001, "SELECT o_orderkey, CAST(o_orderdate AS DATE) FROM orders")


def test_upper_case_part_strings(spark, sf001):
    part = read_table(spark, sf001, "part").select("p_partkey", "p_name", "p_brand", "p_type", "p_size")
    assert_same_rows(transform_strings(part), sf001, "SELECT p_partkey, upper(p_name), upper(p_brand), upper(p_type), p_size FROM part")


def test_part_types_one_partition_each(spark, sf001):
    part = read_table(spark, sf001, "part")
    sql = "SELECT p_type, count(*), CAST(1 AS BIGINT) FROM part GROUP BY 1"
    assert_same_rows(partition_layout(partition_by_key(part, "p_type"), "p_type"), sf001, sql)
