"""Connector logic that needs no external system: the HBase client mapping, JDBC and Kafka options, work folders."""

from __future__ import annotations

import sys
import types

from tidepool.session import checkpoint_root, work_dir
from tidepool.sources.jdbc import jdbc_options
from tidepool.sources.topic import envelope_from_kafka, kafka_options
from tidepool.sources.user_store import HBaseStore


class _FakeTable:
    # Stored rows, made up for the test: key -> cells.
    rows_by_key = {b"1": {b"f1:mail": b"a@example.com", b"f1:name": b"A"}, b"2": {b"f1:name": b"B"}}

    def rows(self, keys):
        return [(k, self.rows_by_key[k]) for k in keys if k in self.rows_by_key]


class _FakeConnection:
    closed = False

    def __init__(self, host, port=9090):
        self.host, self.port = host, port

    def table(self, name):
        return _FakeTable()

    def close(self):
        _FakeConnection.closed = True


def test_hbase_store_maps_rows_and_closes(monkeypatch):
    monkeypatch.setitem(sys.modules, "happybase", types.SimpleNamespace(Connection=_FakeConnection))
    store = HBaseStore("thrift-host", "users").open()
    assert store.get_many([b"1", b"2", b"3"]) == {b"1": b"a@example.com", b"2": None}
    store.close()
    assert _FakeConnection.closed


def test_jdbc_options_take_credentials_from_the_caller():
    opts = jdbc_options("jdbc:mysql://db:3306/hr", "employees", user="reader", password="made-up-secret", fetchsize=1000)
    assert opts == {"url": "jdbc:mysql://db:3306/hr", "dbtable": "employees", "user": "reader", "password": "made-up-secret", "fetchsize": "1000"}


def test_kafka_envelope_names(spark):
    df = spark.createDataFrame([(b"k", b"v", "reviews", 3, 7, None, 0)], "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    assert envelope_from_kafka(df).columns == ["msg_key", "value", "topic", "partition_id", "msg_offset", "msg_ts", "ts_type"]
    assert "maxOffsetsPerTrigger" not in kafka_options("b:9092", "reviews")


def test_work_dirs_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")


class _RecordingReader:
    """Stands in for spark.read: records the options of every load, made up for the test."""

    def __init__(self, log, bounds):
        self.log, self.bounds, self.opts = log, bounds, {}

    def format(self, name):
        self.opts["format"] = name
        return self

    def options(self, **kw):
        self.opts.update(kw)
        return self

    def option(self, k, v):
        self.opts[k] = v
        return self

    def load(self):
        self.log.append(dict(self.opts))
        return self

    def first(self):
        return {"lo": self.bounds[0], "hi": self.bounds[1]}


class _RecordingSession:
    def __init__(self, bounds):
        self.log, self.bounds = [], bounds

    @property
    def read(self):
        return _RecordingReader(self.log, self.bounds)


def test_jdbc_read_splits_key_range():
    from tidepool.sources.jdbc import read_jdbc_table

    session = _RecordingSession((10001, 10300))
    read_jdbc_table(session, jdbc_options("jdbc:h2:mem:x", "employees", user="u", password="p"), "emp_no", 4)
    bounds_query, ranged = session.log
    assert bounds_query["query"] == "SELECT MIN(emp_no) AS lo, MAX(emp_no) AS hi FROM employees" and "dbtable" not in bounds_query
    assert ranged["partitionColumn"] == "emp_no" and ranged["lowerBound"] == "10001" and ranged["upperBound"] == "10301"
    assert ranged["numPartitions"] == "4" and ranged["dbtable"] == "employees" and ranged["user"] == "u"


def test_jdbc_read_of_empty_table_is_one_plain_read():
    from tidepool.sources.jdbc import read_jdbc_table

    session = _RecordingSession((None, None))
    read_jdbc_table(session, jdbc_options("jdbc:h2:mem:x", "employees"), "emp_no", 4)
    assert "partitionColumn" not in session.log[-1]
