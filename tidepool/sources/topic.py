"""Message topics as streams, with one envelope schema whatever the source.

Every message stream carries the columns of ``TOPIC_SCHEMA``: ``msg_key`` and ``value`` (bytes),
``topic``, ``partition_id``, ``msg_offset``, ``msg_ts`` and ``ts_type``.

* ``read_topic`` subscribes to a Kafka topic (needs the Kafka connector on the classpath).
* ``archive_topic`` writes messages into Parquet segment files in offset order, and
  ``read_topic_archive`` replays such an archive as a stream from its oldest segment, admitting a
  bounded number of segments per micro-batch.  Offsets are tracked by Spark's file-source log in
  the query checkpoint, so a restarted query neither loses nor repeats a segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("ts_type", T.IntegerType()),
    ]
)
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]

# Kafka source column -> envelope column.
_KAFKA_NAMES = {
    "key": "msg_key",
    "value": "value",
    "topic": "topic",
    "partition": "partition_id",
    "offset": "msg_offset",
    "timestamp": "msg_ts",
    "timestampType": "ts_type",
}


def kafka_options(servers: str, topic: str, starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None, **extra: str) -> dict[str, str]:
    """Options for Spark's Kafka source: subscribe to one topic from ``starting_offsets``."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting_offsets, "failOnDataLoss": "true"}
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def envelope_from_kafka(df: DataFrame) -> DataFrame:
    """Rename Kafka's columns to the envelope columns (headers are dropped)."""
    return df.select(*[F.col(k).alias(v) for k, v in _KAFKA_NAMES.items()])


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None, **extra: str) -> DataFrame:
    """Subscribe to a Kafka topic as a stream of envelope rows, from the oldest retained message by default."""
    reader = spark.readStream.format("kafka").options(**kafka_options(servers, topic, starting_offsets, max_offsets_per_trigger, **extra))
    return envelope_from_kafka(reader.load())


def archive_topic(messages: DataFrame, path: str, messages_per_segment: int, num_partitions: int | None = None) -> None:
    """Write envelope rows to ``path`` as Parquet segments of at most ``messages_per_segment`` rows.

    Rows are range-partitioned on (partition_id, msg_offset), so a hot topic partition is spread
    over several tasks, and each task writes its range in offset order.
    """
    ranged = messages.select(*TOPIC_COLUMNS)
    ranged = ranged.repartitionByRange(num_partitions, "partition_id", "msg_offset") if num_partitions else ranged.repartitionByRange("partition_id", "msg_offset")
    (
        ranged.sortWithinPartitions("partition_id", "msg_offset")
        .write.option("maxRecordsPerFile", int(messages_per_segment))
        .mode("errorifexists")
        .parquet(path)
    )


def read_topic_archive(spark: SparkSession, path: str, max_segments_per_batch: int | None = None) -> DataFrame:
    """Replay a topic archive as a stream, oldest segment first, optionally throttled by segments."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_segments_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_segments_per_batch))
    return reader.parquet(path)
