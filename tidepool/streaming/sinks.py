"""Starting streaming queries and the sinks they write to.

``trigger`` is a processing-time interval such as ``"10 seconds"`` (run until stopped) or
``AVAILABLE_NOW`` (process everything available in bounded micro-batches, then stop).  Every sink
takes a checkpoint folder; a query restarted on the same checkpoint continues where it left off.
"""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener

AVAILABLE_NOW = "available-now"


@contextmanager
def state_partitions(spark: SparkSession, n: int) -> Iterator[None]:
    """Start streaming queries inside this block with ``n`` shuffle (and state) partitions.

    A stateful query fixes its number of state partitions when it first starts and keeps it in
    its checkpoint; size it for the expected state.  The session's own setting is restored on exit;
    queries started inside keep ``n``.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(n)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def start(writer: DataStreamWriter, trigger: str | None, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint and trigger."""
    w = with_trigger(writer.option("checkpointLocation", checkpoint), trigger)
    if name:
        w = w.queryName(name)
    return w.start()


def run_micro_batches(writer: DataStreamWriter, checkpoint: str, every: str = "10 seconds") -> StreamingQuery:
    """Process a stream on a fixed cadence until stopped (``query.stop()`` or ``awaitTermination``)."""
    return start(writer, every, checkpoint)


def await_done(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a finite (available-now) query to finish; its failure is raised, never swallowed."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    err = query.exception()
    if err is not None:
        raise err
    return query


class LateRows(StreamingQueryListener):
    """Sees every micro-batch of a session's queries and stops a query that dropped rows behind its watermark.

    Spark itself drops such rows without an error and keeps the figures of the last batches only.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.dropped: dict[str, int] = {}
        self.ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        late = sum(state.numRowsDroppedByWatermark for state in event.progress.stateOperators)
        if late:
            run = str(event.progress.runId)
            self.dropped[run] = self.dropped.get(run, 0) + late
            query = self.spark.streams.get(str(event.progress.id))
            if query is not None:
                threading.Thread(target=query.stop, daemon=True).start()  # a listener must not wait for the query

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()

    def await_done(self, query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
        """Wait for ``query`` as ``await_done`` does, and raise if any of its micro-batches dropped late rows."""
        await_done(query, timeout_s)
        if not self.ended[str(query.runId)].wait(60):  # reports come in order, this one last
            raise TimeoutError("the last reports of the query did not arrive, so late rows may be missed")
        if late := self.dropped.get(str(query.runId)):
            raise ValueError(f"{late} rows came later than the watermark allows; choose a longer delay")
        return query


@contextmanager
def watch_late_rows(spark: SparkSession) -> Iterator[LateRows]:
    """Queries started inside this block stop at rows that come later than their watermark allows.

    Wait for them with the yielded object's ``await_done``, which raises an error in that case.
    """
    watch = LateRows(spark)
    spark.streams.addListener(watch)
    try:
        yield watch
    finally:
        spark.streams.removeListener(watch)


def append_parquet(df: DataFrame, path: str, checkpoint: str, trigger: str | None, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append each micro-batch's new rows to a Parquet folder.

    The file sink commits every batch in its own log, so a restarted query neither loses nor
    repeats output rows, and readers of the folder only see committed files.
    """
    w = df.writeStream.format("parquet").outputMode("append").option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return start(w, trigger, checkpoint)


def append_by_batch(df: DataFrame, path: str, checkpoint: str, trigger: str | None, batch_column: str = "batch_id", mode: str = "append") -> StreamingQuery:
    """Append each micro-batch to ``path/<batch_column>=<id>``, so every row carries its batch id.

    A batch re-run after a failure overwrites its own folder only, which keeps the output
    exactly-once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{batch_column}={batch_id}")

    return start(df.writeStream.outputMode(mode).foreachBatch(write), trigger, checkpoint)


def restate_table(df: DataFrame, path: str, checkpoint: str, trigger: str | None, mode: str = "complete") -> StreamingQuery:
    """Rewrite ``path`` with the full result after every micro-batch (complete output mode).

    Each batch writes a new version folder ``path/v=<batch id>`` and then notes in ``path-finished``
    that it is complete; ``latest_version`` reads the newest complete one.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/v={batch_id:012d}")
        batch.sparkSession.range(batch_id, batch_id + 1, numPartitions=1).write.mode("append").parquet(f"{path}-finished")

    return start(df.writeStream.outputMode(mode).foreachBatch(write), trigger, checkpoint)


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version written by ``restate_table``."""
    newest = spark.read.parquet(f"{path}-finished").agg(F.max("id")).first()[0]
    return spark.read.parquet(f"{path}/v={newest:012d}")


def for_each_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, trigger: str | None, mode: str = "append") -> StreamingQuery:
    return start(df.writeStream.outputMode(mode).foreachBatch(fn), trigger, checkpoint)
