"""Packing tokenized documents into training sequences of one length."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidepool.llm.tokens import text_encoder
from tidepool.session import ship_package

_ID_BYTES = 4
_OUTPUT_ROWS = 2_000


class OpenWindows:
    """Windows with room left, in a segment tree over remaining capacities."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _count(self, capacity: int, change: int) -> None:
        node = self.leaves + capacity
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, window: int, capacity: int) -> None:
        """Offer a window with ``capacity`` places left; full ones are closed for good."""
        if capacity:
            self.windows[capacity].append(window)
            self._count(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room that still holds ``length``, and that room."""
        node = self.leaves + length
        while not self.open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        capacity = node - self.leaves
        self._count(capacity, -1)
        return self.windows[capacity].pop(), capacity


def best_fit_decreasing(lengths: list[int], size: int) -> list[tuple[int, int]]:
    """Window number and offset for each length, longest first into the tightest window that holds it."""
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    windows, used = OpenWindows(size), 0
    for index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        window, capacity = windows.take(lengths[index]) or (used, size)
        used += window == used
        places[index] = window, size - capacity
        windows.add(window, capacity - lengths[index])
    return places


def pack_documents(docs: DataFrame, rank_file: str, size: int = 1024, end_id: int = 0, pending_tokens: int = 8_000_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut and pack the token ids of every document into sequences of at most ``size`` ids.

    A document is its ids from ``rank_file`` and then ``end_id``.  Documents longer than a sequence
    are first cut into full ones; the rests are packed best fit decreasing.  One row per piece:
    the document's id, ``start`` (its ids before the piece), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and ``ids``, packed as little-endian 32-bit integers.

    Each task packs what it reads, at most ``pending_tokens`` at a time, so nothing is shuffled and
    memory stays bounded.  Sequence ids are unique, not gapless.  Read ``docs`` from a table: a task
    that runs again must see the same rows in the same order.  A null text is empty, and so is a
    sequence of ``end_id`` alone; repeated rows and null ids are packed like any other.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col), F.col(text_col).alias("text_to_pack"))
    schema = StructType([source.schema.fields[0], *StructType.fromDDL("start bigint, length bigint, doc_tokens bigint, sequence_id bigint, `offset` bigint, ids binary").fields])
    arrow = to_arrow_schema(schema)
    end = end_id.to_bytes(_ID_BYTES, "little")

    def rows(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(pieces), _OUTPUT_ROWS):
            columns = zip(*pieces[at : at + _OUTPUT_ROWS], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, arrow.types, strict=True)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(rank_file)
        sequence = TaskContext.get().partitionId() << 40
        rests: list[tuple] = []
        pending = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            places = best_fit_decreasing([rest[2] for rest in rests], size)
            yield from rows([(doc, start, length, total, sequence + window, offset, ids) for (doc, start, length, total, ids), (window, offset) in zip(rests, places, strict=True)])
            sequence += 1 + max((window for window, _ in places), default=-1)
            rests.clear()

        for batch in batches:
            full: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                total = len(ids) // _ID_BYTES
                whole = total - total % size
                for start in range(0, whole, size):
                    full.append((doc, start, size, total, sequence, 0, ids[start * _ID_BYTES : (start + size) * _ID_BYTES]))
                    sequence += 1
                if whole < total:
                    rests.append((doc, whole, total - whole, total, ids[whole * _ID_BYTES :]))
                    pending += total - whole
                if len(full) >= _OUTPUT_ROWS:
                    yield from rows(full)
                    full = []
                if pending >= pending_tokens:
                    yield from packed()
                    pending = 0
            yield from rows(full)
        yield from packed()

    return source.mapInArrow(run, schema)
