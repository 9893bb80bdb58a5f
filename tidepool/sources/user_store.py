"""The user store: a wide-column table of versioned cells keyed by the customer id as decimal text.

Two ways to read it:

* Scanned, when the store is exported as a cell table (``row_key, family, qualifier, cell_ts,
  cell_value``): ``current_cells`` keeps the newest version of each cell with one aggregation.
* Looked up, when it can only be read by key: ``lookup_by_key`` sends one multi-key request per
  batch of distinct keys from inside each task, with one store client opened and closed per task.
  ``HBaseStore`` talks to HBase through its Thrift gateway when ``happybase`` is installed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAIL_FAMILY = "f1"
MAIL_QUALIFIER = "mail"


def current_cells(cells: DataFrame, family: str = MAIL_FAMILY, qualifier: str = MAIL_QUALIFIER) -> DataFrame:
    """``row_key`` (bytes) and ``cell_value`` (bytes) of the newest version of one cell per row."""
    picked = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return picked.groupBy("row_key").agg(F.max_by("cell_value", "cell_ts").alias("cell_value"))


def current_mail(cells: DataFrame) -> DataFrame:
    """``row_key`` and ``mail`` as text, exactly as stored (padding, case and leading zeros kept)."""
    cur = current_cells(cells)
    return cur.select(F.col("row_key").cast("string").alias("row_key"), F.col("cell_value").cast("string").alias("mail"))


def store_row_keys(cells: DataFrame) -> DataFrame:
    """Distinct row keys as text (any family or qualifier)."""
    return cells.select(F.col("row_key").cast("string").alias("row_key")).distinct()


def stored_values(cells: DataFrame, family: str = MAIL_FAMILY, qualifier: str = MAIL_QUALIFIER) -> DataFrame:
    """Every ``row_key`` and the newest ``cell_value`` of one cell, null for a row that lacks it."""
    wanted = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return cells.groupBy("row_key").agg(F.max_by("cell_value", F.when(wanted, F.col("cell_ts"))).alias("cell_value"))


def value_periods(cells: DataFrame, family: str = MAIL_FAMILY, qualifier: str = MAIL_QUALIFIER) -> DataFrame:
    """When each value of one cell held: ``row_key``, ``cell_value``, ``since`` and ``until`` (exclusive).

    The periods of a row cover all time without overlap: the first has no ``since`` and no value, the
    last has no ``until``.  A row without the cell has one period without a value.
    """
    versions = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier)).select("row_key", F.col("cell_ts").alias("since"), "cell_value")
    before = cells.select("row_key", F.lit(None).cast("timestamp").alias("since"), F.lit(None).cast("binary").alias("cell_value"))
    starts = before.unionByName(versions).dropDuplicates(["row_key", "since"])
    return starts.withColumn("until", F.lead("since").over(Window.partitionBy("row_key").orderBy("since")))


class HBaseStore:
    """Store client for HBase through its Thrift gateway (requires ``happybase``)."""

    def __init__(self, host: str, table: str, family: str = MAIL_FAMILY, qualifier: str = MAIL_QUALIFIER, port: int = 9090):
        self.host, self.table, self.port = host, table, port
        self.family, self.qualifier = family, qualifier
        self._conn = None

    def open(self) -> HBaseStore:
        import happybase

        self._conn = happybase.Connection(self.host, port=self.port)
        return self

    def get_many(self, keys: Sequence[bytes]) -> dict[bytes, bytes | None]:
        column = f"{self.family}:{self.qualifier}".encode()
        rows = self._conn.table(self.table).rows(list(keys))
        return {k: cells.get(column) for k, cells in rows}

    def close(self) -> None:
        if self._conn is not None:
            self._conn.close()
            self._conn = None


def _batched(keys: list, size: int) -> Iterator[list]:
    for i in range(0, len(keys), size):
        yield keys[i : i + size]


def lookup_by_key(
    df: DataFrame,
    key: str,
    store_factory: Callable[[], object],
    value_name: str = "mail",
    batch_size: int = 1000,
    keep_misses: bool = False,
    cache_size: int = 100_000,
) -> DataFrame:
    """Attach the stored value for ``key`` (text or integer column) by batched multi-key reads.

    Each task opens one client, looks up the distinct non-null keys of every Arrow batch in
    requests of at most ``batch_size`` keys, and closes the client when its partition is done.
    Answers are kept for the rest of the task in a cache of at most ``cache_size`` keys (oldest
    dropped first), so a key that dominates the input is requested once per task, not once per
    batch or row.  Rows whose key has no stored row are dropped unless ``keep_misses``.  No shuffle
    is needed.
    """
    out_schema = T.StructType(df.schema.fields + [T.StructField(value_name, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc

        from collections import OrderedDict

        missing = object()
        # Answers of this task: key -> value, None for a row without the cell, ``missing`` for no row.
        cache: OrderedDict[str, object] = OrderedDict()
        store = store_factory().open()
        try:
            for batch in batches:
                col = batch.column(batch.schema.get_field_index(key))
                texts = pc.cast(col, pa.string()) if not pa.types.is_string(col.type) else col
                # Sorted, so each request covers a narrow key range of a store ordered by key.
                distinct = sorted(k for k in pc.unique(texts).to_pylist() if k is not None)
                for k in distinct:
                    if k in cache:
                        cache.move_to_end(k)
                for chunk in _batched([k for k in distinct if k not in cache], batch_size):
                    got = store.get_many([k.encode("utf-8") for k in chunk])
                    for k in chunk:
                        v = got.get(k.encode("utf-8"), missing)
                        cache[k] = v.decode("utf-8", errors="replace") if isinstance(v, bytes) else v
                found = {k: cache[k] for k in distinct if cache[k] is not missing}
                while len(cache) > cache_size:
                    cache.popitem(last=False)
                keys_list = texts.to_pylist()
                if keep_misses:
                    idx = list(range(len(keys_list)))
                else:
                    idx = [i for i, k in enumerate(keys_list) if k is not None and k in found]
                taken = batch.take(pa.array(idx, pa.int64()))
                values = pa.array([found.get(keys_list[i]) for i in idx], pa.string())
                yield pa.RecordBatch.from_arrays(taken.columns + [values], schema=pa.schema(list(taken.schema) + [pa.field(value_name, pa.string())]))
        finally:
            store.close()

    return df.mapInArrow(run, out_schema)
