"""Running Python steps over Arrow batches inside Spark tasks, and cutting lineage between jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidepool.session import checkpoint_root, ship_package


def append_columns(df: DataFrame, inputs: list[str], fields: str, make_step: Callable[[], Callable[..., tuple]]) -> DataFrame:
    """``df`` with the columns of the DDL string ``fields`` that a Python step computes from ``inputs``.

    ``make_step`` runs once in each task; the step it returns takes one list per input column and
    returns one sequence per new column, a value for each row.  All other columns pass through as
    Arrow data, whatever their names and types; a column of ``df`` with a new column's name, in any
    case, is replaced.
    """
    ship_package(df.sparkSession)
    new = StructType.fromDDL(fields)
    replaced = {name.lower() for name in new.names}
    kept = [at for at, name in enumerate(df.columns) if name.lower() not in replaced]
    used = [column_place(df, name) for name in inputs]
    plain = df.toDF(*(f"c{at}" for at in range(len(df.columns))))  # Spark would read a dot in a name as a path
    types = to_arrow_schema(new).types
    schema = StructType([plain.schema.fields[at] for at in kept] + new.fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make_step()
        for batch in batches:
            made = step(*(batch.column(at).to_pylist() for at in used))
            arrays = [pa.array(values, kind) for values, kind in zip(made, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(at) for at in kept] + arrays, names=names)

    return plain.mapInArrow(run, schema).toDF(*(df.columns[at] for at in kept), *new.names)


def column_place(df: DataFrame, name: str) -> int:
    """Where the column ``name`` stands in ``df``; one in other case is taken if none is written alike."""
    if name in df.columns:
        return df.columns.index(name)
    return [own.lower() for own in df.columns].index(name.lower())


def at_places(df: DataFrame, places: list[int]) -> DataFrame:
    """The columns of ``df`` at ``places``, in that order; names may hold dots or differ in case only."""
    plain = df.toDF(*(f"c{at}" for at in range(len(df.columns))))
    return plain.select(*(f"c{at}" for at in places)).toDF(*(df.columns[at] for at in places))


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, so that lost executors cost no earlier step."""
    context = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def fold(key: Any, folds: int) -> Column:
    """The fold of a row: crc32 of its key as text, modulo ``folds``; 0 for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0)).cast("int")
