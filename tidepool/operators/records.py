"""Record operators: projections, predicates, nested-field rewrites and unnesting."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.reviews import TSV_INTEGER


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Promote one struct column's fields to top-level columns (one level); siblings are dropped."""
    return df.select(f"{column}.*")


def select_fields(df: DataFrame, paths: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Project columns by dotted path; a path keeps its leaf name unless a mapping gives an alias."""
    if isinstance(paths, Mapping):
        return df.select(*[F.col(p).alias(a) for a, p in paths.items()])
    return df.select(*[F.col(p).alias(p.split(".")[-1]) for p in paths])


def filter_rows(df: DataFrame, *predicates: Column) -> DataFrame:
    """Keep rows meeting all predicates; a null result drops the row. Filters reach the scan."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    return df.where(cond)


def flag_array_member(df: DataFrame, column: str, item: str, name: str = "has_item") -> DataFrame:
    """Add a boolean: the array holds ``item`` exactly (case-sensitive).

    Null for a null array, or when no element matches and some element is null; false for an empty
    array.
    """
    return df.withColumn(name, F.array_contains(F.col(column), F.lit(item)))


def derive_when(df: DataFrame, name: str, condition: Column, value: Column, default: object = "not found") -> DataFrame:
    """Add ``name`` = ``value`` where ``condition`` is true, else ``default`` (also when it is null)."""
    return df.withColumn(name, F.when(condition, value).otherwise(F.lit(default)))


def explode_records(df: DataFrame, column: str, keys: Sequence[str] = (), pos: str | None = None, name: str | None = None) -> DataFrame:
    """One row per array element; null and empty arrays give no rows.

    Arrays of structs are unnested into their fields (``inline``); other arrays give one column
    ``name`` (default: the array's name).  With ``pos`` the 0-based position is kept too.
    """
    element = df.schema[column].dataType.elementType
    if isinstance(element, T.StructType) and pos is None:
        return df.select(*keys, F.inline(column))
    name = name or column
    if pos is not None:
        return df.select(*keys, F.posexplode(column).alias(pos, name))
    return df.select(*keys, F.explode(column).alias(name))


def _has_strings(dt: T.DataType) -> bool:
    if isinstance(dt, T.StringType):
        return True
    if isinstance(dt, T.ArrayType):
        return _has_strings(dt.elementType)
    if isinstance(dt, T.MapType):
        return _has_strings(dt.keyType) or _has_strings(dt.valueType)
    if isinstance(dt, T.StructType):
        return any(_has_strings(f.dataType) for f in dt.fields)
    return False


def map_strings(c: Column, dt: T.DataType, fn: Callable[[Column], Column]) -> Column:
    """Apply ``fn`` to every string inside a value of type ``dt``, at any depth, keeping the type."""
    if not _has_strings(dt):
        return c
    if isinstance(dt, T.StringType):
        return fn(c)
    if isinstance(dt, T.ArrayType):
        return F.transform(c, lambda x: map_strings(x, dt.elementType, fn))
    if isinstance(dt, T.MapType):
        out = F.transform_values(c, lambda _k, v: map_strings(v, dt.valueType, fn))
        return F.transform_keys(out, lambda k, _v: map_strings(k, dt.keyType, fn))
    rebuilt = F.struct(*[map_strings(c.getField(f.name), f.dataType, fn).alias(f.name) for f in dt.fields])
    return F.when(c.isNull(), F.lit(None).cast(dt)).otherwise(rebuilt)


def transform_strings(df: DataFrame, fn: Callable[[Column], Column] = F.upper) -> DataFrame:
    """Apply a column function to every string of the table (nested structs, arrays, maps); one ``select``."""
    return df.select(*[map_strings(F.col(f.name), f.dataType, fn).alias(f.name) for f in df.schema.fields])


def parse_json_records(df: DataFrame, column: str, schema: T.StructType | str, name: str = "record", corrupt: str | None = None) -> DataFrame:
    """Parse a column of JSON texts into a typed struct column ``name``.

    A wrong-typed, quoted or overflowing field is null on its own; broken text gives a struct of
    nulls (with the text in ``corrupt`` when given); empty or null text gives a null struct.
    Offset-less timestamps are read as UTC.
    """
    opts = {"mode": "PERMISSIVE", "timeZone": "UTC"}
    if corrupt:
        st = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        schema = T.StructType(st.fields + [T.StructField(corrupt, T.StringType())])
        opts["columnNameOfCorruptRecord"] = corrupt
    return df.withColumn(name, F.from_json(F.col(column), schema, opts))


def parse_tsv_records(df: DataFrame, column: str, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Split tab-separated lines into the columns of ``schema``, in order, with no quoting.

    One trailing line end is removed; missing and empty fields are null; extra fields are dropped;
    integer fields hold base-10 text only, other non-string fields are cast and null when they do
    not convert.
    """
    fields = F.split(F.regexp_replace(F.col(column), r"\r?\n\z", ""), "\t", -1)
    split = df.select(*keep, fields.alias("_f"))
    out = []
    for i, f in enumerate(schema.fields):
        raw = F.get(F.col("_f"), i)
        v = F.when(raw != "", raw)
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            v = F.when(v.rlike(TSV_INTEGER), v.try_cast(f.dataType))
        elif not isinstance(f.dataType, T.StringType):
            v = v.try_cast(f.dataType)
        out.append(v.alias(f.name))
    return split.select(*keep, *out)


def parse_dates(df: DataFrame, column: str, fmt: str = "yyyyMMdd", name: str | None = None, pattern: str | None = None) -> DataFrame:
    """Convert date strings in ``fmt`` to dates; impossible or malformed dates are null, never errors.

    Text that does not match the regular expression ``pattern`` is null too.
    """
    date = F.try_to_date(F.col(column), fmt)
    return df.withColumn(name or column, F.when(F.col(column).rlike(pattern), date) if pattern else date)
