"""Message payload decoding: binary payloads to text, UTF-8 validation and rejection reasons."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space, the only characters allowed around a payload's object.
JSON_WHITESPACE = " \t\n\r"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_flag(payload: Column | str) -> Column:
    """True when the bytes are valid UTF-8 (empty included), false when not, null for null."""
    payload = _as_col(payload)
    return F.is_valid_utf8(payload.cast("string"))


def decode_utf8(payload: Column | str) -> Column:
    """The payload as text when it is valid UTF-8, else null. Nothing is trimmed."""
    text = _as_col(payload).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def strip_json_whitespace(text: Column | str) -> Column:
    return F.btrim(_as_col(text), F.lit(JSON_WHITESPACE))


def strip_line_end(text: Column | str) -> Column:
    """Remove one trailing ``\\n`` or ``\\r\\n`` from a line."""
    return F.regexp_replace(_as_col(text), r"\r?\n\z", "")


# Names in the frame around a payload.  Made anew in each Python process, so that no payload can hold them.
_OBJECTS, _LAST = (f"_{name}_{uuid.uuid4().hex}" for name in ("objects", "last"))


def _parse_framed(text: Column | str, element: str, is_last: Callable[[Column], Column], piecewise: Callable[[Callable[[str], Column]], Column] | None = None) -> Column:
    """The text's one JSON object as type ``element``, else null.

    The text is parsed once, as the first of two elements of an array whose second is a mark
    (``is_last``), so text after the object, a second object or text that closes the array gives
    no object.  Spark reports a text as corrupt also if a single value cannot be read, such as an
    object that repeats a key.  ``piecewise`` then puts the object together from several parses; it
    gets a function from a type to the parsed object, null if that type cannot be read.
    """
    wrapped = F.concat(F.lit(f'{{"{_OBJECTS}":['), _as_col(text), F.lit(f',{{"{_LAST}":true}}]}}'))
    options = {"columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    framed = strip_json_whitespace(text)

    def parse(kind: str) -> Column:
        return F.from_json(wrapped, f"{_OBJECTS} array<{kind}>, _corrupt_record string", options)

    def whole(parsed: Column, last: Callable[[Column], Column]) -> Column:
        objects = parsed[_OBJECTS]
        return F.when(parsed["_corrupt_record"].isNull() & (F.size(objects) == 2) & last(F.get(objects, F.lit(1))), F.get(objects, F.lit(0)))

    def first(parsed: Column) -> Column:
        found = whole(parsed, is_last)
        if piecewise is None:
            return found
        return F.when(parsed["_corrupt_record"].isNull(), found).otherwise(piecewise(lambda kind: whole(parse(kind), lambda mark: mark[_LAST])))

    parsed = F.when(framed.startswith("{") & framed.endswith("}"), parse(element))
    return F.get(F.transform(F.array(parsed), first), F.lit(0))


def parse_object(text: Column | str, fields: dict[str, str]) -> Column:
    """The ``fields`` (name to type) of a text that is exactly one JSON object, else null.

    White space may surround the object; unknown fields are ignored and of repeated ones the last
    counts.  Declare fields as ``variant`` to keep values of any JSON type.  A field that cannot be
    read, such as an object that repeats a key, is null on its own: the few texts that hold one are
    parsed again, field by field.
    """
    mark = f"{_LAST} boolean"
    kinds = {name: f"`{name}` {kind}, {mark}" for name, kind in fields.items()}

    def piecewise(parse: Callable[[str], Column]) -> Column:
        alone = [parse(f"struct<{kind}>")[name].alias(name) for name, kind in kinds.items()]
        return F.when(parse(f"struct<{mark}>").isNotNull(), F.struct(*alone, F.lit(None).cast("boolean").alias(_LAST)))

    inner = ", ".join(f"`{name}` {kind}" for name, kind in fields.items())
    return _parse_framed(text, f"struct<{inner}, {mark}>", lambda last: last[_LAST], piecewise)


def parse_any_object(text: Column | str) -> Column:
    """All fields of a text that is exactly one JSON object, as an array of (key, variant value), else null.

    Of a repeated field only the last value is kept.  An object inside a field that repeats a key makes
    the text invalid unless ``spark.sql.variant.allowDuplicateKeys`` is set.
    """
    entries = F.map_entries(_parse_framed(text, "map<string, variant>", lambda mark: F.array_contains(F.map_keys(mark), _LAST)))

    def last_of_each(entries: Column) -> Column:
        names = F.transform(entries, lambda e: e["key"])
        later = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"]))
        return F.when(F.size(F.array_distinct(names)) == F.size(names), entries).otherwise(later)

    return F.get(F.transform(F.array(entries), last_of_each), F.lit(0))


def json_kind(value: Column) -> Column:
    """The JSON type of a variant, such as ``BIGINT`` or ``STRING``; null for none."""
    return F.schema_of_variant(value)


def json_type(value: Column) -> Column:
    """A variant's type by its JSON name: string, number, boolean, object, array or null."""
    kind = json_kind(value)
    return (
        F.when(kind.isNull() | (kind == "VOID"), "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("number")
    )
