"""Removing lines that many documents share."""

from __future__ import annotations

from collections.abc import Callable

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.batches import append_columns, at_places, settle


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A 128-bit hash of a UTF-8 line, trimmed and with A-Z lower-cased; None for keys under ``min_chars`` characters.

    ``bytes.strip`` and ``bytes.lower`` touch ASCII only, so other scripts keep their case and spaces.
    """
    key = line.strip().lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def _find_keys(min_chars: int) -> Callable[[list], tuple]:
    def step(texts: list) -> tuple:
        return ([list({line_key(line, min_chars) for line in (text or "").encode().split(b"\n")} - {None}) for text in texts],)

    return step


def _drop_lines(min_chars: int) -> Callable[[list, list], tuple]:
    def step(texts: list, dropped: list) -> tuple:
        kept_texts, n_lines, n_dropped = [], [], []
        for text, keys in zip(texts, dropped, strict=True):
            lines = (text or "").encode().split(b"\n")
            n_lines.append(len(lines))
            if keys:
                gone = set(keys)
                lines = [line for line in lines if line_key(line, min_chars) not in gone]
                text = b"\n".join(lines).decode()
            n_dropped.append(n_lines[-1] - len(lines))
            kept_texts.append(text)
        return kept_texts, n_lines, n_dropped

    return step


def drop_shared_lines(docs: DataFrame, min_documents: int = 5, min_chars: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the long lines that at least ``min_documents`` documents hold.

    Lines are compared trimmed and with A-Z lower-cased; only keys of ``min_chars`` characters or
    more count.  The largest id that holds a shared line keeps it, every other document loses all
    its copies; the remaining lines keep their order.  Adds ``n_lines`` (before) and ``n_dropped``.

    Only line hashes are shuffled to be counted; a line's documents are first counted per task, so
    a line found everywhere does not gather in one task.  Rows with the same id count as one
    document; a null id is never counted and loses nothing; a null text has one empty line and
    stays null.  Very long texts are compared whole; an empty table stays empty.  Columns of ``docs``
    named like an added one, in any case, are replaced.
    """
    lines = (
        append_columns(docs.select(F.col(f"`{id_col}`").alias("holder"), F.col(f"`{text_col}`").alias("text")).where("holder is not null"), ["text"], "keys array<binary>", lambda: _find_keys(min_chars))
        .select("holder", F.explode("keys").alias("key"))
    )
    counted = lines.groupBy("key").agg(F.count_distinct("holder").alias("n"), F.max("holder").alias("keeper"))
    # Settled, the shared keys are shuffled anew for the join, which lets Spark split a key that very many documents hold.
    shared = settle(counted.where(F.col("n") >= min_documents).select("key", "keeper"))
    dropped = (
        lines.join(shared, "key")
        .where("holder <> keeper")
        .groupBy(F.col("holder").alias("_line_holder"))
        .agg(F.collect_set("key").alias("_dropped_keys"))
    )
    joined = docs.join(dropped, F.col(f"`{id_col}`") == dropped["_line_holder"], "left").drop("_line_holder")
    fields = f"`{text_col}` string, n_lines bigint, n_dropped bigint"
    cleaned = append_columns(joined, [text_col, "_dropped_keys"], fields, lambda: _drop_lines(min_chars))
    # The new text comes after all other columns and goes to its old place; the keys between them go.
    others = [at for at, name in enumerate(cleaned.columns[:-4])]
    place = [name for name in docs.columns if name.lower() not in ("n_lines", "n_dropped")].index(text_col)
    new = len(cleaned.columns) - 3
    return at_places(cleaned, [*others[:place], new, *others[place:], new + 1, new + 2])
