"""Dealing documents into shards of equal size by a histogram sort."""

from __future__ import annotations

import math
from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.batches import settle

_KEY_DIGITS = 32
_DIGITS_PER_ROUND = 3
_LEAST_TASKS, _BYTES_PER_TASK = 16, 512_000_000


def _sort_key(id_col: str, text_col: str) -> Column:
    """32 hexadecimal digits that spread evenly: 16 of the text's hash, then 16 of the id's."""
    return F.concat(*(F.lpad(F.hex(F.xxhash64(column)), _KEY_DIGITS // 2, "0") for column in (text_col, id_col)))


def find_splitters(keyed: DataFrame, shards: int, tolerance: float = 0.002) -> list[str]:
    """Key prefixes that part ``keyed`` (``key``, ``size``) into ``shards`` ranges of nearly equal size.

    Each round sums the exact sizes below the next candidate boundaries and keeps, for every
    splitter, the candidates around its target, until a boundary lies within ``tolerance`` of a
    shard's size or no finer one exists.  A round brings at most 4,096 sums per splitter to the driver.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    targets = {i: total * i / shards for i in range(1, shards)}
    best: dict[int, tuple[float, str]] = {}
    below, digits = {"": 0}, 0
    while targets and total and digits < _KEY_DIGITS:
        cells = keyed.where(F.substring("key", 1, digits).isin(list(below))) if digits else keyed
        digits += _DIGITS_PER_ROUND
        sums = sorted(cells.groupBy(F.substring("key", 1, digits).alias("cell")).agg(F.sum("size")).collect())
        starts, names, at, parent = [], [], 0, None
        for cell, size in sums:
            if cell[: digits - _DIGITS_PER_ROUND] != parent:
                parent = cell[: digits - _DIGITS_PER_ROUND]
                at = below[parent]
            starts.append(at)
            names.append(cell)
            at += size
        below = {}
        for i, target in list(targets.items()):
            after = bisect_left(starts, target)
            for k in (after - 1, after):
                if 0 <= k < len(starts):
                    best[i] = min(best.get(i, (total, "")), (abs(starts[k] - target), names[k]))
            if best[i][0] <= tolerance * total / shards or after == 0:
                del targets[i]
            else:
                below[names[after - 1]] = starts[after - 1]
    return sorted(name for _, name in best.values())


def shard_documents(docs: DataFrame, shards: int, overhead: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``size``, ``shard`` and ``slot``, in ``shards`` shards of nearly the same size.

    A document's size is its text's UTF-8 bytes plus ``overhead``.  Documents are ordered by a hash
    of text and id and cut where the exact sizes below a boundary meet each shard's share, so equal
    texts stay together unless their group has to be parted to keep the sizes equal.  ``slot``
    numbers a shard's rows from 0 without gaps.

    Splitters are found on keys and sizes alone; the documents themselves move once, in at least 16
    tasks for each shard and at most about 500 MB in each.  One number for each task is broadcast.  Null texts count ``overhead`` only; repeated rows share a shard; an empty
    table stays empty.  Columns of ``docs`` named like an added one are replaced.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint") + overhead
    key, dealt = _sort_key(id_col, text_col), F.xxhash64(id_col, text_col)
    keyed = settle(docs.select(key.alias("key"), size.alias("size"), dealt.alias("dealt")))
    total = keyed.agg(F.sum("size")).first()[0] or 0
    tasks = F.lit(max(_LEAST_TASKS, math.ceil(total / shards / _BYTES_PER_TASK)))
    splitters = find_splitters(keyed, shards)

    def shard_of(column: Column) -> Column:
        if not splitters:
            return F.lit(0)
        return F.size(F.filter(F.array(*map(F.lit, splitters)), lambda splitter: splitter <= column))

    counts = keyed.groupBy(shard_of(F.col("key")).alias("_shard"), F.pmod("dealt", tasks).alias("_part")).agg(F.count("*").alias("_rows"))
    first = counts.selectExpr("_shard", "_part", "sum(_rows) over (partition by _shard order by _part) - _rows as _first")
    placed = docs.withColumns({"size": size, "_key": key, "_shard": shard_of(key), "_part": F.pmod(dealt, tasks)})
    numbered = placed.selectExpr("*", "row_number() over (partition by _shard, _part order by _key) - 1 as _row")
    joined = numbered.join(F.broadcast(first), ["_shard", "_part"])
    return joined.withColumns({"shard": F.col("_shard"), "slot": (F.col("_first") + F.col("_row")).cast("bigint")}).drop("_key", "_shard", "_part", "_row", "_first")
