"""Approximate nearest neighbours with a forest of sorted hash strings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import ship_package

HASH_BITS = 32
_ROWS_PER_BLOCK = 16_384
_ROUNDING = 1e-9


class HashForest:
    """Trees over vectors, each an array of hash strings in order.

    A string's bits say on which side of random planes through the origin a vector lies, so vectors
    at a small angle tend to share long prefixes.
    """

    def __init__(self, units: np.ndarray, trees: int, seed: int = 7):
        self.planes = np.random.default_rng(seed).standard_normal((trees, units.shape[1], HASH_BITS))
        codes = [self._hash(units, planes) for planes in self.planes]
        self.order = [np.argsort(column, kind="stable") for column in codes]
        self.sorted = [column[order] for column, order in zip(codes, self.order, strict=True)]

    @staticmethod
    def _hash(units: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return (units @ planes > 0) @ (1 << np.arange(HASH_BITS - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query, the rows that share its prefixes of one length in any tree.

        Every tree is descended to its longest match with the query; from there all trees ascend
        together, a bit at a time, until their matches add up to ``wanted``.
        """
        codes = [self._hash(queries, planes) for planes in self.planes]
        low = np.zeros((len(codes), len(queries)), np.int64)
        high = np.zeros_like(low)
        open_ = np.ones(len(queries), bool)
        for bits_left in range(HASH_BITS + 1):
            for tree, (column, own) in enumerate(zip(self.sorted, codes, strict=True)):
                prefix = own[open_] >> bits_left
                low[tree, open_] = np.searchsorted(column, prefix << bits_left)
                high[tree, open_] = np.searchsorted(column, (prefix + 1) << bits_left)
            open_ = (high - low).sum(axis=0) < wanted
            if not open_.any():
                break
        for query in range(len(queries)):
            found = np.zeros(len(self.order[0]), bool)
            for tree, order in enumerate(self.order):
                found[order[low[tree, query] : high[tree, query]]] = True
            yield np.flatnonzero(found)


def _search_block(k: int, trees: int, share: float):
    def run(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: list[pd.DataFrame] = []
        if len(points) and len(queries):
            points = points.sort_values("id")
            ids, vectors = points["id"].to_numpy(), np.stack(points["vector"]).astype(np.float64)
            lengths = np.sqrt((vectors * vectors).sum(axis=1))
            units = vectors / lengths[:, None]
            asked = np.stack(queries["vector"]).astype(np.float64)
            asked_lengths = np.sqrt((asked * asked).sum(axis=1))
            forest = HashForest(units, trees)
            # A tree holds each row once, so this many matches are over k different rows.
            wanted = trees * max(k + 1, int(np.ceil(share * len(units))))
            matches = forest.candidates(asked / asked_lengths[:, None], wanted)
            for own, vector, length, rows in zip(queries["id"], asked, asked_lengths, matches, strict=True):
                rows = rows[ids[rows] != own]
                near = units[rows] @ (vector / length)
                if len(rows) > k:  # rounding must not part equal vectors, so close calls are all scored exactly
                    rows = rows[near >= np.partition(near, -k)[-k] - _ROUNDING]
                score = (vectors[rows] * vector).sum(axis=1) / (lengths[rows] * length)
                best = np.argsort(-score, kind="stable")[:k]
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids[rows[best]], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return run


def usable(vector: str) -> Column:
    """True for a vector whose components are all there and finite, and not all zero."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(points: DataFrame, queries: DataFrame, k: int = 5, trees: int = 16, share: float = 0.12, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``points`` with the largest cosine to each row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact cosine; ties go to the
    smaller id.  A row is no neighbour of a query with its id.  Points are dealt into blocks of about
    16,000 rows by id; each block has its own forest and answers every query, so all points are
    indexed and no task grows with the table.  ``share`` is the part of a tree that a query looks at
    on average: a larger one finds more of the true neighbours and takes longer.

    Vectors that are null, zero or hold null or non-finite components take no part, nor do rows
    without an id; of rows with the same id one is used.  Vectors are compared with those of their
    own length only.
    """
    ship_package(points.sparkSession)

    def usable_rows(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.size(vector_col).alias("dims"))
        return rows.where(F.col("id").isNotNull() & usable("vector")).groupBy("id").agg(F.max_by("vector", "dims").alias("vector"), F.max("dims").alias("dims"))

    points, queries = usable_rows(points), usable_rows(queries)
    blocks, slices = (1 + df.count() // _ROWS_PER_BLOCK for df in (points, queries))

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(parts)), other: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(copies - 1).cast("bigint")))})

    keys = ["dims", "block", "slice"]
    pairs = dealt(points, "block", blocks, "slice", slices).groupBy(keys).cogroup(dealt(queries, "slice", slices, "block", blocks).groupBy(keys))
    kind = points.schema["id"].dataType.simpleString()
    found = pairs.applyInPandas(_search_block(k, trees, share), f"query_id {kind}, vec_id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
