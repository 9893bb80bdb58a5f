"""Near duplicates by SimHash fingerprints and a hierarchical index in Gray order."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.batches import append_columns, settle
from tidepool.llm.components import connected_components
from tidepool.session import ship_package

BITS = 64
_HASH_SEED = 42
_FANOUT = 16
_QUERIES_AT_ONCE = 512
_PAIRS_AT_ONCE = 1_000_000
_CODES_PER_TASK = 2_000_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text: each bit is set if it is set in over half of the hashes of its shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a text of fewer than
    ``shingle_words`` is one shingle, one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    span = min(shingle_words, len(words)) - 1
    starts = (ends - lengths)[: len(words) - span].tolist()
    hashes = [xxhash.xxh64_intdigest(joined[start:end], _HASH_SEED) for start, end in zip(starts, ends[span:].tolist(), strict=True)]
    set_in = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = np.array(hashes[at : at + 65_536], "<u8").view(np.uint8).reshape(-1, BITS // 8)
        set_in += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<i8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each 64-bit code in the sequence where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Codes sorted by Gray rank under a tree of nodes that hold the bits all codes below them share.

    A node stores only the shared bits that its parent does not have yet, so a search adds up the
    differing bits on its way down and leaves out a whole group as soon as the sum is too large.
    """

    def __init__(self, codes: np.ndarray):
        self.order = np.argsort(gray_rank(codes), kind="stable")
        value = codes[self.order]
        shared = np.full(len(codes), ~np.uint64(0))
        levels = []
        while True:
            if len(value) <= _FANOUT:
                levels.append((value, shared))
                break
            first = np.arange(0, len(value), _FANOUT)
            group = np.repeat(first, _FANOUT)[: len(value)]
            differing = np.bitwise_or.reduceat(value ^ value[group], first)
            common = np.bitwise_and.reduceat(shared, first) & ~differing
            levels.append((value, shared & ~common[group // _FANOUT]))
            value, shared = value[first], common
        self.levels = levels[::-1]

    def search(self, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query number and code number that differ in at most ``max_bits`` bits."""
        top = len(self.levels[0][0])
        query, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        differing = np.zeros(len(query), np.uint8)
        for depth, (value, own_bits) in enumerate(self.levels):
            if depth:
                query, differing = np.repeat(query, _FANOUT), np.repeat(differing, _FANOUT)
                node = (node[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
                inside = node < len(value)
                query, node, differing = query[inside], node[inside], differing[inside]
            differing = differing + np.bitwise_count((queries[query] ^ value[node]) & own_bits[node])
            near = differing <= max_bits
            query, node, differing = query[near], node[near], differing[near]
        return query, self.order[node]


def _join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (the smallest known member of each entry's group) after linking entries ``a`` with ``b``."""
    while True:
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        if np.array_equal(high, low):
            return root
        np.minimum.at(root, high, low)
        while not np.array_equal(root, root[root]):
            root = root[root]


def _link_partition(max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        codes = table["turned"].to_numpy().view(np.uint64)
        index, root = GrayIndex(codes), np.arange(len(codes))
        pairs: list[tuple[np.ndarray, np.ndarray]] = []
        for at in range(0, len(codes), _QUERIES_AT_ONCE):
            query, found = index.search(codes[at : at + _QUERIES_AT_ONCE], max_bits)
            new = found > query + at
            pairs.append((query[new] + at, found[new]))
            if sum(len(a) for a, _ in pairs) > _PAIRS_AT_ONCE or at + _QUERIES_AT_ONCE >= len(codes):
                root = _join_groups(root, *map(np.concatenate, zip(*pairs, strict=True)))
                pairs = []
        linked = np.flatnonzero(root != np.arange(len(root)))
        nodes = table["node"]
        yield pa.RecordBatch.from_arrays([nodes.take(pa.array(linked)).combine_chunks(), nodes.take(pa.array(root[linked])).combine_chunks()], names=["u", "v"])

    return run


def similar_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``u``, ``v`` that connect all rows of ``prints`` (``node``, distinct ``fingerprint``) within ``max_bits`` bits.

    A fingerprint is cut into ``max_bits + 1`` segments.  Two that differ in ``max_bits`` bits agree
    in one segment at least, so each is sent once per segment, turned to begin with it, to the task
    that segment's value belongs to; tasks hold about two million fingerprints each.  There a Gray-order index finds the near ones.  Each task
    returns a spanning set of links, not all pairs.  As equal fingerprints are merged before, a
    fingerprint has a bounded number of neighbours, however many documents are alike.
    """
    ship_package(prints.sparkSession)
    copies = prints.count() * (max_bits + 1)
    partitions = max(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(copies / _CODES_PER_TASK))
    cuts = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    code = F.col("fingerprint")
    turned = [
        F.struct(F.lit(start).alias("segment"), (F.shiftleft(code, start).bitwiseOR(F.shiftrightunsigned(code, BITS - start)) if start else code).alias("turned"), F.lit(end - start).alias("width"))
        for start, end in zip(cuts, cuts[1:], strict=False)
    ]
    sent = (
        prints.select("node", F.explode(F.array(*turned)).alias("copy"))
        .select("node", "copy.*")
        .repartition(partitions, "segment", F.expr(f"shiftrightunsigned(turned, {BITS} - width)"))
        .select("node", "turned")
    )
    kind = prints.schema["node"].dataType.simpleString()
    return sent.mapInArrow(_link_partition(max_bits), f"u {kind}, v {kind}")


def group_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's id, ``fingerprint`` (a 64-bit integer) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; ``component_id`` is
    the smallest id that links reach, the document's own if there is none.  Documents with equal
    fingerprints are merged first.  Texts without words have fingerprint 0 and are linked like any
    other.  Rows with a null id link nothing but get the component of their fingerprint, if any;
    repeated rows come back as often as they are there.
    """
    source = docs.select(F.col(id_col), F.col(text_col).alias("text_to_hash"))
    hashed = append_columns(source, ["text_to_hash"], "fingerprint bigint", lambda: lambda texts: ([fingerprint(text, shingle_words) for text in texts],))
    hashed = settle(hashed.select(id_col, "fingerprint"))
    prints = settle(hashed.groupBy("fingerprint").agg(F.min(id_col).alias("node")).where("node is not null"))
    groups = connected_components(similar_fingerprints(prints, max_bits))
    labelled = prints.join(groups, "node", "left").select(F.col("fingerprint"), F.coalesce("component", "node").alias("component_id"))
    return hashed.join(labelled, "fingerprint", "left").select(id_col, "fingerprint", "component_id")
