"""Removing passages that stand in more than one place, found in sorted suffixes."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidepool.llm.batches import append_columns, settle
from tidepool.llm.suffixes import on_disk, sort_suffixes
from tidepool.session import ship_package

_GRAM = 32
_WINDOWS_AT_ONCE = 1 << 20
_PLACE_BITS = 22
_LONGEST_STRETCH = 1 << 8
_SHARD_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STRETCH = "gram bigint, content bigint, at bigint, size int, places int"


def _powers(base: int, count: int) -> np.ndarray:
    made = np.full(count, base, np.uint64)
    made[0] = 1
    return np.multiply.accumulate(made)


class StretchFinder:
    """Cuts texts into stretches so that equal windows of ``length`` bytes lie in stretches with an equal ``gram``.

    Of all runs of ``_GRAM`` bytes in a window, that with the least hash stands for it.  Neighbouring
    windows mostly share it; a stretch is the text of neighbouring windows that do.
    """

    def __init__(self, length: int):
        self.length, self.gram = length, min(_GRAM, length)
        size = 2 * _WINDOWS_AT_ONCE + 2 * length
        self.values = np.random.default_rng(5).integers(0, 2**64, 256, dtype=np.uint64)
        self.up, self.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)

    def find(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
        """Text number, gram, hash of the content, first byte, size and number of different places of the gram, for each stretch."""
        parts: list[tuple[int, int, bytes]] = []
        held = 0
        for number, text in enumerate(texts):
            for at in range(0, len(text) - self.length + 1, _WINDOWS_AT_ONCE):
                parts.append((number, at, text[at : at + _WINDOWS_AT_ONCE + self.length - 1]))
                held += len(parts[-1][2])
                if held >= _WINDOWS_AT_ONCE:
                    yield self._cut(parts)
                    parts, held = [], 0
        if parts:
            yield self._cut(parts)

    def _cut(self, parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
        data = b"".join(text for _, _, text in parts)
        sizes = np.array([len(text) for _, _, text in parts])
        summed = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.values[np.frombuffer(data, np.uint8)] * self.up[: len(data)])))
        hashes = (summed[self.gram :] - summed[: -self.gram]) * self.down[: len(data) - self.gram + 1]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(29)
        place_mask = np.uint64((1 << _PLACE_BITS) - 1)
        least, width, spans = hashes & ~place_mask | np.arange(len(hashes)).astype(np.uint64), 1, self.length - self.gram + 1
        while 2 * width <= spans:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[: len(least) - spans + width], least[spans - width :])
        ends = np.cumsum(sizes)
        part = np.repeat(np.arange(len(parts)), sizes)[: len(least)]
        window = np.flatnonzero(np.arange(self.length, self.length + len(least)) <= ends[part])
        place, part = (least[window] & place_mask).astype(np.int64), part[window]
        gram = hashes[place]

        other_part = np.concatenate(([True], part[1:] != part[:-1]))
        moved = np.concatenate(([True], place[1:] != place[:-1])) | other_part
        new = np.concatenate(([True], gram[1:] != gram[:-1])) | other_part
        along = np.arange(len(new))
        new |= (along - np.maximum.accumulate(np.where(new, along, 0))) % _LONGEST_STRETCH == 0
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(new)) - 1
        start, end = window[first], window[last] + self.length
        view = memoryview(data)
        content = np.array([xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(start.tolist(), end.tolist(), strict=True)], np.uint64)
        numbers, offsets = (np.array([row[k] for row in parts])[part[first]] for k in (0, 1))
        own_start = (ends - sizes)[part[first]]
        return numbers, gram[first].view(np.int64), content.view(np.int64), start - own_start + offsets, (end - start).astype(np.int32), np.add.reduceat(moved | new, first).astype(np.int32)


def _list_stretches(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = StretchFinder(length)
        for batch in batches:
            keys = [batch.column(k).to_numpy() for k in (0, 1)]
            for number, *found in finder.find([text or b"" for text in batch.column(2).cast(pa.binary()).to_pylist()]):
                columns = [pa.array(values) for values in (keys[0][number], keys[1][number], *found)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_a", "doc_b", "gram", "content", "at", "size", "places"])

    return run


_PASSAGE = "home bigint, bytes binary, stretches array<struct<gram: bigint, content: bigint, at: bigint, size: int, times: bigint>>"


def _cut_passages(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Joins the stretches of a text that follow each other and have one home, so that their common bytes are sorted once."""
    schema = to_arrow_schema(StructType.fromDDL(_PASSAGE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for row, samples in zip(batch.column(0).field("text").cast(pa.binary()), batch.column(1), strict=True):
                parts: list[tuple] = []
                home, start, end = None, 0, 0
                for sample in sorted(samples.as_py(), key=lambda sample: (sample["home"], sample["at"])):
                    if sample["home"] != home or sample["at"] != end - length + 1:
                        home, start = sample["home"], sample["at"]
                        parts.append((home, start, []))
                    end = sample["at"] + sample["size"]
                    parts[-1][2].append(sample | {"at": sample["at"] - start})
                text = row.as_py()
                rows += [(home, text[start : start + own[-1]["at"] + own[-1]["size"]], own) for home, start, own in parts]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    return run


def repeated_windows(texts: list[bytes], length: int) -> Iterator[np.ndarray]:
    """For each text, which of its bytes begin a string of ``length`` bytes that also begins elsewhere in ``texts``.

    The texts' suffixes are sorted; neighbours that share ``length`` bytes begin with such a string.
    """
    with tempfile.TemporaryDirectory(prefix="suffixes-") as folder:
        sizes = np.array([len(text) for text in texts]) + 1
        starts = np.cumsum(sizes) - sizes
        symbols = on_disk(folder, np.uint16, int(sizes.sum()))
        for text, at in zip(texts, starts.tolist(), strict=True):
            symbols[at : at + len(text)] = np.frombuffer(text, np.uint8)
            symbols[at : at + len(text)] += 1
        repeated = on_disk(folder, bool, len(symbols))
        last = np.zeros(1, np.int64)
        for at, common in sort_suffixes(symbols, length, folder):
            alike = common >= length
            repeated[at[alike]] = True
            repeated[np.concatenate((last, at[:-1]))[alike]] = True
            last = at[-1:]
    for at, size in zip(starts.tolist(), sizes.tolist(), strict=True):
        yield repeated[at : at + size - 1]


def covered(windows: np.ndarray, length: int) -> list[int]:
    """Start and end, in turn, of the runs of bytes that ``windows`` of ``length`` bytes cover."""
    if not len(windows):
        return []
    gaps = np.flatnonzero(np.diff(windows) > length)
    return np.stack((windows[np.append(0, gaps + 1)], windows[np.append(gaps, len(windows) - 1)] + length), axis=1).ravel().tolist()


def _sort_shards(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sorts the passages of a task in shards of about a megabyte.  All passages of one home are in one shard, however large."""

    def spans(shard: list[tuple[bytes, list[dict]]]) -> pa.RecordBatch:
        rows = []
        for repeated, (_, stretches) in zip(repeated_windows([text for text, _ in shard], length), shard, strict=True):
            for own in stretches:
                count = own["size"] - length + 1
                windows = np.arange(count) if own["times"] > 1 else np.flatnonzero(repeated[own["at"] : own["at"] + count])
                if len(windows):
                    rows.append((own["gram"], own["content"], covered(windows, length)))
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int32())), strict=True)], names=["gram", "content", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: list[tuple[bytes, list[dict]]] = []
        held, last = 0, None
        for batch in batches:
            for home, text, stretches in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if held >= _SHARD_BYTES and home != last:
                    yield spans(shard)
                    shard, held = [], 0
                shard.append((text, stretches))
                held, last = held + len(text), home
        if shard:
            yield spans(shard)

    return run


def _remove(rows: list, found: list) -> tuple:
    kept, n_bytes, n_removed, n_spans = [], [], [], []
    for text, spans in zip(rows, found, strict=True):
        data = (text or "").encode()
        edges = np.array(spans or [], np.int64).reshape(-1, 2)
        edges = edges[np.argsort(edges[:, 0], kind="stable")]
        reach = np.maximum.accumulate(edges[:, 1])
        first = np.flatnonzero(np.concatenate(([True], edges[1:, 0] > reach[:-1]))) if len(edges) else np.zeros(0, np.int64)
        begins = edges[first, 0].tolist()
        ends = reach[np.append(first[1:], len(edges))[: len(first)] - 1].tolist()
        kept.append(b"".join(data[a:b] for a, b in zip([0, *ends], [*begins, len(data)], strict=True)))
        n_bytes.append(len(data))
        n_removed.append(len(data) - len(kept[-1]))
        n_spans.append(len(begins))
    return kept, n_bytes, n_removed, n_spans


def drop_repeated_passages(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with what is left of each text without the strings of ``length`` bytes that also start anywhere else.

    Texts count as UTF-8.  Strings do not reach across rows; the other place may be in the same text
    and may overlap, and all copies go, also the first.  Adds ``kept`` (binary, as a cut may fall
    inside a character), ``n_bytes`` (before), ``n_removed`` and ``n_spans``, the number of removed runs.

    Only stretches of text whose gram occurs again are looked at further (see ``StretchFinder``), each
    different one once.  A gram's home is the first text that holds it, in an order by hash; so what
    a group of similar texts shares mostly has one home.  Stretches of one home go to one task, which
    sorts their suffixes on its own disk and returns the repeated spans.  Null and empty texts keep nothing; repeated rows and rows
    with repeated or null ids are texts of their own; very long texts are cut part by part.  Columns
    of ``docs`` named like an added one are replaced.
    """
    ship_package(docs.sparkSession)
    text = F.col(f"`{text_col}`")
    id_text = F.col(f"`{id_col}`").cast("string")
    source = docs.select(F.struct(text.alias("text"), F.struct("*").alias("row")).alias("doc"), F.xxhash64(id_text, text).alias("doc_a"), F.xxhash64(text, id_text).alias("doc_b"))
    stretches = source.select("doc_a", "doc_b", "doc.text").mapInArrow(_list_stretches(length), f"doc_a bigint, doc_b bigint, {_STRETCH}")
    again = stretches.groupBy("gram").agg(F.sum("places").alias("n"), F.min("doc_a").alias("home")).where("n > 1").select("gram", "home")
    found = settle(stretches.join(again, "gram"))

    from_first = [F.min_by(c, "doc_a").alias(c) for c in ("doc_b", "at", "size", "home")]
    samples = found.groupBy("gram", "content").agg(F.min("doc_a").alias("doc_a"), *from_first, F.count("*").alias("times"))
    of_doc = samples.groupBy("doc_a", "doc_b").agg(F.collect_list(F.struct("gram", "content", "at", "size", "times", "home")).alias("samples"))
    passages = source.join(of_doc, ["doc_a", "doc_b"]).select("doc", "samples").mapInArrow(_cut_passages(length), _PASSAGE)
    repeated = passages.repartition("home").sortWithinPartitions("home").mapInArrow(_sort_shards(length), "gram bigint, content bigint, spans array<int>")

    spans = found.join(repeated, ["gram", "content"]).select("doc_a", "doc_b", F.transform("spans", lambda edge: edge + F.col("at")).alias("spans"))
    by_doc = spans.groupBy("doc_a", "doc_b").agg(F.flatten(F.collect_set("spans")).alias("spans"))
    joined = source.join(by_doc, ["doc_a", "doc_b"], "left").select("doc.row.*", F.col("doc.text").alias("_passage_text"), F.col("spans").alias("_passage_spans"))
    cleaned = append_columns(joined, ["_passage_text", "_passage_spans"], "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint", lambda: _remove)
    return cleaned.drop("_passage_text", "_passage_spans")
