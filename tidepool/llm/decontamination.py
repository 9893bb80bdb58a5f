"""Finding benchmark passages in training documents with an Aho-Corasick automaton."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.batches import append_columns

#: Digits, letters and every byte of a non-ASCII character are parts of words, A-Z lower-cased; the rest is blank.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_BLANK = 0x20


def normalise(text: str | None) -> bytes:
    """The words of a text in UTF-8, each with one blank before it, and a blank at the end."""
    return b" ".join([b"", *(text or "").encode().translate(_WORD_BYTES).split(), b""])


def windows(text: str | None, size: int) -> set[str]:
    """Every run of ``size`` consecutive words of an item, or the whole item if it has fewer; as byte strings with a character per byte."""
    words = normalise(text).split()
    runs = {b" ".join([b"", *words[i : i + size], b""]) for i in range(max(1, len(words) - size + 1))} if words else set()
    return {run.decode("latin-1") for run in runs}


@lru_cache(maxsize=2)
def _automaton(patterns: Broadcast) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for pattern, items in patterns.value.items():
        found.add_word(pattern, (pattern.count(" ") - 1, items))
    if len(found):
        found.make_automaton()
    return found


def _word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """First and end character of every word of the original text."""
    data = np.frombuffer(text.encode(), np.uint8)
    inside = np.frombuffer(_WORD_BYTES, np.uint8)[data] != _BLANK
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return characters[edges[::2]], characters[edges[1::2]]


def _scan(patterns: Broadcast) -> Callable[[list, list, list, list], tuple]:
    automaton = _automaton(patterns)

    def step(texts: list, earlier_spans: list, earlier_items: list, _words: list) -> tuple:
        all_spans, all_items, n_words = [], [], []
        for text, spans, items in zip(texts, earlier_spans, earlier_items, strict=True):
            normal = normalise(text)
            n_words.append(normal.count(b" ") - 1)
            found = list(automaton.iter(normal.decode("latin-1"))) if len(automaton) else []
            if found:
                blanks = np.flatnonzero(np.frombuffer(normal, np.uint8) == _BLANK)
                ends = np.searchsorted(blanks, [end for end, _ in found])
                covered = np.zeros(n_words[-1] + 1, np.int64)
                np.add.at(covered, ends - [size for _, (size, _) in found], 1)
                np.add.at(covered, ends, -1)
                hit = np.cumsum(covered)[:-1] > 0
                first, end = _word_spans(text)
                spans = spans + [{"start": int(a), "end": int(b)} for a, b in zip(first[hit], end[hit], strict=True)]
                items = items + [item for _, (_, group) in found for item in group]
            all_spans.append(spans)
            all_items.append(sorted(set(items)))
        return all_spans, all_items, n_words

    return step


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, slice_bytes: int = 32_000_000, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with the words that also stand, in the same run of words, in a benchmark item.

    Texts are compared as words of letters, digits and non-ASCII characters with A-Z lower-cased.
    Every run of ``window`` consecutive item words is looked for (a shorter item as a whole), all at
    once, by one automaton that reads each document a single time.  Adds ``n_words``; ``hit_words``,
    the start and end in characters of the original text of every word inside a found run, in order;
    and ``hit_items``, the ids of the items found, as sorted strings.

    No document is shuffled.  The benchmark's runs are broadcast; a benchmark over ``slice_bytes`` is
    dealt into slices under that size, each with an automaton of its own, and documents pass through
    all of them.  Null texts and texts or items without words match nothing; items with a null id
    are left out, and repeated items count once.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where("item is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(1, math.ceil(total / slice_bytes))
    found = docs.withColumns({"hit_words": F.array().cast("array<struct<start:bigint,end:bigint>>"), "hit_items": F.array().cast("array<string>"), "n_words": F.lit(0).cast("bigint")})
    for part in range(slices):
        patterns: dict[str, set[str]] = defaultdict(set)
        for item, text in items.where(F.pmod(F.xxhash64("item"), F.lit(slices)) == part).toLocalIterator():
            for run in windows(text, window):
                patterns[run].add(item)
        shared = docs.sparkSession.sparkContext.broadcast({run: sorted(group) for run, group in patterns.items()})
        found = append_columns(
            found, [text_col, "hit_words", "hit_items", "n_words"],
            "hit_words array<struct<start:bigint,end:bigint>>, hit_items array<string>, n_words bigint",
            lambda shared=shared: _scan(shared),
        )
    return found.withColumn("hit_words", F.array_sort(F.array_distinct("hit_words"))) if slices > 1 else found
