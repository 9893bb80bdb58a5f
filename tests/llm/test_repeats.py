"""Repeated passages and the sorted suffixes they are found in, against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from tidepool.llm import repeats, suffixes
from tidepool.llm.queries import repeated_passage_removal
from tidepool.llm.repeats import covered, drop_repeated_passages, repeated_windows
from tidepool.llm.suffixes import sort_suffixes
from tidepool.sources.tables import read_table


def plain_removal(texts, length):
    """Bytes, removed bytes, removed runs and digest of the rest for each text."""
    data = [(text or "").encode() for text in texts]
    counts = Counter(text[i : i + length] for text in data for i in range(len(text) - length + 1))
    rows = []
    for text in data:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, out in zip(text, gone, strict=False) if not out)
        rows.append((len(text), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    return rows


def removal(df):
    return [(row.n_bytes, row.n_removed, row.n_spans, hashlib.sha256(row.kept).hexdigest()) for row in df.collect()]


@pytest.mark.parametrize("seed", range(60))
def test_suffixes_are_sorted_with_their_common_prefixes(seed, scratch, monkeypatch):
    own = random.Random(seed)
    monkeypatch.setattr(suffixes, "_BLOCK", own.choice([4, 64, 1 << 16]))
    monkeypatch.setattr(suffixes, "_STEP", own.choice([4, 64, 1 << 13]))
    cap, kinds = own.choice([2, 5, 200]), own.choice([1, 2, 3, 30])
    parts = [[own.randint(1, kinds) for _ in range(own.randint(1, 40))] for _ in range(4)]
    strings = [own.choice(parts)[own.randint(0, 3) :] + own.choice(parts) for _ in range(own.randint(1, 12))]
    expected, at = {}, 0
    for string in strings:
        expected |= {at + i: string[i : i + cap] for i in range(len(string))}
        at += len(string) + 1
    found = list(sort_suffixes(np.concatenate([[*string, 0] for string in strings]), cap, scratch, held=own.choice([4, 100, 1 << 20])))
    order, common = (np.concatenate(column).tolist() for column in zip(*found, strict=True))
    sorted_ = [expected[i] for i in order]
    assert sorted(order) == sorted(expected) and sorted_ == sorted(sorted_, reverse=True)
    assert common == [0] + [len(os.path.commonprefix([a, b])) for a, b in zip(sorted_, sorted_[1:], strict=False)]
    assert not os.listdir(scratch)


def test_a_text_larger_than_the_queue_memory(scratch):
    own = np.random.default_rng(2)
    words = [own.integers(97, 123, own.integers(2, 9)).astype(np.uint8).tobytes() for _ in range(500)]
    text = b" ".join(own.choice(words, 40_000))
    symbols = np.append(np.frombuffer(text, np.uint8).astype(np.uint16) + 1, 0)
    order = np.concatenate([at for at, _ in sort_suffixes(symbols, 60, scratch, held=3_000)]).tolist()
    heads = [text[i : i + 60] for i in order]
    assert sorted(order) == list(range(len(text))) and heads == sorted(heads, reverse=True)


def test_few_suffixes_are_sorted_without_files():
    text = b"a passage, and again: a passage"
    symbols = np.append(np.frombuffer(text, np.uint8).astype(np.uint16) + 1, 0)
    [(order, common)] = sort_suffixes(symbols, 200, "/no/such/folder")
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:], reverse=True) and common.max() == len(b"a passage")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repeated_passages_like_plain_version(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = read_table(spark, tables, "documents").select("doc_id", "text").collect()
    expected = sorted((str(row.doc_id), *own) for row, own in zip(rows, plain_removal([row.text for row in rows], 200), strict=True))
    found = repeated_passage_removal(spark, tables).collect()
    assert sorted((str(row.doc_id), *row[1:]) for row in found) == expected and sum(row.n_spans for row in found) > 100


def test_repeats_in_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_SHARD_BYTES", 100)
    word = "p\N{LATIN SMALL LETTER A WITH DIAERESIS}ssage "
    texts = [None, "", "short", "x" * 3_000, "ab" * 500, word * 9 + "1", "2 " + word * 9, "same text, long enough to be found", "same text, long enough to be found", "0123456789" * 2 + "-", "only here: " + "".join(map(chr, range(200, 300)))]
    docs = spark.createDataFrame([(None if i % 3 else 7, text, {"k": i}, i, i) for i, text in enumerate(texts)], "doc_id long, text string, `a.b` map<string,int>, kept int, `Order` int")
    found = drop_repeated_passages(docs, length=20)
    assert found.columns == ["doc_id", "text", "a.b", "Order", "kept", "n_bytes", "n_removed", "n_spans"]
    assert removal(found.orderBy("Order")) == plain_removal(texts, 20)
    assert drop_repeated_passages(docs.where("false")).collect() == []


def test_windows_of_single_texts():
    found = [np.flatnonzero(own).tolist() for own in repeated_windows([b"abcdefgh", b"xxabcdeyy", b"", b"fgh"], 4)]
    assert found == [[0, 1], [2, 3], [], []] and covered(np.array([0, 1, 5, 10]), 4) == [0, 9, 10, 14] and covered(np.array([]), 4) == []


def test_very_long_text_is_cut_part_by_part(monkeypatch):
    monkeypatch.setattr(repeats, "_WINDOWS_AT_ONCE", 500)
    own = np.random.default_rng(1)
    passage = own.integers(0, 256, 300).astype(np.uint8).tobytes()
    texts = [own.integers(0, 256, size).astype(np.uint8).tobytes() + passage for size in (10, 3_111)]
    by_gram = {}
    windows = 0
    for number, gram, _, at, size, _ in repeats.StretchFinder(200).find(texts):
        for row in zip(number.tolist(), gram.tolist(), at.tolist(), size.tolist(), strict=True):
            windows += row[3] - 199
            for start in range(row[2], row[2] + row[3] - 199):
                by_gram.setdefault(texts[row[0]][start : start + 200], set()).add(row[1])
    assert windows == sum(len(text) - 199 for text in texts) and all(len(grams) == 1 for grams in by_gram.values())
