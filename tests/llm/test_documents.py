"""Operators that remove lines, passages and near duplicates, against plain versions over small built rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.decontamination import find_benchmark_passages
from tidepool.llm.line_dedup import drop_shared_lines
from tidepool.llm.queries import benchmark_passages, near_duplicate_groups, rank_file, shared_line_removal
from tidepool.llm.scoring import score_texts
from tidepool.llm.simhash import GrayIndex, group_near_duplicates
from tidepool.sources.tables import read_table

WHITE = " \t\n\v\f\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
LONG = "a line that is long enough to be compared with others"


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def texts_of(spark, tables):
    return {row.doc_id: row.text or "" for row in read_table(spark, tables, "documents").collect()}


def test_shared_lines_like_plain_version(spark, tables):
    texts = texts_of(spark, tables)
    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in text.split("\n"):
            holders[line.strip(WHITE).translate(LOWER)].add(doc)
    expected = {}
    for doc, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if len(key := line.strip(WHITE).translate(LOWER)) < 40 or len(holders[key]) < 5 or max(holders[key]) == doc]
        expected[doc] = len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()
    assert {row[0]: tuple(row[1:]) for row in shared_line_removal(spark, tables).collect()} == expected


def test_shared_lines_of_odd_rows(spark):
    rows = [(i, f"  {LONG.upper()}\t\nown {i}", i) for i in range(5)] + [(None, LONG, 0), (7, None, 0), (8, "", 0), (9, "É" * 39 + "\n" + LONG[:39], 0)]
    cleaned = {row.doc_id: row for row in drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines long")).collect()}
    assert [cleaned[i].text for i in range(4)] == [f"own {i}" for i in range(4)] and cleaned[4].n_dropped == 0
    assert cleaned[None].text == LONG and cleaned[7].text is None and cleaned[7].n_lines == 1 and cleaned[8].text == "" and cleaned[9].n_dropped == 0
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_passages(text, items):
    words, hit, found = plain_words(text), set(), set()
    places = defaultdict(list)
    for size in {min(10, len(plain_words(item))) for item in items.values()} - {0}:
        for i in range(len(words) - size + 1):
            places[tuple(words[i : i + size])].append(i)
    for item, content in items.items():
        own = plain_words(content)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for place in places.get(tuple(own[i : i + size]), ()):
                hit.update(range(place, place + size))
                found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_benchmark_passages_like_plain_version(spark, tables):
    items = {row.item_id: row.text for row in read_table(spark, tables, "benchmark").collect()}
    expected = {doc: plain_passages(text, items) for doc, text in texts_of(spark, tables).items()}
    assert any(row[4] for row in expected.values())
    assert {row[0]: tuple(row[1:]) for row in benchmark_passages(spark, tables).collect()} == expected


@pytest.mark.parametrize("slice_bytes", [1_000_000, 40])
def test_passages_point_into_the_original_text(spark, slice_bytes):
    words = [f"wörd{i}" for i in range(12)]
    docs = spark.createDataFrame([(1, "Éa – " + ", ".join(words).upper().replace("Ö", "ö") + "! end", 5), (2, None, 5), (3, "?!", 5), (4, "so short", 5)], "doc_id long, text string, n_words long")
    items = spark.createDataFrame([(1, " ".join(words)), (1, " ".join(words)), (2, "So SHORT."), (3, None), (4, "..."), (None, "end")], "item_id long, text string")
    found = {row.doc_id: row for row in find_benchmark_passages(docs, items, slice_bytes=slice_bytes).collect()}
    assert [found[1].text[start:end].lower() for start, end in found[1].hit_words] == words and found[1].hit_items == ["1"]
    assert found[4].hit_items == ["2"] and not found[2].hit_words and not found[3].hit_words and found[2].n_words == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(links, nodes):
    label = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_duplicates_like_plain_version(spark, tables):
    prints = {doc: plain_fingerprint(text) for doc, text in texts_of(spark, tables).items()}
    docs = sorted(prints)
    links = [(a, b) for i, a in enumerate(docs) for b in docs[i + 1 :] if (prints[a] ^ prints[b]).bit_count() <= 2]
    label = plain_components(links, docs)
    assert links
    assert {row[0]: tuple(row[1:]) for row in near_duplicate_groups(spark, tables).collect()} == {doc: (f"{prints[doc]:016x}", label[doc]) for doc in docs}


@pytest.mark.parametrize("size", [1, 16, 17, 3000])
def test_gray_index_finds_all_near_codes(size):
    random_ = np.random.default_rng(size)
    centres = random_.integers(0, 2**63, 40, dtype=np.uint64)
    codes = random_.choice(centres, size) ^ (np.uint64(1) << random_.integers(0, 64, size, dtype=np.uint64))
    query, found = GrayIndex(codes).search(codes, 2)
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= 2
    assert sorted(zip(query, found, strict=True)) == list(zip(*np.nonzero(near), strict=True))


def test_near_duplicates_of_odd_rows(spark):
    rows = [(5, None), (3, " \t"), (None, "a b c"), (9, "a b c"), (9, "A B c"), (1, "quite another text")]
    found = sorted(group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("x"))).collect(), key=str)
    assert sorted((row.doc_id or 0, row.component_id) for row in found) == [(0, 9), (1, 1), (3, 3), (5, 3), (9, 9), (9, 9)]
    assert group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    random.seed(4)
    chain = [(i, i + 1) for i in range(1, 60)]
    links = chain + [(200, i) for i in range(201, 260)] + [(7, 7), (2, 1)]
    random.shuffle(links)
    found = dict(connected_components(spark.createDataFrame(links, "u long, v long")).collect())
    assert found == {i: 1 for i in range(2, 61)} | {i: 200 for i in range(201, 260)}


def test_columns_of_any_name_and_type_pass_through(spark):
    rows = [(i, f"{LONG}\nown words {i}", {"k": i}, i, -i) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` map<string,int>, N_LINES int, other int")
    cleaned = drop_shared_lines(docs)
    assert cleaned.columns == ["doc_id", "text", "a.b", "other", "n_lines", "n_dropped"]
    assert [(row.text, row["a.b"], row.other) for row in cleaned.orderBy("other").collect()] == [(f"{LONG}\nown words 5" if i == 5 else f"own words {i}", {"k": i}, -i) for i in range(5, -1, -1)]
    twice = docs.toDF("doc_id", "text", "a.b", "Other", "other")
    scored = score_texts(twice, F.col("doc_id") < 4, rank_file())
    assert scored.columns == [*twice.columns, "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    assert sorted(row["a.b"]["k"] for row in scored.collect()) == list(range(6))
    assert score_texts(docs.where("false"), F.lit(True), rank_file()).collect() == []
