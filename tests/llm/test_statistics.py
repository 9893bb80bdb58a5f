"""Operators built on statistics of a whole table, against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import resampling
from tidepool.llm.queries import benchmark_like_documents, whitened_embeddings
from tidepool.llm.resampling import FeatureHasher, resample_towards
from tidepool.llm.whitening import exact_square_sums, identity_error, learn_whitening, quantise, whiten
from tidepool.sources.tables import read_table

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_draw(docs, target, max_words=1, buckets=10_000, percent=10, min_words=20):
    """``docs``: pairs of id and text.  Returns id, features, weight, score and rank of each, sorted."""

    def features(text):
        words = plain_words(text)
        return [zlib.crc32(" ".join(words[i : i + size]).encode()) % buckets for size in range(1, max_words + 1) for i in range(len(words) - size + 1)]

    own = [features(text) for _, text in docs]
    source, wanted = Counter(b for found in own for b in found), Counter(b for text in target for b in features(text))
    s_all, t_all = source.total(), wanted.total()
    rows = []
    for (doc, text), found in zip(docs, own, strict=True):
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((source[b] + 1) * (t_all + buckets)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        rows.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(plain_words(text)) >= min_words])
    able = sorted((row for row in rows if row[5]), key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(row[:5]) for row in rows), key=str)


def test_drawn_documents_like_plain_version(spark, tables):
    docs = [(row.doc_id, row.text) for row in read_table(spark, tables, "documents").collect()]
    expected = plain_draw(docs, [row.text for row in read_table(spark, tables, "benchmark").collect()])
    found = sorted(map(tuple, benchmark_like_documents(spark, tables).collect()), key=str)
    assert found == expected and max(row[4] or 0 for row in found) > 5


def test_runs_of_words_and_odd_rows(spark):
    rows = [(i, f"Alpha beta-{i} \N{LATIN CAPITAL LETTER E WITH ACUTE}t\N{LATIN SMALL LETTER E WITH ACUTE} " * 9, "x") for i in range(30)] + [(3, "alpha " * 30, "y")] * 2 + [(40, None, "z"), (41, "", "z"), (42, "?!", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    target = spark.createDataFrame([("alpha beta",), (None,)], "text string")
    found = resample_towards(docs, target, percent=50, max_words=3, buckets=70_000).collect()
    assert sorted(map(tuple, found), key=str) == plain_draw([row[:2] for row in rows], ["alpha beta"], 3, 70_000, 50)
    with_null = resample_towards(docs.limit(3).withColumn("doc_id", F.lit(None).cast("bigint")), target, percent=100).collect()
    assert sorted(row.rank for row in with_null) == [1, 2, 3]


def test_drawing_from_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample_towards(empty, empty).collect() == []
    assert resample_towards(spark.createDataFrame([(1, "a " * 20)], "doc_id long, text string"), empty).first()["rank"] is None


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(resampling, "_CHARACTERS_AT_ONCE", 10)
    text = "some words, " * 50 + "w" * 45 + " End"
    n_words, packed = FeatureHasher(2, 10_000).hash(text)
    words = plain_words(text)
    assert n_words == len(words) == 102
    assert np.frombuffer(packed, np.uint16).tolist() == [zlib.crc32(" ".join(words[i : i + size]).encode()) % 10_000 for size in (1, 2) for i in range(len(words) - size + 1)]


def test_square_sums_are_exact():
    values = np.random.default_rng(3).integers(-(2**61), 2**61, (500, 3))
    values[0] = 2**62, -(2**62), 0
    assert exact_square_sums(values) == [sum(int(v) ** 2 for v in column) for column in values.T]


def test_whitened_embeddings_like_plain_version(spark, tables):
    vectors = {row.vec_id: row.embedding for row in read_table(spark, tables, "embeddings").collect()}
    x = {i: tuple(math.floor(256 * c) for c in v) for i, v in vectors.items() if v is not None and None not in v and np.isfinite(v).all()}
    fitted = sorted(set(x.values()))
    n, sums = len(fitted), np.array(fitted).sum(axis=0)
    centred = np.array(fitted) - sums / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    rows = whitened_embeddings(spark, tables).collect()
    assert {(row.vec_id, row.component) for row in rows} == {(i, c) for i in x for c in (1, 2, 3, 4)}
    signs = {}
    for row in rows:
        expected = (np.array(x[row.vec_id]) - sums / n) @ components[:, -row.component] / np.sqrt(values[-row.component])
        sign = signs.setdefault(row.component, 1 if row.whitened * expected > 0 else -1)
        assert row.whitened == pytest.approx(sign * expected, abs=1e-7) and row.explained == pytest.approx(values[-row.component] / values.sum(), rel=1e-9)
        assert row.n == n and row.deviation == sum((n * a - int(b)) ** 2 for a, b in zip(x[row.vec_id], sums, strict=True)) and row.identity_error < 1e-9


def test_whitening_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0, 0.0], 1), (2, [3.0, -2.0, 0.0], 1), (2, [3.0, -2.0, 0.0], 1), (3, None, 1), (4, [], 1), (5, [1.0, None, 2.0], 1), (6, [nan, 1.0, 1.0], 1), (7, [1.0, -inf, 1.0], 1), (8, [5.0], 1)]
    points = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened int")
    model, fitted = learn_whitening(points, components=2, scale=1)
    assert model.n == 2 and model.sums == (4, 0, 0) and model.explained.tolist() == pytest.approx([1, 0]) and identity_error(fitted, model) < 1e-12
    made = {row.vec_id: row for row in whiten(quantise(points, 1, "embedding").select("vec_id", "x"), model).collect()}
    assert set(made) == {1, 2} and abs(made[1].whitened[0]) == pytest.approx(1) and made[1].whitened[1] is None and made[1].deviation == Fraction(20)
    empty, fitted = learn_whitening(points.where("false"))
    assert empty.n == 0 and identity_error(fitted, empty) == 0 and whiten(fitted, empty).collect() == []
