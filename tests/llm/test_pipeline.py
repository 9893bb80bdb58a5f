"""The corpus pipeline and each of its stages on small built tables with odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLEAN = ["river", "stone", "garden", "letter", "winter", "music", "bridge", "window", "market", "forest", "paper", "summer"]
RUDE = ["grumph", "blarg", "snerk", "fozzle"]  # made up for the test, as is every text here
SHARED = "this long line stands in many of the documents of the test"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """``documents`` whose ids repeat or are null, ``labels`` and ``benchmark``."""
    own = random.Random(5)
    path = f"file://{tmp_path_factory.mktemp('tables')}"

    def text(words, n):
        return " ".join(own.choices(words, k=n))

    rows = [(i, text(CLEAN, 40) + (f" {text(RUDE, 12)}" if i % 3 == 0 else "")) for i in range(240)]
    labels = [(i, 1, int(i % 3 == 0)) for i in range(240)]
    rows += [(1_000 + i, f"{text(CLEAN, 30)}\n{SHARED}") for i in range(6)]
    copy = text(CLEAN, 50)
    rows += [(2_001, copy), (2_001, copy), (2_002, copy.upper()), (None, copy), (None, "all alone " * 9), (None, "all alone " * 9)]
    question = text(CLEAN, 15)
    rows += [(3_000, f"{text(CLEAN, 20)} {question} {text(CLEAN, 20)}"), (4_000, None), (4_001, ""), (4_002, text(CLEAN, 60_000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", F.lit("en").alias("lang"), F.char_length("text").cast("bigint").alias("n_chars"), F.create_map(F.lit("k"), F.lit(1)).alias("a.b"), F.lit(7).alias("Predicted"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return sorted(row.doc_id if row.doc_id is not None else -1 for row in df.select("doc_id").collect())


def test_each_stage_keeps_whole_rows_and_drops_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every = ids(docs)

    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    rude = {i for i in range(0, 240, 3)}
    assert clean.columns == docs.columns and len(rude & set(ids(clean))) <= 2 and len(set(every) - rude - set(ids(clean))) <= 3

    lines = corpus_pipeline.drop_repeated_lines(spark, docs, folder)
    assert lines.schema == docs.schema and ids(lines) == every
    assert ids(lines.where(F.col("text").contains(SHARED))) == [1_005] and lines.where("n_chars <> char_length(text)").isEmpty()

    single = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    found = ids(single)
    assert single.columns == docs.columns and found.count(2_001) == 1 and 2_002 not in found and found.count(-1) == 1
    assert 4_000 in found and 4_001 not in found and set(range(240)) <= set(found)

    assert sorted(set(every) - set(ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)))) == [3_000]

    packed = corpus_pipeline.pack(spark, docs, folder)
    assert set(ids(packed)) == set(every) and packed.agg(F.max("length")).first()[0] == 1_024


def test_stages_follow_each_other(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    found = {piece.doc_id for piece in pieces}
    assert {1_000, 2_001, 4_002} <= found and not {2_002, 3_000, 4_001} & found
    tokens = np.sum([piece.length for piece in pieces if piece.doc_id == 4_002])
    assert {piece.doc_tokens for piece in pieces if piece.doc_id == 4_002} == {tokens} and tokens > 50_000


def test_stages_take_empty_tables(spark, folder):
    empty = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).collect() == []
