"""Approximate reports checked against exact answers computed by DuckDB, within their stated bounds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import duckdb_rows
from tidepool.plans import approx, model
from tidepool.plans.reviews_sql import CURRENT_REVIEWS_SQL, PARSED_REVIEWS_SQL, words_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_reviewers_within_five_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    exact = dict(duckdb_rows(tables, f"SELECT product_category, count(DISTINCT customer_id) FROM ({PARSED_REVIEWS_SQL}) WHERE customer_id IS NOT NULL GROUP BY 1"))
    got = {r[0]: r[1] for r in approx.approx_distinct_reviewers_by_category(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_words_bounds(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    counts = dict(duckdb_rows(tables, f"SELECT word, count(*) FROM ({words_sql(f'({PARSED_REVIEWS_SQL})', 'review_body')}) WHERE word <> '' GROUP BY 1"))
    total = sum(counts.values())
    got = {r["word"]: r["approx_n"] for r in approx.approx_top_words(spark, tables).collect()}
    assert len(got) <= 100
    for w, n in counts.items():
        if n > total / 100:
            assert w in got
    for w, est in got.items():
        assert abs(est - counts[w]) <= total / 1000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_length_quantiles_within_rank_error(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    lengths = {}
    for cat, n in duckdb_rows(tables, f"SELECT product_category, length(review_body) FROM ({CURRENT_REVIEWS_SQL}) WHERE review_body IS NOT NULL"):
        lengths.setdefault(cat, []).append(n)
    got = {r[0]: r for r in approx.approx_body_length_quantiles(spark, tables).collect()}
    assert set(got) == set(lengths)
    for cat, values in lengths.items():
        values.sort()
        m = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = values[max(0, int((q - 0.01) * m) - 1)]
            hi = values[min(m - 1, int((q + 0.01) * m))]
            assert lo <= got[cat][col] <= hi, (cat, col, lo, got[cat][col], hi)


def test_rating_model_stays_near_constant_guess(spark, sf001):
    preds = model.rating_from_text_model(spark, sf001).cache()
    per = {r["star_rating"]: (r["n"], r["n_right"]) for r in model.held_out_accuracy(preds).collect()}
    n = sum(v[0] for v in per.values())
    right = sum(v[1] for v in per.values())
    majority = max(v[0] for v in per.values())
    assert n > 0 and preds.where(~F.col("predicted_rating").between(1, 5)).count() == 0
    assert right / n >= majority / n - 0.03


def test_rating_pipeline_learns_separable_text(spark):
    import random

    from pyspark.sql import types as T

    # Made-up reviews whose words give their rating away.
    rng = random.Random(7)
    cue = {1: "awful", 2: "poor", 3: "okay", 4: "good", 5: "superb"}
    rows = []
    for i in range(600):
        r = rng.randint(1, 5)
        words = [cue[r], cue[r]] + [rng.choice(["lo", "pel", "ravu", "an"]) for _ in range(5)]
        rows.append((f"R{i}", words, float(r - 1), i % 5 == 0))
    schema = T.StructType([T.StructField("review_id", T.StringType()), T.StructField("words", T.ArrayType(T.StringType())),
                           T.StructField("label", T.DoubleType()), T.StructField("held_out", T.BooleanType())])
    data = spark.createDataFrame(rows, schema)
    fitted = model.rating_pipeline(reg=0.01).fit(data.where(~F.col("held_out")))
    scored = fitted.transform(data.where(F.col("held_out")))
    acc = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc > 0.9
