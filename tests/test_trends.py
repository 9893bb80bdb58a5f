"""Periods of steady rating against all possible cuts."""

from __future__ import annotations

import datetime
import json
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tidepool.plans.trends import product_rating_periods, steady_periods
from tidepool.sources.topic import TOPIC_SCHEMA


def best_of_all_cuts(days, penalty):
    """``days``: a list of ratings for each day."""
    cuts = []
    for n in range(len(days)):
        for inner in combinations(range(1, len(days)), n):
            edges = [0, *inner, len(days)]
            cost = Fraction(penalty) * (n + 1)
            for a, b in zip(edges, edges[1:], strict=False):
                ratings = [rating for day in days[a:b] for rating in day]
                mean = Fraction(sum(ratings), len(ratings))
                cost += sum((rating - mean) ** 2 for rating in ratings)
            cuts.append((cost, n, edges[:-1]))
    return min(cuts)[2]


@pytest.mark.parametrize("seed", range(40))
def test_periods_are_the_best_of_all_cuts(seed):
    own = random.Random(seed)
    days = [[own.choice([1, 3, 5] if seed % 2 else [2, 4]) for _ in range(own.randint(1, 4))] for _ in range(own.randint(1, 10))]
    penalty = own.choice([1, 2, 4, 10])
    found = steady_periods(np.array(list(map(len, days))), np.array(list(map(sum, days))), penalty)
    assert found == best_of_all_cuts(days, penalty)
    mirrored = [[6 - rating for rating in day] for day in days]
    assert found == steady_periods(np.array(list(map(len, mirrored))), np.array(list(map(sum, mirrored))), penalty)


def test_a_product_that_got_worse(spark, scratch):
    """Made-up messages: edits count once, and reviews without rating or date do not count."""
    start = datetime.datetime(2026, 3, 1)
    reviews = [("P", day, 5 if day < 10 else 1) for day in range(20)] + [("Q", 3, 4), ("Q", 3, 4), ("P", None, 3), ("P", 30, 9), (None, 1, 1)]
    rows = []
    for i, (product, day, rating) in enumerate(reviews):
        date = None if day is None else f"{start + datetime.timedelta(days=day):%Y-%m-%d}T00:00:00+00:00"
        for version in (3, rating):
            value = json.dumps({"review_id": f"R{i}", "product_id": product, "star_rating": version, "review_date": date}).encode()
            rows.append((None, value, "reviews", 0, len(rows), start + datetime.timedelta(minutes=len(rows)), 0))
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{scratch}/review_messages.parquet")
    day = lambda n: datetime.date(2026, 3, 1 + n)
    found = sorted(map(tuple, product_rating_periods(spark, scratch).collect()))
    assert found == [("P", 1, day(0), day(9), 10, 5.0), ("P", 2, day(10), day(19), 10, 1.0), ("Q", 1, day(3), day(3), 2, 4.0)]
