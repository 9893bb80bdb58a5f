"""How ratings change over time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.reviews import utc_day, valid_rating
from tidepool.operators.records import explode_records
from tidepool.operators.udfs import apply_records_udf
from tidepool.plans.reviews import current
from tidepool.session import ship_package

_SAME_COST = 1e-9


def steady_periods(counts: np.ndarray, sums: np.ndarray, penalty: float) -> list[int]:
    """Where to begin periods, given the number and sum of values at each point of time.

    The cut has the least sum of squared distances from the period means plus ``penalty`` for each
    period; at equal cost it has fewer periods, then the earlier start where two cuts differ first.
    Worked out from the last point back to the first: the best cut from a point on is the best choice
    of the next start, followed by the best cut from there.
    """
    points = len(counts)
    n, total = (np.concatenate(([0], np.cumsum(values, dtype=float))) for values in (counts, sums))
    cost, periods, following = np.zeros(points + 1), np.zeros(points + 1, int), np.zeros(points + 1, int)
    for start in range(points - 1, -1, -1):
        ends = slice(start + 1, points + 1)
        # The squares of the values themselves are the same in every cut, so they are left out.
        found = cost[ends] + penalty - (total[ends] - total[start]) ** 2 / (n[ends] - n[start])
        best = np.flatnonzero(found <= found.min() + _SAME_COST)
        chosen = best[periods[ends][best].argmin()]
        cost[start], periods[start], following[start] = found[chosen], periods[ends][chosen] + 1, start + 1 + chosen
    starts = [0]
    while following[starts[-1]] < points:
        starts.append(int(following[starts[-1]]))
    return starts


def product_rating_periods(spark: SparkSession, tables_dir: str, penalty: float = 10.0) -> DataFrame:
    """Each product's history cut into periods of steady rating, to see when its ratings changed for good.

    Current reviews with a product, a date and a rating from 1 to 5 count, by UTC day; a higher
    ``penalty`` gives fewer periods.  Reviews are summed up by product and day before a product's days
    meet in one task, so a much reviewed product brings as many rows as it has days.
    """
    ship_package(spark)
    reviews = current(spark, tables_dir, "product_id", "star_rating", "review_date")
    rated = reviews.select("product_id", utc_day("review_date").alias("day"), valid_rating().alias("rating")).dropna()
    daily = rated.groupBy("product_id", "day").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    histories = daily.groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct("day", "n", "total"))).alias("days"))

    def cut(products: pd.Series) -> pd.Series:
        found = []
        for days in products:
            counts, sums = (np.array([day[name] for day in days]) for name in ("n", "total"))
            edges = [*steady_periods(counts, sums, penalty), len(days)]
            found.append([
                {"period": i + 1, "first_day": days[a]["day"], "last_day": days[b - 1]["day"], "n_reviews": int(counts[a:b].sum()), "avg_rating": float(sums[a:b].sum() / counts[a:b].sum())}
                for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
            ])
        return pd.Series(found, dtype=object)

    record = T.StructType.fromDDL("period int, first_day date, last_day date, n_reviews bigint, avg_rating double")
    return explode_records(apply_records_udf(spark, histories, "days", cut, record, "tidepool_steady_periods", "periods"), "periods", keys=["product_id"])
