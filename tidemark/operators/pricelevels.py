"""Periods of steady price levels per district."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.logtime import utc_month_start

PENALTY = 5.0


def cheapest_periods(weights: list[float], values: list[float], penalty: float) -> list[tuple[int, int, float]]:
    """First, last (exclusive) and mean of the periods with the least squared error plus ``penalty`` for each.

    Works through the values in order.  A start that is already dearer than the best division up to here can't win
    later, since cutting a period never raises its error; such starts are dropped.
    """
    middle = sum(w * v for w, v in zip(weights, values)) / sum(weights)
    total, first, second = [0.0], [0.0], [0.0]
    for w, v in zip(weights, values):
        v -= middle  # keeps the sums of squares small
        total.append(total[-1] + w)
        first.append(first[-1] + w * v)
        second.append(second[-1] + w * v * v)

    def error(a: int, b: int) -> float:
        return second[b] - second[a] - (first[b] - first[a]) ** 2 / (total[b] - total[a])

    cost, previous, starts = [0.0], [0], [0]
    for end in range(1, len(values) + 1):
        so_far = {a: cost[a] + error(a, end) for a in starts}
        best = min(starts, key=so_far.__getitem__)
        cost.append(so_far[best] + penalty)
        previous.append(best)
        starts = [*(a for a in starts if so_far[a] <= cost[end]), end]
    periods, end = [], len(values)
    while end:
        start = previous[end]
        periods.append((start, end, middle + (first[end] - first[start]) / (total[end] - total[start])))
        end = start
    return periods[::-1]


def level_periods(current: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """``district, first_month, last_month, sales, level``: periods between the shifts of a district's prices.

    Each month counts with the logarithm of its median price, weighted by its sales.  A further period must
    lower the weighted squared error by more than ``penalty``.  Months are summed up first, so a district
    brings one row per month to the search.
    """
    def search(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month")
        found = cheapest_periods(months.sales.tolist(), [math.log(m) for m in months.median_price], penalty)
        rows = [(months.district.iloc[0], months.month.iloc[a], months.month.iloc[b - 1], months.sales.iloc[a:b].sum(), math.exp(c)) for a, b, c in found]
        return pd.DataFrame(rows, columns=["district", "first_month", "last_month", "sales", "level"])

    months = current.where("price > 0").groupBy("district", utc_month_start("date_of_transfer").alias("month")).agg(
        F.count("*").alias("sales"), F.median("price").alias("median_price"))
    return months.groupBy("district").applyInPandas(search, "district string, first_month date, last_month date, sales long, level double")
