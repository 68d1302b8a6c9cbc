"""Months in which the demand for an area moved to a new level.

Rows are counted per month by Spark. What remains of a series is one number a
month, and each series is split into runs of steady demand by dynamic
programming, one series at a time and many side by side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazas.functions.text import month_of

# Costs this close, relative to the least, count as equal.
TIE = 1e-9
RUNS = "country string, area string, run int, from_month date, to_month date, level double, change double"


def split_runs(counts: list[int], penalty: float = 4.0) -> list[int]:
    """Start of every run in the split of least cost.

    The cost is the squared distance of all numbers to their run's mean, plus
    for every break ``penalty`` times ln(n) times the variance that differences
    between neighbours show. Of equal splits the one with fewer runs wins, then
    the one that breaks earlier.
    """
    n = len(counts)
    x = np.array(counts, np.float64)
    price = penalty * np.log(n) * ((np.diff(x) ** 2).mean() / 2 if n > 1 else 0.0)
    sums, squares = np.concatenate([[0], x.cumsum()]), np.concatenate([[0], (x * x).cumsum()])
    start, end = np.arange(n)[:, None], np.arange(1, n + 1)
    size = np.maximum(end - start, 1)
    # Whole numbers up to the division, so a flat run costs exactly nothing. cost[s, e]: run of months s to e, both included.
    cost = np.where(end > start, (size * (squares[end] - squares[start]) - (sums[end] - sums[start]) ** 2) / size, np.inf)
    least = np.zeros(n + 1)
    for s in range(n - 1, -1, -1):
        least[s] = (cost[s, s:] + np.where(np.arange(s + 1, n + 1) < n, price, 0.0) + least[s + 1 :]).min()
    limit = least[0] * (1 + TIE)
    # rest[r][s]: least squared distance of the months from s on in r + 1 runs.
    rest = [np.append(cost[:, -1], np.inf)]
    while rest[-1][0] + price * (len(rest) - 1) > limit and len(rest) < n:
        rest.append(np.append((cost + rest[-1][1:]).min(axis=1), np.inf))
    starts, spent = [0], price * (len(rest) - 1)
    for after in reversed(rest[:-1]):
        s = starts[-1]
        e = int(np.flatnonzero(spent + cost[s] + after[1:] <= max(limit, (spent + cost[s] + after[1:]).min()))[0])
        spent += cost[s, e]
        starts.append(e + 1)
    return starts


def _runs(series: pd.DataFrame) -> pd.DataFrame:
    """Runs of one series; rows are its months with vacancies, and ``last`` is the latest month of all."""
    own = series.set_index(pd.PeriodIndex(series["month"].astype(str), freq="M"))["rows"]
    months = pd.period_range(own.index.min(), pd.Period(str(series["last"].iloc[0]), "M"), freq="M")
    counts = own.reindex(months, fill_value=0).tolist()
    starts = split_runs(counts)
    ends = [*starts[1:], len(counts)]
    levels = [sum(counts[a:b]) / (b - a) for a, b in zip(starts, ends, strict=True)]
    return pd.DataFrame({
        "country": series["country"].iloc[0],
        "area": series["area"].iloc[0],
        "run": range(1, len(starts) + 1),
        "from_month": [months[a].start_time.date() for a in starts],
        "to_month": [months[b - 1].start_time.date() for b in ends],
        "level": levels,
        "change": [None, *(b - a for a, b in zip(levels, levels[1:], strict=False))],
    }).astype({"change": "float64"})


def demand_breaks(raw: DataFrame) -> DataFrame:
    """Runs of steady monthly demand of every country and area, with the change at each break."""
    monthly = raw.where("posted_at IS NOT NULL").groupBy("country", "area", month_of(F.col("posted_at")).alias("month")).agg(F.count("*").alias("rows"))
    last = monthly.agg(F.max("month").alias("last"))  # one row
    series = monthly.where("country IS NOT NULL AND area IS NOT NULL").crossJoin(F.broadcast(last))
    return series.groupBy("country", "area").applyInPandas(_runs, RUNS)
