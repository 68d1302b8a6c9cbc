"""Skill pairs requested together more often than chance explains."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from plazas.session import cut_lineage


def _log_choose(n: int, k: int) -> float:
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)


def chance_of_at_least(together: int, n_a: int, n_b: int, total: int) -> float:
    """One-sided p-value of Fisher's exact test for ``together`` joint baskets.

    Adds up the shorter side of the distribution, from the term next to
    ``together`` outwards, until further terms no longer count.
    """
    low, high = max(0, n_a + n_b - total), min(n_a, n_b)
    if together <= low:
        return 1.0
    upper = together > n_a * n_b / total
    k = together if upper else together - 1
    term = math.exp(_log_choose(n_a, k) + _log_choose(total - n_a, n_b - k) - _log_choose(total, n_b))
    tail = 0.0
    while term > tail * 1e-17 and low <= k <= high:
        tail += term
        if upper:
            term *= (n_a - k) * (n_b - k) / ((k + 1) * (total - n_a - n_b + k + 1))
            k += 1
        else:
            term *= k * (total - n_a - n_b + k) / ((n_a - k + 1) * (n_b - k + 1))
            k -= 1
    return min(1.0, tail if upper else 1.0 - tail)


@F.pandas_udf(DoubleType())
def fisher_p(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for columns in batches:
        yield pd.Series([chance_of_at_least(*map(int, row)) for row in zip(*columns, strict=True)], dtype="float64")


def significant_pairs(baskets: DataFrame, by: list[str], false_discovery_rate: float = 0.05) -> DataFrame:
    """Every pair of items that occurs, its expected count, and whether it is significant in its group.

    ``baskets`` has the columns ``by`` and ``items``, a sorted array of distinct
    texts. Significance follows Benjamini and Hochberg over all pairs of a group.
    """
    baskets = cut_lineage(baskets.where(F.size("items") > 0).groupBy(*by, "items").agg(F.count("*").alias("w")))
    totals = baskets.groupBy(*by).agg(F.sum("w").alias("total"))
    singles = baskets.select(*by, "w", F.explode("items").alias("item")).groupBy(*by, "item").agg(F.sum("w").alias("n"))
    first = baskets.select(*by, "w", "items", F.posexplode("items").alias("at", "skill_a"))
    rest = F.explode(F.slice("items", F.col("at") + 2, F.size("items")))
    pairs = first.select(*by, "w", "skill_a", rest.alias("skill_b")).groupBy(*by, "skill_a", "skill_b").agg(F.sum("w").alias("together"))
    counted = (
        pairs.join(singles.withColumnsRenamed({"item": "skill_a", "n": "n_a"}), [*by, "skill_a"])
        .join(singles.withColumnsRenamed({"item": "skill_b", "n": "n_b"}), [*by, "skill_b"])
        .join(totals, by)
    )
    # The smaller count first, so equal tables give equal p-values.
    p = fisher_p("together", F.least("n_a", "n_b"), F.greatest("n_a", "n_b"), "total")
    tested = cut_lineage(counted.withColumn("p", p))
    # Ranks are cumulative counts over distinct p-values, far fewer than the pairs.
    values = tested.groupBy(*by, "p").agg(F.count("*").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy(*by).orderBy("p"))
    tests = F.sum("n").over(Window.partitionBy(*by))
    accepted = values.select(*by, "p", up_to.alias("rank"), tests.alias("tests")).where(F.col("p") <= F.col("rank") / F.col("tests") * false_discovery_rate)
    bounds = accepted.groupBy(*by).agg(F.max("p").alias("bound"))
    return tested.join(bounds, by, "left").select(
        *by,
        "skill_a",
        "skill_b",
        "together",
        (F.col("n_a") * F.col("n_b") / F.col("total")).alias("expected"),
        F.coalesce(F.col("p") <= F.col("bound"), F.lit(False)).alias("significant"),
    )
