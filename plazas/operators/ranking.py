"""Top-k with ties and ordered numbering, shared by every ranked report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def check_k(k: int) -> int:
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
    return k


def top_k_with_ties(df: DataFrame, measure: str, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Keep rows whose rank within ``by`` is at most ``k``; ties are all kept.

    rank is 1 plus the number of rows of the same group with a strictly larger
    ``measure``. Spark plans ``rank() <= k`` with a partial per-partition group
    limit before the shuffle, so a huge group does not send every row to one task.
    """
    check_k(k)
    window = Window.partitionBy(*by).orderBy(F.col(measure).desc())
    return (
        df.withColumn("rank", F.rank().over(window).cast("int"))
        .filter(F.col("rank") <= k)
    )


def number_in_order(df: DataFrame, value: str, by: Sequence[str], name: str = "position") -> DataFrame:
    """Number the values of each ``by`` group from 1 in ascending code-point order."""
    window = Window.partitionBy(*by).orderBy(F.col(value).asc_nulls_last())
    return df.withColumn(name, F.row_number().over(window).cast("int"))
