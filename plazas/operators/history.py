"""The versions a vacancy went through, from all its deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plazas.functions.text import plain_number
from plazas.operators.conform import SALARY_TYPE


def vacancy_history(raw: DataFrame, key: str = "vacancy_id", time: str = "fetched_at", delivery: str = "batch") -> DataFrame:
    """One row per version of every vacancy, with the time it held and the columns that changed.

    Successive deliveries with equal content are one version, and content that
    returns after another starts a new one. Of deliveries fetched at the same
    time the least row counts, compared column by column with null first.
    """
    others = [c for c in raw.columns if c not in (key, time)]
    content = [c for c in others if c != delivery]
    rows = raw.groupBy(key, time).agg(F.min(F.struct(*others)).alias("row")).select(key, time, *(F.col("row")[c].alias(c) for c in content))
    in_order = Window.partitionBy(key).orderBy(time)
    changed = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.lag(c).over(in_order)), F.lit(c)) for c in content)))
    first = F.row_number().over(in_order) == 1
    none = F.array().cast("array<string>")
    starts = rows.withColumns({"changed": F.when(first, none).otherwise(changed), "first": first}).where(F.col("first") | (F.size("changed") > 0))
    return starts.select(
        key,
        F.row_number().over(in_order).cast("int").alias("version"),
        F.col(time).alias("valid_from"),
        F.lead(time).over(in_order).alias("valid_to"),
        "changed",
        *content,
    )


def feed_changes(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Every typed feed message beside the delivered version that was valid when it was fetched.

    ``history`` has the versions of :func:`vacancy_history`. They do not overlap, so a
    message meets at most one; it keeps nulls if there was none at that time.
    """

    def middle(lo: Column, hi: Column) -> Column:
        return (lo + hi) / 2

    versions = history.select(
        F.col("vacancy_id").alias("of"), "version", "valid_from", "valid_to",
        middle(plain_number(F.col("salary_lo"), SALARY_TYPE), plain_number(F.col("salary_hi"), SALARY_TYPE)).alias("delivered"),
    )
    valid = (F.col("valid_from") <= F.col("fetched_at")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("fetched_at")))
    own = messages.select("record_id", "vacancy_id", "fetched_at", middle(F.col("salary_lo"), F.col("salary_hi")).alias("fed"))
    return own.join(versions, (F.col("vacancy_id") == F.col("of")) & valid, "left").select(
        "record_id", "vacancy_id", "fetched_at", "version", "valid_from",
        F.col("fed").cast("double").alias("feed_salary"),
        F.col("delivered").cast("double").alias("delivered_salary"),
        (F.col("fed") - F.col("delivered")).cast("double").alias("salary_change"),
    )
