"""Delivery quality: repeated rows, latest versions, late rows and unparsable values."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plazas.functions.text import PLAIN_DECIMAL


def zone_free_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without zone, from its calendar fields.

    Day number, hour, minute and seconds of a zone-free timestamp involve no
    time zone, so the value (and any order built on it) is the same in every
    session, daylight-saving gaps included.
    """
    days = F.datediff(ts.cast("date"), F.lit(datetime.date(1970, 1, 1)))
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        days.cast("long") * 86_400_000_000
        + F.hour(ts).cast("long") * 3_600_000_000
        + F.minute(ts).cast("long") * 60_000_000
        + (seconds * 1_000_000).cast("long")
    )


def latest_versions(raw: DataFrame, key: str = "vacancy_id", version: str = "fetched_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, with ``copies``.

    Among distinct rows tied on ``version`` the least row wins, comparing
    columns in table order with null first and strings by code point. The
    choice is a ``min`` over a struct whose first field is the negated version,
    so it runs as one aggregation with map-side combining.
    """
    others = [c for c in raw.columns if c != key]
    order_key = F.struct(
        (-zone_free_micros(F.col(version))).alias("_newest_first"),
        *[F.col(c) for c in others],
    )
    return (
        raw.groupBy(key)
        .agg(F.min(order_key).alias("_row"), F.count(F.lit(1)).alias("copies"))
        .select(key, *[F.col("_row")[c].alias(c) for c in others], "copies")
    )


def delivery_quality_report(raw: DataFrame, late_after_days: int = 31) -> DataFrame:
    """Per (batch, portal): rows, distinct ids, late rows, rows without a date, exact repeats.

    Exact repeats are found by first collapsing equal rows to one row with a
    count; every other figure then sums those counts.
    """
    late = F.col("fetched_at") > F.col("posted_at") + F.expr(f"INTERVAL {int(late_after_days)} DAYS")
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("c"))
    return distinct_rows.groupBy("batch", "portal").agg(
        F.sum("c").alias("rows"),
        F.countDistinct("vacancy_id").alias("distinct_ids"),
        F.sum(F.when(late, F.col("c")).otherwise(0)).alias("late"),
        F.sum(F.when(F.col("posted_at").isNull(), F.col("c")).otherwise(0)).alias("null_posted"),
        (F.sum("c") - F.count(F.lit(1))).alias("exact_repeats"),
    )


NUMERIC_FIELDS = ("salary_lo", "salary_hi", "experience_years")


def parse_failures(raw: DataFrame) -> DataFrame:
    """Non-null numeric texts that are not plain decimals, counted per (country, field, value)."""
    fields = F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in NUMERIC_FIELDS]
    )
    return (
        raw.select("country", F.inline(fields))
        .filter(F.col("value").isNotNull() & ~F.trim(F.col("value")).rlike(PLAIN_DECIMAL))
        .groupBy("country", "field", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
