"""Monthly series of vacancies: trend, season and a forecast for the next half year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plazas.functions.text import month_of

SERIES = ["country", "area"]


def monthly_series(raw: DataFrame, to_latest: bool = False) -> DataFrame:
    """Vacancies per country, area and month, with 0 for months in between that have none.

    A series ends with its own last month, or with ``to_latest`` at the latest
    month of the whole table. Rows without country, area or date are left out.
    """
    dated = raw.where("posted_at IS NOT NULL").select(*SERIES, month_of(F.col("posted_at")).alias("month"))
    counts = dated.where("country IS NOT NULL AND area IS NOT NULL").groupBy(*SERIES, "month").agg(F.count("*").alias("n"))
    spans = counts.groupBy(*SERIES).agg(F.min("month").alias("first"), F.max("month").alias("last"))
    if to_latest:
        latest = dated.agg(F.max("month")).first()[0]
        spans = spans.withColumn("last", F.lit(latest).cast("date"))
    months = spans.select(*SERIES, F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month"))
    return months.join(counts, [*SERIES, "month"], "left").select(*SERIES, "month", F.coalesce("n", F.lit(0)).alias("vacancies"))


def seasonal_demand(raw: DataFrame) -> DataFrame:
    """Trend (centred mean over a year) and season (mean departure of a calendar month) of every series.

    The trend is null within half a year of either end. The season is null in
    series where a calendar month never has a trend; its twelve values sum to 0.
    """
    in_order = Window.partitionBy(*SERIES).orderBy("month")
    inner = F.sum("vacancies").over(in_order.rowsBetween(-5, 5))
    trend = (F.lag("vacancies", 6).over(in_order) / 2 + F.lead("vacancies", 6).over(in_order) / 2 + inner) / 12
    rows = monthly_series(raw).withColumn("trend", trend).withColumn("calendar_month", F.month("month"))
    by_month = rows.groupBy(*SERIES, "calendar_month").agg(F.avg(F.col("vacancies") - F.col("trend")).alias("d"))
    level = by_month.groupBy(*SERIES).agg(F.when(F.count("d") == 12, F.avg("d")).alias("level"))
    season = by_month.join(level, SERIES).select(*SERIES, "calendar_month", (F.col("d") - F.col("level")).alias("seasonal"))
    return rows.join(season, [*SERIES, "calendar_month"]).select(
        *SERIES, "month", "vacancies", F.round("trend", 6).alias("trend"), F.round("seasonal", 6).alias("seasonal")
    )


def forecast_area_demand(raw: DataFrame, months: int = 6) -> DataFrame:
    """Expected vacancies of every country and area for the ``months`` after the latest month of the table.

    The level of a series is its mean over the last year. Single series are too
    noisy for a trend of their own, so each follows its country's: the last
    half year against the last year, by at most a quarter either way.
    """
    recent = monthly_series(raw, to_latest=True)
    latest = Window.partitionBy(*SERIES).orderBy(F.col("month").desc())
    recent = recent.withColumn("age", F.row_number().over(latest)).where("age <= 12")
    series = recent.groupBy(*SERIES).agg(F.avg("vacancies").alias("level"), F.max("month").alias("last"))
    months_seen = F.max("age")
    half = F.sum(F.when(F.col("age") <= 6, F.col("vacancies"))) / F.least(months_seen, F.lit(6))
    year = F.sum("vacancies") / months_seen
    pace = recent.groupBy("country").agg(F.coalesce(F.try_divide(half, year), F.lit(1.0)).alias("pace"))
    expected = F.col("level") * F.least(F.greatest("pace", F.lit(0.75)), F.lit(1.25))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(months)))
    return series.join(pace, "country").select(*SERIES, "last", expected.alias("expected"), ahead.alias("ahead")).select(
        *SERIES, F.add_months("last", F.col("ahead")).alias("month"), "expected"
    )
