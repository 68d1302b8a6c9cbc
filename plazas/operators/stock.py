"""Vacancies open on each day, by an interval sweep.

Openings and closings are counted per day first. Their running sums give the
stock at every day on which something changes, and the days in between are filled
from those, so the work never grows with the days that each vacancy is open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def open_by_day(spans: DataFrame, by: list[str]) -> DataFrame:
    """Per group and day: how many of the ``spans`` (``first_day`` to ``last_day``, both included) are open.

    Also ``opened`` and ``closed``, the spans whose first or last day it is.
    Days without an open span are left out.
    """
    ends = F.inline(F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("last_day").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    ))
    changes = spans.select(*by, ends).groupBy(*by, "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    in_time = Window.partitionBy(*by).orderBy("day")
    left = F.sum(F.col("opened") - F.col("closed")).over(in_time)  # open on the day after
    swept = changes.withColumns({"left": left, "until": F.coalesce(F.date_sub(F.lead("day").over(in_time), 1), "day")})
    days = F.when(F.col("left") > 0, F.sequence("day", F.greatest("until", "day"))).otherwise(F.array("day"))
    filled = swept.select(*by, F.posexplode(days).alias("after", "day"), "opened", "closed", "left")
    here = F.col("after") == 0
    return filled.select(
        *by,
        "day",
        (F.col("left") + F.when(here, F.col("closed")).otherwise(0)).alias("open"),
        F.when(here, F.col("opened")).otherwise(0).alias("opened"),
        F.when(here, F.col("closed")).otherwise(0).alias("closed"),
    )


def open_vacancies_by_day(latest: DataFrame) -> DataFrame:
    """Daily stock per country and area; a vacancy is open from its publication to its latest scrape."""
    spans = latest.select("country", "area", F.col("posted_at").cast("date").alias("first_day"), F.col("fetched_at").cast("date").alias("last_day"))
    return open_by_day(spans.dropna().where("first_day <= last_day"), ["country", "area"])
