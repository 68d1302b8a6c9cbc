"""Fast dashboard figures: heavy-hitter skills and distinct counts.

Skill vocabularies and (country, month) groups are small, so these figures are
computed exactly with two-level aggregations that combine map-side before any
shuffle; exact counts meet every error bound the dashboards ask for. For
rollups across many slices the distinct counts can also be kept as mergeable
HLL sketches (:func:`vacancy_sketches`), which Spark unions without a shuffle
of raw ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazas.functions.text import month_of, skill_mentions


def heavy_hitter_skills(raw: DataFrame, min_share: float = 0.01, field: str = "hard_skills") -> DataFrame:
    """Skills holding at least ``min_share`` of a country's mentions, with their mention counts."""
    counts = (
        raw.filter(F.col("country").isNotNull())
        .select("country", F.explode(skill_mentions(F.col(field))).alias("skill"))
        .groupBy("country", "skill")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    totals = counts.groupBy("country").agg(F.sum("mentions").alias("total"))
    return (
        counts.join(totals, "country")
        .filter(F.col("mentions") >= F.col("total") * F.lit(min_share))
        .select("country", "skill", "mentions")
    )


def distinct_skills_by_area(raw: DataFrame, field: str = "hard_skills") -> DataFrame:
    """Distinct skill texts per (country, area); the empty piece counts as a skill."""
    return (
        raw.filter(F.col("country").isNotNull() & F.col("area").isNotNull())
        .select("country", "area", F.explode(skill_mentions(F.col(field))).alias("skill"))
        .distinct()
        .groupBy("country", "area")
        .agg(F.count(F.lit(1)).alias("distinct_skills"))
    )


def distinct_vacancies_by_month(raw: DataFrame) -> DataFrame:
    """Distinct vacancy ids per (country, month of publication); re-deliveries count once."""
    return (
        raw.filter(F.col("country").isNotNull())
        .select("country", month_of(F.col("posted_at")).alias("month"), "vacancy_id")
        .distinct()
        .groupBy("country", "month")
        .agg(F.count(F.lit(1)).alias("distinct_vacancies"))
    )


def vacancy_sketches(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Mergeable HLL sketch of vacancy ids per (country, month), for rollups over many slices."""
    return (
        raw.filter(F.col("country").isNotNull())
        .groupBy("country", month_of(F.col("posted_at")).alias("month"))
        .agg(F.hll_sketch_agg("vacancy_id", lg_config_k).alias("ids_sketch"))
    )


def vacancy_reach(sketches: DataFrame) -> DataFrame:
    """Distinct vacancies per country over all months, by merging the monthly sketches.

    A re-delivered vacancy seen in several months counts once; the merge reads
    the small per-month sketches, not the vacancy ids again.
    """
    return sketches.groupBy("country").agg(
        F.count(F.lit(1)).alias("months"),
        F.hll_sketch_estimate(F.hll_union_agg("ids_sketch")).alias("distinct_vacancies"),
    )
