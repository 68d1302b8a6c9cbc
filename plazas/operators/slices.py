"""Row slices the dashboard offers: a country, an area, an education level, some states.

Each is a plain filter on exact text, so Catalyst pushes it into the Parquet
scan; composing them with ``DataFrame.transform`` gives any menu selection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazas.functions.text import ALL_LEVELS, skill_mentions

SKILL_FIELDS = {"hard": "hard_skills", "soft": "soft_skills"}


def by_country(df: DataFrame, country: str) -> DataFrame:
    """Rows of one country (exact text)."""
    return df.filter(F.col("country") == country)


def by_area(df: DataFrame, area: str) -> DataFrame:
    """Rows of one professional area (exact text)."""
    return df.filter(F.col("area") == area)


def by_area_education(df: DataFrame, area: str, level: str | None = None) -> DataFrame:
    """Rows of an area whose normalised ``education`` contains ``level``.

    ``None`` or 'Todos' keeps every education level. The test is a
    case-sensitive substring match, so a row can fall in several levels.
    """
    rows = by_area(df, area)
    if level is None or level == ALL_LEVELS:
        return rows
    return rows.filter(F.col("education").contains(level))


def by_states(df: DataFrame, states: Sequence[str]) -> DataFrame:
    """Rows whose state is one of ``states``; an empty list keeps nothing."""
    states = list(states)
    if not states:
        return df.filter(F.lit(False))
    return df.filter(F.col("state").isin(states))


def with_skills(df: DataFrame, kind: str) -> DataFrame:
    """Rows that mention at least one skill of ``kind`` (field neither null nor 'NA')."""
    return df.filter(skill_mentions(F.col(SKILL_FIELDS[kind])).isNotNull())
