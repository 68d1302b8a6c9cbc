"""Typing of raw vacancy rows: parsed numbers, dates and normalised education."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plazas.functions.text import normalize_education, plain_number

SALARY_TYPE = "decimal(18,2)"

TYPED_COLUMNS = [
    "vacancy_id",
    "country",
    "state",
    "area",
    "title",
    "posted_on",
    "education_a",
    "education_b",
    "salary_lo",
    "salary_hi",
    "experience_years",
    "hard_skills",
    "soft_skills",
    "program_codes",
    "track_codes",
    "education",
    "portal",
    "fetched_at",
    "batch",
]


def salary(c: Column) -> Column:
    return plain_number(c, SALARY_TYPE)


def experience(c: Column) -> Column:
    return plain_number(c, "double")


def conform_vacancies(raw: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """One typed row per raw row; no row is dropped and repeats stay.

    Salaries and experience parse only from plain decimals (anything else is
    null), ``posted_on`` is the calendar date of ``posted_at``, and
    ``education`` is the normalised education of the row.
    """
    return raw.select(
        "vacancy_id",
        "country",
        "state",
        "area",
        "title",
        F.col("posted_at").cast("date").alias("posted_on"),
        "education_a",
        "education_b",
        salary(F.col("salary_lo")).alias("salary_lo"),
        salary(F.col("salary_hi")).alias("salary_hi"),
        experience(F.col("experience_years")).alias("experience_years"),
        "hard_skills",
        "soft_skills",
        "program_codes",
        "track_codes",
        normalize_education(F.col("education_a"), F.col("education_b"), rules).alias("education"),
        "portal",
        "fetched_at",
        "batch",
    )
