"""Area-profile and regional reports of the dashboard, as jobs over a data folder.

Each job takes a session and the folder holding the vacancy tables, and returns
the report as a DataFrame. Parameters default to the dashboard's defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plazas.operators import profile
from plazas.sources.tables import education_rules, read_vacancies


def area_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean salary, mean experience and area total per country, level and area."""
    return profile.area_profile(read_vacancies(spark, data_dir), education_rules(spark, data_dir))


def area_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacancies of each area over all countries together."""
    return profile.area_total(read_vacancies(spark, data_dir))


def area_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly vacancies per country, education level and area."""
    return profile.area_monthly_trend(read_vacancies(spark, data_dir), education_rules(spark, data_dir))


def mean_experience_level_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean experience per slice as the mean of per-education-value means."""
    return profile.mean_experience_level_means(
        read_vacancies(spark, data_dir), education_rules(spark, data_dir)
    )


def skill_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard and soft skill mentions per country and area."""
    return profile.skill_mentions_by_area(read_vacancies(spark, data_dir))


def area_top_skills(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top hard and soft skills per country, level and area, ties kept."""
    return profile.area_top_skills(
        read_vacancies(spark, data_dir), education_rules(spark, data_dir), k
    )


def education_level_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacancies per country and education level, with shares of the country."""
    return profile.education_level_mix(read_vacancies(spark, data_dir), education_rules(spark, data_dir))


def education_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per country and normalised education token."""
    return profile.education_token_counts(
        read_vacancies(spark, data_dir), education_rules(spark, data_dir)
    )


def normalize_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised education of every distinct pair of raw education fields."""
    return profile.normalized_education_pairs(
        read_vacancies(spark, data_dir), education_rules(spark, data_dir)
    )


def state_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean salary and mean experience per country and state."""
    return profile.state_profile(read_vacancies(spark, data_dir))


def area_profile_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean salary and mean experience per country, state and area."""
    return profile.state_profile(read_vacancies(spark, data_dir), extra_keys=["area"])


def salary_by_state_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salaried vacancies and mean salary midpoint per country, state and area."""
    return profile.salary_by_state_area(read_vacancies(spark, data_dir))


def state_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly vacancies per country, state and area."""
    return profile.state_monthly_trend(read_vacancies(spark, data_dir))


def skill_monthly_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hard-skill mentions and mentioning rows per country."""
    return profile.skill_monthly_mentions(read_vacancies(spark, data_dir))


def state_top_areas(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Leading areas of every state, ties kept."""
    return profile.state_top_areas(read_vacancies(spark, data_dir), k)


# The dashboard's state panel opens on the largest Mexican state.
DEFAULT_PANEL_COUNTRY = "Mexico"
DEFAULT_PANEL_STATES = ("Villa Verde",)


def top_areas_in_states(
    spark: SparkSession,
    data_dir: str,
    country: str = DEFAULT_PANEL_COUNTRY,
    states: Sequence[str] = DEFAULT_PANEL_STATES,
    k: int = 3,
) -> DataFrame:
    """Leading areas pooled over chosen states of one country, ties kept."""
    return profile.top_areas_in_states(read_vacancies(spark, data_dir), country, states, k)


def area_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of the salary midpoint per country and area, to show spread beside the mean."""
    return profile.salary_percentiles(read_vacancies(spark, data_dir))


def skill_demand_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of hard-skill mentions per country."""
    return profile.skill_demand_growth(read_vacancies(spark, data_dir))


def state_skill_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location quotient of every hard skill per state against its country."""
    return profile.skill_specialisation(read_vacancies(spark, data_dir))
