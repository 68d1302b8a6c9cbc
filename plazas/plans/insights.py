"""Data-quality, sketch and model jobs over the vacancy deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plazas.operators import classify, quality, reposts, seasons, sketches
from plazas.sources.tables import read_all_postings, read_vacancies, stop_word_list


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct ids, late rows, undated rows and exact repeats per batch and portal."""
    return quality.delivery_quality_report(read_vacancies(spark, data_dir))


def salary_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary and experience texts that do not parse as numbers, with counts."""
    return quality.parse_failures(read_vacancies(spark, data_dir))


def approx_top_hard_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard skills holding at least 1% of their country's mentions."""
    return sketches.heavy_hitter_skills(read_vacancies(spark, data_dir), 0.01)


def approx_distinct_skills_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hard skills per country and area."""
    return sketches.distinct_skills_by_area(read_vacancies(spark, data_dir))


def approx_distinct_vacancies_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vacancies per country and month of publication."""
    return sketches.distinct_vacancies_by_month(read_vacancies(spark, data_dir))


def area_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted area of every vacancy that has a title but no area."""
    return classify.area_from_title(read_vacancies(spark, data_dir), stop_word_list(spark, data_dir))


def cross_portal_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings of one job found on several portals under different ids."""
    return reposts.cross_portal_reposts(read_all_postings(spark, data_dir))


def portal_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each portal's offer every other portal also has, to decide which ones to scrape."""
    return reposts.portal_overlap(read_all_postings(spark, data_dir))


def seasonal_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend and season of the monthly vacancies of every country and area."""
    return seasons.seasonal_demand(read_vacancies(spark, data_dir))


def forecast_area_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected vacancies of every country and area in each month of the next half year."""
    return seasons.forecast_area_demand(read_vacancies(spark, data_dir))


def vacancy_reach_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vacancies per country over the whole period, from monthly HLL sketches."""
    return sketches.vacancy_reach(sketches.vacancy_sketches(read_vacancies(spark, data_dir)))
