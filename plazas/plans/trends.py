"""How demand and pay move over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazas.functions.text import month_of
from plazas.operators import breaks, salaries, stock
from plazas.operators.quality import latest_versions
from plazas.plans.common import table_root
from plazas.sources.store import read_current, write_load
from plazas.sources.tables import read_vacancies


def open_vacancies_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacancies open, opened and closed on every day, per country and area."""
    return stock.open_vacancies_by_day(latest_versions(read_vacancies(spark, data_dir)))


def demand_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of steady monthly demand of every country and area."""
    return breaks.demand_breaks(read_vacancies(spark, data_dir))


def thin_cell_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated usual salary of every state and area."""
    return salaries.thin_cell_salaries(read_vacancies(spark, data_dir))


def add_salary_months(raw: DataFrame, root: str) -> DataFrame:
    """Store the salary sketches of the months in ``raw``, replacing those months only; returns all stored ones."""
    sketches = salaries.monthly_sketches(raw)
    write_load(sketches, root, scope="month")
    return read_current(raw.sparkSession, root, sketches.schema, scope="month")


def salary_band_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary quartiles of the last twelve months for every country, area and month, from stored monthly sketches."""
    raw = read_vacancies(spark, data_dir)
    last = raw.agg(month_of(F.max("posted_at")).alias("m")).first()["m"]
    return salaries.band_history(add_salary_months(raw, table_root(spark, data_dir, "salary_sketches")), F.lit(last))
