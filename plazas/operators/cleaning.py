"""Repair names and numbers of delivered vacancies before they are reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plazas.functions.text import matching_name, plain_number, trim_edges

# Countries the reports show.
COUNTRIES = ("Mexico", "Colombia", "Brasil", "Panama", "El Salvador")


def report_country(country: Column) -> Column:
    """The report country whose name matches, else null."""
    names = F.create_map(*(x for c in COUNTRIES for x in (matching_name(F.lit(c)), F.lit(c))))
    return F.try_element_at(names, F.coalesce(matching_name(country), F.lit("")))


def repaired_number(text: Column, data_type: str) -> Column:
    """A number written with a currency sign, thousands separators or a unit of years; else null."""
    bare = F.regexp_replace(trim_edges(text), r"\A\$", "")
    bare = F.regexp_replace(bare, r",(?=[0-9]{3}(?![0-9]))", "")
    return plain_number(trim_edges(F.regexp_replace(bare, r"años\z", "")), data_type)


def repair_names(vacancies: DataFrame, state_keys: DataFrame) -> DataFrame:
    """State names as the map lists them and areas in their most frequent spelling."""
    keys = state_keys.groupBy(F.col("country"), matching_name(F.col("state")).alias("state_key")).agg(F.min("state").alias("listed"))
    spellings = vacancies.where("area IS NOT NULL").groupBy(matching_name(F.col("area")).alias("area_key"), "area").agg(F.count("*").alias("n"))
    common = spellings.groupBy("area_key").agg(F.min(F.struct((-F.col("n")).alias("n"), "area"))["area"].alias("common"))
    keyed = vacancies.withColumns({"state_key": matching_name(F.col("state")), "area_key": matching_name(F.col("area"))})
    repaired = keyed.join(keys, ["country", "state_key"], "left").join(common, "area_key", "left")
    return repaired.withColumns({"state": F.coalesce("listed", trim_edges(F.col("state"))), "area": F.col("common")}).select(vacancies.columns)


def repair_numbers(vacancies: DataFrame) -> DataFrame:
    """Typed salaries, the smaller one first, and typed experience."""
    lo, hi = (repaired_number(F.col(c), "decimal(18,2)") for c in ("salary_lo", "salary_hi"))
    both = lo.isNotNull() & hi.isNotNull()
    return vacancies.withColumns(
        {
            "salary_lo": F.when(both, F.least(lo, hi)).otherwise(lo),
            "salary_hi": F.when(both, F.greatest(lo, hi)).otherwise(hi),
            "experience_years": repaired_number(F.col("experience_years"), "double"),
        }
    )
