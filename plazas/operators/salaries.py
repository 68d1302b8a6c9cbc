"""Salary estimates for thin cells, and salary bands over time from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plazas.functions.text import month_of
from plazas.operators.conform import salary

# Size of a quantile sketch: its rank error stays well below one in a hundred.
SKETCH_SIZE = 2000
QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


def middle_salary() -> Column:
    """Middle of the two salary bounds; null unless both parse."""
    return (salary(F.col("salary_lo")) + salary(F.col("salary_hi"))) / 2


def _shrunk(groups: DataFrame, mean: str, prior: str, out: str) -> DataFrame:
    """Add ``out``: each group's mean drawn towards its prior, the more so the fewer rows it rests on.

    How far groups differ beyond the noise of single salaries is estimated per
    country from all groups. ``n`` counts a group's salaries.
    """
    scatter = F.sum(F.col("n") * (F.col(mean) - F.col(prior)) ** 2) - F.count("*") * F.max("noise")
    spread = groups.where("n > 0").groupBy("country").agg(F.greatest(scatter / F.sum("n"), F.lit(0.0)).alias("spread"))
    trust = F.when(F.col("noise") > 0, F.col("n") * F.col("spread") / (F.col("n") * F.col("spread") + F.col("noise"))).otherwise(1.0)
    drawn = F.col(prior) + trust * (F.col(mean) - F.col(prior))
    return groups.join(spread, "country", "left").withColumn(out, F.coalesce(drawn, F.col(prior))).drop("spread")


def thin_cell_salaries(raw: DataFrame) -> DataFrame:
    """Usual salary of every state and area, estimated from the cell, its area, its state and its country.

    Empirical Bayes: an area's mean is drawn towards the country's, a state's
    deviation towards none, and a cell's mean towards what its area and state
    suggest. A cell with many salaries keeps nearly its own mean.
    """
    cells = raw.where("country IS NOT NULL").withColumn("x", middle_salary()).groupBy("country", "state", "area").agg(
        F.count("x").alias("n"), F.sum("x").alias("total"), F.sum(F.col("x").cast("double") ** 2).alias("squares")
    )
    own = F.col("total").cast("double")
    within = F.sum(F.when(F.col("n") > 0, F.col("squares") - own * own / F.greatest("n", F.lit(1))))
    free = F.sum("n") - F.sum((F.col("n") > 0).cast("int"))
    countries = cells.groupBy("country").agg(
        F.try_divide(F.sum("total"), F.sum("n")).cast("double").alias("country_mean"),
        F.when(free > 0, F.greatest(within / F.greatest(free, F.lit(1)), F.lit(0.0))).otherwise(0.0).alias("noise"),
    )
    cells = cells.join(countries.where("country_mean IS NOT NULL"), "country")

    areas = cells.groupBy("country", "area").agg(F.sum("n").alias("n"), F.try_divide(F.sum(own), F.sum("n")).alias("mean"), F.max("noise").alias("noise"), F.max("country_mean").alias("prior"))
    areas = _shrunk(areas, "mean", "prior", "by_area").select("country", F.col("area").alias("of_area"), "by_area")
    cells = cells.join(areas, (cells["country"] == areas["country"]) & F.col("area").eqNullSafe(F.col("of_area"))).drop(areas["country"]).drop("of_area")

    beyond = F.try_divide(F.sum(own - F.col("n") * F.col("by_area")), F.sum("n"))
    states = cells.groupBy("country", "state").agg(F.sum("n").alias("n"), beyond.alias("mean"), F.max("noise").alias("noise"), F.lit(0.0).alias("prior"))
    states = _shrunk(states, "mean", "prior", "by_state").select("country", "state", "by_state")
    named = cells.where("state IS NOT NULL AND area IS NOT NULL").join(states, ["country", "state"])
    named = named.withColumns({"mean_salary": F.try_divide("total", "n").cast("double"), "expected": F.col("by_area") + F.col("by_state")})
    return _shrunk(named, "mean_salary", "expected", "estimate").select("country", "state", "area", F.col("n").alias("salaried"), "mean_salary", "estimate")


def monthly_sketches(raw: DataFrame) -> DataFrame:
    """Salaries of each country, area and month as a count and a quantile sketch."""
    rows = raw.where("country IS NOT NULL AND area IS NOT NULL AND posted_at IS NOT NULL").select("country", "area", month_of(F.col("posted_at")).alias("month"), middle_salary().cast("double").alias("x"))
    return rows.where("x IS NOT NULL").groupBy("country", "area", "month").agg(F.count("*").alias("salaried"), F.kll_sketch_agg_double("x", SKETCH_SIZE).alias("sketch"))


def band_history(sketches: DataFrame, last_month: Column, months: int = 12) -> DataFrame:
    """Quartiles of the last ``months`` months for every month up to ``last_month``, from monthly sketches alone."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")
    spread = sketches.select("*", ahead).withColumn("month", F.add_months("month", F.col("ahead"))).where(F.col("month") <= last_month)
    merged = spread.groupBy("country", "area", "month").agg(F.sum("salaried").alias("salaried"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("country", "area", "month", "salaried", *(F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUARTILES.items()))
