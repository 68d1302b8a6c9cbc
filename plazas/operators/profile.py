"""Headline figures, trends and skill counts per country, area and education level.

Education normalisation is the costliest expression of a row, and only the two
raw education fields feed it. Every report here therefore first aggregates raw
rows down to their (slice, education_a, education_b) groups -- a partial
aggregation that runs before the shuffle -- and normalises and explodes levels
on those few groups instead of on every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plazas.functions.numbers import mean_half_even
from plazas.functions.text import (
    ALL_LEVELS,
    EDUCATION_LEVELS,
    education_levels,
    month_of,
    normalize_education,
    plain_number,
    skill_mentions,
)
from plazas.operators.conform import salary
from plazas.operators.ranking import top_k_with_ties
from plazas.operators.slices import by_country, by_states

RAW_EDUCATION = ["education_a", "education_b"]


# Decimals kept of years of experience where they are summed.
EXPERIENCE_PLACES = 4


def exact_experience(c: Column) -> Column:
    """Years of experience as a decimal, so that sums and ties of means don't depend on the order of rows."""
    return plain_number(c, f"decimal(24,{EXPERIENCE_PLACES})")


def measure_sums() -> list[Column]:
    """Additive parts of the headline figures over raw rows."""
    lo = salary(F.col("salary_lo"))
    hi = salary(F.col("salary_hi"))
    both = lo.isNotNull() & hi.isNotNull()
    exp = exact_experience(F.col("experience_years"))
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(both, lo + hi)).alias("salary_sum"),
        F.count(F.when(both, F.lit(1))).alias("salary_n"),
        F.sum(exp).alias("experience_sum"),
        F.count(exp).alias("experience_n"),
    ]


def resum() -> list[Column]:
    """Re-aggregate the additive parts produced by :func:`measure_sums`."""
    return [
        F.sum("n").alias("n"),
        F.sum("salary_sum").alias("salary_sum"),
        F.sum("salary_n").alias("salary_n"),
        F.sum("experience_sum").alias("experience_sum"),
        F.sum("experience_n").alias("experience_n"),
    ]


def mean_salary_col() -> Column:
    """Mean of the salary midpoints, rounded half-even to 2 decimals (exact)."""
    return mean_half_even(F.col("salary_sum"), F.col("salary_n"), 2, divisor=2)


def mean_experience_col() -> Column:
    """Mean years of experience, rounded half-even to 1 decimal (exact)."""
    return mean_half_even(F.col("experience_sum"), F.col("experience_n"), 1, places=EXPERIENCE_PLACES)


def with_education(df: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    return df.withColumn(
        "education", normalize_education(F.col("education_a"), F.col("education_b"), rules)
    )


def with_levels(df: DataFrame) -> DataFrame:
    return df.withColumn("level", F.explode(education_levels(F.col("education"))))


def known_slices(df: DataFrame) -> DataFrame:
    """Rows with a country and an area; exact text, so variants stay separate."""
    return df.filter(F.col("country").isNotNull() & F.col("area").isNotNull())


def area_total(raw: DataFrame) -> DataFrame:
    """Vacancies of each area over every country together (null country included)."""
    return (
        raw.filter(F.col("area").isNotNull())
        .groupBy("area")
        .agg(F.count(F.lit(1)).alias("vacancies"))
    )


def area_profile(raw: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Count, mean salary and mean experience per (country, level, area), plus the area's total.

    The area total ignores the country, as the dashboard's first figure does.
    It is summed over the finished groups, so the raw rows are read once.
    """
    groups = raw.filter(F.col("area").isNotNull()).groupBy("country", "area", *RAW_EDUCATION).agg(*measure_sums())
    profile = with_levels(with_education(groups, rules)).groupBy("country", "level", "area").agg(*resum())
    everywhere = F.sum(F.when(F.col("level") == ALL_LEVELS, F.col("n"))).over(Window.partitionBy("area"))
    return profile.withColumn("area_total", everywhere).filter(F.col("country").isNotNull()).select(
        "country",
        "level",
        "area",
        F.col("n").alias("vacancies"),
        mean_salary_col().alias("mean_salary"),
        mean_experience_col().alias("mean_experience"),
        "area_total",
    )


def area_monthly_trend(raw: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Vacancies per (country, level, area, month); null dates form their own month."""
    groups = (
        known_slices(raw)
        .groupBy("country", "area", *RAW_EDUCATION, month_of(F.col("posted_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        with_levels(with_education(groups, rules))
        .groupBy("country", "level", "area", "month")
        .agg(F.sum("n").alias("vacancies"))
    )


def mean_experience_level_means(raw: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Mean experience as the unweighted mean of per-education-value means.

    Within a (country, level, area) slice, rows with parsable experience are
    grouped by their full education text; the slice figure is the mean of the
    group means. Slices without parsable experience give null and 0 groups.
    Sums and means are decimals, so the order of rows cannot tip a tie; rounding
    to ten places first restores ties that thirds and sevenths blur.
    """
    exp = exact_experience(F.col("experience_years"))
    by_pair = known_slices(raw).groupBy("country", "area", *RAW_EDUCATION).agg(
        F.sum(exp).alias("experience_sum"), F.count(exp).alias("experience_n")
    )
    by_education = (
        with_education(by_pair, rules)
        .groupBy("country", "area", "education")
        .agg(F.sum("experience_sum").alias("s"), F.sum("experience_n").alias("c"))
    )
    group_mean = F.when(F.col("c") > 0, (F.col("s") / F.col("c")).cast("decimal(30,16)"))
    return (
        with_levels(by_education)
        .groupBy("country", "level", "area")
        .agg(F.avg(group_mean).alias("m"), F.count(group_mean).alias("groups"))
        .select(
            "country",
            "level",
            "area",
            F.bround(F.round("m", 10), 1).cast("double").alias("mean_experience"),
            F.col("groups").cast("long").alias("groups"),
        )
    )


def kind_mentions(df: DataFrame) -> DataFrame:
    """One row per hard or soft skill mention; adds ``kind`` and ``skill``."""
    kinds = F.array(
        F.struct(F.lit("hard").alias("kind"), skill_mentions(F.col("hard_skills")).alias("skills")),
        F.struct(F.lit("soft").alias("kind"), skill_mentions(F.col("soft_skills")).alias("skills")),
    )
    keep = [c for c in df.columns if c not in ("hard_skills", "soft_skills")]
    return (
        df.select(*keep, F.inline(kinds))
        .select(*keep, "kind", F.explode("skills").alias("skill"))
    )


def skill_mentions_by_area(raw: DataFrame) -> DataFrame:
    """Hard and soft skill mentions per (country, area, kind, skill)."""
    return (
        kind_mentions(
            known_slices(raw).select("country", "area", "hard_skills", "soft_skills")
        )
        .groupBy("country", "area", "kind", "skill")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )


def area_top_skills(raw: DataFrame, rules: Sequence[tuple[str, str]], k: int = 3) -> DataFrame:
    """Most mentioned skills per (country, level, area, kind), ties kept."""
    mentions = (
        kind_mentions(
            known_slices(raw).select("country", "area", *RAW_EDUCATION, "hard_skills", "soft_skills")
        )
        .groupBy("country", "area", *RAW_EDUCATION, "kind", "skill")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_level = (
        with_levels(with_education(mentions, rules))
        .groupBy("country", "level", "area", "kind", "skill")
        .agg(F.sum("n").alias("mentions"))
    )
    return top_k_with_ties(by_level, "mentions", k, by=["country", "level", "area", "kind"])


def education_level_mix(raw: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows per (country, level), every level listed (zero when none), with its share of the country."""
    pairs = (
        raw.filter(F.col("country").isNotNull())
        .groupBy("country", *RAW_EDUCATION)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = (
        with_levels(with_education(pairs, rules))
        .groupBy("country", "level")
        .agg(F.sum("n").alias("vacancies"))
    )
    grid = pairs.select("country").distinct().select(
        "country", F.explode(F.array(*[F.lit(x) for x in [*EDUCATION_LEVELS, "Todos"]])).alias("level")
    )
    filled = grid.join(counts, ["country", "level"], "left").withColumn(
        "vacancies", F.coalesce("vacancies", F.lit(0)).cast("long")
    )
    totals = counts.filter(F.col("level") == "Todos").select(
        "country", F.col("vacancies").alias("country_total")
    )
    return filled.join(totals, "country", "left").select(
        "country",
        "level",
        "vacancies",
        (F.col("vacancies") / F.col("country_total")).alias("share"),
    )


def education_token_counts(raw: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows per (country, education token); flags the tokens that are known levels."""
    pairs = raw.groupBy("country", *RAW_EDUCATION).agg(F.count(F.lit(1)).alias("n"))
    return (
        with_education(pairs, rules)
        .select("country", "n", F.explode(F.array_distinct(F.split("education", ","))).alias("token"))
        .groupBy("country", "token")
        .agg(F.sum("n").alias("vacancies"))
        .withColumn("is_level", F.col("token").isin(EDUCATION_LEVELS))
    )


def normalized_education_pairs(raw: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """The normalised education of every distinct raw pair, with its row count."""
    return with_education(
        raw.groupBy(*RAW_EDUCATION).agg(F.count(F.lit(1)).alias("vacancies")), rules
    ).select(*RAW_EDUCATION, "education", "vacancies")


def state_profile(raw: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Count, mean salary and mean experience per (country, state, *extra_keys).

    Salaries are never pooled across countries: country is always a key.
    """
    keys = ["country", "state", *extra_keys]
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (
        raw.filter(cond)
        .groupBy(*keys)
        .agg(*measure_sums())
        .select(
            *keys,
            F.col("n").alias("vacancies"),
            mean_salary_col().alias("mean_salary"),
            mean_experience_col().alias("mean_experience"),
        )
    )


def salary_by_state_area(raw: DataFrame) -> DataFrame:
    """Salaried rows and mean salary midpoint per (country, state, area)."""
    return (
        raw.filter(
            F.col("country").isNotNull() & F.col("state").isNotNull() & F.col("area").isNotNull()
        )
        .groupBy("country", "state", "area")
        .agg(*measure_sums())
        .filter(F.col("salary_n") > 0)
        .select(
            "country",
            "state",
            "area",
            F.col("salary_n").alias("salaried"),
            mean_salary_col().alias("mean_salary"),
        )
    )


def state_monthly_trend(raw: DataFrame) -> DataFrame:
    """Vacancies per (country, state, area, month)."""
    return (
        raw.filter(
            F.col("country").isNotNull() & F.col("state").isNotNull() & F.col("area").isNotNull()
        )
        .groupBy("country", "state", "area", month_of(F.col("posted_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("vacancies"))
    )


def skill_monthly_mentions(raw: DataFrame) -> DataFrame:
    """Hard-skill mentions and mentioning rows per (country, month, skill).

    Each row contributes one entry per distinct skill with its in-row mention
    count, so mentions and rows are counted in a single aggregation.
    """
    mentions = skill_mentions(F.col("hard_skills"))
    per_row = F.transform(
        F.array_distinct(mentions),
        lambda s: F.struct(
            s.alias("skill"), F.size(F.filter(mentions, lambda x: x == s)).alias("m")
        ),
    )
    return (
        raw.filter(F.col("country").isNotNull())
        .select("country", month_of(F.col("posted_at")).alias("month"), F.inline(per_row))
        .groupBy("country", "month", "skill")
        .agg(F.sum("m").cast("long").alias("mentions"), F.count(F.lit(1)).alias("vacancies"))
    )


def state_top_areas(raw: DataFrame, k: int = 3) -> DataFrame:
    """Leading areas of every (country, state), ties kept; a null area is its own group."""
    counts = (
        raw.filter(F.col("country").isNotNull() & F.col("state").isNotNull())
        .groupBy("country", "state", "area")
        .agg(F.count(F.lit(1)).alias("vacancies"))
    )
    return top_k_with_ties(counts, "vacancies", k, by=["country", "state"])


def top_areas_in_states(raw: DataFrame, country: str, states: Sequence[str], k: int = 3) -> DataFrame:
    """Leading areas pooled over ``states`` of ``country``; an empty list gives no rows."""
    rows = by_states(by_country(raw, country), states)
    counts = rows.groupBy("area").agg(F.count(F.lit(1)).alias("vacancies"))
    return top_k_with_ties(counts, "vacancies", k).select("area", "vacancies", "rank")


def salary_percentiles(
    raw: DataFrame, keys: Sequence[str] = ("country", "area"), accuracy: int = 10_000
) -> DataFrame:
    """Quartiles of the salary midpoint per ``keys`` over rows with both bounds parsed.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank error
    at most 1/accuracy of the group), so a group holding a third of all rows
    costs no more memory than a small one. Groups smaller than ``accuracy`` are
    exact.
    """
    lo = salary(F.col("salary_lo"))
    hi = salary(F.col("salary_hi"))
    keys = list(keys)
    cond = lo.isNotNull() & hi.isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    mid = ((lo + hi) / 2).cast("double")
    quartiles = F.percentile_approx(mid, [0.25, 0.5, 0.75], accuracy)
    return (
        raw.filter(cond)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("salaried"), quartiles.alias("q"))
        .select(
            *keys,
            "salaried",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("median"),
            F.col("q")[2].alias("p75"),
        )
    )


def skill_demand_growth(raw: DataFrame, field: str = "hard_skills") -> DataFrame:
    """Monthly mentions of each skill per country beside the previous calendar month's.

    The previous month is joined on (country, skill, month - 1 month), so a
    month without mentions counts as 0 rather than being skipped over.
    Rows without a publication date are left out.
    """
    monthly = (
        raw.filter(F.col("country").isNotNull() & F.col("posted_at").isNotNull())
        .select("country", month_of(F.col("posted_at")).alias("month"), F.explode(skill_mentions(F.col(field))).alias("skill"))
        .groupBy("country", "skill", "month")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    previous = monthly.select(
        "country",
        "skill",
        F.add_months("month", 1).alias("month"),
        F.col("mentions").alias("previous_mentions"),
    )
    return (
        monthly.join(previous, ["country", "skill", "month"], "left")
        .withColumn("previous_mentions", F.coalesce("previous_mentions", F.lit(0)).cast("long"))
        .select(
            "country",
            "skill",
            "month",
            "mentions",
            "previous_mentions",
            (F.col("mentions") - F.col("previous_mentions")).alias("change"),
        )
    )


def vacancy_count(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per ``by`` group (one row overall when ``by`` is empty); repeats count."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("vacancies"))


def mean_salary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean salary midpoint per ``by`` group over rows with both bounds parsed.

    Rounded half-even to 2 decimals with exact decimal arithmetic; null for a
    group without such rows. Callers keep ``country`` in ``by`` so currencies
    are never pooled.
    """
    return df.groupBy(*by).agg(*measure_sums()).select(*by, mean_salary_col().alias("mean_salary"))


def mean_experience(df: DataFrame, by: Sequence[str] = (), method: str = "pooled") -> DataFrame:
    """Mean years of experience per ``by`` group, rounded half-even to 1 decimal.

    ``pooled`` averages all rows with parsable experience; ``group_mean``
    averages the means of each distinct ``education`` value, which needs the
    ``education`` column (see :func:`with_education`).
    """
    exp = exact_experience(F.col("experience_years"))
    sums = F.sum(exp).alias("experience_sum"), F.count(exp).alias("experience_n")
    if method == "pooled":
        return df.groupBy(*by).agg(*sums).select(*by, mean_experience_col().alias("mean_experience"))
    if method != "group_mean":
        raise ValueError(f"unknown method {method!r}; use 'pooled' or 'group_mean'")
    per_value = df.groupBy(*by, "education").agg(*sums)
    mean = F.when(F.col("experience_n") > 0, (F.col("experience_sum") / F.col("experience_n")).cast("decimal(30,16)"))
    return per_value.groupBy(*by).agg(F.bround(F.round(F.avg(mean), 10), 1).cast("double").alias("mean_experience"))


def monthly_trend(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per ``by`` group and calendar month of publication; null dates form one month."""
    return (
        df.groupBy(*by, month_of(F.col("posted_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("vacancies"))
    )


def skill_specialisation(raw: DataFrame, field: str = "hard_skills") -> DataFrame:
    """How much more (or less) a state asks for a skill than its country does.

    quotient = (state's mentions of the skill / state's mentions)
             / (country's mentions of the skill / country's mentions),
    over rows with a country and a state. Above 1 the state specialises in
    the skill. Mentions are counted once per (state, skill) group before the
    country figures are derived from them, so the hot state costs one partial
    aggregation like any other.
    """
    per_state = (
        raw.filter(F.col("country").isNotNull() & F.col("state").isNotNull())
        .select("country", "state", F.explode(skill_mentions(F.col(field))).alias("skill"))
        .groupBy("country", "state", "skill")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    state_totals = per_state.groupBy("country", "state").agg(F.sum("mentions").alias("state_mentions"))
    country_skill = per_state.groupBy("country", "skill").agg(F.sum("mentions").alias("country_skill_mentions"))
    country_totals = per_state.groupBy("country").agg(F.sum("mentions").alias("country_mentions"))
    return (
        per_state.join(state_totals, ["country", "state"])
        .join(country_skill, ["country", "skill"])
        .join(country_totals, "country")
        .select(
            "country",
            "state",
            "skill",
            "mentions",
            (
                (F.col("mentions") / F.col("state_mentions"))
                / (F.col("country_skill_mentions") / F.col("country_mentions"))
            ).alias("quotient"),
        )
    )
