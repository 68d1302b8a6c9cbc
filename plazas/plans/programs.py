"""Training-program reports: program slices, their tracks, areas, phrases and skills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazas.functions.text import basket_items, month_of
from plazas.operators import labelling, profile
from plazas.operators.programs import program_memberships, program_selections, program_tracks as slice_rows
from plazas.operators.programs import resolve_program as resolve
from plazas.operators.ranking import number_in_order, top_k_with_ties
from plazas.operators.titles import top_trigrams, trigram_counts
from plazas.sources.tables import (
    education_rules,
    load_program_catalog,
    read_vacancies,
    stop_word_list,
)

SLICE_COLUMNS = ["program", "vacancy_id", "state", "area", "title", "track", "hard_skills", "soft_skills"]


def program_slice(spark: SparkSession, data_dir: str, program: str | None = None) -> DataFrame:
    """Mexican vacancy rows of every program, or of one, once per matching track occurrence (all columns)."""
    catalog = load_program_catalog(spark, data_dir)
    selections = [s for s in program_selections(catalog) if program in (None, s.program)]
    return slice_rows(read_vacancies(spark, data_dir), selections)


def resolve_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program codes and tracks each catalog program name selects."""
    return resolve(load_program_catalog(spark, data_dir))


def program_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The program slice with the columns reports use."""
    return program_slice(spark, data_dir).select(*SLICE_COLUMNS)


def program_track_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice rows per program, track and area."""
    return (
        program_slice(spark, data_dir)
        .groupBy("program", "track", "area")
        .agg(F.count(F.lit(1)).alias("vacancies"))
    )


def program_track_areas(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top areas of every program track, ties kept."""
    return top_k_with_ties(program_track_area_counts(spark, data_dir), "vacancies", k, by=["program", "track"])


def title_trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title phrase occurrences per program and track."""
    return trigram_counts(
        program_slice(spark, data_dir), ["program", "track"], stop_word_list(spark, data_dir)
    )


def program_title_phrases(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Most frequent title phrases of every program track, ties kept."""
    return top_trigrams(
        program_slice(spark, data_dir), ["program", "track"], stop_word_list(spark, data_dir), k
    )


def program_skill_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct hard and soft skills of each program slice."""
    skills = (
        profile.kind_mentions(program_slice(spark, data_dir).select("program", "hard_skills", "soft_skills"))
        .select("program", "kind", "skill")
        .distinct()
    )
    return number_in_order(skills, "skill", ["program", "kind"])


def track_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice rows per program, track and month of publication."""
    return (
        program_slice(spark, data_dir)
        .groupBy("program", "track", month_of(F.col("posted_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("vacancies"))
    )


def program_level_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice rows per program, track and education level."""
    pairs = (
        program_slice(spark, data_dir)
        .groupBy("program", "track", *profile.RAW_EDUCATION)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        profile.with_levels(profile.with_education(pairs, education_rules(spark, data_dir)))
        .groupBy("program", "track", "level")
        .agg(F.sum("n").alias("vacancies"))
    )


def program_track_top_skills(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Most mentioned hard and soft skills of every program track, ties kept."""
    mentions = (
        profile.kind_mentions(
            program_slice(spark, data_dir).select("program", "track", "hard_skills", "soft_skills")
        )
        .groupBy("program", "track", "kind", "skill")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    return top_k_with_ties(mentions, "mentions", k, by=["program", "track", "kind"])


def program_vacancy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows mentioning each program per country; Mexican rows with a track are counted too."""
    catalog = load_program_catalog(spark, data_dir)
    members = program_memberships(read_vacancies(spark, data_dir), program_selections(catalog))
    has_track = F.size("track_occurrences") > 0
    return members.groupBy("program", "country").agg(
        F.count(F.lit(1)).alias("vacancies"),
        F.when(
            F.col("country") == "Mexico", F.count(F.when(has_track, F.lit(1)))
        ).alias("with_track"),
    )


def skill_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket of distinct skills per slice row and kind."""
    rows = program_slice(spark, data_dir).select("program", "vacancy_id", "track", "hard_skills", "soft_skills")
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), basket_items(F.col(f"{kind}_skills")).alias("items")) for kind in ("hard", "soft")))
    baskets = rows.select("program", "vacancy_id", "track", F.inline(kinds)).where(F.col("items").isNotNull())
    return baskets.select("program", "kind", "vacancy_id", "track", "items")


def label_program_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely programs and tracks of every vacancy row delivered without any."""
    selections = program_selections(load_program_catalog(spark, data_dir))
    return labelling.label_vacancies(read_vacancies(spark, data_dir), selections, stop_word_list(spark, data_dir))
