"""Skill association reports: anchored rules, their top list, pair lift and frequent sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazas.functions.text import skill_mentions
from plazas.operators import communities, rules
from plazas.operators.programs import program_memberships, program_selections
from plazas.operators.quality import latest_versions
from plazas.operators.significance import significant_pairs
from plazas.operators.slices import by_area, by_country
from plazas.plans.programs import program_slice
from plazas.sources.tables import load_program_catalog, read_vacancies

# The dashboard's rule charts open on the digital-skills program with two common anchors per kind.
DEFAULT_PROGRAM = "Jóvenes Digitales"
DEFAULT_HARD_ANCHORS = ("sql", "excel")
DEFAULT_SOFT_ANCHORS = ("comunicacion", "liderazgo")
DEFAULT_AREA_COUNTRY = "Mexico"
DEFAULT_AREA = "TI"
DEFAULT_AREA_ANCHORS = ("sql", "python")

KIND_FIELDS = {"hard": "hard_skills", "soft": "soft_skills"}


def program_baskets(spark: SparkSession, data_dir: str, program: str, kind: str) -> DataFrame:
    """Baskets of one kind for the slice rows of one program."""
    return rules.baskets_of(program_slice(spark, data_dir, program), KIND_FIELDS[kind])


def program_rules(
    spark: SparkSession,
    data_dir: str,
    program: str,
    kind: str,
    anchors: Sequence[str],
    min_support: float = 0.0001,
    min_confidence: float = 0.0005,
) -> DataFrame:
    """Rules from anchor skills to other skills of the same kind within one program slice."""
    return rules.association_rules(
        program_baskets(spark, data_dir, program, kind), anchors, min_support, min_confidence
    )


def hard_skill_rules(
    spark: SparkSession,
    data_dir: str,
    program: str = DEFAULT_PROGRAM,
    anchors: Sequence[str] = DEFAULT_HARD_ANCHORS,
) -> DataFrame:
    """Rules from chosen hard skills to other hard skills of one program."""
    return program_rules(spark, data_dir, program, "hard", anchors)


def soft_skill_rules(
    spark: SparkSession,
    data_dir: str,
    program: str = DEFAULT_PROGRAM,
    anchors: Sequence[str] = DEFAULT_SOFT_ANCHORS,
) -> DataFrame:
    """Rules from chosen soft skills to other soft skills of one program."""
    return program_rules(spark, data_dir, program, "soft", anchors)


def top_skill_rules(
    spark: SparkSession,
    data_dir: str,
    program: str = DEFAULT_PROGRAM,
    hard_anchors: Sequence[str] = DEFAULT_HARD_ANCHORS,
    soft_anchors: Sequence[str] = DEFAULT_SOFT_ANCHORS,
    k: int = 3,
) -> DataFrame:
    """The k strongest rules of each kind for one program."""
    both = (
        program_rules(spark, data_dir, program, "hard", hard_anchors)
        .withColumn("kind", F.lit("hard"))
        .unionByName(program_rules(spark, data_dir, program, "soft", soft_anchors).withColumn("kind", F.lit("soft")))
    )
    return rules.top_rules(both, k, by=["kind"]).select(
        "kind", "rank", "antecedent", "consequent", "count", "support", "confidence", "lift"
    )


def area_skill_rules(
    spark: SparkSession,
    data_dir: str,
    country: str = DEFAULT_AREA_COUNTRY,
    area: str = DEFAULT_AREA,
    kind: str = "hard",
    anchors: Sequence[str] = DEFAULT_AREA_ANCHORS,
    min_support: float = 0.0001,
    min_confidence: float = 0.0005,
) -> DataFrame:
    """Rules from anchor skills within one country and area."""
    rows = by_area(by_country(read_vacancies(spark, data_dir), country), area)
    return rules.association_rules(rules.baskets_of(rows, KIND_FIELDS[kind]), anchors, min_support, min_confidence)


def skill_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-occurrence and lift of every pair of hard skills per country."""
    return rules.skill_pair_lift(read_vacancies(spark, data_dir))


def frequent_skill_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.005) -> DataFrame:
    """Hard-skill sets held by at least ``min_support`` of a country's vacancies."""
    return rules.frequent_itemsets(read_vacancies(spark, data_dir), min_support)


def significant_skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill pairs of every program, and whether they occur together more often than chance explains.

    Each vacancy counts once, in its latest version, however many tracks it names.
    """
    latest = latest_versions(read_vacancies(spark, data_dir))
    selections = program_selections(load_program_catalog(spark, data_dir))
    members = program_memberships(by_country(latest, "Mexico"), selections).where(F.size("track_occurrences") > 0)
    fields = F.array(*(F.struct(F.lit(kind).alias("kind"), skill_mentions(F.col(field)).alias("skills")) for kind, field in KIND_FIELDS.items()))
    items = F.array_sort(F.array_distinct(F.filter("skills", lambda s: s != "")))
    baskets = members.select("program", F.inline(fields)).select("program", "kind", items.alias("items"))
    return significant_pairs(baskets, ["program", "kind"])


def skill_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of hard skills that the employers of each country request together."""
    return communities.skill_communities(read_vacancies(spark, data_dir))
