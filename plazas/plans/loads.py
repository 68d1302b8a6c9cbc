"""Loading jobs: typing deliveries, storing the report view, and ingesting the feed.

Stored tables live under the session's shared checkpoint folder, one set per
source folder, and are written through the load store: a rerun replaces what
readers see without deleting earlier files.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plazas.operators import cleaning
from plazas.operators.conform import TYPED_COLUMNS, conform_vacancies as conform
from plazas.operators.geo import attach_geo_key
from plazas.operators.history import feed_changes
from plazas.operators.history import vacancy_history as versions_of
from plazas.operators.quality import latest_versions
from plazas.plans.common import table_root
from plazas.session import cut_lineage, data_path
from plazas.sources import feed as feeds
from plazas.sources import tables
from plazas.sources.store import read_current, write_load
from plazas.sources.upsert import read_table as read_versions
from plazas.sources.upsert import upsert


def typed_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed vacancy rows of a data folder (not stored)."""
    return conform(tables.read_vacancies(spark, data_dir), tables.education_rules(spark, data_dir))


def _store_snapshot(spark: SparkSession, df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> DataFrame:
    write_load(df, root, partition_by=partition_by)
    return read_current(spark, root, df.schema)


def conform_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the raw vacancy rows and store them partitioned by country."""
    df = typed_vacancies(spark, data_dir)
    return _store_snapshot(spark, df, table_root(spark, data_dir, "typed_vacancies"), ["country"])


def prepare_vacancy_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The start-up job: typed rows with education and map keys, stored partitioned by country."""
    typed = typed_vacancies(spark, data_dir)
    keyed = attach_geo_key(typed, tables.load_state_keys(spark, data_dir))
    view = keyed.select(*TYPED_COLUMNS[:16], "geo_key", *TYPED_COLUMNS[16:])
    return _store_snapshot(spark, view, table_root(spark, data_dir, "vacancy_view"), ["country"])


def latest_vacancy_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered version of every vacancy, stored."""
    df = latest_versions(tables.read_vacancies(spark, data_dir))
    return _store_snapshot(spark, df, table_root(spark, data_dir, "latest_vacancies"))


def vacancy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every vacancy with the time it held and what changed, stored."""
    df = versions_of(tables.read_vacancies(spark, data_dir))
    return _store_snapshot(spark, df, table_root(spark, data_dir, "vacancy_history"))


def feed_changes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary of every feed message beside that of the delivered version valid at its time."""
    messages = feeds.typed_feed_rows(feeds.parse_feed(tables.read_table(spark, data_dir, "feed_records")))
    return feed_changes(messages, versions_of(tables.read_vacancies(spark, data_dir)))


CLEAN_COLUMNS = [c for c in TYPED_COLUMNS if c not in ("education", "batch")]


def clean_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One repaired row per vacancy of a report country, stored; the others go to a quarantine table."""
    latest = latest_versions(tables.read_vacancies(spark, data_dir)).drop("copies")
    latest = cut_lineage(latest.withColumn("report_country", cleaning.report_country(F.col("country"))))
    rejected = latest.where("report_country IS NULL").drop("report_country")
    write_load(rejected, table_root(spark, data_dir, "rejected_vacancies"))
    kept = latest.where("report_country IS NOT NULL").withColumn("country", F.col("report_country")).drop("report_country")
    named = cleaning.repair_names(kept, tables.load_state_keys(spark, data_dir))
    clean = cleaning.repair_numbers(named).withColumn("posted_on", F.col("posted_at").cast("date")).select(CLEAN_COLUMNS)
    return _store_snapshot(spark, clean, table_root(spark, data_dir, "clean_vacancies"))


def load_monthly_batch(spark: SparkSession, data_dir: str, batches: Sequence[str] | None = None) -> DataFrame:
    """Load monthly deliveries into the typed table, each month replacing its earlier load.

    ``batches`` lists 'YYYY-MM' months to load; None loads every month present,
    in one job. Returns the whole stored table.
    """
    typed = typed_vacancies(spark, data_dir)
    if batches is not None:
        typed = typed.filter(F.col("batch").isin(list(batches)))
    root = table_root(spark, data_dir, "monthly_vacancies")
    if batches is None:
        write_load(typed, root)
    else:
        write_load(typed, root, scope="batch", replaces=batches)
    return read_current(spark, root, typed.schema, scope="batch")


def load_first_readable_source(
    spark: SparkSession, data_dir: str, candidates: Sequence[str] | None = None
) -> DataFrame:
    """Vacancy rows from the first candidate location that reads.

    By default a corrected delivery at ``<data_dir>/vacancies_corrected.parquet``
    is preferred when present, then the regular table.
    """
    paths = list(candidates) if candidates is not None else [
        os.path.join(data_dir, "vacancies_corrected.parquet"),
        data_path(data_dir, "vacancies"),
    ]
    return tables.read_first_available(spark, paths)


def load_program_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The program catalog, checked for unique track codes and complete rows."""
    return tables.load_program_catalog(spark, data_dir)


def load_state_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """State keys per country, checked for repeated states and keys."""
    return tables.load_state_keys(spark, data_dir)


def load_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map features, checked for repeated ids and open rings."""
    return tables.load_boundaries(spark, data_dir)


def feed_order() -> list:
    """Version order of feed messages: latest fetched_at, then the larger record_id."""
    return [F.col("fetched_at"), F.col("record_id")]


def ingest_feed_to_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed, quarantine bad messages and upsert the newest version of each vacancy."""
    parsed = feeds.parse_feed(tables.read_table(spark, data_dir, "feed_records")).persist()
    write_load(feeds.quarantined(parsed), table_root(spark, data_dir, "feed_quarantine"))
    root = table_root(spark, data_dir, "feed_vacancies")
    upsert(spark, root, feeds.typed_feed_rows(parsed), feeds.FEED_VACANCY_SCHEMA, "vacancy_id", feed_order())
    parsed.unpersist()
    return read_versions(spark, root, feeds.FEED_VACANCY_SCHEMA, "vacancy_id", feed_order())


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages that cannot be ingested, with the reason; stored as the quarantine table."""
    parsed = feeds.parse_feed(tables.read_table(spark, data_dir, "feed_records"))
    return _store_snapshot(spark, feeds.quarantined(parsed), table_root(spark, data_dir, "feed_quarantine"))


MERGED_COLUMNS = [f.name for f in feeds.FEED_VACANCY_SCHEMA.fields if f.name != "record_id"] + ["source"]


def merge_feed_into_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vacancy in its newest known version, from the delivered table or the feed.

    The newer fetched_at wins; on equal times the feed version wins. The
    result is upserted into a stored table, so a repeated merge changes nothing.
    """
    delivered = conform(
        latest_versions(tables.read_vacancies(spark, data_dir)).drop("copies"),
        tables.education_rules(spark, data_dir),
    ).select(*MERGED_COLUMNS[:-1], F.lit("delivery").alias("source"))
    parsed = feeds.parse_feed(tables.read_table(spark, data_dir, "feed_records"))
    fed = feeds.newest_per_vacancy(feeds.typed_feed_rows(parsed)).select(
        *MERGED_COLUMNS[:-1], F.lit("feed").alias("source")
    )
    candidates = delivered.unionByName(fed)
    schema = T.StructType(
        [f for f in feeds.FEED_VACANCY_SCHEMA.fields if f.name != "record_id"]
        + [T.StructField("source", T.StringType())]
    )
    order = [F.col("fetched_at"), (F.col("source") == "feed").cast("int")]
    root = table_root(spark, data_dir, "merged_vacancies")
    upsert(spark, root, candidates, schema, "vacancy_id", order)
    return read_versions(spark, root, schema, "vacancy_id", order)
