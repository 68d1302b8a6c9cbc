"""Streaming jobs over the scraper feed, run to completion over what is available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plazas.plans.common import table_root
from plazas.session import data_path
from plazas.streaming import feed as stream
from plazas.streaming.outages import run_outage_stream


def feed_stream_tables(spark: SparkSession, data_dir: str) -> stream.FeedTables:
    return stream.FeedTables(table_root(spark, data_dir, "feed_stream"))


def run_feed(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> stream.FeedTables:
    """Consume the available feed of ``data_dir``; a second run resumes from the checkpoint."""
    tables = feed_stream_tables(spark, data_dir)
    # The glob matches the feed whether it is one Parquet file or a folder of parts.
    source = data_path(data_dir, "feed_records") + "*"
    stream.run_feed_stream(spark, source, tables, max_files_per_trigger)
    return tables


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed vacancy table kept current by the feed stream."""
    return stream.feed_vacancies(spark, run_feed(spark, data_dir))


def stream_monthly_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly vacancy counts per country and area kept current by the feed stream."""
    return stream.monthly_area_counts(spark, run_feed(spark, data_dir))


def stream_skill_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill mention counts per country and area kept current by the feed stream."""
    return stream.skill_mention_counts(spark, run_feed(spark, data_dir))


def portal_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times of more than a day in which a portal sent nothing, kept current by a stream."""
    return run_outage_stream(spark, data_path(data_dir, "feed_records") + "*", table_root(spark, data_dir, "portal_outages"))
