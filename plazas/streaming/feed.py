"""Continuous ingestion of the scraper feed with Structured Streaming.

The feed is read as a file stream and every micro-batch runs, in
``foreachBatch``, the same parsing and upsert as the batch ingestion:

* invalid messages go to the quarantine table;
* valid ones are upserted into the typed vacancy table (only the batch's
  own rows are written), the newest ``fetched_at`` winning, so a message
  that arrives after a newer version of its vacancy changes nothing;
* monthly area counts and skill mention counts are kept current by adding the
  new version of each touched vacancy and retracting the version it replaced.

Every write of a micro-batch is a load named after the batch id and computed
from the tables as they stood before that load, so a micro-batch replayed after
a failure recomputes the same result and skips what it already wrote. Progress
lives in the stream checkpoint; restarting resumes where the last committed
batch ended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plazas.functions.text import month_of
from plazas.operators.profile import kind_mentions
from plazas.sources.feed import FEED_VACANCY_SCHEMA, QUARANTINE_SCHEMA, parse_feed, quarantined, typed_feed_rows
from plazas.sources.store import load_exists, read_current, write_load
from plazas.sources.tables import FEED_SCHEMA
from plazas.sources.upsert import read_table, upsert

AREA_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("vacancies", T.LongType()),
    ]
)

SKILL_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("skill", T.StringType()),
        T.StructField("mentions", T.LongType()),
    ]
)

def feed_order() -> list:
    """Version order of feed messages: latest fetched_at, then the larger record_id."""
    return [F.col("fetched_at"), F.col("record_id")]


@dataclass(frozen=True)
class FeedTables:
    """Locations of the tables and checkpoint of one feed stream."""

    root: str

    @property
    def vacancies(self) -> str:
        return f"{self.root}/vacancies"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def area_counts(self) -> str:
        return f"{self.root}/monthly_area_counts"

    @property
    def skill_counts(self) -> str:
        return f"{self.root}/skill_mentions"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _roll_forward(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    keys: list[str],
    measure: str,
    delta: DataFrame,
    load_id: str,
) -> None:
    """New snapshot of a count table: the counts before ``load_id`` plus ``delta``."""
    if load_exists(spark, root, load_id):
        return
    before = read_current(spark, root, schema, before=load_id)
    totals = (
        before.select(*keys, F.col(measure).alias("d"))
        .unionByName(delta.select(*keys, "d"))
        .groupBy(*keys)
        .agg(F.sum("d").alias(measure))
        .filter(F.col(measure) != 0)
    )
    write_load(totals.select(*schema.fieldNames()), root, load_id=load_id)


def process_feed_batch(batch: DataFrame, batch_id: int, tables: FeedTables) -> None:
    """Apply one micro-batch of feed messages to all feed tables."""
    spark = batch.sparkSession
    load_id = f"{batch_id:020d}"
    # Parsed anew for each use: a cached part of a file is many times as large as the file's.
    parsed = parse_feed(batch)
    if not load_exists(spark, tables.quarantine, load_id):
        write_load(quarantined(parsed), tables.quarantine, load_id=load_id, append=True)
    typed = typed_feed_rows(parsed)
    _, versions = upsert(
        spark, tables.vacancies, typed, FEED_VACANCY_SCHEMA, "vacancy_id", feed_order(), load_id=load_id
    )
    versions = versions.persist()

    area_delta = versions.select(
        "country", "area", month_of(F.col("posted_on")).alias("month"), F.col("sign").alias("d")
    )
    _roll_forward(
        spark, tables.area_counts, AREA_COUNT_SCHEMA, ["country", "area", "month"], "vacancies", area_delta, load_id
    )
    skill_delta = kind_mentions(
        versions.filter(F.col("country").isNotNull() & F.col("area").isNotNull()).select(
            "country", "area", "hard_skills", "soft_skills", "sign"
        )
    ).select("country", "area", "kind", "skill", F.col("sign").alias("d"))
    _roll_forward(
        spark,
        tables.skill_counts,
        SKILL_COUNT_SCHEMA,
        ["country", "area", "kind", "skill"],
        "mentions",
        skill_delta,
        load_id,
    )
    versions.unpersist()


def run_feed_stream(
    spark: SparkSession,
    source: str,
    tables: FeedTables,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Consume every feed file available at ``source`` (a folder or a glob) and stop.

    ``file_glob`` restricts the file names read (for a folder shared with other
    tables). The run can be stopped and restarted at any point.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, batch_id: process_feed_batch(df, batch_id, tables))
        .option("checkpointLocation", tables.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def feed_vacancies(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The typed vacancy table kept by the stream."""
    return read_table(spark, tables.vacancies, FEED_VACANCY_SCHEMA, "vacancy_id", feed_order())


def feed_quarantine(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Every quarantined message of the stream so far (all loads; each is one micro-batch)."""
    return read_current(spark, tables.quarantine, QUARANTINE_SCHEMA)


def monthly_area_counts(spark: SparkSession, tables: FeedTables) -> DataFrame:
    return read_current(spark, tables.area_counts, AREA_COUNT_SCHEMA)


def skill_mention_counts(spark: SparkSession, tables: FeedTables) -> DataFrame:
    return read_current(spark, tables.skill_counts, SKILL_COUNT_SCHEMA)
