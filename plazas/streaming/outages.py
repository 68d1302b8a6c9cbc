"""Silences of each portal in the scraper feed, kept current as messages arrive.

What is stored per portal is not its messages but the stretches of time that they
cover: messages at most a day apart belong to one stretch. An outage is the time
between two stretches. A late message extends a stretch or joins two, so it
shortens, splits or removes an outage however late it comes, and the stored table
has one row more per portal than there were outages.

Every micro-batch writes its stretches, merged with those before it, as a load
named after the batch. A batch that is repeated after a stop finds its load and
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plazas.sources.store import load_exists, read_current, write_load
from plazas.sources.tables import FEED_SCHEMA

STRETCHES = "portal string, first timestamp_ntz, last timestamp_ntz"


def joined_stretches(parts: DataFrame, hours: int = 24) -> DataFrame:
    """Stretches (``portal``, ``first``, ``last``) with those that overlap or lie at most ``hours`` apart made one."""
    earlier = Window.partitionBy("portal").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("portal").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    reached = parts.withColumn("reached", F.max("last").over(earlier))
    starts = F.coalesce(F.col("first") > F.col("reached") + F.expr(f"INTERVAL {int(hours)} HOURS"), F.lit(True))
    numbered = reached.withColumn("starts", starts.cast("int")).withColumn("number", F.sum("starts").over(so_far))
    return numbered.groupBy("portal", "number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


def stretches(messages: DataFrame, hours: int = 24) -> DataFrame:
    """Stretches that messages cover. They are first reduced to one row per portal and hour."""
    hourly = messages.groupBy("portal", F.date_trunc("hour", "fetched_at").alias("hour")).agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    return joined_stretches(hourly.drop("hour"), hours)


def outages(covered: DataFrame) -> DataFrame:
    """The times between the stretches of each portal."""
    in_time = Window.partitionBy("portal").orderBy("first")
    gaps = covered.select("portal", F.col("last").alias("silent_from"), F.lead("first").over(in_time).alias("silent_to"))
    return gaps.where("silent_to IS NOT NULL")


def process_batch(batch: DataFrame, batch_id: int, root: str, hours: int = 24) -> None:
    """Merge the messages of one micro-batch into the stored stretches."""
    spark, load_id = batch.sparkSession, f"{batch_id:020d}"
    if load_exists(spark, root, load_id):
        return
    new = stretches(batch, hours)
    before = read_current(spark, root, new.schema, before=load_id)
    write_load(joined_stretches(before.unionByName(new), hours), root, load_id=load_id)


def run_outage_stream(spark: SparkSession, source: str, root: str, hours: int = 24, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every feed file available at ``source`` and return the outages of the whole feed so far.

    ``root`` holds the stored stretches and the stream's progress, so a later run goes on where this one ended.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source)
        .select("portal", "fetched_at")
        .writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, f"{root}/stretches", hours))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = spark.createDataFrame([], STRETCHES).schema
    return outages(read_current(spark, f"{root}/stretches", schema))
