"""Keyed upserts that write only the rows they bring.

An upsert appends its newest row per key as one load. Readers take the newest
version per key over all loads, so a small batch never rewrites the table, a
repeated batch changes nothing, and the table as it stood before any load stays
readable. :func:`compact` folds all loads into one when reading gets slow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plazas.sources.store import LOAD_COLUMN, load_exists, new_load_id, read_current, write_load


def newest_by(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple."""
    cols = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_v"))
        .select(key, *[F.col("_v")[c].alias(c) for c in cols])
    )


def read_table(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    key: str,
    order: Sequence[Column],
    before: str | None = None,
) -> DataFrame:
    """The newest version of every key, just before load ``before`` if given. Later loads win ties."""
    versions = read_current(spark, root, schema, before=before, with_load=True)
    return newest_by(versions, key, [*order, F.col(LOAD_COLUMN)]).select(schema.fieldNames())


def upsert(
    spark: SparkSession,
    root: str,
    rows: DataFrame,
    schema: T.StructType,
    key: str,
    order: Sequence[Column],
    load_id: str | None = None,
) -> tuple[str, DataFrame]:
    """Merge ``rows`` into the table at ``root``, newest ``order`` winning per ``key``.

    Returns the load id and the touched keys' rows: with ``sign`` -1 as they were
    before the load and with 1 as they are after it. Both come from one pass over
    the table. A load that exists is not written again.
    """
    load_id = load_id or new_load_id()
    if not load_exists(spark, root, load_id):
        write_load(newest_by(rows.select(*schema.fieldNames()), key, order), root, load_id=load_id, append=True)
    versions = read_current(spark, root, schema, with_load=True, through=load_id)
    touched = versions.join(rows.select(key).distinct(), key, "left_semi")
    row, version = F.struct(*schema.fieldNames()), F.struct(*order, F.col(LOAD_COLUMN))
    earlier = ~F.contains(F.col(LOAD_COLUMN), F.lit(f".{load_id}."))
    sides = touched.groupBy(key).agg(F.max_by(F.when(earlier, row), F.when(earlier, version)).alias("before"), F.max_by(row, version).alias("after"))
    both = F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("after").alias("row")))
    return load_id, sides.select(F.inline(both)).where("row IS NOT NULL").select("row.*", "sign")


def compact(spark: SparkSession, root: str, schema: T.StructType, key: str, order: Sequence[Column]) -> str:
    """Replace all loads of a table by one that holds the newest version of every key."""
    return write_load(read_table(spark, root, schema, key, order), root)
