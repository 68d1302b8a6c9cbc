"""Explicit schemas and readers for the vacancy table and its lookups.

Every reader passes a fixed schema, so no job depends on type inference and a
scan only reads the columns a query selects. Lookup tables are tiny and fixed;
their readers validate the keys the joins rely on.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plazas.session import data_path

log = logging.getLogger(__name__)

# Raw vacancy rows as delivered: nothing is cast or cleaned.
RAW_VACANCY_SCHEMA = T.StructType(
    [
        T.StructField("vacancy_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("posted_at", T.TimestampNTZType()),
        T.StructField("education_a", T.StringType()),
        T.StructField("education_b", T.StringType()),
        T.StructField("salary_lo", T.StringType()),
        T.StructField("salary_hi", T.StringType()),
        T.StructField("experience_years", T.StringType()),
        T.StructField("hard_skills", T.StringType()),
        T.StructField("soft_skills", T.StringType()),
        T.StructField("program_codes", T.StringType()),
        T.StructField("track_codes", T.StringType()),
        T.StructField("portal", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("batch", T.StringType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("portal", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("batch", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

PROGRAM_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("program", T.StringType()),
        T.StructField("program_code", T.StringType()),
        T.StructField("track", T.StringType()),
        T.StructField("track_code", T.StringType()),
    ]
)

STATE_KEYS_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("geo_key", T.StringType()),
    ]
)

BOUNDARY_SCHEMA = T.StructType(
    [
        T.StructField("feature_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("geo_key", T.StringType()),
        T.StructField(
            "coordinates",
            T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
        ),
    ]
)

EDUCATION_SYNONYM_SCHEMA = T.StructType(
    [
        T.StructField("rule_no", T.IntegerType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("replacement", T.StringType()),
    ]
)

STOP_WORD_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

SCHEMAS = {
    "vacancies": RAW_VACANCY_SCHEMA,
    "syndicated_vacancies": RAW_VACANCY_SCHEMA,
    "feed_records": FEED_SCHEMA,
    "program_catalog": PROGRAM_CATALOG_SCHEMA,
    "state_keys": STATE_KEYS_SCHEMA,
    "boundaries": BOUNDARY_SCHEMA,
    "education_synonyms": EDUCATION_SYNONYM_SCHEMA,
    "stop_words": STOP_WORD_SCHEMA,
}

def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder under its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(data_path(data_dir, name))


def read_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vacancies")


def read_all_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered vacancies together with those that portals pass on to each other."""
    return read_vacancies(spark, data_dir).unionByName(read_table(spark, data_dir, "syndicated_vacancies"))


def read_first_available(
    spark: SparkSession, paths: list[str], fmt: str = "parquet", schema: T.StructType | None = None
) -> DataFrame:
    """Read the first location of ``paths`` that loads; later ones are not read.

    Each failing location is logged and skipped. When none loads the call
    raises an error naming every location tried.
    """
    failures = []
    for path in paths:
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        try:
            df = reader.load(path)
            # Resolving the schema touches the files, so unreadable data fails here.
            df.schema
            if schema is not None:
                df.limit(0).collect()
        except Exception as err:
            log.warning("cannot read %s: %s", path, str(err).splitlines()[0] if str(err) else err)
            failures.append(path)
            continue
        return df
    raise FileNotFoundError(f"none of the candidate locations could be read: {failures}")


def _repeats(df: DataFrame, *columns: str) -> list:
    """Up to ten values of ``columns`` that several rows share."""
    return df.groupBy(*columns).count().where("count > 1").select(*columns).orderBy(*columns).head(10)


def load_program_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program/track catalog; fails when a column is null or a track code repeats."""
    df = read_table(spark, data_dir, "program_catalog")
    if not df.where(" OR ".join(f"{c} IS NULL" for c in df.columns)).isEmpty():
        raise ValueError("program_catalog has a null value")
    if repeated := _repeats(df, "track_code"):
        raise ValueError(f"program_catalog repeats track codes {[r.track_code for r in repeated]}")
    return df


def load_state_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-to-map-key lists; keys stay text. Fails on repeated (country, state) or (country, key)."""
    df = read_table(spark, data_dir, "state_keys")
    if _repeats(df, "country", "state"):
        raise ValueError("state_keys repeats a (country, state)")
    if _repeats(df, "country", "geo_key"):
        raise ValueError("state_keys repeats a (country, geo_key)")
    return df


def load_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map features with nested polygon coordinates.

    Validation runs as one Spark aggregate: the job fails when a feature id
    repeats or a ring's first vertex differs from its last.
    """
    df = read_table(spark, data_dir, "boundaries")
    open_rings = F.size(
        F.filter(
            F.flatten("coordinates"),
            lambda ring: (F.size(ring) == 0)
            | ~F.coalesce(F.element_at(ring, 1) == F.element_at(ring, -1), F.lit(False)),
        )
    )
    check = (
        df.groupBy("feature_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(open_rings).alias("open_rings"))
        .agg(
            F.sum(F.when(F.col("rows") > 1, 1).otherwise(0)).alias("repeated"),
            F.coalesce(F.sum("open_rings"), F.lit(0)).alias("open_rings"),
        )
        .first()
    )
    if check["repeated"]:
        raise ValueError("boundaries repeats a feature_id")
    if check["open_rings"]:
        raise ValueError(f"boundaries has {check['open_rings']} open rings")
    return df


def education_rules(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    """Ordered (pattern, replacement) pairs of the education synonym table."""
    df = read_table(spark, data_dir, "education_synonyms")
    rows = df.orderBy("rule_no").collect()
    return [(r.pattern, r.replacement) for r in rows]


def stop_word_list(spark: SparkSession, data_dir: str) -> list[str]:
    """Stop words, as stored (lower case)."""
    rows = read_table(spark, data_dir, "stop_words").distinct().collect()
    return sorted({r.word for r in rows if r.word is not None})


# One GeoJSON Feature per line: properties carry the feature id, country and
# map key; geometry is a Polygon or MultiPolygon in [lon, lat] order.
GEOJSON_FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "properties",
            T.StructType(
                [
                    T.StructField("feature_id", T.StringType()),
                    T.StructField("country", T.StringType()),
                    T.StructField("geo_key", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "geometry",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField("coordinates", T.StringType()),
                ]
            ),
        ),
    ]
)


def read_geojson_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Map features from GeoJSON lines, in the boundary table's shape.

    Polygons become one-part multipolygons, so every row has the nesting
    (part, ring, vertex, [lon, lat]). Keys stay text.
    """
    raw = spark.read.schema(GEOJSON_FEATURE_SCHEMA).json(path)
    polygon = F.from_json(F.col("geometry.coordinates"), "array<array<array<double>>>")
    multi = F.from_json(F.col("geometry.coordinates"), "array<array<array<array<double>>>>")
    coords = F.when(F.col("geometry.type") == "Polygon", F.array(polygon)).otherwise(multi)
    return raw.select(
        F.col("properties.feature_id").alias("feature_id"),
        F.col("properties.country").alias("country"),
        F.col("properties.geo_key").alias("geo_key"),
        coords.alias("coordinates"),
    )
