"""Parsing of the raw scraper feed: one JSON message per scraped vacancy record.

Payloads are parsed with ``from_json`` under a fixed schema, on the executors,
with no Python. Text fields are read as text, so text sent as a number arrives
intact. Salary and experience keep the exact value of a JSON number, while a
quoted value must be a plain decimal, as in delivered workbooks. Dates take
'YYYY-MM-DD' with an optional time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plazas.functions.text import plain_number
from plazas.operators.conform import SALARY_TYPE

# Workbook headers of a feed message; two areas and two dates have two spellings.
PAYLOAD_FIELDS = [
    "ID",
    "Pais",
    "Estado",
    "Area Amplia",
    "Area.Amplia",
    "Titulo",
    "Fecha de Publicacion",
    "Fecha.de.Publicacion",
    "Educacion",
    "Educativo",
    "Salario_lo",
    "Salario_up",
    "Experiencia_yr",
    "Competencias_demandadas",
    "SoftSkills_demandadas",
    "Programa",
    "Trayecto",
]
PAYLOAD_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in PAYLOAD_FIELDS])

# Numeric fields are also read as exact decimals: rendered as text, a JSON number
# may come back in exponent form (1.455E7), which is not a plain decimal.
NUMERIC_FIELDS = ["Salario_lo", "Salario_up", "Experiencia_yr"]
NUMERIC_SCHEMA = T.StructType([T.StructField(name, T.DecimalType(38, 10)) for name in NUMERIC_FIELDS])

WHOLE_NUMBER = r"\A[0-9]+\z"
DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

FEED_VACANCY_SCHEMA = T.StructType(
    [
        T.StructField("vacancy_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("posted_on", T.DateType()),
        T.StructField("education_a", T.StringType()),
        T.StructField("education_b", T.StringType()),
        T.StructField("salary_lo", T.DecimalType(18, 2)),
        T.StructField("salary_hi", T.DecimalType(18, 2)),
        T.StructField("experience_years", T.DoubleType()),
        T.StructField("hard_skills", T.StringType()),
        T.StructField("soft_skills", T.StringType()),
        T.StructField("program_codes", T.StringType()),
        T.StructField("track_codes", T.StringType()),
        T.StructField("portal", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("record_id", T.LongType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("portal", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("batch", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _field(name: str) -> Column:
    return F.col("msg").getField(name)


def feed_number(name: str, data_type: str) -> Column:
    """A numeric field: text values parse as plain decimals, JSON numbers keep their value."""
    quoted = F.col("payload").rlike('"' + name + r'"\s*:\s*"')
    as_number = F.col("num").getField(name).try_cast(data_type)
    return F.when(quoted, plain_number(_field(name), data_type)).otherwise(as_number)


def feed_date(text: Column) -> Column:
    """Date of 'YYYY-MM-DD' optionally followed by ' HH:MM:SS'; any other form is null."""
    return F.when(text.rlike(DATE_TEXT), F.substring(text, 1, 10).try_cast("date"))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse every message; adds ``msg`` (the payload struct) and ``reason`` (null when valid).

    reason is 'not_json' when the payload is empty or not one JSON object, and
    'bad_id' when ID is missing, null, or not a whole number (JSON number or
    string of digits) that fits a long.
    """
    # Text after the object or a second object would go unseen, but breaks a list around it.
    listed = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    is_object = (F.size(listed) == 1) & F.json_object_keys(F.col("payload")).isNotNull()
    parsed = feed.withColumn("msg", F.from_json("payload", PAYLOAD_SCHEMA)).withColumn(
        "num", F.from_json("payload", NUMERIC_SCHEMA)
    )
    vacancy_id = F.when(_field("ID").rlike(WHOLE_NUMBER), _field("ID").try_cast("long"))
    return parsed.withColumn("vacancy_id", vacancy_id).withColumn(
        "reason",
        F.when(~F.coalesce(is_object, F.lit(False)), F.lit("not_json"))
        .when(F.col("vacancy_id").isNull(), F.lit("bad_id")),
    )


def typed_feed_rows(parsed: DataFrame) -> DataFrame:
    """Valid messages as typed vacancy rows, one per message."""
    return parsed.filter(F.col("reason").isNull()).select(
        "vacancy_id",
        _field("Pais").alias("country"),
        _field("Estado").alias("state"),
        F.coalesce(_field("Area Amplia"), _field("Area.Amplia")).alias("area"),
        _field("Titulo").alias("title"),
        feed_date(F.coalesce(_field("Fecha de Publicacion"), _field("Fecha.de.Publicacion"))).alias("posted_on"),
        _field("Educacion").alias("education_a"),
        _field("Educativo").alias("education_b"),
        feed_number("Salario_lo", SALARY_TYPE).alias("salary_lo"),
        feed_number("Salario_up", SALARY_TYPE).alias("salary_hi"),
        feed_number("Experiencia_yr", "double").alias("experience_years"),
        _field("Competencias_demandadas").alias("hard_skills"),
        _field("SoftSkills_demandadas").alias("soft_skills"),
        _field("Programa").alias("program_codes"),
        _field("Trayecto").alias("track_codes"),
        "portal",
        "fetched_at",
        "record_id",
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    """Messages that cannot be ingested, with the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "record_id", "portal", "fetched_at", "batch", "payload", "reason"
    )


def newest_per_vacancy(rows: DataFrame) -> DataFrame:
    """One row per vacancy_id: the latest fetched_at, ties to the larger record_id."""
    cols = [c for c in rows.columns if c != "vacancy_id"]
    return (
        rows.groupBy("vacancy_id")
        .agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "record_id")).alias("v"))
        .select("vacancy_id", *[F.col("v")[c].alias(c) for c in cols])
    )
