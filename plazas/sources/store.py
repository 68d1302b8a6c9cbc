"""Tables stored as one folder per load, made visible by a commit record.

A write first puts its data in a folder of its own and then appends one small
record that names the folder and what it replaces. Readers look only at the
records, so a write that stops anywhere before its record changes nothing, a
retry starts over in a new folder, and a load without rows still replaces the
rows before it. Nothing is deleted: the table as it stood before any load stays
readable, and folders that no record needs can be removed by a retention job.

Loads count in the order in which they were written, whatever their ids look like,
so a stream may number its loads while other jobs compact the same table.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_COLUMN = "load"
RECORDS = "_loads"
RECORD_SCHEMA = "load string, at long, folder string, whole boolean, scopes array<string>"
# Folders are named by copies of the columns, so the real values, empty text
# included, stay in the files.
FOLDER_PREFIX = "by_"

_last_id = [0]
_lock = threading.Lock()


@dataclass(frozen=True)
class Load:
    """A committed load. ``whole`` replaces all earlier loads, else only the listed scope values."""

    load: str
    at: int
    folder: str
    whole: bool
    scopes: tuple[str, ...]


def _stamp() -> int:
    """Time in nanoseconds that never repeats or falls within a process."""
    with _lock:
        _last_id[0] = max(time.time_ns(), _last_id[0] + 1)
        return _last_id[0]


def new_load_id() -> str:
    """Load id unique across processes."""
    return f"{_stamp():020d}-{uuid.uuid4().hex[:12]}"


def loads(spark: SparkSession, root: str, before: str | None = None, through: str | None = None) -> list[Load]:
    """Committed loads in the order they were written, up to ``before`` without it or ``through`` with it.

    If that load isn't committed yet, these are all loads.
    """
    try:
        rows = spark.read.schema(RECORD_SCHEMA).json(f"{root}/{RECORDS}").collect()
    except AnalysisException:
        return []
    found: dict[str, Load] = {}
    for r in sorted(rows, key=lambda r: (r.at, r.folder)):
        if r.load == before:
            break
        found.setdefault(r.load, Load(r.load, r.at, r.folder, r.whole, tuple(r.scopes)))
        if r.load == through:
            break
    return list(found.values())


def load_exists(spark: SparkSession, root: str, load_id: str) -> bool:
    return any(x.load == load_id for x in loads(spark, root))


def write_load(
    df: DataFrame,
    root: str,
    scope: str | None = None,
    partition_by: Sequence[str] = (),
    load_id: str | None = None,
    replaces: Iterable[str] | None = None,
    append: bool = False,
) -> str:
    """Write ``df`` as a new load of the table at ``root`` and commit it; returns the load id.

    By default the load replaces the whole table. With ``scope`` it replaces the
    values of that column which it holds, or those in ``replaces``, rows or
    not. With ``append`` it adds to the loads before it. ``partition_by``
    columns only organise the files of one load.
    """
    spark = df.sparkSession
    load_id = load_id or new_load_id()
    at = _stamp()
    folder = f"{LOAD_COLUMN}={at:020d}.{load_id}.{uuid.uuid4().hex[:8]}"
    out = df.withColumns({FOLDER_PREFIX + c: F.col(c).cast("string") for c in partition_by})
    out.write.partitionBy(*(FOLDER_PREFIX + c for c in partition_by)).parquet(f"{root}/{folder}")
    scopes: list[str] = []
    if scope:
        stored = spark.read.schema(df.schema).parquet(f"{root}/{folder}")
        held = {r[0] for r in stored.select(F.col(scope).cast("string")).distinct().collect()}
        scopes = sorted(held | set(replaces or ()))
    record = spark.createDataFrame([(load_id, at, folder, not scope and not append, scopes)], RECORD_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{root}/{RECORDS}")
    return load_id


def read_current(
    spark: SparkSession, root: str, schema: T.StructType, scope: str | None = None, before: str | None = None, with_load: bool = False, through: str | None = None
) -> DataFrame:
    """The rows that no later load has replaced, with the columns of ``schema``.

    Only folders that still hold such rows are read. ``before`` gives the table
    as it stood before that load and ``through`` right after it; ``with_load`` adds a text that sorts rows by load.
    """
    current: dict[str, list[str] | None] = {}
    newest: dict[str, str] = {}
    for x in loads(spark, root, before, through):
        if x.whole:
            current, newest = {}, {}
        if scope and not x.whole:
            newest.update(dict.fromkeys(x.scopes, x.folder))
        else:
            current[x.folder] = None
    for value, folder in newest.items():
        current.setdefault(folder, []).append(value)
    columns = [*schema.fieldNames(), *([LOAD_COLUMN] if with_load else [])]
    stored = T.StructType([*schema.fields, T.StructField(LOAD_COLUMN, T.StringType())])
    if not current:
        return spark.createDataFrame([], stored).select(columns)
    table = spark.read.schema(stored).option("basePath", root).parquet(*(f"{root}/{folder}" for folder in current))
    if scope:
        value, wanted = F.col(scope).cast("string"), F.lit(False)
        for folder, values in current.items():
            here = F.col(LOAD_COLUMN) == folder.removeprefix(f"{LOAD_COLUMN}=")
            # Rows of a load of the whole table count where no later load replaced their scope.
            own = ~value.isin(list(newest)) if values is None else value.isin(values)
            wanted = wanted | (here & F.coalesce(own, F.lit(True)))
        table = table.where(wanted)
    return table.select(columns)
