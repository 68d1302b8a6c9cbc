"""Spark session settings and the shared folder jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast choice,
# partition coalescing, skew splitting), UTC session time so dates do not move
# with the machine, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


# Private folders of local sessions started without spark.checkpoint.dir.
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(
    app_name: str = "plazas",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so each
    shuffle partition holds roughly 128-256 MB at the target data volume.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """Folder under the session's checkpoint directory, shared by all executors.

    The cluster names that folder in ``spark.checkpoint.dir``; paths under it
    stay the same across sessions, so stored tables and stream checkpoints are
    found again after a restart. Only a local session without the setting gets
    a fresh private folder, so tests and laptop runs work without set-up; a
    cluster session without it is an error, because a machine-local folder
    would not be visible to other executors.
    """
    context = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or _LOCAL_ROOTS.get(context.applicationId)
        or context.getCheckpointDir()
    )
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="plazas-")
        _LOCAL_ROOTS[context.applicationId] = root
        context.setCheckpointDir(root)
    return "/".join([root.rstrip("/"), *parts])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and read it from there.

    Used where a result feeds several branches or iterations: it is computed
    once, later stages do not replay its lineage, and a lost executor does not
    force recomputation from the source.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession, "checkpoints"))
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it from there.

    Does what :func:`cut_lineage` does, and Spark learns the true size. A
    checkpoint keeps the estimate of its plan, which multiplies with every join of
    a loop until planning itself fails, and hides that a table is small.
    """
    path = shared_dir(df.sparkSession, "steps", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def data_path(data_dir: str, table: str) -> str:
    """Location of one Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")
