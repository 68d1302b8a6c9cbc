"""Helpers shared by the jobs: the lookups they read and where they store tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from plazas.session import shared_dir


# Version of the stored-table layout; a new layout starts new tables.
TABLE_FORMAT = "v4"


def table_root(spark: SparkSession, data_dir: str, name: str) -> str:
    """Shared folder of a stored table derived from the data folder ``data_dir``.

    Each source folder gets its own tables, so jobs over different deliveries
    never mix rows.
    """
    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(place.rstrip("/").encode()).hexdigest()[:12]
    return shared_dir(spark, "plazas-tables", TABLE_FORMAT, tag, name)
