"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from plazas.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(app_name="plazas-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def read_pd(data_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{table}.parquet"))
