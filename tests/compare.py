"""Comparison of Spark results with expected rows, as multisets with float tolerance."""

from __future__ import annotations

import datetime
from collections import Counter
from decimal import Decimal
from functools import lru_cache

from pyspark.sql import DataFrame

import brute
from conftest import read_pd


def norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v
    return v


def collect(df: DataFrame, cols) -> Counter:
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def assert_rows(df: DataFrame, expected, cols):
    got = collect(df, cols)
    want = Counter(tuple(norm(v) for v in row) for row in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:5]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:5]}"
    )


@lru_cache(maxsize=None)
def vacancy_rows(data_dir: str):
    return tuple(brute.rows(read_pd(data_dir, "vacancies")))


@lru_cache(maxsize=None)
def table_rows(data_dir: str, table: str):
    return tuple(brute.rows(read_pd(data_dir, table)))


@lru_cache(maxsize=None)
def rules_of(data_dir: str):
    syn = read_pd(data_dir, "education_synonyms").sort_values("rule_no")
    return tuple(zip(syn.pattern, syn.replacement))


@lru_cache(maxsize=None)
def stop_of(data_dir: str):
    return brute.stop_pattern(read_pd(data_dir, "stop_words").word.tolist())
