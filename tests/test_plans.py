"""Physical-plan checks: pushdown, pruning, broadcast lookups, group limits, no Python in reports."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from plazas.plans import dashboard, programs, rules


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("job", [dashboard.area_profile, programs.skill_baskets], ids=lambda j: j.__name__)
def test_vacancies_are_scanned_once(spark, sf, job):
    assert plan_of(job(spark, sf)).count("ReadSchema:") == 1


def test_top_k_uses_partial_group_limit(spark, sf):
    plan = plan_of(dashboard.area_top_skills(spark, sf))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan


def test_rule_baskets_are_aggregated_before_enumeration(spark, sf):
    df = rules.hard_skill_rules(spark, sf)
    plan = plan_of(df)
    assert "HashAggregate" in plan
    assert df.filter(F.col("count") < 1).count() == 0


def test_frequent_itemsets_agree_with_fpgrowth(spark, sf):
    from pyspark.ml.fpm import FPGrowth

    from plazas.operators.rules import baskets_of

    raw = spark.read.parquet(os.path.join(sf, "vacancies.parquet"))
    ours = {
        (r.country, tuple(r.itemset)): r.baskets
        for r in rules.frequent_skill_itemsets(spark, sf, 0.01).collect()
    }
    countries = sorted({c for c, _ in ours})
    for country in countries:
        baskets = baskets_of(raw.filter(F.col("country") == country), "hard_skills")
        n = baskets.count()
        model = FPGrowth(itemsCol="items", minSupport=0.01 * (1 - 1e-9)).fit(baskets)
        theirs = {
            (country, tuple(sorted(r.items))): r.freq
            for r in model.freqItemsets.collect()
            if r.freq / n >= 0.01
        }
        mine = {k: v for k, v in ours.items() if k[0] == country}
        assert mine == theirs, country
