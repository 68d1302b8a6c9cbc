"""Rule mining, sketches, data quality and the area model, checked against brute force."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import brute
import pytest
from compare import assert_rows, table_rows, vacancy_rows

from plazas.operators import rules as rule_ops
from plazas.plans import insights, rules

RULE_COLS = ["antecedent", "consequent", "count", "support", "coverage", "confidence", "lift"]


def program_baskets(data_dir, program, field):
    slice_rows = brute.program_slice(vacancy_rows(data_dir), list(table_rows(data_dir, "program_catalog")))
    out = []
    for r in slice_rows:
        if r["program"] == program:
            b = brute.basket(r[field])
            if b is not None:
                out.append(b)
    return out


@pytest.mark.parametrize(
    "kind,field,anchors",
    [("hard", "hard_skills", ["sql", "excel"]), ("soft", "soft_skills", ["comunicacion", "liderazgo", "ausente"])],
)
def test_program_rules(spark, data_dir, kind, field, anchors):
    program = rules.DEFAULT_PROGRAM
    expected = brute.rules(program_baskets(data_dir, program, field), anchors)
    got = rules.program_rules(spark, data_dir, program, kind, anchors)
    assert_rows(got, expected, RULE_COLS)


def test_unknown_program_has_no_rules(spark, data_dir):
    assert rules.hard_skill_rules(spark, data_dir, program="no such program").isEmpty()


def test_top_skill_rules(spark, data_dir):
    program = rules.DEFAULT_PROGRAM
    expected = []
    for kind, field, anchors in (("hard", "hard_skills", rules.DEFAULT_HARD_ANCHORS), ("soft", "soft_skills", rules.DEFAULT_SOFT_ANCHORS)):
        found = brute.rules(program_baskets(data_dir, program, field), anchors)
        found.sort(key=lambda r: (-r[5], -r[2], ",".join(r[0]).encode("utf-32-be"), r[1].encode("utf-32-be")))
        for i, r in enumerate(found[:3]):
            expected.append((kind, i + 1, r[0], r[1], r[2], r[3], r[5], r[6]))
    cols = ["kind", "rank", "antecedent", "consequent", "count", "support", "confidence", "lift"]
    assert_rows(rules.top_skill_rules(spark, data_dir), expected, cols)


def test_area_skill_rules(spark, data_dir):
    baskets = [
        b
        for v in vacancy_rows(data_dir)
        if v["country"] == "Mexico" and v["area"] == "TI"
        for b in [brute.basket(v["hard_skills"])]
        if b is not None
    ]
    expected = brute.rules(baskets, ["sql", "python"])
    assert_rows(rules.area_skill_rules(spark, data_dir, "Mexico", "TI", "hard", ["sql", "python"]), expected, RULE_COLS)


def test_rules_on_made_up_baskets(spark):
    # Made-up baskets: a tiny program slice with known anchors, repeats and an empty item.
    baskets = [["excel", "python", "sql"], ["python", "sql"], ["excel", "redes"], ["excel", "sql"], ["NA"], [""], []]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    expected = brute.rules(baskets, ["sql", "excel"], 0.0001, 0.0005)
    assert_rows(rule_ops.association_rules(df, ["sql", "excel"]), expected, RULE_COLS)


def country_baskets(data_dir):
    out = defaultdict(list)
    for v in vacancy_rows(data_dir):
        if v["country"] is None:
            continue
        b = brute.basket(v["hard_skills"])
        if b is not None:
            out[v["country"]].append(b)
    return out


def test_skill_pair_lift(spark, data_dir):
    expected = []
    for c, bs in country_baskets(data_dir).items():
        n = len(bs)
        single = Counter(i for b in bs for i in b)
        pairs = Counter(p for b in bs for p in itertools.combinations(b, 2))
        for (a, b), t in pairs.items():
            expected.append((c, a, b, t, t / n, t * n / (single[a] * single[b])))
    cols = ["country", "skill_a", "skill_b", "together", "support", "lift"]
    assert_rows(rules.skill_pair_lift(spark, data_dir), expected, cols)


def test_frequent_skill_itemsets(spark, data_dir):
    expected = []
    for c, bs in country_baskets(data_dir).items():
        for s, k in brute.apriori([set(b) for b in bs], 0.005).items():
            expected.append((c, s, len(s), k, k / len(bs)))
    cols = ["country", "itemset", "size", "baskets", "support"]
    assert_rows(rules.frequent_skill_itemsets(spark, data_dir), expected, cols)


def test_frequent_itemsets_with_one_long_basket(spark):
    from plazas.operators.rules import frequent_itemsets

    # Made-up skills: six groups of eight that go together, and one vacancy that lists all 48.
    groups = [" ".join(f"s{g}{i}" for i in range(8)) for g in range(6)]
    rows = [("Mexico", g) for g in groups for _ in range(20)] + [("Mexico", " ".join(groups))]
    found = frequent_itemsets(spark.createDataFrame(rows, "country string, hard_skills string"), 0.05)
    assert [tuple(r) for r in found.groupBy("baskets").count().collect()] == [(21, 6 * (2**8 - 1))]


def test_latest_vacancy_versions(spark, data_dir):
    from plazas.plans import loads

    cols = list(table_rows(data_dir, "vacancies")[0].keys())
    groups = defaultdict(list)
    for v in vacancy_rows(data_dir):
        groups[v["vacancy_id"]].append(v)

    def order(v):
        return tuple((0, "") if v[c] is None else (1, v[c]) for c in cols)

    expected = []
    for vid, vs in groups.items():
        newest = max(v["fetched_at"] for v in vs)
        kept = min((v for v in vs if v["fetched_at"] == newest), key=order)
        expected.append((*[kept[c] for c in cols], len(vs)))
    assert_rows(loads.latest_vacancy_versions(spark, data_dir), expected, [*cols, "copies"])


def test_delivery_quality_report(spark, data_dir):
    import pandas as pd

    groups = defaultdict(list)
    for v in vacancy_rows(data_dir):
        groups[(v["batch"], v["portal"])].append(v)
    expected = []
    for (b, p), vs in groups.items():
        distinct = {tuple(sorted(((k, str(x)) for k, x in v.items()))) for v in vs}
        late = sum(
            1 for v in vs
            if v["posted_at"] is not None and pd.Timestamp(v["fetched_at"]) - pd.Timestamp(v["posted_at"]) > pd.Timedelta(days=31)
        )
        expected.append((b, p, len(vs), len({v["vacancy_id"] for v in vs}), late,
                         sum(1 for v in vs if v["posted_at"] is None), len(vs) - len(distinct)))
    cols = ["batch", "portal", "rows", "distinct_ids", "late", "null_posted", "exact_repeats"]
    assert_rows(insights.delivery_quality_report(spark, data_dir), expected, cols)


def test_salary_parse_failures(spark, data_dir):
    counts = Counter()
    for v in vacancy_rows(data_dir):
        for f in ("salary_lo", "salary_hi", "experience_years"):
            if v[f] is not None and not brute.PLAIN.fullmatch(v[f].strip(" ")):
                counts[(v["country"], f, v[f])] += 1
    expected = [(*k, n) for k, n in counts.items()]
    assert_rows(insights.salary_parse_failures(spark, data_dir), expected, ["country", "field", "value", "rows"])


def test_approximate_figures_within_bounds(spark, data_dir):
    mentions = defaultdict(Counter)
    distinct_skills = defaultdict(set)
    ids = defaultdict(set)
    for v in vacancy_rows(data_dir):
        if v["country"] is None:
            continue
        ms = brute.mentions(v["hard_skills"])
        mentions[v["country"]].update(ms)
        if v["area"] is not None and ms:
            distinct_skills[(v["country"], v["area"])].update(ms)
        ids[(v["country"], brute.month(v["posted_at"]))].add(v["vacancy_id"])

    top = {(r["country"], r["skill"]): r["mentions"] for r in insights.approx_top_hard_skills(spark, data_dir).collect()}
    for c, counter in mentions.items():
        total = sum(counter.values())
        for s, m in counter.items():
            if m >= 0.01 * total:
                assert (c, s) in top and abs(top[(c, s)] - m) <= 0.001 * total
            if m < 0.009 * total:
                assert (c, s) not in top

    got = {(r["country"], r["area"]): r["distinct_skills"] for r in insights.approx_distinct_skills_by_area(spark, data_dir).collect()}
    assert set(got) == set(distinct_skills)
    for k, s in distinct_skills.items():
        exact = len(s)
        assert got[k] == exact if exact < 100 else abs(got[k] - exact) <= 0.05 * exact

    got = {(r["country"], r["month"]): r["distinct_vacancies"] for r in insights.approx_distinct_vacancies_by_month(spark, data_dir).collect()}
    assert set(got) == set(ids)
    for k, s in ids.items():
        exact = len(s)
        assert got[k] == exact if exact < 1000 else abs(got[k] - exact) <= 0.02 * exact


def test_area_from_title(spark, data_root):
    import os

    from plazas.operators import classify
    from plazas.sources.tables import read_vacancies, stop_word_list

    data_dir = os.path.join(data_root, "sf0.01")
    out = insights.area_from_title(spark, data_dir)
    labels = {v["area"] for v in vacancy_rows(data_dir) if v["area"] is not None}
    rows = out.collect()
    missing = [v for v in vacancy_rows(data_dir) if v["area"] is None and v["title"] and any(ch.isalpha() for ch in v["title"])]
    assert len(rows) == len(missing)
    assert all(r["predicted_area"] in labels for r in rows)
    for folder in ("sf0.001", "sf0.01"):
        d = os.path.join(data_root, folder)
        accuracy = classify.holdout_accuracy(read_vacancies(spark, d), stop_word_list(spark, d))
        assert accuracy >= 0.75, (folder, accuracy)


def test_cross_portal_reposts_groups_same_job(spark):
    # Made-up postings: one job on two portals with accent/case/spacing drift, plus unrelated rows.
    from datetime import datetime

    from plazas.operators.reposts import cross_portal_reposts
    from plazas.sources.tables import RAW_VACANCY_SCHEMA

    base = dict.fromkeys(RAW_VACANCY_SCHEMA.fieldNames())
    def row(vid, portal, title, state="Villa Verde", day=5):
        return {**base, "vacancy_id": vid, "country": "Mexico", "state": state, "title": title, "portal": portal,
                "posted_at": datetime(2023, 3, day, 10), "fetched_at": datetime(2023, 3, 9), "batch": "2023-03"}
    data = [
        row(1, "bolsa-norte", "Técnico de  soporte"),
        row(2, "empleos-alfa", "tecnico de soporte."),
        row(3, "bolsa-norte", "Técnico de soporte"),
        row(4, "bolsa-norte", "Vendedor"),
        row(5, "portal-sur", "Vendedor", day=6),
        row(6, "portal-sur", "Chofer", state=" villa verde"),
        row(7, "portal-sur", "Chofer"),
        row(8, "portal-sur", "Vendedor", day=9),
        row(9, "bolsa-norte", "Analista senior de datos financieros"),
        row(10, "portal-sur", "Analista de datos financieros", day=4),
        row(11, "empleos-alfa", "Analista de crédito"),
    ]
    df = spark.createDataFrame(data, RAW_VACANCY_SCHEMA)
    got = {r["vacancy_id"]: r["repost_group"] for r in cross_portal_reposts(df).collect()}
    groups = defaultdict(set)
    for vacancy, group in got.items():
        groups[group].add(vacancy)
    # A changed word and a shift by a day still match; other days, places and jobs do not.
    assert sorted(map(sorted, groups.values())) == [[1, 2, 3], [4, 5], [9, 10]]


def test_a_busy_day_gives_one_row_a_wording_not_one_a_pair():
    # Made-up titles: many alike ones in one place, more than are all compared with each other.
    import itertools

    import numpy as np
    import pandas as pd

    from plazas.operators import reposts

    sets = [set(c) for n in (1, 3, 5, 6) for c in itertools.combinations("abcdefghijk", n)]
    days = np.arange(len(sets)) * 3 // len(sets)
    assert len(sets) > 2 * reposts.ALL_PAIRS
    words = [" ".join(sorted(s)) for s in sets]
    a, b = reposts.near_pairs(words, days)
    expected = {
        (i, j)
        for i, j in itertools.combinations(range(len(sets)), 2)
        if abs(days[i] - days[j]) <= 1 and 3 * len(sets[i] & sets[j]) >= 2 * len(sets[i] | sets[j])
    }
    assert set(zip(a.tolist(), b.tolist())) == expected and len(expected) > 5 * len(sets)
    postings = pd.DataFrame({"wording": np.arange(len(sets)), "words": words, "day": days})
    linked = reposts.linked_wordings(pd.concat([postings, postings]))
    assert len(linked) == len(sets) > linked["root"].nunique()


def test_a_busy_day_gives_one_row_a_posting_with_all_other_portals():
    import pandas as pd

    from plazas.operators.reposts import offered_elsewhere

    # Made-up postings: every title is near-identical, and one vacancy has the same id everywhere.
    rows = [(n % 9, 7 + n % 2, "asesor de ventas", n // 3, "abc"[n % 3]) for n in range(300)] + [(9, 7, "chofer", 1000, p) for p in "abc"]
    got = offered_elsewhere(pd.DataFrame(rows, columns=["wording", "day", "words", "vacancy_id", "portal"]))
    assert len(got) == 300 and set(got["vacancy_id"]) == set(range(100))
    assert all(set(o) == set("abc") - {p} for p, o in zip(got["portal"], got["others"]))
