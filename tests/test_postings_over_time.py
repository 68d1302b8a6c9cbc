"""Histories, cleaning, portals, seasons and skill significance against plain Python."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations

import brute
import pytest
from compare import assert_rows, collect, table_rows, vacancy_rows

from plazas.operators import cleaning, seasons
from plazas.operators.significance import chance_of_at_least
from plazas.plans import insights, loads, rules
from plazas.sources.tables import RAW_VACANCY_SCHEMA, read_vacancies

COLUMNS = RAW_VACANCY_SCHEMA.fieldNames()


def key(text):
    if text is None:
        return None
    plain = "".join(c for c in unicodedata.normalize("NFD", text.strip()) if not unicodedata.combining(c))
    return plain.lower()


def row_order(v):
    return tuple((0, "") if v[c] is None else (1, v[c]) for c in COLUMNS)


def latest_rows(data_dir):
    latest = {}
    for v in sorted(vacancy_rows(data_dir), key=row_order):
        if v["vacancy_id"] not in latest or v["fetched_at"] > latest[v["vacancy_id"]]["fetched_at"]:
            latest[v["vacancy_id"]] = v
    return list(latest.values())


def test_vacancy_history(spark, data_dir):
    content = [c for c in COLUMNS if c not in ("vacancy_id", "fetched_at", "batch")]
    deliveries = defaultdict(dict)
    for v in sorted(vacancy_rows(data_dir), key=row_order):
        deliveries[v["vacancy_id"]].setdefault(v["fetched_at"], v)
    expected = []
    for vacancy, rows in deliveries.items():
        versions = []
        for _, v in sorted(rows.items()):
            changed = [c for c in content if versions and versions[-1][1][c] != v[c]]
            if changed or not versions:
                versions.append((changed, v))
        ends = [v["fetched_at"] for _, v in versions[1:]] + [None]
        for n, ((changed, v), end) in enumerate(zip(versions, ends, strict=True), 1):
            expected.append((vacancy, n, v["fetched_at"], end, changed, *(v[c] for c in content)))
    cols = ["vacancy_id", "version", "valid_from", "valid_to", "changed", *content]
    df = loads.vacancy_history(spark, data_dir)
    assert df.columns == cols
    assert_rows(df, expected, cols)


def test_portal_overlap(spark, data_dir):
    postings, places = defaultdict(set), defaultdict(set)
    for v in (*vacancy_rows(data_dir), *table_rows(data_dir, "syndicated_vacancies")):
        postings[v["portal"]].add(v["vacancy_id"])
        words = frozenset(re.findall(r"[^\W_]+", key(v["title"] or "")))
        if v["country"] is not None and v["state"] is not None and v["posted_at"] is not None and words:
            places[key(v["country"]), key(v["state"])].add((v["posted_at"].date(), words, v["vacancy_id"], v["portal"]))
    shared = defaultdict(set)
    for rows in places.values():
        by_day = defaultdict(list)
        for r in rows:
            by_day[r[0].toordinal()].append(r)
        for day, words, vacancy, portal in rows:
            for shift in (-1, 0, 1):
                for _, other_words, other, other_portal in by_day[day.toordinal() + shift]:
                    if vacancy != other and portal != other_portal and 3 * len(words & other_words) >= 2 * len(words | other_words):
                        shared[portal, other_portal].add(vacancy)
    expected = [(p, q, len(postings[p]), len(shared[p, q]), len(shared[p, q]) / len(postings[p])) for p in postings for q in postings if p != q]
    assert any(row[3] for row in expected)
    assert_rows(insights.portal_overlap(spark, data_dir), expected, ["portal", "other_portal", "postings", "also_on_other", "share"])


def monthly(rows):
    series = defaultdict(Counter)
    for v in rows:
        if v["country"] is not None and v["area"] is not None and v["posted_at"] is not None:
            series[v["country"], v["area"]][v["posted_at"].year * 12 + v["posted_at"].month - 1] += 1
    return series


def test_seasonal_demand(spark, data_dir):
    expected = []
    for (country, area), counts in monthly(vacancy_rows(data_dir)).items():
        months = range(min(counts), max(counts) + 1)
        trend = {
            m: (counts[m - 6] / 2 + counts[m + 6] / 2 + sum(counts[m + i] for i in range(-5, 6))) / 12
            for m in months if m - 6 in months and m + 6 in months
        }
        d = defaultdict(list)
        for m, t in trend.items():
            d[m % 12].append(counts[m] - t)
        means = {m: sum(x) / len(x) for m, x in d.items()}
        level = sum(means.values()) / 12
        for m in months:
            season = round(means[m % 12] - level, 4) + 0.0 if len(means) == 12 else None
            expected.append((country, area, date(m // 12, m % 12 + 1, 1), counts[m], round(trend[m], 4) if m in trend else None, season))
    got = insights.seasonal_demand(spark, data_dir).selectExpr(
        "country", "area", "month", "vacancies", "round(trend, 4) trend", "round(seasonal, 4) + 0.0D seasonal"
    )
    near = {(r[0], r[1], r[2]): r[3:] for r in expected}
    rows = got.collect()
    assert len(rows) == len(near)
    for r in rows:
        want = near[r.country, r.area, r.month]
        assert r.vacancies == want[0]
        assert r.trend == pytest.approx(want[1], abs=2e-4) and r.seasonal == pytest.approx(want[2], abs=2e-4)


def test_forecast_beats_or_nears_the_yearly_mean(spark, data_dir):
    raw = read_vacancies(spark, data_dir)
    series = monthly(vacancy_rows(data_dir))
    end = max(v["posted_at"].year * 12 + v["posted_at"].month - 1 for v in vacancy_rows(data_dir) if v["posted_at"])
    cut = end - 5
    forecast = seasons.forecast_area_demand(raw.where(raw.posted_at < datetime(cut // 12, cut % 12 + 1, 1))).collect()
    error = plain = 0.0
    for r in forecast:
        counts = series[r.country, r.area]
        year = [counts[m] for m in range(max(min(counts), cut - 12), cut)]
        actual = counts[r.month.year * 12 + r.month.month - 1]
        error += abs(r.expected - actual)
        plain += abs(sum(year) / len(year) - actual)
    assert len(forecast) == 6 * sum(min(c) < cut for c in series.values())
    assert error <= 1.05 * plain


def test_clean_vacancies(spark, data_dir):
    countries = {key(c): c for c in cleaning.COUNTRIES}
    kept = [v for v in latest_rows(data_dir) if key(v["country"]) in countries]
    states = {}
    for s in sorted(table_rows(data_dir, "state_keys"), key=lambda s: s["state"]):
        states.setdefault((s["country"], key(s["state"])), s["state"])
    spellings = defaultdict(Counter)
    for v in kept:
        spellings[key(v["area"])][v["area"]] += 1
    areas = {k: min(c, key=lambda a: (-c[a], a or "")) for k, c in spellings.items()}
    expected = []
    for v in kept:
        country = countries[key(v["country"])]
        state = states.get((country, key(v["state"])), v["state"] and v["state"].strip())
        expected.append((v["vacancy_id"], country, state, areas[key(v["area"])], v["posted_at"] and v["posted_at"].date(), v["portal"]))
    df = loads.clean_vacancies(spark, data_dir)
    assert_rows(df, expected, ["vacancy_id", "country", "state", "area", "posted_on", "portal"])
    assert df.where("salary_lo > salary_hi").isEmpty()


def test_repaired_numbers(spark):
    texts = {"12,000": 12000, " $ 1,234,567.5 ": 1234567.5, "3 años": 3, "1,5": None, "12,0000": None, "$$5": None, "a convenir": None, "": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.n for r in df.select("t", cleaning.repaired_number(df.t, "double").alias("n")).collect()}
    assert got == texts


def test_chance_of_joint_baskets():
    for total, n_a, n_b in ((12, 5, 7), (40, 3, 30), (60, 20, 25)):
        ways = [math.comb(n_a, k) * math.comb(total - n_a, n_b - k) if n_b >= k else 0 for k in range(n_a + 1)]
        for k in range(n_a + 1):
            assert chance_of_at_least(k, n_a, n_b, total) == pytest.approx(sum(ways[k:]) / math.comb(total, n_b), rel=1e-9, abs=1e-12)


def test_significant_skill_pairs(spark, data_dir):
    slices = brute.program_slice(latest_rows(data_dir), table_rows(data_dir, "program_catalog"))
    baskets = defaultdict(dict)
    for v in slices:
        for kind in ("hard", "soft"):
            if items := sorted({s for s in brute.mentions(v[f"{kind}_skills"]) if s}):
                baskets[v["program"], kind][v["vacancy_id"]] = items
    expected = []
    for group, by_vacancy in baskets.items():
        single = Counter(s for items in by_vacancy.values() for s in items)
        pairs = Counter(p for items in by_vacancy.values() for p in combinations(items, 2))
        total = len(by_vacancy)
        p = {(a, b): chance_of_at_least(n, *sorted((single[a], single[b])), total) for (a, b), n in pairs.items()}
        bound = max((x for rank, x in enumerate(sorted(p.values()), 1) if x <= rank / len(p) * 0.05), default=-1)
        expected += [(*group, a, b, n, single[a] * single[b] / total, p[a, b] <= bound) for (a, b), n in pairs.items()]
    assert {row[-1] for row in expected} == {True, False}
    assert_rows(rules.significant_skill_pairs(spark, data_dir), expected, ["program", "kind", "skill_a", "skill_b", "together", "expected", "significant"])
