"""Reports added beyond the dashboard's figures, checked against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import brute
from compare import assert_rows, vacancy_rows

from plazas.plans import dashboard


def nearest_rank(values, p):
    """Smallest value with at least a share p of the values at or below it."""
    ordered = sorted(values)
    return ordered[max(0, math.ceil(p * len(ordered)) - 1)]


def test_area_salary_percentiles(spark, data_dir):
    groups = defaultdict(list)
    for v in vacancy_rows(data_dir):
        lo, hi = brute.salary(v["salary_lo"]), brute.salary(v["salary_hi"])
        if v["country"] is None or v["area"] is None or lo is None or hi is None:
            continue
        groups[(v["country"], v["area"])].append(float((lo + hi) / 2))
    expected = [
        (*k, len(vals), nearest_rank(vals, 0.25), nearest_rank(vals, 0.5), nearest_rank(vals, 0.75))
        for k, vals in groups.items()
    ]
    cols = ["country", "area", "salaried", "p25", "median", "p75"]
    assert_rows(dashboard.area_salary_percentiles(spark, data_dir), expected, cols)


def test_skill_demand_growth(spark, data_dir):
    counts = Counter()
    for v in vacancy_rows(data_dir):
        if v["country"] is None or v["posted_at"] is None:
            continue
        for s in brute.mentions(v["hard_skills"]):
            counts[(v["country"], s, brute.month(v["posted_at"]))] += 1
    expected = []
    for (c, s, m), n in counts.items():
        prev_month = (m.replace(day=1) if m.month > 1 else m.replace(year=m.year - 1, month=12, day=1))
        prev_month = prev_month.replace(month=m.month - 1) if m.month > 1 else prev_month
        prev = counts.get((c, s, prev_month), 0)
        expected.append((c, s, m, n, prev, n - prev))
    cols = ["country", "skill", "month", "mentions", "previous_mentions", "change"]
    assert_rows(dashboard.skill_demand_growth(spark, data_dir), expected, cols)


def test_vacancy_reach_by_country(spark, data_dir):
    from plazas.plans import insights

    ids, months = defaultdict(set), defaultdict(set)
    for v in vacancy_rows(data_dir):
        if v["country"] is not None:
            ids[v["country"]].add(v["vacancy_id"])
            months[v["country"]].add(brute.month(v["posted_at"]))
    got = {r.country: r for r in insights.vacancy_reach_by_country(spark, data_dir).collect()}
    assert set(got) == set(ids)
    for c, s in ids.items():
        assert got[c].months == len(months[c])
        assert abs(got[c].distinct_vacancies - len(s)) <= max(2, 0.03 * len(s)), (c, got[c], len(s))


def test_state_skill_specialisation(spark, data_dir):
    per_state = Counter()
    for v in vacancy_rows(data_dir):
        if v["country"] is None or v["state"] is None:
            continue
        for s in brute.mentions(v["hard_skills"]):
            per_state[(v["country"], v["state"], s)] += 1
    state_tot, skill_tot, country_tot = Counter(), Counter(), Counter()
    for (c, st, s), n in per_state.items():
        state_tot[(c, st)] += n
        skill_tot[(c, s)] += n
        country_tot[c] += n
    expected = [
        (c, st, s, n, (n / state_tot[(c, st)]) / (skill_tot[(c, s)] / country_tot[c]))
        for (c, st, s), n in per_state.items()
    ]
    cols = ["country", "state", "skill", "mentions", "quotient"]
    assert_rows(dashboard.state_skill_specialisation(spark, data_dir), expected, cols)
