"""Dashboard reports compared with row-by-row Python versions of their definitions."""

from __future__ import annotations

from collections import Counter, defaultdict

import brute
from compare import assert_rows, rules_of, vacancy_rows

from plazas.operators import profile
from plazas.plans import dashboard


def edu(v, data_dir):
    return brute.normalize_education(v["education_a"], v["education_b"], rules_of(data_dir))


def slices(data_dir):
    """(country, level, area, row) for rows with a country and an area."""
    for v in vacancy_rows(data_dir):
        if v["country"] is None or v["area"] is None:
            continue
        for level in brute.levels_of(edu(v, data_dir)):
            yield v["country"], level, v["area"], v


def test_normalize_education(spark, data_dir):
    counts = Counter((v["education_a"], v["education_b"]) for v in vacancy_rows(data_dir))
    expected = [(a, b, brute.normalize_education(a, b, rules_of(data_dir)), n) for (a, b), n in counts.items()]
    assert_rows(dashboard.normalize_education(spark, data_dir), expected, ["education_a", "education_b", "education", "vacancies"])


def test_area_total(spark, data_dir):
    counts = Counter(v["area"] for v in vacancy_rows(data_dir) if v["area"] is not None)
    assert_rows(dashboard.area_total(spark, data_dir), counts.items(), ["area", "vacancies"])


def test_area_profile(spark, data_dir):
    totals = Counter(v["area"] for v in vacancy_rows(data_dir) if v["area"] is not None)
    groups = defaultdict(list)
    for c, lv, a, v in slices(data_dir):
        groups[(c, lv, a)].append(v)
    expected = []
    for (c, lv, a), vs in groups.items():
        sal = [(brute.salary(v["salary_lo"]), brute.salary(v["salary_hi"])) for v in vs]
        sal = [(lo, hi) for lo, hi in sal if lo is not None and hi is not None]
        exp = [e for e in (brute.experience(v["experience_years"]) for v in vs) if e is not None]
        expected.append((c, lv, a, len(vs), brute.mean_salary(sal), brute.mean_exp(exp), totals[a]))
    cols = ["country", "level", "area", "vacancies", "mean_salary", "mean_experience", "area_total"]
    assert_rows(dashboard.area_profile(spark, data_dir), expected, cols)


def test_area_monthly_trend(spark, data_dir):
    counts = Counter((c, lv, a, brute.month(v["posted_at"])) for c, lv, a, v in slices(data_dir))
    expected = [(*k, n) for k, n in counts.items()]
    assert_rows(dashboard.area_monthly_trend(spark, data_dir), expected, ["country", "level", "area", "month", "vacancies"])


def test_mean_experience_level_means(spark, data_dir):
    groups = defaultdict(lambda: defaultdict(list))
    seen = set()
    for c, lv, a, v in slices(data_dir):
        seen.add((c, lv, a))
        e = brute.experience(v["experience_years"])
        if e is not None:
            groups[(c, lv, a)][edu(v, data_dir)].append(e)
    expected = []
    for key in seen:
        means = [sum(vals) / len(vals) for vals in groups[key].values()]
        m = brute.half_even(sum(means) / len(means), 1) if means else None
        expected.append((*key, m, len(means)))
    cols = ["country", "level", "area", "mean_experience", "groups"]
    assert_rows(dashboard.mean_experience_level_means(spark, data_dir), expected, cols)


def mention_rows(data_dir):
    for v in vacancy_rows(data_dir):
        for kind, field in (("hard", "hard_skills"), ("soft", "soft_skills")):
            for s in brute.mentions(v[field]):
                yield v, kind, s


def test_skill_mentions(spark, data_dir):
    counts = Counter(
        (v["country"], v["area"], kind, s)
        for v, kind, s in mention_rows(data_dir)
        if v["country"] is not None and v["area"] is not None
    )
    expected = [(*k, n) for k, n in counts.items()]
    assert_rows(dashboard.skill_mentions(spark, data_dir), expected, ["country", "area", "kind", "skill", "mentions"])


def test_area_top_skills(spark, data_dir):
    groups = defaultdict(Counter)
    for v, kind, s in mention_rows(data_dir):
        if v["country"] is None or v["area"] is None:
            continue
        for lv in brute.levels_of(edu(v, data_dir)):
            groups[(v["country"], lv, v["area"], kind)][s] += 1
    expected = [(*key, s, n, r) for key, s, n, r in brute.rank_top(groups, 3)]
    cols = ["country", "level", "area", "kind", "skill", "mentions", "rank"]
    assert_rows(dashboard.area_top_skills(spark, data_dir), expected, cols)


def test_education_level_mix(spark, data_dir):
    counts = Counter()
    countries = set()
    for v in vacancy_rows(data_dir):
        if v["country"] is None:
            continue
        countries.add(v["country"])
        for lv in brute.levels_of(edu(v, data_dir)):
            counts[(v["country"], lv)] += 1
    expected = []
    for c in countries:
        for lv in [*brute.LEVELS, "Todos"]:
            expected.append((c, lv, counts[(c, lv)], counts[(c, lv)] / counts[(c, "Todos")]))
    assert_rows(dashboard.education_level_mix(spark, data_dir), expected, ["country", "level", "vacancies", "share"])


def test_education_token_counts(spark, data_dir):
    counts = Counter()
    for v in vacancy_rows(data_dir):
        for t in dict.fromkeys(edu(v, data_dir).split(",")):
            counts[(v["country"], t)] += 1
    expected = [(c, t, n, t in brute.LEVELS) for (c, t), n in counts.items()]
    assert_rows(dashboard.education_token_counts(spark, data_dir), expected, ["country", "token", "vacancies", "is_level"])


def profile_rows(data_dir, keys):
    groups = defaultdict(list)
    for v in vacancy_rows(data_dir):
        if any(v[k] is None for k in keys):
            continue
        groups[tuple(v[k] for k in keys)].append(v)
    for key, vs in groups.items():
        sal = [(brute.salary(v["salary_lo"]), brute.salary(v["salary_hi"])) for v in vs]
        sal = [(lo, hi) for lo, hi in sal if lo is not None and hi is not None]
        exp = [e for e in (brute.experience(v["experience_years"]) for v in vs) if e is not None]
        yield key, vs, sal, exp


def test_state_profile(spark, data_dir):
    expected = [
        (*key, len(vs), brute.mean_salary(sal), brute.mean_exp(exp))
        for key, vs, sal, exp in profile_rows(data_dir, ["country", "state"])
    ]
    cols = ["country", "state", "vacancies", "mean_salary", "mean_experience"]
    assert_rows(dashboard.state_profile(spark, data_dir), expected, cols)


def test_area_profile_by_state(spark, data_dir):
    expected = [
        (*key, len(vs), brute.mean_salary(sal), brute.mean_exp(exp))
        for key, vs, sal, exp in profile_rows(data_dir, ["country", "state", "area"])
    ]
    cols = ["country", "state", "area", "vacancies", "mean_salary", "mean_experience"]
    assert_rows(dashboard.area_profile_by_state(spark, data_dir), expected, cols)


def test_salary_by_state_area(spark, data_dir):
    expected = [
        (*key, len(sal), brute.mean_salary(sal))
        for key, vs, sal, exp in profile_rows(data_dir, ["country", "state", "area"])
        if sal
    ]
    cols = ["country", "state", "area", "salaried", "mean_salary"]
    assert_rows(dashboard.salary_by_state_area(spark, data_dir), expected, cols)


def test_state_monthly_trend(spark, data_dir):
    counts = Counter(
        (v["country"], v["state"], v["area"], brute.month(v["posted_at"]))
        for v in vacancy_rows(data_dir)
        if v["country"] is not None and v["state"] is not None and v["area"] is not None
    )
    expected = [(*k, n) for k, n in counts.items()]
    assert_rows(dashboard.state_monthly_trend(spark, data_dir), expected, ["country", "state", "area", "month", "vacancies"])


def test_skill_monthly_mentions(spark, data_dir):
    mentions, rows = Counter(), Counter()
    for v in vacancy_rows(data_dir):
        if v["country"] is None:
            continue
        ms = brute.mentions(v["hard_skills"])
        key = (v["country"], brute.month(v["posted_at"]))
        for s, n in Counter(ms).items():
            mentions[(*key, s)] += n
            rows[(*key, s)] += 1
    expected = [(*k, n, rows[k]) for k, n in mentions.items()]
    cols = ["country", "month", "skill", "mentions", "vacancies"]
    assert_rows(dashboard.skill_monthly_mentions(spark, data_dir), expected, cols)


def test_state_top_areas(spark, data_dir):
    groups = defaultdict(Counter)
    for v in vacancy_rows(data_dir):
        if v["country"] is not None and v["state"] is not None:
            groups[(v["country"], v["state"])][v["area"]] += 1
    expected = [(*key, a, n, r) for key, a, n, r in brute.rank_top(groups, 3)]
    assert_rows(dashboard.state_top_areas(spark, data_dir), expected, ["country", "state", "area", "vacancies", "rank"])


def test_top_areas_in_states(spark, data_dir):
    chosen = {"Villa Verde", "Río Verde", "Nueva Nopal"}
    counts = Counter(
        v["area"] for v in vacancy_rows(data_dir) if v["country"] == "Mexico" and v["state"] in chosen
    )
    expected = [(a, n, r) for _, a, n, r in brute.rank_top({(): counts}, 2)]
    df = dashboard.top_areas_in_states(spark, data_dir, "Mexico", sorted(chosen), k=2)
    assert_rows(df, expected, ["area", "vacancies", "rank"])
    assert dashboard.top_areas_in_states(spark, data_dir, "Mexico", [], k=2).count() == 0


def test_generic_aggregates_agree_with_reports(spark, data_dir):
    from pyspark.sql import functions as F

    from plazas.operators import slices
    from plazas.sources.tables import education_rules, read_vacancies

    raw = read_vacancies(spark, data_dir).filter(F.col("country").isNotNull() & F.col("state").isNotNull())
    joined = (
        profile.vacancy_count(raw, ["country", "state"])
        .join(profile.mean_salary(raw, ["country", "state"]), ["country", "state"])
        .join(profile.mean_experience(raw, ["country", "state"]), ["country", "state"])
    )
    cols = ["country", "state", "vacancies", "mean_salary", "mean_experience"]
    expected = [tuple(r[c] for c in cols) for r in dashboard.state_profile(spark, data_dir).collect()]
    assert_rows(joined, expected, cols)

    typed = profile.with_education(read_vacancies(spark, data_dir), education_rules(spark, data_dir))
    ti = slices.by_area_education(slices.by_country(typed, "Mexico"), "TI")
    by_means = profile.mean_experience(ti, [], method="group_mean").first()[0]
    report = (
        dashboard.mean_experience_level_means(spark, data_dir)
        .filter("country = 'Mexico' AND area = 'TI' AND level = 'Todos'")
        .first()
    )
    assert by_means == report["mean_experience"]
    trend = profile.monthly_trend(slices.by_country(typed, "Mexico"), ["area"]).filter("area = 'TI'")
    assert trend.agg(F.sum("vacancies")).first()[0] == ti.count()


def test_ties_of_mean_experience_round_to_even_in_any_order(spark):
    for years in (["0", "0", "0.1", "5.3"], ["5.3", "0.1", "0", "0"]):
        df = spark.createDataFrame([(y, "x") for y in years], "experience_years string, education string").coalesce(1)
        assert profile.mean_experience(df).first()[0] == profile.mean_experience(df, method="group_mean").first()[0] == 1.4
