"""Program slices, map tables and title phrases compared with plain-Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import brute
from compare import assert_rows, rules_of, stop_of, table_rows, vacancy_rows

from plazas.operators.programs import program_members
from plazas.plans import programs, titles


def catalog(data_dir):
    return list(table_rows(data_dir, "program_catalog"))


def slice_rows(data_dir):
    return brute.program_slice(vacancy_rows(data_dir), catalog(data_dir))


def test_resolve_program(spark, data_dir):
    expected = [(r["program"], r["program_code"], r["track_code"], r["track"]) for r in brute.resolve(catalog(data_dir))]
    assert_rows(programs.resolve_program(spark, data_dir), expected, ["program", "program_code", "track_code", "track"])


def test_program_tracks(spark, data_dir):
    cols = ["program", "vacancy_id", "state", "area", "title", "track", "hard_skills", "soft_skills"]
    expected = [tuple(r[c] for c in cols) for r in slice_rows(data_dir)]
    assert_rows(programs.program_tracks(spark, data_dir), expected, cols)


def test_program_track_areas(spark, data_dir):
    groups = defaultdict(Counter)
    for r in slice_rows(data_dir):
        groups[(r["program"], r["track"])][r["area"]] += 1
    counts = [(*k, a, n) for k, c in groups.items() for a, n in c.items()]
    assert_rows(programs.program_track_area_counts(spark, data_dir), counts, ["program", "track", "area", "vacancies"])
    top = [(*k, a, n, rk) for k, a, n, rk in brute.rank_top(groups, 5)]
    assert_rows(programs.program_track_areas(spark, data_dir), top, ["program", "track", "area", "vacancies", "rank"])


def test_program_title_phrases(spark, data_dir):
    stop = stop_of(data_dir)
    groups = defaultdict(Counter)
    for r in slice_rows(data_dir):
        for t in brute.trigrams(brute.title_words(r["title"], stop)):
            groups[(r["program"], r["track"])][t] += 1
    counts = [(*k, t, n) for k, c in groups.items() for t, n in c.items()]
    assert_rows(programs.title_trigram_counts(spark, data_dir), counts, ["program", "track", "trigram", "occurrences"])
    top = [(*k, t, n, rk) for k, t, n, rk in brute.rank_top(groups, 3)]
    cols = ["program", "track", "trigram", "occurrences", "rank"]
    assert_rows(programs.program_title_phrases(spark, data_dir), top, cols)


def test_program_skill_menus(spark, data_dir):
    skills = defaultdict(set)
    for r in slice_rows(data_dir):
        for kind, field in (("hard", "hard_skills"), ("soft", "soft_skills")):
            skills[(r["program"], kind)].update(brute.mentions(r[field]))
    expected = [
        (*k, s, i + 1)
        for k, ss in skills.items()
        for i, s in enumerate(sorted(ss, key=lambda x: x.encode("utf-32-be")))
    ]
    assert_rows(programs.program_skill_menus(spark, data_dir), expected, ["program", "kind", "skill", "position"])


def test_track_monthly_trend(spark, data_dir):
    counts = Counter((r["program"], r["track"], brute.month(r["posted_at"])) for r in slice_rows(data_dir))
    expected = [(*k, n) for k, n in counts.items()]
    assert_rows(programs.track_monthly_trend(spark, data_dir), expected, ["program", "track", "month", "vacancies"])


def test_program_level_mix(spark, data_dir):
    counts = Counter()
    for r in slice_rows(data_dir):
        education = brute.normalize_education(r["education_a"], r["education_b"], rules_of(data_dir))
        for lv in brute.levels_of(education):
            counts[(r["program"], r["track"], lv)] += 1
    expected = [(*k, n) for k, n in counts.items()]
    assert_rows(programs.program_level_mix(spark, data_dir), expected, ["program", "track", "level", "vacancies"])


def test_program_track_top_skills(spark, data_dir):
    groups = defaultdict(Counter)
    for r in slice_rows(data_dir):
        for kind, field in (("hard", "hard_skills"), ("soft", "soft_skills")):
            for s in brute.mentions(r[field]):
                groups[(r["program"], r["track"], kind)][s] += 1
    expected = [(*k, s, n, rk) for k, s, n, rk in brute.rank_top(groups, 3)]
    cols = ["program", "track", "kind", "skill", "mentions", "rank"]
    assert_rows(programs.program_track_top_skills(spark, data_dir), expected, cols)


def test_program_vacancy_counts(spark, data_dir):
    counts, with_track = Counter(), Counter()
    for p, v, has_track in brute.membership(vacancy_rows(data_dir), catalog(data_dir)):
        counts[(p, v["country"])] += 1
        with_track[(p, v["country"])] += int(has_track)
    expected = [(p, c, n, with_track[(p, c)] if c == "Mexico" else None) for (p, c), n in counts.items()]
    cols = ["program", "country", "vacancies", "with_track"]
    assert_rows(programs.program_vacancy_counts(spark, data_dir), expected, cols)


def test_skill_baskets(spark, data_dir):
    expected = []
    for r in slice_rows(data_dir):
        for kind, field in (("hard", "hard_skills"), ("soft", "soft_skills")):
            b = brute.basket(r[field])
            if b is not None:
                expected.append((r["program"], kind, r["vacancy_id"], r["track"], tuple(b)))
    cols = ["program", "kind", "vacancy_id", "track", "items"]
    assert_rows(programs.skill_baskets(spark, data_dir), expected, cols)


def keys_of(data_dir):
    return {(r["country"], r["state"]): r["geo_key"] for r in table_rows(data_dir, "state_keys")}


def features_of(data_dir):
    return [(r["feature_id"], r["country"], r["geo_key"]) for r in table_rows(data_dir, "boundaries")]


def matrix(data_dir):
    keys = keys_of(data_dir)
    counts = Counter()
    for v in vacancy_rows(data_dir):
        if v["country"] in ("Mexico", "Colombia") and (v["country"], v["state"]) in keys:
            counts[(v["country"], keys[(v["country"], v["state"])], v["area"])] += 1
    return counts


def test_no_selected_program_has_no_members(spark):
    df = spark.createDataFrame([("P1",)], "program_codes string")
    members = program_members(df, [])
    assert members.columns == ["program_codes", "program"] and members.isEmpty()


def test_title_words_and_trigrams(spark, data_dir):
    stop = stop_of(data_dir)
    words, grams = [], []
    for v in vacancy_rows(data_dir):
        w = brute.title_words(v["title"], stop)
        words.append((v["vacancy_id"], v["title"], None if w is None else tuple(w)))
        for i, t in enumerate(brute.trigrams(w)):
            grams.append((v["vacancy_id"], i, t))
    assert_rows(titles.title_words(spark, data_dir), words, ["vacancy_id", "title", "words"])
    assert_rows(titles.title_trigrams(spark, data_dir), grams, ["vacancy_id", "position", "trigram"])


def test_area_title_phrases(spark, data_dir):
    stop = stop_of(data_dir)
    groups = defaultdict(Counter)
    for v in vacancy_rows(data_dir):
        if v["country"] is not None and v["area"] is not None:
            for t in brute.trigrams(brute.title_words(v["title"], stop)):
                groups[(v["country"], v["area"])][t] += 1
    expected = [(*k, t, n, r) for k, t, n, r in brute.rank_top(groups, 3)]
    cols = ["country", "area", "trigram", "occurrences", "rank"]
    assert_rows(titles.area_title_phrases(spark, data_dir), expected, cols)
