"""Communities, track labels, salary estimates, portal outages and demand clusters against plain Python."""

from __future__ import annotations

import datetime
import math
import os
import random
from collections import Counter, defaultdict

import brute
import pytest
from compare import assert_rows, table_rows, vacancy_rows
from pyspark.sql import functions as F

from plazas.operators import regions, salaries
from plazas.plans import feeds, programs, rules, trends
from plazas.sources.tables import FEED_SCHEMA, RAW_VACANCY_SCHEMA, load_boundaries, read_vacancies
from plazas.streaming import outages


def modularity(weights, group):
    total, inner, degree = sum(weights.values()), Counter(), Counter()
    for (a, b), w in weights.items():
        inner[group[a]] += w if group[a] == group[b] else 0
        for x in (a, b):
            degree[group[x]] += w
    return sum(inner[g] / total - (degree[g] / 2 / total) ** 2 for g in degree)


def test_skill_communities(spark, data_dir):
    weights, areas = defaultdict(Counter), defaultdict(Counter)
    for v in vacancy_rows(data_dir):
        if v["country"] is None or v["hard_skills"] in (None, "NA"):
            continue
        skills = sorted({s for s in v["hard_skills"].split(" ") if s})
        weights[v["country"]].update((a, b) for i, a in enumerate(skills) for b in skills[i + 1 :])
        areas[v["country"]].update((s, v["area"]) for s in skills)
    found = defaultdict(dict)
    for r in rules.skill_communities(spark, data_dir).collect():
        found[r.country][r.skill] = (r.community, r.size)
    assert set(found) == {c for c in weights if weights[c]}
    for country, own in weights.items():
        if not own:
            continue
        group = {s: c for s, (c, _) in found[country].items()}
        assert set(group) == {s for pair in own for s in pair}
        sizes, least = Counter(group.values()), {}
        for s in sorted(group, reverse=True):
            least[group[s]] = s
        assert all(found[country][s] == (least[c], sizes[c]) for s, c in group.items())
        main = {}
        for (s, area), n in areas[country].items():
            main.setdefault(s, []).append((-n, area is not None, area or "", area))
        by_area = {s: min(options)[3] for s, options in main.items()}
        assert modularity(own, group) >= modularity(own, by_area) - 1e-12


def made_up_vacancies(spark, n, seed):
    """Vacancies made up for this test, whose track shows in half of their skills and title words."""
    rng, tracks = random.Random(seed), ["AD", "ST", "MT", "CQ"]
    rows = []
    for i in range(n):
        track = rng.choices(tracks, [6, 2, 1, 1])[0]
        skills = " ".join(f"{rng.choice([track, 'todos'])}{rng.randrange(6)}" for _ in range(4))
        row = dict.fromkeys(RAW_VACANCY_SCHEMA.fieldNames())
        row |= {"vacancy_id": i, "country": "Mexico", "area": rng.choice(["TI", "Ventas"]), "title": f"puesto {rng.choice([track, 'x'])}{rng.randrange(9)}", "hard_skills": skills, "soft_skills": "NA"}
        rows.append(row | {"program_codes": "PD" if track in "AD ST" else "PI", "track_codes": track})
    return spark.createDataFrame(rows, RAW_VACANCY_SCHEMA)


def test_label_program_vacancies(spark, data_dir):
    labels = programs.label_program_vacancies(spark, data_dir).collect()
    catalog = {(r["program"], r["track"]) for r in table_rows(data_dir, "program_catalog")}
    assert labels and {r.track for r in labels} <= {t for _, t in catalog} and all(r.score > 0 and r["rank"] >= 1 for r in labels)
    unlabelled = {v["vacancy_id"] for v in vacancy_rows(data_dir) if v["track_codes"] in (None, "NA", "") or v["program_codes"] in (None, "NA")}
    assert unlabelled <= {r.vacancy_id for r in labels}


def middle(v):
    lo, hi = brute.salary(v["salary_lo"]), brute.salary(v["salary_hi"])
    return None if None in (lo, hi) else float((lo + hi) / 2)


def test_thin_cell_salaries(spark, data_dir):
    cells, paid = defaultdict(list), set()
    for v in vacancy_rows(data_dir):
        x = middle(v)
        if x is not None:
            paid.add(v["country"])
        if None not in (v["country"], v["state"], v["area"]):
            cells[v["country"], v["state"], v["area"]] += [x] if x is not None else []
    df = trends.thin_cell_salaries(spark, data_dir)
    assert_rows(df, [(*k, len(x), sum(x) / len(x) if x else None) for k, x in cells.items() if k[0] in paid], df.columns[:5])
    assert df.where("estimate IS NULL OR isnan(estimate)").isEmpty()


def test_estimates_beat_plain_means_on_withheld_salaries(spark, data_root):
    raw = read_vacancies(spark, os.path.join(data_root, "sf0.01"))
    for seed in (1, 2):
        held = F.pmod(F.xxhash64("vacancy_id", F.lit(seed)), F.lit(5)) == 0
        kept = salaries.thin_cell_salaries(raw.where(~held)).where("salaried BETWEEN 1 AND 9")
        mean = raw.groupBy("country").agg(F.avg(salaries.middle_salary()).cast("double").alias("m"))
        rows = raw.where(held).withColumn("x", salaries.middle_salary().cast("double")).join(kept, ["country", "state", "area"]).join(mean, "country")
        error = rows.agg(*(F.sum(((F.col("x") - F.col(c)) / F.col("m")) ** 2).alias(c) for c in ("estimate", "mean_salary"))).first()
        assert error["estimate"] <= 0.95 * error["mean_salary"]


def test_salary_band_history(spark, data_dir):
    months, last = defaultdict(list), 0
    for v in vacancy_rows(data_dir):
        if v["posted_at"] is not None:
            month = 12 * v["posted_at"].year + v["posted_at"].month - 1
            last = max(last, month)
            if None not in (v["country"], v["area"], middle(v)):
                months[v["country"], v["area"], month].append(middle(v))
    windows = defaultdict(list)
    for (country, area, month), x in months.items():
        for m in range(month, min(month + 11, last) + 1):
            windows[country, area, datetime.date(m // 12, m % 12 + 1, 1)] += x
    rows = trends.salary_band_history(spark, data_dir).collect()
    assert {(r.country, r.area, r.month, r.salaried) for r in rows} == {(*k, len(x)) for k, x in windows.items()}
    for r in rows:
        x = windows[r.country, r.area, r.month]
        assert r.p25 <= r.median <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.median), (0.75, r.p75)):
            assert sum(y < v for y in x) / len(x) <= q + 0.01 and sum(y <= v for y in x) / len(x) >= q - 0.01


def test_months_are_added_without_earlier_ones(spark, data_root, tmp_path):
    raw = read_vacancies(spark, os.path.join(data_root, "sf0.001")).where("posted_at IS NOT NULL")
    root, new = str(tmp_path / "sketches"), F.col("posted_at") >= "2024-01-01"
    trends.add_salary_months(raw.where(~new), root)
    stored = trends.add_salary_months(raw.where(new), root)
    cols = ["country", "area", "month", "salaried"]
    assert sorted(map(tuple, stored.select(cols).collect())) == sorted(map(tuple, salaries.monthly_sketches(raw).select(cols).collect()))


def plain_outages(messages):
    found, times = [], defaultdict(list)
    for portal, at in messages:
        times[portal].append(at)
    for portal, own in times.items():
        own.sort()
        found += [(portal, a, b) for a, b in zip(own, own[1:], strict=False) if b - a > datetime.timedelta(hours=24)]
    return found


def test_portal_outages(spark, data_dir):
    want = plain_outages((m["portal"], m["fetched_at"].to_pydatetime()) for m in table_rows(data_dir, "feed_records"))
    for _ in range(2):
        assert_rows(feeds.portal_outages(spark, data_dir), want, ["portal", "silent_from", "silent_to"])


def test_late_messages_change_outages_over_restarts(spark, tmp_path):
    """Times made up for this test, in random order and many micro-batches."""
    rng, start = random.Random(2), datetime.datetime(2024, 1, 1)
    times = [(rng.choice("ab"), start + datetime.timedelta(hours=rng.choice([24 * rng.randrange(60), rng.randrange(900)]))) for _ in range(90)]
    seen = []
    for part in range(6):
        seen += times[part::6]
        rows = [(1, p, t, "x", "") for p, t in times[part::6]]
        spark.createDataFrame(rows, FEED_SCHEMA).repartition(3).write.mode("append").parquet(str(tmp_path / "feed"))
        found = outages.run_outage_stream(spark, str(tmp_path / "feed"), str(tmp_path / "state"), max_files_per_trigger=2)
        assert_rows(found, plain_outages(seen), ["portal", "silent_from", "silent_to"])


def centroid(polygons):
    total = mx = my = 0.0
    for polygon in polygons:
        for i, ring in enumerate(polygon):
            parts = [(a[0] * b[1] - b[0] * a[1], a[0] + b[0], a[1] + b[1]) for a, b in zip(ring, ring[1:], strict=False)]
            sign = math.copysign(1, sum(c for c, _, _ in parts)) * (-1 if i else 1)
            total += sign * sum(c for c, _, _ in parts)
            mx += sign * sum(c * x for c, x, _ in parts)
            my += sign * sum(c * y for c, _, y in parts)
    return (mx / total / 3, my / total / 3) if total > 0 else None


def test_planted_region_is_found(spark, data_root):
    boundaries = load_boundaries(spark, os.path.join(data_root, "sf0.001"))
    near = regions.neighbourhoods(regions.centres(boundaries)).where("country = 'Mexico'")
    first = near.agg(F.min("feature_id")).first()[0]
    region = [r.near for r in near.where(F.col("feature_id") == first).collect()]
    shares = boundaries.where("country = 'Mexico'").select("country", "geo_key", F.lit("TI").alias("area"), F.when(F.col("feature_id").isin(region), 0.6).otherwise(0.1).alias("share"))
    found = {r.feature_id: r.cluster for r in regions.demand_clusters(shares, boundaries).collect()}
    assert found[first] == "high"
    assert len(region) == 5 and "low" not in found.values()
