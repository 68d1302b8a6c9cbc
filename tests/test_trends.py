"""Spelling repairs, daily stock, demand breaks and feed changes against plain Python."""

from __future__ import annotations

import datetime
import itertools
import math
import random
from collections import Counter, defaultdict

import brute
import pytest
import regex
from compare import assert_rows, stop_of, table_rows, vacancy_rows
from pyspark.sql import functions as F

from plazas.operators import breaks, spelling
from plazas.plans import loads, titles, trends
from plazas.sources import feed
from plazas.sources.tables import read_table
from test_postings_over_time import latest_rows


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_repairs(counts, times=20):
    """Words settled one by one from the most frequent down, each compared with all right ones."""
    right, found = [], []
    for w in sorted(counts, key=lambda w: -counts[w]):
        near = [(edits(w, v), -counts[v], v) for v in right if counts[v] >= times * counts[w] and abs(len(v) - len(w)) <= 2]
        near = [x for x in near if x[0] <= 2]
        if near:
            distance, n, v = min(near)
            found.append((w, v, distance, counts[w], -n))
        else:
            right.append(w)
    return found


REPAIRS = ["word", "repaired", "distance", "occurrences", "repaired_occurrences"]


def test_title_spelling_repair(spark, data_dir):
    counts = Counter()
    for v in [*vacancy_rows(data_dir), *table_rows(data_dir, "syndicated_vacancies")]:
        if v["title"] is not None:
            words = brute.WORD.findall(stop_of(data_dir).sub("", v["title"]).lower())
            counts.update({w for w in words if len(w) >= 5 and not regex.search(r"\p{Nd}", w)})
    assert_rows(titles.title_spelling_repair(spark, data_dir), plain_repairs(counts), REPAIRS)


def test_repairs_of_made_up_words(spark):
    rng = random.Random(3)
    stems = ["analista", "gerente", "x" * 60 + "largo", "técnico", "abcde"]
    counts = {s: 9000 - i for i, s in enumerate(stems)}
    for _ in range(600):
        w = list(rng.choice(list(counts)))
        for _ in range(rng.randrange(1, 4)):
            at = rng.randrange(len(w))
            w[at : at + rng.choice([0, 1])] = rng.choice(["", "a", "é", "xz"])
        if len(w) >= 5:
            counts.setdefault("".join(w), rng.choice([1, 5, 21, 22, 400, 450]))
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = plain_repairs(counts)
    assert len(want) > 100
    assert_rows(spelling.spelling_repairs(words), want, REPAIRS)


def test_open_vacancies_by_day(spark, data_dir):
    stock = defaultdict(lambda: [0, 0, 0])
    for v in latest_rows(data_dir):
        if None in (v["country"], v["area"], v["posted_at"]):
            continue
        first, last = v["posted_at"].date(), v["fetched_at"].date()
        for n in range((last - first).days + 1):
            day = stock[v["country"], v["area"], first + datetime.timedelta(n)]
            day[0] += 1
            day[1] += n == 0
            day[2] += first + datetime.timedelta(n) == last
    expected = [(*k, *v) for k, v in stock.items()]
    assert_rows(trends.open_vacancies_by_day(spark, data_dir), expected, ["country", "area", "day", "open", "opened", "closed"])


def cheapest_split(counts):
    """The least cost over every possible set of breaks, with ties to fewer and then earlier breaks."""
    n = len(counts)
    v = sum((a - b) ** 2 for a, b in zip(counts, counts[1:], strict=False)) / max(1, n - 1) / 2
    options = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = [counts[a:b] for a, b in zip([0, *cuts], [*cuts, n], strict=True)]
            cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + k * 4 * math.log(n) * v
            options.append((cost, k, cuts))
    least = min(options)[0]
    return [0, *min((o for o in options if o[0] <= least * (1 + 1e-9)), key=lambda o: o[1:])[2]]


@pytest.mark.parametrize("seed", range(8))
def test_runs_have_the_least_cost(seed):
    rng = random.Random(seed)
    for _ in range(12):
        levels = [rng.choice([0, 2, 50, 300]) for _ in range(3)]
        counts = [lv + rng.choice([0, 0, 1, 3]) for lv in levels for _ in range(rng.randrange(1, 5))]
        assert breaks.split_runs(counts) == cheapest_split(counts), counts


def test_flat_and_shifted_series():
    assert breaks.split_runs([7] * 30) == [0]
    assert breaks.split_runs([10, 12, 11, 10, 12, 11, 10, 40, 42, 41, 40, 42, 41, 40, 41]) == [0, 7]


def test_demand_breaks(spark, data_dir):
    months = Counter()
    for v in vacancy_rows(data_dir):
        if v["posted_at"] is not None:
            months[v["country"], v["area"], 12 * v["posted_at"].year + v["posted_at"].month - 1] += 1
    last, expected = max(m for *_, m in months), []
    for group in {k[:2] for k in months if None not in k}:
        first = min(m for *g, m in months if tuple(g) == group)
        counts = [months[(*group, m)] for m in range(first, last + 1)]
        starts, before = breaks.split_runs(counts), None
        for run, (a, b) in enumerate(zip(starts, [*starts[1:], len(counts)], strict=True), 1):
            level = sum(counts[a:b]) / (b - a)
            dates = [datetime.date((first + m) // 12, (first + m) % 12 + 1, 1) for m in (a, b - 1)]
            expected.append((*group, run, *dates, level, None if before is None else level - before))
            before = level
    assert_rows(trends.demand_breaks(spark, data_dir), expected, ["country", "area", "run", "from_month", "to_month", "level", "change"])


def test_feed_changes_as_of(spark, data_dir):
    versions = defaultdict(list)
    for v in loads.vacancy_history(spark, data_dir).collect():
        versions[v.vacancy_id].append(v)
    messages = feed.typed_feed_rows(feed.parse_feed(read_table(spark, data_dir, "feed_records")))
    expected = []
    for m in messages.select("record_id", "vacancy_id", "fetched_at", "salary_lo", "salary_hi").collect():
        before = [v for v in versions[m.vacancy_id] if v.valid_from <= m.fetched_at]
        own = max(before, key=lambda v: v.valid_from, default=None)
        fed = None if None in (m.salary_lo, m.salary_hi) else (m.salary_lo + m.salary_hi) / 2
        bounds = [brute.salary(own.salary_lo), brute.salary(own.salary_hi)] if own else [None]
        delivered = None if None in bounds else sum(bounds) / 2
        change = None if None in (fed, delivered) else fed - delivered
        expected.append((m.record_id, m.vacancy_id, m.fetched_at, own and own.version, own and own.valid_from, fed, delivered, change))
    assert any(e[-1] for e in expected)
    df = loads.feed_changes_as_of(spark, data_dir)
    assert_rows(df, expected, df.columns)
    assert dict(df.dtypes)["salary_change"] == "double" and df.where(F.col("version").isNull()).count()
