"""Hard negatives against a plain version that scores every pair."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from plazas.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score double, block int"
FOUND = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def plain(rows, every):
    """All scores of every anchor, sorted, with windows cut from the sorted list."""
    whole = {}
    for name, vector, label, *_ in rows:
        if None in (name, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        whole[name] = min(whole.get(name, row), row)
    found = set()
    for anchor, (label, own) in whole.items():
        if anchor % every:
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(own, v)), name, other == label)
            for name, (other, v) in whole.items()
            if name != anchor and len(v) == len(own)
        )
        for top, positive, _ in [s for s in scored if s[2]][:5]:
            inside = [(s, n) for s, n, alike in scored if not alike and 50 * -top <= 100 * -s <= 95 * -top]
            found |= {(anchor, positive, i, n, -top, -s) for i, (s, n) in enumerate(inside[:3], 1)}
    return found


def made_up_rows(n, seed, width=6):
    """Vectors made up for this test, with ties, copies, nulls and components that are no numbers."""
    rng = random.Random(seed)
    rows = [(i, [rng.choice([0.0, 0.25, 0.5, 0.75, -0.25]) for _ in range(width)], rng.choice([0, 0, 0, 1, 2]), "x", 1.0, 9) for i in range(n)]
    odd = [
        (n, None, 1, None, None, None), (n + 1, [1.0] * width, None, None, None, None), (n + 2, [1.0, None] * 3, 0, None, None, None),
        (n + 3, [float("nan")] * width, 0, None, None, None), (n + 4, [float("inf")] * width, 0, None, None, None),
        (n + 5, [0.0] * width, 0, None, None, None), (n + 6, [0.5, 0.5], 1, None, None, None), (None, [0.5] * width, 1, None, None, None),
    ]
    return rows + odd + rows[:5] + [(3, [0.5] * width, 0, "again", None, None)]


@pytest.mark.parametrize("n, every", [(60, 1), (1500, 50)])
def test_equal_to_scoring_every_pair(spark, n, every):
    rows = made_up_rows(n, n)
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r[c] for c in FOUND) for r in found} == plain(rows, every)


def test_scores_beyond_exact_doubles(spark):
    rng = random.Random(5)
    rows = [(i, [float(rng.randrange(4000, 8000)) for _ in range(300)], i % 3, "x", 1.0, 9) for i in range(40)]
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 4 == 0, window=(50, 100))
    want = plain(rows, 4)
    got = {tuple(r[c] for c in FOUND) for r in found.collect()}
    assert {r[:2] for r in got} >= {r[:2] for r in want}
    assert all(r[5] == sum(int(256 * a) * int(256 * b) for a, b in zip(rows[r[0]][1], rows[r[3]][1])) for r in got)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(empty, F.col("vec_id") % 2 == 0).columns == FOUND
    assert negatives.hard_negatives(empty, F.col("vec_id") % 2 == 0).isEmpty()
