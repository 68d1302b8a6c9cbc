"""Near-duplicate vectors against a plain comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from plazas.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cell int, weight string, id double"


def plain(rows, cosine):
    """Links and groups by comparing every pair of rows."""
    usable = [
        r[2] is not None and r[1] is not None and len(r[1]) == 24 and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])
        for r in rows
    ]
    at = np.flatnonzero(usable)
    points = np.array([rows[i][1] for i in at], np.float32).astype(float)
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.array([rows[i][2] for i in at])
    near = (units @ units.T >= cosine) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    found, seen = {i: (0, rows[i][0]) for i in range(len(rows))}, set()
    for start in range(len(at)):
        group, todo = set(), [start]
        while todo and start not in seen:
            x = todo.pop()
            if x not in group:
                group.add(x)
                todo += np.flatnonzero(near[x]).tolist()
        seen |= group
        for x in group:
            found[at[x]] = (int(near[x].sum()), min(rows[at[y]][0] for y in group))
    return sorted((rows[i][0], n, c, rows[i][0] == c) for i, (n, c) in found.items())


def made_up_rows(n, seed):
    """Vectors made up for this test: chains and clouds of near copies, exact copies, and rows that can't link."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n, 24))
    for i in range(1, n):
        if i % 3:
            points[i] = points[rng.integers(0, i) if i % 2 else i - 1] + rng.normal(size=24) * rng.choice([0.0, 0.1, 0.25, 0.3])
    labels = rng.choice([0, 0, 0, 1, 2], n)
    rows = [(int(7 * i % n), [float(x) for x in np.float32(p)], int(lab), 3, "x", 0.5) for i, (p, lab) in enumerate(zip(points, labels, strict=True))]
    ones = [1.0] * 24
    odd = [ones, None, [0.0] * 24, [float("nan"), *ones[1:]], [None, *ones[1:]], [float("inf"), *ones[1:]], [1.0, 2.0]]
    return rows + [(n + i, v, 1 if i else None, None, None, None) for i, v in enumerate(odd)] + rows[:1] * 3


@pytest.mark.parametrize("n, cell_rows", [(200, 2048), (1501, 32)])
def test_equal_to_comparing_all_pairs(spark, monkeypatch, n, cell_rows):
    monkeypatch.setattr(vectors, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(vectors, "BLOCK_DIMS", 8)
    rows = made_up_rows(n, n)
    found = vectors.near_vectors(spark.createDataFrame(rows, SCHEMA), 0.93).collect()
    want = plain(rows, 0.93)
    assert sum(w[1] for w in want) > n // 4
    assert sorted(tuple(r) for r in found) == want


def test_no_usable_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vectors.near_vectors(empty).isEmpty()
    unlabelled = spark.createDataFrame([(4, [1.0, 2.0], None, None, None, None)], SCHEMA)
    assert [tuple(r) for r in vectors.near_vectors(unlabelled).collect()] == [(4, 0, 4, True)]
