"""The prefix tree of conversations against plain recursion over dictionaries."""

from __future__ import annotations

import hashlib
import random

import pytest

from plazas.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, node string, parent int, part double"


def plain(conversations):
    """Node rows from whole sequences; ``conversations`` maps ids to their turns in order."""
    members, ends = {}, {}
    for name, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(name)
        ends.setdefault(tuple(turns), []).append(name)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children.get(node, [])]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return sorted(
        (
            min(names), len(node), min(members[node[:-1]]) if node else None, len(names), len(children.get(node, [])), *totals[node],
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        )
        for node, names in members.items()
    )


def found(spark, conversations, extra=()):
    """The operator's rows for conversations made up for this test, dealt in random order."""
    rows = [(name, turn, role, text, "x", 1, 0.5) for name, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(i, "x") for i in conversations], "conv_id long, place string")
    return sorted(tuple(r) for r in prefixes.prefix_tree(spark.createDataFrame([*rows, *extra], SCHEMA), ids).collect())


def made_up(n, seed):
    rng = random.Random(seed)
    kept = {}
    for i in range(n):
        start = kept[rng.choice(list(kept))] if kept and rng.random() < 0.7 else []
        kept[i * 3000] = start[: rng.randrange(6)] + [(rng.choice("ua"), rng.choice(["é", "no", "sí señor", ""])) for _ in range(rng.randrange(4))]
    return kept


@pytest.mark.parametrize("n", [1, 40, 400])
def test_equal_to_plain_recursion(spark, n):
    conversations = made_up(n, n)
    assert found(spark, conversations) == plain(conversations)


def test_long_chain_over_many_ranges(spark):
    long = [("u", str(i % 7)) for i in range(700)]
    conversations = {5: long, 1: long[:350], 9: [*long[:349], ("a", "end")], 4: []}
    assert found(spark, conversations) == plain(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 3, "u", "b"), (1, 3, "u", "b"), (2, 3, "u", "b"), (2, None, "", ""), (2, 9, "u", "b"), (None, 1, "u", "lost")]
    tree = sorted(tuple(r) for r in prefixes.prefix_tree(spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)).collect())
    same = [("", ""), ("u", "b"), ("u", "b")]
    assert tree == plain({1: same, 2: same})


def test_ties_agree_between_copies(spark):
    turns = [(0, "u", "x"), (0, "a", "y"), (0, "u", "z")]
    rows = [(name, *t, None, None, None) for name, order in ((1, turns), (2, turns[::-1])) for t in order]
    assert prefixes.prefix_tree(spark.createDataFrame(rows, SCHEMA)).count() == 4


def test_empty_table(spark):
    assert prefixes.prefix_tree(spark.createDataFrame([], SCHEMA)).isEmpty()
