"""SimHash near-duplicate groups by general-pigeonhole candidate search.

A document's 64-bit fingerprint is the bitwise majority of its shingle hashes.
Fingerprints at most ``max_distance`` bits apart are linked, and a group is a
connected component of those links.

Links are found without comparing all pairs. The 64 bits are split into ``m``
parts; if two fingerprints differ in at most ``d`` bits and the parts have
thresholds that sum to ``d - m + 1``, then at least one part differs by no more
than its own threshold. Each fingerprint is therefore indexed by its part
values and probes only the values within each part's threshold. Correlated
bits share a part, and the number of parts and their thresholds are chosen by
dynamic programming over the estimated number of candidates, so a larger corpus
gets longer keys and more probes in place of larger buckets.

Defined results for odd rows: null or blank text has fingerprint zero and is
linked like any other; rows with a null id are left out; repeated ids take part
with each of their texts; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plazas.operators.components import components
from plazas.session import cut_lineage

BITS = 64
HASH_SEED = 42
# Shingles hashed at a time; keeps memory flat for very long texts and per-bit
# counts of one block within 16 bits.
BLOCK = 65_535
# Cost of writing one probe key, in units of one compared candidate pair.
KEY_COST = 8.0


def shingles(text: str | None, words: int) -> Iterator[bytes]:
    """Every run of ``words`` words, repeats included; a shorter text is one run."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return iter(())
    if len(tokens) < words:
        return iter((b" ".join(tokens),))
    return map(b" ".join, zip(*(islice(tokens, i, None) for i in range(words)), strict=False))


def fingerprint_of(text: str | None, words: int) -> int:
    """Majority bits of the shingle hashes as a signed 64-bit integer."""
    runs, ones, total = shingles(text, words), np.zeros(BITS, np.int64), 0
    hashed = (xxhash.xxh64_intdigest(run, HASH_SEED) for run in runs)
    while True:
        block = np.fromiter(islice(hashed, BLOCK), np.uint64)
        if not len(block):
            break
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint16)
        total += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Fingerprint column of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


@dataclass(frozen=True)
class Plan:
    """Bit positions of each part and how many differing bits its probes allow."""

    parts: tuple[tuple[int, ...], ...]
    thresholds: tuple[int, ...]

    @property
    def keys(self) -> int:
        return sum(_ball(len(p), t) for p, t in zip(self.parts, self.thresholds, strict=True))


def _ball(width: int, radius: int) -> int:
    return sum(math.comb(width, r) for r in range(radius + 1))


def group_bits(correlation: np.ndarray, m: int) -> tuple[tuple[int, ...], ...]:
    """Split the bits into ``m`` parts of near-equal width, correlated bits together."""
    left, parts = set(range(BITS)), []
    weight = np.abs(correlation) * (1 - np.eye(BITS))
    for k in range(m):
        width = BITS // m + (k < BITS % m)
        seed = max(sorted(left), key=lambda b: weight[b, sorted(left)].sum())
        part = [seed]
        left.remove(seed)
        while len(part) < width:
            best = max(sorted(left), key=lambda b: weight[b, part].sum())
            part.append(best)
            left.remove(best)
        parts.append(tuple(sorted(part)))
    return tuple(parts)


def within(agree: np.ndarray, radius: int) -> float:
    """Chance that independent bits with these agreement rates differ in at most ``radius``."""
    chance = np.zeros(radius + 1)
    chance[0] = 1.0
    for a in agree:
        chance[1:] = chance[1:] * a + chance[:-1] * (1 - a)
        chance[0] *= a
    return float(chance.sum())


def allocate(costs: np.ndarray, total: int) -> tuple[float, tuple[int, ...]]:
    """Thresholds with the given sum and the least cost; ``costs[i, t + 1]`` is part i at threshold t.

    A threshold of -1 leaves its part out of the search.
    """
    best: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
    for row in costs:
        step: dict[int, tuple[float, tuple[int, ...]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, extra in enumerate(row, start=-1):
                option = (cost + extra, (*chosen, t))
                if spent + t not in step or option < step[spent + t]:
                    step[spent + t] = option
        best = step
    return best[total]


def plan_search(n: int, ones: np.ndarray, max_distance: int) -> Plan:
    """Choose parts and thresholds from ``ones``, the count of fingerprints with bits a and b both set."""
    rate = ones.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(rate * (1 - rate), 1e-12))
    correlation = (ones / max(n, 1) - np.outer(rate, rate)) / np.outer(spread, spread)
    agree = rate**2 + (1 - rate) ** 2
    options = []
    for m in range(1, max_distance + 2):
        parts = group_bits(correlation, m)
        costs = np.array(
            [
                [0.0]
                + [
                    KEY_COST * n * _ball(len(p), t) + within(agree[list(p)], t) * n * n / 2
                    for t in range(max_distance + 1)
                ]
                for p in parts
            ]
        )
        cost, thresholds = allocate(costs, max_distance - m + 1)
        options.append((cost, Plan(parts, thresholds)))
    return min(options, key=lambda o: o[0])[1]


def shared_ones(fingerprints: DataFrame) -> np.ndarray:
    """For each pair of bits, how many fingerprints have both set. Summed by Spark over all rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                values = np.ascontiguousarray(batch["fp"].to_numpy(np.int64)[at : at + BLOCK])
                bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                total += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": total.ravel()})

    cells = fingerprints.mapInPandas(count, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    result = np.zeros(BITS * BITS)
    for row in cells.collect():
        result[row.cell] = row.n
    return result.reshape(BITS, BITS)


def _mask(bits: tuple[int, ...]) -> int:
    """Signed 64-bit integer with the given bits set."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``fp``) at most ``max_distance`` bits apart."""
    plan = plan_search(fingerprints.count(), shared_ones(fingerprints), max_distance)
    used = [(i, p, t) for i, (p, t) in enumerate(zip(plan.parts, plan.thresholds, strict=True)) if t >= 0]

    def part_keys(i: int, part: tuple[int, ...], radius: int) -> Column:
        value = F.col("fp").bitwiseAND(F.lit(_mask(part)))
        flips = chain.from_iterable(combinations(part, r) for r in range(1, radius + 1))
        flipped = F.array(F.lit(0).cast("long"), *(F.lit(_mask(f)) for f in flips))
        return F.transform(flipped, lambda x: F.struct(F.lit(i).alias("part"), value.bitwiseXOR(x).alias("value")))

    def keyed(name: str, probe: bool) -> DataFrame:
        keys = F.concat(*(part_keys(i, part, t if probe else 0) for i, part, t in used))
        return fingerprints.select(F.col("fp").alias(name), F.explode(keys).alias("key")).select(name, "key.*")

    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return (
        keyed("a", probe=True)
        .join(keyed("b", probe=False), ["part", "value"])
        .where((F.col("a") < F.col("b")) & near)
        .select("a", "b")
        .distinct()
    )


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int) -> DataFrame:
    """Per row with an id: ``row``, which is its id and a hash of its text, ``fp`` and the smallest ``row`` of its group as ``first``."""
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    rows = cut_lineage(
        docs.where(F.col(id_col).isNotNull()).select(row.alias("row"), fingerprint(F.col(text_col), shingle_words).alias("fp"))
    )
    distinct = cut_lineage(rows.groupBy("fp").agg(F.min("row").alias("first")))
    linked = components(links(distinct.select("fp"), max_distance))
    rooted = distinct.join(linked.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return rows.join(rooted.select("fp", "root").join(smallest, "root").select("fp", "first"), "fp")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links, the
    document itself included. Equal fingerprints are collapsed before the
    search, so a large group of copies costs one row there.
    """
    return _grouped(docs, id_col, text_col, shingle_words, max_distance).select(
        F.col("row.id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("first.id").alias("component_id")
    )


def keep_first_of_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """The documents without all but one of each near-duplicate group, columns unchanged.

    A row with the smallest id of its group stays. An id that repeats with
    different texts is a document for each of them. Rows with a null id stay.
    """
    groups = _grouped(docs, id_col, text_col, shingle_words, max_distance)
    extra = cut_lineage(groups.where(F.col("row") != F.col("first")).select(F.col("row").alias("_row")).distinct())
    copies = groups.where(F.col("row") == F.col("first")).groupBy("row").count().where("count > 1")
    repeated = cut_lineage(copies.select(F.col("row").alias("_row")))

    def is_row() -> Column:
        return (F.col(id_col) == F.col("_row.id")) & (F.xxhash64(text_col) == F.col("_row.text"))

    kept = docs.join(extra, is_row(), "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, is_row(), "left_semi").dropDuplicates([id_col, text_col])
    return kept.join(repeated, is_row(), "left_anti").unionByName(once)
