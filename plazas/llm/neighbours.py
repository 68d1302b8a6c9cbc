"""Approximate nearest neighbours by inner product with an inverted multi-index.

Vectors are cut in two halves, each quantised to its own centroids, and a pair
of centroids is a cell. A query ranks the centroids of each half and walks the
pairs in order of their summed nearness with a heap, until the cells it has met
hold ``candidates`` entries. Those entries are reranked on the full vectors.

Cells are packed into blocks of bounded size; a cell too large for one block is
spread over several. A task holds one block at a time and streams the queries
that visit it; many queries are dealt in groups, each with its own copy of the
block, so a popular block is the work of many tasks. Equal vectors are one entry with the smallest ids that any query
could need, so a vector that fills a third of the table costs one entry.

The centroids are fitted on at most ``SAMPLE`` vectors; every vector is indexed.

Defined results for odd rows: vectors that are null or zero, hold null or
non-finite components, or differ in length from most others take no part.
Repeated ids are entries of their own. With fewer than ``k`` other vectors, a
query returns them all.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plazas.session import cut_lineage

SAMPLE = 20_000
# Mean entries in a cell that the number of centroids aims at, and most centroids of a half.
CELL_ENTRIES = 24
MAX_CENTROIDS = 1024
# Entries that a task holds at once.
BLOCK_ENTRIES = 10_000
# Queries that one task compares with a block, about.
GROUP_QUERIES = 20_000
# Entries that a query reranks: this share of all, and no fewer than this number.
# Vectors without clusters need half of them for a recall over 0.9.
CANDIDATE_SHARE = 0.5
LEAST_CANDIDATES = 6_000


def centroids(points: np.ndarray, k: int, seed: int = 0, rounds: int = 12) -> np.ndarray:
    """Centres of ``k`` clusters by Lloyd's method."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), k, replace=False)].copy()
    for _ in range(rounds):
        owner = nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, owner, points)
        sizes = np.bincount(owner, minlength=k)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of both halves, and the entries and blocks of each cell."""

    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray
    first_block: np.ndarray
    n_blocks: np.ndarray

    def cells_for(self, query: np.ndarray, candidates: int) -> list[dict]:
        """The nearest cells that together hold ``candidates`` entries, by the block they are in."""
        cut, k = self.left.shape[1], len(self.right)
        near_left, near_right = self.left @ query[:cut], self.right @ query[cut:]
        by_left, by_right = np.argsort(-near_left, kind="stable"), np.argsort(-near_right, kind="stable")
        near_left, near_right = near_left[by_left].tolist(), near_right[by_right].tolist()
        heap, found, met = [(-near_left[0] - near_right[0], 0, 0)], 0, {}
        while heap and found < candidates:
            _, i, j = heapq.heappop(heap)
            cell = int(by_left[i] * k + by_right[j])
            if self.sizes[cell]:
                found += self.sizes[cell]
                for block in range(self.first_block[cell], self.first_block[cell] + self.n_blocks[cell]):
                    met.setdefault(int(block), []).append(cell)
            # Each pair is reached from its left neighbour, or from above in the first column.
            if j + 1 < k:
                heapq.heappush(heap, (-near_left[i] - near_right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(near_left):
                heapq.heappush(heap, (-near_left[i + 1] - near_right[0], i + 1, 0))
        return [{"block": block, "cells": cells} for block, cells in met.items()]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def build(entries: DataFrame) -> tuple[MultiIndex, DataFrame]:
    """The index of ``entries`` (``ids``, ``vector``), and the entries with their ``cell`` and ``block``."""
    n = entries.count()
    share = min(1.0, SAMPLE / max(1, n))
    sample = _matrix(entries.where(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) <= int(share * 1_000_000)).select("vector").toPandas()["vector"])
    k = int(min(MAX_CENTROIDS, len(sample), max(1, (n / CELL_ENTRIES) ** 0.5)))
    cut = sample.shape[1] // 2
    left, right = centroids(sample[:, :cut], k), centroids(sample[:, cut:], k, seed=1)

    @F.pandas_udf("int")
    def cell_of(vectors: pd.Series) -> pd.Series:
        points = _matrix(vectors)
        return pd.Series(nearest(points[:, :cut], left) * k + nearest(points[:, cut:], right)).astype("int32")

    placed = cut_lineage(entries.withColumn("cell", cell_of("vector")))
    sizes = np.zeros(k * k, np.int64)
    for row in placed.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    pieces = np.maximum(1, -(-sizes // BLOCK_ENTRIES))
    first, block, filled = np.zeros(k * k, np.int64), 0, 0
    # Neighbouring cells of the same left centroid share blocks, so that a query meets few of them.
    for cell in np.flatnonzero(sizes):
        if filled and filled + sizes[cell] > BLOCK_ENTRIES:
            block, filled = block + 1, 0
        first[cell] = block
        block, filled = block + pieces[cell] - 1, filled + sizes[cell] / pieces[cell]
    index = MultiIndex(left, right, sizes, first, pieces)

    @F.pandas_udf("int")
    def block_of(cells: pd.Series, salt: pd.Series) -> pd.Series:
        at = cells.to_numpy(np.int64)
        return pd.Series(index.first_block[at] + salt.to_numpy(np.int64) % index.n_blocks[at], dtype="int32")

    salt = F.pmod(F.xxhash64("vector"), F.lit(1 << 30))
    return index, placed.withColumn("block", block_of("cell", salt))


def search(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", candidates: int | None = None) -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``queries`` holds.

    Columns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``,
    the inner product in double precision; ties go to the smaller id. Clustered
    vectors do with far fewer ``candidates`` than the default.
    """
    rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), queries.alias("asks"))
    found = f"query_id long, rank int, {id_col} long, score double"
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], found)
    rows = rows.where(F.size("vector") == length["length"])
    copies = Window.partitionBy("vector").orderBy("id")
    least = rows.select("id", "vector").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    index, entries = build(cut_lineage(least.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))))

    candidates = candidates or max(LEAST_CANDIDATES, int(CANDIDATE_SHARE * index.sizes.sum()))

    @F.pandas_udf("array<struct<block:int,cells:array<int>>>")
    def visits(asked: pd.Series) -> pd.Series:
        return pd.Series([index.cells_for(q, candidates) for q in _matrix(asked)] if len(asked) else [], dtype=object)

    groups = max(1, -(-rows.where("asks").count() // GROUP_QUERIES))
    asked = rows.where("asks").select(F.explode(visits("vector")).alias("v"), F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"), F.array("id").alias("ids"), "vector", F.lit(1).alias("asks"))
    asked = asked.select("v.block", "v.cells", "group", "ids", "vector", "asks")
    held = entries.select("block", F.array("cell").alias("cells"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")).alias("group"), "ids", "vector", F.lit(0).alias("asks"))
    both = held.unionByName(asked)

    def rerank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held, cells = None, [], {}
        for batch in batches:
            for (*own, asks), part in batch.groupby(["block", "group", "asks"], sort=False):
                if own != block:
                    block, held, cells = own, [], {}
                if not asks:
                    held.append(part)
                    continue
                if held:
                    cells, held = _by_cell(pd.concat(held)), []
                yield _best(part, cells, k)

    # A block's entries come first in its task, then a group of queries streams past.
    ordered = both.repartition("block", "group").sortWithinPartitions("block", "group", "asks")
    near = ordered.mapInPandas(rerank, "query_id long, id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _by_cell(entries: pd.DataFrame) -> dict[int, tuple[np.ndarray, list]]:
    """Vectors and ids of each cell of a block."""
    own = entries.assign(cell=entries["cells"].str[0])
    return {cell: (_matrix(part["vector"]), list(part["ids"])) for cell, part in own.groupby("cell")}


def _best(asked: pd.DataFrame, cells: dict[int, tuple[np.ndarray, list]], k: int) -> pd.DataFrame:
    """For each query the ``k`` best ids among the cells it visits in one block, itself excluded."""
    out_query, out_id, out_score = [], [], []
    for query, own, visited in zip(_matrix(asked["vector"]), asked["ids"], asked["cells"], strict=True):
        met = [cells[c] for c in visited if c in cells]
        if not met:
            continue
        points, ids = np.concatenate([m[0] for m in met]), [i for m in met for i in m[1]]
        rough = points @ query
        # All entries that reach the k-th best score, with room for rounding, so ties are settled by id below.
        floor = np.partition(rough, -k - 1)[-k - 1] if len(rough) > k else -np.inf
        picks = np.flatnonzero(rough >= floor - 1e-9 * max(1.0, np.abs(rough).max()))
        # Summed in one fixed order, so equal vectors and reruns give equal scores.
        exact = (points[picks] * query).sum(axis=1)
        options = sorted((-s, i) for s, p in zip(exact.tolist(), picks, strict=True) for i in ids[p].tolist() if i != own[0])[:k]
        out_query += [own[0]] * len(options)
        out_id += [i for _, i in options]
        out_score += [-s for s, _ in options]
    return pd.DataFrame({"query_id": out_query, "id": out_id, "score": out_score}).astype({"query_id": "int64", "id": "int64", "score": "float64"})
