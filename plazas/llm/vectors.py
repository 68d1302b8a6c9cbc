"""Near-duplicate vectors, found by a pigeonhole join over blocks of their dimensions.

Unit vectors with a cosine of at least ``c`` have a squared distance of at most
``2 - 2c``. The vectors are rotated onto their principal axes, which are dealt
into blocks of few dimensions, and each block gets a share of that distance in
proportion to its variance. A pair within the whole distance is within the share
of at least one block, so the union of one range join per block misses nothing.

A range join cuts its block's space into cells with about equally many rows, by a
tree of medians for each large label. A vector belongs to one cell and also
visits those later cells that its share can reach. A task holds one cell, streams
the visitors, and verifies every candidate on the original vectors. It returns a
count and a link to the cell's smallest connected vector for each vector, never
the pairs, so a large group of near copies stays small. Equal vectors are one row
with a weight.

The axes and medians come from at most ``SAMPLE`` vectors. They decide how fast
the search is, not what it finds.

Defined results for odd rows: vectors that are null or zero, or hold null or
non-finite components, and rows without a label link with nothing and stand for
themselves, and so do vectors of another length than most. Repeated rows are
copies of each other, and a repeated id is a document for each of its vectors.
Rows without id are left out. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plazas.operators.components import components
from plazas.session import cut_lineage

SAMPLE = 50_000
# Dimensions of a block, and rows that a cell aims at.
BLOCK_DIMS = 16
CELL_ROWS = 2048
# Fewest sampled rows on which a cell may rest.
LEAST_SAMPLED = 16
# Distances that a task computes at a time, and pairs that it verifies at a time.
CELLS, PAIRS = 1_000_000, 20_000
# Room for rounding in distances; candidates are verified without it.
SLACK = 1e-9


@dataclass(frozen=True)
class Tree:
    """Median splits of one block's space, numbered like a heap; ``depth`` levels give ``2**depth`` cells."""

    axis: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> Tree:
        axis, value = np.zeros(2**depth, int), np.zeros(2**depth)
        parts = {1: points}
        for node in range(1, 2**depth):
            own = parts.pop(node)
            axis[node] = np.ptp(own, axis=0).argmax() if len(own) else 0
            value[node] = np.median(own[:, axis[node]]) if len(own) else 0.0
            left = own[:, axis[node]] <= value[node]
            parts[2 * node], parts[2 * node + 1] = own[left], own[~left]
        return cls(axis, value, depth)

    def cells(self, points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``points`` and the cells that come within ``reach`` of them along every split."""
        row, node = np.arange(len(points)), np.ones(len(points), int)
        for _ in range(self.depth):
            gap = points[row, self.axis[node]] - self.value[node]
            left, right = gap - reach <= 0, gap + reach > 0
            row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
        return row, node


@dataclass(frozen=True)
class Plan:
    """Rotation, the share of the squared distance of every block, and the trees of large labels."""

    rotation: np.ndarray
    shares: np.ndarray
    trees: dict

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Unit vectors on the new axes; axes of one block are neighbours."""
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self.rotation

    def blocks(self, points: np.ndarray) -> list[np.ndarray]:
        return np.array_split(points, len(self.shares), axis=1)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``a`` to every row of ``b``."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T


def plan_search(sample: pd.DataFrame, n: int, distance: float) -> Plan:
    """Axes, shares and trees from sampled rows (``label``, ``vector``) of ``n``."""
    vectors = _matrix(sample["vector"])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    spread, axes = np.linalg.eigh(np.cov(units.T) if len(units) > 1 else np.eye(units.shape[1]))
    n_blocks = -(-len(spread) // BLOCK_DIMS)
    # Axes are dealt by falling variance, so that every block starts with strong ones.
    dealt = np.concatenate([np.arange(len(spread))[::-1][b::n_blocks] for b in range(n_blocks)])
    weights = np.array([w.sum() for w in np.array_split(np.maximum(spread[dealt], 1e-6), n_blocks)])
    plan = Plan(axes[:, dealt], distance * weights / weights.sum(), {})
    points = plan.blocks(units @ plan.rotation)
    aim = max(LEAST_SAMPLED, CELL_ROWS * len(sample) / n)
    for label, rows in sample.reset_index(drop=True).groupby("label").groups.items():
        if len(rows) > aim:
            depth = int(np.ceil(np.log2(len(rows) / aim)))
            plan.trees[label] = [Tree.fit(p[rows], depth) for p in points]
    return plan


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked members ``a`` and ``b``; ``root`` has the smallest member of each group."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


class _Cell:
    """The vectors met in one cell of one block, with the links found among them."""

    def __init__(self, plan: Plan, block: int, cosine: float) -> None:
        self.plan, self.block, self.cosine = plan, block, cosine
        self.held: pd.DataFrame | None = None

    def _prepared(self, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = _matrix(rows["vector"])
        points = self.plan.rotated(vectors)
        return vectors, points, self.plan.blocks(points)[self.block]

    def hold(self, rows: pd.DataFrame) -> pd.DataFrame:
        """Keep the cell's own rows and link them with each other."""
        self.held, self.own = rows, self._prepared(rows)
        return self._linked(rows, self.own, inside=True)

    def meet(self, rows: pd.DataFrame) -> pd.DataFrame:
        """Link visitors with the cell's own rows."""
        return self._linked(rows, self._prepared(rows), inside=False)

    def _linked(self, rows: pd.DataFrame, asked: tuple, inside: bool) -> pd.DataFrame:
        n, n_own = len(rows), len(self.held)
        # Members are the cell's own rows, then the visitors.
        members = self.held if inside else pd.concat([self.held, rows])
        weight, links, root = members["weight"].to_numpy(), np.zeros(len(members), np.int64), np.arange(len(members))
        step = max(1, CELLS // n_own)
        for at in range(0, n, step):
            start = at if inside else 0  # among its own rows, a cell looks at later ones only
            i, j = np.nonzero(_distances(asked[2][at : at + step], self.own[2][start:]) <= self.plan.shares[self.block] + SLACK)
            i, j = i + at, j + start
            if inside:
                i, j = i[i < j], j[i < j]
            for part in range(0, len(i), PAIRS):
                a, b = self._verified(asked, i[part : part + PAIRS], j[part : part + PAIRS])
                a = a if inside else a + n_own
                np.add.at(links, a, weight[b])
                np.add.at(links, b, weight[a])
                join_roots(root, a, b)
        linked = links > 0
        ids, tags = members["id"].to_numpy(), members["tag"].to_numpy()
        return pd.DataFrame({"id": ids[linked], "tag": tags[linked], "links": links[linked], "root_id": ids[root[linked]], "root_tag": tags[root[linked]]})

    def _verified(self, asked: tuple, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs that are near enough and for which this is the first block to find them."""
        apart = (asked[1][i] - self.own[1][j]) ** 2
        near = np.stack([p.sum(axis=1) for p in self.plan.blocks(apart)], axis=1) <= self.plan.shares + SLACK
        first = near.argmax(axis=1) == self.block
        i, j = i[first], j[first]
        a, b = asked[0][i], self.own[0][j]
        close = (a * b).sum(axis=1) >= self.cosine * np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
        return i[close], j[close]


def near_vectors(
    vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Near-duplicate group of every vector; only vectors with the same label are compared.

    Columns: the id, ``n_links`` (other vectors with at least this ``cosine``),
    ``component_id`` (the smallest id that can be reached over links, the row
    itself included) and ``kept`` (whether that is the row's own id).
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable: Column = F.coalesce(F.col(label_col).isNotNull() & finite, F.lit(False))
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.when(usable, F.col(label_col)).alias("label"), F.when(usable, vector).alias("vector")
    )
    sizes = rows.where("vector is not null").groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    alone = rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if sizes is None:
        return alone.withColumnRenamed("id", id_col)
    takes_part = F.coalesce(F.size("vector") == sizes["size"], F.lit(False)) & F.col("vector").isNotNull()
    rows = rows.withColumn("takes_part", takes_part)
    same = rows.where("takes_part").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    distinct = cut_lineage(same.withColumn("tag", F.xxhash64("label", "vector")))

    n = distinct.count()
    share = min(1.0, SAMPLE / n)
    sample = distinct.where(F.pmod("tag", F.lit(1_000_003)) <= int(share * 1_000_003)).select("label", "vector").toPandas()
    plan = plan_search(sample if len(sample) else distinct.select("label", "vector").limit(1).toPandas(), n, 2 - 2 * cosine)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Every vector to its own cell of each block, and to the later cells that it can reach."""
        for batch in batches:
            for label, part in batch.groupby("label", sort=False):
                points = plan.blocks(plan.rotated(_matrix(part["vector"])))
                for block, (own, room) in enumerate(zip(points, plan.shares, strict=True)):
                    if label not in plan.trees:
                        yield part.assign(block=block, cell=1, visits=0)
                        continue
                    tree = plan.trees[label][block]
                    row, home = tree.cells(own, 0.0)
                    home = home[np.argsort(row)]
                    yield part.assign(block=block, cell=home, visits=0)
                    row, cell = tree.cells(own, float(np.sqrt(room + SLACK)))
                    later = cell > home[row]
                    yield part.iloc[row[later]].assign(block=block, cell=cell[later], visits=1)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held, cell = None, [], None
        for batch in batches:
            for (*own, visits), part in batch.groupby(["label", "block", "cell", "visits"], sort=True):
                if own != key:
                    if held:
                        yield cell.hold(pd.concat(held))
                    key, held, cell = own, [], _Cell(plan, int(own[1]), cosine)
                if not visits:
                    held.append(part)
                    continue
                if held:
                    yield cell.hold(pd.concat(held))
                    held = []
                if cell.held is not None:
                    yield cell.meet(part)
        if held:
            yield cell.hold(pd.concat(held))

    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema}
    dealt = distinct.mapInPandas(deal, ", ".join(f"{c} {kinds[c]}" for c in distinct.columns) + ", block int, cell int, visits int")
    ordered = dealt.repartition("label", "block", "cell").sortWithinPartitions("label", "block", "cell", "visits")
    node = f"id {kinds['id']}, tag long, links long, root_id {kinds['id']}, root_tag long"
    found = cut_lineage(ordered.mapInPandas(link, node))

    edges = found.select(F.struct("id", "tag").alias("a"), F.struct(F.col("root_id").alias("id"), F.col("root_tag").alias("tag")).alias("b"))
    roots = components(edges.where("a <> b")).select("node.*", F.col("root.id").alias("root"))
    links = found.groupBy("id", "tag").agg(F.sum("links").alias("links"))
    groups = distinct.join(links, ["id", "tag"], "left").join(roots, ["id", "tag"], "left")
    groups = groups.select("label", "vector", F.coalesce("links", F.lit(0)) + F.col("weight") - 1, F.coalesce("root", "id")).toDF("label", "vector", "n_links", "component_id")
    joined = rows.where("takes_part").join(groups, ["label", "vector"]).select("id", "n_links", "component_id")
    rest = rows.where("not takes_part").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return joined.unionByName(rest).withColumn("kept", F.col("id") == F.col("component_id")).withColumnRenamed("id", id_col)
