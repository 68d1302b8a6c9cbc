"""Hard negatives for contrastive training: rows of another label that score just below a positive.

An anchor's positives are its best-scoring rows of the same label. Each opens a
window of scores somewhat below its own, and the best rows of other labels in
that window are its hard negatives. Scores are inner products of integers, so
they are exact and ties are real.

The rows are dealt into blocks by a hash of their id, and the anchors stream past
every block. A first pass finds the positives and with them the windows. A second
one passes on only those rows that can be among the first few of a window in
their block, so no anchor's full list of scores is ever shuffled. The remaining
pairs are sorted by anchor, falling score and id, and a streaming pass opens and
closes windows as it meets them. It holds one anchor's open windows, never its
pairs.

Defined results for odd rows: rows without id or label, and vectors that are null
or hold components that are null, not finite or at least ``MAX_COMPONENT`` in
size take no part. Zero vectors do. Repeated ids are one row, with the least
label and vector. Vectors of different lengths are not compared. Equal scores go
to the smaller id. An anchor without positives, or a window without rows, gives
no result, and so does an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plazas.session import cut_lineage

# Keeps every score, and a hundred times it, within a long for up to 4,096 components.
MAX_COMPONENT = 8192
# Rows of a block: the most that a task holds, and the fewest that are worth a block.
MOST_ROWS, LEAST_ROWS = 65_536, 512
# Scores that a task computes at a time.
CELLS = 2_000_000
EXACT = 2**53


def _leaders(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` best allowed scores of every row; equal scores go to the earlier column."""
    if scores.shape[1] > k:
        floor = np.where(allowed, scores, np.iinfo(np.int64).min)
        allowed = allowed & (scores >= np.partition(floor, -k, axis=1)[:, -k, None])
    row, col = np.nonzero(allowed)
    order = np.lexsort((col, -scores[row, col], row))
    row, col = row[order], col[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], col[first]


class _Block:
    """The rows of one block, by vector length and in order of their ids."""

    def __init__(self, rows: pd.DataFrame) -> None:
        rows = rows.sort_values("id")
        self.parts = {
            size: (part["id"].to_numpy(), part["label"].to_numpy(), np.stack(part["vector"].to_numpy()).astype(np.int64))
            for size, part in rows.groupby(rows["vector"].str.len())
        }

    def scored(self, anchors: pd.DataFrame) -> Iterator[tuple]:
        """Anchors with the ids, labels and scores of the rows that they can be compared with."""
        for size, own in anchors.groupby(anchors["vector"].str.len()):
            if size not in self.parts:
                continue
            ids, labels, points = self.parts[size]
            asked = np.stack(own["vector"].to_numpy()).astype(np.int64)
            top = int(max(np.abs(points).max(initial=0), np.abs(asked).max(initial=0)))
            kind = np.float64 if 100 * size * top * top < EXACT else np.int64  # whole numbers stay exact in either
            points, asked = points.astype(kind).T, asked.astype(kind)
            step = max(1, CELLS // len(ids))
            for at in range(0, len(own), step):
                yield own.iloc[at : at + step], ids, labels, asked[at : at + step] @ points


def _streamed(rows: DataFrame, anchors: DataFrame, n_blocks: int, pick, schema: str) -> DataFrame:
    """``pick`` of every block's rows and every anchor, in tasks that hold one block and stream the anchors."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, held, block = None, [], None
        for batch in batches:
            for (own, asks), part in batch.groupby(["block", "asks"], sort=True):
                if own != number:
                    number, held, block = own, [], None
                if not asks:
                    held.append(part)
                elif held or block:
                    if held:
                        block, held = _Block(pd.concat(held)), []
                    yield from pick(block, part)

    everywhere = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).withColumn("asks", F.lit(1))
    placed = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")).withColumn("asks", F.lit(0))
    both = placed.unionByName(everywhere, allowMissingColumns=True)
    return both.repartition("block").sortWithinPartitions("block", "asks").mapInPandas(run, schema)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives of every row for which ``anchors`` holds.

    Components become ``floor(scale * x)``. A negative's score lies between the
    two percentages of its positive's score, both included. Columns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    low, high = window
    vector = F.col(vector_col)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < MAX_COMPONENT))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    taking_part = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vector.isNotNull() & usable)
    once = taking_part.select(F.col(id_col).alias("id"), F.struct(F.col(label_col).alias("label"), whole.alias("vector"), anchors.alias("anchor")).alias("row"))
    rows = cut_lineage(once.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    n, tasks = rows.count(), 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(1, -(-n // MOST_ROWS), min(n // LEAST_ROWS, tasks))
    entries, asked = rows.drop("anchor"), rows.where("anchor").drop("anchor")

    def nearest_alike(block: _Block, part: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for own, ids, labels, scores in block.scored(part):
            names = own["id"].to_numpy()
            alike = (own["label"].to_numpy()[:, None] == labels) & (names[:, None] != ids)
            row, col = _leaders(scores, alike, positives)
            yield pd.DataFrame({"anchor": names[row], "id": ids[col], "score": scores[row, col].astype(np.int64)})

    pair = "anchor long, id long, score long"
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    alike = _streamed(entries, asked, n_blocks, nearest_alike, pair)
    alike = cut_lineage(alike.withColumn("place", place).where(F.col("place") <= positives).drop("place"))
    tops = alike.groupBy("anchor").agg(F.sort_array(F.collect_set("score")).alias("tops")).withColumnRenamed("anchor", "id")

    def in_windows(block: _Block, part: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for own, ids, labels, scores in block.scored(part):
            unlike = own["label"].to_numpy()[:, None] != labels
            names, found = own["id"].to_numpy(), []
            for i in range(positives):
                # A window below a negative score is empty, so -1 stands for a missing positive.
                top = np.array([t[i] if i < len(t) else -1 for t in own["tops"]], scores.dtype)[:, None]
                inside = unlike & (low * top <= 100 * scores) & (100 * scores <= high * top)
                row, col = _leaders(scores, inside, negatives)
                found.append(pd.DataFrame({"anchor": names[row], "id": ids[col], "score": scores[row, col].astype(np.int64)}))
            yield pd.concat(found).drop_duplicates()

    unlike = _streamed(entries, asked.join(tops, "id"), n_blocks, in_windows, pair)

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, opened = None, []
        for batch in batches:
            out = []
            for own, other, score, alike in zip(batch["anchor"], batch["id"], batch["score"], batch["alike"], strict=True):
                if own != anchor:
                    anchor, opened = own, []
                if alike:
                    opened.append([other, score, 0])
                    continue
                opened = [w for w in opened if w[2] < negatives and 100 * score >= low * w[1]]
                for w in opened:
                    if 100 * score <= high * w[1]:
                        w[2] += 1
                        out.append((own, w[0], w[2], other, w[1], score))
            yield pd.DataFrame(out, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    # One key holds the falling score and, within equal scores, positives before negatives.
    pairs = alike.withColumn("alike", F.lit(1)).unionByName(unlike.withColumn("alike", F.lit(0)))
    keyed = pairs.withColumn("falling", -(2 * F.col("score") + F.col("alike")))
    ordered = keyed.repartition("anchor").sortWithinPartitions("anchor", "falling", "id")
    return ordered.mapInPandas(emit, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
