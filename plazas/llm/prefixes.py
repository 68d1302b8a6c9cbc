"""Prefix tree of conversations, with subtree totals by parallel tree contraction.

Each distinct sequence of first turns is a node, so shared openings are stored
once and the tree shows how much a cache of prefixes would save.

A prefix is known by the exclusive-or of hashes of its numbered turns. Numbering
and hashing run over ranges of turns, and only a range's first conversation needs
the state of earlier ranges, so one endless conversation spreads over many tasks.

Subtree totals are found without walking the tree level by level. A round first
compresses every chain of nodes with one child: each node jumps over twice as far
with every join until it knows its chain's end and the sum on the way. Then it
rakes all leaves into their parents. That at least halves the tree, and the
removed nodes get their totals in the end from the nodes that they pointed to.

Defined results for odd rows: a null role or text is an empty one, and null turn
numbers come first. Turns of equal number are ordered by a hash of role and text,
so copies of a conversation still agree, and a repeated row is a turn of its own.
Rows with a null conversation id are left out. An empty table gives no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plazas.session import cut_lineage

# Ids of one piece of a node's list of conversations lie this many bits apart.
PIECE_BITS = 12
TOTALS = ("leaves", "saved")


def _earlier(rows: DataFrame, id_col: str, totals: dict[str, Column], merge) -> DataFrame:
    """What earlier ranges hold of the conversations that a range continues.

    A range continues at most the one conversation that it begins with, so this
    has fewer rows than there are ranges, and can be broadcast.
    """
    ranges = rows.groupBy("part", id_col).agg(*(total.alias(name) for name, total in totals.items()))
    before = Window.partitionBy(id_col).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    summed = ranges.select("part", id_col, F.count("*").over(before).alias("ranges"), *(merge(name).over(before).alias(name) for name in totals))
    return F.broadcast(summed.where("ranges > 0").drop("ranges"))


def numbered(turns: DataFrame, id_col: str, order: list[Column]) -> DataFrame:
    """Add ``place``, each row's number within its conversation from 1, and ``part``, the range that holds it."""
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(turns.repartitionByRange(n, F.col(id_col), order[0]).withColumn("part", F.spark_partition_id()))
    own = F.row_number().over(Window.partitionBy("part", id_col).orderBy(*order))
    placed = ranged.withColumn("place", own).join(_earlier(ranged, id_col, {"past": F.count("*")}, F.sum), ["part", id_col], "left")
    return placed.withColumn("place", F.col("place") + F.coalesce("past", F.lit(0))).drop("past")


def _keyed(turns: DataFrame) -> DataFrame:
    """The node (``node``) that every turn leads to, and the one (``parent``) that it comes from."""
    content = turns.select("id", "turn", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"), F.octet_length("text").alias("bytes"))
    placed = numbered(content, "id", [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")])
    salted = placed.withColumn("a", F.xxhash64("place", "a")).withColumn("b", F.xxhash64("place", "b"))
    past = _earlier(salted, "id", {"past_a": F.bit_xor("a"), "past_b": F.bit_xor("b")}, F.bit_xor)
    so_far = Window.partitionBy("part", "id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    mixed = salted.select("*", *(F.bit_xor(c).over(so_far).alias(f"own_{c}") for c in "ab")).join(past, ["part", "id"], "left")
    node = {c: F.col(f"own_{c}").bitwiseXOR(F.coalesce(f"past_{c}", F.lit(0))) for c in "ab"}
    parent = F.struct(*(node[c].bitwiseXOR(F.col(c)).alias(c) for c in "ab"))
    return mixed.select("id", "place", "bytes", F.struct(*(node[c].alias(c) for c in "ab")).alias("node"), parent.alias("parent"))


def _compressed(live: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The tree without its nodes of one child, and those nodes with their chain's end (``to``) and the sum up to it."""
    only = live.groupBy("parent").agg(F.count("*").alias("n"), F.min("node").alias("to"), *(F.sum(f"extra_{t}").alias(f"extra_{t}") for t in TOTALS))
    chained = live.where("parent is not null").join(only.where("n = 1").withColumnRenamed("parent", "node").select("node", "to", *(F.col(f"extra_{t}").alias(f"below_{t}") for t in TOTALS)), "node")
    hops = cut_lineage(chained.select("node", "to", *(F.col(t) + F.col(f"below_{t}") for t in TOTALS)).toDF("node", "to", *TOTALS))
    if hops.isEmpty():
        return live, None
    while True:
        ahead = hops.toDF("to", "next", *(f"next_{t}" for t in TOTALS))
        longer = hops.join(ahead, "to", "left")
        sums = (F.col(t) + F.coalesce(f"next_{t}", F.lit(0)) for t in TOTALS)
        jumped = cut_lineage(longer.select("node", F.coalesce("next", "to"), *sums, F.col("next").isNotNull()).toDF("node", "to", *TOTALS, "moved"))
        hops = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            break
    kept = live.join(hops.select("node"), "node", "left_anti")
    # The end of a chain hangs where the chain's first node hung, and hands on what the chain held.
    first = live.join(hops.select("node", "to", *(F.col(t).alias(f"chain_{t}") for t in TOTALS)), "node")
    first = first.join(hops.select(F.col("node").alias("parent")), "parent", "left_anti")
    moved = first.select(F.col("to").alias("node"), F.col("parent").alias("above"), *((F.col(f"chain_{t}") + F.col(f"extra_{t}")).alias(f"chain_{t}") for t in TOTALS))
    hung = kept.join(moved, "node", "left")
    extras = (F.coalesce(f"chain_{t}", f"extra_{t}").alias(f"extra_{t}") for t in TOTALS)
    return cut_lineage(hung.select("node", F.coalesce("above", "parent").alias("parent"), *TOTALS, *extras)), hops


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Sums of the columns ``TOTALS`` over every node's subtree, for ``node`` and ``parent`` (null for the root)."""
    live = cut_lineage(nodes.select("node", "parent", *TOTALS, *(F.lit(0).cast("long").alias(f"extra_{t}") for t in TOTALS)))
    raked, chains = [], []
    while True:
        live, chain = _compressed(live)
        if chain is not None:
            chains.append(chain)
        inner = live.select(F.col("parent").alias("node")).where("node is not null").distinct()
        leaves = live.join(inner, "node", "left_anti")
        raked.append(leaves.select("node", *TOTALS))
        if inner.isEmpty():
            break
        given = leaves.groupBy("parent").agg(*(F.sum(F.col(t) + F.col(f"extra_{t}")).alias(f"given_{t}") for t in TOTALS)).withColumnRenamed("parent", "node")
        rest = live.join(inner, "node", "left_semi").join(given, "node", "left")
        sums = ((F.col(t) + F.coalesce(f"given_{t}", F.lit(0))).alias(t) for t in TOTALS)
        live = cut_lineage(rest.select("node", "parent", *sums, *(f"extra_{t}" for t in TOTALS)))
    known = raked[0]
    for leaves in raked[1:]:
        known = known.unionByName(leaves)
    for chain in reversed(chains):
        ends = known.toDF("to", *(f"end_{t}" for t in TOTALS))
        known = cut_lineage(known.unionByName(chain.join(ends, "to").select("node", *((F.col(t) + F.col(f"end_{t}")).alias(t) for t in TOTALS))))
    return known


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids (``id``, ascending) that end at each ``node``.

    Ids are joined in short pieces first; one task then hashes a node's pieces in order without holding them.
    """
    pieces = ends.groupBy("node", F.shiftright("id", PIECE_BITS).alias("piece")).agg(F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"], strict=True):
                if (a, b) == own:
                    state.update(b"," + ids.encode())
                    continue
                if own:
                    done.append((*own, state.hexdigest()))
                own, state = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if own:
            yield pd.DataFrame([(*own, state.hexdigest())], columns=["a", "b", "ends_sha256"])

    ordered = pieces.select("node.*", "piece", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "piece")
    return ordered.mapInPandas(run, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``conversations`` may add ids of conversations without turns; ids are whole
    numbers. Columns: ``conv_id`` (the smallest conversation that starts this
    way), ``depth``, ``parent_conv_id`` (the parent's ``conv_id``), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in the subtree),
    ``saved_tokens`` (bytes of repeated turns in the subtree, each node's last
    turn counted once less than it occurs) and ``ends_sha256`` (hash of the ids
    of conversations that end here).
    """
    text = {name: F.coalesce(F.col(c), F.lit("")).alias(name) for name, c in (("role", role_col), ("text", text_col))}
    rows = turns.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).alias("turn"), *text.values())
    steps = cut_lineage(_keyed(rows))
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    last = steps.select("id", F.struct("place", "node").alias("last"))
    if conversations is not None:
        empty = conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.struct(F.lit(0).cast("long").alias("place"), root.alias("node")).alias("last"))
        last = last.unionByName(empty)
    ends = cut_lineage(last.groupBy("id").agg(F.max("last.place").alias("place"), F.max("last").alias("last")).select("id", "last.node"))

    grouped = steps.groupBy("node").agg(F.min("id").alias("conv_id"), F.max("place").alias("depth"), F.count("*").alias("n_convs"), F.max("bytes").cast("long").alias("bytes"), F.max("parent").alias("parent"))
    top = ends.agg(F.min("id").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.count("*").alias("n_convs"), F.lit(0).cast("long").alias("bytes"))
    top = top.where("n_convs > 0").select(root.alias("node"), "*", F.lit(None).cast("struct<a:long,b:long>").alias("parent"))
    nodes = grouped.unionByName(top)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = cut_lineage(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    own = nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))

    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(subtree_totals(own), "node").join(_digests(ends), "node", "left").join(above, "parent", "left")
    return whole.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
