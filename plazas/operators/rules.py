"""Skill baskets, anchored association rules, pair lift and frequent itemsets.

Everything counts baskets with Spark aggregations. Identical baskets are first
collapsed to one weighted row (a partial aggregation before any shuffle), and
candidate sets are generated per basket from its own items only, so the work
grows with the data and the output, never with all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plazas.functions.text import basket_items
from plazas.operators.ranking import check_k
from plazas.session import cut_lineage

MAX_ANTECEDENT = 9


def baskets_of(df: DataFrame, field: str, keep: Sequence[str] = ()) -> DataFrame:
    """One basket (sorted distinct items) per row; blank fields give no basket."""
    return df.select(*keep, basket_items(F.col(field)).alias("items")).filter(
        F.col("items").isNotNull()
    )


def subsets_up_to(items: Column, max_size: int) -> Column:
    """All subsets of a sorted array with at most ``max_size`` items, each sorted, empty set included."""
    empty = F.array(F.array().cast("array<string>"))
    return F.aggregate(
        items,
        empty,
        lambda acc, x: F.concat(
            acc,
            F.transform(F.filter(acc, lambda s: F.size(s) < max_size), lambda s: F.array_append(s, x)),
        ),
    )


def association_rules(
    baskets: DataFrame,
    anchors: Sequence[str],
    min_support: float = 0.0001,
    min_confidence: float = 0.0005,
    max_antecedent: int = MAX_ANTECEDENT,
) -> DataFrame:
    """Rules A -> y with A a subset of ``anchors`` (0 to ``max_antecedent`` items) and y outside them.

    count = n(A + y), support = count / N, coverage = n(A) / N,
    confidence = count / n(A), lift = confidence / (n(y) / N), where N is the
    number of baskets and n(X) the number of baskets holding all of X.
    ``baskets`` has an ``items`` column of sorted distinct items.
    """
    anchor_set = F.array(*[F.lit(a) for a in sorted(set(anchors))]) if anchors else F.array().cast("array<string>")
    weighted = cut_lineage(
        baskets.select(
            F.array_intersect("items", anchor_set).alias("a"),
            F.array_except("items", anchor_set).alias("rest"),
        )
        .groupBy("a", "rest")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    # N is one number; it is read back once and used as a literal.
    n_total = weighted.agg(F.sum("w")).first()[0] or 0
    antecedents = (
        weighted.groupBy("a")
        .agg(F.sum("w").alias("w"))
        .select(F.explode(subsets_up_to(F.col("a"), max_antecedent)).alias("antecedent"), "w")
        .groupBy("antecedent")
        .agg(F.sum("w").alias("n_a"))
    )
    joint = (
        weighted.select("a", F.explode("rest").alias("consequent"), "w")
        .groupBy("a", "consequent")
        .agg(F.sum("w").alias("w"))
        .select(
            F.explode(subsets_up_to(F.col("a"), max_antecedent)).alias("antecedent"),
            "consequent",
            "w",
        )
        .groupBy("antecedent", "consequent")
        .agg(F.sum("w").alias("count"))
    )
    singles = joint.filter(F.size("antecedent") == 0).select(
        "consequent", F.col("count").alias("n_y")
    )
    rules = (
        joint.join(antecedents, "antecedent")
        .join(singles, "consequent")
        .withColumn("N", F.lit(n_total).cast("long"))
        .select(
            "antecedent",
            "consequent",
            F.col("count").cast("long").alias("count"),
            (F.col("count") / F.col("N")).alias("support"),
            (F.col("n_a") / F.col("N")).alias("coverage"),
            (F.col("count") / F.col("n_a")).alias("confidence"),
            ((F.col("count") / F.col("n_a")) / (F.col("n_y") / F.col("N"))).alias("lift"),
        )
    )
    return rules.filter(
        (F.col("count") >= 1)
        & (F.col("support") >= F.lit(min_support))
        & (F.col("confidence") >= F.lit(min_confidence))
    )


def top_rules(rules: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rules by confidence, count, antecedent and consequent; ties are cut."""
    check_k(k)
    window = Window.partitionBy(*by).orderBy(
        F.col("confidence").desc(),
        F.col("count").desc(),
        F.array_join("antecedent", ",").asc(),
        F.col("consequent").asc(),
    )
    return rules.withColumn("rank", F.row_number().over(window).cast("int")).filter(F.col("rank") <= k)


def country_baskets(df: DataFrame, field: str = "hard_skills") -> DataFrame:
    """Weighted distinct baskets per non-null country: (country, items, w)."""
    return (
        baskets_of(df.filter(F.col("country").isNotNull()), field, keep=["country"])
        .groupBy("country", "items")
        .agg(F.count(F.lit(1)).alias("w"))
    )


def skill_pair_lift(df: DataFrame, field: str = "hard_skills") -> DataFrame:
    """Co-occurrence count, support and lift of every item pair per country."""
    baskets = country_baskets(df, field)
    totals = baskets.groupBy("country").agg(F.sum("w").alias("N"))
    singles = (
        baskets.select("country", F.explode("items").alias("item"), "w")
        .groupBy("country", "item")
        .agg(F.sum("w").alias("n"))
    )
    size = F.size("items")
    pairs = F.when(
        size >= 2,
        F.flatten(
            F.transform(
                F.sequence(F.lit(1), size - 1),
                lambda i: F.transform(
                    F.sequence(i + 1, size),
                    lambda j: F.struct(
                        F.element_at("items", i).alias("skill_a"),
                        F.element_at("items", j).alias("skill_b"),
                    ),
                ),
            )
        ),
    )
    together = (
        baskets.select("country", "w", F.inline(pairs))
        .groupBy("country", "skill_a", "skill_b")
        .agg(F.sum("w").alias("together"))
    )
    a = singles.select("country", F.col("item").alias("skill_a"), F.col("n").alias("n_a"))
    b = singles.select("country", F.col("item").alias("skill_b"), F.col("n").alias("n_b"))
    return (
        together.join(a, ["country", "skill_a"])
        .join(b, ["country", "skill_b"])
        .join(totals, "country")
        .select(
            "country",
            "skill_a",
            "skill_b",
            F.col("together").cast("long").alias("together"),
            (F.col("together") / F.col("N")).alias("support"),
            (F.col("together") * F.col("N") / (F.col("n_a") * F.col("n_b"))).alias("lift"),
        )
    )


def frequent_itemsets(df: DataFrame, min_support: float = 0.005, field: str = "hard_skills") -> DataFrame:
    """Every item set held by at least ``min_support`` of a country's baskets (level-wise Apriori).

    Each basket carries the frequent sets it holds, as a head and a last item.
    Two of them with the same head join to a candidate of the next size, so a
    long basket costs no more than the frequent sets in it. The loop ends when a
    level finds nothing.
    """
    baskets = country_baskets(df, field).withColumn("basket_id", F.monotonically_increasing_id())
    basket = ["basket_id", "country", "w"]
    none = F.array().cast("array<string>")
    # Ids are fixed by materialising them once; groups by basket hold one basket's sets.
    candidates = cut_lineage(baskets.select(*basket, none.alias("head"), F.explode("items").alias("last")))
    totals = cut_lineage(baskets.groupBy("country").agg(F.sum("w").alias("N")))
    levels = []
    while True:
        level = cut_lineage(
            candidates.groupBy("country", "head", "last")
            .agg(F.sum("w").alias("baskets"))
            .join(totals, "country")
            .withColumn("support", F.col("baskets") / F.col("N"))
            .filter(F.col("support") >= F.lit(min_support))
        )
        levels.append(level)
        if level.isEmpty():
            break
        held = candidates.join(level.select("country", "head", "last"), ["country", "head", "last"], "left_semi")
        tails = held.groupBy(*basket, "head").agg(F.array_sort(F.collect_list("last")).alias("tails")).filter(F.size("tails") >= 2)
        longer = tails.select(*basket, "head", "tails", F.posexplode("tails").alias("at", "next"))
        candidates = cut_lineage(
            longer.select(
                *basket,
                F.array_append("head", F.col("next")).alias("head"),
                F.explode(F.slice("tails", F.col("at") + 2, F.size("tails"))).alias("last"),
            )
        )
    found = reduce(DataFrame.unionByName, levels)
    return found.select(
        "country",
        F.array_append("head", F.col("last")).alias("itemset"),
        (F.size("head") + 1).cast("int").alias("size"),
        F.col("baskets").cast("long"),
        "support",
    )
