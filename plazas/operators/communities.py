"""Groups of skills that employers request together, by weighted modularity.

Skills start in the area that mentions them most. Then two steps take turns until
neither helps. First, groups that are each other's best partner merge. Then half
of the skills, another half each time, move to the group that they are tied to
most. Moves made at the same time can get in each other's way, so a country keeps
them only if its modularity rose.
Modularity is compared in whole numbers, so neither the order of rows nor the
number of tasks can change the result.

All steps are joins and groupings over one row per pair of skills.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plazas.functions.text import skill_mentions
from plazas.session import stored

WHOLE = "decimal(38,0)"
# The search ends when no country's modularity rises by more than one in this many.
FINE = 500


def distinct_skills(field: Column) -> Column:
    """Distinct non-empty skills of a field."""
    return F.array_distinct(F.filter(skill_mentions(field), lambda s: s != ""))


def shared_postings(raw: DataFrame) -> DataFrame:
    """How many rows (``w``) of each country hold both skills ``a`` and ``b``, in both directions."""
    same = raw.where("country IS NOT NULL").groupBy("country", "hard_skills").agg(F.count("*").alias("rows"))
    one = same.select("country", "rows", distinct_skills(F.col("hard_skills")).alias("skills")).withColumn("a", F.explode("skills"))
    pairs = one.select("country", "rows", "a", F.explode("skills").alias("b")).where("a <> b")
    return pairs.groupBy("country", "a", "b").agg(F.sum("rows").alias("w"))


def main_areas(raw: DataFrame) -> DataFrame:
    """The area (``community``) with most rows that mention each skill; null is one, and wins ties."""
    rows = raw.where("country IS NOT NULL").groupBy("country", "area", "hard_skills").agg(F.count("*").alias("rows"))
    counts = rows.select("country", "area", "rows", F.explode(distinct_skills(F.col("hard_skills"))).alias("skill"))
    counts = counts.groupBy("country", "skill", "area").agg(F.sum("rows").alias("rows"))
    first = Window.partitionBy("country", "skill").orderBy(F.desc("rows"), F.asc_nulls_first("area"))
    top = counts.withColumn("place", F.row_number().over(first)).where("place = 1")
    return top.select("country", "skill", F.coalesce(F.concat(F.lit("area "), "area"), F.lit("")).alias("community"))


def modularity(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Modularity of ``groups`` per country, as the whole number ``q`` = modularity times the square of ``all``."""
    own = groups.select("country", F.col("skill").alias("a"), F.col("community").alias("from"))
    other = groups.select("country", F.col("skill").alias("b"), F.col("community").alias("to"))
    within = edges.join(own, ["country", "a"]).join(other, ["country", "b"]).where(F.col("from") == F.col("to"))
    inner = within.groupBy("country").agg(F.sum("w").cast(WHOLE).alias("inner"))
    sizes = groups.groupBy("country", "all", "community").agg(F.sum("k").cast(WHOLE).alias("d"))
    squares = sizes.groupBy("country", "all").agg(F.sum((F.col("d") * F.col("d")).cast(WHOLE)).cast(WHOLE).alias("squares"))
    gained = (F.coalesce("inner", F.lit(0)).cast(WHOLE) * F.col("all")).cast(WHOLE)
    return squares.join(inner, "country", "left").select("country", (gained - F.col("squares")).cast(WHOLE).alias("q"))


def _sizes(groups: DataFrame, name: str, size: str) -> DataFrame:
    return groups.groupBy("country", F.col("community").alias(name)).agg(F.sum("k").cast(WHOLE).alias(size))


def _moved(edges: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """``groups`` after half of the skills moved to the community where they add most."""
    ties = edges.join(groups.select("country", F.col("skill").alias("b"), F.col("community").alias("to")), ["country", "b"])
    stay = groups.select("country", F.col("skill").alias("a"), F.col("community").alias("to"), F.lit(0).cast("long").alias("w"))
    options = ties.select(stay.columns).unionByName(stay).groupBy("country", F.col("a").alias("skill"), "to").agg(F.sum("w").cast(WHOLE).alias("w"))
    options = options.join(groups, ["country", "skill"]).join(_sizes(groups, "to", "d"), ["country", "to"])
    here = F.col("to") == F.col("community")
    gain = (F.col("w") * F.col("all")).cast(WHOLE) - (F.col("k") * F.when(here, F.col("d") - F.col("k")).otherwise(F.col("d"))).cast(WHOLE)
    # The greatest gain wins, then staying, then the least name.
    best = options.groupBy("country", "skill", "community", "k", "all").agg(F.min(F.struct((-gain).alias("loss"), (~here).alias("leaves"), "to")).alias("best"))
    free = F.pmod(F.xxhash64("skill", F.lit(turn)), F.lit(2)) == 0
    return best.select("country", "skill", F.when(free, F.col("best.to")).otherwise(F.col("community")).alias("community"), "k", "all")


def _merged(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """``groups`` after communities that are each other's best partner became one. Such merges add up, so all can happen at once."""
    own = groups.select("country", F.col("skill").alias("a"), F.col("community").alias("from"), "all")
    other = groups.select("country", F.col("skill").alias("b"), F.col("community").alias("to"))
    between = edges.join(own, ["country", "a"]).join(other, ["country", "b"]).where("from <> to").groupBy("country", "all", "from", "to").agg(F.sum("w").cast(WHOLE).alias("w"))
    pairs = between.join(_sizes(groups, "from", "d"), ["country", "from"]).join(_sizes(groups, "to", "d_to"), ["country", "to"])
    gain = (F.col("w") * F.col("all")).cast(WHOLE) - (F.col("d") * F.col("d_to")).cast(WHOLE)
    # Both sides order their partners by the same pair of names, so ties can't go round in circles.
    order = F.struct((-gain).alias("loss"), F.least("from", "to").alias("low"), F.greatest("from", "to").alias("high"))
    best = pairs.where(gain > 0).groupBy("country", "from").agg(F.min(order).alias("best"))
    mutual = best.groupBy("country", "best.low", "best.high").count().where("count = 2")
    named = groups.join(mutual.select("country", F.col("high").alias("community"), F.col("low").alias("into")), ["country", "community"], "left")
    return named.select("country", "skill", F.coalesce("into", "community").alias("community"), "k", "all")


def skill_communities(raw: DataFrame) -> DataFrame:
    """Community of every skill that shares a row with another, per country.

    A community is named after its least skill; ``size`` is its number of skills.
    """
    edges = stored(shared_postings(raw))
    degrees = edges.groupBy("country", F.col("a").alias("skill")).agg(F.sum("w").cast(WHOLE).alias("k"))
    totals = degrees.groupBy("country").agg(F.sum("k").cast(WHOLE).alias("all"))
    groups = stored(main_areas(raw).join(degrees, ["country", "skill"]).join(totals, "country").select("country", "skill", "community", "k", "all"))
    squares = totals.select("country", (F.col("all") * F.col("all")).cast(WHOLE).alias("square"))
    turn, best = 0, stored(modularity(edges, groups).join(squares, "country"))
    while True:
        turn += 1
        merged = stored(_merged(edges, groups))
        moved = stored(_moved(edges, merged, turn))
        quality = modularity(edges, merged).withColumnRenamed("q", "merged_q").join(modularity(edges, moved).withColumnRenamed("q", "moved_q"), "country")
        quality = stored(quality.join(best, "country").withColumn("moves", F.col("moved_q") > F.col("merged_q")))
        groups = stored(
            moved.join(quality.where("moves").select("country"), "country", "left_semi")
            .unionByName(merged.join(quality.where("NOT moves").select("country"), "country", "left_semi"))
        )
        rise = F.greatest("merged_q", "moved_q") - F.col("q")
        if quality.where((rise * FINE).cast(WHOLE) > F.col("square")).isEmpty():
            break
        best = quality.select("country", F.greatest("merged_q", "moved_q").alias("q"), "square")
    own = Window.partitionBy("country", "community")
    return groups.select("country", "skill", F.min("skill").over(own).alias("community"), F.count("*").over(own).alias("size"))
