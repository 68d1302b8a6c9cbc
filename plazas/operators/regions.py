"""Regions where neighbouring states share an unusually high or low demand for an area.

A local autocorrelation test: the shares of a feature and its nearest neighbours
are summed and compared with what the whole country would make one expect. All
geometry comes from the map features, a lookup of a few dozen rows; vacancies are
only counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plazas.operators.geo import boundary_vertices

# Scores beyond this are expected by chance in one of twenty features.
STRIKING = 1.96


def centres(boundaries: DataFrame) -> DataFrame:
    """Centroid (``x``, ``y``) of the surface of every map feature; features without a surface are left out.

    A polygon's first ring is its edge and further rings are holes, whichever way they turn.
    """
    ring = Window.partitionBy("feature_id", "part", "ring").orderBy("vertex")
    edges = boundary_vertices(boundaries).withColumns({"x2": F.lead("lon").over(ring), "y2": F.lead("lat").over(ring)}).where("x2 IS NOT NULL")
    cross = F.col("lon") * F.col("y2") - F.col("x2") * F.col("lat")
    rings = edges.groupBy("country", "geo_key", "feature_id", "part", "ring").agg(
        F.sum(cross).alias("area"), F.sum((F.col("lon") + F.col("x2")) * cross).alias("mx"), F.sum((F.col("lat") + F.col("y2")) * cross).alias("my")
    )
    sign = F.signum("area") * F.when(F.col("ring") == 0, 1).otherwise(-1)
    surface = rings.groupBy("country", "geo_key", "feature_id").agg(*(F.sum(sign * F.col(c)).alias(c) for c in ("area", "mx", "my")))
    return surface.where("area > 0").select("country", "geo_key", "feature_id", *((F.col(m) / (3 * F.col("area"))).alias(c) for m, c in (("mx", "x"), ("my", "y"))))


def neighbourhoods(places: DataFrame, neighbours: int = 4) -> DataFrame:
    """Each feature (``feature_id``) with itself and its nearest neighbours (``near``) of the same country."""
    other = places.select("country", F.col("feature_id").alias("near"), F.col("x").alias("x2"), F.col("y").alias("y2"))
    apart = (F.col("x") - F.col("x2")) ** 2 + (F.col("y") - F.col("y2")) ** 2
    nearest = Window.partitionBy("country", "feature_id").orderBy(F.desc(F.col("near") == F.col("feature_id")), apart, "near")
    return places.join(other, "country").withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= neighbours + 1).select("country", "feature_id", "near")


def demand_clusters(shares: DataFrame, boundaries: DataFrame, neighbours: int = 4) -> DataFrame:
    """Score and cluster ('high', 'low' or 'none') of every map feature and area.

    ``shares`` has each area's share of the vacancies per ``country`` and
    ``geo_key``. A country with fewer than six features, or an area with the same
    share everywhere, has no score.
    """
    places = centres(boundaries).join(shares.select("country", "geo_key").distinct(), ["country", "geo_key"], "left_semi")
    grid = places.select("country", "geo_key", "feature_id").join(shares.select("country", "area").distinct(), "country")
    own = grid.join(shares.select("country", "geo_key", "area", "share"), ["country", "geo_key", "area"], "left")
    own = own.select("country", "area", "feature_id", F.coalesce("share", F.lit(0.0)).alias("share"))
    whole = own.groupBy("country", "area").agg(F.count("*").alias("n"), F.avg("share").alias("m"), F.stddev_pop("share").alias("s"), (F.max("share") > F.min("share")).alias("differs"))
    near = neighbourhoods(places, neighbours).join(own.withColumnRenamed("feature_id", "near").withColumnRenamed("share", "part"), ["country", "near"])
    sums = near.groupBy("country", "area", "feature_id").agg(F.sum("part").alias("sum"))
    k = neighbours + 1
    score = F.when(F.col("differs") & (F.col("n") > k), (F.col("sum") - k * F.col("m")) / (F.col("s") * F.sqrt((k * F.col("n") - k * k) / (F.col("n") - 1))))
    scored = own.join(sums, ["country", "area", "feature_id"]).join(whole, ["country", "area"]).withColumn("score", score)
    cluster = F.when(F.col("score") >= STRIKING, "high").when(F.col("score") <= -STRIKING, "low").otherwise("none")
    return scored.select("country", "area", "feature_id", "share", "score", cluster.alias("cluster"))
