"""Number of things within a distance of every place on a sphere.

Places are put into cubic cells in space, so neither the poles nor the 180th meridian is special.
Pairs of cells that lie wholly within the distance are counted by their totals, and pairs with
few places are compared place by place. Crowded pairs across the edge are cut into smaller cells and
looked at again, so a crowd in one spot costs no comparison of all with all.

Cells and places grow with the input, however small their files are, so their joins merge sorted rows
instead of sending one side to every executor by way of the driver, and each count is written before the next.
"""

from __future__ import annotations

from functools import reduce
from math import sin

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.session import materialize

EARTH_RADIUS_KM = 6371.0
SPLIT = 4
"""A crowded cell is cut into so many parts along each side."""
FEW_COMPARISONS = 4096


def _cell(side: float) -> Column:
    return F.struct(*[F.floor(F.col(axis) / side).alias(axis) for axis in "xyz"])


def _apart(side: float, beyond: int) -> Column:
    """Squared distance of the nearest (``beyond`` -1) or farthest (1) corners of cells ``a`` and ``b``."""
    gaps = [F.greatest(F.abs(F.col(f"a.{axis}") - F.col(f"b.{axis}")) + beyond, F.lit(0)) * side for axis in "xyz"]
    return sum((gap * gap for gap in gaps), F.lit(0.0))


def _cells(places: DataFrame, side: float, name: str, within: Column | None = None) -> DataFrame:
    """Cells ``name`` with their number of places and of things, by the larger cell ``within``, if given."""
    outer = [within.alias("outer")] if within is not None else []
    return places.groupBy(*outer, _cell(side).alias(name)).agg(
        F.count("*").alias(f"places_{name}"), F.sum("n").alias(f"n_{name}"))


def count_nearby(spark: SparkSession, places: DataFrame, km: float) -> DataFrame:
    """``lat``, ``lon`` and ``n_near``, the things at most ``km`` away, those at the place itself included.

    ``places`` has one row per distinct ``lat`` and ``lon`` in degrees, with its number of things ``n``.
    Distances are the shortest ways over the sphere.
    """
    reach = 2 * EARTH_RADIUS_KM * sin(km / (2 * EARTH_RADIUS_KM))
    lat, lon = F.radians("lat"), F.radians("lon")
    places = materialize(places.select(
        "lat", "lon", "n", (EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon)).alias("y"), (EARTH_RADIUS_KM * F.sin(lat)).alias("z")), spark, "places")

    side, found = reach, []
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    pairs = _cells(places, side, "a")
    for axis in "xyz":
        pairs = pairs.withColumn(f"d{axis}", F.explode(steps))
    pairs = pairs.withColumn("b", F.struct(*[(F.col(f"a.{axis}") + F.col(f"d{axis}")).alias(axis) for axis in "xyz"]))
    pairs = pairs.join(_cells(places, side, "b").hint("merge"), "b")
    while True:
        few = F.col("places_a") * F.col("places_b") <= FEW_COMPARISONS
        kind = F.when(_apart(side, 1) <= reach ** 2, "whole").when(few, "few").otherwise("many")
        pairs = materialize(pairs.where(_apart(side, -1) <= reach ** 2).select("a", "b", "n_b", kind.alias("kind")), spark, "pairs")

        whole = pairs.where("kind = 'whole'").groupBy("a").agg(F.sum("n_b").alias("near"))
        inner = places.withColumn("a", _cell(side)).join(whole.hint("merge"), "a").select("lat", "lon", "near")
        found.append(materialize(inner, spark, "near"))
        one = places.select(_cell(side).alias("a"), "lat", "lon", *[F.col(axis).alias(f"{axis}_a") for axis in "xyz"])
        other = places.select(_cell(side).alias("b"), "n", *[F.col(axis).alias(f"{axis}_b") for axis in "xyz"])
        distance = sum(((F.col(f"{axis}_a") - F.col(f"{axis}_b")) ** 2 for axis in "xyz"), F.lit(0.0))
        compared = pairs.where("kind = 'few'").select("a", "b").join(one.hint("merge"), "a").join(other.hint("merge"), "b")
        edge = compared.where(distance <= reach ** 2).groupBy("lat", "lon").agg(F.sum("n").alias("near"))
        found.append(materialize(edge, spark, "near"))

        crowded = pairs.where("kind = 'many'").select("a", "b")
        if crowded.isEmpty():
            break
        parts = [_cells(places, side / SPLIT, name, _cell(side)).withColumnRenamed("outer", f"outer_{name}") for name in "ab"]
        pairs = (crowded.toDF("outer_a", "outer_b").join(parts[0].hint("merge"), "outer_a")
                 .join(parts[1].hint("merge"), "outer_b"))
        side /= SPLIT
    return reduce(DataFrame.union, found).groupBy("lat", "lon").agg(F.sum("near").alias("n_near"))
