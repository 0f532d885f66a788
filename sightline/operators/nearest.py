"""Exact search for the nearest points of the same group on a sphere.

Points lie on the unit sphere, cut into cubes. All that is outside the 27 cubes around a point
is farther from it than a cube is wide, so once enough neighbours are nearer than that, they
are the nearest of all. Points that don't have so many go on to wider cubes; they lie apart
from others, so few are left each time. Distances in space have no edge at the date line or
the poles.

Points at the same place have the same neighbours, so each place is searched once, and only the
first few ids at a place can be anyone's neighbours. That keeps a place with very many
points, or a group with most of them, from making pairs of them all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.sources.tables import stage

EARTH_RADIUS_M = 6371008.8
#: Widths of the cubes, on a sphere of radius 1; 27 of the widest hold all of it.
WIDTHS = [2 / 8**i for i in range(9)]
#: The search starts with the widest cubes in which a place shares its cube with at most so many on average.
CROWD = 8


def great_circle_m(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Haversine distance in metres on a sphere of radius ``EARTH_RADIUS_M``."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def cube(width: Column | float) -> Column:
    """The cube of a place with ``x``, ``y`` and ``z``, as three whole numbers."""
    return F.struct(*(F.floor((F.col(axis) + 1) / width).cast("int").alias(axis) for axis in "xyz"))


def cubes_around(own: Column) -> Column:
    """A cube and the 26 that touch it."""
    steps = [-1, 0, 1]
    return F.array(
        *(F.struct((own["x"] + a).alias("x"), (own["y"] + b).alias("y"), (own["z"] + c).alias("z")) for a in steps for b in steps for c in steps)
    )


def first_width(places: DataFrame) -> int:
    """The place in ``WIDTHS`` at which to start."""
    cubes = F.array(*(F.struct(F.lit(i).alias("i"), cube(width).alias("cube")) for i, width in enumerate(WIDTHS)))
    held = places.select("category", F.explode(cubes).alias("c")).groupBy("category", "c").agg(F.count(F.lit(1)).alias("n"))
    crowds = held.groupBy("c.i").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("crowd")).collect()
    return min((r["i"] for r in crowds if r["crowd"] <= CROWD), default=len(WIDTHS) - 1)


def nearest_to_places(places: DataFrame, count: int) -> DataFrame:
    """``place`` and ``near``: the nearest ids of its category with their ``distance_m``, ``count`` of them if there are so many.

    ``places`` has ``place``, ``category``, ``lon``, ``lat``, ``x``, ``y``, ``z`` and the ``ids`` there.
    """
    results, left = None, places
    for i in range(first_width(places), -1, -1):
        width = WIDTHS[i]
        held = places.select("category", cube(width).alias("cube"), F.col("lon").alias("lon2"), F.col("lat").alias("lat2"), "ids")
        asked = left.select("place", "category", "lon", "lat", F.explode(cubes_around(cube(width))).alias("cube"))
        pairs = asked.join(held, ["category", "cube"]).select(
            "place", great_circle_m("lat", "lon", "lat2", "lon2").alias("distance_m"), F.explode("ids").alias("id")
        )
        first = F.row_number().over(Window.partitionBy("place").orderBy("distance_m", "id"))
        best = pairs.withColumn("rank", first).filter(F.col("rank") <= count)
        near = best.groupBy("place").agg(F.sort_array(F.collect_list(F.struct("distance_m", "id"))).alias("near"))
        # A little less than the arc over a cube's width, so that rounding can't hide a tie outside.
        sure = 2 * EARTH_RADIUS_M * math.asin(min(1, width / 2)) * (1 - 1e-9)
        done = (F.size("near") == count) & (F.element_at("near", -1)["distance_m"] < sure) if i else F.lit(True)
        found = stage(near.withColumn("done", done))
        settled = found.filter("done").select("place", "near")
        results = settled if results is None else results.unionByName(settled)
        open_places = found.filter(~F.col("done")).select("place")
        if open_places.isEmpty():
            break
        left = stage(left.join(open_places, "place", "left_semi"))
    return results


def nearest_in_category(points: DataFrame, count: int = 3) -> DataFrame:
    """For each of ``points`` (``id``, ``category``, ``lon``, ``lat``) the nearest others of its category.

    ``id``, ``category``, ``rank`` from 1 to ``count``, ``neighbour_id`` and ``distance_m``. Equal
    distances go by id. Ids are unique; positions are valid and no value is NULL.
    """
    at = ["category", "lon", "lat"]
    # 0.0 and -0.0, or 180 and -180 degrees, are one place only by distance, which is enough.
    first = F.row_number().over(Window.partitionBy(*at).orderBy("id"))
    few = points.select(*at, "id", first.alias("n")).filter(F.col("n") <= count + 1)
    lon, lat = F.radians("lon"), F.radians("lat")
    space = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    places = few.groupBy(*at).agg(F.collect_list("id").alias("ids")).withColumns(space)
    places = stage(places.withColumn("place", F.struct(*at)))
    near = nearest_to_places(places, count + 1)
    rows = points.withColumn("place", F.struct(*at)).join(near, "place")
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, count)
    return rows.select("id", "category", F.posexplode(others).alias("rank", "other")).select(
        "id", (F.col("rank") + 1).alias("rank"), F.col("other.id").alias("neighbour_id"), "category", F.col("other.distance_m").alias("distance_m")
    )
