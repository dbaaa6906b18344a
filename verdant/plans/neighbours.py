"""The nearest other tree of every surveyed tree.

Positions are points in space, dealt into cubes. A tree is compared with those in the cubes
that it reaches from where it stands. The search starts with a short reach; only trees that
found nothing go on to a longer one and larger cubes, so a crowded street is never compared
with itself as a whole. Trees at one position need no search.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.plans.trees import tree_survey_typed
from verdant.session import run_folder
from verdant.sources.tables import read_table, stored

# Metres: the Earth's radius, and how much farther away a tree may be and still count as nearest.
RADIUS, SAME = 6_371_000.0, 0.001
# How far each step searches, in cubes four times as wide; the last one covers the whole Earth.
EDGES = [2.0 * 8 ** n for n in range(9)]
PLACE = ["tree_id", "lat", "long"]


def distance(lat: str, long: str, other_lat: str, other_long: str) -> Column:
    """Metres between two positions along a great circle."""
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    h = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(long, other_long)
    return 2 * RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _point() -> list[Column]:
    """Metres from the Earth's centre along its three axes."""
    lat, long = F.radians("lat"), F.radians("long")
    return [p * RADIUS for p in (F.cos(lat) * F.cos(long), F.cos(lat) * F.sin(long), F.sin(lat))]


def _reached(places: DataFrame, reach: Column, edge: float) -> DataFrame:
    """A copy of each row for every cube within ``reach``: mostly one to four, as cubes are wider."""
    for name, own in zip("xyz", _point()):
        cubes = F.sequence(F.floor((own - reach - SAME) / edge), F.floor((own + reach + SAME) / edge))
        places = places.withColumn(name, F.explode(cubes))
    return places


def _pairs(places: DataFrame, positions: DataFrame, reach: Column, edge: float) -> DataFrame:
    """``places`` with every position within ``reach`` metres and its two smallest ids."""
    others = positions.select(*[F.floor(own / edge).alias(name) for name, own in zip("xyz", _point())], "first", "second",
                              F.col("lat").alias("other_lat"), F.col("long").alias("other_long"))
    return (_reached(places, reach, edge).join(others, ["x", "y", "z"])
            .withColumn("metres", distance("lat", "long", "other_lat", "other_long")).where(F.col("metres") <= reach))


def _two_ids(places: DataFrame) -> DataFrame:
    """The two smallest ids at each position, all that any tree can need; ``second`` is null if there is one."""
    order = Window.partitionBy("lat", "long").orderBy("tree_id")
    return (places.withColumn("n", F.row_number().over(order)).where("n <= 2").groupBy("lat", "long")
            .agg(F.min("tree_id").alias("first"), F.max("tree_id").alias("last"))
            .select("lat", "long", "first", F.expr("nullif(last, first)").alias("second")))


def tree_neighbours(trees: DataFrame, folder: str) -> DataFrame:
    """For each place of a tree, the nearest tree with another id and its distance in metres.

    Of several trees at the same distance, to the millimetre, the one with the smallest id
    is named. Repeated rows and new surveys at the same position are one place; rows without
    a valid position are left out. Steps of the search are written to ``folder``, which must be new.
    """
    places = stored(tree_survey_typed(trees).where("lat is not null and tree_id is not null").select(*PLACE).distinct(),
                    f"{folder}/places")
    positions = stored(_two_ids(places), f"{folder}/positions")
    # trees that share a position have each other; only ids within a millimetre are left to compare
    shared = positions.where("second is not null").select("lat", "long")
    ids = (_pairs(shared, positions, F.lit(SAME), 4 * EDGES[0])
           .select("lat", "long", F.explode(F.array("first", "second")).alias("tree_id")).where("tree_id is not null"))
    other_id = F.when(F.col("tree_id") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    found = [places.join(_two_ids(ids.distinct()), ["lat", "long"])
             .select(*PLACE, other_id.alias("nearest_tree_id"), F.lit(0.0).alias("distance_m"))]
    rest = positions.where("second is null").select(F.col("first").alias("tree_id"), "lat", "long")
    for edge in EDGES:
        pairs = _pairs(rest, positions, F.lit(edge), 4 * edge).where(other_id.isNotNull())
        nearest = (pairs.select(*PLACE, "metres").union(rest.select(*PLACE, F.lit(None).cast("double")))
                   .groupBy(*PLACE).agg(F.min("metres").alias("distance_m")))
        # a tree just beyond the edge could be as near to the millimetre
        searched = stored(nearest.withColumn("distance_m", F.when(F.col("distance_m") <= edge - SAME, F.col("distance_m"))),
                          f"{folder}/edge={int(edge)}")
        near = searched.where("distance_m is not null")
        found.append(_pairs(near, positions, F.col("distance_m") + SAME, 4 * edge).where(other_id.isNotNull())
                     .groupBy(*PLACE).agg(F.min(other_id).alias("nearest_tree_id"), F.min("distance_m").alias("distance_m")))
        rest = searched.where("distance_m is null").select(*PLACE)
        if rest.isEmpty():
            break
    alone = rest.select(*PLACE, F.lit(None).cast("string").alias("nearest_tree_id"), F.lit(None).cast("double").alias("distance_m"))
    return reduce(DataFrame.union, found, alone)


def tree_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """``tree_neighbours`` over the survey of ``folder``."""
    return tree_neighbours(read_table(spark, folder, "trees"), run_folder(spark, "tree_neighbours"))


# The same result by comparing all pairs in SQL, used to check the job
TREE_NEIGHBOURS_SQL = r"""
WITH numbers AS (
  SELECT tree_id, TRY_CAST(regexp_extract(lat, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS lat,
         TRY_CAST(regexp_extract("long", '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS "long"
  FROM trees WHERE tree_id <> 'tree_id'),
places AS (SELECT DISTINCT * FROM numbers WHERE lat BETWEEN -90 AND 90 AND "long" BETWEEN -180 AND 180),
pairs AS (
  SELECT a.*, b.tree_id AS other, 2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a."long" - b."long") / 2), 2)))) AS d
  FROM places a LEFT JOIN places b ON a.tree_id <> b.tree_id),
least_d AS (SELECT tree_id, lat, "long", MIN(d) AS distance_m FROM pairs GROUP BY ALL)
SELECT tree_id, lat, "long", MIN(other) AS nearest_tree_id, distance_m
FROM pairs JOIN least_d USING (tree_id, lat, "long") WHERE d IS NULL OR d <= distance_m + 0.001 GROUP BY ALL
"""
