"""Street-tree survey jobs: inventory listing, counts and re-surveys.

The survey is 14 text columns read from a CSV with no header skip, so a
header line in the middle of the data is just another row, and every row
counts. Counts are global aggregates: each task counts its part and one
final task adds a handful of partial counts, whatever the table size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators.grouping import id_versions
from verdant.session import run_folder
from verdant.sources.tables import TREE_COLUMNS, read_table, stored

INVENTORY_COLUMNS = ["tree_id", "common_name", "age_desc", "address"]


def tree_listing(trees: DataFrame) -> DataFrame:
    """Id, common name, age and address of every row; null written as ``""``."""
    return trees.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in INVENTORY_COLUMNS])


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``row_count``, the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def tree_count(trees: DataFrame) -> DataFrame:
    """The survey's row count with the job's report line."""
    return row_count(trees).select(
        "row_count",
        F.concat(F.lit(" *********** Total Tree Records: "), F.col("row_count").cast("string"),
                 F.lit(" ********* ")).alias("line"))


def tree_names(trees: DataFrame) -> DataFrame:
    """The list of tree names, one entry per survey row (repeats, nulls kept)."""
    return trees.select(F.col("common_name").alias("name"))


def collection_count(names: DataFrame) -> DataFrame:
    """How many entries a list of names holds, with the job's report line."""
    return row_count(names).select(
        "row_count",
        F.concat(F.lit(" '|`'|` Tree Count: "), F.col("row_count").cast("string")).alias("line"))


def trees_per_common_name(trees: DataFrame) -> DataFrame:
    """Rows and distinct tree ids per common name as written."""
    return (trees.groupBy("common_name")
            .agg(F.count(F.lit(1)).alias("tree_rows"),
                 F.countDistinct("tree_id").alias("distinct_trees")))


def tree_resurveys(trees: DataFrame) -> DataFrame:
    """Tree ids recorded more than once; ``versions`` tells repeats from re-surveys."""
    return id_versions(trees, "tree_id", TREE_COLUMNS)


# A size may end in "m"; a position may be negative.
_SIZE = r"^ *([0-9]+(?:\.[0-9]+)?)m? *\z"
_DEGREES = r"^ *(-?[0-9]+(?:\.[0-9]+)?) *\z"
SIZE_COLUMNS = ["height", "spread", "trunk", "actual_trunk"]


def _number(column: str, pattern: str) -> F.Column:
    """The number that a text holds by ``pattern``, or null."""
    return F.regexp_extract(column, pattern, 1).try_cast("double")


def tree_survey_typed(trees: DataFrame) -> DataFrame:
    """The survey with numeric sizes and positions, without header lines and repeated rows.

    A size is the number written, with or without an ``m`` after it. Latitude and longitude
    are known only together, in degrees that exist. All other texts stay as they are.
    """
    lat, long = _number("lat", _DEGREES), _number("long", _DEGREES)
    known = lat.between(-90, 90) & long.between(-180, 180)
    rows = trees.where(~F.col("tree_id").eqNullSafe("tree_id")).select(*TREE_COLUMNS).distinct()
    return rows.select(*[_number(c, _SIZE).alias(c) if c in SIZE_COLUMNS
                         else F.when(known, {"lat": lat, "long": long}[c]).alias(c) if c in ("lat", "long")
                         else F.col(c) for c in TREE_COLUMNS])


@dataclass
class TreeInventory:
    """The listing and the total count the inventory job reports with it."""

    listing: DataFrame
    count: DataFrame


def tree_inventory(trees: DataFrame) -> TreeInventory:
    """The inventory listing and the number of trees read."""
    return TreeInventory(tree_listing(trees), tree_count(trees))


# Jobs over a data folder ---------------------------------------------------

def _trees(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trees")


def write_inventory(listing: DataFrame, out: str) -> TreeInventory:
    """Write a listing to ``out/listing`` and its row count to ``out/count``; returns both as written."""
    listing = stored(listing, f"{out}/listing")
    return TreeInventory(listing, stored(tree_count(listing), f"{out}/count"))


def tree_inventory_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the inventory listing of ``folder`` and the number of trees read; returns the listing."""
    return write_inventory(tree_listing(_trees(spark, folder)), out or run_folder(spark, "tree_inventory")).listing


def tree_survey_typed_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the typed survey of ``folder`` as a table; returns the table."""
    return stored(tree_survey_typed(_trees(spark, folder)), out or run_folder(spark, "tree_survey_typed"))


def tree_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """``tree_count`` over the survey of ``folder``."""
    return tree_count(_trees(spark, folder))


def collection_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count the list of tree names taken from the survey of ``folder``."""
    return collection_count(tree_names(_trees(spark, folder)))


def trees_per_common_name_job(spark: SparkSession, folder: str) -> DataFrame:
    """``trees_per_common_name`` over the survey of ``folder``."""
    return trees_per_common_name(_trees(spark, folder))


def tree_resurveys_job(spark: SparkSession, folder: str) -> DataFrame:
    """``tree_resurveys`` over the survey of ``folder``."""
    return tree_resurveys(_trees(spark, folder))


# The same results stated in SQL over the tables, used to check the jobs ----

TREE_INVENTORY_SQL = """
SELECT COALESCE(tree_id, '') AS tree_id, COALESCE(common_name, '') AS common_name,
       COALESCE(age_desc, '') AS age_desc, COALESCE(address, '') AS address
FROM trees
"""

TREE_SURVEY_TYPED_SQL = r"""
WITH rows AS (SELECT DISTINCT * FROM trees WHERE tree_id IS DISTINCT FROM 'tree_id'),
places AS (
  SELECT *, TRY_CAST(regexp_extract(lat, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS y,
         TRY_CAST(regexp_extract("long", '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS x
  FROM rows)
SELECT tree_id, address, town, species, species_desc, common_name, age_desc,
       TRY_CAST(regexp_extract(height, '^ *([0-9]+(\.[0-9]+)?)m? *$', 1) AS DOUBLE) AS height,
       TRY_CAST(regexp_extract(spread, '^ *([0-9]+(\.[0-9]+)?)m? *$', 1) AS DOUBLE) AS spread,
       TRY_CAST(regexp_extract(trunk, '^ *([0-9]+(\.[0-9]+)?)m? *$', 1) AS DOUBLE) AS trunk,
       TRY_CAST(regexp_extract(actual_trunk, '^ *([0-9]+(\.[0-9]+)?)m? *$', 1) AS DOUBLE) AS actual_trunk,
       condition,
       CASE WHEN y BETWEEN -90 AND 90 AND x BETWEEN -180 AND 180 THEN y END AS lat,
       CASE WHEN y BETWEEN -90 AND 90 AND x BETWEEN -180 AND 180 THEN x END AS "long"
FROM places
"""

TREE_COUNT_SQL = """
SELECT COUNT(*) AS row_count,
       ' *********** Total Tree Records: ' || CAST(COUNT(*) AS VARCHAR) || ' ********* ' AS line
FROM trees
"""

COLLECTION_COUNT_SQL = """
SELECT COUNT(*) AS row_count, ' ''|`''|` Tree Count: ' || CAST(COUNT(*) AS VARCHAR) AS line
FROM (SELECT common_name AS name FROM trees)
"""

TREES_PER_COMMON_NAME_SQL = """
SELECT common_name, COUNT(*) AS tree_rows, COUNT(DISTINCT tree_id) AS distinct_trees
FROM trees GROUP BY common_name
"""

TREE_RESURVEYS_SQL = """
WITH per_content AS (
  SELECT tree_id, COUNT(*) AS n FROM trees
  GROUP BY tree_id, address, town, species, species_desc, common_name, age_desc,
           height, spread, trunk, actual_trunk, condition, lat, long)
SELECT tree_id, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS versions
FROM per_content GROUP BY tree_id HAVING SUM(n) >= 2
"""


def tree_inventory_from_csv_folder(spark: SparkSession, path: str) -> TreeInventory:
    """The inventory of the tree CSV files under ``path`` (14 fields, no header skip)."""
    from verdant.sources import landed_csv as lc
    from verdant.sources.csv_folder import read_csv_strict
    return tree_inventory(read_csv_strict(spark, path, lc.TREES))

TREE_ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM trees"


def name_list(spark: SparkSession, names: list[str | None]) -> DataFrame:
    """A small in-memory list of tree names as a one-column ``name`` DataFrame.

    Meant for literal lists written in a job; data that grows belongs in a
    table read with :func:`verdant.sources.tables.read_table`.
    """
    return spark.createDataFrame([(n,) for n in names], "name string")
