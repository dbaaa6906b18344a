"""Grouped steps that stay correct when one key holds a large share of rows.

Every aggregate here is decomposable (sum, count, min, max), so Spark computes
a partial result inside each map task before the shuffle and a hot key sends
one row per task, not all its rows, to a single reducer. Top-row-per-group
uses a ranking window filtered to the top, which Spark plans as a
``WindowGroupLimit``: each task keeps only its local leaders before the
shuffle, so a hot group is cut down map-side as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  ties: bool = False) -> DataFrame:
    """Rows that come first in ``order`` within each group of ``keys``.

    With ``ties=False`` exactly one row per group (give ``order`` a unique
    tie-breaker to make it deterministic); with ``ties=True`` every row that
    shares the first place.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rank = F.rank() if ties else F.row_number()
    return df.withColumn("_place", rank.over(w)).where(F.col("_place") == 1).drop("_place")


def duplicate_groups(df: DataFrame, columns: Sequence[str], count_name: str = "copies") -> DataFrame:
    """Distinct rows over ``columns`` that occur two or more times.

    Grouping treats null as equal to null, so rows with nulls group too.
    """
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) >= 2))


def id_versions(df: DataFrame, id_column: str, columns: Sequence[str]) -> DataFrame:
    """Ids seen in two or more rows, with ``rows`` and distinct ``versions``.

    Two aggregation levels, both with map-side partial results: first per id and
    row content, then per id. A row's content travels as its SHA-256, so the
    shuffle carries 32 bytes of it, however wide the row. ``versions`` compares
    whole rows with null equal to null; 1 means the id only has exact repeats.
    """
    # adding 0.0 turns the negative zero into the usual one, as grouping does
    values = [(F.col(c) + F.lit(0.0).cast(t)).alias(c) if t in ("float", "double") else F.col(c)
              for c, t in df.select(*columns).dtypes]
    # JSON leaves nulls out and names all other fields, so different rows give different texts
    content = F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))
    per_content = (df.select(id_column, content.alias("_content"))
                   .groupBy(id_column, "_content").agg(F.count(F.lit(1)).alias("_n")))
    return (per_content.groupBy(id_column)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") >= 2))


def percentile_per_group(rows: DataFrame, key: str, value: str, percent: int, width: int = 1 << 20) -> DataFrame:
    """For each ``key``, the smallest ``value`` that at least ``percent`` % of its values do not exceed.

    Values are whole numbers; nulls do not count, and a key without values gives no row.
    Counts for ranges of ``width`` values say in which range the value lies, and counts
    within that range say which one it is. So no task holds a group's values, and a group
    with most of the rows is counted like any other.
    """
    known = rows.where(F.col(value).isNotNull()).select(key, value, F.floor(F.col(value) / width).alias("_range"))

    def at_rank(counts: DataFrame, column: str, rank: F.Column) -> DataFrame:
        upto = F.sum("_n").over(Window.partitionBy(key).orderBy(column))
        total = F.sum("_n").over(Window.partitionBy(key))
        return (counts.withColumn("_upto", upto).withColumn("_total", total).withColumn("_rank", rank)
                .where("_upto >= _rank and _upto - _n < _rank"))

    first = F.ceil(F.col("_total") * percent / 100)
    chosen = (at_rank(known.groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_n")), "_range", first)
              .select(key, "_range", (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_left")))
    within = (known.join(chosen, [key, "_range"]).groupBy(key, value, "_left").agg(F.count(F.lit(1)).alias("_n")))
    return at_rank(within, value, F.col("_left")).select(key, value)
