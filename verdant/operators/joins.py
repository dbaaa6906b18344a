"""Equi-joins on an exact key.

No broadcast hint is forced. Spark broadcasts the lookup side only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (from file
statistics when planning) or under the adaptive threshold (from the actual
shuffle size at run time); otherwise it keeps a sort-merge join, and adaptive
execution splits skewed key partitions. So the broadcast is always behind a
size check, and a lookup table that grows still joins correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on exactly equal ``key`` (case, blanks and Unicode significant).

    Null keys never match. Repeated keys on either side multiply rows, as an
    inner join does.
    """
    return left.join(right, on=key, how=how)


def unmatched(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` has no equal value in ``right``.

    Rows with a null key have no match either, so they are kept.
    """
    return left.join(right.select(key).where(F.col(key).isNotNull()), on=key, how="left_anti")
