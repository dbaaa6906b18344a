"""Means that do not depend on the order in which rows are added up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fractions are kept to this binary digit, values below this size are added exactly.
_DIGITS = 2.0 ** 40


def exact_mean(value: Column | str) -> Column:
    """Mean of a column of 32-bit floats, the same for every partitioning; null without values.

    Values are added as whole multiples of 2 ** -40 in decimal arithmetic, which loses
    nothing of a score. Infinite, undefined and huge values are added as doubles.
    """
    col = (F.col(value) if isinstance(value, str) else value).cast("double")
    usual = F.abs(col) < _DIGITS
    whole = F.sum(F.when(usual, (col * _DIGITS).cast("decimal(28,0)"))).cast("double") / _DIGITS
    others = F.sum(F.when(~usual, col))
    return F.try_divide(F.coalesce(whole, F.lit(0.0)) + F.coalesce(others, F.lit(0.0)), F.count(col))
