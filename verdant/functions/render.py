"""Rendering result rows as the text lines the jobs print."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdant.functions.floats import text_or_null


def tuple_line(*values: Column) -> Column:
    """``(a,b,c)``: the values joined by commas in parentheses.

    Nothing is quoted or escaped and a null is written as ``null``, the way a
    JVM tuple prints. Pass floats through ``float_text`` first.
    """
    return F.concat(F.lit("("), F.concat_ws(",", *[text_or_null(v) for v in values]), F.lit(")"))


def labelled(label: str, line: Column) -> Column:
    """A stream print line: the label, ``"> "``, then the record."""
    return F.concat(F.lit(label), F.lit("> "), line)
