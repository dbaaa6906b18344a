"""Writing 32-bit floats as text the way a JVM job prints them.

Scores are 32-bit floats, and reports print them as the shortest decimal
that reads back as the same float, with at least one fractional digit:
``3.0``, ``3.8200002``, ``2.5975``. Spark's own cast gives exactly that in
plain notation; for very small or very large values it switches to
scientific notation (``4.802028E-4``), which this module rewrites as a plain
decimal (``0.0004802028``) with the same digits. From 10^7 up some Java versions
print more digits than needed, so those values are rounded here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _rounded(col: Column) -> Column:
    """A float in scientific notation with the fewest digits that read back as the same float."""
    texts = [F.format_string(f"%.{digits}e", col.cast("double")) for digits in (5, 6, 7, 8)]
    shortest = F.coalesce(*[F.when(t.cast("float") == col, t) for t in texts])
    return F.regexp_replace(shortest, r"e\+0?", "E")


def _plain(raw: Column) -> Column:
    """A float's text without an exponent."""
    parts = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(raw, parts, 1)
    digits = F.concat(F.regexp_extract(raw, parts, 2), F.regexp_replace(F.regexp_extract(raw, parts, 3), "0+$", ""))
    exponent = F.regexp_extract(raw, parts, 4).cast("int")
    # 1.2345E-4 -> 0.00012345
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    # 1.0E20 -> 100000000000000000000.0 ; 1.2345679E8 -> 123456790.0
    whole = F.rpad(F.substring(digits, 1, exponent + 1), exponent + 1, "0")
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(F.instr(raw, "E") == 0, raw).when(exponent < 0, small).otherwise(large)


def float_text(value: Column | str) -> Column:
    """Shortest round-tripping decimal text of a float column; null stays null."""
    col = (F.col(value) if isinstance(value, str) else value).cast("float")
    size = F.abs(col)
    # scores and the like are cast at once; a lambda makes the text of the others once a row
    usual = (size == 0) | ((size >= 1e-3) & (size < 1e7))
    raw = F.when(size >= 1e7, _rounded(col)).otherwise(col.cast("string"))
    return F.when(usual, col.cast("string")).otherwise(F.transform(F.array(raw), _plain)[0])


def text_or_null(value: Column) -> Column:
    """The value, or the word ``null`` for a null, as a tuple line prints it."""
    return F.coalesce(value.cast("string"), F.lit("null"))
