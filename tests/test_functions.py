"""Column functions on hand-picked values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from verdant.functions import float_text


def test_float_text_edges(spark):
    vals = [0.0, -0.0, 1e7, 9999999.0, 1e-3, 9.999e-4, -1.5e-4, -3.82, 2.5975, None]
    df = spark.createDataFrame([(v,) for v in vals], "f float")
    got = [r.t for r in df.select(float_text("f").alias("t")).collect()]
    assert got == ["0.0", "-0.0", "10000000.0", "9999999.0", "0.001", "0.0009999", "-0.00015",
                   "-3.82", "2.5975", None]
