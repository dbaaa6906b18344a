"""Reading CSV files from a folder strictly, and writing CSV files.

Files are first read as numbered physical lines, ``(file_name, line_no,
line)``, the same layout as the landing table, and then go through the
strict rules of :mod:`verdant.sources.landed_csv` with a fixed kind: the
schema is applied by position, every field is parsed, and a file with a bad
line is rejected with its first bad line number.

Line numbers are computed without sending a file to one task: each file
split counts its lines, the counts of earlier splits of the same file (by
their start offset) give the split's first line number, and that small
table is joined back to the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.sources import landed_csv as lc

# The product-to-vendor file of the original data folder: two text fields.
VENDORS = lc.CsvKind("product_vendors", ["product", "vendor"], {})


class RejectedFiles(ValueError):
    """Raised by a strict read when files hold bad lines."""


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines of the text files under ``path`` with 1-based line numbers."""
    raw = (spark.read.text(path)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_id"),
                   F.col("value").alias("line")))
    blocks = (raw.groupBy("file_name", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id")))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (raw.join(blocks.select("file_name", "_block", "_first_id", "_before"), ["file_name", "_block"])
            .select("file_name",
                    (F.col("_before") + F.col("_id") - F.col("_first_id") + 1).alias("line_no"),
                    "line"))


def strict_read(spark: SparkSession, path: str, kind: lc.CsvKind) -> lc.StrictLoad:
    """The strict load of the CSV files under ``path``, all of layout ``kind``."""
    lines = numbered_lines(spark, path).withColumn("kind", F.lit(kind.name))
    return lc.strict_load(lines, kind)


def read_csv_strict(spark: SparkSession, path: str, kind: lc.CsvKind) -> DataFrame:
    """Typed rows of the CSV files under ``path``; raises if any file has a bad line.

    The check runs as its own small job when called, so a bad line fails the
    read even if a later step would filter it away or only count rows.
    """
    load = strict_read(spark, path, kind)
    bad = load.rejected.orderBy("file_name").limit(20).collect()
    if bad:
        listing = ", ".join(f"{r.file_name} (line {r.first_bad_line})" for r in bad)
        more = load.rejected.count() - len(bad)
        raise RejectedFiles(f"bad lines in {len(bad) + more} {kind.name} files: {listing}"
                            + (f" and {more} more" if more else ""))
    return load.good_rows.drop("file_name", "line_no")


def write_csv(df: DataFrame, path: str, header: list[str] | None = None,
              with_header: bool = True) -> None:
    """Write ``df`` as CSV files: quotes doubled inside quoted fields, nulls empty.

    Blanks around values are kept. ``header`` gives the header line's names
    (the column names by default); ``with_header=False`` writes no header.
    """
    out = df
    if header is not None:
        out = df.toDF(*header)
    (out.write.mode("errorifexists").option("header", with_header).option("quote", '"')
     .option("escape", '"').option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
