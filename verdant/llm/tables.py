"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.session import run_folder
from verdant.sources.tables import table_path


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder, read by Spark so that any store works."""
    return spark.read.parquet(table_path(folder, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps read the files, so nothing before them runs again when an
    executor is lost, and a plan that uses the table twice computes it once.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Bits of a filter over hashed keys, in rows of 32,768: 8 MB at most, whatever it stands for.
FILTER_BITS = 1 << 26


def probably_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose 64-bit ``key`` is not among the ``wanted`` ones.

    A join that follows sorts out the rest; this spares it from shuffling long texts
    that it would drop. The bits that stand for the wanted keys have a fixed size.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1
    bits = F.broadcast(wanted.groupBy(F.bitmap_bucket_number(place).alias("__bucket"))
                       .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("__bits")))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.col("__bits").substr((at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(bits, F.bitmap_bucket_number(place) == F.col("__bucket"))
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*[F.col(f"`{c}`") for c in rows.columns]))
