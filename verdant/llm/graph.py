"""Connected groups over links, and exact links within groups of candidates.

Nothing here gathers links or groups on one machine: every step is a join, an
aggregation or a bounded block of rows inside one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.llm.tables import written

LINKS = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


def connected(links: DataFrame) -> DataFrame:
    """Each id that occurs in ``links`` (a, b) with the smallest id it reaches.

    Alternates the large-star and small-star steps, which turn every connected
    group into a star around its smallest id in a few rounds, however long its
    chains are. Returns (id, root); ids equal to their root are included.
    """
    edges = (links.where("a != b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v != m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least).distinct())
        edges = written(small, "components")
        # done once every id has one link, to an id that itself has none upwards
        ends = (edges.select(F.col("u").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("root"))
                .union(edges.select(F.col("v").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("root")))
                .groupBy("id").agg(F.sum("up").alias("up"), F.max("root").alias("root")))
        if not ends.where("up + root > 1").count():
            break
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("root"))
            .union(edges.select(F.col("v").alias("id"), F.col("v").alias("root")).distinct()))


def bucket_links(buckets: DataFrame) -> DataFrame:
    """Links (a, b) from every id of a bucket (key, id) to the bucket's smallest id.

    Connects a bucket with one row per member, never with all its pairs. The
    smallest ids are summed up before the shuffle and joined back, so Spark can
    split a bucket that holds a large share of all rows.
    """
    least = (buckets.groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("key", "first"))
    return (buckets.join(least, "key").where("id != first")
            .select(F.col("id").alias("a"), F.col("first").alias("b")).distinct())


def groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each key, from batches in which equal keys follow one another."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        if frame.empty:
            continue
        k = frame[keys].to_numpy()
        cuts = np.flatnonzero((k[1:] != k[:-1]).any(axis=1)) + 1
        start = 0
        for end in cuts:
            yield frame.iloc[start:end]
            start = end
        rest = frame.iloc[start:]
    if rest is not None and len(rest):
        yield rest


class Matcher:
    """Says which of a block's items are alike; subclasses compare one kind of item."""

    def load(self, frame: pd.DataFrame) -> None:
        raise NotImplementedError

    def alike(self, one: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` (positions in the frame) that are linked with ``one``."""
        raise NotImplementedError


def _spanning(frame: pd.DataFrame, matcher: Matcher) -> tuple[list[int], list[int]]:
    """Links that join all connected items of a block, each item reached once.

    An item is compared only with items not reached yet, so a dense group of n
    items costs about n comparisons.
    """
    matcher.load(frame)
    left = np.arange(len(frame))
    a, b = [], []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            hit = matcher.alike(one, left)
            if len(hit):
                a += [one] * len(hit)
                b += hit.tolist()
                queue += hit.tolist()
                left = np.setdiff1d(left, hit, assume_unique=True)
    return a, b


def _across(frame: pd.DataFrame, matcher: Matcher) -> tuple[list[int], list[int]]:
    """Links between a block's items marked ``seed`` and its items of other groups."""
    matcher.load(frame)
    seed, root = frame["seed"].to_numpy(), frame["root"].to_numpy()
    a, b = [], []
    for one in np.flatnonzero(seed):
        others = np.flatnonzero(~seed & (root != root[one]))
        if len(others):
            hit = matcher.alike(one, others)
            a += [one] * len(hit)
            b += hit.tolist()
    return a, b


def _find(items: DataFrame, keys: list[str], matcher: Callable[[], Matcher],
          search: Callable[[pd.DataFrame, Matcher], tuple[list[int], list[int]]]) -> DataFrame:
    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = matcher()
        out: list[np.ndarray] = []
        size = 0
        for frame in groups(frames, keys):
            if len(frame) < 2:
                continue
            a, b = search(frame, own)
            if a:
                ids = frame["id"].to_numpy()
                out.append(np.stack([ids[a], ids[b]], axis=1))
                size += len(a)
            if size > 50_000:
                yield pd.DataFrame(np.concatenate(out), columns=["a", "b"])
                out, size = [], 0
        if out:
            yield pd.DataFrame(np.concatenate(out), columns=["a", "b"])

    return items.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(task, LINKS)


def verified_groups(items: DataFrame, matcher: Callable[[], Matcher], block: int) -> DataFrame:
    """Connected groups (id, root) of items, by exact links among candidates.

    ``items`` has ``cluster`` (only items of one cluster can be linked), ``id``,
    ``weight`` (the item's size) and whatever ``matcher`` reads. A cluster
    heavier than ``block`` is dealt to several tasks:

    1. every block finds its own connected items, for two independent deals, so
       that a dense group joins up across the blocks;
    2. the items outside their cluster's largest group are compared with all
       items of its other groups, block by block. No possible link is left out.
    """
    weights = items.groupBy("cluster").agg(F.sum("weight").alias("total"), F.count(F.lit(1)).alias("n"))
    sized = items.join(weights.where("n > 1").select(
        "cluster", F.ceil(F.col("total") / block).cast("int").alias("shares")), "cluster")
    dealt = sized.withColumn("deal", F.explode(F.when(F.col("shares") > 1, F.array(F.lit(0), F.lit(1)))
                                               .otherwise(F.array(F.lit(0)))))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("id", "deal"), F.col("shares")).cast("int"))
    links = written(_find(dealt, ["cluster", "deal", "part"], matcher, _spanning), "links")
    found = connected(links)

    if (weights.where("n > 1").agg(F.max("total")).first()[0] or 0) <= block:
        return found
    large = sized.where("shares > 1")
    large = (large.join(found, "id", "left").withColumn("root", F.coalesce("root", "id")))
    of_group = large.groupBy("cluster", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = of_group.groupBy("cluster").agg(F.max(F.struct("n", "root")).alias("top")).select(
        "cluster", F.col("top.root").alias("main"))
    large = written(large.join(largest, "cluster"), "large-clusters")
    outside = large.where("root != main")
    chunks = outside.groupBy("cluster").agg(
        F.ceil(F.sum("weight") / block).cast("int").alias("chunks"))
    seeds = (outside.join(chunks, "cluster")
             .withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
             .withColumn("seed", F.lit(True)))
    others = (large.join(chunks, "cluster")
              .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .withColumn("part", F.pmod(F.xxhash64("id"), F.col("shares")).cast("int"))
              .withColumn("seed", F.lit(False)))
    more = _find(seeds.unionByName(others), ["cluster", "chunk", "part"], matcher, _across)
    return connected(written(links.union(more), "links"))
