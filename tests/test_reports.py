"""Delivery, monthly sales and ranking reports, checked against SQL on the shared tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from verdant.operators.grouping import percentile_per_group
from verdant.plans import  neighbours, sales, scores, trees
from verdant.sources.tables import TREES, read_table


def test_equal_totals_share_a_rank(spark):
    # scores made up for the test
    rows = [("Ada", "Art", 1.0, 2.0), ("Ben", "Art", 2.0, 1.0), ("Cy", "Art", 0.5, 0.5), ("Cy", "Art", 0.0, 0.5),
            ("Dee", "Art", None, 1.0)]
    df = spark.createDataFrame(rows, "student string, subject string, class_score float, test_score float")
    got = {r.student: (r.rank, r.ranked_students) for r in scores.student_rankings(df).collect()}
    assert got == {"Ada": (1, 3), "Ben": (1, 3), "Cy": (3, 3)}


def test_percentile_of_a_batch_with_most_rows(spark):
    rng = np.random.default_rng(2)
    lags = {1: rng.integers(-3_000_000, 9_000_000, 20_000), 2: np.array([5]), 3: np.array([7, 7, 7, -1]), 4: np.arange(100)}
    rows = spark.createDataFrame([(k, int(v)) for k, own in lags.items() for v in own] + [(5, None)], "batch_id long, lag long")
    for percent in (1, 50, 95, 100):
        want = {k: int(np.sort(own)[-(-percent * len(own) // 100) - 1]) for k, own in lags.items()}
        assert {r.batch_id: r.lag for r in percentile_per_group(rows, "batch_id", "lag", percent, 1 << 10).collect()} == want


def test_means_do_not_depend_on_the_order_of_rows(spark, sf001):
    rows = read_table(spark, sf001, "student_scores")
    for job in (scores.student_averages, scores.subject_averages):
        one = {tuple(r) for r in job(rows).collect()}
        for parts in (3, 7):
            assert {tuple(r) for r in job(rows.repartition(parts, "test_score", "class_score")).collect()} == one


def test_sizes_and_positions_follow_their_grammar(spark):
    # texts made up for the test, with the number that each stands for
    sizes = {"12": 12, " 12m ": 12, "1.50m": 1.5, "007": 7, "12 m": None, "m": None, "": None, "-3": None, "1.": None, ".5": None,
             "1e3": None, "12mm": None, "12\n": None, "\t12": None, "١٢": None, "n/a": None, None: None}
    places = [("-33.86", "151.2", True), (" 90 ", "-180", True), ("90.01", "0", False), ("0", "180.5", False), ("1m", "2", False),
              ("1", None, False), ("--1", "1", False)]
    tree = lambda i, **own: tuple({"tree_id": str(i), **own}.get(f.name) for f in TREES)
    rows = [tree(i, height=text, actual_trunk=text) for i, text in enumerate(sizes)]
    rows += [tree(100 + i, lat=lat, long=long) for i, (lat, long, _) in enumerate(places)]
    rows += [tree("tree_id"), tree(1000), tree(1000), tree(1000, town=""), tree("Tree_id")]
    got = trees.tree_survey_typed(spark.createDataFrame(rows, TREES)).collect()
    of = {r.tree_id: r for r in got}
    assert len(got) == len(rows) - 2 and "tree_id" not in of
    assert [(of[str(i)].height, of[str(i)].actual_trunk) for i in range(len(sizes))] == [(n, n) for n in sizes.values()]
    for i, (lat, long, known) in enumerate(places):
        assert (of[str(100 + i)].lat, of[str(100 + i)].long) == ((float(lat), float(long)) if known else (None, None))


def test_trees_are_copied_to_few_cubes(spark):
    places = spark.range(2000).select(F.col("id").cast("string").alias("tree_id"), (F.rand(1) * 180 - 90).alias("lat"),
                                      (F.rand(2) * 360 - 180).alias("long"))
    for reach in neighbours.EDGES[:3]:
        assert neighbours._reached(places, F.lit(reach), 4 * reach).count() < 5 * 2000
