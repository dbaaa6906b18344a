"""Plan checks and properties over the batch jobs."""

from __future__ import annotations

import re

import pytest
from hypothesis import settings

from verdant.plans import  sales, scores, trees


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = sales.customer_quantities_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<customer:string,quantity:int>" in plan


def test_vendor_totals_equal_pair_totals(spark, sf001):
    a = sum(r.total_quantity or 0 for r in sales.vendor_totals_job(spark, sf001).collect())
    b = sum(r.total_quantity or 0 for r in sales.vendor_quantities_job(spark, sf001).collect())
    assert a == b > 0


def test_one_winner_per_subject(spark, sf001):
    rows = scores.top_student_per_subject_job(spark, sf001).collect()
    subjects = [r.subject for r in rows]
    assert len(subjects) == len(set(subjects)) == len(
        {r.subject for r in scores._scores(spark, sf001).select("subject").collect()})


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
