"""Adjusted student scores against a dense least-squares solution."""

from __future__ import annotations

import numpy as np
import pytest

from verdant.plans import adjusted
from verdant.sources.tables import read_table


def _solved(rows):
    """Smallest offsets of the subjects that solve the least squares, then each student's mean without them."""
    students, subjects = (sorted({r[i] for r in rows}) for i in (0, 1))
    s, d = np.array([students.index(r[0]) for r in rows]), np.array([subjects.index(r[1]) for r in rows])
    totals = np.array([r[2] for r in rows], float)
    n = np.bincount(s)
    own = np.eye(len(subjects))[d]
    means = np.zeros((len(students), len(subjects)))
    np.add.at(means, s, own)
    offsets = np.linalg.lstsq(own - (means / n[:, None])[s], totals - (np.bincount(s, totals) / n)[s], rcond=1e-10)[0]
    return dict(zip(students, zip(np.bincount(s, totals - offsets[d]) / n, n)))


def _same(got, want):
    assert {r.student: r.n_scores for r in got} == {k: n for k, (_, n) in want.items()}
    assert max(abs(r.adjusted_score - want[r.student][0]) for r in got) < 1e-4


def test_adjusted_scores_of_the_table(spark, sf001):
    rows = [(r.student, r.subject, np.float32(r.class_score) + np.float32(r.test_score))
            for r in read_table(spark, sf001, "student_scores").collect() if None not in (r.class_score, r.test_score)]
    _same(adjusted.student_adjusted_scores_job(spark, sf001).collect(), _solved(rows))


@pytest.mark.parametrize("name", ["apart", "one", "none"])
def test_adjusted_scores_of_odd_tables(spark, scratch, name):
    # scores made up for the test: two groups of students without a common subject, one row, and no total at all
    rows = {"apart": [("Ada", "Art", 5.0, 1.0), ("Ada", "Law", 1.0, 1.0), ("Ben", "Law", 3.0, 1.0), ("Ben", "Law", 3.0, 1.0),
                      ("Cy", "Ski", 9.0, 9.0), ("Dee", "Ski", 1.0, 0.0), ("Dee", "Run", 4.0, 4.0), ("Dee", "Art", None, 1.0)],
            "one": [("Ada", "Art", 5.0, 1.0)], "none": [("Ada", "Art", None, 1.0)]}[name]
    df = spark.createDataFrame(rows, "student string, subject string, class_score float, test_score float")
    known = [(a, b, c + d) for a, b, c, d in rows if c is not None]
    got = adjusted.student_adjusted_scores(df, f"{scratch}/{name}").collect()
    if known:
        _same(got, _solved(known))
    else:
        assert got == []
