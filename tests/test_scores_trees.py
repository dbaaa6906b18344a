"""Score and tree jobs: checked against SQL on the shared tables and on built rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql
from verdant.functions.floats import float_text
from verdant.plans import sales, scores, trees

CASES = [
    ("student_totals", scores.student_totals_job, scores.STUDENT_TOTALS_SQL, None),
    ("subject_physics_rows", scores.subject_physics_rows_job, scores.SUBJECT_PHYSICS_ROWS_SQL, None),
    ("subject_report", scores.subject_report_job, scores.SUBJECT_REPORT_SQL, None),
    ("student_averages", scores.student_averages_job, scores.STUDENT_AVERAGES_SQL, {"avg_score": 1e-9}),
    ("subject_averages", scores.subject_averages_job, scores.SUBJECT_AVERAGES_SQL, {"avg_score": 1e-9}),
    ("top_student_per_subject", scores.top_student_per_subject_job, scores.TOP_STUDENT_PER_SUBJECT_SQL, None),
    ("subject_top_ties", scores.subject_top_ties_job, scores.SUBJECT_TOP_TIES_SQL, None),
    ("subject_case_variants", scores.subject_case_variants_job, scores.SUBJECT_CASE_VARIANTS_SQL, None),
    ("duplicate_score_rows", scores.duplicate_score_rows_job, scores.DUPLICATE_SCORE_ROWS_SQL, None),
    ("tree_inventory", trees.tree_inventory_job, trees.TREE_INVENTORY_SQL, None),
    ("tree_count", trees.tree_count_job, trees.TREE_COUNT_SQL, None),
    ("collection_count", trees.collection_count_job, trees.COLLECTION_COUNT_SQL, None),
    ("trees_per_common_name", trees.trees_per_common_name_job, trees.TREES_PER_COMMON_NAME_SQL, None),
    ("tree_resurveys", trees.tree_resurveys_job, trees.TREE_RESURVEYS_SQL, None),
]


@pytest.mark.parametrize("name,job,sql,tol", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql, tol):
    path = request.getfixturevalue(folder)
    assert assert_matches_sql(job(spark, path), sql, path, tol) > 0


def test_student_average_lines_match_sql(spark, sf001):
    got = {r.student: (r.avg_score, r.line) for r in scores.student_average_lines_job(spark, sf001).collect()}
    from compare import duck
    exp = duck(sf001).execute(scores.STUDENT_AVERAGE_LINES_SQL).fetchall()
    assert len(got) == len(exp)
    for student, avg, line in exp:
        g_avg, g_line = got[student]
        assert abs(g_avg - avg) < 1e-9
        # the last digit may differ because float sums depend on order
        assert g_line == line or abs(float(g_line.rsplit(" ", 1)[1]) - avg) < 1e-5


def _edge_scores(spark):
    # score rows made up for the test: a tie, case and blank variants, a dotless i, nulls
    rows = [("Ada", "Physics", 0.5, 2.5), ("Ben", "Physics", 1.0, 2.0), ("Cy", "PHYSICS", 0.25, 1.0),
            ("Ada", "Art", 0.5, 1.0), ("Ada", "Art", 0.5, 1.0), ("Ben", "Art", 0.75, 1.25),
            ("Dee", "physıcs", 1.0, 1.0), ("Eve", " Physics", 1.0, 1.0), ("Fay", "Physics", None, 1.0),
            ("Gus", "Chem", None, None), ("Hal", "Chem", None, 2.0)]
    return spark.createDataFrame(rows, "student string, subject string, class_score float, test_score float")


def test_edge_totals_and_report(spark):
    df = _edge_scores(spark)
    totals = [r.total_score for r in scores.student_totals(df).collect()]
    assert totals[:6] == [3.0, 3.0, 1.25, 1.5, 1.5, 2.0] and totals[8] is None
    report = {(r.student, r.line) for r in scores.subject_report(df).collect()}
    assert report == {("Ada", " ---> Ada scored 3.0 "), ("Ben", " ---> Ben scored 3.0 "),
                      ("Cy", " ---> Cy scored 1.25 "), ("Dee", " ---> Dee scored 2.0 "), ("Fay", None)}


def test_edge_averages_and_top(spark):
    df = _edge_scores(spark)
    avgs = {r.student: (r.avg_score, r.n_scores) for r in scores.student_averages(df).collect()}
    assert avgs["Ada"] == (2.0, 3) and avgs["Ben"] == (2.5, 2) and avgs["Gus"] == (None, 0)
    top = {r.subject: (r.student, r.total_score) for r in scores.top_student_per_subject(df).collect()}
    assert top["Physics"] == ("Ada", 3.0) and top["PHYSICS"] == ("Cy", 1.25)
    assert top["Art"] == ("Ben", 2.0) and top["Chem"] == ("Gus", None)
    ties = {(r.subject, r.student): r.rows_at_top for r in scores.subject_top_ties(df).collect()}
    assert ties[("Physics", "Ada")] == 1 and ties[("Physics", "Ben")] == 1 and ("Chem", "Gus") not in ties


def test_top_student_stable_under_repartitioning(spark, sf001):
    base = scores.top_student_per_subject_job(spark, sf001)
    df = scores._scores(spark, sf001).repartition(13, "student")
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, scores.top_student_per_subject(df).collect()))


def test_float_text_is_shortest(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.uniform(0, 5, 2000), rng.uniform(1e-7, 1e-3, 500),
                           rng.uniform(1e7, 1e22, 500), [0.0, 1.0, 3.8200002, 1e20]]).astype(np.float32)
    df = spark.createDataFrame([(float(v),) for v in vals], "f float")
    got = [r.t for r in df.select(float_text("f").alias("t")).collect()]
    for v, t in zip(vals, got):
        exp = np.format_float_positional(np.float32(v), unique=True)
        exp = exp + "0" if exp.endswith(".") else exp
        assert t == exp, (v, t, exp)


def test_tuple_lines(spark):
    df = _edge_scores(spark)
    lines = [r.line for r in scores.student_total_lines(df).collect()]
    assert lines[0] == "(Ada,Physics,0.5,2.5,3.0)" and lines[8] == "(Fay,Physics,null,1.0,null)"
    top = {r.subject: r.line for r in scores.top_student_lines(df).collect()}
    assert top["Physics"] == "(Ada,Physics,3.0)" and top["Chem"] == "(Gus,Chem,null)"


def test_line_jobs_write_their_lines(spark, sf001, scratch):
    for job in (scores.student_total_lines_job, scores.top_student_lines_job, sales.vendor_quantity_lines_job):
        out = f"{scratch}/{job.__name__}"
        lines = job(spark, sf001, out)
        assert not lines.isEmpty()
        # a name may hold a line break
        expected = sorted(part for r in lines.collect() for part in r.line.split("\n"))
        assert sorted(r.value for r in spark.read.text(out, lineSep="\n").collect()) == expected


def test_tree_inventory_job_writes_the_count(spark, sf001, scratch):
    listing = trees.tree_inventory_job(spark, sf001, scratch + "/trees")
    assert spark.read.parquet(scratch + "/trees/count").first().row_count == listing.count() > 0


def test_student_analysis_outputs_agree(spark, sf001, scratch):
    out = f"{scratch}/analysis"
    run = scores.student_analysis(spark, sf001, out)
    src = scores._scores(spark, sf001)
    assert run.totals.count() == src.count()
    side = {r.value for r in spark.read.text(f"{out}/subject_report_lines").collect()}
    assert side == {r.line for r in scores.subject_report(src).collect() if r.line is not None}
    for part, expected in [("subject_report", scores.subject_report(src)),
                           ("averages", scores.student_averages(src))]:
        got = sorted(map(tuple, spark.read.parquet(f"{out}/{part}").collect()), key=repr)
        assert got == sorted(map(tuple, expected.collect()), key=repr)
    assert sorted(map(tuple, spark.read.parquet(f"{out}/top_scorers").collect())) == \
        sorted(map(tuple, scores.top_student_per_subject(src).collect()))


def test_tree_counts_and_listing(spark):
    # made-up survey rows for the test: a repeat, a header-like row, nulls
    rows = [("007", "1 Mill Lane", "Eastby", "QURO", "Quercus robur", "Oak", "Mature", "12", "8", "60", "58", "Good", "53.1", "-6.1")] * 2
    rows.append(tuple(["tree_id", "address", "town", "species", "species_desc", "common_name", "age_desc",
                       "height", "spread", "trunk", "actual_trunk", "condition", "lat", "long"]))
    rows.append(("008", '2, "High" Street', None, "BEPE", "Betula", "Birch", None, "n/a", "3", "", "", None, "", "0"))
    from verdant.sources.tables import TREES
    df = spark.createDataFrame(rows, TREES)
    listing = [tuple(r) for r in trees.tree_listing(df).collect()]
    assert listing[3] == ("008", "Birch", "", '2, "High" Street') and len(listing) == 4
    assert trees.tree_count(df).first().line == " *********** Total Tree Records: 4 ********* "
    assert trees.collection_count(trees.tree_names(df)).first().row_count == 4
    empty = trees.name_list(spark, [])
    assert tuple(trees.collection_count(empty).first()) == (0, " '|`'|` Tree Count: 0")
    listed = trees.name_list(spark, [row[5] for row in rows] + [None, ""])
    assert trees.collection_count(listed).first().row_count == 6
    assert {tuple(r) for r in trees.tree_resurveys(df).collect()} == {("007", 2, 1)}


def test_ignore_case_matches_jvm_rule(spark, odd):
    import random
    from verdant.functions.casefold import equals_ignore_case
    subjects = [r.subject for r in scores._scores(spark, odd).select("subject").distinct().collect()]
    rnd = random.Random(5)
    pool = "pPhHyYsSiIcCſıİ K"
    subjects += ["".join(rnd.choice(pool) for _ in range(7)) for _ in range(300)]
    df = spark.createDataFrame([(s,) for s in subjects], "subject string")
    got = {r.subject: r.m for r in df.select("subject", equals_ignore_case("subject", "physics").alias("m")).collect()}
    # the JVM's own case-insensitive comparison, character by character
    same = spark.sparkContext._jvm.java.lang.String.CASE_INSENSITIVE_ORDER
    for s in set(subjects):
        assert got[s] == (len(s) == 7 and same.compare("physics", s) == 0), s
