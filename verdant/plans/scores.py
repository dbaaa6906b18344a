"""Student score jobs: totals, subject report, averages and top scorers.

One row of ``student_scores`` is one assessment: a class score and a test
score, both 32-bit floats. The total is their sum in 32-bit float arithmetic
(``0.93 + 2.89`` is ``3.8200002``), null when either score is null. Students
and subjects are grouped exactly as written; only the subject report's
filter ignores case.

Reports print floats as the shortest decimal that reads back as the same
float (``functions.floats``). Means are computed over the rows (repeats count
each time), the same whatever their order, and rendered through 32-bit float.

All aggregates are decomposable, so a hot subject (Physics holds the most
rows) is reduced map-side before any shuffle; top-per-subject uses a ranking
window that Spark cuts to the local leaders before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.functions.casefold import equals_ignore_case
from verdant.functions.floats import float_text
from verdant.functions.render import tuple_line
from verdant.functions.sums import exact_mean
from verdant.operators.grouping import duplicate_groups, top_per_group
from verdant.session import run_folder
from verdant.sources.lines import with_text_folder
from verdant.sources.tables import read_table, stored

SCORE_COLUMNS = ["student", "subject", "class_score", "test_score"]


def total_score() -> F.Column:
    """class_score + test_score in 32-bit float; null if either is null."""
    return (F.col("class_score").cast("float") + F.col("test_score").cast("float")).cast("float")


def with_total(scores: DataFrame) -> DataFrame:
    """The scores with ``total_score`` added, unless it is already there."""
    if "total_score" in scores.columns:
        return scores
    return scores.withColumn("total_score", total_score())


def student_totals(scores: DataFrame) -> DataFrame:
    """Every assessment with its total score; one row per input row."""
    return with_total(scores).select(*SCORE_COLUMNS, "total_score")


def subject_rows(scores: DataFrame, subject: str = "physics") -> DataFrame:
    """Rows whose subject equals ``subject`` ignoring case (no trimming)."""
    return scores.where(equals_ignore_case("subject", subject)).select(*SCORE_COLUMNS)


def subject_report(scores: DataFrame, subject: str = "physics") -> DataFrame:
    """`` ---> <student> scored <total> `` for every assessment of one subject."""
    rows = with_total(scores).where(equals_ignore_case("subject", subject))
    line = F.when(F.col("total_score").isNotNull(),
                  F.concat(F.lit(" ---> "), F.col("student"), F.lit(" scored "),
                           float_text("total_score"), F.lit(" ")))
    return rows.select("student", "total_score", line.alias("line"))


def student_averages(scores: DataFrame) -> DataFrame:
    """Mean total per student over rows; null mean when no total is known."""
    t = F.col("total_score")
    return (with_total(scores).groupBy("student")
            .agg(exact_mean(t).alias("avg_score"), F.count(t).alias("n_scores")))


def student_average_lines(scores: DataFrame) -> DataFrame:
    """``Student <name> averaged: <mean>`` for students with a known total."""
    avgs = student_averages(scores).where(F.col("n_scores") > 0)
    line = F.concat(F.lit("Student "), F.col("student"), F.lit(" averaged: "),
                    float_text(F.col("avg_score").cast("float")))
    return avgs.select("student", "avg_score", line.alias("line"))


def subject_averages(scores: DataFrame) -> DataFrame:
    """Mean total, known totals and distinct students per subject as written."""
    t = F.col("total_score")
    return (with_total(scores).groupBy("subject")
            .agg(exact_mean(t).alias("avg_score"),
                 F.count(t).alias("n_scores"),
                 F.countDistinct("student").alias("n_students")))


def top_student_per_subject(scores: DataFrame) -> DataFrame:
    """One winner per subject: greatest total, ties to the first student name.

    A null total wins only when the subject has no known total.
    """
    order = [F.col("total_score").desc_nulls_last(), F.col("student").asc_nulls_last()]
    return (top_per_group(with_total(scores).select("student", "subject", "total_score"),
                          ["subject"], order)
            .select("student", "subject", "total_score"))


def subject_top_ties(scores: DataFrame) -> DataFrame:
    """Every student sharing a subject's top total, with their rows at the top."""
    known = with_total(scores).where(F.col("total_score").isNotNull())
    best = known.groupBy("subject").agg(F.max("total_score").alias("total_score"))
    # counted per student before the join, so that ties never meet in one task
    per_student = (known.groupBy("subject", "student", "total_score").agg(F.count(F.lit(1)).alias("rows_at_top")))
    return (per_student.join(best, ["subject", "total_score"])
            .select("subject", "student", "total_score", "rows_at_top"))


def student_rankings(scores: DataFrame) -> DataFrame:
    """Each student's rank within a subject by best total; equal totals share a rank.

    Ranks come from the number of students per total, so a subject's students are
    never sorted in one task, only its different totals.
    """
    best = (with_total(scores).where(F.col("total_score").isNotNull())
            .groupBy("subject", "student").agg(F.max("total_score").alias("best_total")))
    subject = Window.partitionBy("subject")
    above = subject.orderBy(F.desc("best_total")).rowsBetween(Window.unboundedPreceding, -1)
    places = (best.groupBy("subject", "best_total").agg(F.count(F.lit(1)).alias("_n"))
              .select("subject", "best_total", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).alias("rank"),
                      F.sum("_n").over(subject).alias("ranked_students")))
    return (best.join(places, ["subject", "best_total"])
            .select("subject", "student", "best_total", "rank", "ranked_students"))


def subject_case_variants(scores: DataFrame) -> DataFrame:
    """Subjects written several ways that differ only in case or outer blanks.

    The folded form trims spaces, then lower-cases by Unicode rules; nothing
    else is normalised, so a dotless-i spelling is its own form.
    """
    per_spelling = (scores.groupBy("subject").agg(F.count(F.lit(1)).alias("_n"))
                    .withColumn("folded_subject", F.lower(F.trim(F.col("subject")))))
    return (per_spelling.groupBy("folded_subject")
            .agg(F.array_sort(F.collect_list("subject")).alias("spellings"),
                 F.sum("_n").alias("rows"))
            .where(F.size("spellings") >= 2))


def duplicate_score_rows(scores: DataFrame) -> DataFrame:
    """Assessment rows present two or more times, with their copies."""
    return duplicate_groups(scores.select(*SCORE_COLUMNS), SCORE_COLUMNS, "copies")


def student_total_lines(scores: DataFrame) -> DataFrame:
    """``(student,subject,class,test,total)`` per assessment, floats shortest."""
    t = with_total(scores)
    return t.select(tuple_line(F.col("student"), F.col("subject"), float_text("class_score"),
                               float_text("test_score"), float_text("total_score")).alias("line"))


def top_student_lines(scores: DataFrame) -> DataFrame:
    """``(student,subject,total)`` for each subject's top scorer."""
    top = top_student_per_subject(scores)
    return top.select("subject", tuple_line(F.col("student"), F.col("subject"),
                                            float_text("total_score")).alias("line"))


# Jobs over a data folder ---------------------------------------------------

def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "student_scores")


def student_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """``student_totals`` over the scores of ``folder``."""
    return student_totals(_scores(spark, folder))


def subject_physics_rows_job(spark: SparkSession, folder: str, subject: str = "physics") -> DataFrame:
    """``subject_rows`` for one subject (default physics) over ``folder``."""
    return subject_rows(_scores(spark, folder), subject)


def subject_report_job(spark: SparkSession, folder: str, subject: str = "physics") -> DataFrame:
    """``subject_report`` over the scores of ``folder``."""
    return subject_report(_scores(spark, folder), subject)


def student_averages_job(spark: SparkSession, folder: str) -> DataFrame:
    """``student_averages`` over the scores of ``folder``."""
    return student_averages(_scores(spark, folder))


def student_average_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """``student_average_lines`` over the scores of ``folder``."""
    return student_average_lines(_scores(spark, folder))


def subject_averages_job(spark: SparkSession, folder: str) -> DataFrame:
    """``subject_averages`` over the scores of ``folder``."""
    return subject_averages(_scores(spark, folder))


def top_student_per_subject_job(spark: SparkSession, folder: str) -> DataFrame:
    """``top_student_per_subject`` over the scores of ``folder``."""
    return top_student_per_subject(_scores(spark, folder))


def subject_top_ties_job(spark: SparkSession, folder: str) -> DataFrame:
    """``subject_top_ties`` over the scores of ``folder``."""
    return subject_top_ties(_scores(spark, folder))


def student_rankings_job(spark: SparkSession, folder: str) -> DataFrame:
    """``student_rankings`` over the scores of ``folder``."""
    return student_rankings(_scores(spark, folder))


def subject_case_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """``subject_case_variants`` over the scores of ``folder``."""
    return subject_case_variants(_scores(spark, folder))


def duplicate_score_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """``duplicate_score_rows`` over the scores of ``folder``."""
    return duplicate_score_rows(_scores(spark, folder))


def student_total_lines_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every assessment line to a text folder and return the lines."""
    return with_text_folder(student_total_lines(_scores(spark, folder)), "student_total_lines", out)


def top_student_lines_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write each subject's top-scorer line to a text folder and return them."""
    return with_text_folder(top_student_lines(_scores(spark, folder)), "top_student_lines", out)


@dataclass
class StudentAnalysis:
    """The four outputs of the whole score job and where they were written."""

    totals: DataFrame
    report: DataFrame
    averages: DataFrame
    top_scorers: DataFrame
    folder: str


def student_analysis(spark: SparkSession, folder: str, out: str | None = None,
                     subject: str = "physics") -> StudentAnalysis:
    """Run the whole score job: totals, subject report, averages, top scorers.

    The scores are read once: the totals are written to ``out/totals`` and
    the three other outputs are computed from that written table, then
    written beside it as Parquet tables (the report also as text lines in
    ``out/subject_report_lines``).
    """
    return analyse(_scores(spark, folder), out or run_folder(spark, "student_analysis"), subject)


def analyse(scores: DataFrame, out: str, subject: str = "physics") -> StudentAnalysis:
    """The four outputs of the score job for ``scores``, written under ``out``."""
    totals = stored(student_totals(scores), f"{out}/totals")
    report = subject_report(totals, subject)
    averages = student_averages(totals)
    top = top_student_per_subject(totals)
    report.write.parquet(f"{out}/subject_report")
    report.select("line").where(F.col("line").isNotNull()).write.text(f"{out}/subject_report_lines")
    averages.write.parquet(f"{out}/averages")
    top.write.parquet(f"{out}/top_scorers")
    return StudentAnalysis(totals, report, averages, top, out)


def student_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole score job; returns the per-assessment totals it wrote."""
    return student_analysis(spark, folder).totals


# The same results stated in SQL over the tables, used to check the jobs ----

_TOTALS = """
  SELECT student, subject, class_score, test_score,
         CAST(class_score + test_score AS FLOAT) AS total_score
  FROM student_scores
"""

# Subject equal to "physics" ignoring case character by character; each class
# lists the characters whose case forms meet those of the letter.
_PHYSICS = (
    "length(subject) = 7 AND regexp_matches(subject, "
    "'^[Pp][Hh][Yy][Ssſ][Iiİı][Cc][Ssſ]$')"
)

STUDENT_TOTALS_SQL = _TOTALS

SUBJECT_PHYSICS_ROWS_SQL = f"""
SELECT student, subject, class_score, test_score FROM student_scores WHERE {_PHYSICS}
"""

SUBJECT_REPORT_SQL = f"""
SELECT student, total_score, ' ---> ' || student || ' scored ' || CAST(total_score AS VARCHAR) || ' ' AS line
FROM ({_TOTALS}) WHERE {_PHYSICS}
"""

STUDENT_AVERAGES_SQL = f"""
SELECT student, AVG(CAST(total_score AS DOUBLE)) AS avg_score, COUNT(total_score) AS n_scores
FROM ({_TOTALS}) GROUP BY student
"""

STUDENT_AVERAGE_LINES_SQL = f"""
SELECT student, avg_score, 'Student ' || student || ' averaged: ' || CAST(CAST(avg_score AS FLOAT) AS VARCHAR) AS line
FROM (SELECT student, AVG(CAST(total_score AS DOUBLE)) AS avg_score, COUNT(total_score) AS n
      FROM ({_TOTALS}) GROUP BY student)
WHERE n > 0
"""

SUBJECT_AVERAGES_SQL = f"""
SELECT subject, AVG(CAST(total_score AS DOUBLE)) AS avg_score, COUNT(total_score) AS n_scores,
       COUNT(DISTINCT student) AS n_students
FROM ({_TOTALS}) GROUP BY subject
"""

TOP_STUDENT_PER_SUBJECT_SQL = f"""
SELECT student, subject, total_score FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY subject
            ORDER BY total_score DESC NULLS LAST, student COLLATE "binary" ASC) AS place
  FROM ({_TOTALS}))
WHERE place = 1
"""

SUBJECT_TOP_TIES_SQL = f"""
WITH t AS ({_TOTALS}), top AS (
  SELECT subject, MAX(total_score) AS best FROM t WHERE total_score IS NOT NULL GROUP BY subject)
SELECT t.subject, t.student, t.total_score, COUNT(*) AS rows_at_top
FROM t JOIN top ON t.subject = top.subject AND t.total_score = top.best
GROUP BY t.subject, t.student, t.total_score
"""

STUDENT_RANKINGS_SQL = f"""
WITH best AS (SELECT subject, student, MAX(total_score) AS best_total FROM ({_TOTALS})
              WHERE total_score IS NOT NULL GROUP BY subject, student)
SELECT subject, student, best_total, RANK() OVER (PARTITION BY subject ORDER BY best_total DESC) AS rank,
       COUNT(*) OVER (PARTITION BY subject) AS ranked_students
FROM best
"""

SUBJECT_CASE_VARIANTS_SQL = """
WITH s AS (SELECT subject, COUNT(*) AS n FROM student_scores GROUP BY subject)
SELECT lower(trim(subject, ' ')) AS folded_subject,
       list_sort(list(subject)) AS spellings, CAST(SUM(n) AS BIGINT) AS rows
FROM s GROUP BY lower(trim(subject, ' ')) HAVING COUNT(*) >= 2
"""

DUPLICATE_SCORE_ROWS_SQL = """
SELECT student, subject, class_score, test_score, COUNT(*) AS copies
FROM student_scores GROUP BY ALL HAVING COUNT(*) >= 2
"""

_FLOAT_TEXT = "COALESCE(CAST({} AS VARCHAR), 'null')"

STUDENT_TOTAL_LINES_SQL = f"""
SELECT '(' || student || ',' || subject || ',' || {_FLOAT_TEXT.format('class_score')} || ','
       || {_FLOAT_TEXT.format('test_score')} || ',' || {_FLOAT_TEXT.format('total_score')} || ')' AS line
FROM ({_TOTALS})
"""

TOP_STUDENT_LINES_SQL = f"""
SELECT subject, '(' || student || ',' || subject || ',' || {_FLOAT_TEXT.format('total_score')} || ')' AS line
FROM ({TOP_STUDENT_PER_SUBJECT_SQL})
"""


def student_analysis_from_csv(spark: SparkSession, data_folder: str, out: str,
                              subject: str = "physics",
                              file_name: str = "student_scores.csv",
                              empty_numbers: bool = False) -> StudentAnalysis:
    """The whole score job over ``data_folder/student_scores.csv`` (a file or folder).

    The CSV is read strictly (header skipped, four fields by position, both
    scores decimal numbers); a file with a bad line fails the job. With
    ``empty_numbers`` an empty score reads as null and is no fault.
    """
    from verdant.sources import landed_csv as lc
    from verdant.sources.csv_folder import read_csv_strict
    rows = read_csv_strict(spark, f"{data_folder}/{file_name}", replace(lc.SCORES, empty_numbers=empty_numbers))
    return analyse(rows, out, subject)
