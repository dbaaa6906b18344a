"""Student scores corrected for how hard their subjects are.

A total is explained as the student's own score plus an offset of the subject, by least
squares. The conjugate gradient method, scaled by the size of each subject, finds the
offsets in a few passes over the sums per student and subject. Subjects that no chain of
students links are compared by their averages: each such group's offsets average zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.plans.scores import with_total
from verdant.session import run_folder
from verdant.sources.tables import read_table, stored

# The passes end once so little of a mean total is left to explain, in points or as a share of the first pass.
POINTS, SHARE = 1e-7, 1e-10


def _left_over(sums: DataFrame, value: str, name: str) -> DataFrame:
    """Per subject, how far ``value`` is above its mean over each student's totals, added up."""
    means = sums.groupBy("student").agg((F.sum(value) / F.sum("n")).alias("mean"))
    return sums.join(means, "student").groupBy("subject").agg(F.sum(F.col(value) - F.col("n") * F.col("mean")).alias(name))


def _linked_subjects(sums: DataFrame, folder: str) -> DataFrame:
    """The smallest subject that a chain of students links with each subject."""
    groups, done, changed = sums.select("subject", F.col("subject").alias("group")).distinct(), 0, True
    while changed:
        done += 1
        met = sums.join(groups, "subject").groupBy("student").agg(F.min("group").alias("now"))
        met = sums.join(met, "student").groupBy("subject").agg(F.min("now").alias("now"))
        both = stored(groups.join(met, "subject"), f"{folder}/groups={done}")
        changed = not both.where("group != now").isEmpty()
        groups = both.select("subject", F.col("now").alias("group"))
    return groups


def student_adjusted_scores(scores: DataFrame, folder: str) -> DataFrame:
    """The total that each student can expect in a subject of average difficulty.

    Rows without a total, student or subject are left out; repeated rows count each time.
    Each pass writes the subjects' offsets to ``folder``, which must be new.
    """
    total = F.col("total_score").cast("double")
    rows = with_total(scores).where("total_score is not null and student is not null and subject is not null")
    sums = stored(rows.groupBy("student", "subject").agg(F.count(F.lit(1)).alias("n"), F.sum(total).alias("total")), f"{folder}/sums")
    sizes = sums.groupBy("subject").agg(F.sum("n").alias("size"))
    share = F.col("rest") / F.col("size")
    offsets = stored(_left_over(sums, "total", "rest").join(sizes, "subject").select("*", F.lit(0.0).alias("offset"), share.alias("way")),
                     f"{folder}/pass=0")
    left = lambda df: [v or 0.0 for v in df.agg(F.sum(F.col("rest") * share), F.max(F.abs(share))).first()]
    rest, most = left(offsets)
    enough, done = max(POINTS, most * SHARE), 0
    while most > enough:
        done += 1
        weighted = sums.join(offsets.select("subject", "way"), "subject").withColumn("change", F.col("n") * F.col("way"))
        moved = stored(offsets.join(_left_over(weighted, "change", "change"), "subject"), f"{folder}/change={done}")
        step = rest / moved.agg(F.sum(F.col("way") * F.col("change"))).first()[0]
        moved = moved.select("subject", "size", "way", (F.col("offset") + step * F.col("way")).alias("offset"),
                             (F.col("rest") - step * F.col("change")).alias("rest"))
        before, (rest, most) = rest, left(moved)
        offsets = stored(moved.withColumn("way", share + rest / before * F.col("way")), f"{folder}/pass={done}")
    mean = F.avg("offset").over(Window.partitionBy("group"))
    offsets = offsets.join(_linked_subjects(sums, folder), "subject").withColumn("offset", F.col("offset") - mean)
    return (sums.join(offsets.select("subject", "offset"), "subject").groupBy("student")
            .agg((F.sum(F.col("total") - F.col("n") * F.col("offset")) / F.sum("n")).alias("adjusted_score"),
                 F.sum("n").alias("n_scores")))


def student_adjusted_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """``student_adjusted_scores`` over the scores of ``folder``."""
    return student_adjusted_scores(read_table(spark, folder, "student_scores"), run_folder(spark, "student_adjusted_scores"))
