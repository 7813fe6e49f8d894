"""Jobs over the grade book: outer, semi and anti joins, a four-way join,
reference checks and whole-table rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.operators.ordered import join_on_keys, key_ranks, numbered_rows
from sediment.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def grades_assignments_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every assignment with each grade given on it (grade_book RIGHT JOIN
    assignments); assignments nobody was graded on appear once."""
    g = _t(spark, data_dir, "grade_book").select("a_id", "s_id", "grade")
    a = _t(spark, data_dir, "assignments").select("a_id", "title")
    return g.join(a, "a_id", "right").select("a_id", "title", "s_id", "grade")


GRADES_ASSIGNMENTS_RIGHT_SQL = """
SELECT a.a_id, a.title, g.s_id, g.grade
FROM grade_book g RIGHT JOIN assignments a ON g.a_id = a.a_id
"""


def missing_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student-assignment pairs with no grade row.

    The result is by definition drawn from students x assignments; the graded
    pairs are removed with an anti join.
    """
    students = _t(spark, data_dir, "students").select("s_id")
    assignments = _t(spark, data_dir, "assignments").select("a_id", "t_id")
    graded = _t(spark, data_dir, "grade_book").select("s_id", "a_id").distinct()
    return (students.crossJoin(assignments)
                    .join(graded, ["s_id", "a_id"], "left_anti")
                    .select("s_id", "a_id", "t_id"))


MISSING_SUBMISSIONS_SQL = """
SELECT s.s_id, a.a_id, a.t_id FROM students s CROSS JOIN assignments a
WHERE NOT EXISTS (SELECT 1 FROM grade_book g WHERE g.s_id = s.s_id AND g.a_id = a.a_id)
"""


def students_with_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students with at least one grade row, each once (EXISTS as a semi join)."""
    return _t(spark, data_dir, "students").join(
        _t(spark, data_dir, "grade_book").select("s_id"), "s_id", "left_semi")


STUDENTS_WITH_GRADES_SQL = """
SELECT s_id, name, enrolled_on FROM students s
WHERE EXISTS (SELECT 1 FROM grade_book g WHERE g.s_id = s.s_id)
"""


def students_without_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students with no grade row at all (an anti join)."""
    return _t(spark, data_dir, "students").join(
        _t(spark, data_dir, "grade_book").select("s_id"), "s_id", "left_anti")


STUDENTS_WITHOUT_GRADES_SQL = """
SELECT s_id, name, enrolled_on FROM students s
WHERE NOT EXISTS (SELECT 1 FROM grade_book g WHERE g.s_id = s.s_id)
"""


def grade_four_way_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades joined to their student, grading teacher and assignment, where
    the grader owns the assignment: a chain of inner equi-joins."""
    g = _t(spark, data_dir, "grade_book")
    a = _t(spark, data_dir, "assignments").select("a_id", F.col("t_id").alias("_owner"))
    t = _t(spark, data_dir, "teachers").select("t_id", F.col("name").alias("teacher_name"))
    s = _t(spark, data_dir, "students").select("s_id", F.col("name").alias("student_name"))
    return (g.join(a, (g["a_id"] == a["a_id"]) & (g["t_id"] == a["_owner"]))
             .drop(a["a_id"])
             .join(t, "t_id")
             .join(s, "s_id")
             .select("s_id", "student_name", "t_id", "teacher_name", "a_id", "grade"))


GRADE_FOUR_WAY_JOIN_SQL = """
SELECT s.s_id, s.name AS student_name, t.t_id, t.name AS teacher_name, a.a_id, g.grade
FROM students s, teachers t, assignments a, grade_book g
WHERE a.t_id = t.t_id AND g.s_id = s.s_id AND g.t_id = t.t_id AND g.a_id = a.a_id
"""


def grade_mismatched_teacher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade rows graded by someone other than the assignment's owner, or
    naming an unknown student or assignment."""
    g = _t(spark, data_dir, "grade_book")
    a = _t(spark, data_dir, "assignments").select("a_id", F.col("t_id").alias("owner_t_id"))
    known = _t(spark, data_dir, "students").select("s_id").withColumn("_known", F.lit(True))
    joined = g.join(a, "a_id", "left").join(known, "s_id", "left")
    problem = (F.when(F.col("_known").isNull(), "unknown_student")
                .when(F.col("owner_t_id").isNull(), "unknown_assignment")
                .when(F.col("t_id") != F.col("owner_t_id"), "not_owner"))
    return (joined.withColumn("problem", problem).where(F.col("problem").isNotNull())
                  .select("s_id", "a_id", "t_id", "owner_t_id", "problem"))


GRADE_MISMATCHED_TEACHER_SQL = """
SELECT g.s_id, g.a_id, g.t_id, a.t_id AS owner_t_id,
       CASE WHEN s.s_id IS NULL THEN 'unknown_student'
            WHEN a.a_id IS NULL THEN 'unknown_assignment'
            ELSE 'not_owner' END AS problem
FROM grade_book g
LEFT JOIN assignments a ON g.a_id = a.a_id
LEFT JOIN students s ON g.s_id = s.s_id
WHERE s.s_id IS NULL OR a.a_id IS NULL OR g.t_id <> a.t_id
"""


def grade_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank, rank and row number of every grade row over the whole
    grade book, lowest grade first (NULL before numbers).

    Ranks come from per-grade counts; row numbers from counts of identical
    rows, regenerated in order.  Neither uses a single-partition window.
    """
    rows = _t(spark, data_dir, "grade_book").select("grade", "s_id", "a_id", "graded_at",
                                                    "t_id")
    order = [("grade", "asc_nulls_first"), ("s_id", "asc"), ("a_id", "asc"),
             ("graded_at", "asc"), ("t_id", "asc")]
    numbered = numbered_rows(rows, order, "govt")
    ranks = key_ranks(rows, [("grade", "asc_nulls_first")], rank="public_school",
                      dense_rank="school_rank")
    return join_on_keys(numbered, ranks, ["grade"]).select(
        "grade", "s_id", "a_id", "graded_at",
        F.col("school_rank").cast("bigint"), F.col("public_school").cast("bigint"),
        F.col("govt").cast("bigint"))


GRADE_RANKINGS_SQL = """
SELECT grade, s_id, a_id, graded_at,
       dense_rank() OVER (ORDER BY grade ASC NULLS FIRST) AS school_rank,
       rank() OVER (ORDER BY grade ASC NULLS FIRST) AS public_school,
       row_number() OVER (ORDER BY grade ASC NULLS FIRST, s_id, a_id, graded_at, t_id) AS govt
FROM grade_book
"""


def students_graded_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students with at least one grade given by the teacher who owns the
    assignment, each once: the correlated EXISTS as a semi join."""
    g = _t(spark, data_dir, "grade_book").select("s_id", "a_id", "t_id")
    a = _t(spark, data_dir, "assignments").select("a_id", "t_id")
    owned = g.join(a, ["a_id", "t_id"], "left_semi").select("s_id")
    return _t(spark, data_dir, "students").join(owned, "s_id", "left_semi")


STUDENTS_GRADED_BY_OWNER_SQL = """
SELECT s_id, name, enrolled_on FROM students s
WHERE EXISTS (SELECT 1 FROM grade_book g JOIN assignments a
              ON g.a_id = a.a_id AND g.t_id = a.t_id WHERE g.s_id = s.s_id)
"""


def student_report_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every student and subject: assignments, how many were graded and how
    many are missing, and the average of the latest grades."""
    owned = _t(spark, data_dir, "assignments").join(
        _t(spark, data_dir, "teachers").select("t_id", "subject"), "t_id").select("a_id", "subject").distinct()
    # One entry per subject taught; the teachers' table is fixed in size.
    subjects = owned.groupBy("subject").agg(F.count(F.lit(1)).alias("assignments")) \
        .agg(F.collect_list(F.struct("subject", "assignments")).alias("subjects")).head()[0]
    if not subjects:
        subjects = [("", 0)]
    offered = F.array(*[F.struct(F.lit(s[0]).alias("subject"), F.lit(s[1]).cast("bigint").alias("assignments"))
                        for s in subjects])
    cards = _t(spark, data_dir, "students").select("s_id", F.inline(offered)).where("assignments > 0")
    latest = _t(spark, data_dir, "grade_book").where("grade IS NOT NULL").groupBy("s_id", "a_id") \
        .agg(F.max(F.struct("graded_at", "grade")).alias("latest"))
    graded = latest.join(F.broadcast(owned), "a_id").groupBy("s_id", "subject") \
        .agg(F.count(F.lit(1)).alias("graded"), F.avg("latest.grade").alias("average_grade"))
    found = F.coalesce("graded", F.lit(0))
    return cards.join(graded, ["s_id", "subject"], "left").select(
        "s_id", "subject", "assignments", found.alias("graded"),
        (F.col("assignments") - found).alias("missing"), "average_grade")


STUDENT_REPORT_CARDS_SQL = """
WITH owned AS (SELECT DISTINCT a_id, subject FROM assignments JOIN (SELECT t_id, subject FROM teachers) USING (t_id)),
subjects AS (SELECT subject, count(*) AS assignments FROM owned GROUP BY subject),
latest AS (SELECT s_id, a_id, max(grade) AS grade
           FROM (SELECT *, rank() OVER (PARTITION BY s_id, a_id ORDER BY graded_at DESC) AS r
                 FROM grade_book WHERE grade IS NOT NULL) WHERE r = 1 GROUP BY s_id, a_id),
graded AS (SELECT s_id, subject, count(*) AS graded, avg(grade) AS average_grade
           FROM latest JOIN owned USING (a_id) GROUP BY s_id, subject)
SELECT s.s_id, j.subject, j.assignments, coalesce(g.graded, 0) AS graded,
       j.assignments - coalesce(g.graded, 0) AS missing, g.average_grade
FROM students s CROSS JOIN subjects j LEFT JOIN graded g ON g.s_id = s.s_id AND g.subject = j.subject
"""
