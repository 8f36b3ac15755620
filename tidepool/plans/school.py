"""School database jobs: students, courses, enrollments, skills and their links.

The stored functions of the school database take one key per call; here each takes a table of
requests and is written with joins and column expressions, so that Catalyst plans the whole job.
Changes never touch the stored files: each writes a new version of the table and reports what it
did.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.routines import register_double_value, register_sum_to
from tidepool.functions.time import ts_literal
from tidepool.operators.changes import (apply_all_or_nothing, apply_defaults, assign_ids,
                                        audit_changes, delete_rows, id_list, insert_rows,
                                        load_checked as load, update_rows)
from tidepool.operators.layout import hash_bucket, range_label, route, write_routed
from tidepool.operators.quality import Rule, check_references, check_rows, check_unique, fits_decimal
from tidepool.session import new_work_dir
from tidepool.sinks.files import write_json, write_parquet
from tidepool.sinks.tables import create_bucketed
from tidepool.sources.tables import load_table, scan_json, union_all

STUDENTS, COURSES, ENROLLMENTS = "students", "courses", "enrollments"
SKILLS, SKILL_MAP = "skills", "student_skill_map"

STUDENT_COLUMNS = ["student_id", "first_name", "last_name", "birthdate", "email", "is_active",
                   "registered_at", "grade", "profile_picture"]
NAME_LIMIT = 50

log = logging.getLogger(__name__)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_table(spark, data_dir, name)


# --- integrity --------------------------------------------------------------------------------

def check_school_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course and skill rows that break a NOT NULL or CHECK rule, one row per broken rule."""
    courses = check_rows(_t(spark, data_dir, COURSES), "courses", F.col("course_id"), [
        Rule("course_name_not_null", F.col("course_name").isNotNull(), null_passes=False),
        Rule("credits_positive", F.col("credits") > 0)])
    skills = check_rows(_t(spark, data_dir, SKILLS), "skills", F.col("skill_id"), [
        Rule("skill_name_not_null", F.col("skill_name").isNotNull(), null_passes=False)])
    return courses.unionByName(skills)


CHECK_ROWS_SQL = """
SELECT 'courses' AS tbl, CAST(course_id AS VARCHAR) AS row_key, 'course_name_not_null' AS rule
FROM courses WHERE course_name IS NULL
UNION ALL
SELECT 'courses', CAST(course_id AS VARCHAR), 'credits_positive' FROM courses WHERE credits <= 0
UNION ALL
SELECT 'skills', CAST(skill_id AS VARCHAR), 'skill_name_not_null' FROM skills WHERE skill_name IS NULL
"""


def check_school_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary, composite and unique key values seen more than once."""
    keys = [(STUDENTS, ["student_id"]), (COURSES, ["course_id"]), (ENROLLMENTS, ["enrollment_id"]),
            (SKILLS, ["skill_id"]), (SKILLS, ["skill_name"]), (SKILL_MAP, ["student_id", "skill_id"])]
    return union_all(check_unique(_t(spark, data_dir, table), cols, table) for table, cols in keys)


CHECK_UNIQUE_SQL = """
SELECT 'students(student_id)' AS key_name, CAST(student_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM students WHERE student_id IS NOT NULL GROUP BY student_id HAVING count(*) > 1
UNION ALL
SELECT 'courses(course_id)', course_id, count(*) FROM courses WHERE course_id IS NOT NULL
GROUP BY course_id HAVING count(*) > 1
UNION ALL
SELECT 'enrollments(enrollment_id)', CAST(enrollment_id AS VARCHAR), count(*) FROM enrollments
WHERE enrollment_id IS NOT NULL GROUP BY enrollment_id HAVING count(*) > 1
UNION ALL
SELECT 'skills(skill_id)', CAST(skill_id AS VARCHAR), count(*) FROM skills WHERE skill_id IS NOT NULL
GROUP BY skill_id HAVING count(*) > 1
UNION ALL
SELECT 'skills(skill_name)', skill_name, count(*) FROM skills WHERE skill_name IS NOT NULL
GROUP BY skill_name HAVING count(*) > 1
UNION ALL
SELECT 'student_skill_map(student_id, skill_id)', CAST(student_id AS VARCHAR) || '|' || CAST(skill_id AS VARCHAR),
       count(*) FROM student_skill_map WHERE student_id IS NOT NULL AND skill_id IS NOT NULL
GROUP BY student_id, skill_id HAVING count(*) > 1
"""


def check_school_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose foreign key points to no parent row (NULL keys pass)."""
    students, courses = _t(spark, data_dir, STUDENTS), _t(spark, data_dir, COURSES)
    enrollments, skills = _t(spark, data_dir, ENROLLMENTS), _t(spark, data_dir, SKILLS)
    links = _t(spark, data_dir, SKILL_MAP)
    link_key = F.concat_ws("|", F.col("student_id").cast("string"), F.col("skill_id").cast("string"))
    parts = [
        check_references(enrollments, students, "student_id", "student_id",
                         "enrollments.student_id", F.col("enrollment_id")),
        check_references(enrollments, courses, "course_id", "course_id",
                         "enrollments.course_id", F.col("enrollment_id")),
        check_references(links, students, "student_id", "student_id",
                         "student_skill_map.student_id", link_key),
        check_references(links, skills, "skill_id", "skill_id",
                         "student_skill_map.skill_id", link_key),
    ]
    return union_all(parts)


CHECK_REFERENCES_SQL = """
SELECT 'enrollments.student_id' AS ref, CAST(enrollment_id AS VARCHAR) AS child_key,
       CAST(student_id AS VARCHAR) AS missing_value
FROM enrollments e WHERE student_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = e.student_id)
UNION ALL
SELECT 'enrollments.course_id', CAST(enrollment_id AS VARCHAR), course_id
FROM enrollments e WHERE course_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM courses c WHERE c.course_id = e.course_id)
UNION ALL
SELECT 'student_skill_map.student_id', CAST(student_id AS VARCHAR) || '|' || CAST(skill_id AS VARCHAR),
       CAST(student_id AS VARCHAR)
FROM student_skill_map m WHERE student_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = m.student_id)
UNION ALL
SELECT 'student_skill_map.skill_id', CAST(student_id AS VARCHAR) || '|' || CAST(skill_id AS VARCHAR),
       CAST(skill_id AS VARCHAR)
FROM student_skill_map m WHERE skill_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM skills k WHERE k.skill_id = m.skill_id)
"""


def conform_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student values that break a declared limit: name lengths and the grade's numeric(4,2)."""
    students = _t(spark, data_dir, STUDENTS)
    checks = [
        ("first_name_length", F.length("first_name") <= NAME_LIMIT, F.col("first_name")),
        ("last_name_length", F.length("last_name") <= NAME_LIMIT, F.col("last_name")),
        ("grade_precision", fits_decimal(F.col("grade"), 4, 2), F.col("grade").cast("string")),
    ]
    problems = F.array(*[F.when(~F.coalesce(ok, F.lit(True)),
                                F.struct(F.lit(name).alias("problem"), value.alias("value")))
                         for name, ok, value in checks])
    return (students.select("student_id", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("p"))
            .select("student_id", "p.problem", "p.value"))


CONFORM_TYPES_SQL = """
SELECT student_id, 'first_name_length' AS problem, first_name AS value FROM students WHERE length(first_name) > 50
UNION ALL
SELECT student_id, 'last_name_length', last_name FROM students WHERE length(last_name) > 50
UNION ALL
SELECT student_id, 'grade_precision', CAST(grade AS VARCHAR) FROM students
WHERE grade IS NOT NULL AND TRY_CAST(grade AS DECIMAL(4,2)) IS DISTINCT FROM grade
"""


def load_checked(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load all student rows into an empty target only if every row passes the table's rules.

    One aggregation per student id counts the failing rows (an id given twice fails both rows);
    only when there are none is the batch written, to a staging folder that is then renamed into
    place, so readers see all rows or none.
    """
    batch = _t(spark, data_dir, STUDENTS)
    rules = [
        Rule("student_id_not_null", F.col("student_id").isNotNull(), null_passes=False),
        Rule("first_name_length", F.length("first_name") <= NAME_LIMIT),
        Rule("last_name_length", F.length("last_name") <= NAME_LIMIT),
        Rule("grade_precision", fits_decimal(F.col("grade"), 4, 2)),
    ]
    target = target or new_work_dir(spark, "students_loaded")
    return load(spark, batch, rules, target, unique_key=["student_id"])


LOAD_CHECKED_SQL = """
WITH b AS (SELECT *, count(*) OVER (PARTITION BY student_id) > 1 AS repeated FROM students),
f AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE student_id IS NULL OR repeated OR length(first_name) > 50
                              OR length(last_name) > 50
                              OR (grade IS NOT NULL AND TRY_CAST(grade AS DECIMAL(4,2)) IS DISTINCT FROM grade)) AS failed
      FROM b)
SELECT CASE WHEN failed = 0 THEN 'committed' ELSE 'rolled_back' END AS status,
       CASE WHEN failed = 0 THEN n ELSE 0 END AS written, failed
FROM f
"""


# --- partition routing ------------------------------------------------------------------------

DECADES = [(dt.date(1980, 1, 1), dt.date(1990, 1, 1), "students_1980s"),
           (dt.date(1990, 1, 1), dt.date(2000, 1, 1), "students_1990s"),
           (dt.date(2000, 1, 1), dt.date(2010, 1, 1), "students_2000s")]


def partition_by_decade(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Route students to birth-decade partitions; NULL or out-of-range birthdates are rejects."""
    routed = route(_t(spark, data_dir, STUDENTS), range_label(F.col("birthdate"), DECADES))
    dest = dest or new_work_dir(spark, "students_by_decade")
    write_routed(routed, f"{dest}/parts", f"{dest}/rejects")
    return routed.select("student_id", "birthdate", "part", "rejected")


PARTITION_BY_DECADE_SQL = """
SELECT student_id, birthdate, part, part IS NULL AS rejected FROM (
  SELECT student_id, birthdate,
         CASE WHEN birthdate >= DATE '1980-01-01' AND birthdate < DATE '1990-01-01' THEN 'students_1980s'
              WHEN birthdate >= DATE '1990-01-01' AND birthdate < DATE '2000-01-01' THEN 'students_1990s'
              WHEN birthdate >= DATE '2000-01-01' AND birthdate < DATE '2010-01-01' THEN 'students_2000s'
         END AS part
  FROM students)
"""


def partition_by_active(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Route students to an active and an inactive partition; a NULL flag is a reject.

    The label column is text, since a boolean partition column reads back as a string.
    """
    label = (F.when(F.col("is_active"), F.lit("students_active"))
             .when(~F.col("is_active"), F.lit("students_inactive")))
    routed = route(_t(spark, data_dir, STUDENTS), label)
    dest = dest or new_work_dir(spark, "students_by_active")
    write_routed(routed, f"{dest}/parts", f"{dest}/rejects")
    return routed.select("student_id", "is_active", "part", "rejected")


PARTITION_BY_ACTIVE_SQL = """
SELECT student_id, is_active,
       CASE WHEN is_active THEN 'students_active' WHEN NOT is_active THEN 'students_inactive' END AS part,
       is_active IS NULL AS rejected
FROM students
"""


def partition_by_hash(spark: SparkSession, data_dir: str, modulus: int = 4,
                      dest: str | None = None) -> DataFrame:
    """Spread students over ``modulus`` buckets by a hash of the id, one folder per bucket."""
    bucketed = _t(spark, data_dir, STUDENTS).withColumn("bucket", hash_bucket(F.col("student_id"), modulus))
    dest = dest or new_work_dir(spark, "students_by_hash")
    write_parquet(bucketed, dest, partition_by=["bucket"])
    return bucketed.select("student_id", "bucket")


# --- joins ------------------------------------------------------------------------------------

def course_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enrollment with its student's names and its course name (inner joins)."""
    e = _t(spark, data_dir, ENROLLMENTS)
    s = _t(spark, data_dir, STUDENTS).select("student_id", "first_name", "last_name")
    c = _t(spark, data_dir, COURSES).select("course_id", "course_name")
    return (e.join(s, "student_id").join(c, "course_id")
            .select("enrollment_id", "student_id", "first_name", "last_name", "course_id",
                    "course_name", "enrolled_on"))


COURSE_LIST_SQL = """
SELECT e.enrollment_id, e.student_id, s.first_name, s.last_name, e.course_id, c.course_name, e.enrolled_on
FROM enrollments e JOIN students s ON e.student_id = s.student_id JOIN courses c ON e.course_id = c.course_id
"""


def skill_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students with the names of their skills, through the link table."""
    links = _t(spark, data_dir, SKILL_MAP)
    s = _t(spark, data_dir, STUDENTS).select("student_id", "first_name", "last_name")
    k = _t(spark, data_dir, SKILLS)
    return (links.join(s, "student_id").join(k, "skill_id")
            .select("student_id", "first_name", "last_name", "skill_id", "skill_name"))


SKILL_NAMES_SQL = """
SELECT m.student_id, s.first_name, s.last_name, m.skill_id, k.skill_name
FROM student_skill_map m JOIN students s ON m.student_id = s.student_id JOIN skills k ON m.skill_id = k.skill_id
"""


def enrollments_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student with each enrollment; students without any keep one row of NULLs."""
    s = _t(spark, data_dir, STUDENTS).select("student_id", "first_name")
    e = _t(spark, data_dir, ENROLLMENTS).select("student_id", "enrollment_id", "course_id", "enrolled_on")
    return s.join(e, "student_id", "left").select("student_id", "first_name", "enrollment_id",
                                                  "course_id", "enrolled_on")


ENROLLMENTS_LEFT_SQL = """
SELECT s.student_id, s.first_name, e.enrollment_id, e.course_id, e.enrolled_on
FROM students s LEFT JOIN enrollments e ON s.student_id = e.student_id
"""


def course_enrollment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every course with its enrollments and distinct students, zero for courses nobody took.

    Enrollments are counted per course first and joined to the courses afterwards, so the join
    sees one row per course instead of every enrollment.
    """
    per_student = (_t(spark, data_dir, ENROLLMENTS).where(F.col("course_id").isNotNull())
                   .groupBy("course_id", "student_id").agg(F.count(F.lit(1)).alias("n")))
    per_course = per_student.groupBy("course_id").agg(F.sum("n").alias("enrollments"),
                                                      F.count("student_id").alias("students"))
    courses = _t(spark, data_dir, COURSES).select("course_id", "course_name")
    return (courses.join(per_course, "course_id", "left")
            .select("course_id", "course_name",
                    F.coalesce("enrollments", F.lit(0)).cast("long").alias("enrollments"),
                    F.coalesce("students", F.lit(0)).cast("long").alias("students")))


COURSE_ENROLLMENT_COUNTS_SQL = """
SELECT c.course_id, c.course_name, count(e.enrollment_id) AS enrollments,
       count(DISTINCT e.student_id) AS students
FROM enrollments e RIGHT JOIN courses c ON e.course_id = c.course_id
GROUP BY c.course_id, c.course_name
"""


def enrollment_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full match of students and enrollments, keeping unmatched rows of both sides."""
    s = _t(spark, data_dir, STUDENTS).select(F.col("student_id").alias("_sid"), F.lit(True).alias("has_student"))
    e = _t(spark, data_dir, ENROLLMENTS).select(F.col("student_id").alias("_eid"), "enrollment_id",
                                                F.lit(True).alias("has_enrollment"))
    joined = s.join(e, F.col("_sid") == F.col("_eid"), "full_outer")
    return joined.select(F.coalesce("_sid", "_eid").alias("student_id"), "enrollment_id",
                         F.coalesce("has_student", F.lit(False)).alias("has_student"),
                         F.coalesce("has_enrollment", F.lit(False)).alias("has_enrollment"))


ENROLLMENT_FULL_SQL = """
SELECT coalesce(s.student_id, e.student_id) AS student_id, e.enrollment_id,
       s.student_id IS NOT NULL AS has_student, e.enrollment_id IS NOT NULL AS has_enrollment
FROM students s FULL OUTER JOIN enrollments e ON s.student_id = e.student_id
"""


# --- filters, rankings and groups -------------------------------------------------------------

def active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active students, most recently registered first (ties by id)."""
    return (_t(spark, data_dir, STUDENTS).where(F.col("is_active"))
            .select("student_id", "first_name", "last_name", "registered_at")
            .orderBy(F.col("registered_at").desc(), F.col("student_id").asc()))


ACTIVE_STUDENTS_SQL = """
SELECT student_id, first_name, last_name, registered_at FROM students WHERE is_active
ORDER BY registered_at DESC, student_id
"""


def busy_students(spark: SparkSession, data_dir: str, min_courses: int = 3) -> DataFrame:
    """Students enrolled in more than ``min_courses`` distinct courses."""
    return (_t(spark, data_dir, ENROLLMENTS).groupBy("student_id")
            .agg(F.countDistinct("course_id").alias("courses"))
            .where(F.col("courses") > min_courses))


BUSY_STUDENTS_SQL = """
SELECT student_id, count(DISTINCT course_id) AS courses FROM enrollments
GROUP BY student_id HAVING count(DISTINCT course_id) > 3
"""


def above_cohort_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolled students whose grade beats the mean grade of their birth year."""
    students = (_t(spark, data_dir, STUDENTS)
                .where(F.col("birthdate").isNotNull() & F.col("grade").isNotNull())
                .withColumn("birth_year", F.year("birthdate")))
    cohorts = students.groupBy("birth_year").agg(F.avg(F.col("grade").cast("double")).alias("cohort_avg"))
    enrolled = _t(spark, data_dir, ENROLLMENTS).select("student_id")
    return (students.join(cohorts, "birth_year")
            .where(F.col("grade").cast("double") > F.col("cohort_avg"))
            .join(enrolled, "student_id", "left_semi")
            .select("student_id", "birth_year", "grade", "cohort_avg"))


ABOVE_COHORT_AVG_SQL = """
WITH s AS (SELECT *, CAST(year(birthdate) AS INTEGER) AS birth_year FROM students
           WHERE birthdate IS NOT NULL AND grade IS NOT NULL),
c AS (SELECT birth_year, avg(CAST(grade AS DOUBLE)) AS cohort_avg FROM s GROUP BY birth_year)
SELECT s.student_id, s.birth_year, s.grade, c.cohort_avg FROM s JOIN c USING (birth_year)
WHERE CAST(s.grade AS DOUBLE) > c.cohort_avg
  AND EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = s.student_id)
"""


def grade_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each grade within the birth decade, best first; ties share a rank.

    A decade is a huge group, so rows are not ranked by a window over the decade. Instead grades
    are counted per (decade, grade) - at most a few thousand distinct values of numeric(4,2) per
    decade - ranks are computed on those counts, and joined back to the students.
    """
    students = (_t(spark, data_dir, STUDENTS)
                .where(F.col("grade").isNotNull() & F.col("birthdate").isNotNull())
                .withColumn("decade", (F.floor(F.year("birthdate") / 10) * 10).cast("int")))
    counts = students.groupBy("decade", "grade").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("decade").orderBy(F.col("grade").desc())
    ranks = counts.select(
        "decade", "grade",
        (F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast("int").alias("rank"),
        F.row_number().over(w).cast("int").alias("dense_rank"))
    return students.join(ranks, ["decade", "grade"]).select("student_id", "decade", "grade",
                                                            "rank", "dense_rank")


GRADE_RANK_SQL = """
WITH s AS (SELECT student_id, CAST(floor(year(birthdate) / 10) * 10 AS INTEGER) AS decade, grade
           FROM students WHERE grade IS NOT NULL AND birthdate IS NOT NULL)
SELECT student_id, decade, grade,
       CAST(rank() OVER (PARTITION BY decade ORDER BY grade DESC) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (PARTITION BY decade ORDER BY grade DESC) AS INTEGER) AS dense_rank
FROM s
"""


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def email_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose e-mail is missing, not normalized, or not first.last of their names."""
    students = _t(spark, data_dir, STUDENTS)
    expected = F.concat_ws(".", F.lower(_strip(F.col("first_name"))), F.lower(_strip(F.col("last_name"))))
    email = F.col("email")
    local = F.regexp_extract(email, r"^(.*)@[^@]*$", 1)
    problem = (F.when(email.isNull(), F.lit("missing"))
               .when(email != F.lower(_strip(email)), F.lit("not_normalized"))
               .when(~email.contains("@") | (local != F.col("expected_local")), F.lit("name_mismatch")))
    return (students.withColumn("expected_local", expected)
            .select("student_id", "email", "expected_local", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


EMAIL_CHECK_SQL = r"""
WITH s AS (SELECT student_id, email,
                  lower(regexp_replace(first_name, '^\s+|\s+$', '', 'g')) || '.' ||
                  lower(regexp_replace(last_name, '^\s+|\s+$', '', 'g')) AS expected_local
           FROM students),
p AS (SELECT *, CASE WHEN email IS NULL THEN 'missing'
                     WHEN email <> lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) THEN 'not_normalized'
                     WHEN position('@' IN email) = 0
                          OR regexp_extract(email, '^(.*)@[^@]*$', 1) <> expected_local THEN 'name_mismatch'
                END AS problem
      FROM s)
SELECT student_id, email, expected_local, problem FROM p WHERE problem IS NOT NULL
"""


# --- stored functions over tables of requests -------------------------------------------------

def student_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Active' or 'Inactive' per asked id (the distinct student ids of the enrollments).

    Unknown ids and NULL flags are 'Inactive', as the stored status function answers.
    """
    asked = _t(spark, data_dir, ENROLLMENTS).where(F.col("student_id").isNotNull()) \
        .select("student_id").distinct()
    flags = _t(spark, data_dir, STUDENTS).select("student_id", "is_active")
    return asked.join(flags, "student_id", "left").select(
        "student_id", F.when(F.col("is_active"), F.lit("Active")).otherwise(F.lit("Inactive")).alias("status"))


STUDENT_STATUS_SQL = """
SELECT a.student_id, CASE WHEN s.is_active THEN 'Active' ELSE 'Inactive' END AS status
FROM (SELECT DISTINCT student_id FROM enrollments WHERE student_id IS NOT NULL) a
LEFT JOIN students s ON a.student_id = s.student_id
"""


def register_students_by_grade(spark: SparkSession, students: DataFrame,
                               view: str = "school_students") -> None:
    """Register the table function ``students_by_grade(min_grade)`` over a students table."""
    students.createOrReplaceTempView(view)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION students_by_grade(min_grade DECIMAL(4,2))
        RETURNS TABLE (student_id BIGINT, first_name STRING, last_name STRING, grade DECIMAL(4,2))
        RETURN SELECT s.student_id, s.first_name, s.last_name, s.grade FROM {view} s
               WHERE s.grade >= students_by_grade.min_grade
    """)


def students_by_grade(spark: SparkSession, data_dir: str, min_grade: str = "4.00") -> DataFrame:
    """Students whose grade is at or above ``min_grade``, through the SQL table function."""
    register_students_by_grade(spark, _t(spark, data_dir, STUDENTS))
    return spark.sql("SELECT * FROM students_by_grade(CAST(:g AS DECIMAL(4,2)))", args={"g": min_grade})


STUDENTS_BY_GRADE_SQL = """
SELECT student_id, first_name, last_name, grade FROM students WHERE grade >= 4.00
"""


def course_credit_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twice the credits and the sum from 1 to the credits, through registered SQL functions."""
    register_double_value(spark)
    register_sum_to(spark)
    _t(spark, data_dir, COURSES).createOrReplaceTempView("school_courses")
    return spark.sql("""SELECT course_id, credits, double_value(credits) AS double_credits,
                               sum_to(credits) AS sum_to_credits FROM school_courses""")


COURSE_CREDIT_FUNCTIONS_SQL = """
SELECT course_id, credits, credits * 2 AS double_credits,
       CAST(CASE WHEN credits IS NULL OR credits < 1 THEN 0
                 ELSE CAST(credits AS BIGINT) * (credits + 1) // 2 END AS BIGINT) AS sum_to_credits
FROM courses
"""


# --- changes ----------------------------------------------------------------------------------

def change_grades(students: DataFrame, delta: str, dest: str) -> tuple[DataFrame, str]:
    """Add ``delta`` to every grade in one all-or-nothing change, and tell how it ended.

    If any new grade does not fit numeric(4,2), the students stay as they were and the status is
    'rolled_back'; otherwise the changed table is written to ``dest`` and the status is 'committed'.
    """
    bumped = F.col("grade") + F.lit(delta).cast("decimal(4,2)")
    return apply_all_or_nothing(students.sparkSession, students, {"grade": bumped}, fits={"grade": (4, 2)}, dest=dest)


def grade_bump(spark: SparkSession, data_dir: str, delta: str = "0.50",
               dest: str | None = None) -> DataFrame:
    """Grades after ``change_grades``. A change that was rolled back is logged as a warning."""
    result, status = change_grades(_t(spark, data_dir, STUDENTS), delta,
                                   dest or new_work_dir(spark, "students_grade_bump"))
    log.log(logging.INFO if status == "committed" else logging.WARNING, "grade change of %s: %s", delta, status)
    return result.select("student_id", "grade")


def grade_bump_sql(delta: str = "0.50") -> str:
    return f"""
WITH b AS (SELECT student_id, grade, TRY_CAST(grade + {delta} AS DECIMAL(4,2)) AS new_grade FROM students),
f AS (SELECT count(*) FILTER (WHERE grade IS NOT NULL AND new_grade IS NULL) AS failed FROM b)
SELECT student_id, CASE WHEN (SELECT failed FROM f) = 0 THEN new_grade ELSE grade END AS grade FROM b
"""


GRADE_BUMP_SQL = grade_bump_sql()


def apply_changes(students: DataFrame, deactivate_ids: DataFrame, delete_ids: DataFrame) -> DataFrame:
    """Delete students by id, then deactivate the remaining ones listed (anti and semi joins)."""
    kept = delete_rows(students, keys=delete_ids.withColumnRenamed(delete_ids.columns[0], "student_id"),
                       on=["student_id"])
    flagged = deactivate_ids.select(F.col(deactivate_ids.columns[0]).alias("student_id"),
                                    F.lit(True).alias("_deactivate")).distinct()
    marked = kept.join(flagged, "student_id", "left")
    return update_rows(marked, {"is_active": F.lit(False)}, where=F.col("_deactivate")) \
        .drop("_deactivate").select(*students.columns)


def students_apply_changes(spark: SparkSession, data_dir: str, deactivate_ids: Sequence = (10,),
                           delete_ids: Sequence = (5,), dest: str | None = None) -> DataFrame:
    """The students table after deleting and deactivating ids, written as a new version."""
    students = _t(spark, data_dir, STUDENTS)
    changed = apply_changes(students, id_list(spark, deactivate_ids, "id"), id_list(spark, delete_ids, "id"))
    dest = dest or new_work_dir(spark, "students_changed")
    write_parquet(changed, dest)
    return spark.read.parquet(dest)


APPLY_CHANGES_SQL = """
SELECT student_id, first_name, last_name, birthdate, email,
       CASE WHEN student_id IN (10) THEN false ELSE is_active END AS is_active,
       registered_at, grade, profile_picture
FROM students WHERE student_id IS NULL OR student_id NOT IN (5)
"""


def audit_trail(before: DataFrame, after: DataFrame, as_of: str | dt.datetime,
                audit_dest: str | None = None) -> DataFrame:
    """Audit rows for every student inserted, updated or deleted between two versions.

    Rows compare on all columns with NULL equal to NULL; the rows are appended to ``audit_dest``.
    """
    audit = audit_changes(before, after, "student_id", as_of)
    if audit_dest:
        audit.write.mode("append").parquet(audit_dest)
    return audit


def email_update_safely(students: DataFrame, requests: DataFrame, changed_dest: str | None = None) -> DataFrame:
    """Apply e-mail change requests, reporting a status per request instead of failing.

    ``requests`` has ``student_id, new_email``. A request for an unknown id reports success, as
    the stored function does, with ``matched`` false; a request that broke a rule of the table
    would report 'Error updating email' (the table puts no rule on e-mail).

    The changed table is written to ``changed_dest`` (a fresh work folder by default), and the e-mails
    reported are those stored there. Of several requests for one student, the greatest address counts.
    """
    spark = students.sparkSession
    wanted = requests.groupBy("student_id").agg(F.max(F.struct("new_email")).alias("_wanted"))
    email = F.when(F.col("_wanted").isNull(), F.col("email")).otherwise(F.col("_wanted.new_email"))
    changed = students.join(wanted, "student_id", "left").withColumn("email", email).select(*students.columns)
    stored = spark.read.parquet(write_parquet(changed, changed_dest or new_work_dir(spark, "students_emails")))
    stored = stored.select("student_id", F.col("email").alias("new_email"), F.lit(True).alias("_known"))
    return requests.select("student_id").join(stored, "student_id", "left").select(
        "student_id", F.lit("Email updated successfully").alias("status"),
        F.coalesce("_known", F.lit(False)).alias("matched"), "new_email")


def add_students(students: DataFrame, new_rows: DataFrame, as_of: str | dt.datetime,
                 order: str = "row_order") -> DataFrame:
    """Insert students that name only some columns, with defaults and new increasing ids.

    Omitted ``is_active`` defaults to true and omitted ``registered_at`` to ``as_of``; other
    omitted columns are NULL and an explicit NULL stays NULL. New ids continue after the largest
    stored id, in the ``order`` of the given rows.
    """
    filled = apply_defaults(new_rows, {"is_active": F.lit(True), "registered_at": ts_literal(as_of)})
    numbered = assign_ids(filled, students, "student_id", [F.col(order)]).drop(order)
    return insert_rows(students, numbered)


STUDENT_DOCUMENT_SCHEMA = ("student_id long, first_name string, last_name string, "
                           "courses array<string>, skills array<string>")


def _linked_names(links: DataFrame, named: DataFrame, key: str, name: str, label: str) -> DataFrame:
    """Per student, the sorted names of what is linked to them; each ``key`` counts once."""
    names = named.where(F.col(name).isNotNull()).groupBy(key).agg(F.min(name).alias("name"))
    return links.select("student_id", key).distinct().join(names, key).groupBy("student_id").agg(
        F.array_sort(F.collect_list("name")).alias(label))


def student_documents(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One nested document per student with courses and skills, stored as JSON lines and read back.

    Courses and skills are gathered apart, so neither repeats the other.
    """
    courses = _linked_names(load_table(spark, data_dir, "enrollments"), load_table(spark, data_dir, "courses"),
                            "course_id", "course_name", "courses")
    skills = _linked_names(load_table(spark, data_dir, "student_skill_map"), load_table(spark, data_dir, "skills"),
                           "skill_id", "skill_name", "skills")
    nothing = F.array().cast("array<string>")
    documents = (load_table(spark, data_dir, "students").select("student_id", "first_name", "last_name")
                 .join(courses, "student_id", "left").join(skills, "student_id", "left")
                 .withColumns({c: F.coalesce(c, nothing) for c in ("courses", "skills")}))
    path = path or new_work_dir(spark, "student_documents")
    write_json(documents, path)
    return scan_json(spark, path, STUDENT_DOCUMENT_SCHEMA)


STUDENT_DOCUMENTS_SQL = """
WITH cn AS (SELECT course_id, min(course_name) AS name FROM courses WHERE course_name IS NOT NULL GROUP BY 1),
sn AS (SELECT skill_id, min(skill_name) AS name FROM skills WHERE skill_name IS NOT NULL GROUP BY 1),
c AS (SELECT student_id, list_sort(list(name)) AS courses
      FROM (SELECT DISTINCT student_id, course_id FROM enrollments) JOIN cn USING (course_id) GROUP BY 1),
k AS (SELECT student_id, list_sort(list(name)) AS skills
      FROM (SELECT DISTINCT student_id, skill_id FROM student_skill_map) JOIN sn USING (skill_id) GROUP BY 1)
SELECT student_id, first_name, last_name, coalesce(courses, []) AS courses, coalesce(skills, []) AS skills
FROM students LEFT JOIN c USING (student_id) LEFT JOIN k USING (student_id)
"""


def store_by_student(spark: SparkSession, data_dir: str, buckets: int = 4) -> tuple[DataFrame, DataFrame]:
    """Students and enrollments as catalog tables in matching hash partitions by ``student_id``."""
    tables = []
    for name in ("students", "enrollments"):
        path = new_work_dir(spark, name)
        # The folder's name is new in every run, and so is that of the table.
        table = path.rsplit("/", 1)[1].replace("-", "_")
        columns = load_table(spark, data_dir, name).drop("profile_picture")
        tables.append(create_bucketed(spark, table, columns, "student_id", buckets, path))
    return tables[0], tables[1]


def load_of_students(students: DataFrame, enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Per student, the number of different courses with their credits and fees.

    If both tables are stored in matching hash partitions, neither is shuffled.
    """
    taken = enrollments.where("course_id IS NOT NULL").select("student_id", "course_id").distinct()
    # Merged as they lie; a broadcast would copy one of them to all tasks.
    enrolled = students.select("student_id").hint("merge").join(taken, "student_id", "left")
    known = courses.select("course_id", "credits", "price", F.lit(1).alias("known"))
    loads = enrolled.join(known, "course_id", "left").groupBy("student_id").agg(
        F.count("known").alias("courses"), F.sum("credits").alias("credits"), F.sum("price").alias("fees"))
    return loads.fillna(0, ["credits"]).fillna(0.0, ["fees"])


def course_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses, credits and fees of every student, from tables stored so that they join cheaply."""
    students, enrollments = store_by_student(spark, data_dir)
    return load_of_students(students, enrollments, load_table(spark, data_dir, "courses"))


COURSE_LOAD_SQL = """
SELECT s.student_id, count(c.course_id) AS courses, CAST(coalesce(sum(c.credits), 0) AS BIGINT) AS credits,
       coalesce(sum(c.price), 0) AS fees
FROM students s LEFT JOIN (SELECT DISTINCT student_id, course_id FROM enrollments) e ON e.student_id = s.student_id
LEFT JOIN courses c ON c.course_id = e.course_id GROUP BY s.student_id
"""
