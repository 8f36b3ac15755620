"""School jobs against DuckDB statements of the same results, and their edge cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidepool.functions.routines import register_sum_to
from tidepool.operators.changes import assign_ids
from tidepool.plans import school
from tests.oracle import assert_same, spark_rows

EXACT = [
    (school.check_school_rows, school.CHECK_ROWS_SQL, False),
    (school.check_school_unique, school.CHECK_UNIQUE_SQL, False),
    (school.check_school_references, school.CHECK_REFERENCES_SQL, False),
    (school.conform_students, school.CONFORM_TYPES_SQL, False),
    (school.load_checked, school.LOAD_CHECKED_SQL, False),
    (school.partition_by_decade, school.PARTITION_BY_DECADE_SQL, False),
    (school.partition_by_active, school.PARTITION_BY_ACTIVE_SQL, False),
    (school.course_list, school.COURSE_LIST_SQL, False),
    (school.skill_names, school.SKILL_NAMES_SQL, False),
    (school.enrollments_left, school.ENROLLMENTS_LEFT_SQL, False),
    (school.course_enrollment_counts, school.COURSE_ENROLLMENT_COUNTS_SQL, False),
    (school.enrollment_full, school.ENROLLMENT_FULL_SQL, False),
    (school.active_students, school.ACTIVE_STUDENTS_SQL, True),
    (school.busy_students, school.BUSY_STUDENTS_SQL, False),
    (school.above_cohort_avg, school.ABOVE_COHORT_AVG_SQL, False),
    (school.grade_rank, school.GRADE_RANK_SQL, False),
    (school.email_check, school.EMAIL_CHECK_SQL, False),
    (school.student_status, school.STUDENT_STATUS_SQL, False),
    (school.students_by_grade, school.STUDENTS_BY_GRADE_SQL, False),
    (school.course_credit_functions, school.COURSE_CREDIT_FUNCTIONS_SQL, False),
    (school.grade_bump, school.GRADE_BUMP_SQL, False),
    (school.students_apply_changes, school.APPLY_CHANGES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", EXACT, ids=[j.__name__ for j, _, _ in EXACT])
def test_school_matches_sql(spark, data_dir, job, sql, ordered):
    assert_same(job(spark, data_dir), sql, data_dir, ordered=ordered)


def test_hash_buckets_are_stable_and_balanced(spark, data_dir):
    first = dict(spark_rows(school.partition_by_hash(spark, data_dir))[1])
    again = dict(spark_rows(school.partition_by_hash(spark, data_dir).repartition(7))[1])
    assert first == again
    assert set(first.values()) <= {0, 1, 2, 3}
    if len(first) > 1000:
        for b in range(4):
            assert list(first.values()).count(b) <= 0.3 * len(first)


def test_sum_to_edges(spark):
    register_sum_to(spark)
    df = spark.createDataFrame([(4,), (0,), (-1,), (None,), (65535,)], "n int")
    got = [r[0] for r in df.selectExpr("sum_to(n)").collect()]
    assert got == [10, 0, 0, 0, 2147450880]


def test_grade_bump_commits_when_everything_fits(spark, tmp_path):
    from tidepool.operators.changes import apply_all_or_nothing

    rows = spark.createDataFrame([(1, Decimal("1.75")), (2, None)], "student_id bigint, grade decimal(4,2)")
    out, status = apply_all_or_nothing(spark, rows, {"grade": F.col("grade") + F.lit(Decimal("0.50"))},
                                       {"grade": (4, 2)}, str(tmp_path / "bumped"))
    assert status == "committed"
    assert sorted(spark_rows(out)[1], key=lambda r: r[0]) == [(1, "2.25"), (2, None)]


def test_grade_bump_rolls_back_on_overflow(spark, tmp_path):
    from tidepool.operators.changes import apply_all_or_nothing

    rows = spark.createDataFrame([(1, Decimal("1.75")), (2, Decimal("99.90"))], "student_id bigint, grade decimal(4,2)")
    out, status = apply_all_or_nothing(spark, rows, {"grade": F.col("grade") + F.lit(Decimal("0.50"))},
                                       {"grade": (4, 2)}, str(tmp_path / "bumped"))
    assert status == "rolled_back"
    assert sorted(spark_rows(out)[1]) == [(1, "1.75"), (2, "99.90")]
    assert not (tmp_path / "bumped").exists()


def test_load_checked_commits_a_clean_batch(spark, tmp_path):
    from tidepool.operators.changes import load_checked
    from tidepool.operators.quality import Rule

    rules = [Rule("name_length", F.length("first_name") <= 50)]
    batch = spark.createDataFrame([(1, "Ada"), (2, "Linus")], "student_id bigint, first_name string")
    report = load_checked(spark, batch, rules, str(tmp_path / "target"), ["student_id"]).first()
    assert (report.status, report.written, report.failed) == ("committed", 2, 0)
    # An id given three times fails all three rows; a long name fails its own row.
    bad = spark.createDataFrame([(1, "Ada"), (1, "Ada"), (1, "Bo"), (2, "x" * 51), (3, "Cy")],
                                "student_id bigint, first_name string")
    report = load_checked(spark, bad, rules, str(tmp_path / "other"), ["student_id"]).first()
    assert (report.status, report.written, report.failed) == ("rolled_back", 0, 4)
    assert not (tmp_path / "other").exists()


def test_add_students_defaults_and_ids(spark):
    students = spark.createDataFrame(
        [(7, "Old", "Timer", None, None, False, dt.datetime(2025, 1, 1), Decimal("2.00"))],
        "student_id bigint, first_name string, last_name string, birthdate date, email string, "
        "is_active boolean, registered_at timestamp, grade decimal(4,2)")
    new = spark.createDataFrame([(1, "Ada", "Byron", Decimal("1.75")), (2, "Bo", "Ek", None)],
                                "row_order int, first_name string, last_name string, grade decimal(4,2)")
    out = school.add_students(students, new, "2026-07-01 00:00:00").orderBy("student_id").collect()
    assert [r.student_id for r in out] == [7, 8, 9]
    assert out[1].is_active is True and out[2].grade is None
    assert out[1].registered_at == dt.datetime(2026, 7, 1)


def test_table_function_takes_any_threshold(spark, small_dir):
    from tidepool.sources.tables import load_table

    students = load_table(spark, small_dir, "students")
    school.register_students_by_grade(spark, students)
    for threshold in ("2.50", "5.00"):
        got = spark.sql(f"SELECT count(*) FROM students_by_grade({threshold})").first()[0]
        assert got == students.where(F.col("grade") >= Decimal(threshold)).count()


def test_email_changes_are_stored(spark, tmp_path):
    """Addresses are made up for the test."""
    students = spark.createDataFrame([(1, "A@mail.example"), (2, "b@mail.example")], "student_id long, email string")
    requests = spark.createDataFrame([(1, "a@mail.example"), (9, "x@mail.example")], "student_id long, new_email string")
    dest = str(tmp_path / "changed")
    report = school.email_update_safely(students, requests, dest).orderBy("student_id").collect()
    assert [(r.student_id, r.matched, r.new_email) for r in report] == [(1, True, "a@mail.example"), (9, False, None)]
    stored = spark.read.parquet(dest).orderBy("student_id").collect()
    assert [tuple(r) for r in stored] == [(1, "a@mail.example"), (2, "b@mail.example")]


def test_new_ids_follow_the_order_over_many_ranges(spark):
    target = spark.createDataFrame([(41,), (None,)], "id long")
    rows = spark.range(5000, 0, -1).selectExpr("id AS place").repartition(7)
    got = assign_ids(rows, target, "id", [F.col("place")]).collect()
    assert len(got) == 5000 and all(r.id == 41 + r.place for r in got)


def test_change_of_grades_tells_how_it_ended(spark, tmp_path):
    students = spark.createDataFrame([(1, Decimal("3.00")), (2, None)], "student_id long, grade decimal(4,2)")
    changed, status = school.change_grades(students, "0.50", str(tmp_path / "up"))
    assert status == "committed" and {r.student_id: r.grade for r in changed.collect()} == {1: Decimal("3.50"), 2: None}
    same, status = school.change_grades(students, "97.00", str(tmp_path / "over"))
    assert status == "rolled_back" and same.collect() == students.collect()
    assert not (tmp_path / "over").exists()
