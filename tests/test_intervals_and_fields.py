"""Overlapping intervals against all pairs, JSON fields against known texts, and tables in hash partitions."""

import datetime as dt
import decimal
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, plan_text
from tidepool.functions.glob import glob_matches
from tidepool.functions.payload import classify_payload
from tidepool.functions.time import parse_event_time
from tidepool.operators.json_fields import field_catalog, field_kinds
from tidepool.plans import catalog, sales, school
from tidepool.sources.tables import load_table


def test_subtotals_count_buyers_without_repeating_them(spark, tmp_path):
    # Made-up sales: few buyers with many sales each, missing values everywhere, and every fifth sale loaded twice.
    draw, day = random.Random(4), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    sales_lines = [(k, draw.choice([None, 1, 1, 1, 2, 3, 4, 5, 6]), decimal.Decimal(draw.randrange(9999)) / 100,
                    draw.choice([None, "", "EUR", "eur", "USD"]), draw.choice([None, "card", "card ", "cash"]),
                    draw.choice([None, day + dt.timedelta(hours=draw.randrange(3000))])) for k in range(60)]
    table = pa.table(dict(zip(
        ["transaction_id", "user_id", "total_amount", "currency", "payment_method", "created_at"],
        [pa.array(values, kind) for values, kind in zip(zip(*sales_lines, *sales_lines[::5]), [
            pa.int64(), pa.int64(), pa.decimal128(10, 2), pa.string(), pa.string(), pa.timestamp("us", "UTC")])])))
    pq.write_table(table, tmp_path / "shop_transactions.parquet")
    report = sales.subtotals(spark, str(tmp_path))
    assert assert_same(report, sales.SUBTOTALS_SQL, str(tmp_path)) > 50
    empty = tmp_path / "empty"
    empty.mkdir()
    pq.write_table(table.slice(0, 0), empty / "shop_transactions.parquet")
    assert sales.subtotals(spark, str(empty)).count() == 0
    assert not re.search(r"Keys \[\d+\]: \[[^]]*spark_grouping_id[^]]*user_id", plan_text(report))


def test_fields_of_json_texts():
    assert field_kinds(b' {"a": [1, {"B": null}, "x", 2.5], "a b": {"c": true}}\n') == {
        ("$", "object"), ("$.a", "array"), ("$.a[]", "number"), ("$.a[]", "object"), ("$.a[]", "string"), ("$.a[].B", "null"),
        ("$.a b", "object"), ("$.a b.c", "boolean")}
    assert field_kinds(b'{"a": 1, "a": "x"}') == {("$", "object"), ("$.a", "string")}
    assert field_kinds(b"9" * 5000) == {("$", "number")}
    for broken in (b"", b" ", b"NaN", b'{"a": -Infinity}', b'{"a": 1', b"1 2", b"\xff", b'"\t"', b"01", b"'a'", b"\x0c1"):
        assert field_kinds(broken) == {("$", "invalid")}


def test_catalog_counts_each_row_once(spark, data_dir):
    rows = [("a", b'{"x": [1, 2]}'), ("a", b'{"x": [1, 2]}'), ("a", b"?"), ("a", None), ("b", b"1")]
    got = {tuple(r) for r in field_catalog(spark.createDataFrame(rows, "source string, value binary")).collect()}
    assert got == {("a", "$", "object", 2, 2 / 3), ("a", "$.x", "array", 2, 2 / 3), ("a", "$.x[]", "number", 2, 2 / 3),
                   ("a", "$", "invalid", 1, 1 / 3), ("b", "$", "number", 1, 1.0)}
    whole = catalog.json_field_catalog(spark, data_dir).where("path = '$'").groupBy("source").agg(F.sum("share").alias("s"))
    assert {r.source: round(r.s, 9) for r in whole.collect()} == dict.fromkeys(
        ["courses.metadata", "events.props", "channel_messages.data", "topic_records.value"], 1.0)


def test_students_and_enrollments_join_as_they_lie(spark, small_dir):
    students, enrollments = school.store_by_student(spark, small_dir)
    joined = school.load_of_students(students, enrollments, load_table(spark, small_dir, "courses"))
    plan = plan_text(joined)
    assert "SortMergeJoin" in plan and "hashpartitioning" not in plan
    known = students.first().student_id
    # Bucket numbers are shown only for scans that read bucket by bucket.
    setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    spark.conf.set(setting, "false")
    try:
        plans = [plan_text(table.where(F.col("student_id") == known)) for table in (students, enrollments)]
    finally:
        spark.conf.unset(setting)
    assert all("SelectedBucketsCount: 1 out of 4" in plan for plan in plans)


@pytest.mark.parametrize("pattern,name,fits", [
    ("a[]b", "a[]b", True), ("x[]", "x", False), ("[z-a]", "m", True), ("a[!]", "a!", True), ("a[!]", "ax", False),
    ("[a-]", "-", True), ("[-a]", "b", False), ("[a-c-e]", "d", False), ("[&&]", "&", True), ("[^a]", "b", True), ("[\\]", "\\", True),
])
def test_any_text_is_a_pattern(spark, pattern, name, fits):
    from tidepool.operators.channels import glob_match

    assert glob_matches(pattern, name) is fits
    assert spark.range(1).select(glob_match(F.lit(name), pattern)).first()[0] is fits


def test_only_whole_times_with_an_offset_count(spark):
    texts = {"2026-03-02T10:00:00Z": True, "2026-03-02T10:00Z": True, "2026-03-02T10:00+02:00": True, "2026-03-02T10:00:00Z\n": False,
             "2026-03-02T10:00:00": False, "2026-03-02T10:00": False, "\n2026-03-02T10:00Z": False, "2026-02-30T10:00Z": False,
             "2026-03-02T10:00:00.123456-01:30": True}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_event_time(F.col("t")).alias("ts"), F.unix_seconds(
        parse_event_time(F.col("t"))).alias("s")).collect()
    assert {r.t: r.ts is not None for r in rows} == texts
    assert {r.t: r.s for r in rows}["2026-03-02T10:00+02:00"] == 1772438400


def test_white_space_around_json_does_not_matter(spark):
    texts = ["\f{\"speed\": 1}\x0b", " [1] ", "\fx", "1\f2"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(classify_payload(F.col("t"))).collect()
    assert [r[0] for r in rows] == ["json", "json", "text", "text"]
