"""Shared buyers, visits and sales, the topic archive and table profiles."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duckdb_rows, plan_text, spark_rows
from tidepool.operators.profiles import profile_columns
from tidepool.operators.sketches import compare_periods, daily_members, period_members
from tidepool.plans import archive, audience, catalog
from tidepool.sources.tables import load_table


def test_buyer_overlap(spark, data_dir):
    assert assert_same(audience.buyer_overlap(spark, data_dir), audience.BUYER_OVERLAP_SQL, data_dir) > 0


def test_buyers_of_any_two_ranges_come_from_stored_days(spark, small_dir, tmp_path):
    daily = audience.store_daily_buyers(spark, small_dir, str(tmp_path / "daily"))
    rows = load_table(spark, small_dir, "shop_transactions").select(F.to_date("created_at"), "user_id").collect()
    first = min(day for day, _ in rows)
    a, b = [(first + dt.timedelta(x), first + dt.timedelta(y)) for x, y in ((0, 40), (25, 70))]
    in_a, in_b = [{user for day, user in rows if x <= day <= y and user is not None} for x, y in (a, b)]
    assert in_a & in_b and in_a - in_b and in_b - in_a
    got = audience.buyers_of_ranges(daily, a, b)
    assert [tuple(r) for r in got.collect()] == [(len(in_a & in_b), len(in_a - in_b), len(in_b - in_a))]
    assert audience.buyers_of_ranges(daily, a, (dt.date(1990, 1, 1), dt.date(1990, 1, 2))).collect() == []


def test_large_sets_are_estimated_within_one_percent(spark):
    # Made-up members: 900,000 on the first day, 600,000 on the second, 300,000 of them on both.
    rows = spark.range(900_000).selectExpr("date'2026-01-01' AS day", "id").union(
        spark.range(600_000, 1_200_000).selectExpr("date'2026-01-02'", "id"))
    days = spark.sql("SELECT day AS period, day AS first_day, day AS last_day FROM VALUES (date'2026-01-01'), (date'2026-01-02') AS t(day)")
    pair = spark.sql("SELECT date'2026-01-01' AS a, date'2026-01-02' AS b")
    got = compare_periods(period_members(daily_members(rows, "day", "id"), days), pair).first()
    for found, exact in ((got.shared, 300_000), (got.only_a, 600_000), (got.only_b, 300_000)):
        assert abs(found - exact) <= 12_000


def test_page_view_conversion(spark, data_dir):
    assert assert_same(audience.page_view_conversion(spark, data_dir), audience.PAGE_VIEW_CONVERSION_SQL, data_dir) > 0


def test_conversion_reads_only_months_with_views(spark, small_dir, tmp_path):
    stored = spark.read.parquet(audience.store_sales_by_month(spark, small_dir, str(tmp_path / "sales")))
    month = stored.agg(F.min("month")).first()[0]
    day = dt.date(month // 100, month % 100, 15)
    spark.createDataFrame([(day, 1, 0), (day, 1, None)], "event_date date, page_id long, views long").write.parquet(
        str(tmp_path / "views"))
    got = audience.conversion(spark.read.parquet(str(tmp_path / "views")), stored)
    assert "dynamicpruning" in plan_text(got).lower()
    row = got.collect()
    assert len(row) == 1 and row[0].views == 0 and row[0].orders_per_1000_views is None
    # A month that nobody viewed isn't opened: its files can be unreadable.
    other = stored.agg(F.max("month")).first()[0]
    assert other != month
    for name in os.listdir(tmp_path / "sales" / f"month={other}"):
        if name.endswith(".parquet"):
            (tmp_path / "sales" / f"month={other}" / name).write_bytes(b"deliberately broken for this test")
            (tmp_path / "sales" / f"month={other}" / f".{name}.crc").write_bytes(b"")
    schema = stored.schema
    again = spark.read.schema(schema).parquet(str(tmp_path / "sales"))
    assert audience.conversion(spark.read.parquet(str(tmp_path / "views")), again).collect() == row


def test_archive_holds_every_record(spark, data_dir):
    assert assert_same(archive.topic_archive(spark, data_dir), archive.TOPIC_ARCHIVE_SQL, data_dir) > 0


def test_archive_resumes_and_replays(spark, tmp_path):
    """Made-up records, with values that are missing, empty or no text."""
    def records(first, topic, days):
        return [(None, value, topic, 0, first + k, dt.datetime(2026, 1, day, 12), 0)
                for k, (day, value) in enumerate(zip(days, [b"\xff\x00", b"", None], strict=True))]

    schema = archive.TOPIC_RECORD_SCHEMA
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    spark.createDataFrame(records(0, "007", [1, 2, 3]), schema).write.parquet(landing)
    assert archive.topic_archive(spark, "", source=landing, work_dir=work).count() == 3
    assert archive.topic_archive(spark, "", source=landing, work_dir=work).count() == 3
    spark.createDataFrame(records(3, "007", [3, 3, 4]) + records(0, "7", [1, 3, 5]), schema).write.mode("append").parquet(landing)
    every = archive.topic_archive(spark, "", source=landing, work_dir=work)
    written = records(0, "007", [1, 2, 3]) + records(3, "007", [3, 3, 4]) + records(0, "7", [1, 3, 5])
    assert {(r.topic, r.offset): r.value for r in every.collect()} == {(r[2], r[4]): r[1] for r in written}
    assert every.count() == len(written)
    part = archive.replay(spark, work, "007", "2026-01-03T12:00:00Z")
    assert sorted(r.offset for r in part.collect()) == [2, 3, 4, 5]
    scan = plan_text(part)
    filters = scan[scan.index("PartitionFilters"):].splitlines()[0]
    assert "topic" in filters and "archive_date" in filters


def test_table_profiles(spark, data_dir):
    got = {(r.table_name, r.column_name): r for r in catalog.table_profiles(spark, data_dir).collect()}
    con = duckdb.connect()
    expected = 0
    for table in catalog.TABLES:
        path = f"{data_dir}/{table}.parquet"
        for column, kind, *_ in con.execute(f"DESCRIBE SELECT * FROM '{path}'").fetchall():
            rows, filled, distinct = con.execute(
                f'SELECT count(*), count("{column}"), count(DISTINCT "{column}") FROM \'{path}\'').fetchone()
            r = got[table, column]
            assert (r.row_count, r.null_count, r.distinct_estimate) == (rows, rows - filled, distinct), (table, column)
            assert (r.min_time is None) or kind.startswith(("DATE", "TIMESTAMP"))
            expected += 1
    assert len(got) == expected
    low, high = duckdb_rows("SELECT min(lat), max(lat) FROM vessel_positions WHERE NOT isnan(lat)", data_dir)[1][0]
    lat = got["vessel_positions", "lat"]
    assert (round(lat.min_number, 6), round(lat.max_number, 6)) == (low, high)


@pytest.mark.parametrize("rows", [0, 3])
def test_profile_of_odd_columns(spark, rows):
    df = spark.createDataFrame([(float("nan"), "", dt.date(2026, 1, 2), None), (float("nan"), " ", None, None),
                                (1.5, "", dt.date(2026, 1, 1), None)][:rows], "`a b` double, t string, d date, n int")
    got = spark_rows(profile_columns(df, "odd").drop("table_name", "row_count"))[1]
    if rows:
        assert got == [("a b", 0, 2, 1.5, 1.5, None, None), ("t", 0, 2, None, None, None, None),
                       ("d", 1, 2, None, None, "2026-01-01T00:00:00", "2026-01-02T00:00:00"),
                       ("n", 3, 0, None, None, None, None)]
    else:
        assert got == [(c, 0, 0, None, None, None, None) for c in df.columns]
