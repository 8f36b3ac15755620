"""Small worked examples with known answers, one per building block.

Every input here is made up for the test: a handful of payments, page-view deltas, profiles,
ship speeds and positions, channel messages, objects and an employee table.
"""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from tidepool.functions.glob import glob_matches
from tidepool.functions.payload import classify_payload, json_field
from tidepool.functions.routines import register_sum_to
from tidepool.operators.changes import apply_all_or_nothing, expire_rows, reconcile_tables
from tidepool.operators.channels import subscribe_channels, subscribe_patterns
from tidepool.operators.merging import merge_latest, merge_summing
from tidepool.operators.quality import Rule, check_rows
from tidepool.operators.relational import attach_group_aggregate, group_summary, value_counts
from tidepool.plans.objects import read_text_objects, write_text_objects
from tidepool.sinks.files import write_csv, write_json
from tidepool.sources.tables import scan_csv, scan_json

PAYMENTS = [("t1", "u1", 120.0, "EUR"), ("t2", "u2", 5000.0, "USD"), ("t3", "u1", 700.0, "EUR"),
            ("t4", "u3", 50.0, "EUR"), ("t5", "u2", 9000.0, "USD")]


def payments(spark):
    return spark.createDataFrame(PAYMENTS, "tx_id string, user_id string, amount double, currency string")


def test_five_payments(spark):
    df = payments(spark)
    assert sorted(r.tx_id for r in df.where(F.col("amount") > 500).collect()) == ["t2", "t3", "t5"]
    summary = {r.user_id: (r.total, r.mean, r.n) for r in group_summary(df, ["user_id"], "amount").collect()}
    assert summary == {"u1": (820.0, 410.0, 2), "u2": (14000.0, 7000.0, 2), "u3": (50.0, 50.0, 1)}
    assert [(r.currency, r.n) for r in value_counts(df, "currency").collect()] == [("EUR", 3), ("USD", 2)]
    assert [r.tx_id for r in df.orderBy(F.col("amount").desc()).collect()] == ["t5", "t2", "t3", "t1", "t4"]


def test_summing_and_latest_version_tables(spark):
    views = spark.createDataFrame([(dt.date(2025, 1, 1), 1, 10), (dt.date(2025, 1, 1), 1, 5),
                                   (dt.date(2025, 1, 1), 2, 7), (dt.date(2025, 1, 1), 2, 3),
                                   (dt.date(2025, 1, 2), 3, 4), (dt.date(2025, 1, 2), 3, -4)],
                                  "event_date date, page_id bigint, views bigint")
    merged = {r.page_id: r.views for r in merge_summing(views, ["event_date", "page_id"]).collect()}
    assert merged == {1: 15, 2: 10}
    profiles = spark.createDataFrame(
        [(1, "Alice", "alice@old.com", 1, 1), (1, "Alice", "alice@new.com", 2, 2),
         (2, "Bob", "bob@mail.com", 1, 3), (2, "Bob", "bob@late.com", 0, 9),
         (3, "Cy", "a@x", 1, 5), (3, "Cy", "b@x", 1, 5)],
        "user_id bigint, name string, email string, version bigint, inserted_at int")
    order = [F.col("version"), F.col("inserted_at"), F.col("email"), F.col("name")]
    latest = {r.user_id: (r.email, r.version) for r in merge_latest(profiles, ["user_id"], order).collect()}
    assert latest == {1: ("alice@new.com", 2), 2: ("bob@mail.com", 1), 3: ("b@x", 1)}


def test_ship_speeds_and_mean_beside_each_report(spark):
    speeds = spark.createDataFrame([(1, 0.1), (1, 0.5), (2, 0.2), (2, 0.3)], "ship_id bigint, SOG double")
    means = {r.ship_id: round(r.m, 9) for r in speeds.groupBy("ship_id").agg(F.avg("SOG").alias("m")).collect()}
    assert means == {1: 0.3, 2: 0.25}
    beside = attach_group_aggregate(speeds, ["ship_id"], F.avg("SOG"), "avg_sog")
    assert beside.count() == 4
    assert sorted(r.SOG for r in speeds.where(F.col("SOG") < 0.3).collect()) == [0.1, 0.2]


def test_position_expiry(spark):
    rows = [(dt.datetime(2026, 1, 30, 10, 0), 101, 0.1), (dt.datetime(2026, 1, 30, 10, 3), 101, 0.0),
            (dt.datetime(2026, 1, 30, 10, 6), 101, 0.2), (dt.datetime(2026, 1, 30, 11, 0), 202, 12.3)]
    df = spark.createDataFrame(rows, "ts timestamp, ship_id bigint, sog double")
    kept = expire_rows(df, "ts", 30 * 86400, "2026-03-01 10:03:00")
    assert sorted(r.ts.strftime("%H:%M") for r in kept.collect()) == ["10:06", "11:00"]


def test_sum_to_and_failed_credits(spark):
    register_sum_to(spark)
    assert spark.sql("SELECT sum_to(4) AS s").first().s == 10
    courses = spark.createDataFrame([("c1", 0), ("c2", None), ("c3", 3)], "course_id string, credits int")
    broken = check_rows(courses, "courses", F.col("course_id"), [Rule("credits_positive", F.col("credits") > 0)])
    assert [(r.row_key, r.rule) for r in broken.collect()] == [("c1", "credits_positive")]


def test_grade_change_all_or_nothing(spark, tmp_path):
    grades = spark.createDataFrame([(1, Decimal("1.75")), (2, None)], "student_id bigint, grade decimal(4,2)")
    out, status = apply_all_or_nothing(spark, grades, {"grade": F.col("grade") + F.lit(Decimal("0.5"))},
                                       {"grade": (4, 2)}, str(tmp_path / "ok"))
    assert status == "committed"
    assert {r.student_id: r.grade for r in out.collect()} == {1: Decimal("2.25"), 2: None}
    overflow = grades.union(spark.createDataFrame([(3, Decimal("99.90"))], grades.schema))
    out, status = apply_all_or_nothing(spark, overflow, {"grade": F.col("grade") + F.lit(Decimal("0.5"))},
                                       {"grade": (4, 2)}, str(tmp_path / "bad"))
    assert status == "rolled_back" and not (tmp_path / "bad").exists()


def test_channel_messages(spark):
    rows = [(2 * i, "test-channel", f"Message {i}") for i in range(100)]
    rows += [(2 * i + 1, "test-channel:json", json.dumps({"speed": 12.5 + 0.5 * i})) for i in range(100)]
    df = spark.createDataFrame([(m, "message", c, d) for m, c, d in rows],
                               "msg_id bigint, kind string, channel string, data string")
    assert subscribe_channels(df, ["test-channel"]).count() == 100
    tagged = subscribe_patterns(df, ["test-channel*", "*:json"])
    assert tagged.where("pattern = '*:json'").count() == 100 and tagged.count() == 300
    speeds = df.where("channel = 'test-channel:json'").select(
        classify_payload(F.col("data")).alias("k"), json_field(F.col("data"), "speed", "number").alias("s"))
    got = speeds.agg(F.min("s"), F.max("s"), F.countDistinct("k")).first()
    assert (got[0], got[1], got[2]) == (12.5, 62.0, 1)
    assert glob_matches("test-channel*", "test-channel:json")


def test_objects_round_trip(spark, tmp_path):
    greeting = spark.createDataFrame([(1, "Hello, world")], "name bigint, data string")
    write_text_objects(greeting, "name", "data", str(tmp_path / "text"))
    assert read_text_objects(spark, str(tmp_path / "text"), "name").first().text == "Hello, world"
    ship = spark.createDataFrame([("Ship001", 18.5)], "name string, speed double")
    write_json(ship, str(tmp_path / "json"))
    assert scan_json(spark, str(tmp_path / "json"), schema=ship.schema).first().asDict() == {
        "name": "Ship001", "speed": 18.5}
    table = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "id int, value int")
    write_csv(table, str(tmp_path / "csv"))
    back = scan_csv(spark, str(tmp_path / "csv"))
    assert dict(back.dtypes) == {"id": "int", "value": "int"}
    assert sorted(tuple(r) for r in back.collect()) == [(1, 10), (2, 20), (3, 30)]


def test_copy_check_finds_a_missing_row(spark):
    employees = spark.createDataFrame(
        [(1, "Ann", "Ops", dt.datetime(2025, 1, 1)), (2, "Ben", "IT", dt.datetime(2025, 1, 2)),
         (3, "Cas", "IT", dt.datetime(2025, 1, 3))], "id int, name string, department string, created_at timestamp")
    added = employees.union(spark.createDataFrame([(4, "Dee", "HR", dt.datetime(2025, 1, 4))], employees.schema))
    same = reconcile_tables(added, added).first()
    assert (same.source_rows, same.copy_rows, same.missing, same.extra, same.same) == (4, 4, 0, 0, True)
    behind = reconcile_tables(added, employees).first()
    assert (behind.missing, behind.extra, behind.same) == (1, 0, False)
