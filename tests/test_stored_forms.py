"""Tables stored as one file or as a folder of parts, and values that files and parsers tend to change.

All inputs are made up for these tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.oracle import spark_rows
from tidepool.functions.glob import glob_to_regex
from tidepool.functions.payload import classify_payload
from tidepool.plans import channels, merged_tables, payments, telemetry
from tidepool.plans.hierarchy import walk_hierarchy
from tidepool.sinks.files import write_csv
from tidepool.sources.tables import scan_csv
from tidepool.sources.topics import TOPIC_RECORD_SCHEMA
from tidepool.streaming.payments import parse_payments
from tidepool.streaming.runner import MergedTable

STREAMED = [payments.window_totals, payments.parse_rejects, payments.dedup_window_totals, payments.user_summary,
            channels.minute_counts, channels.subscribe, merged_tables.page_views_stream_merge,
            merged_tables.profiles_stream_latest, telemetry.table_ready_check]


@pytest.fixture(scope="module")
def folder_tables(spark, small_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("folders")
    for name in ("topic_records", "channel_messages", "page_view_deltas", "profile_versions"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("job", STREAMED, ids=lambda j: j.__name__)
def test_streams_read_folders_like_single_files(spark, small_dir, folder_tables, job):
    rows = lambda where: sorted(map(repr, spark_rows(job(spark, where))[1]))
    assert rows(small_dir) == rows(folder_tables) != []


JSON_CASES = {'{"a":1}': True, '\n{"a":1}\n': True, "\t5": True, '{"a":1,"a":2}': True, '"a"': True, " null ": True,
              '{"a":1} {"b":2}': False, '{"a":1} junk}': False, "[1] 2]": False, '"a" "b"': False, "1,2": False,
              "1],[2": False, "": False, "NaN": False, "1 x": False, "{": False, "plain": False}


def test_only_single_json_values_are_json(spark):
    rows = spark.createDataFrame([(t,) for t in JSON_CASES], "t string")
    got = {r.t: r.kind == "json" for r in rows.select("t", classify_payload(F.col("t")).alias("kind")).collect()}
    assert got == JSON_CASES


def payment(offset, value, received="2026-03-02 10:00:00"):
    at = dt.datetime.fromisoformat(received)
    return None, value.encode(), "card-payments", 0, offset, at, 0


def test_amounts_are_numbers_and_payments_are_single_objects(spark):
    body = '{"tx_id":"t","user_id":1,"amount":%s,"currency":"EUR","ts":"2026-03-02T10:00:00Z"}'
    values = [body % '"NaN"', body % "2.5", "\n" + body % "1" + "\n", body % "1" + body % "2"]
    records = spark.createDataFrame([payment(k, v) for k, v in enumerate(values)], TOPIC_RECORD_SCHEMA)
    got = {r.offset: (r.reason, r.amount) for r in parse_payments(records).collect()}
    assert got == {0: (None, None), 1: (None, 2.5), 2: (None, 1.0), 3: ("not_json", None)}


def test_payments_days_late_and_late_resends_count_once(spark, tmp_path):
    def record(offset, tx, ts, received):
        return payment(offset, json.dumps({"tx_id": tx, "user_id": 1, "amount": 1.0, "ts": ts}), received)

    batches = [[record(0, "a", "2026-03-05T10:00:00Z", "2026-03-05 10:00:00")],
               [record(1, "b", "2026-03-01T10:00:00Z", "2026-03-05 11:00:00"),
                record(2, "a", "2026-03-05T10:00:00Z", "2026-03-09 10:00:00")]]
    work = str(tmp_path / "work")
    for rows in batches:
        spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "topic_records.parquet"))
        got = payments.dedup_window_totals(spark, str(tmp_path), work_dir=work).collect()
    assert sorted((r.window_start.day, r.tx_count) for r in got) == [(1, 1), (5, 1)]


def test_messages_days_late_are_counted(spark, tmp_path):
    schema = "msg_id long, published_at timestamp, kind string, channel string, data string"
    for k, day in enumerate((9, 2, 9)):
        row = (k, dt.datetime(2026, 3, day, 10), "message", "c", "ü")
        spark.createDataFrame([row], schema).write.mode("append").parquet(str(tmp_path / "channel_messages.parquet"))
        got = channels.minute_counts(spark, str(tmp_path), work_dir=str(tmp_path / "work")).collect()
    assert sorted((r.window_start.day, r.messages, r.bytes) for r in got) == [(2, 1, 2), (9, 2, 4)]


def test_merged_table_stores_one_row_per_key(spark, tmp_path):
    add_up = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    for start in (0, 4):  # the second table object continues after a restart
        table = MergedTable(str(tmp_path / "t"), add_up(spark.createDataFrame([], "k long, n long")).schema, add_up, 3)
        for batch_id in range(start, start + 4):
            rows = spark.createDataFrame([(batch_id % 2, 1), (7, 1)], "k long, n long")
            table.write(rows, batch_id)
            table.write(rows, batch_id)  # a batch that is replayed replaces itself
    table.fold(spark)
    stored = spark.read.parquet(str(tmp_path / "t" / "merged-7"))
    assert sorted(map(tuple, stored.collect())) == [(0, 4), (1, 4), (7, 8)] == sorted(map(tuple, table.read(spark).collect()))


def test_csv_files_keep_every_text(spark, tmp_path):
    texts = ["", None, "a\nb", "a\r\nb", 'say "hi", you', "  padded ", ",", '"', "ü\\", "null"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k long, t string")
    write_csv(rows, str(tmp_path / "csv"))
    got = {r.k: r.t for r in scan_csv(spark, str(tmp_path / "csv"), schema=rows.schema).collect()}
    assert got == dict(enumerate(texts))


def test_glob_patterns_take_backslashes_literally_and_cover_the_name(spark):
    names = spark.createDataFrame([("ab",), ("ab\n",), ("a\\b",)], "name string")
    fits = lambda pattern: {r.name for r in names.where(F.col("name").rlike(glob_to_regex(pattern))).collect()}
    assert fits("ab") == {"ab"} and fits("a\\b") == {"a\\b"} and fits("a*") == {"ab", "ab\n", "a\\b"}


def test_walks_go_deeper_than_the_default_limit_and_leave_settings_alone(spark):
    name = "spark.sql.cteRecursionLevelLimit"
    before = spark.conf.get(name)
    depth = int(before) + 20
    edges = spark.createDataFrame([(k, k - 1 if k else None) for k in range(depth)], "node long, parent long")
    assert walk_hierarchy(spark, edges.coalesce(1)).agg(F.max("depth")).first()[0] == depth - 1
    assert spark.conf.get(name) == before
