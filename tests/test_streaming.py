"""Streaming behaviour: lateness under the watermark, restarts, and batch-size independence.

Input files are staged one by one with increasing modification times, so that a file stream
with one file per trigger sees them as separate micro-batches in a known order.
"""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tidepool.plans import merged_tables, payments, telemetry
from tidepool.sources.tables import load_table
from tests.oracle import spark_rows

TOPIC_SCHEMA = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                          ("partition", pa.int32()), ("offset", pa.int64()),
                          ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])


def stage(folder, name, rows, schema, order):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    stamp = 1_700_000_000 + order * 10
    os.utime(path, (stamp, stamp))


def stage_frame(df, folder, name, order):
    """Write a Spark frame as one Parquet file, keeping timestamps as UTC instants."""
    table = pa.Table.from_pandas(df.toPandas(), preserve_index=False)
    columns = []
    for field, column in zip(table.schema, table.columns):
        if pa.types.is_timestamp(field.type):
            column = column.cast(pa.timestamp("us")).cast(pa.timestamp("us", tz="UTC"))
        columns.append(column)
    table = pa.Table.from_arrays(columns, names=table.column_names)
    stage(folder, name, table.to_pylist(), table.schema, order)


def payment_record(offset, event_time, amount, user="u1"):
    # A made-up payment for the test.
    value = json.dumps({"tx_id": f"t{offset}", "user_id": user, "amount": amount, "currency": "EUR",
                        "ts": event_time + "+00:00"}).encode()
    return {"key": None, "value": value, "topic": "card-payments", "partition": 0, "offset": offset,
            "timestamp": dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
            + dt.timedelta(minutes=offset), "timestampType": 0}


def test_late_payment_is_accepted_then_dropped(spark, small_dir, tmp_path):
    landing = str(tmp_path / "landing")
    events = [("2026-03-02T10:00:10", 1.0), ("2026-03-02T10:10:00", 2.0),
              ("2026-03-02T10:00:20", 4.0), ("2026-03-02T10:00:30", 8.0), ("2026-03-02T10:08:30", 16.0)]
    for i, (event_time, amount) in enumerate(events):
        stage(landing, f"batch{i}", [payment_record(i, event_time, amount)], TOPIC_SCHEMA, i)
    out = payments.window_totals(spark, small_dir, work_dir=str(tmp_path / "work"), source=landing,
                                 max_files_per_trigger=1)
    got = {r.window_start.strftime("%H:%M"): r.total_amount for r in out.collect()}
    assert got == {"10:00": 5.0, "10:08": 16.0, "10:10": 2.0}


def test_restart_neither_loses_nor_repeats(spark, small_dir, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    stage(landing, "a", [payment_record(i, "2026-03-02T10:00:00", 1.0) for i in range(3)], TOPIC_SCHEMA, 0)
    first = payments.stream_messages(spark, small_dir, work_dir=work, source=landing).count()
    stage(landing, "b", [payment_record(i, "2026-03-02T10:05:00", 1.0) for i in range(3, 5)], TOPIC_SCHEMA, 1)
    again = payments.stream_messages(spark, small_dir, work_dir=work, source=landing)
    assert first == 3
    assert sorted(r.offset for r in again.collect()) == [0, 1, 2, 3, 4]


def test_summed_stream_equals_batch_whatever_the_batches(spark, small_dir, tmp_path):
    deltas = load_table(spark, small_dir, "page_view_deltas")
    landing = str(tmp_path / "deltas")
    for i, piece in enumerate(deltas.randomSplit([0.2, 0.3, 0.5], seed=3)):
        stage_frame(piece, landing, f"p{i}", i)
    work = str(tmp_path / "work")
    streamed = merged_tables.page_views_stream_merge(spark, small_dir, work_dir=work, source=landing,
                                                     max_files_per_trigger=1)
    batch = merged_tables.page_views_merged(spark, small_dir)
    assert sorted(spark_rows(streamed)[1]) == sorted(spark_rows(batch)[1])
    # A second run with the same checkpoint applies nothing twice.
    rerun = merged_tables.page_views_stream_merge(spark, small_dir, work_dir=work, source=landing)
    assert sorted(spark_rows(rerun)[1]) == sorted(spark_rows(batch)[1])


def test_latest_profiles_stream_equals_batch(spark, small_dir, tmp_path):
    rows = load_table(spark, small_dir, "profile_versions")
    landing = str(tmp_path / "profiles")
    for i, piece in enumerate(rows.randomSplit([0.5, 0.5], seed=5)):
        stage_frame(piece, landing, f"p{i}", i)
    streamed = merged_tables.profiles_stream_latest(spark, small_dir, work_dir=str(tmp_path / "w"),
                                                    source=landing, max_files_per_trigger=1)
    batch = merged_tables.profiles_latest(spark, small_dir)
    assert sorted(spark_rows(streamed)[1]) == sorted(spark_rows(batch)[1])


def test_telemetry_resumes_without_repeats(spark, small_dir, tmp_path):
    landing, work = str(tmp_path / "pings"), str(tmp_path / "work")

    def ping(offset, value):
        # A made-up reading for the test.
        return {"key": None, "value": value, "topic": "vessel-pings", "partition": 1, "offset": offset,
                "timestamp": dt.datetime(2026, 3, 2, 6, 0, tzinfo=dt.timezone.utc), "timestampType": 0}

    stage(landing, "a", [ping(0, b'{"random_int": 7}'), ping(1, b'{"random_int": 300}')], TOPIC_SCHEMA, 0)
    telemetry.materialize(spark, small_dir, work_dir=work, source=landing)
    stage(landing, "b", [ping(2, b'{"random_int": "n/a"}'), ping(3, b'{"random_int": 255}')], TOPIC_SCHEMA, 1)
    out = telemetry.materialize(spark, small_dir, work_dir=work, source=landing)
    assert sorted((r.offset, r.random_int) for r in out.collect()) == [(0, 7), (3, 255)]


def test_batch_reporter_reports_empty_batches(spark):
    from tidepool.streaming.each_batch import BatchReporter

    lines = []
    reporter = BatchReporter(preview_rows=2, printer=lines.append)
    reporter(spark.createDataFrame([], "message string"), 0)
    reporter(spark.createDataFrame([("a",), ("b",), ("c",)], "message string"), 1)
    rows = reporter.as_frame(spark).orderBy("batch_id").collect()
    assert [(r.batch_id, r.rows, r.empty, len(r.preview)) for r in rows] == [(0, 0, True, 0), (1, 3, False, 2)]
    assert lines[0] == "batch 0: empty"


def test_telemetry_appends_to_a_named_table(spark, small_dir, tmp_path):
    out = telemetry.materialize(spark, small_dir, work_dir=str(tmp_path / "work"),
                                table="telemetry_readings_test")
    assert out.count() == spark.table("telemetry_readings_test").count() > 0


def test_totals_of_an_empty_or_all_rejected_topic(spark, small_dir, tmp_path):
    empty = str(tmp_path / "empty")
    os.makedirs(empty)
    out = payments.window_totals(spark, small_dir, work_dir=str(tmp_path / "w1"), source=empty)
    assert out.columns == ["window_start", "window_end", "user_id", "total_amount"]
    assert out.count() == 0
    bad = str(tmp_path / "bad")
    stage(bad, "only", [dict(payment_record(0, "2026-03-02T10:00:00", 1.0), value=None)], TOPIC_SCHEMA, 0)
    out = payments.window_totals(spark, small_dir, work_dir=str(tmp_path / "w2"), source=bad)
    assert out.count() == 0
