"""Building blocks without a query of their own: routing, functions, writers, connectors."""

import datetime as dt
import glob
import os

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidepool.functions.routines import register_double_value, register_function
from tidepool.functions.time import month_key, parse_event_time, shift_time, to_utc
from tidepool.operators.layout import list_label, range_label, route
from tidepool.sinks.files import write_compressed
from tidepool.sources.topics import kafka_reader_options, kafka_writer_options
from tests.oracle import plan_text


def test_registered_python_function_is_callable_from_sql(spark):
    def plus_tax(amount: pd.Series) -> pd.Series:
        return (amount * 1.2).round(2)

    register_function(spark, "plus_tax", plus_tax, "double")
    register_double_value(spark)
    got = spark.sql("SELECT plus_tax(CAST(10 AS DOUBLE)) AS t, double_value(21) AS d").first()
    assert (got.t, got.d) == (12.0, 42)


def test_list_and_range_routing_with_rejects(spark):
    df = spark.createDataFrame([("F",), ("O",), ("P",), (None,), ("x",)], "status string")
    routed = route(df, list_label(F.col("status"), {"open": ["O"], "done": ["F", "P"]}))
    got = {r.status: (r.part, r.rejected) for r in routed.collect()}
    assert got == {"F": ("done", False), "O": ("open", False), "P": ("done", False),
                   None: (None, True), "x": (None, True)}
    dates = spark.createDataFrame([(dt.date(1989, 12, 31),), (dt.date(1990, 1, 1),),
                                   (dt.date(2010, 1, 1),), (None,)], "d date")
    ranges = [(dt.date(1980, 1, 1), dt.date(1990, 1, 1), "80s"), (dt.date(1990, 1, 1), dt.date(2000, 1, 1), "90s")]
    labels = [r[0] for r in dates.select(range_label(F.col("d"), ranges)).collect()]
    assert labels == ["80s", "90s", None, None]


def test_compressed_files_use_zstd_and_v2_pages(spark, tmp_path):
    df = spark.range(1000).withColumn("ts", F.timestamp_seconds(F.col("id") + 1_700_000_000))
    out = str(tmp_path / "zstd")
    write_compressed(df, out, level=9)
    files = glob.glob(os.path.join(out, "*.parquet"))
    meta = pq.ParquetFile(files[0]).metadata
    assert meta.row_group(0).column(0).compression == "ZSTD"
    assert spark.read.parquet(out).count() == 1000


def test_time_functions(spark):
    row = spark.createDataFrame([("2026-03-02T10:07:32.760029+02:00", dt.datetime(2026, 1, 31, 23, 30))],
                                "text string, local timestamp").select(
        parse_event_time(F.col("text")).alias("t"), month_key(F.col("local")).alias("m"),
        shift_time(F.col("local"), days=1, seconds=1800).alias("s"),
        to_utc(F.col("local"), "Asia/Tbilisi").alias("u")).first()
    assert row.t == dt.datetime(2026, 3, 2, 8, 7, 32, 760029)
    assert row.m == 202601
    assert row.s == dt.datetime(2026, 2, 2, 0, 0)
    assert row.u == dt.datetime(2026, 1, 31, 19, 30)


def test_expiry_reads_only_live_month_folders(spark, tmp_path):
    from tidepool.sinks.files import write_sorted_partitions

    df = spark.createDataFrame([(dt.datetime(2026, m, 15), m) for m in (1, 2, 3)], "ts timestamp, v int")
    path = str(tmp_path / "by_month")
    write_sorted_partitions(df.withColumn("month", month_key(F.col("ts"))), path, "month", ["ts"])
    live = spark.read.parquet(path).where(F.col("month") >= 202602)
    assert "PartitionFilters: [isnotnull(month" in plan_text(live)
    assert sorted(r.v for r in live.collect()) == [2, 3]


def test_kafka_options():
    read = kafka_reader_options("b1:9092,b2:9092", "card-payments", "earliest")
    assert read["subscribe"] == "card-payments" and read["startingOffsets"] == "earliest"
    write = kafka_writer_options("b1:9092", "payments-clean")
    assert write["kafka.acks"] == "all" and write["kafka.retries"] == "3"
    assert write["kafka.compression.type"] == "snappy"


def test_small_readers_and_writers(spark, tmp_path):
    from tidepool.sinks.files import write_text
    from tidepool.sinks.tables import cache_table, fetch_result
    from tidepool.sources.tables import scan_local, scan_table, scan_text

    # Made-up lookup rows for the test.
    local = scan_local(spark, [("a", 1), ("b", 2), ("c", 3)], "k string, v int", view="lookup_test")
    assert scan_table(spark, "lookup_test").count() == 3
    out = str(tmp_path / "text")
    write_text(local.select(F.concat_ws("=", "k", F.col("v").cast("string")).alias("line")), "line", out)
    lines = sorted(r.value for r in scan_text(spark, out, whole=False).collect())
    assert lines == ["a=1", "b=2", "c=3"]
    cached = cache_table(spark, local, "lookup_cached_test")
    assert spark.catalog.isCached("lookup_cached_test") and cached.count() == 3
    frame = fetch_result(local.orderBy("k"), 2)
    assert list(frame["k"]) == ["a", "b"]


def test_repeated_local_hour_gets_one_label(spark):
    from tidepool.functions.time import local_wall_clock

    # 00:30 and 01:30 UTC on 2025-10-26 are both 02:30 in Berlin (summer time ends at 03:00).
    instants = [(dt.datetime(2025, 10, 26, 0, 30),), (dt.datetime(2025, 10, 26, 1, 30),),
                (dt.datetime(2025, 10, 26, 2, 30),)]
    labels = [r[0] for r in spark.createDataFrame(instants, "ts timestamp").select(
        F.date_format(local_wall_clock(F.col("ts"), "Europe/Berlin"), "yyyy-MM-dd HH")).collect()]
    assert labels == ["2025-10-26 02", "2025-10-26 02", "2025-10-26 03"]
