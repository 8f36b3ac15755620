"""Clicks before purchases and silent ships: streams in several batches, with a stop between them."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tests.oracle import duckdb_rows, spark_rows
from tests.test_streaming import stage_frame
from tidepool.plans import clicks
from tidepool.sources.tables import load_table
from tidepool.streaming.silence import active_spans


def in_turns(df, folder, name, job, parts=4):
    """Store ``df`` in order of ``ts`` as several files; run ``job`` after half of them and after all."""
    times = sorted(r[0] for r in df.where("ts IS NOT NULL").select("ts").collect())
    limits = [times[len(times) * k // parts] for k in range(1, parts)]
    part = F.coalesce(sum((F.col("ts") >= F.lit(limit)).cast("int") for limit in limits), F.lit(0))
    for k in range(parts):
        stage_frame(df.where(part == k).orderBy("ts"), str(folder / f"{name}.parquet"), f"part{k}", k)
        if k == parts // 2 - 1:
            job().collect()
    return job()


def test_purchases_meet_their_clicks_across_batches_and_a_stop(spark, odd_dir, tmp_path):
    events = load_table(spark, odd_dir, "events")
    work = str(tmp_path / "work")
    got = in_turns(events, tmp_path, "events", lambda: clicks.purchase_clicks(
        spark, str(tmp_path), work_dir=work, max_files_per_trigger=1))
    expected = duckdb_rows(clicks.PURCHASE_CLICKS_SQL, odd_dir)
    assert (got.columns, sorted(spark_rows(got)[1], key=str)) == (expected[0], sorted(expected[1], key=str))
    assert any(row[3] is None for row in expected[1]) and any(row[3] for row in expected[1])


def test_limits_of_the_time_before_a_purchase(spark, tmp_path):
    noon = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    rows = [(1, noon, 7, "purchase"), (2, noon, 7, "click"), (3, noon - dt.timedelta(hours=2), 7, "click"),
            (4, noon - dt.timedelta(hours=2, microseconds=1), 7, "click"), (5, noon + dt.timedelta(microseconds=1), 7, "click"),
            (6, noon, 8, "click"), (7, noon, 9, "purchase")]
    spark.createDataFrame(rows, "event_id long, ts timestamp, user_id long, event_type string").write.parquet(
        str(tmp_path / "events.parquet"))
    got = clicks.purchase_clicks(spark, str(tmp_path), span_hours=2).collect()
    assert sorted((r.purchase_id, r.click_id or 0) for r in got) == [(1, 2), (1, 3), (7, 0)]


def test_spans_are_the_same_in_parts():
    draw = np.random.default_rng(3)
    times = draw.integers(0, 5000, 400)
    whole = active_spans(times, 15)
    parts = None
    for part in np.array_split(draw.permutation(times), 7):
        parts = active_spans(part, 15, parts)
    # Parts may miss what joins two spans until the last one is read.
    assert parts == whole and all(b[0] - a[1] > 15 for a, b in zip(whole, whole[1:]))
    assert active_spans(np.array([], int), 15) == []
