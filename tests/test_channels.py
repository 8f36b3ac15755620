"""Channel routing jobs against DuckDB statements of the same results."""

import pytest

from tidepool.functions.glob import glob_matches
from tidepool.operators import channels as routing
from tidepool.plans import channels
from tests.oracle import assert_same, spark_rows

EXACT = [
    (channels.subscribe, channels.SUBSCRIBE_SQL),
    (channels.pattern_match, channels.PATTERN_MATCH_SQL),
    (channels.fan_out, channels.FAN_OUT_SQL),
    (channels.receiver_counts, channels.RECEIVER_COUNTS_SQL),
    (channels.payload_speeds, channels.PAYLOAD_SPEEDS_SQL),
    (channels.minute_counts, channels.MINUTE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_channels_match_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("pattern,name,fits", [
    ("*", "", True), ("*", "a:b.c", True), ("alerts.*", "alerts.engine", True),
    ("alerts.*", "alertsXengine", False), ("alerts.w?ather", "alerts.weather", True),
    ("alerts.w?ather", "alerts.wather", False), ("fleet:[ns]*:pos", "fleet:north:pos", True),
    ("fleet:[ns]*:pos", "fleet:east:pos", False), ("harbor-chat*", "harbor-chat:json", True),
    ("Harbor*", "harbor-chat", False), ("a[!b]c", "abc", False), ("a[!b]c", "axc", True),
    ("a.b", "a.b", True), ("a.b", "axb", False), ("x(y)+", "x(y)+", True),
])
def test_glob_rules(pattern, name, fits):
    assert glob_matches(pattern, name) is fits


def test_glob_rules_agree_in_spark(spark):
    from pyspark.sql import functions as F

    cases = [("fleet:[ns]*:pos", "fleet:south:pos"), ("alerts.w?ather", "alerts.wxather"),
             ("*", "harbor chat\nwith a break"), ("a.b", "axb"), ("a.b", "a.b")]
    df = spark.createDataFrame(cases, "pattern string, name string")
    got = df.select([routing.glob_match(F.lit(n), p).alias(f"c{i}")
                     for i, (p, n) in enumerate(cases)]).first()
    for i, (p, n) in enumerate(cases):
        assert got[i] is glob_matches(p, n)


def test_join_route_equals_inline_route(spark, small_dir, monkeypatch):
    from tidepool.sources.tables import load_table

    messages = load_table(spark, small_dir, "channel_messages")
    subs = load_table(spark, small_dir, "subscriptions")
    inline = sorted(spark_rows(routing.fan_out(messages, subs))[1])
    monkeypatch.setattr(routing, "MAX_INLINE_SUBSCRIPTIONS", 1)
    monkeypatch.setattr(routing, "collect_subscriptions",
                        lambda s, limit=1: None)
    joined = sorted(spark_rows(routing.fan_out(messages, subs))[1])
    assert inline == joined


def test_message_handler_runs_on_every_message(spark, small_dir):
    out = channels.message_handler(spark, small_dir)
    from tidepool.sources.tables import load_table
    expected = load_table(spark, small_dir, "channel_messages").where("kind = 'message'").count()
    assert out.count() == expected
    assert out.where("n_chars < 0 OR n_words < 0").count() == 0
