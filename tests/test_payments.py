"""Payment and telemetry jobs against DuckDB statements of the same results."""

import pytest

from tidepool.plans import payments, telemetry
from tests.oracle import assert_same, duckdb_rows, spark_rows

EXACT = [
    (payments.window_totals, payments.WINDOW_TOTALS_SQL, False),
    (payments.parse_rejects, payments.PARSE_REJECTS_SQL, False),
    (payments.stream_messages, payments.STREAM_MESSAGES_SQL, False),
    (payments.dedup_window_totals, payments.DEDUP_WINDOW_TOTALS_SQL, False),
    (payments.session_totals, payments.SESSION_TOTALS_SQL, False),
    (payments.sliding_currency_totals, payments.SLIDING_CURRENCY_TOTALS_SQL, False),
    (payments.large_amounts, payments.LARGE_AMOUNTS_SQL, False),
    (payments.user_summary, payments.USER_SUMMARY_SQL, False),
    (payments.currency_counts, payments.CURRENCY_COUNTS_SQL, True),
    (telemetry.table_ready_check, telemetry.TABLE_READY_SQL, False),
    (telemetry.topic_progress, telemetry.TOPIC_PROGRESS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", EXACT, ids=[j.__name__ for j, _, _ in EXACT])
def test_payments_match_sql(spark, data_dir, job, sql, ordered):
    assert_same(job(spark, data_dir), sql, data_dir, ordered=ordered)


def test_materialize_stores_each_valid_reading_once(spark, data_dir):
    df = telemetry.materialize(spark, data_dir)
    cols, rows = spark_rows(df.select("partition", "offset", "random_int"))
    _, expected = duckdb_rows(telemetry.VALID_PINGS_SQL + " SELECT partition, \"offset\", "
                              "CAST(json_extract_string(t, '$.random_int') AS SMALLINT) FROM o", data_dir)
    assert sorted(rows) == sorted(expected)
    assert df.where("ingest_time IS NULL").count() == 0
    assert dict(df.dtypes)["random_int"] == "smallint"


def test_topic_publish_round_trips_values(spark, data_dir):
    import json

    df = payments.topic_publish(spark, data_dir)
    assert df.where("key IS NOT NULL").count() == 0
    published = [json.loads(r.value) for r in df.collect()]
    assert all(set(p) == {"tx_id", "user_id", "amount", "currency", "ts"} for p in published)
    assert all(p["ts"].endswith("+00:00") and len(p["ts"]) == 32 for p in published)
    _, expected = duckdb_rows("SELECT count(*) FROM (" + payments.WINDOW_TOTALS_SQL.split("SELECT time_bucket")[0]
                              + "SELECT * FROM f WHERE event_time IS NOT NULL)", data_dir)
    assert len(published) == expected[0][0]


def test_batch_report_counts_every_row(spark, data_dir):
    report = payments.batch_report(spark, data_dir).collect()
    _, total = duckdb_rows("SELECT count(*) FROM topic_records WHERE topic = 'card-payments'", data_dir)
    assert sum(r.rows for r in report) == total[0][0]
    assert all(len(r.preview) <= 3 for r in report)
