"""Parsing of payment records and strict JSON classification on hand-made dirty input.

All records below are made up for the test, including the deliberately broken ones.
"""

import pytest
from pyspark.sql import functions as F

from tidepool.functions.payload import classify_payload
from tidepool.streaming.payments import parse_payments

GOOD = b'{"tx_id": "a", "user_id": 17, "amount": 12.5, "currency": "EUR", "ts": "2026-03-02T06:00:40.866209+00:00"}'

CASES = [
    (GOOD, None, "17", "2026-03-02 06:00:40.866209"),
    (b'{"tx_id": "b", "user_id": "17", "ts": "2026-03-02T08:00:00+02:00"}', None, "17", "2026-03-02 06:00:00"),
    (b'{"tx_id": "c", "ts": "2026-03-02T06:00:00Z", "note": "x"}', None, None, "2026-03-02 06:00:00"),
    (None, "null_value", None, None),
    (b"", "empty", None, None),
    (b"  \n\t ", "empty", None, None),
    (b'{"tx_id": "d", "user_id": 4089, "amoun', "not_json", None, None),
    (b'[{"tx_id": "e"}]', "not_json", None, None),
    (b'"just text"', "not_json", None, None),
    (b'{"tx_id": "f", "ts": "2026-03-02T06:00:00+00:00"} trailing', "not_json", None, None),
    (b'{"tx_id": "g", "ts": "\xff\xfe"}', "not_json", None, None),
    (b'{"tx_id": "h", "user_id": 1}', "bad_time", "1", None),
    (b'{"tx_id": "i", "ts": null}', "bad_time", None, None),
    (b'{"tx_id": "j", "ts": "soon"}', "bad_time", None, None),
    (b'{"tx_id": "k", "ts": "2026-02-30T06:00:00+00:00"}', "bad_time", None, None),
    (b'{"tx_id": "l", "ts": "2026-03-02T06:00:00"}', "bad_time", None, None),
    (b'{"tx_id": "m", "ts": "2026-03-02 06:00:00+00:00"}', "bad_time", None, None),
]


def test_payment_reasons_and_fields(spark):
    rows = [(value, "card-payments", 0, i) for i, (value, *_rest) in enumerate(CASES)]
    records = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint") \
        .withColumn("timestamp", F.current_timestamp())
    parsed = {r.offset: r for r in parse_payments(records).collect()}
    for i, (_value, reason, user, event_time) in enumerate(CASES):
        row = parsed[i]
        assert row.reason == reason, (i, row.reason)
        if reason in (None, "bad_time"):
            assert row.user_id == user
        if event_time:
            assert str(row.event_time) == event_time, (i, row.event_time)
    assert parsed[0].amount == 12.5 and parsed[2].amount is None
    assert parsed[3].raw is None and "�" in parsed[10].raw


@pytest.mark.parametrize("text,kind", [
    ('{"speed": 1.5}', "json"), ("  {}  ", "json"), ("[1, 2]", "json"), ('"text"', "json"),
    ("true", "json"), ("null", "json"), ("-0.5e3", "json"), ("42", "json"),
    ("1 x", "text"), ("NaN", "text"), ('{"speed": NaN}', "text"), ('{"a": 1} x', "text"),
    ("01", "text"), ("note 3: harbor", "text"), ("", "text"), ('{"a": ', "text"), ("Infinity", "text"),
])
def test_strict_json_classification(spark, text, kind):
    got = spark.createDataFrame([(text,)], "data string").select(classify_payload(F.col("data"))).first()[0]
    assert got == kind
