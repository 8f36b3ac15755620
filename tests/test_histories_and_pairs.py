"""Histories, look-backs, cohorts and baskets against DuckDB statements of the same results."""

import json

import numpy as np
import pandas as pd
import pytest

from tidepool.plans import  payments
from tests.test_streaming import TOPIC_SCHEMA, payment_record, stage


def test_velocity_alerts_parse_each_payment_once(spark, tmp_path):
    # Made-up payments: three without a number, one of them stored twice, a resend, one of nobody, and broken text.
    records = [payment_record(k, f"2026-03-02T10:0{k}:00", 1.5) for k in range(7)]
    for k, change in [(0, {"tx_id": None}), (1, {"tx_id": None}), (2, {"tx_id": None}), (4, {"tx_id": "t3"}), (5, {"user_id": None})]:
        records[k]["value"] = json.dumps(json.loads(records[k]["value"]) | change).encode()
    records[6]["value"] = records[6]["value"][:-1]
    stage(str(tmp_path), "topic_records", [*records, records[2]], TOPIC_SCHEMA, 0)
    alerts = payments.velocity_alerts(spark, str(tmp_path))
    assert sorted((r.offset, r.recent_payments, r.recent_amount) for r in alerts.collect()) == [
        (2, 4, 6.0), (2, 4, 6.0), (3, 5, 7.5)]
    assert alerts._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
