"""Parsing of card-payment records, shared by the batch and the streaming jobs.

A record's value should be the UTF-8 text of a JSON object with ``tx_id, user_id, amount,
currency, ts``. The parser never fails on bad input: each record gets a ``reason`` that is NULL
when it parsed, or names the first problem, so that jobs can route rejects to their own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.payload import decode_payload, is_blank, is_json_object, is_utf8
from tidepool.functions.time import parse_event_time

PAYMENTS_TOPIC = "card-payments"

# Declared payload schema: user_id stays text (a JSON number 17 reads as '17').
PAYMENT_SCHEMA = "tx_id string, user_id string, amount double, currency string, ts string"

PARSED_COLUMNS = ["partition", "offset", "timestamp", "tx_id", "user_id", "amount", "currency",
                  "event_time", "reason", "raw"]


def parse_payments(records: DataFrame) -> DataFrame:
    """Typed payment rows with ``event_time`` (UTC), a rejection ``reason`` and the ``raw`` text.

    Reasons, first that applies: 'null_value', 'empty' (zero bytes or white space), 'not_json'
    (invalid UTF-8, not JSON, not an object, truncated), 'bad_time' (ts absent or not ISO-8601
    with an offset, or an impossible date).
    """
    # Text, check and fields are columns before they are used, so a record is decoded and parsed once, not once a field.
    value, raw, is_object, data = (F.col(c) for c in ("value", "raw", "is_object", "data"))
    texts = records.select("partition", "offset", "timestamp", decode_payload(value).alias("raw"),
                           F.coalesce(is_utf8(value), F.lit(False)).alias("is_text"))
    checked = texts.select("partition", "offset", "timestamp", "raw", F.from_json(raw, PAYMENT_SCHEMA).alias("data"),
                           (F.col("is_text") & is_json_object(raw)).alias("is_object"))
    event_time = parse_event_time(data["ts"])
    finite = F.when(F.abs(data["amount"]) < float("inf"), data["amount"])  # the text "NaN" is not a number
    reason = (F.when(raw.isNull(), F.lit("null_value"))
              .when(is_blank(raw), F.lit("empty"))
              .when(~is_object, F.lit("not_json"))
              .when(event_time.isNull(), F.lit("bad_time")))
    return checked.select(
        "partition", "offset", "timestamp",
        *[F.when(is_object, data[c]).alias(c) for c in ("tx_id", "user_id")],
        F.when(is_object, finite).alias("amount"), F.when(is_object, data["currency"]).alias("currency"),
        F.when(is_object, event_time).alias("event_time"),
        reason.alias("reason"), "raw")


def parsed_objects(parsed: DataFrame) -> DataFrame:
    """Records whose value is a JSON object; ``ts`` need not be valid."""
    return parsed.where(F.col("reason").isNull() | (F.col("reason") == "bad_time"))


def accepted(parsed: DataFrame) -> DataFrame:
    """Records that parsed with a valid event time."""
    return parsed.where(F.col("reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "raw")


def window_totals(payments: DataFrame, every: str = "1 minute", key: str = "user_id",
                  amount: str = "amount", delay: str | None = "2 minutes",
                  count_name: str | None = None) -> DataFrame:
    """Tumbling-window total per key (works on a batch or a stream).

    With ``delay`` the aggregation runs under a watermark of that length, which bounds the state
    a stream keeps; windows are aligned to the epoch (whole minutes for '1 minute').
    """
    source = payments.withWatermark("event_time", delay) if delay else payments
    aggs: list[Column] = [F.sum(amount).alias("total_amount")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    grouped = source.groupBy(F.window("event_time", every).alias("w"), F.col(key)).agg(*aggs)
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          key, *[c for c in grouped.columns if c not in ("w", key)])
