"""Channel jobs over ``channel_messages`` (everything seen on a publish/subscribe bus) and the
``subscriptions`` table (who listens to which channel name or glob pattern)."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.payload import classify_payload, json_field, trimmed
from tidepool.operators import channels as routing
from tidepool.operators.sequences import time_chunk
from tidepool.session import new_work_dir
from tidepool.sources.tables import load_table, stream_table
from tidepool.streaming.runner import MergedTable, drain, microbatch_reduce

MESSAGES = "channel_messages"
SUBSCRIPTIONS = "subscriptions"
DEFAULT_CHANNELS = ("harbor-chat", "harbor-chat:json")


def subscribe(spark: SparkSession, data_dir: str, channels: Sequence[str] = DEFAULT_CHANNELS,
              work_dir: str | None = None) -> DataFrame:
    """Data messages on the chosen channels, read as a stream and appended to a table.

    Unsubscribing from a channel is a restart of the job with a shorter list.
    """
    work = work_dir or new_work_dir(spark, "channel_subscribe")
    stream = routing.subscribe_channels(stream_table(spark, data_dir, MESSAGES), channels)
    drain(stream.select("msg_id", "published_at", "channel", "data").writeStream
          .format("parquet").option("path", f"{work}/messages"), f"{work}/checkpoints/subscribe")
    return spark.read.parquet(f"{work}/messages")


SUBSCRIBE_SQL = """
SELECT msg_id, published_at, channel, data FROM channel_messages
WHERE kind = 'message' AND channel IN ('harbor-chat', 'harbor-chat:json')
"""


def pattern_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data messages whose channel fits a subscribed glob pattern, one row per fitting pattern."""
    patterns = (load_table(spark, data_dir, SUBSCRIPTIONS).where(F.col("kind") == "pattern")
                .select(F.lit("").alias("subscriber"), "kind", "spec").distinct())
    matched = routing.with_matches(load_table(spark, data_dir, MESSAGES), patterns)
    return (matched.select("msg_id", F.explode("matches").alias("m"), "channel", "data")
            .select("msg_id", F.col("m.via").alias("pattern"), "channel", "data"))


PATTERN_MATCH_SQL = """
SELECT m.msg_id, s.spec AS pattern, m.channel, m.data
FROM channel_messages m JOIN (SELECT DISTINCT spec FROM subscriptions WHERE kind = 'pattern') s
  ON m.channel GLOB s.spec
WHERE m.kind = 'message'
"""


def fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """One delivery per data message and matching subscription row."""
    return routing.fan_out(load_table(spark, data_dir, MESSAGES),
                           load_table(spark, data_dir, SUBSCRIPTIONS))


_MATCHING_SUBSCRIPTION = """(s.kind = 'channel' AND s.spec = m.channel)
       OR (s.kind = 'pattern' AND m.channel GLOB s.spec)"""

FAN_OUT_SQL = f"""
SELECT m.msg_id, s.subscriber, s.kind AS via_kind, s.spec AS via, m.channel
FROM channel_messages m JOIN subscriptions s ON {_MATCHING_SUBSCRIPTION}
WHERE m.kind = 'message'
"""


def receiver_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per data message: how many subscribers receive it and how many deliveries that makes."""
    return routing.receiver_counts(load_table(spark, data_dir, MESSAGES),
                                   load_table(spark, data_dir, SUBSCRIPTIONS))


RECEIVER_COUNTS_SQL = f"""
SELECT m.msg_id, m.channel, count(DISTINCT s.subscriber) AS receivers, count(s.subscriber) AS deliveries
FROM channel_messages m LEFT JOIN subscriptions s ON {_MATCHING_SUBSCRIPTION}
WHERE m.kind = 'message'
GROUP BY m.msg_id, m.channel
"""


def payload_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each data message's payload kind ('json' or 'text'), and speed and vessel from JSON."""
    messages = routing.data_messages(load_table(spark, data_dir, MESSAGES))
    data = trimmed(F.col("data"))
    kind = classify_payload(data)
    is_json = kind == "json"
    return messages.select(
        "msg_id", "channel", kind.alias("payload_kind"),
        F.when(is_json, json_field(data, "speed", "number")).alias("speed"),
        F.when(is_json, json_field(data, "vessel", "string")).alias("vessel"))


PAYLOAD_SPEEDS_SQL = """
WITH m AS (SELECT msg_id, channel, trim(data) AS t FROM channel_messages WHERE kind = 'message'),
k AS (SELECT *, coalesce(json_valid(t), false)
                AND NOT regexp_matches(t, '(^|[^"A-Za-z0-9_])-?(NaN|Infinity)([^"A-Za-z0-9_]|$)') AS is_json
      FROM m),
o AS (SELECT *, CASE WHEN is_json THEN (CASE WHEN json_type(t) = 'OBJECT' THEN t END) END AS obj FROM k)
SELECT msg_id, channel, CASE WHEN is_json THEN 'json' ELSE 'text' END AS payload_kind,
       CASE WHEN json_type(obj, '$.speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
            THEN CAST(json_extract_string(obj, '$.speed') AS DOUBLE) END AS speed,
       CASE WHEN json_type(obj, '$.vessel') = 'VARCHAR' THEN json_extract_string(obj, '$.vessel') END AS vessel
FROM o
"""


def minute_counts(spark: SparkSession, data_dir: str, every: str = "1 minute",
                  work_dir: str | None = None) -> DataFrame:
    """Data messages and UTF-8 bytes per channel per minute, counted from the message stream.

    Each micro-batch is counted on its own, and a stored table adds the counts up. So the stream
    keeps no open windows, and a message counts however late it arrives.
    """
    work = work_dir or new_work_dir(spark, "channel_minute_counts")
    messages = routing.data_messages(stream_table(spark, data_dir, MESSAGES))
    window = F.window("published_at", every)
    single = messages.select(window["start"].alias("window_start"), window["end"].alias("window_end"), "channel",
                             F.lit(1).cast("long").alias("messages"), F.octet_length("data").cast("long").alias("bytes"))
    add_up = microbatch_reduce(["window_start", "window_end", "channel"],
                               [F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes")])
    table = MergedTable(f"{work}/counts", add_up(single).schema, add_up)
    drain(single.writeStream.foreachBatch(table.write), f"{work}/checkpoints/counts")
    table.fold(spark)
    return table.read(spark)


MINUTE_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, published_at) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, published_at) + INTERVAL 1 MINUTE AS window_end,
       channel, count(*) AS messages, CAST(sum(octet_length(encode(data))) AS BIGINT) AS bytes
FROM channel_messages WHERE kind = 'message' GROUP BY 1, 2, 3
"""


# --- user handlers ----------------------------------------------------------------------------

def map_messages(messages: DataFrame, handler: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: str) -> DataFrame:
    """Run a user's pandas handler over batches of messages on the executors.

    Each task hands Arrow batches of its partition to ``handler`` and streams the returned frames
    back; nothing is collected to the driver, and the same call works on a stream. The handler's
    module is shipped with the function itself, so executors need not have it installed.
    """
    ship_by_value(handler)

    def run(batches):
        for batch in batches:
            yield handler(batch)
    return messages.mapInPandas(run, schema)


def ship_by_value(fn: Callable) -> None:
    """Pickle ``fn``'s module by value, so Python workers can run it without importing it."""
    module = sys.modules.get(getattr(fn, "__module__", "") or "")
    if module is not None and module.__name__ not in ("__main__", "builtins"):
        cloudpickle.register_pickle_by_value(module)


MESSAGE_DIGEST_SCHEMA = "msg_id bigint, channel string, n_chars int, n_words int, shouted boolean"


def message_digest(batch: pd.DataFrame) -> pd.DataFrame:
    """An example handler: length, word count and whether the text is written in capitals."""
    text = batch["data"].fillna("")
    letters = text.str.replace(r"[^A-Za-z]", "", regex=True)
    return pd.DataFrame({
        "msg_id": batch["msg_id"],
        "channel": batch["channel"],
        "n_chars": text.str.len().astype("int32"),
        "n_words": text.str.split().str.len().fillna(0).astype("int32"),
        "shouted": (letters.str.len() > 0) & (letters == letters.str.upper()),
    })


def message_handler(spark: SparkSession, data_dir: str,
                    handler: Callable[[pd.DataFrame], pd.DataFrame] = message_digest,
                    schema: str = MESSAGE_DIGEST_SCHEMA) -> DataFrame:
    """The typed output of a user's handler over every data message."""
    messages = routing.data_messages(load_table(spark, data_dir, MESSAGES))
    return map_messages(messages.select("msg_id", "channel", "data"), handler, schema)


def listeners(spark: SparkSession, data_dir: str, chunk_seconds: int = 3600) -> DataFrame:
    """Each message with its channel's number of subscribers when it was published.

    The bus reports the number whenever somebody subscribes or leaves. A channel's rows are cut into hours;
    the last report of each hour is handed on to the later ones, so a busy channel is spread over many tasks.
    """
    rows = load_table(spark, data_dir, MESSAGES).where("channel IS NOT NULL AND published_at IS NOT NULL").select(
        "msg_id", "channel", "published_at", "kind", time_chunk("published_at", chunk_seconds).alias("chunk"),
        F.when(F.col("kind").isin("subscribe", "unsubscribe") & F.col("data").rlike(r"\A[0-9]{1,9}\z"),
               F.struct("published_at", "msg_id", F.col("data").try_cast("long").alias("listeners"))).alias("report"))
    rows = rows.where("kind = 'message' OR report IS NOT NULL")
    by_chunk = Window.partitionBy("channel").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("channel", "chunk").agg(F.max("report").alias("last")).select(
        "channel", "chunk", F.last("last", ignorenulls=True).over(by_chunk).alias("carried"))
    so_far = Window.partitionBy("channel", "chunk").orderBy("published_at", "msg_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    known = rows.join(carried, ["channel", "chunk"]).withColumn(
        "known", F.coalesce(F.last("report", ignorenulls=True).over(so_far), "carried"))
    found = known.where("kind = 'message'").select("msg_id", "channel", "published_at", "known.listeners",
                                                   F.col("known.published_at").alias("counted_at"))
    undated = load_table(spark, data_dir, MESSAGES).where(
        "kind = 'message' AND (channel IS NULL OR published_at IS NULL)").select(
        "msg_id", "channel", "published_at", F.lit(None).cast("long").alias("listeners"),
        F.lit(None).cast("timestamp").alias("counted_at"))
    return found.union(undated)


LISTENERS_SQL = """
SELECT m.msg_id, m.channel, m.published_at, CAST(c.data AS BIGINT) AS listeners, c.published_at AS counted_at
FROM channel_messages m LEFT JOIN LATERAL (
  SELECT data, published_at FROM channel_messages c
  WHERE c.channel = m.channel AND c.kind IN ('subscribe', 'unsubscribe') AND regexp_full_match(c.data, '[0-9]{1,9}')
    AND (c.published_at, c.msg_id) < (m.published_at, m.msg_id)
  ORDER BY published_at DESC, msg_id DESC LIMIT 1) c ON true
WHERE m.kind = 'message'
"""
