"""Publish/subscribe routing over a table or stream of channel messages.

Subscriptions are either exact channel names or glob patterns. A subscription list is small
configuration, so it is collected (after a size check) and compiled into column expressions that
every message row evaluates on its own: routing a message costs no shuffle and no join, on a batch
or a stream. A list larger than ``MAX_INLINE_SUBSCRIPTIONS`` takes the join route instead:
exact names by an equi-join, patterns matched once per distinct channel and joined back on the
channel name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.glob import glob_to_regex

MAX_INLINE_SUBSCRIPTIONS = 2000

MATCH_TYPE = "array<struct<subscriber:string,via_kind:string,via:string>>"


def data_messages(messages: DataFrame) -> DataFrame:
    """Messages of kind 'message'; subscribe and unsubscribe notices are control traffic."""
    return messages.where(F.col("kind") == "message")


def subscribe_channels(messages: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Data messages published on one of ``channels`` (exact, case-sensitive names)."""
    return data_messages(messages).where(F.col("channel").isin(list(channels)))


def glob_match(channel: Column, pattern: str) -> Column:
    return channel.rlike(glob_to_regex(pattern))


def subscribe_patterns(messages: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """One row per data message and glob pattern its channel fits, tagged with the pattern."""
    channel = F.col("channel")
    fits = F.array(*[F.when(glob_match(channel, p), F.lit(p)) for p in patterns]) if patterns \
        else F.array().cast("array<string>")
    return (data_messages(messages)
            .withColumn("pattern", F.explode(F.filter(fits, lambda x: x.isNotNull()))))


def collect_subscriptions(subscriptions: DataFrame, limit: int = MAX_INLINE_SUBSCRIPTIONS
                          ) -> list[tuple[str, str, str]] | None:
    """The subscription rows ``(subscriber, kind, spec)`` if there are at most ``limit``, else None.

    Only ``limit + 1`` rows are ever fetched, so an unexpectedly large table is detected without
    pulling it to the driver.
    """
    rows = subscriptions.select("subscriber", "kind", "spec").limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return [(r.subscriber, r.kind, r.spec) for r in rows]


def _inline_matches(channel: Column, subs: list[tuple[str, str, str]]) -> Column:
    items = []
    for subscriber, kind, spec in subs:
        if kind == "channel":
            cond = channel == F.lit(spec)
        elif kind == "pattern":
            cond = glob_match(channel, spec)
        else:
            continue
        items.append(F.when(cond, F.struct(F.lit(subscriber).alias("subscriber"),
                                           F.lit(kind).alias("via_kind"), F.lit(spec).alias("via"))))
    if not items:
        return F.array().cast(MATCH_TYPE)
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def with_matches(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Data messages with ``matches``: an array of every subscription row that receives them."""
    data = data_messages(messages)
    subs = collect_subscriptions(subscriptions)
    if subs is not None:
        return data.withColumn("matches", _inline_matches(F.col("channel"), subs))
    return _joined_matches(data, subscriptions)


def _joined_matches(data: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Join route for large subscription tables (batch only)."""
    subs = subscriptions.select("subscriber", F.col("kind").alias("via_kind"), F.col("spec").alias("via"))
    channels = data.select("channel").distinct()
    exact = channels.join(subs.where(F.col("via_kind") == "channel"),
                          F.col("channel") == F.col("via"))
    patterns = subs.where(F.col("via_kind") == "pattern").withColumn("_re", F.udf(glob_to_regex, "string")("via"))
    by_pattern = channels.join(patterns, F.expr("channel RLIKE _re")).drop("_re")
    routes = (exact.unionByName(by_pattern).groupBy("channel")
              .agg(F.collect_list(F.struct("subscriber", "via_kind", "via")).alias("matches")))
    return (data.join(routes, "channel", "left")
            .withColumn("matches", F.coalesce(F.col("matches"), F.array().cast(MATCH_TYPE))))


def fan_out(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One delivery row per data message and matching subscription row."""
    matched = with_matches(messages, subscriptions)
    return matched.select("msg_id", F.explode("matches").alias("m"), "channel").select(
        "msg_id", "m.subscriber", "m.via_kind", "m.via", "channel")


def receiver_counts(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per data message: distinct receiving subscribers and deliveries (zeros kept)."""
    matched = with_matches(messages, subscriptions)
    return matched.select(
        "msg_id", "channel",
        F.size(F.array_distinct(F.transform("matches", lambda m: m["subscriber"]))).cast("long").alias("receivers"),
        F.size("matches").cast("long").alias("deliveries"))
