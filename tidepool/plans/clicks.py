"""Which clicks led to a purchase, matched while both arrive as streams from ``events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import new_work_dir
from tidepool.sources.tables import stream_table
from tidepool.streaming.runner import drain

EVENTS = "events"
COLUMNS = ["purchase_id", "user_id", "purchase_ts", "click_id", "click_ts"]


def _arriving(spark: SparkSession, data_dir: str, kind: str, source: str, max_files: int | None, lateness: str) -> DataFrame:
    """Events of one kind as ``<kind>_id, <kind>_user, <kind>_ts``, each once."""
    events = stream_table(spark, data_dir, source, max_files).where(
        (F.col("event_type") == kind) & F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    events = events.select(F.col("event_id").alias(f"{kind}_id"), F.col("user_id").alias(f"{kind}_user"),
                           F.col("ts").cast("timestamp").alias(f"{kind}_ts"))
    return events.withWatermark(f"{kind}_ts", lateness).dropDuplicates([f"{kind}_id", f"{kind}_user", f"{kind}_ts"])


def purchase_clicks(spark: SparkSession, data_dir: str, span_hours: int = 24, lateness: str = "1 minute",
                    work_dir: str | None = None, table: str = EVENTS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchases with the clicks of the same user in the ``span_hours`` before them; without any, with NULLs.

    Both streams wait for each other: a purchase is kept until no click can precede it any more, a click
    until no purchase can follow in time. Events may be ``lateness`` late. Purchases that still wait when the streams
    have caught up are read from the query's state, which stays as it is: with the same ``work_dir``, a later run
    takes up where this one ended.
    """
    work = work_dir or new_work_dir(spark, "purchase_clicks")
    purchases, clicks = (_arriving(spark, data_dir, kind, table, max_files_per_trigger, lateness)
                         for kind in ("purchase", "click"))
    in_time = F.expr(f"click_user = purchase_user AND click_ts <= purchase_ts "
                     f"AND click_ts >= purchase_ts - INTERVAL {int(span_hours)} HOURS")
    matched = purchases.join(clicks, in_time, "left_outer").select(
        "purchase_id", F.col("purchase_user").alias("user_id"), "purchase_ts", "click_id", "click_ts")
    checkpoint = f"{work}/checkpoint"
    drain(matched.writeStream.format("parquet").option("path", f"{work}/matches"), checkpoint, spark=spark)
    stored = spark.read.schema(matched.schema).parquet(f"{work}/matches")
    return stored.unionByName(_waiting(spark, checkpoint), allowMissingColumns=True).select(*COLUMNS)


def _waiting(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Purchases in the join's state that no click has matched so far."""
    state = spark.read.format("statestore").option("storeName", "left-keyWithIndexToValue").load(checkpoint)
    return state.where(~F.col("value.matched")).select(
        "value.purchase_id", F.col("value.purchase_user").alias("user_id"), "value.purchase_ts")


PURCHASE_CLICKS_SQL = """
WITH e AS (SELECT DISTINCT event_id, ts, user_id, event_type FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL)
SELECT p.event_id AS purchase_id, p.user_id, p.ts AS purchase_ts, c.event_id AS click_id, c.ts AS click_ts
FROM (SELECT * FROM e WHERE event_type = 'purchase') p LEFT JOIN (SELECT * FROM e WHERE event_type = 'click') c
  ON c.user_id = p.user_id AND c.ts BETWEEN p.ts - INTERVAL 24 HOURS AND p.ts
"""
