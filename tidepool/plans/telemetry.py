"""Telemetry from the ``vessel-pings`` topic, and consumer progress over all topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.payload import decode_payload, is_json_object, is_utf8, json_field
from tidepool.operators.changes import table_ready
from tidepool.session import new_work_dir
from tidepool.sources.tables import load_table
from tidepool.sources.topics import read_topic, topic_table_records
from tidepool.streaming.runner import BatchTable, drain, drain_all

PINGS_TOPIC = "vessel-pings"


def reading(value: Column) -> Column:
    """``random_int`` of a ping when it is a JSON integer from 0 to 255, else NULL."""
    text = decode_payload(value)
    number = json_field(text, "random_int", "integer")
    valid = F.coalesce(is_utf8(value), F.lit(False)) & is_json_object(text) & number.between(0, 255)
    return F.when(valid, number.cast("smallint"))


def materialize(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                source: str | None = None, table: str | None = None) -> DataFrame:
    """Keep a telemetry table filled from the pings topic, one row per valid reading.

    The stream appends valid readings, stamped with their ingest time (never earlier than the
    broker's append time), to Parquet files in the work folder (registered as the catalog table
    ``table`` when a name is given; an existing table of that name is appended to), and invalid
    records to a rejects folder. The file
    sink commits each micro-batch exactly once against the checkpoint, so a restart neither
    loses nor repeats records. ``source`` (a landing folder or ``kafka://...``) replaces the
    stored topic table as input; rerunning with the same ``work_dir`` resumes.
    """
    work = work_dir or new_work_dir(spark, "telemetry")
    records = (read_topic(spark, source, PINGS_TOPIC) if source
               else topic_table_records(spark, data_dir, PINGS_TOPIC, stream=True))
    parsed = records.select("partition", "offset", "timestamp", "value",
                            reading(F.col("value")).alias("random_int"))
    valid = parsed.where(F.col("random_int").isNotNull()).select(
        "partition", "offset", "random_int",
        F.greatest(F.current_timestamp(), F.col("timestamp")).alias("ingest_time"))
    invalid = parsed.where(F.col("random_int").isNull()).select(
        "partition", "offset", decode_payload(F.col("value")).alias("raw"))
    drain_all([(valid.writeStream.format("parquet").option("path", f"{work}/telemetry"),
                f"{work}/checkpoints/telemetry", table),
               (invalid.writeStream.format("parquet").option("path", f"{work}/rejects"),
                f"{work}/checkpoints/rejects")])
    return spark.table(table) if table else spark.read.parquet(f"{work}/telemetry")


def table_ready_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether any valid telemetry reading exists yet, and how many."""
    pings = topic_table_records(spark, data_dir, PINGS_TOPIC, stream=False)
    return table_ready(pings.where(reading(F.col("value")).isNotNull()))


VALID_PINGS_SQL = """
WITH p AS (SELECT partition, "offset", try(decode(value)) AS t FROM topic_records
           WHERE topic = 'vessel-pings' AND value IS NOT NULL),
o AS (SELECT * FROM p WHERE coalesce(CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT', false)
        AND json_type(t, '$.random_int') IN ('UBIGINT', 'BIGINT')
        AND CAST(json_extract_string(t, '$.random_int') AS BIGINT) BETWEEN 0 AND 255)
"""

TABLE_READY_SQL = VALID_PINGS_SQL + "SELECT count(*) > 0 AS ready, count(*) AS rows FROM o"


def topic_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records consumed, first and last offset and last timestamp per topic partition."""
    return load_table(spark, data_dir, "topic_records").groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"), F.max("timestamp").alias("last_timestamp"))


TOPIC_PROGRESS_SQL = """
SELECT topic, partition, count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, max(timestamp) AS last_timestamp
FROM topic_records GROUP BY topic, partition
"""


def minute_stats(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Readings per minute with their lowest, highest and mean value, printed as they change.

    Every batch prints the new values of the minutes it touched and stores them; the last values per
    minute are returned. There is no watermark, so late readings count; the state holds one row per minute.
    """
    work = work_dir or new_work_dir(spark, "telemetry_minutes")
    readings = topic_table_records(spark, data_dir, PINGS_TOPIC, stream=True).select(
        "timestamp", reading(F.col("value")).cast("int").alias("value")).where("value IS NOT NULL")
    minutes = readings.groupBy(F.window("timestamp", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"))
    minutes = minutes.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                             "readings", "min_value", "max_value", "mean_value")
    printed = BatchTable(f"{work}/minutes", minutes.schema)

    def show(batch: DataFrame, batch_id: int) -> None:
        printed.write(batch, batch_id)
        changed = printed.read(batch.sparkSession).where(F.col("batch") == batch_id).drop("batch")
        changed.orderBy("window_start").show(max(changed.count(), 1), truncate=False)

    drain(minutes.writeStream.outputMode("update").foreachBatch(show), f"{work}/checkpoint", spark=spark,
          no_data_batches=False)
    return printed.latest_per_key(spark, ["window_start"])


MINUTE_STATS_SQL = """
WITH p AS (SELECT timestamp, try(decode(value)) AS t FROM topic_records
           WHERE topic = 'vessel-pings' AND value IS NOT NULL),
o AS (SELECT timestamp, CAST(json_extract_string(t, '$.random_int') AS BIGINT) AS v FROM p
      WHERE coalesce(CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT', false)
        AND json_type(t, '$.random_int') IN ('UBIGINT', 'BIGINT'))
SELECT time_bucket(INTERVAL 1 MINUTE, timestamp) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, timestamp) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS readings, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM o WHERE v BETWEEN 0 AND 255 GROUP BY 1, 2
"""
