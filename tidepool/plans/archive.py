"""An archive of all message topics in the object store, from which any job can replay them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import ts_literal
from tidepool.session import new_work_dir, use_utc
from tidepool.sources.topics import TOPIC_RECORD_SCHEMA, read_topic, topic_table_records
from tidepool.streaming.runner import drain


def archive_topics(records: DataFrame, work_dir: str) -> None:
    """Append the records that have arrived since the last run with the same ``work_dir``.

    There is one folder per topic and UTC date. Keys and values are stored as they are. Files count only once their
    batch is committed, so each record is archived once, also if a run is stopped halfway.
    """
    dated = records.withColumn("archive_date", F.to_date("timestamp"))
    drain(dated.writeStream.format("parquet").option("path", f"{work_dir}/archive").partitionBy("topic", "archive_date"),
          f"{work_dir}/checkpoint")


def replay(spark: SparkSession, work_dir: str, topic: str | None = None,
           from_time: str | dt.datetime | None = None) -> DataFrame:
    """Archived records of one topic or all, from an instant on; only folders that can hold them are read."""
    use_utc(spark)
    columns = [*[c.split()[0] for c in TOPIC_RECORD_SCHEMA.split(", ")], "archive_date"]
    rows = spark.read.schema(f"{TOPIC_RECORD_SCHEMA}, archive_date date").parquet(f"{work_dir}/archive").select(*columns)
    if topic is not None:
        rows = rows.where(F.col("topic") == topic)
    if from_time is not None:
        start = ts_literal(from_time)
        rows = rows.where((F.col("archive_date") >= F.to_date(start)) & (F.col("timestamp") >= start))
    return rows


def topic_archive(spark: SparkSession, data_dir: str, replay_topic: str | None = None,
                  from_time: str | dt.datetime | None = None, work_dir: str | None = None,
                  source: str | None = None) -> DataFrame:
    """Archive every record of all topics and read the archive back, or the part of it that is asked for.

    ``source`` (a landing folder or ``kafka://...``) replaces the stored topic table as input.
    """
    work = work_dir or new_work_dir(spark, "topic_archive")
    archive_topics(read_topic(spark, source) if source else topic_table_records(spark, data_dir), work)
    return replay(spark, work, replay_topic, from_time)


TOPIC_ARCHIVE_SQL = """
SELECT key, value, topic, partition, "offset", timestamp, timestampType,
       CAST(timezone('UTC', timestamp) AS DATE) AS archive_date
FROM topic_records
"""
