"""Card-payment jobs over the ``card-payments`` topic.

The streaming jobs read the topic from its start, parse every record, send rejects to their own
output and keep their offsets and state in a checkpoint below the shared work folder. Each call
drains what the topic holds now and returns the stored result; rerunning a job with the same
checkpoint resumes after the last processed record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.payload import decode_payload, encode_json
from tidepool.operators.relational import group_summary, value_counts
from tidepool.operators.sequences import sessions
from tidepool.operators.timeseries import sliding_sums
from tidepool.session import new_work_dir, work_root
from tidepool.sources.topics import kafka_writer_options, read_topic, topic_table_records
from tidepool.streaming.payments import (PAYMENTS_TOPIC, accepted, parse_payments, parsed_objects,
                                         rejected, window_totals as windowed)
from tidepool.streaming.each_batch import BatchReporter
from tidepool.streaming.runner import BatchTable, drain, drain_all

PUBLISHED_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def _records(spark: SparkSession, data_dir: str, stream: bool, source: str | None = None,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """Payment records: from ``source`` (``kafka://...`` or a folder of topic-record files) when
    given, else from the ``topic_records`` table of ``data_dir``."""
    if source:
        return read_topic(spark, source, PAYMENTS_TOPIC, stream=stream,
                          max_files_per_trigger=max_files_per_trigger)
    return topic_table_records(spark, data_dir, PAYMENTS_TOPIC, stream=stream,
                               max_files_per_trigger=max_files_per_trigger)


def _payments(spark: SparkSession, data_dir: str, stream: bool = False, source: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    return parse_payments(_records(spark, data_dir, stream, source, max_files_per_trigger))


# --- streaming jobs ---------------------------------------------------------------------------

def window_totals(spark: SparkSession, data_dir: str, every: str = "1 minute",
                  delay: str = "2 minutes", work_dir: str | None = None, source: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-user 1-minute payment totals under a 2-minute watermark, as a stored table.

    One stream aggregates accepted records in update mode; every micro-batch's changed totals are
    stored under its batch id, and the table view keeps each key's newest total. A second stream
    writes the rejected records (with their reason) to a rejects folder.
    """
    work = work_dir or new_work_dir(spark, "payment_window_totals")
    parsed = _payments(spark, data_dir, True, source, max_files_per_trigger)
    stream = windowed(accepted(parsed), every=every, delay=delay)
    totals = BatchTable(f"{work}/totals", schema=stream.schema)
    drain_all([
        (stream.writeStream
         .outputMode("update").foreachBatch(totals.sink()), f"{work}/checkpoints/totals"),
        (rejected(parsed).writeStream.format("parquet").option("path", f"{work}/rejects"),
         f"{work}/checkpoints/rejects")], spark=spark, no_data_batches=False)
    return totals.latest_per_key(spark, ["window_start", "user_id"]).select(
        "window_start", "window_end", "user_id", "total_amount")


WINDOW_TOTALS_SQL = """
WITH p AS (
  SELECT try(decode(value)) AS t FROM topic_records WHERE topic = 'card-payments' AND value IS NOT NULL),
o AS (SELECT t FROM p WHERE coalesce(CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT', false)),
f AS (SELECT json_extract_string(t, '$.user_id') AS user_id,
             TRY_CAST(json_extract_string(t, '$.amount') AS DOUBLE) AS amount,
             CASE WHEN regexp_full_match(json_extract_string(t, '$.ts'),
                       '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})')
                  THEN TRY_CAST(json_extract_string(t, '$.ts') AS TIMESTAMPTZ) END AS event_time
      FROM o)
SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
       user_id, sum(amount) AS total_amount
FROM f WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
"""


def stream_messages(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                    source: str | None = None) -> DataFrame:
    """Each record's value as text, record by record, appended to a file sink."""
    work = work_dir or new_work_dir(spark, "payment_stream_messages")
    records = _records(spark, data_dir, True, source)
    messages = records.select("partition", "offset", "timestamp",
                              decode_payload(F.col("value")).alias("message"))
    drain(messages.writeStream.format("parquet").option("path", f"{work}/messages"),
          f"{work}/checkpoints/messages")
    return spark.read.parquet(f"{work}/messages")


STREAM_MESSAGES_SQL = """
SELECT partition, "offset", timestamp, decode(value, 'replace') AS message
FROM topic_records WHERE topic = 'card-payments'
"""


def batch_report(spark: SparkSession, data_dir: str, preview_rows: int = 3,
                 work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One report row per micro-batch: its id, row count and a short preview of its messages.

    The count runs on the executors; only ``preview_rows`` values per batch reach the driver.
    An empty batch reports 0 rows and an empty preview.
    """
    work = work_dir or new_work_dir(spark, "payment_batch_report")
    records = topic_table_records(spark, data_dir, PAYMENTS_TOPIC, stream=True,
                                  max_files_per_trigger=max_files_per_trigger)
    messages = records.select("partition", "offset", decode_payload(F.col("value")).alias("message"))
    reporter = BatchReporter(preview_rows, preview_column="message")
    drain(messages.writeStream.foreachBatch(reporter), f"{work}/checkpoints/report")
    return reporter.as_frame(spark)


def dedup_window_totals(spark: SparkSession, data_dir: str, every: str = "1 minute",
                        dedup_delay: str = "1 day", work_dir: str | None = None) -> DataFrame:
    """Per-user 1-minute totals where a resent transaction counts once.

    The stream drops repeated ``tx_id`` values that the topic received within ``dedup_delay``; its
    watermark follows the topic's own clock, so a payment that reports an old event time is kept. The
    kept records are appended to a table. Resends that came later still are removed when the totals are
    computed, where the first record of each ``tx_id`` counts. Records without a ``tx_id`` all count.
    """
    work = work_dir or new_work_dir(spark, "payment_dedup")
    parsed = accepted(_payments(spark, data_dir, stream=True)).drop("reason", "raw")
    with_id = (parsed.where(F.col("tx_id").isNotNull()).withWatermark("timestamp", dedup_delay)
               .dropDuplicatesWithinWatermark(["tx_id"]))
    without_id = parsed.where(F.col("tx_id").isNull())
    drain(with_id.unionByName(without_id).writeStream.format("parquet")
          .option("path", f"{work}/payments"), f"{work}/checkpoints/dedup", spark=spark)
    kept = spark.read.parquet(f"{work}/payments")
    values = F.struct("user_id", "amount", "event_time")
    once = kept.where("tx_id IS NOT NULL").groupBy("tx_id").agg(
        F.min_by(values, F.struct("partition", "offset")).alias("first")).select("first.*")
    kept = once.unionByName(kept.where("tx_id IS NULL").select("user_id", "amount", "event_time"))
    return windowed(kept, every=every, delay=None, count_name="tx_count")


DEDUP_WINDOW_TOTALS_SQL = """
WITH p AS (
  SELECT partition, "offset", try(decode(value)) AS t FROM topic_records
  WHERE topic = 'card-payments' AND value IS NOT NULL),
o AS (SELECT * FROM p WHERE coalesce(CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT', false)),
f AS (SELECT partition, "offset", json_extract_string(t, '$.tx_id') AS tx_id,
             json_extract_string(t, '$.user_id') AS user_id,
             TRY_CAST(json_extract_string(t, '$.amount') AS DOUBLE) AS amount,
             CASE WHEN regexp_full_match(json_extract_string(t, '$.ts'),
                       '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})')
                  THEN TRY_CAST(json_extract_string(t, '$.ts') AS TIMESTAMPTZ) END AS event_time
      FROM o),
k AS (SELECT * FROM f WHERE event_time IS NOT NULL
      QUALIFY tx_id IS NULL OR row_number() OVER (PARTITION BY tx_id ORDER BY partition, "offset") = 1)
SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
       user_id, sum(amount) AS total_amount, count(*) AS tx_count
FROM k GROUP BY 1, 2, 3
"""


def topic_publish(spark: SparkSession, data_dir: str, sink: str | None = None,
                  topic: str = "payments-clean", work_dir: str | None = None) -> DataFrame:
    """Publish parsed payments as keyless JSON records to an output topic; returns what was written.

    ``sink`` ``kafka://host:port`` writes to Kafka with all-replica acknowledgement, three
    retries and snappy compression. Without it the records go to a folder of topic records
    (snappy-compressed Parquet), which is read back.
    """
    work = work_dir or new_work_dir(spark, "payment_publish")
    parsed = accepted(_payments(spark, data_dir, stream=True))
    ts_text = F.date_format("event_time", PUBLISHED_TS_FORMAT).alias("ts")
    out = parsed.select(F.lit(None).cast("binary").alias("key"),
                        encode_json([F.col("tx_id"), F.col("user_id"), F.col("amount"),
                                     F.col("currency"), ts_text]).alias("value"))
    checkpoint = f"{work}/checkpoints/publish"
    if sink and sink.startswith("kafka://"):
        opts = kafka_writer_options(sink[len("kafka://"):], topic)
        drain(out.writeStream.format("kafka").options(**opts), checkpoint)
        return (spark.read.format("kafka").option("kafka.bootstrap.servers", opts["kafka.bootstrap.servers"])
                .option("subscribe", topic).option("startingOffsets", "earliest").load()
                .select("key", F.col("value").cast("string").alias("value")))
    drain(out.withColumn("topic", F.lit(topic)).writeStream.format("parquet")
          .option("compression", "snappy").option("path", f"{work}/topic"), checkpoint)
    return spark.read.parquet(f"{work}/topic").select("key", "value")


# --- batch jobs -------------------------------------------------------------------------------

def parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be parsed, with the first reason, as the stream's rejects output."""
    return rejected(_payments(spark, data_dir))


PARSE_REJECTS_SQL = """
WITH p AS (SELECT partition, "offset", value, try(decode(value)) AS t, decode(value, 'replace') AS raw
           FROM topic_records WHERE topic = 'card-payments'),
j AS (SELECT *, CASE WHEN coalesce(CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT', false) THEN t END AS obj
      FROM p),
c AS (SELECT partition, "offset", raw,
        CASE WHEN value IS NULL THEN 'null_value'
             WHEN regexp_replace(raw, '\\s', '', 'g') = '' THEN 'empty'
             WHEN obj IS NULL THEN 'not_json'
             WHEN NOT coalesce(regexp_full_match(json_extract_string(obj, '$.ts'),
                       '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})')
                       AND TRY_CAST(json_extract_string(obj, '$.ts') AS TIMESTAMPTZ) IS NOT NULL, false)
             THEN 'bad_time' END AS reason
      FROM j)
SELECT partition, "offset", reason, raw FROM c WHERE reason IS NOT NULL
"""


def session_totals(spark: SparkSession, data_dir: str, gap_seconds: int = 300) -> DataFrame:
    """Per-user sessions that close after 5 minutes without a payment, with their totals.

    Sessions are numbered by the chunked sequence operator, so the heaviest payer is split over
    many tasks; the totals are then a plain aggregation per (user, session). The parsed payments
    (five narrow columns) are checkpointed once to the shared checkpoint folder, because the
    chunk sizing and the numbering read them more than once.
    """
    work_root(spark)
    payments = accepted(_payments(spark, data_dir)).select(
        "partition", "offset", "user_id", "amount", "event_time").checkpoint()
    numbered = sessions(payments, ["user_id"], "event_time", gap_seconds,
                        tie_break=["partition", "offset"])
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap_seconds))
    return (numbered.groupBy("user_id", "session_no")
            .agg(F.min("event_time").alias("session_start"),
                 (F.max("event_time") + gap).alias("session_end"),
                 F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("total_amount"))
            .drop("session_no"))


SESSION_TOTALS_SQL = """
WITH p AS (
  SELECT partition, "offset", try(decode(value)) AS t FROM topic_records
  WHERE topic = 'card-payments' AND value IS NOT NULL),
o AS (SELECT * FROM p WHERE coalesce(CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT', false)),
f AS (SELECT partition, "offset", json_extract_string(t, '$.user_id') AS user_id,
             TRY_CAST(json_extract_string(t, '$.amount') AS DOUBLE) AS amount,
             CASE WHEN regexp_full_match(json_extract_string(t, '$.ts'),
                       '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})')
                  THEN TRY_CAST(json_extract_string(t, '$.ts') AS TIMESTAMPTZ) END AS event_time
      FROM o),
g AS (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, partition, "offset") AS prev
      FROM f WHERE event_time IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev >= INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY event_time, partition, "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
      FROM g)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 5 MINUTE AS session_end,
       count(*) AS tx_count, sum(amount) AS total_amount
FROM s GROUP BY user_id, session_no
"""


def sliding_currency_totals(spark: SparkSession, data_dir: str, length_s: int = 300,
                            slide_s: int = 60) -> DataFrame:
    """Totals per currency over 5-minute windows that start at every minute.

    Payments are summed per minute and currency first; each minute then feeds the five windows
    that contain it.
    """
    payments = accepted(_payments(spark, data_dir))
    return sliding_sums(payments, "event_time", ["currency"], length_s, slide_s, "tx_count",
                        {"total_amount": "amount"})


SLIDING_CURRENCY_TOTALS_SQL = """
WITH p AS (
  SELECT try(decode(value)) AS t FROM topic_records WHERE topic = 'card-payments' AND value IS NOT NULL),
o AS (SELECT t FROM p WHERE coalesce(CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT', false)),
f AS (SELECT json_extract_string(t, '$.currency') AS currency,
             TRY_CAST(json_extract_string(t, '$.amount') AS DOUBLE) AS amount,
             CASE WHEN regexp_full_match(json_extract_string(t, '$.ts'),
                       '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})')
                  THEN TRY_CAST(json_extract_string(t, '$.ts') AS TIMESTAMPTZ) END AS event_time
      FROM o),
w AS (SELECT f.*, time_bucket(INTERVAL 1 MINUTE, event_time) - (k * INTERVAL 1 MINUTE) AS window_start
      FROM f, range(5) r(k) WHERE event_time IS NOT NULL)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, currency,
       count(*) AS tx_count, sum(amount) AS total_amount
FROM w GROUP BY 1, 2, 3
"""


def large_amounts(spark: SparkSession, data_dir: str, threshold: float = 500.0) -> DataFrame:
    """Parsed payments whose amount is strictly greater than ``threshold`` (NULL never passes)."""
    return (parsed_objects(_payments(spark, data_dir)).where(F.col("amount") > threshold)
            .select("partition", "offset", "tx_id", "user_id", "amount", "currency"))


def _object_fields_sql(columns: str) -> str:
    return f"""
WITH p AS (SELECT partition, "offset", try(decode(value)) AS t FROM topic_records
           WHERE topic = 'card-payments' AND value IS NOT NULL),
o AS (SELECT * FROM p WHERE coalesce(CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT', false))
SELECT {columns} FROM o"""


LARGE_AMOUNTS_SQL = """
SELECT * FROM (""" + _object_fields_sql(
    "partition, \"offset\", json_extract_string(t, '$.tx_id') AS tx_id, "
    "json_extract_string(t, '$.user_id') AS user_id, "
    "TRY_CAST(json_extract_string(t, '$.amount') AS DOUBLE) AS amount, "
    "json_extract_string(t, '$.currency') AS currency") + """) WHERE amount > 500
"""


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, mean and count of payment amounts per user in one pass (NULL user is a group)."""
    return group_summary(parsed_objects(_payments(spark, data_dir)), ["user_id"], "amount")


USER_SUMMARY_SQL = """
SELECT user_id, sum(amount) AS total, avg(amount) AS mean, count(*) AS n FROM (""" + _object_fields_sql(
    "json_extract_string(t, '$.user_id') AS user_id, "
    "TRY_CAST(json_extract_string(t, '$.amount') AS DOUBLE) AS amount") + """) GROUP BY user_id
"""


def currency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per non-null currency as sent, largest first, ties by currency."""
    return value_counts(parsed_objects(_payments(spark, data_dir)), "currency")


CURRENCY_COUNTS_SQL = """
SELECT currency, count(*) AS n FROM (""" + _object_fields_sql(
    "json_extract_string(t, '$.currency') AS currency") + """)
WHERE currency IS NOT NULL GROUP BY currency ORDER BY n DESC, currency
"""


def velocity_alerts(spark: SparkSession, data_dir: str, span_seconds: int = 600, max_payments: int = 3) -> DataFrame:
    """Payments made when their user had paid more than ``max_payments`` times in the last ten minutes.

    Time is cut into slices as long as the look-back. Each payment is judged in its own slice, where those of
    the slice before are at hand too, so a user with very many payments is spread over many tasks.
    """
    # A number of its own keeps each payment without tx_id, so every record is parsed once and goes through one aggregation.
    columns = ["partition", "offset", "tx_id", "user_id", "event_time", "amount"]
    parsed = accepted(_payments(spark, data_dir).withColumn("row", F.monotonically_increasing_id()))
    once = parsed.groupBy("tx_id", F.when(F.col("tx_id").isNull(), F.col("row")).alias("row")).agg(
        F.min_by(F.struct(*columns), F.struct("partition", "offset")).alias("first")).select("first.*")
    span = span_seconds * 1_000_000
    counted = once.where("user_id IS NOT NULL").withColumn("at", F.unix_micros("event_time"))
    own = F.floor(F.col("at") / F.lit(span))
    sliced = counted.withColumn("own", own).withColumn("slice", F.explode(F.array("own", F.col("own") + 1)))
    recent = Window.partitionBy("user_id", "slice").orderBy("at").rangeBetween(1 - span, 0)
    judged = sliced.withColumns({"recent_payments": F.count(F.lit(1)).over(recent),
                                 "recent_amount": F.sum("amount").over(recent)})
    return judged.where((F.col("slice") == F.col("own")) & (F.col("recent_payments") > max_payments)).select(
        "partition", "offset", "tx_id", "user_id", "event_time", "recent_payments", "recent_amount")


VELOCITY_ALERTS_SQL = """
WITH p AS (
  SELECT partition, "offset", try(decode(value)) AS t FROM topic_records
  WHERE topic = 'card-payments' AND value IS NOT NULL),
o AS (SELECT * FROM p WHERE coalesce(CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT', false)),
f AS (SELECT partition, "offset", json_extract_string(t, '$.tx_id') AS tx_id,
             json_extract_string(t, '$.user_id') AS user_id,
             TRY_CAST(json_extract_string(t, '$.amount') AS DOUBLE) AS amount,
             CASE WHEN regexp_full_match(json_extract_string(t, '$.ts'),
                       '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})')
                  THEN TRY_CAST(json_extract_string(t, '$.ts') AS TIMESTAMPTZ) END AS event_time
      FROM o),
k AS (SELECT * FROM f WHERE event_time IS NOT NULL
      QUALIFY tx_id IS NULL OR row_number() OVER (PARTITION BY tx_id ORDER BY partition, "offset") = 1)
SELECT a.partition, a."offset", a.tx_id, a.user_id, a.event_time, count(*) AS recent_payments,
       sum(b.amount) AS recent_amount
FROM k a JOIN k b ON a.user_id = b.user_id AND b.event_time <= a.event_time
                 AND b.event_time > a.event_time - INTERVAL 10 MINUTE
GROUP BY ALL HAVING count(*) > 3
"""
