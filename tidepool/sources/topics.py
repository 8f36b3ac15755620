"""Topic sources: a Kafka topic, or folders of topic records with the same columns.

Both give a DataFrame with the columns a topic reader returns: ``key, value, topic, partition,
offset, timestamp, timestampType``. Operators downstream do not know which one they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import use_utc
from tidepool.sources.tables import stream_path, table_path

TOPIC_RECORD_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                       "timestamp timestamp, timestampType int")

KAFKA_PREFIX = "kafka://"


def kafka_reader_options(bootstrap: str, topic: str | None = None, starting: str = "latest",
                         max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options of the Kafka source: subscribe to ``topic``, or to all, from its ``earliest`` or ``latest``."""
    wanted = {"subscribePattern": ".*"} if topic is None else {"subscribe": topic}
    opts = {"kafka.bootstrap.servers": bootstrap, **wanted,
            "startingOffsets": starting, "failOnDataLoss": "true"}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_writer_options(bootstrap: str, topic: str) -> dict[str, str]:
    """Producer options: all replicas acknowledge, three retries, snappy-compressed batches."""
    return {"kafka.bootstrap.servers": bootstrap, "topic": topic, "kafka.acks": "all",
            "kafka.retries": "3", "kafka.compression.type": "snappy"}


def read_topic(spark: SparkSession, source: str, topic: str | None = None, starting: str = "earliest",
               stream: bool = True,
               max_files_per_trigger: int | None = None,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Records of ``topic``, or of all topics, as a stream (or a batch when ``stream`` is false).

    ``source`` is ``kafka://host:port[,host:port]`` for a Kafka cluster, or a folder of Parquet
    files holding topic records. A file stream starts at the first
    file its checkpoint has not seen, which on a fresh checkpoint is the earliest record.
    """
    use_utc(spark)
    if source.startswith(KAFKA_PREFIX):
        opts = kafka_reader_options(source[len(KAFKA_PREFIX):], topic, starting,
                                    max_offsets_per_trigger if stream else None)
        reader = spark.readStream if stream else spark.read
        return reader.format("kafka").options(**opts).load()
    if stream:
        reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = spark.read
    records = reader.parquet(source)
    return records if topic is None else records.where(F.col("topic") == topic)


def topic_table_records(spark: SparkSession, data_dir: str, topic: str | None = None, stream: bool = True,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of ``topic``, or of all topics, from the ``topic_records`` table of a data folder."""
    name = "topic_records"
    source = stream_path(data_dir, name) if stream else table_path(data_dir, name)
    return read_topic(spark, source, topic, stream=stream, max_files_per_trigger=max_files_per_trigger)
