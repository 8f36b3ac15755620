"""Objects in a bucket: records written as JSON, text and CSV objects and read back, listings,
raw-file ingestion into the lake, and small in-memory lookup tables.

Every writer targets a fresh folder; every reader takes an explicit schema where the format
cannot carry one (JSON, CSV), so nothing is inferred from a sample of the data.
"""

from __future__ import annotations

import datetime as dt
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.payload import JSON_TIMESTAMP_FORMAT
from tidepool.operators.channels import data_messages
from tidepool.session import new_work_dir
from tidepool.sinks.files import write_csv, write_json
from tidepool.sinks.tables import cache_table
from tidepool.sources.tables import load_table, scan_csv, scan_json, scan_objects

RAW_PREFIX = "raw"
RAW_FILE_SCHEMA = "name string, dest string, size long, sha256 string, content binary"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def json_object_roundtrip(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    """Store ship reports as JSON lines under an object prefix and read them back by schema."""
    positions = load_table(spark, data_dir, "vessel_positions")
    prefix = prefix or new_work_dir(spark, "vessel_json")
    write_json(positions, prefix)
    return scan_json(spark, prefix, schema=positions.schema, timestamp_format=JSON_TIMESTAMP_FORMAT)


ALL_POSITIONS_SQL = "SELECT * FROM vessel_positions"


def write_text_objects(df: DataFrame, name_col: str, text_col: str, prefix: str) -> str:
    """One UTF-8 text object per row, in a folder named after ``name_col``.

    The text writer ends every object with exactly one line separator, which ``read_text_objects``
    removes again, so text that itself ends in a line break survives unchanged.
    """
    (df.select(F.col(name_col), F.col(text_col).alias("value"))
     .repartition(F.col(name_col)).write.mode("errorifexists").partitionBy(name_col).text(prefix))
    return prefix


def read_text_objects(spark: SparkSession, prefix: str, name_col: str) -> DataFrame:
    """Every text object under ``prefix`` read whole, with the name taken from its folder.

    Starting a task costs far more than opening a small object. Spark would list each folder in a task of its
    own and read a few objects in each, so the folders are dealt over a few tasks per core, and sixteen of the
    scan's parts are read in one task unless that would leave cores idle.
    """
    few_per_core = 4 * spark.sparkContext.defaultParallelism
    listing_tasks = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(listing_tasks), few_per_core)))
    try:
        whole = spark.read.text(prefix, wholetext=True)
    finally:
        spark.conf.set(LISTING_TASKS, listing_tasks)
    whole = whole.coalesce(max(whole.rdd.getNumPartitions() // 16, few_per_core))
    text = F.regexp_replace(F.col("value"), r"\n\z", "")
    return whole.select(F.col(name_col), text.alias("text"))


def text_object_roundtrip(spark: SparkSession, data_dir: str, channel: str = "harbor-chat",
                          prefix: str | None = None) -> DataFrame:
    """Write each chat message as one text object named by its id and read every object back."""
    messages = data_messages(load_table(spark, data_dir, "channel_messages")).where(
        F.col("channel") == channel)
    prefix = prefix or new_work_dir(spark, "chat_objects")
    write_text_objects(messages, "msg_id", "data", prefix)
    back = read_text_objects(spark, prefix, "msg_id")
    return back.select(F.col("msg_id").cast("long"), "text",
                       F.octet_length("text").cast("long").alias("n_bytes"))


TEXT_OBJECTS_SQL = """
SELECT msg_id, data AS text, CAST(octet_length(encode(data)) AS BIGINT) AS n_bytes
FROM channel_messages WHERE kind = 'message' AND channel = 'harbor-chat'
"""


def csv_object_query(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    """Export students as CSV with a header, then query the files in place with inferred types."""
    students = load_table(spark, data_dir, "students").drop("profile_picture")
    prefix = prefix or new_work_dir(spark, "students_csv")
    write_csv(students, prefix)
    back = scan_csv(spark, prefix)
    return back.groupBy("is_active").agg(F.count(F.lit(1)).alias("students"),
                                         F.avg(F.col("grade").cast("double")).alias("avg_grade"))


CSV_OBJECT_QUERY_SQL = """
SELECT is_active, count(*) AS students, avg(CAST(grade AS DOUBLE)) AS avg_grade
FROM students GROUP BY is_active
"""


def ingest_files(spark: SparkSession, source: str, table: str,
                 as_of: str | dt.date = "2026-07-01") -> DataFrame:
    """Bring raw files into the lake table ``table`` under the dated prefix ``raw/YYYY/MM/DD/``.

    Each file becomes one row with its name, destination, size, SHA-256 and bytes; empty files too.
    Files whose name is already in the table are skipped without being read, whatever the date, so
    ingesting the same files twice adds nothing. Returns the whole table after the ingest.

    The names of new files pass through the process that plans the job, as in any listing of a folder.
    """
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)[:10])
    paths = [(p, unquote(p.rsplit("/", 1)[-1])) for p in scan_objects(spark, source).inputFiles()]
    new = spark.createDataFrame(paths, "path string, name string")
    if _exists(spark, table):
        new = new.join(spark.read.parquet(table).select("name"), "name", "left_anti")
        paths = [(r.path, r.name) for r in new.select("path", "name").collect()]
    if paths:
        # A backslash keeps characters of a file name from acting as a pattern.
        literal = [re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(p)) for p, _ in paths]
        files = scan_objects(spark, literal).select(
            F.element_at(F.split("path", "/"), -1).alias("name"), "content", "length")
        # Readers pass over empty files.
        empty = new.select("name").join(files.select("name"), "name", "left_anti").select(
            "name", F.lit(b"").alias("content"), F.lit(0).cast("long").alias("length"))
        files.union(empty).select(
            "name", F.concat(F.lit(f"{RAW_PREFIX}/{day:%Y/%m/%d}/"), "name").alias("dest"), F.col("length").alias("size"),
            F.sha2("content", 256).alias("sha256"), "content").write.mode("append").parquet(table)
    return spark.read.schema(RAW_FILE_SCHEMA).parquet(table) if _exists(spark, table) else \
        spark.createDataFrame([], RAW_FILE_SCHEMA)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def kv_memory_table(spark: SparkSession, data_dir: str, name: str = "cache_mem") -> DataFrame:
    """Hold subscriber/spec pairs in memory as table ``name`` and read them back by name."""
    pairs = load_table(spark, data_dir, "subscriptions").select(
        F.col("subscriber").alias("k"), F.col("spec").alias("v"))
    cache_table(spark, pairs, name)
    return spark.table(name)


KV_MEMORY_TABLE_SQL = "SELECT subscriber AS k, spec AS v FROM subscriptions"
