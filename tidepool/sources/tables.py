"""Readers for stored tables and files.

Tables are Parquet files named ``<name>.parquet`` inside a data folder. Reads are lazy; filters and
column selections applied afterwards reach the Parquet scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.session import use_utc
from tidepool.sinks.files import CSV_NULL


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The table's path as a pattern: a file stream takes a single file only as a match of one."""
    return table_path(data_dir, name)[:-1] + "[t]"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All rows of the named table in ``data_dir``."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """All rows of a table registered in the session catalog."""
    return spark.table(name)


def scan_local(spark: SparkSession, rows, schema: StructType | str | None = None,
               view: str | None = None) -> DataFrame:
    """Literal rows or a pandas frame as a table, optionally registered as a temp view."""
    df = spark.createDataFrame(rows, schema=schema)
    if view:
        df.createOrReplaceTempView(view)
    return df


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             delimiter: str = ",", keep_spaces: bool = True, multi_line: bool = True,
             timestamp_format: str | None = None, null_value: str = CSV_NULL) -> DataFrame:
    """CSV files with a header row; types are inferred unless a schema is given.

    Inference costs an extra pass over the files, so pass a schema for large inputs. Quoted text may
    hold line breaks; without ``multi_line``, files are split between tasks, but a line is then a row.
    """
    use_utc(spark)
    reader = (spark.read.option("header", True).option("sep", delimiter)
              .option("escape", '"').option("multiLine", multi_line).option("nullValue", null_value)
              .option("ignoreLeadingWhiteSpace", not keep_spaces)
              .option("ignoreTrailingWhiteSpace", not keep_spaces))
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def scan_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              multi_line: bool = False, timestamp_format: str | None = None) -> DataFrame:
    """JSON records, one per line (or one document per file with ``multi_line``)."""
    use_utc(spark)
    reader = spark.read.option("multiLine", multi_line)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_text(spark: SparkSession, path: str, whole: bool = True) -> DataFrame:
    """UTF-8 text objects; ``whole`` gives one row per object with its full text."""
    df = spark.read.text(path, wholetext=whole)
    return df.withColumn("path", F.input_file_name()) if whole else df


def scan_objects(spark: SparkSession, path: str | list[str], recursive: bool = True,
                 glob: str | None = None) -> DataFrame:
    """Bytes of every data object under a prefix: ``path, modificationTime, length, content``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def list_objects(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Name and size of every data object under a prefix, relative to it.

    Only ``path`` and ``length`` are selected, so the object bytes are never read. Files whose
    names start with ``_`` or ``.`` and empty files are not data objects and are not listed.
    """
    root = path.rstrip("/")
    objects = scan_objects(spark, root, recursive).select("path", "length")
    return objects.select(relative_path(F.col("path"), root).alias("path"),
                          F.col("length").alias("size"))


def relative_path(full: Column, root: str) -> Column:
    """``full`` with everything up to and including ``root/`` removed (scheme tolerant)."""
    bare_root = root.split(":", 1)[1] if root.startswith("file:") else root
    marker = "/" + bare_root.strip("/") + "/"
    position = F.instr(full, marker)
    rest = full.substr(position + F.lit(len(marker)), F.lit(1 << 30))
    return F.when(position > 0, rest).otherwise(full)


def scan_jdbc(spark: SparkSession, url: str, table: str, split_on: str | None = None,
              lower: int | None = None, upper: int | None = None, parts: int = 1,
              properties: dict[str, str] | None = None) -> DataFrame:
    """A table of another database, read in ``parts`` parallel ranges of a numeric column.

    Spark splits ``[lower, upper]`` into equal strides, one query per task, and pushes filters
    and column pruning into each query.
    """
    props = dict(properties or {})
    if split_on and parts > 1 and lower is not None and upper is not None:
        return spark.read.jdbc(url, table, column=split_on, lowerBound=lower,
                               upperBound=upper, numPartitions=parts, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The named table of ``data_dir`` as a file stream (new files are picked up as they land).

    The schema is taken from the stored files' footers, so no data is scanned to infer it. The table
    may be one file or a folder of part files.
    """
    use_utc(spark)
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(data_dir, name))
