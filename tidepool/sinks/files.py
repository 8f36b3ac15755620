"""Writers for Parquet, CSV, JSON and text, and the month-partitioned fact layout.

Writers always target a new folder: overwriting a path that the same plan reads would destroy
the input before it is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.payload import JSON_TIMESTAMP_FORMAT

# Text layout of timestamps in CSV files: microseconds and the UTC offset, so instants survive.
# What stands for a missing value in CSV files; an empty text is an empty pair of quotes.
CSV_NULL = "\\N"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: Sequence[str] = ()) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_compressed(df: DataFrame, path: str, level: int = 9,
                     partition_by: Sequence[str] = ()) -> str:
    """Parquet with ZSTD at ``level`` and the v2 page format (delta-encoded integers and times).

    Level 9 is the default: higher levels take many times longer to write for a few percent of size,
    which does not pay off for tables rewritten by batch jobs.
    """
    writer = (df.write.mode("errorifexists").option("compression", "zstd")
              .option("parquet.compression.codec.zstd.level", str(level))
              .option("parquet.writer.version", "v2"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, delimiter: str = ",") -> str:
    """CSV with a header line and no index column; text is written exactly (spaces kept)."""
    (df.write.mode("errorifexists").option("header", True).option("sep", delimiter)
     .option("escape", '"').option("nullValue", CSV_NULL).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", CSV_TIMESTAMP_FORMAT).csv(path))
    return path


def write_json(df: DataFrame, path: str) -> str:
    """JSON lines; NULL fields are written as null and timestamps keep microseconds and offset."""
    (df.write.mode("errorifexists").option("ignoreNullFields", False)
     .option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path))
    return path


def write_text(df: DataFrame, column: str, path: str) -> str:
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)
    return path


def write_sorted_partitions(df: DataFrame, path: str, partition_col: str,
                            sort_by: Sequence[str | Column], compress_level: int | None = 9) -> str:
    """One folder per ``partition_col`` value, rows sorted by ``sort_by`` inside each file.

    ``repartitionByRange`` samples the data to cut it into balanced ranges of
    (partition, *sort_by): every task writes a contiguous slice of one or two partitions, so no
    folder is written by a single task even when one month is much larger than the others, and
    files come out sorted, which keeps Parquet min/max statistics tight for later filters.
    """
    sort_cols = [F.col(c) if isinstance(c, str) else c for c in sort_by]
    laid_out = (df.repartitionByRange(F.col(partition_col), *sort_cols)
                .sortWithinPartitions(F.col(partition_col), *sort_cols))
    if compress_level is None:
        return write_parquet(laid_out, path, partition_by=[partition_col])
    return write_compressed(laid_out, path, compress_level, partition_by=[partition_col])
