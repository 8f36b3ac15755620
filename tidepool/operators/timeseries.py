"""Time-bucketed aggregation: tumbling buckets and sliding windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.time import bucket_start


def filter_time_range(df: DataFrame, ts: str, start: Column, end: Column) -> DataFrame:
    """Rows with ``start <= ts <= end``: a plain column predicate, pushed into Parquet scans."""
    return df.where(F.col(ts).between(start, end))


def sliding_sums(df: DataFrame, ts: str, keys: Sequence[str], length_s: int, slide_s: int,
                 count_name: str, sums: dict[str, str]) -> DataFrame:
    """Row counts and sums per key over windows of ``length_s`` seconds starting every
    ``slide_s`` seconds (aligned to the epoch); only windows holding rows appear.

    Rows are first combined per slide-sized bucket and key; each bucket then joins the
    ``length_s / slide_s`` windows that contain it. The expansion applies to the buckets, not
    to the rows, so its cost does not grow with the number of rows per bucket.
    """
    if length_s % slide_s:
        raise ValueError("the window length must be a multiple of the slide")
    per_bucket = df.groupBy(bucket_start(F.col(ts), slide_s).alias("_bucket"), *keys).agg(
        F.count(F.lit(1)).alias(count_name), *[F.sum(c).alias(name) for name, c in sums.items()])
    steps = length_s // slide_s
    expanded = per_bucket.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
    start = F.timestamp_micros(F.unix_micros("_bucket") - F.col("_k") * slide_s * 1_000_000)
    windows = expanded.groupBy(start.alias("window_start"), *keys).agg(
        F.sum(count_name).alias(count_name), *[F.sum(name).alias(name) for name in sums])
    return windows.select(
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + length_s * 1_000_000).alias("window_end"),
        *keys, count_name, *sums)
