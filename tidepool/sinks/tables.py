"""Catalog tables: create from a query, cache in memory, and fetch small results."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession


def create_table(spark: SparkSession, name: str, df: DataFrame, location: str | None = None,
                 replace: bool = True) -> DataFrame:
    """``CREATE [OR REPLACE] TABLE name USING parquet AS <query>``, then read it back by name."""
    writer = df.write.format("parquet").mode("overwrite" if replace else "errorifexists")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return spark.table(name)


def cache_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session table held in executor memory.

    The first read fills the cache; later reads by name in the same session are served from it.
    Meant for small lookup tables: memory use grows with the table.
    """
    df.createOrReplaceTempView(name)
    spark.catalog.cacheTable(name)
    return spark.table(name)


def fetch_result(df: DataFrame, max_rows: int) -> pd.DataFrame:
    """At most ``max_rows`` rows as a pandas frame, moved over Arrow."""
    return df.limit(max_rows).toPandas()


def create_bucketed(spark: SparkSession, name: str, df: DataFrame, key: str, buckets: int, location: str) -> DataFrame:
    """A catalog table in ``buckets`` hash partitions by ``key``, one file each, sorted by it.

    Tables with equal buckets join on ``key`` as they lie, and a lookup by ``key`` reads one bucket.
    """
    df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key).option(
        "path", location).saveAsTable(name)
    return spark.table(name)
