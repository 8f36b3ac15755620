"""First looks at stored data whose shape nobody declared."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.json_fields import field_catalog
from tidepool.operators.profiles import profile_columns
from tidepool.session import share_package
from tidepool.sources.tables import load_table

#: Columns that hold JSON texts, with the rows that count.
JSON_COLUMNS = [("courses", "metadata", "true"), ("events", "props", "true"),
                ("channel_messages", "data", "kind = 'message'"), ("topic_records", "value", "true")]


def json_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields that the platform's JSON columns really hold, of what kinds and how often."""
    share_package(spark)
    values = [load_table(spark, data_dir, table).where(rows).select(
        F.lit(f"{table}.{column}").alias("source"), F.col(column).cast("binary").alias("value"))
        for table, column, rows in JSON_COLUMNS]
    return field_catalog(reduce(DataFrame.union, values))


#: The platform's raw tables.
TABLES = ["shop_transactions", "topic_records", "channel_messages", "subscriptions", "vessel_positions",
          "page_view_deltas", "profile_versions", "students", "courses", "enrollments", "skills", "student_skill_map"]


def table_profiles(spark: SparkSession, data_dir: str, tables: Sequence[str] = TABLES) -> DataFrame:
    """Gaps, distinct values and ranges of every column of the raw tables, as a first look at unknown data."""
    return reduce(DataFrame.union, [profile_columns(load_table(spark, data_dir, name), name) for name in tables])
