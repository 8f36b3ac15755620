"""What the columns of a table hold, found in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, NumericType, StructField, TimestampNTZType, TimestampType

#: Distinct values are exact up to about 16,000, and beyond that have a standard error of 0.8%.
LOG_SIZE = 14


def profile_columns(df: DataFrame, name: str) -> DataFrame:
    """One row per column: number of rows and missing values, distinct values, and range of numbers or times.

    NaN is one value and lies in no range. All columns are summed up in a single pass with one small sketch each,
    so the table isn't sorted or shuffled. Columns that can't be hashed (maps, variants) aren't supported.
    """
    def profile(field: StructField):
        column = F.col(f"`{field.name}`")
        number = column.cast("double") if isinstance(field.dataType, NumericType) else F.lit(None).cast("double")
        if isinstance(field.dataType, (FloatType, DoubleType)):
            number = F.when(~F.isnan(column), number)
        is_time = isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType))
        time = column.cast("timestamp") if is_time else F.lit(None).cast("timestamp")
        # The hash of a value is sketched, as sketches take few types and leave out empty texts.
        sketch = F.theta_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), LOG_SIZE)
        return F.struct(
            F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("null_count"),
            F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double").alias("distinct_estimate"),
            F.min(number).alias("min_number"), F.max(number).alias("max_number"),
            F.min(time).alias("min_time"), F.max(time).alias("max_time"))

    return df.agg(F.array(*[profile(field) for field in df.schema]).alias("columns")).select(F.inline("columns"))
