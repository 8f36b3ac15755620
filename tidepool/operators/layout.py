"""Routing rows to named partitions by range, by list or by hash, and writing them as folders.

Ranges are half-open: the lower bound is inclusive, the upper exclusive. A row that fits no
partition (a NULL key or a value outside every range or list) is not an error here: it gets a NULL
label and is returned as a reject, so a load can quarantine it instead of failing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.sinks.files import write_parquet


def range_label(col: Column, ranges: Sequence[tuple[object, object, str]]) -> Column:
    """The label of the ``[low, high)`` range holding the value, or NULL."""
    label = F.lit(None).cast("string")
    for low, high, name in reversed(ranges):
        label = F.when((col >= F.lit(low)) & (col < F.lit(high)), F.lit(name)).otherwise(label)
    return label


def list_label(col: Column, lists: Mapping[str, Sequence[object]]) -> Column:
    """The label of the list holding the value, or NULL."""
    label = F.lit(None).cast("string")
    for name, values in reversed(list(lists.items())):
        label = F.when(col.isin(list(values)), F.lit(name)).otherwise(label)
    return label


def hash_bucket(col: Column, modulus: int = 4) -> Column:
    """A bucket from 0 to ``modulus - 1`` that depends on the value alone (xxHash64)."""
    return F.pmod(F.xxhash64(col), F.lit(modulus)).cast("int")


def route(df: DataFrame, label: Column, name: str = "part") -> DataFrame:
    """Rows with their partition label and a ``rejected`` flag (true when no partition fits)."""
    return df.withColumn(name, label).withColumn("rejected", F.col(name).isNull())


def write_routed(routed: DataFrame, dest: str, rejects_dest: str | None = None,
                 name: str = "part") -> str:
    """One folder per label under ``dest``; rejected rows go to ``rejects_dest`` when given."""
    write_parquet(routed.where(~F.col("rejected")).drop("rejected"), dest, partition_by=[name])
    if rejects_dest:
        write_parquet(routed.where(F.col("rejected")).drop("rejected", name), rejects_dest)
    return dest
