"""Relational building blocks that carry semantics beyond a single Spark call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key, for tables where rows sharing the key are whole copies (retried loads).

    This is a hash aggregate on the key with map-side combining, so repeated copies collapse
    before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Frequencies of the non-null values of ``col``, largest first, ties by value."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.col(name).desc(), F.col(col).asc()))


def group_summary(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Sum, mean and row count per key in one aggregation pass."""
    return df.groupBy(*keys).agg(F.sum(col).alias("total"), F.avg(col).alias("mean"),
                                 F.count(F.lit(1)).alias("n"))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans a ``TakeOrderedAndProject``: each task keeps its own top ``k`` and
    only those reach the final merge, so the cost does not grow with the number of groups. The
    position is numbered on the ``k`` survivors only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def attach_group_aggregate(df: DataFrame, keys: Sequence[str], agg: Column, name: str) -> DataFrame:
    """Every row with an aggregate of its group beside it.

    Written as an aggregate joined back instead of a window over the group: the aggregate is
    combined map-side, so a key holding a large share of the rows is never sorted inside one task,
    and AQE can broadcast the (small) aggregate side at run time.
    """
    per_group = df.groupBy(*keys).agg(agg.alias(name))
    return df.join(per_group, on=list(keys), how="left")
