"""Tables that merge rows by key: summed deltas and latest versions.

Rows are appended as they come; the merged view is computed on read (and by compaction), so it is
always the fully merged state whatever order or grouping the rows arrived in. Both merges are
plain aggregations, combined map-side before the shuffle, so a key with a huge number of deltas
or versions never needs all its rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_summing(df: DataFrame, keys: Sequence[str], measures: Sequence[str] | None = None,
                  drop_zero: bool = True) -> DataFrame:
    """One row per key with its measures summed; keys whose sums are all zero are dropped.

    ``measures`` defaults to every numeric non-key column.
    """
    if measures is None:
        numeric = ("int", "bigint", "smallint", "tinyint", "double", "float")
        measures = [c for c, t in df.dtypes
                    if c not in keys and (t in numeric or t.startswith("decimal"))]
    merged = df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    if drop_zero:
        any_nonzero = F.lit(False)
        for m in measures:
            any_nonzero = any_nonzero | F.coalesce(F.col(m) != 0, F.lit(False))
        merged = merged.where(any_nonzero)
    return merged


def merge_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Per key, the whole row that is greatest by ``order`` (compared left to right).

    ``max_by`` over a struct keeps whole rows, never combining values of different rows; NULL
    sorts lowest inside the ordering struct.
    """
    values = [c for c in df.columns if c not in keys]
    ranking = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*values), ranking).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def insert_ignore(stored: DataFrame, batch: DataFrame, keys: Sequence[str],
                  batch_order: Sequence[Column], flag: str | None = None) -> DataFrame:
    """Add batch rows only for keys not yet stored; stored rows always win.

    Repeats inside the batch are settled by ``batch_order`` (the greatest row wins), not by an
    arbitrary ``dropDuplicates``. The stored side contributes only its keys to the anti join.
    """
    first = merge_latest(batch, keys, batch_order).select(*stored.columns)
    new = first.join(stored.select(*keys), list(keys), "left_anti")
    if flag:
        return (stored.withColumn(flag, F.lit(False))
                .unionByName(new.withColumn(flag, F.lit(True))))
    return stored.unionByName(new)
