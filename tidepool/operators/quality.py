"""Integrity checks: NOT NULL and CHECK rules, keys, references and declared types.

Each check is one pass over the data that *reports* violations as rows instead of failing, so a
load can quarantine bad rows or refuse a whole batch (see ``changes.load_checked``).
NULL follows SQL rules: it passes CHECK and foreign keys, never collides under UNIQUE, and fails
NOT NULL and primary keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named row rule: ``ok`` must be true (or NULL, as SQL CHECK allows) for a valid row."""
    name: str
    ok: Column
    null_passes: bool = True


def fits_decimal(col: Column, precision: int, scale: int) -> Column:
    """True when the value fits ``decimal(precision, scale)`` without loss; NULL for NULL."""
    target = col.try_cast(f"decimal({precision},{scale})")
    return F.when(col.isNotNull(), F.coalesce(target == col, F.lit(False)))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """An array with the names of the rules a row breaks, in rule order (empty when valid)."""
    names = [F.when(~F.coalesce(r.ok, F.lit(r.null_passes)), F.lit(r.name)) for r in rules]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """The name of the first rule a row breaks, or NULL."""
    out = F.lit(None).cast("string")
    for r in reversed(rules):
        out = F.when(~F.coalesce(r.ok, F.lit(r.null_passes)), F.lit(r.name)).otherwise(out)
    return out


def check_rows(df: DataFrame, table: str, key: Column, rules: Sequence[Rule]) -> DataFrame:
    """One row per row and broken rule: ``tbl, row_key, rule``."""
    return (df.select(F.lit(table).alias("tbl"), key.cast("string").alias("row_key"),
                      F.explode(failed_rules(rules)).alias("rule")))


def check_unique(df: DataFrame, columns: Sequence[str], table: str,
                 nulls_collide: bool = False) -> DataFrame:
    """Key values seen more than once: ``key_name, key_value, occurrences``.

    Values compare exactly. Rows with a NULL in the key are skipped unless ``nulls_collide``.
    """
    cols = [F.col(c) for c in columns]
    scoped = df
    if not nulls_collide:
        for c in cols:
            scoped = scoped.where(c.isNotNull())
    counted = scoped.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences")) \
        .where(F.col("occurrences") > 1)
    value = F.concat_ws("|", *[c.cast("string") for c in cols]) if len(cols) > 1 \
        else cols[0].cast("string")
    return counted.select(F.lit(f"{table}({', '.join(columns)})").alias("key_name"),
                          value.alias("key_value"), "occurrences")


def check_references(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str,
                     ref: str, child_key: Column) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent: ``ref, child_key, missing_value``.

    A left anti join: the parent side is reduced to its distinct keys first, so only keys move
    through the shuffle (AQE broadcasts them when they turn out small).
    """
    keys = parent.select(F.col(parent_col).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull()).distinct()
    orphans = child.where(F.col(child_col).isNotNull()).join(
        keys, F.col(child_col) == F.col("_parent_key"), "left_anti")
    return orphans.select(F.lit(ref).alias("ref"), child_key.cast("string").alias("child_key"),
                          F.col(child_col).cast("string").alias("missing_value"))
