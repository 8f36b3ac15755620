"""Table changes on immutable files: inserts, updates, deletes, audits, expiry and copies.

Parquet files cannot be updated in place, so every change is a function from the old rows to the
new rows, and the caller writes the result to a *new* location (``sinks.files``). Assignments see
the old row; a NULL predicate matches nothing, as in SQL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.time import ts_literal
from tidepool.operators.quality import failed_rules, fits_decimal
from tidepool.session import new_work_dir


def insert_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows that name only some columns; the others are NULL (see ``apply_defaults``)."""
    aligned = rows.select(*[F.col(c) if c in rows.columns else
                            F.lit(None).cast(target.schema[c].dataType).alias(c)
                            for c in target.columns])
    aligned = aligned.select(*[F.col(c).cast(target.schema[c].dataType).alias(c)
                               for c in target.columns])
    return target.unionByName(aligned)


def apply_defaults(rows: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill columns the rows omit with their defaults; an explicit NULL stays NULL."""
    missing = {c: e for c, e in defaults.items() if c not in rows.columns}
    return rows.withColumns(missing) if missing else rows


def assign_ids(rows: DataFrame, target: DataFrame, id_col: str, order: Sequence[Column]) -> DataFrame:
    """Give new rows increasing ids after the current maximum of ``target``, in ``order``.

    The rows are sorted into ranges, which are numbered side by side: each range begins after all rows
    of those before it. They are written to the work folder first, so that a row keeps its id if a task
    runs again. Only one count per range is summed up centrally.
    """
    current = target.agg(F.max(id_col)).first()[0] or 0
    spark = rows.sparkSession
    path = new_work_dir(spark, "numbered_rows")
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_place", F.monotonically_increasing_id()).write.parquet(path))
    placed = spark.read.parquet(path).withColumn("_range", F.shiftright("_place", 33))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    new_id = F.lit(current) + F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    return (placed.join(F.broadcast(ranges), "_range")  # one row per range
            .withColumn(id_col, new_id.cast(target.schema[id_col].dataType)).drop("_range", "_place", "_before"))


def update_rows(df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """Set columns on matching rows in one projection; values are cast back to the column type."""
    match = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    return df.withColumns({c: F.when(match, e).otherwise(F.col(c)).cast(df.schema[c].dataType)
                           for c, e in assignments.items()})


def delete_rows(df: DataFrame, where: Column | None = None, keys: DataFrame | None = None,
                on: Sequence[str] = ()) -> DataFrame:
    """Remove rows matching a predicate, or whose key appears in a table of keys (anti join)."""
    out = df
    if where is not None:
        out = out.where(~F.coalesce(where, F.lit(False)))
    if keys is not None:
        present = keys.select(*on)
        for k in on:
            present = present.where(F.col(k).isNotNull())
        out = out.join(present.distinct(), list(on), "left_anti")
    return out


def id_list(spark, ids: Sequence, name: str, data_type: str = "bigint") -> DataFrame:
    """A one-column table of ids given as a parameter (NULLs dropped: they match nothing)."""
    values = [(i,) for i in ids if i is not None]
    return spark.createDataFrame(values, f"{name} {data_type}")


def audit_changes(before: DataFrame, after: DataFrame, key: str, as_of: str | dt.datetime,
                  compare: Sequence[str] | None = None, after_time: str | None = None) -> DataFrame:
    """A ``key, action, changed_at`` row per key inserted, updated or deleted.

    A full outer join on the key; rows compare on ``compare`` (all columns by default) with NULL
    equal to NULL, so an update that changes nothing gives no row. ``changed_at`` is ``as_of``,
    or for inserts and updates the ``after_time`` column of the new row when one is named.
    """
    cols = [c for c in (compare or before.columns) if c != key]
    b = before.select(F.col(key).alias("_k"), F.struct(*cols).alias("_b"), F.lit(True).alias("_in_b"))
    a = after.select(F.col(key).alias("_k2"), F.struct(*cols).alias("_a"), F.lit(True).alias("_in_a"),
                     (F.col(after_time) if after_time else F.lit(None).cast("timestamp")).alias("_t"))
    joined = b.join(a, F.col("_k") == F.col("_k2"), "full_outer")
    action = (F.when(F.col("_in_b").isNull(), F.lit("INSERT"))
              .when(F.col("_in_a").isNull(), F.lit("DELETE"))
              .when(~F.col("_b").eqNullSafe(F.col("_a")), F.lit("UPDATE")))
    stamp = ts_literal(as_of)
    changed_at = F.when(F.col("_in_a").isNull(), stamp).otherwise(F.coalesce(F.col("_t"), stamp))
    return (joined.select(F.coalesce("_k", "_k2").alias(key), action.alias("action"),
                          changed_at.alias("changed_at"))
            .where(F.col("action").isNotNull()))


def expire_rows(df: DataFrame, ts: str, ttl_seconds: int, as_of: str | dt.datetime) -> DataFrame:
    """Keep rows whose ``ts + ttl`` is after ``as_of``; rows later than ``as_of`` stay."""
    cutoff = ts_literal(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(ttl_seconds))
    return df.where(F.col(ts) > cutoff)


def table_ready(df: DataFrame) -> DataFrame:
    """One row: whether the table has any row yet, and how many it has."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        (F.col("rows") > 0).alias("ready"), "rows")


def reconcile_tables(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Whether ``copy`` holds the same rows as ``source``, compared as multisets.

    One aggregation over all columns of both sides (NULL equal to NULL in grouping): per distinct
    row it counts the copies on each side, so repeated rows must be repeated equally. Identical
    rows are combined map-side before the shuffle.
    """
    cols = source.columns
    tagged = (source.select(*cols, F.lit(1).alias("_s"), F.lit(0).alias("_c"))
              .unionByName(copy.select(*cols, F.lit(0).alias("_s"), F.lit(1).alias("_c"))))
    per_row = tagged.groupBy(*cols).agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c"))
    totals = per_row.agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("copy_rows"),
        F.coalesce(F.sum(F.greatest(F.col("_s") - F.col("_c"), F.lit(0))), F.lit(0)).cast("long").alias("missing"),
        F.coalesce(F.sum(F.greatest(F.col("_c") - F.col("_s"), F.lit(0))), F.lit(0)).cast("long").alias("extra"))
    return totals.withColumn("same", (F.col("missing") == 0) & (F.col("extra") == 0))


def _rename(spark, source: str, target: str) -> bool:
    """Move a folder with the Hadoop file system: a single metadata operation on HDFS and local
    disks, so readers of ``target`` see the whole folder or nothing."""
    jvm = spark._jvm
    src = jvm.org.apache.hadoop.fs.Path(source)
    fs = src.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.rename(src, jvm.org.apache.hadoop.fs.Path(target))


def _rows_in(spark, path: str) -> int:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p):
        return 0
    return spark.read.parquet(path).count()


LOAD_REPORT_SCHEMA = "status string, written bigint, failed bigint"


def load_checked(spark, batch: DataFrame, rules, target: str,
                 unique_key: Sequence[str] | None = None) -> DataFrame:
    """Write a whole batch to ``target`` only if no row breaks a rule; otherwise write nothing.

    Row rules are checked per row; with ``unique_key`` a key that occurs more than once in the
    batch fails all of its rows. Both are counted by one aggregation per key, combined map-side,
    so a key repeated across much of the batch is never gathered in one task. A clean batch is
    written to a staging folder next to the target and renamed into place. Returns one row:
    ``status`` ('committed' or 'rolled_back'), ``written`` (rows in the target afterwards) and
    ``failed`` (rows breaking a rule).
    """
    broken = (F.size(failed_rules(rules)) > 0).cast("long")
    if unique_key:
        per_key = batch.groupBy(*unique_key).agg(F.count(F.lit(1)).alias("_n"),
                                                 F.sum(broken).alias("_k"))
        failing = F.when(F.col("_n") > 1, F.col("_n")).otherwise(F.col("_k"))
        failed = per_key.agg(F.sum(failing)).first()[0] or 0
    else:
        failed = batch.agg(F.sum(broken)).first()[0] or 0
    if failed == 0:
        staging = f"{target.rstrip('/')}-staging"
        batch.write.mode("errorifexists").parquet(staging)
        if not _rename(spark, staging, target):
            raise RuntimeError(f"could not publish {staging} as {target}")
        status = "committed"
    else:
        status = "rolled_back"
    return spark.createDataFrame([(status, _rows_in(spark, target), int(failed))], LOAD_REPORT_SCHEMA)


def apply_all_or_nothing(spark, df: DataFrame, assignments: Mapping[str, Column],
                         fits: Mapping[str, tuple[int, int]], dest: str) -> tuple[DataFrame, str]:
    """Apply ``assignments`` to every row only if every new value fits its declared decimal type.

    Returns the table after the change and 'committed', written to ``dest``; or, when a value
    would overflow, the unchanged table and 'rolled_back' (nothing is written).
    """
    changed = df.withColumns({f"_new_{c}": e for c, e in assignments.items()})
    broken = F.lit(False)
    for c, (p, s) in fits.items():
        new = F.col(f"_new_{c}")
        broken = broken | (new.isNotNull() & ~fits_decimal(new, p, s))
    if changed.where(broken).limit(1).count() > 0:
        return df, "rolled_back"
    result = changed.select(*[
        F.col(f"_new_{c}").cast(df.schema[c].dataType).alias(c) if c in assignments else F.col(c)
        for c in df.columns])
    result.write.mode("errorifexists").parquet(dest)
    return spark.read.parquet(dest), "committed"
