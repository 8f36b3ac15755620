"""Self-merging tables: page views summed by key, and profiles that keep their latest version.

Batch views merge every stored row on read. The streaming jobs keep the same tables current:
each micro-batch is reduced by key (so a batch stores at most one row per key) and stored under
its batch id, which makes a replayed batch overwrite its own earlier attempt; the view merges the
stored batches with the same rule, so the result does not depend on batch sizes or restarts.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.time import ts_literal
from tidepool.operators.merging import merge_latest, merge_summing
from tidepool.session import new_work_dir
from tidepool.sources.tables import load_table, stream_table
from tidepool.streaming.runner import MergedTable, drain, microbatch_reduce

PAGE_VIEWS = "page_view_deltas"
PROFILES = "profile_versions"
PAGE_KEYS = ["event_date", "page_id"]


def latest_profile_order() -> list[Column]:
    """Highest version, then the last insert, then the greatest email (NULL lowest), then name."""
    return [F.col("version"), F.col("inserted_at"), F.col("email"), F.col("name")]


# --- page views -------------------------------------------------------------------------------

def page_views_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views summed per (day, page); keys whose deltas add up to zero are absent."""
    return merge_summing(load_table(spark, data_dir, PAGE_VIEWS), PAGE_KEYS, ["views"])


PAGE_VIEWS_MERGED_SQL = """
SELECT event_date, page_id, CAST(sum(views) AS BIGINT) AS views
FROM page_view_deltas GROUP BY 1, 2 HAVING sum(views) <> 0
"""


def _stream(spark: SparkSession, data_dir: str, name: str, source: str | None,
            max_files_per_trigger: int | None) -> DataFrame:
    """Rows of table ``name`` as a stream, or of every Parquet file landing in ``source``."""
    if not source:
        return stream_table(spark, data_dir, name, max_files_per_trigger)
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def page_views_stream_merge(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None,
                            source: str | None = None) -> DataFrame:
    """Keep the summed page-view table current as deltas arrive in micro-batches.

    ``source`` is a landing folder of delta files; by default the stored deltas are streamed.
    Rerunning with the same ``work_dir`` resumes after the last applied batch.
    """
    work = work_dir or new_work_dir(spark, "page_views")
    deltas = _stream(spark, data_dir, PAGE_VIEWS, source, max_files_per_trigger)
    reduce = microbatch_reduce(PAGE_KEYS, [F.sum("views").alias("views")])
    table = MergedTable(f"{work}/deltas", reduce(deltas).schema, reduce)
    drain(deltas.writeStream.foreachBatch(table.write), f"{work}/checkpoints/deltas")
    table.fold(spark)
    return table.read(spark).where("views <> 0")


# --- profiles ---------------------------------------------------------------------------------

def profiles_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user: the whole row with the highest version (ties: last insert wins)."""
    return merge_latest(load_table(spark, data_dir, PROFILES), ["user_id"], latest_profile_order())


_LATEST_PROFILE_SQL = """
SELECT user_id, name, email, version, inserted_at FROM profile_versions {where}
QUALIFY row_number() OVER (PARTITION BY user_id
                           ORDER BY version DESC, inserted_at DESC, email DESC NULLS LAST,
                                    name DESC NULLS LAST) = 1
"""

PROFILES_LATEST_SQL = _LATEST_PROFILE_SQL.format(where="")


def profiles_stream_latest(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None,
                           source: str | None = None) -> DataFrame:
    """Keep the latest-version profile table current as profile rows arrive in micro-batches.

    ``source`` is a landing folder of profile files; by default the stored rows are streamed.
    Rerunning with the same ``work_dir`` resumes after the last applied batch.
    """
    work = work_dir or new_work_dir(spark, "profiles")
    rows = _stream(spark, data_dir, PROFILES, source, max_files_per_trigger)

    def reduce(batch: DataFrame) -> DataFrame:
        return merge_latest(batch, ["user_id"], latest_profile_order())

    table = MergedTable(f"{work}/versions", reduce(rows).schema, reduce)
    drain(rows.writeStream.foreachBatch(table.write), f"{work}/checkpoints/versions")
    table.fold(spark)
    return table.read(spark)


def _latest_as_of(condition: Column, order: list[Column], columns: list[str]) -> Column:
    """Per group, the whole row greatest by ``order`` among rows meeting ``condition``.

    ``max_by`` skips rows whose ordering is NULL, so one aggregation pass can pick the latest
    row for several conditions (several points in time) side by side.
    """
    return F.max_by(F.struct(*[F.col(c) for c in columns]),
                    F.when(condition, F.struct(*order)))


def profile_change_audit(spark: SparkSession, data_dir: str, t1: str = "2026-02-15 00:00:00",
                         t2: str = "2026-03-15 00:00:00") -> DataFrame:
    """Audit trail of profile inserts, updates and deletes between two points in time.

    Both snapshots come from one aggregation per user (the latest row up to ``t1`` and up to
    ``t2`` side by side), so the comparison needs no join.
    """
    columns = ["name", "email", "version", "inserted_at"]
    inserted = F.col("inserted_at")
    per_user = load_table(spark, data_dir, PROFILES).groupBy("user_id").agg(
        _latest_as_of(inserted <= ts_literal(t1), latest_profile_order(), columns).alias("a"),
        _latest_as_of(inserted <= ts_literal(t2), latest_profile_order(), columns).alias("b"))
    a, b = F.col("a"), F.col("b")
    same = (a["name"].eqNullSafe(b["name"]) & a["email"].eqNullSafe(b["email"])
            & a["version"].eqNullSafe(b["version"]))
    action = (F.when(a.isNull() & b.isNotNull(), F.lit("INSERT"))
              .when(a.isNotNull() & b.isNull(), F.lit("DELETE"))
              .when(a.isNotNull() & ~same, F.lit("UPDATE")))
    changed_at = F.when(b.isNull(), ts_literal(t2)).otherwise(b["inserted_at"])
    return (per_user.select("user_id", action.alias("action"), changed_at.alias("changed_at"))
            .where(F.col("action").isNotNull()))


PROFILE_CHANGE_AUDIT_SQL = """
WITH a AS (""" + _LATEST_PROFILE_SQL.format(
    where="WHERE inserted_at <= TIMESTAMPTZ '2026-02-15 00:00:00+00'") + """),
b AS (""" + _LATEST_PROFILE_SQL.format(
    where="WHERE inserted_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00'") + """)
SELECT coalesce(a.user_id, b.user_id) AS user_id,
       CASE WHEN a.user_id IS NULL THEN 'INSERT' WHEN b.user_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS action,
       CASE WHEN b.user_id IS NULL THEN TIMESTAMPTZ '2026-03-15 00:00:00+00' ELSE b.inserted_at END AS changed_at
FROM a FULL OUTER JOIN b ON a.user_id = b.user_id
WHERE a.user_id IS NULL OR b.user_id IS NULL
   OR a.name IS DISTINCT FROM b.name OR a.email IS DISTINCT FROM b.email
   OR a.version IS DISTINCT FROM b.version
"""


def profiles_insert_ignore(spark: SparkSession, data_dir: str,
                           t: str = "2026-02-15 00:00:00") -> DataFrame:
    """Insert the rows after ``t`` into the table as of ``t``, adding only users not yet stored.

    A user's batch rows are settled by the earliest insert, then the highest version, then the
    greatest email (NULL lowest), then the greatest name. The stored row and the batch's first
    row of each user come from one aggregation side by side; the stored one wins when present.
    """
    columns = ["name", "email", "version", "inserted_at"]
    inserted = F.col("inserted_at")
    first_insert = [-F.unix_micros("inserted_at"), F.col("version"), F.col("email"), F.col("name")]
    per_user = load_table(spark, data_dir, PROFILES).groupBy("user_id").agg(
        _latest_as_of(inserted <= ts_literal(t), latest_profile_order(), columns).alias("stored"),
        _latest_as_of(inserted > ts_literal(t), first_insert, columns).alias("batch"))
    chosen = F.coalesce(F.col("stored"), F.col("batch"))
    return per_user.select("user_id", *[chosen[c].alias(c) for c in columns],
                           F.col("stored").isNull().alias("from_batch"))


PROFILES_INSERT_IGNORE_SQL = """
WITH s AS (""" + _LATEST_PROFILE_SQL.format(
    where="WHERE inserted_at <= TIMESTAMPTZ '2026-02-15 00:00:00+00'") + """),
b AS (SELECT user_id, name, email, version, inserted_at FROM profile_versions
      WHERE inserted_at > TIMESTAMPTZ '2026-02-15 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY user_id
                                 ORDER BY inserted_at, version DESC, email DESC NULLS LAST,
                                          name DESC NULLS LAST) = 1)
SELECT *, false AS from_batch FROM s
UNION ALL
SELECT *, true AS from_batch FROM b WHERE user_id NOT IN (SELECT user_id FROM s)
"""


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which profile the merged table showed for each user, from when until when.

    At any time the highest version inserted so far is shown. Rows that change nothing make no period.
    """
    rows = load_table(spark, data_dir, "profile_versions").where("user_id IS NOT NULL AND inserted_at IS NOT NULL")
    best = rows.groupBy("user_id", "inserted_at").agg(
        F.max(F.struct("version", "inserted_at", "email", "name")).alias("row"))
    in_time = Window.partitionBy("user_id").orderBy("inserted_at")
    shown = best.select("user_id", "inserted_at", F.max("row").over(in_time).alias("row")).select(
        "user_id", F.col("inserted_at").alias("valid_from"), F.struct("row.name", "row.email", "row.version").alias("now"))
    in_time = Window.partitionBy("user_id").orderBy("valid_from")
    periods = shown.withColumn("before", F.lag("now").over(in_time)).where("NOT (now <=> before)")
    return periods.select("user_id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "now.*")


PROFILE_HISTORY_SQL = """
WITH i AS (SELECT DISTINCT user_id, inserted_at AS t FROM profile_versions),
s AS (SELECT i.user_id, i.t, w.name, w.email, w.version FROM i, LATERAL (
        SELECT name, email, version FROM profile_versions p WHERE p.user_id = i.user_id AND p.inserted_at <= i.t
        ORDER BY version DESC NULLS LAST, inserted_at DESC, email DESC NULLS LAST, name DESC NULLS LAST LIMIT 1) w),
c AS (SELECT *, lag(row(name, email, version)) OVER (PARTITION BY user_id ORDER BY t) AS before FROM s)
SELECT user_id, t AS valid_from, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS valid_to, name, email, version
FROM c WHERE before IS DISTINCT FROM row(name, email, version)
"""
