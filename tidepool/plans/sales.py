"""Sales jobs over ``shop_transactions``: one row per sold product line.

The raw table repeats whole rows when a load batch was retried, so every job that counts or sums
first keeps one row per ``transaction_id`` (``drop_copies``). Money is summed as decimals, never
doubles, so totals do not depend on the order of addition.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the raw tables; the test suite
compares the two.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.time import bucket_start, local_wall_clock, month_key, to_utc, ts_literal
from tidepool.functions.values import line_total
from tidepool.operators.changes import reconcile_tables
from tidepool.operators.quality import Rule, first_failed_rule
from tidepool.operators.relational import drop_copies, top_k
from tidepool.operators.sequences import prefix_aggregates, time_chunks
from tidepool.operators.timeseries import filter_time_range
from tidepool.session import new_work_dir
from tidepool.sinks.files import CSV_TIMESTAMP_FORMAT, write_csv, write_parquet, write_sorted_partitions
from tidepool.sinks.jdbc import write_jdbc
from tidepool.sinks.tables import create_table, fetch_result
from tidepool.sources.tables import load_table, scan_csv, scan_jdbc, stream_table, table_path
from tidepool.streaming.runner import drain_all

SALES = "shop_transactions"
MONEY = "decimal(20,2)"

SALES_COLUMNS = ["transaction_id", "order_id", "user_id", "product_id", "quantity", "price",
                 "total_amount", "currency", "payment_method", "transaction_status", "created_at"]


def sales_rules() -> list[Rule]:
    """Rules of the fact table, in the order they are reported."""
    return [
        Rule("null_field", ~F.greatest(*[F.col(c).isNull() for c in SALES_COLUMNS]),
             null_passes=False),
        Rule("quantity_range", F.col("quantity").between(0, 255)),
        Rule("currency_length", F.length("currency") == 3),
    ]


def unique_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One row per transaction: retried loads repeat whole rows, which count once.

    With ``columns``, only these and the transaction's id are read, and copies are removed by hashing.
    """
    if columns:
        return load_table(spark, data_dir, SALES).select("transaction_id", *columns).distinct()
    return drop_copies(load_table(spark, data_dir, SALES), "transaction_id")


def _month(col: str = "created_at"):
    return month_key(F.col(col))


# --- dashboard series -------------------------------------------------------------------------

def revenue_5min(spark: SparkSession, data_dir: str, start: str = "2026-03-01 00:00:00",
                 end: str = "2026-03-08 00:00:00", every_seconds: int = 300) -> DataFrame:
    """Revenue per 5-minute bucket between ``start`` and ``end`` (both inclusive), in time order.

    The time filter is applied to the raw scan, so Parquet row groups outside the range are
    skipped before copies are dropped; empty buckets are absent.
    """
    raw = filter_time_range(load_table(spark, data_dir, SALES), "created_at",
                            ts_literal(start), ts_literal(end))
    return (drop_copies(raw, "transaction_id")
            .groupBy(bucket_start(F.col("created_at"), every_seconds).alias("time"))
            .agg(F.sum("total_amount").cast(MONEY).alias("revenue"))
            .orderBy("time"))


REVENUE_5MIN_SQL = """
WITH t AS (
  SELECT DISTINCT ON (transaction_id) * FROM shop_transactions
  WHERE created_at BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-08 00:00:00+00')
SELECT to_timestamp(floor(epoch_us(created_at) / 300000000) * 300) AS time,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM t GROUP BY 1 ORDER BY 1
"""


def hourly_local(spark: SparkSession, data_dir: str, zone: str = "Europe/Berlin") -> DataFrame:
    """Revenue per local wall-clock hour in ``zone``, labelled 'yyyy-MM-dd HH'.

    The hour that repeats when clocks go back is one label, so its two UTC hours add up.
    """
    label = F.date_format(local_wall_clock(F.col("created_at"), zone), "yyyy-MM-dd HH")
    return (unique_sales(spark, data_dir).groupBy(label.alias("local_hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").cast(MONEY).alias("revenue")))


HOURLY_LOCAL_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions)
SELECT strftime(timezone('Europe/Berlin', created_at), '%Y-%m-%d %H') AS local_hour,
       count(*) AS n, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM t GROUP BY 1
"""


# --- summaries --------------------------------------------------------------------------------

def monthly_summary(spark: SparkSession, data_dir: str,
                    table_name: str = "sales_monthly_summary") -> DataFrame:
    """Transactions, revenue and distinct buyers per month, stored as a named table.

    Lines are first summed per (month, buyer), then per month: the distinct count is the number
    of buyer rows, so no row is duplicated for a separate distinct aggregation. The table is
    created from the query (replacing one of the same name) in a fresh folder of
    the shared work area and read back by name.
    """
    per_buyer = (unique_sales(spark, data_dir).groupBy(_month().alias("month"), "user_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("spend")))
    summary = per_buyer.groupBy("month").agg(
        F.sum("n").alias("transactions"), F.sum("spend").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("buyers"))
    return create_table(spark, table_name, summary, location=new_work_dir(spark, table_name))


MONTHLY_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions)
SELECT CAST(year(timezone('UTC', created_at)) * 100 + month(timezone('UTC', created_at)) AS INTEGER) AS month,
       count(*) AS transactions, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT user_id) AS buyers
FROM t GROUP BY 1
"""


def _spend_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return (unique_sales(spark, data_dir).groupBy("user_id")
            .agg(F.sum("total_amount").cast(MONEY).alias("spend"),
                 F.count(F.lit(1)).alias("lines")))


def top_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the largest spend, largest first (ties by user id)."""
    ranked = top_k(_spend_per_user(spark, data_dir), k,
                   [F.col("spend").desc(), F.col("user_id").asc()])
    return ranked.select("rank", "user_id", "spend", "lines").orderBy("rank")


TOP_USERS_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions),
u AS (SELECT user_id, CAST(sum(total_amount) AS DECIMAL(20,2)) AS spend, count(*) AS lines
      FROM t GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, user_id) AS INTEGER) AS rank, user_id, spend, lines
FROM u ORDER BY rank LIMIT 10
"""


def high_value_users(spark: SparkSession, data_dir: str, threshold: str = "5000.00") -> DataFrame:
    """Users whose total spend is strictly greater than ``threshold``."""
    return _spend_per_user(spark, data_dir).where(
        F.col("spend") > F.lit(threshold).cast("decimal(20,2)"))


HIGH_VALUE_USERS_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions)
SELECT user_id, CAST(sum(total_amount) AS DECIMAL(20,2)) AS spend, count(*) AS lines
FROM t GROUP BY user_id HAVING sum(total_amount) > 5000.00
"""


def product_rank_monthly(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Top products by revenue in each month; tied products share a rank (1, 1, 3).

    Revenue is first summed per (month, product), so the ranking window sees at most one row per
    product and month however large the fact table is; the ``rank <= top`` filter lets Spark
    keep only each partition's leaders before the window's shuffle (``WindowGroupLimit``).
    """
    revenue = (unique_sales(spark, data_dir).groupBy(_month().alias("month"), "product_id")
               .agg(F.sum("total_amount").cast(MONEY).alias("revenue")))
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc())
    return (revenue.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= top))


PRODUCT_RANK_MONTHLY_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions),
r AS (SELECT CAST(year(timezone('UTC', created_at)) * 100 + month(timezone('UTC', created_at)) AS INTEGER) AS month,
             product_id, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
      FROM t GROUP BY 1, 2),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS rank FROM r)
SELECT month, product_id, revenue, rank FROM k WHERE rank <= 3
"""


def user_running_total(spark: SparkSession, data_dir: str,
                       max_chunk_rows: int = 1_000_000) -> DataFrame:
    """Each user's cumulative spend after each transaction, ordered by time then id.

    A user's rows are cut into days, and heavy days into minutes (``sequences.time_chunks``), so
    no single task has to sort all of a heavy user's rows.
    """
    sales = unique_sales(spark, data_dir).select("transaction_id", "user_id", "created_at",
                                                 "total_amount")
    sales, chunk = time_chunks(sales, ["user_id"], "created_at", max_rows=max_chunk_rows,
                               counts_from=load_table(spark, data_dir, SALES))
    out = prefix_aggregates(sales, ["user_id"], ["created_at", "transaction_id"], chunk,
                            sums={"running_total": F.col("total_amount")}, position="seq")
    return out.select("transaction_id", "user_id", "created_at", "seq",
                      F.col("running_total").cast(MONEY).alias("running_total"))


USER_RUNNING_TOTAL_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions)
SELECT transaction_id, user_id, created_at,
       row_number() OVER (PARTITION BY user_id ORDER BY created_at, transaction_id) AS seq,
       CAST(sum(total_amount) OVER (PARTITION BY user_id ORDER BY created_at, transaction_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS running_total
FROM t
"""


def payment_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per payment method as stored; missing methods form a NULL group."""
    return unique_sales(spark, data_dir, "payment_method").groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("n"))


PAYMENT_METHOD_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions)
SELECT payment_method, count(*) AS n FROM t GROUP BY payment_method
"""


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, exact decimal sum, mean, minimum and maximum of line totals."""
    stats = unique_sales(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").cast(MONEY).alias("total"),
        F.min("total_amount").alias("min_amount"), F.max("total_amount").alias("max_amount"))
    return stats.select("n", "total", (F.col("total").cast("double") / F.col("n")).alias("mean"),
                        "min_amount", "max_amount")


GLOBAL_STATS_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions)
SELECT count(*) AS n, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total,
       CAST(CAST(sum(total_amount) AS DECIMAL(20,2)) AS DOUBLE) / count(*) AS mean,
       min(total_amount) AS min_amount, max(total_amount) AS max_amount
FROM t
"""


def line_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose stored total differs from quantity times price (exact, in cents)."""
    expected = line_total(F.col("quantity"), F.col("price"))
    return (unique_sales(spark, data_dir).where(F.col("price").isNotNull())
            .select("transaction_id", "quantity", "price", "total_amount",
                    expected.alias("expected"))
            .where(F.col("total_amount") != F.col("expected")))


LINE_TOTAL_MISMATCH_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions)
SELECT transaction_id, quantity, price, total_amount,
       CAST(CAST(quantity AS DECIMAL(10,0)) * price AS DECIMAL(21,2)) AS expected
FROM t WHERE price IS NOT NULL AND total_amount <> CAST(quantity AS DECIMAL(10,0)) * price
"""


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order: lines, items, total, first and last time, distinct users.

    Summed per (order, user) first and then per order, so the distinct user count needs no
    extra pass.
    """
    per_user = unique_sales(spark, data_dir, "order_id", "user_id", "quantity", "total_amount", "created_at").groupBy(
        "order_id", "user_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("items"),
        F.sum("total_amount").alias("order_total"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
    return per_user.groupBy("order_id").agg(
        F.sum("lines").alias("lines"), F.sum("items").cast("long").alias("items"),
        F.sum("order_total").cast(MONEY).alias("order_total"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
        F.count("user_id").alias("users"))


ORDER_TOTALS_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions)
SELECT order_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS items,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS order_total,
       min(created_at) AS first_at, max(created_at) AS last_at, count(DISTINCT user_id) AS users
FROM t GROUP BY order_id
"""


# --- sketches for very large tables -----------------------------------------------------------

def distinct_buyers_approx(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct buyers per UTC day from mergeable HLL sketches.

    An HLL sketch per day is built map-side and merged in the shuffle; its size is fixed by
    ``lg_config_k`` (2^14 registers: about 0.8% relative error), not by the data. Small counts
    are exact, because the sketch keeps individual hashed values until it fills up. Repeated
    rows add the same value again and cannot change the estimate, so no de-duplication pass
    is needed.
    """
    raw = load_table(spark, data_dir, SALES)
    return (raw.groupBy(F.to_date("created_at").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k))
                 .cast("double").alias("buyers_estimate")))


def amount_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of line totals per currency.

    ``percentile_approx`` keeps a bounded summary per group (rank error at most n / accuracy),
    combined map-side, so a currency holding most rows costs no more memory than a small one.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.95], accuracy)
    return (unique_sales(spark, data_dir, "currency", "total_amount").groupBy("currency")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("currency", "n", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p95")))


# --- loading, layout and copies ---------------------------------------------------------------

def _checked_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_sales(spark, data_dir, *SALES_COLUMNS[1:]).withColumn("reason", first_failed_rule(sales_rules()))


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions the bulk load refuses, with the first rule each breaks."""
    return _checked_sales(spark, data_dir).where(F.col("reason").isNotNull()).select(
        "transaction_id", "reason")


LOAD_REJECTS_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions),
r AS (SELECT transaction_id,
        CASE WHEN transaction_id IS NULL OR order_id IS NULL OR user_id IS NULL OR product_id IS NULL
                  OR quantity IS NULL OR price IS NULL OR total_amount IS NULL OR currency IS NULL
                  OR payment_method IS NULL OR transaction_status IS NULL OR created_at IS NULL
             THEN 'null_field'
             WHEN quantity < 0 OR quantity > 255 THEN 'quantity_range'
             WHEN length(currency) <> 3 THEN 'currency_length' END AS reason
      FROM t)
SELECT transaction_id, reason FROM r WHERE reason IS NOT NULL
"""


def bulk_load(spark: SparkSession, data_dir: str, dest: str | None = None,
              rejects_dest: str | None = None) -> DataFrame:
    """Load raw sales lines into a fact table laid out by month and return the stored rows.

    Valid rows are stored unchanged, plus ``month``: one folder per month, sorted by
    ``created_at, user_id`` inside each file, ZSTD-compressed. Refused rows go to a quarantine
    table with their reason. Both are written to fresh folders, never over the input. The checked
    rows feed both writes, so they are kept on the executors' disks between the two (and rebuilt
    from the input if an executor is lost) instead of being de-duplicated twice.
    """
    checked = _checked_sales(spark, data_dir).withColumn("month", _month())
    dest = dest or new_work_dir(spark, "sales_fact")
    rejects_dest = rejects_dest or new_work_dir(spark, "sales_quarantine")
    checked.persist(StorageLevel.DISK_ONLY)
    try:
        valid = checked.where(F.col("reason").isNull()).drop("reason")
        write_sorted_partitions(valid, dest, "month", ["created_at", "user_id"])
        write_parquet(checked.where(F.col("reason").isNotNull()), rejects_dest)
    finally:
        checked.unpersist()
    return spark.read.parquet(dest).select(*SALES_COLUMNS, "month")


BULK_LOAD_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions)
SELECT *, CAST(year(timezone('UTC', created_at)) * 100 + month(timezone('UTC', created_at)) AS INTEGER) AS month
FROM t
WHERE transaction_id IS NOT NULL AND order_id IS NOT NULL AND user_id IS NOT NULL
  AND product_id IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
  AND total_amount IS NOT NULL AND currency IS NOT NULL AND payment_method IS NOT NULL
  AND transaction_status IS NOT NULL AND created_at IS NOT NULL
  AND quantity BETWEEN 0 AND 255 AND length(currency) = 3
"""


def live_load(spark: SparkSession, data_dir: str, zone: str = "Asia/Tbilisi", work_dir: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Append arriving sales lines to a fact table with one folder per month, and return what it stores.

    The shop writes ``created_at`` as wall-clock time in ``zone``; it is stored as the true instant. Lines
    that break a rule go to ``rejects``. The ids stored so far are part of the stream's state, so a copy
    is left out however late it comes. With the same ``work_dir``, a later run takes up where this one ended.
    """
    work = work_dir or new_work_dir(spark, "sales_live_load")
    lines = stream_table(spark, data_dir, SALES, max_files_per_trigger).select(*SALES_COLUMNS)
    checked = lines.withColumn("created_at", to_utc(F.col("created_at"), zone)).withColumns(
        {"month": _month(), "reason": first_failed_rule(sales_rules())})
    valid = checked.where("reason IS NULL").drop("reason").dropDuplicates(["transaction_id"])
    drain_all([
        (valid.writeStream.format("parquet").partitionBy("month").option("path", f"{work}/sales"),
         f"{work}/checkpoints/sales"),
        (checked.where("reason IS NOT NULL").writeStream.format("parquet").option("path", f"{work}/rejects"),
         f"{work}/checkpoints/rejects"),
    ], spark=spark, no_data_batches=False)
    return spark.read.schema(valid.schema).parquet(f"{work}/sales").select(*SALES_COLUMNS, "month")


LIVE_LOAD_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * REPLACE (
             timezone('Asia/Tbilisi', timezone('UTC', created_at)) AS created_at)
           FROM shop_transactions
           WHERE transaction_id IS NOT NULL AND order_id IS NOT NULL AND user_id IS NOT NULL
             AND product_id IS NOT NULL AND quantity BETWEEN 0 AND 255 AND price IS NOT NULL
             AND total_amount IS NOT NULL AND length(currency) = 3 AND payment_method IS NOT NULL
             AND transaction_status IS NOT NULL AND created_at IS NOT NULL)
SELECT *, CAST(year(timezone('UTC', created_at)) * 100 + month(timezone('UTC', created_at)) AS INTEGER) AS month
FROM t
"""


def parquet_scan(spark: SparkSession, data_dir: str, month_start: str = "2026-03-01 00:00:00",
                 status: str = "paid") -> DataFrame:
    """Stored sales rows of one calendar month and status, reading only four columns.

    The time range and the status are plain column predicates, so they reach the Parquet reader
    as pushed filters (row groups outside the month are skipped by their min/max statistics).
    """
    start = ts_literal(month_start)
    end = F.add_months(F.to_date(start), 1).cast("timestamp")
    return (spark.read.parquet(table_path(data_dir, SALES))
            .where((F.col("created_at") >= start) & (F.col("created_at") < end)
                   & (F.col("transaction_status") == status))
            .select("transaction_id", "user_id", "total_amount", "created_at"))


PARQUET_SCAN_SQL = """
SELECT transaction_id, user_id, total_amount, created_at FROM shop_transactions
WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
  AND transaction_status = 'paid'
"""


def csv_roundtrip(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Write every sales row as CSV with a header, and read the files back with the schema."""
    raw = load_table(spark, data_dir, SALES)
    dest = dest or new_work_dir(spark, "sales_csv")
    write_csv(raw, dest)
    return scan_csv(spark, dest, schema=raw.schema, timestamp_format=CSV_TIMESTAMP_FORMAT)


ALL_SALES_SQL = "SELECT * FROM shop_transactions"


def copy_reconcile(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Copy the sales table to a new location and confirm the copy holds the same rows."""
    source = load_table(spark, data_dir, SALES)
    dest = dest or new_work_dir(spark, "sales_copy")
    write_parquet(source, dest)
    return reconcile_tables(source, spark.read.parquet(dest))


COPY_RECONCILE_SQL = """
SELECT count(*) AS source_rows, count(*) AS copy_rows, CAST(0 AS BIGINT) AS missing,
       CAST(0 AS BIGINT) AS extra, true AS same
FROM shop_transactions
"""


def jdbc_copy(spark: SparkSession, data_dir: str, url: str, table: str = "shop_transactions",
              batch_size: int = 10000, read_parts: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Copy the sales lines (one per transaction) into a database table and read them back.

    The insert runs from every task in batches; the read splits ``transaction_id`` into
    ``read_parts`` ranges between its smallest and largest value, one query per task.
    """
    rows = unique_sales(spark, data_dir)
    write_jdbc(rows, url, table, batch_size=batch_size, properties=properties)
    bounds = rows.agg(F.min("transaction_id"), F.max("transaction_id")).first()
    back = scan_jdbc(spark, url, table, split_on="transaction_id", lower=bounds[0], upper=bounds[1],
                     parts=read_parts, properties=properties)
    return back.select(*[F.col(c).cast(t) for c, t in rows.dtypes])


# --- SQL composition: named sub-results and correlated subqueries ----------------------------

def run_sql(spark: SparkSession, sql: str, views: dict[str, DataFrame],
            args: dict[str, object] | None = None) -> DataFrame:
    """Run a SQL statement over DataFrames registered as temporary views, with named parameters."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})


USER_SEGMENTS_QUERY = """
WITH spend AS (
  SELECT user_id, sum(total_amount) AS spend FROM sales_lines GROUP BY user_id),
segments AS (
  SELECT user_id, spend,
         CASE WHEN spend < :small THEN 'small' WHEN spend < :large THEN 'medium' ELSE 'large' END AS segment
  FROM spend)
SELECT segment, count(*) AS users, CAST(sum(spend) AS DECIMAL(20,2)) AS spend
FROM segments GROUP BY segment
"""


def user_segments(spark: SparkSession, data_dir: str, small: str = "1000.00",
                  large: str = "10000.00") -> DataFrame:
    """Users per spend segment (below ``small``, below ``large``, the rest), with their spend.

    Written as named sub-results (a CTE) with the thresholds as SQL parameters.
    """
    return run_sql(spark, USER_SEGMENTS_QUERY, {"sales_lines": unique_sales(spark, data_dir)},
                   {"small": Decimal(small), "large": Decimal(large)})


USER_SEGMENTS_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions),
spend AS (SELECT user_id, sum(total_amount) AS spend FROM t GROUP BY user_id),
segments AS (SELECT user_id, spend,
                    CASE WHEN spend < 1000.00 THEN 'small' WHEN spend < 10000.00 THEN 'medium' ELSE 'large' END AS segment
             FROM spend)
SELECT segment, count(*) AS users, CAST(sum(spend) AS DECIMAL(20,2)) AS spend FROM segments GROUP BY segment
"""

ORDERS_ABOVE_USER_MEAN_QUERY = """
WITH orders AS (
  SELECT user_id, order_id, pmod(hash(order_id), 256) AS slice, sum(total_amount) AS order_total
  FROM sales_lines GROUP BY user_id, order_id),
slices AS (
  SELECT user_id, slice, sum(sum(order_total)) OVER (PARTITION BY user_id) AS total,
         sum(count(order_total)) OVER (PARTITION BY user_id) AS orders
  FROM orders GROUP BY user_id, slice)
SELECT o.user_id, o.order_id, CAST(o.order_total AS DECIMAL(20,2)) AS order_total
FROM orders o
WHERE EXISTS (SELECT 1 FROM slices s WHERE s.user_id = o.user_id AND s.slice = o.slice
              AND o.order_total * CAST(s.orders AS DECIMAL(12)) > s.total)
"""


def orders_above_user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose total is above the mean order total of the same user.

    A correlated subquery, which Spark turns into a join. Totals are multiplied instead of divided, so the
    comparison is exact. Each user's orders are dealt into slices that all know the user's total, so
    the orders of a very busy user meet it in many tasks instead of one.
    """
    lines = unique_sales(spark, data_dir, "user_id", "order_id", "total_amount")
    return run_sql(spark, ORDERS_ABOVE_USER_MEAN_QUERY, {"sales_lines": lines})


ORDERS_ABOVE_USER_MEAN_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions),
orders AS (SELECT user_id, order_id, sum(total_amount) AS order_total FROM t GROUP BY user_id, order_id)
SELECT o.user_id, o.order_id, CAST(o.order_total AS DECIMAL(20,2)) AS order_total
FROM orders o
WHERE o.order_total > (SELECT avg(i.order_total) FROM orders i WHERE i.user_id = o.user_id)
"""


# --- buyers and baskets -----------------------------------------------------------------------

COHORT_SCHEMA = "cohort int, month_no int, buyers long, cohort_size long, retention double"


def cohort_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per month of first purchase and number of months since, with their share of the cohort."""
    month = F.year("created_at") * 12 + F.month("created_at") - 1
    active = load_table(spark, data_dir, SALES).where("user_id IS NOT NULL AND created_at IS NOT NULL").select(
        "user_id", month.alias("month")).distinct()
    first = active.groupBy("user_id").agg(F.min("month").alias("first"))
    cells = active.join(first, "user_id").groupBy("first", (F.col("month") - F.col("first")).alias("month_no")).agg(
        F.count(F.lit(1)).alias("buyers"))
    # In month 0 every user of the cohort bought something.
    sizes = cells.where("month_no = 0").select("first", F.col("buyers").alias("cohort_size"))
    cohort = F.expr("first div 12 * 100 + first % 12 + 1").cast("int")
    return cells.join(sizes, "first").select(cohort.alias("cohort"), "month_no", "buyers", "cohort_size",
                                             (F.col("buyers") / F.col("cohort_size")).alias("retention"))


def cohort_retention(spark: SparkSession, data_dir: str, max_months: int = 1200) -> DataFrame:
    """The cohort table as a local frame, ready to chart, and back as a DataFrame.

    It has at most one row per pair of months, so its size depends on the years covered, not on sales.
    """
    local = fetch_result(cohort_table(spark, data_dir).orderBy("cohort", "month_no"), max_months * max_months)
    return spark.createDataFrame(local, COHORT_SCHEMA)


COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', timezone('UTC', created_at)) AS month FROM shop_transactions
           WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS first FROM m),
s AS (SELECT first, count(DISTINCT user_id) AS cohort_size FROM f GROUP BY first)
SELECT CAST(strftime(first, '%Y%m') AS INT) AS cohort, CAST(date_diff('month', first, month) AS INT) AS month_no,
       count(*) AS buyers, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM f JOIN s USING (first) GROUP BY first, month
"""


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought in the same order, with how much more often than by chance.

    Work grows with the pairs inside each order, which are few, never with the pairs of all products.
    """
    lines = load_table(spark, data_dir, SALES).where("order_id IS NOT NULL").select("order_id", "product_id").distinct()
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    pairs = baskets.where(F.size("products") > 1).select(
        F.posexplode("products").alias("at", "product_a"), "products").select("product_a", F.explode(
            F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count(F.lit(1)).alias("total"))
    lift = F.col("orders") * F.col("total") / (F.col("n_a") * F.col("n_b").cast("double"))
    return (pairs.join(counts.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
            .join(counts.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b")
            .join(F.broadcast(total))  # a single row
            .select("product_a", "product_b", "orders", lift.alias("lift")))


PRODUCT_PAIRS_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id FROM shop_transactions WHERE order_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM l GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
       count(*) * (SELECT count(DISTINCT order_id) FROM l) / (any_value(na.n) * CAST(any_value(nb.n) AS DOUBLE)) AS lift
FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY 1, 2
"""


def subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, revenue and buyers by month, currency and payment method, with all subtotals and the grand total.

    ``by_month``, ``by_currency`` and ``by_payment_method`` tell a subtotal from a group whose value is missing. Sales are
    summed up per buyer first. A buyer's sums then meet in one task, which marks the first of them in each group that the
    buyer belongs to, so a group has as many buyers as marks. Only the finest groups with their marks, never the buyers,
    are repeated for each of the eight ways to split them.
    """
    sales = unique_sales(spark, data_dir, "user_id", "currency", "payment_method", "total_amount", "created_at")
    keys = ["month", "currency", "payment_method"]
    marked = sales.withColumn("month", _month()).groupBy(*keys, "user_id").agg(
        F.count("*").alias("transactions"), F.sum("total_amount").alias("revenue")).repartition("user_id")
    # In order of all three keys, a buyer's sums of one group stand together where sales are split by the first key or the
    # first two, so three orders serve every way to split. The ways are numbered as by grouping_id.
    for order, by_one, by_two in [(["month", "currency", "payment_method"], 3, 1),
                                  (["currency", "payment_method", "month"], 5, 4),
                                  (["payment_method", "month", "currency"], 6, 2)]:
        in_order = Window.partitionBy("user_id").orderBy(*order)
        marked = marked.withColumns({"first_7": F.row_number().over(in_order) == 1,
                                     "before_one": F.lag(order[0]).over(in_order),
                                     "before_two": F.lag(order[1]).over(in_order)})
        first_by_one = F.col("first_7") | ~F.col("before_one").eqNullSafe(F.col(order[0]))
        first_by_two = first_by_one | ~F.col("before_two").eqNullSafe(F.col(order[1]))
        marked = marked.withColumns({f"first_{by_one}": first_by_one, f"first_{by_two}": first_by_two}).drop(
            "before_one", "before_two")
    finest = marked.withColumn("first_0", F.lit(True)).groupBy(*keys).agg(
        F.sum("transactions").alias("transactions"), F.sum("revenue").alias("revenue"),
        *[F.count(F.when(F.col(f"first_{way}"), F.col("user_id"))).alias(f"buyers_{way}") for way in range(8)])
    cube = finest.cube(*keys).agg(
        *[(F.grouping(key) == 0).alias(f"by_{key}") for key in keys], F.sum("transactions").alias("transactions"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.array(*[F.sum(f"buyers_{way}") for way in range(8)])[F.grouping_id()].alias("buyers"))
    return cube.select(*[f"by_{key}" for key in keys], *keys, "transactions", "revenue", "buyers")


SUBTOTALS_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) CAST(year(timezone('UTC', created_at)) * 100
             + month(timezone('UTC', created_at)) AS INTEGER) AS month, currency, payment_method, total_amount, user_id
           FROM shop_transactions)
SELECT grouping(month) = 0 AS by_month, grouping(currency) = 0 AS by_currency, grouping(payment_method) = 0 AS by_payment_method,
       month, currency, payment_method, count(*) AS transactions, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT user_id) AS buyers
FROM t GROUP BY CUBE (month, currency, payment_method)
"""
