"""How many buyers periods share, and how well visits turn into sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import month_key
from tidepool.operators.sketches import compare_periods, daily_members, period_members
from tidepool.plans.sales import MONEY, SALES, unique_sales
from tidepool.session import new_work_dir
from tidepool.sinks.files import write_parquet, write_sorted_partitions
from tidepool.sources.tables import load_table


# --- shared buyers ----------------------------------------------------------------------------

def store_daily_buyers(spark: SparkSession, data_dir: str, dest: str) -> DataFrame:
    """Store one summary of the buyers per UTC day, and return the stored rows ``day, members``."""
    sales = load_table(spark, data_dir, SALES).select(F.to_date("created_at").alias("day"), "user_id")
    return spark.read.parquet(write_parquet(daily_members(sales, "day", "user_id"), dest))


def buyers_of_ranges(daily: DataFrame, a: tuple[dt.date, dt.date], b: tuple[dt.date, dt.date]) -> DataFrame:
    """How many buyers two ranges of days (both ends included) share or don't share, from the stored summaries.

    One row ``shared, only_a, only_b``; none if a range has no buyers.
    """
    spark = daily.sparkSession
    periods = spark.createDataFrame([("a", *a), ("b", *b)], "period string, first_day date, last_day date")
    pair = spark.createDataFrame([("a", "b")], "a string, b string")
    return compare_periods(period_members(daily, periods), pair).drop("a", "b")


def buyer_overlap(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """How many buyers any two months share or don't share, answered from small stored summaries per day.

    Exact up to about 250,000 buyers in both months together; beyond that, within 1% of that number.
    """
    daily = store_daily_buyers(spark, data_dir, work_dir or new_work_dir(spark, "daily_buyers"))
    months = daily.select(month_key(F.col("day")).alias("period"), F.trunc("day", "month").alias("first_day"),
                          F.last_day("day").alias("last_day")).distinct()
    # A single row holds all months, so that no month has to meet every other in a join.
    pairs = months.agg(F.collect_set("period").alias("all")).select("all", F.explode("all").alias("a")).select(
        "a", F.explode(F.expr("filter(all, b -> b > a)")).alias("b"))
    return compare_periods(period_members(daily, months), pairs).withColumnsRenamed({"a": "month_a", "b": "month_b"})


BUYER_OVERLAP_SQL = """
WITH t AS (SELECT DISTINCT CAST(year(timezone('UTC', created_at)) * 100 + month(timezone('UTC', created_at)) AS INTEGER)
             AS month, user_id FROM shop_transactions WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
n AS (SELECT month, count(*) AS n FROM t GROUP BY month),
s AS (SELECT a.month AS month_a, b.month AS month_b, count(*) AS shared
      FROM t a JOIN t b ON a.user_id = b.user_id AND a.month < b.month GROUP BY 1, 2)
SELECT a.month AS month_a, b.month AS month_b, CAST(coalesce(shared, 0) AS DOUBLE) AS shared,
       CAST(a.n - coalesce(shared, 0) AS DOUBLE) AS only_a, CAST(b.n - coalesce(shared, 0) AS DOUBLE) AS only_b
FROM n a JOIN n b ON a.month < b.month LEFT JOIN s ON s.month_a = a.month AND s.month_b = b.month
"""


# --- visits and sales -------------------------------------------------------------------------

def store_sales_by_month(spark: SparkSession, data_dir: str, dest: str) -> str:
    """Store what each sale contributes to daily figures in one folder per month."""
    sales = unique_sales(spark, data_dir, "order_id", "total_amount", "created_at").where("created_at IS NOT NULL")
    return write_sorted_partitions(sales.withColumn("month", month_key(F.col("created_at"))), dest, "month",
                                   ["created_at", "transaction_id"])


def conversion(views: DataFrame, sales: DataFrame) -> DataFrame:
    """Orders and revenue per day beside the page views of that day.

    ``sales`` is stored by month. The months that the views cover are found while the query runs, and only
    their folders are read.
    """
    days = views.where("event_date IS NOT NULL").groupBy(F.col("event_date").alias("day")).agg(
        F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("views"))
    # Spark prunes folders by the other side of a join only if that side has a comparison.
    covered = views.select(month_key(F.col("event_date")).alias("month")).where("month > 0").distinct()
    orders = sales.join(F.broadcast(covered), "month").groupBy(F.to_date("created_at").alias("day"), "order_id").agg(
        F.sum("total_amount").alias("revenue"))
    sold = orders.groupBy("day").agg(F.count("order_id").alias("orders"), F.sum("revenue").alias("revenue"))
    count = F.coalesce("orders", F.lit(0).cast("long"))
    return days.join(sold, "day", "left").select(
        "day", "views", count.alias("orders"), F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
        F.try_divide(count * F.lit(1000.0), "views").alias("orders_per_1000_views"))


def page_view_conversion(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Orders and revenue per day beside the page views of that day, to see how well visits turn into sales."""
    stored = store_sales_by_month(spark, data_dir, work_dir or new_work_dir(spark, "sales_by_month"))
    return conversion(load_table(spark, data_dir, "page_view_deltas"), spark.read.parquet(stored))


PAGE_VIEW_CONVERSION_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) CAST(timezone('UTC', created_at) AS DATE) AS day, order_id, total_amount
           FROM shop_transactions),
s AS (SELECT day, count(DISTINCT order_id) AS orders, sum(total_amount) AS revenue FROM t GROUP BY day),
v AS (SELECT event_date AS day, CAST(sum(views) AS BIGINT) AS views FROM page_view_deltas GROUP BY 1)
SELECT v.day, v.views, coalesce(s.orders, 0) AS orders, CAST(coalesce(s.revenue, 0) AS DECIMAL(20,2)) AS revenue,
       CASE WHEN v.views <> 0 THEN coalesce(s.orders, 0) * 1000.0::DOUBLE / v.views END AS orders_per_1000_views
FROM v LEFT JOIN s USING (day)
"""
