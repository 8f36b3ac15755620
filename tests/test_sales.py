"""Sales jobs against DuckDB statements of the same results."""

import pytest

from tidepool.plans import sales
from tidepool.sources.tables import load_table
from tests.oracle import assert_same, duckdb_rows, plan_text, spark_rows

EXACT = [
    (sales.revenue_5min, sales.REVENUE_5MIN_SQL, True),
    (sales.hourly_local, sales.HOURLY_LOCAL_SQL, False),
    (sales.monthly_summary, sales.MONTHLY_SUMMARY_SQL, False),
    (sales.top_users, sales.TOP_USERS_SQL, True),
    (sales.high_value_users, sales.HIGH_VALUE_USERS_SQL, False),
    (sales.product_rank_monthly, sales.PRODUCT_RANK_MONTHLY_SQL, False),
    (sales.user_running_total, sales.USER_RUNNING_TOTAL_SQL, False),
    (sales.payment_method_counts, sales.PAYMENT_METHOD_COUNTS_SQL, False),
    (sales.global_stats, sales.GLOBAL_STATS_SQL, False),
    (sales.line_total_mismatch, sales.LINE_TOTAL_MISMATCH_SQL, False),
    (sales.order_totals, sales.ORDER_TOTALS_SQL, False),
    (sales.load_rejects, sales.LOAD_REJECTS_SQL, False),
    (sales.bulk_load, sales.BULK_LOAD_SQL, False),
    (sales.live_load, sales.LIVE_LOAD_SQL, False),
    (sales.parquet_scan, sales.PARQUET_SCAN_SQL, False),
    (sales.csv_roundtrip, sales.ALL_SALES_SQL, False),
    (sales.copy_reconcile, sales.COPY_RECONCILE_SQL, False),
    (sales.user_segments, sales.USER_SEGMENTS_SQL, False),
    (sales.orders_above_user_mean, sales.ORDERS_ABOVE_USER_MEAN_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", EXACT, ids=[j.__name__ for j, _, _ in EXACT])
def test_sales_matches_sql(spark, data_dir, job, sql, ordered):
    assert_same(job(spark, data_dir), sql, data_dir, ordered=ordered)


def test_distinct_buyers_close_to_exact(spark, data_dir):
    got = dict(spark_rows(sales.distinct_buyers_approx(spark, data_dir))[1])
    _, exact = duckdb_rows(
        "SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(DISTINCT user_id) "
        "FROM shop_transactions GROUP BY 1", data_dir)
    assert len(got) == len(exact)
    for day, n in exact:
        estimate = got[day]
        if n < 100:
            assert estimate == n
        else:
            assert abs(estimate - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark, data_dir):
    _, rows = spark_rows(sales.amount_quantiles_approx(spark, data_dir))
    _, values = duckdb_rows(
        "WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions) "
        "SELECT currency, list(CAST(total_amount AS DOUBLE) ORDER BY total_amount) FROM t GROUP BY 1",
        data_dir)
    sorted_by_currency = {c: v for c, v in values}
    import math
    for currency, n, p50, p95 in rows:
        totals = sorted_by_currency[currency]
        assert n == len(totals)
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, p50), (0.95, p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(totals) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_revenue_scan_pushes_time_filter(spark, small_dir):
    plan = plan_text(sales.revenue_5min(spark, small_dir))
    assert "GreaterThanOrEqual(created_at" in plan and "LessThanOrEqual(created_at" in plan


def test_parquet_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    plan = plan_text(sales.parquet_scan(spark, small_dir))
    assert "EqualTo(transaction_status,paid)" in plan
    assert "ReadSchema: struct<transaction_id:bigint,user_id:bigint,total_amount:decimal(10,2)," \
           "transaction_status:string,created_at:timestamp>" in plan


def test_live_load_resumes_and_stores_copies_once(spark, data_dir, tmp_path):
    # The table as it arrives: two files, the second of which repeats some lines of the first.
    lines = load_table(spark, data_dir, "shop_transactions")
    landing, work = tmp_path / "in", str(tmp_path / "work")
    arriving = str(landing / "shop_transactions.parquet")
    lines.where("transaction_id % 3 < 2 OR transaction_id IS NULL").coalesce(1).write.parquet(arriving)
    first = sales.live_load(spark, str(landing), work_dir=work).count()
    lines.where("transaction_id % 3 > 0").coalesce(1).write.mode("append").parquet(arriving)
    stored = sales.live_load(spark, str(landing), work_dir=work)
    assert 0 < first < stored.count()
    assert_same(stored, sales.LIVE_LOAD_SQL, data_dir)
    rejects = spark.read.parquet(f"{work}/rejects")
    assert rejects.where("reason IS NULL").count() == 0 < rejects.count()
    assert spark.read.parquet(f"{work}/sales").select("month").distinct().count() == len(
        [d for d in (tmp_path / "work" / "sales").iterdir() if d.name.startswith("month=")])


def test_means_are_not_rounded(spark, tmp_path):
    # One of 30,000 made-up orders is a cent smaller, so all others are above the mean by less than a millionth.
    lines = spark.range(30_000).selectExpr("id AS transaction_id", "CAST(id AS STRING) AS order_id", "7L AS user_id",
                                           "CAST(if(id = 0, 0.99, 1.00) AS DECIMAL(10,2)) AS total_amount")
    lines.write.parquet(str(tmp_path / "shop_transactions.parquet"))
    assert sales.orders_above_user_mean(spark, str(tmp_path)).count() == 29_999
