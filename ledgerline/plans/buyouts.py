"""Vendor A buyouts: does the daily report agree with the single sale records, and what
will open orders still bring in?
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import col
from ledgerline.plans.vendor_a import ORDERS_CTE, current_sales, normalize_orders, normalize_sales
from ledgerline.sources.tables import read_table

PRODUCT_DAY = ["project_name", "product_id", "order_date"]


def reconcile(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """The current order report beside the current sale records, per product and order day.

    Both sides are stacked and summed by key in one exchange, so keys of one side only need no
    outer join. A null counts as 0. ``status`` tells whether orders, buyouts and revenue agree."""
    zero, money = F.lit(0).cast("bigint"), "decimal(29,2)"
    nothing = F.lit(0).cast(money)
    report = orders.select(
        *PRODUCT_DAY, F.lit(1).alias("in_report"), F.lit(0).alias("in_records"), col("orders_amount").alias("report_orders"),
        zero.alias("record_orders"), col("sales_amount").alias("report_buyouts"), zero.alias("record_buyouts"),
        col("sales_revenue").cast(money).alias("report_revenue"), nothing.alias("record_revenue"),
    )
    records = sales.select(
        *PRODUCT_DAY, F.lit(0).alias("in_report"), F.lit(1).alias("in_records"), zero.alias("report_orders"),
        col("products_count").alias("record_orders"), zero.alias("report_buyouts"),
        F.when(col("sale_date").isNotNull(), col("products_count")).alias("record_buyouts"),
        nothing.alias("report_revenue"), col("sale_cost").cast(money).alias("record_revenue"),
    )
    pairs = [("report_orders", "record_orders"), ("report_buyouts", "record_buyouts"), ("report_revenue", "record_revenue")]
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(report.schema[c].dataType).alias(c) for pair in pairs for c in pair]
    both = report.unionByName(records).groupBy(*PRODUCT_DAY).agg(F.max("in_report").alias("in_report"), F.max("in_records").alias("in_records"), *sums)
    equal = (col("report_orders") == col("record_orders")) & (col("report_buyouts") == col("record_buyouts"))
    equal = equal & (col("report_revenue") == col("record_revenue"))
    status = (
        F.when(col("in_records") == 0, "report_only").when(col("in_report") == 0, "records_only")
        .when(equal, "equal").otherwise("different")
    )
    return both.select(
        *PRODUCT_DAY, "report_orders", "record_orders", "report_buyouts", "record_buyouts",
        col("report_revenue").cast("decimal(19,2)").alias("report_revenue"), "record_revenue", status.alias("status"),
    )


def expected_revenue(sales: DataFrame) -> DataFrame:
    """Per project what its open orders should still bring in, from ``current_sales``.

    Earlier orders tell for each age in days which share of the orders still open was bought out
    then. An open order of some age is bought out later unless it would stay open to the greatest age
    seen. Orders are first summed by age, so the windows hold one row per project and day of age."""
    known = F.coalesce("sale_date", F.to_date("fetched_at"))
    aged = sales.withColumn("age", F.datediff(known, "order_date")).where("age >= 0").withColumn("open", col("sale_date").isNull())
    cost = F.when(col("open"), col("order_cost"))
    ages = aged.groupBy("project_name", "age").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("open").alias("open_orders"), F.coalesce(F.sum(cost), F.lit(0)).alias("open_value")
    )
    by_age = Window.partitionBy("project_name").orderBy("age")
    at_risk = F.sum("orders").over(by_age.rowsBetween(0, Window.unboundedFollowing))
    ages = ages.withColumn("stay", 1 - (col("orders") - col("open_orders")) / at_risk)
    ages = ages.withColumn("open_share", F.product("stay").over(by_age.rowsBetween(Window.unboundedPreceding, 0)))
    ages = ages.withColumn("last_share", F.min_by("open_share", -col("age")).over(Window.partitionBy("project_name")))
    later = F.when(col("open_orders") > 0, col("open_value").cast("double") * (1 - col("last_share") / col("open_share")))
    return ages.groupBy("project_name").agg(
        F.sum("open_orders").alias("open_orders"),
        F.sum("open_value").cast("decimal(29,2)").alias("open_value"),
        F.coalesce(F.sum(later), F.lit(0.0)).alias("expected_revenue"),
    )


def run_wb_sales_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor A's order report against its sale records."""
    orders = normalize_orders(read_table(spark, data_dir, "wb_order_report"))
    return reconcile(orders, normalize_sales(read_table(spark, data_dir, "wb_sale_rows")))


def run_wb_expected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue still to come from vendor A orders that are open."""
    return expected_revenue(current_sales(read_table(spark, data_dir, "wb_sale_rows")))


# ---------------------------------------------------------------- reference SQL

WB_SALES_RECONCILE_SQL = "WITH " + ORDERS_CTE + """,
recorded AS (
  SELECT project_name, product_id, order_date, sum(products_count) AS n, sum(products_count) FILTER (sale_date IS NOT NULL) AS bought,
         sum(sale_cost) AS revenue FROM sales GROUP BY ALL
),
both_sides AS (
  SELECT coalesce(o.project_name, r.project_name) AS project_name, coalesce(o.product_id, r.product_id) AS product_id,
         coalesce(o.order_date, r.order_date) AS order_date, o.project_name AS in_report, r.project_name AS in_records,
         coalesce(o.orders_amount, 0) AS report_orders, coalesce(r.n, 0) AS record_orders,
         coalesce(o.sales_amount, 0) AS report_buyouts, coalesce(r.bought, 0) AS record_buyouts,
         coalesce(o.sales_revenue, 0) AS report_revenue, coalesce(r.revenue, 0) AS record_revenue
  FROM orders o FULL JOIN recorded r USING (project_name, product_id, order_date)
)
SELECT project_name, product_id, order_date, report_orders, record_orders, report_buyouts, record_buyouts, report_revenue, record_revenue,
       CASE WHEN in_records IS NULL THEN 'report_only' WHEN in_report IS NULL THEN 'records_only'
            WHEN report_orders = record_orders AND report_buyouts = record_buyouts AND report_revenue = record_revenue
            THEN 'equal' ELSE 'different' END AS status
FROM both_sides"""

WB_EXPECTED_REVENUE_SQL = "WITH " + ORDERS_CTE + """,
fetches AS (SELECT srid, max(fetched_at) AS fetched_at FROM wb_sale_rows GROUP BY srid),
aged AS (
  SELECT project_name, order_cost, sale_date IS NULL AS open,
         coalesce(sale_date, CAST(fetched_at AS DATE)) - order_date AS age
  FROM sales JOIN fetches USING (srid)
),
counted AS (SELECT * FROM aged WHERE age >= 0),
days AS (SELECT DISTINCT project_name, age FROM counted),
hazards AS (
  SELECT d.project_name, d.age, 1 - sum(CASE WHEN c.age = d.age AND NOT c.open THEN 1 ELSE 0 END) / count(*) AS stay
  FROM days d JOIN counted c ON c.project_name = d.project_name AND c.age >= d.age GROUP BY ALL
),
shares AS (
  SELECT h.project_name, h.age, product(k.stay) AS open_share
  FROM hazards h JOIN hazards k ON k.project_name = h.project_name AND k.age <= h.age GROUP BY ALL
),
ends AS (SELECT project_name, arg_max(open_share, age) AS last_share FROM shares GROUP BY project_name)
SELECT project_name, count(*) FILTER (open) AS open_orders, coalesce(sum(order_cost) FILTER (open), 0) AS open_value,
       coalesce(sum(CASE WHEN open THEN CAST(order_cost AS DOUBLE) * (1 - last_share / open_share) END), 0) AS expected_revenue
FROM counted JOIN shares USING (project_name, age) JOIN ends USING (project_name) GROUP BY project_name"""
