"""Marketplace order analytics: transaction dedup and order-value quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expressions import col
from ledgerline.operators.keyed import lowest_per_key

# Relative accuracy of percentile_approx is 1 / accuracy of the group's rank range.
QUANTILE_ACCURACY = 10_000


def dedup_orders(orders: DataFrame) -> DataFrame:
    """One row per transaction id: the lowest of its rows by the other columns
    in table order, nulls last (exact repeats collapse)."""
    return lowest_per_key(orders, ["transaction_id"])


def order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per payment method (null is its own group): exact row count and
    approximate median and 90th percentile of transaction revenue. The sketch
    is merged map-side, so a method holding most orders is never gathered whole."""
    rows = dedup_orders(orders).where(col("total_revenue").isNotNull())
    q = F.percentile_approx(col("total_revenue").cast("double"), [0.5, 0.9], accuracy)
    return rows.groupBy("payment_method").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "payment_method", "n", col("__q")[0].alias("p50"), col("__q")[1].alias("p90")
    )


def run_approx_order_value_quantiles(spark, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of transaction revenue per payment method."""
    from ledgerline.sources.tables import read_table

    return order_value_quantiles(read_table(spark, data_dir, "market_orders"))


# Exact quantiles for checking the approximation: with the group's values sorted,
# the approximate answer must lie within 1% of the group size of the exact rank.
EXACT_ORDER_VALUE_RANKS_SQL = """
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY date NULLS LAST,
    product_id NULLS LAST, category NULLS LAST, product_name NULLS LAST, units_sold NULLS LAST, price NULLS LAST,
    total_revenue NULLS LAST, region NULLS LAST, payment_method NULLS LAST) AS rn FROM market_orders) WHERE rn = 1
    AND total_revenue IS NOT NULL)
SELECT payment_method, CAST(total_revenue AS DOUBLE) AS v,
       row_number() OVER (PARTITION BY payment_method ORDER BY total_revenue) AS pos,
       count(*) OVER (PARTITION BY payment_method) AS n
FROM d
"""
