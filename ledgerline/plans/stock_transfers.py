"""Moving stock between stores: who has spare stock, who runs short, and who sends how much to whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import col
from ledgerline.plans.marts import marts_from, marts_sql

QUANTITY = "decimal(38,4)"


def stock_balance(mart: DataFrame, cover_days: int) -> DataFrame:
    """Per store and product the stock beyond ``cover_days`` of forecast demand, by the latest row that has both."""
    known = mart.where("inventory_level is not null and demand_forecast is not null")
    latest = known.groupBy("product_id", "store_id").agg(F.max_by(F.struct("inventory_level", "demand_forecast"), "date").alias("r"))
    positive = lambda c: F.greatest(col(c), F.lit(0))
    rows = latest.select("product_id", "store_id", "r.*")
    return rows.select("product_id", "store_id", (positive("inventory_level") - cover_days * positive("demand_forecast")).cast(QUANTITY).alias("balance"))


def transfer_plan(mart: DataFrame, cover_days: int = 14) -> DataFrame:
    """Per product, transfers from stores with spare stock to stores that are short.

    Both kinds are lined up by size, each taking a stretch as long as its balance; where two stretches
    overlap, the overlap is sent. Both lines are cut at every start in either, so each piece has one
    giver and one receiver and no pairs of stores are compared."""
    size = F.abs("balance")
    mine = Window.partitionBy("product_id", col("balance") > 0).orderBy(size.desc(), col("store_id"))
    start = F.coalesce(F.sum(size).over(mine.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast(QUANTITY)
    lines = stock_balance(mart, cover_days).where("balance <> 0").withColumn("start", start)
    cuts = lines.groupBy("product_id", "start").agg(
        F.max(F.when(col("balance") > 0, col("store_id"))).alias("giver"),
        F.max(F.when(col("balance") < 0, col("store_id"))).alias("receiver"),
        F.sum(F.greatest("balance", F.lit(0))).alias("spare"),
        F.sum(F.greatest(-col("balance"), F.lit(0))).alias("short"),
    )
    product, in_order = Window.partitionBy("product_id"), Window.partitionBy("product_id").orderBy("start")
    pieces = cuts.select(
        "product_id",
        F.last("giver", ignorenulls=True).over(in_order).alias("from_store_id"),
        F.last("receiver", ignorenulls=True).over(in_order).alias("to_store_id"),
        "start",
        F.lead("start").over(in_order).alias("next"),
        F.least(F.sum("spare").over(product), F.sum("short").over(product)).alias("end"),
    )
    quantity = (F.least("next", "end") - col("start")).cast(QUANTITY)
    return pieces.select("product_id", "from_store_id", "to_store_id", quantity.alias("quantity")).where("quantity > 0")


def run_store_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers that level the stores' stock for the next two weeks."""
    return transfer_plan(marts_from(spark, data_dir)["mart_inventory_vs_demand"])


STORE_TRANSFER_PLAN_SQL = marts_sql(
    """,
latest AS (
  SELECT product_id, store_id, greatest(inventory_level, 0) - 14 * greatest(demand_forecast, 0) AS balance FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, store_id ORDER BY date DESC) AS rn
    FROM mart_inventory_vs_demand WHERE inventory_level IS NOT NULL AND demand_forecast IS NOT NULL) WHERE rn = 1
),
lines AS (
  SELECT *, sum(abs(balance)) OVER (PARTITION BY product_id, balance > 0 ORDER BY abs(balance) DESC, store_id) AS stop
  FROM latest WHERE balance <> 0
)
SELECT g.product_id, g.store_id AS from_store_id, r.store_id AS to_store_id,
       least(g.stop, r.stop) - greatest(g.stop - g.balance, r.stop + r.balance) AS quantity
FROM lines g JOIN lines r ON g.product_id = r.product_id AND g.balance > 0 AND r.balance < 0
WHERE least(g.stop, r.stop) > greatest(g.stop - g.balance, r.stop + r.balance)
"""
)
