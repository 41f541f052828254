"""One daily sales history per global item, from vendor A and the shop chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.expressions import col
from ledgerline.plans.consolidation import SALES_ROLLUP_UPSERT_SQL, run_sales_rollup_upsert
from ledgerline.plans.vendor_a import MASTER_CHANNEL_ID, WB_SALES_LOAD_SQL, run_wb_sales_load
from ledgerline.session import fresh_location
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import read_table

TABLE, WITHOUT_ITEM = "item_sales_daily", "sales_without_item"


def items_by_sku(bridge: DataFrame, products: DataFrame, channel: int = MASTER_CHANNEL_ID) -> DataFrame:
    """Distinct global items of each project's SKUs on a channel."""
    known = bridge.where((col("channel_id") == channel) & col("sku").isNotNull())
    items = products.where("cross_project_id is not null").select("product_id", col("cross_project_id").alias("item_id"))
    return known.join(items, "product_id").select(col("project").alias("project_name"), col("sku").alias("product_sku"), "item_id").distinct()


def consolidate_items(shop: DataFrame, vendor: DataFrame, bridge: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(history, vendor sales without an item) from the two sales tables.

    A vendor sale whose SKU belongs to several items counts in full for each."""
    named = vendor.join(items_by_sku(bridge, products), ["project_name", "product_sku"], "left")
    units, revenue = "decimal(38,4)", "decimal(38,2)"

    def rows(df: DataFrame, item: str, day: str, channel: str, sold: str, earned: str) -> DataFrame:
        return df.select(
            col(item).alias("item_id"), col(day).alias("day"), F.lit(channel).alias("channel"),
            col(sold).cast(units).alias("units"), col(earned).cast(revenue).alias("revenue"),
        )

    both = rows(shop, "product_id", "date", "SHOP", "amount", "revenue_in_shop_price").unionByName(
        rows(named.where("item_id is not null"), "item_id", "sale_date", "WB", "sales_amount", "sales_revenue")
    )
    history = both.groupBy("item_id", "day", "channel").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast(units).alias("units"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(revenue).alias("revenue")
    )
    return history, named.where("item_id is null").select(*vendor.columns)


def run_item_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both sales tables and write the items' daily history, with unassigned sales beside it."""
    tables = [read_table(spark, data_dir, n) for n in ("sku_bridge", "brand_products")]
    history, without = consolidate_items(run_sales_rollup_upsert(spark, data_dir), run_wb_sales_load(spark, data_dir), *tables)
    store = TableStore(spark, fresh_location(spark, "item-sales"))
    store.replace(TABLE, history)
    store.replace(WITHOUT_ITEM, without)
    return store.read(TABLE)


ITEM_SALES_DAILY_SQL = f"""
WITH shop(item_id, date, shop_name, consultant_name, country, purchase_revenue, revenue, units) AS ({SALES_ROLLUP_UPSERT_SQL}),
vendor AS ({WB_SALES_LOAD_SQL}),
items AS (
  SELECT DISTINCT b.project, b.sku, p.cross_project_id AS item_id FROM sku_bridge b JOIN brand_products p USING (product_id)
  WHERE b.channel_id = 1 AND b.sku IS NOT NULL AND p.cross_project_id IS NOT NULL
),
both_channels AS (
  SELECT item_id, date AS day, 'SHOP' AS channel, units, revenue FROM shop
  UNION ALL SELECT i.item_id, v.sale_date, 'WB', v.sales_amount, v.sales_revenue
  FROM vendor v JOIN items i ON v.project_name = i.project AND v.product_sku = i.sku
)
SELECT item_id, day, channel, coalesce(sum(units), 0) AS units, coalesce(sum(revenue), 0) AS revenue
FROM both_channels GROUP BY ALL"""
