"""Vendor A (WB) marketplace feed: order reports, sale records and the catalog.

Every daily run re-reads a 45-day window, so the landed tables hold many
fetches of the same product-day or sale record; the current value of a key is
the one from its latest fetch. Matched orders and daily sales are gated per
project on repeated keys (one bad project must not block the others) and the
passing projects are upserted into the order and sales tables. All projects
run in one job: the project is part of every join and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.schemas import schema_of
from ledgerline.functions.expressions import col, guarded_ratio, masked_amount, moscow_midnight_bounds
from ledgerline.operators.keyed import duplicate_rows, latest_per_key, upsert
from ledgerline.sources.store import TableStore

CHANNEL = "WB"
MASTER_CHANNEL_ID = 1

ORDER_COLUMNS = [
    "project_name", "product_id", "order_date", "orders_amount", "orders_revenue", "sales_amount",
    "sales_revenue", "channel_shortname",
]
SALE_COLUMNS = [
    "srid", "project_name", "order_date", "product_id", "order_cost", "sale_date", "products_count", "sale_cost",
]
ENRICHED_COLUMNS = [
    "order_date", "product_id", "product_sku", "product_name", "project_name", "channel_shortname",
    "orders_amount", "orders_revenue", "sales_amount", "sales_revenue",
]
ORDER_GATE_KEY = ["order_date", "product_sku", "channel_shortname"]
SALES_GATE_KEY = ["sale_date", "product_sku", "channel_shortname"]
ORDERS_TARGET = (
    "order_date date, product_sku string, product_name string, project_name string, channel_shortname string, "
    "orders_amount bigint, orders_revenue decimal(19,2), sales_amount bigint, sales_revenue decimal(19,2), "
    "use_barcodes boolean"
)
SALES_TARGET = (
    "sale_date date, product_sku string, product_name string, project_name string, channel_shortname string, "
    "sales_amount bigint, sales_revenue decimal(29,2), use_barcodes boolean"
)


def normalize_orders(report: DataFrame) -> DataFrame:
    """Current order report: per (project, product, day) the latest fetch, ties
    to the lowest row; renamed fields, date-cut, id as text, channel tag."""
    rows = report.select(
        col("project").alias("project_name"),
        col("nmID").cast("string").alias("product_id"),
        F.to_date(col("dt")).alias("order_date"),
        col("ordersCount").alias("orders_amount"),
        col("ordersSumRub").alias("orders_revenue"),
        col("buyoutsCount").alias("sales_amount"),
        col("buyoutsSumRub").alias("sales_revenue"),
        F.lit(CHANNEL).alias("channel_shortname"),
        "fetched_at",
    )
    return latest_per_key(rows, ["project_name", "product_id", "order_date"], "fetched_at", ORDER_COLUMNS).select(
        *ORDER_COLUMNS
    )


def current_sales(sale_rows: DataFrame) -> DataFrame:
    """Current sale records with the time of their fetch: per srid the latest one; the
    cost counts as sold only when a sale date exists."""
    sale_date = F.to_date(col("sale_date"))
    rows = sale_rows.select(
        "srid",
        col("project").alias("project_name"),
        F.to_date(col("order_date")).alias("order_date"),
        col("product_id").cast("string").alias("product_id"),
        "order_cost",
        sale_date.alias("sale_date"),
        "products_count",
        masked_amount(sale_date, col("order_cost")).alias("sale_cost"),
        "fetched_at",
    )
    return latest_per_key(rows, ["srid"], "fetched_at", SALE_COLUMNS)


def normalize_sales(sale_rows: DataFrame) -> DataFrame:
    """Current sale records (see ``current_sales``)."""
    return current_sales(sale_rows).select(*SALE_COLUMNS)


def normalize_catalog(catalog: DataFrame, use_barcodes: bool = True) -> DataFrame:
    """Product id, SKU (barcode, or the seller's article) , name and project;
    exact repeats collapse."""
    sku = col("barcode") if use_barcodes else col("mp_sku")
    return catalog.select(
        col("project").alias("project_name"),
        col("mp_id").alias("product_id"),
        sku.alias("product_sku"),
        "product_name",
    ).distinct()


def enrich_orders(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Orders left-joined to the catalog on (project, product): one row per
    matching catalog row, or one with a null SKU; ``matched`` marks a SKU."""
    joined = orders.join(catalog, ["project_name", "product_id"], "left")
    return joined.select(*ENRICHED_COLUMNS, col("product_sku").isNotNull().alias("matched"))


def sales_daily(sales: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(daily, dropped): sales per sale date, SKU, name and project, and the
    joined rows with a null in any of the four."""
    joined = sales.join(catalog, ["project_name", "product_id"], "left")
    keys = ["sale_date", "product_sku", "product_name", "project_name"]
    complete = F.lit(True)
    for k in keys:
        complete = complete & col(k).isNotNull()
    daily = (
        joined.where(complete)
        .groupBy(*keys)
        .agg(
            F.coalesce(F.sum("products_count"), F.lit(0)).cast("bigint").alias("sales_amount"),
            F.coalesce(F.sum("sale_cost"), F.lit(0)).cast("decimal(29,2)").alias("sales_revenue"),
        )
        .withColumn("channel_shortname", F.lit(CHANNEL))
    )
    return daily, joined.where(~complete)


def gate(rows: DataFrame, gate_key: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(passing, duplicates, gated_projects): a project with two rows sharing
    the gate key loads nothing, and all its repeated rows are returned."""
    dups = duplicate_rows(rows, ["project_name", *gate_key])
    gated = dups.select("project_name").distinct()
    passing = rows.join(gated, "project_name", "left_anti")
    return passing, dups, gated


def gate_and_upsert(
    rows: DataFrame, gate_key: list[str], target: DataFrame, use_barcodes: bool = True
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(next target, duplicates, gated projects)."""
    passing, dups, gated = gate(rows, gate_key)
    batch = passing.withColumn("use_barcodes", F.lit(use_barcodes)).select(*target.columns)
    return upsert(target, batch, [*gate_key, "project_name"]), dups, gated


def orders_report(matched: DataFrame) -> DataFrame:
    return matched.select(
        "project_name", "order_date", "product_sku", "orders_amount", "orders_revenue", "sales_amount", "sales_revenue"
    )


def master_skus(bridge: DataFrame, channel_id: int = MASTER_CHANNEL_ID) -> DataFrame:
    return (
        bridge.where((col("channel_id") == channel_id) & col("sku").isNotNull())
        .select(col("project").alias("project_name"), col("sku").alias("product_sku"))
        .distinct()
    )


def unknown_skus(loaded: DataFrame, bridge: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(orders whose SKU is not a master SKU of their project, per-project
    counts of distinct known and missing SKUs)."""
    master = master_skus(bridge)
    unknown = loaded.join(master, ["project_name", "product_sku"], "left_anti").select(
        "project_name", "order_date", "product_sku", "product_name",
        "orders_amount", "orders_revenue", "sales_amount", "sales_revenue",
    )
    found = loaded.select("project_name", "product_sku").distinct().join(
        master.withColumn("__known", F.lit(True)), ["project_name", "product_sku"], "left"
    )
    stats = found.groupBy("project_name").agg(
        F.lit(CHANNEL).alias("channel_shortname"),
        F.count_if(col("__known").isNotNull()).alias("known_skus"),
        F.count_if(col("__known").isNull()).alias("missing_skus"),
    )
    return unknown, stats


def buyout_rate(orders: DataFrame) -> DataFrame:
    """Weekly bought-out units over ordered units per project (weeks start Monday)."""
    weekly = orders.groupBy("project_name", F.date_trunc("week", col("order_date")).cast("date").alias("week_start")).agg(
        F.coalesce(F.sum("orders_amount"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("buyouts"),
    )
    return weekly.withColumn("buyout_rate", guarded_ratio(col("buyouts"), col("orders")))


def lookback(report: DataFrame, as_of: str = "2025-01-01", offset: int = 1, period: int = 45, column: str = "dt") -> DataFrame:
    """Rows inside the daily re-read window (see ``moscow_midnight_bounds``)."""
    start, end = moscow_midnight_bounds(as_of, offset, period)
    return report.where((col(column) >= start) & (col(column) < end))


def approx_distinct_products(report: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products with orders per project and month
    (HyperLogLog++; ``rsd`` is the relative standard deviation)."""
    return report.groupBy("project", F.trunc("dt", "month").alias("month")).agg(
        F.approx_count_distinct("nmID", rsd).cast("double").alias("distinct_products")
    )


class DailyFeed:
    """The whole vendor A daily job against a table store. Every write is an
    upsert or a full replace computed from the landed inputs, so a rerun, or a
    restart after a stop, leaves the same tables."""

    def __init__(self, spark: SparkSession, store: TableStore):
        self.spark = spark
        self.store = store

    def load_orders(self, matched: DataFrame, use_barcodes: bool = True) -> DataFrame:
        """Upsert matched orders of the projects that pass the gate, keep all repeated rows of
        the others for review, and return the gated projects."""
        target = self.store.read("wb_orders", _ddl(ORDERS_TARGET))
        orders, repeated, gated = gate_and_upsert(matched, ORDER_GATE_KEY, target, use_barcodes)
        self.store.replace("wb_orders", orders.checkpoint())
        self.store.replace("wb_order_duplicates", repeated)
        return gated

    def write_daily_sales(self, sale_rows: DataFrame, catalog: DataFrame) -> DataFrame:
        """Write the daily sales, and apart from them the rows without a date, SKU or name."""
        daily, dropped = sales_daily(normalize_sales(sale_rows), catalog)
        self.store.replace("wb_sales_daily", daily)
        self.store.replace("wb_sales_dropped", dropped)
        return self.store.read("wb_sales_daily")

    def load_sales(self, daily: DataFrame, use_barcodes: bool = True) -> DataFrame:
        """Like ``load_orders`` for daily sales."""
        target = self.store.read("wb_sales", _ddl(SALES_TARGET))
        sales, repeated, gated = gate_and_upsert(daily, SALES_GATE_KEY, target, use_barcodes)
        self.store.replace("wb_sales", sales.checkpoint())
        self.store.replace("wb_sales_duplicates", repeated)
        return gated

    def write_report(self, matched: DataFrame) -> DataFrame:
        self.store.replace("wb_orders_report", orders_report(matched))
        return self.store.read("wb_orders_report")

    def flag_unknown_skus(self, loaded: DataFrame, bridge: DataFrame) -> DataFrame:
        """Write the loaded orders with unknown SKUs and each project's counts of known and missing ones."""
        unknown, stats = unknown_skus(loaded, bridge)
        self.store.replace("wb_unknown_skus", unknown)
        self.store.replace("wb_sku_stats", stats)
        return self.store.read("wb_unknown_skus")

    def run(self, report, sale_rows, catalog, bridge, use_barcodes: bool = True) -> DataFrame:
        store = self.store
        cat = normalize_catalog(catalog, use_barcodes)
        enriched = enrich_orders(normalize_orders(report), cat).checkpoint()
        matched = enriched.where(col("matched")).drop("matched")
        orders_gated = self.load_orders(matched, use_barcodes)
        sales_gated = self.load_sales(self.write_daily_sales(sale_rows, cat), use_barcodes)
        self.write_report(matched)
        self.flag_unknown_skus(matched.join(orders_gated, "project_name", "left_anti"), bridge)
        store.replace("wb_unmatched_orders", enriched.where(~col("matched")))

        projects = report.select(col("project").alias("project_name")).union(
            sale_rows.select(col("project").alias("project_name"))
        ).distinct()

        def count_by(df, name):
            return df.groupBy("project_name").agg(F.count(F.lit(1)).alias(name))

        summary = (
            projects.join(count_by(store.read("wb_orders"), "orders_rows"), "project_name", "left")
            .join(count_by(store.read("wb_sales"), "sales_rows"), "project_name", "left")
            .join(orders_gated.withColumn("orders_gated", F.lit(True)), "project_name", "left")
            .join(sales_gated.withColumn("sales_gated", F.lit(True)), "project_name", "left")
            .join(count_by(store.read("wb_unmatched_orders"), "unmatched_orders"), "project_name", "left")
            .join(
                store.read("wb_unknown_skus").groupBy("project_name").agg(
                    F.count_distinct("product_sku").alias("missing_skus")
                ),
                "project_name",
                "left",
            )
        )
        return summary.select(
            "project_name",
            F.coalesce(col("orders_rows"), F.lit(0)).cast("bigint").alias("orders_rows"),
            F.coalesce(col("sales_rows"), F.lit(0)).cast("bigint").alias("sales_rows"),
            F.coalesce(col("orders_gated"), F.lit(False)).alias("orders_gated"),
            F.coalesce(col("sales_gated"), F.lit(False)).alias("sales_gated"),
            F.coalesce(col("unmatched_orders"), F.lit(0)).cast("bigint").alias("unmatched_orders"),
            F.coalesce(col("missing_skus"), F.lit(0)).cast("bigint").alias("missing_skus"),
        )


def _ddl(s: str):
    from pyspark.sql import types as T

    return schema_of(s)


# ---------------------------------------------------------------- jobs over a data folder


def _read(spark, data_dir, name):
    from ledgerline.sources.tables import read_table

    return read_table(spark, data_dir, name)


def _enriched(spark, data_dir):
    cat = normalize_catalog(_read(spark, data_dir, "wb_catalog"))
    return enrich_orders(normalize_orders(_read(spark, data_dir, "wb_order_report")), cat)


def run_wb_orders_normalize(spark, data_dir: str) -> DataFrame:
    """Current vendor A order report, latest fetch per product and day."""
    return normalize_orders(_read(spark, data_dir, "wb_order_report"))


def run_wb_sales_normalize(spark, data_dir: str) -> DataFrame:
    """Current vendor A sale records, latest fetch per record."""
    return normalize_sales(_read(spark, data_dir, "wb_sale_rows"))


def run_wb_catalog_normalize(spark, data_dir: str) -> DataFrame:
    """Vendor A catalog as product id, SKU, name and project."""
    return normalize_catalog(_read(spark, data_dir, "wb_catalog"))


def run_wb_orders_enrich(spark, data_dir: str) -> DataFrame:
    """Current vendor A orders with catalog SKU and name attached."""
    return _enriched(spark, data_dir)


def _feed(spark) -> DailyFeed:
    from ledgerline.session import fresh_location

    return DailyFeed(spark, TableStore(spark, fresh_location(spark, "wb-feed")))


def _matched(spark, data_dir):
    return _enriched(spark, data_dir).where(col("matched")).drop("matched").checkpoint()


def _daily_sales(feed: DailyFeed, data_dir) -> DataFrame:
    catalog = normalize_catalog(_read(feed.spark, data_dir, "wb_catalog"))
    return feed.write_daily_sales(_read(feed.spark, data_dir, "wb_sale_rows"), catalog)


def run_wb_sales_daily(spark, data_dir: str) -> DataFrame:
    """Write vendor A's daily sales, with incomplete rows in a table of their own."""
    return _daily_sales(_feed(spark), data_dir).select(
        "sale_date", "product_sku", "product_name", "project_name", "sales_amount", "sales_revenue", "channel_shortname"
    )


def run_wb_orders_load(spark, data_dir: str) -> DataFrame:
    """Gate and upsert matched vendor A orders; repeated rows go to a table for review."""
    feed = _feed(spark)
    feed.load_orders(_matched(spark, data_dir))
    return feed.store.read("wb_orders")


def run_wb_sales_load(spark, data_dir: str) -> DataFrame:
    """Gate and upsert vendor A daily sales; repeated rows go to a table for review."""
    feed = _feed(spark)
    feed.load_sales(_daily_sales(feed, data_dir))
    return feed.store.read("wb_sales")


def run_wb_orders_report(spark, data_dir: str) -> DataFrame:
    """Replace the order report by all matched orders."""
    return _feed(spark).write_report(_matched(spark, data_dir))


def run_wb_unknown_skus(spark, data_dir: str) -> DataFrame:
    """Write the loaded vendor A orders whose SKU is not a master SKU, and counts per project."""
    passing, _, _ = gate(_matched(spark, data_dir), ORDER_GATE_KEY)
    return _feed(spark).flag_unknown_skus(passing, _read(spark, data_dir, "sku_bridge"))


def run_wb_daily_feed(spark, data_dir: str) -> DataFrame:
    """Run the daily job into a fresh store."""
    from ledgerline.session import fresh_location

    feed = DailyFeed(spark, TableStore(spark, fresh_location(spark, "wb-feed")))
    args = [_read(spark, data_dir, n) for n in ("wb_order_report", "wb_sale_rows", "wb_catalog", "sku_bridge")]
    return feed.run(*args)


def run_wb_buyout_rate(spark, data_dir: str) -> DataFrame:
    """Weekly buyout rate per vendor A project."""
    return buyout_rate(normalize_orders(_read(spark, data_dir, "wb_order_report")))


def run_lookback_window(spark, data_dir: str) -> DataFrame:
    """Vendor A report rows inside the daily re-read window."""
    return lookback(_read(spark, data_dir, "wb_order_report"))


def run_approx_distinct_skus_by_project(spark, data_dir: str) -> DataFrame:
    """Estimated distinct vendor A products with orders per project and month."""
    return approx_distinct_products(_read(spark, data_dir, "wb_order_report"))


def unmatched_sku_backlog(enriched: DataFrame, bridge: DataFrame, shop_sales: DataFrame) -> DataFrame:
    """SKUs seen in vendor A orders or shop-chain sales but unknown to the SKU
    master, with row counts and first and last dates."""
    wb = enriched.where(col("matched")).join(master_skus(bridge), ["project_name", "product_sku"], "left_anti").select(
        F.lit("WB").alias("source"), col("product_sku").alias("sku"), col("order_date").alias("day")
    )
    shop_master = bridge.where((col("channel_id") == 8) & col("sku").isNotNull()).select(
        col("sku").alias("ga_sku")
    ).distinct()
    shop = shop_sales.where(col("ga_sku").isNotNull()).join(shop_master, "ga_sku", "left_anti").select(
        F.lit("SHOP").alias("source"), col("ga_sku").alias("sku"), col("date").alias("day")
    )
    return wb.unionByName(shop).groupBy("source", "sku").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("day").alias("first_date"), F.max("day").alias("last_date")
    )


def run_unmatched_sku_backlog(spark, data_dir: str) -> DataFrame:
    """SKUs seen in orders or shop sales but unknown to the SKU master."""
    return unmatched_sku_backlog(
        _enriched(spark, data_dir), _read(spark, data_dir, "sku_bridge"), _read(spark, data_dir, "shop_sales_batch")
    )


# ---------------------------------------------------------------- reference SQL

ORDERS_CTE = """
orders AS (
  SELECT project_name, product_id, order_date, orders_amount, orders_revenue, sales_amount, sales_revenue,
         channel_shortname FROM (
    SELECT project AS project_name, CAST(nmID AS VARCHAR) AS product_id, CAST(dt AS DATE) AS order_date,
           ordersCount AS orders_amount, ordersSumRub AS orders_revenue, buyoutsCount AS sales_amount,
           buyoutsSumRub AS sales_revenue, 'WB' AS channel_shortname,
           row_number() OVER (PARTITION BY project, nmID, CAST(dt AS DATE) ORDER BY fetched_at DESC,
             ordersCount NULLS LAST, ordersSumRub NULLS LAST, buyoutsCount NULLS LAST, buyoutsSumRub NULLS LAST) AS rn
    FROM wb_order_report) WHERE rn = 1
),
catalog AS (
  SELECT DISTINCT project AS project_name, mp_id AS product_id, barcode AS product_sku, product_name FROM wb_catalog
),
enriched AS (
  SELECT o.order_date, o.product_id, c.product_sku, c.product_name, o.project_name, o.channel_shortname,
         o.orders_amount, o.orders_revenue, o.sales_amount, o.sales_revenue, c.product_sku IS NOT NULL AS matched
  FROM orders o LEFT JOIN catalog c ON o.project_name = c.project_name AND o.product_id = c.product_id
),
matched AS (SELECT * EXCLUDE (matched) FROM enriched WHERE matched),
gated AS (
  SELECT DISTINCT project_name FROM matched
  GROUP BY project_name, order_date, product_sku, channel_shortname HAVING count(*) > 1
),
master AS (SELECT DISTINCT project AS project_name, sku AS product_sku FROM sku_bridge
           WHERE channel_id = 1 AND sku IS NOT NULL),
sales AS (
  SELECT srid, project_name, order_date, product_id, order_cost, sale_date, products_count, sale_cost FROM (
    SELECT srid, project AS project_name, CAST(order_date AS DATE) AS order_date,
           CAST(product_id AS VARCHAR) AS product_id, order_cost, CAST(sale_date AS DATE) AS sale_date,
           products_count, CASE WHEN sale_date IS NOT NULL THEN order_cost ELSE 0 END AS sale_cost,
           row_number() OVER (PARTITION BY srid ORDER BY fetched_at DESC, project NULLS LAST,
             CAST(order_date AS DATE) NULLS LAST, CAST(product_id AS VARCHAR) NULLS LAST, order_cost NULLS LAST,
             CAST(sale_date AS DATE) NULLS LAST, products_count NULLS LAST,
             CASE WHEN sale_date IS NOT NULL THEN order_cost ELSE 0 END NULLS LAST) AS rn
    FROM wb_sale_rows) WHERE rn = 1
),
daily AS (
  SELECT s.sale_date, c.product_sku, c.product_name, s.project_name,
         CAST(coalesce(sum(s.products_count), 0) AS BIGINT) AS sales_amount,
         CAST(coalesce(sum(s.sale_cost), 0) AS DECIMAL(29,2)) AS sales_revenue, 'WB' AS channel_shortname
  FROM sales s LEFT JOIN catalog c ON s.project_name = c.project_name AND s.product_id = c.product_id
  WHERE s.sale_date IS NOT NULL AND c.product_sku IS NOT NULL AND c.product_name IS NOT NULL
  GROUP BY s.sale_date, c.product_sku, c.product_name, s.project_name
),
sales_gated AS (
  SELECT DISTINCT project_name FROM daily
  GROUP BY project_name, sale_date, product_sku, channel_shortname HAVING count(*) > 1
)
"""

WB_ORDERS_NORMALIZE_SQL = "WITH " + ORDERS_CTE + " SELECT * FROM orders"
WB_SALES_NORMALIZE_SQL = "WITH " + ORDERS_CTE + " SELECT * FROM sales"
WB_CATALOG_NORMALIZE_SQL = "WITH " + ORDERS_CTE + " SELECT * FROM catalog"
WB_ORDERS_ENRICH_SQL = "WITH " + ORDERS_CTE + " SELECT * FROM enriched"
WB_SALES_DAILY_SQL = "WITH " + ORDERS_CTE + " SELECT * FROM daily"
WB_ORDERS_LOAD_SQL = "WITH " + ORDERS_CTE + """
SELECT order_date, product_sku, product_name, project_name, channel_shortname, orders_amount, orders_revenue,
       sales_amount, sales_revenue, true FROM matched WHERE project_name NOT IN (SELECT project_name FROM gated)
"""
WB_SALES_LOAD_SQL = "WITH " + ORDERS_CTE + """
SELECT sale_date, product_sku, product_name, project_name, channel_shortname, sales_amount, sales_revenue, true
FROM daily WHERE project_name NOT IN (SELECT project_name FROM sales_gated)
"""
WB_ORDERS_REPORT_SQL = "WITH " + ORDERS_CTE + """
SELECT project_name, order_date, product_sku, orders_amount, orders_revenue, sales_amount, sales_revenue FROM matched
"""
WB_UNKNOWN_SKUS_SQL = "WITH " + ORDERS_CTE + """
SELECT m.project_name, m.order_date, m.product_sku, m.product_name, m.orders_amount, m.orders_revenue,
       m.sales_amount, m.sales_revenue
FROM matched m WHERE m.project_name NOT IN (SELECT project_name FROM gated)
  AND NOT EXISTS (SELECT 1 FROM master s WHERE s.project_name = m.project_name AND s.product_sku = m.product_sku)
"""
WB_DAILY_FEED_SQL = "WITH " + ORDERS_CTE + """,
projects AS (SELECT project AS project_name FROM wb_order_report UNION SELECT project FROM wb_sale_rows)
SELECT p.project_name,
  (SELECT count(*) FROM matched m WHERE m.project_name = p.project_name
     AND p.project_name NOT IN (SELECT project_name FROM gated)),
  (SELECT count(*) FROM daily d WHERE d.project_name = p.project_name
     AND p.project_name NOT IN (SELECT project_name FROM sales_gated)),
  p.project_name IN (SELECT project_name FROM gated),
  p.project_name IN (SELECT project_name FROM sales_gated),
  (SELECT count(*) FROM enriched e WHERE e.project_name = p.project_name AND NOT e.matched),
  (SELECT count(DISTINCT m.product_sku) FROM matched m WHERE m.project_name = p.project_name
     AND p.project_name NOT IN (SELECT project_name FROM gated)
     AND NOT EXISTS (SELECT 1 FROM master s WHERE s.project_name = m.project_name AND s.product_sku = m.product_sku))
FROM projects p
"""
WB_BUYOUT_RATE_SQL = "WITH " + ORDERS_CTE + """
SELECT project_name, CAST(date_trunc('week', order_date) AS DATE) AS week_start,
       CAST(coalesce(sum(orders_amount), 0) AS BIGINT) AS orders, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS b,
       CASE WHEN coalesce(sum(orders_amount), 0) > 0
            THEN CAST(coalesce(sum(sales_amount), 0) AS DOUBLE) / coalesce(sum(orders_amount), 0) END
FROM orders GROUP BY project_name, CAST(date_trunc('week', order_date) AS DATE)
"""
LOOKBACK_WINDOW_SQL = """
SELECT * FROM wb_order_report WHERE dt >= TIMESTAMP '2024-11-16 00:00:00' AND dt < TIMESTAMP '2025-01-01 00:00:00'
"""
UNMATCHED_SKU_BACKLOG_SQL = "WITH " + ORDERS_CTE + """,
wb AS (
  SELECT 'WB' AS source, product_sku AS sku, order_date AS day FROM matched m
  WHERE NOT EXISTS (SELECT 1 FROM master s WHERE s.project_name = m.project_name AND s.product_sku = m.product_sku)
),
shop AS (
  SELECT 'SHOP' AS source, ga_sku AS sku, date AS day FROM shop_sales_batch
  WHERE ga_sku IS NOT NULL AND ga_sku NOT IN (SELECT sku FROM sku_bridge WHERE channel_id = 8 AND sku IS NOT NULL)
)
SELECT source, sku, count(*), min(day), max(day) FROM (SELECT * FROM wb UNION ALL SELECT * FROM shop)
GROUP BY source, sku
"""
APPROX_DISTINCT_EXACT_SQL = """
SELECT project, CAST(date_trunc('month', dt) AS DATE) AS month, CAST(count(DISTINCT nmID) AS DOUBLE)
FROM wb_order_report GROUP BY project, CAST(date_trunc('month', dt) AS DATE)
"""


# ---------------------------------------------------------------- re-read window sizing


def fetch_drift(report: DataFrame) -> DataFrame:
    """How long vendor A order-report rows keep changing after their day.

    Per (project, product, day), the final values are those of the latest
    fetch; the row settles at the first fetch after the last one that still
    differed from the final values (or at its first fetch when none did).
    Per project: product-days seen, how many changed after their first fetch,
    and the largest and approximate 90th-percentile days from the order day to
    settling. A window shorter than those days would miss late buyouts."""
    rows = report.select(
        "project", "nmID", F.to_date("dt").alias("day"), "fetched_at",
        F.coalesce(col("ordersCount"), F.lit(0)).alias("o"), F.coalesce(col("buyoutsCount"), F.lit(0)).alias("b"),
    ).groupBy("project", "nmID", "day", "fetched_at").agg(F.sum("o").alias("o"), F.sum("b").alias("b"))
    keys = ["project", "nmID", "day"]
    final = latest_per_key(rows, keys, "fetched_at", ["o", "b"]).select(
        *keys, col("o").alias("fo"), col("b").alias("fb")
    )
    joined = rows.join(final, keys)
    differs = (col("o") != col("fo")) | (col("b") != col("fb"))
    per_key = joined.groupBy(*keys).agg(
        F.max(F.when(differs, col("fetched_at"))).alias("last_change"),
        F.min("fetched_at").alias("first_fetch"),
    )
    settle = joined.join(per_key, keys).where(
        col("last_change").isNull() | (col("fetched_at") > col("last_change"))
    ).groupBy(*keys).agg(F.min("fetched_at").alias("settled_at"), F.max(col("last_change").isNotNull()).alias("changed"))
    days = settle.withColumn("settle_days", F.datediff(F.to_date("settled_at"), col("day")))
    return days.groupBy("project").agg(
        F.count(F.lit(1)).alias("product_days"),
        F.count_if(col("changed")).alias("changed_after_first"),
        F.max("settle_days").alias("max_settle_days"),
        F.percentile_approx("settle_days", 0.9, 10_000).alias("p90_settle_days"),
    )


def run_wb_fetch_drift(spark, data_dir: str) -> DataFrame:
    """How long vendor A report rows keep changing after their day."""
    return fetch_drift(_read(spark, data_dir, "wb_order_report"))


# Exact settle days per product-day, for checking the per-project summary.
WB_SETTLE_DAYS_SQL = """
WITH r AS (
  SELECT project, nmID, CAST(dt AS DATE) AS day, fetched_at, sum(coalesce(ordersCount, 0)) AS o,
         sum(coalesce(buyoutsCount, 0)) AS b
  FROM wb_order_report GROUP BY project, nmID, CAST(dt AS DATE), fetched_at),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY project, nmID, day
                      ORDER BY fetched_at DESC, o, b) AS rn FROM r) WHERE rn = 1),
j AS (SELECT r.*, f.o AS fo, f.b AS fb FROM r JOIN f USING (project, nmID, day)),
k AS (SELECT project, nmID, day, max(CASE WHEN o <> fo OR b <> fb THEN fetched_at END) AS last_change
      FROM j GROUP BY project, nmID, day)
SELECT j.project, date_diff('day', j.day, CAST(min(j.fetched_at) AS DATE)) AS settle_days,
       max(k.last_change) IS NOT NULL AS changed
FROM j JOIN k USING (project, nmID, day)
WHERE k.last_change IS NULL OR j.fetched_at > k.last_change
GROUP BY j.project, j.nmID, j.day
"""


WINDOW_CANDIDATES = (30, 35, 40, 45, 50, 55, 60)


def window_coverage(report: DataFrame, windows=WINDOW_CANDIDATES) -> DataFrame:
    """Share of final buyouts a re-read window of N days would have captured,
    per project and N: for each product-day, the buyouts of its latest fetch at
    most N days after the day, over the buyouts of its latest fetch overall."""
    rows = report.select(
        "project", "nmID", F.to_date("dt").alias("day"), "fetched_at",
        F.coalesce(col("buyoutsCount"), F.lit(0)).alias("b"),
    ).groupBy("project", "nmID", "day", "fetched_at").agg(F.sum("b").alias("b"))
    keys = ["project", "nmID", "day"]
    final = rows.groupBy(*keys).agg(F.max_by("b", "fetched_at").alias("final_b"))
    lag = F.datediff(F.to_date("fetched_at"), col("day"))
    # A fixed, small list of candidate windows: each row fans out to at most len(windows) rows.
    candidates = F.explode(F.array(*[F.lit(int(n)) for n in windows]))
    per_window = rows.withColumn("window_days", candidates).where(lag <= col("window_days"))
    captured = per_window.groupBy(*keys, "window_days").agg(F.max_by("b", "fetched_at").alias("captured_b"))
    grid = final.withColumn("window_days", candidates)
    joined = grid.join(captured, [*keys, "window_days"], "left")
    return joined.groupBy("project", "window_days").agg(
        F.sum("final_b").alias("final_buyouts"),
        F.sum(F.coalesce(col("captured_b"), F.lit(0))).alias("captured_buyouts"),
    ).withColumn("coverage", guarded_ratio(col("captured_buyouts"), col("final_buyouts")))


def run_wb_window_coverage(spark, data_dir: str) -> DataFrame:
    """Share of final vendor A buyouts captured by re-read windows of 30-60 days."""
    return window_coverage(_read(spark, data_dir, "wb_order_report"))


WB_WINDOW_COVERAGE_SQL = """
WITH r AS (SELECT project, nmID, CAST(dt AS DATE) AS day, fetched_at, sum(coalesce(buyoutsCount, 0)) AS b
           FROM wb_order_report GROUP BY project, nmID, CAST(dt AS DATE), fetched_at),
f AS (SELECT project, nmID, day, arg_max(b, fetched_at) AS final_b FROM r GROUP BY project, nmID, day),
w AS (SELECT unnest([30, 35, 40, 45, 50, 55, 60]) AS window_days),
c AS (SELECT r.project, r.nmID, r.day, w.window_days, arg_max(r.b, r.fetched_at) AS captured_b
      FROM r JOIN w ON date_diff('day', r.day, CAST(r.fetched_at AS DATE)) <= w.window_days
      GROUP BY r.project, r.nmID, r.day, w.window_days)
SELECT f.project, w.window_days, sum(f.final_b), sum(coalesce(c.captured_b, 0)),
       CASE WHEN sum(f.final_b) > 0 THEN CAST(sum(coalesce(c.captured_b, 0)) AS DOUBLE) / sum(f.final_b) END
FROM f JOIN w ON true LEFT JOIN c ON f.project = c.project AND f.nmID = c.nmID AND f.day = c.day
                                 AND w.window_days = c.window_days
GROUP BY f.project, w.window_days
"""
