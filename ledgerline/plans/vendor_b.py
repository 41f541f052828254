"""Vendor B (Ozon) marketplace feed, from landed API pages.

Catalog and stock pages are nested records: the catalog in ``result``, stock in
``items``; a project's current catalog or stock is the set of pages of its
latest fetch. Posting reports arrive whole as ';'-delimited text in ``body``;
they are split into lines and fields inside Spark, with columns found by their
header names, so a report lacking a column (FBO has no shipment_date) still
parses. Each report is one row, so parsing spreads across tasks by report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.expressions import col, guarded_ratio, moscow_midnight_bounds
from ledgerline.sources.schemas import OZON_POSTING_COLUMNS
from ledgerline.sources.store import TableStore

CHANNEL = "OZ"
POSTING_ENDPOINTS = {"postings_fbo": "FBO", "postings_fbs": "FBS"}
CANCELLED = "cancelled"


def latest_pages(pages: DataFrame, endpoint: str) -> DataFrame:
    """Pages of ``endpoint`` from each project's latest fetch."""
    rows = pages.where(col("endpoint") == endpoint)
    latest = rows.groupBy("project").agg(F.max("fetched_at").alias("fetched_at"))
    return rows.join(latest, ["project", "fetched_at"], "left_semi")


def catalog(pages: DataFrame) -> DataFrame:
    """One row per listed product of the latest catalog pages, repeats kept."""
    listed = latest_pages(pages, "product_list").select("project", F.explode("result").alias("p"))
    return listed.select(
        F.col("p.sku").cast("string").alias("mp_id"),
        F.col("p.barcode").alias("barcode"),
        F.col("p.offer_id").alias("mp_sku"),
        F.col("p.name").alias("product_name"),
        "project",
    )


def _check_stock_fields(pages: DataFrame) -> None:
    if "items" not in pages.columns:
        raise ValueError("stock pages lack the items list")
    items = pages.schema["items"].dataType
    names = set(items.elementType.fieldNames()) if isinstance(items, T.ArrayType) else set()
    missing = {"sku", "offer_id", "available_stock_count"} - names
    if missing:
        raise ValueError(f"stock pages lack the fields {sorted(missing)}")


def stock_totals(pages: DataFrame) -> DataFrame:
    """Stock per project and offer from the latest stock pages; entries with a
    positive sku only. ``sku`` is the offer id; tagged 'OZ'."""
    _check_stock_fields(pages)
    entries = latest_pages(pages, "stock_info").select("project", F.explode("items").alias("i"))
    valid = entries.where(F.col("i.sku") > 0)
    return valid.groupBy("project", F.col("i.offer_id").alias("sku")).agg(
        F.coalesce(F.sum("i.available_stock_count"), F.lit(0)).cast("bigint").alias("amount"),
        F.lit(CHANNEL).alias("mp"),
    )


def posting_lines(pages: DataFrame) -> DataFrame:
    """Every data line of every posting report, typed by header name."""
    reports = pages.where(col("endpoint").isin(list(POSTING_ENDPOINTS)) & col("body").isNotNull())
    scheme = F.when(col("endpoint") == "postings_fbo", "FBO").otherwise("FBS")
    # Split each report once; the header travels with its lines, so it is not
    # re-derived from the whole body for every line.
    split_reports = reports.select(
        "project",
        scheme.alias("delivery_schema"),
        F.split(F.regexp_replace("body", "\r", ""), "\n").alias("__lines"),
    ).select("project", "delivery_schema", F.col("__lines").getItem(0).alias("__first"), "__lines")
    lines = split_reports.select(
        "project", "delivery_schema", F.split("__first", ";").alias("__header"),
        F.posexplode("__lines").alias("__pos", "__line"),
    )
    data = lines.where((col("__pos") > 0) & (F.length("__line") > 0)).withColumn("__fields", F.split("__line", ";"))
    typed = []
    for name, dtype in OZON_POSTING_COLUMNS:
        idx = F.array_position(col("__header"), name)
        text = F.when(idx > 0, F.try_element_at(col("__fields"), idx.cast("int")))
        typed.append((text if dtype == "string" else text.try_cast(dtype)).alias(name))
    return data.select("project", "delivery_schema", *typed)


def postings(pages: DataFrame, as_of: str = "2025-01-01", offset: int = 1, period: int = 45) -> DataFrame:
    """Posting lines of both delivery schemes created inside the lookback window."""
    start, end = moscow_midnight_bounds(as_of, offset, period)
    rows = posting_lines(pages)
    return rows.where((col("created_at") >= start) & (col("created_at") < end))


def stock_cover(stock: DataFrame, posted: DataFrame, window_days: int = 46) -> DataFrame:
    """Days of stock cover per offer: stock / (posted units in the window / days)."""
    units = (
        posted.where(~col("status").eqNullSafe(F.lit(CANCELLED)))
        .groupBy("project", col("offer_id").alias("sku"))
        .agg(F.sum("quantity").alias("__units"))
    )
    out = stock.join(units, ["project", "sku"], "left").select(
        "project", "sku", "amount", F.coalesce(col("__units"), F.lit(0)).cast("bigint").alias("units_posted")
    )
    out = out.withColumn("daily_rate", col("units_posted").cast("double") / F.lit(float(window_days)))
    return out.withColumn("cover_days", guarded_ratio(col("amount"), col("daily_rate")))


def feed_summary(pages: DataFrame, cat: DataFrame, posted: DataFrame, stock: DataFrame) -> DataFrame:
    projects = pages.select("project").distinct()

    def count_by(df, name):
        return df.groupBy("project").agg(F.count(F.lit(1)).alias(name))

    out = (
        projects.join(count_by(cat, "catalog_rows"), "project", "left")
        .join(count_by(posted, "posting_rows"), "project", "left")
        .join(count_by(stock, "stock_offers"), "project", "left")
    )
    return out.select(
        "project", *[F.coalesce(col(c), F.lit(0)).cast("bigint").alias(c) for c in ("catalog_rows", "posting_rows", "stock_offers")]
    )


def run_feed(spark: SparkSession, pages: DataFrame, store: TableStore) -> DataFrame:
    """Flatten catalog and stock pages and stack posting reports into three
    tables (each replaced in full, so a rerun gives the same tables)."""
    _check_stock_fields(pages)
    store.replace("ozon_catalog", catalog(pages))
    store.replace("ozon_postings", postings(pages))
    store.replace("ozon_stock", stock_totals(pages))
    return feed_summary(pages, store.read("ozon_catalog"), store.read("ozon_postings"), store.read("ozon_stock"))


# ---------------------------------------------------------------- jobs over a data folder


def landed_pages(spark, path: str) -> DataFrame:
    """Read landed pages, check the stock entries carry offer and count fields,
    then conform to the declared nested schema."""
    from ledgerline.sources.schemas import OZON_PAGES
    from ledgerline.sources.tables import conform

    raw = spark.read.parquet(path)
    _check_stock_fields(raw)
    return conform(raw, OZON_PAGES)


def _pages(spark, data_dir):
    return landed_pages(spark, f"{data_dir.rstrip('/')}/ozon_pages.parquet")


def run_ozon_catalog_normalize(spark, data_dir: str) -> DataFrame:
    """Vendor B catalog from the latest product pages."""
    return catalog(_pages(spark, data_dir))


def run_ozon_postings_union(spark, data_dir: str) -> DataFrame:
    """Vendor B posting reports of both schemes in the lookback window."""
    return postings(_pages(spark, data_dir))


def run_ozon_stock_totals(spark, data_dir: str) -> DataFrame:
    """Vendor B stock per offer from the latest stock pages."""
    return stock_totals(_pages(spark, data_dir))


def run_ozon_feed(spark, data_dir: str) -> DataFrame:
    """Vendor B job: catalog, postings and stock tables, counted per project."""
    from ledgerline.session import fresh_location

    store = TableStore(spark, fresh_location(spark, "ozon-feed"))
    return run_feed(spark, _pages(spark, data_dir), store)


def run_ozon_stock_cover(spark, data_dir: str) -> DataFrame:
    """Days of vendor B stock cover per offer."""
    pages = _pages(spark, data_dir)
    return stock_cover(stock_totals(pages), postings(pages))


def marketplace_daily_by_channel(overview: DataFrame, wb_orders: DataFrame, pages: DataFrame) -> DataFrame:
    """Daily units and revenue per channel: the marketplace mart rows, vendor A
    current orders and every vendor B posting line that is not cancelled."""
    market = overview.where(col("channel") == "marketplace").select(
        col("date").alias("day"), F.lit("marketplace").alias("channel"),
        col("units_sold").cast("decimal(38,4)").alias("units"), col("revenue").cast("decimal(38,6)").alias("revenue"),
    )
    wb = wb_orders.select(
        col("order_date").alias("day"), F.lit("WB").alias("channel"),
        col("orders_amount").cast("decimal(38,4)").alias("units"),
        col("orders_revenue").cast("decimal(38,6)").alias("revenue"),
    )
    oz = posting_lines(pages).where(~col("status").eqNullSafe(F.lit(CANCELLED))).select(
        F.to_date("created_at").alias("day"), F.lit(CHANNEL).alias("channel"),
        col("quantity").cast("decimal(38,4)").alias("units"),
        (col("quantity") * col("price")).cast("decimal(38,6)").alias("revenue"),
    )
    rows = market.unionByName(wb).unionByName(oz).where(col("day").isNotNull())
    return rows.groupBy("day", "channel").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("decimal(38,4)").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,6)").alias("revenue"),
    )


def run_marketplace_daily_by_channel(spark, data_dir: str) -> DataFrame:
    """Daily units and revenue per marketplace channel and vendor feed."""
    from ledgerline.plans.marts import marts_from
    from ledgerline.plans.vendor_a import normalize_orders
    from ledgerline.sources.tables import read_table

    return marketplace_daily_by_channel(
        marts_from(spark, data_dir)["mart_sales_overview"],
        normalize_orders(read_table(spark, data_dir, "wb_order_report")),
        _pages(spark, data_dir),
    )


# ---------------------------------------------------------------- reference SQL

PAGES_CTE = """
latest AS (SELECT project, endpoint, max(fetched_at) AS fetched_at FROM ozon_pages GROUP BY project, endpoint),
cat AS (
  SELECT CAST(r.sku AS VARCHAR) AS mp_id, r.barcode, r.offer_id AS mp_sku, r.name AS product_name, project FROM (
    SELECT p.project, unnest(p.result) AS r FROM ozon_pages p JOIN latest l USING (project, endpoint, fetched_at)
    WHERE p.endpoint = 'product_list')
),
stock AS (
  SELECT project, i.offer_id AS sku, CAST(coalesce(sum(i.available_stock_count), 0) AS BIGINT) AS amount, 'OZ' AS mp
  FROM (SELECT p.project, unnest(p.items) AS i FROM ozon_pages p JOIN latest l USING (project, endpoint, fetched_at)
        WHERE p.endpoint = 'stock_info') WHERE i.sku > 0 GROUP BY project, i.offer_id
),
lines AS (
  SELECT project, CASE WHEN endpoint = 'postings_fbo' THEN 'FBO' ELSE 'FBS' END AS delivery_schema,
         string_split(string_split(body, chr(10))[1], ';') AS header, string_split(line, ';') AS f
  FROM (SELECT project, endpoint, body, unnest(string_split(body, chr(10))[2:]) AS line
        FROM ozon_pages WHERE endpoint IN ('postings_fbo', 'postings_fbs') AND body IS NOT NULL)
  WHERE length(line) > 0
),
posting_lines AS (
  SELECT project, delivery_schema,
    f[list_position(header, 'posting_number')] AS posting_number,
    f[list_position(header, 'order_number')] AS order_number,
    TRY_CAST(f[list_position(header, 'created_at')] AS TIMESTAMP) AS created_at,
    f[list_position(header, 'status')] AS status,
    f[list_position(header, 'offer_id')] AS offer_id,
    TRY_CAST(f[list_position(header, 'sku')] AS BIGINT) AS sku,
    TRY_CAST(f[list_position(header, 'quantity')] AS BIGINT) AS quantity,
    TRY_CAST(f[list_position(header, 'price')] AS DECIMAL(19,2)) AS price,
    CASE WHEN list_position(header, 'shipment_date') IS NOT NULL
         THEN TRY_CAST(f[list_position(header, 'shipment_date')] AS DATE) END AS shipment_date
  FROM lines
),
postings AS (
  SELECT * FROM posting_lines
  WHERE created_at >= TIMESTAMP '2024-11-16 00:00:00' AND created_at < TIMESTAMP '2025-01-01 00:00:00'
)
"""

OZON_CATALOG_NORMALIZE_SQL = "WITH " + PAGES_CTE + " SELECT * FROM cat"
OZON_STOCK_TOTALS_SQL = "WITH " + PAGES_CTE + " SELECT * FROM stock"
OZON_POSTINGS_UNION_SQL = "WITH " + PAGES_CTE + " SELECT * FROM postings"
OZON_FEED_SQL = "WITH " + PAGES_CTE + """
SELECT p.project, (SELECT count(*) FROM cat c WHERE c.project = p.project),
       (SELECT count(*) FROM postings o WHERE o.project = p.project),
       (SELECT count(*) FROM stock s WHERE s.project = p.project)
FROM (SELECT DISTINCT project FROM ozon_pages) p
"""
OZON_STOCK_COVER_SQL = "WITH " + PAGES_CTE + """,
u AS (SELECT project, offer_id AS sku, sum(quantity) AS units FROM postings
      WHERE status IS DISTINCT FROM 'cancelled' GROUP BY project, offer_id)
SELECT s.project, s.sku, s.amount, CAST(coalesce(u.units, 0) AS BIGINT) AS units_posted,
       coalesce(u.units, 0) / 46.0 AS daily_rate,
       CASE WHEN coalesce(u.units, 0) > 0 THEN s.amount / (coalesce(u.units, 0) / 46.0) END AS cover_days
FROM stock s LEFT JOIN u ON s.project = u.project AND s.sku = u.sku
"""


def _marketplace_daily_sql():
    from ledgerline.plans.marts import MART_CTES_SQL
    from ledgerline.plans.vendor_a import ORDERS_CTE
    from ledgerline.plans.warehouse import WAREHOUSE_FROM_EMPTY_SQL

    return (
        "WITH " + WAREHOUSE_FROM_EMPTY_SQL + MART_CTES_SQL + "," + ORDERS_CTE + "," + PAGES_CTE + """
SELECT day, channel, CAST(coalesce(sum(units), 0) AS DECIMAL(38,4)), CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,6))
FROM (
  SELECT date AS day, 'marketplace' AS channel, units_sold AS units, revenue FROM mart_sales_overview
  WHERE channel = 'marketplace'
  UNION ALL SELECT order_date, 'WB', orders_amount, orders_revenue FROM orders
  UNION ALL SELECT CAST(created_at AS DATE), 'OZ', quantity, quantity * price FROM posting_lines
  WHERE status IS DISTINCT FROM 'cancelled'
) WHERE day IS NOT NULL GROUP BY day, channel
"""
    )


MARKETPLACE_DAILY_BY_CHANNEL_SQL = _marketplace_daily_sql()
