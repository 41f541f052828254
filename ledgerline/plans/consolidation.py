"""Shop-chain sales consolidation across the two brand catalogs.

Incoming shop sales carry the chain's own SKUs. The crosswalk maps those SKUs
to global product ids through the brands' SKU bridge; matched sales are rolled
up per product, day, shop, consultant and country and upserted batch by batch
into the sales target; unmatched and over-long rows go to a reject log under
the job's tag.

Applying batches in ascending order with "replace, never add" semantics leaves
each key with the sums of the latest batch that contains it. The job uses that
to apply any number of pending batches in one pass: sum per key and batch,
keep each key's latest batch, upsert once. The result equals applying the
batches one at a time, and costs one shuffle instead of one per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.schemas import schema_of
from ledgerline.functions.expressions import col, over_length
from ledgerline.operators.graph import connected_components, star_edges
from ledgerline.operators.keyed import first_per_key, upsert
from ledgerline.sources.store import TableStore

SHOP_CHANNEL = 8
BRANDS = ("lumo", "brisk")
JOB_TAG = "upsert_ga_sales"
# Longest text the sales target accepts per column, in characters.
TEXT_LIMITS = {"ga_sku": 100, "consultant_name": 200, "shop_name": 80, "country": 50}
ROLLUP_KEYS = ["product_id", "date", "shop_name", "consultant_name", "country"]
MEASURES = ["revenue_in_purchase_price", "revenue_in_shop_price", "amount"]
RESOLVED_COLUMNS = [
    "product_id", "ga_sku", "date", "shop_name", "revenue_in_purchase_price", "revenue_in_shop_price",
    "amount", "consultant_name", "country", "batch_id",
]
LOG_COLUMNS = [
    "tag", "reason", "batch_id", "date", "ga_sku", "shop_name", "consultant_name", "country",
    "revenue_in_purchase_price", "revenue_in_shop_price", "amount",
]
AUDIT_SCHEMA = "batch_id bigint, rows_in bigint, rows_matched bigint, rows_logged bigint, target_rows bigint"
TARGET_SCHEMA = (
    "product_id bigint, date date, shop_name string, consultant_name string, country string, "
    "revenue_in_purchase_price decimal(29,2), revenue_in_shop_price decimal(29,2), amount decimal(28,4)"
)


def sku_crosswalk(bridge: DataFrame, products: DataFrame, channel: int = SHOP_CHANNEL, brands=BRANDS) -> DataFrame:
    """Distinct (global product id, channel SKU) pairs of the brands' products."""
    p = products.where(col("project").isin(list(brands)) & col("cross_project_id").isNotNull()).select(
        "product_id", "cross_project_id"
    )
    return (
        bridge.where(col("channel_id") == channel)
        .join(p, "product_id", "inner")
        .select(col("cross_project_id").alias("product_id"), col("sku").alias("ga_sku"))
        .distinct()
    )


def too_long(sales: DataFrame):
    cond = F.lit(False)
    for c, limit in TEXT_LIMITS.items():
        cond = cond | over_length(col(c), limit)
    return cond


def resolve_sku(sales: DataFrame, crosswalk: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(resolved, rejected): rows within the text limits left-joined to the
    crosswalk on the exact SKU (a SKU of two products gives two rows; null
    matches nothing), and the over-long rows."""
    flagged = sales.withColumn("__long", too_long(sales))
    kept = flagged.where(~col("__long")).drop("__long")
    rejected = flagged.where(col("__long")).drop("__long")
    cw = crosswalk.where(col("ga_sku").isNotNull())
    resolved = kept.join(cw, "ga_sku", "left").select(*RESOLVED_COLUMNS)
    return resolved, rejected


def rollup_latest_batch(resolved: DataFrame) -> DataFrame:
    """Per key, the sums of the latest batch holding it (nulls skipped; null
    when all are null); keys compare null-safely."""
    matched = resolved.where(col("product_id").isNotNull())
    per_batch = matched.groupBy(*ROLLUP_KEYS, "batch_id").agg(*[F.sum(col(m)).alias(m) for m in MEASURES])
    return first_per_key(per_batch, ROLLUP_KEYS, [col("batch_id").desc()]).drop("batch_id")


def rollup_upsert(target: DataFrame, resolved: DataFrame) -> DataFrame:
    """The target after applying the batches of ``resolved`` in ascending order."""
    return upsert(target, rollup_latest_batch(resolved), ROLLUP_KEYS)


def unmatched_log(resolved: DataFrame, rejected: DataFrame, tag: str = JOB_TAG) -> DataFrame:
    """Unaggregated reject rows: unmatched SKUs and over-long texts, money as plain numbers."""
    unmatched = resolved.where(col("product_id").isNull()).withColumn("reason", F.lit("unmatched"))
    long_rows = rejected.withColumn("reason", F.lit("too_long"))
    cols = [c for c in LOG_COLUMNS if c not in ("tag", "reason")]
    return (
        unmatched.select("reason", *cols)
        .unionByName(long_rows.select("reason", *cols))
        .select(F.lit(tag).alias("tag"), "reason", *cols)
    )


def batch_audit(sales: DataFrame, resolved: DataFrame, log: DataFrame, target_before: DataFrame) -> DataFrame:
    """Per batch: rows in, rows matched, rows logged, and target rows after it.

    Target rows after batch b = stored keys + keys first seen in batches <= b.
    The running total runs over one row per batch."""
    def per_batch(df, name):
        return df.groupBy("batch_id").agg(F.count(F.lit(1)).alias(name))

    rows_in = per_batch(sales, "rows_in")
    matched = per_batch(resolved.where(col("product_id").isNotNull()), "rows_matched")
    logged = per_batch(log, "rows_logged")
    keys = resolved.where(col("product_id").isNotNull()).groupBy(*ROLLUP_KEYS).agg(F.min("batch_id").alias("batch_id"))
    stored = target_before.select(*ROLLUP_KEYS)
    fresh = keys.join(stored, [keys[k].eqNullSafe(stored[k]) for k in ROLLUP_KEYS], "left_anti")
    first_seen = per_batch(fresh, "new_keys")
    base = target_before.agg(F.count(F.lit(1))).scalar()
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (
        rows_in.join(matched, "batch_id", "left")
        .join(logged, "batch_id", "left")
        .join(first_seen, "batch_id", "left")
        .na.fill(0, ["rows_matched", "rows_logged", "new_keys"])
    )
    return out.select(
        "batch_id",
        "rows_in",
        "rows_matched",
        "rows_logged",
        (base + F.sum("new_keys").over(running)).cast("bigint").alias("target_rows"),
    )


class ShopSalesJob:
    """The whole shop-chain job against a table store, resumable by batch.

    Tables: ``shop_sales`` (the target), ``shop_sales_rejects``, ``shop_sales_audit``
    and ``shop_sales_progress`` (applied batch ids and the target's version after them, written
    last). A run applies only batches above the last applied one, to the target as it was
    after that. So a restart after a failure redoes the pending batches with the same audit; their
    reject and audit rows are replaced, not appended twice."""

    def __init__(self, spark: SparkSession, store: TableStore):
        self.spark = spark
        self.store = store

    def upsert_sales(self, resolved: DataFrame, version: int = 0) -> int:
        """Apply the batches of ``resolved`` to the target as of ``version``; returns the new version."""
        target = self.store.read_as_of("shop_sales", version, _schema(TARGET_SCHEMA))
        self.store.replace("shop_sales", rollup_upsert(target, resolved).checkpoint())
        return self.store.versions("shop_sales")[-1]

    def _replace_batches(self, name: str, rows: DataFrame, batches: DataFrame) -> None:
        """Append ``rows``, without keeping what an interrupted run left for the same batches."""
        kept = self.store.read(name, rows.schema).join(batches, "batch_id", "left_anti").select(*rows.columns)
        self.store.replace(name, kept.unionByName(rows).checkpoint())

    def log_rejects(self, log: DataFrame) -> None:
        self._replace_batches("shop_sales_rejects", log, log.select("batch_id").distinct())

    def run(self, sales: DataFrame, bridge: DataFrame, products: DataFrame) -> DataFrame:
        progress = self.store.read("shop_sales_progress", _schema("batch_id bigint, target_version int"))
        last, version = progress.agg(F.max("batch_id"), F.max("target_version")).first()
        pending = sales if last is None else sales.where(col("batch_id") > last)
        if pending.isEmpty():
            return self.store.read("shop_sales_audit", _schema(AUDIT_SCHEMA))
        resolved, rejected = resolve_sku(pending, sku_crosswalk(bridge, products))
        resolved = resolved.checkpoint()
        log = unmatched_log(resolved, rejected)
        target = self.store.read_as_of("shop_sales", version or 0, _schema(TARGET_SCHEMA))
        audit = batch_audit(pending, resolved, log, target).checkpoint()
        batches = audit.select("batch_id")
        written = self.upsert_sales(resolved, version or 0)
        self.log_rejects(log)
        self._replace_batches("shop_sales_audit", audit, batches)
        self.store.append("shop_sales_progress", batches.withColumn("target_version", F.lit(written)))
        return self.store.read("shop_sales_audit")


_schema = schema_of


# ---------------------------------------------------------------- identity clusters


def sku_identity_clusters(bridge: DataFrame, products: DataFrame) -> DataFrame:
    """Brand products linked by a shared (channel, SKU) or a shared global id,
    transitively; cluster_id is the group's smallest product id."""
    nodes = products.select(col("product_id").alias("node")).distinct()
    known = bridge.join(products.select("product_id"), "product_id", "left_semi").where(col("sku").isNotNull())
    by_sku = star_edges(known, "product_id", ["channel_id", "sku"])
    by_global = star_edges(products.where(col("cross_project_id").isNotNull()), "product_id", ["cross_project_id"])
    comps = connected_components(nodes, by_sku.unionByName(by_global))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        col("node").alias("product_id"), col("component").alias("cluster_id"), "cluster_size"
    )


# ---------------------------------------------------------------- jobs over a data folder


def _inputs(spark, data_dir):
    from ledgerline.sources.tables import read_table

    return (
        read_table(spark, data_dir, "shop_sales_batch"),
        read_table(spark, data_dir, "sku_bridge"),
        read_table(spark, data_dir, "brand_products"),
    )


def run_sku_crosswalk(spark, data_dir: str) -> DataFrame:
    """Global product id and shop-chain SKU pairs."""
    _, bridge, products = _inputs(spark, data_dir)
    return sku_crosswalk(bridge, products)


def run_sales_resolve_sku(spark, data_dir: str) -> DataFrame:
    """Shop-chain sales with global product ids attached by SKU."""
    sales, bridge, products = _inputs(spark, data_dir)
    return resolve_sku(sales, sku_crosswalk(bridge, products))[0]


def _job(spark) -> ShopSalesJob:
    from ledgerline.session import fresh_location

    return ShopSalesJob(spark, TableStore(spark, fresh_location(spark, "shop-sales")))


def run_sales_rollup_upsert(spark, data_dir: str) -> DataFrame:
    """Roll up shop-chain sales and upsert them into the sales table."""
    sales, bridge, products = _inputs(spark, data_dir)
    job = _job(spark)
    job.upsert_sales(resolve_sku(sales, sku_crosswalk(bridge, products))[0])
    return job.store.read("shop_sales")


def run_sales_unmatched_log(spark, data_dir: str) -> DataFrame:
    """Append shop-chain sales rows without a product, or over-long, to the rejects table."""
    sales, bridge, products = _inputs(spark, data_dir)
    job = _job(spark)
    job.log_rejects(unmatched_log(*resolve_sku(sales, sku_crosswalk(bridge, products))))
    return job.store.read("shop_sales_rejects")


def run_shop_sales_consolidate(spark, data_dir: str) -> DataFrame:
    """Apply the first half of the batches, then resume with the rest, as a
    restarted job would; the audit covers every batch."""
    sales, bridge, products = _inputs(spark, data_dir)
    job = _job(spark)
    mid = sales.agg(F.percentile_approx("batch_id", 0.5)).collect()[0][0]
    if mid is not None:
        job.run(sales.where(col("batch_id") <= mid), bridge, products)
    return job.run(sales, bridge, products)


def run_sku_identity_clusters(spark, data_dir: str) -> DataFrame:
    """Brand products grouped transitively by shared SKUs or global ids."""
    _, bridge, products = _inputs(spark, data_dir)
    return sku_identity_clusters(bridge, products)


# ---------------------------------------------------------------- reference SQL

_CROSSWALK_CTE = """
crosswalk AS (
  SELECT DISTINCT p.cross_project_id AS product_id, b.sku AS ga_sku
  FROM sku_bridge b JOIN brand_products p ON b.product_id = p.product_id
  WHERE b.channel_id = 8 AND p.project IN ('lumo', 'brisk') AND p.cross_project_id IS NOT NULL
),
flagged AS (
  SELECT *, coalesce(length(ga_sku) > 100, false) OR coalesce(length(consultant_name) > 200, false)
            OR coalesce(length(shop_name) > 80, false) OR coalesce(length(country) > 50, false) AS too_long
  FROM shop_sales_batch
),
resolved AS (
  SELECT c.product_id, f.ga_sku, f.date, f.shop_name, f.revenue_in_purchase_price, f.revenue_in_shop_price,
         f.amount, f.consultant_name, f.country, f.batch_id
  FROM flagged f LEFT JOIN crosswalk c ON f.ga_sku = c.ga_sku WHERE NOT f.too_long
)
"""

SKU_CROSSWALK_SQL = "WITH " + _CROSSWALK_CTE + " SELECT * FROM crosswalk"
SALES_RESOLVE_SKU_SQL = "WITH " + _CROSSWALK_CTE + " SELECT * FROM resolved"
SALES_ROLLUP_UPSERT_SQL = "WITH " + _CROSSWALK_CTE + """,
per_batch AS (
  SELECT product_id, date, shop_name, consultant_name, country, batch_id,
         sum(revenue_in_purchase_price) AS rp, sum(revenue_in_shop_price) AS rs, sum(amount) AS am
  FROM resolved WHERE product_id IS NOT NULL
  GROUP BY product_id, date, shop_name, consultant_name, country, batch_id
)
SELECT product_id, date, shop_name, consultant_name, country, rp, rs, am FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, date, shop_name, consultant_name, country
                               ORDER BY batch_id DESC) AS rn FROM per_batch) WHERE rn = 1
"""
SALES_UNMATCHED_LOG_SQL = "WITH " + _CROSSWALK_CTE + """
SELECT 'upsert_ga_sales', 'unmatched', batch_id, date, ga_sku, shop_name, consultant_name, country,
       revenue_in_purchase_price, revenue_in_shop_price, amount FROM resolved WHERE product_id IS NULL
UNION ALL
SELECT 'upsert_ga_sales', 'too_long', batch_id, date, ga_sku, shop_name, consultant_name, country,
       revenue_in_purchase_price, revenue_in_shop_price, amount FROM flagged WHERE too_long
"""
SHOP_SALES_CONSOLIDATE_SQL = "WITH " + _CROSSWALK_CTE + """,
logged AS (
  SELECT batch_id FROM resolved WHERE product_id IS NULL UNION ALL SELECT batch_id FROM flagged WHERE too_long
),
first_seen AS (
  SELECT min(batch_id) AS batch_id FROM resolved WHERE product_id IS NOT NULL
  GROUP BY product_id, date, shop_name, consultant_name, country
),
b AS (SELECT batch_id, count(*) AS rows_in FROM shop_sales_batch GROUP BY batch_id)
SELECT b.batch_id, b.rows_in,
  (SELECT count(*) FROM resolved r WHERE r.batch_id = b.batch_id AND r.product_id IS NOT NULL),
  (SELECT count(*) FROM logged l WHERE l.batch_id = b.batch_id),
  (SELECT count(*) FROM first_seen f WHERE f.batch_id <= b.batch_id)
FROM b
"""
