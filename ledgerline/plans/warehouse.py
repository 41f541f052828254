"""The retail warehouse: six dimensions and three facts loaded incrementally
from the staging inputs (store sales, marketplace orders, ad campaigns).

Dimensions are insert-only: a member, once stored, keeps its row and its
surrogate id. Facts keep the first row stored per key; the campaign fact
appends. Joins to dimensions are equi-joins on exact names. Stored dimensions are
broadcast when their files are under ``spark.sql.autoBroadcastJoinThreshold``, those
of a load in memory when they have at most ``BROADCAST_MEMBERS`` members.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.schemas import schema_of
from ledgerline.functions.expressions import col, flag_to_boolean, trim_lower
from ledgerline.operators.keyed import absent_from, insert_if_absent, surrogate_keys
from ledgerline.sources.store import TableStore

DIMENSION_SCHEMAS: dict[str, T.StructType] = {
    "dim_categories": schema_of("category_id int, category_name string"),
    "dim_regions": schema_of("region_id int, region_name string"),
    "dim_payment_methods": schema_of("payment_method_id int, payment_method_name string"),
    "dim_products": schema_of("product_id string, product_name string, category_id int"),
    "dim_stores": schema_of("store_id string, region_id int"),
    "dim_campaigns": schema_of("campaign_id bigint, campaign_name string, category_id int"),
}

FACT_SCHEMAS: dict[str, T.StructType] = {
    "fact_marketplace_sales": schema_of(
        "transaction_id bigint, date timestamp_ntz, product_id string, category_id int, region_id int, "
        "payment_method_id int, units_sold int, price decimal(10,2), total_revenue decimal(12,2)"
    ),
    "fact_retail_sales": schema_of(
        "date date, store_id string, product_id string, category_id int, region_id int, "
        "inventory_level decimal(18,4), units_sold decimal(18,4), units_ordered decimal(18,4), "
        "demand_forecast decimal(18,4), price decimal(10,2), discount decimal(5,2), "
        "competitor_pricing decimal(10,2), weather_condition string, holiday_promotion boolean, "
        "seasonality string"
    ),
    "fact_advertising_campaigns": schema_of(
        "campaign_id bigint, start_date date, end_date date, duration_days int, total_budget decimal(12,2)"
    ),
}

WAREHOUSE_TABLES = list(DIMENSION_SCHEMAS) + list(FACT_SCHEMAS)

# Stored facts are laid out by month of their date, so an incremental load
# reads back only the months its batch touches.
PARTITION_COLUMN = "load_month"
#: The most files that one load writes for a month.
FILES_PER_MONTH = 8
PARTITIONED_FACTS = ("fact_retail_sales", "fact_marketplace_sales")

#: A sort-merge join would gather all sales of a category, region or payment method in one task.
BROADCAST_MEMBERS = 100_000

FACT_KEYS = {
    "fact_marketplace_sales": ["transaction_id"],
    "fact_retail_sales": ["date", "store_id", "product_id"],
}


def _empty(spark: SparkSession, name: str) -> DataFrame:
    """An empty table; ``limit(0)`` lets the optimizer fold joins against it away."""
    schema = DIMENSION_SCHEMAS.get(name) or FACT_SCHEMAS[name]
    return spark.createDataFrame([], schema).limit(0)


# ---------------------------------------------------------------- dimensions


def new_categories(retail: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct non-null store categories not yet stored, exactly as written."""
    names = retail.select(col("category").alias("category_name")).where(col("category_name").isNotNull()).distinct()
    fresh = absent_from(names, existing, ["category_name"])
    return surrogate_keys(existing, fresh, "category_name", "category_id")


def new_regions(market: DataFrame, retail: DataFrame, existing: DataFrame) -> DataFrame:
    """Trimmed non-null regions of both channels that no stored member equals
    ignoring case and outer spaces. Names within one batch are compared exactly,
    so 'North' and 'north' both enter from empty."""
    names = (
        market.select(F.trim(col("region")).alias("region_name"))
        .unionAll(retail.select(F.trim(col("region")).alias("region_name")))
        .where(col("region_name").isNotNull())
        .distinct()
    )
    stored = existing.select(trim_lower(col("region_name")).alias("__loose"))
    fresh = names.join(stored, trim_lower(names["region_name"]) == stored["__loose"], "left_anti")
    return surrogate_keys(existing, fresh, "region_name", "region_id")


def new_payment_methods(market: DataFrame, existing: DataFrame) -> DataFrame:
    names = (
        market.select(col("payment_method").alias("payment_method_name"))
        .where(col("payment_method_name").isNotNull())
        .distinct()
    )
    fresh = absent_from(names, existing, ["payment_method_name"])
    return surrogate_keys(existing, fresh, "payment_method_name", "payment_method_id")


def new_products(market: DataFrame, categories: DataFrame, existing: DataFrame) -> DataFrame:
    """One candidate per order row with a product id and a known category; per
    product the lowest by name, then category id, is added unless stored."""
    cand = market.where(col("product_id").isNotNull()).join(
        categories, market["category"] == categories["category_name"], "inner"
    ).select("product_id", "product_name", "category_id").distinct()
    return insert_if_absent(existing, cand, ["product_id"])


def new_stores(retail: DataFrame, regions: DataFrame, existing: DataFrame) -> DataFrame:
    """Stores whose region matches a member exactly; a store seen under several
    regions keeps the lowest region id."""
    # Distinct first: a store holding a large share of all rows collapses map-side.
    cand = (
        retail.join(regions, retail["region"] == regions["region_name"], "inner")
        .select("store_id", "region_id")
        .distinct()
    )
    return insert_if_absent(existing, cand, ["store_id"])


def new_campaigns(ads: DataFrame, categories: DataFrame, existing: DataFrame) -> DataFrame:
    cand = ads.join(categories, ads["category"] == categories["category_name"], "inner").select(
        "campaign_id", col("name").alias("campaign_name"), "category_id"
    ).distinct()
    return insert_if_absent(existing, cand, ["campaign_id"])


# ---------------------------------------------------------------- facts


def marketplace_fact_candidates(market: DataFrame, categories: DataFrame, regions: DataFrame, methods: DataFrame) -> DataFrame:
    """Order rows whose category, region and payment method each equal a member
    exactly, with the names replaced by ids."""
    return (
        market.join(categories, market["category"] == categories["category_name"], "inner")
        .join(regions, market["region"] == regions["region_name"], "inner")
        .join(methods, market["payment_method"] == methods["payment_method_name"], "inner")
        .select(*[f.name for f in FACT_SCHEMAS["fact_marketplace_sales"].fields])
    )


def retail_fact_candidates(retail: DataFrame, categories: DataFrame, regions: DataFrame) -> DataFrame:
    """Store rows whose category and region equal a member exactly, with ids and
    a boolean holiday flag."""
    joined = retail.join(categories, retail["category"] == categories["category_name"], "inner").join(
        regions, retail["region"] == regions["region_name"], "inner"
    )
    return joined.withColumn("holiday_promotion", flag_to_boolean(col("holiday_promotion"))).select(
        *[f.name for f in FACT_SCHEMAS["fact_retail_sales"].fields]
    )


def _keys_together(candidates: DataFrame, name: str) -> DataFrame:
    """Bring the rows of each fact key together before the lowest of them is chosen.

    Sales keys repeat only a few times each, so thinning them first would sort every input
    file's rows in memory for little gain; brought together, they are sorted once, in parts of
    bounded size."""
    return candidates.repartition(*[col(k) for k in FACT_KEYS[name]])


def new_marketplace_sales(market, categories, regions, methods, existing) -> DataFrame:
    cand = _keys_together(marketplace_fact_candidates(market, categories, regions, methods), "fact_marketplace_sales")
    # transaction_id is never null in the orders table.
    return insert_if_absent(existing, cand, FACT_KEYS["fact_marketplace_sales"], keys_never_null=True)


def new_retail_sales(retail, categories, regions, existing) -> DataFrame:
    cand = _keys_together(retail_fact_candidates(retail, categories, regions), "fact_retail_sales")
    # date, store_id and product_id are never null in the store sales table.
    return insert_if_absent(existing, cand, FACT_KEYS["fact_retail_sales"], keys_never_null=True)


def advertising_rows(ads: DataFrame) -> DataFrame:
    """Every campaign row's id, dates, duration and budget, unfiltered."""
    return ads.select(*[f.name for f in FACT_SCHEMAS["fact_advertising_campaigns"].fields])


def new_advertising_rows_once(ads: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct campaign rows not already stored (the rerun-safe append)."""
    rows = advertising_rows(ads).distinct()
    return absent_from(rows, existing, list(rows.columns))


# ---------------------------------------------------------------- whole load


@dataclass
class Staging:
    retail: DataFrame
    market: DataFrame
    ads: DataFrame


def _checkpointed_members(members: DataFrame) -> DataFrame:
    """The dimension, built once; a checkpoint doesn't tell Spark how small it is, so this does."""
    built = members.checkpoint()
    return F.broadcast(built) if built.count() <= BROADCAST_MEMBERS else built


class LazyWarehouse(dict):
    """The nine tables of one load from empty, each built on first use.

    Dimensions are checkpointed once built (they are small and read by every
    fact and mart); facts stay lazy plans."""

    def __init__(self, spark: SparkSession, staging: Staging):
        super().__init__()
        self._spark = spark
        self._staging = staging
        self._builders = {
            "dim_categories": lambda: _checkpointed_members(new_categories(staging.retail, _empty(spark, "dim_categories"))),
            "dim_regions": lambda: _checkpointed_members(
                new_regions(staging.market, staging.retail, _empty(spark, "dim_regions"))
            ),
            "dim_payment_methods": lambda: _checkpointed_members(
                new_payment_methods(staging.market, _empty(spark, "dim_payment_methods"))
            ),
            "dim_products": lambda: new_products(staging.market, self["dim_categories"], _empty(spark, "dim_products")),
            "dim_stores": lambda: new_stores(staging.retail, self["dim_regions"], _empty(spark, "dim_stores")),
            "dim_campaigns": lambda: new_campaigns(staging.ads, self["dim_categories"], _empty(spark, "dim_campaigns")),
            "fact_marketplace_sales": lambda: new_marketplace_sales(
                staging.market, self["dim_categories"], self["dim_regions"], self["dim_payment_methods"],
                _empty(spark, "fact_marketplace_sales"),
            ),
            "fact_retail_sales": lambda: new_retail_sales(
                staging.retail, self["dim_categories"], self["dim_regions"], _empty(spark, "fact_retail_sales")
            ),
            # A load holds each distinct campaign row once (see load_warehouse).
            "fact_advertising_campaigns": lambda: advertising_rows(staging.ads).distinct(),
        }

    def __missing__(self, name: str) -> DataFrame:
        df = self._builders[name]()
        self[name] = df
        return df

    def keys(self):
        return self._builders.keys()

    def values(self):
        return [self[k] for k in self._builders]

    def items(self):
        return [(k, self[k]) for k in self._builders]


def warehouse_in_memory(spark: SparkSession, staging: Staging) -> dict[str, DataFrame]:
    """The nine tables one load builds from an empty warehouse, as DataFrames
    built on first use."""
    return LazyWarehouse(spark, staging)


def append_new_rows(spark: SparkSession, staging: Staging, store: TableStore) -> None:
    """One incremental load into ``store``: dimensions first, each appended and
    read back before anything that needs its ids, then the facts. Rerunning on
    the same staging adds nothing: every step only appends keys not yet stored,
    and the campaign fact appends only distinct rows not yet present. Tables that
    don't need each other's ids are loaded at the same time."""

    def current(name: str) -> DataFrame:
        return store.read(name, DIMENSION_SCHEMAS.get(name) or FACT_SCHEMAS[name])

    def months_of(df: DataFrame, column: str) -> list:
        # Distinct months of the batch: bounded by the calendar, not by the data.
        return [r[0] for r in df.select(F.trunc(F.to_date(col(column)), "month")).distinct().collect()]

    def stored_facts(name: str, months: list) -> DataFrame:
        """The stored fact rows of the given months only (partition pruning)."""
        if not store.exists(name):
            return _empty(spark, name)
        rows = store.read(name).where(col(PARTITION_COLUMN).isin(months)) if months else _empty(spark, name)
        return rows.select(*FACT_SCHEMAS[name].fieldNames())

    named_members = [
        ("dim_categories", lambda: new_categories(staging.retail, current("dim_categories"))),
        ("dim_regions", lambda: new_regions(staging.market, staging.retail, current("dim_regions"))),
        ("dim_payment_methods", lambda: new_payment_methods(staging.market, current("dim_payment_methods"))),
    ]
    others = [
        ("dim_products", lambda: new_products(staging.market, current("dim_categories"), current("dim_products"))),
        ("dim_stores", lambda: new_stores(staging.retail, current("dim_regions"), current("dim_stores"))),
        ("dim_campaigns", lambda: new_campaigns(staging.ads, current("dim_categories"), current("dim_campaigns"))),
        (
            "fact_marketplace_sales",
            lambda: new_marketplace_sales(
                staging.market,
                current("dim_categories"),
                current("dim_regions"),
                current("dim_payment_methods"),
                # An order may come again under another date, so all months are compared.
                current("fact_marketplace_sales"),
            ),
        ),
        (
            "fact_retail_sales",
            lambda: new_retail_sales(
                staging.retail,
                current("dim_categories"),
                current("dim_regions"),
                stored_facts("fact_retail_sales", months_of(staging.retail, "date")),
            ),
        ),
        (
            "fact_advertising_campaigns",
            lambda: new_advertising_rows_once(staging.ads, current("fact_advertising_campaigns")),
        ),
    ]

    def load(step: tuple[str, Callable[[], DataFrame]]) -> None:
        name, build = step
        # A rerun computes an empty increment; appending it keeps the table as is.
        rows = build()
        if name in PARTITIONED_FACTS:
            month = F.trunc(F.to_date(col("date")), "month")
            # Each month's rows meet in a few tasks, so that a load writes a few files a month.
            spread = F.pmod(F.xxhash64(*FACT_KEYS[name]), F.lit(FILES_PER_MONTH))
            rows = rows.withColumn(PARTITION_COLUMN, month).repartition(col(PARTITION_COLUMN), spread)
            store.append(name, rows, partition_by=[PARTITION_COLUMN])
        else:
            store.append(name, rows)

    with ThreadPoolExecutor(len(others)) as pool:
        for steps in (named_members, others):
            list(pool.map(load, steps))


def load_warehouse(spark: SparkSession, staging: Staging, store: TableStore) -> dict[str, int]:
    """One incremental load into ``store``; returns the row count of each table afterwards."""
    append_new_rows(spark, staging, store)
    return {name: store.read(name).count() for name in WAREHOUSE_TABLES}


# ---------------------------------------------------------------- jobs over a data folder


def staging_from(spark: SparkSession, data_dir: str) -> Staging:
    from ledgerline.sources.tables import read_table

    return Staging(
        read_table(spark, data_dir, "retail_daily"),
        read_table(spark, data_dir, "market_orders"),
        read_table(spark, data_dir, "ad_campaigns"),
    )


def warehouse_from(spark: SparkSession, data_dir: str, materialize: bool = False) -> dict[str, DataFrame]:
    """The warehouse one load builds from empty over the inputs in ``data_dir``.

    With ``materialize`` the facts are checkpointed once, for jobs that read
    them several times (the way marts read a written warehouse)."""
    wh = warehouse_in_memory(spark, staging_from(spark, data_dir))
    if materialize:
        for name in ("fact_retail_sales", "fact_marketplace_sales"):
            wh[name] = wh[name].checkpoint()
    return wh


def run_dim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category dimension loaded from store sales into an empty dimension."""
    return warehouse_from(spark, data_dir)["dim_categories"]


def run_dim_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region dimension from both channels loaded into an empty dimension."""
    return warehouse_from(spark, data_dir)["dim_regions"]


def run_dim_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment-method dimension loaded into an empty dimension."""
    return warehouse_from(spark, data_dir)["dim_payment_methods"]


def run_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension from marketplace orders loaded into an empty dimension."""
    return warehouse_from(spark, data_dir)["dim_products"]


def run_dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dimension with one region per store loaded into an empty dimension."""
    return warehouse_from(spark, data_dir)["dim_stores"]


def run_dim_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign dimension loaded into an empty dimension."""
    return warehouse_from(spark, data_dir)["dim_campaigns"]


def run_fact_marketplace_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketplace sales fact with dimension ids, one row per transaction."""
    return warehouse_from(spark, data_dir)["fact_marketplace_sales"]


def run_fact_retail_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sales fact with dimension ids, one row per date, store and product."""
    return warehouse_from(spark, data_dir)["fact_retail_sales"]


def run_fact_advertising_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign fact as a plain append of every input row, repeats included."""
    return advertising_rows(staging_from(spark, data_dir).ads)


def run_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse into a fresh shared folder; returns the row count of each table."""
    from ledgerline.session import fresh_location

    store = TableStore(spark, fresh_location(spark, "warehouse"))
    counts = load_warehouse(spark, staging_from(spark, data_dir), store)
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def load_audit(staging: Staging, wh: dict[str, DataFrame]) -> DataFrame:
    """Rows read, dropped for unmatched names, dropped as repeated keys, and kept,
    per fact of one load from empty. read = unmatched + repeated + kept."""
    cats, regions, methods = wh["dim_categories"], wh["dim_regions"], wh["dim_payment_methods"]
    parts = []
    for name, src, cand, kept in [
        ("fact_retail_sales", staging.retail, retail_fact_candidates(staging.retail, cats, regions), wh["fact_retail_sales"]),
        (
            "fact_marketplace_sales",
            staging.market,
            marketplace_fact_candidates(staging.market, cats, regions, methods),
            wh["fact_marketplace_sales"],
        ),
        ("fact_advertising_campaigns", staging.ads, advertising_rows(staging.ads), wh["fact_advertising_campaigns"]),
    ]:
        counts = (
            src.agg(F.count(F.lit(1)).alias("rows_read"))
            .select(
                F.lit(name).alias("fact_name"),
                "rows_read",
                cand.agg(F.count(F.lit(1))).scalar().alias("rows_entering"),
                kept.agg(F.count(F.lit(1))).scalar().alias("rows_kept"),
            )
        )
        parts.append(counts)
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "fact_name",
        "rows_read",
        (col("rows_read") - col("rows_entering")).alias("rows_unmatched"),
        (col("rows_entering") - col("rows_kept")).alias("rows_repeated"),
        "rows_kept",
    )


def run_load_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, unmatched, repeated and kept per fact of one load."""
    staging = staging_from(spark, data_dir)
    return load_audit(staging, warehouse_in_memory(spark, staging))


# ---------------------------------------------------------------- reference SQL
# The same warehouse, from empty, written as plain SQL over the input tables
# (DuckDB dialect). Tests compare the DataFrame jobs with it.

WAREHOUSE_FROM_EMPTY_SQL = """
dim_categories AS (
  SELECT CAST(row_number() OVER (ORDER BY category_name) AS INTEGER) AS category_id, category_name
  FROM (SELECT DISTINCT category AS category_name FROM retail_daily WHERE category IS NOT NULL)
),
dim_regions AS (
  SELECT CAST(row_number() OVER (ORDER BY region_name) AS INTEGER) AS region_id, region_name
  FROM (SELECT trim(region) AS region_name FROM market_orders WHERE region IS NOT NULL
        UNION SELECT trim(region) FROM retail_daily WHERE region IS NOT NULL)
),
dim_payment_methods AS (
  SELECT CAST(row_number() OVER (ORDER BY payment_method_name) AS INTEGER) AS payment_method_id, payment_method_name
  FROM (SELECT DISTINCT payment_method AS payment_method_name FROM market_orders WHERE payment_method IS NOT NULL)
),
dim_products AS (
  SELECT product_id, product_name, category_id FROM (
    SELECT m.product_id, m.product_name, c.category_id,
           row_number() OVER (PARTITION BY m.product_id
                              ORDER BY m.product_name ASC NULLS LAST, c.category_id ASC NULLS LAST) AS rn
    FROM market_orders m JOIN dim_categories c ON m.category = c.category_name
    WHERE m.product_id IS NOT NULL) WHERE rn = 1
),
dim_stores AS (
  SELECT r.store_id, min(g.region_id) AS region_id
  FROM retail_daily r JOIN dim_regions g ON r.region = g.region_name GROUP BY r.store_id
),
dim_campaigns AS (
  SELECT campaign_id, campaign_name, category_id FROM (
    SELECT a.campaign_id, a.name AS campaign_name, c.category_id,
           row_number() OVER (PARTITION BY a.campaign_id
                              ORDER BY a.name ASC NULLS LAST, c.category_id ASC NULLS LAST) AS rn
    FROM ad_campaigns a JOIN dim_categories c ON a.category = c.category_name) WHERE rn = 1
),
fact_marketplace_sales AS (
  SELECT transaction_id, date, product_id, category_id, region_id, payment_method_id, units_sold, price, total_revenue
  FROM (
    SELECT m.transaction_id, m.date, m.product_id, c.category_id, g.region_id, p.payment_method_id,
           m.units_sold, m.price, m.total_revenue,
           row_number() OVER (PARTITION BY m.transaction_id ORDER BY
             m.date NULLS LAST, m.product_id NULLS LAST, c.category_id NULLS LAST, g.region_id NULLS LAST,
             p.payment_method_id NULLS LAST, m.units_sold NULLS LAST, m.price NULLS LAST,
             m.total_revenue NULLS LAST) AS rn
    FROM market_orders m
    JOIN dim_categories c ON m.category = c.category_name
    JOIN dim_regions g ON m.region = g.region_name
    JOIN dim_payment_methods p ON m.payment_method = p.payment_method_name) WHERE rn = 1
),
fact_retail_sales AS (
  SELECT date, store_id, product_id, category_id, region_id, inventory_level, units_sold, units_ordered,
         demand_forecast, price, discount, competitor_pricing, weather_condition, holiday_promotion, seasonality
  FROM (
    SELECT r.date, r.store_id, r.product_id, c.category_id, g.region_id, r.inventory_level, r.units_sold,
           r.units_ordered, r.demand_forecast, r.price, r.discount, r.competitor_pricing, r.weather_condition,
           coalesce(trim(r.holiday_promotion) = '1', false) AS holiday_promotion, r.seasonality,
           row_number() OVER (PARTITION BY r.date, r.store_id, r.product_id ORDER BY
             c.category_id NULLS LAST, g.region_id NULLS LAST, r.inventory_level NULLS LAST,
             r.units_sold NULLS LAST, r.units_ordered NULLS LAST, r.demand_forecast NULLS LAST,
             r.price NULLS LAST, r.discount NULLS LAST, r.competitor_pricing NULLS LAST,
             r.weather_condition NULLS LAST, coalesce(trim(r.holiday_promotion) = '1', false) NULLS LAST,
             r.seasonality NULLS LAST) AS rn
    FROM retail_daily r
    JOIN dim_categories c ON r.category = c.category_name
    JOIN dim_regions g ON r.region = g.region_name) WHERE rn = 1
),
fact_advertising_campaigns AS (
  SELECT DISTINCT campaign_id, start_date, end_date, duration_days, total_budget FROM ad_campaigns
)
"""


def warehouse_sql(select: str) -> str:
    """A query over the from-empty warehouse tables, as one SQL statement."""
    return "WITH " + WAREHOUSE_FROM_EMPTY_SQL + select


FACT_ADVERTISING_CAMPAIGNS_SQL = (
    "SELECT campaign_id, start_date, end_date, duration_days, total_budget FROM ad_campaigns"
)

WAREHOUSE_TABLE_SQL = {name: warehouse_sql(f" SELECT * FROM {name}") for name in WAREHOUSE_TABLES}
WAREHOUSE_TABLE_SQL["fact_advertising_campaigns"] = FACT_ADVERTISING_CAMPAIGNS_SQL

WAREHOUSE_LOAD_SQL = warehouse_sql(
    " " + " UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in WAREHOUSE_TABLES)
)

LOAD_ROW_AUDIT_SQL = warehouse_sql(
    """,
retail_entering AS (
  SELECT count(*) AS n FROM retail_daily r
  JOIN dim_categories c ON r.category = c.category_name JOIN dim_regions g ON r.region = g.region_name
),
market_entering AS (
  SELECT count(*) AS n FROM market_orders m
  JOIN dim_categories c ON m.category = c.category_name JOIN dim_regions g ON m.region = g.region_name
  JOIN dim_payment_methods p ON m.payment_method = p.payment_method_name
)
SELECT 'fact_retail_sales' AS fact_name, (SELECT count(*) FROM retail_daily) AS rows_read,
       (SELECT count(*) FROM retail_daily) - (SELECT n FROM retail_entering) AS rows_unmatched,
       (SELECT n FROM retail_entering) - (SELECT count(*) FROM fact_retail_sales) AS rows_repeated,
       (SELECT count(*) FROM fact_retail_sales) AS rows_kept
UNION ALL
SELECT 'fact_marketplace_sales', (SELECT count(*) FROM market_orders),
       (SELECT count(*) FROM market_orders) - (SELECT n FROM market_entering),
       (SELECT n FROM market_entering) - (SELECT count(*) FROM fact_marketplace_sales),
       (SELECT count(*) FROM fact_marketplace_sales)
UNION ALL
SELECT 'fact_advertising_campaigns', (SELECT count(*) FROM ad_campaigns), 0,
       (SELECT count(*) FROM ad_campaigns) - (SELECT count(*) FROM fact_advertising_campaigns),
       (SELECT count(*) FROM fact_advertising_campaigns)
"""
)
