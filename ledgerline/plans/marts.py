"""The four marts over the warehouse, and publishing them as named datasets.

Marts are unaggregated, except the campaign mart, which credits each campaign
with all store revenue inside its dates. That is a range join with no equality;
instead of a nested loop over campaigns x sales rows, store revenue is summed
per day, turned into running totals over the calendar span, and each campaign
looks up two running totals by exact date (two equi-joins). The cost is
campaigns + days, whatever the number of sales rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import col, guarded_ratio
from ledgerline.sources.store import TableStore

MART_NAMES = [
    "mart_sales_overview",
    "mart_sales_by_category_region",
    "mart_inventory_vs_demand",
    "mart_campaign_effectiveness",
]


def sales_overview(retail_fact: DataFrame, market_fact: DataFrame) -> DataFrame:
    """One row per fact row of both channels: date, channel, units and revenue.
    Store revenue is units x price (discount ignored); marketplace revenue is
    the order's total revenue."""
    retail = retail_fact.select(
        col("date"),
        F.lit("retail").alias("channel"),
        col("units_sold").cast("decimal(18,4)").alias("units_sold"),
        (col("units_sold") * col("price")).cast("decimal(29,6)").alias("revenue"),
    )
    market = market_fact.select(
        F.to_date(col("date")).alias("date"),
        F.lit("marketplace").alias("channel"),
        col("units_sold").cast("decimal(18,4)").alias("units_sold"),
        col("total_revenue").cast("decimal(29,6)").alias("revenue"),
    )
    return retail.unionByName(market)


def sales_by_category_region(retail_fact: DataFrame, categories: DataFrame, regions: DataFrame) -> DataFrame:
    return retail_fact.join(categories, "category_id", "inner").join(regions, "region_id", "inner").select(
        "date",
        "category_name",
        "region_name",
        "units_sold",
        (col("units_sold") * col("price")).cast("decimal(29,6)").alias("revenue"),
    )


def inventory_vs_demand(retail_fact: DataFrame, categories: DataFrame, regions: DataFrame) -> DataFrame:
    return retail_fact.join(categories, "category_id", "inner").join(regions, "region_id", "inner").select(
        "date",
        "store_id",
        "product_id",
        "category_name",
        "region_name",
        "inventory_level",
        "demand_forecast",
        "units_sold",
        (col("inventory_level") - col("demand_forecast")).cast("decimal(19,4)").alias("inventory_gap"),
    )


def daily_running_revenue(retail_fact: DataFrame) -> DataFrame:
    """Running store revenue over every calendar day from the first to the last
    sales date: ``(date, running)`` where running sums units x price of all rows
    up to and including the date. One row per calendar day, so its size is
    bounded by the date span, not by the number of sales rows. The daily sums
    and the running totals are checkpointed: both are tiny and read several
    times, and the fact behind them is computed once."""
    daily = (
        retail_fact.where(col("date").isNotNull())
        .groupBy("date")
        .agg(F.sum(col("units_sold") * col("price")).alias("day_revenue"))
        .checkpoint()
    )
    span = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = span.where(col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    # The running sum orders all days in one window; the calendar is small and bounded.
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(daily, "date", "left").select(
        "date", F.sum(F.coalesce(col("day_revenue"), F.lit(0))).over(w).cast("decimal(38,6)").alias("running")
    ).checkpoint()


def revenue_between(campaigns: DataFrame, running: DataFrame) -> DataFrame:
    """Adds ``revenue_during_campaign``: store revenue dated from start_date to
    end_date inclusive, 0 when nothing falls inside, when the end precedes the
    start or a date is null."""
    bounds = running.agg(F.min("date").alias("__lo"), F.max("date").alias("__hi"))
    lo, hi = bounds.select("__lo").scalar(), bounds.select("__hi").scalar()
    # greatest/least skip nulls, so a campaign without both dates is kept out explicitly.
    dated = col("start_date").isNotNull() & col("end_date").isNotNull()
    c = campaigns.withColumn("__s", F.when(dated, F.greatest(col("start_date"), lo))).withColumn(
        "__e", F.when(dated, F.least(col("end_date"), hi))
    )
    # One row per calendar day of the sales span: bounded by the calendar, so broadcast.
    end_tot = F.broadcast(running.select(col("date").alias("__e"), col("running").alias("__end_total")))
    before_tot = F.broadcast(
        running.select(F.date_add(col("date"), 1).alias("__s"), col("running").alias("__before_total"))
    )
    joined = c.join(end_tot, "__e", "left").join(before_tot, "__s", "left")
    inside = F.coalesce(col("__s") <= col("__e"), F.lit(False))
    revenue = F.when(
        inside, F.coalesce(col("__end_total"), F.lit(0)) - F.coalesce(col("__before_total"), F.lit(0))
    ).otherwise(F.lit(0))
    return joined.withColumn("revenue_during_campaign", revenue.cast("decimal(38,6)")).drop(
        "__s", "__e", "__end_total", "__before_total"
    )


def campaign_effectiveness(
    ad_fact: DataFrame, campaigns: DataFrame, categories: DataFrame, retail_fact: DataFrame
) -> DataFrame:
    """Per campaign with a dimension row and a category name: all store revenue
    inside its dates, whatever the category, and roi = revenue / budget when the
    budget is positive. Overlapping campaigns each get full credit."""
    base = ad_fact.join(campaigns, "campaign_id", "inner").join(categories, "category_id", "inner")
    with_rev = revenue_between(base, daily_running_revenue(retail_fact))
    return with_rev.select(
        "campaign_id",
        "campaign_name",
        "category_name",
        "start_date",
        "end_date",
        "duration_days",
        "total_budget",
        "revenue_during_campaign",
        guarded_ratio(col("revenue_during_campaign"), col("total_budget")).alias("roi"),
    )


class _LazyMarts(dict):
    """The four marts over a warehouse, each built on first use."""

    def __init__(self, wh: dict[str, DataFrame]):
        super().__init__()
        self._builders = {
            "mart_sales_overview": lambda: sales_overview(wh["fact_retail_sales"], wh["fact_marketplace_sales"]),
            "mart_sales_by_category_region": lambda: sales_by_category_region(
                wh["fact_retail_sales"], wh["dim_categories"], wh["dim_regions"]
            ),
            "mart_inventory_vs_demand": lambda: inventory_vs_demand(
                wh["fact_retail_sales"], wh["dim_categories"], wh["dim_regions"]
            ),
            "mart_campaign_effectiveness": lambda: campaign_effectiveness(
                wh["fact_advertising_campaigns"], wh["dim_campaigns"], wh["dim_categories"], wh["fact_retail_sales"]
            ),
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


def all_marts(wh: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four marts over ``wh``, each built when first read."""
    return _LazyMarts(wh)


# Publishing order within each written mart: rows are sorted inside their
# output partitions, so a reader scanning a file gets them in mart order
# without a global sort over the whole mart.
PUBLISH_ORDER = {
    "mart_sales_overview": ["date", "channel"],
    "mart_sales_by_category_region": ["date", "category_name", "region_name"],
    "mart_inventory_vs_demand": ["date", "store_id", "product_id"],
    "mart_campaign_effectiveness": ["roi"],
}


def publish_marts(marts: dict[str, DataFrame], store: TableStore) -> dict[str, str]:
    """Replace each mart in full under its name; an empty mart still publishes
    its columns. Readers always see a complete version."""
    out = {}
    for name, df in marts.items():
        order = [col(c).desc_nulls_first() if name == "mart_campaign_effectiveness" else col(c).asc_nulls_last() for c in PUBLISH_ORDER[name]]
        # Ranges of the order, so that files follow it and date filters skip most of them.
        out[name] = store.replace(name, df.repartitionByRange(*order).sortWithinPartitions(*order))
    return out


def read_mart(store: TableStore, name: str) -> DataFrame:
    return store.read(name)


# ---------------------------------------------------------------- jobs over a data folder


def marts_from(spark, data_dir: str, materialize: bool = False) -> dict[str, DataFrame]:
    from ledgerline.plans.warehouse import warehouse_from

    return all_marts(warehouse_from(spark, data_dir, materialize))


def run_mart_sales_overview(spark, data_dir: str) -> DataFrame:
    """The overview mart in its published order (date, then channel)."""
    return marts_from(spark, data_dir)["mart_sales_overview"].orderBy("date", "channel")


def run_mart_sales_by_category_region(spark, data_dir: str) -> DataFrame:
    """Store sales mart with category and region names."""
    return marts_from(spark, data_dir)["mart_sales_by_category_region"]


def run_mart_inventory_vs_demand(spark, data_dir: str) -> DataFrame:
    """The inventory mart in its published order (date, store, product)."""
    return marts_from(spark, data_dir)["mart_inventory_vs_demand"].orderBy("date", "store_id", "product_id")


def run_mart_campaign_effectiveness(spark, data_dir: str) -> DataFrame:
    """Campaign mart ordered by ROI, highest first, nulls first."""
    return marts_from(spark, data_dir)["mart_campaign_effectiveness"].orderBy(
        col("roi").desc_nulls_first(), col("campaign_id")
    )


def publish_to(spark, data_dir: str, root: str | None = None) -> TableStore:
    """Compute the marts over a fresh warehouse and publish them under ``root``
    (a fresh shared folder when not given)."""
    from ledgerline.session import fresh_location

    store = TableStore(spark, root or fresh_location(spark, "marts"))
    publish_marts(marts_from(spark, data_dir, materialize=True), store)
    return store


def run_marts_publish(spark, data_dir: str) -> DataFrame:
    """Publish the four marts and report each one's row count as read back by name."""
    store = publish_to(spark, data_dir)
    rows = [(name, read_mart(store, name).count()) for name in MART_NAMES]
    return spark.createDataFrame(rows, "mart_name string, row_count bigint")


# ---------------------------------------------------------------- reference SQL


def _marts_sql():
    from ledgerline.plans.warehouse import WAREHOUSE_FROM_EMPTY_SQL

    return WAREHOUSE_FROM_EMPTY_SQL


MART_CTES_SQL = """,
mart_sales_overview AS (
  SELECT date, 'retail' AS channel, CAST(units_sold AS DECIMAL(18,4)) AS units_sold,
         CAST(units_sold * price AS DECIMAL(29,6)) AS revenue FROM fact_retail_sales
  UNION ALL
  SELECT CAST(date AS DATE), 'marketplace', CAST(units_sold AS DECIMAL(18,4)),
         CAST(total_revenue AS DECIMAL(29,6)) FROM fact_marketplace_sales
),
mart_sales_by_category_region AS (
  SELECT f.date, c.category_name, g.region_name, f.units_sold, CAST(f.units_sold * f.price AS DECIMAL(29,6)) AS revenue
  FROM fact_retail_sales f JOIN dim_categories c USING (category_id) JOIN dim_regions g USING (region_id)
),
mart_inventory_vs_demand AS (
  SELECT f.date, f.store_id, f.product_id, c.category_name, g.region_name, f.inventory_level, f.demand_forecast,
         f.units_sold, CAST(f.inventory_level - f.demand_forecast AS DECIMAL(19,4)) AS inventory_gap
  FROM fact_retail_sales f JOIN dim_categories c USING (category_id) JOIN dim_regions g USING (region_id)
),
mart_campaign_effectiveness AS (
  SELECT a.campaign_id, d.campaign_name, c.category_name, a.start_date, a.end_date, a.duration_days, a.total_budget,
         CAST(coalesce((SELECT sum(f.units_sold * f.price) FROM fact_retail_sales f
                        WHERE f.date BETWEEN a.start_date AND a.end_date), 0) AS DECIMAL(38,6)) AS revenue_during_campaign,
         CASE WHEN a.total_budget > 0 THEN
           CAST(coalesce((SELECT sum(f.units_sold * f.price) FROM fact_retail_sales f
                          WHERE f.date BETWEEN a.start_date AND a.end_date), 0) AS DOUBLE)
           / CAST(a.total_budget AS DOUBLE) END AS roi
  FROM fact_advertising_campaigns a JOIN dim_campaigns d USING (campaign_id)
  JOIN dim_categories c ON d.category_id = c.category_id
)
"""


def marts_sql(select: str) -> str:
    """A query over the from-empty warehouse and its marts, as one SQL statement."""
    return "WITH " + _marts_sql() + MART_CTES_SQL + select


MART_SQL = {name: marts_sql(f" SELECT * FROM {name}") for name in MART_NAMES}

MARTS_PUBLISH_SQL = marts_sql(
    " " + " UNION ALL ".join(f"SELECT '{n}' AS mart_name, count(*) AS row_count FROM {n}" for n in MART_NAMES)
)


def scan_mart(store: TableStore, name: str, keywords=("date", "month")) -> DataFrame:
    """Read a published mart by name and parse its text date columns (those
    whose name holds a keyword, any case) when every value parses."""
    from ledgerline.functions.tables import coerce_date_columns

    return coerce_date_columns(read_mart(store, name), keywords)


def run_mart_scan(spark, data_dir: str) -> DataFrame:
    """Publish the sales overview mart and read it back by name."""
    from ledgerline.session import fresh_location

    store = TableStore(spark, fresh_location(spark, "mart-scan"))
    publish_marts({"mart_sales_overview": marts_from(spark, data_dir)["mart_sales_overview"]}, store)
    return scan_mart(store, "mart_sales_overview")


MART_SCAN_SQL = MART_SQL["mart_sales_overview"]
