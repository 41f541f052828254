"""Dashboard datasets and headline KPIs over the published marts.

Each function returns the table behind one chart or metric. Aggregates follow
the dashboard's rules: null group keys are left out, sums skip nulls and give
0 when nothing is summed. Inventory KPIs first reduce the inventory mart to
one row per date (a partial-aggregated shuffle), so every later step works on
a table bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import col, day_name, guarded_ratio

DEFAULT_CHANNELS = ("retail", "marketplace")
DEFAULT_MATRIX_REGIONS = ("North", "South", "East", "West", "Central")
DEFAULT_CAMPAIGN_METRICS = ("duration_days", "total_budget", "revenue_during_campaign", "roi")


def _sum0(c: Column, dtype: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def _as_date(v) -> Column:
    if v is None:
        return F.lit(None).cast("date")
    return v if isinstance(v, Column) else F.to_date(F.lit(str(v)))


# ---------------------------------------------------------------- sales charts


def daily_sales_by_channel(overview: DataFrame, channels: Sequence[str] = DEFAULT_CHANNELS) -> DataFrame:
    rows = overview.where(col("channel").isin(list(channels)) & col("date").isNotNull())
    return rows.groupBy("date", "channel").agg(
        _sum0(col("revenue"), "decimal(38,6)").alias("revenue"),
        _sum0(col("units_sold"), "decimal(38,4)").alias("units_sold"),
    )


def channel_split(overview: DataFrame, channels: Sequence[str] = DEFAULT_CHANNELS) -> DataFrame:
    per = overview.where(col("channel").isin(list(channels))).groupBy("channel").agg(
        _sum0(col("revenue"), "decimal(38,6)").alias("revenue"),
        _sum0(col("units_sold"), "decimal(38,4)").alias("units_sold"),
    )
    # The share window spans the per-channel rows only: one row per channel.
    total = F.sum(col("revenue")).over(Window.partitionBy())
    share = F.when(total != 0, col("revenue").cast("double") / total.cast("double"))
    return per.withColumn("revenue_share", share).orderBy(col("revenue").desc(), col("channel"))


def weekday_pattern(overview: DataFrame) -> DataFrame:
    """Mean revenue and units per sales row (not per day) by weekday."""
    rows = overview.where(col("date").isNotNull())
    return (
        rows.groupBy(F.weekday("date").alias("__dow"), day_name(col("date")).alias("weekday"))
        .agg(
            F.avg(col("revenue")).cast("double").alias("avg_revenue"),
            F.avg(col("units_sold")).cast("double").alias("avg_units"),
        )
        .orderBy("__dow")
        .drop("__dow")
    )


def _category_region_filter(mart: DataFrame, categories: Sequence[str], regions: Sequence[str]) -> DataFrame:
    if categories:
        mart = mart.where(col("category_name").isin(list(categories)))
    if regions:
        mart = mart.where(col("region_name").isin(list(regions)))
    return mart


def revenue_by_category(mart: DataFrame, categories: Sequence[str] = (), regions: Sequence[str] = ()) -> DataFrame:
    rows = _category_region_filter(mart, categories, regions).where(col("category_name").isNotNull())
    return (
        rows.groupBy("category_name")
        .agg(
            _sum0(col("revenue"), "decimal(38,6)").alias("revenue"),
            _sum0(col("units_sold"), "decimal(38,4)").alias("units_sold"),
        )
        .orderBy(col("revenue").desc(), col("category_name"))
    )


def revenue_by_region_category(
    mart: DataFrame, categories: Sequence[str] = (), regions: Sequence[str] = ()
) -> DataFrame:
    rows = _category_region_filter(mart, categories, regions).where(
        col("category_name").isNotNull() & col("region_name").isNotNull()
    )
    return rows.groupBy("region_name", "category_name").agg(_sum0(col("revenue"), "decimal(38,6)").alias("revenue"))


def category_region_matrix(pairs: DataFrame, regions: Sequence[str] = DEFAULT_MATRIX_REGIONS) -> DataFrame:
    """Categories as rows, the listed regions as columns, revenue in cells;
    a missing pair is null. Listing the pivot values keeps it one pass."""
    listed = list(regions)
    return (
        pairs.where(col("region_name").isin(listed))
        .groupBy("category_name")
        .pivot("region_name", listed)
        .agg(F.sum(col("revenue")).cast("decimal(38,6)"))
    )


def inventory_demand_daily(mart: DataFrame, breakdown: str | None = None) -> DataFrame:
    """Daily sums of inventory, forecast and units; optionally per store_id,
    category_name or region_name (null breakdown values left out)."""
    keys = ["date"]
    rows = mart.where(col("date").isNotNull())
    if breakdown is not None:
        if breakdown not in ("store_id", "category_name", "region_name"):
            raise ValueError(f"unknown breakdown {breakdown!r}")
        keys.append(breakdown)
        rows = rows.where(col(breakdown).isNotNull())
    return rows.groupBy(*keys).agg(
        _sum0(col("inventory_level"), "decimal(38,4)").alias("inventory_level"),
        _sum0(col("demand_forecast"), "decimal(38,4)").alias("demand_forecast"),
        _sum0(col("units_sold"), "decimal(38,4)").alias("units_sold"),
    )


def daily_metrics_long(daily: DataFrame) -> DataFrame:
    """Daily totals reshaped to one row per date and metric."""
    return daily.unpivot(
        "date", ["inventory_level", "demand_forecast", "units_sold"], "variable", "value"
    ).select("date", "variable", col("value").cast("decimal(38,4)").alias("value"))


# ---------------------------------------------------------------- campaigns


def first_names(mart: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` distinct non-null campaign names in code-point order
    (a top-n list: the limit is the feature)."""
    return mart.select("campaign_name").where(col("campaign_name").isNotNull()).distinct().orderBy("campaign_name").limit(n)


_METRIC_TYPES = {
    "duration_days": "bigint",
    "total_budget": "decimal(22,2)",
    "revenue_during_campaign": "decimal(38,6)",
    "roi": "double",
}


def campaign_summary(
    mart: DataFrame, names: Sequence[str] | None = None, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Sum the chosen numeric metrics per campaign name; ROI is summed too."""
    if metrics is None:
        metrics = [
            f.name
            for f in mart.schema.fields
            if not f.name.endswith("_id") and f.dataType.typeName() in ("integer", "long", "double", "decimal", "float")
        ]
    if names is None:
        chosen = mart.join(F.broadcast(first_names(mart)), "campaign_name", "left_semi")
    else:
        chosen = mart.where(col("campaign_name").isin(list(names)))
    aggs = []
    for m in metrics:
        dtype = _METRIC_TYPES.get(m, "double")
        aggs.append(F.coalesce(F.sum(col(m)), F.lit(0)).cast(dtype).alias(m))
    return chosen.groupBy("campaign_name").agg(*aggs)


def campaign_roi_recomputed(summary: DataFrame) -> DataFrame:
    roi_calc = F.when(
        col("total_budget") != 0, col("revenue_during_campaign").cast("double") / col("total_budget").cast("double")
    )
    return summary.withColumn("roi_calc", roi_calc)


def campaign_roi_ranking(recomputed: DataFrame) -> DataFrame:
    # The ranking window covers the summarised names only (ten by default).
    w = Window.orderBy(col("roi_calc").desc_nulls_last(), col("campaign_name"))
    return recomputed.select("campaign_name", "roi_calc", F.row_number().over(w).cast("int").alias("position")).orderBy(
        "position"
    )


def campaign_ranking(mart: DataFrame) -> DataFrame:
    """Campaigns of any mart by ROI, highest first: recomputed where the mart has revenue and
    budget, else summed. Names come from ``campaign_name``, else from ``campaign``."""
    name = next((c for c in ("campaign_name", "campaign") if c in mart.columns), None)
    if name is None:
        raise ValueError("the mart has neither a campaign_name nor a campaign column")
    summary = campaign_summary(mart.withColumnRenamed(name, "campaign_name"))
    if {"revenue_during_campaign", "total_budget"} <= set(mart.columns):
        ranked = campaign_roi_ranking(campaign_roi_recomputed(summary))
    else:
        w = Window.orderBy(col("roi").desc(), col("campaign_name"))
        ranked = summary.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.withColumnRenamed("campaign_name", name)


# ---------------------------------------------------------------- periods and KPIs

PRESETS = ("Full", "Current month", "Last 7 days", "Last 30 days", "Last 90 days")


def period_presets(overview: DataFrame) -> DataFrame:
    """Each preset resolved against the data's own first and last date; 'today'
    is the last date. 'Last N days' spans N+1 days when the data reach back."""
    b = overview.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))

    def row(name, start):
        return F.struct(F.lit(name).alias("preset"), start.alias("start_date"), col("hi").alias("end_date"))

    rows = b.select(
        F.inline(
            F.array(
                row("Full", col("lo")),
                row("Current month", F.trunc("hi", "month")),
                row("Last 7 days", F.greatest(col("lo"), F.date_sub("hi", 7))),
                row("Last 30 days", F.greatest(col("lo"), F.date_sub("hi", 30))),
                row("Last 90 days", F.greatest(col("lo"), F.date_sub("hi", 90))),
            )
        )
    )
    return rows.withColumn("n_days", (F.datediff("end_date", "start_date") + 1).cast("int"))


def resolve_period(overview: DataFrame, preset: str = "Last 30 days", start=None, end=None) -> tuple[Column, Column]:
    """(start, end) as one-value columns: a custom range passes through, a
    preset is resolved on the data's dates."""
    if preset == "Custom" or (start is not None and end is not None):
        return _as_date(start), _as_date(end)
    if preset not in PRESETS:
        raise ValueError(f"unknown period preset {preset!r}")
    p = period_presets(overview).where(col("preset") == preset)
    return p.select("start_date").scalar(), p.select("end_date").scalar()


def in_period(c: Column, start: Column, end: Column) -> Column:
    """Inclusive calendar-day range, written so it pushes into the scan."""
    return (c >= start) & (c < F.date_add(end, 1))


def sales_by_day(overview: DataFrame) -> DataFrame:
    """One row per mart date: revenue and units totals. Checkpointed: it is small and read several
    times, and the mart behind it is computed once."""
    daily = overview.where(col("date").isNotNull()).groupBy("date")
    return daily.agg(F.sum("revenue").alias("revenue"), F.sum("units_sold").alias("units_sold")).checkpoint()


def kpi_sales(overview: DataFrame, start=None, end=None) -> DataFrame:
    if start is None or end is None:
        overview = sales_by_day(overview)
    lo = _as_date(start) if start is not None else overview.agg(F.min("date")).scalar()
    hi = _as_date(end) if end is not None else overview.agg(F.max("date")).scalar()
    totals = overview.where(in_period(col("date"), lo, hi)).agg(
        _sum0(col("revenue"), "decimal(38,6)").alias("revenue"),
        _sum0(col("units_sold"), "decimal(38,4)").alias("units"),
    )
    return totals.withColumn("avg_price", guarded_ratio(col("revenue"), col("units"), otherwise=0.0))


def inventory_by_day(mart: DataFrame) -> DataFrame:
    """One row per mart date: inventory and, if the mart has it, forecast totals (nulls skipped, 0 when all null).

    Checkpointed like ``sales_by_day``."""
    totals = {"inventory": "inventory_level", "forecast": "demand_forecast"}
    return mart.where(col("date").isNotNull()).groupBy("date").agg(
        *[_sum0(col(c), "decimal(38,4)").alias(name) for name, c in totals.items() if c in mart.columns]
    ).checkpoint()


def kpi_stock_on_hand(mart: DataFrame, end=None, daily: DataFrame | None = None) -> DataFrame:
    """Total inventory on the latest date on or before the period end."""
    daily = daily if daily is not None else inventory_by_day(mart)
    hi = _as_date(end) if end is not None else daily.agg(F.max("date")).scalar()
    return daily.where(col("date") <= hi).agg(
        F.max("date").alias("snapshot_date"),
        F.max_by(col("inventory"), col("date")).cast("decimal(38,4)").alias("total_inventory_units"),
    )


def kpi_coverage_days(mart: DataFrame, end=None, daily: DataFrame | None = None) -> DataFrame:
    """Stock / average daily forecast over the 31 days ending at the snapshot."""
    daily = daily if daily is not None else inventory_by_day(mart)
    stock = kpi_stock_on_hand(mart, end, daily)
    snap, total = stock.select("snapshot_date").scalar(), stock.select("total_inventory_units").scalar()
    window = daily.where((col("date") >= F.date_sub(snap, 30)) & (col("date") <= snap))
    demand = window.agg(
        F.try_divide(F.sum("forecast").cast("double"), F.count(F.lit(1)).cast("double")).alias("daily_demand")
    )
    return demand.select(
        snap.alias("snapshot_date"),
        "daily_demand",
        guarded_ratio(total, col("daily_demand")).alias("coverage_days"),
    )


def kpi_coverage_days_by_sales(mart: DataFrame, overview: DataFrame, start=None, end=None) -> DataFrame:
    """Stock / average daily sales of the period, for a mart without a forecast; with one,
    ``kpi_coverage_days`` applies."""
    if "demand_forecast" in mart.columns:
        return kpi_coverage_days(mart, end)
    if start is None or end is None:
        overview = sales_by_day(overview)
    lo = _as_date(start) if start is not None else overview.agg(F.min("date")).scalar()
    hi = _as_date(end) if end is not None else overview.agg(F.max("date")).scalar()
    units = kpi_sales(overview, lo, hi).select("units").scalar()
    demand = F.when(col("snapshot_date").isNotNull() & (units > 0), units.cast("double") / (F.datediff(hi, lo) + 1))
    stock = kpi_stock_on_hand(mart, hi).withColumn("daily_demand", demand)
    return stock.select("snapshot_date", "daily_demand", guarded_ratio(col("total_inventory_units"), col("daily_demand")).alias("coverage_days"))


def kpi_inventory_turnover(sales: DataFrame, stock: DataFrame) -> DataFrame:
    units = sales.select("units").scalar()
    inv = stock.select("total_inventory_units").scalar()
    return stock.select(
        F.when((units > 0) & (inv > 0), units.cast("double") / inv.cast("double")).cast("double").alias("itr")
    )


def dashboard_kpis(
    overview: DataFrame, inventory: DataFrame | None, preset: str = "Last 30 days", start=None, end=None
) -> DataFrame:
    """All seven headline values for a period in one row; the inventory values
    are null when the inventory mart is absent."""
    lo, hi = resolve_period(overview, preset, start, end)
    sales = kpi_sales(overview, lo, hi)
    if inventory is None:
        return sales.select(
            "revenue",
            "units",
            "avg_price",
            F.lit(None).cast("date").alias("snapshot_date"),
            F.lit(None).cast("decimal(38,4)").alias("total_inventory_units"),
            F.lit(None).cast("double").alias("coverage_days"),
            F.lit(None).cast("double").alias("itr"),
        )
    daily = inventory_by_day(inventory)
    stock = kpi_stock_on_hand(inventory, hi, daily)
    cover = kpi_coverage_days(inventory, hi, daily)
    itr = kpi_inventory_turnover(sales, stock)
    return sales.select(
        "revenue",
        "units",
        "avg_price",
        stock.select("snapshot_date").scalar().alias("snapshot_date"),
        stock.select("total_inventory_units").scalar().alias("total_inventory_units"),
        cover.select("coverage_days").scalar().alias("coverage_days"),
        itr.select("itr").scalar().alias("itr"),
    )


# ---------------------------------------------------------------- input profiling


def date_bounds(columns: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Earliest and latest day and number of distinct days per dated column."""
    parts = []
    for table, column, df in columns:
        day = F.to_date(col(column))
        parts.append(
            df.select(day.alias("__d")).agg(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.min("__d").alias("min_date"),
                F.max("__d").alias("max_date"),
                F.count_distinct("__d").cast("bigint").alias("n_days"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forecast_error_by_store(retail_fact: DataFrame) -> DataFrame:
    """Absolute error of the given forecast against units sold, per store and month."""
    rows = retail_fact.where(col("units_sold").isNotNull() & col("demand_forecast").isNotNull())
    out = rows.groupBy("store_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.abs(col("demand_forecast") - col("units_sold"))).cast("decimal(38,4)").alias("abs_error"),
        F.sum(col("units_sold")).cast("decimal(38,4)").alias("actual"),
    )
    return out.withColumn("wape", guarded_ratio(col("abs_error"), col("actual")))


# ---------------------------------------------------------------- jobs over a data folder


def _marts(spark, data_dir):
    from ledgerline.plans.marts import marts_from

    return marts_from(spark, data_dir)


def run_daily_sales_by_channel(spark, data_dir: str) -> DataFrame:
    """Daily revenue and units per sales channel."""
    return daily_sales_by_channel(_marts(spark, data_dir)["mart_sales_overview"])


def run_channel_split(spark, data_dir: str) -> DataFrame:
    """Revenue, units and revenue share per sales channel, largest first."""
    return channel_split(_marts(spark, data_dir)["mart_sales_overview"])


def run_weekday_pattern(spark, data_dir: str) -> DataFrame:
    """Mean revenue and units per sales row by weekday."""
    return weekday_pattern(_marts(spark, data_dir)["mart_sales_overview"])


def run_revenue_by_category(spark, data_dir: str) -> DataFrame:
    """Store revenue and units per category, largest first."""
    return revenue_by_category(_marts(spark, data_dir)["mart_sales_by_category_region"])


def run_revenue_by_region_category(spark, data_dir: str) -> DataFrame:
    """Store revenue per region and category."""
    return revenue_by_region_category(_marts(spark, data_dir)["mart_sales_by_category_region"])


def run_category_region_matrix(spark, data_dir: str) -> DataFrame:
    """Category by region store revenue matrix for the listed regions."""
    pairs = revenue_by_region_category(_marts(spark, data_dir)["mart_sales_by_category_region"])
    return category_region_matrix(pairs)


def run_inventory_demand_daily(spark, data_dir: str) -> DataFrame:
    """Daily totals of inventory, forecast demand and units sold."""
    return inventory_demand_daily(_marts(spark, data_dir)["mart_inventory_vs_demand"])


def run_daily_metrics_long(spark, data_dir: str) -> DataFrame:
    """Daily inventory, forecast and units totals, one row per date and metric."""
    return daily_metrics_long(inventory_demand_daily(_marts(spark, data_dir)["mart_inventory_vs_demand"]))


def run_campaign_summary(spark, data_dir: str) -> DataFrame:
    """Campaign metrics summed per name for the first ten names."""
    return campaign_summary(_marts(spark, data_dir)["mart_campaign_effectiveness"])


def run_campaign_roi_recomputed(spark, data_dir: str) -> DataFrame:
    """Campaign summary with ROI recomputed from summed revenue and budget."""
    return campaign_roi_recomputed(campaign_summary(_marts(spark, data_dir)["mart_campaign_effectiveness"]))


def run_campaign_roi_ranking(spark, data_dir: str) -> DataFrame:
    """Summarised campaigns ranked by recomputed ROI, highest first, nulls last."""
    mart = _marts(spark, data_dir)["mart_campaign_effectiveness"]
    return campaign_roi_ranking(campaign_roi_recomputed(campaign_summary(mart)))


def run_period_preset(spark, data_dir: str) -> DataFrame:
    """The dashboard period presets resolved on the sales data."""
    return period_presets(_marts(spark, data_dir)["mart_sales_overview"])


def run_kpi_sales(spark, data_dir: str) -> DataFrame:
    """Revenue, units and average price over the mart's whole period."""
    return kpi_sales(_marts(spark, data_dir)["mart_sales_overview"])


def run_kpi_stock_on_hand(spark, data_dir: str) -> DataFrame:
    """Total inventory on the latest mart date."""
    return kpi_stock_on_hand(_marts(spark, data_dir)["mart_inventory_vs_demand"])


def run_kpi_coverage_days(spark, data_dir: str) -> DataFrame:
    """Days of stock cover at the snapshot date."""
    return kpi_coverage_days(_marts(spark, data_dir)["mart_inventory_vs_demand"])


def run_kpi_inventory_turnover(spark, data_dir: str) -> DataFrame:
    """Period units of both channels over store stock on hand."""
    m = _marts(spark, data_dir)
    return kpi_inventory_turnover(kpi_sales(m["mart_sales_overview"]), kpi_stock_on_hand(m["mart_inventory_vs_demand"]))


def run_dashboard_kpis(spark, data_dir: str) -> DataFrame:
    """Publish the two marts the dashboard reads, read them back by name, and
    compute the KPI row for the default period."""
    from ledgerline.plans.marts import publish_marts, read_mart
    from ledgerline.session import fresh_location
    from ledgerline.sources.store import TableStore

    from ledgerline.plans.marts import marts_from

    marts = marts_from(spark, data_dir, materialize=True)
    store = TableStore(spark, fresh_location(spark, "dashboard-marts"))
    publish_marts({k: marts[k] for k in ("mart_sales_overview", "mart_inventory_vs_demand")}, store)
    inventory = read_mart(store, "mart_inventory_vs_demand") if store.exists("mart_inventory_vs_demand") else None
    return dashboard_kpis(read_mart(store, "mart_sales_overview"), inventory)


def run_date_bounds(spark, data_dir: str) -> DataFrame:
    """First and last day and distinct days of each dated input column."""
    from ledgerline.sources.tables import read_table

    cols = [
        ("retail_daily", "date"),
        ("market_orders", "date"),
        ("wb_order_report", "dt"),
        ("shop_sales_batch", "date"),
        ("stock_leftovers", "last_updated_date"),
    ]
    return date_bounds([(t, c, read_table(spark, data_dir, t).select(c)) for t, c in cols])


def run_forecast_error_by_store(spark, data_dir: str) -> DataFrame:
    """Absolute error of the given forecast per store and month."""
    from ledgerline.plans.warehouse import warehouse_from

    return forecast_error_by_store(warehouse_from(spark, data_dir)["fact_retail_sales"])


# ---------------------------------------------------------------- reference SQL


def _m(select: str) -> str:
    from ledgerline.plans.marts import marts_sql

    return marts_sql(select)


DAILY_SALES_BY_CHANNEL_SQL = _m("""
SELECT date, channel, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,6)) AS revenue,
       CAST(coalesce(sum(units_sold), 0) AS DECIMAL(38,4)) AS units_sold
FROM mart_sales_overview WHERE channel IN ('retail', 'marketplace') AND date IS NOT NULL GROUP BY date, channel
""")

CHANNEL_SPLIT_SQL = _m("""
SELECT channel, revenue, units_sold,
       CASE WHEN sum(revenue) OVER () <> 0 THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END
FROM (SELECT channel, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,6)) AS revenue,
             CAST(coalesce(sum(units_sold), 0) AS DECIMAL(38,4)) AS units_sold
      FROM mart_sales_overview WHERE channel IN ('retail', 'marketplace') GROUP BY channel)
""")

WEEKDAY_PATTERN_SQL = _m("""
SELECT dayname(date) AS weekday, avg(CAST(revenue AS DOUBLE)), avg(CAST(units_sold AS DOUBLE))
FROM mart_sales_overview WHERE date IS NOT NULL GROUP BY dayname(date)
""")

REVENUE_BY_CATEGORY_SQL = _m("""
SELECT category_name, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,6)),
       CAST(coalesce(sum(units_sold), 0) AS DECIMAL(38,4))
FROM mart_sales_by_category_region WHERE category_name IS NOT NULL GROUP BY category_name
""")

REVENUE_BY_REGION_CATEGORY_SQL = _m("""
SELECT region_name, category_name, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,6))
FROM mart_sales_by_category_region WHERE category_name IS NOT NULL AND region_name IS NOT NULL
GROUP BY region_name, category_name
""")

CATEGORY_REGION_MATRIX_SQL = _m("""
, pairs AS (
  SELECT region_name, category_name, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,6)) AS revenue
  FROM mart_sales_by_category_region WHERE category_name IS NOT NULL AND region_name IS NOT NULL
  GROUP BY region_name, category_name)
SELECT category_name,
  max(CASE WHEN region_name = 'North' THEN revenue END), max(CASE WHEN region_name = 'South' THEN revenue END),
  max(CASE WHEN region_name = 'East' THEN revenue END), max(CASE WHEN region_name = 'West' THEN revenue END),
  max(CASE WHEN region_name = 'Central' THEN revenue END)
FROM pairs WHERE region_name IN ('North', 'South', 'East', 'West', 'Central') GROUP BY category_name
""")

INVENTORY_DEMAND_DAILY_SQL = _m("""
SELECT date, CAST(coalesce(sum(inventory_level), 0) AS DECIMAL(38,4)),
       CAST(coalesce(sum(demand_forecast), 0) AS DECIMAL(38,4)), CAST(coalesce(sum(units_sold), 0) AS DECIMAL(38,4))
FROM mart_inventory_vs_demand WHERE date IS NOT NULL GROUP BY date
""")

DAILY_METRICS_LONG_SQL = _m("""
SELECT date, 'inventory_level', CAST(coalesce(sum(inventory_level), 0) AS DECIMAL(38,4))
FROM mart_inventory_vs_demand WHERE date IS NOT NULL GROUP BY date
UNION ALL SELECT date, 'demand_forecast', CAST(coalesce(sum(demand_forecast), 0) AS DECIMAL(38,4))
FROM mart_inventory_vs_demand WHERE date IS NOT NULL GROUP BY date
UNION ALL SELECT date, 'units_sold', CAST(coalesce(sum(units_sold), 0) AS DECIMAL(38,4))
FROM mart_inventory_vs_demand WHERE date IS NOT NULL GROUP BY date
""")

_CAMPAIGN_SUMMARY_CTE = """
, names AS (SELECT DISTINCT campaign_name FROM mart_campaign_effectiveness
            WHERE campaign_name IS NOT NULL ORDER BY campaign_name LIMIT 10),
summary AS (
  SELECT campaign_name, CAST(coalesce(sum(duration_days), 0) AS BIGINT) AS duration_days,
         CAST(coalesce(sum(total_budget), 0) AS DECIMAL(22,2)) AS total_budget,
         CAST(coalesce(sum(revenue_during_campaign), 0) AS DECIMAL(38,6)) AS revenue_during_campaign,
         CAST(coalesce(sum(roi), 0) AS DOUBLE) AS roi
  FROM mart_campaign_effectiveness WHERE campaign_name IN (SELECT campaign_name FROM names) GROUP BY campaign_name),
recomputed AS (
  SELECT *, CASE WHEN total_budget <> 0 THEN CAST(revenue_during_campaign AS DOUBLE) / CAST(total_budget AS DOUBLE)
            END AS roi_calc FROM summary)
"""

CAMPAIGN_SUMMARY_SQL = _m(_CAMPAIGN_SUMMARY_CTE + " SELECT * FROM summary")
CAMPAIGN_ROI_RECOMPUTED_SQL = _m(_CAMPAIGN_SUMMARY_CTE + " SELECT * FROM recomputed")
CAMPAIGN_ROI_RANKING_SQL = _m(
    _CAMPAIGN_SUMMARY_CTE
    + " SELECT campaign_name, roi_calc, CAST(row_number() OVER (ORDER BY roi_calc DESC NULLS LAST, campaign_name)"
    " AS INTEGER) FROM recomputed"
)

PERIOD_PRESET_SQL = _m("""
, b AS (SELECT min(date) AS lo, max(date) AS hi FROM mart_sales_overview),
p AS (
  SELECT 'Full' AS preset, lo AS s, hi AS e FROM b
  UNION ALL SELECT 'Current month', CAST(date_trunc('month', hi) AS DATE), hi FROM b
  UNION ALL SELECT 'Last 7 days', greatest(lo, CAST(hi - INTERVAL 7 DAY AS DATE)), hi FROM b
  UNION ALL SELECT 'Last 30 days', greatest(lo, CAST(hi - INTERVAL 30 DAY AS DATE)), hi FROM b
  UNION ALL SELECT 'Last 90 days', greatest(lo, CAST(hi - INTERVAL 90 DAY AS DATE)), hi FROM b)
SELECT preset, s, e, CAST(date_diff('day', s, e) + 1 AS INTEGER) FROM p
""")

KPI_SALES_SQL = _m("""
, t AS (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,6)) AS revenue,
               CAST(coalesce(sum(units_sold), 0) AS DECIMAL(38,4)) AS units
        FROM mart_sales_overview WHERE date IS NOT NULL)
SELECT revenue, units, CASE WHEN units > 0 THEN CAST(revenue AS DOUBLE) / CAST(units AS DOUBLE) ELSE 0 END FROM t
""")

_STOCK_CTE = """
, snap AS (SELECT max(date) AS d FROM mart_inventory_vs_demand),
stock AS (SELECT (SELECT d FROM snap) AS snapshot_date,
                 CASE WHEN (SELECT d FROM snap) IS NOT NULL THEN
                   CAST(coalesce(sum(inventory_level), 0) AS DECIMAL(38,4)) END AS total_inventory_units
          FROM mart_inventory_vs_demand WHERE date = (SELECT d FROM snap))
"""

KPI_STOCK_ON_HAND_SQL = _m(_STOCK_CTE + " SELECT * FROM stock")

KPI_COVERAGE_DAYS_SQL = _m(_STOCK_CTE + """
, w AS (SELECT CAST(sum(demand_forecast) AS DOUBLE) / count(DISTINCT date) AS daily_demand
        FROM mart_inventory_vs_demand
        WHERE date BETWEEN (SELECT snapshot_date FROM stock) - INTERVAL 30 DAY AND (SELECT snapshot_date FROM stock))
SELECT (SELECT snapshot_date FROM stock), daily_demand,
       CASE WHEN daily_demand > 0 THEN CAST((SELECT total_inventory_units FROM stock) AS DOUBLE) / daily_demand END
FROM w
""")

KPI_INVENTORY_TURNOVER_SQL = _m(_STOCK_CTE + """
, u AS (SELECT coalesce(sum(units_sold), 0) AS units FROM mart_sales_overview WHERE date IS NOT NULL)
SELECT CASE WHEN units > 0 AND (SELECT total_inventory_units FROM stock) > 0
            THEN CAST(units AS DOUBLE) / CAST((SELECT total_inventory_units FROM stock) AS DOUBLE) END FROM u
""")

DATE_BOUNDS_SQL = """
SELECT 'retail_daily', 'date', min(date), max(date), count(DISTINCT date) FROM retail_daily
UNION ALL SELECT 'market_orders', 'date', min(CAST(date AS DATE)), max(CAST(date AS DATE)),
                 count(DISTINCT CAST(date AS DATE)) FROM market_orders
UNION ALL SELECT 'wb_order_report', 'dt', min(CAST(dt AS DATE)), max(CAST(dt AS DATE)),
                 count(DISTINCT CAST(dt AS DATE)) FROM wb_order_report
UNION ALL SELECT 'shop_sales_batch', 'date', min(date), max(date), count(DISTINCT date) FROM shop_sales_batch
UNION ALL SELECT 'stock_leftovers', 'last_updated_date', min(last_updated_date), max(last_updated_date),
                 count(DISTINCT last_updated_date) FROM stock_leftovers
"""


def _w(select: str) -> str:
    from ledgerline.plans.warehouse import warehouse_sql

    return warehouse_sql(select)


FORECAST_ERROR_BY_STORE_SQL = _w("""
SELECT store_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_rows,
       CAST(sum(abs(demand_forecast - units_sold)) AS DECIMAL(38,4)) AS abs_error,
       CAST(sum(units_sold) AS DECIMAL(38,4)) AS actual,
       CASE WHEN sum(units_sold) > 0 THEN CAST(sum(abs(demand_forecast - units_sold)) AS DOUBLE)
            / CAST(sum(units_sold) AS DOUBLE) END AS wape
FROM fact_retail_sales WHERE units_sold IS NOT NULL AND demand_forecast IS NOT NULL
GROUP BY store_id, CAST(date_trunc('month', date) AS DATE)
""")

DASHBOARD_KPIS_SQL = _m("""
, b AS (SELECT greatest(min(date), CAST(max(date) - INTERVAL 30 DAY AS DATE)) AS lo, max(date) AS hi
        FROM mart_sales_overview),
s AS (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,6)) AS revenue,
             CAST(coalesce(sum(units_sold), 0) AS DECIMAL(38,4)) AS units
      FROM mart_sales_overview WHERE date BETWEEN (SELECT lo FROM b) AND (SELECT hi FROM b)),
snap AS (SELECT max(date) AS d FROM mart_inventory_vs_demand WHERE date <= (SELECT hi FROM b)),
stock AS (SELECT CASE WHEN (SELECT d FROM snap) IS NOT NULL
                      THEN CAST(coalesce(sum(inventory_level), 0) AS DECIMAL(38,4)) END AS inv
          FROM mart_inventory_vs_demand WHERE date = (SELECT d FROM snap)),
w AS (SELECT CAST(sum(demand_forecast) AS DOUBLE) / count(DISTINCT date) AS daily
      FROM mart_inventory_vs_demand
      WHERE date BETWEEN (SELECT d FROM snap) - INTERVAL 30 DAY AND (SELECT d FROM snap))
SELECT revenue, units, CASE WHEN units > 0 THEN CAST(revenue AS DOUBLE) / CAST(units AS DOUBLE) ELSE 0 END,
       (SELECT d FROM snap), (SELECT inv FROM stock),
       CASE WHEN (SELECT daily FROM w) > 0 THEN CAST((SELECT inv FROM stock) AS DOUBLE) / (SELECT daily FROM w) END,
       CASE WHEN units > 0 AND (SELECT inv FROM stock) > 0
            THEN CAST(units AS DOUBLE) / CAST((SELECT inv FROM stock) AS DOUBLE) END
FROM s
""")


def stockout_days(mart: DataFrame) -> DataFrame:
    """Days a store ran out of a product while demand was forecast: per store
    and product, the number of mart days with no positive stock (inventory 0 or
    below) and a positive forecast, with the first and last such day."""
    out = mart.where((col("inventory_level") <= 0) & (col("demand_forecast") > 0))
    return out.groupBy("store_id", "product_id").agg(
        F.count_distinct("date").alias("stockout_days"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.sum("demand_forecast").cast("decimal(38,4)").alias("unmet_forecast"),
    )


def run_store_stockout_days(spark, data_dir: str) -> DataFrame:
    """Stock-out days per store and product with forecast demand left unmet."""
    return stockout_days(_marts(spark, data_dir)["mart_inventory_vs_demand"])


STORE_STOCKOUT_DAYS_SQL = _m("""
SELECT store_id, product_id, count(DISTINCT date), min(date), max(date), CAST(sum(demand_forecast) AS DECIMAL(38,4))
FROM mart_inventory_vs_demand WHERE inventory_level <= 0 AND demand_forecast > 0 GROUP BY store_id, product_id
""")
