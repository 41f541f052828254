"""Questions that buyers and marketing ask of the loaded warehouse: what campaigns
add in their own category, which products carry the revenue, how demand follows
price, and which store days look wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import col, guarded_ratio
from ledgerline.operators.keyed import running_totals
from ledgerline.plans.marts import marts_sql
from ledgerline.plans.warehouse import warehouse_from, warehouse_sql

#: Days before a campaign that tell what its category earns without it.
BASELINE_DAYS = 28


def category_running_revenue(retail_fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category of ``categories`` and calendar day of the fact's span the revenue up to and including it.

    One row per category and day, however many sales there are. ``first`` and ``last``
    are the dates of the whole fact."""
    daily = retail_fact.groupBy("category_id", "date").agg(F.sum(col("units_sold") * col("price")).alias("revenue")).checkpoint()
    first, last = daily.agg(F.min("date")).scalar(), daily.agg(F.max("date")).scalar()
    grid = categories.select("category_id", first.alias("first"), last.alias("last"))
    grid = grid.withColumn("date", F.explode(F.sequence("first", "last")))
    so_far = Window.partitionBy("category_id").orderBy("date")
    running = F.sum(F.coalesce("revenue", F.lit(0))).over(so_far).cast("decimal(38,6)")
    return grid.join(daily, ["category_id", "date"], "left").withColumn("running", running).drop("revenue")


def campaign_uplift(ad_fact: DataFrame, campaigns: DataFrame, categories: DataFrame, retail_fact: DataFrame) -> DataFrame:
    """Revenue of each campaign's category from its first to its last day, beside what the
    category's daily revenue in the ``BASELINE_DAYS`` before would have brought in as many days.

    A window's revenue is the difference of two running totals found by exact date. All values are null
    when a date is missing, the dates are reversed or a needed day lies outside the sales dates."""
    known = ad_fact.join(campaigns, "campaign_id").join(categories, "category_id")
    known = known.select("campaign_id", "category_id", "start_date", "end_date", "total_budget").distinct()
    before = F.date_sub("start_date", 1)
    days = F.array(
        F.struct(F.lit("end").alias("at"), col("end_date").alias("date")),
        F.struct(F.lit("start").alias("at"), before.alias("date")),
        F.struct(F.lit("base").alias("at"), F.date_sub("start_date", BASELINE_DAYS + 1).alias("date")),
    )
    running = category_running_revenue(retail_fact, categories).checkpoint()
    # The day before the first sales date has a total of 0.
    opening = running.where(col("date") == col("first")).withColumn("date", F.date_sub("first", 1)).withColumn("running", F.lit(0).cast("decimal(38,6)"))
    asked = known.select("*", F.inline(days)).join(running.unionByName(opening), ["category_id", "date"], "left")
    keys = ["campaign_id", "start_date", "end_date", "total_budget"]
    at = lambda name: F.max(F.when(col("at") == name, col("running"))).alias(name)
    found = asked.groupBy(*keys).agg(at("end"), at("start"), at("base"))
    valid = (col("start_date") <= col("end_date")) & col("end").isNotNull() & col("base").isNotNull()
    found = found.withColumn("actual_revenue", F.when(valid, col("end") - col("start")).cast("decimal(38,6)"))
    length = F.datediff("end_date", "start_date") + 1
    baseline = F.when(valid, (col("start") - col("base")).cast("double") / BASELINE_DAYS * length)
    found = found.withColumn("baseline_revenue", baseline)
    found = found.withColumn("uplift", col("actual_revenue").cast("double") - col("baseline_revenue"))
    return found.select(
        "campaign_id", "actual_revenue", "baseline_revenue", "uplift", guarded_ratio(col("uplift"), col("total_budget")).alias("uplift_per_budget")
    )


def product_abc(retail_fact: DataFrame, market_fact: DataFrame) -> DataFrame:
    """Products of both channels by revenue, highest first, with the share of all revenue up to each.

    Class A is what lies before 80% of the revenue is reached, B before 95%, C the rest; shares are
    compared as exact decimals. Without positive revenue there are no shares, and all are C."""
    store = retail_fact.select("product_id", (col("units_sold") * col("price")).cast("decimal(38,6)").alias("revenue"))
    sold = store.unionByName(market_fact.select("product_id", col("total_revenue").cast("decimal(38,6)").alias("revenue")))
    products = sold.where("product_id is not null").groupBy("product_id")
    products = products.agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,6)").alias("revenue"))
    ranked = running_totals(products, [F.desc("revenue"), F.asc("product_id")], "revenue")
    below = lambda part, whole: col("before") * whole < col("total") * part
    letter = F.when(col("total") <= 0, "C").when(below(4, 5), "A").when(below(19, 20), "B").otherwise("C")
    share = guarded_ratio(col("before") + col("revenue"), col("total"))
    return ranked.select("product_id", "revenue", "position", share.alias("cumulative_share"), letter.alias("abc_class"))


def price_elasticity(retail_fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category how the log of units sold follows the log of the discounted price within a store and product.

    Each series needs only its count, variance and covariance, which Spark combines before
    the shuffle; a store or product with very many rows stays small. Series with one price tell nothing."""
    counted = retail_fact.where("units_sold > 0 and price > 0 and discount < 100").join(categories, "category_id")
    price = col("price") * (100 - col("discount"))
    x, y = F.log(price.cast("double") / 100), F.log(col("units_sold").cast("double"))
    series = counted.groupBy("category_name", "store_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"),
        (F.min(price) < F.max(price)).alias("moved"),
        F.covar_pop(x, y).alias("xy"),
        F.var_pop(x).alias("xx"),
    )
    total = lambda c: F.sum(F.when(col("moved"), col(c) * col("n")))
    return series.groupBy("category_name").agg(
        F.sum("n").alias("n_rows"), F.count_if("moved").alias("n_series"), (total("xy") / total("xx")).alias("elasticity")
    )


def store_revenue_alerts(retail_fact: DataFrame, weeks: int = 7, spreads: float = 5) -> DataFrame:
    """Store days whose revenue is more than ``spreads`` usual deviations from the median of
    the same weekday in the ``weeks`` before.

    Days without rows count as 0. Works on one row per store and day, checkpointed so that the
    fact is computed once."""
    daily = retail_fact.groupBy("store_id", "date").agg(F.coalesce(F.sum(col("units_sold") * col("price")), F.lit(0)).cast("decimal(38,6)").alias("revenue")).checkpoint()
    span = daily.groupBy("store_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = span.select("store_id", F.explode(F.sequence("first", "last")).alias("date")).join(daily, ["store_id", "date"], "left")
    days = days.withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(38,6)"))
    same_day = Window.partitionBy("store_id", F.dayofweek("date")).orderBy("date").rowsBetween(-weeks, -1)

    def median(values):
        ordered = F.sort_array(values)
        middle = F.get(ordered, F.lit((weeks - 1) // 2)) + F.get(ordered, F.lit(weeks // 2))
        return (middle / 2).cast("decimal(38,6)")

    days = days.withColumn("past", F.collect_list("revenue").over(same_day)).where(F.size("past") == weeks)
    days = days.withColumn("baseline", median(col("past")))
    days = days.withColumn("spread", median(F.transform("past", lambda v: F.abs(v - col("baseline")))))
    far = (col("spread") > 0) & (F.abs(col("revenue") - col("baseline")) > spreads * col("spread"))
    direction = F.when(col("revenue") > col("baseline"), "high").otherwise("low")
    return days.where(far).select("store_id", "date", "revenue", "baseline", "spread", direction.alias("direction"))


# ---------------------------------------------------------------- jobs over a data folder


def run_campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each campaign added to its category's revenue."""
    wh = warehouse_from(spark, data_dir)
    return campaign_uplift(wh["fact_advertising_campaigns"], wh["dim_campaigns"], wh["dim_categories"], wh["fact_retail_sales"])


def run_product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC classes of all products sold."""
    wh = warehouse_from(spark, data_dir)
    return product_abc(wh["fact_retail_sales"], wh["fact_marketplace_sales"])


def run_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price elasticity of store demand per category."""
    wh = warehouse_from(spark, data_dir)
    return price_elasticity(wh["fact_retail_sales"], wh["dim_categories"])


def run_store_revenue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store days with unusual revenue."""
    return store_revenue_alerts(warehouse_from(spark, data_dir)["fact_retail_sales"])


# ---------------------------------------------------------------- reference SQL

CAMPAIGN_UPLIFT_SQL = marts_sql(
    """,
sold AS (SELECT category_id, date, sum(units_sold * price) AS revenue FROM fact_retail_sales GROUP BY ALL),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM fact_retail_sales),
asked AS (
  SELECT m.*, d.category_id, coalesce(m.start_date <= m.end_date AND m.start_date - 28 >= lo AND m.end_date <= hi, false) AS valid
  FROM mart_campaign_effectiveness m JOIN dim_campaigns d USING (campaign_id), span
),
summed AS (
  SELECT campaign_id, start_date, end_date, total_budget,
         CASE WHEN valid THEN coalesce((SELECT sum(revenue) FROM sold s WHERE s.category_id = a.category_id
                                        AND s.date BETWEEN a.start_date AND a.end_date), 0) END AS actual,
         CASE WHEN valid THEN coalesce((SELECT sum(revenue) FROM sold s WHERE s.category_id = a.category_id
                                        AND s.date BETWEEN a.start_date - 28 AND a.start_date - 1), 0) END AS earlier
  FROM asked a
),
measured AS (
  SELECT *, CAST(earlier AS DOUBLE) / 28 * (end_date - start_date + 1) AS baseline FROM summed
)
SELECT campaign_id, CAST(actual AS DECIMAL(38,6)) AS actual_revenue, baseline AS baseline_revenue,
       CAST(actual AS DOUBLE) - baseline AS uplift,
       CASE WHEN total_budget > 0 THEN (CAST(actual AS DOUBLE) - baseline) / CAST(total_budget AS DOUBLE) END AS uplift_per_budget
FROM measured
"""
)

PRODUCT_ABC_SQL = warehouse_sql(
    """,
sold AS (
  SELECT product_id, units_sold * price AS revenue FROM fact_retail_sales
  UNION ALL SELECT product_id, total_revenue FROM fact_marketplace_sales
),
products AS (
  SELECT product_id, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,6)) AS revenue
  FROM sold WHERE product_id IS NOT NULL GROUP BY product_id
),
ranked AS (
  SELECT *, row_number() OVER w AS position, sum(revenue) OVER w AS so_far, sum(revenue) OVER () AS total
  FROM products WINDOW w AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, position,
       CASE WHEN total > 0 THEN CAST(so_far AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN total <= 0 THEN 'C' WHEN (so_far - revenue) * 100 < total * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""
)

PRICE_ELASTICITY_SQL = warehouse_sql(
    """,
counted AS (
  SELECT c.category_name, store_id, product_id, price * (100 - discount) AS paid,
         ln(CAST(price * (100 - discount) AS DOUBLE) / 100) AS x, ln(CAST(units_sold AS DOUBLE)) AS y
  FROM fact_retail_sales f JOIN dim_categories c USING (category_id)
  WHERE units_sold > 0 AND price > 0 AND discount < 100
),
centred AS (
  SELECT category_name, store_id, product_id, paid, x - avg(x) OVER w AS x, y - avg(y) OVER w AS y,
         min(paid) OVER w < max(paid) OVER w AS moved
  FROM counted WINDOW w AS (PARTITION BY category_name, store_id, product_id)
)
SELECT category_name, count(*) AS n_rows,
       count(DISTINCT CASE WHEN moved THEN store_id || chr(0) || product_id END) AS n_series,
       sum(x * y) FILTER (moved) / sum(x * x) FILTER (moved) AS elasticity
FROM centred GROUP BY category_name
"""
)

STORE_REVENUE_ALERTS_SQL = warehouse_sql(
    """,
span AS (SELECT store_id, min(date) AS lo, max(date) AS hi FROM fact_retail_sales GROUP BY store_id),
days AS (SELECT store_id, lo, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
revenues AS (
  SELECT d.store_id, d.lo, d.date, coalesce(sum(f.units_sold * f.price), 0) AS revenue
  FROM days d LEFT JOIN fact_retail_sales f ON f.store_id = d.store_id AND f.date = d.date GROUP BY ALL
),
past AS (
  SELECT r.store_id, r.date, r.revenue, p.revenue AS earlier, median(p.revenue) OVER (PARTITION BY r.store_id, r.date) AS baseline
  FROM revenues r JOIN revenues p ON p.store_id = r.store_id AND r.date - p.date IN (7, 14, 21, 28, 35, 42, 49)
  WHERE r.date - 49 >= r.lo
),
judged AS (SELECT store_id, date, revenue, baseline, median(abs(earlier - baseline)) AS spread FROM past GROUP BY ALL)
SELECT store_id, date, CAST(revenue AS DECIMAL(38,6)) AS revenue, CAST(baseline AS DECIMAL(38,6)) AS baseline,
       CAST(spread AS DECIMAL(38,6)) AS spread, CASE WHEN revenue > baseline THEN 'high' ELSE 'low' END AS direction
FROM judged WHERE spread > 0 AND abs(revenue - baseline) > 5 * spread
"""
)
