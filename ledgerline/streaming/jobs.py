"""The stream jobs: store sales into the fact, marketplace order dedup and its
daily totals, vendor A report fetches into the order table, and recruiting
applicant logs into their table. Each runs with ``availableNow`` so a call
processes everything landed since the last one; the checkpoint location keeps
progress across stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.schemas import schema_of
from ledgerline.functions.expressions import col, decimal_id, local_wall_clock
from ledgerline.operators.keyed import latest_per_key, lowest_per_key
from ledgerline.plans.vendor_a import CHANNEL as WB_CHANNEL
from ledgerline.plans.vendor_a import ORDER_COLUMNS
from ledgerline.plans.warehouse import FACT_SCHEMAS, FACT_KEYS, retail_fact_candidates
from ledgerline.sources.schemas import HR_APPLICANT_LOG_RECORD, HR_FEED, MARKET_ORDERS, RETAIL_DAILY, WB_ORDER_REPORT
from ledgerline.sources.store import TableStore
from ledgerline.streaming.keyed_merge import BucketedSink, landed_stream, run_to_completion

ORDER_KEY = ["transaction_id"]
WB_KEY = ["project_name", "product_id", "order_date"]
HR_LOG_KEY = ["vacancy_id", "applicant_id", "changed_at"]

WB_SINK_SCHEMA = schema_of(
    "project_name string, product_id string, order_date date, orders_amount bigint, orders_revenue decimal(19,2), "
    "sales_amount bigint, sales_revenue decimal(19,2), channel_shortname string, fetched_at timestamp_ntz"
)
HR_LOG_SCHEMA = schema_of(
    "vacancy_id bigint, applicant_id bigint, changed_at timestamp_ntz, type string, status string, "
    "fetched_at timestamp_ntz"
)
DAILY_SCHEMA = schema_of(
    "day date, n_transactions bigint, units_sold bigint, total_revenue decimal(38,2)"
)


def _lowest_merge(keys):
    def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
        return lowest_per_key(current.unionByName(batch), keys)

    return merge


# ---------------------------------------------------------------- store sales


def retail_sales_stream(
    spark: SparkSession, source: str, categories: DataFrame, regions: DataFrame, root: str, checkpoint: str
) -> DataFrame:
    """Stream store sales rows into the fact: rows whose category and region
    match the dimensions enter, and per (date, store, product) the lowest
    candidate is kept whatever the arrival order."""
    keys = FACT_KEYS["fact_retail_sales"]
    sink = BucketedSink(
        spark, f"{root}/fact_retail_sales", keys, FACT_SCHEMAS["fact_retail_sales"], _lowest_merge(keys),
        prepare=lambda b: retail_fact_candidates(b, categories, regions),
    )
    run_to_completion(landed_stream(spark, source, RETAIL_DAILY), sink.apply, checkpoint)
    return sink.current()


# ---------------------------------------------------------------- marketplace orders


def order_dedup_stream(spark: SparkSession, source: str, root: str, checkpoint: str) -> DataFrame:
    """One row per transaction id: the lowest of its rows by the other columns."""
    sink = BucketedSink(spark, f"{root}/market_orders_dedup", ORDER_KEY, MARKET_ORDERS, _lowest_merge(ORDER_KEY))
    run_to_completion(landed_stream(spark, source, MARKET_ORDERS), sink.apply, checkpoint)
    return sink.current()


def _daily(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("u"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(38,2)").alias("r"),
    )


def revenue_daily_stream(spark: SparkSession, source: str, root: str, checkpoint: str) -> DataFrame:
    """Daily transactions, units and revenue over the deduplicated order stream.

    Per micro-batch only the touched transactions are re-read: the daily table
    gains the totals of their new winning rows and loses those of their old
    ones, so a late row that changes a transaction's winner moves it between
    days exactly. The daily table (one row per day) is kept as versions
    numbered by batch; the dedup buckets are swapped in only after the day
    totals of the batch are written, so a replayed batch recomputes its delta
    from the same state."""
    dedup = BucketedSink(spark, f"{root}/market_orders_dedup", ORDER_KEY, MARKET_ORDERS, _lowest_merge(ORDER_KEY))
    store = TableStore(spark, f"{root}/daily")
    name = "market_revenue_daily"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = dedup.rows_of(batch)
        staged = dedup.stage(batch, batch_id)
        if batch_id + 1 not in store.versions(name):
            before, _ = dedup.touched_before(rows)
            after = spark.read.parquet(staged).select(*MARKET_ORDERS.fieldNames())
            touched = rows.select("transaction_id").distinct()
            old = _daily(before.join(touched, ORDER_KEY, "left_semi"))
            new = _daily(after.join(touched, ORDER_KEY, "left_semi"))
            delta = new.join(old.select("day", *[col(c).alias(f"old_{c}") for c in ("n", "u", "r")]), "day", "full")
            delta = delta.select(
                "day",
                (F.coalesce(col("n"), F.lit(0)) - F.coalesce(col("old_n"), F.lit(0))).alias("dn"),
                (F.coalesce(col("u"), F.lit(0)) - F.coalesce(col("old_u"), F.lit(0))).alias("du"),
                (F.coalesce(col("r"), F.lit(0)) - F.coalesce(col("old_r"), F.lit(0))).alias("dr"),
            )
            current = store.read_as_of(name, batch_id, DAILY_SCHEMA)
            updated = current.join(delta, "day", "full").select(
                "day",
                (F.coalesce(col("n_transactions"), F.lit(0)) + F.coalesce(col("dn"), F.lit(0)))
                .cast("bigint").alias("n_transactions"),
                (F.coalesce(col("units_sold"), F.lit(0)) + F.coalesce(col("du"), F.lit(0)))
                .cast("bigint").alias("units_sold"),
                (F.coalesce(col("total_revenue"), F.lit(0)) + F.coalesce(col("dr"), F.lit(0)))
                .cast("decimal(38,2)").alias("total_revenue"),
            ).where(col("n_transactions") > 0)
            store.write_version(name, batch_id + 1, updated)
        dedup.swap(batch_id)
        dedup.release(batch_id)

    run_to_completion(landed_stream(spark, source, MARKET_ORDERS), on_batch, checkpoint)
    return store.read(name, DAILY_SCHEMA)


# ---------------------------------------------------------------- vendor A reports


def wb_report_rows(report: DataFrame) -> DataFrame:
    return report.select(
        col("project").alias("project_name"),
        col("nmID").cast("string").alias("product_id"),
        F.to_date(col("dt")).alias("order_date"),
        col("ordersCount").alias("orders_amount"),
        col("ordersSumRub").alias("orders_revenue"),
        col("buyoutsCount").alias("sales_amount"),
        col("buyoutsSumRub").alias("sales_revenue"),
        F.lit(WB_CHANNEL).alias("channel_shortname"),
        "fetched_at",
    )


def wb_report_stream(spark: SparkSession, source: str, root: str, checkpoint: str) -> DataFrame:
    """Per (project, product, day) the values of the latest fetch; an older fetch
    arriving late changes nothing."""

    def merge(current, batch):
        return latest_per_key(current.unionByName(batch), WB_KEY, "fetched_at", ORDER_COLUMNS)

    sink = BucketedSink(spark, f"{root}/wb_orders_current", WB_KEY, WB_SINK_SCHEMA, merge, prepare=wb_report_rows)
    run_to_completion(landed_stream(spark, source, WB_ORDER_REPORT), sink.apply, checkpoint)
    return sink.current().select(*ORDER_COLUMNS)


# ---------------------------------------------------------------- recruiting logs


def applicant_log_rows(feed: DataFrame) -> DataFrame:
    r = feed.where(col("endpoint") == "applicant_logs").select(
        F.from_json(col("record"), HR_APPLICANT_LOG_RECORD).alias("r"), "fetched_at"
    )
    rows = r.select(
        decimal_id(F.col("r.vacancy")).alias("vacancy_id"),
        decimal_id(F.col("r.applicant_id")).alias("applicant_id"),
        local_wall_clock(F.col("r.created")).alias("changed_at"),
        F.col("r.type").alias("type"),
        F.col("r.status").alias("status"),
        "fetched_at",
    )
    return rows.where(col("vacancy_id").isNotNull() & col("applicant_id").isNotNull() & col("changed_at").isNotNull())


def hr_logs_stream(spark: SparkSession, source: str, root: str, checkpoint: str) -> DataFrame:
    """Applicant logs keyed by (vacancy, applicant, time), latest fetch winning,
    ties to the lowest type then status."""

    def merge(current, batch):
        return latest_per_key(current.unionByName(batch), HR_LOG_KEY, "fetched_at", ["type", "status"])

    sink = BucketedSink(spark, f"{root}/applicant_logs", HR_LOG_KEY, HR_LOG_SCHEMA, merge, prepare=applicant_log_rows)
    run_to_completion(landed_stream(spark, source, HR_FEED), sink.apply, checkpoint)
    return sink.current().drop("fetched_at")


# ---------------------------------------------------------------- jobs over a data folder


def _place(spark, name):
    from ledgerline.session import fresh_location

    root = fresh_location(spark, name)
    return f"{root}/tables", f"{root}/progress"


def run_retail_sales_stream_load(spark, data_dir: str) -> DataFrame:
    """Stream the store sales table into the fact, then restart the stream."""
    from ledgerline.plans.warehouse import warehouse_from
    from ledgerline.streaming.keyed_merge import table_glob

    wh = warehouse_from(spark, data_dir)
    store, progress = _place(spark, "retail-stream")
    args = (spark, table_glob(data_dir, "retail_daily"), wh["dim_categories"], wh["dim_regions"], store, progress)
    retail_sales_stream(*args)
    return retail_sales_stream(*args)


def run_market_orders_stream_dedup(spark, data_dir: str) -> DataFrame:
    """Stream marketplace orders into one row per transaction."""
    from ledgerline.streaming.keyed_merge import table_glob

    store, progress = _place(spark, "orders-dedup-stream")
    order_dedup_stream(spark, table_glob(data_dir, "market_orders"), store, progress)
    return order_dedup_stream(spark, table_glob(data_dir, "market_orders"), store, progress)


def run_marketplace_revenue_stream_daily(spark, data_dir: str) -> DataFrame:
    """Stream daily marketplace transactions, units and revenue."""
    from ledgerline.streaming.keyed_merge import table_glob

    store, progress = _place(spark, "orders-daily-stream")
    revenue_daily_stream(spark, table_glob(data_dir, "market_orders"), store, progress)
    return revenue_daily_stream(spark, table_glob(data_dir, "market_orders"), store, progress)


def run_wb_report_stream_upsert(spark, data_dir: str) -> DataFrame:
    """Stream vendor A report fetches into the current order table."""
    from ledgerline.streaming.keyed_merge import table_glob

    store, progress = _place(spark, "wb-report-stream")
    wb_report_stream(spark, table_glob(data_dir, "wb_order_report"), store, progress)
    return wb_report_stream(spark, table_glob(data_dir, "wb_order_report"), store, progress)


def run_hr_logs_stream(spark, data_dir: str) -> DataFrame:
    """Stream applicant logs into their table, latest fetch winning."""
    from ledgerline.streaming.keyed_merge import table_glob

    store, progress = _place(spark, "hr-logs-stream")
    hr_logs_stream(spark, table_glob(data_dir, "hr_feed"), store, progress)
    return hr_logs_stream(spark, table_glob(data_dir, "hr_feed"), store, progress)


# ---------------------------------------------------------------- reference SQL

MARKET_ORDERS_STREAM_DEDUP_SQL = """
SELECT transaction_id, date, product_id, category, product_name, units_sold, price, total_revenue, region,
       payment_method FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY date NULLS LAST, product_id NULLS LAST,
    category NULLS LAST, product_name NULLS LAST, units_sold NULLS LAST, price NULLS LAST, total_revenue NULLS LAST,
    region NULLS LAST, payment_method NULLS LAST) AS rn FROM market_orders) WHERE rn = 1
"""

MARKETPLACE_REVENUE_STREAM_DAILY_SQL = f"""
SELECT CAST(date AS DATE) AS day, count(DISTINCT transaction_id), CAST(coalesce(sum(units_sold), 0) AS BIGINT),
       CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(38,2))
FROM ({MARKET_ORDERS_STREAM_DEDUP_SQL}) GROUP BY CAST(date AS DATE)
"""

_NUM = "CAST(trunc(TRY_CAST(trim({0}) AS DECIMAL(38,10))) AS BIGINT)"
_WALL = "TRY_CAST(regexp_replace(trim({0}), '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', '') AS TIMESTAMP)"

HR_LOGS_STREAM_SQL = f"""
WITH r AS (
  SELECT {_NUM.format("json_extract_string(record, '$.vacancy')")} AS vacancy_id,
         {_NUM.format("json_extract_string(record, '$.applicant_id')")} AS applicant_id,
         {_WALL.format("json_extract_string(record, '$.created')")} AS changed_at,
         json_extract_string(record, '$.type') AS type, json_extract_string(record, '$.status') AS status, fetched_at
  FROM hr_feed WHERE endpoint = 'applicant_logs')
SELECT vacancy_id, applicant_id, changed_at, type, status FROM (
  SELECT *, row_number() OVER (PARTITION BY vacancy_id, applicant_id, changed_at
                               ORDER BY fetched_at DESC, type NULLS LAST, status NULLS LAST) AS rn
  FROM r WHERE vacancy_id IS NOT NULL AND applicant_id IS NOT NULL AND changed_at IS NOT NULL) WHERE rn = 1
"""


def _wb_sql():
    from ledgerline.plans.vendor_a import WB_ORDERS_NORMALIZE_SQL

    return WB_ORDERS_NORMALIZE_SQL


WB_REPORT_STREAM_UPSERT_SQL = _wb_sql()


def _retail_sql():
    from ledgerline.plans.warehouse import WAREHOUSE_TABLE_SQL

    return WAREHOUSE_TABLE_SQL["fact_retail_sales"]


RETAIL_SALES_STREAM_LOAD_SQL = _retail_sql()
