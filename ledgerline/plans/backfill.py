"""Filling an empty warehouse with past months, one incremental load after the other.

Each month is loaded as a daily job would have loaded it then: only names known by
that month match, and a key that an earlier month stored keeps its row. The
audit of each finished month is stored with the warehouse, so a stopped backfill goes on after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.expressions import col
from ledgerline.plans.warehouse import Staging, append_new_rows, staging_from
from ledgerline.session import fresh_location
from ledgerline.sources.schemas import schema_of
from ledgerline.sources.store import TableStore

#: Finished months: rows that each load added to the two sales facts, and their rows afterwards.
AUDIT_TABLE = "backfill_months"
AUDIT = schema_of(
    "load_month date, retail_added bigint, retail_total bigint, marketplace_added bigint, marketplace_total bigint"
)


def _months(staging: Staging) -> list:
    """The first days of all months with input; bounded by the calendar."""
    month = F.trunc(F.to_date(col("date")), "month").alias("month")
    found = staging.retail.select(month).union(staging.market.select(month)).distinct()
    return sorted(r["month"] for r in found.where("month is not null").collect())


def _month_of(df: DataFrame, month) -> DataFrame:
    """Rows of one month, as a range of dates that reaches the Parquet scan."""
    first = F.lit(month).cast(df.schema["date"].dataType)
    after = F.add_months(F.lit(month), 1).cast(df.schema["date"].dataType)
    return df.where((col("date") >= first) & (col("date") < after))


def backfill_warehouse(spark: SparkSession, staging: Staging, store: TableStore) -> DataFrame:
    """Load every month of ``staging`` into ``store`` in order and return the audit, one row per month.

    Months up to the last finished one are skipped. A month that was stopped half-way is
    loaded again, which adds only what is missing; its audit counts both attempts."""
    finished = store.read(AUDIT_TABLE, AUDIT).orderBy(F.desc("load_month")).first()
    done, retail, market = (finished["load_month"], finished["retail_total"], finished["marketplace_total"]) if finished else (None, 0, 0)
    for month in _months(staging):
        if done and month <= done:
            continue
        append_new_rows(spark, Staging(_month_of(staging.retail, month), _month_of(staging.market, month), staging.ads), store)
        totals = store.read("fact_retail_sales").count(), store.read("fact_marketplace_sales").count()
        row = (month, totals[0] - retail, totals[0], totals[1] - market, totals[1])
        store.append(AUDIT_TABLE, spark.createDataFrame([row], AUDIT).coalesce(1))
        retail, market = totals
    return store.read(AUDIT_TABLE, AUDIT)


def run_warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse month by month into a fresh store."""
    store = TableStore(spark, fresh_location(spark, "backfill"))
    return backfill_warehouse(spark, staging_from(spark, data_dir), store)
