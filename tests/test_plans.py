"""Plan shapes: filters reach the scan, no Python UDF, the campaign mart never
joins sales rows to campaigns on a range, aggregates combine map-side."""

import tempfile

import pytest

from ledgerline.plans import dashboards, marts, reports, sales_analysis, vendor_a, warehouse
from ledgerline.sources.store import TableStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filters_reach_the_mart_scan(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    marts.publish_marts(
        {"mart_sales_by_category_region": marts.marts_from(spark, sf0001)["mart_sales_by_category_region"]}, store
    )
    result = reports.report(
        store.read("mart_sales_by_category_region"),
        preset="Last 30 days",
        filters={"region_name": ["North", "South"]},
        function="sum",
        column="revenue",
        group_by=["category_name"],
    )
    plan = _plan(result)
    assert "PushedFilters: [IsNotNull(region_name), In(region_name" in plan or "In(region_name" in plan
    assert "IsNotNull(date)" in plan
    assert "ReadSchema: struct<date:date,category_name:string,region_name:string,revenue:decimal(29,6)>" in plan


def test_campaign_mart_has_no_nested_loop_or_cartesian_join(spark, sf0001):
    plan = _plan(marts.marts_from(spark, sf0001)["mart_campaign_effectiveness"])
    assert "NestedLoopJoin" not in plan and "Cartesian" not in plan
    # Store revenue is summed per day before it meets the campaigns.
    assert "HashAggregate" in plan


def test_no_python_udfs_in_headline_plans(spark, sf0001):
    wh = warehouse.warehouse_from(spark, sf0001)
    m = marts.all_marts(wh)
    frames = [
        *wh.values(), *m.values(),
        dashboards.daily_sales_by_channel(m["mart_sales_overview"]),
        vendor_a.run_wb_orders_enrich(spark, sf0001),
    ]
    for df in frames:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dimension_lookups_broadcast_small_dimensions(spark, sf0001):
    plan = _plan(warehouse.warehouse_from(spark, sf0001)["fact_retail_sales"])
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_key_dedup_uses_partial_window_limit(spark, sf0001):
    plan = _plan(warehouse.warehouse_from(spark, sf0001)["fact_marketplace_sales"])
    assert "WindowGroupLimit" in plan


def test_incremental_load_reads_only_touched_months(spark, sf0001):
    import datetime as dt

    from pyspark.sql import functions as F

    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    warehouse.load_warehouse(spark, warehouse.staging_from(spark, sf0001), store)
    stored = store.read("fact_retail_sales").where(F.col(warehouse.PARTITION_COLUMN).isin([dt.date(2024, 12, 1)]))
    plan = _plan(stored)
    assert "PartitionFilters: [isnotnull(load_month" in plan and "2024-12-01" in plan


def test_sales_facts_are_sorted_once_and_never_gathered_by_name(spark, sf0001):
    # Without the threshold, joins are planned as for tables whose estimated size is large.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wh = warehouse.warehouse_from(spark, sf0001)
        for name in warehouse.FACT_KEYS:
            plan = _plan(wh[name])
            assert "SortMergeJoin" not in plan
            assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize(
    "run",
    [
        dashboards.run_kpi_sales, dashboards.run_kpi_stock_on_hand, dashboards.run_kpi_coverage_days,
        dashboards.run_kpi_inventory_turnover, sales_analysis.run_store_revenue_alerts,
    ],
)
def test_figures_read_several_times_compute_the_fact_once(spark, sf0001, run):
    assert "FileScan" not in _plan(run(spark, sf0001))
