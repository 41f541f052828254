"""Jobs stopped between their writes, and the side tables that they leave."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import consolidation, recruiting, vendor_a
from ledgerline.session import fresh_location
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import read_table
from tests.stopping import Stopped, StoppingStore


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_shop_job_stopped_after_each_write_ends_with_the_same_audit(spark, sf0001, writes):
    sales, bridge, products = (read_table(spark, sf0001, n) for n in ("shop_sales_batch", "sku_bridge", "brand_products"))
    early = sales.where("batch_id <= 5")

    def state(store):
        return {n: sorted(map(repr, store.read(n).collect())) for n in ("shop_sales", "shop_sales_rejects", "shop_sales_audit")}

    whole = TableStore(spark, fresh_location(spark, "shop"))
    consolidation.ShopSalesJob(spark, whole).run(early, bridge, products)
    consolidation.ShopSalesJob(spark, whole).run(sales, bridge, products)
    root = fresh_location(spark, "shop")
    consolidation.ShopSalesJob(spark, TableStore(spark, root)).run(early, bridge, products)
    with pytest.raises(Stopped):
        consolidation.ShopSalesJob(spark, StoppingStore(spark, root, writes)).run(sales, bridge, products)
    consolidation.ShopSalesJob(spark, TableStore(spark, root)).run(sales, bridge, products)
    assert state(TableStore(spark, root)) == state(whole)


def test_vendor_feed_keeps_what_it_sets_aside(spark, odd_dir):
    store = TableStore(spark, fresh_location(spark, "wb"))
    tables = [read_table(spark, odd_dir, n) for n in ("wb_order_report", "wb_sale_rows", "wb_catalog", "sku_bridge")]
    vendor_a.DailyFeed(spark, store).run(*tables)
    key = ["project_name", *vendor_a.ORDER_GATE_KEY]
    repeated = store.read("wb_order_duplicates")
    assert repeated.count() > 0 and repeated.groupBy(*key).count().where("count < 2").isEmpty()
    assert repeated.join(store.read("wb_orders"), "project_name", "left_semi").isEmpty()
    dropped, daily = store.read("wb_sales_dropped"), store.read("wb_sales_daily")
    joined = vendor_a.normalize_sales(tables[1]).join(vendor_a.normalize_catalog(tables[2]), ["project_name", "product_id"], "left")
    units = lambda df, c: df.agg(F.coalesce(F.sum(c), F.lit(0))).first()[0]
    assert units(dropped, "products_count") + units(daily, "sales_amount") == units(joined, "products_count")
    stats = {r["project_name"]: r["missing_skus"] for r in store.read("wb_sku_stats").collect()}
    missing = store.read("wb_unknown_skus").groupBy("project_name").agg(F.count_distinct("product_sku")).collect()
    assert {p: n for p, n in stats.items() if n} == {p: n for p, n in missing}


def test_a_bad_time_in_a_later_feed_turns_the_column_to_text(spark):
    """Made-up vacancies: the second feed repeats one and adds one whose time can't be read."""

    def feed(day, *vacancies):
        records = [(f'{{"id": "{i}", "created": "{created}"}}') for i, created in vacancies]
        return spark.createDataFrame([("vacancies", 1, dt.datetime(2024, 7, day), r) for r in records],
                                     "endpoint string, account_id long, fetched_at timestamp_ntz, record string")

    store = TableStore(spark, fresh_location(spark, "hr"))
    job = recruiting.RecruitingSync(spark, store)
    job.run(feed(1, ("7", "2024-06-01T10:00:00+03:00"), ("8", "2024-06-02T10:00:00+03:00")))
    job.run(feed(2, ("7", "2024-06-01T10:00:00+03:00"), ("9", "soon")))
    job.run(feed(3, ("9", "2024-06-03T10:00:00+03:00")))
    got = {r["vacancy_id"]: r["created"] for r in store.read("vacancies").collect()}
    assert got == {7: "2024-06-01 10:00:00", 8: "2024-06-02 10:00:00", 9: "2024-06-03 10:00:00"}
