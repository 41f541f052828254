"""Laws of the loads and jobs: reruns change nothing, stored ids stay, batches
applied one by one equal the one-pass form, splits add up to their input."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.plans import consolidation, leftovers, warehouse
from ledgerline.sources.schemas import AD_CAMPAIGNS, MARKET_ORDERS, RETAIL_DAILY
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import read_table


def _retail(spark, rows):
    full = [
        (dt.date(2024, 1, d), s, p, c, r, Decimal("10"), Decimal("2"), Decimal("1"), Decimal("3"), Decimal("5.00"),
         Decimal("0.00"), "Sunny", h, Decimal("5.00"), "Winter")
        for d, s, p, c, r, h in rows
    ]
    return spark.createDataFrame(full, RETAIL_DAILY)


def _market(spark, rows):
    full = [
        (t, dt.datetime(2024, 1, 1, 12), p, c, "Name", 1, Decimal("5.00"), Decimal("5.00"), r, m)
        for t, p, c, r, m in rows
    ]
    return spark.createDataFrame(full, MARKET_ORDERS)


def _ads(spark, rows):
    return spark.createDataFrame(
        [(i, n, c, dt.date(2024, 1, 1), dt.date(2024, 1, 2), 2, Decimal("100.00")) for i, n, c in rows], AD_CAMPAIGNS
    )


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_incremental_load_keeps_ids_and_only_adds(spark):
    store = _store(spark)
    first = warehouse.Staging(
        # Region texts are made up for the test: padding and case variants.
        _retail(spark, [(1, "S1", "P1", "Toys", "North", "1"), (1, "S2", "P1", "Toys", " South", " 1")]),
        _market(spark, [(1, "P1", "Toys", "north", "card")]),
        _ads(spark, [(1, "Promo", "Toys")]),
    )
    warehouse.load_warehouse(spark, first, store)
    regions = {r["region_name"]: r["region_id"] for r in store.read("dim_regions").collect()}
    assert regions == {"North": 1, "South": 2, "north": 3}
    cats = {r["category_name"]: r["category_id"] for r in store.read("dim_categories").collect()}
    second = warehouse.Staging(
        _retail(spark, [(2, "S3", "P2", "Garden", "NORTH ", "0"), (2, "S1", "P1", "Books", "West", "yes")]),
        _market(spark, [(2, "P2", "Garden", "West", "cash")]),
        _ads(spark, [(2, "Spring", "Garden")]),
    )
    counts = warehouse.load_warehouse(spark, second, store)
    again = warehouse.load_warehouse(spark, second, store)
    assert counts == again
    new_cats = {r["category_name"]: r["category_id"] for r in store.read("dim_categories").collect()}
    assert {k: new_cats[k] for k in cats} == cats
    assert new_cats["Books"] == 2 and new_cats["Garden"] == 3
    new_regions = {r["region_name"]: r["region_id"] for r in store.read("dim_regions").collect()}
    # 'NORTH ' trims to 'NORTH', equal to a stored member ignoring case: not added.
    assert new_regions == {"North": 1, "South": 2, "north": 3, "West": 4}
    flags = {(r["store_id"], r["date"].day): r["holiday_promotion"] for r in store.read("fact_retail_sales").collect()}
    assert flags == {("S1", 1): True, ("S1", 2): False}


def test_warehouse_rerun_on_real_tables_changes_nothing(spark, sf0001):
    store = _store(spark)
    staging = warehouse.staging_from(spark, sf0001)
    once = warehouse.load_warehouse(spark, staging, store)
    ids = sorted(map(tuple, store.read("dim_categories").collect()))
    twice = warehouse.load_warehouse(spark, staging, store)
    assert once == twice
    assert sorted(map(tuple, store.read("dim_categories").collect())) == ids


def test_batch_by_batch_upsert_equals_one_pass(spark, sf0001):
    sales = read_table(spark, sf0001, "shop_sales_batch")
    cw = consolidation.sku_crosswalk(read_table(spark, sf0001, "sku_bridge"), read_table(spark, sf0001, "brand_products"))
    resolved, _ = consolidation.resolve_sku(sales, cw)
    resolved = resolved.checkpoint()
    target = spark.createDataFrame([], consolidation.TARGET_SCHEMA)
    batches = sorted(r[0] for r in resolved.select("batch_id").distinct().collect())
    step = target
    for b in batches:
        step = consolidation.rollup_upsert(step, resolved.where(F.col("batch_id") == b)).checkpoint()
    one_pass = consolidation.rollup_upsert(target, resolved)
    assert sorted(map(repr, step.collect())) == sorted(map(repr, one_pass.collect()))
    last = resolved.where(F.col("batch_id") == batches[-1])
    reapplied = consolidation.rollup_upsert(one_pass, last)
    assert sorted(map(repr, reapplied.collect())) == sorted(map(repr, one_pass.collect()))


def test_shop_job_resumes_and_target_never_shrinks(spark, sf0001):
    sales = read_table(spark, sf0001, "shop_sales_batch")
    bridge, products = read_table(spark, sf0001, "sku_bridge"), read_table(spark, sf0001, "brand_products")
    job = consolidation.ShopSalesJob(spark, _store(spark))
    job.run(sales.where(F.col("batch_id") <= 3), bridge, products)
    audit = job.run(sales, bridge, products)
    rows = sorted(audit.collect(), key=lambda r: r["batch_id"])
    assert [r["batch_id"] for r in rows] == sorted(r[0] for r in sales.select("batch_id").distinct().collect())
    sizes = [r["target_rows"] for r in rows]
    assert sizes == sorted(sizes)
    assert sizes[-1] == job.store.read("shop_sales").count()
    # A third run finds nothing pending and leaves the target as it is.
    job.run(sales, bridge, products)
    assert job.store.read("shop_sales").count() == sizes[-1]


def test_matched_plus_logged_equals_input_with_one_to_one_skus(spark, sf0001):
    sales = read_table(spark, sf0001, "shop_sales_batch")
    cw = consolidation.sku_crosswalk(read_table(spark, sf0001, "sku_bridge"), read_table(spark, sf0001, "brand_products"))
    single = cw.groupBy("ga_sku").count().where("count = 1").select("ga_sku")
    cw1 = cw.join(single, "ga_sku", "left_semi")
    resolved, rejected = consolidation.resolve_sku(sales, cw1)
    log = consolidation.unmatched_log(resolved, rejected)
    matched = resolved.where(F.col("product_id").isNotNull()).count()
    assert matched + log.count() == sales.count()


def test_leftovers_loaded_plus_quarantined_is_input(spark, odd_dir):
    rows = read_table(spark, odd_dir, "stock_leftovers")
    loaded, quarantined = leftovers.split_leftovers(rows, read_table(spark, odd_dir, "brand_products"))
    assert loaded.count() + quarantined.count() == rows.count()
    assert quarantined.where(F.size("rules") == 0).count() == 0
