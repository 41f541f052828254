"""What holds when data comes again or changed, on small inputs made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions.expressions import wall_clock_seconds
from ledgerline.plans import reports, warehouse
from ledgerline.session import fresh_location
from ledgerline.sources.store import TableStore


def test_an_order_moved_to_another_month_stays_one_row(spark, sf0001):
    store = TableStore(spark, fresh_location(spark, "warehouse"))
    first = warehouse.staging_from(spark, sf0001)
    counts = warehouse.load_warehouse(spark, first, store)
    moved = first.market.withColumn("date", F.expr("cast(date + interval 40 days as timestamp_ntz)"))
    assert warehouse.load_warehouse(spark, warehouse.Staging(first.retail, moved, first.ads), store) == counts
    facts = store.read("fact_marketplace_sales")
    assert facts.count() == facts.select("transaction_id").distinct().count()
    per_month = facts.select("load_month", F.input_file_name().alias("f")).distinct().groupBy("load_month").count()
    assert per_month.agg(F.max("count")).first()[0] <= warehouse.FILES_PER_MONTH


def test_exported_text_keeps_its_outer_spaces(spark):
    rows = spark.createDataFrame([(" Toys ", 1), ("Toys", 2)], "category_name string, n int")
    path = reports.export(rows, fresh_location(spark, "export"))
    assert sorted(r["category_name"] for r in spark.read.option("header", True).csv(path).collect()) == [" Toys ", "Toys"]


def test_hours_do_not_depend_on_the_sessions_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = [(dt.datetime(2024, 3, 30, 20), dt.datetime(2024, 3, 31, 8))]  # clocks change in between
    df = spark.createDataFrame(times, "a timestamp_ntz, b timestamp_ntz")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        assert df.select(wall_clock_seconds(F.col("b")) - wall_clock_seconds(F.col("a"))).first()[0] == 12 * 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
