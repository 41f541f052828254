"""Sources and sinks: strict typed loads, CSV and JSON round trips, snapshots, versions."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from ledgerline.sources.schemas import MARKET_ORDERS, data_type, schema_of
from ledgerline.sources.store import TableStore


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _orders(spark):
    # Made-up order rows with awkward text: quotes, separators, line breaks,
    # outer spaces, empty text next to null, and non-Latin letters.
    rows = [
        (1, dt.datetime(2024, 1, 1, 9, 30), " P1", 'Toys "big"', "a,b", 1, Decimal("1.50"), Decimal("1.50"), "", None),
        (2, dt.datetime(2024, 1, 2, 0, 0, 1), "P2", "Сад", "line\nbreak", None, Decimal("2.00"), None, "North ", "card"),
        (2, dt.datetime(2024, 1, 2, 0, 0, 1), "P2", "Сад", "line\nbreak", None, Decimal("2.00"), None, "North ", "card"),
    ]
    return spark.createDataFrame(rows, MARKET_ORDERS)


def test_store_versions(spark):
    store = TableStore(spark, _tmp())
    assert not store.exists("t")
    store.replace("t", spark.createDataFrame([(1,)], "x int"))
    store.replace("t", spark.createDataFrame([(2,), (3,)], "x int"))
    assert store.versions("t") == [1, 2]
    assert sorted(r[0] for r in store.read("t").collect()) == [2, 3]
    store.append("t", spark.createDataFrame([(4,)], "x int"))
    assert store.read("t").count() == 3
    assert store.read_as_of("t", 1, schema_of("x int")).count() == 1


def test_declared_types_build_without_a_session():
    t = data_type("array<struct<sku: bigint, name: string, p: decimal(19,2)>>")
    assert t.simpleString() == "array<struct<sku:bigint,name:string,p:decimal(19,2)>>"


def test_stock_pages_without_offer_field_fail_clearly(spark):
    from ledgerline.plans import vendor_b

    # A made-up stock page whose entries lack the offer id.
    pages = spark.createDataFrame(
        [("lumo", "stock_info", 1, dt.datetime(2024, 7, 1), [(5, 3)])],
        "project string, endpoint string, page_no int, fetched_at timestamp_ntz, "
        "items array<struct<sku: bigint, available_stock_count: bigint>>",
    )
    path = f"{_tmp()}/pages"
    pages.write.parquet(path)
    with pytest.raises(ValueError, match="offer_id"):
        vendor_b.landed_pages(spark, path)


def test_command_line_lists_and_runs_jobs(spark, sf0001, capsys):
    from ledgerline import cli

    assert "warehouse_load" in cli.jobs() and "hr_logs_stream" in cli.jobs()
    assert cli.main(["--list"]) == 0
    assert "kpi_sales" in capsys.readouterr().out
    out = f"{_tmp()}/kpi"
    assert cli.main(["kpi_sales", "--data", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["revenue", "units", "avg_price"]
