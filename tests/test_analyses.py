"""Laws of the sales, hiring and profiling jobs on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest

from ledgerline.functions.expressions import col
from ledgerline.operators.keyed import running_totals
from ledgerline.plans import hiring_funnel, posting_files, profiling, sales_analysis, warehouse
from ledgerline.session import fresh_location
from ledgerline.sources.store import TableStore
from tests.compare import duckdb_rows


def test_running_totals_over_many_partitions(spark):
    values = [(k, None if k % 7 == 0 else Decimal(k * 37 % 101)) for k in range(500)]
    df = spark.createDataFrame(values, "id int, amount decimal(10,2)").repartition(9)
    got = running_totals(df, [col("id").desc()], "amount").collect()
    before = 0
    for position, (k, amount) in enumerate(reversed(values), 1):
        row = next(r for r in got if r["id"] == k)
        assert (row["position"], row["before"]) == (position, before)
        before += amount or 0
    assert {r["total"] for r in got} == {before}


def test_products_without_revenue_are_all_c(spark):
    retail = spark.createDataFrame([("p", None, None), ("q", Decimal(0), Decimal(5))], "product_id string, units_sold decimal(18,4), price decimal(10,2)")
    market = spark.createDataFrame([(None, Decimal(3))], "product_id string, total_revenue decimal(12,2)")
    got = [tuple(r) for r in sales_analysis.product_abc(retail, market).orderBy("position").collect()]
    assert got == [("p", 0, 1, None, "C"), ("q", 0, 2, None, "C")]


def test_elasticity_is_a_least_squares_slope_whatever_the_price_level(spark):
    rng = np.random.default_rng(3)
    rows = []
    for store, level in (("a", 10), ("b", 900)):
        for _ in range(60):
            price, discount = Decimal(int(level * 100 * rng.uniform(1, 2))) / 100, Decimal(int(rng.integers(0, 30)))
            paid = float(price) * (1 - float(discount) / 100)
            rows.append((1, store, "p", Decimal(max(1, round(5000 * (paid / level) ** -1.5))), price, discount))
    rows += [(1, "c", "p", Decimal(5), Decimal(7), Decimal(0))] * 3 + [(1, "c", "p", Decimal(0), Decimal(9), Decimal(0))]
    schema = "category_id int, store_id string, product_id string, units_sold decimal(18,4), price decimal(10,2), discount decimal(5,2)"
    categories = spark.createDataFrame([(1, "Toys")], "category_id int, category_name string")
    got = sales_analysis.price_elasticity(spark.createDataFrame(rows, schema), categories).first()
    x = [math.log(float(r[4]) * (1 - float(r[5]) / 100)) for r in rows[:120]]
    design = np.array([[v, r[1] == "a", r[1] == "b"] for v, r in zip(x, rows)], float)
    slope = np.linalg.lstsq(design, np.log([float(r[3]) for r in rows[:120]]), rcond=None)[0][0]
    assert got["n_rows"] == 123 and got["n_series"] == 2 and got["elasticity"] == pytest.approx(slope)
    dearer = [(*r[:4], r[4] * 10 if r[1] == "a" else r[4], r[5]) for r in rows]
    again = sales_analysis.price_elasticity(spark.createDataFrame(dearer, schema), categories).first()
    assert again["elasticity"] == pytest.approx(slope)


def test_uplift_plan_joins_by_date_only(spark, sf0001):
    wh = warehouse.warehouse_from(spark, sf0001)
    df = sales_analysis.campaign_uplift(wh["fact_advertising_campaigns"], wh["dim_campaigns"], wh["dim_categories"], wh["fact_retail_sales"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_equal_times_are_not_later(spark):
    at = lambda hour: dt.datetime(2024, 7, 1, hour)
    rows = [
        (1, 9, at(8), "STATUS", "New"), (1, 9, at(8), "STATUS", "Screening"),
        (2, 9, at(8), "STATUS", "New"), (2, 9, at(9), "STATUS", "Screening"), (2, 9, at(9), "STATUS", "Screening"),
        (3, 9, at(8), "COMMENT", "New"), (3, 9, at(9), "STATUS", "screening"), (4, None, at(9), "STATUS", "New"),
    ]
    log = spark.createDataFrame(rows, "applicant_id long, vacancy_id long, changed_at timestamp_ntz, type string, status string")
    got = sorted(tuple(r) for r in hiring_funnel.stage_conversion(log).collect())
    assert got == [(9, "New", "Screening", 2, 1, 0.5), (9, "Screening", "Interview", 2, 0, 0.0)]


def test_posting_files_with_other_columns_quotes_and_line_breaks(spark, tmp_path):
    files = {
        "project=my shop/delivery_schema=FBO/a.csv": 'posting_number;sku;status;price\n"x;1";7;"two\nlines ""q""";2.50\n\nx2;bad;;',
        "project=my shop/delivery_schema=FBS/b.csv": "price;shipment_date;posting_number;created_at\r\n3;2024-07-02;y1;2024-07-01 10:00:00\r\n",
        "project=kiva/delivery_schema=FBO/c.csv": "posting_number;sku;status;price\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    store = TableStore(spark, fresh_location(spark, "postings"))
    posting_files.load_posting_files(spark, str(tmp_path), store)
    got = [tuple(r) for r in store.read(posting_files.TABLE).orderBy("posting_number").collect()]
    assert got == [
        ("my shop", "FBO", "x2", None, None, None, None, None, None, None, None),
        ("my shop", "FBO", "x;1", None, None, 'two\nlines "q"', None, 7, None, Decimal("2.50"), None),
        ("my shop", "FBS", "y1", None, dt.datetime(2024, 7, 1, 10), None, None, None, None, Decimal("3.00"), dt.date(2024, 7, 2)),
    ]


def test_profile_counts(spark, odd_dir):
    for row in profiling.profile(spark.read.parquet(f"{odd_dir}/retail_daily.parquet"), "retail_daily").collect():
        name = f'"{row["column_name"]}"'
        text = f"count(*) FILTER (trim(CAST({name} AS VARCHAR), ' ') = ''), count(*) FILTER (trim({name}::VARCHAR, ' ') NOT IN ('', {name}::VARCHAR))"
        _, [want] = duckdb_rows(odd_dir, f"SELECT count(*), count(*) - count({name}), {text}, count(DISTINCT {name}) FROM retail_daily")
        blank = want[2:4] if row["blank_count"] is not None else (None, None)
        assert (row["row_count"], row["null_count"], row["blank_count"], row["padded_count"]) == (*want[:2], *blank), name
        assert abs(row["approx_distinct"] - want[4]) <= want[4] / 10
    empty = profiling.profile(spark.createDataFrame([], "a string, b array<int>, c int"), "none").collect()
    assert [tuple(r)[1:] for r in empty] == [("a", 0, 0, 0, 0, 0), ("b", 0, 0, None, None, None), ("c", 0, 0, None, None, 0)]
