"""The monthly backfill against plain rules, and after a stop in the middle of a month."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans.backfill import backfill_warehouse
from ledgerline.plans.warehouse import WAREHOUSE_TABLES, Staging, staging_from
from ledgerline.session import fresh_location
from ledgerline.sources.store import TableStore


class Stopped(Exception):
    pass


class StoppingStore(TableStore):
    """Fails once ``left`` tables were written, as a cancelled job would."""

    def __init__(self, spark, root: str, name: str, left: int):
        super().__init__(spark, root)
        self.name, self.left = name, left

    def append(self, name, df, partition_by=None):
        if name == self.name:
            self.left -= 1
            if self.left < 0:
                raise Stopped
        return super().append(name, df, partition_by)


@pytest.fixture(scope="module")
def staging(spark, odd_dir):
    whole = staging_from(spark, odd_dir)
    return Staging(whole.retail.where("date < '2023-04-01'"), whole.market.where("date < '2023-04-01'"), whole.ads)


@pytest.fixture(scope="module")
def clean_run(spark, staging):
    store = TableStore(spark, fresh_location(spark, "backfill"))
    return store, sorted(map(tuple, backfill_warehouse(spark, staging, store).collect()))


def test_each_month_knows_only_what_came_before(staging, clean_run):
    categories, regions, methods, sales, orders = set(), set(), set(), set(), set()
    retail, market = staging.retail.collect(), staging.market.collect()
    want = []
    for month in (1, 2, 3):
        mine, theirs = [r for r in retail if r["date"].month == month], [r for r in market if r["date"].month == month]
        stored = {r.strip(" ").lower() for r in regions}
        categories |= {r["category"] for r in mine} - {None}
        regions |= {n for n in (r["region"].strip(" ") for r in mine + theirs if r["region"] is not None) if n.lower() not in stored}
        methods |= {r["payment_method"] for r in theirs} - {None}
        before = len(sales), len(orders)
        sales |= {(r["date"], r["store_id"], r["product_id"]) for r in mine if r["category"] in categories and r["region"] in regions}
        known = [r for r in theirs if r["category"] in categories and r["region"] in regions and r["payment_method"] in methods]
        orders |= {r["transaction_id"] for r in known}
        want.append((dt.date(2023, month, 1), len(sales) - before[0], len(sales), len(orders) - before[1], len(orders)))
    assert clean_run[1] == want


@pytest.mark.parametrize("table,written", [("dim_regions", 1), ("fact_retail_sales", 1), ("backfill_months", 2)])
def test_goes_on_after_a_stop(spark, staging, clean_run, table, written):
    root = fresh_location(spark, "backfill")
    with pytest.raises(Stopped):
        backfill_warehouse(spark, staging, StoppingStore(spark, root, table, written))
    store = TableStore(spark, root)
    assert sorted(map(tuple, backfill_warehouse(spark, staging, store).collect())) == clean_run[1]
    for name in WAREHOUSE_TABLES:
        assert store.read(name).exceptAll(clean_run[0].read(name)).count() == 0, name
        assert store.read(name).count() == clean_run[0].read(name).count(), name
    assert backfill_warehouse(spark, staging, store).count() == 3
