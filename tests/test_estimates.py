"""Queries whose answer is an estimate or a learned model: checked against exact
brute-force answers or held-out accuracy."""

from collections import Counter, defaultdict

from ledgerline.plans import consolidation, orders, vendor_a
from tests.compare import duckdb_rows


def test_order_value_quantiles_within_one_percent_rank(spark, sf001):
    got = {r["payment_method"]: r for r in orders.run_approx_order_value_quantiles(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, orders.EXACT_ORDER_VALUE_RANKS_SQL)
    groups = defaultdict(list)
    for method, value, pos, n in rows:
        groups[method].append((pos, value, n))
    assert set(got) == set(groups)
    for method, values in groups.items():
        n = values[0][2]
        assert got[method]["n"] == n
        for q, answer in ((0.5, got[method]["p50"]), (0.9, got[method]["p90"])):
            ranks = [p for p, v, _ in values if v == answer]
            assert ranks and min(abs(p - q * n) for p in ranks) <= 0.01 * n + 1


def test_approx_distinct_products_within_five_percent(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in vendor_a.run_approx_distinct_skus_by_project(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, vendor_a.APPROX_DISTINCT_EXACT_SQL)
    assert set(got) == {(r[0], r[1]) for r in exact}
    for project, month, n in exact:
        assert abs(got[(project, month)] - n) <= 0.05 * n


def test_identity_clusters_match_union_find(spark, odd_dir):
    got = {r["product_id"]: (r["cluster_id"], r["cluster_size"]) for r in
           consolidation.run_sku_identity_clusters(spark, odd_dir).collect()}
    _, products = duckdb_rows(odd_dir, "SELECT product_id, cross_project_id FROM brand_products")
    _, bridge = duckdb_rows(odd_dir, "SELECT product_id, channel_id, sku FROM sku_bridge WHERE sku IS NOT NULL")
    nodes = {p for p, _ in products}
    parent = {p: p for p in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = defaultdict(set)
    for p, ch, sku in bridge:
        if p in nodes:
            groups[("sku", ch, sku)].add(p)
    for p, g in products:
        if g is not None:
            groups[("global", g)].add(p)
    for members in groups.values():
        first, *rest = sorted(members)
        for m in rest:
            union(first, m)
    roots = {p: find(p) for p in nodes}
    sizes = Counter(roots.values())
    assert got == {p: (roots[p], sizes[roots[p]]) for p in nodes}


def test_fetch_drift_matches_exact_settle_days(spark, odd_dir):
    got = {r["project"]: r for r in vendor_a.run_wb_fetch_drift(spark, odd_dir).collect()}
    _, rows = duckdb_rows(odd_dir, vendor_a.WB_SETTLE_DAYS_SQL)
    groups = defaultdict(list)
    for project, days, changed in rows:
        groups[project].append((days, changed))
    assert set(got) == set(groups)
    for project, values in groups.items():
        days = sorted(d for d, _ in values)
        n = len(days)
        r = got[project]
        assert r["product_days"] == n
        assert r["changed_after_first"] == sum(1 for _, c in values if c)
        assert r["max_settle_days"] == days[-1]
        ranks = [i for i, d in enumerate(days, 1) if d == r["p90_settle_days"]]
        assert ranks and min(abs(i - 0.9 * n) for i in ranks) <= 0.01 * n + 1
