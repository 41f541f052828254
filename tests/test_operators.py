"""Operators against brute-force versions on small rows built here, odd rows included."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.functions import expressions as X
from ledgerline.operators.graph import connected_components, star_edges
from ledgerline.operators.keyed import (
    duplicate_rows,
    insert_if_absent,
    lowest_per_key,
    number_in_order,
    surrogate_keys,
    upsert,
)


def test_number_in_order_matches_sorted_positions(spark):
    rng = random.Random(3)
    alphabet = ["a", "B", "é", "Ж", " ", "z", "0", "Île"]
    names = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 5))) for _ in range(400)})
    df = spark.createDataFrame([(n,) for n in reversed(names)], "name string").repartition(7)
    got = {r["name"]: r["id"] for r in number_in_order(df, ["name"], "id", 10).collect()}
    # Python sorts str by code point, which is Spark's binary string order.
    assert got == {n: 10 + i + 1 for i, n in enumerate(names)}


def test_number_in_order_within_groups(spark):
    rows = [(g, v) for g in ("x", "y", "z") for v in {str(i * 7 % 23) for i in range(30)}]
    df = spark.createDataFrame(rows, "g string, v string").repartition(5)
    got = {(r["g"], r["v"]): r["pos"] for r in number_in_order(df, ["v"], "pos", groups=["g"]).collect()}
    want = {}
    for g in ("x", "y", "z"):
        for i, v in enumerate(sorted(v for gg, v in rows if gg == g)):
            want[(g, v)] = i + 1
    assert got == want


def test_surrogate_keys_start_above_stored_maximum(spark):
    stored = spark.createDataFrame([(5, "Toys")], "id int, name string")
    fresh = spark.createDataFrame([("toys",), ("Garden",), ("Garden",)], "name string")
    got = sorted(tuple(r) for r in surrogate_keys(stored, fresh, "name", "id").collect())
    assert got == [(6, "Garden"), (7, "toys")]


def test_lowest_per_key_orders_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None, 5), (1, "b", 9), (1, "b", None), (2, None, None), (2, None, 3)], "k int, a string, b int"
    ).repartition(3)
    got = sorted(tuple(r) for r in lowest_per_key(df, ["k"]).collect())
    assert got == [(1, "b", 9), (2, None, 3)]


def test_insert_if_absent_keeps_stored_rows(spark):
    stored = spark.createDataFrame([("p1", "old")], "k string, v string")
    batch = spark.createDataFrame([("p1", "new"), ("p2", "z"), ("p2", "a")], "k string, v string")
    assert sorted(tuple(r) for r in insert_if_absent(stored, batch, ["k"]).collect()) == [("p2", "a")]


def test_upsert_replaces_and_treats_null_keys_as_equal(spark):
    stored = spark.createDataFrame([(None, 1), ("a", 2), ("b", 3)], "k string, v int")
    batch = spark.createDataFrame([(None, 10), ("a", 20), ("c", 30)], "k string, v int")
    got = sorted(upsert(stored, batch, ["k"]).collect(), key=lambda r: (r[0] is not None, r[0] or ""))
    assert [tuple(r) for r in got] == [(None, 10), ("a", 20), ("b", 3), ("c", 30)]
    # Upserting the same batch again changes nothing.
    again = upsert(upsert(stored, batch, ["k"]), batch, ["k"])
    assert sorted(map(repr, again.collect())) == sorted(map(repr, got))


def test_duplicate_rows_returns_every_repeat_with_null_keys_equal(spark):
    df = spark.createDataFrame(
        [("x", None, 1), ("x", None, 2), ("x", "k", 3), ("y", "k", 4), ("y", "k", 5)], "p string, k string, v int"
    )
    got = sorted(r["v"] for r in duplicate_rows(df, ["p", "k"]).collect())
    assert got == [1, 2, 4, 5]


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = list(range(1, 301))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(150)]
    edges += [(i, i + 1) for i in range(200, 260)]  # a long chain
    edges += [(5, i) for i in range(100, 140)]  # a star
    ndf = spark.createDataFrame([(n,) for n in nodes], "node bigint")
    edf = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in connected_components(ndf, edf).collect()}
    assert got == _union_find(nodes, edges)


def test_star_edges_link_each_member_to_group_minimum(spark):
    df = spark.createDataFrame([(3, "s"), (1, "s"), (2, "s"), (4, "t"), (None, "s")], "p bigint, g string")
    got = sorted(tuple(r) for r in star_edges(df, "p", ["g"]).collect())
    assert got == [(2, 1), (3, 1)]


def test_scalar_helpers(spark):
    rows = [
        ("Ann", None, "Lee", " 1", "12.0", "2024-07-02T10:00:00+03:00"),
        (None, None, None, "yes", "x12", "not a time"),
        ("Bo", "Ek", None, "1 ", " 7 ", "2024-07-02T10:00:00Z"),
        ("Cy", "Do", "Li", None, "12.7", None),
        ("", " ", "", "", "", "2024-07-02 08:30:00"),
    ]
    df = spark.createDataFrame(rows, "f string, l string, m string, flag string, id string, t string")
    out = df.select(
        X.full_name(F.col("f"), F.col("l"), F.col("m")).alias("name"),
        X.flag_to_boolean(F.col("flag")).alias("flag"),
        X.decimal_id(F.col("id")).alias("id"),
        X.local_wall_clock(F.col("t")).alias("t"),
    ).collect()
    assert [r["name"] for r in out] == ["Ann  Lee", "", "Bo Ek", "Cy Do Li", ""]
    assert [r["flag"] for r in out] == [True, False, True, False, False]
    assert [r["id"] for r in out] == [12, None, 7, 12, None]
    assert [r["t"] for r in out] == [
        dt.datetime(2024, 7, 2, 10), None, dt.datetime(2024, 7, 2, 10), None, dt.datetime(2024, 7, 2, 8, 30)
    ]


def test_guarded_ratio_and_masked_amount(spark):
    df = spark.createDataFrame([(10, 4), (3, 0), (None, 2), (5, -1)], "a int, b int")
    got = [r[0] for r in df.select(X.guarded_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [2.5, None, None, None]
    got0 = [r[0] for r in df.select(X.guarded_ratio(F.col("a"), F.col("b"), otherwise=0.0)).collect()]
    assert got0 == [2.5, 0.0, None, 0.0]
    s = spark.createDataFrame([(dt.date(2024, 1, 1), 5), (None, 7)], "d date, c int")
    masked = [r[0] for r in s.select(X.masked_amount(F.col("d"), F.col("c").cast("decimal(19,2)"))).collect()]
    assert [float(v) for v in masked] == [5.0, 0.0]


def test_over_length_counts_characters(spark):
    df = spark.createDataFrame([("ЖЖЖ",), ("abcd",), (None,)], "s string")
    assert [r[0] for r in df.select(X.over_length(F.col("s"), 3)).collect()] == [False, True, False]


def test_counter_of_lowest_per_key_is_partition_independent(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 20), rng.choice(["a", "b", None]), rng.randint(0, 3)) for _ in range(300)]
    base = spark.createDataFrame(rows, "k int, a string, b int")
    one = Counter(map(tuple, lowest_per_key(base.coalesce(1), ["k"]).collect()))
    many = Counter(map(tuple, lowest_per_key(base.repartition(13), ["k"]).collect()))
    assert one == many
