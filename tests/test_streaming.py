"""Stream jobs fed in shuffled pieces, stopped and restarted, against the batch result."""

import random
import tempfile

from pyspark.sql import functions as F

from ledgerline.operators.keyed import lowest_per_key
from ledgerline.plans.vendor_a import normalize_orders
from ledgerline.sources.tables import read_table
from ledgerline.streaming import jobs
from ledgerline.streaming.keyed_merge import landed_stream, run_to_completion


def _land(df, folder, pieces, seed):
    """Split ``df`` into ``pieces`` folders under ``folder``, landed in a shuffled
    order; the stream reads ``folder/*``."""
    parts = df.withColumn("__piece", (F.rand(seed) * pieces).cast("int"))
    order = list(range(pieces))
    random.Random(seed).shuffle(order)
    return [(i, parts.where(F.col("__piece") == i).drop("__piece"), f"{folder}/p{n:03d}") for n, i in enumerate(order)]


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_dedup_stream_is_order_independent_and_restartable(spark, sf0001):
    orders = read_table(spark, sf0001, "market_orders")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land, store, progress = f"{root}/land", f"{root}/tables", f"{root}/progress"
    pieces = _land(orders, land, 6, seed=1)
    for _, piece, path in pieces[:3]:
        piece.write.parquet(path)
    jobs.order_dedup_stream(spark, f"{land}/*", store, progress)
    for _, piece, path in pieces[3:]:
        piece.write.parquet(path)
    got = jobs.order_dedup_stream(spark, f"{land}/*", store, progress)
    assert _rows(got) == _rows(lowest_per_key(orders, ["transaction_id"]))


def test_daily_revenue_stream_moves_late_winners_between_days(spark, sf0001):
    orders = read_table(spark, sf0001, "market_orders")
    # Made-up late copy of each of a few transactions, dated a day earlier, so its
    # lowest row (and its day) changes when it arrives last.
    late = orders.limit(20).withColumn("date", F.col("date") - F.expr("INTERVAL 1 DAY"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land, store, progress = f"{root}/land", f"{root}/tables", f"{root}/progress"
    for _, piece, path in _land(orders, land, 4, seed=2):
        piece.write.parquet(path)
    jobs.revenue_daily_stream(spark, f"{land}/*", store, progress)
    late.write.parquet(f"{land}/late")
    got = jobs.revenue_daily_stream(spark, f"{land}/*", store, progress)
    dedup = lowest_per_key(orders.unionByName(late), ["transaction_id"])
    want = dedup.groupBy(F.to_date("date").alias("day")).agg(
        F.count("*").alias("n_transactions"),
        F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
    )
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_wb_stream_ignores_older_fetch_arriving_late(spark, sf0001):
    report = read_table(spark, sf0001, "wb_order_report")
    newest = report.agg(F.max("fetched_at")).collect()[0][0]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land, store, progress = f"{root}/land", f"{root}/tables", f"{root}/progress"
    report.where(F.col("fetched_at") == newest).write.parquet(f"{land}/a")
    jobs.wb_report_stream(spark, f"{land}/*", store, progress)
    report.where(F.col("fetched_at") < newest).write.parquet(f"{land}/b")
    got = jobs.wb_report_stream(spark, f"{land}/*", store, progress)
    assert _rows(got) == _rows(normalize_orders(report))


def test_run_to_completion_resumes_without_repeats(spark, sf0001):
    orders = read_table(spark, sf0001, "market_orders")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land = f"{root}/land"
    seen = []
    orders.limit(10).write.parquet(f"{land}/a")
    stream = landed_stream(spark, f"{land}/*", orders.schema)
    run_to_completion(stream, lambda df, bid: seen.append(df.count()), f"{root}/progress")
    orders.limit(5).write.parquet(f"{land}/b")
    run_to_completion(landed_stream(spark, f"{land}/*", orders.schema), lambda df, bid: seen.append(df.count()), f"{root}/progress")
    assert seen == [10, 5]


def test_bucketed_sink_replays_safely_and_leaves_other_buckets_alone(spark, sf0001):
    import os

    from ledgerline.streaming.keyed_merge import BucketedSink

    orders = read_table(spark, sf0001, "market_orders")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def merge(cur, b):
        return lowest_per_key(cur.unionByName(b), ["transaction_id"])

    sink = BucketedSink(spark, root, ["transaction_id"], orders.schema, merge, n_buckets=16)
    sink.apply(orders, 0)
    files_before = {d: sorted(os.listdir(f"{root}/table/{d}")) for d in os.listdir(f"{root}/table") if "=" in d}
    one = orders.orderBy("transaction_id").limit(1)
    # A crash after staging batch 1 but before its swap: the replay only swaps.
    sink.stage(one, 1)
    sink.apply(one, 1)
    sink.apply(one, 1)
    assert _rows(sink.current()) == _rows(lowest_per_key(orders, ["transaction_id"]))
    files_after = {d: sorted(os.listdir(f"{root}/table/{d}")) for d in os.listdir(f"{root}/table") if "=" in d}
    changed = [d for d in files_before if files_before[d] != files_after[d]]
    assert len(changed) == 1
