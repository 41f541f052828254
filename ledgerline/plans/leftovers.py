"""Stock leftovers: validate candidate rows against the leftovers table's rules
and load the valid ones, quarantining the rest with every rule they break.

Rules: all six columns required; product_id must be a brand product; channel_id
must be one of the sales channels 1-9; (last_updated_date, product_id,
channel_id) must be unique (warehouse is not part of that key). Uniqueness is
checked by counting keys with a partially aggregated group-by and joining back
only the repeated keys, so a very common key is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expressions import col

LEFTOVER_COLUMNS = ["id", "last_updated_date", "product_id", "channel_id", "amount", "warehouse"]
UNIQUE_KEY = ["last_updated_date", "product_id", "channel_id"]
CHANNELS = range(1, 10)


def rule_violations(rows: DataFrame, products: DataFrame) -> DataFrame:
    """One (id, rule) row per row and broken rule."""
    any_null = F.lit(False)
    for c in LEFTOVER_COLUMNS:
        any_null = any_null | col(c).isNull()
    not_null = rows.where(any_null).select("id", F.lit("not_null").alias("rule"))

    known = products.select("product_id").distinct()
    product_fk = (
        rows.where(col("product_id").isNotNull())
        .join(known, "product_id", "left_anti")
        .select("id", F.lit("product_fk").alias("rule"))
    )
    channel_fk = rows.where(col("channel_id").isNotNull() & ~col("channel_id").isin(list(CHANNELS))).select(
        "id", F.lit("channel_fk").alias("rule")
    )
    keyed = rows.where(col("last_updated_date").isNotNull() & col("product_id").isNotNull() & col("channel_id").isNotNull())
    repeated = keyed.groupBy(*UNIQUE_KEY).agg(F.count(F.lit(1)).alias("__n")).where(col("__n") > 1).drop("__n")
    unique = keyed.join(repeated, UNIQUE_KEY, "left_semi").select("id", F.lit("unique").alias("rule"))
    return not_null.unionByName(product_fk).unionByName(channel_fk).unionByName(unique)


def split_leftovers(rows: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantined): rows breaking no rule, unchanged; and the others
    with the sorted list of rules they break."""
    violations = rule_violations(rows, products)
    loaded = rows.join(violations.select("id"), "id", "left_anti").select(*LEFTOVER_COLUMNS)
    reasons = violations.groupBy("id").agg(F.array_sort(F.collect_set("rule")).alias("rules"))
    quarantined = rows.join(reasons, "id", "inner").select(*LEFTOVER_COLUMNS, "rules")
    return loaded, quarantined


def load_leftovers(rows: DataFrame, products: DataFrame, store) -> DataFrame:
    """Write valid rows to ``leftovers`` and the rest to ``leftovers_quarantine``."""
    loaded, quarantined = split_leftovers(rows, products)
    store.replace("leftovers", loaded)
    store.replace("leftovers_quarantine", quarantined)
    return store.read("leftovers")


def run_leftovers_validate(spark, data_dir: str) -> DataFrame:
    """Stock rows breaking the leftovers table's rules, one row per rule."""
    from ledgerline.sources.tables import read_table

    return rule_violations(read_table(spark, data_dir, "stock_leftovers"), read_table(spark, data_dir, "brand_products"))


def run_leftovers_load(spark, data_dir: str) -> DataFrame:
    """Load valid stock rows and quarantine the rest with their rules."""
    from ledgerline.session import fresh_location
    from ledgerline.sources.store import TableStore
    from ledgerline.sources.tables import read_table

    store = TableStore(spark, fresh_location(spark, "leftovers"))
    return load_leftovers(
        read_table(spark, data_dir, "stock_leftovers"), read_table(spark, data_dir, "brand_products"), store
    )


# ---------------------------------------------------------------- reference SQL

LEFTOVERS_VALIDATE_SQL = """
SELECT id, 'not_null' FROM stock_leftovers
WHERE id IS NULL OR last_updated_date IS NULL OR product_id IS NULL OR channel_id IS NULL OR amount IS NULL
   OR warehouse IS NULL
UNION ALL SELECT id, 'product_fk' FROM stock_leftovers
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM brand_products WHERE product_id IS NOT NULL)
UNION ALL SELECT id, 'channel_fk' FROM stock_leftovers WHERE channel_id IS NOT NULL AND channel_id NOT BETWEEN 1 AND 9
UNION ALL SELECT id, 'unique' FROM (
  SELECT id, count(*) OVER (PARTITION BY last_updated_date, product_id, channel_id) AS n FROM stock_leftovers
  WHERE last_updated_date IS NOT NULL AND product_id IS NOT NULL AND channel_id IS NOT NULL) WHERE n > 1
"""

LEFTOVERS_LOAD_SQL = (
    "SELECT * FROM stock_leftovers WHERE id NOT IN (SELECT id FROM ("
    + LEFTOVERS_VALIDATE_SQL
    + ") v(id, rule))"
)


# ---------------------------------------------------------------- stock snapshots

DEFAULT_SNAPSHOT_DATE = "2025-01-01"


def run_snapshot_export(spark, data_dir: str, run_date: str = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Export the stock view for the day before and for ``run_date``, then rerun
    ``run_date`` (which replaces only that snapshot), and read it back."""
    import datetime as dt

    from ledgerline.session import fresh_location
    from ledgerline.sources.files import export_snapshot, read_snapshot
    from ledgerline.sources.tables import read_table

    root = fresh_location(spark, "stock-snapshots")
    view = read_table(spark, data_dir, "stock_leftovers")
    before = (dt.date.fromisoformat(run_date) - dt.timedelta(days=1)).isoformat()
    export_snapshot(view, root, before)
    export_snapshot(view, root, run_date)
    export_snapshot(view, root, run_date)
    return read_snapshot(spark, root, run_date)


SNAPSHOT_EXPORT_SQL = "SELECT *, DATE '2025-01-01' AS snapshot_date FROM stock_leftovers"
