"""Keyed table maintenance: one row per key, insert-if-absent, upsert,
surrogate numbering and duplicate detection.

All are DataFrame compositions. Choosing one row per key uses
``row_number() = 1`` over a key window: Spark pushes that limit below the
shuffle (a partial window-group limit), so repeated keys are thinned map-side.
Keys compare null-safely wherever a key column may be null.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import col


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [col(c).asc_nulls_last() for c in columns]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order``. With a total order over
    the non-key columns the choice does not depend on arrival or partitioning."""
    if not keys:
        raise ValueError("first_per_key needs at least one key column")
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank")


def lowest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the lowest by the remaining columns in table order,
    ascending, nulls last (text in code-point order, false before true)."""
    rest = [c for c in df.columns if c not in keys]
    return first_per_key(df, keys, ascending_nulls_last(rest))


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str, tie_columns: Sequence[str]) -> DataFrame:
    """One row per key from its latest ``version``; ties go to the lowest by
    ``tie_columns`` in order, nulls last."""
    return first_per_key(df, keys, [col(version).desc_nulls_last(), *ascending_nulls_last(tie_columns)])


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[f"`{k}`"].eqNullSafe(right[f"`{k}`"]) for k in keys])


def absent_from(new: DataFrame, existing: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Rows of ``new`` whose key is not in ``existing``. Keys compare null-safely
    unless ``null_safe`` is off, which callers use for keys that are never null:
    plain equality lets the join reuse a partitioning on the same key columns."""
    ex = existing.select(*[col(k) for k in keys])
    if not null_safe:
        return new.join(ex, list(keys), "left_anti")
    return new.join(ex, null_safe_on(new, ex, keys), "left_anti")


def insert_if_absent(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str], keys_never_null: bool = False
) -> DataFrame:
    """Rows to add: one per key not yet stored, the lowest candidate winning.
    Stored rows never change. Union the result with ``existing`` for the next
    contents, or append it to the stored table."""
    return absent_from(lowest_per_key(batch, keys), existing, keys, null_safe=not keys_never_null).select(
        *existing.columns
    )


def upsert(existing: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Next contents: batch rows replace stored rows with the same key (null-safe),
    new keys insert, other stored rows stay. ``batch`` must hold one row per key.
    Values are overwritten, never added."""
    batch = batch.select(*existing.columns)
    return absent_from(existing, batch, keys).unionByName(batch)


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key occurs more than once; null keys count as equal.

    Keys are counted with a partially aggregated group-by, and only repeated
    keys are joined back, so a very common key is combined map-side rather
    than gathered whole into one window task."""
    repeated = (
        df.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).drop("__n")
    )
    return df.join(repeated, null_safe_on(df, repeated, keys), "left_semi")


def number_in_order(
    df: DataFrame,
    order_columns: Sequence[str],
    id_column: str,
    start: Column | int = 0,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of ``df`` 1..n in ascending order of ``order_columns``
    (within each of ``groups`` when given) and add ``start`` (an int or a
    one-value column such as a current maximum id). Rows must be distinct on
    groups + order columns.

    Distributed: rows are range-partitioned on groups + order, each partition
    numbers its own rows, and a row's offset is the count of rows of its group
    in earlier partitions. Only those per-partition counts, bounded by the
    number of partitions times the groups they hold, are broadcast. The
    partitioned rows are checkpointed so that the counts and the numbering see
    the same partitions.
    """
    order = [col(c).asc() for c in (*groups, *order_columns)]
    ranged = df.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()).checkpoint(eager=True)
    gcols = [col(g) for g in groups]
    counts = ranged.groupBy(*gcols, F.col("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*gcols).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*gcols, "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    local = ranged.withColumn(
        "__local",
        F.row_number().over(Window.partitionBy("__part", *gcols).orderBy(*[col(c).asc() for c in order_columns])),
    )
    start_col = F.lit(start) if isinstance(start, int) else start
    numbered = local.join(F.broadcast(offsets), [*groups, "__part"]).withColumn(
        id_column, (start_col + F.col("__offset") + F.col("__local")).cast("int")
    )
    return numbered.drop("__part", "__offset", "__local")


def running_totals(df: DataFrame, order: Sequence[Column], value: str) -> DataFrame:
    """Add to each row, in ``order``, its ``position`` (1..n), the sum of ``value`` over the rows
    before it (``before``) and over all rows (``total``); nulls count as 0.

    Distributed like ``number_in_order``: ranges of the order are summed apart, and only one
    row per partition goes to a single task. ``order`` must leave no ties."""
    ranged = df.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()).checkpoint(eager=True)
    amount = F.coalesce(col(value), F.lit(0))
    parts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), F.sum(amount).alias("__sum"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "__part",
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__rows"),
        F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__start"),
        F.sum("__sum").over(Window.partitionBy()).alias("total"),
    )
    mine = Window.partitionBy("__part").orderBy(*order)
    local = ranged.withColumn("__local", F.row_number().over(mine)).withColumn(
        "__inner", F.coalesce(F.sum(amount).over(mine.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    return local.join(F.broadcast(parts), "__part").select(
        *[local[f"`{c}`"] for c in df.columns],
        (col("__rows") + col("__local")).alias("position"),
        (col("__start") + col("__inner")).alias("before"),
        "total",
    )


def surrogate_keys(existing: DataFrame, names: DataFrame, name_column: str, id_column: str) -> DataFrame:
    """New dimension members with integer ids above the stored maximum, in
    ascending code-point order of the name. Stored ids never change.
    ``names`` must already exclude members that are stored."""
    fresh = names.select(col(name_column)).distinct()
    if fresh.isEmpty():
        # Nothing new (a rerun): skip the numbering jobs.
        return existing.select(col(id_column), col(name_column)).limit(0)
    current_max = existing.agg(F.coalesce(F.max(col(id_column)), F.lit(0))).scalar()
    numbered = number_in_order(fresh, [name_column], id_column, current_max)
    return numbered.select(col(id_column).cast("int").alias(id_column), col(name_column))
