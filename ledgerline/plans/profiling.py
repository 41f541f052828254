"""Data quality profile of landed tables before they are loaded.

All measures of a table are partial aggregates of a single scan; distinct values are
estimated with mergeable sketches, so neither size nor skew matters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.expressions import col
from ledgerline.sources.schemas import RAW_TABLES

#: Relative standard deviation of the distinct counts.
DISTINCT_ERROR = 0.02


def profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: rows, nulls, blank and padded texts and distinct values.

    Blank texts are empty or only spaces; padded ones begin or end with a space. Both are null
    for columns that aren't text, and distinct values are null for lists and maps."""
    rows = F.count(F.lit(1)).alias("row_count")
    nothing = F.lit(None).cast("bigint")
    columns = []
    for field in table.schema.fields:
        value, text = col(field.name), isinstance(field.dataType, T.StringType)
        countable = not isinstance(field.dataType, (T.ArrayType, T.MapType))
        columns.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count_if(value.isNull()).alias("null_count"),
                (F.count_if(F.trim(value) == "") if text else nothing).alias("blank_count"),
                (F.count_if((F.trim(value) != "") & (F.trim(value) != value)) if text else nothing).alias("padded_count"),
                (F.approx_count_distinct(value, DISTINCT_ERROR) if countable else nothing).alias("approx_distinct"),
            )
        )
    measured = table.agg(rows, F.array(*columns).alias("columns")).select("row_count", F.inline("columns"))
    return measured.select(
        F.lit(name).alias("table_name"), "column_name", "row_count", "null_count", "blank_count", "padded_count", "approx_distinct"
    )


def run_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every landed source table."""
    tables = [profile(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"), name) for name in RAW_TABLES]
    return reduce(DataFrame.unionAll, tables)
