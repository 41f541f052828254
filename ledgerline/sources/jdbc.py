"""Relational database sources and sinks.

Reads split a numeric column's range into parallel partitions, so each
executor pulls one slice with its own connection; ``fetchsize`` bounds the
rows held per round trip. Writes insert in batches from every partition.
Text columns are declared as VARCHAR so string predicates push down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    fetch_size: int = 100_000,
    properties: dict | None = None,
) -> DataFrame:
    """A whole table or view, or a query's result (pass ``"(SELECT ...) q"``)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query).option(
        "fetchsize", str(fetch_size)
    )
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned read needs lower_bound and upper_bound")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    batch_size: int = 1_000,
    text_columns: dict[str, int] | None = None,
    properties: dict | None = None,
) -> None:
    """Insert ``df`` into ``table`` in batches of ``batch_size`` rows."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    if text_columns:
        writer = writer.option(
            "createTableColumnTypes", ", ".join(f"{c} VARCHAR({n})" for c, n in text_columns.items())
        )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()
