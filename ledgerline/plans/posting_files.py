"""Vendor B posting reports landed as ';'-delimited files, one table from all of them.

Files differ in their columns and the order of these, so they are grouped by their first
line and each group is read by Spark's CSV reader with its own header. There are as many
groups as layouts, not as files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.expressions import col
from ledgerline.sources.schemas import OZON_POSTING_COLUMNS
from ledgerline.sources.store import TableStore

#: Folders that tell where a file comes from: ``project=<seller>/delivery_schema=<FBO or FBS>``.
ORIGIN = ["project", "delivery_schema"]
TABLE = "ozon_posting_history"

#: Quotes are doubled inside quoted fields, which may hold line breaks; spaces are kept.
REPORT_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "header": "true", "multiLine": "true", "inferSchema": "false"}


def files_by_header(spark: SparkSession, root: str) -> list[list[str]]:
    """The files under ``root``, those with the same first line together. Only names reach the driver."""
    lines = spark.read.text(root).select("value", "_metadata.file_path", "_metadata.file_block_start")
    lines = lines.where("file_block_start = 0 and length(trim(value)) > 0").withColumn("at", F.monotonically_increasing_id())
    headers = lines.groupBy("file_path").agg(F.min_by("value", "at").alias("header"))
    # Spark gives paths in URL form, where a plus sign stands for itself.
    headers = headers.withColumn("file_path", F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B"))))
    groups = headers.groupBy(F.regexp_replace("header", "\r$", "")).agg(F.sort_array(F.collect_list("file_path")).alias("files"))
    return [r["files"] for r in groups.collect()]


def read_posting_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per data line of every file under ``root``, with the typed columns of posting reports.

    Columns are found by name. One that a file lacks, an empty field and a value that doesn't
    fit its type are null. Text keeps its case and spaces. Without files the result is empty."""
    names = [name for name, _ in OZON_POSTING_COLUMNS]
    parts = []
    for files in files_by_header(spark, root):
        raw = spark.read.options(**REPORT_OPTIONS, basePath=root).csv(files)
        fields = []
        for name, dtype in OZON_POSTING_COLUMNS:
            text = F.nullif(col(name), F.lit("")) if name in raw.columns else F.lit(None).cast("string")
            fields.append((text if dtype == "string" else text.try_cast(dtype)).alias(name))
        parts.append(raw.select(*[col(c).cast("string").alias(c) for c in ORIGIN], *fields))
    if not parts:
        types = [f"{c} string" for c in ORIGIN] + [f"{n} {t}" for n, t in OZON_POSTING_COLUMNS]
        return spark.createDataFrame([], ", ".join(types))
    return reduce(DataFrame.unionByName, parts).select(*ORIGIN, *names)


def load_posting_files(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    """Replace the posting history in ``store`` by the rows of all files under ``root``."""
    store.replace(TABLE, read_posting_files(spark, root))
    return store.read(TABLE)
