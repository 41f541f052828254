"""Where tokenizer files and the tables that jobs write are found."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import fresh_location


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read back, so
    that a lost executor never repeats the work before it."""
    spark: SparkSession = df.sparkSession
    path = fresh_location(spark, name)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
