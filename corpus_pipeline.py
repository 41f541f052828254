"""From raw documents to packed training sequences, stage by stage.

Each stage takes the rows that the one before it kept, and its result is written
before the next one starts, so that a failed run can go on from the last stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.benchmark_leaks import drop_benchmark_leaks
from ledgerline.llm.chunk_dedup import drop_repeated_passages
from ledgerline.llm.ngram_join import drop_near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.paths import stored, tokenizer_file
from ledgerline.llm.quality_rules import quality_filter

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_filter(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def passages_once(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages that documents share are left in one of them."""
    return drop_repeated_passages(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_benchmark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens stand in the training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", good_text),
    ("near_duplicates", one_of_each),
    ("repeated_passages", passages_once),
    ("benchmark_leaks", no_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; the result is that of the last one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
