"""Draw documents that look like a target corpus, by importance resampling.

A document is a bag of hashed word n-grams. Each hash bucket has a gain: the
log of how much more often the target has it than the corpus. A document's weight is its
mean gain, and with Gumbel noise added the highest scores are a draw without
replacement in proportion to the weights.

Buckets are CRC-32 sums, computed for many features at once: the distinct features
of equal length form a matrix of bytes, and all its sums advance column by column.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import as_bytes, small_parts
from ledgerline.llm.paths import stored

#: Documents with fewer words are never drawn.
MIN_WORDS = 20
#: Longer features are texts without a break; they are summed one by one, as a matrix of them would have one row.
WIDEST = 4096

#: Lower-cases A-Z and makes a space of every ASCII character that is neither letter nor digit.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def crc_table() -> np.ndarray:
    """What each byte does to a CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    return table


CRC = crc_table()


def crc32s(features: list[bytes]) -> np.ndarray:
    """The CRC-32 of each feature."""
    sizes = np.fromiter(map(len, features), np.int64, len(features))
    sums = np.empty(len(features), np.uint32)
    by_size = np.argsort(sizes, kind="stable")
    for at in np.split(by_size, np.flatnonzero(np.diff(sizes[by_size])) + 1):
        same = [features[i] for i in at]
        if not same or len(same[0]) > WIDEST:
            sums[at] = [zlib.crc32(f) for f in same]
            continue
        matrix = np.frombuffer(b"".join(same), np.uint8).reshape(len(same), -1)
        crc = np.full(len(same), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = CRC[(crc ^ column) & 255] ^ (crc >> np.uint32(8))
        sums[at] = ~crc
    return sums


def ngrams(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` words, joined by spaces."""
    runs = [[b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] for n in range(2, longest + 1)]
    return [*words, *chain.from_iterable(runs)]


def bagged(rows: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``rows(doc_id, text)`` with the bucket of every feature instead of the text."""
    kind = "<u2" if buckets <= 1 << 16 else "<u4"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            words = [text.translate(PLAIN).split() for text in as_bytes(batch["text"])]
            bags = [ngrams(w, longest) for w in words]
            distinct = list(set(chain.from_iterable(bags)))
            bucket = dict(zip(distinct, (crc32s(distinct) % np.uint32(buckets)).tolist()))
            hashed = [np.fromiter(map(bucket.__getitem__, bag), kind, len(bag)).tobytes() for bag in bags]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(list(map(len, words)), pa.int64()), pa.array(hashed, pa.binary())],
                ["doc_id", "n_words", "features"],
            )

    return rows.mapInArrow(read, "doc_id long, n_words long, features binary")


def bucket_counts(bags: DataFrame, buckets: int) -> list[int]:
    """How many features of all ``bags`` fall in each bucket."""
    kind = "<u2" if buckets <= 1 << 16 else "<u4"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(buckets, np.int64)
        for batch in small_parts(batches, "features"):
            seen += np.bincount(np.frombuffer(b"".join(batch["features"].to_pylist()), kind), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(seen)], ["bucket", "n"])

    counts = [0] * buckets
    for bucket, n in bags.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Per bucket a thousand times the log of how much more often the target has it, each with one more of every bucket."""
    s, t, k = sum(corpus), sum(target), len(corpus)
    return np.array([floor(1000 * log((b + 1) * (s + k) / ((a + 1) * (t + k)))) for a, b in zip(corpus, target)], np.int64)


def noise(seed: int, doc_id: int | None) -> int:
    """A thousand times a Gumbel number that depends on seed and id alone."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((h + 0.5) / 4294967296)))


def scored(bags: DataFrame, gain: np.ndarray, seed: int) -> DataFrame:
    """Weight and score of each bag."""
    kind = "<u2" if len(gain) <= 1 << 16 else "<u4"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches, "features"):
            bags = [np.frombuffer(b, kind) for b in batch["features"].to_pylist()]
            weights = [int(gain[b].sum()) // len(b) if len(b) else 0 for b in bags]
            scores = [w + noise(seed, i) for w, i in zip(weights, batch["doc_id"].to_pylist())]
            columns = [batch["doc_id"], batch["n_words"], *(pa.array(c, pa.int64()) for c in (map(len, bags), weights, scores))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight", "score"])

    return bags.mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long")


def ranked(scores: DataFrame, percent: int) -> DataFrame:
    """Number the highest ``percent`` of the documents with enough words, ties by ``doc_id``; the others get no rank.

    Scores are whole numbers in a range that the buckets bound, so a small table tells
    how many documents stand above each, and only equal scores are put in order together."""
    enough = F.col("n_words") >= MIN_WORDS
    levels = scores.where(enough).groupBy("score").agg(F.count("*").alias("docs"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("score", F.coalesce(F.sum("docs").over(above), F.lit(0)).alias("above"), F.sum("docs").over(Window.partitionBy()).alias("all"))
    placed = scores.join(F.broadcast(levels), "score", "left")
    drawn = F.expr(f"all * {percent} div 100")
    near = F.coalesce(enough & (F.col("above") < drawn), F.lit(False))
    rank = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    top = placed.where(near).withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = placed.where(~near).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank")]
    return top.select(*columns).unionByName(rest.select(*columns))


def resample_to_target(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of ``docs(doc_id, text)`` so that they resemble ``target(text)``.

    One row per input row: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (1, 2, 3... for
    those drawn, else null). Texts under ``MIN_WORDS`` words are never drawn. Null and empty
    texts have no features and weight 0. Repeated rows get ranks of their own. An
    empty target favours rare words. Other columns are ignored. No documents give no rows."""
    corpus = stored(bagged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), longest, buckets), "feature-bags")
    wanted = bagged(target.select(F.lit(0).cast("long").alias("doc_id"), "text"), longest, buckets)
    gain = gains(bucket_counts(corpus, buckets), bucket_counts(wanted, buckets))
    return ranked(stored(scored(corpus, gain, seed), "resampling-scores"), percent)


def run_target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents by their likeness to the benchmark's texts."""
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return resample_to_target(spark.read.parquet(f"{data_dir}/documents.parquet"), target)
