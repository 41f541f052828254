"""Repeated passages across texts, found by content-defined chunks.

A gear rolling hash runs over each text. Chunks end between words where the hash is
highest among its neighbours, so boundaries depend on the nearby text alone and come
back after an insertion. Equal chunks have equal digests. A run of chunks that another
text has too, each together with the next, is a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerline.llm.batches import keeps_columns, small_parts
from ledgerline.llm.paths import stored

#: Bytes on either side over which a boundary's hash is the highest; chunks have about twice as many.
REACH = 24
#: Repeated runs shorter than this many bytes are ordinary phrases and stay. Of a passage of
#: 51 words in other surroundings, at least this much is found in 99.9 of 100 cases.
MIN_BYTES = 100
#: Doublings of the gear hash: it covers 2 ** 4 bytes.
DOUBLINGS = 4

#: A random number for each byte.
GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, dtype=np.uint32)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def boundaries(text: np.ndarray) -> np.ndarray:
    """Where chunks of a text, given as bytes, begin and end; first 0, last its length."""
    n = len(text)
    if n <= 2 * REACH:
        return np.array([0, n])
    gear = GEAR[text]
    for k in range(DOUBLINGS):  # gear[i] becomes the sum of the shifted numbers of the last 2 ** (k + 1) bytes
        gear[1 << k :] += gear[: -(1 << k)] << np.uint32(1 << k)
    # Words may begin a chunk; inside very long words, any character may.
    before, at = text[:-1], text[1:]
    score = np.zeros(n, np.uint32)
    score[1:] = (gear[:-1] >> np.uint32(1)) | np.where(SPACE[before] & ~SPACE[at], np.uint32(1 << 31), np.uint32(0))
    score[1:][(at & 0xC0) == 0x80] = 0
    # The highest of the REACH scores on each side, by windows that double.
    top, width = np.concatenate([score, np.zeros(REACH, np.uint32)]), 1
    while width < REACH:
        step = min(width, REACH - width)
        top[: len(top) - step] = np.maximum(top[: len(top) - step], top[step:])
        width += step
    left = np.concatenate([np.zeros(REACH, np.uint32), top])[:n]
    peak = (score > 0) & (score > left) & (score >= top[1 : n + 1])
    return np.concatenate([[0], np.flatnonzero(peak[REACH : n - REACH]) + REACH, [n]])


def chunks(rows: DataFrame) -> DataFrame:
    """Chunks of ``rows(row, text)`` with their places and byte offsets; ``pair`` stands for a chunk and the next."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            edges, digests, pairs = [], [], []
            for text in batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist():
                edges.append(boundaries(np.frombuffer(text, np.uint8)) if text else np.array([0]))
                cuts = edges[-1].tolist()
                digests += [xxh3_64_intdigest(text[a:b]) for a, b in zip(cuts, cuts[1:])]
                mine = np.array(digests[len(digests) - len(cuts) + 1 :], np.uint64)
                pairs.append(mine * np.uint64(0x9E3779B97F4A7C15) + np.append(mine[1:], np.uint64(0))[: len(mine)])
            sizes = [len(e) - 1 for e in edges]
            whole = lambda parts: pa.array(np.concatenate([*parts, np.empty(0)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"].take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                    pa.array(np.array(digests, np.uint64).view(np.int64)),
                    pa.array(np.concatenate([*pairs, np.empty(0, np.uint64)]).view(np.int64)),
                    whole(map(np.arange, sizes)),
                    whole(e[:-1] for e in edges),
                    whole(e[1:] for e in edges),
                ],
                ["row", "digest", "pair", "place", "start", "end"],
            )

    return rows.select("row", "text").mapInArrow(cut, "row long, digest long, pair long, place int, start int, end int")


def _keyed(docs: DataFrame) -> DataFrame:
    """A key that a row keeps however often the plan runs; equal rows share it."""
    return docs.withColumn("row", F.xxhash64("doc_id", "text"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Passages of ``docs(doc_id, text)`` that another row has too: ``row, start, end, sources``.

    The row with the smallest key keeps a chunk, and the others point to it. A passage goes on
    from one chunk to the next only where an earlier row has both together."""
    pieces = chunks(_keyed(docs)).repartition("digest")
    shared = pieces.groupBy("digest").agg(F.min("row").alias("source"), F.max("row").alias("last")).where("source <> last")
    common = pieces.join(shared.drop("last"), "digest")
    pairs = common.groupBy("pair").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first <> last")
    repeats = common.where("row <> source").dropDuplicates(["row", "place"]).join(pairs.drop("last"), "pair", "left")
    in_order = Window.partitionBy("row").orderBy("place")
    goes_on = (F.lag("place").over(in_order) == F.col("place") - 1) & (F.lag("first").over(in_order) < F.col("row"))
    runs = repeats.withColumn("begins", F.when(goes_on, 0).otherwise(1))
    runs = runs.withColumn("run", F.sum("begins").over(in_order)).groupBy("row", "run")
    spans = runs.agg(F.min("start").alias("start"), F.max("end").alias("end"), F.collect_set("source").alias("sources"))
    return spans.where(F.col("end") - F.col("start") >= MIN_BYTES).drop("run")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per repeated passage and source: ``doc_id``, the passage's ``start`` and ``end`` in bytes of
    the UTF-8 text, and ``source_doc_id``, a document that keeps the passage or a part of it.

    Only passages that occur in different rows count. Rows equal in id and text are one
    document. Null and empty texts have no passages."""
    spans = stored(repeated_spans(docs), "repeated-spans").withColumn("source", F.explode("sources"))
    ids = _keyed(docs).select("row", "doc_id").distinct()
    sources = ids.select(F.col("row").alias("source"), F.col("doc_id").alias("source_doc_id"))
    return spans.drop("sources").join(ids, "row").join(sources, "source").select("doc_id", "start", "end", "source_doc_id")


@keeps_columns
def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage left in one document only.

    Columns and other text stay; ``n_chars``, if there, is counted anew. Documents of which
    no word is left go."""
    spans = repeated_spans(docs).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = stored(spans, "repeated-spans")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def rest(text: str | None, spans: list) -> str | None:
            if text is None:
                return None
            whole, kept, at = text.encode(), [], 0
            for start, end in sorted((s["start"], s["end"]) for s in spans):
                kept.append(whole[at:start])
                at = end
            return b"".join([*kept, whole[at:]]).decode()

        return pd.Series([rest(t, s) for t, s in zip(texts, spans)], dtype=object)

    keyed = docs.withColumn(KEY, F.xxhash64("doc_id", "text"))
    joined = keyed.join(spans.select(F.col("row").alias(KEY), F.col("spans").alias(SPANS)), KEY, "left")
    text = F.when(F.col(SPANS).isNull(), F.col("text")).otherwise(cut("text", F.coalesce(SPANS, F.array())))
    left = joined.withColumn("text", text).where(F.col(SPANS).isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


KEY, SPANS = "__chunk_row", "__chunk_spans"


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that several documents share."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
