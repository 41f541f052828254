"""Exact copies of texts, found by comparing recipes of chunks.

Each text is cut where a gear rolling hash of its last bytes meets a pattern, so
a text always gives the same chunks. A chunk's identifier is a keyed digest, verified: the distinct
chunks of the whole corpus are compared once, byte for byte, and should two share an
identifier, all get new ones under another key. A text then is its recipe, the
ordered list of its chunks' identifiers, and only recipes are grouped and joined:
however long a document is and however many copies it has, its text isn't moved again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import as_bytes, small_parts
from ledgerline.llm.paths import stored

#: Chunks have at least, on average about, and at most this many bytes.
SHORTEST, USUAL, LONGEST = 1 << 10, 1 << 12, 1 << 16
#: Doublings of the gear hash: it covers 2 ** 5 bytes.
DOUBLINGS = 5
#: Bytes of an identifier.
ID_BYTES = 16
#: A group with more than one in this many rows is joined by broadcast; there are fewer groups than this.
LARGE_SHARE = 1000

#: A random number for each byte.
GEAR = np.random.default_rng(13).integers(0, 1 << 32, 256, dtype=np.uint32)


def cut(text: bytes) -> list[bytes]:
    """Content-defined chunks of ``text``, in order; joined, they give it back."""
    n = len(text)
    if n <= SHORTEST:
        return [text] if n else []
    gear = GEAR[np.frombuffer(text, np.uint8)]
    for k in range(DOUBLINGS):  # gear[i] becomes the sum of the shifted numbers of the last 2 ** (k + 1) bytes
        gear[1 << k :] += gear[: -(1 << k)] << np.uint32(1 << k)
    ends = np.flatnonzero(gear >> np.uint32(20) == 0) + 1
    chunks, at = [], 0
    while at < n:
        k = np.searchsorted(ends, at + SHORTEST)
        end = min(int(ends[k]) if k < len(ends) else n, at + LONGEST, n)
        chunks.append(text[at:end])
        at = end
    return chunks


def identifier(chunk: bytes, key: int, size: int) -> bytes:
    return blake2b(chunk, digest_size=size, salt=key.to_bytes(8, "little")).digest()


def distinct_chunks(docs: DataFrame, key: int, size: int) -> DataFrame:
    """``id, chunk`` for the chunks of all texts; copies within a batch come once."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            found = list({c for text in as_bytes(batch["text"]) for c in cut(text)})
            ids = [identifier(c, key, size) for c in found]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(found, pa.binary())], ["id", "chunk"])

    return docs.select("text").mapInArrow(chunks, "id binary, chunk binary").distinct()


def verified_key(docs: DataFrame, size: int = ID_BYTES) -> int:
    """The first key under which no two different chunks of ``docs`` share an identifier."""
    for key in count():
        shared = distinct_chunks(docs, key, size).groupBy("id").count().where("count > 1")
        if shared.isEmpty():
            return key


def recipes(docs: DataFrame, key: int, size: int = ID_BYTES) -> DataFrame:
    """Per row of ``docs(doc_id, text)`` its recipe, the SHA-256 of its text and a number of its own."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in small_parts(batches):
            texts = as_bytes(batch["text"])
            lists = [b"".join([identifier(c, key, size) for c in cut(text)]) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(row, row + len(texts))),
                    batch["doc_id"],
                    pa.array(lists, pa.binary()),
                    pa.array([sha256(text).hexdigest() for text in texts]),
                ],
                ["row", "doc_id", "recipe", "text_sha256"],
            )
            row += len(texts)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(read, "row long, doc_id long, recipe binary, text_sha256 string")


def exact_copies(docs: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """For every row of ``docs(doc_id, text)`` the row that stands for its text: ``doc_id``,
    ``keep_id`` (the largest ``doc_id`` with this text), ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when all their bytes are; null counts as empty. Of rows that
    also share the largest ``doc_id`` one is kept. A null ``doc_id`` is the smallest.
    Other columns are ignored. No rows give no rows."""
    texts = docs.select("doc_id", "text")
    rows = stored(recipes(texts, verified_key(texts, id_bytes), id_bytes), "text-recipes")
    groups = rows.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"),
        F.coalesce(F.max_by("row", "doc_id"), F.min("row")).alias("keep_row"),
        F.count("*").alias("group_size"),
    )
    groups = stored(groups.where("group_size > 1"), "copied-texts")
    share = rows.count() // LARGE_SHARE
    large = F.broadcast(groups.where(F.col("group_size") > share))
    others = rows.join(large, "recipe", "left_anti").join(groups.where(F.col("group_size") <= share), "recipe", "left")
    found = rows.join(large, "recipe").unionByName(others)
    alone = F.col("group_size").isNull()
    return found.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        "text_sha256",
    )


def run_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each text, and how many share it."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
