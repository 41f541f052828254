"""Token-id files for training: one long id array with compact document bounds.

A shard holds the ids of consecutive documents, end to end, in as few bytes as
the vocabulary allows. Where each document ends is an Elias-Fano code: about
2 + log2(tokens / documents) bits a document, and the end of any document is found
by selecting a bit, without a table of 64-bit offsets. Shards are rows of
Parquet files, so any store that Spark writes to can keep them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.paths import tokenizer_file
from ledgerline.llm.token_encoder import encoder
from ledgerline.session import fresh_location

#: A shard is closed when it has this many tokens.
SHARD_TOKENS = 1 << 18
#: Every how many documents the place of the upper code's bit is kept.
SAMPLE = 64

SHARD = "part int, seq int, base long, doc_ids array<long>, n_tokens long, low_bits int, low binary, high binary, samples binary, id_bytes int, ids binary"


class Bounds:
    """An Elias-Fano code of a rising sequence of whole numbers."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> Bounds:
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        v = values.astype(np.uint64)
        bits = (v[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        at = (v >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(at[-1]) + 1 if n else 0, np.uint8)
        high[at] = 1
        return cls(
            n,
            low_bits,
            np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            np.packbits(high, bitorder="little").tobytes(),
            at[::SAMPLE].astype("<u4").tobytes(),
        )

    def select(self, i: int) -> int:
        """The value at place ``i``, read from the few bytes that hold it."""
        start = int(np.frombuffer(self.samples, "<u4")[i // SAMPLE])
        left, byte = i % SAMPLE, start // 8
        word = self.high[byte] >> (start % 8) << (start % 8)
        while word.bit_count() <= left:
            left -= word.bit_count()
            byte += 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        place = byte * 8 + (word & -word).bit_length() - 1
        first = i * self.low_bits
        span = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8], "little")
        return (place - i) << self.low_bits | (span >> first % 8) & ((1 << self.low_bits) - 1)


def _shard(part: int, seq: int, base: int, doc_ids: list, texts: list[bytes], id_bytes: int) -> dict:
    ids = np.frombuffer(b"".join(texts), "<u4")
    bounds = Bounds.of(np.cumsum([len(t) // 4 for t in texts]))
    return {
        "part": part, "seq": seq, "base": base, "doc_ids": doc_ids, "n_tokens": len(ids),
        "low_bits": bounds.low_bits, "low": bounds.low, "high": bounds.high, "samples": bounds.samples,
        "id_bytes": id_bytes, "ids": ids.astype(f"<u{id_bytes}").tobytes(),
    }


def write_token_shards(docs: DataFrame, tokenizer: str, end_id: int, out: str) -> None:
    """Encode ``docs(doc_id, text)`` and write shards to the new folder ``out``
    in ascending order of ``doc_id`` (nulls first; rows of one id by their text).

    Null and empty texts have only the end id. Repeated rows are all written."""
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([
        ("part", pa.int32()), ("seq", pa.int32()), ("base", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.int64()), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()),
        ("samples", pa.binary()), ("id_bytes", pa.int32()), ("ids", pa.binary()),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, part = encoder(tokenizer), TaskContext.get().partitionId()
        id_bytes = 2 if max(end_id, enc.tokenizer.get_vocab_size() - 1) < 1 << 16 else 4
        seq = base = size = 0
        doc_ids, texts = [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                texts.append(enc.encode(text.as_py()) + end)
                doc_ids.append(doc_id)
                size += len(texts[-1]) // 4
                if size >= SHARD_TOKENS:
                    yield pa.RecordBatch.from_pylist([_shard(part, seq, base, doc_ids, texts, id_bytes)], schema)
                    seq, base, size, doc_ids, texts = seq + 1, base + size, 0, [], []
        if texts:
            yield pa.RecordBatch.from_pylist([_shard(part, seq, base, doc_ids, texts, id_bytes)], schema)

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SHARD).write.option("compression", "zstd").parquet(out)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of shards: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (unsigned little-endian 32-bit)."""
    shards = spark.read.schema(SHARD).parquet(path)
    # One row for each task that wrote shards, whatever the size of the corpus.
    before, total = {}, 0
    for part, n in sorted(shards.groupBy("part").agg(F.sum("n_tokens")).collect()):
        before[part], total = total, total + n

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                s = batch.slice(k, 1).to_pylist()[0]
                bounds = Bounds(len(s["doc_ids"]), s["low_bits"], s["low"], s["high"], s["samples"])
                ids = np.frombuffer(s["ids"], f"<u{s['id_bytes']}").astype("<u4")
                ends = [bounds.select(i) for i in range(bounds.n)]
                starts = [0, *ends[:-1]]
                first = before[s["part"]] + s["base"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(s["doc_ids"], pa.int64()),
                        pa.array([first + a for a in starts], pa.int64()),
                        pa.array([b - a for a, b in zip(starts, ends)], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return shards.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def run_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to shards and list, as read back, each
    document's place, length and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = fresh_location(spark, "token-shards")
    write_token_shards(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, out=out)
    return read_token_shards(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
