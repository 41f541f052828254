"""Packing documents into training sequences by vector best-fit.

A sequence has room for tokens, for documents and for attention cost (the sum of
squared lengths). Documents are placed from the longest to the shortest, each into
the open sequence that it fits under every limit and fills best: the one whose
remaining room, scaled by the limits, has the smallest norm after placing it.
Only documents longer than a sequence are cut: full pieces fill sequences of their
own, and the shorter first piece is packed like any other document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import small_parts
from ledgerline.llm.paths import stored, tokenizer_file
from ledgerline.llm.token_encoder import encoder

#: Documents sorted and packed together, and the most sequences left open for the next ones.
BLOCK = 16_384
#: Documents for each packing task: each task may leave one sequence partly filled.
TASK_DOCS = 50_000
#: How much the room left for tokens, documents and attention cost counts.
WEIGHTS = (1.0, 1e-6, 1e-6)

TOKENS = "doc_id long, n_tokens long, piece_crc32 array<long>"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class Packer:
    """Open sequences with the room that each has left."""

    def __init__(self, max_tokens: int, max_docs: int, max_cost: int):
        self.limits = np.array([max_tokens, max_docs, max_cost], np.float64)
        self.weights = np.array(WEIGHTS) / self.limits**2
        self.room = np.empty((3, 0))
        self.names = np.empty(0, np.int64)
        self.made = 0

    def open(self) -> int:
        self.made += 1
        return self.made - 1

    def pack(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset of each document, given their lengths."""
        where, offset = np.empty((2, len(lengths)), np.int64)
        n = len(self.names)
        room = np.hstack([self.room, np.empty((3, len(lengths)))])
        names = np.concatenate([self.names, np.empty(len(lengths), np.int64)])
        for i in np.argsort(-lengths, kind="stable"):
            need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
            left = room[:, :n] - need[:, None]
            fits = (left[0] >= 0) & (left[1] >= 0) & (left[2] >= 0)
            norm = np.where(fits, self.weights @ (left * left), np.inf)
            k = int(norm.argmin()) if n else 0
            if n == 0 or norm[k] == np.inf:
                k, n = n, n + 1
                room[:, k], names[k] = self.limits, self.open()
            where[i], offset[i] = names[k], self.limits[0] - room[0, k]
            room[:, k] -= need
            if room[:, k].min() < 1:  # full: the last open one takes its place
                n -= 1
                room[:, k], names[k] = room[:, n], names[n]
        widest = np.argsort(-room[0, :n], kind="stable")[:BLOCK]
        self.room, self.names = room[:, widest], names[widest]
        return where, offset


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, max_tokens: int) -> DataFrame:
    """Per row of ``docs(doc_id, text)`` its tokens with the end id, and a checksum
    of each piece of at most ``max_tokens``; the first piece may be the shorter one."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer)
        for batch in small_parts(batches):
            counts, sums = [], []
            for text in batch["text"]:
                ids = enc.encode(text.as_py()) + end
                first = len(ids) % (4 * max_tokens) or 4 * max_tokens
                cuts = [0, *range(first, len(ids) + 1, 4 * max_tokens)]
                counts.append(len(ids) // 4)
                sums.append([zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])])
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(sums, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "piece_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, TOKENS)


def best_fit(tokens: DataFrame, max_tokens: int, max_docs: int, max_cost: int) -> DataFrame:
    """Place the pieces of ``token_pieces`` into sequences; one row per piece."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, task = Packer(max_tokens, max_docs, max_cost), TaskContext.get().partitionId() << 40
        for whole in batches:
            for batch in (whole.slice(k, BLOCK) for k in range(0, whole.num_rows, BLOCK)):
                n = batch["n_tokens"].to_numpy()
                first = (n - 1) % max_tokens + 1
                packed = first < max_tokens
                where, offset = np.empty(len(n), np.int64), np.zeros(len(n), np.int64)
                where[~packed] = [packer.open() for _ in range((~packed).sum())]
                where[packed], offset[packed] = packer.pack(first[packed])
                pieces = (n - first) // max_tokens + 1
                row = np.repeat(np.arange(len(n)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                later = piece > 0
                sequence, at = where[row], np.where(later, 0, offset[row])
                sequence[later] = [packer.open() for _ in range(later.sum())]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(row)),
                        pa.array(piece, pa.int32()),
                        pa.array(np.where(later, first[row] + (piece - 1) * max_tokens, 0)),
                        pa.array(np.where(later, max_tokens, first[row])),
                        batch["piece_crc32"].flatten(),
                        pa.array(task + sequence),
                        pa.array(at),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
                )

    return tokens.mapInArrow(place, PIECES)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 0,
    max_tokens: int = 2048,
    max_docs: int | None = None,
    max_cost: int | None = None,
) -> DataFrame:
    """Pack every row of ``docs(doc_id, text)`` into sequences of at most ``max_tokens``
    tokens, ``max_docs`` documents and ``max_cost`` attention cost (no limits of
    their own by default). One row per piece of a document.

    Null and empty texts have only the end id. Repeated rows are packed each; other
    columns are ignored. No documents give no sequences."""
    if max_cost is not None and max_cost < max_tokens**2:
        raise ValueError("a full sequence must be within max_cost")
    tokens = stored(token_pieces(docs, tokenizer, end_id, max_tokens), "token-pieces")
    tasks = -(-tokens.count() // TASK_DOCS)
    return best_fit(tokens.repartition(max(1, tasks)), max_tokens, max_docs or max_tokens, max_cost or max_tokens**2)


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
