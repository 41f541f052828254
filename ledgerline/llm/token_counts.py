"""Token counts of whole texts, for corpus budgets and length limits.

Texts are encoded in Arrow functions that return lengths only. Batches are
balanced by bytes: many short texts or a part of one long text, which is cut
at white space where the tokenizer cuts too. Only pieces that the worker hasn't
seen yet are encoded, all of a batch in one call.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.paths import tokenizer_file
from ledgerline.llm.token_encoder import MEMO_PIECES, WORD_AND_MARKS, Encoder, words

BATCH_CHARS = 1 << 20


class Counter:
    """Counts tokens with a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file."""

    def __init__(self, path: str):
        self.seen: dict[str, int] = {}
        self.encoder = None if path.endswith(".model") else Encoder(path)
        if self.encoder is None:
            from sentencepiece import SentencePieceProcessor

            self.pieces = SentencePieceProcessor(model_file=path)

    def lengths(self, texts: list[str]) -> list[int]:
        if self.encoder is None:
            return [len(ids) for ids in self.pieces.encode(texts, num_threads=1)]
        return [len(e.ids) for e in self.encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def parts(self, piece: str) -> list[str]:
        """A plain word and the marks after it are apart for the tokenizer too."""
        plain = self.encoder and self.encoder.safe and WORD_AND_MARKS.fullmatch(piece, 1 if piece[:1] == " " else 0)
        return [piece[: plain.end(1)], plain[2]] if plain and plain[2] else [piece]

    def cut(self, text: str) -> list[str]:
        """``text`` in pieces that can be encoded one by one."""
        if self.encoder is None or not self.encoder.safe:
            return [text]
        first, *rest = text.split(" ")
        pieces = [first, *[" " + w for w in rest]]
        # Pieces that end in white space are never remembered, so they are always among these.
        unseen = set(pieces).difference(self.seen)
        if all((p == "" or not p[-1].isspace()) and self.encoder.can_cut(p) for p in unseen):
            return pieces
        return words(text) if self.encoder.can_cut(text) else [text]

    def batches(self, texts: list[str]) -> Iterator[list[tuple[int, list[str]]]]:
        """(text number, pieces) in batches of about ``BATCH_CHARS`` characters."""
        batch, size = [], 0
        for i, text in enumerate(texts):
            cut = self.cut(text)
            step = max(1, BATCH_CHARS * len(cut) // max(1, len(text)))
            for k in range(0, len(cut), step):
                part = cut[k : k + step]
                batch.append((i, part))
                size += len(text) * len(part) // len(cut)
                if size >= BATCH_CHARS:
                    yield batch
                    batch, size = [], 0
        yield batch

    def count(self, texts: list[str]) -> list[int]:
        counts = [0] * len(texts)
        for batch in self.batches(texts):
            if len(self.seen) > MEMO_PIECES:
                self.seen.clear()
            new = {p: self.parts(p) for p in {p for _, part in batch for p in part}.difference(self.seen)}
            parts = list({q for ps in new.values() for q in ps}.difference(self.seen))
            found = dict(zip(parts, self.lengths(parts)))
            found |= {p: sum(found[q] if q in found else self.seen[q] for q in ps) for p, ps in new.items()}
            self.seen.update((p, n) for p, n in found.items() if len(p) < 100 and not p[-1:].isspace())
            for i, part in batch:
                counts[i] += sum(found[p] if p in found else self.seen[p] for p in part)
        return counts


@lru_cache(maxsize=4)
def counter(path: str) -> Counter:
    return Counter(path)


def with_token_counts(docs: DataFrame, path: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with a long column ``name``: tokens of the whole ``text`` without
    begin, end or other added special tokens.

    Null and empty texts have 0 tokens. Rows are kept as they are, repeated ones
    included; a column already called ``name`` is replaced."""

    @F.pandas_udf("long")
    def count(texts):
        import pandas as pd

        return pd.Series(counter(path).count(texts.fillna("").tolist()), dtype="int64")

    return docs.withColumn(name, count(F.col(text)))


def run_token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    counted = with_token_counts(docs.withColumn("n_bytes", n_bytes), tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
