"""How text filters interact: what each removes, alone and after the others.

Every text is tried against every filter once. Per part of the corpus (a source, say)
only the number of texts for each set of failed filters is kept, which gives the
removals of every coalition of filters. All else follows from these: a filter
that comes after others removes what the larger coalition removes beyond the smaller one.

A filter's fair share of all removals is its Shapley value. It is the solution of a
least-squares problem over all coalitions, weighted by the Shapley kernel, whose
values must add up to all removals. The normal equations are solved in rationals, so it is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from hashlib import sha256
from itertools import permutations
from math import comb, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import as_bytes, small_parts
from ledgerline.llm.paths import stored

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Bytes of UTF-8 that go on with a character.
CONTINUED = bytes(range(0x80, 0xC0))
SYMBOLS = b"#$%&*|"


def few_words(text: bytes, words: list[bytes]) -> bool:
    return len(words) < 50


def repetitive(text: bytes, words: list[bytes]) -> bool:
    return 100 * len(set(words)) < 65 * len(words)


def shouting(text: bytes, words: list[bytes]) -> bool:
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return 100 * capitals > 5 * len(text.translate(None, CONTINUED))


def has_symbols(text: bytes, words: list[bytes]) -> bool:
    return len(text.translate(None, SYMBOLS)) < len(text)


#: Filters by letter; each tells from a text and its words whether to remove it.
TEXT_FILTERS: dict[str, Callable[[bytes, list[bytes]], bool]] = {
    "A": few_words,
    "B": repetitive,
    "C": shouting,
    "D": has_symbols,
}
#: Removes a text that a row with a smaller id has too.
COPIES = "E"

AUDIT = """part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long,
good_lost long, toxic_lost long, shapley long"""


def failed_filters(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, part, text)`` the bits of the filters that its text fails, and its digest."""
    filters = list(TEXT_FILTERS.values())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            bits, digests = [], []
            for text in as_bytes(batch["text"]):
                words = text.split()  # bytes: at ASCII white space only
                bits.append(sum(fails(text, words) << k for k, fails in enumerate(filters)))
                digests.append(sha256(text).digest())
            columns = [batch["doc_id"], batch["part"], pa.array(bits, pa.int32()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "fails", "digest"])

    return docs.mapInArrow(judge, "doc_id long, part string, fails int, digest binary")


def fair_shares(removed: list[int], n: int) -> list[Fraction]:
    """Shapley values of ``n`` filters from the removals of all coalitions, given by their bits.

    Minimises the squares of ``removed[s] - sum(share of each filter in s)``, weighted by the
    Shapley kernel, where all shares add up to the removals of the whole coalition."""
    whole = (1 << n) - 1
    rows = [[Fraction(0)] * (n + 2) for _ in range(n + 1)]
    for s in range(1, whole):
        size = s.bit_count()
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        members = [i for i in range(n) if s >> i & 1]
        for i in members:
            for j in members:
                rows[i][j] += weight
            rows[i][-1] += weight * removed[s]
    for i in range(n):  # the multiplier of the constraint, and the constraint
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][-1] = Fraction(removed[whole])
    for k in range(n + 1):  # Gauss-Jordan elimination
        pivot = next(r for r in range(k, n + 1) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(n + 1):
            if r != k and rows[r][k]:
                rows[r] = [x - rows[r][k] * y for x, y in zip(rows[r], rows[k])]
    return [rows[i][-1] for i in range(n)]


def coalition_audit(counts: DataFrame, letters: str) -> DataFrame:
    """One row per part, order of the filters and step, from ``counts(part, fails, docs, good, toxic)``.

    A part comes as one row of at most ``2 ** len(letters)`` counts."""
    n = len(letters)
    whole = (1 << n) - 1
    orders = ["".join(p) for p in permutations(letters)]
    bit = np.array([[letters.index(c) for c in order] for order in orders])
    after = np.cumsum(1 << bit, axis=1).ravel()  # coalitions after each step
    bit = bit.ravel()
    before, alone = after - (1 << bit), 1 << bit
    sets = np.arange(1 << n)
    caught = (sets[:, None] & sets[None, :]) != 0  # by coalition and set of failed filters

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                seen = np.zeros((3, 1 << n), np.int64)
                for c in part["counts"]:
                    seen[:, c["fails"]] = c["docs"], c["good"], c["toxic"]
                removed, good, toxic = seen @ caught.T
                shares = [int(factorial(n) * x) for x in fair_shares(removed.tolist(), n)]
                here = removed[after] - removed[before]
                columns = [
                    seen[0].sum() - removed[after],
                    here,
                    removed[alone] - here,
                    removed[whole] - removed[whole - alone],
                    good[after] - good[before],
                    toxic[after] - toxic[before],
                    np.array(shares)[bit],
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part["part"]] * len(after)),
                        pa.array(np.repeat(orders, n)),
                        pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))),
                        *map(pa.array, columns),
                    ],
                    [field.split()[0] for field in AUDIT.split(",")],
                )

    rows = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "docs", "good", "toxic")).alias("counts"))
    return rows.mapInArrow(audit, AUDIT)


def filter_audit(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """Audit the filters on ``docs(doc_id, text)``, apart for each value of its column ``part``.

    ``labels(doc_id, quality, toxic)`` tells which documents are good or toxic (1). One row per part,
    order of the filters and step: documents ``kept`` after it and ``removed`` by it; ``redundant``,
    failing its filter but removed before; ``unique_fails``, failing no other filter; ``good_lost`` and
    ``toxic_lost`` among the removed; ``shapley``, what its filter removes, summed over all orders.

    Null texts count as empty, null parts as the empty one. Rows that share id and text don't make each
    other copies; a null id counts as the largest. A document with several labels is good or toxic if one says so.
    No documents give no rows."""
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"), "text"
    )
    judged = stored(failed_filters(rows), "failed-filters")
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    same = judged["digest"].eqNullSafe(first["digest"]) & judged["doc_id"].eqNullSafe(first["doc_id"])
    fails = F.col("fails") + F.when(F.col("first"), 0).otherwise(1 << len(TEXT_FILTERS))
    judged = judged.join(first, same, "left").select(judged["doc_id"], "part", fails.alias("fails"))
    known = labels.where("quality = 1 or toxic = 1").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    known = known.agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = judged.join(known, "doc_id", "left").groupBy("part", "fails")
    counts = counts.agg(
        F.count("*").alias("docs"),
        F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
    )
    return coalition_audit(counts, "".join(TEXT_FILTERS) + COPIES)


def run_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the five filters on every source of the documents."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return filter_audit(spark.read.parquet(f"{data_dir}/documents.parquet"), labels, "source")
