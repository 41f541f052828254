"""Near-duplicate texts: a Jaccard similarity join on word n-grams.

The n-grams of all texts have one global order, that of their hashes. It is cut
into fragments (vertical partitioning), so that a text becomes a row of segments.

1. Two similar texts differ in few n-grams, so they share several of their first ones in
   that order. Texts of which too few first n-grams occur in any other text have no
   link, and leave here: this is most of a corpus.
2. Among the others, n-grams are ordered by how many texts hold them. Linked texts
   share one of their first, rarest n-grams, at a place that leaves enough after it.
3. The partial overlaps of such candidates are counted fragment by fragment and
   summed per pair, which gives the exact similarity.

N-grams that very many texts hold are known from a sample. It is certain that they are
shared, so their rows are spread over all tasks instead of being gathered to be counted.

Texts with the same n-grams are one node from the start. Each rare n-gram first
offers only its most central text to the others; after that, only texts that are not
yet connected are compared. So a group of many copies costs about one
comparison per copy, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from ledgerline.llm.batches import as_bytes, keeps_columns, small_parts
from ledgerline.llm.paths import stored
from ledgerline.operators.graph import connected_components

#: Of this many n-grams one more must be shared among the first ones.
SPARE = 10
#: Texts in the sample that tells which n-grams are very common, and how many of them hold such a one.
SAMPLE_TEXTS, COMMON = 4000, 8
#: Bits of the map of texts that are looked at again (4 MB).
MARKS = 1 << 25
#: Fragments in which overlaps are counted, as a power of two.
FRAGMENT_BITS = 4

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; a shorter text is one run."""
    words = text.lower().split()  # bytes: only A-Z and ASCII white space
    width = min(width, len(words))
    if not width:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - width + 1
    runs = np.full(n, width, np.uint64)
    for k in range(width):
        runs = mixed(runs) + hashes[k : k + n]
    return np.unique(mixed(runs))


def first_grams(grams: np.ndarray, percent: int) -> np.ndarray:
    """The first of a text's sorted n-grams. Two texts of ``percent`` similarity share at least
    one of these, and one more for every ``SPARE`` n-grams of the smaller text."""
    n = len(grams)
    return grams[: n - -(-n * percent // 100) + max(1, n // SPARE)]


def text_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row its set's size, id and first n-grams; copies within a task give these once."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in small_parts(batches):
            sizes, ids, first = [], [], []
            for text in as_bytes(batch["text"]):
                grams = shingles(text, width)
                set_id = xxh3_64_intdigest(grams.tobytes()) - (1 << 63) if len(grams) else None
                new = len(grams) and set_id not in seen
                seen.add(set_id)
                sizes.append(len(grams))
                ids.append(set_id)
                first.append(first_grams(grams, percent).view(np.int64) if new else None)
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(first, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "first"])

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, n_shingles long, set_id long, first array<long>")


def spread(grams: DataFrame, texts: int) -> DataFrame:
    """``grams(set_id, gram)`` with ``seen``, the number of sampled texts that hold a very common n-gram
    (else null), and ``key``, which gathers the rows of any other n-gram but scatters those."""
    sampled = grams.where(F.pmod(F.xxhash64("set_id"), F.lit(max(1, texts // SAMPLE_TEXTS))) == 0)
    common = sampled.groupBy("gram").agg(F.approx_count_distinct("set_id").alias("seen")).where(F.col("seen") > COMMON)
    key = F.when(F.col("seen").isNull(), F.col("gram")).otherwise(F.xxhash64("set_id"))
    return grams.join(F.broadcast(common), "gram", "left").withColumn("key", key)


def close_sets(sets: DataFrame, texts: int, percent: int) -> DataFrame:
    """The ``set_id`` of the texts that share enough of their first n-grams with others to have a link."""
    n = F.col("n_shingles")
    least = F.ceil(n * percent / 100)
    rows = sets.where("first is not null").select("set_id", "n_shingles", F.explode("first").alias("gram"))
    alike = Window.partitionBy("key")
    shared = F.col("seen").isNotNull() | (F.min("set_id").over(alike) != F.max("set_id").over(alike))
    hits = spread(rows, texts).select("set_id", "n_shingles", shared.cast("int").alias("hit")).groupBy("set_id", "n_shingles")
    # The first n-grams are there once for each task that saw the text.
    times = F.count("*") / (n - least + F.greatest(F.lit(1), F.floor(n / SPARE)))
    enough = F.sum("hit") >= F.greatest(F.lit(1), F.floor(least / SPARE)) * times
    return hits.agg(enough.alias("enough")).where("enough").select("set_id")


def _mark(doc_id: str) -> Column:
    return F.xxhash64(doc_id).bitwiseAND(MARKS - 1)


def marked(ids: DataFrame) -> np.ndarray:
    """A bitmap of the hashes of ``ids(id)``, of the same size for any number of them.

    It lets most other rows be skipped early; a row that passes by chance does no harm."""
    places = ids.select(_mark("id").alias("place"))
    words = places.groupBy(F.shiftright("place", 5).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 31 as int))")).alias("bits"))
    found = words.toPandas()
    bitmap = np.zeros(MARKS >> 5, np.int64)
    bitmap[found["at"]] = found["bits"]
    return bitmap.astype(np.uint32)


def segments(docs: DataFrame, width: int, marks: Broadcast) -> DataFrame:
    """Per marked text and fragment its n-grams there: ``set_id, n, fragment, grams``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            place = batch["place"].to_numpy()
            wanted = (marks.value[place >> 5] >> (place & 31)) & 1 > 0
            for text in as_bytes(batch.filter(pa.array(wanted))["text"]):
                grams = shingles(text, width)
                edge = np.searchsorted(grams >> np.uint64(64 - FRAGMENT_BITS), np.arange((1 << FRAGMENT_BITS) + 1, dtype=np.uint64))
                parts = [k for k in range(1 << FRAGMENT_BITS) if edge[k] < edge[k + 1]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([xxh3_64_intdigest(grams.tobytes()) - (1 << 63)] * len(parts), pa.int64()),
                        pa.array([len(grams)] * len(parts), pa.int64()),
                        pa.array(parts, pa.int32()),
                        pa.array([grams[edge[k] : edge[k + 1]].view(np.int64) for k in parts], pa.list_(pa.int64())),
                    ],
                    ["set_id", "n", "fragment", "grams"],
                )

    return docs.select(_mark("doc_id").alias("place"), "text").mapInArrow(
        cut, "set_id long, n long, fragment int, grams array<long>"
    )


def _may_link(percent: int, a: str, b: str):
    """Whether a shared n-gram at these places of two texts' orders leaves enough overlap."""
    room = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    return room * (100 + percent) >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def linked_pairs(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(src, dst)`` whose overlaps, summed over fragments, reach ``percent``."""
    left = parts.select(F.col("set_id").alias("src"), F.col("n").alias("m"), "fragment", F.col("grams").alias("other"))
    right = parts.withColumnRenamed("set_id", "dst")
    both = pairs.distinct().join(left, "src").join(right, ["dst", "fragment"])
    partial = both.groupBy("src", "dst", "m", "n", "fragment").agg(F.max(F.size(F.array_intersect("other", "grams"))).alias("part"))
    counted = partial.groupBy("src", "dst", "m", "n").agg(F.sum("part").alias("overlap"))
    return counted.where(F.col("overlap") * 100 >= percent * (F.col("m") + F.col("n") - F.col("overlap"))).select("src", "dst")


def _linked_sets(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that connect every group of similar sets: ``src, dst``."""
    texts = sets.where("first is not null").count()
    close = close_sets(sets, texts, percent)
    one_each = sets.join(close, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("id"))
    one_each = stored(one_each, "ngram-close")
    marks = docs.sparkSession.sparkContext.broadcast(marked(one_each))
    # A text may be there twice, if a copy was marked by chance.
    parts = stored(segments(docs, width, marks), "ngram-segments")

    grams = parts.select("set_id", "n", F.explode("grams").alias("gram"))
    # Any order that all texts keep will do, so an estimate is enough for the very common ones.
    counted = F.when(F.col("seen").isNull(), F.count("*").over(Window.partitionBy("key"))).otherwise(F.col("seen") * texts)
    common = spread(grams, one_each.count()).select("set_id", "n", "gram", counted.alias("texts")).where("texts > 1")
    by_rarity = F.sort_array(F.collect_set(F.struct("texts", "gram")))
    first = F.expr(f"n - (n * {percent} + 99) div 100 + 1")
    ranked = (
        common.groupBy("set_id", "n")
        .agg(by_rarity.alias("ranked"))
        .select("set_id", "n", (F.col("n") - F.size("ranked")).alias("alone"), F.posexplode("ranked"))
        .select("set_id", "n", (F.col("alone") + F.col("pos")).alias("place"), "col.gram")
        .where(F.col("place") < first)
    )
    rare = stored(ranked, "ngram-prefixes")

    centre = rare.groupBy("gram").agg(F.min(F.struct((F.col("place") / F.col("n")).alias("edits"), "set_id", "n", "place")).alias("c"))
    centre = centre.select("gram", "c.set_id", "c.n", "c.place")
    pair = [F.least("x.set_id", "y.set_id").alias("src"), F.greatest("x.set_id", "y.set_id").alias("dst")]
    spokes = rare.alias("x").join(centre.alias("y"), "gram").where("x.set_id <> y.set_id").where(_may_link(percent, "x", "y"))
    links = stored(linked_pairs(spokes.select(*pair), parts, percent), "ngram-links")

    groups = _groups(links)
    labelled = rare.join(groups, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    split = labelled.groupBy("gram").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a <> b")
    labelled = stored(labelled.join(split, "gram", "left_semi"), "ngram-open")
    across = labelled.alias("x").join(labelled.alias("y"), "gram").where("x.label < y.label").where(_may_link(percent, "x", "y"))
    more = stored(linked_pairs(across.select(*pair), parts, percent), "ngram-more-links")
    return links.unionByName(more)


def _groups(links: DataFrame) -> DataFrame:
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return connected_components(nodes, links).select(F.col("node").alias("set_id"), F.col("component").alias("label"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs(doc_id, text)`` whose sets of ``width``-word n-grams
    have a Jaccard similarity of at least ``percent`` / 100, directly or over others.

    One row per input row: ``doc_id``, ``n_shingles`` (size of its set), ``set_id``
    (equal for equal sets) and ``component_id``, the smallest ``doc_id`` of the group.
    A text shorter than ``width`` words is one n-gram. Null, empty and blank texts have
    no set and are each alone. Null ids sort last. Other columns are ignored."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(text_sets(docs, width, percent), "ngram-sets")
    groups = _groups(_linked_sets(docs, sets, width, percent))
    labelled = sets.drop("first").join(groups, "set_id", "left")
    labelled = stored(labelled.withColumn("label", F.coalesce("label", "set_id")), "ngram-groups")
    smallest = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    named = labelled.join(smallest, "label", "left")
    return named.select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"), "set_id")


@keeps_columns
def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest
    ``doc_id`` (then the smallest set id). Rows without words are kept."""

    def tagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            ids = [xxh3_64_intdigest(g.tobytes()) - (1 << 63) if len(g) else None for g in (shingles(t, width) for t in as_bytes(batch["text"]))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.int64())], [*batch.schema.names, SET])

    groups = near_duplicate_groups(docs, width, percent)
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "set_id")).alias("best")
    kept = groups.where("set_id is not null").groupBy("component_id").agg(best).select("best.doc_id", "best.set_id")
    rows = docs.mapInArrow(tagged, StructType([*docs.schema.fields, StructField(SET, LongType())]))
    same = rows["doc_id"].eqNullSafe(kept["doc_id"]) & (rows[SET] == kept["set_id"])
    chosen = rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", SET])
    return chosen.unionByName(rows.where(F.col(SET).isNull())).drop(SET)


SET = "__ngram_set"


def run_ngram_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs, width=3, percent=90).select("doc_id", "n_shingles", "component_id")
