"""Benchmark passages in training texts, exact or edited.

Long items are cut into parts of ten to nineteen words; where an item is found, one of
its parts has no more than its share of the edits. A random walk (CGK) embeds the window
at every word of a text, and every part, so that few edits leave most places of the
embedding equal. Windows that agree with a part in all places of one of many samples go
on. The edits of the part, then those of the whole item, are counted exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import keeps_columns

#: Words of items sent to the executors at once; larger benchmarks take several passes over the texts.
BLOCK_WORDS = 400_000
#: Items with fewer words are found only as they are written, but for case and white space.
MIN_WORDS = 5
#: Items of twice as many words or more are searched by parts of at least this size.
PART_WORDS = 10
#: Random walks, and for each the samples that small and full parts are found by.
WALKS, SAMPLES = 6, 5
#: Places in a sample, and the rounds of the walk that they are drawn from, by whether a part is full.
PLACES, ROUNDS = {False: 2, True: 3}, {False: 4, True: 7}
#: Characters of text searched together, words embedded together, and windows compared together.
GROUP_CHARS, STRETCH, WINDOWS = 1 << 20, 1 << 16, 4096

#: Odd factors that mix the words of a sample into one hash.
ODD = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)

MARKS = bytes.maketrans(rb"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~""", b" " * 32)
#: Characters of scripts that put no spaces between words (Thai, Lao, Burmese, Khmer, Chinese, Japanese), and their marks.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
WIDE_MARKS = re.compile("[\u3000-\u3004\u3008-\u3020\u3030\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def normal_words(text: str) -> list[bytes]:
    """Lower-case words; punctuation of ASCII and East Asian scripts counts as white space.

    In scripts without spaces each character is a word."""
    text = text.lower()
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", WIDE_MARKS.sub(" ", text))
    return text.encode().translate(MARKS).split()


def as_written(text: str) -> re.Pattern:
    """Finds ``text`` in lower-case texts, without the marks around it and whatever its white space."""
    text = re.sub(r"^[\W_]+|[\W_]+$", "", text.lower())
    edge = lambda char, pattern: "" if UNSPACED.match(char) else pattern
    inner = r"\s+".join(map(re.escape, text.split()))
    return re.compile(edge(text[:1], r"(?<![^\W_])") + inner + edge(text[-1:], r"(?![^\W_])"))


def fewest_edits(items: np.ndarray, sizes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each row the edits between its item, of so many words, and the nearest part of its text."""
    at = np.arange(texts.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(texts), len(at)), np.int32)
    fewest = np.zeros(len(texts), np.int64)
    for k in range(1, items.shape[1] + 1):
        step = np.minimum(row[:, 1:] + 1, row[:, :-1] + (texts != items[:, k - 1 : k]))
        row[:, 0], row[:, 1:] = k, step
        row = np.minimum.accumulate(row - at, axis=1) + at
        fewest[sizes == k] = row[sizes == k].min(axis=1)
    return fewest


def walks(ids: np.ndarray, words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The random walks from every place of ``ids``: for each the words that its rounds start at.

    At each step a walk moves on or stays, by a coin that depends on the step and the
    word, so that walks meet again after an edit. Coins repeat every two steps, one
    round, so one array of jumps leads every walk through all its rounds."""
    rng = np.random.default_rng(9)
    here, at = np.arange(len(ids)), ids.astype(np.intp)
    for walk in range(WALKS):
        coins = rng.integers(1, 4, words + 1, dtype=np.int8).take(at)  # two coins, not both "stay"
        first = np.minimum(here + (coins & 1), len(ids) - 1)
        jump = np.minimum(first + (coins >> 1).take(first), len(ids) - 1)
        read = [ids]
        while len(read) < max(ROUNDS.values()):
            read.append(read[-1].take(jump))
        yield walk, read


def samples(ids: np.ndarray, words: int, full: bool) -> Iterator[tuple[tuple, np.ndarray, list[np.ndarray]]]:
    """Each sample of each walk: its name, a hash of the words at its places for every window, and these words."""
    rng = np.random.default_rng(5)
    for walk, read in walks(ids, words):
        choices = list(combinations(range(ROUNDS[full]), PLACES[full]))
        for k in rng.permutation(len(choices))[:SAMPLES]:
            seen = [read[place] for place in choices[k]]
            yield (walk, int(k)), sum(x * odd for x, odd in zip(seen, ODD)), seen


@dataclass
class Items:
    """Benchmark items, prepared for a search with at most ``100 - percent`` of 100 words edited."""

    names: list
    words: list[list[bytes]]
    short: dict[int, str]
    percent: int
    vocabulary: dict = field(init=False)

    def __post_init__(self):
        self.vocabulary = {w: k for k, w in enumerate(dict.fromkeys(w for ws in self.words for w in ws), 1)}
        self.ids = [np.array([self.vocabulary[w] for w in ws], np.uint32) for ws in self.words]
        self.size = np.array([len(x) for x in self.ids])
        self.edits = self.size * (100 - self.percent) // 100
        self.patterns = {k: as_written(text) for k, text in self.short.items()}
        self.runs: dict[int, dict[tuple, list[int]]] = {}
        for i in self.short:
            self.runs.setdefault(len(self.ids[i]), {}).setdefault(tuple(self.ids[i].tolist()), []).append(i)
        cuts = [(i, np.linspace(0, n, max(1, n // PART_WORDS) + 1).astype(int)) for i, n in enumerate(self.size) if i not in self.short]
        parts = [(i, a, b - a) for i, cut in cuts for a, b in zip(cut, cut[1:])]
        self.item, self.at, self.length = np.array(parts, np.int64).reshape(-1, 3).T
        self.parts = np.zeros((len(parts), max(self.length, default=0)), np.uint32)
        for k, (i, a, n) in enumerate(parts):
            self.parts[k, :n] = self.ids[i][a : a + n]
        self.tables = {full: self._tables(np.flatnonzero((self.length >= PART_WORDS) == full), full) for full in (False, True)}

    def _tables(self, chosen: np.ndarray, full: bool) -> dict[tuple, tuple]:
        """For each sample the hashes of the chosen parts in order, their parts, and a table of the hashes' first bits."""
        if not len(chosen):
            return {}
        room = self.parts.shape[1] + 2 * max(ROUNDS.values())  # no walk reaches the next part
        spread = np.zeros((len(chosen), room), np.uint32)
        spread[:, : self.parts.shape[1]] = self.parts[chosen]
        starts, shift = np.arange(len(chosen)) * room, np.uint32(32 - min(26, 8 + len(chosen).bit_length()))
        tables = {}
        for name, hashes, seen in samples(spread.ravel(), len(self.vocabulary), full):
            inside = np.all([words[starts] > 0 for words in seen], axis=0)
            hashes, part = hashes[starts[inside]], chosen[inside]
            order = np.argsort(hashes, kind="stable")
            known = np.zeros(1 << (32 - int(shift)), bool)
            known[hashes >> shift] = True
            tables[name] = hashes[order], part[order], known, shift
        return tables

    def windows(self, ids: np.ndarray, begin: int) -> tuple[np.ndarray, np.ndarray]:
        """Parts, and where in a stretch of ``ids`` a window holds them with no more than their share of edits.

        Only windows that agree with a part in all places of a sample are compared."""
        found = [np.empty(0, np.int64)]
        beyond = 2 * max(ROUNDS.values())  # words that the walks from a stretch read after it
        for full, tables in self.tables.items():
            for name, hashes, _ in samples(ids[begin : begin + STRETCH + beyond], len(self.vocabulary), full) if tables else ():
                known, part, maybe, shift = tables[name]
                hashes = hashes[:STRETCH]
                here = np.flatnonzero(maybe.take(hashes >> shift))
                low, high = np.searchsorted(known, hashes[here]), np.searchsorted(known, hashes[here], "right")
                count = high - low
                which = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                found.append(part[which] * STRETCH + np.repeat(here, count))
        part, start = np.divmod(np.unique(np.concatenate(found)), STRETCH)
        start += begin
        near = [self._near(ids, part[k : k + WINDOWS], start[k : k + WINDOWS]) for k in range(0, len(part), WINDOWS)]
        near = np.concatenate([np.empty(0, bool), *near])
        return part[near], start[near]

    def search(self, texts: list[str | None]) -> list[dict[int, int]]:
        """For each text the items found in it, with the edits of the best match."""
        found: list[dict[int, int]] = [{} for _ in texts]
        words, first = [], [0]
        for text in texts:
            words += normal_words(text or "")
            words.append(b"")  # unknown: equal to no word of an item
            first.append(len(words))
        if not texts:
            return found
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint32, len(words))
        first = np.array(first)
        self._search_short(texts, ids, first, found)
        stretches = [self.windows(ids, begin) for begin in range(0, len(ids), STRETCH)]
        part, start = (np.concatenate(column) for column in zip(*stretches))
        owner, item = np.searchsorted(first, start, "right") - 1, self.item[part]
        begin = np.maximum(start - self.at[part] - self.edits[item], first[owner])
        end = np.minimum(start - self.at[part] + self.size[item] + self.edits[item], first[owner + 1])
        # Windows of a text and item that overlap are compared as one.
        last: dict[tuple[int, int], int] = {}
        spans: list[list[int]] = []
        for k in np.argsort(begin, kind="stable").tolist():
            key = int(owner[k]), int(item[k])
            if key in last and begin[k] <= spans[last[key]][3]:
                spans[last[key]][3] = max(spans[last[key]][3], int(end[k]))
            else:
                last[key] = len(spans)
                spans.append([*key, int(begin[k]), int(end[k])])
        for k, i, a, b in spans:
            if found[k].get(i) != 0:
                edits = int(fewest_edits(self.ids[i][None], self.size[i : i + 1], ids[None, a:b])[0])
                if edits <= min(self.edits[i], found[k].get(i, edits)):
                    found[k][i] = edits
        return found

    def _search_short(self, texts, ids, first, found) -> None:
        """Items of few words, as they are written."""
        maybe = set()
        for q, items in self.runs.items():
            starts = np.flatnonzero(np.isin(ids[: len(ids) - q + 1], [run[0] for run in items]))
            for at in starts.tolist():
                for i in items.get(tuple(ids[at : at + q].tolist()), ()):
                    maybe.add((int(np.searchsorted(first, at, "right")) - 1, i))
        for k, i in maybe:
            if self.patterns[i].search(texts[k].lower()):
                found[k][i] = 0

    def _near(self, ids: np.ndarray, part: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Whether each window holds its part with no more than the part's share of edits."""
        most = self.length[part] * (100 - self.percent) // 100
        slack = int(most.max())
        at = start[:, None] + np.arange(-slack, self.parts.shape[1] + slack)
        texts = np.where((at >= 0) & (at < len(ids)), ids[np.clip(at, 0, len(ids) - 1)], 0)
        return fewest_edits(self.parts[part], self.length[part], texts) <= most


def groups_of_texts(texts: pa.Array) -> Iterator[list[str | None]]:
    """``texts`` in order, in lists of about ``GROUP_CHARS`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py())
        size += len(group[-1] or "")
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    yield group


def item_blocks(benchmark: DataFrame, percent: int) -> Iterator[Items]:
    """The items of ``benchmark(item_id, text)``, about ``BLOCK_WORDS`` words at a time."""
    names, words, short, size = [], [], {}, 0
    for row in benchmark.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        ws = normal_words(row["text"])
        if ws:
            if len(ws) < MIN_WORDS:
                short[len(names)] = row["text"]
            names.append(row["item_id"])
            words.append(ws)
            size += len(ws)
        if size >= BLOCK_WORDS:
            yield Items(names, words, short, percent)
            names, words, short, size = [], [], {}, 0
    if names:
        yield Items(names, words, short, percent)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """Items of ``benchmark(item_id, text)`` that occur in ``docs(doc_id, text)`` with at least
    ``percent`` of 100 words unedited: ``doc_id, item_id, edits``.

    One row per input row and item. Null and empty texts hold nothing; items under
    ``MIN_WORDS`` words are found only unedited, and those without a word never."""
    schema = "doc_id long, item_id long, edits int"
    result = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark, percent):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names = shared.value.names
            for batch in batches:
                found = [f for group in groups_of_texts(batch["text"]) for f in shared.value.search(group)]
                hits = [(k, names[i], e) for k, f in enumerate(found) for i, e in f.items()]
                rows, items, edits = zip(*hits) if hits else ((), (), ())
                columns = [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()), pa.array(edits, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits"])

        result = result.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema))
    return result


@keeps_columns
def drop_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; see ``benchmark_leaks``."""
    for items in item_blocks(benchmark, percent):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [f for group in groups_of_texts(batch["text"]) for f in shared.value.search(group)]
                yield batch.filter(pa.array([not f for f in found], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return benchmark_leaks(read("documents"), read("benchmark"))
