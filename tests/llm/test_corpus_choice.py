"""Exact copies, filter audit and resampling on small tables made up for the tests, against brute-force versions."""

from __future__ import annotations

import random
import re
import zlib
from hashlib import sha256
from itertools import permutations
from math import floor, log

import pytest

from ledgerline.llm import exact_copies, filter_audit, target_resampling

SCHEMA = "doc_id long, text string, source string, row string, part string, recipe int, fails int, score string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ta", "Ri", "mo", "né", "7", "漢"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


TEXTS = [
    None, "", " \n", "one", "one", "one ", prose(1, 60), prose(1, 60), prose(2, 9000), prose(2, 9000), prose(2, 9000) + ".",
    "x" * 200_000, "x" * 200_000, "x" * 199_999, "ab" * 60_000, "again and again " * 60, "LOUD TEXT " * 40, "a#b " * 70,
    *[prose(k, 55) for k in range(3, 40)], *["the same copy of a text " + prose(50, 30)] * 25,
]
SOURCES = ["web", None, "", "books"]


@pytest.fixture(scope="module")
def rows():
    rows = [(k, t, SOURCES[k % 4]) for k, t in enumerate(TEXTS)]
    return [*rows, rows[6], (None, TEXTS[6], "web"), (None, "no id", "web")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "r", "p", 1, 2, "s") for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_chunks_join_to_the_text_and_resist_insertions():
    text = prose(5, 40_000).encode()
    chunks = exact_copies.cut(text)
    assert b"".join(chunks) == text and len(chunks) > 20
    assert all(exact_copies.SHORTEST <= len(c) <= exact_copies.LONGEST for c in chunks[:-1])
    moved = exact_copies.cut(text[:5000] + b" a few more words " + text[5000:])
    assert len(set(chunks) - set(moved)) < len(chunks) / 4


@pytest.mark.parametrize("id_bytes", [16, 2])
def test_exact_copies(docs, none, rows, id_bytes):
    """Two-byte identifiers clash now and then, and are given anew until none does."""
    groups: dict = {}
    for doc_id, text, _ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        kept = [True] + [False] * (len(ids) - 1)
        ordered = sorted(ids, key=lambda i: (i == keep, i or -1), reverse=True)
        want += [(i, keep, len(ids), k, sha256(text.encode()).hexdigest()) for i, k in zip(ordered, kept)]
    got = [tuple(r) for r in exact_copies.exact_copies(docs, id_bytes).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert exact_copies.exact_copies(none).count() == 0


def test_clashing_identifiers_get_another_key(spark):
    docs = spark.createDataFrame([(k, str(k)) for k in range(20)], "doc_id long, text string")
    key = exact_copies.verified_key(docs, 1)
    assert len({exact_copies.identifier(str(k).encode(), key, 1) for k in range(20)}) == 20


def failed(rows: list) -> list[str]:
    """The filters that each row fails, by the plain rules."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = [i for i, t, _ in rows if (t or "") == text and i is not None and (doc_id is None or i < doc_id)]
        rules = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": bool(smaller),
        }
        out.append("".join(k for k, v in rules.items() if v))
    return out


def test_filter_audit(spark, docs, none, rows):
    marks = {k: (k % 2, k % 3 % 2) for k in range(0, len(TEXTS), 2)} | {7: (1, 1)}
    labels = spark.createDataFrame([(k, *v) for k, v in marks.items()] + [(7, 0, None)], "doc_id long, quality int, toxic int")
    want, fails = {}, failed(rows)
    for part in {"web", "", "books"}:
        mine = [(f, marks.get(r[0], (0, 0))) for r, f in zip(rows, fails) if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[0]]
                left = [m for m in left if name not in m[0]]
                total[name] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in m[0] for m in mine) - len(gone), sum(m[0] == name for m in mine),
                    sum(m[1][0] == 1 for m in gone), sum(m[1][1] == 1 for m in gone),
                ]
        for (p, order, step), values in want.items():
            if p == part:
                values.append(total[order[step - 1]])
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.filter_audit(docs, labels, "source").collect()}
    assert got == want
    assert filter_audit.filter_audit(none, labels, "source").count() == 0


def test_fair_shares_of_other_numbers_of_filters():
    assert filter_audit.fair_shares([0, 7], 1) == [7]
    assert filter_audit.fair_shares([0, 4, 6, 8], 2) == [3, 5]


def test_column_sums_are_crc32():
    features = [b"", b"a", b"b", "né".encode(), b"word", b"more", b"x" * 5000] + [str(k).encode() for k in range(2000)]
    assert target_resampling.crc32s(features).tolist() == [zlib.crc32(f) for f in features]
    assert target_resampling.crc32s([]).tolist() == []


@pytest.mark.parametrize("longest", [1, 2])
def test_target_resampling(spark, docs, none, rows, longest):
    buckets, percent = 500, 30
    target = spark.createDataFrame([(prose(4, 80),), (None,)], "text string")

    def bag(text: str | None) -> tuple[int, list[int]]:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    bags, wanted = [bag(t) for _, t, _ in rows], bag(prose(4, 80))[1]
    corpus = [b for _, buckets_of in bags for b in buckets_of]
    gain = [
        floor(1000 * log((wanted.count(b) + 1) * (len(corpus) + buckets) / ((corpus.count(b) + 1) * (len(wanted) + buckets))))
        for b in range(buckets)
    ]
    want = []
    for (doc_id, _, _), (n, features) in zip(rows, bags):
        weight = sum(gain[b] for b in features) // len(features) if features else 0
        h = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        want.append([doc_id, len(features), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), None, n >= 20])
    enough = sorted((r for r in want if r[5]), key=lambda r: (-r[3], r[0] is None, r[0]))
    for k, r in enumerate(enough[: len(enough) * percent // 100], 1):
        r[4] = k
    got = target_resampling.resample_to_target(docs, target, percent, longest, buckets).collect()
    assert sorted(map(tuple, got), key=repr) == sorted((tuple(r[:5]) for r in want), key=repr)
    assert target_resampling.resample_to_target(none, target).count() == 0
    assert target_resampling.resample_to_target(docs, none).count() == len(rows)
