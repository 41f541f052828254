"""Benchmark items of few words, and of scripts without spaces, on texts made up for the test."""

from __future__ import annotations

import random

import pytest

from ledgerline.llm.benchmark_leaks import Items, benchmark_leaks, normal_words


def plain_edits(item: list[str], text: list[str]) -> int:
    """Edits between ``item`` and the nearest part of ``text``, cell by cell."""
    row = [0] * (len(text) + 1)
    for word in item:
        new = [row[0] + 1]
        for k, other in enumerate(text):
            new.append(min(row[k] + (word != other), row[k + 1] + 1, new[k] + 1))
        row = new
    return min(row)


@pytest.mark.parametrize("size", [5, 9, 10, 19, 20, 40, 100, 300])
def test_items_are_found_with_a_fifth_of_their_words_edited(size):
    rng = random.Random(size)
    words, weights = [f"w{k}" for k in range(3000)], [1 / (k + 5) for k in range(3000)]  # a few words are common
    some = lambda n: rng.choices(words, weights, k=n)
    items = [some(size) for _ in range(100)]
    texts = []
    for item in items:
        edited = list(item)
        for at in sorted(rng.sample(range(size), size // 5), reverse=True):
            edited[at : at + 1] = rng.choice([some(1), some(1), [], [edited[at], *some(1)]])
        texts.append(some(60) + edited + some(60))
    search = Items(list(range(100)), [normal_words(" ".join(item)) for item in items], {}, 80)
    found = search.search([" ".join(text) for text in texts])
    assert sum(k in hits for k, hits in enumerate(found)) >= 95
    for k in range(0, 100, 10):
        for i, edits in found[k].items():
            assert plain_edits(items[i], texts[k]) <= edits <= size // 5


def test_memory_follows_the_words_of_the_items_not_the_longest():
    item = [b"%d" % k for k in range(5000)]
    search = Items([7], [item], {}, 80)
    tables = [column for table in search.tables.values() for columns in table.values() for column in columns]
    assert sum(column.nbytes for column in tables) + search.parts.nbytes < 8 << 20
    text = b" ".join(item[:2000] + [b"new"] * 900 + item[2900:]).decode()
    assert search.search(["before " + text, "nothing", None]) == [{0: 900}, {}, {}]


def test_short_and_unspaced_items_are_found(spark):
    items = ["What is 17 + 5?", "植物の光合作用はどこで行われますか？", "你好吗", "แมวกินปลาทุกวัน", "?!", "Oslo"]
    texts = [
        "Q: what is 17 +\n5? A: 22", "What is 17 - 5?", "問題：植物の光合作用はどこで行われますか。答え", "他说你好吗？", "ทุกคนรู้ว่าแมวกินปลาทุกวันนะ",
        "In Oslo.", "Oslofjord ?!", None, "植物の光合成用はどこで行われますか",
    ]
    frame = lambda rows, name: spark.createDataFrame(list(enumerate(rows)), f"{name} long, text string")
    found = benchmark_leaks(frame(texts, "doc_id"), frame(items, "item_id")).collect()
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found} == {(0, 0, 0), (2, 1, 0), (3, 2, 0), (4, 3, 0), (5, 5, 0), (8, 1, 1)}
