"""Corpus operators on small tables made up for the tests, against plain brute-force versions."""

from __future__ import annotations

import os
import random
import re
import time
import zlib

import numpy as np
import pytest

from ledgerline.llm import benchmark_leaks, chunk_dedup, license_scan, main_text, ngram_join, packing, quality_rules, token_counts
from ledgerline.llm import token_shards
from ledgerline.llm.token_encoder import Encoder
from ledgerline.session import fresh_location

BYTES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, row string, n_chars int"


def prose(seed: int, n: int) -> str:
    """Invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ta", "ri", "mo", "né", "sul"]) for _ in range(rng.randint(1, 5))) for _ in range(n))


TEXTS = [
    None, "", "  \n", "one", "one", prose(1, 200), prose(1, 200), prose(1, 199) + " last", prose(2, 30), "x" * 30_000,
    prose(3, 9000), "again and again " * 60, "a  b \n\n c<|endoftext|>d\x1c ", "Released under the MIT License.\n" + prose(4, 80),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "kept", 7) for k, t in enumerate(TEXTS)] + [(5, TEXTS[5], "kept", 7), (None, prose(5, 60), None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_pieces_encode_like_whole_texts(path):
    rng, enc = random.Random(7), Encoder(path)
    parts = ["a", "B", "é", " ", " ", "  ", "\n", ".", "!!", "'s", "1", "<|endoftext|>", "漢", "́", "\xa0", "\x1c", "\t", "***", "İ", "Σ"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 12)))
        assert enc.encode(text) == enc.whole(text), repr(text)


def test_token_counts(docs, none):
    enc = Encoder(BYTES)
    got = token_counts.with_token_counts(docs, BYTES).collect()
    assert [r["n_tokens"] for r in got] == [len(enc.whole(r["text"] or "")) // 4 for r in got]
    assert token_counts.with_token_counts(none, BYTES).count() == 0


def test_elias_fano_selects_every_bound():
    for values in ([0], [3, 3, 9], list(np.cumsum(np.random.default_rng(1).integers(0, 500, 1000)))):
        code = token_shards.Bounds.of(np.array(values))
        assert [code.select(i) for i in range(len(values))] == values


def test_shards_give_back_all_ids(spark, docs, none):
    out, enc = fresh_location(spark, "shards"), Encoder(WORDS)
    token_shards.write_token_shards(docs, WORDS, end_id=1, out=out)
    got = token_shards.read_token_shards(spark, out).orderBy("start").collect()
    rows = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    assert [r["doc_id"] for r in got] == [r["doc_id"] for r in rows]
    assert [bytes(r["ids"]) for r in got] == [enc.whole(r["text"] or "") + b"\1\0\0\0" for r in rows]
    out = fresh_location(spark, "shards")
    token_shards.write_token_shards(none, WORDS, end_id=1, out=out)
    assert token_shards.read_token_shards(spark, out).count() == 0


def test_packing_fills_sequences_with_whole_documents(docs, none):
    enc = Encoder(BYTES)
    rows = packing.pack_documents(docs, BYTES, max_tokens=256, max_docs=5).collect()
    sequences: dict = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        assert len(parts) <= 5 and sum(n for _, n in parts) <= 256
        assert [a for a, _ in sorted(parts)] == list(np.cumsum([0] + [n for _, n in sorted(parts)])[:-1])
    ids = {k: enc.whole(t or "") + b"\0\0\0\0" for k, t in enumerate(TEXTS)}
    for r in rows:
        if r["doc_id"] is not None:
            part = ids[r["doc_id"]][4 * r["start"] : 4 * (r["start"] + r["length"])]
            assert zlib.crc32(part) == r["ids_crc32"]
    assert packing.pack_documents(none, BYTES).count() == 0


def test_quality_counts(docs, none):
    for r in quality_rules.quality_report(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, x in enumerate(runs) if runs.count(x) > 1 for j in range(3)} if len(runs) < 2000 else set()
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert len(runs) >= 2000 or r["n_repeat_words"] == len(repeated)
        assert not (r["base_failed"] and r["kept"])
    kept = quality_rules.quality_filter(docs)
    assert kept.columns == docs.columns and {10, 13} <= {r["doc_id"] for r in kept.collect()}
    assert quality_rules.quality_filter(none).count() == quality_rules.quality_report(none).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    rng, rows = random.Random(3), []
    for k in range(120):  # copies of a few texts with up to a tenth of the words changed
        words = prose(k % 9, 90).split()
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(90)] = f"new{rng.random()}"
        rows.append((k, " ".join(words)))
    rows += [(200, None), (201, " "), (202, "Two words"), (203, "two WORDS")]
    sets = {k: {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if (w := (t or "").lower().split()) else set() for k, t in rows}
    group = {k: k for k in sets}
    for _ in range(20):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = ngram_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == group
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in got)


def test_one_row_of_each_group_stays(docs, none):
    kept = ngram_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted((r["doc_id"] for r in kept.collect()), key=str)
    assert ids == sorted([None, 0, 1, 2, 3, 5, 8, 9, 10, 11, 12, 13], key=str)
    assert ngram_join.drop_near_duplicates(none).count() == 0


def test_shared_passage_stays_once(spark, docs, none):
    passage = prose(77, 60)
    rows = [(1, f"{prose(20, 90)} {passage} {prose(21, 90)}"), (2, f"{prose(22, 50)} {passage} {prose(23, 40)}"), (3, prose(24, 200))]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = chunk_dedup.repeated_passages(texts).collect()
    assert found and all({r["doc_id"], r["source_doc_id"]} == {1, 2} for r in found)
    for r in found:
        assert dict(rows)[r["doc_id"]].encode()[r["start"] : r["end"]].decode().strip() in passage
    left = {r["doc_id"]: r["text"] for r in chunk_dedup.drop_repeated_passages(texts).collect()}
    assert left[3] == rows[2][1] and sum(len(left[k]) < len(t) for k, t in rows) == 1
    assert chunk_dedup.drop_repeated_passages(docs).columns == docs.columns
    assert chunk_dedup.repeated_passages(none).count() == chunk_dedup.drop_repeated_passages(none).count() == 0


def test_edited_benchmark_items_are_found(spark, docs, none):
    items = [(k, prose(50 + k, 40)) for k in range(30)] + [(90, None), (91, "short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    edited = [w if k % 9 else "changed" for k, w in enumerate(items[4][1].upper().split())]
    rows = [(1, prose(8, 100) + " " + items[3][1] + "! " + prose(9, 10)), (2, " ".join(edited)), (3, prose(6, 300)), (4, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = benchmark_leaks.benchmark_leaks(texts, benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found} == {(1, 3, 0), (2, 4, 5)}
    assert {r["doc_id"] for r in benchmark_leaks.drop_benchmark_leaks(texts, benchmark).collect()} == {3, 4}
    assert benchmark_leaks.drop_benchmark_leaks(docs, benchmark.limit(0)).count() == docs.count()
    assert benchmark_leaks.benchmark_leaks(none, benchmark).count() == 0


def test_license_notices(docs, none):
    found = license_scan.license_scan(docs).collect()
    assert [(r["doc_id"], r["license"], r["dice"]) for r in found] == [(13, "MIT", 1.0)]
    assert license_scan.license_scan(none).count() == 0


def test_license_notices_inside_lines_and_across_them(spark):
    texts = [
        "Copyright (c) 2024 Jane Doe. Released under the MIT License.",
        "Some text\nreleased under\nthe MIT\nLicense. More text follows here\nand here.",
        "/*\n * A module.\n * Licensed under the Apache\n * License, Version 2.0.\n * Written in 2024.\n */",
        "Released under the MIT License. Released under the MIT License.",
        "The license is under the table.",
    ]  # names and notices are made up for the test
    found = license_scan.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {(r["doc_id"], r["license"], r["n_notices"]) for r in found}
    assert got == {(0, "MIT", 1), (1, "MIT", 1), (2, "Apache-2.0", 1), (3, "MIT", 2)}
    assert {r["notice"] for r in found if r["doc_id"] == 0} == {"Released under the MIT License."}


def test_licenses_are_told_apart(spark):
    cc = "This work is licensed under a Creative Commons {} License."
    bsd = [text for name, text in license_scan.NOTICES if name == "BSD"]
    texts = {
        "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.\n2. Usage",
        "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
        "LGPL-2.1": "It is licensed under the GNU Lesser General Public License, version 2.1.",
        "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
        "CC-BY-4.0": cc.format("Attribution 4.0 International"), "CC-BY-SA-4.0": cc.format("Attribution-ShareAlike 4.0 International"),
        "CC-BY-NC-ND-3.0": cc.format("Attribution-NonCommercial-NoDerivs 3.0 Unported"), "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.", "BSD": bsd[0], "BSD-2-Clause": bsd[1], "BSD-3-Clause": bsd[2],
    }
    found = license_scan.license_scan(spark.createDataFrame([(k, t) for k, t in enumerate(texts.values())], "doc_id long, text string"))
    assert [r["license"] for r in found.orderBy("doc_id").collect()] == list(texts)


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(5)
    for _ in range(60):
        n = rng.randint(1, 7)
        costs = [(rng.random(), rng.random()) for _ in range(n)]
        edges = [(k, j, rng.random() / 2) for k in range(n) for j in range(k) if rng.random() < 0.5]
        price = lambda kept: sum(c[k] for c, k in zip(costs, kept)) + sum(w for a, b, w in edges if kept[a] != kept[b])
        best = min(price([bool(m >> k & 1) for k in range(n)]) for m in range(1 << n))
        assert price(main_text.minimum_cut(costs, edges)) == pytest.approx(best)


def test_main_text_of_a_page(spark):
    html = (
        "<title>T</title><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies. Accept.</div><article><h1>Head&amp;line</h1>"
        "<p>One\n  two.<p>Three.</article><div id=comments><p>I agree. Well said.</p></div><script>var t='</p>';</script><footer>&copy; me</footer>"
    )
    pages = spark.createDataFrame([(1, html), (2, None), (3, "")], "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in main_text.with_main_text(pages).collect()}
    assert got == {1: "Head&line\nOne two.\nThree.", 2: "", 3: ""}


@pytest.mark.parametrize(
    "page, text",
    [
        ("<div class='content with-sidebar'><h1>Tides</h1><p>{0}</p><div class=sidebar>Popular now</div></div>", "Tides\n{0}"),
        ("<form action=/><nav>Home</nav><h1>Tides</h1><p>{0}</p></form>", "Tides\n{0}"),
        ("<article><header class='entry-header'><h1>Tides</h1></header><p>{0}</p></article>", "Tides\n{0}"),
        ("<article><p>{0}</p><section id='related-work'><h2>Related work</h2><p>{0}</p></section></article>", "{0}\nRelated work\n{0}"),
        ("<p>{0}</p><section id='related-work'><h2>Related work</h2><p>{0}</p></section>", "{0}\nRelated work\n{0}"),
        ("<div class='search'><main><h1>Tides</h1><p>{0}</p></main></div><div class='search'>Find</div>", "Tides\n{0}"),
        ("<main><p>{0}</p><div id=comments><article class=comment-body>I agree. Well said.</article></div></main>", "{0}"),
        ("<article><p title='a > b'>{0}</p><p title=\"it's > c\">Twice.</p></article>", "{0}\nTwice."),
        ("<script>var s = '<!--';</script><article><p>{0}</p></article>", "{0}"),
        ("<article><p>{0}</p><form>Join us. Get news. It is free.<input></form><p>{0}</p></article>", "{0}\n{0}"),
        ("<article><p>{0}</p><div class='promo'>Buy now. Save more. Only today.</div><p>{0}</p></article>", "{0}\n{0}"),
    ],
)
def test_names_of_elements_do_not_lose_content(page, text):
    prose = "The sea rises twice a day. It falls as often. The moon is the cause of both, and the sun has a smaller part in it."
    assert main_text.main_text(page.format(prose)) == text.format(prose)


def test_a_long_page_takes_seconds():
    prose = "The sea rises twice a day. It falls as often."
    row = f"<div class=entry><h2>Tides</h2><p>{prose}</p><ul><li><a href=/>More</a></li></ul></div>"
    page = f"<main>{row * 15_000}</main>"
    began = time.process_time()
    assert main_text.main_text(page).count(prose) == 15_000
    assert len(page) > 1_500_000 and time.process_time() - began < 20


def test_short_notices_and_identifiers(spark):
    texts = {
        "Distributed under the Apache License 2.0": "Apache-2.0", "SPDX-License-Identifier: MIT": "MIT",
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0", "SPDX-License-Identifier: LGPL-2.1-only": "LGPL-2.1",
        "SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause", "SPDX-License-Identifier: CC-BY-SA-4.0": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Zero 1.0 Universal License.": "CC0-1.0", "Creative Commons Zero 1.0 Universal": "CC0-1.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0": "EPL-1.0",
        "SPDX-License-Identifier: Zlib": None, "They flew under the Apache helicopters.": None, "It is licensed under the Foo License, version 2.": None,
    }
    found = license_scan.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {list(texts)[r["doc_id"]]: r["license"] for r in found}
    assert got == {t: name for t, name in texts.items() if name}
