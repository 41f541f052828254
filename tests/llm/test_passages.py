"""Common lines side by side are no shared passage; texts are made up for the test."""

from __future__ import annotations

import numpy as np

from ledgerline.llm import chunk_dedup
from tests.llm.test_texts import prose


def test_common_lines_from_different_texts_stay(spark, monkeypatch):
    by_line = lambda text: np.unique([0, *(np.flatnonzero(text == 10) + 1), len(text)])
    monkeypatch.setattr(chunk_dedup, "boundaries", by_line)
    line = lambda k: prose(k, 40)[:60].strip() + "\n"
    rows = []
    for k in range(0, 200, 10):  # two lines that two other texts have, one each
        rows += [(k, line(k) + line(k + 1)), (k + 1, line(k) + line(k + 2)), (k + 2, line(k + 3) + line(k + 1))]
    rows += [(900, line(900) + line(901) + line(902)), (901, line(903) + line(900) + line(901))]
    found = chunk_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [{r["doc_id"], r["source_doc_id"]} for r in found] == [{900, 901}]
