"""Input columns keep their names and values, whatever they are called; rows are made up for the test."""

from __future__ import annotations

from ledgerline.llm.benchmark_leaks import drop_benchmark_leaks
from ledgerline.llm.chunk_dedup import drop_repeated_passages
from ledgerline.llm.ngram_join import drop_near_duplicates


def test_filtered_texts_keep_columns_of_any_name(spark):
    rows = [(1, "one two three four five six", "a", 1), (2, "one two three four five six", "b", 2), (3, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `source-url` string, `a.b c` int")
    benchmark = spark.createDataFrame([(1, "something else that no text holds")], "item_id long, text string")
    for kept, left in (
        (drop_near_duplicates(docs), [rows[0], rows[2]]),
        (drop_repeated_passages(docs), rows),
        (drop_benchmark_leaks(docs, benchmark), rows),
    ):
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect())) == left
