"""Recruiting rules on small records built here (made up for the test)."""

import datetime as dt

from ledgerline.plans import recruiting


def test_state_durations_cross_month_boundaries_and_gaps(spark):
    logs = spark.createDataFrame(
        [
            ("7", "OPEN", "2024-01-30T10:00:00+03:00", None, dt.datetime(2024, 5, 1)),
            ("7.0", "HOLD", "2024-01-31T10:00:00+03:00", None, dt.datetime(2024, 5, 1)),
            ("7", "OPEN", "2024-04-02T04:00:00+03:00", None, dt.datetime(2024, 5, 1)),
            ("7", "OPEN", "2024-04-02T04:00:00+03:00", "again", dt.datetime(2024, 5, 2)),
            ("7", "CLOSED", "2024-04-02T04:00:00+03:00", "Filled", dt.datetime(2024, 5, 2)),
            ("x7", "OPEN", "2024-01-01T00:00:00+03:00", None, dt.datetime(2024, 5, 1)),
            ("8", "OPEN", "not a time", None, dt.datetime(2024, 5, 1)),
        ],
        "vacancy_id string, state string, changed_at string, account_vacancy_close_reason string, fetched_at timestamp_ntz",
    )
    got = [(r["state"], r["entered_at"], r["left_at"], r["hours_in_state"]) for r in
           recruiting.state_durations(logs).orderBy("entered_at", "state").collect()]
    assert got == [
        ("OPEN", dt.datetime(2024, 1, 30, 10), dt.datetime(2024, 1, 31, 10), 24.0),
        ("HOLD", dt.datetime(2024, 1, 31, 10), dt.datetime(2024, 4, 2, 4), 1482.0),
        ("CLOSED", dt.datetime(2024, 4, 2, 4), dt.datetime(2024, 4, 2, 4), 0.0),
        ("OPEN", dt.datetime(2024, 4, 2, 4), None, None),
    ]


def test_id_rule_drops_and_keeps_integer_part(spark):
    rows = spark.createDataFrame(
        [(" 12.0 ", 1), ("12.7", 2), ("x12", 3), ("", 4), (None, 5), ("7", 6)], "vacancy_id string, n int"
    )
    kept, dropped = recruiting.apply_id_rule(rows, ["vacancy_id"])
    assert sorted((r["vacancy_id"], r["n"]) for r in kept.collect()) == [(7, 6), (12, 1), (12, 2)]
    assert sorted(r["n"] for r in dropped.collect()) == [3, 4, 5]


def test_time_rule_keeps_text_when_any_value_fails(spark):
    good = spark.createDataFrame([("2024-01-01T10:00:00+03:00",), (None,)], "created string")
    bad = spark.createDataFrame([("2024-01-01T10:00:00+03:00",), ("soon",)], "created string")
    assert recruiting.parse_time_columns(good).schema["created"].dataType.typeName() == "timestamp_ntz"
    assert recruiting.parse_time_columns(bad).schema["created"].dataType.typeName() == "string"


def test_sync_on_empty_feed_changes_nothing(spark, sf0001):
    import tempfile

    from ledgerline.sources.store import TableStore
    from ledgerline.sources.tables import read_table

    feed = read_table(spark, sf0001, "hr_feed")
    job = recruiting.RecruitingSync(spark, TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")))
    first = {r["table_name"]: r["rows_stored"] for r in job.run(feed).collect()}
    after_empty = {r["table_name"]: r["rows_stored"] for r in job.run(feed.limit(0)).collect()}
    assert first == after_empty
