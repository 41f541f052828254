"""Recruiting feed: vacancies, applicants and their change logs from landed
JSON records, cleaned and upserted into four tables.

Records are parsed with declared fields (``from_json``), so a missing field is
null and ids or times stay text until cleaning decides what they read as.
Cleaning applies two rules. Time rule: a column whose name contains 'date',
'created' or 'changed' becomes a local wall-clock timestamp (the written
offset dropped) unless some non-null value fails to parse, in which case the
column stays text. Id rule: ids must read as a decimal number and keep its
integer part; other rows are dropped and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.expressions import col, decimal_id, full_name, local_wall_clock, wall_clock_seconds
from ledgerline.operators.keyed import first_per_key, latest_per_key, upsert
from ledgerline.sources.schemas import (
    HR_APPLICANT_LOG_RECORD,
    HR_APPLICANT_RECORD,
    HR_VACANCY_LOG_RECORD,
    HR_VACANCY_RECORD,
)
from ledgerline.sources.store import TableStore

TIME_KEYWORDS = ("date", "created", "changed")
TABLE_KEYS = {
    "vacancies": ["vacancy_id"],
    "applicants": ["applicant_id"],
    "vacancy_logs": ["vacancy_id", "changed_at"],
    "applicant_logs": ["vacancy_id", "applicant_id", "changed_at"],
}
ID_COLUMNS = {
    "vacancies": ["vacancy_id"],
    "applicants": ["applicant_id"],
    "vacancy_logs": ["vacancy_id"],
    "applicant_logs": ["vacancy_id", "applicant_id"],
}


def records(feed: DataFrame, endpoint: str, schema: T.StructType) -> DataFrame:
    rows = feed.where(col("endpoint") == endpoint)
    return rows.select(F.from_json(col("record"), schema).alias("r"), "fetched_at").select("r.*", "fetched_at")


def vacancies(feed: DataFrame) -> DataFrame:
    r = records(feed, "vacancies", HR_VACANCY_RECORD)
    return r.select(
        col("id").alias("vacancy_id"), "position", col("account_division").alias("division"), "money", "priority",
        "hidden", col("state").alias("current_state"), "created", "agreement_top", "recruiter", "fetched_at",
    )


def applicants(feed: DataFrame) -> DataFrame:
    r = records(feed, "applicants", HR_APPLICANT_RECORD)
    return r.select(
        col("id").alias("applicant_id"),
        full_name(col("first_name"), col("last_name"), col("middle_name")).alias("full_name"),
        col("money").alias("expected_money"),
        "phone",
        "fetched_at",
    )


def _known_ids(df: DataFrame, id_col: str) -> DataFrame:
    return df.select(decimal_id(col(id_col)).alias("__id")).where(col("__id").isNotNull()).distinct()


def vacancy_logs(feed: DataFrame, vacancy_rows: DataFrame) -> DataFrame:
    """State changes of vacancies present in the feed (ids compared as numbers)."""
    r = records(feed, "vacancy_logs", HR_VACANCY_LOG_RECORD).withColumn("__id", decimal_id(col("vac_id")))
    counted = r.join(_known_ids(vacancy_rows, "vacancy_id"), "__id", "left_semi")
    return counted.select(
        col("vac_id").alias("vacancy_id"), "state", col("created").alias("changed_at"),
        "account_vacancy_close_reason", "fetched_at",
    )


def applicant_logs(feed: DataFrame, applicant_rows: DataFrame) -> DataFrame:
    """Status changes of applicants present in the feed (ids compared as numbers)."""
    r = records(feed, "applicant_logs", HR_APPLICANT_LOG_RECORD).withColumn("__id", decimal_id(col("applicant_id")))
    counted = r.join(_known_ids(applicant_rows, "applicant_id"), "__id", "left_semi")
    return counted.select(
        col("vacancy").alias("vacancy_id"), "applicant_id", col("created").alias("changed_at"), "type", "status",
        "fetched_at",
    )


def time_columns(df: DataFrame, keywords=TIME_KEYWORDS) -> list[str]:
    """Text columns whose name contains a keyword (case-sensitive)."""
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and any(k in f.name for k in keywords)
    ]


def parse_time_columns(df: DataFrame, keywords=TIME_KEYWORDS) -> DataFrame:
    """Parse each time column unless one of its non-null values fails; one
    aggregate pass counts the failures of all candidate columns."""
    cands = time_columns(df, keywords)
    if not cands:
        return df
    fails = df.agg(
        *[F.count_if(col(c).isNotNull() & local_wall_clock(col(c)).isNull()).alias(c) for c in cands]
    ).collect()[0]
    clean = [c for c in cands if fails[c] == 0]
    return df.select(*[local_wall_clock(col(c)).alias(c) if c in clean else col(c) for c in df.columns])


def apply_id_rule(df: DataFrame, id_cols) -> tuple[DataFrame, DataFrame]:
    """(kept, dropped): ids replaced by their integer part, and the rows (as
    landed) with an id that does not read as a number."""
    readable = F.lit(True)
    for c in id_cols:
        readable = readable & decimal_id(col(c)).isNotNull()
    kept = df.where(readable).select(*[decimal_id(col(c)).alias(c) if c in id_cols else col(c) for c in df.columns])
    return kept, df.where(~readable)


def clean(table: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned rows, dropped rows) of one recruiting table: times first, over all rows, then ids."""
    return apply_id_rule(parse_time_columns(rows), ID_COLUMNS[table])


def times_as_text(df: DataFrame, columns) -> DataFrame:
    """Time columns as text in one form, whether they were parsed or kept as landed;
    text that isn't a time stays."""
    text = lambda c: F.coalesce(local_wall_clock(col(c).cast("string")).cast("string"), col(c).cast("string"))
    return df.select(*[text(c).alias(c) if c in columns else col(c) for c in df.columns])


def upsert_latest(target: DataFrame, cleaned: DataFrame, table: str) -> DataFrame:
    """One row per key from the latest fetch (ties to the lowest other columns),
    upserted into the target. A time column that was parsed on one side only, because
    some value of the other didn't read as a time, becomes text on both."""
    keys = TABLE_KEYS[table]
    if target is not None:
        mixed = [c for c in cleaned.columns if cleaned.schema[c].dataType != target.schema[c].dataType]
        cleaned, target = times_as_text(cleaned, mixed), times_as_text(target, mixed)
    others = [c for c in cleaned.columns if c not in keys and c != "fetched_at"]
    latest = latest_per_key(cleaned, keys, "fetched_at", others)
    return latest if target is None else upsert(target, latest, keys)


def extractions(feed: DataFrame) -> dict[str, DataFrame]:
    v = vacancies(feed)
    a = applicants(feed)
    return {"vacancies": v, "applicants": a, "vacancy_logs": vacancy_logs(feed, v), "applicant_logs": applicant_logs(feed, a)}


class RecruitingSync:
    """The daily recruiting job against a table store. Each table is upserted
    from the landed records; empty input leaves a table unchanged, and a rerun
    or a restart upserts the same rows again, which changes nothing."""

    def __init__(self, spark: SparkSession, store: TableStore):
        self.spark = spark
        self.store = store

    def run(self, feed: DataFrame) -> DataFrame:
        report = []
        for table, rows in extractions(feed).items():
            rows = rows.checkpoint()
            rows_in = rows.count()
            cleaned, dropped = clean(table, rows)
            n_dropped = dropped.count()
            if rows_in - n_dropped > 0:
                target = self.store.read(table) if self.store.exists(table) else None
                nxt = upsert_latest(target, cleaned, table).checkpoint()
                self.store.replace(table, nxt)
            stored = self.store.read(table).count() if self.store.exists(table) else 0
            report.append((table, rows_in, n_dropped, stored))
        out = self.spark.createDataFrame(report, "table_name string, rows_in bigint, rows_dropped bigint, rows_stored bigint")
        self.store.append("sync_log", out.withColumn("logged_at", F.current_timestamp()))
        return out


def state_durations(logs: DataFrame) -> DataFrame:
    """Time spent in each state: per vacancy, changes ordered by time then state;
    a state lasts until the next change.

    The next change is found within (vacancy, month) partitions, so a vacancy
    with a huge log spreads over many tasks; the last change of each month then
    takes the first change of the vacancy's next month that has one, from a
    small table with one row per vacancy and month."""
    rows = logs.select(
        decimal_id(col("vacancy_id")).alias("vacancy_id"),
        "state",
        local_wall_clock(col("changed_at")).alias("entered_at"),
    ).where(col("vacancy_id").isNotNull() & col("entered_at").isNotNull()).distinct()
    rows = rows.withColumn("__month", F.trunc("entered_at", "month"))
    within = Window.partitionBy("vacancy_id", "__month").orderBy(col("entered_at"), col("state").asc_nulls_first())
    rows = rows.withColumn("__next", F.lead("entered_at").over(within))
    months = rows.groupBy("vacancy_id", "__month").agg(F.min("entered_at").alias("__first"))
    across = Window.partitionBy("vacancy_id").orderBy("__month")
    following = months.select("vacancy_id", "__month", F.lead("__first").over(across).alias("__next_month_first"))
    out = rows.join(following, ["vacancy_id", "__month"], "left").select(
        "vacancy_id", "state", "entered_at",
        F.coalesce(col("__next"), col("__next_month_first")).alias("left_at"),
    )
    hours = (wall_clock_seconds(col("left_at")) - wall_clock_seconds(col("entered_at"))) / 3600
    return out.withColumn("hours_in_state", hours.cast("double"))


def vacancy_history(rows: DataFrame) -> DataFrame:
    """Every version of each vacancy with the time from which and, unless it is the last, until which it held.

    A vacancy's state at one fetch is its lowest row there. A new version starts where any
    column differs from the fetch before; a fetch without the vacancy ends nothing."""
    kept, _ = apply_id_rule(rows, ID_COLUMNS["vacancies"])
    values = [c for c in kept.columns if c not in ("vacancy_id", "fetched_at")]
    order = [col(c).asc_nulls_last() for c in values]
    fetches = first_per_key(kept, ["vacancy_id", "fetched_at"], order)
    in_time = Window.partitionBy("vacancy_id").orderBy("fetched_at")
    state = F.struct(*[col(c) for c in values])
    starts = fetches.withColumn("__same", state.eqNullSafe(F.lag(state).over(in_time))).where(~col("__same"))
    return starts.select("vacancy_id", *values, col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_time).alias("valid_to"))


def applicant_funnel(logs: DataFrame) -> DataFrame:
    """Distinct applicants reaching each status on each vacancy."""
    rows = logs.select(
        decimal_id(col("vacancy_id")).alias("vacancy_id"),
        decimal_id(col("applicant_id")).alias("applicant_id"),
        "type",
        "status",
    ).where(
        col("vacancy_id").isNotNull() & col("applicant_id").isNotNull() & (col("type") == "STATUS")
        & col("status").isNotNull()
    )
    # Distinct (vacancy, status, applicant) first: a two-step count that a hot vacancy cannot skew.
    return rows.select("vacancy_id", "status", "applicant_id").distinct().groupBy("vacancy_id", "status").agg(
        F.count(F.lit(1)).alias("applicants")
    )


# ---------------------------------------------------------------- jobs over a data folder


def _feed(spark, data_dir):
    from ledgerline.sources.tables import read_table

    return read_table(spark, data_dir, "hr_feed")


def run_hr_vacancies(spark, data_dir: str) -> DataFrame:
    """Vacancies from landed records, one row per record."""
    return vacancies(_feed(spark, data_dir))


def run_hr_applicants(spark, data_dir: str) -> DataFrame:
    """Applicants from landed records with a full name."""
    return applicants(_feed(spark, data_dir))


def run_hr_vacancy_logs(spark, data_dir: str) -> DataFrame:
    """Vacancy state changes for vacancies present in the feed."""
    feed = _feed(spark, data_dir)
    return vacancy_logs(feed, vacancies(feed))


def run_hr_applicant_logs(spark, data_dir: str) -> DataFrame:
    """Applicant status changes for applicants present in the feed."""
    feed = _feed(spark, data_dir)
    return applicant_logs(feed, applicants(feed))


def run_hr_clean_upsert(spark, data_dir: str) -> DataFrame:
    """Clean and upsert all four recruiting tables and return the vacancies, ``created`` as text."""
    from ledgerline.session import fresh_location

    store = TableStore(spark, fresh_location(spark, "recruiting"))
    RecruitingSync(spark, store).run(_feed(spark, data_dir))
    return store.read("vacancies").drop("fetched_at").withColumn("created", col("created").cast("string"))


def run_hr_daily_sync(spark, data_dir: str) -> DataFrame:
    """Sync the landed feed into a fresh store."""
    from ledgerline.session import fresh_location

    job = RecruitingSync(spark, TableStore(spark, fresh_location(spark, "recruiting")))
    return job.run(_feed(spark, data_dir))


def run_hr_vacancy_state_durations(spark, data_dir: str) -> DataFrame:
    """Time each vacancy spent in each state."""
    feed = _feed(spark, data_dir)
    return state_durations(vacancy_logs(feed, vacancies(feed)))


def run_hr_vacancy_history(spark, data_dir: str) -> DataFrame:
    """Write the history of all vacancies."""
    from ledgerline.session import fresh_location

    store = TableStore(spark, fresh_location(spark, "recruiting"))
    store.replace("vacancy_history", vacancy_history(vacancies(_feed(spark, data_dir))))
    return store.read("vacancy_history")


def run_hr_applicant_funnel(spark, data_dir: str) -> DataFrame:
    """Distinct applicants reaching each status on each vacancy."""
    feed = _feed(spark, data_dir)
    return applicant_funnel(applicant_logs(feed, applicants(feed)))


# ---------------------------------------------------------------- reference SQL


def _num_id(x: str) -> str:
    return f"CAST(trunc(TRY_CAST(trim({x}) AS DECIMAL(38,10))) AS BIGINT)"


def _wall(x: str) -> str:
    return f"TRY_CAST(regexp_replace(trim({x}), '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', '') AS TIMESTAMP)"


_HR_CTE = f"""
vac AS (
  SELECT json_extract_string(record, '$.id') AS vacancy_id, json_extract_string(record, '$.position') AS position,
         json_extract_string(record, '$.account_division') AS division, json_extract_string(record, '$.money') AS money,
         CASE WHEN json_type(record, '$.priority') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(record, '$.priority') AS INTEGER) END AS priority,
         CASE WHEN json_type(record, '$.hidden') = 'BOOLEAN' THEN CAST(json_extract(record, '$.hidden') AS BOOLEAN) END
           AS hidden,
         json_extract_string(record, '$.state') AS current_state, json_extract_string(record, '$.created') AS created,
         json_extract_string(record, '$.agreement_top') AS agreement_top,
         json_extract_string(record, '$.recruiter') AS recruiter, fetched_at
  FROM hr_feed WHERE endpoint = 'vacancies'
),
app AS (
  SELECT json_extract_string(record, '$.id') AS applicant_id,
         trim(coalesce(json_extract_string(record, '$.first_name'), '') || ' '
              || coalesce(json_extract_string(record, '$.last_name'), '') || ' '
              || coalesce(json_extract_string(record, '$.middle_name'), '')) AS full_name,
         json_extract_string(record, '$.money') AS expected_money, json_extract_string(record, '$.phone') AS phone,
         fetched_at
  FROM hr_feed WHERE endpoint = 'applicants'
),
vlog AS (
  SELECT json_extract_string(record, '$.vac_id') AS vacancy_id, json_extract_string(record, '$.state') AS state,
         json_extract_string(record, '$.created') AS changed_at,
         json_extract_string(record, '$.account_vacancy_close_reason') AS account_vacancy_close_reason, fetched_at
  FROM hr_feed WHERE endpoint = 'vacancy_logs'
    AND {_num_id("json_extract_string(record, '$.vac_id')")} IN (SELECT {_num_id('vacancy_id')} FROM vac)
),
alog AS (
  SELECT json_extract_string(record, '$.vacancy') AS vacancy_id,
         json_extract_string(record, '$.applicant_id') AS applicant_id,
         json_extract_string(record, '$.created') AS changed_at, json_extract_string(record, '$.type') AS type,
         json_extract_string(record, '$.status') AS status, fetched_at
  FROM hr_feed WHERE endpoint = 'applicant_logs'
    AND {_num_id("json_extract_string(record, '$.applicant_id')")} IN (SELECT {_num_id('applicant_id')} FROM app)
)
"""

HR_VACANCIES_SQL = "WITH " + _HR_CTE + " SELECT * FROM vac"
HR_APPLICANTS_SQL = "WITH " + _HR_CTE + " SELECT * FROM app"
HR_VACANCY_LOGS_SQL = "WITH " + _HR_CTE + " SELECT * FROM vlog"
HR_APPLICANT_LOGS_SQL = "WITH " + _HR_CTE + " SELECT * FROM alog"
# Valid when every non-null 'created' of the vacancies parses (the time rule then converts it).
HR_CLEAN_UPSERT_SQL = "WITH " + _HR_CTE + f""",
timed AS (
  SELECT * REPLACE (CASE WHEN (SELECT count(created) = count({_wall('created')}) FROM vac)
                    THEN CAST({_wall('created')} AS VARCHAR) ELSE created END AS created) FROM vac
)
SELECT vacancy_id, position, division, money, priority, hidden, current_state, created, agreement_top, recruiter
FROM (
  SELECT {_num_id('vacancy_id')} AS vacancy_id, position, division, money, priority, hidden, current_state, created,
         agreement_top, recruiter,
         row_number() OVER (PARTITION BY {_num_id('vacancy_id')} ORDER BY fetched_at DESC, position NULLS LAST,
           division NULLS LAST, money NULLS LAST, priority NULLS LAST, hidden NULLS LAST, current_state NULLS LAST,
           created NULLS LAST, agreement_top NULLS LAST, recruiter NULLS LAST) AS rn
  FROM timed WHERE {_num_id('vacancy_id')} IS NOT NULL) WHERE rn = 1
"""
HR_VACANCY_STATE_DURATIONS_SQL = "WITH " + _HR_CTE + f"""
, r AS (SELECT DISTINCT {_num_id('vacancy_id')} AS vacancy_id, state, {_wall('changed_at')} AS entered_at FROM vlog
        WHERE {_num_id('vacancy_id')} IS NOT NULL AND {_wall('changed_at')} IS NOT NULL)
SELECT vacancy_id, state, entered_at, left_at, epoch_us(left_at - entered_at) / 3.6e9 FROM (
  SELECT *, lead(entered_at) OVER (PARTITION BY vacancy_id ORDER BY entered_at, state NULLS FIRST) AS left_at FROM r)
"""
HR_VACANCY_HISTORY_SQL = "WITH " + _HR_CTE + f""",
known AS (SELECT * REPLACE ({_num_id('vacancy_id')} AS vacancy_id) FROM vac WHERE {_num_id('vacancy_id')} IS NOT NULL),
fetches AS (
  SELECT *, to_json([position, division, money, priority::VARCHAR, hidden::VARCHAR, current_state, created, agreement_top, recruiter]) AS state
  FROM known QUALIFY row_number() OVER (PARTITION BY vacancy_id, fetched_at ORDER BY position NULLS LAST, division NULLS LAST,
    money NULLS LAST, priority NULLS LAST, hidden NULLS LAST, current_state NULLS LAST, created NULLS LAST,
    agreement_top NULLS LAST, recruiter NULLS LAST) = 1
),
starts AS (SELECT * FROM fetches QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY vacancy_id ORDER BY fetched_at))
SELECT vacancy_id, position, division, money, priority, hidden, current_state, created, agreement_top, recruiter,
       fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY vacancy_id ORDER BY fetched_at) AS valid_to
FROM starts
"""
HR_APPLICANT_FUNNEL_SQL = "WITH " + _HR_CTE + f"""
SELECT {_num_id('vacancy_id')}, status, count(DISTINCT {_num_id('applicant_id')}) FROM alog
WHERE {_num_id('vacancy_id')} IS NOT NULL AND {_num_id('applicant_id')} IS NOT NULL AND type = 'STATUS'
  AND status IS NOT NULL
GROUP BY {_num_id('vacancy_id')}, status
"""
HR_DAILY_SYNC_SQL = "WITH " + _HR_CTE + f"""
SELECT 'vacancies', (SELECT count(*) FROM vac), (SELECT count(*) FROM vac WHERE {_num_id('vacancy_id')} IS NULL),
       (SELECT count(DISTINCT {_num_id('vacancy_id')}) FROM vac)
UNION ALL SELECT 'applicants', (SELECT count(*) FROM app),
       (SELECT count(*) FROM app WHERE {_num_id('applicant_id')} IS NULL),
       (SELECT count(DISTINCT {_num_id('applicant_id')}) FROM app)
UNION ALL SELECT 'vacancy_logs', (SELECT count(*) FROM vlog),
       (SELECT count(*) FROM vlog WHERE {_num_id('vacancy_id')} IS NULL),
       (SELECT count(*) FROM (SELECT DISTINCT {_num_id('vacancy_id')}, changed_at FROM vlog
                              WHERE {_num_id('vacancy_id')} IS NOT NULL))
UNION ALL SELECT 'applicant_logs', (SELECT count(*) FROM alog),
       (SELECT count(*) FROM alog WHERE {_num_id('vacancy_id')} IS NULL OR {_num_id('applicant_id')} IS NULL),
       (SELECT count(*) FROM (SELECT DISTINCT {_num_id('vacancy_id')}, {_num_id('applicant_id')}, changed_at FROM alog
                              WHERE {_num_id('vacancy_id')} IS NOT NULL AND {_num_id('applicant_id')} IS NOT NULL))
"""


def run_json_records_round_trip(spark, data_dir: str) -> DataFrame:
    """Vacancies written as JSON records (null fields kept) and read back with
    the declared schema: the read equals what was written."""
    from ledgerline.session import fresh_location
    from ledgerline.sources.files import read_json_records, write_json_records

    rows = vacancies(_feed(spark, data_dir))
    path = write_json_records(rows, fresh_location(spark, "vacancy-json"))
    return read_json_records(spark, [path], rows.schema)


JSON_RECORDS_ROUND_TRIP_SQL = HR_VACANCIES_SQL


def time_to_fill(logs: DataFrame) -> DataFrame:
    """Per vacancy: its first OPEN change, the first CLOSED change with reason
    'Filled' at or after it, and the days between (null while unfilled)."""
    rows = logs.select(
        decimal_id(col("vacancy_id")).alias("vacancy_id"),
        "state",
        "account_vacancy_close_reason",
        local_wall_clock(col("changed_at")).alias("t"),
    ).where(col("vacancy_id").isNotNull() & col("t").isNotNull())
    opened = rows.where(col("state") == "OPEN").groupBy("vacancy_id").agg(F.min("t").alias("opened_at"))
    filled = (
        rows.where((col("state") == "CLOSED") & (col("account_vacancy_close_reason") == "Filled"))
        .join(opened, "vacancy_id")
        .where(col("t") >= col("opened_at"))
        .groupBy("vacancy_id")
        .agg(F.min("t").alias("filled_at"))
    )
    out = opened.join(filled, "vacancy_id", "left")
    secs = wall_clock_seconds(col("filled_at")) - wall_clock_seconds(col("opened_at"))
    return out.select("vacancy_id", "opened_at", "filled_at", (secs / 86400.0).cast("double").alias("days_to_fill"))


def run_hr_time_to_fill(spark, data_dir: str) -> DataFrame:
    """Days from first opening to being filled, per vacancy."""
    feed = _feed(spark, data_dir)
    return time_to_fill(vacancy_logs(feed, vacancies(feed)))


HR_TIME_TO_FILL_SQL = "WITH " + _HR_CTE + f"""
, r AS (SELECT {_num_id('vacancy_id')} AS vacancy_id, state, account_vacancy_close_reason AS reason,
               {_wall('changed_at')} AS t FROM vlog),
o AS (SELECT vacancy_id, min(t) AS opened_at FROM r WHERE state = 'OPEN' AND vacancy_id IS NOT NULL
      AND t IS NOT NULL GROUP BY vacancy_id),
f AS (SELECT r.vacancy_id, min(r.t) AS filled_at FROM r JOIN o USING (vacancy_id)
      WHERE r.state = 'CLOSED' AND r.reason = 'Filled' AND r.t >= o.opened_at GROUP BY r.vacancy_id)
SELECT o.vacancy_id, o.opened_at, f.filled_at, epoch(f.filled_at - o.opened_at) / 86400.0
FROM o LEFT JOIN f USING (vacancy_id)
"""
