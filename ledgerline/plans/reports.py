"""The ad-hoc report builder: pick a mart, a period, dimension filters and an
optional aggregate; preview the first rows and export the whole result.

The whole report is one lazy plan, so the period and value filters reach the
Parquet scan of the published mart.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.expressions import col
from ledgerline.operators.keyed import number_in_order
from ledgerline.plans.dashboards import in_period, period_presets

DATE_COLUMN_PREFERENCE = ("date", "day", "dt", "month")
AGGREGATES = ("sum", "avg", "count", "min", "max")
PREVIEW_ROWS = 50


def _is_dated(t: T.DataType) -> bool:
    return isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType))


def _is_numeric(t: T.DataType) -> bool:
    return isinstance(t, T.NumericType)


def date_column(schema: T.StructType) -> str | None:
    """The first of date, day, dt, month that is a date or timestamp; else the
    first such column; else None."""
    dated = [f.name for f in schema.fields if _is_dated(f.dataType)]
    for name in DATE_COLUMN_PREFERENCE:
        if name in dated:
            return name
    return dated[0] if dated else None


def date_columns(spark: SparkSession, marts: Mapping[str, DataFrame]) -> DataFrame:
    """One row per mart with the column its period filter uses (schema only)."""
    rows = [(name, date_column(df.schema)) for name, df in marts.items()]
    return spark.createDataFrame(rows, "mart_name string, date_column string")


def dimension_columns(df: DataFrame, date_col: str | None) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name != date_col]


def filter_options(mart: DataFrame) -> DataFrame:
    """Each text dimension with its distinct non-null values, ranked in
    code-point order. All dimensions come from one scan (unpivot), and the
    ranking is distributed (see ``number_in_order``)."""
    dims = dimension_columns(mart, date_column(mart.schema))
    if not dims:
        return mart.sparkSession.createDataFrame([], "column_name string, value string, position int")
    long = (
        mart.select(*[col(d) for d in dims])
        .unpivot([], dims, "column_name", "value")
        .where(col("value").isNotNull())
        .distinct()
    )
    return number_in_order(long, ["value"], "position", groups=["column_name"]).select(
        "column_name", "value", "position"
    )


def aggregate(
    df: DataFrame, function: str | None, column: str | None, group_by: Sequence[str] = ()
) -> DataFrame:
    """One aggregate over one numeric column grouped by text or date columns; the
    result keeps the column's name. Rows with a null group key are left out.
    With no function the rows pass unchanged."""
    if function is None:
        return df
    if function not in AGGREGATES:
        raise ValueError(f"unknown aggregate {function!r}; choose one of {AGGREGATES}")
    if column not in df.columns or not _is_numeric(df.schema[column].dataType):
        raise ValueError(f"{column!r} is not a numeric column of the report")
    for g in group_by:
        t = df.schema[g].dataType
        if not (isinstance(t, T.StringType) or _is_dated(t)):
            raise ValueError(f"{g!r} is neither a text nor a date column")
    rows = df
    for g in group_by:
        rows = rows.where(col(g).isNotNull())
    c = col(column)
    expr = {
        "sum": F.coalesce(F.sum(c), F.lit(0)).cast(
            "decimal(38,6)" if isinstance(df.schema[column].dataType, T.DecimalType) else "double"
        ),
        "avg": F.avg(c).cast("double"),
        "count": F.count(c),
        "min": F.min(c),
        "max": F.max(c),
    }[function]
    return rows.groupBy(*[col(g) for g in group_by]).agg(expr.alias(column))


def report(
    mart: DataFrame,
    preset: str | None = "Full",
    start=None,
    end=None,
    filters: Mapping[str, Sequence[str]] | None = None,
    function: str | None = None,
    column: str | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Mart -> period -> dimension filters (AND of IN-lists; an empty list is no
    filter) -> optional aggregate, as one plan."""
    rows = mart
    dcol = date_column(mart.schema)
    if dcol is not None and preset is not None:
        if start is not None and end is not None:
            lo, hi = F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end)))
        else:
            p = period_presets(mart.select(F.to_date(col(dcol)).alias("date"))).where(col("preset") == preset)
            lo, hi = p.select("start_date").scalar(), p.select("end_date").scalar()
        rows = rows.where(in_period(col(dcol), lo, hi))
    for name, values in (filters or {}).items():
        if values:
            rows = rows.where(col(name).cast("string").isin([str(v) for v in values]))
    return aggregate(rows, function, column, group_by)


def preview(result: DataFrame, order_by: Sequence, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows under a total order (a preview: the limit is the feature)."""
    return result.orderBy(*order_by).limit(n)


def export(result: DataFrame, path: str) -> str:
    """Write the whole report as CSV with a header; timestamps carry no zone."""
    out = result.select(
        *[
            col(f.name).cast("timestamp_ntz").alias(f.name) if isinstance(f.dataType, T.TimestampType) else col(f.name)
            for f in result.schema.fields
        ]
    )
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}  # text keeps its outer spaces
    out.write.mode("overwrite").options(header=True, **spaces).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path)
    return path


# ---------------------------------------------------------------- jobs over a data folder


def _published(spark, data_dir, names):
    from ledgerline.plans.marts import marts_from, publish_marts
    from ledgerline.session import fresh_location
    from ledgerline.sources.store import TableStore

    marts = marts_from(spark, data_dir, materialize=len(names) > 1)
    store = TableStore(spark, fresh_location(spark, "report-marts"))
    publish_marts({k: marts[k] for k in names}, store)
    return store


def run_report_date_column(spark, data_dir: str) -> DataFrame:
    """The date column the report builder uses for each mart."""
    from ledgerline.plans.marts import MART_NAMES

    store = _published(spark, data_dir, MART_NAMES)
    return date_columns(spark, {n: store.read(n) for n in MART_NAMES})


def run_report_filter_options(spark, data_dir: str) -> DataFrame:
    """Each text dimension of the category-region mart with ranked values."""
    store = _published(spark, data_dir, ["mart_sales_by_category_region"])
    return filter_options(store.read("mart_sales_by_category_region"))


def run_report_aggregate(spark, data_dir: str) -> DataFrame:
    """Mean inventory gap per region, as the report builder computes it."""
    from ledgerline.plans.marts import marts_from

    mart = marts_from(spark, data_dir)["mart_inventory_vs_demand"]
    return aggregate(mart, "avg", "inventory_gap", ["region_name"])


def run_report_query(spark, data_dir: str) -> DataFrame:
    """Store revenue by category for North and South over the last 30 days of
    the mart's own dates: read by name, exported in full, its first rows kept beside it."""
    from ledgerline.session import fresh_location

    store = _published(spark, data_dir, ["mart_sales_by_category_region"])
    result = report(
        store.read("mart_sales_by_category_region"),
        preset="Last 30 days",
        filters={"region_name": ["North", "South"]},
        function="sum",
        column="revenue",
        group_by=["category_name"],
    )
    path = fresh_location(spark, "report-export")
    export(result, f"{path}/full")
    export(preview(result, [col("revenue").desc(), col("category_name")]), f"{path}/preview")
    return result


# ---------------------------------------------------------------- reference SQL


def _m(select: str) -> str:
    from ledgerline.plans.marts import marts_sql

    return marts_sql(select)


REPORT_FILTER_OPTIONS_SQL = _m("""
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) AS INTEGER)
FROM (SELECT DISTINCT 'category_name' AS column_name, category_name AS value FROM mart_sales_by_category_region
      WHERE category_name IS NOT NULL
      UNION SELECT DISTINCT 'region_name', region_name FROM mart_sales_by_category_region WHERE region_name IS NOT NULL)
""")

REPORT_AGGREGATE_SQL = _m("""
SELECT region_name, avg(CAST(inventory_gap AS DOUBLE)) FROM mart_inventory_vs_demand
WHERE region_name IS NOT NULL GROUP BY region_name
""")

REPORT_QUERY_SQL = _m("""
, b AS (SELECT max(date) AS hi, greatest(min(date), CAST(max(date) - INTERVAL 30 DAY AS DATE)) AS lo
        FROM mart_sales_by_category_region)
SELECT category_name, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,6)) AS revenue
FROM mart_sales_by_category_region
WHERE date BETWEEN (SELECT lo FROM b) AND (SELECT hi FROM b) AND region_name IN ('North', 'South')
  AND category_name IS NOT NULL
GROUP BY category_name ORDER BY revenue DESC, category_name LIMIT 50
""")

REPORT_DATE_COLUMN_SQL = """
SELECT * FROM (VALUES ('mart_sales_overview', 'date'), ('mart_sales_by_category_region', 'date'),
                      ('mart_inventory_vs_demand', 'date'), ('mart_campaign_effectiveness', 'start_date'))
"""


def run_report_export(spark, data_dir: str) -> DataFrame:
    """The report of ``run_report_query`` exported in full as CSV with a header
    and read back as typed rows."""
    from ledgerline.session import fresh_location
    from ledgerline.sources.files import CSV_READ_OPTIONS

    store = _published(spark, data_dir, ["mart_sales_by_category_region"])
    result = report(
        store.read("mart_sales_by_category_region"), preset="Last 30 days",
        filters={"region_name": ["North", "South"]}, function="sum", column="revenue", group_by=["category_name"],
    )
    path = export(result, fresh_location(spark, "report-export"))
    back = spark.read.options(**{**CSV_READ_OPTIONS, "nullValue": "", "multiLine": "true"}).csv(path)
    return back.select(col("category_name"), col("revenue").cast("decimal(38,6)").alias("revenue"))


REPORT_EXPORT_SQL = REPORT_QUERY_SQL
