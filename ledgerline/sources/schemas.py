"""Declared schemas of the landed inputs, staging tables and JSON payloads.

Column order matters: the store-sales staging table is loaded by position.
"""

from __future__ import annotations

from pyspark.sql import types as T


_PRIMITIVES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _split_top(spec: str, sep: str = ",") -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in spec:
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == sep and depth == 0:
            parts.append(cur.strip())
            cur = ""
        else:
            cur += ch
    if cur.strip():
        parts.append(cur.strip())
    return parts


def data_type(spec: str) -> T.DataType:
    """A Spark type from its SQL name (primitives, decimal(p,s), array<...>,
    struct<name: type, ...>), without needing a running session."""
    spec = spec.strip()
    low = spec.lower()
    if low in _PRIMITIVES:
        return _PRIMITIVES[low]
    if low.startswith("decimal(") and low.endswith(")"):
        p, sc = low[len("decimal("):-1].split(",")
        return T.DecimalType(int(p), int(sc))
    if low.startswith("array<") and low.endswith(">"):
        return T.ArrayType(data_type(spec[len("array<"):-1]))
    if low.startswith("struct<") and low.endswith(">"):
        fields = []
        for part in _split_top(spec[len("struct<"):-1]):
            name, t = part.split(":", 1)
            fields.append(T.StructField(name.strip(), data_type(t)))
        return T.StructType(fields)
    raise ValueError(f"unsupported type {spec!r}")


def schema_of(spec: str) -> T.StructType:
    """A schema from ``"name type, name type, ..."``."""
    fields = []
    for part in _split_top(spec):
        name, t = part.split(None, 1)
        fields.append(T.StructField(name, data_type(t)))
    return T.StructType(fields)


_schema = schema_of


# Store daily stock and sales, in staging column order.
RETAIL_DAILY = _schema(
    "date date, store_id string, product_id string, category string, region string, "
    "inventory_level decimal(18,4), units_sold decimal(18,4), units_ordered decimal(18,4), "
    "demand_forecast decimal(18,4), price decimal(10,2), discount decimal(5,2), "
    "weather_condition string, holiday_promotion string, competitor_pricing decimal(10,2), "
    "seasonality string"
)

MARKET_ORDERS = _schema(
    "transaction_id bigint, date timestamp_ntz, product_id string, category string, "
    "product_name string, units_sold int, price decimal(10,2), total_revenue decimal(12,2), "
    "region string, payment_method string"
)

AD_CAMPAIGNS = _schema(
    "campaign_id bigint, name string, category string, start_date date, end_date date, "
    "duration_days int, total_budget decimal(12,2)"
)

WB_ORDER_REPORT = _schema(
    "project string, nmID bigint, dt timestamp_ntz, ordersCount bigint, ordersSumRub decimal(19,2), "
    "buyoutsCount bigint, buyoutsSumRub decimal(19,2), fetched_at timestamp_ntz"
)

WB_SALE_ROWS = _schema(
    "srid string, project string, order_date timestamp_ntz, product_id bigint, "
    "order_cost decimal(19,2), sale_date timestamp_ntz, products_count bigint, fetched_at timestamp_ntz"
)

WB_CATALOG = _schema("project string, mp_id string, barcode string, mp_sku string, product_name string")

OZON_PAGES = _schema(
    "project string, endpoint string, page_no int, fetched_at timestamp_ntz, "
    "result array<struct<sku: bigint, barcode: string, offer_id: string, name: string>>, "
    "items array<struct<sku: bigint, offer_id: string, available_stock_count: bigint>>, "
    "last_id string, body string"
)

BRAND_PRODUCTS = _schema(
    "product_id bigint, project string, cross_project_id bigint, product_name string, "
    "category string, created_at timestamp_ntz"
)

SKU_BRIDGE = _schema("product_id bigint, channel_id bigint, sku string, project string")

STOCK_LEFTOVERS = _schema(
    "id bigint, last_updated_date date, product_id bigint, channel_id bigint, amount bigint, "
    "warehouse string"
)

SHOP_SALES_BATCH = _schema(
    "date date, ga_sku string, consultant_name string, shop_name string, "
    "revenue_in_purchase_price decimal(19,2), revenue_in_shop_price decimal(19,2), "
    "amount decimal(18,4), country string, batch_id bigint"
)

HR_FEED = _schema("endpoint string, account_id bigint, fetched_at timestamp_ntz, record string")

HR_STATUS_LOG = _schema(
    "applicant_id bigint, vacancy_id bigint, changed_at timestamp_ntz, type string, status string, "
    "fetched_at timestamp_ntz"
)

RAW_TABLES: dict[str, T.StructType] = {
    "retail_daily": RETAIL_DAILY,
    "market_orders": MARKET_ORDERS,
    "ad_campaigns": AD_CAMPAIGNS,
    "wb_order_report": WB_ORDER_REPORT,
    "wb_sale_rows": WB_SALE_ROWS,
    "wb_catalog": WB_CATALOG,
    "ozon_pages": OZON_PAGES,
    "brand_products": BRAND_PRODUCTS,
    "sku_bridge": SKU_BRIDGE,
    "stock_leftovers": STOCK_LEFTOVERS,
    "shop_sales_batch": SHOP_SALES_BATCH,
    "hr_feed": HR_FEED,
    "hr_status_log": HR_STATUS_LOG,
}

# Staging tables hold their inputs unchanged, so they share the input schemas.
STAGING_TABLES: dict[str, T.StructType] = {
    "retail": RETAIL_DAILY,
    "marketplace": MARKET_ORDERS,
    "advertising": AD_CAMPAIGNS,
}

# Recruiting JSON records, one object per landed record. Ids and times are kept
# as text here; the cleaning step decides what they parse to.
HR_VACANCY_RECORD = _schema(
    "id string, position string, account_division string, money string, priority int, "
    "hidden boolean, state string, created string, agreement_top string, recruiter string"
)
HR_APPLICANT_RECORD = _schema(
    "id string, first_name string, last_name string, middle_name string, money string, phone string"
)
HR_VACANCY_LOG_RECORD = _schema(
    "vac_id string, state string, created string, account_vacancy_close_reason string"
)
HR_APPLICANT_LOG_RECORD = _schema(
    "vacancy string, applicant_id string, created string, type string, status string"
)

# Columns of the vendor B posting reports, typed; FBO reports lack shipment_date.
OZON_POSTING_COLUMNS: list[tuple[str, str]] = [
    ("posting_number", "string"),
    ("order_number", "string"),
    ("created_at", "timestamp_ntz"),
    ("status", "string"),
    ("offer_id", "string"),
    ("sku", "bigint"),
    ("quantity", "bigint"),
    ("price", "decimal(19,2)"),
    ("shipment_date", "date"),
]
