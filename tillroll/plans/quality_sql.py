"""DuckDB reference SQL for the exact (non-approximate) queries in ``quality``."""

from tillroll.plans.inputs_sql import CLEAN, IS_BLANK, IS_CREDIT, clean_lines_sql
from tillroll.plans.loading_sql import LOAD_RAW_CSV, headers_sql

# (metric name, required CSV column, aggregate expression), in report order.
_METRICS = [
    ("rows", "", "count(*)"),
    ("cols", "", "8"),
    ("date_min", "InvoiceDate", "min(invoice_date)"),
    ("date_max", "InvoiceDate", "max(invoice_date)"),
    ("unique_customers", "CustomerID", "count(DISTINCT customer_id)"),
    ("unique_products", "StockCode", "count(DISTINCT stock_code)"),
    ("unique_invoices", "InvoiceNo", "count(DISTINCT invoice_no)"),
    ("credit_invoices_cnt", "InvoiceNo", f"count(*) FILTER ({IS_CREDIT})"),
    ("qty_negative_cnt", "Quantity", "count(*) FILTER (quantity < 0)"),
    ("qty_zero_cnt", "Quantity", "count(*) FILTER (quantity = 0)"),
    ("unitprice_le0_cnt", "UnitPrice", "count(*) FILTER (unit_price <= 0)"),
    ("desc_missing_cnt", "Description", "count(*) - count(description)"),
    ("desc_blank_cnt", "Description", f"count(*) FILTER ({IS_BLANK})"),
    ("customerid_missing_cnt", "CustomerID", "count(*) - count(customer_id)"),
    (
        "customerid_missing_pct",
        "CustomerID",
        "coalesce(avg(100 * (customer_id IS NULL)::INT), 0)",
    ),
    ("isreturn_true_cnt", "IsReturn", "count(*) FILTER (is_return)"),
    ("isreturn_true_pct", "IsReturn", "avg(100 * is_return::INT)"),
    ("totalprice_negative_cnt", "TotalPrice", "count(*) FILTER (total_price < 0)"),
    ("totalprice_zero_cnt", "TotalPrice", "count(*) FILTER (total_price = 0)"),
]

_RAW_TYPES = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_date": "timestamp_ntz",
    "unit_price": "decimal(12,3)",
    "customer_id": "string",
    "country": "string",
}
_CLEAN_TYPES = {**_RAW_TYPES, "is_return": "boolean", "total_price": "decimal(33,3)"}

_RAW_NUMBERS = {
    "quantity": "quantity",
    "unit_price": "unit_price",
    "invoice_date": "epoch(invoice_date)",
}
_CLEAN_NUMBERS = {**_RAW_NUMBERS, "total_price": "total_price"}

_BOTH = f"WITH raw AS (FROM invoice_lines), clean AS {CLEAN} "


def _metrics_sql(lines: str, metric_count: int, width: str = "8") -> str:
    selects = []
    for ordinal, (name, header, aggregate) in enumerate(
        _METRICS[:metric_count], start=1
    ):
        value = width if name == "cols" else f"(SELECT {aggregate} FROM {lines})"
        num_value, ts_value = (
            ("NULL", value) if header == "InvoiceDate" else (value, "NULL")
        )
        selects.append(
            f"""SELECT {ordinal} AS ordinal, '{name}' AS metric, '{header}' AS needs,
                       {num_value}::DOUBLE AS num_value, {ts_value}::TIMESTAMP AS ts_value"""
        )
    return f"({' UNION ALL '.join(selects)})"


def _comparison_sql(raw: str) -> str:
    return f"""
        WITH raw AS MATERIALIZED ({raw}), clean AS MATERIALIZED {clean_lines_sql("raw")}
        SELECT ordinal, metric, r.num_value AS raw_num, c.num_value AS clean_num,
               r.ts_value AS raw_ts, c.ts_value AS clean_ts,
               coalesce(clean_num - raw_num, epoch(clean_ts) - epoch(raw_ts)) AS delta
        FROM {_metrics_sql("clean", 19, "10")} c LEFT JOIN {_metrics_sql("raw", 15)} r USING (ordinal, metric)"""


def _shown(value: str) -> str:
    hundredths = f"round_even(round(100 * {value}, 9), 0)"
    return f"CASE WHEN metric LIKE '%pct' THEN printf('%.2f%%', {hundredths} / 100) END"


RAW_QUALITY_METRICS = (
    f"SELECT * EXCLUDE (needs) FROM {_metrics_sql('invoice_lines', 15)}"
)

COMPARE_QUALITY = _comparison_sql("FROM invoice_lines")

DATA_QUALITY_REPORT = f"""
    SELECT *, {_shown("raw_num")} AS raw_shown, {_shown("clean_num")} AS clean_shown
    FROM ({_comparison_sql(LOAD_RAW_CSV)})"""

QUALITY_METRICS_PER_FILE = f"""
    WITH lines AS MATERIALIZED ({LOAD_RAW_CSV}),
    measured AS (
        SELECT *, needs = '' OR list_contains(names, needs) AS has_column
        FROM {headers_sql("raw_csv_records")} h,
             LATERAL {_metrics_sql("lines WHERE lines.file_name = h.file_name", 15, "len(h.names)")})
    SELECT file_name, ordinal, metric, CASE WHEN has_column THEN num_value END AS num_value, ts_value
    FROM measured WHERE has_column OR metric LIKE 'unique%'"""

PREVIEW_LINES = """
    SELECT * FROM invoice_lines
    ORDER BY invoice_date, invoice_no, stock_code, description, quantity, unit_price, customer_id, country
    LIMIT 5"""

COLUMN_PROFILE = _BOTH + " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{name}' AS column_name, '{data_type}' AS data_type,
               count({name}) AS non_null_count, count(*) FILTER ({name} IS NULL) AS null_count
        FROM {dataset}"""
    for dataset, types in {"raw": _RAW_TYPES, "clean": _CLEAN_TYPES}.items()
    for name, data_type in types.items()
)

DESCRIBE_NUMERIC = _BOTH + " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean,
               stddev_samp(v) AS std, min(v) AS min_value, quantile_cont(v, 0.25) AS p25,
               quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
        FROM (SELECT {expr}::DOUBLE AS v FROM {dataset})"""
    for dataset, numeric_exprs in {"raw": _RAW_NUMBERS, "clean": _CLEAN_NUMBERS}.items()
    for name, expr in numeric_exprs.items()
)

_KEY_COUNTS = """
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT stock_code) AS unique_products,
    count(DISTINCT invoice_no) AS unique_invoices"""

DEFECT_COUNTS = f"""
    count(*) FILTER ({IS_CREDIT}) AS credit_lines,
    count(*) FILTER (quantity < 0) AS qty_negative,
    count(*) FILTER (quantity = 0) AS qty_zero,
    count(*) FILTER (unit_price <= 0) AS price_le0,
    count(*) FILTER (description IS NULL) AS desc_missing,
    count(*) FILTER ({IS_BLANK}) AS desc_blank,
    count(*) FILTER (customer_id IS NULL) AS customer_missing"""

KEYS_AND_DATE_RANGE = _BOTH + " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, {_KEY_COUNTS}, min(invoice_date) AS date_min, max(invoice_date) AS date_max
        FROM {dataset}"""
    for dataset in ("raw", "clean")
)

MONTHLY_QUALITY_METRICS = f"""
    SELECT coalesce(strftime(invoice_date, '%Y-%m'), 'undated') AS period, count(*) AS line_count,
           {_KEY_COUNTS}, {DEFECT_COUNTS}, avg(100 * (customer_id IS NULL)::INT) AS customer_missing_pct
    FROM invoice_lines GROUP BY period"""

CREDIT_INVOICE_SHARE = f"""
    SELECT count(DISTINCT invoice_no) AS invoices,
           count(DISTINCT invoice_no) FILTER ({IS_CREDIT}) AS credit_invoices,
           100 * credit_invoices / nullif(invoices, 0) AS credit_pct
    FROM invoice_lines"""
