"""DuckDB SQL reference implementations of the queries in ``loading``."""

from tillroll.plans.inputs_sql import CLEAN, IS_BLANK, IS_CREDIT, clean_lines_sql

_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'


def _split_fields_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '{_FIELD}(?:,{_FIELD})*') THEN [
        CASE WHEN starts_with(f, '"') THEN replace(regexp_extract(f, '(?s)^"(.*)"$', 1), '""', '"') ELSE f END
        FOR f IN regexp_extract_all(',' || {text}, ',({_FIELD})', 1)] END"""


def _text_field_sql(header: str) -> str:
    field = f"fields[list_position(names, '{header}')]"
    return f"CASE WHEN {field} NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan') THEN {field} END"


def _decimal_field_sql(header: str, precision: int) -> str:
    return rf"TRY_CAST(regexp_extract({_text_field_sql(header)}, '^-?\d+(\.\d+)?$') AS DECIMAL({precision}, 3))"


def headers_sql(table: str) -> str:
    """Build a subquery that returns the record number and column names of each file's header."""
    header_without_bom = "regexp_replace(header, '^' || chr(65279), '')"
    return f"""(
        SELECT file_name, header_no, {_split_fields_sql(header_without_bom)} AS names
        FROM (SELECT file_name, min(record_no) AS header_no, arg_min(csv_record, record_no) AS header
              FROM {table} GROUP BY file_name))"""


def parsed(table: str) -> str:
    """Build a subquery that returns the load status and parsed values of each CSV record."""
    return rf"""(
        SELECT file_name, record_no, csv_record,
               CASE WHEN record_no = header_no THEN 'header'
                    WHEN csv_record = '' THEN 'empty'
                    WHEN names IS NULL THEN 'broken header'
                    WHEN fields IS NULL THEN 'broken quoting'
                    WHEN len(fields) > len(names) THEN 'extra fields'
                    ELSE 'loaded' END AS status,
               {_text_field_sql("InvoiceNo")} AS invoice_no,
               {_text_field_sql("StockCode")} AS stock_code,
               {_text_field_sql("Description")} AS description,
               {_text_field_sql("Quantity")} AS quantity_text,
               TRY_CAST(regexp_extract(quantity_text, '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS quantity,
               {_text_field_sql("InvoiceDate")} AS date_text,
               CASE WHEN regexp_matches(date_text, '0000') THEN NULL
                    WHEN regexp_full_match(date_text, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d')
                    THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S')
                    WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d\d\d\d \d\d?:\d\d')
                    THEN try_strptime(date_text, '%m/%d/%Y %H:%M') END AS invoice_date,
               {_text_field_sql("UnitPrice")} AS price_text,
               {_decimal_field_sql("UnitPrice", 12)} AS unit_price,
               regexp_replace({_text_field_sql("CustomerID")}, '\.0$', '') AS customer_id,
               {_text_field_sql("Country")} AS country,
               CASE {_text_field_sql("IsReturn")} WHEN 'True' THEN true WHEN 'False' THEN false END AS is_return,
               {_decimal_field_sql("TotalPrice", 33)} AS total_price
        FROM (SELECT *, {_split_fields_sql("csv_record")} AS fields FROM {table})
        JOIN {headers_sql(table)} USING (file_name))"""


_LINE = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"

LOAD_RAW_CSV = f"SELECT file_name, {_LINE} FROM {parsed('raw_csv_records')} WHERE status = 'loaded'"

LOAD_CLEAN_CSV = f"""
    SELECT file_name, {_LINE}, is_return, total_price
    FROM {parsed("clean_csv_records")} WHERE status = 'loaded'"""

REJECTED_RAW_RECORDS = f"""
    SELECT file_name, record_no, csv_record, status AS reason
    FROM {parsed("raw_csv_records")} WHERE status NOT IN ('header', 'empty', 'loaded')"""

RAW_CSV_LOAD_AUDIT = f"""
    SELECT file_name,
           count(*) - 1 AS records,
           count(*) FILTER (status = 'empty') AS skipped,
           count(*) FILTER (status NOT IN ('header', 'empty', 'loaded')) AS rejected,
           count(*) FILTER (status = 'loaded') AS loaded,
           count(quantity_text) FILTER (status = 'loaded' AND quantity IS NULL) AS bad_quantity,
           count(date_text) FILTER (status = 'loaded' AND invoice_date IS NULL) AS bad_date,
           count(price_text) FILTER (status = 'loaded' AND unit_price IS NULL) AS bad_price
    FROM {parsed("raw_csv_records")} GROUP BY file_name"""

VALIDATE_CLEAN_CSV = f"""
    WITH checked AS (
        SELECT file_name,
               coalesce(unit_price <= 0, true) AS price,
               {IS_BLANK} AS blank,
               customer_id IS NULL AS unknown,
               is_return IS DISTINCT FROM {IS_CREDIT} AS flag,
               total_price IS DISTINCT FROM quantity::DECIMAL(20, 0) * unit_price AS total
        FROM ({LOAD_CLEAN_CSV}))
    SELECT file_name, count(*) AS line_count,
           count(*) FILTER (price) AS bad_price,
           count(*) FILTER (blank) AS blank_description,
           count(*) FILTER (unknown) AS missing_customer,
           count(*) FILTER (flag) AS wrong_flag,
           count(*) FILTER (total) AS wrong_total,
           count(*) FILTER (price OR blank OR unknown OR flag OR total) AS failed_lines,
           failed_lines = 0 AS passed
    FROM checked GROUP BY file_name"""

CLEAN_INVOICE_LINES = f"SELECT * FROM {CLEAN}"

CLEAN_LINES_KNOWN_CUSTOMERS = f"SELECT * FROM {clean_lines_sql('(FROM invoice_lines WHERE customer_id IS NOT NULL)')}"

KEYS_LOST_IN_CLEANING = """
    WITH keys AS (
        SELECT 'customer' AS kind, customer_id AS key_value, unit_price FROM invoice_lines
        UNION ALL SELECT 'product', stock_code, unit_price FROM invoice_lines
        UNION ALL SELECT 'invoice', invoice_no, unit_price FROM invoice_lines)
    SELECT kind, key_value, count(*) AS dropped_lines
    FROM keys ANTI JOIN (FROM keys WHERE unit_price > 0) kept USING (kind, key_value)
    WHERE key_value IS NOT NULL GROUP BY ALL"""

RETURN_MARKER_AGREEMENT = f"""
    SELECT {IS_CREDIT} AS is_credit,
           coalesce(['negative', 'zero', 'positive'][sign(quantity) + 2], 'missing') AS quantity_sign,
           coalesce(unit_price > 0, false) AS kept,
           count(*) AS line_count, count(DISTINCT invoice_no) AS invoices
    FROM invoice_lines GROUP BY ALL"""
