"""DuckDB SQL fragments shared by the reference queries."""

CUTOFF = "TIMESTAMP '2011-10-01'"
KEYS = "invoice_no, customer_id, country"
IS_CREDIT = "coalesce(starts_with(invoice_no, 'C'), false)"
IS_BLANK = r"regexp_full_match(coalesce(description, ''), '[\t-\r\x1c-\x1f\x{85}\pZ]*')"

DELIVERED = "(SELECT DISTINCT * FROM line_deliveries)"
BOOKED_AND_DELIVERED = f"(FROM {DELIVERED} UNION ALL BY NAME FROM invoice_lines)"


def clean_lines_sql(source: str) -> str:
    """Build a subquery that cleans the raw lines in ``source``, a table or subquery."""
    return f"""(
        SELECT * REPLACE (
                   CASE WHEN {IS_BLANK} THEN '(No description)' ELSE description END AS description,
                   coalesce(customer_id, 'Anonymous') AS customer_id),
               {IS_CREDIT} AS is_return,
               CAST(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(33, 3)) AS total_price
        FROM {source}
        WHERE unit_price > 0)"""


def whole_days_sql(start: str, end: str) -> str:
    """Build an expression for the number of complete 24-hour periods between two timestamps."""
    return f"(epoch_us({end}) - epoch_us({start})) // 86400000000"


CLEAN = clean_lines_sql("invoice_lines")
