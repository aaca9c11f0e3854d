"""DuckDB SQL reference implementations of the non-ML queries in ``deliveries``, written as full refreshes."""

from tillroll.plans.business_sql import MONTH, RETURN_RATE, REVENUE, WEEK, customers
from tillroll.plans.inputs_sql import BOOKED_AND_DELIVERED, DELIVERED, clean_lines_sql
from tillroll.plans.orders_sql import HISTORY_COLUMNS, baskets, history
from tillroll.plans.quality_sql import DEFECT_COUNTS

_ALL_LINES = clean_lines_sql(BOOKED_AND_DELIVERED)
_NEW_LINES = clean_lines_sql(DELIVERED)

MERGE_DELIVERED_LINES = f"SELECT * EXCLUDE (received_at) FROM {_ALL_LINES}"

UPSERT_BASKETS = f"SELECT * FROM {baskets(_ALL_LINES)}"

REFRESH_ORDER_HISTORY = f"SELECT {HISTORY_COLUMNS} FROM {history(_ALL_LINES)}"

REFRESH_MONTHLY_FIGURES = f"""
    SELECT {MONTH}, {RETURN_RATE}, {REVENUE},
           coalesce(sum(total_price) FILTER (delivery_id IS NOT NULL), 0)::DOUBLE AS revenue_change
    FROM {_ALL_LINES} WHERE invoice_date IS NOT NULL GROUP BY month_start"""

STREAM_CLEAN_LINES = f"SELECT * FROM {_NEW_LINES}"

STREAM_QUALITY_COUNTERS = f"""
    SELECT received_at::DATE AS received_day, count(*) AS line_count, {DEFECT_COUNTS},
           min(invoice_date) AS date_min, max(invoice_date) AS date_max
    FROM {DELIVERED} GROUP BY received_day"""

STREAM_WEEKLY_SALES = f"""
    SELECT {WEEK}, {REVENUE}, {RETURN_RATE} FROM {_NEW_LINES} WHERE invoice_date IS NOT NULL GROUP BY week_start"""

STREAM_BASKETS = f"SELECT * FROM {baskets(_NEW_LINES)}"

STREAM_CUSTOMER_RFM = f"SELECT customer_id, last_date, recency_days, frequency, monetary FROM {customers(_NEW_LINES)}"

STREAM_RETURNED_SALES = f"""
    WITH lines AS (FROM {_NEW_LINES} WHERE invoice_no IS NOT NULL AND customer_id <> 'Anonymous')
    SELECT s.delivery_id, s.invoice_no, s.customer_id, s.stock_code, s.invoice_date,
           min(r.invoice_date) AS first_return_date
    FROM lines s JOIN lines r USING (customer_id, stock_code)
    WHERE r.is_return AND NOT s.is_return
      AND r.invoice_date > s.invoice_date AND r.invoice_date <= s.invoice_date + INTERVAL 30 DAY
    GROUP BY ALL"""
