"""DuckDB SQL reference implementations of the exact queries in ``business``."""

from tillroll.plans.inputs_sql import CLEAN, whole_days_sql

MONTH = "date_trunc('month', invoice_date)::DATE AS month_start"
WEEK = "date_trunc('week', invoice_date)::DATE AS week_start"
REVENUE = "coalesce(sum(total_price), 0)::DOUBLE AS revenue"
RETURN_RATE = """
    count(*) AS line_count, count(*) FILTER (is_return) AS return_lines,
    100 * count(*) FILTER (is_return) / count(*) AS return_pct"""

_DATED = f"(FROM {CLEAN} WHERE invoice_date IS NOT NULL)"


def customers(lines: str) -> str:
    """Build a subquery that computes per-customer RFM metrics from a subquery of clean lines."""
    return f"""(
        SELECT customer_id, max(invoice_date) AS last_date,
               1 + {whole_days_sql("last_date", "max(max(invoice_date)) OVER ()")} AS recency_days,
               count(DISTINCT invoice_no) AS frequency, coalesce(sum(total_price), 0) AS spend,
               spend::DOUBLE AS monetary, count(*) AS lines, count(*) FILTER (is_return) AS return_lines
        FROM {lines} GROUP BY customer_id)"""


def _top_products_sql(predicate: str, sort_order: str) -> str:
    return f"""
        SELECT description, coalesce(sum(quantity), 0)::BIGINT AS units,
               (row_number() OVER (ORDER BY units {sort_order}, description))::INT AS place
        FROM {CLEAN} WHERE {predicate} GROUP BY description ORDER BY place LIMIT 10"""


_SEGMENTED = f"""(
    WITH everyone AS {customers(CLEAN)},
    sorted AS (SELECT list(spend ORDER BY spend) AS spends, count(*) AS n FROM everyone)
    SELECT *, CASE WHEN spend <= (SELECT spends[1 + (n - 1) // 3] FROM sorted) THEN 'Low'
                   WHEN spend <= (SELECT spends[1 + (2 * (n - 1)) // 3] FROM sorted) THEN 'Medium'
                   ELSE 'High' END AS segment
    FROM everyone)"""

MONTHLY_SALES = f"SELECT {MONTH}, {REVENUE} FROM {_DATED} GROUP BY month_start"

WEEKLY_SALES = f"SELECT {WEEK}, {REVENUE} FROM {_DATED} GROUP BY week_start"

MONTHLY_RETURN_RATE = (
    f"SELECT {MONTH}, {RETURN_RATE} FROM {_DATED} GROUP BY month_start"
)

PERIOD_EXTREMES = f"""
    WITH months AS (SELECT {MONTH}, {REVENUE}, {RETURN_RATE} FROM {_DATED} GROUP BY month_start)
    SELECT 'peak_sales' AS kind, month_start, revenue AS figure
    FROM months WHERE revenue = (SELECT max(revenue) FROM months)
    UNION ALL SELECT 'lowest_return_rate', month_start, return_pct
    FROM months WHERE return_pct = (SELECT min(return_pct) FROM months)
    UNION ALL SELECT 'highest_return_rate', month_start, return_pct
    FROM months WHERE return_pct = (SELECT max(return_pct) FROM months)"""

COUNTRY_RETURN_RATE = f"""
    SELECT country, {RETURN_RATE}, (row_number() OVER (ORDER BY return_pct DESC, country))::INT AS place
    FROM {CLEAN} WHERE country IS NOT NULL GROUP BY country"""

TOP_SOLD_PRODUCTS = _top_products_sql("NOT is_return", "DESC")

TOP_RETURNED_PRODUCTS = _top_products_sql("is_return", "ASC")

TOP_PRODUCT_OVERLAP = f"""
    SELECT description, s.units AS units_sold, r.units AS units_returned,
           s.place AS sold_place, r.place AS returned_place
    FROM ({TOP_SOLD_PRODUCTS}) s JOIN ({TOP_RETURNED_PRODUCTS}) r USING (description)"""

PRODUCT_RETURN_EXPOSURE = f"""
    SELECT stock_code,
           coalesce(sum(quantity) FILTER (NOT is_return), 0)::BIGINT AS units_sold,
           coalesce(sum(quantity) FILTER (is_return), 0)::BIGINT AS units_returned,
           coalesce(sum(total_price) FILTER (NOT is_return), 0)::DOUBLE AS value_sold,
           coalesce(sum(total_price) FILTER (is_return), 0)::DOUBLE AS value_returned,
           CASE WHEN units_sold > 0 THEN -units_returned / units_sold END AS returned_share
    FROM {CLEAN} WHERE stock_code IS NOT NULL GROUP BY stock_code"""

CUSTOMER_RFM = (
    f"SELECT customer_id, recency_days, frequency, monetary FROM {customers(CLEAN)}"
)

RFM_SUMMARY = f"""
    SELECT count(*) AS customers, median(recency_days) AS median_recency, median(frequency) AS median_frequency,
           median(monetary) AS median_monetary, count(*) FILTER (recency_days > 300) AS idle_customers,
           count(*) FILTER (frequency IN (1, 2)) AS occasional_customers,
           count(*) FILTER (spend > 4000) AS big_spenders
    FROM {customers(CLEAN)}"""

ORDER_FREQUENCY_PROFILE = f"""
    SELECT frequency, count(*) AS customers, sum(spend)::DOUBLE AS revenue FROM {customers(CLEAN)} GROUP BY frequency"""

MONETARY_SEGMENTS = f"SELECT customer_id, monetary, segment FROM {_SEGMENTED}"

SEGMENT_RETURN_PROFILE = f"""
    SELECT segment, count(*) AS customers, sum(spend)::DOUBLE AS revenue, min(monetary) AS min_monetary,
           max(monetary) AS max_monetary, sum(lines)::BIGINT AS line_count,
           100 * sum(return_lines)::BIGINT / line_count AS return_pct
    FROM {_SEGMENTED} GROUP BY segment"""

BUSINESS_REPORT = f"""
    SELECT 'monthly_sales' AS section, strftime(month_start, '%Y-%m') AS item, revenue AS figure
    FROM ({MONTHLY_SALES})
    UNION ALL SELECT 'weekly_sales', strftime(week_start, '%Y-%m-%d'), revenue FROM ({WEEKLY_SALES})
    UNION ALL SELECT 'monthly_return_rate', strftime(month_start, '%Y-%m'), return_pct FROM ({MONTHLY_RETURN_RATE})
    UNION ALL SELECT 'country_return_rate', country, return_pct FROM ({COUNTRY_RETURN_RATE})
    UNION ALL SELECT 'top_sold_products', description, units FROM ({TOP_SOLD_PRODUCTS})
    UNION ALL SELECT 'top_returned_products', description, units FROM ({TOP_RETURNED_PRODUCTS})
    UNION ALL SELECT 'monetary_segments', segment, count(*) FROM {_SEGMENTED} GROUP BY segment"""

CUSTOMER_COHORT_RETENTION = f"""
    WITH lines AS (SELECT *, {MONTH} FROM {_DATED} WHERE customer_id <> 'Anonymous'),
    cohorts AS (
        SELECT customer_id, min(month_start) AS cohort_month, count(*) OVER (PARTITION BY min(month_start)) AS size
        FROM lines WHERE NOT is_return GROUP BY customer_id)
    SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since, size AS cohort_size,
           count(DISTINCT customer_id) FILTER (NOT is_return) AS active_customers,
           active_customers / size AS retention, {REVENUE}
    FROM lines JOIN cohorts USING (customer_id) WHERE month_start >= cohort_month GROUP BY 1, 2, 3"""
