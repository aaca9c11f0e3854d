"""DuckDB reference SQL for the queries in ``orders``."""

from tillroll.plans.inputs_sql import CLEAN, CUTOFF, KEYS, whole_days_sql
from tillroll.plans.loading_sql import LOAD_CLEAN_CSV


def baskets(lines: str) -> str:
    """Build a subquery that aggregates a subquery of clean lines into baskets."""
    return f"""(
        SELECT {KEYS}, coalesce(sum(quantity), 0)::BIGINT AS basket_size,
               count(DISTINCT stock_code) AS unique_products,
               (1000 * sum(unit_price))::DOUBLE / (1000 * count(unit_price)) AS avg_price,
               max(unit_price)::DOUBLE AS max_price, min(unit_price)::DOUBLE AS min_price,
               coalesce(sum(total_price), 0)::DOUBLE AS total_value,
               count(*) FILTER (unit_price < 1) / count(*) AS cheap_item_share,
               max(invoice_date) AS invoice_date, coalesce(bool_or(is_return), false) AS is_return
        FROM {lines}
        WHERE invoice_no IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL
        GROUP BY {KEYS})"""


def history(lines: str) -> str:
    """Build a subquery that aggregates a subquery of clean lines into baskets with customer order history."""
    return f"""(
        SELECT *, row_number() OVER so_far - 1 AS past_orders,
               (sum(is_return::INT) OVER so_far - is_return::INT)::BIGINT AS past_returns,
               past_returns / nullif(past_orders, 0) AS return_rate,
               lag(invoice_date) OVER so_far AS prev_date,
               {whole_days_sql("prev_date", "invoice_date")} AS gap_days
        FROM {baskets(lines)}
        WINDOW so_far AS (PARTITION BY customer_id ORDER BY invoice_date NULLS LAST, invoice_no, country))"""


def _features_sql(lines: str) -> str:
    return f"""(
        SELECT {KEYS}, basket_size, unique_products, avg_price, max_price, min_price, total_value,
               cheap_item_share, invoice_date, is_return,
               unique_products / nullif(abs(basket_size), 0) AS diversity,
               month(invoice_date)::INT AS month, (isodow(invoice_date) - 1)::INT AS weekday,
               hour(invoice_date)::INT AS hour, coalesce(isodow(invoice_date) > 5, false)::INT AS is_weekend,
               quarter(invoice_date)::INT AS quarter, past_orders, past_returns, return_rate, prev_date,
               coalesce(gap_days, median(gap_days) OVER ()) AS recency,
               abs(basket_size) AS abs_basket_size, abs(total_value) AS abs_total_value
        FROM {history(lines)})"""


HISTORY_COLUMNS = (
    f"{KEYS}, invoice_date, past_orders, past_returns, return_rate, prev_date, gap_days"
)

_SPLIT = f"CASE WHEN invoice_date < {CUTOFF} THEN 'train' ELSE 'test' END"
_TRACEABLE = (
    f"(FROM {CLEAN} WHERE invoice_no IS NOT NULL AND customer_id <> 'Anonymous')"
)
_FEATURE_TYPES = {
    "country": "string",
    "unique_products": "bigint",
    **dict.fromkeys(
        ["avg_price", "max_price", "min_price", "cheap_item_share", "diversity"],
        "double",
    ),
    **dict.fromkeys(["month", "weekday", "hour", "is_weekend", "quarter"], "int"),
    "recency": "double",
    "abs_basket_size": "bigint",
    "abs_total_value": "double",
}
_NUMERIC_FEATURES = ", ".join(name for name in _FEATURE_TYPES if name != "country")

AGGREGATE_BASKETS = f"SELECT * FROM {baskets(CLEAN)}"

ORDER_FEATURES = f"SELECT * FROM {_features_sql(CLEAN)}"

BUILD_MODEL_DATASET = f"""
    SELECT {KEYS}, {_NUMERIC_FEATURES}, is_return::INT AS label, {_SPLIT} AS split
    FROM {_features_sql(f"({LOAD_CLEAN_CSV})")}"""

BASKET_CALENDAR_AND_MAGNITUDE = f"""
    SELECT {KEYS}, month, weekday, hour, is_weekend, quarter, abs_basket_size, abs_total_value, diversity
    FROM {_features_sql(CLEAN)}"""

CUSTOMER_ORDER_HISTORY = f"SELECT {HISTORY_COLUMNS} FROM {history(CLEAN)}"

ORDER_HISTORY_CARRY_OVER = f"""
    SELECT {KEYS}, past_orders,
           lag(past_returns + is_return::INT, 1, 0) OVER (ORDER BY customer_id, past_orders) AS past_returns,
           return_rate
    FROM {history(CLEAN)}"""

IMPUTE_RECENCY = f"""
    SELECT {KEYS}, gap_days, coalesce(gap_days, median(gap_days) OVER ()) AS recency,
           coalesce(gap_days, median(gap_days) FILTER (invoice_date < {CUTOFF}) OVER ()) AS recency_train_fit
    FROM {history(CLEAN)}"""

ENCODE_COUNTRY = f"""
    SELECT {KEYS}, (dense_rank() OVER (ORDER BY country) - 1)::INT AS country_code,
           bool_or({_SPLIT} = 'train') OVER (PARTITION BY country) AS seen_in_train
    FROM {baskets(CLEAN)}"""

DATASET_SHAPES = f"""
    WITH orders AS {baskets(CLEAN)}
    SELECT 'raw' AS dataset, count(*) AS row_count, 8 AS column_count FROM invoice_lines
    UNION ALL SELECT 'clean', count(*), 10 FROM {CLEAN}
    UNION ALL SELECT 'baskets', count(*), 25 FROM orders
    UNION ALL SELECT 'features', count(*), 15 FROM orders
    UNION ALL SELECT 'train', count(*), 15 FROM orders WHERE {_SPLIT} = 'train'
    UNION ALL SELECT 'test', count(*), 15 FROM orders WHERE {_SPLIT} = 'test'"""

CLASS_BALANCE = f"""
    SELECT split, label, count(*) AS baskets, (count(*) / sum(count(*)) OVER (PARTITION BY split))::DOUBLE AS share
    FROM (SELECT unnest([{_SPLIT}, 'all']) AS split, is_return::INT AS label FROM {baskets(CLEAN)})
    GROUP BY split, label"""

MODEL_FEATURE_PROFILE = f"WITH orders AS MATERIALIZED {_features_sql(CLEAN)} " + " UNION ALL ".join(
    f"""SELECT '{split}' AS dataset, '{name}' AS column_name, '{data_type}' AS data_type,
               count({name}) AS non_null_count, count(*) FILTER ({name} IS NULL) AS null_count
        FROM orders WHERE {_SPLIT} = '{split}'"""
    for split in ("train", "test")
    for name, data_type in _FEATURE_TYPES.items()
)

FEATURE_LEAKAGE_SCREEN = f"""
    WITH wide AS (
        SELECT is_return, COLUMNS(* EXCLUDE (is_return))::DOUBLE
        FROM (SELECT is_return, basket_size, total_value, {_NUMERIC_FEATURES} FROM {_features_sql(CLEAN)})
        UNION ALL BY NAME SELECT NULL AS is_return),
    ranked AS (
        SELECT feature, is_return, v,
               rank() OVER (PARTITION BY feature ORDER BY v NULLS LAST)
                   + (count(*) OVER (PARTITION BY feature, v) - 1) / 2 AS mid_rank
        FROM wide UNPIVOT INCLUDE NULLS (v FOR feature IN (basket_size, total_value, {_NUMERIC_FEATURES}))),
    sums AS (
        SELECT feature, count(v) AS baskets, count(v) FILTER (is_return) AS p,
               sum(mid_rank) FILTER (is_return AND v IS NOT NULL) AS rank_sum
        FROM ranked GROUP BY feature)
    SELECT feature, baskets, (rank_sum - p * (p + 1) / 2) / nullif(p * (baskets - p), 0) AS roc_auc,
           greatest(roc_auc, 1 - roc_auc) AS separation
    FROM sums"""

RETURNED_WITHIN_30_DAYS = f"""
    WITH lines AS MATERIALIZED {_TRACEABLE},
    sales AS (
        SELECT {KEYS}, invoice_date, EXISTS (
            FROM lines r
            WHERE r.is_return AND r.customer_id = s.customer_id AND r.stock_code = s.stock_code
              AND r.invoice_date > s.invoice_date
              AND r.invoice_date <= s.invoice_date + INTERVAL 30 DAY) AS came_back
        FROM lines s WHERE NOT is_return AND country IS NOT NULL)
    SELECT {KEYS}, max(invoice_date) AS invoice_date,
           CASE WHEN max(invoice_date) + INTERVAL 30 DAY <= (SELECT max(invoice_date) FROM {CLEAN})
                THEN max(came_back::INT) END AS label
    FROM sales GROUP BY {KEYS}"""

MATCH_RETURNS_TO_SALES = f"""
    WITH lines AS MATERIALIZED {_TRACEABLE}
    SELECT r.invoice_no, r.customer_id, r.stock_code, r.quantity, r.invoice_date, sale_invoice_no, sale_date,
           {whole_days_sql("sale_date", "r.invoice_date")} AS delay_days
    FROM (FROM lines WHERE is_return) r LEFT JOIN LATERAL (
        SELECT s.invoice_no AS sale_invoice_no, s.invoice_date AS sale_date
        FROM lines s
        WHERE NOT s.is_return AND s.customer_id = r.customer_id AND s.stock_code = r.stock_code
          AND s.invoice_date < r.invoice_date
        ORDER BY s.invoice_date DESC, s.invoice_no LIMIT 1) ON true"""

RETURN_DELAY_PROFILE = f"""
    SELECT delay_days, count(*) AS return_lines, max(share) AS cumulative_share
    FROM (SELECT delay_days, cume_dist() OVER (ORDER BY delay_days) AS share
          FROM ({MATCH_RETURNS_TO_SALES}) WHERE delay_days IS NOT NULL)
    GROUP BY delay_days"""

CANCELLED_ORDERS = f"""
    WITH contents AS (
        SELECT {KEYS}, min(units) AS least, max(units) AS most,
               list((stock_code, unit_price, abs(units)) ORDER BY stock_code, unit_price) AS content
        FROM (SELECT {KEYS}, stock_code, unit_price, sum(quantity) AS units, count(quantity) = count(*) AS counted
              FROM {_TRACEABLE} GROUP BY {KEYS}, stock_code, unit_price)
        GROUP BY {KEYS} HAVING bool_and(counted AND stock_code IS NOT NULL)),
    orders AS MATERIALIZED (FROM {baskets(CLEAN)} JOIN contents USING ({KEYS})),
    pointed AS (
        SELECT s.invoice_no, customer_id, country, s.invoice_date, s.basket_size, s.total_value,
               c.invoice_no AS credit_invoice_no, c.invoice_date AS credit_date
        FROM orders s JOIN orders c USING (customer_id, country, content)
        WHERE NOT s.is_return AND s.least > 0 AND c.is_return AND c.most < 0 AND s.invoice_date < c.invoice_date
        QUALIFY row_number() OVER (
            PARTITION BY c.invoice_no, customer_id, country ORDER BY s.invoice_date DESC, s.invoice_no) = 1)
    FROM pointed QUALIFY row_number() OVER (PARTITION BY {KEYS} ORDER BY credit_date, credit_invoice_no) = 1"""

FEATURE_DRIFT_REPORT = f"""
    WITH orders AS MATERIALIZED (
        SELECT *, invoice_date < {CUTOFF} AS trains, date_trunc('month', invoice_date)::DATE AS own_month
        FROM {_features_sql(CLEAN)} WHERE invoice_date IS NOT NULL),
    sides AS (
        SELECT *, unnest(if(trains, (SELECT list(DISTINCT own_month) FROM orders WHERE NOT trains), [own_month]))
            AS month_start
        FROM orders),
    cells AS (
        SELECT month_start, trains, feature, round(v, 9) AS v, NULL AS country
        FROM (SELECT month_start, trains, COLUMNS(* EXCLUDE (month_start, trains))::DOUBLE
              FROM (SELECT month_start, trains, {_NUMERIC_FEATURES} FROM sides))
        UNPIVOT INCLUDE NULLS (v FOR feature IN ({_NUMERIC_FEATURES}))
        UNION ALL SELECT month_start, trains, 'country', NULL, country FROM sides),
    counts AS (
        SELECT month_start, feature, v, v IS NOT NULL OR country IS NOT NULL AS filled,
               count(*) FILTER (trains) AS t, count(*) FILTER (NOT trains) AS m
        FROM cells GROUP BY month_start, feature, v, country),
    shares AS (
        SELECT *, if(feature = 'country', t, sum(t) OVER so_far) / nullif(sum(t) OVER side, 0)
                - if(feature = 'country', m, sum(m) OVER so_far) / nullif(sum(m) OVER side, 0) AS gap
        FROM counts WINDOW side AS (PARTITION BY month_start, feature, filled), so_far AS (side ORDER BY v))
    SELECT month_start, feature,
           sum(if(filled, t, 0))::BIGINT AS train_values, sum(if(filled, 0, t))::BIGINT AS train_nulls,
           sum(if(filled, m, 0))::BIGINT AS month_values, sum(if(filled, 0, m))::BIGINT AS month_nulls,
           if(feature = 'country', sum(abs(gap)) FILTER (filled) / 2, max(abs(gap)) FILTER (filled)) AS distance
    FROM shares GROUP BY month_start, feature"""
