"""Revenue and return rates over time and by country.

The reports take a metrics DataFrame: ``revenue``, ``line_count`` and ``return_lines`` with ``day`` and ``country``.
The metrics are additive, so the input can be line-level or pre-aggregated, and one scan can feed all reports.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit

from tillroll.functions.dates import month_start, week_start
from tillroll.functions.numbers import percent, sum_or_zero
from tillroll.operators.frames import named_struct
from tillroll.operators.windows import with_rank

SALES_METRICS = ("revenue", "line_count", "return_lines")


def line_metrics(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute the metrics of each clean line. Revenue is signed, so returns reduce it in the period they occur."""
    return lines.select(
        *keep,
        col("invoice_date").cast("date").alias("day"),
        "country",
        col("total_price").alias("revenue"),
        lit(1).alias("line_count"),
        col("is_return").cast("int").alias("return_lines"),
    )


def sum_metrics(metrics_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute exact sums of the metrics per group. Supports streaming input."""
    return metrics_df.groupBy(*group_cols).agg(
        *[sum_or_zero(name).alias(name) for name in SALES_METRICS]
    )


def sum_by_month(metrics_df: DataFrame) -> DataFrame:
    """Sum the metrics per ``month_start``, excluding rows with a null date."""
    return sum_metrics(
        _drop_undated(metrics_df), month_start(col("day")).alias("month_start")
    )


def sum_by_week(metrics_df: DataFrame) -> DataFrame:
    """Sum the metrics per ``week_start`` (Monday), excluding rows with a null date."""
    return sum_metrics(
        _drop_undated(metrics_df), week_start(col("day")).alias("week_start")
    )


def format_for_report(totals_df: DataFrame) -> DataFrame:
    """Cast revenue to double and add ``return_pct``, the percentage of lines that are returns."""
    return totals_df.withColumns(
        {"revenue": col("revenue").cast("double"), "return_pct": _return_pct()}
    )


def monthly_sales(metrics_df: DataFrame) -> DataFrame:
    """Revenue per month, net of returns."""
    return format_for_report(sum_by_month(metrics_df)).select("month_start", "revenue")


def weekly_sales(metrics_df: DataFrame) -> DataFrame:
    """Compute revenue per week, net of returns."""
    return format_for_report(sum_by_week(metrics_df)).select("week_start", "revenue")


def monthly_return_rate(metrics_df: DataFrame) -> DataFrame:
    """Compute the line count, return line count and return percentage per month."""
    return format_for_report(sum_by_month(metrics_df)).drop("revenue")


def country_return_rate(metrics_df: DataFrame) -> DataFrame:
    """Rank non-null countries by descending return rate, breaking ties by name. The rank is stored in ``place``."""
    totals_df = sum_metrics(metrics_df.filter(col("country").isNotNull()), "country")
    return with_rank(
        format_for_report(totals_df).drop("revenue"), [desc("return_pct"), "country"]
    )


def period_extremes(metrics_df: DataFrame) -> DataFrame:
    """Find the months with peak sales and with the lowest and highest return rate, including ties."""
    revenue, rate = col("revenue"), _return_pct()
    # Revenue is ranked as an exact decimal, so it needs a separate sort column.
    candidates = array(
        named_struct(
            kind="peak_sales",
            figure=revenue.cast("double"),
            by_revenue=-revenue,
            by_rate=0,
        ),
        named_struct(
            kind="lowest_return_rate", figure=rate, by_revenue=0, by_rate=rate
        ),
        named_struct(
            kind="highest_return_rate", figure=rate, by_revenue=0, by_rate=-rate
        ),
    )
    # Each window partition has one row per calendar month, regardless of data volume.
    rank = F.rank().over(Window.partitionBy("kind").orderBy("by_revenue", "by_rate"))
    return (
        sum_by_month(metrics_df)
        .select("month_start", inline(candidates))
        .withColumn("place", rank)
        .filter(col("place") == 1)
        .select("kind", "month_start", "figure")
    )


def _drop_undated(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.filter(col("day").isNotNull())


def _return_pct() -> Column:
    return percent(col("return_lines"), col("line_count"))
