"""Customer recency, frequency and monetary value (RFM) metrics, and segmentation by spend.

The reports take *customer totals* as input, in which spend is still an exact decimal.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    months_between,
    when,
)

from tillroll.functions.dates import days, month_start, whole_days_between
from tillroll.functions.numbers import percent, sum_or_zero
from tillroll.operators import quantiles
from tillroll.operators.frames import unpivot_numeric, union_all
from tillroll.operators.sketches import estimate_quantiles
from tillroll.runtime.scratch import materialize
from tillroll.schemas import ANONYMOUS

IDLE_AFTER_DAYS = 300
OCCASIONAL_ORDERS = (1, 2)
BIG_SPEND = 4000


def customer_totals(lines: DataFrame) -> DataFrame:
    """Aggregate latest timestamp, net spend and invoice, line and return line counts per customer.

    Credit notes are included.
    """
    return lines.groupBy("customer_id").agg(
        *_activity_aggregates(),
        count_distinct("invoice_no").alias("frequency"),
        count("*").alias("line_count"),
        count_if("is_return").alias("return_lines"),
    )


def running_customer_totals(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Aggregate latest timestamp, spend and frequency per customer over a stream.

    Streaming does not support distinct counts, so ``invoices`` must be unique on ``customer_id`` and ``invoice_no``.
    """
    return (
        union_all(
            [lines.select("customer_id", "invoice_date", "total_price"), invoices]
        )
        .groupBy("customer_id")
        .agg(*_activity_aggregates(), count("invoice_no").alias("frequency"))
    )


def with_recency(totals: DataFrame) -> DataFrame:
    """Add ``recency_days``: whole days from a customer's latest invoice to one day after the latest invoice overall."""
    as_of = totals.agg(F.max("last_date")).scalar() + days(1)
    return totals.withColumn(
        "recency_days", whole_days_between(col("last_date"), as_of)
    )


def rfm_columns() -> list[Column]:
    """Return the recency, frequency and monetary output columns."""
    return [col("recency_days"), col("frequency"), col("monetary").cast("double")]


def rfm(totals: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value."""
    totals = materialize(
        totals.select("customer_id", "last_date", "frequency", "monetary")
    )
    return with_recency(totals).select("customer_id", *rfm_columns())


def rfm_summary(customers: DataFrame) -> DataFrame:
    """Summarise ``rfm`` output with exact medians and counts of idle, occasional and high-spending customers."""
    values = unpivot_numeric(
        customers, ["recency_days", "frequency", "monetary"], "measure"
    )
    measure, value = col("measure"), col("value")
    is_flagged = (
        when(measure == "recency_days", value > IDLE_AFTER_DAYS)
        .when(measure == "frequency", value.isin(*OCCASIONAL_ORDERS))
        .otherwise(value > BIG_SPEND)
    )
    measure_stats = (
        quantiles.cumulative_distribution(
            quantiles.value_counts(values, "value", ["measure"]), ["measure"]
        )
        .groupBy("measure")
        .agg(
            F.max("total").alias("customers"),
            quantiles.quantile(quantiles.MEDIAN).alias("median"),
            sum_or_zero(when(is_flagged, col("weight"))).alias("standing_out"),
        )
    )

    def get_stat(stat_name: str, measure_name: str) -> Column:
        return F.max(when(measure == measure_name, col(stat_name)))

    return measure_stats.agg(
        get_stat("customers", "frequency").alias("customers"),
        get_stat("median", "recency_days").alias("median_recency"),
        get_stat("median", "frequency").alias("median_frequency"),
        get_stat("median", "monetary").alias("median_monetary"),
        get_stat("standing_out", "recency_days").alias("idle_customers"),
        get_stat("standing_out", "frequency").alias("occasional_customers"),
        get_stat("standing_out", "monetary").alias("big_spenders"),
    )


def frequency_profile(totals: DataFrame) -> DataFrame:
    """Return the customer count and total revenue for each invoice frequency."""
    return totals.groupBy("frequency").agg(
        count("*").alias("customers"), F.sum("monetary").cast("double").alias("revenue")
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute active customers, retention and net revenue by first-purchase month and ``months_since``.

    Excludes anonymous and undated lines, customers with no purchases, and returns before the cohort month.
    """
    month = col("month")
    cohort = col("cohort_month")
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        lines.filter(isnotnull("invoice_date") & (col("customer_id") != ANONYMOUS))
        .groupBy("customer_id", month_start(col("invoice_date")).alias("month"))
        .agg(
            bool_or(~col("is_return")).alias("bought"),
            F.sum("total_price").alias("spend"),
        )
        .withColumn(
            "cohort_month",
            F.min(when(col("bought"), month)).over(Window.partitionBy("customer_id")),
        )
        .filter(month >= cohort)
        .groupBy(
            "cohort_month",
            months_between(month, cohort).cast("int").alias("months_since"),
        )
        .agg(
            count_if("bought").alias("active_customers"),
            sum_or_zero("spend").cast("double").alias("revenue"),
        )
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "retention",
            "revenue",
        )
    )


def with_segment(totals: DataFrame) -> DataFrame:
    """Add ``segment``: Low, Medium or High by exact, right-closed spend tertiles. Ties share a segment."""
    totals = materialize(totals)
    spend_distribution = quantiles.cumulative_distribution(
        quantiles.value_counts(totals, "monetary")
    )
    low_cut, high_cut = spend_distribution.agg(
        *map(quantiles.lower_quantile, quantiles.TERTILES)
    ).first()
    return totals.withColumn("segment", _segment_label(low_cut, high_cut))


def approx_segments(totals: DataFrame) -> DataFrame:
    """Assign segments by approximate tertiles to avoid a sort. Every row includes the two cut points used."""
    spend = materialize(totals.select("customer_id", col("monetary").cast("double")))
    cuts = estimate_quantiles(spend.select("monetary"), quantiles.TERTILES).first().cuts
    low_cut, high_cut = cuts or (None, None)
    return spend.withColumns(
        {
            "low_cut": lit(low_cut).cast("double"),
            "high_cut": lit(high_cut).cast("double"),
            "segment": _segment_label(low_cut, high_cut),
        }
    )


def segment_profile(totals: DataFrame) -> DataFrame:
    """Compute the size, revenue, spend range and return rate of each non-empty segment."""
    return (
        with_segment(totals.select("monetary", "line_count", "return_lines"))
        .groupBy("segment")
        .agg(
            count("*").alias("customers"),
            F.sum("monetary").cast("double").alias("revenue"),
            F.min("monetary").cast("double").alias("min_monetary"),
            F.max("monetary").cast("double").alias("max_monetary"),
            F.sum("line_count").alias("line_count"),
            percent(F.sum("return_lines"), F.sum("line_count")).alias("return_pct"),
        )
    )


def _activity_aggregates() -> list[Column]:
    return [
        F.max("invoice_date").alias("last_date"),
        sum_or_zero("total_price").alias("monetary"),
    ]


def _segment_label(
    low_cut: Decimal | float | None, high_cut: Decimal | float | None
) -> Column:
    spend = col("monetary")
    return (
        when(spend <= lit(low_cut), "Low")
        .when(spend <= lit(high_cut), "Medium")
        .otherwise("High")
    )
