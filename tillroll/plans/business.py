"""Business queries for sales trends, return rates, products and customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.jobs.business_report import summarize_key_metrics, write_business_report
from tillroll.operators import customers, products, sales
from tillroll.plans.inputs import load_clean_ledger
from tillroll.runtime.scratch import new_scratch_path


def business_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all dashboard tables and return the key metric for each of their rows."""
    output = output or new_scratch_path(spark, "business_report")
    return summarize_key_metrics(
        write_business_report(load_clean_ledger(spark, data_dir), output)
    )


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month, net of returns."""
    return sales.monthly_sales(_load_line_metrics(spark, data_dir))


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per week (Monday to Sunday), net of returns."""
    return sales.weekly_sales(_load_line_metrics(spark, data_dir))


def monthly_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each month's lines that are returns."""
    return sales.monthly_return_rate(_load_line_metrics(spark, data_dir))


def period_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month of peak sales and the months with the lowest and highest return rate."""
    return sales.period_extremes(_load_line_metrics(spark, data_dir))


def country_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by the percentage of their lines that are returns."""
    return sales.country_return_rate(_load_line_metrics(spark, data_dir))


def top_sold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten products by units sold."""
    return products.top_sold(_load_product_totals(spark, data_dir))


def top_returned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten products by units returned."""
    return products.top_returned(
        products.product_totals(load_clean_ledger(spark, data_dir).filter("is_return"))
    )


def top_product_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products in the top ten by both units sold and units returned."""
    return products.top_overlap(_load_product_totals(spark, data_dir))


def product_return_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare returns with sales, in units and value, for every stock code."""
    return products.return_exposure(load_clean_ledger(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value (RFM)."""
    return customers.rfm(_load_customer_totals(spark, data_dir))


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize typical RFM values and how many customers are inactive, infrequent or high-spending."""
    return customers.rfm_summary(customer_rfm(spark, data_dir))


def order_frequency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of customers and revenue by order frequency."""
    return customers.frequency_profile(_load_customer_totals(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and spend, net of returns, for each monthly cohort of new customers."""
    return customers.cohort_retention(load_clean_ledger(spark, data_dir))


def monetary_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by exact tertiles of net spend."""
    segmented_df = customers.with_segment(
        _load_customer_totals(spark, data_dir).select("customer_id", "monetary")
    )
    return segmented_df.withColumn("monetary", col("monetary").cast("double"))


def approx_monetary_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by approximate tertiles of net spend."""
    return customers.approx_segments(_load_customer_totals(spark, data_dir))


def segment_return_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the spend segments by size, revenue and return rate."""
    return customers.segment_profile(_load_customer_totals(spark, data_dir))


def _load_line_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.line_metrics(load_clean_ledger(spark, data_dir))


def _load_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_totals(load_clean_ledger(spark, data_dir))


def _load_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_totals(load_clean_ledger(spark, data_dir))
