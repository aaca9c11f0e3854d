"""Business report job that writes aggregate tables for a dashboard."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tillroll.functions.dates import month_label
from tillroll.operators import customers, products, sales
from tillroll.operators.frames import union_all
from tillroll.runtime import files
from tillroll.runtime.scratch import materialize
from tillroll.sources import sinks


def write_business_report(lines: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write sales trends, return rates, top products and customer segments, and return the tables by name.

    The clean lines are scanned three times, to aggregate by day and country, by product and by customer. All
    report sections are derived from those aggregates.
    """
    daily_totals = materialize(
        sales.sum_metrics(sales.line_metrics(lines), "day", "country")
    )
    product_units = materialize(
        products.product_totals(lines).drop("value_sold", "value_returned")
    )
    segmented = customers.with_recency(
        customers.with_segment(customers.customer_totals(lines))
    )
    rfm = sinks.write_table(
        segmented.select("customer_id", *customers.rfm_columns(), "segment"),
        files.join(output, "customers"),
    )
    sections = {
        "monthly_sales": sales.monthly_sales(daily_totals),
        "weekly_sales": sales.weekly_sales(daily_totals),
        "monthly_return_rate": sales.monthly_return_rate(daily_totals),
        "country_return_rate": sales.country_return_rate(daily_totals),
        "top_sold_products": products.top_sold(product_units),
        "top_returned_products": products.top_returned(product_units),
        "monetary_segments": rfm.groupBy("segment").agg(count("*").alias("customers")),
    }
    return {**sinks.write_tables(sections, output), "customers": rfm}


def summarize_key_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the key metric of every row in the report sections as ``section``, ``item`` and ``figure``."""
    month = month_label(col("month_start"))
    section_columns = {
        "monthly_sales": (month, "revenue"),
        "weekly_sales": (col("week_start").cast("string"), "revenue"),
        "monthly_return_rate": (month, "return_pct"),
        "country_return_rate": (col("country"), "return_pct"),
        "top_sold_products": (col("description"), "units"),
        "top_returned_products": (col("description"), "units"),
        "monetary_segments": (col("segment"), "customers"),
    }
    return union_all(
        tables[section].select(
            lit(section).alias("section"),
            dimension.alias("item"),
            col(metric).cast("double").alias("figure"),
        )
        for section, (dimension, metric) in section_columns.items()
    )
