"""Data profiling and quality metrics for raw and cleaned invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.quality_report import clean_and_report
from tillroll.operators import profiling, quality, sketches
from tillroll.plans.inputs import load_clean_ledger, load_raw_and_clean
from tillroll.runtime.scratch import new_scratch_path
from tillroll.schemas import RAW_LINE
from tillroll.sources.lines import read_csv_files
from tillroll.sources.tables import INVOICE_LINES, RAW_CSV_RECORDS


def data_quality_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Clean the raw CSV files, profile both versions, save the report and return its 19 metrics."""
    return clean_and_report(
        spark,
        RAW_CSV_RECORDS.path(data_dir),
        output or new_scratch_path(spark, "quality_report"),
    )


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest raw lines in a deterministic order, independent of storage layout."""
    return profiling.preview(INVOICE_LINES.read(spark, data_dir), ["invoice_date"])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, non-null count and null count, before and after cleaning."""
    return profiling.column_profile(load_raw_and_clean(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the numeric and timestamp columns, including exact quartiles, before and after cleaning."""
    return profiling.describe_numeric(load_raw_and_clean(spark, data_dir))


def keys_and_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct customer, product and invoice counts and the date range, before and after cleaning."""
    return profiling.key_overview(load_raw_and_clean(spark, data_dir))


def raw_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15 quality metrics that apply to raw lines."""
    return quality.quality_metrics(INVOICE_LINES.read(spark, data_dir))


def compare_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 19 quality metrics before and after cleaning, with their deltas."""
    return quality.compare_quality(**load_raw_and_clean(spark, data_dir))


def quality_metrics_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each raw CSV file, where the file has the required columns."""
    return quality.quality_metrics_per_file(
        read_csv_files(spark, RAW_CSV_RECORDS.path(data_dir), RAW_LINE)
    )


def monthly_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defects in the raw lines by month, to show when a source's data quality degraded."""
    return quality.monthly_quality(INVOICE_LINES.read(spark, data_dir))


def credit_invoice_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of invoices (not lines) that are credit notes."""
    return quality.credit_invoice_share(INVOICE_LINES.read(spark, data_dir))


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of customers, products and invoices, per month and overall."""
    return sketches.approx_key_counts(INVOICE_LINES.read(spark, data_dir))


def approx_line_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of quantity, unit price and total price for clean lines."""
    return sketches.approx_quartiles(
        load_clean_ledger(spark, data_dir).select(
            "quantity", "unit_price", "total_price"
        )
    )
