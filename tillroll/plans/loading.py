"""Ingestion queries: CSV loading, load audits and data cleaning."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.cleaning import CLEAN_LINES, REJECTED_RECORDS
from tillroll.operators import cleaning
from tillroll.plans.inputs import load_clean_ledger
from tillroll.runtime.scratch import new_scratch_path
from tillroll.schemas import CLEAN_LINE, RAW_LINE
from tillroll.sources import sinks
from tillroll.sources.lines import load_csv, read_csv_files
from tillroll.sources.tables import CLEAN_CSV_RECORDS, INVOICE_LINES, RAW_CSV_RECORDS


def load_raw_csv(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse raw CSV files with varying layouts, casting invalid values to null and quarantining malformed records."""
    return load_csv(
        spark,
        RAW_CSV_RECORDS.path(data_dir),
        RAW_LINE,
        output or new_scratch_path(spark, REJECTED_RECORDS),
    )


def load_clean_csv(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse pre-cleaned CSV files, keeping ``is_return`` and ``total_price`` as provided."""
    return load_csv(
        spark,
        CLEAN_CSV_RECORDS.path(data_dir),
        CLEAN_LINE,
        output or new_scratch_path(spark, REJECTED_RECORDS),
    )


def rejected_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected raw CSV records with file name, record number and reason, for correction upstream."""
    return read_csv_files(spark, RAW_CSV_RECORDS.path(data_dir), RAW_LINE).rejected()


def raw_csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count skipped, rejected and loaded records per raw file, plus values nulled by failed casts."""
    return read_csv_files(spark, RAW_CSV_RECORDS.path(data_dir), RAW_LINE).audit()


def validate_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each cleaning rule per pre-cleaned file and report whether the file passes."""
    lines = read_csv_files(spark, CLEAN_CSV_RECORDS.path(data_dir), CLEAN_LINE).lines()
    return cleaning.count_rule_violations(lines, ["file_name"])


def clean_invoice_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Clean the ledger, export it as CSV for the report and feature jobs, and return it."""
    lines = load_clean_ledger(spark, data_dir)
    sinks.export_lines(lines, output or new_scratch_path(spark, CLEAN_LINES))
    return lines


def clean_lines_known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned ledger without anonymous customers, for customer-level analysis."""
    return cleaning.clean_lines(
        INVOICE_LINES.read(spark, data_dir), keep_anonymous=False
    )


def keys_lost_in_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer, product and invoice keys that cleaning drops entirely, with their line counts."""
    return cleaning.find_dropped_keys(INVOICE_LINES.read(spark, data_dir))


def return_marker_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate credit prefix and quantity sign to show mismatches and whether cleaning drops them."""
    return cleaning.count_return_markers(INVOICE_LINES.read(spark, data_dir))
