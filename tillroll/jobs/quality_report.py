"""Data quality report job: profile raw and cleaned lines and compare their quality metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.jobs.cleaning import CLEAN_LINES, CLEAN_REJECTED_RECORDS, load_and_clean
from tillroll.operators import profiling, quality
from tillroll.runtime import files
from tillroll.runtime.concurrency import run_concurrently
from tillroll.runtime.scratch import materialize
from tillroll.schemas import CLEAN_LINE, RAW_LINE
from tillroll.sources import sinks
from tillroll.sources.lines import load_lines

COMPARISON = "quality_comparison"


def write_quality_report(
    spark: SparkSession,
    raw_path: str,
    clean_path: str,
    report_path: str,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Profile and compare both inputs, and return the comparison with formatted percentages.

    Writes ``quality_comparison`` to ``report_path`` as CSV, along with ``columns``, ``numeric_summary``,
    ``keys_and_dates`` and each input's preview and rejected records as Parquet.
    """
    inputs = {"raw": (raw_path, RAW_LINE), "clean": (clean_path, CLEAN_LINE)}
    for name, (path, _) in inputs.items():
        files.require_path(spark, path, f"{name} lines")

    def load_input(name: str) -> DataFrame:
        rejected_path = files.join(report_path, f"{name}_rejected_records")
        return load_lines(
            spark, *inputs[name], rejected_path, reused=True, date_formats=date_formats
        )

    return _publish(run_concurrently(spark, load_input, inputs), report_path)


def clean_and_report(
    spark: SparkSession, raw_path: str, output: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Clean the raw files as ``clean_files`` does and write the quality ``report``, parsing the raw files only once."""
    raw_df = load_and_clean(spark, raw_path, output, date_formats=date_formats)
    rejected_path = files.join(output, CLEAN_REJECTED_RECORDS)
    clean_df = load_lines(
        spark, files.join(output, CLEAN_LINES), CLEAN_LINE, rejected_path, reused=True
    )
    return _publish({"raw": raw_df, "clean": clean_df}, files.join(output, "report"))


def write_comparison(raw_df: DataFrame, clean_df: DataFrame, path: str) -> DataFrame:
    """Write the formatted comparison as a single CSV file under ``path`` and return the unformatted comparison."""
    comparison_df = materialize(quality.compare_quality(raw_df, clean_df))
    sinks.write_csv(quality.format_comparison(comparison_df), path)
    return comparison_df


def _publish(datasets: Mapping[str, DataFrame], report_path: str) -> DataFrame:
    def compare() -> DataFrame:
        comparison_df = write_comparison(
            datasets["raw"], datasets["clean"], files.join(report_path, COMPARISON)
        )
        keys_and_dates_df = comparison_df.filter(
            col("metric").isin(*quality.KEY_COUNTS, *quality.DATE_RANGE)
        )
        sinks.write_table(keys_and_dates_df, files.join(report_path, "keys_and_dates"))
        return quality.with_formatted_percentages(comparison_df)

    def profile() -> None:
        profiles = {
            **{
                f"{name}_preview": profiling.preview(df, ["invoice_date"])
                for name, df in datasets.items()
            },
            "columns": profiling.column_profile(datasets),
            "numeric_summary": profiling.describe_numeric(datasets),
        }
        sinks.write_tables(profiles, report_path)

    return run_concurrently(
        datasets["raw"].sparkSession, lambda task: task(), [compare, profile]
    )[compare]
