"""Ingestion of third-party exports with varying directory layouts, quoting and date formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, split, try_element_at

from tillroll.jobs.cleaning import REJECTED_RECORDS
from tillroll.operators.date_formats import COMMON_FORMATS, DateFormatDetector
from tillroll.runtime import files
from tillroll.schemas import RAW_LINE
from tillroll.sources import sinks
from tillroll.sources.lines import load_csv

RAW_LINES = "raw_lines"


def import_csv_tree(
    spark: SparkSession, root: str, output: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Ingest all files under ``root``, write the typed ``raw_lines`` and ``rejected_records``, and return the lines.

    Each line includes its ``file_name`` (relative to ``root``) and ``folder`` (the file's parent directory name).
    """
    if f"{files.to_uri(spark, output)}/".startswith(f"{files.to_uri(spark, root)}/"):
        raise ValueError(f"The output would lie within its own input, {root}")
    lines = load_csv(
        spark,
        root,
        RAW_LINE,
        files.join(output, REJECTED_RECORDS),
        date_formats=date_formats,
    )
    parent_dir = try_element_at(split("file_name", "/"), lit(-2))
    return sinks.write_table(
        lines.select(parent_dir.alias("folder"), "*"), files.join(output, RAW_LINES)
    )


def parse_dates_by_file(
    df: DataFrame, report_path: str, candidate_formats: Sequence[str] = COMMON_FORMATS
) -> DataFrame:
    """Parse ``date_text`` using each file's detected format and write a format report. See ``DateFormatDetector``."""
    detector = DateFormatDetector(df, candidate_formats)
    sinks.write_table(detector.report(), report_path)
    return detector.with_dates(df)
