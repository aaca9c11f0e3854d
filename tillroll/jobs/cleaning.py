"""Cleaning job that turns raw files into the clean lines used by every report and model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_lines
from tillroll.runtime import files
from tillroll.schemas import RAW_LINE
from tillroll.sources import sinks
from tillroll.sources.lines import load_lines

CLEAN_LINES = "clean_lines"
REJECTED_RECORDS = "rejected_records"

# Jobs that read clean lines write rejected records separately, so they can share an output directory with this job.
CLEAN_REJECTED_RECORDS = "clean_rejected_records"


def clean_files(
    spark: SparkSession,
    raw_path: str,
    output: str,
    *,
    keep_anonymous: bool = True,
    date_formats: Sequence[str] = (),
) -> str:
    """Write ``clean_lines`` (CSV) and ``rejected_records`` under ``output`` and return the clean lines path."""
    load_and_clean(
        spark,
        raw_path,
        output,
        keep_anonymous=keep_anonymous,
        date_formats=date_formats,
    )
    return files.join(output, CLEAN_LINES)


def load_and_clean(
    spark: SparkSession,
    raw_path: str,
    output: str,
    *,
    keep_anonymous: bool = True,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Write the same outputs as ``clean_files``, but return the raw lines for reuse without reparsing."""
    clean_path = files.join(output, CLEAN_LINES)
    if files.is_same_path(spark, raw_path, clean_path):
        raise ValueError(f"The clean lines would replace their own input, {raw_path}")
    raw_lines = load_lines(
        spark,
        raw_path,
        RAW_LINE,
        files.join(output, REJECTED_RECORDS),
        date_formats=date_formats,
    )
    sinks.export_lines(
        clean_lines(raw_lines, keep_anonymous=keep_anonymous), clean_path
    )
    return raw_lines
