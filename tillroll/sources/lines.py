"""Loaders for invoice lines in any supported storage format."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.operators.conform import conform_to_schema
from tillroll.operators.csv_records import CsvFiles
from tillroll.operators.date_formats import DateFormatDetector, with_dates_as_text
from tillroll.operators.frames import empty_df
from tillroll.runtime import files
from tillroll.runtime.scratch import write_and_reload
from tillroll.sources import sinks
from tillroll.sources.csv_tree import read_csv_tree

log = logging.getLogger(__name__)


def load_lines(
    spark: SparkSession,
    path: str,
    schema: StructType,
    rejected_path: str,
    *,
    reused: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Load lines with exactly the columns of ``schema``, and write rejected records to ``rejected_path``.

    The path may hold CSV files with headers, a Parquet table of CSV records, a Parquet table of lines or the output of
    ``sinks.export_lines``. An export is reparsed on every action unless ``reused`` is set. For ``date_formats``, see
    ``load_csv``; a table of lines has no source files to detect formats for, so it uses the first format.
    """
    files.require_path(spark, path, "invoice lines")
    if files.exists(spark, files.join(path, "_temporary")):
        raise FileNotFoundError(
            f"Cannot read invoice lines: {path} is the output of a job that has not finished"
        )
    if files.exists(spark, files.join(path, sinks.EXPORT_MARKER)):
        export_df = sinks.read_csv(spark, path, schemas.CLEAN_LINE).select(schema.names)
        lines = write_and_reload(export_df, "exported") if reused else export_df
    elif (
        _is_parquet_table(spark, path)
        and "csv_record" not in (parquet_df := spark.read.parquet(path)).columns
    ):
        lines = conform_to_schema(
            parquet_df,
            schema,
            add_missing=True,
            time_pattern=next(iter(date_formats), None),
        )
    else:
        return load_csv(
            spark, path, schema, rejected_path, date_formats=date_formats
        ).drop("file_name")
    sinks.write_table(empty_df(spark, schemas.REJECTED_RECORD), rejected_path)
    return lines


def load_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    rejected_path: str,
    *,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Load typed lines and their ``file_name`` from CSV files with headers, parsing the text only once.

    Rejected records are written to ``rejected_path``. Dates are ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy H:mm``; if
    ``date_formats`` is given, the best match is used for each file. Rejected records and unparseable dates are
    logged as warnings.
    """
    csv = read_csv_files(
        spark, path, with_dates_as_text(schema) if date_formats else schema, reused=True
    )
    sinks.write_table(csv.rejected(), rejected_path)
    audit = csv.audit(by=[]).first()
    if audit.rejected:
        log.warning(
            "%d records of %s were rejected; see %s",
            audit.rejected,
            path,
            rejected_path,
        )
    if audit.bad_date:
        log.warning(
            "%d dates of %s became null; name their format if they have another",
            audit.bad_date,
            path,
        )
    if not date_formats:
        return csv.lines()
    date_text_df = csv.lines().withColumnRenamed("invoice_date", "date_text")
    return (
        DateFormatDetector(date_text_df, date_formats)
        .with_dates(date_text_df)
        .select("file_name", *schema.names)
    )


def read_csv_files(
    spark: SparkSession, path: str, schema: StructType, *, reused: bool = False
) -> CsvFiles:
    """Read CSV files with headers at or under a path, or a Parquet table of ``CSV_RECORD`` rows, to load or audit."""
    files.require_path(spark, path, "CSV files")
    if _is_parquet_table(spark, path):
        return CsvFiles.of_records(
            spark.read.schema(schemas.CSV_RECORD).parquet(path), schema, reused=reused
        )
    if not files.count_entries(spark, path):
        raise FileNotFoundError(
            f"Cannot read CSV files: {path} has no .csv or other file"
        )
    return read_csv_tree(spark, path, schema)


def _is_parquet_table(spark: SparkSession, path: str) -> bool:
    """Return whether the path holds a Parquet table (possibly partitioned) rather than CSV files."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    paths_df = spark.read.load(
        path, format="binaryFile", recursiveFileLookup=True
    ).select("path")
    return (
        paths_df.filter("path NOT LIKE '%.parquet'").isEmpty()
        and not paths_df.isEmpty()
    )
