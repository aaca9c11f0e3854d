"""Writers for CSV and Parquet output directories. A rerun overwrites its previous output."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, initcap
from pyspark.sql.types import BooleanType, StructField, StructType

from tillroll import schemas
from tillroll.functions.csv_fields import BYTE_ORDER_MARK
from tillroll.runtime import files
from tillroll.runtime.concurrency import run_concurrently

# Success marker written last: the line export is complete and `read_csv` can read it back losslessly.
EXPORT_MARKER = "_EXPORTED"

_RFC_4180 = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keeps each file small enough to open in a spreadsheet and to be read back by a single task.
_MAX_CSV_ROWS = 1_000_000

_EXACT_READ = {
    "multiLine": True,
    "lineSep": "\n",
    "enforceSchema": False,
    "mode": "FAILFAST",
    # With a sentinel that never occurs in the data, Spark reads an empty field as null but "" as an empty string.
    "nullValue": "\x00null\x00",
    # The default is NUL, which would be dropped from fields that also contain a quote.
    "charToEscapeQuoteEscaping": '"',
}

log = logging.getLogger(__name__)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as Parquet and return a DataFrame that reads the written files."""
    _validate_overwrite_path(rows.sparkSession, path)
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the tables concurrently with ``write_table``, each to ``<output_dir>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        lambda name: write_table(tables[name], files.join(output_dir, name)),
        tables,
    )


def write_summaries(summaries: Mapping[str, DataFrame], output_dir: str) -> None:
    """Write small, fixed-size summary tables with ``write_tables`` and log their rows."""
    for name, summary_df in write_tables(summaries, output_dir).items():
        for row in summary_df.collect():
            log.info(
                "%s: %s",
                name,
                ", ".join(
                    f"{column}={value}" for column, value in row.asDict().items()
                ),
            )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write the rows as UTF-8 CSV. Each file has a header and a byte order mark for spreadsheet compatibility."""
    _validate_overwrite_path(rows.sparkSession, path)
    headers = _get_csv_headers(rows.schema)
    headers[0] = BYTE_ORDER_MARK + headers[0]
    string_df = rows.select([_format_as_string(field) for field in rows.schema]).toDF(
        *headers
    )
    string_df.write.options(**_RFC_4180, maxRecordsPerFile=_MAX_CSV_ROWS).csv(
        path, mode="overwrite"
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output, preserving surrounding whitespace, line breaks and strings such as ``NA``."""
    files.require_path(spark, path, "an export")
    string_schema = ", ".join(f"{header} string" for header in _get_csv_headers(schema))
    string_df = (
        spark.read.options(**_RFC_4180, **_EXACT_READ).schema(string_schema).csv(path)
    )
    return string_df.toDF(*schema.names).select(
        [col(field.name).cast(field.dataType) for field in schema]
    )


def export_lines(lines: DataFrame, path: str) -> None:
    """Export cleaned lines as CSV that ``tillroll.sources.lines`` can read back losslessly."""
    write_csv(lines.select(schemas.CLEAN_LINE.names), path)
    files.write_text(lines.sparkSession, files.join(path, EXPORT_MARKER), "")


def export_predictions(predictions: DataFrame, path: str) -> DataFrame:
    """Export basket keys, true class, predicted class and probability as CSV and read the result back."""
    write_csv(predictions.select(schemas.PREDICTION.names), path)
    return read_csv(predictions.sparkSession, path, schemas.PREDICTION)


def _get_csv_headers(schema: StructType) -> list[str]:
    return [schemas.CSV_HEADERS.get(name, name) for name in schema.names]


def _format_as_string(field: StructField) -> Column:
    string_col = col(field.name).cast("string")
    return initcap(string_col) if field.dataType == BooleanType() else string_col


def _validate_overwrite_path(spark: SparkSession, path: str) -> None:
    """Raise if the path contains anything but previous Spark output, so a typo cannot overwrite unrelated data."""
    if not files.exists(spark, path):
        return
    if files.is_folder(spark, path):
        output_glob = (
            "{part-*,_SUCCESS,_temporary," + EXPORT_MARKER + ",.*.crc,.draft-*}"
        )
        if files.count_entries(spark, path) == files.count_entries(
            spark, path, output_glob
        ):
            return
    raise FileExistsError(
        f"Refusing to replace {path}: it holds files that are not an earlier output"
    )
