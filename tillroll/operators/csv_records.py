"""Parse CSV records using each file's header, and track rejected records and parse errors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    count_if,
    explode,
    isnull,
    lit,
    min_by,
    nullifzero,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructField, StructType

from tillroll.functions.csv_fields import (
    has_value,
    split_record,
    unquote,
    strip_byte_order_mark,
)
from tillroll.operators.conform import parse_field
from tillroll.operators.joins import Lookup
from tillroll.runtime.scratch import write_and_reload
from tillroll.schemas import CSV_HEADERS

HEADER = "header"
EMPTY = "empty"
LOADED = "loaded"
BROKEN_HEADER = "broken header"
BROKEN_QUOTING = "broken quoting"
EXTRA_FIELDS = "extra fields"
NO_KNOWN_COLUMN = "no known column"
UNREAD = "not read: hidden name"
REJECTIONS = (BROKEN_HEADER, BROKEN_QUOTING, EXTRA_FIELDS, NO_KNOWN_COLUMN, UNREAD)

# Maps each column that can fail to parse to the name of its error count column.
_PARSE_ERROR_COLUMNS = {
    "quantity": "bad_quantity",
    "invoice_date": "bad_date",
    "unit_price": "bad_price",
}


class CsvFiles:
    """A set of CSV files, parsed into lines with the columns of ``schema``.

    Each file has its own column order and may have missing or unknown columns.
    """

    def __init__(
        self, parsed: DataFrame, layouts: DataFrame, schema: StructType
    ) -> None:
        self._parsed = parsed
        self._layouts = layouts
        self._schema = schema

    @classmethod
    def of_records(
        cls, records: DataFrame, schema: StructType, *, reused: bool = False
    ) -> "CsvFiles":
        """Create an instance from ``CSV_RECORD`` rows. An unclosed quote invalidates only its own record.

        Headers are read eagerly. If ``reused`` is set, records are also parsed eagerly, in one pass, and
        materialized; otherwise every action rescans the raw text.
        """
        # Finding the header positions first lets the scan skip the text of all other records.
        max_header_no = (
            records.groupBy("file_name")
            .agg(F.min("record_no").alias("no"))
            .agg(F.max("no"))
            .first()[0]
        )
        headers = (
            records.filter(col("record_no") <= lit(max_header_no))
            .groupBy("file_name")
            .agg(
                F.min("record_no").alias("header_no"),
                min_by("csv_record", "record_no").alias("header"),
            )
        )
        layouts = Lookup(with_layout(headers, schema), ["file_name"])
        parsed = parse_records(
            layouts.join(records), schema, keep=["record_no", "header_no"]
        )
        status = when(col("record_no") == col("header_no"), HEADER).otherwise(
            col("status")
        )
        parsed = parsed.withColumn("status", status).drop("header_no")
        return cls(
            write_and_reload(parsed, "parsed") if reused else parsed,
            layouts.table,
            schema,
        )

    def layouts(self) -> DataFrame:
        """Return each file's header ``width`` (null if malformed) and column positions (see ``position_of``)."""
        return self._layouts

    def records(self) -> DataFrame:
        """Return the parsed lines with their ``file_name`` and ``record_no``."""
        return self._parsed.filter(col("status") == LOADED).select(
            "file_name", "record_no", *self._schema.names
        )

    def lines(self) -> DataFrame:
        """Return the parsed lines with their ``file_name``. Short records are null-padded and duplicates are kept."""
        return self.records().drop("record_no")

    def rejected(self) -> DataFrame:
        """Return the raw records that cannot be matched to their header, with the rejection ``reason``."""
        return self._parsed.filter(col("status").isin(*REJECTIONS)).select(
            "file_name", "record_no", "csv_record", col("status").alias("reason")
        )

    def audit(self, by: Sequence[str] = ("file_name",)) -> DataFrame:
        """Count records by status and non-empty values that failed to parse, per file by default."""
        status = col("status")
        return self._parsed.groupBy(*by).agg(
            count_if(status != HEADER).alias("records"),
            count_if(status == EMPTY).alias("skipped"),
            count_if(status.isin(*REJECTIONS)).alias("rejected"),
            count_if(status == LOADED).alias("loaded"),
            *[
                count_if((status == LOADED) & col(error)).alias(error)
                for error in _PARSE_ERROR_COLUMNS.values()
            ],
        )


def position_of(name: str) -> Column:
    """Return the column's 1-based position in its file, or null if absent. Duplicate names use the first match."""
    return col(f"{name}_position")


def with_layout(headers: DataFrame, schema: StructType) -> DataFrame:
    """Replace the raw ``header`` with its ``width`` and column positions (see ``position_of``)."""
    names = transform(split_record(strip_byte_order_mark(col("header"))), unquote)
    positions = {
        f"{name}_position": nullifzero(array_position("names", CSV_HEADERS[name])).cast(
            "int"
        )
        for name in schema.names
    }
    return (
        headers.withColumn("names", names)
        .withColumns({"width": array_size("names"), **positions})
        .drop("header", "names")
    )


def parse_records(
    records: DataFrame, schema: StructType, keep: Sequence[Column | str]
) -> DataFrame:
    """Parse records joined to their file's layout into a ``status`` and typed values, plus raw text if not loaded.

    Expressions in ``keep`` may reference the ``fields`` array, which is null if the record's quoting is malformed.
    """
    status = (
        when(col("csv_record") == "", EMPTY)
        .when(col("width").isNull(), BROKEN_HEADER)
        .when(col("fields").isNull(), BROKEN_QUOTING)
        .when(array_size("fields") > col("width"), EXTRA_FIELDS)
        .otherwise(LOADED)
    )
    # Exploding a single-element array stops Spark from re-evaluating the split in every filter on its fields.
    tokenized = records.withColumn(
        "fields", explode(array(split_record(col("csv_record"))))
    )
    raw_values = tokenized.withColumn("status", status).select(
        "file_name",
        *keep,
        "status",
        when(col("status") != LOADED, col("csv_record")).alias("csv_record"),
        *[
            unquote(try_element_at("fields", position_of(name))).alias(name)
            for name in schema.names
        ],
    )
    presence_flags = {
        error: has_value(col(name)) for name, error in _PARSE_ERROR_COLUMNS.items()
    }
    parsed = raw_values.withColumns(
        {**presence_flags, **{field.name: _field_value(field) for field in schema}}
    )
    return parsed.withColumns(
        {
            error: col(error) & isnull(name)
            for name, error in _PARSE_ERROR_COLUMNS.items()
        }
    )


def _field_value(field: StructField) -> Column:
    text = col(field.name)
    return when(has_value(text), parse_field(text, field))
