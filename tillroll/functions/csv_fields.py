"""Column expressions that split a CSV record into fields and parse them into typed values.

Spark's CSV reader requires one schema for all files, silently repairs malformed quoting and accepts values
such as ``1,5`` as numbers. These expressions are strict so that ingestion can report the data it rejects.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Strings that export tools use to represent a missing value.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

# Possessive quantifiers prevent stack overflows when matching long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"
)
_MONTH_FIRST_TIMESTAMP_PATTERN = (
    rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR_PATTERN}) ([0-9]{{1,2}}:[0-9]{{2}})\z"
)


def strip_byte_order_mark(record: Column) -> Column:
    """Remove one leading byte order mark from the record, if present."""
    return when(record.startswith(BYTE_ORDER_MARK), substr(record, lit(2))).otherwise(
        record
    )


def split_record(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if it violates RFC 4180 quoting."""
    fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(_RECORD_PATTERN), fields
    )


def leaves_quote_open(line: Column) -> Column:
    """Check whether the line is a valid start of a record and ends inside a quoted field."""
    return concat(line, lit('"')).rlike(_RECORD_PATTERN)


def closes_quote(line: Column) -> Column:
    """Check whether the line is a valid end of a record, assuming it starts inside a quoted field."""
    return concat(lit('"'), line).rlike(_RECORD_PATTERN)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a ``split_record`` field and unescape doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def has_value(text: Column) -> Column:
    """Check that the text is not in ``NULL_MARKERS``. Return null for null input."""
    return ~text.isin(*NULL_MARKERS)


def strip_float_suffix(text: Column) -> Column:
    """Remove one trailing ``.0``, which appears when integers are exported from a floating-point column."""
    return when(text.endswith(".0"), left(text, length(text) - 2)).otherwise(text)


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy H:mm`` as ``timestamp_ntz``. Return null for anything else."""
    reformatted = regexp_replace(text, _MONTH_FIRST_TIMESTAMP_PATTERN, "$3-$1-$2 $4:00")
    iso = when(text.rlike(_ISO_TIMESTAMP_PATTERN), text).when(
        text.rlike(_MONTH_FIRST_TIMESTAMP_PATTERN), reformatted
    )
    return iso.try_cast(TimestampNTZType())


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type`` without trimming. Return null if it is malformed or out of range."""
    match data_type:
        case StringType():
            return text
        case LongType():
            digits = strip_float_suffix(text)
            return when(digits.rlike(_INTEGER_PATTERN), digits.try_cast(data_type))
        case DecimalType():
            return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))
        case TimestampNTZType():
            return parse_timestamp(text)
        case BooleanType():
            return when(text == "True", True).when(text == "False", False)
    raise TypeError(f"Cannot parse text as {data_type.simpleString()}")
