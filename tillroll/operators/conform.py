"""Conform invoice lines from any source to the declared column names and types."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnan, lit, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillroll import schemas
from tillroll.functions.csv_fields import parse_as, parse_timestamp, strip_float_suffix
from tillroll.functions.dates import parse_timestamp_ntz

log = logging.getLogger(__name__)


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    *,
    add_missing: bool = False,
    time_pattern: str | None = None,
) -> DataFrame:
    """Select the columns of ``schema``, matched by field name or CSV header, and cast them to the declared types.

    NaN and values that cannot be cast become null. Timestamp strings are parsed with ``time_pattern`` if given,
    otherwise as ISO 8601 or month-first. Missing columns are omitted, or filled with nulls if ``add_missing`` is set.
    """
    df = df.withColumnsRenamed(
        {schemas.CSV_HEADERS[name]: name for name in schema.names}
    )
    source_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in schema.names if name not in source_types]
    if missing == schema.names:
        raise ValueError(
            f"Expected some of the columns {schema.names}, but found {df.columns}"
        )
    if missing and add_missing:
        log.warning("The table lacks the columns %s, which will be null", missing)
    columns = []
    for field in schema:
        if field.name in source_types:
            columns.append(
                _cast_field(source_types[field.name], field, time_pattern).alias(
                    field.name
                )
            )
        elif add_missing:
            columns.append(lit(None).cast(field.dataType).alias(field.name))
    return df.select(columns)


def parse_field(text: Column, field: StructField) -> Column:
    """Parse a string column as the given invoice line field. Malformed values become null."""
    if field.name == "customer_id":
        return strip_float_suffix(text)
    return parse_as(text, field.dataType)


def _cast_field(
    source_type: DataType, field: StructField, time_pattern: str | None
) -> Column:
    value = col(field.name)
    if source_type == field.dataType:
        return value
    if isinstance(source_type, StringType) and isinstance(
        field.dataType, TimestampNTZType
    ):
        if time_pattern:
            return parse_timestamp_ntz(value, time_pattern)
        return coalesce(value.try_cast(field.dataType), parse_timestamp(value))
    if isinstance(source_type, StringType):
        return parse_field(value, field)
    if isinstance(source_type, FloatType | DoubleType):
        value = when(~isnan(value), value)
    if isinstance(source_type, FractionalType) and isinstance(
        field.dataType, StringType | LongType
    ):
        # IDs and counts with missing values often arrive as floats, which Spark would format as 1.785E7.
        as_long = when(value == value.try_cast("long"), value.try_cast("long"))
        return (
            as_long
            if field.dataType == LongType()
            else coalesce(as_long.cast("string"), value.cast("string"))
        )
    return value.try_cast(field.dataType)
