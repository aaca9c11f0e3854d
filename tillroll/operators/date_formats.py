"""Infer each file's date format from its values.

``3/4/2011`` may be March or April, but a single ``25/4/2011`` disambiguates the whole file. Inferring per value would
mix both formats within a file, so the format is inferred per file, and ambiguous files are reported.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    get,
    lit,
    size,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.functions.dates import parse_timestamp_ntz
from tillroll.operators.joins import Lookup

COMMON_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm",
    "M/d/yyyy H:mm",
    "d/M/yyyy H:mm",
)

log = logging.getLogger(__name__)


def with_dates_as_text(schema: StructType) -> StructType:
    """Return the schema with ``invoice_date`` as a string, so that it is loaded unparsed."""
    return StructType(
        [
            StructField(f.name, StringType()) if f.name == "invoice_date" else f
            for f in schema
        ]
    )


class DateFormatDetector:
    """Select the candidate format that parses the most ``date_text`` values for each ``file_name``.

    Ties go to the earlier candidate. A warning is logged for each file that is ambiguous or has unparseable dates.
    Pass a single candidate to force a format.
    """

    def __init__(
        self, texts: DataFrame, candidates: Sequence[str] = COMMON_FORMATS
    ) -> None:
        self._readings = [
            parse_timestamp_ntz(col("date_text"), pattern) for pattern in candidates
        ]
        counts = texts.groupBy("file_name").agg(
            F.count("date_text").alias("dates"),
            array(*map(F.count, self._readings)).alias("fits"),
        )
        max_parsed = array_max("fits")
        format_index = when(
            max_parsed > 0, array_position("fits", max_parsed) - 1
        ).cast("int")
        file_formats = counts.select(
            "file_name",
            format_index.alias("format_no"),
            get(lit(list(candidates)), format_index).alias("date_format"),
            (
                (max_parsed > 0)
                & (size(F.filter("fits", lambda count: count == max_parsed)) > 1)
            ).alias("ambiguous"),
            (col("dates") - max_parsed).alias("lost_dates"),
        )
        self._chosen = Lookup(file_formats, ["file_name"])
        for name, _, pattern, ambiguous, failed in (
            self.report().filter("ambiguous OR lost_dates > 0").toLocalIterator()
        ):
            ambiguity_note = ", though another format fits as well" if ambiguous else ""
            log.warning(
                "%s is read as %s%s; %d dates became null",
                name,
                pattern,
                ambiguity_note,
                failed,
            )

    def report(self) -> DataFrame:
        """Return ``format_no`` and ``date_format`` (null if no match), ``ambiguous`` and ``lost_dates`` per file."""
        return self._chosen.table

    def with_dates(self, texts: DataFrame) -> DataFrame:
        """Add the file's ``format_no`` and ``ambiguous`` flag, and ``invoice_date`` parsed with that format."""
        parsed_dates = [
            when(col("format_no") == index, date)
            for index, date in enumerate(self._readings)
        ]
        return self._chosen.join(texts).select(
            *texts.columns,
            "format_no",
            "ambiguous",
            coalesce(*parsed_dates).alias("invoice_date")
        )
