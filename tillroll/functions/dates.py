"""Date arithmetic on timezone-naive timestamps.

Invoice timestamps have no time zone. ``date_trunc``, ``date_format`` and ``timestampdiff`` convert them via the
session time zone and shift those that fall in a daylight-saving gap, so these helpers avoid those functions.
"""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    extract,
    lit,
    make_dt_interval,
    substring_index,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
)

UNDATED = "undated"

_EPOCH = date(1970, 1, 1)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_timestamp_ntz(text: Column, pattern: str) -> Column:
    """Parse text as ``timestamp_ntz`` using a Spark datetime pattern. Return null if it does not match."""
    # Spark's lenient parser only returns timezone-aware timestamps, so parse as UTC and then drop the time zone.
    utc_timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    seconds = unix_micros(utc_timestamp).cast("decimal(18,0)") / 1_000_000
    return when(
        text.rlike(_datetime_pattern_to_regex(pattern)),
        timestamp_ntz_literal(_EPOCH) + make_dt_interval(secs=seconds),
    )


def _datetime_pattern_to_regex(pattern: str) -> str:
    """Build a regex that prefilters strings for a datetime pattern. Matching is far cheaper than a failed parse."""

    def token_to_regex(match: re.Match) -> str:
        token = match[0]
        if token == "yyyy":
            return "(?!0000)[0-9]{4}"
        if re.fullmatch("[MdHms]{1,2}", token):
            return f"[0-9]{{{len(token)},2}}"
        return re.escape(token) if token in "-/.:, " else ".*"

    return (
        ""
        if "[" in pattern
        else r"\A" + re.sub(r"'[^']*'|([A-Za-z])\1*|.", token_to_regex, pattern) + r"\z"
    )


def days(count: int) -> Column:
    """Return an interval of ``count`` 24-hour days."""
    return make_dt_interval(lit(count))


def is_before(timestamp: Column, cutoff: date) -> Column:
    """Check whether the timestamp is strictly before the cutoff. Return false for null input."""
    return timestamp.isNotNull() & (timestamp < timestamp_ntz_literal(cutoff))


def whole_days_between(start: Column, end: Column) -> Column:
    """Count the complete 24-hour periods between two timestamps, so 23:00 to 01:00 is 0."""
    return extract(lit("DAY"), end - start).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed number of seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds since 1970-01-01 00:00, without time zone conversion."""
    return seconds_between(timestamp_ntz_literal(_EPOCH), timestamp)


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month as a date."""
    return trunc(timestamp.cast("date"), "month")


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the week as a date."""
    return trunc(timestamp.cast("date"), "week")


def month_label(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``, or ``undated`` if it is null."""
    return coalesce(substring_index(date_col.cast("string"), "-", 2), lit(UNDATED))
