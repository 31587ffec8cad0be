"""Column expressions for reading one proxy log line.

A request line is the byte ``L`` followed by 12 fields separated by runs of
whitespace (blanks, tabs, carriage returns): epoch seconds with milliseconds,
elapsed milliseconds, client, cache status, HTTP status, bytes, method, URL,
user, hierarchy status, server and MIME type.  Fields are never quoted, so one
blank inside a MIME type or user name changes the field count.

Everything here is a built-in expression that stays in whole-stage code
generation and never raises on bad input under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REQUEST_COMMAND = "L"
FIELD_COUNT = 12

# Maximal runs of characters other than ASCII whitespace (space, tab, line
# feed, vertical tab, form feed, carriage return).
FIELD_PATTERN = r"[^ \t\n\x0B\f\r]+"
# Epoch seconds with at most three decimals, and whole numbers.
EPOCH_PATTERN = r"^[0-9]+(\.[0-9]{1,3})?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Accepted epochs lie in the years 1970 to 9999 (UTC).
EPOCH_LIMIT = 253402300800

EPOCH_TYPE = "decimal(15,3)"


def is_request_line(value: Column) -> Column:
    """True when the line's first character is exactly ``L``."""
    return F.coalesce(value.startswith(REQUEST_COMMAND), F.lit(False))


def split_fields(value: Column) -> Column:
    """The whitespace-separated fields after the leading ``L``, as an array."""
    payload = F.substring(value, F.lit(2), F.length(value))
    return F.regexp_extract_all(payload, F.lit(FIELD_PATTERN), 0)


def field(fields: Column, position: int) -> Column:
    """The field at 0-based ``position``, NULL when the array is shorter."""
    return F.get(fields, position)


# Text on both sides of the first slash, as in ``TCP_MISS/200``.
SLASHED_PATTERN = r"(?s)^([^/]+)/(.+)$"


def _halves(text: Column) -> Column:
    return F.array(F.regexp_extract(text, SLASHED_PATTERN, 1), F.regexp_extract(text, SLASHED_PATTERN, 2))


def repair_fields(fields: Column) -> Column:
    """The twelve fields of a line written in one of two other ways, else NULL.

    The proxy's default format joins both statuses and the hierarchy with its
    server by a slash, which leaves ten fields.  A MIME type with parameters
    (``text/html; charset=utf-8``) spreads over the twelfth field and later ones.
    """
    status, hierarchy = field(fields, 3), field(fields, 8)
    default_format = (F.size(fields) == 10) & status.rlike(SLASHED_PATTERN) & hierarchy.rlike(SLASHED_PATTERN)
    split = F.concat(
        F.slice(fields, 1, 3), _halves(status), F.slice(fields, 5, 4), _halves(hierarchy), F.slice(fields, 10, 1)
    )
    spread_type = (F.size(fields) > FIELD_COUNT) & field(fields, FIELD_COUNT - 1).endswith(";")
    mime_type = F.array_join(F.slice(fields, FIELD_COUNT, F.size(fields)), " ")
    joined = F.concat(F.slice(fields, 1, FIELD_COUNT - 1), F.array(mime_type))
    return F.when(default_format, split).when(spread_type, joined)


def parse_epoch(text: Column) -> Column:
    """Epoch seconds as decimal(15,3), NULL unless a valid 1970-9999 time."""
    value = F.when(text.rlike(EPOCH_PATTERN), text).try_cast(EPOCH_TYPE)
    return F.when((value >= 0) & (value < F.lit(EPOCH_LIMIT)), value)


def parse_whole(text: Column, type_name: str) -> Column:
    """An integer field as ``type_name``, NULL unless it reads as one."""
    return F.when(text.rlike(INTEGER_PATTERN), text).try_cast(type_name)


def epoch_millis(epoch: Column) -> Column:
    """Milliseconds since 1970 from decimal epoch seconds."""
    return (epoch * 1000).cast("long")


def local_wall_clock(epoch: Column, tz: str) -> Column:
    """The local date and time of an epoch in zone ``tz``, as TIMESTAMP_NTZ.

    Built from ``TIMESTAMP_NTZ '1970-01-01'`` plus milliseconds, then shifted
    from UTC to ``tz`` with daylight saving, so the session time zone plays no
    part.
    """
    utc = F.timestamp_add(
        "MILLISECOND", epoch_millis(epoch), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )
    if tz.upper() == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_day(wall_clock: Column) -> Column:
    """Calendar day of a local wall-clock timestamp."""
    return wall_clock.cast("date")


def local_time_of_day(wall_clock: Column) -> Column:
    """``HH:mm:ss`` of a local wall-clock timestamp, truncated to the second.

    Taken from the text form rather than ``date_format``, which would shift a
    time inside the session zone's daylight-saving gap.
    """
    return F.substring(wall_clock.cast("string"), 12, 8)
