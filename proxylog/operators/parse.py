"""Turn raw proxy log lines into typed ``access_log`` rows.

Input lines carry ``log_file`` (the segment they arrived in), ``line_no`` (their
1-based position in it) and ``value`` (the text).  Arrival order is
``log_file``, then ``line_no``; rows equal in both are copies of one line (a
segment delivered twice) and count once.

Per line:

* a line whose first character is not ``L`` is another command and is ignored;
* the fields are the whitespace runs after the ``L``; any count other than 12
  rejects the line as ``field_count``;
* epoch seconds (up to 3 decimals, years 1970 to 9999), elapsed milliseconds
  (int) and bytes (bigint) must read as numbers, else ``bad_number``;
* the URL is reduced to its domain (see :mod:`proxylog.functions.urls`);
* text fields are stored as written, ``-`` included;
* ``date_day`` and ``date_time`` are the local day and time in zone ``tz``.

Accepted lines are numbered densely in arrival order.  The whole chain is
built-in expressions: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxylog.functions import fields as FL
from proxylog.functions.urls import url_domain
from proxylog.operators.ids import (
    keep_partitions,
    number_rows,
    number_tagged,
    order_into_partitions,
    tag_sorted,
)
from proxylog.sources.schema import ACCESS_LOG_COLUMNS

LINE_KEYS = ("log_file", "line_no")
FIELD_COUNT_REASON = "field_count"
BAD_NUMBER_REASON = "bad_number"

_FIELDS = "_fields"


def dedupe_lines(lines: DataFrame, keys: Sequence[str] = LINE_KEYS) -> DataFrame:
    """Keep one row per line key: a redelivered line counts once."""
    return lines.dropDuplicates(list(keys))


def select_log_records(lines: DataFrame) -> DataFrame:
    """Keep the request lines: those whose first character is exactly ``L``."""
    return lines.filter(FL.is_request_line(F.col("value")))


def split_log_fields(records: DataFrame) -> DataFrame:
    """Add the array of whitespace-separated fields after the ``L``.

    The array passes through a generator, which the optimizer does not copy
    into the filters and columns above it, so each line is tokenised once.
    """
    return records.select("*", F.explode(F.array(FL.split_fields(F.col("value")))).alias(_FIELDS))


def _numbers_ok() -> Column:
    f = F.col(_FIELDS)
    return (
        FL.parse_epoch(FL.field(f, 0)).isNotNull()
        & FL.parse_whole(FL.field(f, 1), "int").isNotNull()
        & FL.parse_whole(FL.field(f, 5), "bigint").isNotNull()
    )


def rejection_reason() -> Column:
    """``field_count``, ``bad_number`` or NULL for an accepted line."""
    return (
        F.when(F.size(_FIELDS) != FL.FIELD_COUNT, F.lit(FIELD_COUNT_REASON))
        .when(~_numbers_ok(), F.lit(BAD_NUMBER_REASON))
    )


def classify_lines(records: DataFrame) -> DataFrame:
    """Add ``reason`` to request lines: why ingest refuses each, or NULL."""
    return split_log_fields(records).withColumn("reason", rejection_reason())


def derive_day_and_time(records: DataFrame, tz: str = "UTC", epoch_col: str = "time_since_epoch") -> DataFrame:
    """Set ``date_day`` and ``date_time`` from epoch seconds, local to ``tz``.

    Stored rows carry UTC days; this re-derives them in another zone (with its
    daylight saving), for reports by local day.  The session zone plays no part.
    """
    wall = FL.local_wall_clock(F.col(epoch_col), tz)
    return records.withColumns({"date_day": FL.local_day(wall), "date_time": FL.local_time_of_day(wall)})


def reduce_url_to_domain(records: DataFrame, url_col: str = "request_url") -> DataFrame:
    """Replace a full-URL column with the domain the log stores for it."""
    return records.withColumn(url_col, url_domain(F.col(url_col)))


def assign_arrival_id(
    records: DataFrame, start: int = 1, keys: Sequence[str] = LINE_KEYS, id_col: str = "id"
) -> DataFrame:
    """Number rows densely from ``start`` in arrival order (``keys`` ascending).

    The keys must be unique; the rows are range-shuffled on them and numbered
    from per-partition counts (see :mod:`proxylog.operators.ids`).
    """
    return number_rows(records, list(keys), start, id_col)


def cast_log_fields(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """Build the stored columns (all but ``id``) from the fields.

    Expects the field array of :func:`split_log_fields`; rows that fail the
    checks of :func:`rejection_reason` get NULLs, so callers keep only accepted
    rows.
    """
    f = F.col(_FIELDS)
    epoch = FL.parse_epoch(FL.field(f, 0))
    wall = FL.local_wall_clock(epoch, tz)
    columns = {
        "time_since_epoch": epoch,
        "date_day": FL.local_day(wall),
        "date_time": FL.local_time_of_day(wall),
        "response_time": FL.parse_whole(FL.field(f, 1), "int"),
        "client_src_ip_addr": FL.field(f, 2),
        "squid_request_status": FL.field(f, 3),
        "http_status_code": FL.field(f, 4),
        "reply_size": FL.parse_whole(FL.field(f, 5), "bigint"),
        "request_method": FL.field(f, 6),
        "request_url": url_domain(FL.field(f, 7)),
        "username": FL.field(f, 8),
        "squid_hier_status": FL.field(f, 9),
        "server_ip_addr": FL.field(f, 10),
        "mime_type": FL.field(f, 11),
    }
    return records.withColumns(columns)


def parsed_lines(lines: DataFrame, tz: str = "UTC", keys: Sequence[str] = LINE_KEYS) -> DataFrame:
    """Every request line's keys, stored columns and ``reason``, copies included.

    Only refused lines keep their text in ``value``, so that later shuffles
    carry the narrow typed columns instead of whole lines.
    """
    return typed_rows(split_log_fields(select_log_records(lines)), tz, keys)


def typed_rows(records: DataFrame, tz: str = "UTC", keys: Sequence[str] = LINE_KEYS) -> DataFrame:
    """:func:`parsed_lines` for records that already have their field array."""
    parsed = cast_log_fields(records.withColumn("reason", rejection_reason()), tz)
    refused = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return parsed.select(*keys, *ACCESS_LOG_COLUMNS[1:], refused, "reason")


def in_arrival_order(
    parsed: DataFrame, keys: Sequence[str] = LINE_KEYS, num_partitions: int | None = None
) -> DataFrame:
    """Parsed lines, one per key, range-partitioned in arrival order and tagged.

    Copies of a line are first folded by a hash aggregation, which combines
    them inside each map task before its shuffle, so even a line repeated
    millions of times sends one row per task onwards.  The range partitioning
    on the line keys also satisfies the clustering that the final per-key
    de-duplication needs (for copies that differ), so that adds no shuffle.
    Inside a partition accepted lines come first: their positions are dense,
    and both kinds can be kept in one table.
    """
    keys = list(keys)
    once = parsed.distinct()
    ranged = once.repartitionByRange(num_partitions, *keys) if num_partitions else once.repartitionByRange(*keys)
    return tag_sorted(ranged.dropDuplicates(keys).sortWithinPartitions(F.col("reason").isNotNull(), *keys))


def rejected_lines(lines: DataFrame, keys: Sequence[str] = LINE_KEYS) -> DataFrame:
    """The request lines ingest refuses: ``log_file, line_no, value, reason``."""
    classified = classify_lines(select_log_records(lines))
    refused = classified.filter(F.col("reason").isNotNull()).select(*keys, "value", "reason")
    return dedupe_lines(refused, keys)


def repaired_lines(refused: DataFrame, tz: str = "UTC", keys: Sequence[str] = LINE_KEYS) -> DataFrame:
    """Refused lines that a known repair makes acceptable, parsed like :func:`parsed_lines`."""
    repaired = split_log_fields(refused).withColumn(_FIELDS, FL.repair_fields(F.col(_FIELDS)))
    return accepted_rows(typed_rows(repaired.filter(F.col(_FIELDS).isNotNull()), tz, keys))


def request_domains(lines: DataFrame, keys: Sequence[str] = LINE_KEYS) -> DataFrame:
    """Each accepted line's URL as written beside the domain the log stores."""
    url = FL.field(F.col(_FIELDS), 7)
    accepted = accepted_rows(classify_lines(select_log_records(lines))).select(*keys, url.alias("url"))
    return dedupe_lines(accepted, keys).withColumn("request_url", url_domain(F.col("url")))


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """The accepted lines of :func:`parsed_lines`."""
    return parsed.filter(F.col("reason").isNull())


def parse_log(
    lines: DataFrame,
    tz: str = "UTC",
    start_id: int = 1,
    keys: Sequence[str] = LINE_KEYS,
) -> DataFrame:
    """Raw lines to ``access_log`` rows, ids from ``start_id`` in arrival order.

    Writes nothing.  Accepted lines are put in arrival order and persisted, then
    counted per partition and numbered from the cached rows.
    """
    tagged = keep_partitions(in_arrival_order(accepted_rows(parsed_lines(lines, tz, keys)), keys))
    return number_tagged(tagged, start_id).select(*ACCESS_LOG_COLUMNS)


__all__ = [
    "BAD_NUMBER_REASON",
    "FIELD_COUNT_REASON",
    "LINE_KEYS",
    "accepted_rows",
    "assign_arrival_id",
    "derive_day_and_time",
    "reduce_url_to_domain",
    "cast_log_fields",
    "classify_lines",
    "dedupe_lines",
    "in_arrival_order",
    "order_into_partitions",
    "parse_log",
    "parsed_lines",
    "rejected_lines",
    "request_domains",
    "rejection_reason",
    "repaired_lines",
    "select_log_records",
    "split_log_fields",
    "tag_sorted",
    "typed_rows",
]
