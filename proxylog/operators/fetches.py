"""What a proxy fetched from upstream more often than it had to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxylog.functions import fields as FL
from proxylog.functions.status import is_miss
from proxylog.operators.parse import (
    LINE_KEYS,
    accepted_rows,
    classify_lines,
    dedupe_lines,
    select_log_records,
)


def refetched_urls(lines: DataFrame) -> DataFrame:
    """URLs that a proxy fetched at least twice, and the bytes a cache would have saved.

    Counts successful ``GET`` misses per proxy (the part of ``log_file`` before
    its first ``/``) and full URL.  ``refetched_traffic`` is the size of all
    fetches but the first.
    """
    field = lambda position: FL.field(F.col("_fields"), position)
    fetched = (field(6) == "GET") & (field(4) == "200") & is_miss(field(3))
    fetches = accepted_rows(classify_lines(select_log_records(lines))).filter(fetched).select(
        *LINE_KEYS, field(7).alias("url"), FL.parse_whole(field(5), "bigint").alias("_size")
    )
    return (
        dedupe_lines(fetches)
        .groupBy(F.substring_index("log_file", "/", 1).alias("proxy"), "url")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            (F.sum("_size") - F.min_by("_size", F.struct(*LINE_KEYS))).alias("refetched_traffic"),
        )
        .filter(F.col("fetches") > 1)
    )
