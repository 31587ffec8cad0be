"""Spans of delivered lines: which line numbers of which segment were handled.

A segment that arrives whole is one span, whatever its lines hold, so a ledger
of spans stays at a few rows per segment and finding lines delivered again is
a join on the segment with very few candidates per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxylog.operators.ids import order_into_partitions


def delivered_spans(lines: DataFrame) -> DataFrame:
    """Runs of consecutive line numbers: ``log_file, first_line, last_line``.

    Positions inside a range partition are dense, so ``line_no`` minus the
    position stays constant along a run.  Runs that continue in the next
    partition are then joined by a window over the runs of each segment.
    Only the line keys are read and shuffled.
    """
    tagged = order_into_partitions(lines.select("log_file", "line_no").distinct(), ["log_file", "line_no"])
    runs = tagged.groupBy(
        "log_file", "_arrival_part", (F.col("line_no") - F.col("_arrival_pos")).alias("_run")
    ).agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
    by_line = Window.partitionBy("log_file").orderBy("first_line")
    follows = F.col("first_line") == F.lag("last_line").over(by_line) + 1
    return (
        runs.withColumn("_starts", F.when(follows, 0).otherwise(1))
        .withColumn("_span", F.sum("_starts").over(by_line))
        .groupBy("log_file", "_span")
        .agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"))
        .drop("_span")
    )


def drop_seen_lines(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """``lines`` without those that lie in one of ``spans``."""
    seen = (
        (lines["log_file"] == spans["log_file"])
        & (lines["line_no"] >= spans["first_line"])
        & (lines["line_no"] <= spans["last_line"])
    )
    return lines.join(spans, seen, "left_anti")
