"""How many requests a cache of a given size would serve."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxylog.functions import fields as FL
from proxylog.operators.ids import number_tagged, order_into_partitions
from proxylog.operators.parse import (
    LINE_KEYS,
    accepted_rows,
    classify_lines,
    dedupe_lines,
    select_log_records,
)
from proxylog.sources.storage import stage

MEGABYTE = 1024 * 1024
#: Requests that follow each other in one slice: two to this power.
SLICE_BITS = 16
#: Bits of a position that one level of :func:`_nested_sizes` looks at.
DIGIT_BITS = 4


def running_totals(rows: DataFrame, group: Sequence[str], order: str, values: dict[str, Column]) -> DataFrame:
    """``rows`` with the total of each value over the earlier rows of the same group.

    ``order`` is unique within a group, and no group key is null.  Groups may
    have any size: rows are summed in ranges, of which at most one per partition
    continues a group that began before it.
    """
    ranged = stage(rows.repartitionByRange(*group, order).withColumn("_part", F.spark_partition_id()), "ranges")
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part", *group).agg(*[F.sum(value).alias(name) for name, value in values.items()])
    parts_before = earlier(Window.partitionBy(*group).orderBy("_part"))
    begun = parts.select(
        "_part", *group, F.count(F.lit(1)).over(parts_before).alias("_n"),
        *[F.sum(name).over(parts_before).alias(f"_{name}") for name in values],
    ).filter(F.col("_n") > 0)
    rows_before = earlier(Window.partitionBy("_part", *group).orderBy(order))
    within = ranged.select("*", *[F.coalesce(F.sum(value).over(rows_before), F.lit(0)).alias(name) for name, value in values.items()])
    # At most one row per partition, so small enough to broadcast.
    return within.join(F.broadcast(begun), ["_part", *group], "left").select(
        *rows.columns, *[(F.col(name) + F.coalesce(F.col(f"_{name}"), F.lit(0))).alias(name) for name in values]
    )


def _cacheable_requests(lines: DataFrame) -> DataFrame:
    """Accepted ``GET`` requests that were not denied, with a digest of proxy and full URL."""
    field = lambda position: FL.field(F.col("_fields"), position)
    proxy = F.substring_index("log_file", "/", 1)
    accepted = accepted_rows(classify_lines(select_log_records(lines)))
    wanted = accepted.filter((field(6) == "GET") & (field(3) != "TCP_DENIED"))
    return dedupe_lines(wanted.select(
        proxy.alias("proxy"), *LINE_KEYS, F.md5(F.concat_ws("\0", proxy, field(7))).alias("_object"),
        FL.parse_whole(field(5), "bigint").alias("_size"),
    ))


def _with_previous(requests: DataFrame) -> DataFrame:
    """``proxy``, ``pos``, the object's largest size, and ``prev``, its previous request's position.

    An object may have a large share of all requests.  They are put in order
    slice by slice, and only its slices are looked at together.
    """
    tagged = stage(order_into_partitions(requests, ["proxy", *LINE_KEYS]), "cacheable-requests")
    placed = number_tagged(tagged, 0, "pos").withColumn("_slice", F.shiftright("pos", SLICE_BITS))
    of_object = Window.partitionBy("_object")
    slices = placed.groupBy("_object", "_slice").agg(F.max("pos").alias("_last"), F.max("_size").alias("_largest")).select(
        "_object", "_slice", F.max("_largest").over(of_object).alias("size"),
        F.lag("_last").over(of_object.orderBy("_slice")).alias("_earlier"),
    )
    in_slice = F.lag("pos").over(Window.partitionBy("_object", "_slice").orderBy("pos"))
    return placed.withColumn("_near", in_slice).join(slices, ["_object", "_slice"]).select(
        "proxy", "pos", "size", F.coalesce("_near", "_earlier").alias("prev")
    )


def _nested_sizes(repeats: DataFrame, highest: int) -> DataFrame:
    """For each repeated request the total size of those that repeat within its own interval.

    That is the sum over earlier positions with a later ``prev``.  Two positions
    agree in their leading digits up to one level, where the earlier has the
    smaller digit, so every pair is counted at exactly one level.
    """
    levels = max(1, -(-highest.bit_length() // DIGIT_BITS))
    shift = F.col("_level") * DIGIT_BITS
    at_level = repeats.select(
        "pos", "size", (-F.col("prev")).alias("_order"), F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("_level")
    ).select(
        "pos", "size", "_order", "_level", F.call_function("shiftright", "pos", shift + DIGIT_BITS).alias("_block"),
        F.call_function("shiftright", "pos", shift).bitwiseAND(2**DIGIT_BITS - 1).alias("_digit"),
    )
    digits = range(2**DIGIT_BITS - 1)
    with_digit = {f"with_{k}": F.when(F.col("_digit") == k, F.col("size")).otherwise(0) for k in digits}
    totals = running_totals(at_level, ["_level", "_block"], "_order", with_digit)
    smaller = [F.when(F.col("_digit") > k, F.col(f"with_{k}")).otherwise(0) for k in digits]
    return totals.groupBy("pos").agg(F.sum(sum(smaller[1:], smaller[0])).alias("_nested"))


def cache_size_curve(lines: DataFrame, capacities: Sequence[int] = (10, 100, 1000, 10_000)) -> DataFrame:
    """Requests each proxy would serve from a cache of so many megabytes, empty at first.

    The cache evicts what was requested longest ago.  A request is a hit when its
    object and all others requested since its last request fit into the cache
    together.  Returns one row per proxy and capacity: ``proxy``,
    ``capacity_mb``, ``requests`` and ``hits``.

    One pass serves all capacities: the bytes between two requests for an object
    are those of all requests in between, less those of objects that repeat there.
    """
    requests = running_totals(_with_previous(_cacheable_requests(lines)), [], "pos", {"before": F.col("size")})
    requests = stage(requests, "reuse")
    started = requests.select(F.col("pos").alias("prev"), (F.col("before") + F.col("size")).alias("_until"))
    repeats = requests.filter(F.col("prev").isNotNull())
    nested = _nested_sizes(repeats, requests.agg(F.max("pos")).first()[0] or 0)
    needed = F.col("size") + F.col("before") - F.col("_until") - F.col("_nested")
    measured = repeats.join(started, "prev").join(nested, "pos").select("proxy", needed.alias("_needed"))
    first_time = requests.filter(F.col("prev").isNull()).select("proxy", F.lit(None).cast("long").alias("_needed"))
    hits = F.array(*[
        F.struct(F.lit(c).alias("capacity_mb"), F.count_if(F.col("_needed") <= c * MEGABYTE).alias("hits")) for c in capacities
    ])
    per_proxy = measured.unionByName(first_time).groupBy("proxy").agg(F.count(F.lit(1)).alias("requests"), hits.alias("_hits"))
    return per_proxy.select("proxy", "requests", F.inline("_hits")).select("proxy", "capacity_mb", "requests", "hits")
