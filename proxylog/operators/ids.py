"""Dense, ordered row numbers without a global window.

Arrival ids must run ``start, start + 1, ...`` in a total order over the whole
input.  A window ordered over all rows would pull every row into one task.
Instead the rows are range-partitioned on the order keys (the partitioner
samples the keys, so a hot key range is split across tasks), each row gets its
position inside its partition, and each partition gets the number of rows
before it.  Only that table of per-partition counts, bounded by the partition
count rather than the data, goes to the driver and back as a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PART = "_arrival_part"
_POS = "_arrival_pos"


def order_into_partitions(
    df: DataFrame, order: Sequence[str | Column], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df`` by ``order`` and tag each row's place.

    Adds the partition index and the 0-based position within the partition.
    Without ``num_partitions`` the shuffle starts from the session's initial
    partition number and adaptive execution merges small neighbouring
    partitions, which keeps the order.  The order keys must be unique, so
    that the place of every row is determined by the data alone.
    """
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    return tag_sorted(ranged.sortWithinPartitions(*order))


def tag_sorted(sorted_rows: DataFrame) -> DataFrame:
    """Tag rows that are already range-partitioned and sorted with their place.

    The tags are the partition index and the position inside the partition,
    taken from the row's own task, so they need no further shuffle.
    """
    part = F.spark_partition_id()
    return sorted_rows.withColumn(_PART, part).withColumn(
        _POS, F.monotonically_increasing_id() - part.cast("long") * F.lit(1 << 33)
    )


def keep_partitions(rows: DataFrame) -> DataFrame:
    """Persist range-partitioned rows so that later actions see the same partitions.

    The range partitioner samples its bounds afresh in every job (the sample
    seed depends on the job's own plan), so partition tags computed in two jobs
    need not agree.  Persisted rows are computed once; a lost block is
    recomputed through the same shuffle dependency, with the same bounds.
    """
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def partition_offsets(tagged: DataFrame, start: int) -> tuple[DataFrame, int]:
    """First id of every partition of ``tagged``, and the number of rows.

    Only the per-partition counts (one row per partition) reach the driver.
    """
    spark = tagged.sparkSession
    counts = sorted(
        (row[_PART], row["n"])
        for row in tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets = []
    running = start
    for part, n in counts:
        offsets.append((part, running))
        running += n
    frame = spark.createDataFrame(offsets, f"{_PART} int, _arrival_offset long")
    return frame, running - start


def apply_offsets(tagged: DataFrame, offsets: DataFrame, id_col: str = "id") -> DataFrame:
    """Dense ids from the tags and the per-partition first ids.

    The offsets table has one row per partition, a size fixed by the
    partition count, so it is broadcast.
    """
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(id_col, F.col("_arrival_offset") + F.col(_POS))
        .drop(_PART, _POS, "_arrival_offset")
    )


def number_tagged(tagged: DataFrame, start: int, id_col: str = "id") -> DataFrame:
    """Turn the tags of :func:`order_into_partitions` into dense ids from ``start``.

    ``tagged`` must be materialised (staged or persisted): it is read once to
    count the rows of each partition and once more to number them.
    """
    offsets, _ = partition_offsets(tagged, start)
    return apply_offsets(tagged, offsets, id_col)


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    start: int = 1,
    id_col: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows of ``df`` densely from ``start`` in ``order``.

    ``order`` must be unique over the rows.  The tagged rows are persisted and
    stay so while the result is in use; callers that want them written instead
    stage ``order_into_partitions`` themselves and use :func:`number_tagged`.
    """
    tagged = keep_partitions(order_into_partitions(df, order, num_partitions))
    return number_tagged(tagged, start, id_col)
