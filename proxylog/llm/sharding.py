"""Assigning rows to storage shards by a weighted hash tree.

Shards hang under racks, racks under regions.  A row descends from the root:
at every level each child draws a number from the row's key and the child's
name, divided by the child's weight, and the smallest draw wins.  A child is
therefore chosen in proportion to its weight, and when a weight changes, rows
move only into or out of that child's subtree.  A shard added as a region of
its own takes rows from all others and moves none between them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxylog.llm.chunks import chunk_of, row_number
from proxylog.sources.storage import stage


@dataclass(frozen=True)
class Node:
    """A region, rack or shard.  Only shards have a number and their own weight."""

    name: str
    shard: int | None = None
    own_weight: float = 1.0
    children: tuple[Node, ...] = field(default=())

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def shard_tree(regions: int, racks: int, shards: int) -> Node:
    """A tree of equal shards: ``regions`` with ``racks`` each, ``shards`` in every rack."""
    numbers = iter(range(regions * racks * shards))
    return Node("root", children=tuple(
        Node(f"region-{a}", children=tuple(
            Node(f"region-{a}/rack-{b}", children=tuple(
                Node(f"shard-{n}", shard=n) for n in (next(numbers) for _ in range(shards))
            )) for b in range(racks)
        )) for a in range(regions)
    ))


def add_shard(tree: Node, weight: float = 1.0) -> Node:
    """``tree`` with one more shard, in a region and rack of its own."""
    def count(node: Node) -> int:
        return sum(map(count, node.children)) if node.children else 1

    n = count(tree)
    rack = Node(f"region-of-{n}/rack", children=(Node(f"shard-{n}", shard=n, own_weight=weight),))
    return Node(tree.name, children=(*tree.children, Node(f"region-of-{n}", children=(rack,))))


def _draw(key: Column, node: Node) -> Column:
    """An exponential draw whose rate is the node's weight: the smallest of several wins."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(node.name), key), 11)
    uniform = (bits.cast("double") + 0.5) * F.lit(2.0**-53)
    return -F.log(uniform) / F.lit(node.weight)


def shard_of(key: Column, tree: Node) -> Column:
    """The number of the shard that ``key`` descends to; null keys all take one path."""
    if tree.shard is not None:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return shard_of(key, tree.children[0])
    draws = F.array(*(F.struct(_draw(key, c).alias("draw"), F.lit(i).alias("child")) for i, c in enumerate(tree.children)))
    chosen = F.array_min(draws)["child"]
    if all(c.shard is not None for c in tree.children):
        return F.get(F.array(*(F.lit(c.shard) for c in tree.children)), chosen)
    paths = F.when(chosen == 0, shard_of(key, tree.children[0]))
    for i, child in enumerate(tree.children[1:], start=1):
        paths = paths.when(chosen == i, shard_of(key, child))
    return paths


def assign_shards(docs: DataFrame, tree: Node, grown: Node | None = None) -> DataFrame:
    """Shard, slot and checksum of every document.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8 for the id),
    ``text_crc32``, ``law`` (always ``key``: the id and the tree decide),
    ``shard``, ``slot`` (0, 1, 2, ... within the shard) and ``grown_shard``, the
    row's shard in the tree ``grown`` (null without one).  A null text counts
    as empty; rows with a null id share one shard; repeated rows get a slot
    each.  Other columns of ``docs`` are ignored.

    Slots come from per-chunk counts and a running total over them, so no task
    sorts a whole shard.  The text is read once and never shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = stage(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            shard_of(F.col("doc_id"), tree).cast("int").alias("shard"),
            (shard_of(F.col("doc_id"), grown) if grown else F.lit(None)).cast("int").alias("grown_shard"),
            row_number().alias("_row"),
        ).withColumn("_chunk", chunk_of(F.col("_row"))),
        "shards",
    )
    counts = placed.groupBy("shard", "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    rank = F.row_number().over(Window.partitionBy("shard", "_chunk").orderBy("_row"))
    return (
        placed.withColumn("_rank", rank)
        .join(firsts, ["shard", "_chunk"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
            (F.col("_first") + F.col("_rank") - 1).cast("long").alias("slot"), "grown_shard",
        )
    )
