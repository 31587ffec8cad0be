"""Groups of client addresses and user accounts that were used together.

Every authenticated request links its user to its client address.  The groups
are the connected components of that two-sided graph, followed transitively.

Components are found with the alternating large-star / small-star method of
Kiveris et al. ("Connected Components in MapReduce and Beyond", SoCC 2014):
each round is a few aggregations and joins over the edge list, the number of
rounds grows with the logarithm of the component size, not its diameter, and
no step collects a component or a neighbourhood into one task (a node's
smallest neighbour is a partial aggregate; a very busy address or user only
makes a skewed join, which adaptive execution splits).  Each round's edges are
staged to the shared checkpoint folder, which keeps plans short and lets a lost
executor re-read a round instead of recomputing all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxylog.operators.activity import authenticated
from proxylog.operators.reports import IP, USER
from proxylog.sources.storage import discard, stage

# Node names carry a kind prefix that sorts every address before every user,
# so the smallest node of a component is its smallest address.
_ADDRESS = "0"
_USER = "1"
MAX_ROUNDS = 200


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node to the smallest node of its larger neighbours' neighbourhoods."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (
        both.join(smallest, "src")
        .filter(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).filter(F.col("src") != F.col("dst"))
    smallest = down.groupBy("src").agg(F.min("dst").alias("m"))
    linked = down.join(smallest, "src")
    neighbours = linked.filter(F.col("dst") != F.col("m")).select(
        F.col("dst").alias("src"), F.col("m").alias("dst")
    )
    selves = smallest.select("src", F.col("m").alias("dst"))
    return neighbours.unionByName(selves).distinct()


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
    return int(row[0]), int(row[1] or 0)


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Label each node of an undirected edge list with the smallest node of its component.

    ``edges`` has string columns ``src`` and ``dst``.  Returns ``node``,
    ``component``.  Rounds repeat until an edge list stops changing; the round
    limit only guards against a bug and raises rather than returning a partial
    answer.
    """
    current = stage(edges.select("src", "dst").distinct(), "components-0")
    before = _fingerprint(current)
    for round_no in range(1, max_rounds + 1):
        previous = current
        current = stage(_small_star(_large_star(current)), f"components-{round_no}")
        discard(previous)
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    # Settled edges form stars: each node points at its component's smallest node.
    pointed = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    return pointed.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))


def user_address_groups(log: DataFrame) -> DataFrame:
    """Each address and user with its group: the smallest address and the node count.

    Only rows with a known user (not NULL, not ``-``) and a known address link
    anything; names compare byte for byte, so case variants are different users.
    """
    rows = authenticated(log)
    edges = rows.select(
        F.concat(F.lit(_ADDRESS), F.col(IP)).alias("src"),
        F.concat(F.lit(_USER), F.col(USER)).alias("dst"),
    ).distinct()
    labelled = connected_components(edges)
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        labelled.join(sizes, "component")
        .select(
            F.when(F.substring("node", 1, 1) == _ADDRESS, "address").otherwise("user").alias("node_kind"),
            F.expr("substring(node, 2)").alias("node"),
            F.expr("substring(component, 2)").alias("group_key"),
            "group_size",
        )
        .orderBy("group_key", "node_kind", "node")
    )
