"""Connected components of a link table, by alternating star contraction.

Each round points every node's larger neighbours at its smallest one, then
every node's smaller neighbours likewise.  Long chains shrink by a constant
factor a round, so the number of rounds grows with the logarithm of the
longest chain, and the table never holds more links than at the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.toDF("high", "low")).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component``, one row for every node that has a link to another node;
    ``component`` is the smallest node reachable.  Links may repeat, point
    either way or join a node to itself; those with a NULL end are ignored.
    Nodes can be of any type that Spark can order."""
    state = stored(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .distinct()
    )
    seen = None
    while True:
        mark = state.agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))
        ).first()
        if mark == seen:
            # Every link now leads to its component's smallest node, which is in no row as ``high``.
            least = state.select("low", "low").distinct()
            return state.select("high", "low").union(least).toDF("node", "component")
        seen = mark
        state = stored(_small_star(_large_star(state)))
