"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcraft.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (long columns ``a``, ``b``).

    ``component`` is the smallest node reachable. In each pass every node moves to
    the neighbour (or itself) that comes first in an order drawn anew, then to that one's
    choice, and links are renamed accordingly. A star is done at once, and a component
    of any shape shrinks by a constant factor on average, until one node is left. A node's choice is a minimum, which combines
    before the shuffle, so a node with very many links is no burden. Links from a
    node to itself and repeated links do nothing.
    """
    links = stage(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .distinct(), "links")
    moves: DataFrame | None = None
    turn = 0
    while not links.isEmpty():
        turn += 1
        drawn = lambda c, turn=turn: F.struct(F.xxhash64(c, F.lit(turn)).alias("draw"), F.col(c).alias("node"))
        ends = links.select(F.col("a").alias("node"), drawn("b").alias("to")).union(
            links.select(F.col("b").alias("node"), drawn("a").alias("to")))
        step = stage(ends.groupBy("node").agg(F.min("to").alias("to"))
                     .select("node", F.least("to", drawn("node"))["node"].alias("to")), "moves")
        step = stage(step.join(step.select(F.col("node").alias("to"), F.col("to").alias("_next")), "to")
                     .select("node", F.col("_next").alias("to")), "moves")
        links = stage(links.join(step.select(F.col("node").alias("a"), F.col("to").alias("a2")), "a")
                      .join(step.select(F.col("node").alias("b"), F.col("to").alias("b2")), "b")
                      .where("a2 != b2")
                      .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(), "links")
        if moves is None:
            moves = step
        else:
            later = step.select(F.col("node").alias("to"), F.col("to").alias("_next"))
            moves = moves.join(later, "to", "left").select("node", F.coalesce("_next", "to").alias("to"))
    if moves is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    moves = stage(moves, "components")
    smallest = moves.groupBy("to").agg(F.min(F.least("node", "to")).alias("component"))
    return moves.join(smallest, "to").select("node", "component")
