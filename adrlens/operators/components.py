"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrlens.session import stored


def components(links: DataFrame) -> DataFrame:
    """Per id that ``links`` (columns ``a`` and ``b``, of one type) joins to another: ``id`` and ``component_id``, the smallest id reachable.

    In each round every id moves to the first of itself and its neighbours,
    and links are redrawn between the ids moved to; ids that share a place
    become one, so few remain after few rounds. The order is that of the ids
    first, which settles stars around their smallest id at once, and then a
    pseudorandom one, so that long chains shrink by a constant factor each
    round too. Every round is written to the shared folder; nothing is
    gathered in one task or on the driver. The moves are chained from the last
    round, which has the fewest ids, back to the first, so that following them
    costs no more for each further round than the ids still left in it. Null
    ids and self-links are ignored.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    rounds = []
    for turn in count():
        if links.isEmpty():
            break
        order = F.col("b") if turn == 0 else F.xxhash64("b", F.lit(turn))
        own = F.col("a") if turn == 0 else F.xxhash64("a", F.lit(turn))
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(F.struct(order.alias("o"), F.col("b").alias("id"))).alias("near"))
        moves = stored(nearest.select(F.col("a").alias("id"), F.least("near", F.struct(own.alias("o"), F.col("a").alias("id")))["id"].alias("to")), "moves")
        rounds.append(moves)
        links = stored(
            links.join(moves.select(F.col("id").alias("a"), F.col("to").alias("to_a")), "a")
            .join(moves.select(F.col("id").alias("b"), F.col("to").alias("to_b")), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct(),
            "links",
        )
    if not rounds:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    at = rounds.pop()
    while rounds:
        later = at.select(F.col("id").alias("to"), F.col("to").alias("next"))
        at = stored(rounds.pop().join(later, "to", "left").select("id", F.coalesce("next", "to").alias("to")), "places")
    return at.join(at.groupBy("to").agg(F.min("id").alias("component_id")), "to").select("id", "component_id")
