"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmatch.llm.stored import stored


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``), one root per component.

    Every node moves to the neighbour that comes first in a fixed shuffled order, links
    follow their ends, and links within one node vanish; this repeats until none is left.
    The table shrinks by a constant factor each time, and no component is ever held in one
    place. Rounds are written to ``folder``, so a lost executor costs one round at most.
    """
    order = lambda c: F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("node"))
    links = stored(links.where("a <> b").select("a", "b").distinct(), folder, "links-0")
    root, turn = None, 0
    while not links.isEmpty():
        turn += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = stored(both.groupBy("a").agg(F.min(order("b")).alias("best"))
                       .select(F.col("a").alias("node"), F.least("best", order("a"))["node"].alias("to")),
                       folder, f"moves-{turn}")
        links = stored(links.join(moves.toDF("a", "to_a"), "a").join(moves.toDF("b", "to_b"), "b")
                       .where("to_a <> to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                       .distinct(), folder, f"links-{turn}")
        root = moves.toDF("node", "root") if root is None else stored(
            root.join(moves.toDF("root", "to"), "root", "left")
            .select("node", F.coalesce("to", "root").alias("root")), folder, f"roots-{turn}")
    return links.toDF("node", "root") if root is None else root
