"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneqc.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """The smallest node each node of ``links(a, b)`` can reach: rows ``(node, root)``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest one it knows, then its smaller ones.  Links turn
    into stars around the smallest node of each component in a logarithmic
    number of rounds.  A node's smallest neighbour is a pre-aggregated minimum
    that is joined back, so a hub with very many links can be split.  Nodes
    without a link to another node are not returned.
    """
    shared_dir(links.sparkSession)  # sets the checkpoint folder of a local session that names none
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    pairs, before = pairs.checkpoint(), None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        pairs = small.where("a > b").distinct().checkpoint()
        state = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
