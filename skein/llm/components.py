"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.corpus import written


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, root``.

    ``links`` has ``node, other`` of type long, in any direction and repeated at
    will.  Each round hangs the neighbours of a node under its smallest neighbour,
    first the larger ones and then the smaller ones, until every component is a
    star; the rounds grow with the logarithm of the longest chain.  A round is
    written out, so the plan stays short and a lost executor costs one round.
    """
    edges = written(links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        larger = (both.where("other > node").join(least, "node")
                  .select(F.col("other").alias("node"), F.col("root").alias("other")).distinct())
        lowest = larger.groupBy("node").agg(F.min("other").alias("root"))
        smaller = larger.join(lowest, "node").select(
            F.explode(F.array(F.struct("node", F.col("root").alias("other")),
                              F.struct(F.col("other").alias("node"), F.col("root").alias("other")))).alias("e"))
        edges = written(smaller.select("e.*").where("node <> other").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.withColumnRenamed("other", "root")
        before = state
