"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpace.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of a link, the smallest node it can reach: columns node, root.

    links: a, b of one orderable type, any direction, repeats allowed; links of a
    node to itself count for nothing. Each pass hangs every node's neighbours on
    its smallest neighbour, first those above it, then those below, until only
    stars are left. The number of passes grows with the logarithm of the longest
    chain. Minima are aggregated before they are shuffled, so a node with very
    many links does not gather them in one task.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        upper = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(lower.unionByName(lowest.toDF("a", "b")).distinct(), "links")
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
