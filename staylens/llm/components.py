"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.batches import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (columns a, b); root is the component's smallest node.

    Each step ties every node's larger neighbours to its smallest one, then its
    smaller neighbours likewise, until each component is a star around its
    smallest node. The steps grow with the logarithm of the longest path. A node
    with very many links costs no more than its rows: smallest neighbours are
    found by partial aggregation. Links with a null or to the node itself are
    ignored.
    """
    stars = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a != b").distinct()
    stars = saved(stars, "links")  # each step reads them several times
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = saved(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "components")
        before, state = state, stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
    roots = stars.select(F.col("v").alias("node")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots.withColumn("root", F.col("node")))
