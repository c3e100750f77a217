"""Connected components of links of any number, without collecting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of each node's component, as columns node and root.

    `links` has columns a and b.  Links are moved to ever smaller neighbours, first
    those to larger nodes and then those to smaller ones, until each node links to
    its root alone.  Nodes without links are not returned.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while True:
        several = links.groupBy("a").count().where("count > 1").select("a")
        if several.union(links.join(links.select(F.col("b").alias("a")), "a", "left_semi").select("a")).isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        large = materialize(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(small.union(least.select("a", "m")).distinct(), "links")
