"""Connected groups of a large graph, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.session import discard, materialize


def connected_groups(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node it is connected to.

    ``links`` has the columns ``a`` and ``b`` (of one type that can be ordered; rows with
    a null are ignored, as are repeated links). Returns ``node`` and ``group`` for every node
    that is linked with another one and isn't the smallest of its group.

    Every node in turn hands its larger neighbours, then its smaller ones, over to the
    smallest neighbour, until each group is a star; this takes a number of rounds that
    grows with the logarithm of the longest path. A node with very many neighbours is
    only ever an aggregate and one side of a join, never a collected list.
    """
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("group"))
    stars = pairs.where(F.col("node") > F.col("group")).distinct()
    stars = materialize(stars, "links")
    while True:
        several = stars.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node")
        chained = stars.select("node").join(stars.select(F.col("group").alias("node")), "node", "left_semi")
        if several.unionByName(chained).isEmpty():
            return stars
        both = stars.unionByName(stars.select(F.col("group").alias("node"), F.col("node").alias("group")))
        least = both.groupBy("node").agg(F.min(F.least("node", "group")).alias("least"))
        larger = both.join(least, "node").where(F.col("group") > F.col("node")).select(F.col("group").alias("node"), F.col("least").alias("group")).distinct()
        least = larger.groupBy("node").agg(F.min("group").alias("least"))
        smaller = larger.join(least, "node").where(F.col("group") > F.col("least")).select(F.col("group").alias("node"), F.col("least").alias("group"))
        closer = materialize(smaller.unionByName(least.withColumnRenamed("least", "group")).distinct(), "links")
        discard(stars)
        stars = closer
