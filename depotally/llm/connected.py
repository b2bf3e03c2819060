"""Connected groups of linked nodes, on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotally.session import new_run_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root): for each node of `links` (a, b) that isn't its group's smallest, that smallest node.

    Each round points every node's larger neighbours, then its smaller ones, at the smallest
    neighbour.  Groups shrink to stars within a number of rounds that grows with the logarithm of
    their size.  Each round is written to shared storage; only a count and a checksum reach the driver.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "connected")
    found = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    before, number = None, 0
    while True:
        found.where("node != root").distinct().write.parquet(f"{folder}/{number}")
        edges = spark.read.parquet(f"{folder}/{number}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 40))).first()
        if state == before or not state[0]:
            return edges
        before, number = state, number + 1
        both = edges.union(edges.select("root", "node"))
        smallest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = (both.where("root > node").join(smallest, "node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).where("node != root"))
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        found = (larger.join(smallest, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .union(smallest.select("node", "least")))
