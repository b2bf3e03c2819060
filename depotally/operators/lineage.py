"""Table lineage: transitive downstream sets and load-order levels.

Both are computed by iterating joins over the edge table on the cluster:
breadth-first expansion for reachability (the first hop count at which a
pair appears is its shortest path) and relaxation for longest paths.  The
driver only checks whether an iteration found anything new.  Each
iteration's result is checkpointed to the shared checkpoint folder so the
plan does not grow with the number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotally.session import ensure_checkpoint_dir


def distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("table_name_before").alias("src"),
                        F.col("table_name_after").alias("dst")).distinct()


def all_tables(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("table_name_before").alias("table_name"))
            .union(edges.select(F.col("table_name_after").alias("table_name"))).distinct())


def downstream_closure(edges: DataFrame, max_hops: int | None = None) -> DataFrame:
    """(table_name, downstream_table, hops): every pair joined by a path, with its shortest length.

    A table is its own downstream only through a cycle.  Iterations stop
    when a hop count adds no new pair (at most the number of tables).
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = distinct_edges(edges).checkpoint()
    step = e.select(F.col("src").alias("mid"), F.col("dst").alias("nxt"))
    reach = e.withColumn("hops", F.lit(1))
    frontier = e
    hops = 1
    while max_hops is None or hops < max_hops:
        candidates = (frontier.join(step, frontier["dst"] == step["mid"])
                      .select("src", F.col("nxt").alias("dst")).distinct())
        new = candidates.join(reach.select("src", "dst"), ["src", "dst"], "left_anti").checkpoint()
        if new.isEmpty():
            break
        hops += 1
        reach = reach.unionByName(new.withColumn("hops", F.lit(hops))).checkpoint()
        frontier = new
    return reach.select(F.col("src").alias("table_name"), F.col("dst").alias("downstream_table"),
                        F.col("hops").cast("int").alias("hops"))


def load_levels(edges: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """(table_name, level): longest path from a table without upstream.

    Tables on a cycle or downstream of one get NULL.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    closure = closure if closure is not None else downstream_closure(edges)
    tables = all_tables(edges)
    cyclic = closure.where(F.col("table_name") == F.col("downstream_table")).select("table_name")
    after_cycle = (closure.join(cyclic, "table_name", "left_semi")
                   .select(F.col("downstream_table").alias("table_name")))
    affected = cyclic.union(after_cycle).distinct().checkpoint()
    acyclic = tables.join(affected, "table_name", "left_anti").checkpoint()
    e = (distinct_edges(edges)
         .join(acyclic.withColumnRenamed("table_name", "src"), "src", "left_semi")
         .join(acyclic.withColumnRenamed("table_name", "dst"), "dst", "left_semi")
         .checkpoint())
    levels = acyclic.withColumn("level", F.lit(0))
    while True:
        pushed = (e.join(levels.withColumnRenamed("table_name", "src"), "src")
                  .groupBy(F.col("dst").alias("table_name"))
                  .agg((F.max("level") + 1).alias("cand")))
        nxt = (levels.join(pushed, "table_name", "left")
               .select("table_name", F.greatest("level", F.coalesce("cand", F.lit(0))).alias("level"))
               .checkpoint())
        changed = nxt.join(levels, ["table_name", "level"], "left_anti")
        if changed.isEmpty():
            break
        levels = nxt
    return (tables.join(levels, "table_name", "left")
            .select("table_name", F.col("level").cast("int").alias("level")))
