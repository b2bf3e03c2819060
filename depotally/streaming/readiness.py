"""Announcing table-dates whose upstream tables have all loaded, from the load-log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotally.plans.load_log import is_success
from depotally.streaming.runner import all_batches, run_until_caught_up, write_batch


def upstream_progress(loads: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct loaded upstreams per (table, date), with the number required.

    Success rows are joined with the static edge table, de-duplicated per
    (table, date, upstream) in the state store, and counted.  A count only
    changes when a new upstream arrives, so in update mode a pair is emitted
    with count = required exactly once.
    """
    e = edges.select(F.col("table_name_before").alias("upstream"),
                     F.col("table_name_after").alias("target")).distinct()
    required = e.groupBy("target").agg(F.count(F.lit(1)).alias("required"))
    links = e.join(required, "target")
    arrived = (loads.where(is_success())
               .join(links, F.col("table_name") == F.col("upstream"))
               .select("target", "cob_dt", "upstream", "required")
               .dropDuplicates(["target", "cob_dt", "upstream"]))
    return arrived.groupBy("target", "cob_dt").agg(
        F.count(F.lit(1)).alias("loaded"), F.max("required").alias("required"))


def run_ready_targets(loads: DataFrame, edges: DataFrame, sink: str, checkpoint: str) -> None:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ready = batch.where(F.col("loaded") == F.col("required")).select(
            F.col("target").alias("table_name"), "cob_dt")
        write_batch(ready, sink, batch_id)

    writer = upstream_progress(loads, edges).writeStream.outputMode("update").foreachBatch(each_batch)
    run_until_caught_up(writer, checkpoint)


def read_ready_targets(spark: SparkSession, sink: str) -> DataFrame:
    return all_batches(spark.read.parquet(sink))
