"""Load requests from the table-ready topic: one per table and business date, each handed over once.

The stream keeps a small row of counts per batch instead of keyed state, so late messages always count and
a replayed batch replaces its own rows.  Whether a request may start depends on the load log, which also
changes while no message comes; so requests are handed over in a step of its own after the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotally.functions.dates import business_date
from depotally.operators.lineage import distinct_edges
from depotally.plans.audit import successes
from depotally.sources.sinks import read_if_exists
from depotally.streaming.messages import bad_messages, classify_messages, good_messages
from depotally.streaming.runner import run_until_caught_up, write_batch

REQUEST = ["table_name", "cob_dt"]
COUNTS_SCHEMA = "table_name string, cob_dt date, messages bigint, first_ts timestamp_ntz"


def count_requests(messages: DataFrame) -> DataFrame:
    """Good messages per table and business date, with the earliest timestamp."""
    return (messages.groupBy("table_name", business_date("timestamp").cast("date").alias("cob_dt"))
            .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_ts")))


def run_requests(messages: DataFrame, sink: str, quarantine: str, checkpoint: str) -> None:
    """Add the new messages to the counts in `sink`; malformed ones go to `quarantine`, raw."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        classified = batch.persist()
        try:
            write_batch(count_requests(good_messages(classified)), sink, batch_id)
            write_batch(bad_messages(classified), quarantine, batch_id)
        finally:
            classified.unpersist()

    run_until_caught_up(classify_messages(messages).writeStream.foreachBatch(each_batch), checkpoint)


def load_requests(spark: SparkSession, sink: str, log: DataFrame, edges: DataFrame) -> DataFrame:
    """Every request so far, with the number of upstream tables that haven't loaded for its date."""
    counts = read_if_exists(spark, sink)
    if counts is None:
        counts = spark.createDataFrame([], COUNTS_SCHEMA)
    requests = counts.groupBy(*REQUEST).agg(F.sum("messages").alias("messages"), F.min("first_ts").alias("first_ts"))
    missing = (requests.select(*REQUEST).join(distinct_edges(edges).withColumnRenamed("dst", "table_name"), "table_name")
               .join(successes(log).withColumnRenamed("table_name", "src"), ["src", "cob_dt"], "left_anti")
               .groupBy(*REQUEST).agg(F.count(F.lit(1)).alias("missing")))
    return (requests.join(missing, REQUEST, "left").withColumn("missing", F.coalesce("missing", F.lit(0).cast("bigint")))
            .select(*REQUEST, "messages", "first_ts", "missing", (F.col("missing") == 0).alias("ready")))


def hand_over_ready(requests: DataFrame, handed: str) -> None:
    """Append the ready requests to `handed`, but for those that are there already.

    A step that stops before its write is committed leaves nothing, and the next one hands over the same
    requests.  Only one step may run at a time.
    """
    ready = requests.where("ready").select(*REQUEST)
    before = read_if_exists(requests.sparkSession, handed)
    if before is not None:
        ready = ready.join(before, REQUEST, "left_anti")
    ready.write.mode("append").parquet(handed)
