"""Approximate reports with bounded memory: quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotally.functions.deposits import is_demand, is_term
from depotally.operators.sketches import frequent_items
from depotally.sources.catalog import read_table

# Accuracy of the quantile sketches: the rank error is at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def balance_quantiles(deposits: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of demand and term balances per date.

    `percentile_approx` keeps a bounded Greenwald-Khanna sketch per group and
    returns balances that occur in the group.
    """
    kind = F.when(is_demand(), F.lit("casa")).when(is_term(), F.lit("term"))
    rows = deposits.where(F.col("balance").isNotNull()).select("cob_dt", kind.alias("kind"), "balance")
    q = F.percentile_approx("balance", [0.5, 0.9], accuracy)
    return (rows.where(F.col("kind").isNotNull()).groupBy("cob_dt", "kind").agg(q.alias("_q"))
            .select("cob_dt", "kind", F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("p90")))


# Customers at or above this share of all transfers are reported ...
HEAVY_SHARE = 0.01
# ... and none below HEAVY_SHARE - SHARE_SLACK; estimates are within half of it.
SHARE_SLACK = 0.001


def top_transfer_customers(transfers: DataFrame) -> DataFrame:
    return frequent_items(transfers, "cif", HEAVY_SHARE, SHARE_SLACK)


def query_approx_balance_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return balance_quantiles(read_table(spark, base, "deposit_daily"))


def query_approx_top_transfer_customers(spark: SparkSession, base: str) -> DataFrame:
    return top_transfer_customers(read_table(spark, base, "dda_transfers"))
