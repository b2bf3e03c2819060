"""Daily load jobs of the deposit fact and its summary, with their table writes.

* `load_deposit_details` loads business date D, or a range of dates, into the
  detail table partitioned by cob_dt.  Only the dates present in the loaded
  rows are replaced; other dates survive, and a rerun rewrites the same
  partitions.  A success row per loaded date goes to the load log last.
* `load_deposit_summary` loads date D into the summary table: it reads the
  stored details from January 1 of D's year to D, computes the running
  measures, and replaces partition D (cleared even when D has no rows).
  Position-dates with several detail rows go to a quarantine table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotally.plans import deposits as dep
from depotally.plans.load_log import append_success
from depotally.sources.catalog import POSITION
from depotally.sources.sinks import overwrite_dates, replace_partition

# Job ids and table names the jobs record themselves under in the load log.
DETAILS_TABLE, DETAILS_JOB = "crt_dep_dtls", 7
SUMMARY_TABLE, SUMMARY_JOB = "ist_dep_smy", 8


def load_deposit_details(deposits: DataFrame, transfers: DataFrame, first: str, last: str | None,
                         details_path: str, log_path: str | None = None) -> None:
    details = dep.deposit_details(deposits, transfers, first, last or first)
    overwrite_dates(details, details_path)
    if log_path:
        # the loaded dates are the deposit dates of the range, read from their partitions only
        loaded = dep.date_range(deposits, first, last or first)
        append_success(loaded, log_path, DETAILS_JOB, DETAILS_TABLE)


def summary_conflicts(details: DataFrame) -> DataFrame:
    """Position-dates the summary sets aside: more than one detail row (rate)."""
    return (details.groupBy(*POSITION, "cob_dt")
            .agg(F.count(F.lit(1)).alias("detail_rows"),
                 F.collect_set("dly_interest_rate").alias("rates"))
            .where(F.col("detail_rows") > 1))


def load_deposit_summary(spark: SparkSession, details_path: str, day: str, summary_path: str,
                         quarantine_path: str, log_path: str | None = None) -> None:
    details = dep.date_range(spark.read.parquet(details_path), dep.year_start(day), day)
    summary = dep.deposit_summary(details).where(F.col("cob_dt") == F.lit(day).cast("date"))
    replace_partition(summary, summary_path, day)
    conflicts = summary_conflicts(details.where(F.col("cob_dt") == F.lit(day).cast("date")))
    replace_partition(conflicts, quarantine_path, day)
    if log_path:
        day_row = spark.createDataFrame([(day,)], "cob_dt string").select(F.col("cob_dt").cast("date"))
        append_success(day_row, log_path, SUMMARY_JOB, SUMMARY_TABLE)
