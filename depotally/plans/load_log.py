"""The load log: one row per load attempt of a table for a business date.

Jobs append a success row for every business date they loaded, after their
last write succeeded.  Status 'S' marks success; readers accept 'S' and 's'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotally.sources.catalog import read_table
from depotally.sources.sinks import append_rows, read_if_exists

SUCCESS = "S"
SUCCESS_CODES = ("S", "s")
LOG_SCHEMA = "job_id bigint, table_name string, cob_dt date, status string"


def is_success(status: str = "status"):
    return F.col(status).isin(*SUCCESS_CODES)


def success_rows(loaded: DataFrame, job_id: int, table_name: str, date_col: str = "cob_dt") -> DataFrame:
    """One success row per distinct business date present in the loaded data."""
    return (loaded.select(F.col(date_col).alias("cob_dt")).distinct()
            .select(F.lit(job_id).cast("bigint").alias("job_id"),
                    F.lit(table_name).alias("table_name"), "cob_dt",
                    F.lit(SUCCESS).alias("status")))


def append_success(loaded: DataFrame, log_path: str, job_id: int, table_name: str) -> None:
    append_rows(success_rows(loaded, job_id, table_name), log_path)


def last_loaded(spark: SparkSession, log_path: str, table_name: str,
                before: dt.date | None = None) -> dt.date | None:
    """Latest business date with a success row for `table_name`, or None; only dates `before` one, if given."""
    log = read_if_exists(spark, log_path)
    if log is None:
        return None
    if before is not None:
        log = log.where(F.col("cob_dt") < F.lit(before))
    row = (log.where((F.col("table_name") == table_name) & is_success())
           .agg(F.max("cob_dt").alias("d")).first())
    return row["d"] if row else None


# The table and job the deposit staging load records itself as.
STAGING_DEPOSIT_TABLE = "stg_prf_dep"
STAGING_DEPOSIT_JOB = 5


def query_load_log_append(spark: SparkSession, base: str) -> DataFrame:
    """The success rows the deposit staging load appends for the dates it holds."""
    return success_rows(read_table(spark, base, "deposit_daily"),
                        STAGING_DEPOSIT_JOB, STAGING_DEPOSIT_TABLE)
