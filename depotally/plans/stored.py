"""Daily loads between catalog tables: the deposit fact and the two layers of dimensions.

Each load writes its data first and then a success row to the load log, so a load that stopped anywhere
can be run again.  Running a load twice leaves the same tables as running it once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotally.operators import quality
from depotally.operators.changes import replay_changes, snapshot_diff
from depotally.plans import deposits as dep
from depotally.plans.dimensions import Dimension, LoadRefused
from depotally.plans.jobs import DETAILS_JOB, DETAILS_TABLE
from depotally.plans.load_log import success_rows
from depotally.sources.warehouse import (
    append_to_table, overwrite_table_dates, replace_table_date, switch_version, version_of,
)


def load_details_table(deposits: DataFrame, transfers: DataFrame, first: str, last: str | None,
                       details: str, log: str | None = None) -> None:
    """Load the deposit fact of the dates first..last into the table `details`.

    Dates that `deposits` has no rows for keep what is stored and aren't logged.
    """
    rows = dep.date_range(deposits, first, last or first)
    overwrite_table_dates(dep.deposit_details(rows, transfers, first, last or first), details)
    if log:
        append_to_table(success_rows(rows, DETAILS_JOB, DETAILS_TABLE), log)


@dataclass(frozen=True)
class StoredDimension:
    """A type-4 dimension's tables by catalog name, and the job id it logs its loads under."""

    dimension: Dimension
    current: str
    history: str
    job_id: int


def load_stored_dimension(snapshot: DataFrame, day: str, target: StoredDimension, log: str | None = None) -> None:
    """Load `snapshot`, the full state at `day`, on top of the stored tables.

    The history partition load_dt = `day` is replaced first, then the current table is switched.  Changes
    are counted from the state before `day`, also if `day` was loaded before, so a corrected snapshot
    undoes a faulty one.  Refused are a date before the loaded one, and a key with several different rows.
    """
    spark, keys = snapshot.sparkSession, target.dimension.keys
    loaded = version_of(spark, target.current)
    if loaded and day < loaded.day:
        raise LoadRefused(f"{target.current}: {day} is before the loaded date {loaded.day}")
    rows = snapshot.distinct()
    clash = rows.groupBy(*keys).count().where(F.col("count") > 1).first()
    if clash:
        raise LoadRefused(f"{target.current}: key {list(clash)[:-1]} has several rows on {day}")
    base = "" if loaded is None else loaded.before if loaded.day == day else loaded.folder
    before = spark.read.parquet(base) if base else spark.createDataFrame([], rows.schema)
    changes = snapshot_diff(before.select(*rows.columns), rows, keys, target.dimension.attrs, day)
    replace_table_date(changes, target.history, day, "load_dt")
    switch_version(rows, target.current, day, base)
    if log:
        loaded_day = spark.sql("SELECT CAST(:day AS DATE) AS cob_dt", args={"day": day})
        append_to_table(success_rows(loaded_day, target.job_id, target.current.rpartition(".")[2]), log)


def rebuild_stored_dimension(snapshots: DataFrame, target: StoredDimension) -> None:
    """Store the tables as daily loads of every date in `snapshots` would leave them, computed in one go."""
    newest = str(snapshots.agg(F.max("cob_dt")).first()[0])
    changes = replay_changes(snapshots, target.dimension.keys, target.dimension.attrs)
    overwrite_table_dates(changes, target.history, "load_dt")
    switch_version(snapshots.where(F.col("cob_dt") == F.lit(newest).cast("date")).distinct(), target.current, newest, "")


def load_next_layer(spark: SparkSession, source: StoredDimension, day: str, target: StoredDimension,
                    log: str | None = None) -> None:
    """Load `target` from the stored current table of `source`, which must stand at `day`.

    Changes are counted from the target's last load, so a load after missed dates records their net changes.
    """
    reached = version_of(spark, source.current)
    if reached is None or reached.day != day:
        raise LoadRefused(f"{target.current}: {source.current} stands at {reached.day if reached else 'no date'}, not at {day}")
    load_stored_dimension(spark.table(source.current), day, target, log)


def stored_state(spark: SparkSession, target: StoredDimension) -> DataFrame:
    """The current and the history rows in one table, told apart by the column `stored`."""
    history = spark.table(target.history)
    current = spark.table(target.current).select(
        "*", F.lit(None).cast("string").alias("change_type"), F.lit(None).cast("date").alias("load_dt"))
    return (current.select(F.lit("current").alias("stored"), *history.columns)
            .unionByName(history.select(F.lit("history").alias("stored"), *history.columns)))


def check_stored_table(spark: SparkSession, source: str, target: str, key: str, date_col: str = "cob_dt",
                       raise_on_failure: bool = False) -> DataFrame:
    """Compare the stored table `target` with its stored source per date: rows, keys and columns without values.

    With `raise_on_failure`, failed dates are raised as an error that names them all.
    """
    checks = quality.check_load(spark.table(source), spark.table(target), key, date_col)
    if raise_on_failure:
        quality.raise_on_failure(checks, f"{target} against {source}")
    return checks
