"""Customer and product dimensions (type 4: a current table plus history).

Two ways to run the same load:

* `load_dimension` is the daily job: it loads one business date on top of
  the stored current table, writes that date's history partition, then
  replaces current and logs success;
* the `query_*` functions replay the load over every date of a source table
  in one distributed plan (see `depotally.operators.changes`), which is how
  history is rebuilt or audited.

The curated layer loads from the staging snapshots; the insight layer loads
from the curated current table, which after loading D holds exactly the
snapshot of D.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotally.operators.changes import (
    change_counts, merge_changes, replay_changes, snapshot_diff, state_as_of,
)
from depotally.plans.load_log import append_success, last_loaded
from depotally.sources.catalog import read_table
from depotally.sources.sinks import read_if_exists, replace_partition, replace_table


@dataclass(frozen=True)
class Dimension:
    keys: list[str]
    attrs: list[str]


CUSTOMER = Dimension(["cif", "cid"], ["name", "age", "sex", "priority"])
CUSTOMER_ENRICHED = Dimension(["cif", "cid"], ["name", "age", "sex", "priority",
                                               "rm_name", "rm_branch", "product_id"])
PRODUCT = Dimension(["product_id"], ["product_name", "status"])

ACTIVE = "active"


def customer_snapshots(cif: DataFrame) -> DataFrame:
    return cif.select("cif", "cid", "name", "age", "sex", "priority", "cob_dt")


def enrich_customers(cif: DataFrame, crm: DataFrame) -> DataFrame:
    """Add relationship manager, branch and product from the CRM row of the same account and date.

    Accounts without a CRM row get NULLs; the CRM name is not used.
    """
    crm_cols = crm.select("cif", "cid", "cob_dt", "rm_name",
                          F.col("rm_branch_id").alias("rm_branch"), "product_id")
    return (customer_snapshots(cif).distinct()
            .join(crm_cols, ["cif", "cid", "cob_dt"], "left")
            .select("cif", "cid", "name", "age", "sex", "priority",
                    "rm_name", "rm_branch", "product_id", "cob_dt"))


def product_snapshots(products: DataFrame, active_only: bool = False) -> DataFrame:
    rows = products.select("product_id", "product_name", "status", "cob_dt")
    return rows.where(F.col("status") == ACTIVE) if active_only else rows


def current_sequence(snapshots: DataFrame) -> DataFrame:
    """The current table after each load date, keyed by that date.

    After loading D the current table is the distinct snapshot of D, so the
    sequence is the distinct snapshot rows; the second layer loads from it.
    """
    return snapshots.distinct()


# -- the daily job --------------------------------------------------------------

class LoadRefused(RuntimeError):
    """The requested date cannot be loaded on top of the stored tables."""


def current_version(current_root: str, day: str | dt.date) -> str:
    """Folder holding the current table as it stood after loading `day`."""
    return f"{current_root.rstrip('/')}/load_dt={day}"


def current_table(spark: SparkSession, current_root: str, log_path: str, table_name: str) -> DataFrame | None:
    """The current table of the last load the log records as successful, or None before any."""
    last = last_loaded(spark, log_path, table_name)
    return None if last is None else spark.read.parquet(current_version(current_root, last))


def load_dimension(spark: SparkSession, snapshots: DataFrame, day: str, dim: Dimension,
                   current_root: str, history_path: str, log_path: str,
                   table_name: str, job_id: int, history: str = "after") -> str:
    """Load the snapshot of business date `day` into a type-4 dimension.

    Writes, in order: the history partition load_dt = day (replaced, so a
    rerun after a failure rewrites it), the current table as a new version
    `load_dt=day` under `current_root`, and the success row in the load log,
    which makes the new version the current one.  A failure at any point
    leaves the previous version current and the load can simply be rerun.
    Returns "loaded" or "unchanged": a rerun of the last loaded date with the
    same snapshot writes nothing, and one with a corrected snapshot compares
    it with the version before and loads it again.  An earlier date, or a key
    with two different rows on the date, is refused.
    """
    snap = snapshots.where(F.col("cob_dt") == F.lit(day).cast("date")).distinct()
    last = last_loaded(spark, log_path, table_name)
    target = dt.date.fromisoformat(day)
    clashes = snap.groupBy(*dim.keys).count().where(F.col("count") > 1).limit(1).collect()
    if clashes:
        raise LoadRefused(f"{table_name}: key {list(clashes[0])[:-1]} has several rows on {day}")
    if last is not None and last > target:
        raise LoadRefused(f"{table_name}: {day} is before the loaded date {last}")
    if last == target:
        # A correction that broke off may have left no readable version of the date.
        loaded = read_if_exists(spark, current_version(current_root, last))
        if loaded is not None and _same_rows(loaded.select(*snap.columns), snap):
            return "unchanged"
        last = last_loaded(spark, log_path, table_name, before=target)
    current = None if last is None else spark.read.parquet(current_version(current_root, last))
    if current is None:
        current = spark.createDataFrame([], snap.schema)
    changes = snapshot_diff(current.select(*snap.columns), snap, dim.keys, dim.attrs, day, history)
    replace_partition(changes, history_path, day, "load_dt")
    replace_table(snap, current_version(current_root, day))
    append_success(snap.sparkSession.createDataFrame([(day,)], "cob_dt string")
                   .select(F.col("cob_dt").cast("date")), log_path, job_id, table_name)
    return "loaded"


def merge_into_current(spark: SparkSession, changes: DataFrame, dim: Dimension, current_root: str,
                       prev_day: str, day: str) -> None:
    """Merge the change rows of `day` into the current version of `prev_day`, as version `day`.

    Inserts and updates replace their key's row, deletes remove it; the
    previous version is read, never overwritten.
    """
    current = spark.read.parquet(current_version(current_root, prev_day))
    replace_table(merge_changes(current, changes, dim.keys), current_version(current_root, day))


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


# -- replays over a folder of source tables -------------------------------------

def _customers(spark: SparkSession, base: str) -> DataFrame:
    return customer_snapshots(read_table(spark, base, "cif_daily"))


def curated_customer_history(spark: SparkSession, base: str, history: str = "after") -> DataFrame:
    return replay_changes(_customers(spark, base), CUSTOMER.keys, CUSTOMER.attrs, history=history)


def query_curated_customer(spark: SparkSession, base: str) -> DataFrame:
    return curated_customer_history(spark, base)


def query_curated_customer_before(spark: SparkSession, base: str) -> DataFrame:
    return curated_customer_history(spark, base, history="before")


def query_curated_customer_enriched(spark: SparkSession, base: str) -> DataFrame:
    snaps = enrich_customers(read_table(spark, base, "cif_daily"),
                             read_table(spark, base, "crm_customer_daily"))
    return replay_changes(snaps, CUSTOMER_ENRICHED.keys, CUSTOMER_ENRICHED.attrs)


def query_curated_product(spark: SparkSession, base: str) -> DataFrame:
    snaps = product_snapshots(read_table(spark, base, "product_daily"))
    return replay_changes(snaps, PRODUCT.keys, PRODUCT.attrs)


def query_curated_product_active(spark: SparkSession, base: str) -> DataFrame:
    products = read_table(spark, base, "product_daily")
    return replay_changes(product_snapshots(products, active_only=True), PRODUCT.keys,
                          PRODUCT.attrs, dates=products.select("cob_dt"))


def query_insight_customer(spark: SparkSession, base: str) -> DataFrame:
    curated_current = current_sequence(_customers(spark, base))
    return replay_changes(curated_current, CUSTOMER.keys, CUSTOMER.attrs)


def query_insight_product(spark: SparkSession, base: str) -> DataFrame:
    curated_current = current_sequence(product_snapshots(read_table(spark, base, "product_daily")))
    return replay_changes(curated_current, PRODUCT.keys, PRODUCT.attrs)


def query_customer_current_merge(spark: SparkSession, base: str) -> DataFrame:
    """The current table after merging every date's change set in date order."""
    return state_as_of(curated_customer_history(spark, base), CUSTOMER.keys)


# The past date the as-of rebuild answers for.
CUSTOMER_ASOF_DATE = "2024-04-14"


def query_customer_asof(spark: SparkSession, base: str, day: str = CUSTOMER_ASOF_DATE) -> DataFrame:
    return state_as_of(curated_customer_history(spark, base), CUSTOMER.keys, day)


def query_customer_change_counts(spark: SparkSession, base: str) -> DataFrame:
    return change_counts(_customers(spark, base), CUSTOMER.keys, CUSTOMER.attrs)
