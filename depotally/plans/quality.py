"""Post-load checks and source profiles over the dated source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotally.operators import quality as q
from depotally.plans import deposits as dep
from depotally.plans.dimensions import current_sequence, customer_snapshots, product_snapshots
from depotally.sources.catalog import DATED_TABLE_KEYS, read_table


def _dated(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base, name) for name in DATED_TABLE_KEYS}


def query_row_counts(spark: SparkSession, base: str) -> DataFrame:
    return q.row_counts(_dated(spark, base))


def query_key_counts(spark: SparkSession, base: str) -> DataFrame:
    tables = _dated(spark, base)
    return q.key_counts({n: (df, DATED_TABLE_KEYS[n]) for n, df in tables.items()})


# Relative standard deviation asked of the HyperLogLog++ sketches.  1% keeps
# every estimate well within 5% of the exact count at the sizes seen here.
APPROX_RSD = 0.01


def query_approx_key_counts(spark: SparkSession, base: str) -> DataFrame:
    tables = _dated(spark, base)
    return q.key_counts({n: (df, DATED_TABLE_KEYS[n]) for n, df in tables.items()},
                        approx_rsd=APPROX_RSD)


def query_all_null_columns(spark: SparkSession, base: str) -> DataFrame:
    return q.union_all([q.null_profile(df, name) for name, df in _dated(spark, base).items()])


def query_reconcile_counts(spark: SparkSession, base: str) -> DataFrame:
    return q.reconcile_counts(read_table(spark, base, "cif_daily"),
                              read_table(spark, base, "crm_customer_daily"), "cid")


def query_check_curated_customer(spark: SparkSession, base: str) -> DataFrame:
    source = read_table(spark, base, "cif_daily")
    return q.check_load(source, current_sequence(customer_snapshots(source)), "cid")


def query_check_curated_product(spark: SparkSession, base: str) -> DataFrame:
    source = read_table(spark, base, "product_daily")
    return q.check_load(source, current_sequence(product_snapshots(source)), "product_id")


def query_check_insight_customer(spark: SparkSession, base: str) -> DataFrame:
    curated = current_sequence(customer_snapshots(read_table(spark, base, "cif_daily")))
    return q.check_load(curated, current_sequence(curated), "cid")


def query_check_insight_product(spark: SparkSession, base: str) -> DataFrame:
    curated = current_sequence(product_snapshots(read_table(spark, base, "product_daily")))
    return q.check_load(curated, current_sequence(curated), "product_id")


def query_check_deposit_details(spark: SparkSession, base: str) -> DataFrame:
    deposits = read_table(spark, base, "deposit_daily")
    details = dep.deposit_details(deposits, read_table(spark, base, "dda_transfers"))
    return q.check_load(deposits, details, "cid")


def query_check_deposit_summary(spark: SparkSession, base: str) -> DataFrame:
    tables = read_table(spark, base, "deposit_daily"), read_table(spark, base, "dda_transfers")
    # Only the summary needs the rows of a position and year in one task; counting the details doesn't.
    summary = dep.deposit_summary(dep.deposit_details(*tables, period="year"), by_position=True)
    return q.check_load(dep.deposit_details(*tables), summary, "cid")
