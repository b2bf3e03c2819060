"""Reports over the load log and the lineage edges.

These answer the scheduler's questions as tables for every table and date
at once: which upstreams have loaded, which are missing, whom to notify,
how fresh each table is.  They launch nothing.

Some reports have one row per (table, business date) pair, including pairs
with no log row.  The dates are gathered into one sorted array by a scalar
subquery, one value per business day in the log, and each table row
explodes it; no join pairs the two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotally.operators.lineage import all_tables, distinct_edges, downstream_closure, load_levels
from depotally.plans.load_log import is_success
from depotally.sources.catalog import read_table


def successes(log: DataFrame) -> DataFrame:
    """Distinct (table_name, cob_dt) with a success row ('S' or 's')."""
    return log.where(is_success()).select("table_name", "cob_dt").distinct()


def log_dates(log: DataFrame):
    """All business dates of the log as one sorted array (a scalar subquery)."""
    return log.select(F.array_sort(F.collect_set("cob_dt"))).scalar()


def tables_by_date(tables: DataFrame, log: DataFrame) -> DataFrame:
    return tables.select("table_name", F.explode(log_dates(log)).alias("cob_dt"))


def loaded_upstreams(log: DataFrame, edges: DataFrame) -> DataFrame:
    ok = successes(log).select(F.col("table_name").alias("src"), "cob_dt")
    return (distinct_edges(edges).join(ok, "src")
            .select(F.col("dst").alias("table_name_after"), "cob_dt",
                    F.col("src").alias("table_name_before")))


def missing_upstreams(log: DataFrame, edges: DataFrame) -> DataFrame:
    """Per table and log date: required upstreams without a success row, and readiness."""
    e = distinct_edges(edges)
    required = e.groupBy(F.col("dst").alias("table_name")).agg(F.count(F.lit(1)).alias("required"))
    loaded = (loaded_upstreams(log, edges)
              .groupBy(F.col("table_name_after").alias("table_name"), "cob_dt")
              .agg(F.count(F.lit(1)).alias("loaded")))
    tables = all_tables(edges).union(log.select("table_name")).distinct()
    missing = (F.coalesce(F.col("required"), F.lit(0)) - F.coalesce(F.col("loaded"), F.lit(0))).cast("bigint")
    return (tables_by_date(tables, log)
            .join(required, "table_name", "left")
            .join(loaded, ["table_name", "cob_dt"], "left")
            .select("table_name", "cob_dt", missing.alias("missing"), (missing == 0).alias("ready")))


def downstream_tables(log: DataFrame, edges: DataFrame) -> DataFrame:
    return (successes(log).join(distinct_edges(edges).withColumnRenamed("src", "table_name"), "table_name")
            .select("table_name", "cob_dt", F.col("dst").alias("downstream_table")))


def table_freshness(log: DataFrame) -> DataFrame:
    newest = log.select(F.max("cob_dt")).scalar()
    last = F.max(F.when(is_success(), F.col("cob_dt")))
    return (log.groupBy("table_name").agg(last.alias("last_success_dt"))
            .select("table_name", "last_success_dt",
                    F.datediff(newest, F.col("last_success_dt")).cast("int").alias("lag_days")))


def load_failures(log: DataFrame) -> DataFrame:
    return (log.groupBy("table_name", "cob_dt")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(F.col("status") == "F", 1)).alias("failed"),
                 F.count(F.when(is_success(), 1)).alias("_ok"))
            .where(F.col("_ok") == 0).drop("_ok"))


def load_reruns(log: DataFrame) -> DataFrame:
    return (log.groupBy("table_name", "cob_dt")
            .agg(F.count(F.when(is_success(), 1)).alias("successes"),
                 F.count(F.lit(1)).alias("attempts"))
            .where(F.col("successes") >= 2))


def blocked_loads(log: DataFrame, edges: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """Per log date, tables with a direct or indirect upstream that has not loaded."""
    closure = closure if closure is not None else downstream_closure(edges)
    ups = closure.select(F.col("table_name").alias("up"), F.col("downstream_table").alias("table_name"))
    required = ups.groupBy("table_name").agg(F.count(F.lit(1)).alias("required"))
    ok = successes(log).select(F.col("table_name").alias("up"), "cob_dt")
    loaded = ups.join(ok, "up").groupBy("table_name", "cob_dt").agg(F.count(F.lit(1)).alias("loaded"))
    unloaded = (F.col("required") - F.coalesce(F.col("loaded"), F.lit(0))).cast("bigint")
    return (tables_by_date(required.select("table_name"), log)
            .join(required, "table_name")
            .join(loaded, ["table_name", "cob_dt"], "left")
            .select("table_name", "cob_dt", unloaded.alias("unloaded"))
            .where(F.col("unloaded") > 0))


def recovery_plan(log: DataFrame, edges: DataFrame) -> DataFrame:
    """Tables to load again per log date, with the wave to load each in.

    A table is planned when it, or anything upstream of it, has no success row
    on the date.  Wave 1 waits for no planned table, each later wave for the
    one before; tables on or after a cycle get NULL.  All dates advance
    together, one pass per wave, so passes follow the depth of the lineage.
    """
    key = ["cob_dt", "table_name"]
    tables = all_tables(edges).union(log.select("table_name")).distinct()
    planned = (tables_by_date(tables, log)
               .join(successes(log).withColumn("_ok", F.lit(True)), key, "left")
               .join(blocked_loads(log, edges).select(*key, F.lit(True).alias("_blocked")), key, "left")
               .where(F.col("_ok").isNull() | F.col("_blocked").isNotNull())
               .select(*key, F.col("_ok").isNotNull().alias("loaded")).checkpoint())
    edge = distinct_edges(edges)
    waiting, waves, wave = planned, planned.limit(0).withColumn("wave", F.lit(None).cast("int")), 0
    while True:
        wave += 1
        held = (waiting.select("cob_dt", F.col("table_name").alias("src")).join(edge, "src")
                .select("cob_dt", F.col("dst").alias("table_name")))
        free = waiting.join(held, key, "left_anti").withColumn("wave", F.lit(wave)).checkpoint()
        if free.isEmpty():
            return waves.unionByName(waiting.withColumn("wave", F.lit(None).cast("int")))
        waves = waves.unionByName(free)
        waiting = waiting.join(free, key, "left_anti").checkpoint()


def _log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "load_log")


def _edges(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "table_edges")


def query_loaded_upstreams(spark: SparkSession, base: str) -> DataFrame:
    return loaded_upstreams(_log(spark, base), _edges(spark, base))


def query_missing_upstreams(spark: SparkSession, base: str) -> DataFrame:
    return missing_upstreams(_log(spark, base), _edges(spark, base))


def query_downstream_tables(spark: SparkSession, base: str) -> DataFrame:
    return downstream_tables(_log(spark, base), _edges(spark, base))


def query_table_freshness(spark: SparkSession, base: str) -> DataFrame:
    return table_freshness(_log(spark, base))


def query_load_failures(spark: SparkSession, base: str) -> DataFrame:
    return load_failures(_log(spark, base))


def query_load_reruns(spark: SparkSession, base: str) -> DataFrame:
    return load_reruns(_log(spark, base))


def query_downstream_closure(spark: SparkSession, base: str) -> DataFrame:
    return downstream_closure(_edges(spark, base))


def query_table_load_levels(spark: SparkSession, base: str) -> DataFrame:
    return load_levels(_edges(spark, base))


def query_blocked_loads(spark: SparkSession, base: str) -> DataFrame:
    return blocked_loads(_log(spark, base), _edges(spark, base))


def query_recovery_plan(spark: SparkSession, base: str) -> DataFrame:
    return recovery_plan(_log(spark, base), _edges(spark, base))
