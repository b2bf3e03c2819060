"""Tables by catalog name: writing dated tables and switching a table to a new version.

A dated table is a managed Parquet table partitioned by its date.  A versioned table is a view of the
folder that holds its latest version: a new version is written beside it and the view then pointed there in
one step, so readers see either all of the old rows or all of the new ones.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotally.session import work_dir
from depotally.sources.sinks import by_partition


def overwrite_table_dates(df: DataFrame, table: str, date_col: str = "cob_dt") -> None:
    """Replace the dates present in `df`, matching columns by name; other dates keep their rows."""
    spark = df.sparkSession
    df = by_partition(df, date_col)
    if not spark.catalog.tableExists(table):
        df.write.partitionBy(date_col).format("parquet").saveAsTable(table)
        return
    mode = "spark.sql.sources.partitionOverwriteMode"  # INSERT takes it from the session only
    given = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({date_col}) BY NAME SELECT * FROM {{rows}}", rows=df)
    finally:
        spark.conf.set(mode, given)


def replace_table_date(df: DataFrame, table: str, day: str, date_col: str = "cob_dt") -> None:
    """Replace the rows of one date by `df`, which may be empty."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        df.limit(0).write.partitionBy(date_col).format("parquet").saveAsTable(table)
    rows = df.where(F.col(date_col) == F.lit(day).cast("date")).drop(date_col)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({date_col} = DATE'{day}') BY NAME SELECT * FROM {{rows}}", rows=rows)


def append_to_table(df: DataFrame, table: str) -> None:
    df.write.mode("append").format("parquet").saveAsTable(table)


@dataclass(frozen=True)
class Version:
    """What a versioned table shows: the state after loading `day`; `before` is the folder of the day loaded before."""

    day: str
    folder: str
    before: str


def version_of(spark: SparkSession, table: str) -> Version | None:
    """The version that `table` shows, or None before its first load."""
    if not spark.catalog.tableExists(table):
        return None
    known = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return Version(known["depotally.day"], known["depotally.folder"], known["depotally.before"])


def switch_version(df: DataFrame, table: str, day: str, before: str) -> None:
    """Write `df` as a new version and let `table` show it."""
    spark = df.sparkSession
    folder = f"{work_dir(spark)}/depotally/versions/{table}/{day}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    spark.sql(f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ('depotally.day' = '{day}', 'depotally.folder' = '{folder}', "
              f"'depotally.before' = '{before}') AS SELECT * FROM parquet.`{folder}`")
