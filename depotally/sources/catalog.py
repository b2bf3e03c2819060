"""The source tables: where they live, their keys and how to read them.

Each table is a Parquet dataset named `<name>.parquet` under a base folder;
it may be a single file or a folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DATE_COL = "cob_dt"

# The six dated daily source tables and the column that identifies a row's
# entity within one business date.
DATED_TABLE_KEYS = {
    "deposit_daily": "cid",
    "dda_transfers": "cid",
    "cif_daily": "cid",
    "crm_customer_daily": "cid",
    "product_daily": "product_id",
    "branch_daily": "branch_id",
}

POSITION = ["cif", "cid", "type", "close_date"]
ACCOUNT = ["cif", "cid"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of table `name` under `base`."""
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table `name`, from its first file onwards.

    The schema is taken from the batch reader, never inferred per file.  The
    last character of the path is written as a one-letter class so that the
    path is a glob: the file source then accepts a single file as well as a
    folder of part files.
    """
    schema = read_table(spark, base, name).schema
    path = table_path(base, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
