"""Deposit extract ingest: raw lines to the staging table and its quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotally.plans.deposits import DETAIL_COLUMNS, deposit_details
from depotally.plans.jobs import DETAILS_JOB, DETAILS_TABLE
from depotally.plans.load_log import STAGING_DEPOSIT_JOB, STAGING_DEPOSIT_TABLE, append_success
from depotally.session import new_run_dir
from depotally.sources.catalog import read_table
from depotally.sources.extract import GOOD_SCHEMA, good_rows, parse_extract, rejected_rows
from depotally.sources.sinks import overwrite_dates, read_if_exists, replace_partition


STAGING_PARTITIONS = ["cob_dt", "file_name"]


def ingest_extract(lines: DataFrame, staging_path: str, quarantine_path: str, log_path: str | None = None) -> None:
    """Write parsed rows to staging and rejects to quarantine, replacing what both hold of the same files.

    Staging is partitioned by business date and file, so the files of one date may arrive in any order
    and grouping.  Each data line ends up in one of the two tables, also after a rerun or a corrected
    file.  With `log_path`, the staged dates are then logged as loaded.  Good rows without a business date
    are staged in partitions of their own.
    """
    parsed = parse_extract(lines)
    good = good_rows(parsed)
    files = lines.select("file_name").distinct()
    # Where a corrected file has no rows left, whether of a date or among the rejects, a row without a line
    # number replaces the earlier ones.
    stored = read_if_exists(lines.sparkSession, staging_path)
    if stored is not None:
        held = good.select(*[F.col(c).alias(f"_{c}") for c in STAGING_PARTITIONS]).distinct()
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in STAGING_PARTITIONS]
        left = (stored.join(files, "file_name", "left_semi").select(*STAGING_PARTITIONS).distinct()
                .join(held, same, "left_anti"))
        good = good.unionByName(left, allowMissingColumns=True)
    overwrite_dates(good, staging_path, STAGING_PARTITIONS)
    nothing = files.select("file_name", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("line_number", "bigint"), ("line", "string"), ("reason", "string"))])
    overwrite_dates(rejected_rows(parsed).unionByName(nothing), quarantine_path, "file_name")
    if log_path:
        append_success(good_rows(parsed).where(F.col("cob_dt").isNotNull()), log_path, STAGING_DEPOSIT_JOB,
                       STAGING_DEPOSIT_TABLE)


def read_staging(spark: SparkSession, staging_path: str) -> DataFrame:
    """The good lines that `ingest_extract` staged."""
    schema = ", ".join(f"{name} {kind}" for name, kind in GOOD_SCHEMA)
    return spark.read.schema(schema).parquet(staging_path).where(F.col("line_number").isNotNull())


def load_extract_details(lines: DataFrame, transfers: DataFrame, staging_path: str, quarantine_path: str,
                         details_path: str, log_path: str | None = None) -> None:
    """Ingest `lines` and bring the deposit fact up to date for the business dates they touch.

    A date is touched if one of the files has rows for it now or had some before.  Its fact is computed
    from all files staged for it; a date that has lost its last row is cleared.
    """
    spark = lines.sparkSession
    files = [r.file_name for r in lines.select("file_name").distinct().collect()]

    def dates() -> set:
        # Partition values only: there are no more dates than the calendar has days.
        if read_if_exists(spark, staging_path) is None:
            return set()
        own = read_staging(spark, staging_path).where(F.col("file_name").isin(files) & F.col("cob_dt").isNotNull())
        return {r.cob_dt for r in own.select("cob_dt").distinct().collect()}

    before = dates()
    ingest_extract(lines, staging_path, quarantine_path, log_path)
    touched = before | dates()
    staged = read_staging(spark, staging_path).where(F.col("cob_dt").isin(*touched)) if touched else None
    if staged is None:
        return
    overwrite_dates(deposit_details(staged, transfers.where(F.col("cob_dt").isin(*touched))), details_path)
    held = {r.cob_dt for r in staged.select("cob_dt").distinct().collect()}
    for day in sorted(touched - held):
        replace_partition(spark.read.parquet(details_path).limit(0), details_path, str(day))
    if log_path:
        append_success(staged, log_path, DETAILS_JOB, DETAILS_TABLE)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The rejected lines that `ingest_extract` set aside."""
    return (spark.read.schema("line_number bigint, line string, reason string, file_name string").parquet(quarantine_path)
            .where(F.col("line_number").isNotNull()).select("file_name", "line_number", "line", "reason"))


def query_extract_ingest(spark: SparkSession, base: str) -> DataFrame:
    return good_rows(parse_extract(read_table(spark, base, "extract_lines")))


def query_extract_rejects(spark: SparkSession, base: str) -> DataFrame:
    return rejected_rows(parse_extract(read_table(spark, base, "extract_lines")))


def query_extract_to_details(spark: SparkSession, base: str) -> DataFrame:
    """The deposit fact after loading all extract files through staging."""
    folder = new_run_dir(spark, "extract_to_details")
    load_extract_details(read_table(spark, base, "extract_lines"), read_table(spark, base, "dda_transfers"),
                         f"{folder}/staging", f"{folder}/quarantine", f"{folder}/details", f"{folder}/log")
    return spark.read.parquet(f"{folder}/details").select(*DETAIL_COLUMNS)
