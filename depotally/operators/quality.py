"""Data-quality checks: counts, key counts, NULL profiles and reconciliation.

Every check is one aggregate per table grouped by business date, so a table
is scanned once whatever the number of columns or checks, and results come
back as rows with a `passed` flag instead of stopping at the first failure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_with_null(col: str) -> Column:
    """Exact number of distinct values, a NULL counting as one value."""
    return (F.count_distinct(col) + F.coalesce(F.max(F.col(col).isNull().cast("int")), F.lit(0))).cast("bigint")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(tables: dict[str, DataFrame], date_col: str = "cob_dt") -> DataFrame:
    return union_all([
        df.groupBy(F.col(date_col).alias("cob_dt"))
          .agg(F.count(F.lit(1)).alias("row_count"))
          .select(F.lit(name).alias("table_name"), "cob_dt", "row_count")
        for name, df in tables.items()])


def key_counts(tables: dict[str, tuple[DataFrame, str]], date_col: str = "cob_dt",
               approx_rsd: float | None = None) -> DataFrame:
    """Distinct keys per table and date; with `approx_rsd`, a HyperLogLog++ estimate."""
    out = []
    for name, (df, key) in tables.items():
        if approx_rsd is None:
            agg, col_name = distinct_with_null(key), "key_count"
        else:
            # HyperLogLog++ skips NULL, so a NULL key is added back as one value
            agg = (F.approx_count_distinct(key, approx_rsd)
                   + F.coalesce(F.max(F.col(key).isNull().cast("int")), F.lit(0))).cast("bigint")
            col_name = "approx_keys"
        out.append(df.groupBy(F.col(date_col).alias("cob_dt")).agg(agg.alias(col_name))
                   .select(F.lit(name).alias("table_name"), "cob_dt", col_name))
    return union_all(out)


def null_profile(df: DataFrame, table_name: str, date_col: str = "cob_dt") -> DataFrame:
    """Non-NULL count of every column per date, one row per column; passed when above 0."""
    cols = [c for c in df.columns if c != date_col]
    counts = df.groupBy(F.col(date_col).alias("cob_dt")).agg(
        *[F.count(F.col(c)).alias(c) for c in cols])
    long = counts.unpivot(["cob_dt"], cols, "column_name", "non_null")
    return long.select(F.lit(table_name).alias("table_name"), "cob_dt", "column_name",
                       F.col("non_null").cast("bigint").alias("non_null"),
                       (F.col("non_null") > 0).alias("passed"))


# Columns whose presence fits into one BIGINT.
_FLAGS = 62


def _present_flags(columns: list[str]) -> dict[str, Column]:
    """Per 62 columns one number with a bit for each that has a value in the group.

    Distinct keys are counted from one row per key and date; numbers for each column would make these rows several
    times as large.
    """
    def bit(i: int) -> Column:
        return F.when(F.col(columns[i]).isNotNull(), F.lit(1 << i % _FLAGS).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    return {f"_present_{k}": F.bit_or(reduce(Column.bitwiseOR, map(bit, range(k, min(k + _FLAGS, len(columns))))))
            for k in range(0, len(columns), _FLAGS)}


def _all_null_columns(columns: list[str]) -> Column:
    def missing(i: int) -> Column:
        flags = F.coalesce(F.col(f"_present_{i - i % _FLAGS}"), F.lit(0))
        return flags.bitwiseAND(F.lit(1 << i % _FLAGS).cast("bigint")) == 0
    names = F.array(*[F.when(missing(i), F.lit(c)) for i, c in enumerate(columns)])
    return F.array_sort(F.filter(names, lambda x: x.isNotNull()))


def check_load(source: DataFrame, target: DataFrame, key: str,
               date_col: str = "cob_dt") -> DataFrame:
    """Post-load check of a target against its source, per date of the source.

    Row counts and distinct key counts (NULL as a value) must be equal and
    no target column may be entirely NULL on the date; an empty target date
    lists every column.
    """
    src = source.groupBy(F.col(date_col).alias("cob_dt")).agg(
        F.count(F.lit(1)).alias("source_rows"), distinct_with_null(key).alias("source_keys"))
    tgt = target.groupBy(F.col(date_col).alias("cob_dt")).agg(
        F.count(F.lit(1)).alias("target_rows"), distinct_with_null(key).alias("target_keys"),
        *[flags.alias(n) for n, flags in _present_flags(target.columns).items()])
    joined = src.join(tgt, "cob_dt", "left")
    target_rows = F.coalesce(F.col("target_rows"), F.lit(0)).cast("bigint")
    target_keys = F.coalesce(F.col("target_keys"), F.lit(0)).cast("bigint")
    nulls = _all_null_columns(target.columns)
    return joined.select(
        "cob_dt", "source_rows", target_rows.alias("target_rows"), "source_keys",
        target_keys.alias("target_keys"), nulls.alias("null_columns"),
        ((F.col("source_rows") == target_rows) & (F.col("source_keys") == target_keys)
         & (F.size(nulls) == 0)).alias("passed"))


def raise_on_failure(checks: DataFrame, label: str = "check") -> None:
    """Raise when any row of a check result has passed = false, naming all of them.

    A check has one row per business date, so there are no more than the calendar has days.
    """
    failed = checks.where(~F.col("passed")).orderBy("cob_dt").collect()
    if failed:
        raise AssertionError(f"{label} failed on {len(failed)} dates:\n" + "\n".join(map(str, failed)))


def reconcile_counts(source: DataFrame, target: DataFrame, key: str,
                     date_col: str = "cob_dt") -> DataFrame:
    """Row and key counts of two tables per date present in either, 0 where absent."""
    def counts(df, prefix):
        return df.groupBy(F.col(date_col).alias("cob_dt")).agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"), F.count_distinct(key).alias(f"{prefix}_keys"))
    joined = counts(source, "source").join(counts(target, "target"), "cob_dt", "full_outer")
    cols = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
            for c in ("source_rows", "target_rows", "source_keys", "target_keys")}
    status = (F.when(cols["source_rows"] != cols["target_rows"], F.lit("row_mismatch"))
              .when(cols["source_keys"] != cols["target_keys"], F.lit("key_mismatch"))
              .otherwise(F.lit("ok")))
    return joined.select("cob_dt", *[c.alias(n) for n, c in cols.items()], status.alias("status"))
