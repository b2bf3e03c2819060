"""The deposit fact and its period-to-date summary.

deposit_details: one row per deposit position, rate and business date with
its demand, short- and long-term balances, profit, days to maturity and the
account's net transfers of the day.

deposit_summary: the details with month-, quarter- and year-to-date sums and
averages per position.

Plan shape.  Every measure follows from a row count and a balance sum per
position, rate and date.  Nearly every deposit row is a group of its own, so
the rows are gathered by account and date in one shuffle; the sums and the
join with the transfers, aggregated per account and date, then need no other.
Where an account-day holds a large share of the rows, as a corporate account
does in a single-date load, rows are combined map-side instead and that
account-day is salted over several join partitions.
The summary shuffles the details once on the position and runs the conflict
check and all fifteen running windows over one sort.  If deposit rows are
gathered by account and year to begin with, it doesn't shuffle them again.
The summary of a single date needs no running values: its rows are gathered by
account and month, and only one row per position and month moves on.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotally.functions.deposits import (
    daily_profit, days_to_maturity, demand_balance, estimated_profit,
    long_term_balance, short_term_balance, signed_transfer,
)
from depotally.operators.periods import (
    Measure, add_period_columns, calendar_dimension, day_window, period_columns_on, with_period_starts,
)
from depotally.operators.skew import HOT_SHARE, gather, hot_keys, tasks_for
from depotally.sources.catalog import ACCOUNT, POSITION, read_table

ACCOUNT_DAY = [*ACCOUNT, "cob_dt"]

DETAIL_SCHEMA = [
    ("cif", "string"), ("cid", "string"), ("type", "string"), ("close_date", "date"),
    ("dly_casa", "decimal(28,2)"), ("dly_funs_transfer", "decimal(28,2)"),
    ("dly_short_term_deposit", "decimal(28,2)"), ("dly_long_term_deposit", "decimal(28,2)"),
    ("dly_interest_rate", "decimal(9,4)"), ("dly_profits", "decimal(38,6)"),
    ("nbr_remain_day", "bigint"), ("es_profits", "decimal(38,4)"), ("cob_dt", "date"),
]
DETAIL_COLUMNS = [name for name, _ in DETAIL_SCHEMA]

# The summary's accumulated measures, in output order.
SUMMARY_MEASURES = [
    Measure("dly_casa", "casa_avg", "avg"),
    Measure("dly_funs_transfer", "funs_transfer", "sum", null_is_present=True),
    Measure("dly_all_deposit", "all_deposit", "sum"),
    Measure("dly_interest_rate", "interest_rate_avg", "avg"),
    Measure("dly_profits", "profits", "sum"),
]
_SUM_TYPES = {"funs_transfer": "decimal(38,2)", "all_deposit": "decimal(38,2)",
              "profits": "decimal(38,6)"}


def _summary_schema() -> list[tuple[str, str]]:
    daily = dict(DETAIL_SCHEMA) | {"dly_all_deposit": "decimal(38,2)"}
    cols = [(c, daily[c]) for c in POSITION]
    for m in SUMMARY_MEASURES:
        cols.append((m.column, daily[m.column]))
        for prefix in ("mtd", "qtd", "ytd"):
            cols.append((f"{prefix}_{m.suffix}", "double" if m.kind == "avg" else _SUM_TYPES[m.suffix]))
    return cols + [("nbr_remain_day", "bigint"), ("es_profits", "decimal(38,4)"), ("cob_dt", "date")]


SUMMARY_SCHEMA = _summary_schema()
SUMMARY_COLUMNS = [name for name, _ in SUMMARY_SCHEMA]


def _typed(df: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in schema])


def date_range(df: DataFrame, first: str | dt.date | None, last: str | dt.date | None,
               date_col: str = "cob_dt") -> DataFrame:
    """Rows with first <= date <= last; a bound of None is open.

    Bare comparisons of the date column with literals reach the Parquet scan
    as pushed filters and prune date partitions.
    """
    if first is not None:
        df = df.where(F.col(date_col) >= F.lit(first).cast("date"))
    if last is not None:
        df = df.where(F.col(date_col) <= F.lit(last).cast("date"))
    return df


def balance_sums(deposits: DataFrame, tasks: int | None = None, copies: str | None = None) -> DataFrame:
    """Balance sum and number of the deposit rows of each position, rate and date; see `position_totals`."""
    columns = deposits.select(*POSITION, "interest_rate", "cob_dt", "balance", *([copies] if copies else []))
    src = columns.repartition(tasks, *ACCOUNT_DAY) if tasks else columns
    return _sum_balances(src, [*POSITION, "interest_rate", "cob_dt"], copies)


def _sum_balances(rows: DataFrame, keys: list[str], copies: str | None = None) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("balance").cast("decimal(28,2)").alias("_balance"),
        (F.sum(copies) if copies else F.count(F.lit(1))).alias("_rows"))


def position_totals(deposits: DataFrame, tasks: int | None = None, copies: str | None = None) -> DataFrame:
    """Sum the deposit rows of each position, rate and date.

    NULL keys group together and repeated rows all count.  Type, close date,
    rate and date are grouping keys, so every per-row factor is constant
    within a group: the buckets, profit, days and estimated profit follow
    exactly from two aggregates, the row count and the balance sum (for
    example the sum of balance x rate is rate x the balance sum).  Decimal
    products are exact, so this equals summing per row.

    With `tasks` the rows are gathered on (cif, cid, cob_dt) in so many tasks
    first, and a join on these keys moves them no more.  By default they are
    combined map-side.
    `copies` names a column that tells how many deposit rows a row stands for.
    """
    return _with_measures(balance_sums(deposits, tasks, copies))


def _with_measures(sums: DataFrame) -> DataFrame:
    days = days_to_maturity()
    balance = F.col("_balance")
    return sums.select(
        *POSITION, "interest_rate", "cob_dt",
        demand_balance(balance=balance).alias("dly_casa"),
        short_term_balance(balance=balance).alias("dly_short_term_deposit"),
        long_term_balance(balance=balance).alias("dly_long_term_deposit"),
        daily_profit(balance=balance).alias("dly_profits"),
        (F.col("_rows") * days).alias("nbr_remain_day"),
        (F.col("_rows") * estimated_profit(days)).alias("es_profits"),
        *[c for c in sums.columns if c in ("dly_funs_transfer", "_month", "_year")],
    )


def net_transfers(transfers: DataFrame, keys: list[str] = ACCOUNT_DAY) -> DataFrame:
    """Net transfer per account and business date; repeated rows all count."""
    return transfers.groupBy(*keys).agg(F.sum(signed_transfer()).alias("dly_funs_transfer"))


# Hot account-days are split over this many join partitions.
HOT_SPLIT = 16
# The rows of an account and month or year that hold more than this share of all rows aren't put into one task.
PERIOD_SHARE = 0.01


def hot_account_days(rows: DataFrame, share: float = HOT_SHARE) -> DataFrame:
    """Account-days holding more than `share` of all rows (at most 1 / share of them)."""
    return hot_keys(rows, ACCOUNT_DAY, share).withColumn("_hot", F.lit(True))


def attach_net_transfers(positions: DataFrame, flows: DataFrame, hot: DataFrame,
                         split: int = HOT_SPLIT) -> DataFrame:
    """Left join of each position with its account's net transfer of the day.

    The join key (cif, cid, cob_dt) can be hot: in a one-date load a large
    corporate account holds a good share of all positions.  The positions of
    hot account-days are spread over `split` salt values and their single
    transfer row is copied to each; other keys keep salt 0, so the join
    moves no extra rows for them.  The hot-key list is bounded by
    construction (see `hot_account_days`), so it is broadcast.
    """
    hot = F.broadcast(hot)
    salt = F.pmod(F.xxhash64("type", "close_date", "interest_rate"), F.lit(split))
    salted = (positions.join(hot, ACCOUNT_DAY, "left")
              .withColumn("_salt", F.when(F.col("_hot"), salt).otherwise(F.lit(0))).drop("_hot"))
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(split - 1))).otherwise(F.array(F.lit(0)))
    spread = (flows.join(hot, ACCOUNT_DAY, "left")
              .withColumn("_salt", F.explode(copies)).drop("_hot"))
    return salted.join(spread, [*ACCOUNT_DAY, "_salt"], "left").drop("_salt")


def detail_rows(deposits: DataFrame, flows: DataFrame, copies: str | None = None,
                tasks: int | None = None, by_position: bool = False) -> DataFrame:
    """The deposit fact from deposit rows (see `position_totals` for `copies`) and net transfers per account and date.

    `tasks` is the number of tasks in which `flows` are gathered already, if they are.  With `by_position` the
    rows of a position end up in one task; they move before most of their columns are computed.
    """
    hot = hot_account_days(deposits)
    if hot.isEmpty():
        positions = balance_sums(deposits, tasks or tasks_for(deposits), copies)
        joined = positions.join(flows, ACCOUNT_DAY, "left")
    else:
        joined = attach_net_transfers(balance_sums(deposits, copies=copies), flows, hot)
    if by_position:
        joined = joined.repartition(tasks or tasks_for(deposits), *POSITION)
    joined = _with_measures(joined)
    return _typed(joined.withColumnRenamed("interest_rate", "dly_interest_rate"), DETAIL_SCHEMA)


def _details_by_period(deposits: DataFrame, transfers: DataFrame, unit: str) -> DataFrame:
    """The deposit fact with the first day of its month or year, the `unit`, and the rows of an account and unit in one task.

    If an account holds a large share of the rows, they are spread as usual: for a year by position.
    """
    period, start = f"_{unit}", F.trunc("cob_dt", unit)
    account_period = [*ACCOUNT, period]
    rows, moved = deposits.withColumn(period, start), transfers.withColumn(period, start)
    tasks = max(tasks_for(deposits), tasks_for(transfers))
    if unit == "year":
        tasks *= 4  # They also sort their rows for the summary's windows, so they get fewer, to need no more memory.
    share = min(PERIOD_SHARE, 1 / tasks)  # no account fills a task by itself
    if not hot_keys(rows, account_period, share).isEmpty():
        return deposit_details(deposits, transfers, by_position=unit == "year").withColumn(period, start)
    # An entry for each day of the period at most; a join by day would move the deposit rows again.
    flows = (net_transfers(gather(moved, account_period, tasks, share), [*account_period, "cob_dt"])
             .where(F.col("cob_dt").isNotNull()).groupBy(*account_period)
             .agg(F.map_from_entries(F.collect_list(F.struct("cob_dt", "dly_funs_transfer"))).alias("_flows")))
    keys = [*POSITION, "interest_rate", "cob_dt", period]
    sums = _sum_balances(rows.select(*keys, "balance").repartition(tasks, *account_period), keys)
    joined = (sums.join(flows.hint("shuffle_hash"), account_period, "left")
              .withColumn("dly_funs_transfer", F.col("_flows")[F.col("cob_dt")]))
    return _typed(_with_measures(joined).withColumnRenamed("interest_rate", "dly_interest_rate"),
                  [*DETAIL_SCHEMA, (period, "date")])


def deposit_details(deposits: DataFrame, transfers: DataFrame, first: str | None = None, last: str | None = None,
                    by_position: bool = False, period: str | None = None) -> DataFrame:
    """The daily deposit fact, optionally for the dates first..last only.

    Each position row carries its account's net transfer of the day, NULL
    when the account had none; transfers of accounts without a position that
    day are dropped (see orphan_transfers).  See `detail_rows` for `by_position`.
    With a `period` of "month" or "year", rows are gathered by account and
    period and have its first day in `_month` or `_year`.
    """
    deposits, transfers = date_range(deposits, first, last), date_range(transfers, first, last)
    if period:
        return _details_by_period(deposits, transfers, period)
    tasks = max(tasks_for(deposits), tasks_for(transfers))
    # A task holds few enough transfers to look them up in memory, which spares sorting both sides.
    flows = net_transfers(gather(transfers, ACCOUNT_DAY, tasks)).hint("shuffle_hash")
    return detail_rows(deposits, flows, tasks=tasks, by_position=by_position)


def mark_conflicts(details: DataFrame, by_position: bool) -> DataFrame:
    """The details by position, with their values in one column `_day`, as windows copy that faster than many decimals."""
    all_deposit = F.col("dly_casa") + F.col("dly_short_term_deposit") + F.col("dly_long_term_deposit")
    values = F.struct(*[m.column for m in SUMMARY_MEASURES if m.column != "dly_all_deposit"],
                      all_deposit.alias("dly_all_deposit"), "nbr_remain_day", "es_profits")
    rows = details.select(*POSITION, "cob_dt", values.alias("_day"), *[c for c in details.columns if c == "_year"])
    base = with_period_starts(rows if by_position else rows.repartition(*POSITION))
    return base.withColumn("_rows", F.count(F.lit(1)).over(day_window(POSITION)))


def _one_rate_on_each_day(details: DataFrame, day: str) -> DataFrame:
    """The details of positions that have one row on a date; what isn't added up is kept for `day` only."""
    all_deposit = F.col("dly_casa") + F.col("dly_short_term_deposit") + F.col("dly_long_term_deposit")
    on_day = F.col("cob_dt") == F.lit(day).cast("date")
    return (details.withColumn("dly_all_deposit", all_deposit).groupBy(*POSITION, "_month", "cob_dt")
            .agg(F.count(F.lit(1)).alias("_rows"), *[F.max(m.column).alias(m.column) for m in SUMMARY_MEASURES],
                 *[F.max(F.when(on_day, F.col(c))).alias(c) for c in ("nbr_remain_day", "es_profits")])
            .where(F.col("_rows") == 1).drop("_rows"))


def deposit_summary(details: DataFrame, gaps: str = "zero", by_position: bool = False,
                    day: str | None = None) -> DataFrame:
    """Month-, quarter- and year-to-date measures of the deposit fact.

    Position-dates holding more than one detail row (several rates) are set
    aside.  Averages divide by the calendar days elapsed in the period.  With
    gaps="null" a period value is NULL unless every day of the period so far
    has a row with a value.  `by_position` says that the details of each
    position, or of each position and the year in `_year`, are in one task
    already.  With `day`, only its rows are returned, from details of its year
    up to it that have their month in `_month`.
    """
    if day is not None:
        kept = _one_rate_on_each_day(details, day)
        return _typed(period_columns_on(day, kept, SUMMARY_MEASURES, POSITION, gaps=gaps), SUMMARY_SCHEMA)
    kept = mark_conflicts(details, by_position).where(F.col("_rows") == 1).drop("_rows")
    measures = [replace(m, column=f"_day.{m.column}") for m in SUMMARY_MEASURES]
    return _typed(add_period_columns(kept, measures, POSITION, gaps=gaps).select("*", "_day.*"), SUMMARY_SCHEMA)


def year_start(day: str | dt.date) -> dt.date:
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return d.replace(month=1, day=1)


def deposit_summary_asof(deposits: DataFrame, transfers: DataFrame, day: str | dt.date,
                         gaps: str = "zero") -> DataFrame:
    """The summary rows of one business date.

    Reads the inputs from January 1 of the date's year, the longest period,
    so every earlier date of the year contributes, and keeps the date at the end.
    """
    details = deposit_details(deposits, transfers, year_start(day), str(day), period="month")
    return deposit_summary(details, gaps, day=str(day))


def conflicting_positions(deposits: DataFrame) -> DataFrame:
    """Position-dates whose rows carry more than one interest rate (NULL is a rate)."""
    rates = F.count_distinct("interest_rate") + F.max(F.col("interest_rate").isNull().cast("int"))
    return (deposits.groupBy(*POSITION, "cob_dt")
            .agg(rates.cast("bigint").alias("rates"), F.count(F.lit(1)).alias("deposit_rows"))
            .where(F.col("rates") > 1))


# -- entry points over a folder of source tables ---------------------------------

def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "deposit_daily"), read_table(spark, base, "dda_transfers")


def query_deposit_details(spark: SparkSession, base: str) -> DataFrame:
    return deposit_details(*_inputs(spark, base))


def query_deposit_summary(spark: SparkSession, base: str) -> DataFrame:
    return deposit_summary(deposit_details(*_inputs(spark, base), by_position=True), by_position=True)


def query_deposit_summary_null_gaps(spark: SparkSession, base: str) -> DataFrame:
    return deposit_summary(deposit_details(*_inputs(spark, base), by_position=True), gaps="null", by_position=True)


# The business date the daily as-of report answers for.
ASOF_DATE = "2024-04-30"


def query_deposit_summary_asof(spark: SparkSession, base: str, day: str = ASOF_DATE) -> DataFrame:
    return deposit_summary_asof(*_inputs(spark, base), day)


def query_conflicting_positions(spark: SparkSession, base: str) -> DataFrame:
    return conflicting_positions(read_table(spark, base, "deposit_daily"))


def query_calendar_dimension(spark: SparkSession, base: str) -> DataFrame:
    return calendar_dimension(read_table(spark, base, "deposit_daily").select("cob_dt"))
