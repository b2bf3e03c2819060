"""Business and validation reports over the deposit, transfer and snapshot tables.

Each report is one aggregation plan.  Aggregates are computed map-side before
any shuffle, so a customer holding a large share of the rows is reduced to
one partial row per task first; joins are made on aggregated rows keyed by
account and date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotally.functions.dates import business_date
from depotally.functions.deposits import is_demand, is_term, term_months
from depotally.operators.changes import load_steps
from depotally.operators.periods import attach_prior_day
from depotally.operators.quality import union_all
from depotally.operators.skew import gather
from depotally.plans import deposits as dep
from depotally.plans.dimensions import curated_customer_history
from depotally.sources.catalog import ACCOUNT, DATED_TABLE_KEYS, POSITION, read_table

ACCOUNT_DAY = [*ACCOUNT, "cob_dt"]


def _dec(c: Column, t: str = "decimal(38,2)") -> Column:
    return c.cast(t)


# -- deposit fact roll-ups ----------------------------------------------------------

def customer_deposit_summary(details: DataFrame) -> DataFrame:
    """Per customer and date: positions, accounts, demand and term balances, net transfers.

    Rolled up in three levels: position, account, customer.  The first two
    group by supersets of (cif, cid, cob_dt), the partitioning the detail
    fact already has, so only the last level shuffles.  The account's net
    transfer repeats on each of its positions, so it is taken once per
    account before summing over the customer's accounts.
    """
    per_position = details.groupBy(*ACCOUNT_DAY, "type", "close_date").agg(
        F.sum("dly_casa").alias("casa"),
        F.sum(F.col("dly_short_term_deposit") + F.col("dly_long_term_deposit")).alias("term"),
        F.max("dly_funs_transfer").alias("flow"))
    per_account = per_position.groupBy(*ACCOUNT_DAY).agg(
        F.count(F.lit(1)).alias("positions"), F.sum("casa").alias("casa"),
        F.sum("term").alias("term"), F.max("flow").alias("flow"))
    return per_account.groupBy("cif", "cob_dt").agg(
        F.sum("positions").cast("bigint").alias("positions"),
        F.count(F.lit(1)).alias("accounts"),
        _dec(F.sum("casa")).alias("casa"),
        _dec(F.sum("term")).alias("term"),
        _dec(F.sum(F.coalesce("flow", F.lit(0)))).alias("net_transfer"))


def portfolio_daily_totals(details: DataFrame) -> DataFrame:
    return details.groupBy("cob_dt").agg(
        F.count(F.lit(1)).alias("detail_rows"),
        _dec(F.sum("dly_casa")).alias("casa"),
        _dec(F.sum("dly_short_term_deposit")).alias("short_term"),
        _dec(F.sum("dly_long_term_deposit")).alias("long_term"),
        _dec(F.sum("dly_profits"), "decimal(38,6)").alias("profits"))


def deposit_bridge_monthly(deposits: DataFrame) -> DataFrame:
    """What changed total deposits between the last business dates of successive months, customer by customer.

    Only the closing dates are read into balances; each balance closes its own month and opens the next one.
    """
    month = F.trunc("cob_dt", "month")
    in_order = Window.orderBy("month")  # one row a month
    closings = (deposits.groupBy(month.alias("month")).agg(F.max("cob_dt").alias("cob_dt"))
                .withColumn("next_month", F.lead("month").over(in_order))
                .withColumn("own_month", F.when(F.lag("month").over(in_order).isNotNull(), F.col("month")))
                .select("cob_dt", "own_month", "next_month"))
    closings = F.broadcast(closings)
    held = sum((F.coalesce(c, F.lit(0)) for c in ("dly_casa", "dly_short_term_deposit", "dly_long_term_deposit")), F.lit(0))
    balances = (dep.position_totals(deposits.join(closings.select("cob_dt"), "cob_dt", "left_semi"))
                .groupBy("cif", "cob_dt").agg(_dec(F.sum(held)).alias("balance")).join(closings, "cob_dt"))
    none = F.lit(None).cast("decimal(38,2)")
    sides = F.array(
        F.struct(F.col("own_month").alias("month"), none.alias("earlier"), F.col("balance").alias("later")),
        F.struct(F.col("next_month").alias("month"), F.col("balance").alias("earlier"), none.alias("later")))
    customers = (balances.select("cif", F.inline(sides)).where("month IS NOT NULL")
                 .groupBy("month", "cif").agg(F.max("earlier").alias("earlier"), F.max("later").alias("later")))
    earlier, later = F.col("earlier"), F.col("later")

    def total(amount: Column) -> Column:
        return _dec(F.coalesce(F.sum(amount), F.lit(0)))

    return customers.groupBy("month").agg(
        total(earlier).alias("opening"),
        F.count_if(earlier.isNull()).alias("gained"), total(F.when(earlier.isNull(), later)).alias("gained_balance"),
        F.count_if(later.isNull()).alias("lost"), total(F.when(later.isNull(), earlier)).alias("lost_balance"),
        total(F.when(later > earlier, later - earlier)).alias("increases"),
        total(F.when(later < earlier, earlier - later)).alias("decreases"),
        total(later).alias("closing"))


def branch_fund_flows(transfers: DataFrame, crm: DataFrame) -> DataFrame:
    """Money that branches receive from and send to each other per date, through transfers between accounts.

    Accounts without a branch form one branch of their own, NULL.  Transfers are summed per pair of accounts
    and date before they are joined.
    """
    dates = F.broadcast(crm.select("cob_dt").distinct())  # one row per business date
    moved = (transfers.where("from_cid IS NOT NULL AND to_cid IS NOT NULL").join(dates, "cob_dt", "left_semi")
             .groupBy("cob_dt", F.trim("from_cid").alias("from_cid"), F.trim("to_cid").alias("to_cid"))
             .agg(_dec(F.coalesce(F.sum("amount"), F.lit(0))).alias("amount")))
    for cid, branch in (("from_cid", "sender"), ("to_cid", "receiver")):
        branches = crm.select(F.col("cid").alias(cid), "cob_dt", F.col("rm_branch_id").alias(branch)).distinct()
        moved = moved.join(branches, [cid, "cob_dt"], "left")
    pairs = moved.groupBy("cob_dt", "sender", "receiver").agg(_dec(F.sum("amount")).alias("amount"))

    def side(branch: str, received: Column, sent: Column, internal: Column) -> Column:
        return F.struct(F.col(branch).alias("rm_branch_id"), received.alias("received"), sent.alias("sent"),
                        internal.alias("internal"))

    amount, zero = F.col("amount"), _dec(F.lit(0))
    sides = F.when(F.col("sender").eqNullSafe(F.col("receiver")), F.array(side("sender", zero, zero, amount))).otherwise(
        F.array(side("sender", zero, amount, zero), side("receiver", amount, zero, zero)))
    return (pairs.select("cob_dt", F.inline(sides)).groupBy("rm_branch_id", "cob_dt")
            .agg(*[_dec(F.sum(c)).alias(c) for c in ("received", "sent", "internal")])
            .withColumn("net", _dec(F.col("received") - F.col("sent"))))


def segment_deposits(details: DataFrame, snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Deposits per customer priority and date, from the first customer snapshot on.

    Each account-day takes the priority of the account's newest history row up
    to that date; deleted and unknown accounts have none.  Details are summed
    per account and day before the join, so a hot account brings one row a day.
    """
    following = F.lead("load_dt").over(Window.partitionBy(*ACCOUNT).orderBy("load_dt"))
    versions = history.select(*ACCOUNT, F.when(F.col("change_type") != "D", F.col("priority")).alias("priority"),
                              F.col("load_dt").alias("_from"), following.alias("_until"))
    sums = {"casa": "dly_casa", "short_term": "dly_short_term_deposit", "long_term": "dly_long_term_deposit"}
    accounts = (details.where(F.col("cob_dt") >= snapshots.select(F.min("cob_dt")).scalar())
                .groupBy(*ACCOUNT_DAY).agg(*[F.sum(c).alias(n) for n, c in sums.items()]))
    valid = ((accounts["cif"] == versions["cif"]) & (accounts["cid"] == versions["cid"])
             & (F.col("cob_dt") >= F.col("_from"))
             & (F.col("_until").isNull() | (F.col("cob_dt") < F.col("_until"))))
    return (accounts.join(versions, valid, "left").groupBy("cob_dt", "priority")
            .agg(F.count(F.lit(1)).alias("accounts"), *[_dec(F.sum(n)).alias(n) for n in sums]))


def top_customers_ytd(summary_day: DataFrame, top: int = 100) -> DataFrame:
    """The `top` customers by summed year-to-date deposits; ties by cif.

    The ordering is a top-k: each task keeps its best `top` rows and only
    those are merged, so the ranking window sees at most `top` rows.
    """
    per_cif = summary_day.groupBy("cif").agg(_dec(F.sum("ytd_all_deposit")).alias("ytd_all_deposit"))
    best = per_cif.orderBy(F.col("ytd_all_deposit").desc_nulls_last(), F.col("cif").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("ytd_all_deposit").desc_nulls_last(), F.col("cif").asc()))
    return best.select(rank.cast("int").alias("rank"), "cif", "ytd_all_deposit")


def branch_deposit_totals(details: DataFrame, crm: DataFrame) -> DataFrame:
    """Deposit totals per relationship-manager branch and date.

    Detail rows of dates the CRM snapshot covers take the branch of their
    account's CRM row; accounts without one fall in the NULL branch.  The
    details are summed per account and date first, map-side, so the join
    with the CRM rows meets one row per account-day on each side however
    many positions a large account holds, and the branch level counts
    accounts with a plain count.
    """
    crm_dates = crm.select("cob_dt").distinct()
    branches = crm.select(*ACCOUNT_DAY, "rm_branch_id").distinct()
    per_account = (details.groupBy(*ACCOUNT_DAY).agg(
                       F.sum("dly_casa").alias("casa"),
                       F.sum("dly_short_term_deposit").alias("short_term"),
                       F.sum("dly_long_term_deposit").alias("long_term"))
                   .join(crm_dates, "cob_dt", "left_semi")
                   .join(branches, ACCOUNT_DAY, "left"))
    return per_account.groupBy("rm_branch_id", "cob_dt").agg(
        F.count(F.lit(1)).alias("accounts"),
        _dec(F.sum("casa")).alias("casa"),
        _dec(F.sum("short_term")).alias("short_term"),
        _dec(F.sum("long_term")).alias("long_term"))


def branch_deposit_report(totals: DataFrame, branches: DataFrame) -> DataFrame:
    """Branch deposit totals with the branch's name and address on the same date.

    The branch snapshot holds one row per branch and date (repeats are
    copies), so the join adds at most one name per totals row; the NULL
    branch and branches missing from the snapshot keep NULL names.
    """
    names = branches.select(F.col("branch_id").alias("rm_branch_id"), "cob_dt",
                            "branch_name", "address").distinct()
    return totals.join(names, ["rm_branch_id", "cob_dt"], "left").select(
        "rm_branch_id", "branch_name", "address", "cob_dt", "accounts", "casa", "short_term", "long_term")


def rm_book(deposits: DataFrame, crm: DataFrame) -> DataFrame:
    """Accounts and demand / term balances managed by each relationship manager per date.

    An account has one CRM row per date and a manager one name, so after
    de-duplicating the CRM rows each account counts once; grouping by the
    name as well keeps every aggregate a hash aggregate.
    """
    balances = deposits.groupBy(*ACCOUNT_DAY).agg(
        F.sum(F.when(is_demand(), F.col("balance"))).alias("casa"),
        F.sum(F.when(is_term(), F.col("balance"))).alias("term"))
    book = crm.select("rm_id", "rm_name", *ACCOUNT_DAY).distinct().join(balances, ACCOUNT_DAY, "left")
    return book.groupBy("rm_id", "rm_name", "cob_dt").agg(
        F.count(F.lit(1)).alias("accounts"),
        _dec(F.coalesce(F.sum("casa"), F.lit(0))).alias("casa"),
        _dec(F.coalesce(F.sum("term"), F.lit(0))).alias("term"))


def product_mix(crm: DataFrame, products: DataFrame) -> DataFrame:
    accounts = crm.select("product_id", *ACCOUNT_DAY).distinct()
    counts = accounts.groupBy("product_id", "cob_dt").agg(F.count(F.lit(1)).alias("accounts"))
    names = products.select("product_id", "cob_dt", "product_name", "status").distinct()
    return counts.join(names, ["product_id", "cob_dt"], "left").select(
        "product_id", "cob_dt", "accounts", "product_name", "status")


# Upper bounds, in days to maturity, of the liquidity ladder's buckets.
MATURITY_BUCKETS = ((0, "matured"), (30, "1-30"), (90, "31-90"), (180, "91-180"), (365, "181-365"))
LAST_BUCKET = ">365"


def maturity_bucket(days: Column) -> Column:
    expr = None
    for upper, label in MATURITY_BUCKETS:
        expr = F.when(days <= upper, F.lit(label)) if expr is None else expr.when(days <= upper, F.lit(label))
    return expr.otherwise(F.lit(LAST_BUCKET))


def maturity_ladder(deposits: DataFrame) -> DataFrame:
    days = F.datediff("close_date", "cob_dt")
    return (deposits.where(is_term())
            .groupBy("cob_dt", maturity_bucket(days).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("deposit_rows"), _dec(F.sum("balance")).alias("balance")))


def unknown_deposit_types(deposits: DataFrame) -> DataFrame:
    unknown = F.col("type").isNull() | (~is_demand() & term_months().isNull())
    return deposits.where(unknown).groupBy("cob_dt", "type").agg(F.count(F.lit(1)).alias("deposit_rows"))


# -- day-over-day comparisons -------------------------------------------------------

def balance_movements(deposits: DataFrame) -> DataFrame:
    daily = gather(deposits, POSITION).groupBy(*POSITION, "cob_dt").agg(F.sum("balance").alias("balance"))
    paired = attach_prior_day(daily, POSITION, ["balance"])
    return paired.select(*POSITION, "cob_dt",
                         F.col("_prev_balance").cast("decimal(28,2)").alias("balance_prev"),
                         F.col("balance").cast("decimal(28,2)").alias("balance"),
                         (F.col("balance") - F.col("_prev_balance")).cast("decimal(29,2)").alias("change"))


def rate_changes(deposits: DataFrame) -> DataFrame:
    daily = (deposits.groupBy(*POSITION, "cob_dt")
             .agg(F.count_distinct("interest_rate").alias("_rates"),
                  F.max(F.col("interest_rate").isNull().cast("int")).alias("_nulls"),
                  F.max("interest_rate").alias("rate"))
             .withColumn("rate", F.when((F.col("_rates") == 1) & (F.col("_nulls") == 0), F.col("rate")))
             .drop("_rates", "_nulls"))
    paired = attach_prior_day(daily, POSITION, ["rate"])
    return (paired.where(F.col("rate").isNotNull() & F.col("_prev_rate").isNotNull()
                         & (F.col("rate") != F.col("_prev_rate")))
            .select(*POSITION, "cob_dt", F.col("_prev_rate").alias("old_rate"),
                    F.col("rate").alias("new_rate")))


def deposit_position_changes(deposits: DataFrame) -> DataFrame:
    """Positions opened, closed and kept between consecutive deposit dates.

    Positions of date P are shifted to the next date D and full-joined with
    the positions of D; a NULL in a position column matches NULL.
    """
    positions = deposits.select(*POSITION, "cob_dt").distinct()
    # one row per business day: bounded by the calendar, safe to broadcast
    steps = F.broadcast(load_steps(deposits.select("cob_dt")))
    new = (positions.join(steps, F.col("cob_dt") == F.col("_to"))
           .select(*POSITION, "cob_dt", F.col("_from").alias("prev_dt"), F.lit(1).alias("_n")))
    old = (positions.join(steps, F.col("cob_dt") == F.col("_from"))
           .select(*POSITION, F.col("_to").alias("cob_dt"), F.col("_from").alias("prev_dt"),
                   F.lit(1).alias("_o")))
    on = [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in POSITION] + [
        F.col("n.cob_dt") == F.col("o.cob_dt")]
    joined = new.alias("n").join(old.alias("o"), on, "full_outer")
    return joined.groupBy(F.coalesce("n.cob_dt", "o.cob_dt").alias("cob_dt"),
                          F.coalesce("n.prev_dt", "o.prev_dt").alias("prev_dt")).agg(
        F.count(F.when(F.col("o._o").isNull(), 1)).alias("opened"),
        F.count(F.when(F.col("n._n").isNull(), 1)).alias("closed"),
        F.count(F.when(F.col("n._n").isNotNull() & F.col("o._o").isNotNull(), 1)).alias("kept"))


# -- transfers ------------------------------------------------------------------------

def _inflow() -> Column:
    return F.col("from_cid").isNull()


def _outflow() -> Column:
    return F.col("from_cid").isNotNull() & F.col("to_cid").isNull()


def transfer_daily_totals(transfers: DataFrame) -> DataFrame:
    between = F.col("from_cid").isNotNull() & F.col("to_cid").isNotNull()

    def total(cond):
        return _dec(F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0)))

    return transfers.groupBy("cob_dt").agg(
        F.count(F.lit(1)).alias("transfers"), total(_inflow()).alias("inflow"),
        total(_outflow()).alias("outflow"), total(between).alias("between"))


def account_activity_monthly(transfers: DataFrame) -> DataFrame:
    def total(cond):
        return _dec(F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0)))

    return (transfers.groupBy("cif", "cid", F.trunc("cob_dt", "month").alias("month"))
            .agg(F.count(F.when(_inflow(), 1)).alias("n_in"), total(_inflow()).alias("sum_in"),
                 F.count(F.when(_outflow(), 1)).alias("n_out"), total(_outflow()).alias("sum_out"))
            .withColumn("net", _dec(F.col("sum_in") - F.col("sum_out"))))


def late_transfers(transfers: DataFrame) -> DataFrame:
    lag = F.datediff("cob_dt", F.to_date("event_ts")).cast("int")
    return (transfers.select("cob_dt", lag.alias("lag_days")).where(F.col("lag_days") != 0)
            .groupBy("cob_dt", "lag_days").agg(F.count(F.lit(1)).alias("transfers")))


def orphan_transfers(transfers: DataFrame, deposits: DataFrame) -> DataFrame:
    held = deposits.select(*ACCOUNT_DAY).distinct()
    return transfers.join(held, ACCOUNT_DAY, "left_anti").select(*transfers.columns)


def duplicate_transfers(transfers: DataFrame) -> DataFrame:
    return (transfers.groupBy(*transfers.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


# -- snapshots --------------------------------------------------------------------------

def snapshot_gaps(tables: dict[str, DataFrame], date_col: str = "cob_dt") -> DataFrame:
    """Calendar dates strictly inside each table's date range on which it has no row."""
    out = []
    for name, df in tables.items():
        present = df.select(F.col(date_col).alias("missing_dt")).distinct()
        days = (df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
                .where(F.col("hi") > F.col("lo"))
                .select(F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1),
                                             F.expr("interval 1 day"))).alias("missing_dt")))
        gaps = days.join(present, "missing_dt", "left_anti")
        out.append(gaps.select(F.lit(name).alias("table_name"), "missing_dt"))
    return union_all(out)


def crm_coverage(core: DataFrame, crm: DataFrame) -> DataFrame:
    a = core.select(*ACCOUNT_DAY).distinct().withColumn("_core", F.lit(1))
    b = crm.select(*ACCOUNT_DAY).distinct().withColumn("_crm", F.lit(1))
    joined = a.join(b, ACCOUNT_DAY, "full_outer")
    return joined.groupBy("cob_dt").agg(
        F.count(F.when(F.col("_crm").isNull(), 1)).alias("core_only"),
        F.count(F.when(F.col("_core").isNull(), 1)).alias("crm_only"))


def message_business_dates(messages: DataFrame) -> DataFrame:
    return messages.select("partition", "offset", business_date("timestamp").alias("business_date"))


# -- entry points over a folder of source tables -------------------------------------------

def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def query_customer_deposit_summary(spark: SparkSession, base: str) -> DataFrame:
    return customer_deposit_summary(dep.query_deposit_details(spark, base))


def query_portfolio_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    return portfolio_daily_totals(dep.position_totals(gather(_t(spark, base, "deposit_daily"), ACCOUNT_DAY)))


def query_deposit_bridge_monthly(spark: SparkSession, base: str) -> DataFrame:
    return deposit_bridge_monthly(_t(spark, base, "deposit_daily"))


def query_branch_fund_flows(spark: SparkSession, base: str) -> DataFrame:
    return branch_fund_flows(_t(spark, base, "dda_transfers"), _t(spark, base, "crm_customer_daily"))


def query_segment_deposits(spark: SparkSession, base: str) -> DataFrame:
    return segment_deposits(dep.position_totals(_t(spark, base, "deposit_daily")), _t(spark, base, "cif_daily"),
                            curated_customer_history(spark, base))


def query_top_customers_ytd(spark: SparkSession, base: str, day: str = dep.ASOF_DATE) -> DataFrame:
    return top_customers_ytd(dep.query_deposit_summary_asof(spark, base, day))


def query_branch_deposit_totals(spark: SparkSession, base: str) -> DataFrame:
    return branch_deposit_totals(dep.position_totals(_t(spark, base, "deposit_daily")), _t(spark, base, "crm_customer_daily"))


def query_branch_deposit_report(spark: SparkSession, base: str) -> DataFrame:
    return branch_deposit_report(query_branch_deposit_totals(spark, base), _t(spark, base, "branch_daily"))


def query_rm_book(spark: SparkSession, base: str) -> DataFrame:
    return rm_book(_t(spark, base, "deposit_daily"), _t(spark, base, "crm_customer_daily"))


def query_product_mix(spark: SparkSession, base: str) -> DataFrame:
    return product_mix(_t(spark, base, "crm_customer_daily"), _t(spark, base, "product_daily"))


def query_maturity_ladder(spark: SparkSession, base: str) -> DataFrame:
    return maturity_ladder(_t(spark, base, "deposit_daily"))


def query_unknown_deposit_types(spark: SparkSession, base: str) -> DataFrame:
    return unknown_deposit_types(_t(spark, base, "deposit_daily"))


def query_balance_movements(spark: SparkSession, base: str) -> DataFrame:
    return balance_movements(_t(spark, base, "deposit_daily"))


def query_rate_changes(spark: SparkSession, base: str) -> DataFrame:
    return rate_changes(_t(spark, base, "deposit_daily"))


def query_deposit_position_changes(spark: SparkSession, base: str) -> DataFrame:
    return deposit_position_changes(_t(spark, base, "deposit_daily"))


def query_transfer_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    return transfer_daily_totals(_t(spark, base, "dda_transfers"))


def query_account_activity_monthly(spark: SparkSession, base: str) -> DataFrame:
    return account_activity_monthly(_t(spark, base, "dda_transfers"))


def query_late_transfers(spark: SparkSession, base: str) -> DataFrame:
    return late_transfers(_t(spark, base, "dda_transfers"))


def query_orphan_transfers(spark: SparkSession, base: str) -> DataFrame:
    return orphan_transfers(_t(spark, base, "dda_transfers"), _t(spark, base, "deposit_daily"))


def query_duplicate_transfers(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_transfers(_t(spark, base, "dda_transfers"))


def query_snapshot_gaps(spark: SparkSession, base: str) -> DataFrame:
    return snapshot_gaps({name: _t(spark, base, name) for name in DATED_TABLE_KEYS})


def query_crm_coverage(spark: SparkSession, base: str) -> DataFrame:
    return crm_coverage(_t(spark, base, "cif_daily"), _t(spark, base, "crm_customer_daily"))


def query_business_date(spark: SparkSession, base: str) -> DataFrame:
    return message_business_dates(_t(spark, base, "load_messages"))
