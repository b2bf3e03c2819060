"""A hot account-day: its positions are split across join tasks, and the result stays whole."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal
from depotally.plans import deposits as dep
from depotally.plans import quality, reports
from tests.helpers import assert_same_rows

DEP = ("cif string, cid string, status string, balance decimal(18,2), type string, close_date date, "
       "interest_rate decimal(9,4), cob_dt date")
TRF = ("cif string, cid string, from_cid string, to_cid string, amount decimal(18,2), "
       "event_ts timestamp_ntz, cob_dt date")


def test_hot_account_day_is_salted_and_whole(spark):
    day = dt.date(2024, 4, 30)
    # one corporate account holds most positions of the day; made up for the test
    hot = [("0007", "hot", "active", Decimal(i), str(1 + i % 36), dt.date(2025, 1, 1) + dt.timedelta(days=i),
            Decimal("1.5"), day) for i in range(3000)]
    cold = [(f"c{i}", f"a{i}", "active", Decimal(5), "DDL", dt.date(9999, 12, 31), Decimal("0.1"), day)
            for i in range(300)]
    deposits = spark.createDataFrame(hot + cold, DEP)
    transfers = spark.createDataFrame(
        [("0007", "hot", None, "x", Decimal(10), dt.datetime(2024, 4, 30, 9), day)] * 5
        + [(f"c{i}", f"a{i}", f"a{i}", None, Decimal(1), dt.datetime(2024, 4, 30, 9), day) for i in range(300)],
        TRF)
    assert [tuple(r)[:3] for r in dep.hot_account_days(deposits).collect()] == [("0007", "hot", day)]
    rows = dep.deposit_details(deposits, transfers).collect()
    assert len(rows) == 3300
    hot_rows = [r for r in rows if r.cid == "hot"]
    assert len(hot_rows) == 3000 and all(r.dly_funs_transfer == 50 for r in hot_rows)
    assert sum(r.dly_short_term_deposit + r.dly_long_term_deposit for r in hot_rows) == sum(range(3000))
    assert all(r.dly_funs_transfer == -1 for r in rows if r.cid != "hot")


def test_single_date_load_matches_plain_join(spark, sf01):
    """On one business date the corporate account is hot; salting changes nothing in the rows."""
    import os
    from tests.helpers import assert_same_rows
    deposits = spark.read.parquet(os.path.join(sf01, "deposit_daily.parquet"))
    transfers = spark.read.parquet(os.path.join(sf01, "dda_transfers.parquet"))
    day = "2024-04-30"
    rows = dep.date_range(deposits, day, day)
    assert dep.hot_account_days(rows).count() >= 1
    salted = dep.deposit_details(deposits, transfers, day, day)
    plain = dep.position_totals(rows).join(
        dep.net_transfers(dep.date_range(transfers, day, day)), dep.ACCOUNT_DAY, "left")
    plain = dep._typed(plain.withColumnRenamed("interest_rate", "dly_interest_rate"), dep.DETAIL_SCHEMA)
    assert_same_rows(salted.collect(), plain.collect(), "single date")


def _exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(")


def _even_rows(spark):
    """6000 account-days of one deposit row each, made up for the test; none is hot."""
    return spark.range(6000).selectExpr(
        "CAST(id % 2000 AS STRING) cif", "CAST(id % 2000 AS STRING) cid", "'active' status", "CAST(id AS DECIMAL(18,2)) balance",
        "CAST(1 + id % 2000 % 12 AS STRING) type", "date_add(DATE'2025-01-01', CAST(id % 2000 % 30 AS INT)) close_date", "CAST(1 AS DECIMAL(9,4)) interest_rate",
        "date_add(DATE'2024-03-01', CAST(id DIV 2000 AS INT)) cob_dt")


def test_deposit_rows_without_a_hot_key_move_once(spark):
    deposits, transfers = _even_rows(spark), spark.createDataFrame([], TRF)
    details = dep.deposit_details(deposits, transfers)
    assert _exchanges(details) == 2  # one for the deposits, one for the transfers
    assert details.count() == 6000


def test_balance_movements_move_deposit_rows_once(spark):
    movements = reports.balance_movements(_even_rows(spark))
    assert _exchanges(movements) == 1
    assert movements.count() == 4000


def test_summary_check_moves_deposit_rows_once_for_the_summary(spark, scratch):
    _even_rows(spark).write.parquet(f"{scratch}/deposit_daily.parquet")
    spark.createDataFrame([], TRF).write.parquet(f"{scratch}/dda_transfers.parquet")
    plan = quality.query_check_deposit_summary(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") == 4
    assert not re.search(r"Exchange hashpartitioning\(cif#\d+, cid#\d+, type", plan)


def test_details_gathered_by_year_give_the_same_summary(spark):
    # made up: 400 accounts around a new year with missing keys and dates, repeated rows, two rates on a day and missing balances
    deposits = spark.range(400 * 30).selectExpr(
        "IF(id % 400 = 1, NULL, CAST(id % 400 DIV 2 AS STRING)) cif", "IF(id % 400 = 2, NULL, CAST(id % 400 AS STRING)) cid",
        "'active' status", "IF(id % 11 = 0, NULL, CAST(id AS DECIMAL(18,2))) balance",
        "CASE id % 4 WHEN 0 THEN 'DDL' WHEN 1 THEN NULL ELSE CAST(id % 4 * 5 AS STRING) END type",
        "IF(id % 400 = 3, NULL, DATE'2025-01-01') close_date", "CAST(IF(id % 400 = 7, id DIV 400 % 2, 3) AS DECIMAL(9,4)) interest_rate",
        "IF(id % 97 = 0, NULL, date_add(DATE'2023-12-20', CAST(IF(id % 400 < 20, id DIV 800, id DIV 400) AS INT))) cob_dt")
    transfers = deposits.where("cif % 3 = 0 OR cif IS NULL").selectExpr(
        "cif", "cid", "IF(cid % 8 = 0, cid, NULL) from_cid", "NULL to_cid", "CAST(5 AS DECIMAL(18,2)) amount",
        "TIMESTAMP_NTZ'2024-01-01 00:00:00' event_ts", "cob_dt")
    by_year = dep.deposit_details(deposits, transfers, period="year")
    assert _exchanges(by_year) == 2
    want = dep.deposit_details(deposits, transfers)
    assert_same_rows(by_year.drop("_year").collect(), want.collect(), "details")
    assert_same_rows(dep.deposit_summary(by_year, by_position=True).collect(), dep.deposit_summary(want).collect(), "summary")


def test_details_by_year_spread_an_account_that_holds_many_rows(spark):
    # made up: one account has a tenth of the rows, in many positions
    deposits = _even_rows(spark).selectExpr("IF(balance % 10 = 0, 'x', cif) cif", "IF(balance % 10 = 0, 'x', cid) cid", "status", "balance", "type",
                                            "date_add(close_date, CAST(balance AS INT)) close_date", "interest_rate", "cob_dt")
    by_year = dep.deposit_details(deposits, spark.createDataFrame([], TRF), period="year")
    plan = by_year._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(cif#\d+, cid#\d+, type", plan) and by_year.count() == 6000
