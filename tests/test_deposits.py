from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from depotally.functions.deposits import term_months
from depotally.plans import deposits as dep
from depotally.plans import reference_sql
from tests.helpers import assert_same_rows, duck

D = dt.date


def test_details_match_reference_sql(spark, sf001, odd):
    for base in (sf001, odd):
        got = dep.query_deposit_details(spark, base).collect()
        assert_same_rows(got, duck(base, reference_sql("deposit_details")), "details")


def test_details_types(spark, sf001):
    df = dep.query_deposit_details(spark, sf001)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == dep.DETAIL_SCHEMA


@pytest.mark.parametrize("name,fn", [
    ("deposit_summary", dep.query_deposit_summary),
    ("deposit_summary_null_gaps", dep.query_deposit_summary_null_gaps),
    ("deposit_summary_asof", dep.query_deposit_summary_asof),
    ("conflicting_positions", dep.query_conflicting_positions),
    ("calendar_dimension", dep.query_calendar_dimension),
])
def test_queries_match_reference_sql(spark, sf001, odd, name, fn):
    for base in (sf001, odd):
        assert_same_rows(fn(spark, base).collect(), duck(base, reference_sql(name)), name)


DEP_COLS = "cif string, cid string, status string, balance decimal(18,2), type string, " \
           "close_date date, interest_rate decimal(9,4), cob_dt date"
TRF_COLS = "cif string, cid string, from_cid string, to_cid string, amount decimal(18,2), " \
           "event_ts timestamp_ntz, cob_dt date"


def test_worked_example(spark):
    """Six positions over two days; every transfer is 10."""
    day1, day2 = D(2024, 10, 19), D(2024, 10, 20)
    far = D(9999, 12, 31)
    rows = []
    for cob, bal_a1, bal_c1, bal_d1 in ((day1, 90, 150, 350), (day2, 100, 200, 300)):
        rows += [
            ("a", "a1", "active", Decimal(bal_a1), "DDL", far, Decimal("0.1"), cob),
            ("a", "a2", "active", Decimal(1000), "12", D(2024, 12, 31), Decimal("5.0"), cob),
            ("b", "b1", "active", Decimal(1000), "36", D(2026, 12, 31), Decimal("5.5"), cob),
            ("c", "c1", "active", Decimal(bal_c1), "DDL", far, Decimal("0.1"), cob),
            ("d", "d1", "active", Decimal(bal_d1), "DDL", far, Decimal("0.1"), cob),
            ("d", "d1", "active", Decimal(3000), "6", D(2024, 12, 31), Decimal("4.5"), cob),
        ]
    deposits = spark.createDataFrame(rows, DEP_COLS)
    ts = dt.datetime(2024, 10, 20, 9, 0)
    t = []
    for cob, n_in, n_out in ((day1, 2, 3), (day2, 3, 4)):
        t += [("a", "a1", None, "x", Decimal(10), ts, cob)] * n_in
        t += [("a", "a1", "a1", None, Decimal(10), ts, cob)] * n_out
    t += [("c", "c1", "c1", None, Decimal(10), ts, day2)] * 8
    transfers = spark.createDataFrame(t, TRF_COLS)
    details = dep.deposit_details(deposits, transfers)
    got = {(r.cid, r.type): r for r in details.where(F.col("cob_dt") == day2).collect()}
    assert got[("a1", "DDL")].dly_casa == 100 and got[("a1", "DDL")].dly_funs_transfer == -10
    assert got[("a1", "DDL")].dly_profits == 10 and got[("a1", "DDL")].nbr_remain_day == 2912880
    assert got[("a1", "DDL")].es_profits == 291288
    assert got[("a2", "12")].dly_short_term_deposit == 1000 and got[("a2", "12")].dly_funs_transfer is None
    assert got[("a2", "12")].nbr_remain_day == 72 and got[("a2", "12")].es_profits == 360
    assert got[("b1", "36")].dly_long_term_deposit == 1000 and got[("b1", "36")].dly_profits == 5500
    assert got[("c1", "DDL")].dly_funs_transfer == -80
    assert got[("d1", "6")].dly_profits == 13500 and got[("d1", "6")].es_profits == 324

    summary = {(r.cid, r.type): r for r in
               dep.deposit_summary(details).where(F.col("cob_dt") == day2).collect()}
    a1 = summary[("a1", "DDL")]
    assert a1.mtd_casa_avg == pytest.approx(9.5) and a1.ytd_casa_avg == pytest.approx(190 / 294)
    assert a1.mtd_funs_transfer == -20 and a1.mtd_all_deposit == 190 and a1.mtd_profits == 19
    assert a1.mtd_interest_rate_avg == pytest.approx(0.01)
    assert summary[("a2", "12")].mtd_interest_rate_avg == pytest.approx(0.5)
    assert summary[("d1", "DDL")].mtd_casa_avg == pytest.approx(32.5)
    assert summary[("c1", "DDL")].qtd_funs_transfer == -80
    strict = dep.deposit_summary(details, gaps="null").where(F.col("cob_dt") == day2).collect()
    assert all(r.mtd_casa_avg is None and r.ytd_profits is None for r in strict)


def test_buckets_and_transfer_signs(spark):
    cob = D(2024, 1, 5)
    deposits = spark.createDataFrame([
        ("c", "1", "active", Decimal(5), "12", D(2024, 2, 1), Decimal(1), cob),
        ("c", "2", "active", Decimal(5), "13", D(2024, 2, 1), Decimal(1), cob),
        ("c", "3", "active", Decimal(5), "x", D(2024, 2, 1), Decimal(1), cob),
        ("c", "4", "active", Decimal(5), None, D(2024, 2, 1), Decimal(1), cob),
        ("c", "5", "matured", Decimal(7), "6", D(2024, 1, 1), Decimal(2), cob),
        ("c", "5", "matured", Decimal(7), "6", D(2024, 1, 1), Decimal(2), cob),
    ], DEP_COLS)
    ts = dt.datetime(2024, 1, 5)
    transfers = spark.createDataFrame([
        ("c", "1", None, None, Decimal(3), ts, cob),
        ("c", "1", "a", "b", Decimal(100), ts, cob),
        ("c", "5", "5", None, Decimal(4), ts, cob),
    ], TRF_COLS)
    got = {r.cid: r for r in dep.deposit_details(deposits, transfers).collect()}
    assert (got["1"].dly_short_term_deposit, got["1"].dly_long_term_deposit) == (5, 0)
    assert (got["2"].dly_short_term_deposit, got["2"].dly_long_term_deposit) == (0, 5)
    for cid in ("3", "4"):
        assert (got[cid].dly_casa, got[cid].dly_short_term_deposit, got[cid].dly_long_term_deposit) == (0, 0, 0)
    assert got["1"].dly_funs_transfer == 3
    assert got["5"].dly_short_term_deposit == 14 and got["5"].nbr_remain_day == -8
    assert got["5"].dly_funs_transfer == -4


def test_running_values_and_gaps(spark):
    """10, 20, 60 on the first three days of a year; a gap on another position."""
    rows = [("c", "k", "DDL", D(9999, 12, 31), Decimal(v), Decimal(1), D(2024, 1, i))
            for i, v in ((1, 10), (2, 20), (3, 60))]
    rows += [("c", "g", "DDL", D(9999, 12, 31), Decimal(v), Decimal(1), D(2024, 1, i))
             for i, v in ((1, 10), (3, 20))]
    dep_rows = [(r[0], r[1], "active", r[4], r[2], r[3], r[5], r[6]) for r in rows]
    details = dep.deposit_details(spark.createDataFrame(dep_rows, DEP_COLS),
                                  spark.createDataFrame([], TRF_COLS))
    zero = {(r.cid, r.cob_dt.day): r for r in dep.deposit_summary(details).collect()}
    assert [zero[("k", i)].mtd_casa_avg for i in (1, 2, 3)] == pytest.approx([10, 15, 30])
    assert [zero[("k", i)].ytd_all_deposit for i in (1, 2, 3)] == [10, 30, 90]
    assert zero[("g", 3)].mtd_casa_avg == pytest.approx(10)
    strict = {(r.cid, r.cob_dt.day): r for r in dep.deposit_summary(details, gaps="null").collect()}
    assert strict[("g", 3)].mtd_casa_avg is None and strict[("k", 3)].mtd_casa_avg == pytest.approx(30)
    assert strict[("g", 3)].mtd_funs_transfer is None and strict[("k", 3)].mtd_funs_transfer == 0


def test_conflicting_rates_are_set_aside(spark):
    cob = D(2024, 3, 1)
    deposits = spark.createDataFrame([
        ("c", "1", "active", Decimal(5), "DDL", D(9999, 12, 31), Decimal(1), cob),
        ("c", "1", "active", Decimal(5), "DDL", D(9999, 12, 31), Decimal(2), cob),
        ("c", "2", "active", Decimal(5), "DDL", D(9999, 12, 31), None, cob),
        ("c", "2", "active", Decimal(5), "DDL", D(9999, 12, 31), Decimal(2), cob),
        ("c", "3", "active", Decimal(5), "DDL", D(9999, 12, 31), Decimal(2), cob),
    ], DEP_COLS)
    details = dep.deposit_details(deposits, spark.createDataFrame([], TRF_COLS))
    assert details.count() == 5
    assert [r.cid for r in dep.deposit_summary(details).collect()] == ["3"]
    conflicts = {r.cid: (r.rates, r.deposit_rows) for r in dep.conflicting_positions(deposits).collect()}
    assert conflicts == {"1": (2, 2), "2": (2, 2)}


def test_summary_windows_share_one_shuffle_and_sort(spark, sf001):
    import re
    plan = dep.query_deposit_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    by_position = re.findall(r"Exchange hashpartitioning\(cif#\d+, cid#\d+, type#\d+, close_date#\d+, \d+\)", plan)
    assert len(by_position) == 1
    window_part = plan.split("Exchange hashpartitioning(cif")[0]
    assert window_part.count("Window [") == 4 and window_part.count("Sort [") == 1


def test_each_measure_is_added_up_once_for_all_periods(spark, sf001):
    plan = dep.query_deposit_summary_null_gaps(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sum(") - plan.count("sum(CASE") - plan.count("sum(balance") <= 2 * len(dep.SUMMARY_MEASURES) + 2


def test_term_months_reads_whole_numbers_only(spark):
    types = ["12", " 6 ", "+3", "-1", "DDL", "x", "12M", "1.5", "", "99999999999", None]
    rows = spark.createDataFrame([(t,) for t in types], "type string")
    assert [r[0] for r in rows.select(term_months()).collect()] == [12, 6, 3, -1] + [None] * 7


def test_term_months_needs_no_regular_expression(spark):
    rows = spark.createDataFrame([("12",)], "type string").select(term_months())
    assert "RLIKE" not in rows._jdf.queryExecution().optimizedPlan().toString().upper()


@pytest.mark.parametrize("gaps", ["zero", "null"])
def test_summary_of_one_date_equals_the_running_one_without_windows(spark, gaps):
    # made up: 1500 accounts with gaps, repeated rows, conflicting rates and missing balances; some have transfers
    deposits = spark.range(1500 * 60).selectExpr(
        "CAST(id % 1500 DIV 2 AS STRING) cif", "CAST(id % 1500 AS STRING) cid", "'active' status",
        "IF(id % 11 = 0, NULL, CAST(id AS DECIMAL(18,2))) balance", "IF(id % 3 = 0, 'DDL', CAST(id % 3 * 9 AS STRING)) type",
        "DATE'2025-01-01' close_date", "CAST(IF(id % 1500 = 7, id DIV 1500 % 2, 3) AS DECIMAL(9,4)) interest_rate",
        "date_add(DATE'2024-03-20', CAST(IF(id % 1500 < 20, id DIV 3000, id DIV 1500) AS INT)) cob_dt").where("cid % 5 > 0 OR day(cob_dt) <> 2")
    transfers = deposits.where("cid % 4 = 0 AND day(cob_dt) % 2 = 0").selectExpr(
        "cif", "cid", "IF(cid % 8 = 0, cid, NULL) from_cid", "NULL to_cid", "CAST(5 AS DECIMAL(18,2)) amount",
        "TIMESTAMP_NTZ'2024-04-01 00:00:00' event_ts", "cob_dt")
    day = "2024-04-10"
    got = dep.deposit_summary_asof(deposits, transfers, day, gaps)
    assert "Window" not in got._jdf.queryExecution().optimizedPlan().toString()
    details = dep.deposit_details(deposits, transfers, "2024-01-01", day)
    want = dep.deposit_summary(details, gaps).where(F.col("cob_dt") == day)
    assert got.dtypes == want.dtypes and want.count() > 1400
    assert_same_rows(got.collect(), want.collect(), day)
