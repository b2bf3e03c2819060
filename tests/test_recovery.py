"""Recovery plans and priority segments: reference SQL and small worked examples."""

from __future__ import annotations

import datetime as dt

import pytest

from depotally.plans import audit, reports
from depotally.reference import reference_sql
from tests.helpers import assert_same_rows, duck

DAY = dt.date(2024, 4, 1)


@pytest.mark.parametrize("name, query", [("recovery_plan", audit.query_recovery_plan),
                                         ("segment_deposits", reports.query_segment_deposits)])
def test_matches_reference_sql(spark, sf001, odd, name, query):
    for base in (sf001, odd):
        assert_same_rows(query(spark, base).collect(), duck(base, reference_sql(name)), name)


def test_plan_waits_for_planned_tables_only(spark):
    log = spark.createDataFrame([(1, t, DAY, s) for t, s in [("a", "S"), ("b", "F"), ("c", "s"), ("d", "S"), ("x", "S")]],
                                "job_id long, table_name string, cob_dt date, status string")
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("c", "d"), ("b", "d"), ("b", "d"), ("a", "x"), ("b", "r1"), ("r1", "r2"), ("r2", "r1")],
        "table_name_before string, table_name_after string")
    plan = {r.table_name: (r.loaded, r.wave) for r in audit.recovery_plan(log, edges).collect()}
    assert plan == {"b": (False, 1), "c": (True, 2), "d": (True, 3), "r1": (False, None), "r2": (False, None)}


def test_segments_use_the_version_valid_on_the_date(spark):
    days = [DAY + dt.timedelta(days=n) for n in range(4)]
    details = spark.sql(
        "SELECT '1' AS cif, 'a' AS cid, 10.00BD AS dly_casa, 0.00BD AS dly_short_term_deposit, "
        "CAST(NULL AS DECIMAL(28,2)) AS dly_long_term_deposit, "
        "explode(sequence(DATE'2024-03-31', DATE'2024-04-04')) AS cob_dt")
    snapshots = spark.createDataFrame([(DAY,)], "cob_dt date")
    history = spark.createDataFrame([("1", "a", 3, "I", days[0]), ("1", "a", 5, "U", days[2]), ("1", "a", 5, "D", days[3])],
                                    "cif string, cid string, priority int, change_type string, load_dt date")
    found = {r.cob_dt: (r.priority, r.accounts, int(r.casa), r.long_term)
             for r in reports.segment_deposits(details, snapshots, history).collect()}
    assert found == {days[0]: (3, 1, 10, None), days[1]: (3, 1, 10, None), days[2]: (5, 1, 10, None),
                     days[3]: (None, 1, 10, None)}
