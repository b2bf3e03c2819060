"""Physical-plan checks: pushed date filters, pruned columns and no Python evaluation."""

from __future__ import annotations

import pytest

from depotally.plans import audit, deposits, dimensions, quality, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

QUERIES = [
    deposits.query_deposit_details, deposits.query_deposit_summary, deposits.query_deposit_summary_asof,
    dimensions.query_curated_customer, dimensions.query_customer_asof, quality.query_check_deposit_details,
    quality.query_all_null_columns, audit.query_missing_upstreams, reports.query_rm_book,
    reports.query_balance_movements, reports.query_customer_deposit_summary,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_no_python_in_plans(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_asof_pushes_date_filters_and_prunes_columns(spark, sf001):
    plan = _plan(deposits.query_deposit_summary_asof(spark, sf001, "2024-04-30"))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert {"deposit_daily", "dda_transfers"} <= {t for s in scans for t in ("deposit_daily", "dda_transfers")
                                                  if t in s}
    for scan in scans:
        assert "GreaterThanOrEqual(cob_dt,2024-01-01)" in scan
        assert "LessThanOrEqual(cob_dt,2024-04-30)" in scan
        assert "status" not in scan.split("ReadSchema")[1]


def test_details_aggregate_before_they_shuffle(spark, sf001):
    plan = _plan(deposits.query_deposit_details(spark, sf001))
    assert "REPARTITION_BY_COL" not in plan
    assert plan.count("partial_sum") >= 2          # deposits and transfers both combine map-side
