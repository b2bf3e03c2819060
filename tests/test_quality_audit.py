from __future__ import annotations

import datetime as dt

import pytest

from depotally.operators.lineage import downstream_closure, load_levels
from depotally.operators.quality import check_load, raise_on_failure
from depotally.plans import audit
from depotally.plans import quality as qp

QUERIES = [
    ("row_counts", qp.query_row_counts),
    ("key_counts", qp.query_key_counts),
    ("all_null_columns", qp.query_all_null_columns),
    ("reconcile_counts", qp.query_reconcile_counts),
    ("check_curated_customer", qp.query_check_curated_customer),
    ("check_curated_product", qp.query_check_curated_product),
    ("check_insight_customer", qp.query_check_insight_customer),
    ("check_insight_product", qp.query_check_insight_product),
    ("check_deposit_details", qp.query_check_deposit_details),
    ("check_deposit_summary", qp.query_check_deposit_summary),
    ("loaded_upstreams", audit.query_loaded_upstreams),
    ("missing_upstreams", audit.query_missing_upstreams),
    ("downstream_tables", audit.query_downstream_tables),
    ("table_freshness", audit.query_table_freshness),
    ("load_failures", audit.query_load_failures),
    ("load_reruns", audit.query_load_reruns),
    ("downstream_closure", audit.query_downstream_closure),
    ("table_load_levels", audit.query_table_load_levels),
    ("blocked_loads", audit.query_blocked_loads),
]


def test_approx_key_counts_within_bound(spark, sf01):
    exact = {(r.table_name, r.cob_dt): r.key_count for r in qp.query_key_counts(spark, sf01).collect()}
    approx = {(r.table_name, r.cob_dt): r.approx_keys for r in qp.query_approx_key_counts(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_check_reports_each_fault(spark):
    day = dt.date(2024, 1, 1)
    cols = "k string, v string, cob_dt date"
    source = spark.createDataFrame([("a", "x", day), ("b", "y", day), ("b", "y", day)], cols)
    lost_row = spark.createDataFrame([("a", "x", day), ("b", "y", day)], cols)
    res = check_load(source, lost_row, "k").collect()[0]
    assert (res.source_rows, res.target_rows, res.passed) == (3, 2, False)
    all_null = spark.createDataFrame([("a", None, day), ("b", None, day), ("b", None, day)], cols)
    res = check_load(source, all_null, "k").collect()[0]
    assert res.null_columns == ["v"] and not res.passed
    empty = spark.createDataFrame([], cols)
    res = check_load(source, empty, "k").collect()[0]
    assert res.target_rows == 0 and res.null_columns == ["cob_dt", "k", "v"]
    with pytest.raises(AssertionError):
        raise_on_failure(check_load(source, lost_row, "k"))


def test_check_of_a_wide_table_moves_one_number_for_many_columns(spark):
    # made up: every third column is empty on one of two dates
    names = [f"c{i:02d}" for i in range(70)]
    rows = spark.range(40).selectExpr("CAST(id AS STRING) k", "date_add(DATE'2024-01-01', CAST(id % 2 AS INT)) cob_dt",
                                      *[f"IF({i} % 3 = 0 AND id % 2 = 0, NULL, id) {c}" for i, c in enumerate(names)])
    checks = check_load(rows, rows, "k")
    assert checks._jdf.queryExecution().optimizedPlan().toString().count("count(") <= 4
    empty, full = checks.orderBy("cob_dt").collect()
    assert empty.null_columns == names[::3] and not empty.passed
    assert full.null_columns == [] and full.passed and full.target_keys == 20


def test_lineage_cycles_and_levels(spark):
    edges = spark.createDataFrame([
        ("a", "b"), ("b", "c"), ("a", "c"), ("c", "d"), ("a", "b"),   # repeat counts once
        ("x", "y"), ("y", "x"), ("y", "z"),                           # cycle and its downstream
    ], "table_name_before string, table_name_after string")
    hops = {(r.table_name, r.downstream_table): r.hops for r in downstream_closure(edges).collect()}
    assert hops[("a", "c")] == 1 and hops[("a", "d")] == 2 and hops[("x", "x")] == 2
    assert ("a", "a") not in hops
    levels = {r.table_name: r.level for r in load_levels(edges).collect()}
    assert levels == {"a": 0, "b": 1, "c": 2, "d": 3, "x": None, "y": None, "z": None}
