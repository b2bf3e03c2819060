from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from depotally.operators.changes import merge_changes, replay_changes, state_as_of
from depotally.plans import dimensions as dims
from depotally.plans.dimensions import (
    CUSTOMER, LoadRefused, current_table, load_dimension, merge_into_current,
)
from tests.helpers import assert_same_rows

QUERIES = [
    ("curated_customer", dims.query_curated_customer),
    ("curated_customer_before", dims.query_curated_customer_before),
    ("curated_customer_enriched", dims.query_curated_customer_enriched),
    ("curated_product", dims.query_curated_product),
    ("curated_product_active", dims.query_curated_product_active),
    ("insight_customer", dims.query_insight_customer),
    ("insight_product", dims.query_insight_product),
    ("customer_current_merge", dims.query_customer_current_merge),
    ("customer_asof", dims.query_customer_asof),
    ("customer_change_counts", dims.query_customer_change_counts),
]


CUST = "cif string, cid string, name string, age int, sex string, priority int, cob_dt date"
D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def _snapshots(spark):
    return spark.createDataFrame([
        ("c1", "a", "An", None, "nam", 1, D1),
        ("c1", "a", "An", None, "nam", 1, D1),   # exact repeat counts once
        ("c1", "b", "Bo", 30, None, 2, D1),
        ("c2", "c", "Cu", 40, "nữ", 3, D1),
        ("c1", "a", "An", None, "nam", 1, D2),   # NULL age on both days: unchanged
        ("c1", "b", "Bo", 30, "nam", 2, D2),     # NULL to a value: update
        ("c3", "d", "Di", 22, "khác", 5, D2),    # new key
        # c2/c: deleted on D2
        ("c1", "a", "AN", None, "nam", 1, D3),   # case matters
    ], CUST)


def test_change_rows_and_modes(spark):
    snaps = _snapshots(spark)
    after = {(r.cid, r.load_dt, r.change_type): r for r in
             replay_changes(snaps, CUSTOMER.keys, CUSTOMER.attrs).collect()}
    assert set(after) == {("a", D1, "I"), ("b", D1, "I"), ("c", D1, "I"), ("b", D2, "U"),
                          ("d", D2, "I"), ("c", D2, "D"), ("a", D3, "U"), ("b", D3, "D"),
                          ("d", D3, "D")}
    assert after[("c", D2, "D")].cob_dt == D1 and after[("b", D2, "U")].sex == "nam"
    before = {(r.cid, r.load_dt, r.change_type): r for r in
              replay_changes(snaps, CUSTOMER.keys, CUSTOMER.attrs, history="before").collect()}
    assert set(before) == {("b", D2, "U"), ("c", D2, "D"), ("a", D3, "U"), ("b", D3, "D"),
                           ("d", D3, "D")}
    assert before[("b", D2, "U")].sex is None and before[("a", D3, "U")].name == "An"


def test_applying_changes_gives_each_snapshot(spark, sf001):
    """Law: merging the change rows of D into the previous current gives S(D).

    Unchanged rows keep the date of their last change, so dates are left out.
    """
    snaps = dims.customer_snapshots(spark.read.parquet(os.path.join(sf001, "cif_daily.parquet")))
    history = replay_changes(snaps, CUSTOMER.keys, CUSTOMER.attrs).cache()
    dates = sorted(r.cob_dt for r in snaps.select("cob_dt").distinct().collect())
    current = spark.createDataFrame([], snaps.schema)
    for day in dates[:4]:
        changes = history.where(F.col("load_dt") == day)
        current = merge_changes(current, changes, CUSTOMER.keys).cache()
        expected = snaps.where(F.col("cob_dt") == day).distinct().drop("cob_dt")
        got = current.drop("cob_dt")
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
        rebuilt = state_as_of(history, CUSTOMER.keys, str(day)).drop("cob_dt")
        assert_same_rows(rebuilt.collect(), expected.collect(), f"as of {day}")


def test_daily_job_equals_replay(spark, scratch):
    snaps = _snapshots(spark)
    paths = {k: os.path.join(scratch, k) for k in ("current", "history", "log")}

    def load(day, snapshots=snaps):
        return load_dimension(spark, snapshots, str(day), CUSTOMER, paths["current"],
                              paths["history"], paths["log"], "crt_cif", 1)

    for day in (D1, D2):
        assert load(day) == "loaded"
    assert load(D2) == "unchanged"                       # rerun adds nothing
    with pytest.raises(LoadRefused):
        load(D1)                                          # earlier date refused
    changed = snaps.union(spark.createDataFrame([("c9", "z", "Zed", 1, "nam", 1, D2)], CUST))
    assert load(D2, changed) == "loaded"                  # corrected snapshot of the last date
    assert "c9" in {r.cif for r in spark.read.parquet(paths["history"]).where(F.col("load_dt") == D2).collect()}
    assert load(D2) == "loaded"                           # and back again
    clash = snaps.union(spark.createDataFrame([("c1", "a", "Other", 1, "nam", 1, D3)], CUST))
    with pytest.raises(LoadRefused):
        load(D3, clash)                                   # one key, two different rows
    assert load(D3) == "loaded"
    stored = spark.read.parquet(paths["history"]).select(
        "cif", "cid", "name", "age", "sex", "priority", "cob_dt", "change_type", "load_dt")
    assert_same_rows(stored.collect(),
                     replay_changes(snaps, CUSTOMER.keys, CUSTOMER.attrs).collect(), "history")
    current = current_table(spark, paths["current"], paths["log"], "crt_cif")
    assert_same_rows(current.collect(), snaps.where(F.col("cob_dt") == D3).distinct().collect(),
                     "current")
    # merging D3's change rows into the version of D2 gives the same table
    history = replay_changes(snaps, CUSTOMER.keys, CUSTOMER.attrs).where(F.col("load_dt") == D3)
    merge_into_current(spark, history, CUSTOMER, paths["current"], str(D2), "merged")
    merged = spark.read.parquet(os.path.join(paths["current"], "load_dt=merged")).drop("cob_dt")
    assert_same_rows(merged.collect(), current.drop("cob_dt").collect(), "merged")
    log = spark.read.parquet(paths["log"]).collect()
    assert {r.cob_dt for r in log} == {D1, D2, D3} and {r.status for r in log} == {"S"}


def test_rerun_without_changes_clears_a_broken_attempt(spark, scratch, monkeypatch):
    wrong = spark.createDataFrame([("c1", "a", "Wrong", 1, "nam", 1, D1), ("c1", "a", "Other", 1, "nam", 1, D2)], CUST)
    right = spark.createDataFrame([("c1", "a", "Wrong", 1, "nam", 1, D1), ("c1", "a", "Wrong", 1, "nam", 1, D2)], CUST)
    args = (CUSTOMER, f"{scratch}/current", f"{scratch}/history", f"{scratch}/log", "crt_cif", 1)
    load_dimension(spark, wrong, str(D1), *args)

    def stop(*_):
        raise OSError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr("depotally.plans.dimensions.replace_table", stop)
        with pytest.raises(OSError):
            load_dimension(spark, wrong, str(D2), *args)
    assert load_dimension(spark, right, str(D2), *args) == "loaded"
    history = spark.read.parquet(f"{scratch}/history").select(
        "cif", "cid", "name", "age", "sex", "priority", "cob_dt", "change_type", "load_dt")
    assert_same_rows(history.collect(), replay_changes(right, CUSTOMER.keys, CUSTOMER.attrs).collect(), "history")


def test_skipped_day_compares_with_last_loaded(spark):
    snaps = _snapshots(spark).where(F.col("cob_dt") != D2)
    rows = replay_changes(snaps, CUSTOMER.keys, CUSTOMER.attrs).where(F.col("load_dt") == D3).collect()
    assert {(r.cid, r.change_type) for r in rows} == {("a", "U"), ("b", "D"), ("c", "D")}
