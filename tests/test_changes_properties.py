from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from depotally.operators.changes import (
    deleted_rows, replay_changes, unchanged_rows, upserted_rows,
)

D1, D2 = dt.date(2024, 2, 28), dt.date(2024, 2, 29)
SCHEMA = "k string, a string, b int, cob_dt date"
names = st.sampled_from(["x", "X", "x ", None])
rows = st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3", "k4"]), names,
                          st.sampled_from([1, 2, None])),
                max_size=4, unique_by=lambda r: r[0])


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(prev=rows, new=rows)
def test_fused_diff_equals_separate_set_operations(spark, prev, new):
    prev_df = spark.createDataFrame([(*r, D1) for r in prev], SCHEMA)
    new_df = spark.createDataFrame([(*r, D2) for r in new], SCHEMA)
    load_dates = spark.createDataFrame([(D1,), (D2,)], "cob_dt date")   # D2 is loaded even when empty
    fused = replay_changes(prev_df.unionByName(new_df), ["k"], ["a", "b"], dates=load_dates).where(
        F.col("load_dt") == D2)
    got_deleted = {tuple(r) for r in fused.where("change_type = 'D'").select("k", "a", "b", "cob_dt").collect()}
    got_upserts = {tuple(r) for r in fused.where("change_type in ('I', 'U')").select("k", "a", "b", "cob_dt").collect()}
    want_deleted = {tuple(r) for r in deleted_rows(prev_df, new_df, ["k"]).collect()}
    want_upserts = {tuple(r) for r in upserted_rows(prev_df, new_df, ["k"]).collect()}
    assert got_deleted == want_deleted
    assert got_upserts == want_upserts
    unchanged = {r.k for r in unchanged_rows(prev_df, new_df).collect()}
    assert unchanged.isdisjoint({r[0] for r in got_upserts | got_deleted})
