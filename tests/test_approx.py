from __future__ import annotations

import math
import os

from depotally.operators.sketches import frequent_items
from depotally.plans import approx
from depotally.plans import quality as qp
from tests.helpers import duck


def test_quantiles_rank_within_one_percent(spark, sf01):
    got = {(r.cob_dt, r.kind): (r.p50, r.p90) for r in approx.query_approx_balance_quantiles(spark, sf01).collect()}
    rows = duck(sf01, """
        SELECT cob_dt, CASE WHEN type = 'DDL' THEN 'casa' ELSE 'term' END AS kind, balance
        FROM deposit_daily
        WHERE balance IS NOT NULL AND (type = 'DDL' OR TRY_CAST(type AS INTEGER) IS NOT NULL)""")
    groups: dict = {}
    for d, k, b in rows:
        groups.setdefault((d, k), []).append(b)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[key]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (key, q)


def test_heavy_hitters_against_exact_counts(spark, sf01):
    got = {r.cif: r.est_share for r in approx.query_approx_top_transfer_customers(spark, sf01).collect()}
    exact = duck(sf01, "SELECT cif, COUNT(*) * 1.0 / SUM(COUNT(*)) OVER () FROM dda_transfers GROUP BY cif")
    share = {c: float(s) for c, s in exact}
    assert {c for c, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[c] >= 0.009 for c in got)
    assert all(abs(got[c] - share[c]) <= 0.001 for c in got)


def test_heavy_hitters_small_budget_skewed_rows(spark):
    """One key holds a third of the rows; many keys appear once."""
    rows = [("hot",)] * 3000 + [(f"k{i}",) for i in range(6000)] + [("warm",)] * 200
    df = spark.createDataFrame(rows, "k string").repartition(7)
    got = {r.k: r.est_share for r in frequent_items(df, "k", 0.02, 0.004).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000 / 9200) <= 0.002 and abs(got["warm"] - 200 / 9200) <= 0.002


def test_approx_key_counts_rows(spark, sf001):
    assert qp.query_approx_key_counts(spark, sf001).count() == qp.query_key_counts(spark, sf001).count()
    assert os.path.isdir(sf001)
