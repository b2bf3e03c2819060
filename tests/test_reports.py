from __future__ import annotations

import datetime as dt

import pytest

from depotally.plans import reference_sql
from depotally.plans import reports as rp
from tests.helpers import assert_same_rows, duck

QUERIES = [
    ("customer_deposit_summary", rp.query_customer_deposit_summary),
    ("portfolio_daily_totals", rp.query_portfolio_daily_totals),
    ("top_customers_ytd", rp.query_top_customers_ytd),
    ("branch_deposit_totals", rp.query_branch_deposit_totals),
    ("branch_deposit_report", rp.query_branch_deposit_report),
    ("deposit_bridge_monthly", rp.query_deposit_bridge_monthly),
    ("branch_fund_flows", rp.query_branch_fund_flows),
    ("rm_book", rp.query_rm_book),
    ("product_mix", rp.query_product_mix),
    ("maturity_ladder", rp.query_maturity_ladder),
    ("unknown_deposit_types", rp.query_unknown_deposit_types),
    ("balance_movements", rp.query_balance_movements),
    ("rate_changes", rp.query_rate_changes),
    ("deposit_position_changes", rp.query_deposit_position_changes),
    ("transfer_daily_totals", rp.query_transfer_daily_totals),
    ("account_activity_monthly", rp.query_account_activity_monthly),
    ("late_transfers", rp.query_late_transfers),
    ("orphan_transfers", rp.query_orphan_transfers),
    ("duplicate_transfers", rp.query_duplicate_transfers),
    ("snapshot_gaps", rp.query_snapshot_gaps),
    ("crm_coverage", rp.query_crm_coverage),
    ("business_date", rp.query_business_date),
]


@pytest.mark.parametrize("name,fn", QUERIES)
def test_matches_reference_sql(spark, sf001, odd, name, fn):
    for base in (sf001, odd):
        assert_same_rows(fn(spark, base).collect(), duck(base, reference_sql(name)), name)


def test_business_date_boundary(spark):
    rows = spark.createDataFrame(
        [(0, 1, dt.datetime(2024, 1, 1, 16, 59, 59)), (0, 2, dt.datetime(2024, 1, 1, 17, 0, 0))],
        "partition int, offset bigint, timestamp timestamp_ntz")
    got = {r.offset: r.business_date for r in rp.message_business_dates(rows).collect()}
    assert got == {1: "2024-01-01", 2: "2024-01-02"}
