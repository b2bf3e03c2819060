from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from depotally.plans import deposits as dep
from depotally.plans import jobs
from tests.helpers import assert_same_rows


def _tables(spark, base):
    return (spark.read.parquet(os.path.join(base, "deposit_daily.parquet")),
            spark.read.parquet(os.path.join(base, "dda_transfers.parquet")))


def test_detail_loads_replace_only_their_dates(spark, sf001, scratch):
    deposits, transfers = _tables(spark, sf001)
    path, log = os.path.join(scratch, "dtls"), os.path.join(scratch, "log")
    jobs.load_deposit_details(deposits, transfers, "2024-04-01", "2024-04-03", path, log)
    jobs.load_deposit_details(deposits, transfers, "2024-04-02", None, path, log)     # rerun of one date
    stored = spark.read.parquet(path)
    want = dep.deposit_details(deposits, transfers, "2024-04-01", "2024-04-03")
    assert_same_rows(stored.select(*dep.DETAIL_COLUMNS).collect(), want.collect(), "details")
    # a reload whose input lost a date's rows keeps the stored date
    jobs.load_deposit_details(deposits.where(F.col("cob_dt") != "2024-04-03"), transfers,
                              "2024-04-03", None, path, log)
    assert spark.read.parquet(path).where(F.col("cob_dt") == "2024-04-03").count() > 0
    logged = sorted(r.cob_dt for r in spark.read.parquet(log).collect())
    days = [dt.date(2024, 4, d) for d in (1, 2, 2, 3)]
    assert logged == days and {r.status for r in spark.read.parquet(log).collect()} == {"S"}


def test_summary_load_reads_the_year_and_replaces_its_date(spark, sf001, scratch):
    deposits, transfers = _tables(spark, sf001)
    dtls, smy, q = (os.path.join(scratch, n) for n in ("dtls", "smy", "q"))
    jobs.load_deposit_details(deposits, transfers, "2024-01-01", "2024-04-30", dtls)
    for _ in range(2):                                      # a rerun rewrites the same partition
        jobs.load_deposit_summary(spark, dtls, "2024-04-30", smy, q)
    stored = spark.read.parquet(smy).select(*dep.SUMMARY_COLUMNS)
    want = dep.query_deposit_summary_asof(spark, sf001, "2024-04-30")
    assert_same_rows(stored.collect(), want.collect(), "summary")
    # the date without deposit rows clears its partition
    jobs.load_deposit_summary(spark, dtls, "2024-02-12", smy, q)
    assert spark.read.parquet(smy).where(F.col("cob_dt") == "2024-02-12").count() == 0
    assert spark.read.parquet(smy).where(F.col("cob_dt") == "2024-04-30").count() == len(want.collect())
