from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from depotally.operators.changes import replay_changes
from depotally.plans import stored
from depotally.plans.dimensions import PRODUCT, LoadRefused
from depotally.sources import warehouse
from tests.helpers import assert_same_rows

D1, D2, D3, D4 = (dt.date(2024, 4, d) for d in (1, 2, 3, 4))


@pytest.fixture()
def database(spark, scratch):
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/{name}'")
    return name


def products(spark, rows):
    return spark.createDataFrame(rows, "product_id long, product_name string, status string, cob_dt date")


SNAPSHOTS = [(1, "card", "active", D1), (2, "loan", "active", D1),
             (1, "card", "active", D2), (2, "loan", None, D2), (3, "plan", "active", D2),
             (1, "gold card", "active", D3), (3, "plan", "active", D3), (3, "plan", "active", D3)]


def day_of(snapshots, day):
    return snapshots.where(F.col("cob_dt") == F.lit(day))


def history(spark, target):
    return spark.table(target.history).select("product_id", "product_name", "status", "cob_dt", "change_type", "load_dt").collect()


def test_daily_loads_equal_the_rebuild(spark, database):
    snapshots = products(spark, SNAPSHOTS)
    daily, rebuilt = (stored.StoredDimension(PRODUCT, f"{database}.{n}", f"{database}.{n}_hist", 2) for n in ("daily", "rebuilt"))
    for day in (D1, D2, D3):
        stored.load_stored_dimension(day_of(snapshots, day), str(day), daily, f"{database}.load_log")
    stored.rebuild_stored_dimension(snapshots, rebuilt)
    want = replay_changes(snapshots, PRODUCT.keys, PRODUCT.attrs).collect()
    for target in (daily, rebuilt):
        assert_same_rows(history(spark, target), want)
        assert_same_rows(spark.table(target.current).collect(), day_of(snapshots, D3).distinct().collect())
    assert [r.cob_dt for r in spark.table(f"{database}.load_log").orderBy("cob_dt").collect()] == [D1, D2, D3]


def test_corrections_stops_and_refusals(spark, database, monkeypatch):
    snapshots = products(spark, SNAPSHOTS)
    target = stored.StoredDimension(PRODUCT, f"{database}.now", f"{database}.hist", 2)
    stored.load_stored_dimension(day_of(snapshots, D1), str(D1), target)
    stored.load_stored_dimension(day_of(snapshots, D2).limit(0), str(D2), target)  # a faulty snapshot deletes all
    assert spark.table(target.current).count() == 0
    with monkeypatch.context() as stop, pytest.raises(OSError):
        def fail(*_):
            raise OSError("stopped between the two writes")
        stop.setattr(stored, "switch_version", fail)
        stored.load_stored_dimension(day_of(snapshots, D2), str(D2), target)
    assert spark.table(target.current).count() == 0  # readers still see the version before
    for _ in range(2):
        stored.load_stored_dimension(day_of(snapshots, D2), str(D2), target)
    want = replay_changes(snapshots.where(F.col("cob_dt") <= F.lit(D2)), PRODUCT.keys, PRODUCT.attrs).collect()
    assert_same_rows(history(spark, target), want)
    with pytest.raises(LoadRefused):
        stored.load_stored_dimension(day_of(snapshots, D1), str(D1), target)
    with pytest.raises(LoadRefused):
        stored.load_stored_dimension(products(spark, [(1, "a", None, D3), (1, "b", None, D3)]), str(D3), target)
    assert_same_rows(history(spark, target), want)


def test_next_layer_catches_up(spark, database):
    snapshots = products(spark, SNAPSHOTS)
    first, second = (stored.StoredDimension(PRODUCT, f"{database}.{n}", f"{database}.{n}_hist", 2) for n in ("crt", "ist"))
    with pytest.raises(LoadRefused):
        stored.load_next_layer(spark, first, str(D1), second)
    for day in (D1, D2, D3):
        stored.load_stored_dimension(day_of(snapshots, day), str(day), first)
        if day != D2:
            stored.load_next_layer(spark, first, str(day), second)
    with pytest.raises(LoadRefused):
        stored.load_next_layer(spark, first, str(D4), second)
    skipped = snapshots.where(F.col("cob_dt") != F.lit(D2))
    assert_same_rows(history(spark, second), replay_changes(skipped, PRODUCT.keys, PRODUCT.attrs).collect())
    assert_same_rows(spark.table(second.current).collect(), spark.table(first.current).collect())


def test_dates_without_rows_keep_what_is_stored(spark, database, sf001):
    deposits, transfers = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("deposit_daily", "dda_transfers"))
    details, log = f"{database}.details", f"{database}.log"
    stored.load_details_table(deposits, transfers, "2024-04-01", "2024-04-03", details, log)
    before = spark.table(details).collect()
    stored.load_details_table(deposits, transfers, "2024-04-02", None, details, log)
    stored.load_details_table(deposits.limit(0), transfers, "2024-04-03", None, details, log)
    assert_same_rows(spark.table(details).collect(), before)
    assert spark.table(log).count() == 4
    warehouse.replace_table_date(spark.createDataFrame([], spark.table(details).schema), details, "2024-04-02")
    assert {r.cob_dt for r in spark.table(details).select("cob_dt").distinct().collect()} == {D1, D3}


def test_check_names_all_failed_dates(spark, database):
    rows = products(spark, SNAPSHOTS)
    rows.write.saveAsTable(f"{database}.source")
    rows.where(F.col("cob_dt") != F.lit(D2)).withColumn("status", F.lit(None).cast("string")).write.saveAsTable(f"{database}.target")
    checks = stored.check_stored_table(spark, f"{database}.source", f"{database}.target", "product_id")
    assert {r.cob_dt: (r.target_rows, r.null_columns, r.passed) for r in checks.collect()} == {
        D1: (2, ["status"], False), D2: (0, ["cob_dt", "product_id", "product_name", "status"], False), D3: (3, ["status"], False)}
    with pytest.raises(AssertionError, match="failed on 3 dates"):
        stored.check_stored_table(spark, f"{database}.source", f"{database}.target", "product_id", raise_on_failure=True)
