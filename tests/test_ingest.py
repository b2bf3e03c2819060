from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from depotally.plans import ingest
from depotally.plans.deposits import deposit_details
from depotally.sources.extract import good_rows, parse_extract, rejected_rows
from tests.helpers import assert_same_rows


def test_line_rules(spark, scratch):
    header = "CIF, CID, STATUS, BALANCE, TYPE, CLOSE_DATE, INTEREST_RATE, COB_DT;"
    lines = spark.createDataFrame([
        ("f", 1, header),
        ("f", 2, "  0001 , 11 , active , 10.5 , DDL , 9999-12-31 , 0.1 , 2024-04-28;  "),
        ("f", 3, "0002,22,Đang hoạt động,,12,2024-12-31,5.0000,2024-04-28"),   # no ';', empty balance
        ("f", 4, "0003,33,active,1.234,50,DDL,9999-12-31,0.1,2024-04-28;"),    # extra field
        ("f", 5, "0004,44,active,12.345,DDL,9999-12-31,0.1,2024-04-28;"),      # three decimals
        ("f", 6, "0005,55,active,1,DDL,2024-02-30,0.1,2024-04-28;"),           # invalid date
        ("f", 7, "   "),
        ("g", 1, header),
    ], "file_name string, line_number bigint, line string")
    parsed = parse_extract(lines)
    good = {r.line_number: r for r in good_rows(parsed).collect()}
    assert set(good) == {2, 3}
    assert good[2].cif == "0001" and good[2].balance == Decimal("10.50") and good[2].cob_dt == dt.date(2024, 4, 28)
    assert good[3].status == "Đang hoạt động" and good[3].balance is None
    rejects = {r.line_number: r.reason for r in rejected_rows(parsed).collect()}
    assert rejects == {4: "field_count", 5: "bad_number", 6: "bad_date"}
    staging, quarantine = os.path.join(scratch, "stg"), os.path.join(scratch, "q")
    ingest.ingest_extract(lines, staging, quarantine)
    assert spark.read.parquet(staging).count() == 2 and ingest.read_quarantine(spark, quarantine).count() == 3


def test_every_line_is_kept_once_also_after_a_rerun(spark, sf001, odd, scratch):
    for k, base in enumerate((sf001, odd)):
        lines = spark.read.parquet(os.path.join(base, "extract_lines.parquet"))
        staging, quarantine, log = (os.path.join(scratch, str(k), t) for t in ("stg", "q", "log"))
        for _ in range(2):
            ingest.ingest_extract(lines, staging, quarantine, log)
            kept = (spark.read.parquet(staging).select("file_name", "line_number").collect()
                    + ingest.read_quarantine(spark, quarantine).select("file_name", "line_number").collect())
            data = lines.where("line_number != 1 and trim(line) != ''").select("file_name", "line_number").collect()
            assert sorted(kept) == sorted(data)
        assert spark.read.parquet(log).where("status = 'S' and table_name = 'stg_prf_dep'").count() > 0


def test_short_lines_and_large_numbers_are_rejected(spark):
    row = "1,2,active,{},DDL,9999-12-31,{},2024-04-28;"
    lines = spark.createDataFrame([
        ("f", 2, "1,2,active"), ("f", 3, row.format("99999999999999999999", "1")), ("f", 4, row.format("1", "999999.5")),
        ("f", 5, row.format("10.5\n", "1")), ("f", 6, row.format("1", "1")),
    ], "file_name string, line_number bigint, line string")
    assert {r.line_number: r.reason for r in rejected_rows(parse_extract(lines)).collect()} == {
        2: "field_count", 3: "bad_number", 4: "bad_number", 5: "bad_number"}


def extract(spark, files):
    """Made-up extract files: (name, [(customer, balance, date)]); a balance of 'x' makes a bad line."""
    rows = [(name, k, f"{c},{c}1,active,{b},DDL,9999-12-31,1.0,{d};") for name, own in files for k, (c, b, d) in enumerate(own, 2)]
    return spark.createDataFrame(rows, "file_name string, line_number bigint, line string")


def test_files_of_one_date_in_separate_runs(spark, scratch):
    transfers = spark.createDataFrame([("a", "a1", None, "a1", Decimal(5), dt.date(2024, 4, 28))],
                                      "cif string, cid string, from_cid string, to_cid string, amount decimal(18,2), cob_dt date")
    first = ("f1", [("a", "1", "2024-04-28"), ("b", "x", "2024-04-28"), ("a", "2", "2024-04-29")])
    second = ("f2", [("a", "10", "2024-04-28"), ("c", "3", ""), ("d", "4", "2024-04-28")])
    corrected = ("f1", [("a", "1", "2024-04-28"), ("b", "7", "2024-04-28"), ("a", "2", "2024-04-28")])
    states = []
    for k, runs in enumerate(([first, second, first, corrected], [second, corrected], [first, corrected, second])):
        staging, quarantine, details = (os.path.join(scratch, str(k), t) for t in ("stg", "q", "dtls"))
        newest = {}
        for run in runs:
            newest[run[0]] = run
            ingest.load_extract_details(extract(spark, [run]), transfers, staging, quarantine, details)
            kept = (ingest.read_staging(spark, staging).select("file_name", "line_number").collect()
                    + ingest.read_quarantine(spark, quarantine).select("file_name", "line_number").collect())
            assert sorted(kept) == sorted((name, n) for name, own in newest.values() for n in range(2, len(own) + 2))
        states.append(sorted((str(r.cob_dt), r.cif, r.dly_casa, r.dly_funs_transfer) for r in spark.read.parquet(details).collect()))
    day = "2024-04-28"
    assert states[0] == states[1] == states[2] == [(day, "a", 13, 5), (day, "b", 7, None), (day, "d", 4, None)]


def test_extract_to_details_equals_the_fact_of_its_good_lines(spark, sf001, odd):
    for base in (sf001, odd):
        found = ingest.query_extract_to_details(spark, base)
        rows = ingest.query_extract_ingest(spark, base).where("cob_dt IS NOT NULL")
        want = deposit_details(rows, spark.read.parquet(os.path.join(base, "dda_transfers.parquet")))
        assert_same_rows(found.collect(), want.collect())
