from __future__ import annotations

import os

from depotally.__main__ import find_query, main


def test_report_and_daily_jobs_from_the_command_line(spark, sf001, scratch):
    out = os.path.join(scratch, "rows")
    main(["report", "row_counts", "--tables", sf001, "--out", out])
    assert spark.read.parquet(out).count() > 0
    dtls = os.path.join(scratch, "dtls")
    main(["details", "--tables", sf001, "--out", dtls, "--from", "2024-04-01", "--to", "2024-04-30"])
    main(["summary", "--details", dtls, "--date", "2024-04-30", "--out", os.path.join(scratch, "smy"),
          "--quarantine", os.path.join(scratch, "q")])
    assert spark.read.parquet(os.path.join(scratch, "smy")).count() > 0
    args = ["dimension", "product", "--tables", sf001, "--current", os.path.join(scratch, "cur"),
            "--history", os.path.join(scratch, "hist"), "--log", os.path.join(scratch, "log")]
    main(args + ["--date", "2024-03-31"])
    main(args + ["--date", "2024-04-01"])
    assert spark.read.parquet(os.path.join(scratch, "hist")).select("load_dt").distinct().count() == 2
    assert find_query("deposit_summary_asof").__name__ == "query_deposit_summary_asof"
