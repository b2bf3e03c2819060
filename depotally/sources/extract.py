"""Parsing raw deposit extract lines into typed staging rows.

Extract files are comma-separated text with an upper-case header line, fields
padded with spaces, lines ending in ';' and an empty field meaning NULL.  The
schema is applied by position, never inferred.  Every data line either
parses into one typed row or is set aside with the reason it failed, so no
line is lost silently.  Parsing is a narrow, per-line projection: it needs no
shuffle and runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The deposit extract's columns, in file order.
EXTRACT_FIELDS = ["cif", "cid", "status", "balance", "type", "close_date", "interest_rate", "cob_dt"]
MONEY, RATE = "decimal(18,2)", "decimal(9,4)"
# Plain decimal numbers: an optional minus sign, digits, and an optional point
# followed by at most 2 (money) or 4 (rate) digits.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{0,2})?\z"
RATE_PATTERN = r"^-?[0-9]+(\.[0-9]{0,4})?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

GOOD_SCHEMA = [
    ("file_name", "string"), ("line_number", "bigint"), ("cif", "string"), ("cid", "string"),
    ("status", "string"), ("balance", MONEY), ("type", "string"),
    ("close_date", "date"), ("interest_rate", RATE), ("cob_dt", "date"),
]


def _field(i: int) -> Column:
    raw = F.trim(F.get("_fields", F.lit(i)))
    return F.when(raw != "", raw)


def _bad_number(value: Column, pattern: str, kind: str) -> Column:
    """Present, but not a plain number or too large for its column."""
    return value.isNotNull() & (~value.rlike(pattern) | value.try_cast(kind).isNull())


def _parse_date(value: Column) -> Column:
    return F.when(value.rlike(DATE_PATTERN), F.try_to_date(value, "yyyy-MM-dd"))


def _bad_date(value: Column) -> Column:
    return value.isNotNull() & _parse_date(value).isNull()


def parse_extract(lines: DataFrame) -> DataFrame:
    """All data lines with their typed fields and a reject reason (NULL when good).

    Skips line 1 of each file (the header) and lines that are empty once
    spaces are trimmed.  Reasons, first match wins: 'field_count' (not
    exactly 8 fields), 'bad_number' (balance or rate present but not a plain
    decimal or too large for its column), 'bad_date' (a date present but not a valid YYYY-MM-DD).
    """
    body = F.regexp_replace(F.trim(F.col("line")), ";$", "")
    data = (lines.where((F.col("line_number") != 1) & (F.trim(F.col("line")) != ""))
            .withColumn("_fields", F.split(body, ",", -1)))
    f = {name: _field(i) for i, name in enumerate(EXTRACT_FIELDS)}
    reason = (F.when(F.size("_fields") != len(EXTRACT_FIELDS), F.lit("field_count"))
              .when(_bad_number(f["balance"], MONEY_PATTERN, MONEY) | _bad_number(f["interest_rate"], RATE_PATTERN, RATE),
                    F.lit("bad_number"))
              .when(_bad_date(f["close_date"]) | _bad_date(f["cob_dt"]), F.lit("bad_date")))
    typed = {
        "cif": f["cif"], "cid": f["cid"], "status": f["status"],
        "balance": f["balance"].try_cast(MONEY), "type": f["type"],
        "close_date": _parse_date(f["close_date"]),
        "interest_rate": f["interest_rate"].try_cast(RATE),
        "cob_dt": _parse_date(f["cob_dt"]),
    }
    return data.select("file_name", "line_number", "line",
                       *[c.alias(n) for n, c in typed.items()], reason.alias("reason"))


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        *[F.col(n).cast(t).alias(n) for n, t in GOOD_SCHEMA])


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_number", "line", "reason")
