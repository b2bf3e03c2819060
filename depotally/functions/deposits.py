"""Column expressions of the deposit fact.

All are built-in Spark expressions, so they run inside whole-stage codegen.
The formulas follow the bank's definitions as they are: profit is balance
times the percent rate with no day-count divisor, and estimated profit is
remaining days times the rate.  They are indicators, not interest accruals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Deposit type code of demand (current and savings) accounts; every other
# type is a term written as a number of months.
DEMAND_TYPE = "DDL"
# Terms up to this many months count as short-term deposits, longer ones as long-term.
SHORT_TERM_MAX_MONTHS = 12


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def term_months(type_col: str | Column = "type") -> Column:
    """The deposit type read as a whole number of months, NULL when it is not one.

    Types that begin with a letter, as demand deposits do, aren't cast: a failing cast costs far more than the rest
    of a row, and so would a regular expression.
    """
    return F.when((_c(type_col) < "A") | (_c(type_col) > "~"), _c(type_col).try_cast("int"))


def is_demand(type_col: str | Column = "type") -> Column:
    return _c(type_col) == F.lit(DEMAND_TYPE)


def is_term(type_col: str | Column = "type") -> Column:
    return term_months(type_col).isNotNull()


def demand_balance(type_col: str | Column = "type", balance: str | Column = "balance") -> Column:
    """Balance of a demand deposit, 0 for any other type."""
    return F.when(is_demand(type_col), _c(balance)).otherwise(F.lit(0))


def short_term_balance(type_col: str | Column = "type", balance: str | Column = "balance") -> Column:
    """Balance of a term deposit of at most 12 months, else 0."""
    return F.when(term_months(type_col) <= SHORT_TERM_MAX_MONTHS, _c(balance)).otherwise(F.lit(0))


def long_term_balance(type_col: str | Column = "type", balance: str | Column = "balance") -> Column:
    """Balance of a term deposit longer than 12 months, else 0."""
    return F.when(term_months(type_col) > SHORT_TERM_MAX_MONTHS, _c(balance)).otherwise(F.lit(0))


def signed_transfer(from_col: str | Column = "from_cid", to_col: str | Column = "to_cid",
                    amount: str | Column = "amount") -> Column:
    """+amount for money in (no sender), -amount for money out (no receiver), 0 between accounts.

    A row with neither end set counts as money in.
    """
    return (F.when(_c(from_col).isNull(), _c(amount))
            .when(_c(to_col).isNull(), -_c(amount))
            .otherwise(F.lit(0)))


def daily_profit(balance: str | Column = "balance", rate: str | Column = "interest_rate") -> Column:
    """Balance times rate, exact in decimal."""
    return _c(balance) * _c(rate)


def days_to_maturity(close_date: str | Column = "close_date", cob_dt: str | Column = "cob_dt") -> Column:
    """Whole days from the business date to maturity; negative once matured."""
    return F.datediff(_c(close_date), _c(cob_dt))


def estimated_profit(days: str | Column, rate: str | Column = "interest_rate") -> Column:
    """Remaining days times rate."""
    return _c(days) * _c(rate)
