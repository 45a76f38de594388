"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SUM_MONEY = DecimalType(38, 2)
# Precision used inside ratios: wide enough for any store total, narrow enough
# that Spark keeps 15 fractional digits in the quotient before rounding.
_RATIO_MONEY = DecimalType(20, 2)
_RATIO_COUNT = DecimalType(20, 0)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def paid_amount(quantity: str | Column = "quantity", price: str | Column = "unit_price") -> Column:
    """Paid amount of a sale line: quantity times the price actually charged."""
    return col(quantity) * col(price)


def money(c: str | Column) -> Column:
    """A summed amount in the store's report type, decimal(38,2)."""
    return col(c).cast(SUM_MONEY)


def full_name(first: str | Column = "first_name", last: str | Column = "last_name", sep: str = " ") -> Column:
    """First and last name joined by ``sep``; NULL when either part is NULL."""
    if sep:
        return F.concat(col(first), F.lit(sep), col(last))
    return F.concat(col(first), col(last))


def trimmed(c: str | Column) -> Column:
    """The text without white space of any kind at either end."""
    space = r"[\x09-\x0D\x1C-\x20\x85\p{Z}]+"
    return F.regexp_replace(col(c), rf"^{space}|{space}\z", "")


def same_text_ignoring_case(c: str | Column, value: str) -> Column:
    """Case-insensitive equality with a parameter; white space counts and NULL never matches."""
    return F.lower(col(c)) == F.lower(F.lit(value))


def at(value: str) -> Column:
    """A zone-less timestamp literal; a bare date means midnight."""
    return F.lit(value).cast("timestamp_ntz")


def within(c: str | Column, window: tuple[str, str]) -> Column:
    """Inclusive timestamp window test, left unwrapped so it reaches the Parquet scan."""
    lo, hi = window
    return col(c).between(at(lo), at(hi))


def ratio_rounded(num: str | Column, den: str | Column, places: int, scale_by: int = 1, money_args: bool = False) -> Column:
    """``round(scale_by * num / den, places)``, half away from zero, as a double.

    The division runs in decimal arithmetic with 15 fractional digits so the
    final rounding is exact for counts and store amounts; a zero divisor gives
    NULL instead of an error.
    """
    t = _RATIO_MONEY if money_args else _RATIO_COUNT
    n = col(num).cast(t)
    if scale_by != 1:
        n = n * F.lit(scale_by).cast(DecimalType(len(str(scale_by)), 0))
    q = F.try_divide(n, col(den).cast(t))
    return F.round(q, places).cast("double")


def mean_rounded(total: str | Column, count: str | Column, places: int) -> Column:
    """Exact mean of a money sum over a count, rounded half up, as decimal(38,2)."""
    q = F.try_divide(col(total).cast(_RATIO_MONEY), col(count).cast(_RATIO_COUNT))
    return F.round(q, places).cast(SUM_MONEY)


def whole_years(start: str | Column, end: str | Column) -> Column:
    """Completed years from ``start`` to ``end`` (2016-02-29 to 2017-02-28 is 0)."""
    return F.timestamp_diff("YEAR", col(start), col(end))


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Completed 24-hour days from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", col(start), col(end))


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "month")
