"""Calendar periods as integer ordinals.

A period is a month, a quarter or a calendar year, held as an integer so that
window frames can range over it: ``year * 12 + month - 1`` for months,
``year * 4 + quarter - 1`` for quarters and ``year`` for years. Consecutive
periods differ by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season codes by calendar month, January to December: two triangle waves a
# quarter-year apart.
SEASON_1 = [0, 1, 2, 3, 2, 1, 0, -1, -2, -3, -2, -1]
SEASON_2 = [3, 2, 1, 0, -1, -2, -3, -2, -1, 0, 1, 2]

PER_YEAR = {"M": 12, "Q": 4, "Y": 1}


def period_of(ts: Column, step: str) -> Column:
    """Ordinal of the period holding a date or timestamp (null stays null)."""
    y = F.year(ts)
    if step == "M":
        return (y * 12 + F.month(ts) - 1).cast("int")
    if step == "Q":
        return (y * 4 + F.quarter(ts) - 1).cast("int")
    if step == "Y":
        return y.cast("int")
    raise ValueError(f"unknown step {step!r}")


def period_of_date(d: dt.date, step: str) -> int:
    """The same ordinal for a Python date."""
    if step == "M":
        return d.year * 12 + d.month - 1
    if step == "Q":
        return d.year * 4 + (d.month - 1) // 3
    return d.year


def _year(p: Column, step: str) -> Column:
    n = PER_YEAR[step]
    return p if n == 1 else F.floor(p / n).cast("int")


def _first_month(p: Column, step: str) -> Column:
    if step == "M":
        return F.pmod(p, F.lit(12)) + 1
    if step == "Q":
        return F.pmod(p, F.lit(4)) * 3 + 1
    return F.lit(1)


def last_month(p: Column, step: str) -> Column:
    """Calendar month (1-12) in which the period ends."""
    if step == "M":
        return F.pmod(p, F.lit(12)) + 1
    if step == "Q":
        return F.pmod(p, F.lit(4)) * 3 + 3
    return F.lit(12)


def period_start(p: Column, step: str) -> Column:
    """First day of the period."""
    return F.make_date(_year(p, step), _first_month(p, step), F.lit(1))


def period_end(p: Column, step: str) -> Column:
    """Last day of the period."""
    return F.last_day(F.make_date(_year(p, step), last_month(p, step), F.lit(1)))


def period_label(p: Column, step: str) -> Column:
    """Display label: ``2023-01``, ``2023Q1`` or ``2023``."""
    y = _year(p, step)
    if step == "M":
        return F.format_string("%04d-%02d", y, F.pmod(p, F.lit(12)) + 1)
    if step == "Q":
        return F.format_string("%04dQ%d", y, F.pmod(p, F.lit(4)) + 1)
    return F.format_string("%04d", y)


def season_codes(p: Column, step: str) -> tuple[Column, Column]:
    """Season codes of the period's last month, as doubles."""
    m = last_month(p, step)
    s1 = F.element_at(F.array(*[F.lit(float(v)) for v in SEASON_1]), m)
    s2 = F.element_at(F.array(*[F.lit(float(v)) for v in SEASON_2]), m)
    return s1, s2


def month_ordinal_of_date(d: dt.date) -> int:
    return d.year * 12 + d.month - 1
