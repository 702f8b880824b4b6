"""Calendar buckets used by the period reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names, January to December, as the reports print them.
MONTH_NAMES = ("Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
               "Septiembre", "Octubre", "Noviembre", "Diciembre")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_name(ts: Column | str) -> Column:
    """Spanish name of the month of a timestamp; NULL for a NULL timestamp."""
    ts = _col(ts)
    return F.when(ts.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(ts)))


def week_of_month(ts: Column | str) -> Column:
    """Monday-based week of the month, 1 to 6; week 1 holds day 1.

    ``(day + weekday(first of month) - 1) div 7 + 1`` with Monday as weekday 0.
    """
    ts = _col(ts)
    shifted = F.dayofmonth(ts) + F.weekday(F.trunc(F.to_date(ts), "month")) - F.lit(1)
    return (F.floor(shifted / F.lit(7)) + F.lit(1)).cast("int")


def ts_lit(value: dt.datetime | dt.date) -> Column:
    """A timestamp_ntz literal (dates become midnight)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def year_start(year: int) -> dt.datetime:
    return dt.datetime(year, 1, 1)


def in_year(ts: Column | str, year: int) -> Column:
    """``ts`` falls in the calendar year; written as a range so it reaches the Parquet scan."""
    ts = _col(ts)
    return (ts >= ts_lit(year_start(year))) & (ts < ts_lit(year_start(year + 1)))


def in_years(ts: Column | str, first: int, last: int) -> Column:
    """``ts`` falls in the years ``first`` to ``last`` inclusive."""
    ts = _col(ts)
    return (ts >= ts_lit(year_start(first))) & (ts < ts_lit(year_start(last + 1)))


def one_year_earlier(value: dt.datetime) -> dt.datetime:
    """Same wall-clock time one year earlier; 29 February becomes 28 February."""
    try:
        return value.replace(year=value.year - 1)
    except ValueError:
        return value.replace(year=value.year - 1, day=28)


def months_before(day: dt.date, months: int) -> dt.date:
    """The same day ``months`` calendar months earlier, clamped to the month's end."""
    index = day.year * 12 + day.month - 1 - months
    year, month = divmod(index, 12)
    month += 1
    for d in (day.day, 30, 29, 28):
        try:
            return dt.date(year, month, min(day.day, d))
        except ValueError:
            continue
    raise ValueError(day)
