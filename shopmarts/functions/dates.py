"""Business dates and period labels, independent of the session time zone and locale.

Source timestamps are ``timestamp_ntz`` wall-clock values, so every function
here works on wall-clock fields and never converts through a time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month names, January to December, for ``month_year`` labels.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ts, offset_hours: int = 0) -> Column:
    """Calendar date of a wall-clock timestamp shifted by a fixed number of hours."""
    col = _as_col(ts)
    if offset_hours:
        col = col + F.make_dt_interval(F.lit(0), F.lit(offset_hours))
    return F.to_date(col)


def yearmonth(c) -> Column:
    """``YYYYMM`` of a date or timestamp."""
    col = _as_col(c)
    return F.format_string("%04d%02d", F.year(col), F.month(col))


def date_lit(d: dt.date | str) -> Column:
    return F.lit(dt.date.fromisoformat(d) if isinstance(d, str) else d)


def week_from_to(d) -> Column:
    """Monday and Sunday of the ISO week, ``YYYY-MM-DD - YYYY-MM-DD``."""
    col = _as_col(d)
    monday = F.date_sub(col, F.weekday(col))
    return F.concat(monday.cast("string"), F.lit(" - "), F.date_add(monday, 6).cast("string"))


def yearweek(d) -> Column:
    """ISO week-based year and two-digit ISO week, e.g. ``202053`` for 2021-01-01."""
    col = _as_col(d)
    return F.format_string("%04d%02d", F.extract(F.lit("YEAROFWEEK"), col), F.weekofyear(col))


def yearquarter(d) -> Column:
    col = _as_col(d)
    return F.format_string("%04dQ%d", F.year(col), F.quarter(col))


def month_year(d) -> Column:
    """English three-letter month and year, e.g. ``Jan 2021``."""
    col = _as_col(d)
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.format_string("%s %04d", F.element_at(names, F.month(col)), F.year(col))


def year_label(d) -> Column:
    return F.format_string("%04d", F.year(_as_col(d)))


def days_in_month(d) -> Column:
    return F.dayofmonth(F.last_day(_as_col(d)))
