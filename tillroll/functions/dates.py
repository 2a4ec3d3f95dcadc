"""Date columns derived from the raw invoice date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sale_date(text: Column | str) -> Column:
    """Calendar date of the leading ``yyyy-MM-dd`` of a date text.

    A time of day after a space or ``T`` is ignored.  Text without a leading
    real calendar date gives NULL instead of failing the job.
    """
    leading = F.regexp_extract(_c(text), r"^(\d{4}-\d{2}-\d{2})", 1)
    return F.try_to_date(F.nullif(leading, F.lit("")), "yyyy-MM-dd")


def iso_week(date: Column | str) -> Column:
    """ISO-8601 week number, 1-53."""
    return F.weekofyear(_c(date))


def iso_year(date: Column | str) -> Column:
    """ISO-8601 week-numbering year (2021-01-01 belongs to 2020)."""
    return F.extract(F.lit("YEAROFWEEK"), _c(date))


def weekday_name(date: Column | str) -> Column:
    """Full English weekday name, ``Monday`` ... ``Sunday``."""
    return F.date_format(_c(date), "EEEE")


def iso_week_start(year: Column | str, week: Column | str) -> Column:
    """Monday that starts ISO week ``week`` of ISO year ``year``.

    ISO week 1 is the week holding January 4th.
    """
    jan4 = F.make_date(_c(year), F.lit(1), F.lit(4))
    # dayofweek: 1 = Sunday ... 7 = Saturday; days since Monday = (d + 5) mod 7
    week1_monday = F.date_sub(jan4, F.pmod(F.dayofweek(jan4) + 5, F.lit(7)))
    return F.date_add(week1_monday, (_c(week) - 1) * 7)
