"""Date parsing, the previous-year shift and date ranges."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from keytally.functions.text import ASCII_WS_CLASS

# After trimming ASCII white space: yyyy-M-d with one- or two-digit month and day,
# then the end, or a space or 'T' followed by anything.
SALE_DATE_PATTERN = (
    rf"(?s)^{ASCII_WS_CLASS}*([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})"
    rf"(?:[ T].*|{ASCII_WS_CLASS}*)\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(s: Column | str) -> Column:
    """A DATE from text that starts with ``yyyy-M-d``; NULL for anything else.

    Impossible days (``2015-02-29``, month 13 or 0) give NULL, as do other orders
    (``31/12/2015``, ``20150311``), slashes, empty text and NULL.
    """
    return F.regexp_extract(_col(s), SALE_DATE_PATTERN, 1).try_cast("date")


def previous_year(d: Column | str) -> Column:
    """The same month and day one year earlier; 29 February becomes 1 March."""
    d = _col(d)
    return F.date_add(F.add_months(F.trunc(d, "MM"), -12), F.dayofmonth(d) - 1)


def previous_year_of(day: dt.date) -> dt.date:
    """``previous_year`` for a Python date or datetime, used to shift range bounds."""
    return day.replace(year=day.year - 1, day=1) + dt.timedelta(days=day.day - 1)


def _as_bound(value: dt.date | str) -> dt.date:
    """A date, or a datetime where the bound has a time of day."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime) and value.time() == dt.time():
        return value.date()
    return value


@dataclass(frozen=True)
class DateRange:
    """A date range with both bounds exclusive.

    A bound may have a time of day; a date counts as its midnight.
    """

    start: dt.date
    end: dt.date

    @classmethod
    def of(cls, start: dt.date | str, end: dt.date | str) -> "DateRange":
        return cls(_as_bound(start), _as_bound(end))

    def previous_year(self) -> "DateRange":
        """The range with each bound moved back one calendar year."""
        return DateRange(previous_year_of(self.start), previous_year_of(self.end))

    def contains(self, d: Column | str) -> Column:
        """Strictly inside the range; NULL dates are outside (the filter drops them)."""
        d, start, end = _col(d), self.start, self.end
        if isinstance(start, dt.datetime):
            start = start.date()
        if isinstance(end, dt.datetime):  # the end's own midnight lies before it
            end = end.date() + dt.timedelta(days=1)
        return (d > F.lit(start)) & (d < F.lit(end))
