"""Date parameters and the calendar predicates the jobs share.

Range filters compare the raw timestamp column with literal bounds
(`ts >= start and ts < end + 1 day`) instead of wrapping the column in
`to_date`, so the predicate reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_RUN_DATE = dt.date(2024, 6, 15)
DEFAULT_RANGE = (dt.date(2024, 1, 1), dt.date(2024, 6, 30))
DEFAULT_MONTHS = ("2024-01", "2024-02", "2024-03", "2024-04", "2024-05", "2024-06")
DEFAULT_MONTH_RANGE = ("2024-01", "2024-06")


def as_date(value) -> dt.date:
    """A date from a `date`, `datetime` or ISO `yyyy-mm-dd` string; raises on anything else."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        return dt.date.fromisoformat(value.strip())
    raise ValueError(f"not a date: {value!r}")


def as_timestamp(value) -> dt.datetime:
    """A naive timestamp; a bare date means its midnight."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, str) and len(value.strip()) > 10:
        return dt.datetime.fromisoformat(value.strip())
    d = as_date(value)
    return dt.datetime(d.year, d.month, d.day)


def ts_lit(value) -> Column:
    """A `timestamp_ntz` literal, matching the tables' wall-clock timestamps."""
    return F.lit(as_timestamp(value)).cast("timestamp_ntz")


def on_days(col: str | Column, start, end) -> Column:
    """The timestamp falls on a calendar day from `start` to `end`, both inclusive."""
    c = F.col(col) if isinstance(col, str) else col
    lo = as_timestamp(as_date(start))
    hi = as_timestamp(as_date(end) + dt.timedelta(days=1))
    return (c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(hi).cast("timestamp_ntz"))


def month_of(col: str | Column) -> Column:
    """`yyyy-MM` of a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")


def _month_start(month: str) -> dt.datetime:
    y, m = month.strip().split("-")
    return dt.datetime(int(y), int(m), 1)


def _next_month(start: dt.datetime) -> dt.datetime:
    return dt.datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)


def in_months(col: str | Column, months) -> Column:
    """The timestamp's `yyyy-MM` is one of `months`.

    Written as an OR of half-open timestamp ranges so the test is pushed to
    the scan; equal to `date_format(col, 'yyyy-MM') IN months`.
    """
    c = F.col(col) if isinstance(col, str) else col
    months = list(months)
    if not months:
        return F.lit(False)
    cond = None
    for m in sorted(set(months)):
        lo = _month_start(m)
        part = (c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(_next_month(lo)).cast("timestamp_ntz"))
        cond = part if cond is None else (cond | part)
    return cond


def months_between_inclusive(col: str | Column, first: str, last: str) -> Column:
    """The timestamp's `yyyy-MM` lies in [first, last] in string order."""
    c = F.col(col) if isinstance(col, str) else col
    lo = _month_start(first)
    hi = _next_month(_month_start(last))
    return (c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(hi).cast("timestamp_ntz"))


def in_year(col: str | Column, year: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    lo = dt.datetime(int(year), 1, 1)
    hi = dt.datetime(int(year) + 1, 1, 1)
    return (c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(hi).cast("timestamp_ntz"))


def yyyymmdd(d) -> str:
    return as_date(d).strftime("%Y%m%d")


def mmddyyyy(d) -> str:
    return as_date(d).strftime("%m%d%Y")


def us_date(d) -> str:
    """`MM/DD/YYYY`, the lending feed's date style."""
    return as_date(d).strftime("%m/%d/%Y")


def hour_start(col: str | Column) -> Column:
    """The wall-clock hour a timestamp falls in, as `timestamp_ntz` (no time-zone conversion)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def minute_start(col: str | Column) -> Column:
    """The wall-clock minute a timestamp falls in, as `timestamp_ntz` (no time-zone conversion)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.lit(0))
