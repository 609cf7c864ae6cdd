"""Time expressions: strict ISO-8601 parsing, batch days, calendar parts.

All of them assume ``spark.sql.session.timeZone`` is UTC (see
``ridefold.session``), so text is read as UTC wall-clock time and dates and
hours are UTC calendar values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridefold.schemas import TRIP_FILE_PATTERN

# Date, a space or 'T', hours and minutes, optional seconds and fraction.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c: Column | str) -> Column:
    """ISO-8601 date-time text -> timestamp; other text, impossible calendar
    dates (2026-06-31) and NULL give NULL and never fail the job.

    The shape check rejects forms Spark's cast would otherwise accept (a bare
    year, a date without time, zone offsets), and ``try_cast`` turns impossible
    dates into NULL.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp"))


def batch_day(file_name: Column | str) -> Column:
    """Arrival day ``d`` of ``trips_day_<d>_<feed>.csv`` as int; NULL for other names."""
    return F.regexp_extract(_col(file_name), TRIP_FILE_PATTERN, 1).try_cast("int")


def trip_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp (NULL stays NULL)."""
    return F.to_date(_col(ts))


def hour_of_day(ts: Column | str) -> Column:
    """UTC hour 0-23 of a timestamp (NULL stays NULL)."""
    return F.hour(_col(ts))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(d)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)
