"""Timestamp and date parsers, and calendar keys.

The extracts mix ``yyyy-MM-dd``, ``yyyy/MM/dd`` and ``yyyy-dd-MM`` orders.
Slashes become dashes, then each format is tried in turn with
``try_to_timestamp``; impossible dates such as 2024-02-31 fail every format.
The session must run in UTC (see ``stockmart.session.use_utc``); results are
``timestamp_ntz`` or ``date``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts, tried in this order.
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-dd-MM HH:mm:ss")
DATE_FORMATS = ("dd-MM-yyyy", "yyyy-MM-dd")

# Default span of the calendar dimension, both ends included.
CALENDAR_START = "2023-01-01"
CALENDAR_END = "2030-12-31"


def _normalised(c: Column) -> Column:
    # Null tokens fit no layout, so they need not be looked for.
    return F.translate(F.trim(c), "/", "-")


def parse_timestamp(c: Column, formats: tuple[str, ...] = TIMESTAMP_FORMATS) -> Column:
    """Text to ``timestamp_ntz`` by the first format that parses; else NULL."""
    text = _normalised(c)
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in formats]).cast("timestamp_ntz")


def parse_date(c: Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Text to ``date`` by the first format that parses; else NULL."""
    text = _normalised(c)
    return F.to_date(F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in formats]))


def date_key(day: Column, start: str | date = CALENDAR_START, end: str | date = CALENDAR_END) -> Column:
    """The calendar key ``yyyyMMdd`` of a day (or timestamp) inside the calendar;
    NULL outside it. Equivalent to a left join on the date dimension, without
    the join."""
    d = F.to_date(day)
    inside = (d >= F.lit(str(start)).cast("date")) & (d <= F.lit(str(end)).cast("date"))
    return F.when(inside, (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int"))


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp or date, as a ``date``."""
    return F.trunc(F.to_date(ts), "month")
