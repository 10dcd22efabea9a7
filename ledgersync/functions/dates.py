"""Run parameters that bound the data by date."""

from __future__ import annotations

import datetime as dt
import logging
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

_DAY = re.compile(r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?\s*$")


def parse_start(start: str | dt.date | None) -> dt.datetime | None:
    """Midnight of the start day, or None for no bound.

    Text of the form ``yyyy-MM-dd`` optionally followed by a time is truncated
    to that day's midnight. Blank or unparsable text removes the bound, with a
    warning, because the scheduled jobs treat a bad parameter as "no bound".
    """
    if start is None:
        return None
    if isinstance(start, dt.datetime):
        return dt.datetime(start.year, start.month, start.day)
    if isinstance(start, dt.date):
        return dt.datetime(start.year, start.month, start.day)
    text = str(start)
    if not text.strip():
        return None
    m = _DAY.match(text)
    if m:
        try:
            return dt.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        except ValueError:
            pass
    log.warning("start date %r is not a date; no lower bound is applied", text)
    return None


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (no session time zone involved)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())


def date_literal(value: dt.date) -> Column:
    return F.lit(value.strftime("%Y-%m-%d")).cast(T.DateType())


def since(column: str, start, *, as_date: bool = False) -> Column:
    """Predicate keeping rows on or after the start day; always true without a bound."""
    bound = parse_start(start)
    if bound is None:
        return F.lit(True)
    if as_date:
        return F.col(column) >= date_literal(bound.date())
    return F.col(column) >= ntz_literal(bound)
