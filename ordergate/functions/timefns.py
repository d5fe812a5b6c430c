"""Timestamp helpers that stay zone-free on ``TIMESTAMP_NTZ`` columns.

Spark's ``date_trunc`` returns a zoned timestamp and ``date_add`` returns a
date, so both would either shift by the session zone or lose the time of day.
These helpers use interval arithmetic instead and keep every value an NTZ
timestamp, inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def clock(as_of: str | dt.datetime | None = None) -> Column:
    """The job's clock as an NTZ literal, fixed once for the whole job.

    ``None`` reads the wall clock once on the Spark driver; a function such as
    ``localtimestamp()`` would instead be re-evaluated on every action.
    """
    if as_of is None:
        as_of = dt.datetime.now().replace(microsecond=0)
    if isinstance(as_of, dt.datetime):
        as_of = as_of.isoformat(sep=" ")
    return F.lit(as_of).cast("timestamp_ntz")


def whole_seconds(ts: Column | str) -> Column:
    """Drop the fraction of a second, as storing a timestamp in a DATE does."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    fraction = F.extract(F.lit("SECOND"), ts) - F.second(ts)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)


def start_of_day(ts: Column | str) -> Column:
    """Midnight of the timestamp's own day (no zone conversion)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts.cast("date").cast("timestamp_ntz")


def elapsed(start: Column | str, end: Column | str) -> Column:
    """``end - start`` as a day-time interval; may be negative or hold part
    of a day."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return end - start


def add_interval(ts: Column | str, delta: Column) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts + delta


def add_days(ts: Column | str, days: int) -> Column:
    """Add whole days and keep the time of day."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts + F.make_dt_interval(F.lit(days))


def interval_seconds(delta: Column) -> Column:
    """A day-time interval as signed seconds with microsecond fractions."""
    return delta.cast("decimal(18,6)")


def interval_text(seconds: Column) -> Column:
    """Render signed seconds the way a DAY(5) TO SECOND interval prints.

    The sign, whole days as five digits, a space, then ``HH:MM:SS.ffffff`` of
    the remainder; 167 days prints as ``+00167 00:00:00.000000``.
    """
    magnitude = F.abs(seconds)
    days = F.floor(magnitude / 86400)
    rest = magnitude - days * 86400
    hours = F.floor(rest / 3600)
    minutes = F.floor((rest - hours * 3600) / 60)
    secs = rest - hours * 3600 - minutes * 60
    whole = F.floor(secs)
    micros = F.round((secs - whole) * 1000000).cast("long")
    sign = F.when(seconds < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.format_string(
        "%s%05d %02d:%02d:%02d.%06d",
        sign,
        days.cast("long"),
        hours.cast("long"),
        minutes.cast("long"),
        whole.cast("long"),
        micros,
    )
