"""Moving a whole data set's dates to the present.

The shift ``delta`` is midnight of the clock day minus the newest order date;
it may hold fractions of a second and may be negative.  Orders move by
``delta``; product sale windows move by ``delta`` (cut to whole seconds) plus
a fixed number of days for the start and the end.

``delta`` is one global ``max`` (partially aggregated, one row per task
reaches the final step) read back as a scalar, so the shift itself is a pure
projection: no join and no shuffle over the tables being moved.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergate.functions.timefns import add_days, whole_seconds
from ordergate.operators.audit import REBASE_MESSAGE

ORDER_DATE_COLUMNS = ("ordered_at", "shipped_at", "received_at")
SALE_START_DAYS = 410
SALE_END_DAYS = 500


class NoOrderDates(ValueError):
    """Raised when no order has a date, so no shift can be computed."""


@dataclass(frozen=True)
class Shift:
    """The date shift of one rebase."""

    delta: dt.timedelta

    @property
    def seconds(self) -> Decimal:
        micros = (self.delta.days * 86400 + self.delta.seconds) * 1_000_000 + self.delta.microseconds
        return (Decimal(micros) / Decimal(1_000_000)).quantize(Decimal("0.000001"))

    def text(self) -> str:
        """The shift as interval text, e.g. ``+00167 00:00:00.000000``."""
        micros = abs((self.delta.days * 86400 + self.delta.seconds) * 1_000_000 + self.delta.microseconds)
        sign = "-" if self.delta < dt.timedelta(0) else "+"
        days, rest = divmod(micros, 86400 * 1_000_000)
        hours, rest = divmod(rest, 3600 * 1_000_000)
        minutes, rest = divmod(rest, 60 * 1_000_000)
        secs, frac = divmod(rest, 1_000_000)
        return f"{sign}{days:05d} {hours:02d}:{minutes:02d}:{secs:02d}.{frac:06d}"

    def message(self) -> str:
        return REBASE_MESSAGE.format(delta=self.text())


def _as_datetime(as_of: str | dt.datetime) -> dt.datetime:
    return as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))


def compute_shift(orders: DataFrame, as_of: str | dt.datetime) -> Shift:
    """Midnight of ``as_of`` minus the greatest non-null ``ordered_at``.

    Raises :class:`NoOrderDates` when there is none, before anything is
    written.
    """
    newest = orders.agg(F.max("ordered_at").alias("newest")).first()["newest"]
    if newest is None:
        raise NoOrderDates("no order has an ordered_at; the date shift is undefined")
    midnight = _as_datetime(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    return Shift(midnight - newest)


def rebase_order_dates(orders: DataFrame, shift: Shift) -> DataFrame:
    """Shift the three order dates by ``delta``; NULLs stay NULL."""
    delta = F.lit(shift.delta)
    return orders.withColumns({c: F.col(c) + delta for c in ORDER_DATE_COLUMNS if c in orders.columns})


def rebase_sale_windows(
    products: DataFrame, shift: Shift, start_days: int = SALE_START_DAYS, end_days: int = SALE_END_DAYS
) -> DataFrame:
    """Shift sale windows by ``delta`` cut to whole seconds, plus the offsets.

    Offsets are added on every run, so running twice moves windows twice.
    """
    delta = F.lit(shift.delta)
    return products.withColumns(
        {
            "sale_start": add_days(whole_seconds(F.col("sale_start") + delta), start_days),
            "sale_end": add_days(whole_seconds(F.col("sale_end") + delta), end_days),
        }
    )


def rebase_report(spark, shift: Shift) -> DataFrame:
    """One row: the shift in seconds and the console message."""
    return spark.createDataFrame(
        [(shift.seconds, shift.message())], "delta_seconds decimal(18,6), message string"
    )
