"""Refusal conditions of the change guards, as Spark column expressions.

Every guard is written as a *reject* condition.  A ``when`` branch is taken
only on TRUE, so an unknown (NULL) comparison falls through to acceptance,
which is the SQL three-valued behaviour the original triggers have.  The
``strict`` variants close those NULL gaps.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordergate.functions.timefns import whole_seconds

NULL_MODES = ("sql", "strict")


def _check_mode(nulls: str) -> None:
    if nulls not in NULL_MODES:
        raise ValueError(f"nulls must be one of {NULL_MODES}, got {nulls!r}")


def sale_ended(sale_end: Column, ordered_at: Column) -> Column:
    """Inclusive expiry: the sale ended at or before the order date.

    Both sides are cut to whole seconds first.  NULL on either side is unknown.
    """
    return whole_seconds(sale_end) <= whole_seconds(ordered_at)


def still_on_sale(sale_end: Column, as_of: Column, nulls: str = "sql") -> Column:
    """A line may be removed only once its product is off sale.

    Refuses when ``sale_end`` (whole seconds) is at or after the clock; with
    ``nulls="strict"`` a product without a sale end also counts as on sale.
    """
    _check_mode(nulls)
    on_sale = ~(whole_seconds(sale_end) < as_of)
    if nulls == "strict":
        on_sale = F.coalesce(on_sale, F.lit(True))
    return on_sale


def not_removable(shipped_at: Column, sale_end: Column, as_of: Column, nulls: str = "sql") -> Column:
    """A line may not be removed: its order shipped, or its product is still
    on sale at the clock (the delete guard's two refusals in one test)."""
    return already_shipped(shipped_at) | still_on_sale(sale_end, as_of, nulls)


def already_shipped(shipped_at: Column) -> Column:
    """An order is locked once it has a ship date."""
    return shipped_at.isNotNull()


def column_changed(old: Column, new: Column, nulls: str = "sql") -> Column:
    """A protected value changes.

    ``sql``: both values present and different (to or from NULL is unknown,
    so it passes).  ``strict``: any null-safe difference.
    """
    _check_mode(nulls)
    if nulls == "strict":
        return ~old.eqNullSafe(new)
    return old != new


def differs_null_safe(old: Column, new: Column) -> Column:
    return ~old.eqNullSafe(new)


def protected_changed(
    old: dict[str, Column], new: dict[str, Column], columns: list[str], nulls: str = "sql"
) -> Column:
    """True when some listed column changes (see :func:`column_changed`).

    In ``sql`` mode the disjunction is TRUE as soon as one column has two
    different non-null values, else NULL or FALSE, which both pass.
    """
    return reduce(or_, [column_changed(old[c], new[c], nulls) for c in columns])


def changed_column_count(old: dict[str, Column], new: dict[str, Column], columns: list[str]) -> Column:
    """How many listed columns differ null-safely."""
    flags = [differs_null_safe(old[c], new[c]).cast("int") for c in columns]
    return reduce(lambda a, b: a + b, flags).cast("int")
