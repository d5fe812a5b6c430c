"""The three change guards: line inserts, line deletes and order updates.

Each guard judges a batch of proposed changes against one snapshot of the
stored tables and returns one decision row per change, with the looked-up
parent values, a ``reason`` and ``accepted``.

Rules, in order (the first TRUE one refuses the change):

* line insert: ``missing_product``, ``missing_order``, ``sale_ended``
  (the sale ended at or before the order date, in whole seconds).  Shipment
  and ``sale_start`` play no part.
* line delete: ``missing_product``, ``missing_order``, ``already_shipped``,
  ``still_on_sale`` (the sale ends at or after the clock).
* order update: ``missing_order``, ``already_shipped`` (the stored row has a
  ship date), ``protected_column`` (one of the twelve protected columns would
  change).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions import predicates as P
from ordergate.operators import lookups
from ordergate.operators import rules as R
from ordergate.schemas import ORDER_COLUMNS, PROTECTED_ORDER_COLUMNS

STORED = "stored_"


def enrich_line_changes(
    changes: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    *,
    broadcast_products: bool | None = None,
) -> DataFrame:
    """Attach the product's sale window and the stored order's dates.

    Adds ``product_found``, ``sale_start``, ``sale_end``, ``order_found``,
    ``ordered_at`` and ``shipped_at``.  The product catalog is broadcast
    after a size check (one product may hold a large share of all lines, so
    a shuffle on ``product_id`` would skew); stored orders are joined with a
    salted shuffle join on ``order_id``.
    """
    with_product = lookups.lookup(
        changes,
        products,
        on="product_id",
        dim_key="product_id",
        columns={"sale_start": "sale_start", "sale_end": "sale_end"},
        found="product_found",
        broadcast=broadcast_products,
        salt_by=["change_id"] if "change_id" in changes.columns else None,
    )
    return lookups.lookup(
        with_product,
        orders,
        on="order_id",
        dim_key="order_id",
        columns={"ordered_at": "ordered_at", "shipped_at": "shipped_at"},
        found="order_found",
        broadcast=False,
        salt_by=["change_id"] if "change_id" in changes.columns else None,
    )


def line_insert_rules() -> list[R.Rule]:
    return [
        R.Rule(R.MISSING_PRODUCT, ~F.col("product_found")),
        R.Rule(R.MISSING_ORDER, ~F.col("order_found")),
        R.Rule(R.SALE_ENDED, P.sale_ended(F.col("sale_end"), F.col("ordered_at"))),
    ]


def line_delete_rules(as_of: Column, nulls: str = "sql") -> list[R.Rule]:
    return [
        R.Rule(R.MISSING_PRODUCT, ~F.col("product_found")),
        R.Rule(R.MISSING_ORDER, ~F.col("order_found")),
        R.Rule(R.ALREADY_SHIPPED, P.already_shipped(F.col("shipped_at"))),
        R.Rule(R.STILL_ON_SALE, P.still_on_sale(F.col("sale_end"), as_of, nulls)),
    ]


def guard_line_inserts(
    requests: DataFrame, products: DataFrame, orders: DataFrame, *, broadcast_products: bool | None = None
) -> DataFrame:
    """Decide proposed line inserts against stored products and orders."""
    enriched = enrich_line_changes(requests, products, orders, broadcast_products=broadcast_products)
    return R.classify(enriched, line_insert_rules())


def guard_line_deletes(
    requests: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    as_of: Column,
    nulls: str = "sql",
    *,
    broadcast_products: bool | None = None,
) -> DataFrame:
    """Decide proposed line deletes at clock ``as_of`` (a column, so a stream
    can use each change's own event time)."""
    enriched = enrich_line_changes(requests, products, orders, broadcast_products=broadcast_products)
    return R.classify(enriched, line_delete_rules(as_of, nulls))


def pair_images(updates: DataFrame, orders: DataFrame, key: str = "target_id") -> DataFrame:
    """Pair each proposed row with the stored row it replaces.

    The stored columns come back as ``stored_<column>`` plus ``order_found``.
    """
    return lookups.lookup(
        updates,
        orders,
        on=key,
        dim_key="order_id",
        columns={f"{STORED}{c}": c for c in ORDER_COLUMNS},
        found="order_found",
        broadcast=False,
        salt_by=["change_id"] if "change_id" in updates.columns else None,
    )


def order_update_rules(nulls: str = "sql", columns: list[str] | None = None) -> list[R.Rule]:
    columns = columns or PROTECTED_ORDER_COLUMNS
    old = {c: F.col(f"{STORED}{c}") for c in columns}
    new = {c: F.col(c) for c in columns}
    return [
        R.Rule(R.MISSING_ORDER, ~F.col("order_found")),
        R.Rule(R.ALREADY_SHIPPED, P.already_shipped(F.col(f"{STORED}shipped_at"))),
        R.Rule(R.PROTECTED_COLUMN, P.protected_changed(old, new, columns, nulls)),
    ]


def changed_columns(columns: list[str] | None = None) -> Column:
    """How many protected columns a paired update changes, null-safely."""
    columns = columns or PROTECTED_ORDER_COLUMNS
    old = {c: F.col(f"{STORED}{c}") for c in columns}
    new = {c: F.col(c) for c in columns}
    return P.changed_column_count(old, new, columns)


def guard_order_updates(updates: DataFrame, orders: DataFrame, nulls: str = "sql") -> DataFrame:
    """Decide full-row order updates, each against the stored row alone."""
    paired = pair_images(updates, orders)
    decided = R.classify(paired, order_update_rules(nulls))
    return decided.withColumn("changed_columns", changed_columns())
