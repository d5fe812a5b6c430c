"""Fixed schemas of the shop tables and change feeds.

Every table is read with an explicit schema: timestamps are ``TIMESTAMP_NTZ``
(wall-clock times with no zone), money is ``decimal(18,2)`` and ids are
``bigint``.  Reading with a fixed schema keeps results independent of the
session's inference settings and lets Parquet prune unread columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
ID = T.LongType()
TEXT = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The order row, in its stored column order.  The first twelve columns are the
# ones an update may not change; ``priority`` is free.
ORDER_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_id", ID),
    ("ordered_at", TS),
    ("shipped_at", TS),
    ("received_at", TS),
    ("customer_id", ID),
    ("customer_account", TEXT),
    ("confirmation_code", TEXT),
    ("tax", MONEY),
    ("item_count", ID),
    ("goods_total", MONEY),
    ("freight_total", MONEY),
    ("order_total", MONEY),
    ("priority", TEXT),
]

ORDER_COLUMNS = [name for name, _ in ORDER_FIELDS]

# Columns an order update must leave alone (all order columns but priority).
PROTECTED_ORDER_COLUMNS = [
    "order_id",
    "ordered_at",
    "shipped_at",
    "received_at",
    "customer_id",
    "customer_account",
    "confirmation_code",
    "tax",
    "item_count",
    "goods_total",
    "freight_total",
    "order_total",
]

SHOP_ORDERS = _schema(*ORDER_FIELDS)

PRODUCTS = _schema(
    ("product_id", ID),
    ("product_name", TEXT),
    ("sale_start", TS),
    ("sale_end", TS),
)

ORDER_LINES = _schema(
    ("line_id", ID),
    ("order_id", ID),
    ("product_id", ID),
    ("quantity", ID),
)

ORDER_INSERTS = _schema(
    ("order_id", ID),
    ("event_at", TS),
    ("arrived_at", TS),
    *ORDER_FIELDS[1:],
)

LINE_CHANGES = _schema(
    ("change_id", ID),
    ("op", TEXT),
    ("event_at", TS),
    ("arrived_at", TS),
    ("line_id", ID),
    ("order_id", ID),
    ("product_id", ID),
    ("quantity", ID),
)

ORDER_CHANGES = _schema(
    ("change_id", ID),
    ("event_at", TS),
    ("arrived_at", TS),
    ("target_id", ID),
    *ORDER_FIELDS,
)

# Fields a single-field patch may set, each with its typed value column.
PATCH_FIELDS: list[tuple[str, T.DataType]] = [
    ("shipped_at", TS),
    ("received_at", TS),
    ("confirmation_code", TEXT),
    ("tax", MONEY),
    ("priority", TEXT),
    ("customer_account", TEXT),
]

ORDER_PATCHES = _schema(
    ("seq", ID),
    ("event_at", TS),
    ("arrived_at", TS),
    ("order_id", ID),
    ("set_col", TEXT),
    *PATCH_FIELDS,
)

AUDIT_FIELDS: list[tuple[str, T.DataType]] = [
    ("change_id", ID),
    ("event_type", TEXT),
    ("order_id", ID),
    ("product_id", ID),
    ("ordered_at", TS),
    ("logged_at", TS),
    ("description", TEXT),
]

AUDIT_COLUMNS = [name for name, _ in AUDIT_FIELDS]

ORDER_AUDIT = _schema(*AUDIT_FIELDS)

# Declared limits of the audit table: the key and log time are required and a
# description holds at most 500 characters.
AUDIT_REQUIRED = ["change_id", "event_type", "order_id", "logged_at"]
AUDIT_DESCRIPTION_MAX = 500

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "order_inserts": ORDER_INSERTS,
    "line_changes": LINE_CHANGES,
    "order_changes": ORDER_CHANGES,
    "order_patches": ORDER_PATCHES,
    "order_audit": ORDER_AUDIT,
}
