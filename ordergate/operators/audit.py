"""The audit trail: one row per logged outcome of a change.

An audit row holds the change's id and event type (together the key), the
order and product ids, the order's stored date, the log time and a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate import schemas
from ordergate.functions.text import render_template

LINE_CREATED = "line_created"
LINE_INSERT_ACCEPTED = "line_insert_accepted"
LINE_INSERT_REJECTED = "line_insert_rejected"
LINE_DELETE_ACCEPTED = "line_delete_accepted"
LINE_DELETE_REJECTED = "line_delete_rejected"
ORDER_UPDATE_ACCEPTED = "order_update_accepted"
ORDER_UPDATE_SHIPPED = "order_update_shipped"
ORDER_UPDATE_PROTECTED = "order_update_protected"

EVENT_TYPES = (
    LINE_CREATED,
    LINE_INSERT_ACCEPTED,
    LINE_INSERT_REJECTED,
    LINE_DELETE_ACCEPTED,
    LINE_DELETE_REJECTED,
    ORDER_UPDATE_ACCEPTED,
    ORDER_UPDATE_SHIPPED,
    ORDER_UPDATE_PROTECTED,
)

# Event types that record a refused change.
REFUSAL_EVENT_TYPES = (
    LINE_INSERT_REJECTED,
    LINE_DELETE_REJECTED,
    ORDER_UPDATE_SHIPPED,
    ORDER_UPDATE_PROTECTED,
)

# Audit message templates (Portuguese, as the shop's audit trail is written);
# {o} is the order id and {p} the product id.
MESSAGES = {
    LINE_CREATED: "Pedido {o} criado com o produto {p}",
    LINE_INSERT_ACCEPTED: "Produto {p} inserido no pedido {o}",
    LINE_INSERT_REJECTED: "Produto {p} não inserido no pedido {o}",
    LINE_DELETE_ACCEPTED: "Produto {p} removido do pedido {o}",
    LINE_DELETE_REJECTED: "Produto {p} não pode ser removido do pedido {o}",
    ORDER_UPDATE_ACCEPTED: "Pedido {o} atualizado com sucesso!",
    ORDER_UPDATE_SHIPPED: "Pedido {o} não pode ser atualizado porque já tem data de envio",
    ORDER_UPDATE_PROTECTED: "Pedido {o} não pode ser atualizado nesses campos",
}

# Console message of a date rebase; {delta} is the shift as interval text.
REBASE_MESSAGE = "Avançou {delta} dias."


def describe(event_type: Column, order_id: Column, product_id: Column, messages: dict[str, str] | None = None) -> Column:
    """The message of an audit row, chosen by its event type."""
    messages = messages or MESSAGES
    values = {"o": order_id, "p": product_id}
    expr = None
    for etype, template in messages.items():
        text = render_template(template, values)
        expr = F.when(event_type == F.lit(etype), text) if expr is None else expr.when(event_type == F.lit(etype), text)
    return expr.otherwise(F.lit(None).cast("string"))


def to_audit(
    df: DataFrame,
    event_type: Column,
    logged_at: Column,
    *,
    change_id: Column | None = None,
    order_id: Column | None = None,
    product_id: Column | None = None,
    ordered_at: Column | None = None,
    messages: dict[str, str] | None = None,
) -> DataFrame:
    """Project one audit row per input row."""
    change_id = F.col("change_id") if change_id is None else change_id
    order_id = F.col("order_id") if order_id is None else order_id
    product_id = F.col("product_id") if product_id is None else product_id
    ordered_at = F.col("ordered_at") if ordered_at is None else ordered_at
    return df.select(
        change_id.cast("long").alias("change_id"),
        event_type.alias("event_type"),
        order_id.cast("long").alias("order_id"),
        product_id.cast("long").alias("product_id"),
        ordered_at.cast("timestamp_ntz").alias("ordered_at"),
        logged_at.cast("timestamp_ntz").alias("logged_at"),
        describe(event_type, order_id, product_id, messages).alias("description"),
    )


def empty_audit(spark) -> DataFrame:
    return spark.createDataFrame([], schemas.ORDER_AUDIT)
