"""Replays: many changes per order applied in sequence, each judged against
the order as earlier accepted changes left it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.operators import replay as RP
from ordergate.plans.common import order_change_feed, patch_feed, tables

PATCH_DECISION_COLUMNS = ["seq", "order_id", "set_col", "reason", "accepted"]


def patch_decisions(spark: SparkSession, data_dir: str, nulls: str = "sql") -> DataFrame:
    t = tables(spark, data_dir)
    return RP.replay_order_patches(patch_feed(t), t.shop_orders, nulls)


def replay_order_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-field patches replayed per order in seq order."""
    return patch_decisions(spark, data_dir).select(*PATCH_DECISION_COLUMNS)


def replay_order_patches_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch replay where setting a protected field to or from NULL is a
    change (so no patch can ship an order)."""
    return patch_decisions(spark, data_dir, "strict").select(*PATCH_DECISION_COLUMNS)


def orders_after_patch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders after every accepted patch, last patch per field wins."""
    t = tables(spark, data_dir)
    decisions = RP.replay_order_patches(patch_feed(t), t.shop_orders)
    return RP.apply_patches(t.shop_orders, decisions)


def replay_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-row updates replayed per order in change_id order."""
    t = tables(spark, data_dir)
    return RP.replay_order_changes(order_change_feed(t), t.shop_orders).select(
        "change_id", "target_id", "reason", "accepted"
    )


def late_order_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patches that arrived after a later patch of the same order."""
    t = tables(spark, data_dir)
    late = RP.late_changes(patch_feed(t), "order_id", "seq")
    return late.select("seq", "order_id", "arrived_at", F.col("overtaken_by").cast("long").alias("overtaken_by"))
