"""Decision queries: how the change guards judge one batch of proposed changes
against the stored tables, plus the lookups and checks around them.

Every function takes ``(spark, data_dir)`` and returns a DataFrame; the
clock defaults to :data:`ordergate.plans.common.DEFAULT_CLOCK`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.functions import predicates as P
from ordergate.functions.timefns import clock, whole_seconds
from ordergate.operators import guards
from ordergate.operators import rules as R
from ordergate.operators.changes import distinct_changes
from ordergate.plans.common import clock_value, line_feed, order_change_feed, tables
from ordergate.schemas import PROTECTED_ORDER_COLUMNS

LINE_DECISION_COLUMNS = [
    "change_id",
    "line_id",
    "order_id",
    "product_id",
    "ordered_at",
    "shipped_at",
    "sale_end",
    "reason",
    "accepted",
]

ORDER_DECISION_COLUMNS = [
    "change_id",
    "target_id",
    "order_id",
    "stored_shipped_at",
    "changed_columns",
    "reason",
    "accepted",
]


def line_insert_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every proposed line insert with its decision (all lookup columns)."""
    t = tables(spark, data_dir)
    return guards.guard_line_inserts(line_feed(t, "insert"), t.products, t.shop_orders)


def line_delete_decisions(spark: SparkSession, data_dir: str, nulls: str = "sql", as_of=None) -> DataFrame:
    t = tables(spark, data_dir)
    return guards.guard_line_deletes(line_feed(t, "delete"), t.products, t.shop_orders, clock(clock_value(as_of)), nulls)


def order_update_decisions(spark: SparkSession, data_dir: str, nulls: str = "sql") -> DataFrame:
    t = tables(spark, data_dir)
    return guards.guard_order_updates(order_change_feed(t), t.shop_orders, nulls)


def guard_line_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide each proposed line insert: refused when the product's sale
    ended at or before the order date."""
    return line_insert_decisions(spark, data_dir).select(*LINE_DECISION_COLUMNS)


def guard_line_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide each proposed line delete: allowed only while the order is
    unshipped and the product is off sale (a missing sale end passes)."""
    return line_delete_decisions(spark, data_dir).select(*LINE_DECISION_COLUMNS)


def guard_line_deletes_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line delete decisions where a missing sale end counts as on sale."""
    return line_delete_decisions(spark, data_dir, "strict").select(*LINE_DECISION_COLUMNS)


def guard_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide each full-row order update against the stored row: refused for
    shipped orders and for changes to protected columns (NULLs pass)."""
    return order_update_decisions(spark, data_dir).select(*ORDER_DECISION_COLUMNS)


def guard_order_updates_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order update decisions where a change to or from NULL is a change."""
    return order_update_decisions(spark, data_dir, "strict").select(*ORDER_DECISION_COLUMNS)


def decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions of the three guards counted by guard and reason."""
    parts = [
        line_insert_decisions(spark, data_dir).select(F.lit("line_insert").alias("guard"), "reason"),
        line_delete_decisions(spark, data_dir).select(F.lit("line_delete").alias("guard"), "reason"),
        order_update_decisions(spark, data_dir).select(F.lit("order_update").alias("guard"), "reason"),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.groupBy("guard", "reason").agg(F.count(F.lit(1)).alias("changes"))


def enriched_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line change with its product's sale window and its
    stored order's dates, and whether each parent was found."""
    t = tables(spark, data_dir)
    feed = distinct_changes(t.line_changes, ["change_id"])
    enriched = guards.enrich_line_changes(feed, t.products, t.shop_orders)
    return enriched.select(
        "change_id",
        "op",
        "line_id",
        "order_id",
        "product_id",
        "product_found",
        "order_found",
        "sale_start",
        "sale_end",
        "ordered_at",
        "shipped_at",
    )


def order_update_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per proposed update of a stored order, each protected column it would
    change and how: ``changed``, ``set_null`` or ``from_null``."""
    t = tables(spark, data_dir)
    paired = guards.pair_images(order_change_feed(t), t.shop_orders).where(F.col("order_found"))
    entries = []
    for c in PROTECTED_ORDER_COLUMNS:
        old, new = F.col(f"{guards.STORED}{c}"), F.col(c)
        kind = (
            F.when(P.differs_null_safe(old, new) & old.isNotNull() & new.isNotNull(), F.lit("changed"))
            .when(old.isNotNull() & new.isNull(), F.lit("set_null"))
            .when(old.isNull() & new.isNotNull(), F.lit("from_null"))
        )
        entries.append(F.struct(F.lit(c).alias("column_name"), kind.alias("kind")))
    exploded = paired.select("change_id", "target_id", F.explode(F.array(*entries)).alias("d"))
    return exploded.where(F.col("d.kind").isNotNull()).select(
        "change_id", "target_id", F.col("d.column_name").alias("column_name"), F.col("d.kind").alias("kind")
    )


def rejection_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, proposed line inserts and how many were refused because
    its sale had ended (changes with a missing parent left out)."""
    decided = line_insert_decisions(spark, data_dir).where(~F.col("reason").isin(*R.MISSING_REASONS))
    return decided.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(F.col("reason") == R.SALE_ENDED, 1).otherwise(0)).cast("long").alias("refused"),
    ).withColumn("refused_share", F.col("refused").cast("double") / F.col("requests").cast("double"))


def expired_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lines whose product's sale had ended by the order date."""
    t = tables(spark, data_dir)
    lines = t.order_lines.select("line_id", "order_id", "product_id").withColumn("change_id", F.col("line_id"))
    enriched = guards.enrich_line_changes(lines, t.products, t.shop_orders)
    return enriched.where(
        F.col("product_found") & F.col("order_found") & P.sale_ended(F.col("sale_end"), F.col("ordered_at"))
    ).select("line_id", "order_id", "product_id", "ordered_at", "sale_end")


def removable_lines(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Stored lines a delete at the clock time would be allowed to remove."""
    t = tables(spark, data_dir)
    lines = t.order_lines.select("line_id", "order_id", "product_id").withColumn("change_id", F.col("line_id"))
    enriched = guards.enrich_line_changes(lines, t.products, t.shop_orders)
    now = clock(clock_value(as_of))
    removable = (
        F.col("product_found")
        & F.col("order_found")
        & F.col("shipped_at").isNull()
        & (F.col("sale_end").isNull() | (whole_seconds(F.col("sale_end")) < now))
    )
    return enriched.where(removable).select("line_id", "order_id", "product_id", "sale_end")
