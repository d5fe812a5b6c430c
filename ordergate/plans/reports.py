"""Data-quality and audit reports over the stored tables and change feeds.

Counts per key are partial aggregations, reduced map-side before their
shuffle, so a hot key costs one partial row per task; the row-level checks
are single scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate import schemas
from ordergate.operators import audit as A
from ordergate.operators import changes as C
from ordergate.plans.common import tables
from ordergate.sources.store import keys_present


def new_order_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of proposed new orders that are null, repeated within the batch
    or already stored; ``rows`` counts raw rows with the key."""
    t = tables(spark, data_dir)
    return C.check_primary_key(t.order_inserts.select("order_id"), ["order_id"], t.shop_orders)


def line_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line ids of proposed inserts that repeat across distinct changes or
    collide with stored lines."""
    t = tables(spark, data_dir)
    inserts = C.distinct_changes(t.line_changes.where(F.col("op") == "insert"), ["change_id"]).select("line_id")
    counts = inserts.groupBy("line_id").agg(F.count(F.lit(1)).alias("changes"))
    repeated = counts.where(F.col("changes") >= 2).withColumn("problem", F.lit("repeated_key"))
    stored = keys_present(t.order_lines, counts.where(F.col("line_id").isNotNull()), ["line_id"])
    existing = counts.join(stored, on="line_id", how="left_semi").withColumn("problem", F.lit("existing_key"))
    return repeated.unionByName(existing).select("line_id", "problem", "changes")


def audit_order_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders holding two or more audit rows, which break a primary key on
    the order id alone; ``events`` counts distinct (event_type, change_id)."""
    audit = tables(spark, data_dir).order_audit
    # Distinct events per order via a two-step aggregation (no exact
    # count-distinct state per group).
    per_event = audit.groupBy("order_id", "event_type", "change_id").agg(F.count(F.lit(1)).alias("n"))
    per_order = per_event.groupBy("order_id").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("events")
    )
    return per_order.where(F.col("rows") >= 2)


def audit_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit events (event_type, change_id) written more than once."""
    audit = tables(spark, data_dir).order_audit
    return (
        audit.groupBy("event_type", "change_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= 2)
    )


def conform_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows breaking the audit table's declared types: a required value
    missing, a description over 500 characters, an unknown event type."""
    audit = tables(spark, data_dir).order_audit
    missing = F.lit(False)
    for c in schemas.AUDIT_REQUIRED:
        missing = missing | F.col(c).isNull()
    problems = F.array_compact(
        F.array(
            F.when(missing, F.lit("missing_value")),
            F.when(F.char_length("description") > schemas.AUDIT_DESCRIPTION_MAX, F.lit("too_long")),
            F.when(
                F.col("event_type").isNull() | ~F.col("event_type").isin(*A.EVENT_TYPES), F.lit("unknown_event_type")
            ),
        )
    )
    flagged = audit.select("event_type", "change_id", F.explode(problems).alias("problem"))
    return flagged.groupBy("problem", "event_type", "change_id").agg(F.count(F.lit(1)).alias("rows"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per referencing column, rows whose order or product id is null or
    points to nothing stored."""
    t = tables(spark, data_dir)
    order_keys = t.shop_orders.select(F.col("order_id").alias("__key")).dropDuplicates()
    product_keys = t.products.select(F.col("product_id").alias("__key")).dropDuplicates()
    refs = [
        ("order_lines", "order_id", t.order_lines, order_keys),
        ("line_changes", "order_id", t.line_changes, order_keys),
        ("order_changes", "target_id", t.order_changes, order_keys),
        ("order_patches", "order_id", t.order_patches, order_keys),
        ("order_audit", "order_id", t.order_audit, order_keys),
        ("order_lines", "product_id", t.order_lines, product_keys),
        ("line_changes", "product_id", t.line_changes, product_keys),
        ("order_audit", "product_id", t.order_audit, product_keys),
    ]
    parts = []
    for table, column, df, parents in refs:
        # Count per distinct reference value first, then resolve each value
        # once: the join sees one row per value, not one per referencing row.
        per_value = df.groupBy(F.col(column).alias("__key")).agg(F.count(F.lit(1)).alias("__n"))
        resolved = per_value.join(parents.withColumn("__found", F.lit(True)), on="__key", how="left")
        parts.append(
            resolved.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("__key").isNull(), F.col("__n"))), F.lit(0)).cast("long").alias("null_rows"),
                F.coalesce(
                    F.sum(F.when(F.col("__key").isNotNull() & F.col("__found").isNull(), F.col("__n"))), F.lit(0)
                ).cast("long").alias("orphan_rows"),
            ).select(F.lit(table).alias("source_table"), F.lit(column).alias("source_column"), "*")
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def redelivered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change ids delivered more than once, per feed."""
    t = tables(spark, data_dir)
    feeds = [
        ("line_changes", t.line_changes, "change_id"),
        ("order_changes", t.order_changes, "change_id"),
        ("order_patches", t.order_patches, "seq"),
    ]
    parts = [
        C.repeated_ids(df, key, "deliveries").select(
            F.lit(name).alias("feed"), F.col(key).alias("change_id"), "deliveries"
        )
        for name, df, key in feeds
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def audit_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily audit events by type: distinct events and raw rows."""
    audit = tables(spark, data_dir).order_audit
    per_event = audit.groupBy(
        F.col("logged_at").cast("date").alias("log_date"), "event_type", "change_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    # A retried event could in principle be logged on two days; count it on
    # each day it appears, as distinct (event_type, change_id) per day.
    return per_event.groupBy("log_date", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.sum("n").cast("long").alias("rows")
    )


def order_audit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: distinct audit events, first and last log time and how
    many events were refusals."""
    audit = tables(spark, data_dir).order_audit
    per_event = audit.groupBy("order_id", "event_type", "change_id").agg(
        F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at")
    )
    return per_event.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("first_at").alias("first_logged_at"),
        F.max("last_at").alias("last_logged_at"),
        F.sum(F.when(F.col("event_type").isin(*A.REFUSAL_EVENT_TYPES), 1).otherwise(0)).cast("long").alias(
            "refused_events"
        ),
    )


def order_lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders that break the lifecycle the change rules maintain: a
    missing order date, a ship date before the order date, a receipt before
    the shipment or without one, a confirmation code on an unshipped order.
    One row per order and problem."""
    o = tables(spark, data_dir).shop_orders
    problems = F.array_compact(
        F.array(
            F.when(F.col("ordered_at").isNull(), F.lit("missing_order_date")),
            F.when(F.col("shipped_at") < F.col("ordered_at"), F.lit("shipped_before_ordered")),
            F.when(F.col("received_at") < F.col("shipped_at"), F.lit("received_before_shipped")),
            F.when(F.col("received_at").isNotNull() & F.col("shipped_at").isNull(), F.lit("received_without_shipment")),
            F.when(F.col("confirmation_code").isNotNull() & F.col("shipped_at").isNull(), F.lit("code_without_shipment")),
        )
    )
    return o.select("order_id", F.explode(problems).alias("problem"))


def sale_window_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose sale window cannot be judged as written: a sale end
    before the sale start, or a missing sale start.  A missing sale end means
    the sale never ends and is not a violation."""
    p = tables(spark, data_dir).products
    problems = F.array_compact(
        F.array(
            F.when(F.col("sale_end") < F.col("sale_start"), F.lit("ends_before_start")),
            F.when(F.col("sale_start").isNull(), F.lit("missing_sale_start")),
        )
    )
    return p.select("product_id", F.explode(problems).alias("problem"))


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders whose protected money columns disagree: goods, freight
    and tax do not add up to the order total.  Orders missing any of the four
    amounts are not judged.  ``difference`` is the total minus the sum."""
    o = tables(spark, data_dir).shop_orders
    parts = F.col("goods_total") + F.col("freight_total") + F.col("tax")
    return o.where(parts != F.col("order_total")).select(
        "order_id",
        "goods_total",
        "freight_total",
        "tax",
        "order_total",
        (F.col("order_total") - parts).cast("decimal(18,2)").alias("difference"),
    )
