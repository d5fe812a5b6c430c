"""Change jobs: guard a batch of proposed changes, apply the accepted ones and
log every outcome.

Each ``*_changes`` function is the lazy core (DataFrames in, DataFrames out).
The job functions named after the query run the core over a folder of shop
tables, write the next table snapshots and the audit rows with
:mod:`ordergate.sources.store` (so a rerun after a stop adds nothing), and
return the batch's audit rows read back from what was written.

``on_reject`` chooses what a refusal does: ``"block"`` (the change is not
applied) or ``"log_only"`` (it is logged as refused and applied anyway, which
is how the original triggers behave).  Changes whose product or order does
not exist are quarantined: neither applied nor logged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate import schemas
from ordergate.functions.timefns import clock
from ordergate.operators import audit as A
from ordergate.operators import changes as C
from ordergate.operators import guards
from ordergate.operators.lookups import lookup
from ordergate.operators import rules as R
from ordergate.plans.common import (
    AUDIT_KEY,
    clock_value,
    line_feed,
    order_change_feed,
    output_folder,
    tables,
)
from ordergate.sources import store
from ordergate.sources.tables import ShopTables

LINE_COLUMNS = schemas.ORDER_LINES.fieldNames()


@dataclass
class JobResult:
    """Decisions of a batch, the next snapshot of the changed table and the
    audit rows the batch logs."""

    decisions: DataFrame
    table: DataFrame
    audit: DataFrame
    quarantined: DataFrame | None = None
    # For inserts, the rows added to the table: a job writes only these and
    # the table after it is the stored folder plus the appended folder.
    appended: DataFrame | None = None


# --- new orders ----------------------------------------------------------


def stamped_columns(as_of: Column) -> dict[str, Column]:
    """What a proposed order is stamped with: the clock (a column, so a stream can
    use each order's own event time) becomes the order date; ship date, receipt
    date and confirmation code are cleared whatever the client sent."""
    return {"ordered_at": as_of, "shipped_at": F.lit(None), "received_at": F.lit(None), "confirmation_code": F.lit(None)}


def stamp(new_orders: DataFrame, as_of: Column) -> DataFrame:
    """Stamp proposed orders; every other column passes through with its type."""
    return C.set_columns(new_orders, stamped_columns(as_of))


def stamp_new_orders(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Proposed new orders, stamped at the clock (no validation)."""
    t = tables(spark, data_dir)
    cols = schemas.ORDER_COLUMNS + ["event_at", "arrived_at"]
    return stamp(t.order_inserts, clock(clock_value(as_of))).select(*cols)


def new_order_changes(t: ShopTables, as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accepted orders, refused rows with cause, next orders snapshot).

    Identical redelivered rows count once; a key that is null, repeated in
    the batch or already stored is refused.
    """
    proposed = stamp(t.order_inserts.dropDuplicates(), clock(clock_value(as_of)))
    accepted, refused = C.split_new_keys(proposed, "order_id", t.shop_orders)
    accepted = accepted.select(*schemas.ORDER_COLUMNS)
    return accepted, refused, C.apply_inserts(t.shop_orders, accepted)


def ingest_new_orders(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Stamp proposed orders, quarantine bad keys with their cause and append
    the rest to the stored orders; returns the accepted orders."""
    t = tables(spark, data_dir)
    out = output_folder(spark, "ingest_new_orders", out_dir, data_dir=data_dir, as_of=as_of)
    accepted, refused, orders = new_order_changes(t, as_of)
    accepted = store.write_table(accepted, f"{out}/shop_orders_appended", schemas.SHOP_ORDERS)
    store.write_once(refused, f"{out}/refused_orders")
    return accepted


# --- line inserts ----------------------------------------------------------


def line_insert_audit(decisions: DataFrame, logged_at, on_reject: str = "block") -> DataFrame:
    """Audit rows of decided line inserts.

    ``ok`` gives ``line_insert_accepted`` and ``line_created``; ``sale_ended``
    gives ``line_insert_rejected``, plus ``line_created`` when the line is
    stored anyway (``log_only``).  Quarantined changes give none.
    """
    logged = decisions.where(~F.col("reason").isin(*R.MISSING_REASONS))
    outcome = F.when(F.col("accepted"), F.lit(A.LINE_INSERT_ACCEPTED)).otherwise(F.lit(A.LINE_INSERT_REJECTED))
    created = F.lit(A.LINE_CREATED)
    if on_reject == "block":
        events = F.when(F.col("accepted"), F.array(outcome, created)).otherwise(F.array(outcome))
    else:
        events = F.array(outcome, created)
    exploded = logged.withColumn("__event", F.explode(events))
    return A.to_audit(exploded, F.col("__event"), logged_at)


def line_insert_decisions(t: ShopTables, on_missing: str = "quarantine") -> DataFrame:
    return R.fail_on_missing(guards.guard_line_inserts(line_feed(t, "insert"), t.products, t.shop_orders), on_missing)


def line_insert_outputs(t: ShopTables, decisions: DataFrame, as_of=None, on_reject: str = "block") -> JobResult:
    """The lines snapshot and audit rows that decided line inserts give."""
    applied, _, quarantined = R.split_decisions(decisions, on_reject)
    appended = applied.select(*LINE_COLUMNS)
    lines = C.apply_inserts(t.order_lines, appended)
    audit = line_insert_audit(decisions, clock(clock_value(as_of)), on_reject)
    return JobResult(decisions, lines, audit, quarantined, appended)


def line_insert_changes(
    t: ShopTables, as_of=None, on_reject: str = "block", on_missing: str = "quarantine"
) -> JobResult:
    return line_insert_outputs(t, line_insert_decisions(t, on_missing), as_of, on_reject)


def log_created_lines(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One ``line_created`` row per proposed line insert (no guard), with the
    stored order's date when the order exists."""
    t = tables(spark, data_dir)
    feed = lookup(
        line_feed(t, "insert"),
        t.shop_orders,
        on="order_id",
        dim_key="order_id",
        columns={"ordered_at": "ordered_at"},
        broadcast=False,
        salt_by=["change_id"],
    )
    return A.to_audit(feed, F.lit(A.LINE_CREATED), clock(clock_value(as_of)))


def materialize(decisions: DataFrame, target: str) -> DataFrame:
    """Write decisions once and read them back, so the snapshot and the audit
    rows derived from them do not recompute the lookups."""
    return store.write_table(decisions, target, decisions.schema)


def _finish(spark, out: str, result: JobResult, table_name: str, table_schema, existing_audit: DataFrame) -> DataFrame:
    """Write the table change and the audit rows; return the batch's rows.

    An insert batch writes only its appended rows (the stored table is not
    copied); other batches write the next snapshot of the table.
    """
    if result.appended is not None:
        store.write_once(result.appended, f"{out}/{table_name}_appended")
    else:
        store.write_once(result.table, f"{out}/{table_name}")
    if result.quarantined is not None:
        # Changes whose product or order is missing: set aside, with reason.
        store.write_once(result.quarantined, f"{out}/quarantined")
    batch = store.write_table(result.audit, f"{out}/audit_batch", schemas.ORDER_AUDIT)
    store.write_once(store.append_new_keys(batch, existing_audit, AUDIT_KEY), f"{out}/order_audit_appended")
    return batch


def insert_order_lines(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    out_dir: str | None = None,
    on_reject: str = "block",
    on_missing: str = "quarantine",
) -> DataFrame:
    """Guard, apply and log a batch of proposed line inserts."""
    t = tables(spark, data_dir)
    out = output_folder(spark, "insert_order_lines", out_dir, data_dir=data_dir, as_of=as_of, on_reject=on_reject)
    decisions = materialize(line_insert_decisions(t, on_missing), f"{out}/decisions")
    result = line_insert_outputs(t, decisions, as_of, on_reject)
    return _finish(spark, out, result, "order_lines", schemas.ORDER_LINES, t.order_audit)


def insert_order_lines_log_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line inserts where refused lines are logged as refused but stored."""
    return insert_order_lines(spark, data_dir, on_reject="log_only")


def lines_after_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lines plus the accepted proposed inserts."""
    return line_insert_changes(tables(spark, data_dir)).table


# --- line deletes ----------------------------------------------------------


def line_delete_audit(decisions: DataFrame, logged_at) -> DataFrame:
    logged = decisions.where(~F.col("reason").isin(*R.MISSING_REASONS))
    event = F.when(F.col("accepted"), F.lit(A.LINE_DELETE_ACCEPTED)).otherwise(F.lit(A.LINE_DELETE_REJECTED))
    return A.to_audit(logged, event, logged_at)


def line_delete_decisions(t: ShopTables, as_of=None, nulls: str = "sql", on_missing: str = "quarantine") -> DataFrame:
    now = clock(clock_value(as_of))
    return R.fail_on_missing(
        guards.guard_line_deletes(line_feed(t, "delete"), t.products, t.shop_orders, now, nulls), on_missing
    )


def line_delete_outputs(t: ShopTables, decisions: DataFrame, as_of=None, on_reject: str = "block") -> JobResult:
    """The lines snapshot and audit rows that decided line deletes give."""
    applied, _, quarantined = R.split_decisions(decisions, on_reject)
    lines = C.apply_deletes(t.order_lines, applied, ["line_id"])
    return JobResult(decisions, lines, line_delete_audit(decisions, clock(clock_value(as_of))), quarantined)


def line_delete_changes(
    t: ShopTables, as_of=None, nulls: str = "sql", on_reject: str = "block", on_missing: str = "quarantine"
) -> JobResult:
    return line_delete_outputs(t, line_delete_decisions(t, as_of, nulls, on_missing), as_of, on_reject)


def delete_order_lines(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    out_dir: str | None = None,
    nulls: str = "sql",
    on_reject: str = "block",
    on_missing: str = "quarantine",
) -> DataFrame:
    """Guard, apply and log a batch of proposed line deletes."""
    t = tables(spark, data_dir)
    out = output_folder(spark, "delete_order_lines", out_dir, data_dir=data_dir, as_of=as_of, nulls=nulls, on_reject=on_reject)
    decisions = materialize(line_delete_decisions(t, as_of, nulls, on_missing), f"{out}/decisions")
    result = line_delete_outputs(t, decisions, as_of, on_reject)
    return _finish(spark, out, result, "order_lines", schemas.ORDER_LINES, t.order_audit)


def delete_order_lines_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line delete job where a product with no sale end blocks the delete."""
    return delete_order_lines(spark, data_dir, nulls="strict")


def delete_order_lines_log_only(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Line delete job as the triggers literally behave: refusals are logged
    but the lines are removed anyway.  Returns the lines snapshot."""
    t = tables(spark, data_dir)
    out = output_folder(spark, "delete_order_lines_log_only", out_dir, data_dir=data_dir)
    decisions = materialize(line_delete_decisions(t), f"{out}/decisions")
    result = line_delete_outputs(t, decisions, on_reject="log_only")
    _finish(spark, out, result, "order_lines", schemas.ORDER_LINES, t.order_audit)
    return store.read_committed(spark, f"{out}/order_lines", schemas.ORDER_LINES)


def lines_after_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lines without those removed by accepted deletes."""
    return line_delete_changes(tables(spark, data_dir)).table


# --- order updates -----------------------------------------------------------

_UPDATE_EVENTS = {
    R.OK: A.ORDER_UPDATE_ACCEPTED,
    R.ALREADY_SHIPPED: A.ORDER_UPDATE_SHIPPED,
    R.PROTECTED_COLUMN: A.ORDER_UPDATE_PROTECTED,
}


def order_update_audit(decisions: DataFrame, logged_at) -> DataFrame:
    """One row per decided update of a stored order, under the old key."""
    logged = decisions.where(F.col("reason") != R.MISSING_ORDER)
    event = None
    for reason, etype in _UPDATE_EVENTS.items():
        cond = F.col("reason") == reason
        event = F.when(cond, F.lit(etype)) if event is None else event.when(cond, F.lit(etype))
    return A.to_audit(
        logged,
        event,
        logged_at,
        order_id=F.col("target_id"),
        product_id=F.lit(None).cast("long"),
        ordered_at=F.col(f"{guards.STORED}ordered_at"),
    )


def order_update_decisions(t: ShopTables, nulls: str = "sql", on_missing: str = "quarantine") -> DataFrame:
    return R.fail_on_missing(guards.guard_order_updates(order_change_feed(t), t.shop_orders, nulls), on_missing)


def order_update_changes(
    t: ShopTables, as_of=None, nulls: str = "sql", on_reject: str = "block", on_missing: str = "quarantine"
) -> JobResult:
    return order_update_outputs(t, order_update_decisions(t, nulls, on_missing), as_of, on_reject)


def order_update_outputs(t: ShopTables, decisions: DataFrame, as_of=None, on_reject: str = "block") -> JobResult:
    """The orders snapshot and audit rows that decided order updates give."""
    applied, _, quarantined = R.split_decisions(decisions, on_reject)
    last = C.last_per_key(applied.select("change_id", "target_id", *schemas.ORDER_COLUMNS), "target_id", "change_id")
    orders = C.apply_updates(t.shop_orders, last.select("target_id", *schemas.ORDER_COLUMNS), "order_id", "target_id")
    return JobResult(decisions, orders, order_update_audit(decisions, clock(clock_value(as_of))), quarantined)


def update_orders(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    out_dir: str | None = None,
    nulls: str = "sql",
    on_reject: str = "block",
    on_missing: str = "quarantine",
) -> DataFrame:
    """Guard, apply and log a batch of full-row order updates."""
    t = tables(spark, data_dir)
    out = output_folder(spark, "update_orders", out_dir, data_dir=data_dir, as_of=as_of, nulls=nulls, on_reject=on_reject)
    decisions = materialize(order_update_decisions(t, nulls, on_missing), f"{out}/decisions")
    result = order_update_outputs(t, decisions, as_of, on_reject)
    return _finish(spark, out, result, "shop_orders", schemas.SHOP_ORDERS, t.order_audit)


def update_orders_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order update job where setting a protected column to or from NULL is
    refused."""
    return update_orders(spark, data_dir, nulls="strict")


def update_orders_log_only(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order update job as the triggers literally behave: every update of a
    stored order is applied, refusals only logged.  Returns the orders."""
    t = tables(spark, data_dir)
    out = output_folder(spark, "update_orders_log_only", out_dir, data_dir=data_dir)
    decisions = materialize(order_update_decisions(t), f"{out}/decisions")
    result = order_update_outputs(t, decisions, on_reject="log_only")
    _finish(spark, out, result, "shop_orders", schemas.SHOP_ORDERS, t.order_audit)
    return store.read_committed(spark, f"{out}/shop_orders", schemas.SHOP_ORDERS)


def orders_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders after the accepted updates (last accepted image wins)."""
    return order_update_changes(tables(spark, data_dir)).table


# --- all change kinds in one batch -----------------------------------------


@dataclass
class ChangeBatch:
    """What a finished batch of all change kinds left in its folder."""

    orders: DataFrame
    lines: DataFrame
    audit: DataFrame
    appended_audit: DataFrame
    new_orders: DataFrame
    decisions: dict[str, DataFrame]


def read_change_batch(spark: SparkSession, out: str) -> ChangeBatch:
    steps = {"line_insert": "2-line-inserts", "line_delete": "3-line-deletes", "order_update": "4-order-updates"}
    return ChangeBatch(
        orders=store.read_committed(spark, f"{out}/4-order-updates/shop_orders", schemas.SHOP_ORDERS),
        lines=store.read_committed(spark, f"{out}/3-line-deletes/order_lines", schemas.ORDER_LINES),
        audit=store.read_committed(spark, f"{out}/audit_batch", schemas.ORDER_AUDIT),
        appended_audit=store.read_committed(spark, f"{out}/order_audit_appended", schemas.ORDER_AUDIT),
        new_orders=store.read_committed(spark, f"{out}/1-new-orders/shop_orders_appended", schemas.SHOP_ORDERS),
        decisions={kind: spark.read.parquet(store.committed_attempt(spark, f"{out}/{step}/decisions")) for kind, step in steps.items()},
    )


def run_change_batch(t: ShopTables, out: str, as_of=None) -> ChangeBatch:
    """Run one batch of every change kind in order (new orders, line inserts,
    line deletes, order updates), each step seeing the tables the previous
    step wrote.  The trail's new rows are written last: where they are found,
    the batch is finished and only read."""
    if store.committed_attempt(t.spark, f"{out}/order_audit_appended") is not None:
        return read_change_batch(t.spark, out)

    # Appends write only the appended rows; the next step reads the stored
    # table and the appended folder together.
    accepted, refused, _ = new_order_changes(t, as_of)
    store.write_once(refused, f"{out}/1-new-orders/refused_orders")
    new_orders = store.write_table(accepted, f"{out}/1-new-orders/shop_orders_appended", schemas.SHOP_ORDERS)
    t1 = t.with_table("shop_orders", C.apply_inserts(t.shop_orders, new_orders))

    inserted = line_insert_outputs(t1, materialize(line_insert_decisions(t1), f"{out}/2-line-inserts/decisions"), as_of)
    new_lines = store.write_table(inserted.appended, f"{out}/2-line-inserts/order_lines_appended", schemas.ORDER_LINES)
    t2 = t1.with_table("order_lines", C.apply_inserts(t1.order_lines, new_lines))

    store.write_once(inserted.quarantined, f"{out}/2-line-inserts/quarantined")

    deleted = line_delete_outputs(t2, materialize(line_delete_decisions(t2, as_of), f"{out}/3-line-deletes/decisions"), as_of)
    store.write_once(deleted.table, f"{out}/3-line-deletes/order_lines")
    store.write_once(deleted.quarantined, f"{out}/3-line-deletes/quarantined")

    updated = order_update_outputs(t1, materialize(order_update_decisions(t1), f"{out}/4-order-updates/decisions"), as_of)
    store.write_once(updated.table, f"{out}/4-order-updates/shop_orders")
    store.write_once(updated.quarantined, f"{out}/4-order-updates/quarantined")

    batch = store.write_table(
        inserted.audit.unionByName(deleted.audit).unionByName(updated.audit), f"{out}/audit_batch", schemas.ORDER_AUDIT
    )
    store.write_once(store.append_new_keys(batch, t.order_audit, AUDIT_KEY), f"{out}/order_audit_appended")
    return read_change_batch(t.spark, out)


def apply_change_batch(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Run one batch of every change kind in order (new orders, line inserts,
    line deletes, order updates), each step seeing the tables the previous
    step wrote; returns the joint audit rows."""
    out = output_folder(spark, "apply_change_batch", out_dir, data_dir=data_dir, as_of=as_of)
    return run_change_batch(tables(spark, data_dir), out, as_of).audit


def audit_after_append(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """The audit trail after appending a line insert batch's rows whose key
    is not yet in it; appending the same batch again changes nothing."""
    t = tables(spark, data_dir)
    out = output_folder(spark, "audit_after_append", out_dir, data_dir=data_dir, as_of=as_of)
    batch = line_insert_changes(t, as_of).audit
    new_rows = store.write_table(
        store.append_new_keys(batch, t.order_audit, AUDIT_KEY), f"{out}/order_audit_appended", schemas.ORDER_AUDIT
    )
    return t.order_audit.unionByName(new_rows)
