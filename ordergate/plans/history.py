"""The orders' history: every version an order went through, and a replay of all
change feeds in the order the changes happened.

A batch job judges its changes against the tables as they are stored.  The
replay judges each change against the order as all earlier changes left it, the
way row triggers see them, yet runs as joins: full-row updates are replayed per
order first, since only they alter orders, and their accepted images are the
versions that every line change looks up at its own event time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate import schemas
from ordergate.functions.timefns import start_of_day, whole_seconds
from ordergate.operators import changes as C
from ordergate.operators import guards
from ordergate.operators import replay as RP
from ordergate.operators import rules as R
from ordergate.operators.asof import as_of, numbered
from ordergate.operators.lookups import lookup
from ordergate.plans import jobs
from ordergate.plans.common import AUDIT_KEY, line_feed, order_change_feed, output_folder, tables
from ordergate.sources import store
from ordergate.sources.tables import ShopTables

# What sorts changes that happen at the same time: order inserts come first.
LINE_CHANGE, ORDER_UPDATE = 1, 2
HAPPENED = ["event_at", "kind", "change_id"]


# --- versions of orders -----------------------------------------------------------


def order_versions(orders: DataFrame, decisions: DataFrame) -> DataFrame:
    """One row per version of each order: the stored row, then the image of each
    accepted update in rising ``change_id``, with the time it held."""
    images = [F.col("target_id").alias("order_id"), *[c for c in schemas.ORDER_COLUMNS if c != "order_id"]]
    accepted = decisions.where(F.col("accepted")).select("change_id", F.col("event_at").alias("valid_from"), *images)
    later = numbered(accepted, "order_id", "change_id", "valid_from", RP.CHUNK_WIDTH)
    later = later.withColumnsRenamed({"number": "version", "until": "valid_to"})
    first_change = accepted.groupBy("order_id").agg(F.min_by("valid_from", "change_id").alias("valid_to"))
    stored = orders.join(first_change, "order_id", "left").select(
        "*", F.lit(0).cast("long").alias("version"), F.lit(None).cast("long").alias("change_id"), F.lit(None).cast("timestamp_ntz").alias("valid_from")
    )
    columns = ["order_id", "version", "change_id", "valid_from", "valid_to", *[c for c in schemas.ORDER_COLUMNS if c != "order_id"]]
    return stored.select(*columns).unionByName(later.select(*columns))


def order_version_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version each stored order went through as accepted full-row updates
    were applied, with the time it held."""
    t = tables(spark, data_dir)
    out = output_folder(spark, "order_version_history", out_dir, data_dir=data_dir)
    decisions = jobs.materialize(RP.replay_order_changes(order_change_feed(t), t.shop_orders), f"{out}/decisions")
    versions = order_versions(t.shop_orders, decisions)
    return store.write_table(versions, f"{out}/order_versions", versions.schema)


# --- all feeds in event order ------------------------------------------------------


@dataclass
class NewOrders:
    """Proposed orders as a replay takes them: ``accepted`` ones, stamped, with
    the time they appeared as ``born_at``, and ``refused`` ones with a cause."""

    accepted: DataFrame
    refused: DataFrame


def new_orders_in_turn(proposed: DataFrame, stored: DataFrame) -> NewOrders:
    """Of the inserts of one order id, the first that has its event time to
    itself is taken, unless the id is already stored."""
    proposed = proposed.dropDuplicates()
    keyed = proposed.where(F.col("order_id").isNotNull())
    together = keyed.groupBy("order_id", "event_at").agg(F.count("*").alias("together"))
    born = together.where("together = 1").groupBy("order_id").agg(F.min("event_at").alias("born_at"))
    taken = store.keys_present(stored, keyed, ["order_id"]).withColumn("taken", F.lit(True))
    cause = (
        F.when(F.col("order_id").isNull(), "null_key")
        .when(F.col("taken"), "existing_key")
        .when(F.col("together") > 1, "repeated_key")
        .when(F.col("event_at") > F.col("born_at"), "existing_key")
    )
    judged = (
        proposed.join(together, ["order_id", "event_at"], "left")
        .join(born, "order_id", "left")
        .join(taken, "order_id", "left")
        .withColumn("cause", cause)
    )
    stamped = jobs.stamp(judged.where(F.col("cause").isNull()), whole_seconds("event_at"))
    refused = judged.where(F.col("cause").isNotNull()).select(*proposed.columns, "cause")
    return NewOrders(stamped.select(*schemas.ORDER_COLUMNS, "born_at"), refused)


def _placed(changes: DataFrame, kind: int) -> DataFrame:
    return changes.withColumns({"kind": F.lit(kind), "day": start_of_day("event_at")})


def _not_yet_born(changes: DataFrame, new_orders: DataFrame, key: str) -> DataFrame:
    """Mark changes of an order that only appears after them."""
    born = lookup(changes, new_orders, key, "order_id", {"born_at": "born_at"}, broadcast=False, salt_by=["change_id"])
    return born.withColumn("unborn", F.coalesce(F.col("born_at") > F.col("event_at"), F.lit(False))).drop("born_at")


def decide_updates_in_turn(changes: DataFrame, orders: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Decide full-row updates in event order, each with the order date that it
    finds, as ``stored_ordered_at``."""
    marked = _not_yet_born(changes, new_orders, "target_id")
    replayed = RP.replay_order_changes(marked.where(~F.col("unborn")).drop("unborn"), orders, order_by=("event_at", "change_id"))
    unborn = marked.where("unborn").drop("unborn").withColumns({"reason": F.lit(R.MISSING_ORDER), "accepted": F.lit(False)})
    return replayed.unionByName(unborn)


def with_order_date(decisions: DataFrame, orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Attach the order date that each decided update found."""
    name = f"{guards.STORED}ordered_at"
    dated = lookup(decisions, orders, "target_id", "order_id", {name: "ordered_at"}, broadcast=False, salt_by=["change_id"])
    placed = _placed(dated.withColumn("changed_order", F.col("target_id")), ORDER_UPDATE)
    found = as_of(placed, versions, "changed_order", HAPPENED, "day", "version")
    current = F.when(F.col("version").isNotNull(), F.col("version.ordered_at")).otherwise(F.col(name))
    return found.withColumn(name, current)


def decide_lines_in_turn(changes: DataFrame, t: ShopTables, orders: DataFrame, new_orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Decide line inserts and deletes, each against its order as it stood at the
    change's event time."""
    enriched = _not_yet_born(guards.enrich_line_changes(changes, t.products, orders), new_orders, "order_id")
    placed = _placed(enriched.withColumn("changed_order", F.col("order_id")), LINE_CHANGE)
    found = as_of(placed, versions, "changed_order", HAPPENED, "day", "version")
    current = {
        name: F.when(F.col("unborn"), F.lit(None)).when(F.col("version").isNotNull(), F.col(f"version.{name}")).otherwise(F.col(name))
        for name in ("ordered_at", "shipped_at")
    }
    seen = found.withColumns({**current, "order_found": F.col("order_found") & ~F.col("unborn")})
    seen = seen.drop("changed_order", "kind", "day", "version", "unborn")
    inserts = R.classify(seen.where("op = 'insert'"), guards.line_insert_rules())
    deletes = R.classify(seen.where("op = 'delete'"), guards.line_delete_rules(whole_seconds("event_at")))
    return inserts.unionByName(deletes)


def lines_in_turn(lines: DataFrame, decisions: DataFrame) -> DataFrame:
    """The order lines after accepted inserts and deletes; a delete removes the
    lines that are there when it happens."""
    accepted = decisions.where("accepted").withColumn("happened", F.struct("event_at", "change_id"))
    deleted = accepted.where("op = 'delete'").groupBy("line_id").agg(F.max("happened").alias("deleted"))
    inserted = accepted.where("op = 'insert'").join(deleted, "line_id", "left")
    kept = inserted.where(F.col("deleted").isNull() | (F.col("deleted") < F.col("happened")))
    return C.apply_inserts(C.apply_deletes(lines, deleted, ["line_id"]), kept)


def replay_shop_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay all change feeds as one history in event order, each change judged
    against the orders as every earlier change left them; returns the audit rows.

    Writes the final orders and order lines, refused order keys with their cause,
    changes whose product or order was missing, and the audit rows that the trail
    did not hold yet.
    """
    t = tables(spark, data_dir)
    out = output_folder(spark, "replay_shop_changes", out_dir, data_dir=data_dir)

    taken = new_orders_in_turn(t.order_inserts, t.shop_orders)
    store.write_once(taken.refused, f"{out}/refused_orders")
    new_orders = jobs.materialize(taken.accepted, f"{out}/new_orders")
    orders = C.apply_inserts(t.shop_orders, new_orders)

    updates = jobs.materialize(decide_updates_in_turn(order_change_feed(t), orders, new_orders), f"{out}/order_updates")
    accepted = _placed(updates.where("accepted"), ORDER_UPDATE)
    versions = accepted.select(F.col("target_id").alias("changed_order"), *HAPPENED, "day", "ordered_at", "shipped_at")
    store.write_once(RP.apply_last_images(orders, updates, ("event_at", "change_id")), f"{out}/shop_orders")

    feed = line_feed(t, "insert").unionByName(line_feed(t, "delete"))
    lines = jobs.materialize(decide_lines_in_turn(feed, t, orders, new_orders, versions), f"{out}/line_changes")
    store.write_once(lines_in_turn(t.order_lines, lines), f"{out}/order_lines")

    for name, decided in (("order_updates", updates), ("line_changes", lines)):
        store.write_once(decided.where(F.col("reason").isin(*R.MISSING_REASONS)), f"{out}/quarantined_{name}")
    happened = whole_seconds("event_at")
    audit = (
        jobs.line_insert_audit(lines.where("op = 'insert'"), happened)
        .unionByName(jobs.line_delete_audit(lines.where("op = 'delete'"), happened))
        .unionByName(jobs.order_update_audit(with_order_date(updates, orders, versions), happened))
    )
    logged = store.write_table(audit, f"{out}/audit_batch", schemas.ORDER_AUDIT)
    store.write_once(store.append_new_keys(logged, t.order_audit, AUDIT_KEY), f"{out}/order_audit_appended")
    return logged
