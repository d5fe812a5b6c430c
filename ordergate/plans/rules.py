"""Rule sets written by a user and attached to changes on the shop tables.

:func:`shop_rule_sets` states the shop's own triggers as rule sets: stamping and
logging new orders, and guarding and logging line inserts, line deletes and
order updates.  A team adds its own rules the same way: each rule is a Spark
column, so it runs inside the same set-based plan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate import schemas
from ordergate.functions.timefns import clock
from ordergate.operators import audit as A
from ordergate.operators import guards
from ordergate.operators import rules as R
from ordergate.operators.rulesets import Lookup, RuleSet, apply_decisions, apply_rule_set, audit_decisions, decide
from ordergate.plans import jobs
from ordergate.plans.common import AUDIT_KEY, clock_value, line_feed, order_change_feed, output_folder, tables
from ordergate.sources import store
from ordergate.sources.tables import ShopTables


def line_insert_rule_set(products: DataFrame, orders: DataFrame, on_reject: str = "block") -> RuleSet:
    """Line inserts into ``order_lines``: refuse a line whose product's sale
    ended by the order date; log the outcome and each stored line."""
    created = [A.LINE_CREATED]
    return RuleSet(
        op="insert",
        keys=["line_id"],
        lookups=[
            Lookup(products, "product_id", "product_id", {"sale_end": "sale_end"}, "product_found", None),
            Lookup(orders, "order_id", "order_id", {"ordered_at": "ordered_at"}, "order_found", False),
        ],
        rules=guards.line_insert_rules(),
        events={
            R.OK: [A.LINE_INSERT_ACCEPTED, *created],
            R.SALE_ENDED: [A.LINE_INSERT_REJECTED, *(created if on_reject == "log_only" else [])],
        },
        on_reject=on_reject,
    )


def order_update_rule_set(orders: DataFrame, nulls: str = "sql") -> RuleSet:
    """Full-row updates of ``shop_orders``: refuse shipped orders and changes
    to protected columns; log every outcome under the old key."""
    return RuleSet(
        op="update",
        keys=["order_id"],
        lookups=[
            Lookup(
                orders,
                "target_id",
                "order_id",
                {f"{guards.STORED}{c}": c for c in schemas.ORDER_COLUMNS},
                "order_found",
                False,
            )
        ],
        rules=guards.order_update_rules(nulls),
        quarantine=(R.MISSING_ORDER,),
        events={
            R.OK: [A.ORDER_UPDATE_ACCEPTED],
            R.ALREADY_SHIPPED: [A.ORDER_UPDATE_SHIPPED],
            R.PROTECTED_COLUMN: [A.ORDER_UPDATE_PROTECTED],
        },
        audit={
            "order_id": F.col("target_id"),
            "product_id": F.lit(None).cast("long"),
            "ordered_at": F.col(f"{guards.STORED}ordered_at"),
        },
    )


ORDER_CREATED = "order_created"


def order_insert_rule_set(as_of: Column, message: str = "Pedido {o} criado") -> RuleSet:
    """Inserts into ``shop_orders``: stamp each order, set aside keys that are not
    new, and log each stored order under its own id."""
    return RuleSet(
        op="insert",
        keys=["order_id"],
        rewrite=jobs.stamped_columns(as_of),
        new_keys=True,
        events={R.OK: [ORDER_CREATED]},
        audit={"change_id": F.col("order_id"), "product_id": F.lit(None).cast("long")},
        messages={ORDER_CREATED: message},
    )


def line_delete_rule_set(products: DataFrame, orders: DataFrame, as_of: Column, nulls: str = "sql") -> RuleSet:
    """Deletes from ``order_lines``, for stored lines only: refuse a line of a
    shipped order or of a product still on sale; log every outcome."""
    refused = [A.LINE_DELETE_REJECTED]
    return RuleSet(
        op="delete",
        keys=["line_id"],
        stored_rows=True,
        lookups=[
            Lookup(products, "product_id", "product_id", {"sale_end": "sale_end"}, "product_found", None),
            Lookup(orders, "order_id", "order_id", {"ordered_at": "ordered_at", "shipped_at": "shipped_at"}, "order_found", False),
        ],
        rules=guards.line_delete_rules(as_of, nulls),
        events={R.OK: [A.LINE_DELETE_ACCEPTED], R.ALREADY_SHIPPED: refused, R.STILL_ON_SALE: refused},
    )


@dataclass(frozen=True)
class Attached:
    """A rule set with the table it guards and the changes it judges."""

    table: str
    changes: DataFrame
    rules: RuleSet


def shop_rule_sets(t: ShopTables, as_of: Column) -> dict[str, Attached]:
    """The shop's own rule sets, by name."""
    line_columns = [*schemas.ORDER_LINES.fieldNames(), "change_id"]
    return {
        "order_inserts": Attached("shop_orders", t.order_inserts.dropDuplicates(), order_insert_rule_set(as_of)),
        "line_inserts": Attached("order_lines", line_feed(t, "insert").select(*line_columns), line_insert_rule_set(t.products, t.shop_orders)),
        "line_deletes": Attached("order_lines", line_feed(t, "delete").select(*line_columns), line_delete_rule_set(t.products, t.shop_orders, as_of)),
        "order_updates": Attached("shop_orders", order_change_feed(t), order_update_rule_set(t.shop_orders)),
    }


def run_rule_sets(t: ShopTables, attached: dict[str, Attached], as_of: Column, out: str) -> DataFrame:
    """Judge each rule set's changes against the stored tables alone, write what
    follows, and return the joint audit rows.

    Under ``out`` lie each rule set's decisions and refused rows, every guarded
    table with all accepted changes, and the audit rows new to the trail.
    """
    after, audit = {one.table: t.table(one.table) for one in attached.values()}, []
    for name, one in attached.items():
        decisions, refused = decide(t.table(one.table), one.changes, one.rules)
        if refused is not None:
            store.write_once(refused, f"{out}/{name}/refused")
        decisions = jobs.materialize(decisions, f"{out}/{name}/decisions")
        after[one.table] = apply_decisions(after[one.table], decisions, one.rules)
        audit.append(audit_decisions(decisions, one.rules, as_of))
    for table, rows in after.items():
        store.write_once(rows, f"{out}/{table}")
    logged = store.write_table(reduce(DataFrame.unionByName, audit), f"{out}/audit_batch", schemas.ORDER_AUDIT)
    store.write_once(store.append_new_keys(logged, t.order_audit, AUDIT_KEY), f"{out}/order_audit_appended")
    return logged


def custom_rule_set_audit(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None, rule_sets=shop_rule_sets) -> DataFrame:
    """Run rule sets that rewrite, check and log order inserts, line inserts, line
    deletes and order updates, and return their joint audit rows.

    ``rule_sets`` is a function of the shop's tables and the clock that returns
    the rule sets to run by name: rules, message texts and changes are the caller's.
    """
    t, now = tables(spark, data_dir), clock(clock_value(as_of))
    out = output_folder(spark, "custom_rule_set_audit", out_dir, data_dir=data_dir, as_of=as_of, rules=rule_sets.__qualname__)
    return run_rule_sets(t, rule_sets(t, now), now, out)


def custom_rule_set(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Run the shop's line-insert and order-update rule sets over one batch
    and return their joint audit rows."""
    t = tables(spark, data_dir)
    now = clock(clock_value(as_of))
    inserts = apply_rule_set(
        t.order_lines,
        line_feed(t, "insert").select(*schemas.ORDER_LINES.fieldNames(), "change_id"),
        line_insert_rule_set(t.products, t.shop_orders),
        now,
    )
    updates = apply_rule_set(t.shop_orders, order_change_feed(t), order_update_rule_set(t.shop_orders), now)
    return inserts.audit.unionByName(updates.audit)
