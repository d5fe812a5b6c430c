"""Job-level checks on the shop tables and on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import oracle
from ordergate.operators import rebase as RB
from ordergate.operators import rules as R
from ordergate.operators.rulesets import RuleSet
from ordergate.plans import jobs, rebase, reference_sql, rules
from ordergate.plans.common import tables
from ordergate.sources import store


def test_rule_sets_and_message_texts_come_from_the_caller(spark, small_dir, out_dir):
    def large_lines_only(t, now):
        """Refuse to delete stored lines of fewer than five items, and double what is inserted."""
        lines = t.line_changes.dropDuplicates(["change_id"])
        keep = RuleSet(
            op="delete", keys=["line_id"], stored_rows=True, rules=[R.Rule("small", F.col("quantity") < 5)],
            events={"ok": ["gone"], "small": ["kept"]}, audit={"ordered_at": now}, messages={"gone": "{p} left {o}", "kept": "{p} stays"},
        )
        double = RuleSet(op="insert", keys=["line_id"], rewrite={"quantity": F.col("quantity") * 2})
        return {
            "deletes": rules.Attached("order_lines", lines.where("op = 'delete'"), keep),
            "inserts": rules.Attached("order_lines", lines.where("op = 'insert'"), double),
        }

    audit = rules.custom_rule_set_audit(spark, small_dir, out_dir=out_dir, rule_sets=large_lines_only).collect()
    t = tables(spark, small_dir)
    stored = {row.line_id: row for row in t.order_lines.collect()}
    changes = t.line_changes.dropDuplicates(["change_id"]).collect()
    deletes = [row for row in changes if row.op == "delete" and row.line_id in stored]
    small = {row.line_id for row in deletes if (stored[row.line_id].quantity or 9) < 5}
    texts = {row.change_id: (row.event_type, row.description) for row in audit}
    assert texts == {
        row.change_id: ("kept", f"{line.product_id} stays") if row.line_id in small else ("gone", f"{line.product_id} left {line.order_id}")
        for row in deletes
        for line in [stored[row.line_id]]
    }
    after = store.read_committed(spark, f"{out_dir}/order_lines", t.order_lines.schema).collect()
    inserted = sorted((row.line_id, row.quantity and 2 * row.quantity) for row in changes if row.op == "insert")
    kept = [(line.line_id, line.quantity) for line in stored.values() if line.line_id in small or line.line_id not in {row.line_id for row in deletes}]
    assert sorted(((row.line_id, row.quantity) for row in after), key=repr) == sorted([*inserted, *kept], key=repr)


def test_ingest_accounts_for_every_distinct_row(spark, small_dir, out_dir):
    accepted = jobs.ingest_new_orders(spark, small_dir, out_dir=out_dir)
    refused = spark.read.parquet(store.committed_attempt(spark, f"{out_dir}/refused_orders"))
    distinct = tables(spark, small_dir).order_inserts.dropDuplicates().count()
    assert accepted.count() + refused.count() == distinct
    assert refused.where(F.size("causes") == 0).count() == 0
    appended = spark.read.parquet(store.committed_attempt(spark, f"{out_dir}/shop_orders_appended"))
    after = tables(spark, small_dir).shop_orders.unionByName(appended)
    assert appended.count() == accepted.count()
    assert after.count() == after.select("order_id").distinct().count()


def _write(folder, name, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"{name}.parquet"))


def test_rebase_job_fails_before_writing_without_order_dates(spark, out_dir):
    folder = tempfile.mkdtemp(prefix="ordergate-rebase-")
    # A made-up shop whose only order has no date.
    _write(folder, "shop_orders", [{"order_id": 1, "ordered_at": None, "tax": Decimal("1.00")}],
           pa.schema([("order_id", pa.int64()), ("ordered_at", pa.timestamp("us")), ("tax", pa.decimal128(18, 2))]))
    _write(folder, "products", [{"product_id": 1, "sale_end": dt.datetime(2026, 1, 1)}],
           pa.schema([("product_id", pa.int64()), ("sale_end", pa.timestamp("us"))]))
    with pytest.raises(RB.NoOrderDates):
        rebase.rebase_dataset_dates(spark, folder, out_dir=out_dir)
    assert not os.listdir(out_dir)


def test_rebase_job_reports_counts(spark, small_dir, out_dir):
    row = rebase.rebase_dataset_dates(spark, small_dir, out_dir=out_dir).first()
    t = tables(spark, small_dir)
    assert row["orders_shifted"] == t.shop_orders.count() and row["products_shifted"] == t.products.count()
    newest = spark.read.parquet(store.committed_attempt(spark, f"{out_dir}/shop_orders")).agg(F.max("ordered_at")).first()[0]
    assert newest == dt.datetime(2026, 7, 1)
