"""Chains of monthly runs and the rows a batch altered, against a plain run of
each month's changes one at a time."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
import shop

from ordergate import schemas
from ordergate.plans import batches, jobs
from ordergate.sources import store


def month_after(time: dt.datetime) -> dt.datetime:
    return (time.replace(day=1, hour=0, minute=0, second=0, microsecond=0) + dt.timedelta(days=32)).replace(day=1)


def run_months(tables: dict, retry: bool) -> tuple[list, dict, shop.Shop]:
    """New audit rows, what became of pending changes, and the shop after all months."""
    current, trail = shop.Shop(tables), {(row[0], row[1]) for row in tables["order_audit"]}
    feeds = {"order_inserts": 2, "line_changes": 3, "order_changes": 2}
    clocks = sorted({month_after(row[at]) for name, at in feeds.items() for row in tables[name]})
    pending, fate, added = [], {}, []
    for now in clocks:
        new = [row for row in set(tables["order_inserts"]) if month_after(row[2]) == now]
        uses = Counter(row[0] for row in new)
        for row in new:
            if row[0] is not None and uses[row[0]] == 1 and row[0] not in current.orders:
                current.add_order(row, now)
        lines = [(f"line_{row[1]}", row) for row in set(tables["line_changes"]) if month_after(row[3]) == now]
        updates = [("order_update", row) for row in set(tables["order_changes"]) if month_after(row[2]) == now]
        changes, pending = sorted([*lines, *updates, *pending]), []
        steps = defaultdict(list)
        for kind, row in changes:
            steps[kind].append(row)
        judged, current.audit, updated = [], [], {}
        # Every change of one step is judged by the tables from before that step.
        for kind in ("line_insert", "line_delete", "order_update"):
            for row in steps[kind]:
                if kind == "order_update":
                    stored = current.orders.get(row[3])
                    judged.append((kind, row, current.update_order(row, now)))
                    if stored:
                        updated[row[3]], current.orders[row[3]] = (current.orders[row[3]] if judged[-1][2] == "ok" else updated.get(row[3], stored)), stored
                else:
                    judged.append((kind, row, current.change_line(row, now)))
        current.orders.update(updated)
        for kind, row, reason in judged:
            missing = reason.startswith("missing")
            if missing or (kind, row[0]) in fate:
                since = fate.get((kind, row[0]), (now,))[0]
                fate[kind, row[0]] = (since, None if missing else now, reason)
            if missing and retry:
                pending.append((kind, row))
        added += [row for row in current.audit if (row[0], row[1]) not in trail]
        trail |= {(row[0], row[1]) for row in current.audit}
    return sorted(added, key=repr), fate, current


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    tables = shop.made_up_shop(31, changes=200)
    return tables, shop.write_tables(spark, str(tmp_path_factory.mktemp("shop")), tables)


def test_monthly_runs(spark, made_up, out_dir):
    tables, folder = made_up
    added, _, after = run_months(tables, retry=False)
    found = sorted(map(tuple, batches.monthly_change_batches(spark, folder, out_dir=out_dir).collect()), key=repr)
    assert found == added
    last = jobs.read_change_batch(spark, f"{out_dir}/2026-05")
    assert sorted(map(tuple, last.orders.collect()), key=repr) == after.rows()[0]
    assert sorted(map(tuple, last.lines.collect()), key=repr) == after.rows()[1]
    again = batches.monthly_change_batches(spark, folder, out_dir=out_dir)
    assert sorted(map(tuple, again.collect()), key=repr) == added


def test_changes_wait_for_their_order(spark, made_up):
    tables, folder = made_up
    _, fate, _ = run_months(tables, retry=True)
    found = {(row[0], row[1]): tuple(row[2:]) for row in batches.retry_quarantined_changes(spark, folder).collect()}
    assert found == fate
    assert {settled is None for _, settled, _ in found.values()} == {True, False}


def test_altered_rows_bring_a_copy_up_to_date(spark, made_up, out_dir):
    _, folder = made_up
    altered = batches.net_batch_changes(spark, folder, out_dir=out_dir)
    done = jobs.read_change_batch(spark, f"{out_dir}/batch")
    found = {"shop_orders": done.orders, "order_lines": done.lines}
    for name, schema in (("shop_orders", schemas.SHOP_ORDERS), ("order_lines", schemas.ORDER_LINES)):
        rows = lambda df: Counter(tuple(row) for row in df.select(*schema.fieldNames()).collect())
        old, new = rows(spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")), rows(found[name])
        images = altered.where(f"table_name = '{name}'")
        assert rows(images.where("image = 'before'")) == old - new
        assert rows(images.where("image = 'after'")) == new - old != Counter()
        assert rows(store.read_committed(spark, f"{out_dir}/copies/{name}", schema)) == new


def test_a_folder_serves_one_run_only(spark, made_up, out_dir):
    _, folder = made_up
    accepted = jobs.delete_order_lines(spark, folder, out_dir=out_dir).count()
    assert jobs.delete_order_lines(spark, folder, out_dir=out_dir).count() == accepted
    with pytest.raises(ValueError, match="another run"):
        jobs.delete_order_lines(spark, folder, out_dir=out_dir, nulls="strict")
    with pytest.raises(ValueError, match="another run"):
        jobs.update_orders(spark, folder, out_dir=out_dir)
