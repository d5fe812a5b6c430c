"""Hand-written rows for every boundary and NULL case of the guards.

All orders, products and changes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordergate import schemas
from ordergate.functions.timefns import clock, interval_text, whole_seconds
from ordergate.operators import guards, rebase
from ordergate.plans import jobs
from ordergate.plans.rebase import shift_report
from ordergate.sources.tables import ShopTables

AS_OF = "2002-01-15 10:30:00"


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def order_row(order_id, ordered_at=None, shipped_at=None, tax=Decimal("5.00"), **over):
    row = dict(
        order_id=order_id,
        ordered_at=ts(ordered_at),
        shipped_at=ts(shipped_at),
        received_at=None,
        customer_id=7,
        customer_account="AC-7",
        confirmation_code=None,
        tax=tax,
        item_count=1,
        goods_total=Decimal("10.00"),
        freight_total=Decimal("1.00"),
        order_total=Decimal("16.00"),
        priority="low",
    )
    row.update(over)
    return row


def orders_df(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in schemas.ORDER_COLUMNS) for r in rows], schemas.SHOP_ORDERS)


def products_df(spark, rows):
    return spark.createDataFrame([(pid, None, None, ts(end)) for pid, end in rows], schemas.PRODUCTS)


def requests_df(spark, rows):
    return spark.createDataFrame(
        [(cid, cid, oid, pid) for cid, oid, pid in rows], "change_id bigint, line_id bigint, order_id bigint, product_id bigint"
    )


def reasons(df):
    return {r["change_id"]: r["reason"] for r in df.select("change_id", "reason").collect()}


# Line insert cases: (sale_end, ordered_at, expected reason)
INSERT_CASES = {
    1: ("2000-01-01 00:00:00", "2000-01-02 00:00:00", "sale_ended"),
    2: ("2000-01-02 00:00:00", "2000-01-02 00:00:00", "sale_ended"),
    3: ("2000-01-02 00:00:01", "2000-01-02 00:00:00", "ok"),
    4: (None, "2000-01-02 00:00:00", "ok"),
    5: ("2000-01-01 00:00:00", None, "ok"),
    6: ("2000-01-02 00:00:00.9", "2000-01-02 00:00:00.1", "sale_ended"),
}


def test_line_insert_boundaries(spark):
    products = products_df(spark, [(n, end) for n, (end, _, _) in INSERT_CASES.items()])
    orders = orders_df(spark, [order_row(n, ordered) for n, (_, ordered, _) in INSERT_CASES.items()])
    requests = requests_df(spark, [(n, n, n) for n in INSERT_CASES])
    got = reasons(guards.guard_line_inserts(requests, products, orders))
    assert got == {n: exp for n, (_, _, exp) in INSERT_CASES.items()}


def test_line_insert_ignores_shipment_and_missing_parents(spark):
    products = products_df(spark, [(1, "2099-01-01 00:00:00")])
    orders = orders_df(spark, [order_row(1, "2000-01-01 00:00:00", shipped_at="2000-01-02 00:00:00")])
    requests = requests_df(spark, [(1, 1, 1), (2, 1, 99), (3, 99, 1), (4, None, 1), (5, 99, 99)])
    got = reasons(guards.guard_line_inserts(requests, products, orders))
    assert got == {1: "ok", 2: "missing_product", 3: "missing_order", 4: "missing_order", 5: "missing_product"}


# Line delete cases: (shipped_at, sale_end, default, strict)
DELETE_CASES = {
    1: (None, "2002-01-15 10:29:59", "ok", "ok"),
    2: (None, "2002-01-15 10:30:00", "still_on_sale", "still_on_sale"),
    3: (None, None, "ok", "still_on_sale"),
    4: ("2000-01-05 00:00:00", "2001-01-01 00:00:00", "already_shipped", "already_shipped"),
    5: ("2000-01-05 00:00:00", None, "already_shipped", "already_shipped"),
    6: (None, "2002-01-15 10:30:00.5", "still_on_sale", "still_on_sale"),
}


@pytest.mark.parametrize("nulls,column", [("sql", 2), ("strict", 3)])
def test_line_delete_boundaries(spark, nulls, column):
    products = products_df(spark, [(n, case[1]) for n, case in DELETE_CASES.items()])
    orders = orders_df(spark, [order_row(n, "2000-01-01 00:00:00", shipped_at=case[0]) for n, case in DELETE_CASES.items()])
    requests = requests_df(spark, [(n, n, n) for n in DELETE_CASES])
    got = reasons(guards.guard_line_deletes(requests, products, orders, clock(AS_OF), nulls))
    assert got == {n: case[column] for n, case in DELETE_CASES.items()}


# Order update cases: (old shipped, new shipped, old tax, new tax, default, strict)
UPDATE_CASES = {
    1: (None, None, "5", "5", "ok", "ok"),
    2: (None, None, "5", "6", "protected_column", "protected_column"),
    3: (None, None, "5", None, "ok", "protected_column"),
    4: (None, "2002-01-15 10:30:00", "5", "5", "ok", "protected_column"),
    5: (None, "2002-01-15 10:30:00", "5", "6", "protected_column", "protected_column"),
    6: ("2000-01-05 00:00:00", "2000-01-05 00:00:00", "5", "5", "already_shipped", "already_shipped"),
    7: ("2000-01-05 00:00:00", None, "5", "6", "already_shipped", "already_shipped"),
}


def _updates(spark, cases, over=None):
    over = over or {}
    rows = []
    for n, (_, new_ship, _, new_tax, _, _) in cases.items():
        r = order_row(n, "2000-01-01 00:00:00", shipped_at=new_ship, tax=None if new_tax is None else Decimal(new_tax))
        r.update(over.get(n, {}))
        rows.append((n, n, *[r[c] for c in schemas.ORDER_COLUMNS]))
    schema = "change_id bigint, target_id bigint, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schemas.SHOP_ORDERS.fields
    )
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("nulls,column", [("sql", 4), ("strict", 5)])
def test_order_update_boundaries(spark, nulls, column):
    orders = orders_df(
        spark,
        [order_row(n, "2000-01-01 00:00:00", shipped_at=c[0], tax=Decimal(c[2])) for n, c in UPDATE_CASES.items()],
    )
    got = reasons(guards.guard_order_updates(_updates(spark, UPDATE_CASES), orders, nulls))
    assert got == {n: c[column] for n, c in UPDATE_CASES.items()}


def test_order_update_key_change_and_text_case_are_protected(spark):
    orders = orders_df(spark, [order_row(1, "2000-01-01 00:00:00"), order_row(2, "2000-01-01 00:00:00")])
    cases = {1: (None, None, "5", "5", None, None), 2: (None, None, "5", "5", None, None)}
    updates = _updates(spark, cases, {1: {"order_id": 101}, 2: {"customer_account": "ac-7"}})
    got = reasons(guards.guard_order_updates(updates, orders))
    assert got == {1: "protected_column", 2: "protected_column"}


def test_whole_seconds_and_interval_text(spark):
    row = spark.range(1).select(
        whole_seconds(F.lit("2000-01-02 00:00:00.9").cast("timestamp_ntz")).alias("w"),
        interval_text(F.lit(14428800).cast("decimal(18,6)")).alias("a"),
        interval_text(F.lit(-32400).cast("decimal(18,6)")).alias("b"),
        interval_text(F.lit(108000.25).cast("decimal(18,6)")).alias("c"),
    ).first()
    assert row["w"] == dt.datetime(2000, 1, 2)
    assert row["a"] == "+00167 00:00:00.000000"
    assert row["b"] == "-00000 09:00:00.000000"
    assert row["c"] == "+00001 06:00:00.250000"


@pytest.mark.parametrize(
    "newest,seconds,text",
    [
        ("2002-01-13 18:00:00", Decimal("108000"), "+00001 06:00:00.000000"),
        ("2002-01-15 09:00:00", Decimal("-32400"), "-00000 09:00:00.000000"),
    ],
)
def test_rebase_shift(spark, newest, seconds, text):
    orders = orders_df(spark, [order_row(1, newest, shipped_at="2002-01-16 00:00:00"), order_row(2, "2001-01-01 00:00:00")])
    shift = rebase.compute_shift(orders, AS_OF)
    assert shift.seconds == seconds and shift.text() == text
    report = shift_report(orders, AS_OF).first()
    assert report["delta_seconds"] == seconds and report["message"] == f"Avançou {text} dias."
    moved = {r["order_id"]: r for r in rebase.rebase_order_dates(orders, shift).collect()}
    assert moved[1]["ordered_at"] == dt.datetime(2002, 1, 15)
    assert moved[1]["shipped_at"] - moved[1]["ordered_at"] == ts("2002-01-16 00:00:00") - ts(newest)
    assert moved[2]["received_at"] is None


def test_rebase_without_order_dates_fails(spark):
    orders = orders_df(spark, [order_row(1, None)])
    with pytest.raises(rebase.NoOrderDates):
        rebase.compute_shift(orders, AS_OF)
    with pytest.raises(Exception):
        shift_report(orders, AS_OF).collect()


def test_rebase_twice_moves_orders_once_and_windows_twice(spark):
    orders = orders_df(spark, [order_row(1, "2001-12-01 12:00:00")])
    products = spark.createDataFrame([(1, "p", ts("2001-01-01 00:00:00.5"), ts("2001-02-01 00:00:00"))], schemas.PRODUCTS)
    first = rebase.compute_shift(orders, AS_OF)
    orders1 = rebase.rebase_order_dates(orders, first)
    products1 = rebase.rebase_sale_windows(products, first)
    second = rebase.compute_shift(orders1, AS_OF)
    assert second.delta == dt.timedelta(0)
    products2 = rebase.rebase_sale_windows(products1, second).first()
    start0 = ts("2001-01-01 00:00:00") + first.delta
    assert products2["sale_start"] == start0.replace(microsecond=0) + dt.timedelta(days=820)
    assert products2["sale_end"] == ts("2001-02-01 00:00:00") + first.delta + dt.timedelta(days=1000)


def test_stamp_overwrites_client_dates(spark):
    row = order_row(1, "2000-01-01 00:00:00", shipped_at="2000-01-02 00:00:00", confirmation_code="CF-1")
    stamped = jobs.stamp(orders_df(spark, [row]), clock(AS_OF)).first()
    assert stamped["ordered_at"] == ts(AS_OF)
    assert stamped["shipped_at"] is None and stamped["received_at"] is None and stamped["confirmation_code"] is None
    assert stamped["tax"] == Decimal("5.00")


def _tables(spark, products, orders, lines, changes, audit=None):
    overrides = {
        "products": products,
        "shop_orders": orders,
        "order_lines": lines,
        "line_changes": changes,
        "order_audit": audit if audit is not None else spark.createDataFrame([], schemas.ORDER_AUDIT),
    }
    return ShopTables(spark, "/unused", overrides)


def _line_changes(spark, rows):
    return spark.createDataFrame(
        [(cid, op, ts(AS_OF), ts(AS_OF), lid, oid, pid, 1) for cid, op, lid, oid, pid in rows], schemas.LINE_CHANGES
    )


@pytest.mark.parametrize("on_reject,stored,logged", [("block", 1, 3), ("log_only", 2, 4)])
def test_line_insert_job_blocks_or_logs_refusals(spark, on_reject, stored, logged):
    products = products_df(spark, [(1, "2099-01-01 00:00:00"), (2, "1999-01-01 00:00:00")])
    orders = orders_df(spark, [order_row(10, "2000-01-01 00:00:00")])
    lines = spark.createDataFrame([], schemas.ORDER_LINES)
    # change 1 is accepted, 2 refused (sale ended), 3 has an unknown product
    # and 4 repeats change 1 as a redelivered copy.
    changes = _line_changes(
        spark, [(1, "insert", 100, 10, 1), (2, "insert", 101, 10, 2), (3, "insert", 102, 10, 9), (1, "insert", 100, 10, 1)]
    )
    result = jobs.line_insert_changes(_tables(spark, products, orders, lines, changes), AS_OF, on_reject)
    assert result.table.count() == stored
    audit = result.audit.collect()
    assert len(audit) == logged
    assert {(r["change_id"], r["event_type"]) for r in audit} >= {(1, "line_insert_accepted"), (1, "line_created"), (2, "line_insert_rejected")}
    assert all(r["change_id"] != 3 for r in audit)
    texts = {(r["change_id"], r["event_type"]): r["description"] for r in audit}
    assert texts[(1, "line_insert_accepted")] == "Produto 1 inserido no pedido 10"
    assert texts[(1, "line_created")] == "Pedido 10 criado com o produto 1"
    assert texts[(2, "line_insert_rejected")] == "Produto 2 não inserido no pedido 10"


def test_null_ids_render_as_empty_text(spark):
    products = products_df(spark, [(1, None)])
    orders = orders_df(spark, [order_row(10, "2000-01-01 00:00:00")])
    lines = spark.createDataFrame([], schemas.ORDER_LINES)
    changes = _line_changes(spark, [(1, "insert", 100, None, 1)])
    t = _tables(spark, products, orders, lines, changes)
    from ordergate.operators.lookups import lookup

    feed = lookup(t.line_changes, orders, "order_id", "order_id", {"ordered_at": "ordered_at"}, broadcast=False)
    from ordergate.operators import audit as A

    row = A.to_audit(feed, F.lit(A.LINE_CREATED), clock(AS_OF)).first()
    assert row["description"] == "Pedido  criado com o produto 1" and row["ordered_at"] is None


def test_delete_job_removes_only_accepted_lines(spark):
    products = products_df(spark, [(1, "2001-01-01 00:00:00"), (2, "2099-01-01 00:00:00")])
    orders = orders_df(spark, [order_row(10, "2000-01-01 00:00:00"), order_row(11, "2000-01-01 00:00:00", shipped_at="2000-01-03 00:00:00")])
    lines = spark.createDataFrame([(100, 10, 1, 1), (101, 10, 2, 1), (102, 11, 1, 1), (103, 10, 1, 1)], schemas.ORDER_LINES)
    changes = _line_changes(
        spark, [(1, "delete", 100, 10, 1), (2, "delete", 101, 10, 2), (3, "delete", 102, 11, 1), (4, "delete", 999, 10, 1)]
    )
    result = jobs.line_delete_changes(_tables(spark, products, orders, lines, changes), AS_OF)
    assert sorted(r["line_id"] for r in result.table.collect()) == [101, 102, 103]
    assert reasons(result.decisions) == {1: "ok", 2: "still_on_sale", 3: "already_shipped", 4: "ok"}
    texts = {r["change_id"]: r["description"] for r in result.audit.collect()}
    assert texts[2] == "Produto 2 não pode ser removido do pedido 10"
    assert texts[1] == "Produto 1 removido do pedido 10"


def test_repeated_product_key_fails_the_lookup(spark):
    from ordergate.operators.lookups import DuplicateParentKey

    products = products_df(spark, [(1, "2099-01-01 00:00:00"), (1, "1999-01-01 00:00:00")])
    orders = orders_df(spark, [order_row(10, "2000-01-01 00:00:00")])
    with pytest.raises(DuplicateParentKey):
        guards.guard_line_inserts(requests_df(spark, [(1, 10, 1)]), products, orders)


@pytest.mark.parametrize("max_rows", ["1", "2000000"])
def test_repeated_parent_key_fails_at_every_size(spark, max_rows):
    from ordergate.operators.lookups import DuplicateParentKey, lookup

    changes = spark.createDataFrame([(1, 7), (2, None)], "id int, parent int")
    repeated = spark.createDataFrame([(7, "a"), (7, "b"), (8, "c")], "key int, name string")
    nulls = spark.createDataFrame([(7, "a"), (None, "b"), (None, "c")], "key int, name string")
    spark.conf.set("ordergate.lookup.broadcastMaxRows", max_rows)
    try:
        with pytest.raises(DuplicateParentKey):
            lookup(changes, repeated, "parent", "key", {"name": "name"})
        found = lookup(changes, nulls, "parent", "key", {"name": "name"}).select("id", "name").collect()
        assert sorted(map(tuple, found)) == [(1, "a"), (2, None)]
    finally:
        spark.conf.unset("ordergate.lookup.broadcastMaxRows")
