"""Small shops made up at random for the tests, and a plain replay of their
changes, one at a time, to compare with."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from ordergate import schemas
from ordergate.operators.audit import MESSAGES

START = dt.datetime(2026, 3, 30, 12)
ORDER = schemas.ORDER_COLUMNS


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    for name, schema in schemas.TABLE_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def read_tables(spark, folder: str) -> dict[str, list[tuple]]:
    return {
        name: [tuple(row) for row in spark.read.schema(schema).parquet(f"{folder}/{name}.parquet").collect()]
        for name, schema in schemas.TABLE_SCHEMAS.items()
    }


def made_up_shop(seed: int, changes: int = 120) -> dict[str, list[tuple]]:
    """Few orders with many changes, many of them at the same moment."""
    rnd = random.Random(seed)
    moment = lambda: START + dt.timedelta(hours=rnd.randrange(60), seconds=rnd.randrange(3) / 2)
    maybe = lambda value: value if rnd.random() < 0.7 else None

    def order(order_id):
        shipped = moment() if rnd.random() < 0.12 else None
        code = rnd.choice([None, None, None, "c1"])
        row = [order_id, maybe(START), shipped, None, maybe(1), maybe("ann"), code, maybe(Decimal("1.50")), 2, None, None, None]
        return (*row, rnd.choice("ab"))

    products = [(p, f"p{p}", None, rnd.choice([None, moment(), START, START - dt.timedelta(days=9)])) for p in range(4)]
    inserts, lines, updates = [], [], []
    for at in range(changes):
        when, arrived = moment(), moment() + dt.timedelta(days=rnd.randrange(40))
        kind = rnd.randrange(5)
        if kind == 0:
            new = order(rnd.choice([None, *range(4, 12)]))
            inserts.append((new[0], when, arrived, *new[1:]))
        elif kind < 3:
            op = rnd.choice(["insert", "delete"])
            lines.append((at, op, when, arrived, rnd.randrange(12), rnd.choice([None, *range(12)]), rnd.choice([None, *range(5)]), 1))
        else:
            target = rnd.randrange(10)
            updates.append((at, when, arrived, target, *order(rnd.choice([target, target, target, None, 3]))))
    return {
        "products": products,
        "shop_orders": [order(o) for o in range(6)],
        "order_lines": [(line, rnd.randrange(6), rnd.randrange(4), 1) for line in range(5)],
        "order_inserts": inserts + inserts[:3],
        "line_changes": lines + lines[:3],
        "order_changes": updates + updates[:3],
        "order_audit": [(lines[0][0], "line_insert_accepted", 1, 1, None, START, "an older row")] if lines else [],
    }


def seconds(time: dt.datetime | None) -> dt.datetime | None:
    return time and time.replace(microsecond=0)


class Shop:
    """The stored tables of a shop, changed in place."""

    def __init__(self, tables: dict[str, list[tuple]]) -> None:
        self.sale_end = {row[0]: row[3] for row in tables["products"]}
        self.orders = {row[0]: dict(zip(ORDER, row, strict=True)) for row in tables["shop_orders"]}
        self.lines = list(tables["order_lines"])
        self.audit: list[tuple] = []

    def log(self, change, event, order, product, ordered_at, now) -> None:
        ids = {"o": "" if order is None else order, "p": "" if product is None else product}
        self.audit.append((change, event, order, product, ordered_at, now, MESSAGES[event].format(**ids)))

    def add_order(self, row: tuple, now: dt.datetime) -> None:
        new = dict(zip(ORDER, (row[0], *row[3:]), strict=True))
        self.orders[row[0]] = {**new, "ordered_at": now, "shipped_at": None, "received_at": None, "confirmation_code": None}

    def change_line(self, row: tuple, now: dt.datetime) -> str:
        change, op, _, _, line, order_id, product, quantity = row
        order = self.orders.get(order_id)
        if product not in self.sale_end:
            return "missing_product"
        if order is None:
            return "missing_order"
        end = seconds(self.sale_end[product])
        if op == "insert":
            reason = "sale_ended" if end and order["ordered_at"] and end <= seconds(order["ordered_at"]) else "ok"
        else:
            reason = "already_shipped" if order["shipped_at"] else "still_on_sale" if end and end >= now else "ok"
        outcome = "accepted" if reason == "ok" else "rejected"
        self.log(change, f"line_{op}_{outcome}", order_id, product, order["ordered_at"], now)
        if reason == "ok" and op == "insert":
            self.log(change, "line_created", order_id, product, order["ordered_at"], now)
            self.lines.append((line, order_id, product, quantity))
        elif reason == "ok":
            self.lines = [kept for kept in self.lines if kept[0] != line]
        return reason

    def update_order(self, row: tuple, now: dt.datetime) -> str:
        change, target, new = row[0], row[3], dict(zip(ORDER, row[4:], strict=True))
        order = self.orders.get(target)
        if order is None:
            return "missing_order"
        clash = any(order[c] is not None and new[c] is not None and order[c] != new[c] for c in schemas.PROTECTED_ORDER_COLUMNS)
        reason = "already_shipped" if order["shipped_at"] else "protected_column" if clash else "ok"
        event = {"ok": "accepted", "already_shipped": "shipped", "protected_column": "protected"}[reason]
        self.log(change, f"order_update_{event}", target, None, order["ordered_at"], now)
        if reason == "ok":
            self.orders[target] = {**new, "order_id": target}
        return reason

    def rows(self) -> tuple[list, list, list]:
        """Orders, lines and audit rows, each in a fixed order."""
        return tuple(sorted(rows, key=repr) for rows in ([tuple(o.values()) for o in self.orders.values()], self.lines, self.audit))


def replay_one_at_a_time(tables: dict[str, list[tuple]]) -> Shop:
    shop = Shop(tables)
    inserts = set(tables["order_inserts"])
    together = [(row[0], row[1]) for row in inserts]
    turns = [(row[1], 0, 0, row) for row in inserts]
    turns += [(row[2], 1, row[0], row) for row in set(tables["line_changes"])]
    turns += [(row[1], 2, row[0], row) for row in set(tables["order_changes"])]
    for when, kind, _, row in sorted(turns, key=lambda turn: turn[:3]):
        if kind == 1:
            shop.change_line(row, seconds(when))
        elif kind == 2:
            shop.update_order(row, seconds(when))
        elif row[0] is not None and row[0] not in shop.orders and together.count((row[0], when)) == 1:
            shop.add_order(row, seconds(when))
    return shop
