"""The orders' history and the replay in event order, against a plain replay that
takes one change at a time."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
import shop

from ordergate import schemas
from ordergate.operators import asof
from ordergate.plans import history
from ordergate.sources import store
from ordergate.streaming import feeds


def rows_of(spark, target: str, schema) -> list[tuple]:
    return sorted((tuple(row) for row in store.read_committed(spark, target, schema).collect()), key=repr)


def check_replay(spark, folder: str, out: str) -> None:
    wanted = shop.replay_one_at_a_time(shop.read_tables(spark, folder))
    audit = sorted((tuple(row) for row in history.replay_shop_changes(spark, folder, out_dir=out).collect()), key=repr)
    orders, lines, logged = wanted.rows()
    assert audit == logged
    assert rows_of(spark, f"{out}/shop_orders", schemas.SHOP_ORDERS) == orders
    assert rows_of(spark, f"{out}/order_lines", schemas.ORDER_LINES) == lines


@pytest.mark.parametrize("seed", range(6))
def test_replay_equals_one_change_at_a_time(spark, out_dir, seed):
    folder = shop.write_tables(spark, f"{out_dir}/tables", shop.made_up_shop(seed))
    check_replay(spark, folder, f"{out_dir}/out")


def test_replay_of_the_small_shop(spark, small_dir, out_dir):
    check_replay(spark, small_dir, out_dir)


def test_replay_sets_aside_what_it_cannot_judge(spark, out_dir):
    tables = shop.made_up_shop(3)
    folder = shop.write_tables(spark, f"{out_dir}/tables", tables)
    audit = history.replay_shop_changes(spark, folder, out_dir=f"{out_dir}/out")
    path = lambda name: store.committed_attempt(spark, f"{out_dir}/out/{name}")
    refused = spark.read.parquet(path("refused_orders"))
    taken = spark.read.parquet(path("new_orders")).count()
    assert refused.where("cause is null").count() == 0
    assert refused.count() + taken == len(set(tables["order_inserts"]))
    missing = [spark.read.parquet(path(f"quarantined_{name}")).count() for name in ("line_changes", "order_updates")]
    judged = audit.where("event_type != 'line_created'").count()
    assert all(missing) and sum(missing) + judged == len(set(tables["line_changes"])) + len(set(tables["order_changes"]))
    appended = spark.read.parquet(path("order_audit_appended"))
    assert appended.join(spark.createDataFrame(tables["order_audit"], schemas.ORDER_AUDIT), ["change_id", "event_type"]).count() == 0


def versions_one_at_a_time(tables: dict) -> dict[int, list[tuple]]:
    current = shop.Shop(tables)
    found = {key: [(0, None, None, tuple(order.values()))] for key, order in current.orders.items()}
    for row in sorted(set(tables["order_changes"])):
        if current.update_order(row, row[1]) == "ok":
            versions = found[row[3]]
            versions.append((len(versions), row[0], row[1], tuple(current.orders[row[3]].values())))
    return found


@pytest.mark.parametrize("chunk", [1 << 16, 7])
def test_order_versions(spark, out_dir, monkeypatch, chunk):
    monkeypatch.setattr(history.RP, "CHUNK_WIDTH", chunk)
    tables = shop.made_up_shop(11, changes=400)
    folder = shop.write_tables(spark, f"{out_dir}/tables", tables)
    found = defaultdict(list)
    for row in history.order_version_history(spark, folder).orderBy("order_id", "version").collect():
        found[row.order_id].append(row)
    wanted = versions_one_at_a_time(tables)
    assert max(map(len, wanted.values())) > 5
    assert found.keys() == wanted.keys()
    for key, versions in found.items():
        images = [tuple(row[name] for name in schemas.ORDER_COLUMNS) for row in versions]
        assert [(row.version, row.change_id, row.valid_from, image) for row, image in zip(versions, images, strict=True)] == wanted[key]
        assert [row.valid_to for row in versions] == [*(row.valid_from for row in versions[1:]), None]


def test_order_versions_of_the_small_shop_keep_their_laws(spark, small_dir, out_dir):
    history.order_version_history(spark, small_dir, out_dir=out_dir)
    versions = spark.read.parquet(store.committed_attempt(spark, f"{out_dir}/order_versions")).collect()
    accepted = defaultdict(int)
    for row in spark.read.parquet(store.committed_attempt(spark, f"{out_dir}/decisions")).where("accepted").collect():
        accepted[row.target_id] += 1
    by_order = defaultdict(list)
    for row in versions:
        by_order[row.order_id].append(row)
    for key, rows in by_order.items():
        rows.sort(key=lambda row: row.version)
        assert [row.version for row in rows] == list(range(accepted[key] + 1))
        assert all(row.shipped_at is None for row in rows[:-1])


def test_versions_are_found_across_days_and_not_at_their_own_moment(spark):
    versions = [(1, 1, 0, "a", 10), (1, 1, 5, "b", 15), (1, 3, 30, None, 30), (2, 2, 20, "c", 20)]
    rows = [(1, 0, -1, "before"), (1, 1, 0, "same"), (1, 1, 1, "next"), (1, 2, 20, "later day"), (1, 3, 31, "null"), (2, 9, 99, "far"), (None, 1, 1, "none")]
    found = asof.as_of(
        spark.createDataFrame(rows, "key int, day int, at int, row string"),
        spark.createDataFrame(versions, "key int, day int, at int, value string, size int"),
        "key", ["at"], "day", "seen",
    )
    assert {row.row: row.seen and tuple(row.seen) for row in found.collect()} == {
        "before": None, "same": None, "next": ("a", 10), "later day": ("b", 15), "null": (None, 30), "far": ("c", 20), "none": None,
    }


def arrival_order(tables: dict) -> list[tuple]:
    """Updates in order of arrival, at few different moments, each delivered in no order of its own."""
    moments = [shop.START + shop.dt.timedelta(hours=at) for at in range(9)]
    rows = [(row[0], row[1], moments[(row[0] * 7 + row[0] // 5) % 9], *row[3:]) for row in tables["order_changes"]]
    return sorted(rows, key=lambda row: (row[2], row[0] * 37 % 101))


def stream_one_at_a_time(tables: dict, feed: list[tuple]) -> tuple[list, list, list]:
    """Decisions, audit rows and final orders of a feed of which late changes are left out."""
    changes, current, start = sorted(set(feed)), shop.Shop(tables), shop.Shop(tables).orders
    decisions = []
    for row in changes:
        if any(other[3] == row[3] and other[0] > row[0] and other[2] < row[2] for other in changes):
            decisions.append((row[0], row[3], "late", False))
        else:
            reason = current.update_order(row, shop.seconds(row[1]))
            decisions.append((row[0], row[3], reason, reason == "ok"))
    audit = [(*row[:4], start[row[2]]["ordered_at"], *row[5:]) for row in current.audit]
    return decisions, sorted(audit), current.rows()[0]


@pytest.mark.parametrize("cuts", [[], [40], [1, 30, 31]])
def test_order_updates_do_not_depend_on_where_a_stream_is_cut(spark, out_dir, cuts):
    tables = shop.made_up_shop(21, changes=160)
    tables["order_changes"] = feed = arrival_order(tables)
    folder = shop.write_tables(spark, f"{out_dir}/tables", {**tables, "order_changes": []})
    landing = os.path.join(folder, "order_changes.parquet")
    decisions, audit, orders = stream_one_at_a_time(tables, feed)
    bounds = [0, *cuts, len(feed)]
    assert any(feed[cut - 1][2] == feed[cut][2] for cut in cuts) or not cuts
    # The stream stops and starts again after every file.
    for start, end in zip(bounds, bounds[1:], strict=False):
        spark.createDataFrame(feed[start:end], schemas.ORDER_CHANGES).coalesce(1).write.mode("append").parquet(landing)
        found = feeds.stream_order_updates(spark, folder, out_dir=f"{out_dir}/out")
    assert sorted(map(tuple, found.collect())) == decisions
    logged = feeds.stream_order_updates_audit(spark, folder, out_dir=f"{out_dir}/out")
    assert sorted(map(tuple, logged.collect())) == audit
    last = store.read_latest_version(spark, f"{out_dir}/out/open/orders", 1 << 62, schemas.SHOP_ORDERS)
    assert sorted(map(tuple, last.collect()), key=repr) == orders
