"""Operator-level checks: one decision per change, failing on missing
parents, holding rows to a table's limits, and the small column helpers.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordergate import schemas
from ordergate.functions.timefns import add_days, elapsed, start_of_day
from ordergate.operators import changes as C
from ordergate.operators import lookups
from ordergate.plans import decisions, jobs
from ordergate.plans.common import line_feed, order_change_feed, tables


@pytest.mark.parametrize(
    "query,feed",
    [
        (decisions.guard_line_inserts, lambda t: line_feed(t, "insert")),
        (decisions.guard_line_deletes, lambda t: line_feed(t, "delete")),
        (decisions.guard_line_deletes_strict, lambda t: line_feed(t, "delete")),
        (decisions.guard_order_updates, order_change_feed),
        (decisions.guard_order_updates_strict, order_change_feed),
    ],
)
def test_every_change_gets_exactly_one_decision(spark, small_dir, query, feed):
    decided = query(spark, small_dir)
    distinct = feed(tables(spark, small_dir)).count()
    assert decided.count() == distinct == decided.select("change_id").distinct().count()
    assert decided.where(F.col("reason").isNull() | F.col("accepted").isNull()).count() == 0
    assert decided.where(F.col("accepted") != (F.col("reason") == "ok")).count() == 0


def test_blocked_changes_leave_the_table_alone(spark, small_dir):
    t = tables(spark, small_dir)
    result = jobs.line_delete_changes(t)
    removed = t.order_lines.join(result.table, "line_id", "left_anti")
    accepted = result.decisions.where("accepted").select("line_id")
    assert removed.join(accepted, "line_id", "left_anti").count() == 0


def test_on_missing_error_fails_the_job(spark, small_dir, out_dir):
    with pytest.raises(Exception, match="missing product or order"):
        jobs.insert_order_lines(spark, small_dir, out_dir=out_dir, on_missing="error").collect()


def test_lookup_required_error_names_the_key(spark):
    df = spark.createDataFrame([(1, 10), (2, 99)], "change_id bigint, order_id bigint")
    dim = spark.createDataFrame([(10, "x")], "order_id bigint, v string")
    ok = lookups.lookup_required(df.where("order_id = 10"), dim, "order_id", "order_id", {"v": "v"}, "found", "error", broadcast=True)
    assert ok.collect()[0]["v"] == "x"
    with pytest.raises(Exception, match="no parent row for order_id = 99"):
        lookups.lookup_required(df, dim, "order_id", "order_id", {"v": "v"}, "found", "error", broadcast=True).collect()


def test_conform_table_flags_long_text_and_missing_keys(spark):
    long_text = "é" * 501  # 501 characters, 1002 bytes
    rows = [
        (1, "line_created", 5, None, None, dt.datetime(2026, 1, 1), "ok"),
        (2, "line_created", 5, None, None, dt.datetime(2026, 1, 1), long_text),
        (3, "line_created", None, None, None, dt.datetime(2026, 1, 1), "é" * 500),
    ]
    df = spark.createDataFrame(rows, schemas.ORDER_AUDIT)
    good, bad = C.conform_table(df, schemas.ORDER_AUDIT, {"description": 500}, schemas.AUDIT_REQUIRED)
    assert [r["change_id"] for r in good.collect()] == [1]
    problems = {r["change_id"]: r["problems"] for r in bad.collect()}
    assert problems == {2: ["too_long:description"], 3: ["missing:order_id"]}


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, dt.datetime(2026, 1, 2, 13, 5)), (2, None)], "k bigint, ts timestamp_ntz")
    out = C.set_columns(df, {"ts": F.lit(None), "k": F.col("k") + 1}).collect()
    assert [tuple(r) for r in out] == [(2, None), (3, None)]
    assert C.set_columns(df, {"ts": F.lit(None)}).schema["ts"].dataType == schemas.TS
    row = C.select_by_key(df, "k", 1, ["ts"]).select(
        start_of_day("ts").alias("d"), add_days("ts", 410).alias("a"), elapsed(F.lit(dt.datetime(2026, 1, 1)), F.col("ts")).alias("e")
    ).first()
    assert row["d"] == dt.datetime(2026, 1, 2)
    assert row["a"] == dt.datetime(2027, 2, 16, 13, 5)
    assert row["e"] == dt.timedelta(days=1, hours=13, minutes=5)


def test_command_line_runs_a_query_and_writes_it(spark, small_dir):
    import os
    import tempfile

    from ordergate.__main__ import main

    target = os.path.join(tempfile.mkdtemp(prefix="ordergate-cli-"), "result")
    main(["sale_window_violations", small_dir, "--show", "0", "--out", target])
    written = spark.read.parquet(target)
    assert written.columns == ["product_id", "problem"]
    assert written.count() == expected_violations(spark, small_dir)


def expected_violations(spark, small_dir):
    from ordergate.plans.reports import sale_window_violations

    return sale_window_violations(spark, small_dir).count()
