"""Streams equal batch results across micro-batch splits and restarts; job
writes are idempotent; the salted lookup equals a plain join."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import oracle
from ordergate import schemas
from ordergate.operators import lookups
from ordergate.plans import jobs, reference_sql
from ordergate.sources import store
from ordergate.streaming import feeds

TABLES = ["products", "shop_orders", "order_lines", "order_inserts", "line_changes", "order_changes", "order_patches", "order_audit"]


def split_copy(src_dir: str, parts: int) -> str:
    """A copy of the shop tables where every feed is a folder of ``parts``
    files, in file order, so a stream sees several micro-batches."""
    dst = tempfile.mkdtemp(prefix="ordergate-split-")
    for name in TABLES:
        table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
        if name in ("products", "shop_orders", "order_lines"):
            shutil.copy(os.path.join(src_dir, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
            continue
        folder = os.path.join(dst, f"{name}.parquet")
        os.makedirs(folder)
        step = -(-table.num_rows // parts)
        for i in range(parts):
            path = os.path.join(folder, f"part-{i:03d}.parquet")
            pq.write_table(table.slice(i * step, step), path)
            _landed(path, i)
    return dst


def _landed(path: str, order: int) -> None:
    """Give a feed file a modification time in landing order: the file
    stream source takes files by modification time, as they arrive."""
    stamp = 1_700_000_000 + order * 60
    os.utime(path, (stamp, stamp))


@pytest.fixture(scope="module")
def split_dir(small_dir):
    return split_copy(small_dir, 4)


def test_stream_restart_adds_nothing(spark, split_dir, out_dir):
    first = feeds.stream_line_inserts(spark, split_dir, out_dir=out_dir, max_files_per_trigger=2).count()
    again = feeds.stream_line_inserts(spark, split_dir, out_dir=out_dir, max_files_per_trigger=2).count()
    assert first == again > 0


def test_job_rerun_adds_no_rows(spark, small_dir, out_dir):
    first = jobs.insert_order_lines(spark, small_dir, out_dir=out_dir)
    n_first = first.count()
    again = jobs.insert_order_lines(spark, small_dir, out_dir=out_dir)
    assert again.count() == n_first
    appended = store.read_committed(spark, f"{out_dir}/order_audit_appended", schemas.ORDER_AUDIT)
    assert appended.count() == n_first
    keys = first.groupBy("event_type", "change_id").count().where("count > 1").count()
    assert keys == 0
    quarantined = spark.read.parquet(store.committed_attempt(spark, f"{out_dir}/quarantined"))
    assert quarantined.count() > 0
    assert quarantined.where(~F.col("reason").isin("missing_product", "missing_order")).count() == 0


def test_audit_append_is_idempotent(spark, small_dir, out_dir):
    once = jobs.audit_after_append(spark, small_dir, out_dir=out_dir)
    trail = once.count()
    batch = jobs.line_insert_changes(jobs.tables(spark, small_dir)).audit
    again = store.append_new_keys(batch, once, ["event_type", "change_id"])
    assert again.count() == 0 and trail > 0


def test_write_once_skips_committed_and_ignores_partial_attempts(spark, out_dir):
    target = f"{out_dir}/t"
    os.makedirs(f"{target}/attempt=crashed")  # a half-written attempt: no _SUCCESS marker
    first = store.write_once(spark.range(5), target)
    second = store.write_once(spark.range(7), target)
    assert first == second and spark.read.parquet(first).count() == 5


def test_salted_lookup_equals_plain_join(spark):
    # One hot key holds most rows; small thresholds force the salted path.
    rows = [(i, 1 if i % 4 else (i % 13) + 2) for i in range(400)] + [(400, None), (401, 99)]
    df = spark.createDataFrame(rows, "change_id bigint, order_id bigint")
    dim = spark.createDataFrame([(k, f"v{k}") for k in range(1, 16)], "order_id bigint, v string")
    salted = lookups.lookup(
        df, dim, "order_id", "order_id", {"v": "v"}, "found", broadcast=False, salt_by=["change_id"],
        min_hot_rows=10, max_hot_keys=4, rows_per_bucket=40,
    )
    plain = df.join(dim.withColumn("found", F.lit(True)), "order_id", "left").fillna({"found": False})
    assert sorted(salted.select("change_id", "order_id", "v", "found").collect()) == sorted(
        plain.select("change_id", "order_id", "v", "found").collect()
    )
    assert lookups.hot_keys(df, "order_id", max_hot_keys=4, min_rows=10).to_pylist() == [{"order_id": 1, "rows": 300}]
    spark.conf.set("ordergate.lookup.minHotRows", "1000")
    try:
        assert lookups.hot_keys(df, "order_id").num_rows == 0
    finally:
        spark.conf.unset("ordergate.lookup.minHotRows")


@pytest.mark.parametrize("max_hot_keys", [3, 5000])
def test_many_hot_keys_equal_a_plain_join(spark, max_hot_keys):
    # Each of 2,000 keys counts as hot, with more or fewer of them split than there are.
    df = spark.range(20_000).select(F.col("id").alias("change_id"), (F.col("id") % 2000).alias("order_id"))
    dim = spark.range(0, 4000, 2).select(F.col("id").alias("order_id"), (F.col("id") * 3).alias("v"))
    found = lookups.lookup(
        df, dim, "order_id", "order_id", {"v": "v"}, "found", broadcast=False,
        min_hot_rows=5, max_hot_keys=max_hot_keys, rows_per_bucket=3,
    )
    wrong = F.col("found") != (F.col("order_id") % 2 == 0)
    wrong |= ~F.col("v").eqNullSafe(F.when(F.col("order_id") % 2 == 0, F.col("order_id") * 3))
    assert found.count() == 20_000 and found.where(wrong).count() == 0
    assert found.select("change_id").distinct().count() == 20_000


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_guard_plans_stay_in_the_jvm_and_prune_columns(spark, small_dir):
    from ordergate.plans import decisions

    plan = _plan(decisions.guard_line_inserts(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    formatted = decisions.guard_line_inserts(spark, small_dir)._jdf.queryExecution().toString()
    assert "EqualTo(op,insert)" in formatted
    assert "product_name" not in formatted.split("== Physical Plan ==")[1]


def test_audit_append_reads_only_the_batch_id_range(spark, small_dir):
    t = jobs.tables(spark, small_dir)
    batch = jobs.line_insert_changes(t).audit
    plan = _plan(store.append_new_keys(batch, t.order_audit, ["event_type", "change_id"]))
    audit_scan = [line for line in plan.splitlines() if "order_audit.parquet" in line]
    assert audit_scan and all("GreaterThanOrEqual(change_id" in line for line in audit_scan)


def test_product_lookup_is_broadcast_after_its_size_check(spark, small_dir):
    from ordergate.plans import decisions

    plan = _plan(decisions.guard_line_inserts(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def _half_feed(split_dir: str, feed: str) -> tuple[str, list[str]]:
    """A copy of the split tables whose ``feed`` folder holds only its first
    half of files; returns the copy and the files still to arrive."""
    dst = tempfile.mkdtemp(prefix="ordergate-half-")
    for name in os.listdir(split_dir):
        src = os.path.join(split_dir, name)
        if name == f"{feed}.parquet":
            continue
        if os.path.isdir(src):
            shutil.copytree(src, os.path.join(dst, name))
        else:
            shutil.copy(src, os.path.join(dst, name))
    source = os.path.join(split_dir, f"{feed}.parquet")
    files = sorted(os.listdir(source))
    os.makedirs(os.path.join(dst, f"{feed}.parquet"))
    for i, f in enumerate(files[: len(files) // 2]):
        shutil.copy(os.path.join(source, f), os.path.join(dst, f"{feed}.parquet", f))
        _landed(os.path.join(dst, f"{feed}.parquet", f), i)
    return dst, [os.path.join(source, f) for f in files[len(files) // 2 :]]
