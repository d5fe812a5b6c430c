"""Change batches run one after the other, and what a batch altered.

Feeds are worked off month by month.  Each run starts from the orders, lines and
audit trail that the run before it left, all of which lie in the run's own
folder, so a chain of runs that stopped goes on where it was and a finished one
is only read.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate import schemas
from ordergate.functions.timefns import clock
from ordergate.operators import rules as R
from ordergate.operators.lookups import fits_broadcast
from ordergate.plans import jobs
from ordergate.plans.common import output_folder, tables
from ordergate.sources import store
from ordergate.sources.tables import ShopTables

FEEDS = ("order_inserts", "line_changes", "order_changes")
FEED_OF = {"line_insert": "line_changes", "line_delete": "line_changes", "order_update": "order_changes"}


def months_of(t: ShopTables) -> list[tuple[dt.datetime, dt.datetime]]:
    """The first moment of each calendar month in which feed rows arrived, and of the month after it."""
    arrived = reduce(DataFrame.union, [t.table(name).select("arrived_at") for name in FEEDS])
    month = F.make_date(F.year("arrived_at"), F.month("arrived_at"), F.lit(1))
    found = arrived.where(F.col("arrived_at").isNotNull()).groupBy(month.alias("month")).agg(F.count("*")).select("month").collect()
    starts = sorted(dt.datetime(row.month.year, row.month.month, 1) for row in found)
    return [(start, (start + dt.timedelta(days=32)).replace(day=1)) for start in starts]


def _arrived_within(t: ShopTables, start: dt.datetime, end: dt.datetime) -> ShopTables:
    for name in FEEDS:
        arrived = F.col("arrived_at")
        t = t.with_table(name, t.table(name).where((arrived >= clock(start)) & (arrived < clock(end))))
    return t


def _after(t: ShopTables, done: jobs.ChangeBatch) -> ShopTables:
    """The shop as a finished batch left it."""
    trail = t.order_audit.unionByName(done.appended_audit)
    return t.with_table("shop_orders", done.orders).with_table("order_lines", done.lines).with_table("order_audit", trail)


def monthly_change_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Work off the change feeds in monthly runs, each starting from the tables
    that the run before it left; returns the audit rows they add to the trail.

    Each run takes the changes that arrived in its month, with the first midnight
    of the next month as its clock, and writes to a folder of its own.
    """
    feeds = t = tables(spark, data_dir)
    out = output_folder(spark, "monthly_change_batches", out_dir, data_dir=data_dir)
    added = []
    for start, end in months_of(feeds):
        done = jobs.run_change_batch(_arrived_within(t, start, end), f"{out}/{start:%Y-%m}", end)
        added.append(done.appended_audit)
        t = _after(t, done)
    return reduce(DataFrame.unionByName, added, spark.createDataFrame([], schemas.ORDER_AUDIT))


# --- changes that wait for their order or product ---------------------------------

JUDGED = "change_kind string, change_id bigint, reason string, judged_at timestamp_ntz"


def _with_pending(month: ShopTables, feeds: ShopTables, pending: DataFrame) -> ShopTables:
    """The month's changes together with the pending ones, taken from the whole feeds."""
    for name in ("line_changes", "order_changes"):
        ids = pending.where(F.col("change_kind").isin(*[kind for kind, feed in FEED_OF.items() if feed == name])).select("change_id")
        waiting = feeds.table(name).join(F.broadcast(ids) if fits_broadcast(ids) else ids, "change_id", "left_semi")
        month = month.with_table(name, month.table(name).unionByName(waiting))
    return month


def retry_quarantined_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly runs in which changes whose order or product was missing are taken
    up again by every later run, until the missing row has come; reports what
    became of each."""
    feeds = t = tables(spark, data_dir)
    out = output_folder(spark, "retry_quarantined_changes", out_dir, data_dir=data_dir)
    pending, judged = spark.createDataFrame([], JUDGED), []
    for start, end in months_of(feeds):
        run = f"{out}/{start:%Y-%m}"
        done = jobs.run_change_batch(_with_pending(_arrived_within(t, start, end), feeds, pending), run, end)
        decided = reduce(
            DataFrame.union,
            [rows.select(F.lit(kind).alias("change_kind"), "change_id", "reason", clock(end).alias("judged_at")) for kind, rows in done.decisions.items()],
        )
        missing = F.col("reason").isin(*R.MISSING_REASONS)
        # What this run took up again, and what it sets aside for the next.
        again = decided.join(pending.select("change_kind", "change_id"), ["change_kind", "change_id"], "left_semi").where(~missing)
        followed = store.write_table(again.unionByName(decided.where(missing)), f"{run}/followed", pending.schema)
        pending = followed.where(missing)
        judged.append(followed)
        t = _after(t, done)
    settled = F.min(F.when(~F.col("reason").isin(*R.MISSING_REASONS), F.col("judged_at")))
    return (
        reduce(DataFrame.unionByName, judged, spark.createDataFrame([], JUDGED))
        .groupBy("change_kind", "change_id")
        .agg(F.min("judged_at").alias("pending_since"), settled.alias("settled_at"), F.max_by("reason", "judged_at").alias("reason"))
    )


# --- what a batch altered ---------------------------------------------------------


def _rows_with(table: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    return table.join(F.broadcast(keys) if fits_broadcast(keys) else keys, key, "left_semi").select(*table.columns)


def altered_rows(before: DataFrame, after: DataFrame, key: str, touched: DataFrame) -> DataFrame:
    """Rows that only one of two states of a table holds, repeats counting, as
    ``image`` ``before`` or ``after``.  Only rows whose ``key`` is among those
    ``touched`` are compared, so the table is filtered where it lies."""
    keys = touched.where(F.col(key).isNotNull()).distinct()
    old, new = _rows_with(before, key, keys), _rows_with(after, key, keys)
    return old.exceptAll(new).withColumn("image", F.lit("before")).unionByName(new.exceptAll(old).withColumn("image", F.lit("after")))


def with_altered_rows(table: DataFrame, altered: DataFrame, name: str, key: str) -> DataFrame:
    """A copy of a table brought up to date from the altered rows alone."""
    rows = altered.where(F.col("table_name") == name)
    images = {image: rows.where(F.col("image") == image).select(*table.columns) for image in ("before", "after")}
    keys = images["before"].select(key).distinct()
    keys = F.broadcast(keys) if fits_broadcast(keys) else keys
    kept = _rows_with(table, key, keys).exceptAll(images["before"])
    return table.join(keys, key, "left_anti").select(*table.columns).unionByName(kept).unionByName(images["after"])


def net_batch_changes(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """What one batch of all change kinds altered in the stored orders and order
    lines, as rows before and after it.

    Also writes copies of both tables that are brought up to date from these rows.
    """
    t = tables(spark, data_dir)
    out = output_folder(spark, "net_batch_changes", out_dir, data_dir=data_dir, as_of=as_of)
    done = jobs.run_change_batch(t, f"{out}/batch", as_of)
    accepted = {kind: rows.where("accepted") for kind, rows in done.decisions.items()}
    orders = done.new_orders.select("order_id").union(accepted["order_update"].select("target_id"))
    lines = accepted["line_insert"].select("line_id").union(accepted["line_delete"].select("line_id"))
    altered = (
        altered_rows(t.shop_orders, done.orders, "order_id", orders)
        .withColumn("table_name", F.lit("shop_orders"))
        .unionByName(altered_rows(t.order_lines, done.lines, "line_id", lines).withColumn("table_name", F.lit("order_lines")), allowMissingColumns=True)
    )
    columns = ["table_name", "image", "line_id", "product_id", "quantity", *schemas.ORDER_COLUMNS]
    altered = store.write_table(altered.select(*columns), f"{out}/altered_rows", altered.select(*columns).schema)
    for name, key in (("shop_orders", "order_id"), ("order_lines", "line_id")):
        store.write_once(with_altered_rows(t.table(name), altered, name, key), f"{out}/copies/{name}")
    return altered
