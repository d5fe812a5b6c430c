"""Structured Streaming versions of the change jobs.

Feeds are read with ``readStream`` and a fixed schema.  Progress lives in a
checkpoint folder, so a query restarted after a stop resumes where it left
off.  Redelivered changes are removed by streaming ``dropDuplicates`` on the
change id (its state is part of the checkpoint), so a copy arriving in a
later micro-batch is still counted once.

Guards need lookups against the stored tables; they run per micro-batch in
``foreachBatch``, where the batch is an ordinary DataFrame and the batch
operators apply unchanged.  Each micro-batch writes its outputs under a
``batch=<id>`` folder with :func:`ordergate.sources.store.write_once`, so a
micro-batch replayed after a failure (same id, same rows) adds nothing.

On a stream, the clock of each change is its own ``event_at`` cut to whole
seconds, so a replay of the feed gives the same result whatever the
micro-batch boundaries.

Each query function takes ``(spark, data_dir)``, runs the stream over the
available input (``trigger(availableNow=True)``) and returns what its sink
holds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordergate import schemas
from ordergate.functions.timefns import start_of_day, whole_seconds
from ordergate.operators import guards, lookups
from ordergate.operators import replay as RP
from ordergate.operators import rules as R
from ordergate.plans import jobs
from ordergate.plans.common import AUDIT_KEY, output_folder, tables
from ordergate.sources import store
from ordergate.sources.tables import table_path

DECISION_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("target_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("accepted", T.BooleanType()),
    ]
)
PATCH_DECISION_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("set_col", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("accepted", T.BooleanType()),
    ]
)
COUNT_SCHEMA = T.StructType(
    [
        T.StructField("op", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
        T.StructField("changes", T.LongType()),
    ]
)


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream with a fixed schema.

    A table stored as a folder is streamed file by file as files land in it;
    a table stored as one file is streamed from its parent folder, filtered
    to that file name.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if store.is_dir(spark, path):
        return reader.load(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).load(parent)


def event_clock(col: str = "event_at") -> F.Column:
    """A change's own clock: its event time cut to whole seconds."""
    return whole_seconds(F.col(col))


def hour_of(col: str) -> F.Column:
    """The hour a timestamp falls in, without zone conversion."""
    ts = F.col(col)
    return start_of_day(ts) + F.make_dt_interval(F.lit(0), F.hour(ts))


def run_available(df: DataFrame, checkpoint: str, sink: Callable | str, output_mode: str = "append") -> None:
    """Process everything available, then stop.  ``sink`` is a folder for a
    Parquet file sink or a ``foreachBatch`` function."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if callable(sink):
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format("parquet").option("path", sink)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def landed(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write a micro-batch's rows once under its id and read them back.

    Plans built on the micro-batch itself run without adaptive execution, so
    every shuffle would use the full shuffle partition count; on the written
    copy the guards and replays plan as ordinary batch queries.  The copy is
    also a durable record of what each micro-batch received.
    """
    parallelism = batch.sparkSession.sparkContext.defaultParallelism
    return store.write_table(batch.coalesce(parallelism), store.version_folder(root, batch_id), batch.schema)


# --- stateless and guard streams -------------------------------------------------


def stream_new_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Stamp proposed new orders as they arrive, each at its own event time."""
    out = output_folder(spark, "stream_new_orders", out_dir, data_dir=data_dir)
    feed = read_stream(spark, table_path(data_dir, "order_inserts"), schemas.ORDER_INSERTS, max_files_per_trigger)
    stamped = jobs.stamp(feed, event_clock()).select(*schemas.ORDER_COLUMNS, "event_at", "arrived_at")
    run_available(stamped, f"{out}/_checkpoint", f"{out}/orders")
    return spark.read.schema(stamped.schema).parquet(f"{out}/orders")


def _line_guard_stream(
    spark: SparkSession,
    data_dir: str,
    op: str,
    job: str,
    out_dir: str | None,
    max_files_per_trigger,
) -> DataFrame:
    """Guard and log line changes of one kind as they arrive."""
    out = output_folder(spark, job, out_dir, data_dir=data_dir)
    t = tables(spark, data_dir)
    products, orders = t.products, t.shop_orders
    feed = read_stream(spark, table_path(data_dir, "line_changes"), schemas.LINE_CHANGES, max_files_per_trigger)
    distinct = feed.where(F.col("op") == op).dropDuplicates(["change_id"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = landed(batch, f"{out}/_input", batch_id)
        # Decide once and write the decisions; the batch's outputs are read
        # from that copy instead of repeating the lookups.
        if op == "insert":
            decided_df = guards.guard_line_inserts(batch, products, orders)
        else:
            decided_df = guards.guard_line_deletes(batch, products, orders, event_clock())
        decided = store.write_table(decided_df, store.version_folder(f"{out}/_decided", batch_id), decided_df.schema)
        if op == "insert":
            audit = jobs.line_insert_audit(decided, event_clock())
            stored = decided.where(F.col("accepted")).select(*schemas.ORDER_LINES.fieldNames())
            store.write_version(stored, f"{out}/order_lines_added", batch_id)
        else:
            audit = jobs.line_delete_audit(decided, event_clock())
            removed = decided.where(F.col("accepted")).select("line_id")
            store.write_version(removed, f"{out}/order_lines_removed", batch_id)
        missing = decided.where(F.col("reason").isin(*R.MISSING_REASONS))
        store.write_version(missing, f"{out}/quarantined", batch_id)
        store.write_version(audit, f"{out}/audit", batch_id)

    run_available(distinct, f"{out}/_checkpoint", per_batch)
    return store.read_versions(spark, f"{out}/audit", schemas.ORDER_AUDIT)


def stream_line_inserts(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Guard and log proposed line inserts as they arrive; accepted lines are
    appended to the lines store."""
    return _line_guard_stream(spark, data_dir, "insert", "stream_line_inserts", out_dir, max_files_per_trigger)


def stream_line_deletes(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Guard and log proposed line deletes as they arrive."""
    return _line_guard_stream(spark, data_dir, "delete", "stream_line_deletes", out_dir, max_files_per_trigger)


def stream_audit_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Append audit rows from a stream so that each event lands exactly once:
    retried copies are dropped by key, and the file sink commits each
    micro-batch exactly once through its checkpoint."""
    out = output_folder(spark, "stream_audit_sink", out_dir, data_dir=data_dir)
    feed = read_stream(spark, table_path(data_dir, "order_audit"), schemas.ORDER_AUDIT, max_files_per_trigger)
    distinct = feed.dropDuplicates(AUDIT_KEY)
    run_available(distinct, f"{out}/_checkpoint", f"{out}/order_audit")
    return spark.read.schema(schemas.ORDER_AUDIT).parquet(f"{out}/order_audit")


def stream_decision_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Line change decisions per op, event hour and reason, kept up to date
    as changes arrive (late arrivals count in their event hour)."""
    out = output_folder(spark, "stream_decision_counts", out_dir, data_dir=data_dir)
    t = tables(spark, data_dir)
    products, orders = t.products, t.shop_orders
    feed = read_stream(spark, table_path(data_dir, "line_changes"), schemas.LINE_CHANGES, max_files_per_trigger)
    distinct = feed.dropDuplicates(["change_id"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = landed(batch, f"{out}/_input", batch_id)
        inserts = guards.guard_line_inserts(batch.where(F.col("op") == "insert"), products, orders)
        deletes = guards.guard_line_deletes(batch.where(F.col("op") == "delete"), products, orders, event_clock())
        decided = inserts.select("op", "event_at", "reason").unionByName(deletes.select("op", "event_at", "reason"))
        counts = decided.groupBy("op", hour_of("event_at").alias("window_start"), "reason").agg(
            F.count(F.lit(1)).alias("changes")
        )
        previous = store.read_latest_version(spark, f"{out}/counts", batch_id, COUNT_SCHEMA)
        if previous is not None:
            counts = (
                previous.unionByName(counts)
                .groupBy("op", "window_start", "reason")
                .agg(F.sum("changes").cast("long").alias("changes"))
            )
        store.write_version(counts, f"{out}/counts", batch_id)

    run_available(distinct, f"{out}/_checkpoint", per_batch)
    latest = store.read_latest_version(spark, f"{out}/counts", 1 << 62, COUNT_SCHEMA)
    return latest if latest is not None else spark.createDataFrame([], COUNT_SCHEMA)


# --- stateful order streams -----------------------------------------------------

PROGRESS_SCHEMA = T.StructType([T.StructField("key", T.LongType()), T.StructField("max_id", T.LongType())])


@dataclass(frozen=True)
class OrderStream:
    """What sets one stream of order changes apart from another.

    ``decide`` replays changes against orders, ``apply`` gives the orders after
    them, and ``audit`` the rows to log, judged with the orders that the stream
    started from.
    """

    job: str
    feed: str
    schema: T.StructType
    key: str
    id_col: str
    decision: T.StructType
    decide: Callable[[DataFrame, DataFrame], DataFrame]
    apply: Callable[[DataFrame, DataFrame], DataFrame]
    audit: Callable[[DataFrame, DataFrame], DataFrame] | None = None


def late_in_stream(batch: DataFrame, progress: DataFrame | None, key: str, id_col: str) -> DataFrame:
    """Flag as ``late`` the changes overtaken by a greater id of the same key that
    arrived strictly earlier, among these rows or among those ``progress`` sums up."""
    within = RP.late_changes(batch, key, id_col).select(id_col, F.col("overtaken_by").alias("__within"))
    flagged = batch.join(within, on=id_col, how="left")
    late = F.col("__within").isNotNull()
    if progress is not None:
        flagged = flagged.join(progress.withColumnRenamed("key", key), on=key, how="left")
        late = late | F.coalesce(F.col("max_id") > F.col(id_col), F.lit(False))
    return flagged.select(*batch.columns, late.alias("late"))


def next_progress(batch: DataFrame, progress: DataFrame | None, key: str, id_col: str) -> DataFrame:
    """The greatest id of each key so far."""
    rows = batch.select(F.col(key).alias("key"), F.col(id_col).alias("max_id"))
    rows = rows if progress is None else rows.unionByName(progress)
    return rows.groupBy("key").agg(F.max("max_id").alias("max_id"))


def settle(stream: OrderStream, rows: DataFrame, root: str, into: str, batch_id: int, start: DataFrame) -> None:
    """Decide ``rows`` against the orders that the versions before ``batch_id``
    under ``root`` left, and write all that follows as that version of ``into``.

    The decisions are written last and mark the version as done.
    """
    spark = start.sparkSession
    orders = store.read_latest_version(spark, f"{root}/orders", batch_id, schemas.SHOP_ORDERS) or start
    progress = store.read_latest_version(spark, f"{root}/progress", batch_id, PROGRESS_SCHEMA)
    flagged_df = late_in_stream(rows, progress, stream.key, stream.id_col)
    flagged = store.write_table(flagged_df, store.version_folder(f"{into}/_flagged", batch_id), flagged_df.schema)
    decided_df = stream.decide(flagged.where(~F.col("late")).drop("late"), orders)
    decided = store.write_table(decided_df, store.version_folder(f"{into}/_decided", batch_id), decided_df.schema)
    store.write_version(next_progress(flagged, progress, stream.key, stream.id_col), f"{into}/progress", batch_id)
    store.write_version(stream.apply(orders, decided), f"{into}/orders", batch_id)
    if stream.audit is not None:
        store.write_version(stream.audit(decided, start), f"{into}/audit", batch_id)
    late = flagged.where(F.col("late")).withColumns({"reason": F.lit(R.LATE), "accepted": F.lit(False)})
    columns = stream.decision.fieldNames()
    store.write_version(decided.select(*columns).unionByName(late.select(*columns)), f"{into}/decisions", batch_id)


def run_order_stream(stream: OrderStream, spark: SparkSession, data_dir: str, out_dir: str | None, max_files_per_trigger=None) -> str:
    """Replay a feed of order changes as it arrives; returns the output folder.

    Changes that arrive at one moment are replayed together, in the order of
    their ids.  A micro-batch may end within such a moment, so the changes of the
    newest moment stay open and join the next micro-batch.  When the input is used
    up, those still open are settled under ``open/``, on top of what is final; if
    more input comes later, they are taken up again.  So the result is the same
    wherever a feed, delivered in order of arrival, is cut.
    """
    out = output_folder(spark, stream.job, out_dir, data_dir=data_dir)
    start = tables(spark, data_dir).shop_orders
    feed = read_stream(spark, table_path(data_dir, stream.feed), stream.schema, max_files_per_trigger)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if store.committed_attempt(spark, store.version_folder(f"{out}/decisions", batch_id)) is not None:
            return
        rows = landed(batch, f"{out}/_input", batch_id)
        still_open = store.read_latest_version(spark, f"{out}/_newest", batch_id, stream.schema)
        rows = rows if still_open is None else rows.unionByName(still_open)
        newest = F.lit(rows.agg(F.max("arrived_at")).first()[0])
        store.write_version(rows.where(F.col("arrived_at") == newest), f"{out}/_newest", batch_id)
        settle(stream, rows.where(F.col("arrived_at") < newest), out, out, batch_id, start)

    run_available(feed.dropDuplicates([stream.id_col]), f"{out}/_checkpoint", per_batch)
    versions = store.committed_versions(spark, f"{out}/decisions")
    if versions:
        after = versions[-1][0] + 1
        if store.committed_attempt(spark, store.version_folder(f"{out}/open/decisions", after)) is None:
            newest_rows = store.read_latest_version(spark, f"{out}/_newest", after, stream.schema)
            settle(stream, newest_rows, out, f"{out}/open", after, start)
    return out


def read_settled(spark: SparkSession, out: str, name: str, schema: T.StructType) -> DataFrame:
    """Rows that an order stream wrote, those of the newest moment included."""
    final = store.read_versions(spark, f"{out}/{name}", schema)
    still_open = store.read_latest_version(spark, f"{out}/open/{name}", 1 << 62, schema)
    return final if still_open is None else final.unionByName(still_open)


def _update_audit(decided: DataFrame, start: DataFrame) -> DataFrame:
    dated = lookups.lookup(
        decided,
        start,
        on="target_id",
        dim_key="order_id",
        columns={f"{guards.STORED}ordered_at": "ordered_at"},
        broadcast=False,
        salt_by=["change_id"],
    )
    return jobs.order_update_audit(dated, event_clock())


ORDER_UPDATES = OrderStream(
    job="stream_order_updates",
    feed="order_changes",
    schema=schemas.ORDER_CHANGES,
    key="target_id",
    id_col="change_id",
    decision=DECISION_SCHEMA,
    decide=RP.replay_order_changes,
    apply=RP.apply_last_images,
    audit=_update_audit,
)
ORDER_PATCHES = OrderStream(
    job="stream_order_patches",
    feed="order_patches",
    schema=schemas.ORDER_PATCHES,
    key="order_id",
    id_col="seq",
    decision=PATCH_DECISION_SCHEMA,
    decide=RP.replay_order_patches,
    apply=RP.apply_patches,
)


def stream_order_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Guard and apply full-row order updates as they arrive, carrying each
    order's state across micro-batches as a versioned orders snapshot and
    setting late changes aside."""
    out = run_order_stream(ORDER_UPDATES, spark, data_dir, out_dir, max_files_per_trigger)
    return read_settled(spark, out, "decisions", DECISION_SCHEMA)


def stream_order_updates_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Log full-row order updates as they arrive, each at its own event time and
    with the order date from before the stream; late changes and changes to
    unknown orders are not logged."""
    out = run_order_stream(ORDER_UPDATES, spark, data_dir, out_dir, max_files_per_trigger)
    return read_settled(spark, out, "audit", schemas.ORDER_AUDIT)


def stream_order_patches(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Guard and apply single-field patches as they arrive, carrying order
    state across micro-batches and setting late patches aside."""
    out = run_order_stream(ORDER_PATCHES, spark, data_dir, out_dir, max_files_per_trigger)
    return read_settled(spark, out, "decisions", PATCH_DECISION_SCHEMA)
