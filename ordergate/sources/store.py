"""Writing job outputs so that a retried job converges to the same result.

Plain Parquet folders cannot be updated in place, so a job writes each new
table state as its own folder and never overwrites a folder it reads.

* :func:`write_once` writes a table to a fresh ``attempt=<id>`` folder under a
  target and is a no-op when a committed attempt is already there, so a rerun
  after a stop neither repeats nor loses rows.  A half-written attempt from a
  crashed run is ignored by readers (it has no ``_SUCCESS`` marker).
* :func:`append_new_keys` appends only rows whose key is not yet in a table,
  which makes an audit append idempotent.
* :func:`write_version` and :func:`read_latest_version` keep numbered
  versions of a table (one per micro-batch), each written once; a batch
  reads the newest version below its own number, never its own output.
* :func:`claim_folder` binds a job's folder to the job and its arguments, so a
  finished run is never taken for another one.
* :func:`job_folder` picks the folder a job writes under: below the shared
  checkpoint folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUCCESS = "_SUCCESS"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session that names none gets a private folder, registered as
    its checkpoint folder; a cluster session must name a shared one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster, or pass out_dir")
        root = tempfile.mkdtemp(prefix="ordergate-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/ordergate-runs/{job}-{uuid.uuid4().hex[:12]}"


def claim_folder(spark: SparkSession, out: str, job: str, arguments: dict) -> None:
    """Bind an output folder to one job and its arguments.

    A folder that holds another job's results, or those of the same job with
    other arguments, is refused: its finished tables would pass for this run's.
    """
    about = json.dumps({"job": job, **{name: str(value) for name, value in arguments.items()}}, sort_keys=True)
    row = spark.createDataFrame([(about,)], "about string")
    held = write_table(row, f"{out}/_job", row.schema).first().about
    if held != about:
        raise ValueError(f"{out} holds the results of another run, {held}; this one is {about}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _jvm_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory())


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _jvm_fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _jvm_fs(spark, path)
    return bool(fs.exists(hpath))


def committed_attempt(spark: SparkSession, target: str) -> str | None:
    """The committed attempt folder under ``target``, if any."""
    for sub in list_dirs(spark, target):
        if os.path.basename(sub).startswith("attempt=") and exists(spark, f"{sub}/{SUCCESS}"):
            return sub
    return None


def write_once(df: DataFrame, target: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` under ``target`` unless a committed copy is already there.

    Returns the committed folder.  The write never deletes anything: a new
    attempt gets its own folder, so a crashed attempt's files stay unread.
    """
    spark = df.sparkSession
    done = committed_attempt(spark, target)
    if done is not None:
        return done
    attempt = f"{target.rstrip('/')}/attempt={uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    return committed_attempt(spark, target) or attempt


def read_committed(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Read the committed attempt written by :func:`write_once`."""
    done = committed_attempt(spark, target)
    if done is None:
        raise FileNotFoundError(f"no committed table under {target}")
    return spark.read.schema(schema).parquet(done)


def write_table(df: DataFrame, target: str, schema: T.StructType) -> DataFrame:
    """Write once and read back, which also cuts the lineage of ``df``."""
    write_once(df, target)
    return read_committed(df.sparkSession, target, schema)


def version_folder(root: str, version: int) -> str:
    """The folder of one numbered version of a table (zero-padded, so folder
    order is version order)."""
    return f"{root.rstrip('/')}/batch={version:012d}"


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write one numbered version of a table (a snapshot or one batch's rows)
    once; rewriting a committed version is a no-op."""
    return write_once(df, version_folder(root, version))


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(version, committed folder) of every finished version, in order."""
    found = []
    for sub in list_dirs(spark, root):
        name = sub.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith("batch="):
            done = committed_attempt(spark, sub)
            if done is not None:
                found.append((int(name[len("batch="):]), done))
    return sorted(found)


def read_versions(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All committed versions read together (for per-batch appends)."""
    paths = [p for _, p in committed_versions(spark, root)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_latest_version(spark: SparkSession, root: str, before: int, schema: T.StructType) -> DataFrame | None:
    """The newest committed snapshot with a version below ``before``, so a
    replayed batch reads what its predecessor wrote, never its own output."""
    older = [p for v, p in committed_versions(spark, root) if v < before]
    return spark.read.schema(schema).parquet(older[-1]) if older else None


def within_key_range(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``existing`` whose ``key`` lies within the batch's key range.

    The range is read first (one small aggregate) and applied as literal
    bounds, so the filter reaches the Parquet scan and skips row groups whose
    statistics fall outside it: a batch is checked against the part of a
    large table it can collide with, not the whole of it.
    """
    lo, hi = batch.agg(F.min(key), F.max(key)).first()
    if lo is None:
        return existing.limit(0)
    return existing.where(F.col(key).between(F.lit(lo), F.lit(hi)))


def keys_present(stored: DataFrame, batch_keys: DataFrame, keys: list[str]) -> DataFrame:
    """The batch's keys that the stored table already holds.

    When the batch's key count is proven small they are broadcast, so the
    stored table is filtered where it lies (a map-side semi join) and only
    matching keys move; otherwise both sides shuffle on the key.
    """
    from ordergate.operators.lookups import fits_broadcast

    batch_keys = batch_keys.select(*keys).dropDuplicates(keys)
    probe = F.broadcast(batch_keys) if fits_broadcast(batch_keys) else batch_keys
    return stored.select(*keys).join(probe, on=keys, how="left_semi").dropDuplicates(keys)


def append_new_keys(new_rows: DataFrame, existing: DataFrame, keys: list[str], range_key: str | None = "change_id") -> DataFrame:
    """Rows of ``new_rows`` whose key is not yet in ``existing``.

    An anti join on the key makes an append idempotent.  The stored side is
    first narrowed to the batch's ``range_key`` range (pushed down to the
    scan), then to the batch's own keys.  Rows within ``new_rows`` are
    assumed unique on the key.
    """
    if range_key in keys and range_key in existing.columns:
        existing = within_key_range(existing, new_rows, range_key)
    return new_rows.join(keys_present(existing, new_rows, keys), on=keys, how="left_anti")
