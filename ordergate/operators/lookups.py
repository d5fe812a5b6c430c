"""Set-based lookups of parent rows (products, stored orders).

A trigger reads its parent row with a ``SELECT .. INTO`` per changed row; over
a batch that becomes a left join on the parent's unique key.  Two physical
strategies are used, chosen per dimension:

* **broadcast** for a dimension whose size is checked first (the product
  catalog is bounded by design): the skewed side never shuffles.  Being
  small, it is also checked for a repeated key, which would duplicate rows.
* **salted shuffle join** for a dimension that grows with the data (stored
  orders).  Keys holding a large share of the probe rows (one busy order may
  hold a third of a feed) are found first with a partially aggregated count
  and broadcast to both sides; each is split into buckets of about
  ``rows_per_bucket`` rows, so the split grows with the key, and only those
  keys' parent rows are replicated.  With no hot key the join is a plain
  shuffle join.  Beyond ``max_hot_keys`` keys the less frequent ones stay
  whole: each holds less than one in ``max_hot_keys`` of all rows, which is
  no more than a shuffle partition's even share.

Both keep the probe row when nothing matches, so a missing parent can be
reported instead of dropped.  A NULL key never matches.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOUND = "__found"
SALT = "__salt"
DIM_SALT = "__dim_salt"
HOT_KEY = "__hot_key"
BUCKETS = "__buckets"

# A dimension of at most this many (narrow, projected) rows may be broadcast.
BROADCAST_MAX_ROWS = 2_000_000
# Salting parameters for joins to a dimension that grows with the data.
MAX_HOT_KEYS = 100_000
MIN_HOT_ROWS = 50_000
# A hot key is split into one bucket per ``ROWS_PER_BUCKET`` of its rows, at
# least two.
ROWS_PER_BUCKET = 1_000_000


# Session settings that override the defaults above for one deployment.
SETTINGS = {
    "broadcast_max_rows": ("ordergate.lookup.broadcastMaxRows", BROADCAST_MAX_ROWS),
    "max_hot_keys": ("ordergate.lookup.maxHotKeys", MAX_HOT_KEYS),
    "min_hot_rows": ("ordergate.lookup.minHotRows", MIN_HOT_ROWS),
    "rows_per_bucket": ("ordergate.lookup.rowsPerBucket", ROWS_PER_BUCKET),
}


def setting(df: DataFrame, name: str, given: int | None) -> int:
    """An explicit argument, else the session's setting, else the default."""
    if given is not None:
        return given
    key, default = SETTINGS[name]
    return int(df.sparkSession.conf.get(key, str(default)))


def fits_broadcast(dim: DataFrame, max_rows: int | None = None) -> bool:
    """Prove a (projected) dimension small enough to broadcast by counting it."""
    max_rows = setting(dim, "broadcast_max_rows", max_rows)
    return dim.count() <= max_rows


class DuplicateParentKey(ValueError):
    """Raised when a looked-up parent key occurs more than once."""


def broadcastable(dim: DataFrame, key: str, max_rows: int | None = None) -> bool:
    """Whether a dimension may be broadcast: at most ``max_rows`` rows.

    The job that counts them also proves the key unique: a repeated key raises
    at every size.  Null keys may repeat, as they match nothing."""
    max_rows = setting(dim, "broadcast_max_rows", max_rows)
    stats = (
        dim.groupBy(key)
        .agg(F.count(F.lit(1)).alias("__n"), F.count(key).alias("__same"))
        .agg(F.sum("__n").alias("rows"), F.max("__same").alias("most"), F.max_by(key, "__same").alias("key"))
        .first()
    )
    if (stats["most"] or 0) > 1:
        raise DuplicateParentKey(f"{key} = {stats['key']} occurs {stats['most']} times in the looked-up table")
    return (stats["rows"] or 0) <= max_rows


def require_unique_key(dim: DataFrame, key: str) -> None:
    """Fail when ``key`` repeats in a (bounded) dimension, since a lookup
    would then return a change more than once."""
    repeated = dim.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).limit(1).collect()
    if repeated:
        raise DuplicateParentKey(f"{key} = {repeated[0][0]} occurs {repeated[0][1]} times in the looked-up table")


def _project_dim(dim: DataFrame, key: str, columns: dict[str, str], found: str | None) -> DataFrame:
    cols = [F.col(key).alias(f"__dimkey_{key}")]
    cols += [F.col(src).alias(out) for out, src in columns.items()]
    cols.append(F.lit(True).alias(found or FOUND))
    return dim.select(*cols)


def hot_keys(df: DataFrame, key: str, max_hot_keys: int | None = None, min_rows: int | None = None) -> pa.Table:
    """Key and ``rows`` of the keys of ``df`` holding at least ``min_rows``
    rows, most frequent first, at most ``max_hot_keys`` of them.

    The count per key is partially aggregated before its shuffle, so a hot key
    costs one row per map task, and only the top ``max_hot_keys`` counts reach
    the driver.  Any key holding at least ``1 / max_hot_keys`` of all rows is
    among them, since no more than ``max_hot_keys`` keys can.
    """
    max_hot_keys = setting(df, "max_hot_keys", max_hot_keys)
    min_rows = setting(df, "min_hot_rows", min_rows)
    counts = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= min_rows)
    )
    return counts.orderBy(F.col("rows").desc()).limit(max_hot_keys).toArrow()


def with_buckets(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """``df`` with the number of buckets its ``key`` is split into: one, unless it is hot."""
    joined = df.join(F.broadcast(hot), F.col(key) == F.col(HOT_KEY), "left").drop(HOT_KEY)
    return joined.withColumn(BUCKETS, F.coalesce(BUCKETS, F.lit(1).cast("long")))


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: str,
    dim_key: str,
    columns: dict[str, str],
    found: str | None = None,
    *,
    broadcast: bool | None = None,
    salt_by: list[str] | None = None,
    rows_per_bucket: int | None = None,
    max_hot_keys: int | None = None,
    min_hot_rows: int | None = None,
) -> DataFrame:
    """Attach ``columns`` (``{output_name: dim_column}``) of the dim row whose
    ``dim_key`` equals ``df[on]``; a missing parent gives NULLs.

    ``found`` names a boolean column telling whether a parent row exists (a
    parent whose looked-up values are NULL is still found).  ``dim_key`` must
    be unique in ``dim``.

    ``broadcast=None`` checks the projected dimension's row count and
    broadcasts it when it fits; ``False`` uses a shuffle join on the key in
    which each hot key is split into buckets of about ``rows_per_bucket``
    rows.  ``salt_by`` lists columns of ``df`` that spread a hot key's rows
    across its buckets (default: every column of ``df``).  Thresholds not
    given come from the session settings in :data:`SETTINGS`, else defaults.
    """
    marker = found or FOUND
    projected = _project_dim(dim, dim_key, columns, marker)
    dim_key_col = f"__dimkey_{dim_key}"

    if broadcast is None:
        broadcast = broadcastable(projected, dim_key_col)

    if broadcast:
        joined = df.join(F.broadcast(projected), F.col(on) == F.col(dim_key_col), "left")
    else:
        hot = hot_keys(df, on, max_hot_keys, min_hot_rows)
        if not hot.num_rows:
            joined = df.join(projected, F.col(on) == F.col(dim_key_col), "left")
        else:
            rows_per_bucket = setting(df, "rows_per_bucket", rows_per_bucket)
            split = df.sparkSession.createDataFrame(hot).select(
                F.col(on).alias(HOT_KEY),
                F.greatest(F.lit(2), F.ceil(F.col("rows") / rows_per_bucket)).cast("long").alias(BUCKETS),
            )
            bucket = F.pmod(F.xxhash64(*(salt_by or df.columns)), F.col(BUCKETS))
            salted = with_buckets(df, on, split).withColumn(SALT, bucket).drop(BUCKETS)
            # Parents of hot keys are replicated once per bucket; all others once.
            replicated = with_buckets(projected, dim_key_col, split).withColumn(
                DIM_SALT, F.explode(F.sequence(F.lit(0).cast("long"), F.col(BUCKETS) - 1))
            )
            joined = salted.join(
                replicated.drop(BUCKETS),
                (F.col(on) == F.col(dim_key_col)) & (F.col(SALT) == F.col(DIM_SALT)),
                "left",
            ).drop(DIM_SALT, SALT)

    joined = joined.drop(dim_key_col).withColumn(marker, F.coalesce(F.col(marker), F.lit(False)))
    if found is None:
        joined = joined.drop(marker)
    return joined


class MissingParent(ValueError):
    """Raised when a required parent row is missing and the job must fail."""


def lookup_required(
    df: DataFrame,
    dim: DataFrame,
    on: str,
    dim_key: str,
    columns: dict[str, str],
    found: str,
    on_missing: str = "quarantine",
    **options,
) -> DataFrame:
    """A lookup whose parent must exist.

    ``on_missing="quarantine"`` keeps the row with ``found`` false so the
    caller can set it aside; ``"error"`` fails the job when any row has no
    parent.  A parent whose looked-up values are NULL is still found.
    """
    if on_missing not in ("quarantine", "error"):
        raise ValueError(f"on_missing must be 'quarantine' or 'error', got {on_missing!r}")
    joined = lookup(df, dim, on, dim_key, columns, found, **options)
    if on_missing == "error":
        joined = joined.where(
            F.when(~F.col(found), F.raise_error(F.concat(F.lit(f"no parent row for {on} = "), F.col(on).cast("string"))))
            .otherwise(F.lit(True))
        )
    return joined


def attach_scalar(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Make one aggregate value available to every row.

    ``value`` is a scalar subquery column (``DataFrame.scalar()``), so the
    aggregate runs once and no cross join is planned.
    """
    return df.withColumn(name, value)
