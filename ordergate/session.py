"""Session settings sized to the input, for large runs.

The jobs are correct under any session settings; these only size the work.
Shuffle partitions are chosen so that each holds about ``target_partition``
bytes of shuffled data, adaptive execution coalesces small partitions and
splits skewed ones at run time, and scans read splits of
``max_partition_bytes``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1 << 20


def scale_settings(
    input_bytes: int,
    target_partition: int = 256 * MB,
    max_partition_bytes: int = 256 * MB,
    min_partitions: int = 8,
) -> dict[str, str]:
    """Settings for a job reading about ``input_bytes`` of Parquet."""
    partitions = max(min_partitions, -(-input_bytes // target_partition))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(max_partition_bytes),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on a session (only ones not fixed at start)."""
    for key, value in settings.items():
        spark.conf.set(key, value)
