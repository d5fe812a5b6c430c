"""Pieces that several text operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.sources.store import job_folder
from ordergate.sources.tables import table_path

#: What separates fields of a line of text: space, tab, and the ASCII line breaks.
BLANKS = " \t\n\x0b\f\r"


def word_bytes_table() -> bytes:
    """A ``bytes.translate`` table that lower-cases A-Z, keeps a-z, 0-9 and
    every non-ASCII byte, and turns all else into spaces, so that ``split()``
    gives the words of a UTF-8 text."""
    table = bytearray(b" " * 256)
    for byte in range(256):
        char = chr(byte)
        if byte >= 0x80 or "0" <= char <= "9" or "a" <= char <= "z":
            table[byte] = byte
        elif "A" <= char <= "Z":
            table[byte] = byte + 32
    return bytes(table)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Cuts the lineage: later jobs neither repeat the work nor depend on the
    executors that did it.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_and_bytes(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns that a Python task needs, named ``id`` and ``text``;
    the text as UTF-8 bytes, a null text as empty."""
    return df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of about ``max_bytes`` in one column of texts or integer lists, a row at least."""
    values = batch[column]
    lengths = pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type) else pc.binary_length(values)
    sizes = np.cumsum(np.asarray(pc.fill_null(lengths, 0), dtype=np.int64))
    start = 0
    while start < len(sizes):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, "right")))
        yield batch.slice(start, end - start)
        start = end


def rows_and_bytes(df: DataFrame, text_col: str, keep: Iterable[str]) -> DataFrame:
    """What a Python task needs to add to whole rows: the columns in ``keep``
    as a struct ``row``, and the text as UTF-8 bytes, a null text as empty."""
    row = F.struct(*[F.col(f"`{name}`") for name in keep])
    return df.select(row.alias("row"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
