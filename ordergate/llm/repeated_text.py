"""Repeated passages removed byte by byte, over a sampled suffix order.

A byte goes if some string of ``length`` bytes around it also starts earlier:
in a document with a smaller id, or further up in the same one.

Sorting every suffix of the corpus would multiply its size, so only anchors are
sorted: in each window of ``length`` bytes, the place whose next ``GRAM`` bytes
hash lowest.  Equal windows have their anchors at the same place.  Spark sorts
the anchors by the hash of what follows and then of all that a window with
this anchor can reach.  Going through them in this order,

* an anchor whose whole reach stands earlier is repeated with all of it;
* an anchor whose hash nothing shares is in no repeated window;
* what is left lies at the edges of repeated passages.  Only there are all
  windows hashed, sorted and gone through the same way.

Both passes stream through sorted partitions and hold one row between batches,
so a passage in very many documents takes no more memory.  Windows are told
apart by 64-bit hashes.

Defined results: null and empty texts lose nothing.  Rows that repeat id and
text are one document; ids are expected to be unique otherwise, and rows that
share only the id are told apart by eight bits of their texts' hashes.  A null
id comes before all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm.common import read, slices, written

GRAM = 48
SLICE_BYTES = 1 << 20
#: An anchor's place takes so many bits below its hash, which lets the leftmost of equals win.
PLACE_BITS = np.uint64(28)
#: The lowest bits of a place: of the hash of the whole text.
VERSION_BITS = 8
VERSION = (1 << VERSION_BITS) - 1

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x ^= x >> np.uint64(29)
    x *= _MIX
    return x ^ (x >> np.uint64(32))


class Windows:
    """Hashes and anchors of all windows in some texts, laid one after the other."""

    def __init__(self, texts: list[bytes], length: int) -> None:
        self.length = length
        letters = np.frombuffer(b"".join(texts), np.uint8)
        self.bounds = np.cumsum([0, *map(len, texts)])
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(letters), _BASE, np.uint64)]))
        inverse = pow(_BASE, -1, 1 << 64)
        self.down = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(letters), inverse, np.uint64)]))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_LETTERS[letters] * powers[:-1])])
        counts = np.maximum(np.diff(self.bounds) - length + 1, 0)
        #: Where the windows start, and in which text.
        self.text = np.repeat(np.arange(len(texts)), counts)
        self.start = np.arange(len(self.text)) + np.repeat(self.bounds[:-1] - np.cumsum(counts) + counts, counts)
        self.anchor = self._anchors() if len(self.start) else self.start

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def _anchors(self) -> np.ndarray:
        every = np.arange(len(self.sums) - GRAM)
        low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
        keys = (self.hashes(every, every + GRAM) & ~low) | every.astype(np.uint64)
        # The lowest key of each run of `span`: the end of one block and the start of the next.
        span = self.length - GRAM + 1
        padded = np.full(-(-len(keys) // span) * span, np.iinfo(np.uint64).max)
        padded[: len(keys)] = keys
        blocks = padded.reshape(-1, span)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        lowest = np.minimum(behind[self.start], ahead[self.start + span - 1])
        return (lowest & low).astype(np.int64)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each anchor's text and place, the hash of its gram, and the hash of its reach."""
        first = np.flatnonzero((np.diff(self.anchor, prepend=-1) != 0) | (np.diff(self.text, prepend=-1) != 0))
        text, anchor = self.text[first], self.anchor[first]
        start = np.maximum(anchor - self.length + GRAM, self.bounds[text])
        end = np.minimum(anchor + self.length, self.bounds[text + 1])
        reach = self.hashes(start, end) ^ _mixed(((end - anchor) * 1024 + anchor - start).astype(np.uint64))
        return text, anchor - self.bounds[text], self.hashes(anchor, anchor + GRAM), reach


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over rows sorted by ``gram``, ``reach``, ``doc`` and ``place``: those that
    follow one of the same gram and reach (``whole``), and the first of each
    reach where a gram has several."""
    names = ["gram", "reach", "doc", "place"]
    group = first = None  # the first rows of the gram and of the reach gone through last
    several = False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch[name].to_numpy() for name in names], axis=1)
        size = len(rows)
        if group is not None:
            rows = np.concatenate([[group, first], rows])
        new_gram = np.diff(rows[:, 0], prepend=rows[0, 0]) != 0
        new_gram[0] = True
        new_reach = new_gram | (np.diff(rows[:, 1], prepend=rows[0, 1]) != 0)
        at = np.arange(len(rows))
        first_of_gram = np.maximum.accumulate(np.where(new_gram, at, 0))
        first_of_reach = np.maximum.accumulate(np.where(new_reach, at, 0))
        whole = ~new_reach & (rows[:, 2:] != rows[first_of_reach, 2:]).any(axis=1)
        second = new_reach & ~new_gram
        edge = second.copy()
        edge[first_of_gram[second]] = True
        carried = len(rows) - size
        if carried:
            # Rows from before were told already, but for a gram's first one that had no other reach yet.
            whole[:2] = False
            edge[1] = False
            edge[0] &= not several
        several = bool(second[first_of_gram[-1] :].any()) or (several and first_of_gram[-1] == 0 and carried > 0)
        group, first = rows[first_of_gram[-1]], rows[first_of_reach[-1]]
        told = whole | edge
        columns = [pa.array(rows[told, 2]), pa.array(rows[told, 3]), pa.array(whole[told])]
        yield pa.RecordBatch.from_arrays(columns, ["doc", "place", "whole"])


def _in_order(rows: DataFrame) -> DataFrame:
    by = ["gram", "reach", "doc", "place"]
    return rows.repartition("gram").sortWithinPartitions(*by).mapInArrow(_repeats, "doc bigint, place bigint, whole boolean")


def _by_text(places: DataFrame, name: str) -> DataFrame:
    """The offsets in each text, told by its id and the hash in its places."""
    return places.groupBy("doc", F.col("place").bitwiseAND(F.lit(VERSION)).alias("version")).agg(
        F.collect_list(F.shiftright("place", VERSION_BITS).cast("int")).alias(name)
    )


def _anchor_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                text, offset, gram, reach = Windows(rows["text"].to_pylist(), length).anchors()
                columns = [gram.view(np.int64), reach.view(np.int64), *_places(rows, text, offset)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["gram", "reach", "doc", "place"])

    return run


def _edge_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                windows = Windows(rows["text"].to_pylist(), length)
                marked = np.zeros(len(windows.sums), bool)
                for start, edges in zip(windows.bounds.tolist(), rows["edges"], strict=False):
                    marked[start + edges.values.to_numpy()] = True
                chosen = marked[windows.anchor]
                start, text = windows.start[chosen], windows.text[chosen]
                gram = windows.hashes(start, start + length).view(np.int64)
                columns = [gram, np.zeros(len(gram), np.int64), *_places(rows, text, start - windows.bounds[text])]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["gram", "reach", "doc", "place"])

    return run


def _places(rows: pa.RecordBatch, text: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The id of each place's document, and its offset above the hash of the text."""
    return rows["doc"].to_numpy()[text], offset << VERSION_BITS | rows["version"].to_numpy()[text]


def _cut(length: int):
    result = pa.struct([("text", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])

    def cut(text: bytes, anchors: np.ndarray, starts: np.ndarray) -> dict:
        change = np.zeros(len(text) + 1, np.int64)
        np.add.at(change, np.maximum(anchors - length + GRAM, 0), 1)
        np.add.at(change, np.minimum(anchors + length, len(text)), -1)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + length, -1)
        gone = np.cumsum(change[:-1]) > 0
        spans = np.count_nonzero(np.diff(gone, prepend=False) & gone)
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
        return {"text": kept, "n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": spans}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                offsets = [[places.values.to_numpy() for places in rows[name]] for name in ("anchors", "starts")]
                found = [cut(text.as_py(), *places) for text, *places in zip(rows["text"], *offsets, strict=True)]
                yield pa.RecordBatch.from_arrays([rows["doc"], pa.array(found, result)], ["doc", "found"])

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """``id``, what is left of every ``text`` as bytes, its ``n_bytes`` before,
    ``n_removed``, and the number of removed runs, ``n_spans``."""
    lowest = F.lit(-(1 << 63)).cast("long")
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), lowest).alias("doc"), F.hash(text).cast("long").bitwiseAND(F.lit(VERSION)).alias("version"), text.cast("binary").alias("text")
    )
    row = "gram bigint, reach bigint, doc bigint, place bigint"
    told = written(_in_order(texts.mapInArrow(_anchor_rows(length), row)), "anchors")
    edges = _by_text(told.where("not whole"), "edges")
    starts = _in_order(texts.join(edges, ["doc", "version"]).mapInArrow(_edge_rows(length), row)).where("whole")
    none = F.array().cast("array<int>")
    found = (
        texts.join(_by_text(told.where("whole"), "anchors"), ["doc", "version"], "left")
        .join(_by_text(starts, "starts"), ["doc", "version"], "left")
        .select("doc", "text", F.coalesce("anchors", none).alias("anchors"), F.coalesce("starts", none).alias("starts"))
        .mapInArrow(_cut(length), "doc bigint, found struct<text:binary,n_bytes:bigint,n_removed:bigint,n_spans:bigint>")
    )
    return found.select(F.when(F.col("doc") != lowest, F.col("doc")).alias("id"), "found.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    return remove_repeats(read(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256")
    )
