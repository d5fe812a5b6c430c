"""Near-duplicate texts: SimHash fingerprints linked within a Hamming distance.

A text's fingerprint has a bit set if more than half of its shingles' hashes
have it.  Texts with equal fingerprints are one node from then on.  Two
fingerprints that differ in at most ``distance`` bits agree in full on one of
``distance + 1`` bands of bits, so each goes to one shard per band.

In a shard, a vantage point splits the fingerprints by their Hamming distance
from it.  By the triangle inequality, a pair within reach that lies on both
sides of the boundary has its inner part close to it, so the outer side gets a
copy of that rim and every pair is still met.  Splitting ends when a part is small
or no longer shrinks; there, each fingerprint gathers those within reach, which
leave the part at once, so a dense group costs little more than its size.
Parts give a link per fingerprint to the smallest document id they know, not
all pairs, and the links are joined to components over the whole table.

Defined results: null and empty texts have the fingerprint zero and link like
any other.  Rows sharing an id are one document with several texts.  A row
without an id gets the component of its fingerprint, null if no other row has
it, and links nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from ordergate.llm.common import id_and_bytes, read, written
from ordergate.llm.components import components

SEED = 42
PART = 64


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a UTF-8 text over shingles of words between ASCII blanks, A-Z lower-cased."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    hashes = b"".join([xxh64_digest(joined[start:end], SEED) for start, end in zip(starts, ends, strict=False)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    # Sums of up to 255 rows fit into bytes.
    votes = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(bits)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the 64-bit ``print`` of every text, as a signed number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(text.as_py(), shingle) for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], prints], ["id", "print"])

    rows = id_and_bytes(docs, id_col, text_col)
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, print bigint")


def _gather(prints: np.ndarray, ids: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints within reach of each other."""
    if len(prints) <= PART:
        near = np.bitwise_count(prints[:, None] ^ prints) <= distance
        one, other = np.nonzero(np.triu(near, 1))
        yield from zip(ids[one].tolist(), ids[other].tolist(), strict=True)
        return
    while len(prints):
        waiting, root = [prints[0]], int(ids[0])
        prints, ids = prints[1:], ids[1:]
        while waiting and len(prints):
            near = np.bitwise_count(prints ^ waiting.pop()) <= distance
            if near.any():
                waiting += prints[near].tolist()
                waiting = [np.uint64(x) for x in waiting]
                yield from ((root, other) for other in ids[near].tolist())
                prints, ids = prints[~near], ids[~near]


def shard_links(prints: np.ndarray, ids: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links between the fingerprints of one shard, by a vantage-point tree."""
    parts = [(prints, ids)]
    while parts:
        prints, ids = parts.pop()
        if len(prints) > PART:
            away = np.bitwise_count(prints ^ prints[0]).astype(np.int64)
            middle = int(np.median(away))
            inner, outer = away <= middle, away > middle - distance
            if max(inner.sum(), outer.sum()) < 0.8 * len(prints):
                parts += [(prints[inner], ids[inner]), (prints[outer], ids[outer])]
                continue
        yield from _gather(prints, ids, distance)


def _links(distance: int):
    """Runs over shards that lie one after the other, and may span batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.zeros((0, 3), np.int64)]
        for batch in batches:
            rows = np.stack([batch[name].to_numpy() for name in ("shard", "print", "id")], axis=1)
            if not len(rows):
                continue
            held.append(rows)
            if rows[0, 0] == rows[-1, 0] and (len(held[0]) == 0 or held[0][0, 0] == rows[0, 0]):
                continue
            rows = np.concatenate(held)
            last = np.searchsorted(rows[:, 0], rows[-1, 0])
            held = [rows[last:]]
            yield from linked(rows[:last])
        yield from linked(np.concatenate(held))

    def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.diff(rows[:, 0], prepend=rows[:1, 0] - 1))
        links: list[tuple[int, int]] = []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(rows)], strict=False):
            if end - start > 1:
                links += shard_links(rows[start:end, 1].view(np.uint64), rows[start:end, 2], distance)
        one, other = zip(*links, strict=True) if links else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(one, pa.int64()), pa.array(other, pa.int64())], ["one", "other"])

    return run


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """``id``, ``print`` and ``component`` of every text: the smallest id that
    can be reached over links of at most ``distance`` differing bits."""
    prints = written(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    nodes = written(prints.groupBy("print").agg(F.min("id").alias("id")), "nodes")
    edges = [64 * band // (distance + 1) for band in range(distance + 2)]
    shards = F.array(
        *[
            F.shiftleft(F.lit(band).cast("long"), 58)
            + F.shiftrightunsigned(F.shiftleft("print", low), 64 - (high - low))
            for band, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
        ]
    )
    links = (
        nodes.where("id is not null")
        .select(F.explode(shards).alias("shard"), "print", F.col("id").cast("long").alias("id"))
        .repartition("shard")
        .sortWithinPartitions("shard", "id")
        .mapInArrow(_links(distance), "one bigint, other bigint")
    )
    roots = components(links)
    nodes = nodes.join(roots, nodes["id"] == roots["node"], "left").select("print", F.coalesce("root", "id").alias("component"))
    return prints.join(nodes, "print").select("id", "print", "component")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal digits, and its group of near duplicates."""
    return near_duplicates(read(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
