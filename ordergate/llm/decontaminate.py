"""Benchmark passages in training texts, found by spaced seeds.

A seed hashes the words of a short window but for those that a fixed mask
ignores, so a passage is still found after some of its words were replaced.
The hashes of all windows of a text are joined with those of the benchmark.
Each hit lines a text up with a benchmark item.  A stretch of that line is a
leak if it has at least ``min_words`` equal words and ``min_similarity`` of its
words are equal; the one with most equal words is told.

The benchmark is shipped to the tasks in blocks of bounded size, and the texts
pass the blocks one after the other, so any benchmark can be used and no text
is shuffled.  Words are runs of letters, digits and non-ASCII characters,
A-Z lower-cased.

Where words repeat, a text lines up with an item in very many ways.  Only the
first window of each aligned run counts as a hit, and a line that cannot hold
more equal words than the best one known is skipped.

A null or empty text has no leaks, and an item with too few words leaks
nowhere.  Repeated texts are each searched; repeated items are each reported.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm.common import read, rows_and_bytes, slices, word_bytes_table

#: Window positions that a seed keeps (1) and ignores (0).  However the replaced words lie,
#: a stretch with ten equal words and four in five equal has a window that one of these finds.
MASKS = ("11111", "1101011", "110010011", "1010010101")
BLOCK_BYTES = 16 << 20
SLICE_BYTES = 2 << 20
#: Words compared at a time.
COMPARED_WORDS = 1 << 20

_WORDS = word_bytes_table()
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_LEAKS = "array<struct<item_id:bigint,first_word:bigint,n_words:bigint,n_equal:bigint>>"
_LEAK = pa.list_(pa.struct([(name, pa.int64()) for name in ("item_id", "first_word", "n_words", "n_equal")]))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts, and where each text's words begin and the last one's end."""
    joined = np.frombuffer(b" ".join([*texts, b""]).translate(_WORDS), np.uint8)
    inside = joined != 32
    edges = np.diff(inside, prepend=False, append=False)
    starts, ends = np.flatnonzero(edges)[::2], np.flatnonzero(edges)[1::2]
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    bounds = np.searchsorted(starts, begins)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    sizes = ends - starts
    letters = joined[inside].astype(np.uint64)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(int(sizes.max()) - 1, _STEP)]))
    return _mix(np.add.reduceat(letters * powers[place], first) + sizes.astype(np.uint64)), bounds


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of every window under ``mask``."""
    count = max(0, len(words) - len(mask) + 1)
    total = np.zeros(count, np.uint64)
    for at, kept in enumerate(mask):
        if kept == "1":
            total = total * _STEP + words[at : at + count]
    return _mix(total)


def after(hashes: np.ndarray, first: int) -> np.ndarray:
    """Half of each window's hash, followed by half of the hash before it; ``first`` follows none."""
    before = np.concatenate([[np.uint64(first)], hashes[:-1] >> _HALF | np.uint64(1)])[: len(hashes)]
    return hashes >> _HALF << _HALF | before


def longest_stretch(equal: np.ndarray, similarity: Fraction) -> tuple[int, int]:
    """Begin and end of the stretch with most equal words among those similar enough, of several the shortest."""
    count = np.concatenate([[0], np.cumsum(equal)])
    # Over a stretch that is similar enough, this total does not fall.
    total = count * similarity.denominator - np.arange(len(count)) * similarity.numerator
    earliest = np.searchsorted(-np.minimum.accumulate(total), -total)
    begin = np.searchsorted(count, count[earliest], "right") - 1
    n_equal = count - count[earliest]
    ends = np.flatnonzero(n_equal == n_equal.max())
    end = ends[np.argmin(ends - begin[ends])]
    return int(begin[end]), int(end)


class Benchmark:
    """The seeds of a block of benchmark items."""

    def __init__(self, ids: list[int], texts: list[bytes], min_words: int, min_similarity: float) -> None:
        self.ids, self.min_words = ids, min_words
        self.min_similarity = Fraction(min_similarity).limit_denominator(1_000_000)
        self.words, self.bounds = hash_words(texts)
        self.tables = []
        for mask in MASKS:
            hashes = seeds(self.words, mask)
            at = np.arange(len(hashes))
            item = np.searchsorted(self.bounds, at, "right")
            inside = item == np.searchsorted(self.bounds, at + len(mask) - 1, "right")
            keys = after(hashes, 0)
            # The first window of an item follows none, whatever stands before it.
            keys[np.diff(item, prepend=-1) != 0] &= ~np.uint64(0xFFFFFFFF)
            at, keys = at[inside], keys[inside]
            order = np.argsort(keys, kind="stable")
            at, keys = at[order], keys[order]
            # Most windows of a text are ruled out by the first bits of their hash.
            bits = min(24, 6 + max(1, len(at)).bit_length())
            known = np.zeros(1 << bits, bool)
            known[keys >> np.uint64(64 - bits)] = True
            self.tables.append((mask, keys, at, np.uint64(64 - bits), known))

    def lines(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where benchmark words line up with text words: item and shift of each line, once."""
        span = len(self.words) + len(words) + 1
        lines = []
        for mask, keys, at, shift, known in self.tables:
            own = after(seeds(words, mask), 2)
            where = np.flatnonzero(known[own >> shift])
            own = own[where]
            # Windows of the same hash, without those whose windows before them are alike too.
            low = np.searchsorted(keys, own >> _HALF << _HALF)
            high = np.searchsorted(keys, own | np.uint64(0xFFFFFFFF), "right")
            alike, unlike = (np.searchsorted(keys, own, side) for side in ("left", "right"))
            for begin, end in ((low, alike), (unlike, high)):
                counts = end - begin
                of = np.repeat(np.arange(len(where)), counts)
                found = at[np.arange(len(of)) + (begin - np.cumsum(counts) + counts)[of]]
                item = np.searchsorted(self.bounds, found, "right") - 1
                lines.append(np.unique(item * span + where[of] - found + len(self.words)))
        item, place = np.divmod(np.unique(np.concatenate(lines)), span)
        return item, place - len(self.words)

    def stretches(self, words: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """Text, item, shift, begin and size of all aligned words, the longest stretches first."""
        item, shift = self.lines(words)
        low, high = self.bounds[item] + shift, self.bounds[item + 1] + shift
        # An item may line up with words of more than one text.
        first = np.searchsorted(bounds, np.maximum(low, 0), "right") - 1
        counts = np.maximum(np.searchsorted(bounds, np.minimum(high, len(words))) - first, 0)
        of = np.repeat(np.arange(len(item)), counts)
        text = np.arange(len(of)) + (first - np.cumsum(counts) + counts)[of]
        begin = np.maximum(low[of], bounds[text])
        size = np.minimum(high[of], bounds[text + 1]) - begin
        order = np.argsort(-size, kind="stable")
        order = order[size[order] >= self.min_words]
        return [column[order] for column in (text, item[of], shift[of], begin, size)]

    def leaks(self, texts: list[bytes]) -> list[list[dict]]:
        words, bounds = hash_words(texts)
        text, item, shift, begin, size = self.stretches(words, bounds)
        pairs, pair = np.unique(text * len(self.ids) + item, return_inverse=True)
        # By pair of text and item: most equal words, and the smallest shift that has them.
        most = np.full(len(pairs), self.min_words)
        least = np.full(len(pairs), len(words) + 1)
        best: dict[int, dict] = {}
        for part in np.split(np.arange(len(size)), np.flatnonzero(np.diff(np.cumsum(size) // COMPARED_WORDS)) + 1):
            of = pair[part]
            part = part[(size[part] > most[of]) | ((size[part] == most[of]) & (shift[part] < least[of]))]
            if not len(part):
                continue
            starts = np.cumsum(size[part]) - size[part]
            at = np.arange(size[part].sum()) + np.repeat(begin[part] - starts, size[part])
            equal = words[at] == self.words[at - np.repeat(shift[part], size[part])]
            total = np.add.reduceat(equal, starts, dtype=np.int64)
            known: dict[bytes, tuple[int, int, int]] = {}
            order = np.lexsort((shift[part], -total))
            own = part[order]
            columns = (own, pair[own], shift[own], total[order], starts[order])
            for line, of, moved, count, start in zip(*(column.tolist() for column in columns), strict=True):
                if count < most[of] or (count == most[of] and moved >= least[of]):
                    continue
                marks = equal[start : start + size[line]]
                if (packed := marks.tobytes()) not in known:
                    first, stop = longest_stretch(marks, self.min_similarity)
                    known[packed] = first, stop, int(np.count_nonzero(marks[first:stop]))
                first, stop, n_equal = known[packed]
                if n_equal > most[of] or (n_equal == most[of] and moved < least[of]):
                    most[of], least[of] = n_equal, moved
                    best[of] = {
                        "item_id": self.ids[item[line]],
                        "first_word": int(begin[line] - bounds[text[line]]) + first,
                        "n_words": stop - first,
                        "n_equal": n_equal,
                    }
        leaks: list[list[dict]] = [[] for _ in texts]
        for of in sorted(best):
            leaks[pairs[of] // len(self.ids)].append(best[of])
        return leaks


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    keep: Iterable[str] = ("doc_id",),
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    min_words: int = 10,
    min_similarity: float = 0.8,
) -> DataFrame:
    """The columns in ``keep`` as ``row`` with the text's ``leaks``: the best
    stretch of each benchmark item found in it, in words."""
    items = benchmark.select(
        F.col(item_id_col).cast("long").alias("id"), F.coalesce(F.col(item_text_col), F.lit("")).cast("binary").alias("text")
    )
    size = items.agg(F.coalesce(F.sum(F.length("text") + 100), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    found = rows_and_bytes(docs, text_col, keep).withColumn("leaks", F.array().cast(_LEAKS))
    row = found.schema["row"].dataType.simpleString()
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        ids, texts = [item.id for item in chosen], [bytes(item.text) for item in chosen]
        found = found.mapInArrow(_search(ids, texts, min_words, min_similarity), f"row {row}, text binary, leaks {_LEAKS}")
    return found.select("row", "leaks")


def _search(ids: list[int], texts: list[bytes], min_words: int, min_similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark(ids, texts, min_words, min_similarity)
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                leaks = benchmark.leaks(rows["text"].to_pylist())
                known = rows["leaks"].to_pylist()
                column = pa.array([old + new for old, new in zip(known, leaks, strict=True)], _LEAK)
                yield pa.RecordBatch.from_arrays([rows["row"], rows["text"], column], ["row", "text", "leaks"])

    return run


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark passages: one row per document and item, with the best stretch."""
    found = find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("row.doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", "leak.*", (F.col("leak.n_equal") / F.col("leak.n_words")).alias("similarity")
    )
