"""Periodic runs of words: stretches that repeat themselves, such as looping
output or copied table rows.

A run with period q is a stretch whose words q apart are equal and which no
neighbouring word continues.  Every run repeats a Lyndon word, one smaller than
all its own endings, and that word is the longest Lyndon word at its place under
one of two orders of the words: any order, or its reverse.  The grouping phase
of Baier's suffix sorting gives exactly these: it ends with the starts of equal
longest Lyndon words in one group.  Where such a word follows itself, as it does in
every run of three periods or more, the run around it is read off by comparing words ``period`` apart in both directions.

Grouping goes through words one at a time, so it is only done where a run can
lie: a long enough run holds every short gram of its words twice, so words in no
repeated gram are passed over without loss.

Each text is handled where it lies; nothing is shuffled.  Null and empty texts
have no runs.  Ids, repeated rows and other columns pass through unread.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from ordergate.llm.common import rows_and_bytes, slices
from ordergate.llm.words import gram_hashes, word_hashes

RUN = ("start", "length", "period")


def lyndon_groups(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place in a sequence of numbers, the length of the longest Lyndon
    word that starts there and the number of its group; equal words share one.

    Places are grouped by their first number and the groups taken from the
    highest down.  A group is final when its turn comes.  Each of its words then
    joins the nearest earlier place of a lower group, whose own word it
    continues; places that gained the same words form a group of their own,
    above the one they left.
    """
    count = len(ranks)
    order = np.argsort(ranks, kind="stable")
    firsts = np.flatnonzero(np.diff(ranks[order], prepend=ranks[order[:1]] - 1))
    sizes = np.diff(firsts, append=count)
    slots, groups, ends = np.empty(count, np.int64), np.empty(count, np.int64), np.zeros(count, np.int64)
    slots[order] = np.arange(count)
    groups[order] = np.repeat(firsts, sizes)
    ends[firsts] = firsts + sizes
    member, slot, group, end = (array("q", values.astype(np.int64).tobytes()) for values in (order, slots, groups, ends))
    length = array("q", [1]) * count
    # Place i is node i + 1; a final node points to its left, an open one to itself, and 0 is the text's edge.
    left = array("q", range(count + 1))

    top = count
    while top:
        first = group[member[top - 1]]
        members = member[first:top]
        size = length[members[0]]
        for i in members:
            left[i + 1] = i
        joined: dict[int, int] = {}
        for i in members:
            node = i
            while left[node] != node:
                node = left[node]
            i += 1
            while i != node:
                left[i], i = node, left[i]
            if node:
                joined[node - 1] = joined.get(node - 1, 0) + 1
        for times in sorted(set(joined.values()), reverse=True):
            old_ends: dict[int, int] = {}
            movers = [place for place, found in joined.items() if found == times]
            for place in movers:
                old = group[place]
                last = end[old] - 1
                old_ends.setdefault(old, last + 1)
                other, free = member[last], slot[place]
                member[last], member[free] = place, other
                slot[place], slot[other] = last, free
                end[old] = last
                length[place] += times * size
            for place in movers:
                group[place] = end[group[place]]
            for old, old_end in old_ends.items():
                end[end[old]] = old_end
        top = first
    return np.array(length), np.array(group)


def agree(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading numbers of both are equal."""
    limit, done, step = min(len(one), len(other)), 0, 32
    while done < limit:
        stop = min(done + step, limit)
        apart = np.flatnonzero(one[done:stop] != other[done:stop])
        if len(apart):
            return done + int(apart[0])
        done, step = stop, 2 * step
    return limit


def runs_in(words: np.ndarray, min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run in a sequence of numbers, in this order."""
    ranks = np.unique(words, return_inverse=True)[1]
    places, found = np.arange(len(ranks)), set()
    for order in (ranks, -ranks):
        length, group = lyndon_groups(order)
        after, before = places + length, places - length
        again = (after < len(ranks)) & (group[np.minimum(after, len(ranks) - 1)] == group)
        heads = again & ~((before >= 0) & (group[before] == group))
        for start, period in zip(places[heads].tolist(), length[heads].tolist(), strict=True):
            end = start + period + agree(ranks[start:], ranks[start + period :])
            start -= agree(ranks[:start][::-1], ranks[: start + period][::-1])
            if end - start >= max(min_length, min_exponent * period):
                found.add((start, end - start, period))
    return sorted(found)


def runs_of_text(text: bytes, min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    """The runs among the words of ``text``, by start, then period."""
    words = word_hashes(text)
    # So many words at least lie between a run's start and the second-last repeat of its first one.
    short = min_length // min_exponent
    size = min(min_length - 2 * short, (min_exponent - 2) * (short + 1)) + 1
    grams = gram_hashes(words, size)
    order = np.argsort(grams)
    equal = np.flatnonzero(np.diff(grams[order]) == 0)
    if not len(equal):
        return []
    change = np.zeros(len(words) + 1, np.int64)
    repeated = np.union1d(order[equal], order[equal + 1])
    change[repeated] += 1
    change[repeated + size] -= 1
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    found = []
    for start, end in edges.reshape(-1, 2).tolist():
        if end - start >= min_length:
            found += [(start + at, *rest) for at, *rest in runs_in(words[start:end], min_length, min_exponent)]
    return sorted(found)


def without_repeats(text: bytes, runs: Iterable[tuple[int, int, int]]) -> bytes:
    """The words of ``text``, one space apart, each run cut to its first period."""
    words = text.split()
    gone = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        gone[start + period] += 1
        gone[start + length] -= 1
    gone = np.cumsum(gone)
    return b" ".join(word for word, times in zip(words, gone.tolist(), strict=False) if not times) if gone.any() else b" ".join(words)


def find_runs(docs: DataFrame, text_col: str = "text", keep: Iterable[str] = ("doc_id",), min_length: int = 24, min_exponent: int = 3) -> DataFrame:
    """The columns in ``keep`` as a struct ``row``, the text's ``runs`` of at
    least ``min_length`` words and ``min_exponent`` periods, and ``collapsed``,
    its words with each run cut to its first period, as UTF-8 bytes."""
    if min_exponent < 3:
        raise ValueError("only runs that hold their Lyndon word twice in full are found: min_exponent must be 3 or more")
    runs_type = pa.list_(pa.struct([(name, pa.int64()) for name in RUN]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                texts = rows["text"].to_pylist()
                runs = [runs_of_text(text, min_length, min_exponent) for text in texts]
                named = [[dict(zip(RUN, one, strict=True)) for one in found] for found in runs]
                collapsed = pa.array(map(without_repeats, texts, runs), pa.binary())
                yield pa.RecordBatch.from_arrays([rows["row"], pa.array(named, runs_type), collapsed], ["row", "runs", "collapsed"])

    source = rows_and_bytes(docs, text_col, keep)
    one_run = StructType([StructField(name, LongType()) for name in RUN])
    added = [StructField("runs", ArrayType(one_run)), StructField("collapsed", BinaryType())]
    return source.mapInArrow(run, StructType([source.schema["row"], *added]))
