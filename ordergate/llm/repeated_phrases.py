"""Repeated phrases removed word by word, found by Aho-Corasick automata.

A phrase of ``length`` words is removed from every document but the one with the
smallest id that holds it; the words it covers go.

Documents are dealt by hash into blocks of about ``block_bytes``, the unit of all
work, so one very common phrase is one row per block and never one per document.

1. *Recurring passages.*  Each phrase is filed under an anchor, the run of
   ``ANCHOR`` words in it that hashes lowest, which equal phrases share.  Phrases
   in a row with one anchor travel together.  Grouped by anchor, then by phrase,
   they show which ones start in several documents, and in which one first.
2. *Automata.*  Every block gets back the places of its recurring passages, one
   for each.  They are compiled to automata of at most ``SHARD`` passages, every
   word spelled in a few letters.
3. *Streaming.*  All documents of the block run through its automata, which give
   every occurrence, in every document.

So a document only meets automata of passages that its own block holds, and work
grows with the text.  Which phrases recur is told by 96-bit hashes; occurrences
are matched by the words themselves.

Defined results: null and empty texts have no words.  Rows that share an id count
as one document, as do rows without one, which come before all others.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, compress, count

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordergate.llm.common import read
from ordergate.llm.words import gram_hashes, mixed, word_hashes

ANCHOR = 3
SHARD = 100_000
LOWEST = -(1 << 63)
#: How many different letters spell the words of a block.
LETTERS = 256


def _in_order(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc", "ascending"), ("text", "ascending")])


def _passages(length: int):
    """The phrases of a block, those with one anchor in a row; equal passages once."""
    span = length - ANCHOR + 1

    def run(block: pa.Table) -> pa.Table:
        number, block = block["block"][0].as_py(), _in_order(block)
        hashes = [word_hashes(text.as_py()) for text in block["text"]]
        words, doc = np.concatenate(hashes), np.repeat(block["doc"].to_numpy(), [len(one) for one in hashes])
        text = np.repeat(np.arange(len(hashes)), [len(one) for one in hashes])
        phrases, grams = gram_hashes(words, length), gram_hashes(words, ANCHOR)
        lowest, anchor = grams[: len(phrases)].copy(), np.arange(len(phrases))
        for at in range(1, span):
            ahead = grams[at : at + len(phrases)]
            lower = ahead < lowest
            lowest[lower] = ahead[lower]
            anchor[lower] = np.flatnonzero(lower) + at
        whole = np.flatnonzero(text[: len(phrases)] == text[len(words) - len(phrases) :])
        phrases, lowest, anchor = phrases[whole], lowest[whole], anchor[whole]
        starts = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text[whole], prepend=-1) != 0))
        ends = np.append(starts[1:], len(whole))
        # Documents rise within the block, so the first of equal passages has the smallest id.
        passages = mixed(np.add.reduceat(phrases, starts)) ^ lowest[starts] if len(starts) else phrases
        _, first, same = np.unique(passages, return_index=True, return_inverse=True)
        last = np.full(len(first), LOWEST)
        np.maximum.at(last, same, doc[whole[starts]])
        sizes = (ends - starts)[first]
        inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        short = phrases[np.repeat(starts[first], sizes) + inner].astype(np.uint32).view(np.int32)
        columns = {
            "anchor": lowest[starts[first]].view(np.int64),
            "block": np.full(len(first), number, np.int32),
            "place": whole[starts[first]].astype(np.int32),
            "first": doc[whole[starts[first]]],
            "last": last,
            "phrases": pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(short)),
        }
        return pa.table(columns)

    return run


def _letters(numbers: np.ndarray) -> tuple[str, int]:
    """``numbers`` as text, and how many letters each one takes.

    Few different letters keep the branches of an automaton's nodes few, which
    it goes through one by one.
    """
    width = 1
    while len(numbers) and numbers.max() >= LETTERS**width:
        width += 1
    digits = [numbers // LETTERS**at % LETTERS for at in reversed(range(width))]
    return np.stack(digits, axis=1).astype("<u4").tobytes().decode("utf-32-le"), width


def occurrences(letters: str, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ends in ``letters`` of the passages that lie between ``starts`` and ``ends``, and which one ends there."""
    found = [np.zeros((0, 2), np.int64)]
    for shard in range(0, len(starts), SHARD):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        bounds = zip(starts[shard : shard + SHARD].tolist(), ends[shard : shard + SHARD].tolist(), strict=True)
        for at, (start, end) in enumerate(bounds, shard):
            automaton.add_word(letters[start:end], at)
        automaton.make_automaton()
        found.append(np.array(list(automaton.iter(letters)), np.int64).reshape(-1, 2))
    ends, which = np.concatenate(found).T
    return ends + 1, which


def _joined(found: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The phrases ``found`` that follow each other in one passage and have one
    owner, as a single passage: its first word, its end, and the owner."""
    place, at, owner = (found[name].to_numpy() for name in ("place", "at", "owner"))
    order = np.lexsort((at, place))
    place, at, owner = place[order].astype(np.int64), at[order], owner[order]
    parts = (np.diff(place, prepend=-1) != 0) | (np.diff(at, prepend=0) != 1) | (np.diff(owner, prepend=0) != 0)
    firsts = np.flatnonzero(parts)
    lasts = np.append(firsts[1:], len(place))[: len(firsts)] - 1
    return place[firsts] + at[firsts], place[lasts] + at[lasts] + length, owner[firsts]


def _without_phrases(length: int):
    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        block = _in_order(block)
        texts = [text.as_py().split() for text in block["text"]]
        ids, sizes = block["doc"].to_numpy(), np.array([len(words) for words in texts], np.int64)
        bounds = np.append(0, np.cumsum(sizes))
        gone = np.zeros(bounds[-1] + 1, np.int64)
        if found.num_rows:
            numbers = defaultdict(count().__next__)
            letters, width = _letters(np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, bounds[-1]))
            starts, ends, owners = _joined(found, length)
            end, which = occurrences(letters, starts * width, ends * width)
            between_words = end % width == 0
            end, which = end[between_words] // width, which[between_words]
            start = end - (ends - starts)[which]
            text = np.searchsorted(bounds, start, "right") - 1
            later = (end <= bounds[text + 1]) & (ids[text] > owners[which])
            np.add.at(gone, start[later], 1)
            np.add.at(gone, end[later], -1)
        gone = np.cumsum(gone[:-1]) > 0
        kept, removed = [], []
        for words, start, end in zip(texts, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            lost = gone[start:end]
            removed.append(int(lost.sum()))
            kept.append(b" ".join(compress(words, (~lost).tolist()) if removed[-1] else words))
        return pa.table({"id": block["doc"], "text": pa.array(kept, pa.binary()), "n_words": sizes, "n_removed": pa.array(removed, pa.int64())})

    return run


def remove_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 13, block_bytes: int = 2 << 20) -> DataFrame:
    """``id``, the words left of every ``text`` as bytes, one space apart, its
    ``n_words`` before, and how many were removed, ``n_removed``."""
    if length < ANCHOR:
        raise ValueError(f"phrases need at least {ANCHOR} words")
    text = F.coalesce(F.col(text_col), F.lit(""))
    n_bytes = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(LOWEST))
    block = F.pmod(F.xxhash64(doc, text), F.lit(n_bytes // block_bytes + 1)).cast("int")
    texts = docs.select(block.alias("block"), doc.alias("doc"), text.cast("binary").alias("text")).groupBy("block")

    row = "anchor bigint, block int, place int, first bigint, last bigint, phrases array<int>"
    passages = texts.applyInArrow(_passages(length), row)
    recurring = (
        passages.withColumn("n", F.count("*").over(Window.partitionBy("anchor")))
        .where("n > 1 or first < last")
        .select("anchor", "block", "place", "first", "last", F.posexplode("phrases").alias("at", "phrase"))
        .withColumn("owner", F.min("first").over(Window.partitionBy("anchor", "phrase").orderBy("first")))
        .where("last > owner")
        .select("block", "place", "at", "owner")
    )
    result = texts.cogroup(recurring.groupBy("block")).applyInArrow(
        _without_phrases(length), "id bigint, text binary, n_words bigint, n_removed bigint"
    )
    return result.withColumn("id", F.when(F.col("id") != LOWEST, F.col("id")))


def documents_without_repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document has and loses, and a digest of what is left."""
    return remove_phrases(read(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
