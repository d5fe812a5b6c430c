"""Documents drawn to resemble a target set of texts.

Words and pairs of neighbouring words are hashed into buckets.  A bucket gains
what its share in the target exceeds that in the corpus, on a log scale; a
document weighs the mean gain of its features.  Adding Gumbel noise to the
weights and taking the highest sums draws documents without replacement, each
with odds that follow its weight.

Tasks sum up one count per bucket for all texts they read, so only these counts
are shuffled, and the driver holds one gain per bucket.  The lowest key drawn is
found by distributed quickselect: a few random pivots split the keys still in
question, one pass counts exactly how many lie on each side of every pivot, and
the next pass looks between the two nearest.  Only drawn rows are sorted, in
ranges that together give the ranks.

Defined results: null and empty texts have no features, weigh 0 and are never
drawn unless ``min_words`` is 0.  A null id is hashed like an empty one and wins
ties; rows that share an id tie by their number of features, then in any order,
and each counts on its own.  An empty target or corpus gives every bucket the
gain that its counts of zero yield.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ordergate.llm.common import id_and_bytes, read, word_bytes_table, written
from ordergate.llm.words import pieces

PIVOTS = 15
KEY = ["rest", "id_key", "n_features", "row"]
LOWEST = -(1 << 63)


def _features(text: bytes, table: bytes, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words in each piece of ``text``, and its features' buckets."""
    last = []
    for piece in pieces(text.translate(table)):
        words = piece.split()
        ones = list(map(crc32, words))
        follow = [b" " + word for word in words[0 if last else 1 :]]
        pairs = map(crc32, follow, last + ones)
        found = np.fromiter(ones, np.int64, len(ones)), np.fromiter(pairs, np.int64, len(follow))
        yield len(words), np.concatenate(found) % buckets
        last = ones[-1:] or last


def count_features(texts: DataFrame, text_col: str = "text", buckets: int = 10_000) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    table = word_bytes_table()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, found in _features(text.as_py(), table, buckets):
                    total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    rows = id_and_bytes(texts.select(F.lit(0).alias("id"), F.col(text_col).alias("text")), "id", "text").select("text")
    counts = np.zeros(buckets, np.int64)
    for row in rows.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What each bucket adds to a document's weight, in thousandths."""
    s_all, t_all = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    odds = [float((t + 1) * s_all) / float((s + 1) * t_all) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in odds], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight`` of every document."""
    table = word_bytes_table()

    def weight(text: bytes) -> tuple[int, int, int]:
        n_words = n_features = total = 0
        for words, found in _features(text, table, len(gain)):
            n_words += words
            n_features += len(found)
            total += int(gain[found].sum())
        return n_words, n_features, total // n_features if n_features else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([weight(text.as_py()) for text in batch["text"]], np.int64).reshape(-1, 3)
            columns = [batch["id"], *map(pa.array, found.T)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight"])

    source = id_and_bytes(docs, id_col, text_col)
    numbers = [StructField(name, LongType()) for name in ("n_words", "n_features", "weight")]
    return source.mapInArrow(run, StructType([source.schema["id"], *numbers]))


def gumbel(id_col: str, seed: int) -> Column:
    """Noise in thousandths, the same for an id in every run with one ``seed``."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / float(1 << 32)))).cast("long")


def _before(pivot: tuple) -> Column:
    """Whether a row's key comes before that of ``pivot``."""
    before = F.lit(False)
    for name, value in reversed(list(zip(KEY, pivot, strict=True))):
        before = (F.col(name) < value) | ((F.col(name) == value) & before)
    return before


def kth_key(rows: DataFrame, k: int, seed: int = 7) -> tuple:
    """The ``k``-th lowest :data:`KEY` of ``rows``, counted from 1; no two keys are equal."""
    still_open, n_below, turn = rows, 0, 0
    while True:
        # The first pivots of a random order; once few rows are left, all of them are pivots.
        chance = F.xxhash64("row", F.lit(seed + turn))
        pivots = sorted(tuple(row) for row in still_open.select(*KEY).orderBy(chance, "row").limit(PIVOTS).collect())
        counts = still_open.agg(*[F.count_if(_before(pivot)) for pivot in pivots]).first()
        places = [n_below + count + 1 for count in counts]
        if k in places:
            return pivots[places.index(k)]
        lower = sum(place < k for place in places)
        between = F.lit(True)
        if lower:
            between, n_below = ~_before(pivots[lower - 1]), places[lower - 1] - 1
        if lower < len(pivots):
            between &= _before(pivots[lower])
        still_open, turn = still_open.where(between), turn + 1


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their place in the order of :data:`KEY` as ``rank``, from 1."""
    place = F.monotonically_increasing_id()
    rows = written(rows.repartitionByRange(*KEY).sortWithinPartitions(*KEY).select("*", place.alias("place")), "drawn")
    part = F.shiftright("place", 33)
    sizes = sorted(rows.groupBy(part.alias("part")).count().collect())
    offsets = accumulate([row["count"] for row in sizes], initial=0)
    before = [(row.part, offset) for row, offset in zip(sizes, offsets, strict=False)]
    starts = rows.sparkSession.createDataFrame(before, "part bigint, before bigint")
    rank = F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("before") + 1
    return rows.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("rank", rank)


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    buckets: int = 10_000,
) -> DataFrame:
    """``id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with at least ``min_words`` words, the ``percent`` with the
    highest scores are drawn and ranked; all others have no rank.  ``target``
    holds its texts in a column of the same name; ids are numbers.
    """
    gain = gains(count_features(docs, text_col, buckets), count_features(target, text_col, buckets))
    scored = weigh(docs, gain, id_col, text_col).withColumn("score", F.col("weight") + gumbel("id", seed))
    keys = {"rest": -F.col("score"), "id_key": F.coalesce(F.col("id").cast("long"), F.lit(LOWEST)), "row": F.monotonically_increasing_id()}
    scored = written(scored.withColumns(keys), "scores")
    fit = scored.where(F.col("n_words") >= min_words)
    result = ["id", "n_features", "weight", "score"]
    none = F.lit(None).cast("long").alias("rank")
    n_drawn = fit.count() * percent // 100
    if not n_drawn:
        return scored.select(*result, none)
    last = kth_key(fit, n_drawn, seed)
    drawn = (F.col("n_words") >= min_words) & (_before(last) | (F.col("row") == last[-1]))
    return ranked(scored.where(drawn)).select(*result, "rank").union(scored.where(~drawn).select(*result, none))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight and score against the benchmark's texts, and its rank if it is drawn."""
    found = resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
