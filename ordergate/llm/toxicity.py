"""Toxicity of texts, judged by their nearest labelled examples.

A model is a bounded sample of labelled texts (``max_examples``) as TF-IDF
vectors over all of their words.  A word's IDF is
multiplied by its log-likelihood ratio with the label, so words that come with
one label outweigh the topic of a text, however few examples there are.  Each
text is compared with all examples, so its nearest ones by cosine are exact.
They vote with their similarity, and a logistic curve fitted to the examples'
own votes, each without itself, turns votes into calibrated scores.  The nearest
examples are the evidence.

Words are counted by Spark; the driver gets the word counts of the sample and
ships the vectors, whose size the sample bounds.  Every text is then scored
whole where it lies, without a shuffle.

A text that shares no word with an example gets the score of such examples, as
does a null or empty one.  Examples without a label are left out.  Repeated
rows are each scored.  With one label only, or no examples, every score is the
label's smoothed share.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm.common import read, rows_and_bytes, word_bytes_table, written

_WORDS = word_bytes_table()
NEAREST = 21
#: So many texts are compared at a time; always the same number, so that sums are rounded alike.
BATCH = 32
#: Words in at least this share of the examples are kept as full rows.
COMMON = 1 / 8


@dataclass
class Model:
    """Labelled examples as unit vectors over words, numbered from the most common one.

    ``common`` has a row for each of the most common words, with its weight in
    every example.  The examples that hold word ``w`` of the others are
    ``example[start[w] : start[w + 1]]``, with their ``weight``.
    """

    words: dict[bytes, int]
    value: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    common: np.ndarray
    start: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    no_evidence: float
    slope: float = 0.0
    offset: float = 0.0

    @classmethod
    def build(cls, words: list[tuple[bytes, float]], rows: Iterable[tuple[int, int, Iterable[tuple[bytes, int]]]]) -> Model:
        """``words`` with their value; ``rows``: id, label, and word counts of each example, other words being ignored."""
        number = {word: at for at, (word, _) in enumerate(words)}
        value = np.array([value for _, value in words], float)
        examples = sorted(((at, label, _vector(number, value, counts)) for at, label, counts in rows), key=lambda row: row[:2])
        without = [label for _, label, (held, _) in examples if not len(held)]
        no_evidence = (sum(without) + 0.1) / (len(without) + 1)
        examples = [row for row in examples if len(row[2][0])]
        ids, labels, vectors = ([row[part] for row in examples] for part in range(3))
        word = np.concatenate([held for held, _ in vectors]) if vectors else np.zeros(0, np.int32)
        held_by = np.bincount(word, minlength=len(words))
        order = np.argsort(-held_by, kind="stable")
        place = np.argsort(order).astype(np.int32)
        for held, _ in vectors:
            held[:] = place[held]
        n_common = int(np.count_nonzero(held_by >= max(1, COMMON * len(ids))))
        common = np.zeros((n_common, len(ids)), np.float32)
        for at, (held, weight) in enumerate(vectors):
            common[held[held < n_common], at] = weight[held < n_common]
        word, example = place[word], np.repeat(np.arange(len(ids), dtype=np.int32), [len(held) for held, _ in vectors])
        weight = np.concatenate([weight for _, weight in vectors]) if vectors else np.zeros(0, np.float32)
        rare = np.flatnonzero(word >= n_common)
        rare = rare[np.argsort(word[rare], kind="stable")]
        start = np.searchsorted(word[rare], np.arange(len(words) + 1))
        for known, at in number.items():
            number[known] = int(place[at])
        model = cls(number, value[order], np.array(ids), np.array(labels, float), common, start, example[rare], weight[rare], no_evidence)
        model.calibrate(vectors)
        return model

    def similarities(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The cosine of up to ``BATCH`` vectors with every example."""
        common = np.zeros((BATCH, len(self.common)), np.float32)
        for row, (words, weights) in zip(common, vectors, strict=False):
            often = words < len(self.common)
            row[words[often]] = weights[often]
        similar = (common @ self.common)[: len(vectors)]
        for row, (words, weights) in zip(similar, vectors, strict=True):
            seldom = words >= len(self.common)
            starts, ends = self.start[words[seldom]], self.start[words[seldom] + 1]
            parts = [slice(*part) for part in zip(starts.tolist(), ends.tolist(), strict=True)]
            if parts:
                weight = np.concatenate([self.weight[part] for part in parts]) * np.repeat(weights[seldom], ends - starts)
                row += np.bincount(np.concatenate([self.example[part] for part in parts]), weight, len(row))
        return similar.round(6)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], but: Iterable[int] = ()) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vector its nearest examples, of equally near ones the first,
        and their similarities; without the example that ``but`` names for it."""
        similar = self.similarities(vectors)
        for row, own in zip(similar, but, strict=False):
            row[own] = 0
        found = []
        for row in similar:
            least = np.partition(row, -NEAREST)[-NEAREST] if len(row) > NEAREST else 0
            near = np.flatnonzero((row >= least) & (row > 0))
            near = near[np.argsort(-row[near], kind="stable")][:NEAREST]
            found.append((near, row[near]))
        return found

    def vote(self, found: np.ndarray, similar: np.ndarray) -> float:
        return float(similar @ self.labels[found] / similar.sum()) if len(found) else self.no_evidence

    def calibrate(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Fit the logistic curve from votes to labels, by Newton's method with a weak prior."""
        votes = []
        for at in range(0, len(vectors), BATCH):
            votes += [self.vote(*near) for near in self.nearest(vectors[at : at + BATCH], but=range(at, len(vectors)))]
        x = np.stack([votes, np.ones(len(votes))], axis=1) if votes else np.zeros((0, 2))
        curve, prior = np.zeros(2), np.diag([1e-2, 1e-2])
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ curve))
            step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + prior, x.T @ (self.labels - p) - prior @ curve)
            curve = curve + step
            if np.abs(step).max() < 1e-8:
                break
        self.slope, self.offset = max(float(curve[0]), 0.0), float(curve[1])

    def scores(self, texts: Iterable[bytes]) -> Iterator[tuple[float, list[dict]]]:
        """The calibrated score of each text, and its nearest examples."""
        for some in batched(texts, BATCH):
            counts = [Counter(text.translate(_WORDS).split()) for text in some]
            for found, similar in self.nearest([_vector(self.words, self.value, held.items()) for held in counts]):
                if not len(found):
                    yield self.no_evidence, []
                    continue
                score = 1 / (1 + np.exp(-(self.slope * self.vote(found, similar) + self.offset)))
                evidence = zip(self.ids[found[:5]].tolist(), self.labels[found[:5]].tolist(), similar[:5].tolist(), strict=True)
                yield float(score), [{"id": at, "label": int(label), "similarity": near} for at, label, near in evidence]


def _vector(number: dict[bytes, int], value: np.ndarray, counts: Iterable[tuple[bytes, int]]) -> tuple[np.ndarray, np.ndarray]:
    """The known words of a text, and their weights in its unit vector."""
    known = [(number[word], count) for word, count in counts if word in number]
    words, times = np.array(known, np.int32).reshape(-1, 2).T
    weights = (1 + np.log(times)) * value[words]
    return words, (weights / max(np.linalg.norm(weights), 1e-30)).astype(np.float32)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 5_000,
) -> Model:
    """Learn from the labelled texts, or from ``max_examples`` of them chosen by a hash of their ids.

    All their words count, each by its IDF and its log-likelihood ratio with the label.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_examples)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"], strict=True):
                words = Counter(text.as_py().translate(_WORDS).split())
                columns = [[row["id"].as_py()], [row["label"].as_py()], [list(words)], [list(words.values())]]
                types = [pa.int64(), pa.int32(), pa.list_(pa.binary()), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(*x) for x in zip(columns, types, strict=True)], ["id", "label", "words", "counts"])

    counts = written(
        rows_and_bytes(texts, "text", ["id", "label"]).mapInArrow(count, "id bigint, label int, words array<binary>, counts array<int>"),
        "example-words",
    )
    total = chosen.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    n, positive = total[0], total[1]

    def part(x: Column) -> Column:
        return F.when(x > 0, x * F.log(x)).otherwise(0.0)

    a, b = F.col("a"), F.col("n") - F.col("a")
    c, d = F.lit(float(positive)) - a, F.lit(float(n - positive)) - b
    ratio = 2 * (
        part(a) + part(b) + part(c) + part(d) - part(a + b) - part(c + d) - part(a + c) - part(b + d) + part(F.lit(float(n)))
    )
    # A word that both labels have alike weighs nothing; rounding must not make it the only one that counts.
    value = F.log1p(n / F.col("n")) * F.round(ratio, 6)
    words = (
        counts.select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").cast("double").alias("n"), F.sum("label").cast("double").alias("a"))
        .select("word", value.alias("value"))
        .where("value > 0")
        .orderBy("word")
        .toArrow()
    )
    # One part at a time, so that the driver never holds all words of the sample as objects.
    rows = ((row.id, row.label, zip(row.words, row.counts, strict=True)) for row in counts.toLocalIterator())
    return Model.build(list(zip(*(column.to_pylist() for column in words.columns), strict=True)), rows)


def score_texts(docs: DataFrame, model: Model, text_col: str = "text", keep: Iterable[str] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep`` as ``row``, with the text's ``score`` and its ``evidence``."""
    near = pa.struct([("id", pa.int64()), ("label", pa.int32()), ("similarity", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = list(model.scores(text.as_py() for text in batch["text"]))
            scores = pa.array([score for score, _ in scored], pa.float64())
            evidence = pa.array([evidence for _, evidence in scored], pa.list_(near))
            yield pa.RecordBatch.from_arrays([batch["row"], scores, evidence], ["row", "score", "evidence"])

    rows = rows_and_bytes(docs, text_col, keep)
    result = "score double, evidence array<struct<id:bigint,label:int,similarity:double>>"
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, {result}")


def held_out(id_col: str = "doc_id") -> Column:
    """The third of all documents whose labels are never learned."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Each document's toxicity score, the decision at ``threshold``, and the evidence."""
    docs = read(spark, data_dir, "documents")
    model = fit(docs, read(spark, data_dir, "labels").where(~held_out()))
    return score_texts(docs, model).select(
        "row.doc_id",
        held_out("row.doc_id").alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "evidence",
    )
