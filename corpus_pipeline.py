"""Turns a table of documents into token ids for training.

:data:`STAGES` lists the stages in order.  Each takes ``(spark, docs,
data_dir)`` and returns what it keeps; all but the last keep the columns of
``docs``.  :func:`run` writes every stage's result to the shared folder and
reads it back, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm import bpe, decontaminate, line_dedup, near_dedup, toxicity
from ordergate.llm.common import read, written


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Documents that score below ``threshold`` against the labelled ones."""
    labels = read(spark, data_dir, "labels").where(~toxicity.held_out())
    scored = toxicity.score_texts(docs, toxicity.fit(docs, labels), keep=docs.columns)
    return scored.where(F.col("score") < threshold).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that at least three of them share."""
    kept = line_dedup.drop_repeated_lines(docs).select("row.*")
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and those without an id."""
    groups = near_dedup.near_duplicates(docs, shingle=4, distance=4)
    others = groups.where(F.col("id") != F.col("component")).select(F.col("id").alias("doc_id")).distinct()
    return docs.join(others, "doc_id", "left_anti").select(*[F.col(f"`{name}`") for name in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontaminate.find_leaks(docs, read(spark, data_dir, "benchmark"), keep=docs.columns)
    return found.where(F.size("leaks") == 0).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, with digests to check them and what they decode to."""
    return bpe.token_digests(docs, keep_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", reject_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
