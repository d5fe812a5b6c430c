"""Repeated phrases, periodic runs and resampling against brute force, over the
small test tables and over rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from ordergate.llm import importance, periodic_runs, repeated_phrases
from ordergate.llm.words import gram_hashes, word_hashes

BLANK = "[\x20\x09-\x0d]+"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text: str | None) -> list[str]:
    return [word for word in re.split(BLANK, text or "") if word]


@pytest.fixture(scope="module")
def documents(spark, small_dir) -> dict[int, str]:
    return {row.doc_id: row.text for row in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}


def made_up(seed: int, count: int, words: int, kinds: int) -> list[tuple[int | None, str | None, str]]:
    """Texts of few different words that share, repeat and end in parts of each other."""
    rnd = random.Random(seed)
    rows: list[tuple[int | None, str | None, str]] = [(None, "a b c d e", "x"), (-1, None, "x"), (-2, "", "x"), (-3, "   \t\x0b", "x")]
    for at in range(count):
        text = [f"w{rnd.randrange(kinds)}é" for _ in range(rnd.randrange(words))]
        if at % 3 == 0 and at:
            text += rnd.choice(rows)[1] and words_of(rnd.choice(rows)[1]) or []
        if at % 4 == 0 and text:
            text += text[-rnd.randrange(1, 6) :] * rnd.randrange(9)
        rows.append((at, rnd.choice([" ", "\n", " \t "]).join(text), "x"))
    return rows


def without_phrases(texts: dict, length: int) -> dict:
    first: dict = {}
    for doc in sorted(texts, key=lambda doc: -(1 << 63) if doc is None else doc):
        words = words_of(texts[doc])
        for at in range(len(words) - length + 1):
            first.setdefault(tuple(words[at : at + length]), doc)
    result = {}
    for doc, text in texts.items():
        words, gone = words_of(text), set()
        for at in range(len(words) - length + 1):
            if first[tuple(words[at : at + length])] != doc:
                gone.update(range(at, at + length))
        result[doc] = (len(words), len(gone), sha(" ".join(word for at, word in enumerate(words) if at not in gone)))
    return result


def test_documents_without_repeated_phrases(spark, small_dir, documents):
    rows = repeated_phrases.documents_without_repeated_phrases(spark, small_dir).collect()
    found = {row.doc_id: (row.n_words, row.n_removed, row.kept_sha256) for row in rows}
    assert len(rows) == len(found) and found == without_phrases(documents, 13)
    assert any(removed for _, removed, _ in found.values())


@pytest.mark.parametrize(("length", "shard"), [(3, 7), (5, 100_000)])
def test_phrases_in_small_blocks_and_automata(spark, monkeypatch, length, shard):
    rows = made_up(length, 60, 40, 4)
    monkeypatch.setattr(repeated_phrases, "SHARD", shard)
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string")
    found = repeated_phrases.remove_phrases(docs, length=length, block_bytes=500).collect()
    got = {row.id: (row.n_words, row.n_removed, hashlib.sha256(row.text).hexdigest()) for row in found}
    assert len(found) == len(rows) and got == without_phrases({doc: text for doc, text, _ in rows}, length)


def test_rows_that_share_an_id_keep_their_phrases(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "x a b c"), (2, "a b c e"), (None, "q r s"), (None, "q r s")]
    found = repeated_phrases.remove_phrases(spark.createDataFrame(rows, "doc_id long, text string"), length=3).collect()
    assert sorted((row.id or 0, bytes(row.text)) for row in found) == [
        (0, b"q r s"), (0, b"q r s"), (1, b"a b c d"), (1, b"a b c d"), (1, b"x a b c"), (2, b"e"),
    ]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_phrases.remove_phrases(empty).collect() == []


def test_words_are_spelled_in_as_many_letters_as_they_need(monkeypatch):
    monkeypatch.setattr(repeated_phrases, "LETTERS", 4)
    numbers = np.array([9, 1, 5, 9, 1, 5, 0])
    letters, width = repeated_phrases._letters(numbers)
    ends, _ = repeated_phrases.occurrences(letters, np.array([0]) * width, np.array([3]) * width)
    assert width == 2 and (ends // width).tolist() == [3, 6]


def test_hashes_of_words_do_not_depend_on_how_a_text_is_cut():
    text = ("über  den\tFluss\n" * 90_000 + "x" * 3_000_000 + " end").encode()
    found = word_hashes(text)
    assert len(found) == 270_002 and len(set(found.tolist())) == 5
    assert (found[:3] == word_hashes("über den Fluss".encode())).all()
    assert len(gram_hashes(found[:2], 3)) == 0 and len(word_hashes(b" ")) == 0


def longest_lyndon_word(numbers: list[int], start: int) -> int:
    ends = range(start + 1, len(numbers) + 1)
    return max(end - start for end in ends if all(numbers[start:end] < numbers[at:end] for at in range(start + 1, end)))


def brute_runs(words: list, min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    found, held = [], set()
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            # A stretch with a smaller period also has its multiples.
            if end > start and length >= max(min_length, min_exponent * period) and (start, length) not in held:
                found.append((start, length, period))
                held.add((start, length))
            start = end + 1
    return sorted(found)


def test_groups_are_the_longest_lyndon_words():
    rnd = random.Random(3)
    for _ in range(300):
        numbers = [rnd.randrange(3) for _ in range(rnd.randrange(1, 25))]
        length, group = periodic_runs.lyndon_groups(np.array(numbers))
        assert length.tolist() == [longest_lyndon_word(numbers, at) for at in range(len(numbers))]
        words = {(tuple(numbers[at : at + size]), one) for at, (size, one) in enumerate(zip(length, group, strict=True))}
        assert len(words) == len({word for word, _ in words}) == len({one for _, one in words})


@pytest.mark.parametrize(("min_length", "min_exponent"), [(24, 3), (5, 3), (10, 4)])
def test_periodic_runs(spark, documents, min_length, min_exponent):
    rows = [*made_up(min_length, 200, 60, 3), *((1000 + doc, text, "x") for doc, text in documents.items())]
    rows.append((9999, "a b a " * 30 + "b " * 40 + "c " * 23, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.find_runs(docs, keep=["doc_id", "runs"], min_length=min_length, min_exponent=min_exponent).collect()
    assert len(found) == len(rows)
    texts, n_runs = {doc: words_of(text) for doc, text, _ in rows}, 0
    for row in found:
        words, gone = texts[row.row.doc_id], set()
        runs = brute_runs(words, min_length, min_exponent)
        for start, length, period in runs:
            gone.update(range(start + period, start + length))
        assert [tuple(run) for run in row.runs] == runs
        assert bytes(row.collapsed).decode() == " ".join(word for at, word in enumerate(words) if at not in gone)
        n_runs += len(runs)
    assert n_runs > 20


def brute_resample(docs: list[tuple], target: list, percent: int, min_words: int, seed: int, buckets: int) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def features(text: str | None) -> tuple[int, list[int]]:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(lower))
        found = words + [" ".join(pair) for pair in zip(words, words[1:], strict=False)]
        return len(words), [crc32(one.encode()) % buckets for one in found]

    source, wanted = [features(text) for _, text in docs], [features(text)[1] for text in target]
    s, t = Counter(one for _, found in source for one in found), Counter(one for found in wanted for one in found)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for (doc, _), (n_words, found) in zip(docs, source, strict=True):
        weight = sum(gain[one] for one in found) // len(found) if found else 0
        chance = int(sha(f"{seed}:{'' if doc is None else doc}")[:8], 16)
        rows.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((chance + 0.5) / 4294967296))), None, n_words])
    fit = sorted((row for row in rows if row[5] >= min_words), key=lambda row: (-row[3], -(1 << 63) if row[0] is None else row[0], row[1]))
    for rank, row in enumerate(fit[: len(fit) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(row[:5]) for row in rows), key=repr)


def test_documents_drawn_to_resemble_the_benchmark(spark, small_dir, documents):
    benchmark = [row.text for row in spark.read.parquet(os.path.join(small_dir, "benchmark.parquet")).collect()]
    found = importance.documents_like_benchmark(spark, small_dir)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=repr) == brute_resample(list(documents.items()), benchmark, 25, 20, 7, 10_000)


@pytest.mark.parametrize(("percent", "min_words"), [(60, 3), (100, 0), (0, 0)])
def test_drawing_among_ties_and_odd_rows(spark, percent, min_words):
    rows = [*((doc, text) for doc, text, _ in made_up(5, 80, 9, 5)), *[(7, "the same row")] * 40]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, rank int").repartition(5)
    target = spark.createDataFrame([("w1é w2é",), (None,)], "text string")
    found = importance.resample(docs, target, percent=percent, min_words=min_words, buckets=50)
    assert sorted(map(tuple, found.collect()), key=repr) == brute_resample(rows, ["w1é w2é", None], percent, min_words, 7, 50)


def test_drawing_from_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(empty, empty).collect() == []


def test_features_of_long_texts_do_not_depend_on_how_they_are_cut(monkeypatch):
    text = "One two, three-four 5 ".encode() * 50
    whole = np.concatenate([found for _, found in importance._features(text, importance.word_bytes_table(), 1000)])
    monkeypatch.setattr(importance, "pieces", lambda text: (text[at : at + 22] for at in range(0, len(text), 22)))
    cut = np.concatenate([found for _, found in importance._features(text, importance.word_bytes_table(), 1000)])
    assert sorted(whole) == sorted(cut) and len(whole) == 499
