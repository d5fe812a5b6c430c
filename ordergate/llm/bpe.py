"""Byte-level BPE encoding and decoding of whole texts.

A text is split into words by the byte-level pattern.  Words that a task has
not met yet are encoded together: the symbols of all of them lie in one flat
array, and each round finds every word's lowest-ranked pair by binary search
over the sorted pair keys and merges it.  Rounds end when no word has a pair
left.  Known words come from a bounded cache.

The vocabulary is read once, from the path that the caller names, and travels
with the task; its size is fixed.  Texts are handled a few megabytes at a time
and very long ones in pieces cut where a word must end, so memory doesn't
follow the longest text.  No rows are shuffled.

A null text is encoded as an empty one, to no ids; null ids decode to an empty
text.  Repeated rows are each encoded.  Only the id and text columns are read.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm.common import id_and_bytes, read, slices

#: The words of byte-level BPE: contractions, letters, digits, other signs, and white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space that always starts a word.
BOUNDARY = regex.compile(r"(?<=\S) (?=\S)")
PIECE_CHARS = 1 << 20


def byte_chars() -> dict[str, int]:
    """Which character stands for which byte in vocabulary files: printable
    ones for themselves, the others, in order, for code points from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(rest)}


@dataclass(frozen=True)
class Vocabulary:
    """Tokens as bytes by id; merges as sorted pair keys with their ranks, and results by rank."""

    tokens: list[bytes]
    special: dict[str, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a tokenizer file with a byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids, byte_of = content["model"]["vocab"], byte_chars()
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
        for token, number in ids.items():
            tokens[number] = bytes(byte_of[char] for char in token)
        for token, number in special.items():
            tokens[number] = token.encode()
        byte_ids = np.zeros(256, np.int64)
        for char, byte in byte_of.items():
            byte_ids[byte] = ids[char]
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in content["model"]["merges"]]
        pairs = np.array([ids[left] << 32 | ids[right] for left, right in merges], np.int64)
        merged = np.array([ids[left + right] for left, right in merges], np.int64)
        order = np.argsort(pairs)
        return cls(tokens, special, byte_ids, pairs[order], order, merged)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; the number of merges where there is none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], len(self.pairs))

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as 32-bit integers, all words merged side by side."""
        none = len(self.pairs)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
        rank = np.full(len(symbols), none)  # of the pair that a symbol forms with the next
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inner] = self._rank(symbols[inner], symbols[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(owner)))
            going = lowest < none
            done.append((owner[~going], symbols[~going]))
            where = np.flatnonzero((rank == lowest) & going)
            if len(where) and (near := np.diff(where, prepend=-2) == 1).any():
                # Of overlapping pairs of equal symbols, every other one merges, from the left.
                run = np.flatnonzero(~near)
                place = np.arange(len(where)) - np.repeat(run, np.diff(run, append=len(where)))
                where = where[place % 2 == 0]
            symbols[where] = self.merged[rank[where]]
            rank[where] = rank[where + 1] if len(where) else 0
            going[where + 1] = False
            new = (np.cumsum(going) - 1)[where]
            symbols, owner, rank = symbols[going], owner[going], rank[going]
            # Only pairs with a new symbol have another rank than before.
            left = np.sort(np.concatenate([new, new[new > 0] - 1]), kind="stable")
            left = left[(np.diff(left, prepend=-1) > 0) & (left + 1 < len(owner))]
            same = owner[left] == owner[left + 1]
            rank[left[~same]] = none
            left = left[same]
            rank[left] = self._rank(symbols[left], symbols[left + 1])
            if len(rank):
                rank[-1] = none
        owners = np.concatenate([owner for owner, _ in done])
        order = np.argsort(owners, kind="stable")
        ids = np.concatenate([symbols for _, symbols in done])[order].astype(np.int32).tobytes()
        ends = (4 * np.searchsorted(owners[order], np.arange(1, len(words) + 1))).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends, strict=False)]


class Encoder:
    """Encodes texts, with a cache of up to ``max_known`` pieces between spaces.

    A piece is known without the space before it; one without such a space,
    and any other word, is known with a space behind it.
    """

    def __init__(self, vocabulary: Vocabulary, max_known: int = 400_000) -> None:
        self.vocabulary, self.max_known = vocabulary, max_known
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}  # a full cache, from which what is met again moves over
        self.words = regex.compile(WORDS)
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile(f"({'|'.join(map(regex.escape, special))})") if special else None

    def _pieces(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > PIECE_CHARS and (cut := BOUNDARY.search(text, start + PIECE_CHARS)):
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def _find(self, text: str) -> tuple[list[str], list[bytes | None]]:
        """Keys of the pieces between the spaces, or of all words where a space may not start a word, and the ids known for them."""
        keys = text.split(" ")
        keys[0] += " "
        ids = list(map(self.known.get, keys))
        for key in {key for key, found in zip(keys, ids, strict=True) if found is None} if None in ids else ():
            if key != " " and (not key or key[0].isspace() or key.rstrip(" ")[-1:].isspace()):
                words = self.words.findall(text)
                keys = [word[1:] if word[0] == " " and not word[1:].isspace() and len(word) > 1 else f"{word} " for word in words]
                return keys, list(map(self.known.get, keys))
        return keys, ids

    def _split(self, key: str) -> list[str]:
        if key.isascii() and key.isalpha():
            return [f" {key}"]
        return self.words.findall(key[:-1] if key[-1] == " " else f" {key}")

    def _learn(self, keys: list[str]) -> None:
        """Encode all pieces together."""
        split = [self._split(key) for key in keys]
        ids = {word: self.known.get(word[1:]) if word[0] == " " != word[-1] else None for piece in split for word in piece}
        if words := [word for word, known in ids.items() if known is None]:
            ids.update(zip(words, self.vocabulary.encode_words([word.encode() for word in words]), strict=True))
        self.known.update((key, b"".join(map(ids.__getitem__, piece))) for key, piece in zip(keys, split, strict=True))

    def _look_up(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > self.max_known // 2:
            self.before, self.known = self.known, {}
        keyed, ids = zip(*map(self._find, texts), strict=True) if texts else ((), ())
        if new := {key for keys, found in zip(keyed, ids, strict=True) if None in found for key, x in zip(keys, found, strict=True) if x is None}:
            again = {key: self.before[key] for key in new if key in self.before}
            self.known.update(again)
            if new := new - again.keys():
                self._learn(list(new))
            ids = [list(map(self.known.get, keys)) if None in found else found for keys, found in zip(keyed, ids, strict=True)]
        return [np.frombuffer(b"".join(found), np.int32) for found in ids]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        parts: list[list[np.ndarray]] = [[np.zeros(0, np.int32)] for _ in texts]
        waiting: list[tuple[list[np.ndarray], int]] = []
        pieces: list[str] = []
        held = 0

        def flush() -> None:
            nonlocal held
            for (part, at), ids in zip(waiting, self._look_up(pieces), strict=True):
                part[at] = ids
            waiting.clear()
            pieces.clear()
            held = 0

        for text, part in zip(texts, parts, strict=True):
            for plain in self.special.split(text) if self.special else [text]:
                if (number := self.vocabulary.special.get(plain)) is not None:
                    part.append(np.array([number], np.int32))
                    continue
                for piece in self._pieces(plain):
                    waiting.append((part, len(part)))
                    part.append(part[0])
                    pieces.append(piece)
                    held += len(piece)
                    if held >= PIECE_CHARS:
                        flush()
        flush()
        return [np.concatenate(part) for part in parts]


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the token ``ids`` of every text; special tokens in a text count as such."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for rows in slices(batch, "text"):
                ids = encoder.encode([text.as_py().decode("utf-8", "replace") for text in rows["text"]])
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([rows["id"], column], ["id", "ids"])

    rows = id_and_bytes(docs, id_col, text_col)
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with a column ``text``: what its ``ids`` stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = vocabulary.tokens.__getitem__

        def text(ids: np.ndarray) -> str:
            parts = (ids[at : at + PIECE_CHARS].tolist() for at in range(0, len(ids), PIECE_CHARS))
            return b"".join(b"".join(map(token, part)) for part in parts).decode("utf-8", "replace")

        for batch in batches:
            for rows in slices(batch, "ids"):
                texts = [text(ids.values.to_numpy()) if ids.is_valid else "" for ids in rows["ids"]]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, "text"])

    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in encoded.schema)
    return encoded.mapInArrow(run, f"{columns}, text string")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """How many tokens each document has, with digests of its ids and of the text they decode to."""
    return token_digests(read(spark, data_dir, "documents"), vocabulary_file)


def token_digests(docs: DataFrame, vocabulary_file: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Each document's number of tokens, digests of its ids and of the text they decode to, and the ids if asked for."""
    vocabulary = Vocabulary.from_file(vocabulary_file or default_vocabulary())
    return decode(encode(docs, vocabulary), vocabulary).select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        *(["ids"] if keep_ids else []),
    )
