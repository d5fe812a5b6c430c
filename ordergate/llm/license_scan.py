"""Licence notices in texts, found by their matching statistics.

The words of all licence templates form one generalised suffix automaton.  A
text streams through it word by word; after each word the automaton holds the
longest run of words ending there that some template contains.  Runs that
cannot be extended are chained, template by template, into spans, and a span
that covers most of its template, with the words that tell it from its kin,
gives the text that template's label.  Short phrases are templates too and
count wherever their words stand consecutively.

The automaton is as large as the templates, which are fixed, and travels to
the executors with the task.  Each text is read once, in one task, and no rows
are shuffled.

Null texts count as empty: no words, no labels, score zero.  Repeated rows and
repeated or null ids are each scanned on their own.  Only the id and text
columns are read, so further columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm.common import id_and_bytes, read, word_bytes_table
from ordergate.llm.license_texts import TEMPLATES, Notice

#: Phrases that count at every place, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

_WORDS = word_bytes_table()


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


def places_of(phrase: list[bytes], words: list[bytes]) -> list[tuple[int, int]]:
    """First word and the word after the last, wherever the phrase stands."""
    ends = range(len(phrase), len(words) + 1)
    return [(end - len(phrase), end) for end in ends if words[end - len(phrase) : end] == phrase]


@dataclass
class Automaton:
    """Generalised suffix automaton over word sequences.

    ``follow[s]`` maps a word to the next state, ``shorter[s]`` is the state
    of the longest suffix held elsewhere, and ``size[s]`` the length of the
    longest run of words that ends in ``s``.
    """

    follow: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    shorter: list[int] = field(default_factory=lambda: [-1])
    size: list[int] = field(default_factory=lambda: [0])
    #: By state: (template, words up to the end of the run) wherever it occurs.
    places: list[set[tuple[int, int]]] = field(default_factory=lambda: [set()])

    def _state(self, size: int, follow: dict[bytes, int], shorter: int) -> int:
        self.follow.append(dict(follow))
        self.shorter.append(shorter)
        self.size.append(size)
        self.places.append(set())
        return len(self.size) - 1

    def _split(self, before: int, word: bytes, state: int) -> int:
        """Give the runs of ``state`` that end ``before`` + ``word`` a state of their own."""
        copy = self._state(self.size[before] + 1, self.follow[state], self.shorter[state])
        self.shorter[state] = copy
        while before >= 0 and self.follow[before].get(word) == state:
            self.follow[before][word] = copy
            before = self.shorter[before]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if (known := self.follow[last].get(word)) is not None:
            return known if self.size[known] == self.size[last] + 1 else self._split(last, word, known)
        state = self._state(self.size[last] + 1, {}, 0)
        while last >= 0 and word not in self.follow[last]:
            self.follow[last][word] = state
            last = self.shorter[last]
        if last >= 0:
            known = self.follow[last][word]
            self.shorter[state] = known if self.size[known] == self.size[last] + 1 else self._split(last, word, known)
        return state

    def add(self, words: Iterable[bytes]) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)

    def locate(self, templates: list[list[bytes]]) -> None:
        """Note for every state where its runs end in the templates."""
        for number, words in enumerate(templates):
            whole = 0
            for end, word in enumerate(words, 1):
                whole = self.follow[whole][word]
                state = whole
                while state > 0:
                    self.places[state].add((number, end))
                    state = self.shorter[state]


@dataclass
class Scanner:
    """Templates and phrases, compiled once per task."""

    phrases: dict[str, str]
    templates: list[Notice]
    min_run: int
    max_gap: int
    min_cover: float

    def __post_init__(self) -> None:
        self.words = [words_of(notice.text.encode()) for notice in self.templates]
        #: By template: where each of its deciding phrases stands.
        self.deciding = [
            [places_of(words_of(phrase.encode()), words) for phrase in notice.deciding]
            for notice, words in zip(self.templates, self.words, strict=True)
        ]
        automaton = Automaton()
        phrases = [(words_of(phrase.encode()), label) for phrase, label in self.phrases.items()]
        for words in [*self.words, *(words for words, _ in phrases)]:
            automaton.add(words)
        automaton.locate(self.words)
        self.automaton = automaton
        #: By state: the phrases that end wherever the state is reached with at least so many words.
        self.phrase_ends: dict[int, list[tuple[int, str]]] = {}
        homes: dict[int, list[tuple[int, str]]] = {}
        for words, label in phrases:
            state = 0
            for word in words:
                state = automaton.follow[state][word]
            homes.setdefault(state, []).append((len(words), label))
        for state in range(1, len(automaton.size)):
            above = state
            while above > 0:
                self.phrase_ends.setdefault(state, []).extend(homes.get(above, []))
                above = automaton.shorter[above]
        self.phrase_ends = {state: ends for state, ends in self.phrase_ends.items() if ends}
        #: By state: the words with which a run goes on in some templates but ends in others.
        self.partings = [{word for word in follow if self.parts(state, word)} for state, follow in enumerate(automaton.follow)]

    def parts(self, state: int, word: bytes) -> bool:
        """Whether some template holds a run of ``state``, but nowhere followed by ``word``."""
        follow, shorter, size, places = (getattr(self.automaton, name) for name in ("follow", "shorter", "size", "places"))
        while state > 0 and size[state] >= self.min_run:
            if {template for template, _ in places[state]} - {template for template, _ in places[follow[state][word]]}:
                return True
            state = shorter[state]
        return False

    def scan(self, text: bytes) -> dict:
        """The phrases and covered template spans of one text."""
        follow, shorter, size = self.automaton.follow, self.automaton.shorter, self.automaton.size
        phrase_ends, partings, start_of = self.phrase_ends, self.partings, follow[0]
        words = words_of(text)
        found: list[tuple[int, str]] = []
        runs: list[tuple[int, int, int, bytes | None]] = []
        state = length = 0
        for at, word in enumerate(words):
            if not state:
                state = start_of.get(word, 0)
                length = 1 if state else 0
            elif (ahead := follow[state].get(word)) is not None:
                if length >= self.min_run and word in partings[state]:
                    runs.append((at, length, state, word))
                state, length = ahead, length + 1
            else:
                if length >= self.min_run:
                    runs.append((at, length, state, None))
                while state >= 0 and word not in follow[state]:
                    state = shorter[state]
                state, length = (follow[state][word], size[state] + 1) if state >= 0 else (0, 0)
            if state in phrase_ends:
                found += [(at + 1 - n, label) for n, label in phrase_ends[state] if length >= n]
        if length >= self.min_run:
            runs.append((len(words), length, state, None))
        starts = [start for start, _ in found]
        return {
            "n_words": len(words),
            "n_phrases": len(found),
            "first_phrase": min(starts, default=None),
            "last_phrase": max(starts, default=None),
            "phrase_labels": sorted({label for _, label in found}),
            "spans": self.spans(runs) if runs else [],
        }

    def spans(self, runs: list[tuple[int, int, int, bytes | None]]) -> list[dict]:
        """Chain runs in the order of both text and template; keep the chains that cover enough of it.

        A run has its end, length and state, and the word with which it goes on in some templates."""
        follow, shorter, size, places = (getattr(self.automaton, name) for name in ("follow", "shorter", "size", "places"))
        chains: dict[int, list] = {}
        done: list[tuple[int, list]] = []
        for end, length, state, word in runs:
            pieces: dict[int, tuple[int, int]] = {}
            while state > 0 and length >= self.min_run:
                going_on = {template for template, _ in places[follow[state][word]]} if word is not None else ()
                for template, template_end in sorted(places[state]):
                    if template in going_on:
                        continue
                    known = chains.get(template)
                    ahead = known is not None and template_end - length >= known[2]
                    held = pieces.get(template)
                    if held is None or (held[0] == length and ahead and held[1] - length < known[2]):
                        pieces[template] = (length, template_end)
                state = shorter[state]
                length = min(length, size[state])
            for template, (words, template_end) in pieces.items():
                chain = chains.get(template)
                decided = {
                    number
                    for number, stands in enumerate(self.deciding[template])
                    if any(template_end - words <= first and last <= template_end for first, last in stands)
                }
                if chain and template_end > chain[2] and end - words - chain[1] <= self.max_gap:
                    new = min(words, end - chain[1], template_end - chain[2])
                    chain[1:] = [end, template_end, chain[3] + new, chain[4] | decided]
                else:
                    if chain:
                        done.append((template, chain))
                    chains[template] = [end - words, end, template_end, words, decided]
        done += chains.items()
        spans = []
        for template, (first, end, _, covered, decided) in done:
            cover = covered / len(self.words[template])
            if cover >= self.min_cover and len(decided) == len(self.deciding[template]):
                spans.append({"label": self.templates[template].label, "first_word": first, "end_word": end, "cover": cover})
        return sorted(spans, key=lambda span: (span["first_word"], span["end_word"], span["label"]))


_FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_phrases", pa.int64()),
        ("first_phrase", pa.int64()),
        ("last_phrase", pa.int64()),
        ("phrase_labels", pa.list_(pa.string())),
        (
            "spans",
            pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("cover", pa.float64())])),
        ),
    ]
)
_FOUND_DDL = (
    "struct<n_words:bigint,n_phrases:bigint,first_phrase:bigint,last_phrase:bigint,phrase_labels:array<string>,"
    "spans:array<struct<label:string,first_word:bigint,end_word:bigint,cover:double>>>"
)


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] | None = None,
    templates: list[Notice] | None = None,
    min_run: int = 3,
    max_gap: int = 8,
    min_cover: float = 0.8,
) -> DataFrame:
    """The licence phrases and notices of every text.

    ``min_run`` is the shortest run of words that counts towards a template,
    ``max_gap`` the most words of other text between two runs of one notice,
    and ``min_cover`` the share of a template's words that a span must cover.

    Returns ``id``, ``n_words``, the number of phrase places with the first
    and last word at which one starts, their labels, and ``spans``: label,
    first word, the word after the last, and covered share.
    """
    phrases = PHRASES if phrases is None else phrases
    templates = TEMPLATES if templates is None else templates

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, templates, min_run, max_gap, min_cover)
        for batch in batches:
            found = [scanner.scan(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, _FOUND)], ["id", "found"])

    rows = id_and_bytes(docs, id_col, text_col)
    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, found {_FOUND_DDL}").select("id", "found.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licence each document carries, where, and how sure that is.

    The score is the largest share of a notice that the document covers; a
    phrase covers itself.
    """
    found = scan_licenses(read(spark, data_dir, "documents"))
    has_phrase = F.col("n_phrases") > 0
    labels = F.array_sort(F.array_union("phrase_labels", F.col("spans.label")))
    covered = F.coalesce(F.array_max(F.col("spans.cover")), F.lit(0.0))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.col("n_phrases").alias("n_base"),
        F.col("first_phrase").alias("first_word"),
        F.col("last_phrase").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(has_phrase, 1.0).otherwise(F.least(covered, F.lit(1.0))).alias("score"),
        "spans",
    )
