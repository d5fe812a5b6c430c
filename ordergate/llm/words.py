"""Words of long texts, a piece at a time.

Words are runs of bytes between ASCII blanks, or what a translation table of
:mod:`ordergate.llm.common` leaves of a text.  Hashes are 64 bits wide and the
same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ordergate.llm.common import BLANKS

PIECE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_VALUES = np.random.default_rng(13).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLANK = np.zeros(256, bool)
_BLANK[list(BLANKS.encode())] = True
_VALUES[_BLANK] = 0


def pieces(text: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """``text`` in pieces of about ``size`` bytes, none of which ends inside a word."""
    start = 0
    while start < len(text):
        end = start + size
        while end < len(text) and not _BLANK[text[end]]:
            end += 1
        yield text[start:end]
        start = end


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x ^= x >> np.uint64(29)
    x *= _MIX
    return x ^ (x >> np.uint64(32))


def _piece_hashes(text: bytes) -> np.ndarray:
    letters = np.frombuffer(text, np.uint8)
    filled = ~_BLANK[letters]
    starts = np.flatnonzero(filled & np.concatenate([[True], ~filled[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64)
    letters, starts = letters[starts[0] :], starts - starts[0]
    sizes = np.diff(starts, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(sizes.max(), _BASE))
    return mixed(np.add.reduceat(_VALUES[letters] * powers[place], starts))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word of ``text``, in order."""
    found = [_piece_hashes(piece) for piece in pieces(text)]
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words."""
    count = max(len(words) - size + 1, 0)
    sums = np.zeros(count, np.uint64)
    for at in range(size if count else 0):
        sums *= _BASE
        sums += words[at : at + count]
    return mixed(sums)
