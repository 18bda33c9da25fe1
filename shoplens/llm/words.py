"""Words of whole texts as arrays of 64-bit hashes, for the operators that compare texts.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are the same on every machine and in every run.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator

import numpy as np

SEPARATOR = re.compile(rb"[ \t-\r]")
#: Bytes of text hashed at a time; bounds memory however long a text is.
BLOCK_BYTES = 1 << 20

_SPACES = np.zeros(256, bool)
_SPACES[[32, *range(9, 14)]] = True
_PUNCTUATION = _SPACES.copy()
_PUNCTUATION[list(string.punctuation.encode())] = True
_BASE = 0x9E3779B97F4A7C13


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit given."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_BYTES = {fold: _byte_values(fold) for fold in (False, True)}


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer block comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def cover(self, count: int) -> None:
        if len(self.up) < count:
            self.up = _powers(_BASE, count)
            self.down = _powers(pow(_BASE, -1, 1 << 64), count)


_POWERS = _Powers()


def _hash_block(block: bytes, fold_case: bool, bare: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a block, and the byte position at which each begins."""
    raw = np.frombuffer(b" " + block + b" ", np.uint8)
    _POWERS.cover(len(raw) + 1)
    edges = np.flatnonzero(np.diff((_PUNCTUATION if bare else _SPACES)[raw])) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTES[fold_case][raw] * _POWERS.up[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _POWERS.down[starts]), starts - 1


def _pieces(text: bytes) -> Iterator[bytes]:
    """A long text in pieces of about BLOCK_BYTES, cut only between words."""
    start = 0
    while start < len(text):
        cut = SEPARATOR.search(text, min(start + BLOCK_BYTES, len(text)))
        end = cut.end() if cut else len(text)
        yield text[start:end]
        start = end


def word_hashes(
    texts: Iterable[str | None], fold_case: bool = False, bare: bool = False
) -> list[np.ndarray]:
    """One array of word hashes per text; null and blank texts give empty arrays.

    With ``fold_case``, words that differ only in the case of A-Z hash alike. With ``bare``,
    ASCII punctuation separates words as white space does.
    """
    found: list[np.ndarray] = []
    waiting: list[bytes] = []
    size = 0

    def flush() -> None:
        nonlocal size
        if waiting:
            hashes, starts = _hash_block(b" ".join(waiting), fold_case, bare)
            ends = np.cumsum([len(text) + 1 for text in waiting])
            found.extend(np.split(hashes, np.searchsorted(starts, ends[:-1])))
            waiting.clear()
            size = 0

    for text in texts:
        data = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if size + len(data) > BLOCK_BYTES:
            flush()
        if len(data) > BLOCK_BYTES:
            parts = [_hash_block(piece, fold_case, bare)[0] for piece in _pieces(data)]
            found.append(np.concatenate(parts))
        else:
            waiting.append(data)
            size += len(data)
    flush()
    return found


def window_hashes(words: np.ndarray, width: int, base: int = 0xC2B2AE3D27D4EB4F) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words; fewer words give none."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    hashes = words[:count].copy()
    for step in range(1, width):
        hashes *= np.uint64(base)
        hashes += words[step : step + count]
    return mix(hashes)
