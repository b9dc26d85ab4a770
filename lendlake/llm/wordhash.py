"""Vectorised words and word windows of Arrow string columns.

Texts are split on byte classes and every word, and every run of `width`
words, gets a 64-bit hash. The hashes are polynomials modulo 2**64 taken from
running sums, so a whole batch of documents costs a few numpy passes whatever
the window width. Equal word sequences always have equal hashes; unequal ones
collide with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_FOLD = np.arange(256)
_FOLD[ord("A"):ord("Z") + 1] += 32


def byte_class(separators: bytes) -> np.ndarray:
    """True for each byte that belongs to a word; bytes of non-ASCII characters always do unless listed."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words are runs without ASCII white space.
SPACED = byte_class(bytes([0x20, *range(0x09, 0x0E)]))
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_class(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


class Words(NamedTuple):
    """The words of consecutive documents: document `d` of the slice owns words first[d] to first[d + 1]."""

    docs: range
    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def beginnings(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Place and hash of the first `size` bytes of every longer word."""
        longer = np.flatnonzero(self.ends - self.starts > size)
        return longer, _ranges(self.sums, self.starts[longer], self.starts[longer] + size, _BYTE_POWERS)

    def offsets(self) -> np.ndarray:
        """Position of every word in its own document."""
        return np.arange(len(self.hashes)) - np.repeat(self.first[:-1], np.diff(self.first))

    def owners(self) -> np.ndarray:
        """Index in the slice of every word's document."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = 1 << int(n - 1).bit_length()
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_BYTE_POWERS, _WORD_POWERS = _Powers(_BASE), _Powers(0xD1B54A32D192ED03 | 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Hash of values[start:end] for every run, the same wherever the run stands."""
    return _ranges(_sums(values, powers), starts, ends, powers)


def _sums(values: np.ndarray, powers: _Powers) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers.upto(len(values) + 1)[0][:len(values)], out=total[1:])
    return total


def _ranges(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers.upto(len(sums))[1][starts])


def _buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays([c.cast(pa.large_string()) for c in texts.chunks]) if texts.num_chunks else pa.array([], pa.large_string())
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return offsets, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def word_slices(texts: pa.Array | pa.ChunkedArray, in_word: np.ndarray, lower: bool = False) -> Iterator[Words]:
    """The words of each text (none for null), in slices of whole documents of about SLICE_BYTES.

    `lower` makes ASCII capitals equal to small letters in the hashes; `data`
    keeps the original bytes.
    """
    offsets, data = _buffers(texts)
    values = _BYTES[_FOLD] if lower else _BYTES
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        to = min(to, n)
        piece, bounds = data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        inside = in_word[piece]
        edge = np.zeros(len(piece) + 1, bool)
        edge[bounds] = True
        before, after = np.zeros(len(piece), bool), np.zeros(len(piece), bool)
        before[1:] = inside[:-1]
        after[:-1] = inside[1:]
        starts = np.flatnonzero(inside & (edge[:-1] | ~before))
        ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
        sums = _sums(values[piece], _BYTE_POWERS)
        yield Words(range(at, to), piece, _ranges(sums, starts, ends, _BYTE_POWERS), starts, ends,
                    np.searchsorted(starts, bounds, "left"), sums)
        at = to


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of `width` words that lies within one document."""
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.hashes))
    starts = np.flatnonzero(left >= width)
    return starts, _runs(words.hashes, starts, starts + width, _WORD_POWERS)


def sequences(words: Words) -> np.ndarray:
    """One hash for the whole word sequence of each document."""
    return _runs(words.hashes, words.first[:-1], words.first[1:], _WORD_POWERS)
