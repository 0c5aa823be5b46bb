"""Words of a text column as 64-bit hashes, computed for whole Arrow batches at once.

A word's hash is a polynomial over its bytes.  Prefix sums of the polynomial
over a block of text give the hash of every word in the block by one
subtraction, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
#: Space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
BLANK = np.arange(256) == 0x20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Hash, row in the batch and place in the batch's bytes of each word; if asked for, a hash of its first and last bytes."""

    hashes: np.ndarray
    rows: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    shapes: np.ndarray


class Units(NamedTuple):
    """The distinct space-separated words of some texts, and each text as positions in that list.

    ``plain`` marks the texts that single spaces between words rebuild exactly;
    the others have no entries.
    """

    words: list[str]
    places: np.ndarray
    counts: np.ndarray
    plain: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return powers(BASE), powers(pow(BASE, -1, 1 << 64))


def spans(hashes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the words from each of some places up to each of some others."""
    power, inverse = _powers(1 << max(len(hashes), 1 << 20).bit_length())
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * power[:len(hashes)], dtype=np.uint64)))
    return lambda begin, end: mix((total[end] - total[begin]) * inverse[begin] + (end - begin).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each row in them; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def units(texts: pa.Array) -> Units:
    """Split texts at single spaces and find the distinct words, case and line breaks included."""
    data, offsets = text_bytes(texts)
    found = words(texts, BLANK, lower=False)
    counts = np.bincount(found.rows, minlength=len(texts))
    blanks = np.concatenate(([0], np.cumsum(data == 0x20)))
    plain = (counts > 0) & (blanks[offsets[1:]] - blanks[offsets[:-1]] == counts - 1)
    kept = plain[found.rows]
    _, first, places = np.unique(found.hashes[kept], return_index=True, return_inverse=True)
    text = data.tobytes()
    begin, end = found.begin[kept][first].tolist(), found.end[kept][first].tolist()
    return Units([text[b:e].decode() for b, e in zip(begin, end)], places, np.where(plain, counts, 0), plain)


def spread(lengths: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Positions in a flat array of items of ``lengths`` that write out the items at ``places`` in turn."""
    starts, size = np.cumsum(lengths) - lengths, lengths[places]
    return np.repeat(starts[places] - (np.cumsum(size) - size), size) + np.arange(size.sum())


def words(texts: pa.Array, separators: np.ndarray = SPACES, shapes: tuple[int, int] | None = None, lower: bool = True) -> Words:
    """Split every text at ``separators``, by default with A-Z in lower case.

    ``shapes`` says how many of a word's first and last bytes make its shape.
    """
    data, offsets = text_bytes(texts)
    found, start = [], 0
    while start < len(data):
        stop = _block_end(data, offsets, start, separators)
        found.append(_block_words(data[start:stop], offsets, start, separators, shapes, lower))
        start = stop
    if not found:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none, none.astype(np.uint64))
    return Words(*(np.concatenate(x) for x in zip(*found)))


def _block_end(data, offsets, start, separators) -> int:
    """The end of a block: a text's end if one is near, else a separator within a long text."""
    if start + BLOCK >= len(data):
        return len(data)
    text_end = int(offsets[np.searchsorted(offsets, start + BLOCK, "right") - 1])
    if text_end > start:
        return text_end
    text_end = int(offsets[np.searchsorted(offsets, start, "right")])
    for at in range(start + BLOCK, text_end, BLOCK):
        gaps = np.flatnonzero(separators[data[at:min(at + BLOCK, text_end)]])
        if len(gaps):
            return at + int(gaps[0])
    return text_end


def _block_words(data, offsets, start, separators, shapes, lower) -> Words:
    n = len(data)
    power, inverse = _powers(2 * BLOCK if n < 2 * BLOCK else n + 1)
    gap = np.ones(n + 2, bool)
    gap[1:-1] = separators[data]
    border = np.zeros(n + 1, bool)
    first, last = np.searchsorted(offsets, (start, start + n))
    border[offsets[first:last] - start] = True
    begin = np.flatnonzero(~gap[1:-1] & (gap[:-2] | border[:-1]))
    end = np.flatnonzero(~gap[1:-1] & (gap[2:] | border[1:])) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(VALUES[LOWER[data] if lower else data] * power[:n], out=total[1:])

    def span(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix((total[b] - total[a]) * inverse[a] + (b - a).astype(np.uint64))

    shape = np.zeros(0, np.uint64)
    if shapes:
        shape = mix(span(begin, np.minimum(begin + shapes[0], end)) + span(np.maximum(end - shapes[1], begin), end))
    return Words(span(begin, end), np.searchsorted(offsets, begin + start, "right") - 1, begin + start, end + start, shape)
