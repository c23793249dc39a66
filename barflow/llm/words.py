"""Vectorised word and shingle hashing over batches of texts.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. All six are single bytes in UTF-8 and never part of a longer character, so the
work is done on the encoded bytes of a whole block of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over the whole output."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the hash base and of its inverse, grown when a longer block comes."""

    up = down = np.empty(0, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return cls.up, cls.down


def texts_in(column: pa.Array, rows: int = 256) -> Iterator[str | None]:
    """The texts of an Arrow column, a few rows at a time, so a batch is never held twice."""
    for start in range(0, len(column), rows):
        yield from column.slice(start, rows).to_pylist()


def text_blocks(texts, size: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, `size` bytes or one text at a time; a null text is empty."""
    first, held, total = 0, [], 0
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if held and total + len(raw) > size:
            yield first, held
            first, held, total = i, [], 0
        held.append(raw)
        total += len(raw)
    if held:
        yield first, held


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for every span; equal contents have equal hashes."""
    up, down = _PowerTable.upto(max(len(values), BLOCK_BYTES + (BLOCK_BYTES >> 2)))
    sums = np.zeros(len(values) + 1, np.uint64)
    terms = sums[1:]
    terms[:] = values
    terms += np.uint64(1)
    terms *= up[: len(values)]
    np.cumsum(terms, out=terms)
    return mix64((sums[ends] - sums[starts]) * down[starts])


def word_hashes(texts: list[bytes], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and where each text's words start (one more entry).

    `lower` folds A-Z only.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    space = (data == 0x20) | (data - np.uint8(0x09) < 5)
    edge = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edge[::2], edge[1::2]
    if lower:
        data = data + np.uint8(32) * (data - np.uint8(65) < 26)
    hashes = span_hashes(data, starts, ends)
    offsets = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))
    return hashes, offsets


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct `width`-word shingles of each text, sorted within it, and their offsets.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    count = np.diff(offsets)
    made = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    owner = np.repeat(np.arange(len(count)), made)
    first = offsets[:-1][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(made) - made, made)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    last = offsets[1:][owner]
    value = np.zeros(len(owner), np.uint64)
    for k in range(width):
        at = first + k
        value = mix64(value * np.uint64(3) + np.where(at < last, padded[at], np.uint64(k + 1)))
    bounds = np.concatenate([[0], np.cumsum(made)]).tolist()
    for begin, end in zip(bounds, bounds[1:]):
        value[begin:end].sort()
    fresh = np.ones(len(value), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    owner, value = owner[fresh], value[fresh]
    return value, np.searchsorted(owner, np.arange(len(count) + 1))
