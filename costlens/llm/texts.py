"""Whole texts of an Arrow batch as flat byte arrays, and vectorised hashes of their words.

Tasks receive documents in Arrow batches. These helpers view a batch's texts as one array of UTF-8
bytes with document offsets, find every word in it and hash all words at once, so that operators on
words and shingles never loop over words in Python. Words are runs of bytes other than space and
``\\t \\n \\v \\f \\r``; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Texts are worked on in slices of about this many bytes, whatever size the batches have.
SLICE_BYTES = 2 << 20
_BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of at most ``SLICE_BYTES`` of text, one row at least."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.Table]:
    """Rows that agree in the integer columns ``keys``, group by group, from batches sorted by these.

    A group may span batches; of any other group nothing is held.
    """
    rest = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = pa.concat_tables([t for t in (rest, pa.Table.from_batches([batch])) if t is not None])
        labels = [rows.column(k).to_numpy() for k in keys]
        edges = [0, *(np.flatnonzero(np.logical_or.reduce([x[1:] != x[:-1] for x in labels])) + 1).tolist()]
        for a, b in zip(edges, edges[1:]):
            yield rows.slice(a, b - a)
        rest = rows.slice(edges[-1])
    if rest is not None:
        yield rest


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` and the offsets of each text in them; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, at - at[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (one more at the end).

    ``space`` tells for each byte whether it separates words.
    """
    inside = ~space[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    up, down = (np.full(length, base, dtype=np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray = LOWER) -> np.ndarray:
    """64-bit hashes of the bytes between ``starts`` and ``ends`` (starts ascending), lower-cased by ``letters``.

    Differences of a running polynomial sum give each span's value without touching its bytes again.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _BLOCK)))
        a, b = int(starts[i]), int(ends[i:j].max())
        size = _BLOCK * 2 if b - a < _BLOCK * 2 else 1 << (b - a).bit_length()
        up, down = _powers(size)
        sums = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum((letters[data[a:b]].astype(np.uint64) + np.uint64(1)) * up[: b - a], out=sums[1:])
        at = starts[i:j] - a
        out[i:j] = (sums[ends[i:j] - a] - sums[at]) * down[at] + (ends[i:j] - starts[i:j]).astype(np.uint64)
        i = j
    return mix(out)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` consecutive word hashes; a shorter sequence gives one shingle, none gives none."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + len(total)]
    return mix(total + np.uint64(size))
