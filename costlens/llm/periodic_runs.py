"""Periodic runs: stretches of text that repeat the same words over and over, as stuck generators and menus do.

Words arrive one after another. For each power of two, every completed block of that many words becomes a
catcher: it compares itself with the words appended after it, at each distance from its own length up to
twice that. A block that comes back at some distance has caught a square, two equal stretches side by side.
Squares of the same distance that touch merge into one stretch, whose two ends then advance word by word
until the repetition breaks. All catchers of one length advance together over the words of many texts, which
a word of its own keeps apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from costlens.llm.texts import hash_spans, mix, slices, utf8, word_spans

# Runs repeat their period at least this often. Then two blocks next to each other come back at that
# distance, which in ordinary text they hardly ever do.
REPEATS = 4

AS_WRITTEN = np.arange(256, dtype=np.uint8)
RUNS = "runs array<struct<start: long, length: long, period: long>>"


def caught(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distance, first and last block of each chain of two or more blocks that come back at that distance.

    ``keys`` identify the ``size`` words from each place on. What follows block ``b`` at distances from
    ``size`` to twice that starts in block ``b + 1``: each catcher meets the next row of the table of keys.
    """
    blocks = np.concatenate([keys, np.zeros(-len(keys) % size, dtype=keys.dtype)]).reshape(-1, size)
    back = np.zeros((len(blocks) + 1, size), dtype=bool)
    back[1:-1] = blocks[1:] == blocks[:-1, :1]
    both = back[1:] & back[:-1]
    firsts = np.flatnonzero(both.any(axis=1))
    if not len(firsts):
        return (np.zeros(0, dtype=np.int64),) * 3
    # Chains in each column: they begin where a pair has no pair above it and end where it has none below.
    above = np.zeros_like(both)
    above[1:] = both[:-1]
    below = np.zeros_like(both)
    below[:-1] = both[1:]
    distance, begin = np.nonzero((both & ~above).T)
    _, end = np.nonzero((both & ~below).T)
    return distance + size, begin - 1, end


def find_runs(words: np.ndarray, least: int, longest: int) -> list[tuple[int, int, int]]:
    """Start, end and smallest period of every run in ``words`` with at least ``least`` words and ``REPEATS`` periods.

    ``longest`` is the length of the longest text in ``words``.
    """
    found = []
    # For each word the furthest end of the runs found so far that hold it.
    reach = np.zeros(len(words), dtype=np.int64)
    keys, size = words, 1
    while size * REPEATS <= longest and len(keys) > size:
        distance, first, last = caught(keys, size)
        starts, ends = first * size, (last + 1) * size + distance
        # A multiple of a period repeats as well, but in the run that the period has already given.
        for p, a, b in sorted(zip(*(x[reach[starts] < ends].tolist() for x in (distance, starts, ends)))):
            if reach[a] >= b:
                continue
            # The block before and the one after do not come back whole, so each end stops within one block.
            low, high = max(0, a - size), min(len(words), b + size)
            differs = np.flatnonzero(words[low:a] != words[low + p : a + p])
            a = low + int(differs[-1]) + 1 if len(differs) else low
            differs = np.flatnonzero(words[b:high] != words[b - p : high - p])
            b = b + int(differs[0]) if len(differs) else high
            if b - a >= REPEATS * p and np.array_equal(words[a : b - p], words[a + p : b]):
                np.maximum(reach[a:b], b, out=reach[a:b])
                if b - a >= least:
                    found.append((a, b, p))
        keys = mix(keys[:-size] * np.uint64(0x9E3779B97F4A7C15) + keys[size:])
        size *= 2
    return sorted(found)


def without_repeats(data: np.ndarray, offsets: np.ndarray, spans: tuple[np.ndarray, ...], kept: np.ndarray) -> pa.Array:
    """Each text as its ``kept`` words, joined by single spaces."""
    starts, ends, first = spans
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[kept]
    starts, ends = starts[kept], ends[kept]
    follows = np.zeros(len(starts), dtype=bool)
    follows[1:] = text[1:] == text[:-1]
    # A word takes the byte before it along as its space, unless it is the first of its text.
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[starts - follows] += 1
    np.subtract.at(edges, ends, 1)
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    spaced = data.copy()
    spaced[starts[follows] - 1] = 32
    at = np.concatenate([[0], np.cumsum(inside)])[offsets]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(spaced[inside])]).cast(pa.string())


def find_periodic_runs(docs: DataFrame, least: int = 6, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the periodic runs of each text, and the text without their repetitions.

    A run is a stretch of words in which words ``period`` apart are identical, for the smallest such period,
    and which no neighbouring word extends. It has at least ``least`` words and four periods. Words are what
    stands between white space; upper and lower case differ.

    One row per row of ``docs``: its id, ``runs`` by start and period (word numbers from 0), and ``collapsed``,
    the words joined by single spaces, without those that some run holds after its first period.

    Null and empty texts have no runs and collapse to an empty text. Repeated rows and rows with a null id
    are each looked at on their own. Texts may be of any length: a task holds some 100 bytes for each word
    of the text in hand. Other columns are left out; an empty table gives no rows.
    """
    kind = docs.schema[id].dataType.simpleString()

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            spans = starts, ends, first = word_spans(data, offsets)
            # Between texts stands a word found nowhere else.
            counts = np.diff(first)
            place = np.arange(len(starts)) + np.repeat(np.arange(len(counts)), counts)
            words = mix(np.arange(len(starts) + len(counts), dtype=np.uint64) + np.uint64(1 << 63))
            words[place] = hash_spans(data, starts, ends, AS_WRITTEN)
            found = find_runs(words, least, int(counts.max(initial=0)))
            kept = np.ones(len(words), dtype=bool)
            for a, b, p in found:
                kept[a + p : b] = False
            begin = np.array([a for a, _, _ in found], dtype=np.int64)
            edge = first[:-1] + np.arange(len(counts))
            owner = np.searchsorted(edge, begin, side="right") - 1
            columns = [begin - edge[owner], [b - a for a, b, _ in found], [p for _, _, p in found]]
            listed = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
            at = np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(pa.array(at), listed), without_repeats(data, offsets, spans, kept[place])],
                ["id", "runs", "collapsed"],
            )

    rows = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    return rows.mapInArrow(runs, f"id {kind}, {RUNS}, collapsed string").withColumnRenamed("id", id)
