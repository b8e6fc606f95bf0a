"""Finding benchmark items inside documents, whole or slightly altered.

Windows as long as the items get a SimHash fingerprint of their word shingles. A fingerprint is cut into
four blocks; two fingerprints within the radius agree in one block but for a few bits (pigeonhole), so
each item is entered under all such variants of its blocks and found by equality. Candidates are then
compared exactly by their weighted shingles.

A window can only match if nearly all of its shingles occur in the benchmark. Tasks know these shingles
from a bit map of fixed size and fingerprint no other windows; equal windows are searched once.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import combinations
from math import acos, comb, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.bitmaps import bit_map, in_map
from costlens.llm.texts import hash_spans, shingle_hashes, slices, utf8, word_spans
from costlens.plans.staging import Stager

BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
# Chance that a passage just similar enough gets a fingerprint too far from its item's to be compared.
MISSED = 1e-3
# Items whose variants a task holds at a time.
ITEM_ROWS = 64

# Shingles travel with their windows as this many bytes of each hash, enough to tell those of two short passages apart.
SHINGLE_BYTES = 6


# Case and ASCII punctuation do not matter: words are what stands between white space and such marks.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[[*map(ord, string.punctuation)]] = ord(" ")


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and the index of each text's first word."""
    data, offsets = utf8(pc.utf8_lower(texts))
    data = PLAIN[data]
    starts, ends, first = word_spans(data, offsets)
    return hash_spans(data, starts, ends), first


def fingerprints(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` shingles from each of ``starts`` on: each bit as most of their hashes have it."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.zeros((len(bits) + 1, 64), dtype=np.int32)
    np.cumsum(bits, axis=0, dtype=np.int32, out=ones[1:])
    return np.packbits(2 * (ones[starts + size] - ones[starts]) > size, axis=1).view("<u8").reshape(-1)


def fingerprint_radius(similarity: float) -> int:
    """Fewest bits in which all but ``MISSED`` of the fingerprints of such pairs differ at most.

    A bit differs as often as a random plane parts the two vectors of shingle counts. Their angle is widest
    where both have the same length.
    """
    apart = acos(2 * similarity / (1 + similarity)) / pi
    near = np.cumsum([comb(64, d) * apart**d * (1 - apart) ** (64 - d) for d in range(65)])
    return int(np.argmax(near >= 1 - MISSED))


def weighted_similarity(x: np.ndarray, y: np.ndarray) -> float:
    """Jaccard similarity of two collections of shingles, each counting as often as it occurs."""
    _, at = np.unique(np.concatenate([x, y]), return_inverse=True)
    a, b = (np.bincount(part, minlength=at.max() + 1) for part in (at[: len(x)], at[len(x) :]))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


def packed(shingles: np.ndarray) -> np.ndarray:
    """The last ``SHINGLE_BYTES`` bytes of each hash, a row each."""
    return np.ascontiguousarray(shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SHINGLE_BYTES])


def unpacked(contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Packed shingles of many windows as numbers again, and where each window's begin."""
    sizes = pc.binary_length(contents).to_numpy() // SHINGLE_BYTES
    rows = np.frombuffer(b"".join(contents.to_pylist()), dtype=np.uint8).reshape(-1, SHINGLE_BYTES)
    whole = np.zeros((len(rows), 8), dtype=np.uint8)
    whole[:, :SHINGLE_BYTES] = rows
    return whole.view("<u8")[:, 0], np.concatenate([[0], np.cumsum(sizes)])


def item_profiles(items: DataFrame, size: int) -> DataFrame:
    """Length, shingles and fingerprint of each item with at least ``size`` words."""
    kind = items.schema["item"].dataType.simpleString()

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, first = hashed_words(batch.column("text"))
            rows = np.flatnonzero(np.diff(first) >= size)
            sets = [shingle_hashes(words[first[r] : first[r + 1]], size) for r in rows]
            marks = [int(fingerprints(s, np.array([0]), len(s)).view(np.int64)[0]) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("item").take(pa.array(rows)), pa.array(np.diff(first)[rows], pa.int64()),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())), pa.array(marks, pa.int64()),
                ],
                ["item", "words", "item_shingles", "item_mark"],
            )

    return items.mapInArrow(profiled, f"item {kind}, words long, item_shingles array<long>, item_mark long")


def block_variants(marks: DataFrame, radius: int) -> DataFrame:
    """``item_mark`` and ``block``: each block of each fingerprint with every few bits of it changed.

    Of two fingerprints that differ in ``radius`` bits at most, one block differs in a ``BLOCKS``-th of them at most.
    """
    errors = np.array([sum(1 << b for b in bits) for n in range(radius // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)])

    def varied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ITEM_ROWS):
                part = batch.column("item_mark").slice(at, ITEM_ROWS).to_numpy()
                blocks = np.ascontiguousarray(part, "<i8").view("<u2").reshape(-1, BLOCKS).astype(np.int64) | np.arange(BLOCKS) << BLOCK_BITS
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part, BLOCKS * len(errors))), pa.array((blocks[:, :, None] ^ errors).reshape(-1))], ["item_mark", "block"]
                )

    return marks.mapInArrow(varied, "item_mark long, block long")


def windows(docs: DataFrame, known: np.ndarray, lengths: list[int], size: int, similarity: float) -> DataFrame:
    """Windows of the given ``lengths`` in words that the benchmark's shingles fill enough to match an item.

    A document shorter than the longest of them is also one window as a whole: it may be all of an item, or most of it.
    """
    kind = docs.schema["id"].dataType.simpleString()
    announced = docs.sparkSession.sparkContext.broadcast(known)

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, first = hashed_words(batch.column("text"))
            if len(words) < size:
                continue
            shingles = shingle_hashes(words, size)
            short = packed(shingles)
            hits = np.zeros(len(words) + 1, dtype=np.int64)
            hits[1 + in_map(announced.value, shingles)] = 1
            hits = np.cumsum(hits)
            rows, begins, sizes, marks, digests, contents = [], [], [], [], [], []
            for row in np.flatnonzero(hits[np.maximum(first[1:] - size + 1, first[:-1])] > hits[first[:-1]]):
                a, b = int(first[row]), int(first[row + 1])
                fitting = [length for length in lengths if length <= b - a]
                if len(fitting) < len(lengths) and b - a not in fitting:
                    fitting.append(b - a)
                for length in fitting:
                    count = length - size + 1
                    held = hits[a + count : b - size + 2] - hits[a : b - length + 1]
                    at = np.flatnonzero(held >= similarity * count)
                    if len(at) == 0:
                        continue
                    low, high = int(at[0]), int(at[-1]) + count
                    found = fingerprints(shingles[a + low : a + high], at - low, count)
                    for place, mark in zip(at.tolist(), found.view(np.int64).tolist()):
                        content = short[a + place : a + place + count].tobytes()
                        rows.append(row)
                        begins.append(place)
                        sizes.append(length)
                        marks.append(mark)
                        digests.append(xxhash.xxh3_128_digest(content))
                        contents.append(content)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(rows, pa.int64())), pa.array(begins, pa.int64()), pa.array(sizes, pa.int64()),
                    pa.array(marks, pa.int64()), pa.array(digests, pa.binary()), pa.array(contents, pa.binary()),
                ],
                ["id", "first_word", "words", "mark", "window", "shingles"],
            )

    return docs.mapInArrow(filled, f"id {kind}, first_word long, words long, mark long, window binary, shingles binary")


def block_values(mark: str) -> Column:
    """An array of the blocks of a fingerprint, each with its number above its bits."""
    bits = F.lit((1 << BLOCK_BITS) - 1)
    return F.array(*(F.shiftrightunsigned(mark, BLOCK_BITS * k).bitwiseAND(bits).bitwiseOR(F.lit(k << BLOCK_BITS)) for k in range(BLOCKS)))


def find_benchmark_leaks(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, similarity: float = 0.8,
    id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Documents that hold a passage whose weighted shingles resemble a benchmark item's by ``similarity``.

    Case and punctuation are left out of account. One row per document and item: both ids, the best window's ``similarity``, its ``first_word`` (from 0) and
    its length in ``words``. A passage just similar enough is missed with a chance of ``MISSED``, more similar ones
    far less often and exact copies never.

    Items with fewer than ``shingle_words`` words say too little to be found and are left out, as are null
    texts and texts without words on either side. Repeated items are reported each under its id, repeated
    rows of a document once. Rows with a null id are left out. Either table may be empty: no rows then.
    """
    stager = Stager(docs.sparkSession)
    docs = docs.where(docs[id].isNotNull()).select(docs[id].alias("id"), docs[text].alias("text"))
    items = items.where(items[item_id].isNotNull()).select(items[item_id].alias("item"), items[item_text].alias("text"))
    profiled = stager.stage(item_profiles(items, shingle_words), "items")
    known = bit_map(profiled.select(F.explode("item_shingles").alias("hash")))
    # Each item meets windows of exactly its length: in one a little longer or shorter, an altered passage may fall
    # below the similarity. Benchmarks have few lengths, whatever the number of documents.
    lengths = sorted(r["words"] for r in profiled.select("words").distinct().collect())
    found = stager.stage(windows(docs, known, lengths, shingle_words, similarity), "windows")

    # Few items have very many variants, which the size of their table does not tell: they are not to be broadcast.
    radius = fingerprint_radius(similarity)
    variants = block_variants(profiled.select("item_mark").distinct(), radius).hint("merge")
    marks = found.select("mark").distinct().select("mark", F.explode(block_values("mark")).alias("block"))
    near = (
        marks.join(variants, (marks["block"] == variants["block"]) & (F.bit_count(F.col("mark").bitwiseXOR(F.col("item_mark"))) <= radius))
        .select("mark", "item_mark").distinct()
    )

    kind = items.schema["item"].dataType.simpleString()

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            held, edges = unpacked(batch.column("shingles"))
            wanted = batch.column("item_shingles")
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(wanted).to_numpy())])
            wanted = wanted.flatten().to_numpy().view(np.uint64) & np.uint64((1 << 8 * SHINGLE_BYTES) - 1)
            pairs = zip(edges.tolist(), edges[1:].tolist(), ends.tolist(), ends[1:].tolist())
            values = [weighted_similarity(held[a:b], wanted[c:d]) for a, b, c, d in pairs]
            rows = pa.RecordBatch.from_arrays([batch.column("window"), batch.column("item"), pa.array(values, pa.float64())], ["window", "item", "similarity"])
            yield rows.filter(pa.array([v >= similarity for v in values], pa.bool_()))

    contents = found.select("window", "mark", "shingles").dropDuplicates(["window"])
    candidates = contents.join(near, "mark").join(profiled.select("item", "item_mark", "item_shingles"), "item_mark")
    verified = candidates.select("window", "item", "shingles", "item_shingles").mapInArrow(compared, f"window binary, item {kind}, similarity double")
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("at"), "words")).alias("best")
    return (
        found.select("id", "first_word", "words", "window").join(verified, "window").groupBy("id", "item").agg(best)
        .select(
            F.col("id").alias(id), F.col("item").alias(item_id if item_id != id else f"{item_id}_item"),
            F.col("best.similarity").alias("similarity"), (-F.col("best.at")).alias("first_word"), F.col("best.words").alias("words"),
        )
    )
