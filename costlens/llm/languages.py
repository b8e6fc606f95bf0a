"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts up to three bytes long counts which bytes follow. A byte is coded
in the longest context known; if it never followed there, an escape is coded and the next shorter context
decides. With the counts frozen after training, the exact code length of every byte in every context is
worked out once; scoring a text only adds up table entries, and the shortest code names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.sampling import labelled_sample
from costlens.llm.texts import LOWER, slices, utf8

# Documents of each language that contexts are counted in, chosen by a hash of their id.
SAMPLE_ROWS_PER_LANGUAGE = 1_000
# A three-byte context gets a node of its own from this many occurrences on.
NODE_OCCURRENCES = 16

# Bytes handled at once. Longer texts are taken block by block, so that memory does not grow with them.
BLOCK_BYTES = 1 << 20

UNKNOWN = "und"
_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("a") : ord("z") + 1] = True


def contexts(symbols: np.ndarray, offsets: np.ndarray, start: int, base: int) -> np.ndarray:
    """The three symbols before each place as one number; before a text begins stands ``start``."""
    total = np.zeros(len(symbols), dtype=np.int64)
    for back in (3, 2, 1):
        shifted = np.full(len(symbols), start, dtype=np.int64)
        shifted[back:] = symbols[:-back] if len(symbols) > back else symbols[:0]
        for k in range(back):
            places = offsets[:-1] + k
            shifted[places[places < offsets[1:]]] = start
        total = total * base + shifted
    return total


def context_blocks(symbols: np.ndarray, offsets: np.ndarray, start: int, base: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """``contexts`` block by block: the block's place, where each text begins and ends in it, and its contexts."""
    for begin in range(0, len(symbols), BLOCK_BYTES):
        end, back = min(begin + BLOCK_BYTES, len(symbols)), max(begin - 3, 0)
        # The three symbols before the block only serve as contexts; their own are cut off again.
        found = contexts(symbols[back:end], np.clip(offsets, back, end) - back, start, base)[begin - back :]
        yield slice(begin, end), np.clip(offsets, begin, end) - begin, found


def code_lengths(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Bits for each symbol (last axis) in each context, given those in the context shortened by one."""
    seen, kinds = counts.sum(axis=-1, keepdims=True), (counts > 0).sum(axis=-1, keepdims=True)
    whole = np.maximum(seen + kinds, 1)
    coded = -np.log2(np.maximum(counts, 1) / whole)
    escaped = np.where(seen > 0, -np.log2(np.maximum(kinds, 1) / whole), 0) + shorter
    return np.where(counts > 0, coded, escaped)


@dataclass
class ContextTrees:
    """Code lengths of all languages' trees, by context node and byte."""

    languages: list[str]
    symbol: np.ndarray  # byte -> symbol; 0 for bytes never seen
    node: np.ndarray  # context of three symbols -> row of bits
    bits: np.ndarray  # node and symbol x language

    def score(self, texts: pa.Array) -> np.ndarray:
        """Code length in bits of each text in each language."""
        data, offsets = utf8(texts)
        symbols, base = self.symbol[LOWER[data]], int(self.symbol.max()) + 1
        lengths = np.zeros((len(texts), len(self.languages)))
        for block, edges, found in context_blocks(symbols, offsets, int(self.symbol[10]), base):
            total = np.zeros((len(found) + 1, len(self.languages)))
            np.cumsum(self.bits[self.node[found] * base + symbols[block]], axis=0, dtype=np.float64, out=total[1:])
            lengths += total[edges[1:]] - total[edges[:-1]]
        return lengths


def fit_trees(labels: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> ContextTrees:
    """Freeze code lengths from how often each language (``labels``) has each byte after three others (``grams``)."""
    names, language = np.unique(labels, return_inverse=True)
    parts = (grams[:, None] >> np.array([24, 16, 8, 0])) & 255
    used = np.union1d(np.unique(parts), [10])
    symbol = np.zeros(256, dtype=np.uint8)
    symbol[used] = np.arange(1, len(used) + 1) if len(used) < 256 else np.arange(256)
    base = int(symbol.max()) + 1
    parts = symbol[parts].astype(np.int64)
    context, last = parts[:, :3] @ np.array([base**2, base, 1]), parts[:, 3]

    found, at = np.unique(context, return_inverse=True)
    often = np.bincount(at, weights=counts, minlength=len(found)) >= NODE_OCCURRENCES
    row = np.cumsum(often) - 1
    found = found[often]
    node = np.tile(np.arange(base**2), base)
    node[found] = base**2 + np.arange(len(found))

    bits = np.zeros(((base**2 + len(found)) * base, len(names)), dtype=np.float32)
    for k in range(len(names)):
        spoken = language == k

        def counted(keys: np.ndarray, size: int, rows: np.ndarray = spoken) -> np.ndarray:
            return np.bincount(keys[rows] * base + last[rows], weights=counts[rows], minlength=size * base).reshape(size, base).astype(np.float32)

        shorter = code_lengths(counted(np.zeros_like(context), 1), np.full((1, base), 8, dtype=np.float32))
        shorter = code_lengths(counted(context % base, base), shorter)
        shorter = code_lengths(counted(context % base**2, base**2), np.tile(shorter, (base, 1)))
        longest = code_lengths(counted(row[at], len(found), spoken & often[at]), shorter[found % base**2])
        bits[:, k] = np.concatenate([shorter, longest]).reshape(-1)
    return ContextTrees(names.tolist(), symbol, node.astype(np.int32), bits)


def fit_languages(
    docs: DataFrame, rows_per_language: int = SAMPLE_ROWS_PER_LANGUAGE, id: str = "doc_id", text: str = "text", language: str = "lang"
) -> ContextTrees:
    """Fit on at most ``rows_per_language`` documents of each language named in ``docs``.

    Rows with a null id, text or language are left out; without any other rows every text is ``und``. Contexts are
    counted by tasks, and the driver gets one row for each that occurs.
    """
    rows = docs.select(docs[id].alias("id"), docs[text].alias("text"), docs[language].cast("string").alias("label")).where("text is not null")
    sample = labelled_sample(rows.select("id", "text"), rows.select("id", "label"), rows_per_language, per_label=True)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            lowered = LOWER[data]
            names, spoken = np.unique(batch.column("label").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            for block, edges, found in context_blocks(lowered, offsets, 10, 256):
                keys = np.repeat(spoken, np.diff(edges)) << 32 | found << 8 | lowered[block]
                keys, counts = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[keys >> 32], pa.string()), pa.array(keys & (1 << 32) - 1), pa.array(counts)], ["label", "gram", "count"]
                )

    grams = sample.mapInArrow(counted, "label string, gram long, count long").groupBy("label", "gram").agg(F.sum("count").alias("count")).toArrow()
    return fit_trees(np.array(grams.column("label").to_pylist(), dtype=str), *(grams.column(c).to_numpy() for c in ("gram", "count")))


def identify_languages(docs: DataFrame, trees: ContextTrees, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``language`` of each row's whole text and ``score``, its chance against the other languages (0 to 1).

    Texts that are null or have no letters are ``und`` with score 0. Ties go to the first name in order. Other
    columns of ``docs`` are left out; an empty table gives no rows. Very long texts are scored whole, in blocks.
    """
    kind = docs.schema[id].dataType.simpleString()
    announced = docs.sparkSession.sparkContext.broadcast(trees)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = announced.value
        for batch in slices(batches):
            texts = batch.column("text")
            data, offsets = utf8(texts)
            known, filled = np.zeros(len(texts), dtype=bool), np.diff(offsets) > 0
            if filled.any():
                known[filled] = np.logical_or.reduceat(_LETTER[LOWER[data]], offsets[:-1][filled])
            for row in np.flatnonzero(~known & filled):
                known[row] = any(map(str.isalpha, texts[int(row)].as_py()))
            names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            if trees.languages:
                bits = trees.score(texts)
                best = bits.argmin(axis=1)
                chance = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
                names[known], scores[known] = np.array(trees.languages, dtype=object)[best[known]], chance[known]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()), pa.array(scores)], ["id", "language", "score"])

    rows = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    return rows.mapInArrow(identified, f"id {kind}, language string, score double").withColumnRenamed("id", id)
