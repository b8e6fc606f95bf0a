"""Number of tokens of whole texts, by byte-pair merging with a heap and a linked list.

Each word-like part of a text starts as its bytes. Adjacent pairs wait in a heap by merge rank; the
lowest one is merged and its neighbours enter the heap, until no pair can merge. The count is the
number of bytes less the number of merges: token ids are never built. Equal pieces of text are
counted once per worker.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from costlens.llm.texts import slices, utf8
from costlens.llm.tokenizing import REMEMBERED_PIECES, cut_table, pieces

# How byte-level tokenizers of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names = {b: chr(b) for b in shown}
    names |= {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in names)}
    return [names[b] for b in range(256)]


class TokenCounter:
    """Counts tokens as the byte-level tokenizer file at ``path`` splits texts."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary = stored["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
        self._rank = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self._merged = [vocabulary[a + b] for a, b in merges]
        self._byte = [vocabulary[s] for s in byte_symbols()]
        specials = [t["content"] for t in stored["added_tokens"]]
        self.marks = cut_table(specials)
        self._special = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        self._split = regex.compile(SPLIT)
        self._known: dict[str, int] = {}

    def merge(self, part: bytes) -> int:
        """Tokens left of ``part`` once no adjacent pair can merge."""
        size = left_over = len(part)
        if size < 2:
            return size
        rank, merged = self._rank, self._merged
        symbol = [self._byte[b] for b in part]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        # An entry is the pair's rank and, below it, the place of its left symbol: equal ranks go from left to right.
        heap = [r << 40 | i for i in range(size - 1) if (r := rank.get((symbol[i], symbol[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            entry = heapq.heappop(heap)
            r, i = entry >> 40, entry & (1 << 40) - 1
            j = after[i]
            if j == size or rank.get((symbol[i], symbol[j])) != r:
                continue  # one of the two has merged with another symbol since
            symbol[i], symbol[j] = merged[r], -1
            left_over -= 1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (r := rank.get((symbol[i], symbol[k]))) is not None:
                    heapq.heappush(heap, r << 40 | i)
            if (h := before[i]) >= 0 and (r := rank.get((symbol[h], symbol[i]))) is not None:
                heapq.heappush(heap, r << 40 | h)
        return left_over

    def count(self, text: str) -> int:
        """Tokens of ``text``; a special string inside it is one token."""
        if self._special is None:
            return sum(self.merge(p.encode()) for p in self._split.findall(text))
        found = self._special.findall(text)
        parts = self._special.split(text) if found else [text]
        return len(found) + sum(self.merge(p.encode()) for part in parts for p in self._split.findall(part))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and tokens of each text; null counts as empty."""
        data, offsets = utf8(texts)
        if len(data) == 0:
            return np.diff(offsets), np.zeros(len(texts), np.int64)
        distinct, place, first = pieces(data, offsets, self.marks)
        if len(self._known) + len(distinct) > REMEMBERED_PIECES:
            self._known = {}
        known, sizes = self._known, np.empty(len(distinct), dtype=np.int64)
        for i, piece in enumerate(distinct):
            if (n := known.get(piece)) is None:
                n = known[piece] = self.count(piece)
            sizes[i] = n
        return np.diff(offsets), np.diff(np.concatenate([[0], np.cumsum(sizes[place])])[first])


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The counter of this Python worker, with what it remembers from earlier batches."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with ``n_bytes`` (UTF-8) and ``n_tokens`` of its whole text.

    ``tokenizer`` is the path of a byte-level BPE file (JSON), readable on every machine. Rows are
    counted on their own: null and empty texts have 0 tokens, repeated rows and null ids come back
    as they are, other columns of ``docs`` are left out, and an empty table gives no rows.
    """
    kind = docs.schema[id].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n_bytes, n_tokens = token_counter(tokenizer)(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n_bytes), pa.array(n_tokens)], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    return rows.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id)
