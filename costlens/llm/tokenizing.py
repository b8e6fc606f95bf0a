"""Token ids of whole texts at a fraction of the tokenizer's cost.

A byte-level tokenizer with the usual split pattern never joins a letter with white space or
punctuation that follows it, nor punctuation with white space. Texts can therefore be cut at these
places, each distinct piece tokenized once per worker, and the ids put together again: they equal
those of the whole text.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from costlens.llm.texts import SPACE

# Distinct pieces remembered by one Python worker; the memory is emptied when it is full.
REMEMBERED_PIECES = 1 << 19
# Pieces handed to the tokenizer at once; what it returns takes far more memory than the ids.
ENCODED_PIECES = 1 << 12

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*map(ord, string.ascii_letters)]] = True


def cut_table(specials: list[str]) -> np.ndarray:
    """Bytes in front of which a letter's run ends: ASCII punctuation, but none that a special string holds."""
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in string.punctuation if not any(c in s for s in specials)]] = True
    return table


def pieces(data: np.ndarray, offsets: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pieces of texts, the piece at each place, and the first place of each text.

    Texts are cut in front of white space and, after a letter, in front of the bytes ``marks`` holds.
    A cut in front of white space needs a character before it that is surely none itself: printable
    ASCII, or a letter whose UTF-8 form starts with byte C3. Elsewhere the text stays in one piece.
    """
    before = np.zeros(len(data), dtype=np.uint8)
    before[1:] = data[:-1]
    lead = np.zeros(len(data), dtype=np.uint8)
    lead[2:] = data[:-2]
    accented = (before > 127) & (lead == 0xC3) & (before != 0x97) & (before != 0xB7)  # not the signs × and ÷
    cut = SPACE[data] & (((before > 32) & (before < 127)) | accented)
    cut |= marks[data] & (_LETTER[before] | accented)
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    edges = np.append(starts, len(data)).astype(np.int64)
    places = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(data)).dictionary_encode()
    distinct = places.dictionary.to_numpy(zero_copy_only=False)
    return distinct, places.indices.to_numpy(), np.searchsorted(starts, offsets)


class TokenIds:
    """Ids of texts by the tokenizer file at ``path``, without special tokens added at the ends."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._marks = cut_table([t.content for t in self._tokenizer.get_added_tokens_decoder().values()])
        self._forget()

    def _forget(self) -> None:
        self._row: dict[str, int] = {}
        self._ids = np.zeros(1 << 20, dtype=np.uint32)
        self._ends = np.zeros((1 << 18) + 1, dtype=np.int64)

    def _learn(self, new: list[str]) -> None:
        for first in range(0, len(new), ENCODED_PIECES):
            self._encode(new[first : first + ENCODED_PIECES])

    def _encode(self, new: list[str]) -> None:
        encoded = [e.ids for e in self._tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        known, sizes = len(self._row), np.fromiter(map(len, encoded), dtype=np.int64, count=len(new))
        while known + len(new) >= len(self._ends):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        ends = self._ends[known] + np.cumsum(sizes)
        while ends[-1] > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._ends[known] : ends[-1]] = np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum()))
        self._ends[known + 1 : known + 1 + len(new)] = ends
        self._row.update(zip(new, range(known, known + len(new))))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the offsets of each text's ids."""
        if len(data) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        distinct, place, first = pieces(data, offsets, self._marks)
        new = [p for p in distinct if p not in self._row]
        if len(self._row) + len(new) > REMEMBERED_PIECES:
            self._forget()
            new = distinct
        self._learn(new)
        rows = np.fromiter(map(self._row.__getitem__, distinct), dtype=np.int64, count=len(distinct))[place]
        starts, sizes = self._ends[rows], self._ends[rows + 1] - self._ends[rows]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[first]


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The tokenizer of this Python worker, with what it remembers from earlier batches."""
    return TokenIds(path)
