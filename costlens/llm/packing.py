"""Packing documents into training sequences of a fixed number of tokens.

Each document is tokenized once and sent to a random group of documents. Groups are packed on their
own: whole sequences are cut off long documents, and what remains is placed first-fit decreasing,
the first sequence with enough room being found in a tournament tree of the sequences' free room.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.texts import groups, slices, utf8
from costlens.llm.tokenizing import token_ids

# Text of the documents packed together. A group is packed in one task's memory, and of some
# thousand documents nearly every sequence gets full.
GROUP_BYTES = 16 << 20

PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class RoomTree:
    """Tournament tree over the free room of sequences, each empty at first."""

    def __init__(self, sequences: int, room: int):
        self.leaves = 1 << max(0, (sequences - 1).bit_length())
        self.most = [room] * (2 * self.leaves)
        self.room = room

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first sequence that has room for it: its number and the offset there."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        offset = self.room - most[node]
        most[node] -= size
        leaf = node - self.leaves
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return leaf, offset


def pack(sizes: np.ndarray, room: int) -> tuple[np.ndarray, ...]:
    """Pack documents of ``sizes`` tokens: document, start, length, sequence and offset of every piece."""
    whole, rest = sizes // room, sizes % room
    doc = np.repeat(np.arange(len(sizes)), whole)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)) * room
    left = np.flatnonzero(rest)
    left = left[np.argsort(-rest[left], kind="stable")]
    tree = RoomTree(len(left), room)
    spots = np.array([tree.place(int(s)) for s in rest[left]], dtype=np.int64).reshape(-1, 2)
    return (
        np.concatenate([doc, left]),
        np.concatenate([start, whole[left] * room]),
        np.concatenate([np.full(len(doc), room, dtype=np.int64), rest[left]]),
        np.concatenate([np.arange(len(doc)), len(doc) + spots[:, 0]]),
        np.concatenate([np.zeros(len(doc), dtype=np.int64), spots[:, 1]]),
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, room: int = 2048, end_id: int = 1, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pack ``docs`` into sequences of at most ``room`` tokens; one row per piece of a document.

    A document's tokens are its ids by the ``tokenizer`` file followed by ``end_id``. Columns: the
    document's id, ``start`` and ``length`` of the piece in the document's tokens, ``doc_tokens``,
    ``sequence_id`` and ``offset`` of its place, and its ``ids`` as little-endian 32-bit integers.
    Every token lies in exactly one piece, and pieces fill a sequence without gaps from 0.

    Null and empty texts are packed as ``end_id`` alone. Repeated rows, and rows with a null id, are
    packed each on their own. Other columns are left out; an empty table gives no rows.
    """
    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    # A row also counts for its end token, so that very many empty texts still make many groups.
    total = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 0
    number_of_groups = max(1, math.ceil(total / GROUP_BYTES))

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, at = token_ids(tokenizer)(*utf8(batch.column("text")))
            # Two bytes an id where all fit, and four where not: the first byte says which.
            wide = len(ids) and int(ids.max()) > 0xFFFF
            ids = ids.astype("<u4" if wide else "<u2")
            packed = [bytes([wide]) + ids[a:b].tobytes() for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("group"), pa.array(packed, pa.binary())], ["id", "group", "packed"])

    def sequences(group: pa.Table) -> pa.RecordBatch:
        tokens = [np.frombuffer(p, "<u4" if p[0] else "<u2", offset=1) for p in group.column("packed").to_pylist()]
        sizes = np.array([len(t) + 1 for t in tokens], dtype=np.int64)
        doc, start, length, sequence, offset = pack(sizes, room)
        ends = np.array([end_id], dtype="<u4")
        ids = [np.concatenate([tokens[d][a : a + n].astype("<u4"), ends[: int(a + n == sizes[d])]]).tobytes() for d, a, n in zip(doc, start, length)]
        number = group.column("group")[0].as_py() << 32
        columns = (start, length, sizes[doc], number + sequence, offset)
        return pa.RecordBatch.from_arrays(
            [group.column("id").combine_chunks().take(pa.array(doc)), *map(pa.array, columns), pa.array(ids, pa.binary())],
            ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(sequences, groups(batches, ("group",)))

    dealt = rows.withColumn("group", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(number_of_groups)))
    tokens = dealt.mapInArrow(tokenized, f"id {kind}, group long, packed binary")
    # Sorted by what the rows hold, so that a repeated task packs them alike.
    tokens = tokens.repartition("group").sortWithinPartitions("group", "id", F.xxhash64("packed"))
    return tokens.mapInArrow(packed, f"id {kind}, {PIECES}").withColumnRenamed("id", id)
