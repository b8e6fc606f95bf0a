"""Removing lines that many documents share, such as notices and menus.

Line hashes are dealt out by value to pairs of Bloom filters, one for hashes seen once and one for
those seen twice. Only hashes seen again after that are suspected repeats. Their lines alone are
shuffled as text, to count exactly in how many documents each occurs and to choose where it stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.bitmaps import bit_map, in_map
from costlens.llm.texts import hash_spans, slices, utf8, word_spans
from costlens.plans.staging import Stager

# Both filters of one partition of hashes share these cells. Five million hashes fill a fifth of them.
FILTER_CELLS = 1 << 26
HASHES_PER_KEY = 3

STRIPPED = b" \t\n\v\f\r"

# A line that very many documents share meets its one decision in this many parts.
SALTS = 16


def line_keys(data: np.ndarray, offsets: np.ndarray, min_length: int) -> tuple[np.ndarray, ...]:
    """Text number, start, end and hash of lines with at least ``min_length`` characters once stripped.

    A line's first and last word bound it, since words are what stripping leaves.
    """
    starts, ends, first = word_spans(data, offsets)
    breaks = np.searchsorted(starts, np.flatnonzero(data == 10))
    edges = np.unique(np.concatenate([breaks, first]))
    a, b = edges[:-1], edges[1:]
    starts, ends = starts[a], ends[b - 1]
    inner = np.concatenate([[0], np.cumsum((data & 0xC0) == 0x80)])  # bytes that continue a character
    long = ends - starts - (inner[ends] - inner[starts]) >= min_length
    starts, ends = starts[long], ends[long]
    return np.searchsorted(offsets, starts, side="right") - 1, starts, ends, hash_spans(data, starts, ends)


def once_per_text(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the first line of each hash in each text."""
    order = np.lexsort((hashes, text))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (text[order][1:] != text[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])
    return order[new]


class SeenFilters:
    """Bloom filters of the hashes seen once and of those seen twice or more, kept in one array of cells."""

    def __init__(self, cells: int = FILTER_CELLS):
        self._cells = np.zeros(cells, dtype=np.uint8)
        self._mask = np.uint64(cells - 1)

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Take in distinct ``hashes`` seen ``counts`` times; how often each has been seen by now, up to 3."""
        step = (hashes >> np.uint64(40)) | np.uint64(1)
        places = [((hashes + np.uint64(k) * step) & self._mask).astype(np.int64) for k in range(HASHES_PER_KEY)]
        both = np.bitwise_and.reduce([self._cells[p] for p in places])
        seen = np.minimum((both & 1) + (both >> 1) + counts, 3)
        for p in places:
            self._cells[p] |= 1
            self._cells[p[seen >= 2]] |= 2
        return seen


def suspected_hashes(docs: DataFrame, min_length: int, min_documents: int) -> DataFrame:
    """Distinct hashes of lines that may occur in ``min_documents`` texts: none that do is missing."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, _, _, hashes = line_keys(*utf8(batch.column("text")), min_length)
            hashes, counts = np.unique(hashes[once_per_text(text, hashes)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts.astype(np.int32))], ["hash", "seen"])

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            filters = filters or SeenFilters()
            values = batch.column("hash").to_numpy().view(np.uint64)
            hashes, at = np.unique(values, return_inverse=True)
            seen = filters.add(hashes, np.bincount(at, weights=batch.column("seen").to_numpy()).astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(hashes[seen >= min(3, min_documents)].view(np.int64))], ["hash"])

    return docs.mapInArrow(hashed, "hash long, seen int").repartition("hash").mapInArrow(filtered, "hash long").distinct()


def repeated_lines(docs: DataFrame, min_length: int, min_documents: int, stager: Stager) -> DataFrame:
    """``id`` and ``keys``: for each document the stripped, lower-cased lines that it loses."""
    kind = docs.schema["id"].dataType.simpleString()
    announced = docs.sparkSession.sparkContext.broadcast(bit_map(suspected_hashes(docs, min_length, min_documents)))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            text, starts, ends, hashes = line_keys(data, offsets, min_length)
            hit = in_map(announced.value, hashes)
            hit = hit[once_per_text(text[hit], hashes[hit])]
            keys = [bytes(data[a:b]).lower() for a, b in zip(starts[hit], ends[hit])]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(text[hit])), pa.array(keys, pa.binary())], ["id", "key"])

    lines = stager.stage(docs.where("id is not null").mapInArrow(suspects, f"id {kind}, key binary"), "suspected_lines")
    decided = (
        lines.groupBy("key").agg(F.count("*").alias("documents"), F.max("id").alias("keep_id"))
        .where(F.col("documents") >= min_documents).select("key", "keep_id")
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    lost = lines.withColumn("salt", F.pmod(F.hash("id"), F.lit(SALTS))).join(decided, ["key", "salt"]).where("id <> keep_id")
    return lost.groupBy("id").agg(F.collect_set("key").alias("keys"))


def cleaned(docs: DataFrame, min_length: int, min_documents: int, id: str, text: str) -> DataFrame:
    """``row`` with all columns of ``docs``, its text cleaned, beside ``n_lines`` and ``n_dropped``."""
    stager = Stager(docs.sparkSession)
    lost = repeated_lines(docs.select(docs[id].alias("id"), docs[text].alias("text")), min_length, min_documents, stager)
    rows = docs.select(docs[id].alias("id"), F.struct(*(docs[c] for c in docs.columns if c != text)).alias("others"), docs[text].alias("text"))
    rows = rows.join(stager.stage(lost, "lines_to_drop"), "id", "left").select("others", "text", "keys")
    others = rows.schema["others"].dataType.simpleString()

    def dropped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_lines, n_dropped, texts = [], [], []
            for value, keys in zip(batch.column("text").to_pylist(), batch.column("keys").to_pylist()):
                value, keys = value or "", set(keys or ())
                n_lines.append(value.count("\n") + 1)
                n_dropped.append(0)
                if keys:
                    lines = value.encode().split(b"\n")
                    kept = [x for x in lines if x.strip(STRIPPED).lower() not in keys]
                    n_dropped[-1] = len(lines) - len(kept)
                    value = b"\n".join(kept).decode()
                texts.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("others"), pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                ["others", "text", "n_lines", "n_dropped"],
            )

    return rows.mapInArrow(dropped, f"others {others}, text string, n_lines long, n_dropped long")


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents, except from the one with the largest id.

    Lines are compared without white space at their ends and with A-Z as a-z; those shorter than
    ``min_length`` characters always stay. One row per row of ``docs``: its id, ``n_lines`` before
    dropping, ``n_dropped`` and the remaining ``text``.

    Null and empty texts are one empty line and come back empty. Rows with a null id keep all lines and
    are not counted. Rows that repeat an id count as documents of their own but lose or keep a line
    together. Other columns are left out; an empty table gives no rows.
    """
    rows = cleaned(docs.select(id, text), min_length, min_documents, id, text)
    return rows.select(F.col("others")[id].alias(id), "n_lines", "n_dropped", F.col("text").alias(text))


def with_clean_texts(docs: DataFrame, min_length: int = 40, min_documents: int = 5, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the same columns, texts being without the lines that ``drop_repeated_lines`` removes."""
    rows = cleaned(docs, min_length, min_documents, id, text)
    return rows.select(*(F.col("text").alias(text) if c == text else F.col("others")[c].alias(c) for c in docs.columns))
