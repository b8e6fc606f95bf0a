"""Exact copies among texts of any length, found by comparing lists of chunk identifiers.

Texts are cut where their own bytes say so, so equal stretches give equal chunks. A chunk travels as
a short fingerprint with a SHA-256 digest; once the whole corpus shows that no fingerprint stands for
two digests, fingerprints are verified identifiers, and documents are equal when their ordered
lists of identifiers are. Long texts are read once and never move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.texts import LOWER, slices, utf8
from costlens.plans.staging import Stager

# A chunk ends after eight bytes whose product with an odd constant starts with ten zero bits: once
# in about 1,024 bytes. Shorter chunks than the minimum are not cut off.
CUT_BITS = 10
MIN_CHUNK = 256

# A large group of copies meets its one summary row in this many parts.
SALTS = 16


def chunk_ends(lowered: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    """For each text the places where its chunks end; an empty text has none."""
    places = np.zeros(0, dtype=np.int64)
    if len(lowered) >= 8:
        windows = np.ndarray((len(lowered) - 7,), dtype="<u8", buffer=lowered, strides=(1,))
        places = np.flatnonzero(windows * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - CUT_BITS) == 0) + 8
    first, last = np.searchsorted(places, offsets[:-1] + 8), np.searchsorted(places, offsets[1:])
    ends = []
    for a, b, i, j in zip(offsets.tolist(), offsets[1:].tolist(), first.tolist(), last.tolist()):
        cuts, begin = [], a
        for place in places[i:j].tolist():
            if place - begin >= MIN_CHUNK and b - place >= MIN_CHUNK:
                cuts.append(place)
                begin = place
        ends.append([*cuts, b] if b > a else [])
    return ends


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """``id``, ``text_digest`` and the fingerprints and digests of the chunks of each text, A-Z taken as a-z."""
    kind = docs.schema["id"].dataType.simpleString()

    def recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            lowered = LOWER[data]
            view = memoryview(lowered)
            whole, fingerprints, digests = [], [], []
            for a, b, ends in zip(offsets.tolist(), offsets[1:].tolist(), chunk_ends(lowered, offsets)):
                whole.append(hashlib.sha256(view[a:b]).digest())
                chunks = [view[i:j] for i, j in zip([a, *ends], ends)]
                fingerprints.append([xxhash.xxh3_64_intdigest(c) - (1 << 63) for c in chunks])
                digests.append([whole[-1]] if len(chunks) == 1 else [hashlib.sha256(c).digest() for c in chunks])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(whole, pa.binary()), pa.array(fingerprints, pa.list_(pa.int64())), pa.array(digests, pa.list_(pa.binary()))],
                ["id", "text_digest", "fingerprints", "digests"],
            )

    return docs.mapInArrow(recipes, f"id {kind}, text_digest binary, fingerprints array<long>, digests array<binary>")


def find_exact_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z; the one with the largest id stays.

    One row per row of ``docs``: its id, ``keep_id`` (the id that stays), ``group_size``, ``kept`` and
    ``text_digest`` (SHA-256 of the lower-cased text). Null texts count as empty, and all empty texts
    are copies of each other. Rows that repeat an id are counted as copies and share its ``kept``; a
    null id stays only where no copy has an id. Other columns are left out; an empty table gives no rows.
    """
    stager = Stager(docs.sparkSession)
    recipes = stager.stage(chunk_recipes(docs.select(docs[id].alias("id"), docs[text].alias("text"))), "chunk_recipes")
    chunks = recipes.select(F.explode(F.arrays_zip("fingerprints", "digests")).alias("chunk")).select("chunk.*")
    contested = (
        chunks.groupBy("fingerprints").agg(F.min("digests").alias("least"), F.max("digests").alias("most")).where("least <> most")
    )
    # Fingerprints identify chunks once no two different chunks share one; otherwise the digests do.
    recipes = recipes.withColumn("recipe", F.col("fingerprints" if contested.isEmpty() else "digests"))
    groups = recipes.groupBy("recipe").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    salted = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    found = recipes.withColumn("salt", F.pmod(F.hash("id"), F.lit(SALTS))).join(salted, ["recipe", "salt"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), "text_digest",
    )
