"""Near copies: documents that share most of their word shingles, linked into groups.

Each document gets a signature of 16-bit MinHash symbols. Two signatures that differ in few enough
symbols have, in one of their chunks, at most one differing symbol (pigeonhole). Each chunk is
therefore entered once for every symbol left out of it: documents under the signature distance
always meet, by equality alone. Every link is confirmed on the full sets of shingles.

Equal sets are one node. Where many documents meet, they are compared with the one that meets most
others, since copies tend to surround their origin; whatever these comparisons leave unconnected is
then compared exhaustively, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.bitmaps import bit_map, id_hash, in_map
from costlens.llm.components import components
from costlens.llm.texts import groups, hash_spans, mix, shingle_hashes, slices, utf8, word_spans
from costlens.plans.staging import Stager

CHUNK_SYMBOLS = 5
# Chance that two documents just similar enough get signatures too far apart to be promised a meeting.
MISSED = 1e-5
# Documents of one list that are compared with as many others at a time.
BLOCK_ROWS = 256
# A large group of equal documents meets its one summary row in this many parts.
SALTS = 16


def signature_chunks(similarity: float) -> int:
    """Fewest chunks for which all but ``MISSED`` of such pairs differ in fewer than two symbols a chunk."""
    chunks = 2
    while True:
        symbols = chunks * CHUNK_SYMBOLS
        near = sum(comb(symbols, d) * (1 - similarity) ** d * similarity ** (symbols - d) for d in range(2 * chunks))
        if 1 - near <= MISSED:
            return chunks
        chunks += 1


def shingle_sets(batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    data, offsets = utf8(batch.column("text"))
    starts, ends, first = word_spans(data, offsets)
    words = hash_spans(data, starts, ends)
    return [np.unique(shingle_hashes(words[a:b], size)) for a, b in zip(first, first[1:])]


class Signer:
    """MinHash symbols of sets of hashes."""

    def __init__(self, symbols: int):
        seeds = mix(np.arange(1, 2 * symbols + 1, dtype=np.uint64))
        self._flip = (seeds[:symbols] >> np.uint64(32)).astype(np.uint32)[:, None]
        self._times = (seeds[symbols:] >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self._flip), 0xFFFFFFFF, dtype=np.uint32)
        for i in range(0, len(short), 4096):
            np.minimum(least, ((short[i : i + 4096] ^ self._flip) * self._times).min(axis=1), out=least)
        return (least * np.uint32(0x9E3779B1) >> np.uint32(16)).astype("<u2")


def profiles(docs: DataFrame, size: int, chunks: int) -> DataFrame:
    """``id``, number of shingles, a 128-bit digest of the set and the signature of each document."""
    kind = docs.schema["id"].dataType.simpleString()

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sign = Signer(chunks * CHUNK_SYMBOLS)
        for batch in slices(batches):
            sets = shingle_sets(batch, size)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([sign(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                ],
                ["id", "n_shingles", "set_digest", "signature"],
            )

    return docs.mapInArrow(profiled, f"id {kind}, n_shingles long, set_digest binary, signature binary")


def meeting_keys(nodes: DataFrame, chunks: int) -> DataFrame:
    """``key`` and ``id``: every chunk of every signature, once with each of its symbols left out."""
    kind = nodes.schema["id"].dataType.simpleString()
    weights = mix(np.arange(1, CHUNK_SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                symbols = np.frombuffer(b"".join(part.column("signature").to_pylist()), "<u2")
                terms = mix(symbols.astype(np.uint64).reshape(-1, chunks, CHUNK_SYMBOLS) + np.uint64(1)) * weights
                tags = mix(np.arange(chunks * CHUNK_SYMBOLS, dtype=np.uint64)).reshape(chunks, CHUNK_SYMBOLS)
                keys = mix(terms.sum(axis=2, dtype=np.uint64)[:, :, None] - terms + tags).reshape(-1)
                ids = part.column("id").take(pa.array(np.repeat(np.arange(part.num_rows), chunks * CHUNK_SYMBOLS)))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), ids], ["key", "id"])

    # A small table of signatures becomes a large one of keys: spread it first, so that no task holds many keys at once.
    spread = nodes.select("id", "signature").repartition(int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(keyed, f"key long, id {kind}")


def full_sets(pairs: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """``id`` and ``shingles`` (64-bit hashes, ascending) of the documents that ``pairs`` name, and of few others."""
    kind = docs.schema["id"].dataType.simpleString()
    concerned = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(id_hash("id").alias("hash"))
    announced = docs.sparkSession.sparkContext.broadcast(bit_map(concerned))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = in_map(announced.value, batch.column("hash").to_numpy().view(np.uint64))
            for part in slices(iter([batch.take(pa.array(hit))])):
                found = [s.tobytes() for s in shingle_sets(part, size)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.binary())], ["id", "shingles"])

    return docs.where("id is not null").withColumn("hash", id_hash("id")).mapInArrow(sets, f"id {kind}, shingles binary")


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose full sets of shingles are similar enough."""
    kind = sets.schema["id"].dataType.simpleString()
    percent = round(similarity * 100, 6)

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                if len(x) > len(y):
                    x, y = y, x
                shared = 0
                if len(x) and 100 * len(x) >= percent * len(y):
                    shared = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x)
                keep.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = (
        pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
    )
    return both.select("a", "b", "set_a", "set_b").mapInArrow(similar, f"a {kind}, b {kind}")


def pairs_with_centres(meetings: DataFrame) -> DataFrame:
    """Every document with the one of each meeting that meets most others."""
    popular = meetings.groupBy("id").agg(F.sum("size").alias("popularity"))
    centres = (
        meetings.join(popular, "id").groupBy("key")
        .agg(F.max_by("id", F.struct("popularity", F.hash("id"), "id")).alias("centre"))
    )
    return meetings.join(centres, "key").where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()


def shared_shingles(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every set of ``x`` with every set of ``y``."""
    sizes = [len(s) for s in (*x, *y)]
    _, column, counts = np.unique(np.concatenate([*x, *y]), return_inverse=True, return_counts=True)
    common = np.cumsum(counts > 1) - 1
    row = np.repeat(np.arange(len(sizes)), sizes)[counts[column] > 1]
    column = common[column[counts[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(x), len(y)), dtype=np.float32)
    for first in range(0, int(common[-1]) + 1, 4096):
        part = slice(*np.searchsorted(column, (first, first + 4096)))
        held = np.zeros((len(sizes), 4096), dtype=np.float32)
        held[row[part], column[part] - first] = 1
        total += held[: len(x)] @ held[len(x) :].T
    return total


def joining_links(rows: pa.Table, percent: float) -> pa.RecordBatch:
    """Links between the two blocks in ``rows`` that connect groups not connected before."""
    block, i, j = (rows.column(c).to_numpy() for c in ("block", "i", "j"))
    left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows.column("shingles").combine_chunks()]
    sizes = np.array([len(s) for s in sets])
    shared = shared_shingles([sets[k] for k in left], [sets[k] for k in right])
    joined = {c: c for c in rows.column("component").to_pylist()}
    component = rows.column("component").to_pylist()

    def root(c: object) -> object:
        while joined[c] != c:
            c = joined[c]
        return c

    found = []
    for u, v in np.argwhere(100 * shared >= percent * (sizes[left][:, None] + sizes[right] - shared)).tolist():
        u, v = left[u], right[v]
        if component[u] != component[v] and (x := root(component[u])) != (y := root(component[v])):
            joined[x] = y
            found.append((u, v))
    u, v = np.array(found, dtype=np.int64).reshape(-1, 2).T
    ids = rows.column("id").combine_chunks()
    return pa.RecordBatch.from_arrays([ids.take(pa.array(u)), ids.take(pa.array(v))], ["a", "b"])


def links_across(compared: DataFrame, connected: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between documents that met the same centre and are not connected yet.

    Documents that meet have a centre in common, so its list holds them both. Lists are cut into blocks,
    and each two blocks are compared on full sets in one task; only links that connect become rows.
    """
    kind = sets.schema["id"].dataType.simpleString()
    percent = round(similarity * 100, 6)
    placed = (
        compared.select(F.col("a").alias("centre"), F.col("b").alias("id")).join(connected, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    apart = (
        placed.groupBy("centre").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("size"))
        .where("least <> most").select("centre", F.ceil(F.col("size") / BLOCK_ROWS).cast("int").alias("blocks"))
    )
    split = (
        placed.join(apart, "centre").withColumn("block", F.pmod(F.hash("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("centre", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "component")
        .join(sets, "id").repartition("centre", "i", "j").sortWithinPartitions("centre", "i", "j")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, ("centre", "i", "j")):
            yield joining_links(rows, percent)

    return split.select("centre", "i", "j", "block", "id", "component", "shingles").mapInArrow(compare, f"a {kind}, b {kind}")


def link_near_copies(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents connected by links between texts whose shingle sets overlap by ``similarity`` (Jaccard).

    A shingle is ``shingle_words`` consecutive words, A-Z taken as a-z; a shorter text is one shingle.
    One row per row of ``docs``: its id, ``n_shingles`` (distinct), ``component_id`` (the smallest id that
    can be reached over links, its own included) and ``kept``, true where the two are equal.

    Null texts and texts without words have no shingles and are linked with nothing. Rows that repeat an
    id are each placed by their own text. A row with a null id takes the component of equal texts, or
    none, in which case it is kept. Other columns are left out; an empty table gives no rows.
    """
    stager = Stager(docs.sparkSession)
    docs = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    chunks = signature_chunks(similarity)
    known = stager.stage(profiles(docs, shingle_words, chunks), "profiles")
    equal = stager.stage(
        known.where("n_shingles > 0 and id is not null").groupBy("set_digest", "signature")
        .agg(F.min("id").alias("id"), F.max("id").alias("last")), "distinct_sets",
    )
    keys = meeting_keys(equal, chunks)
    meetings = stager.stage(keys.join(keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key"), "meetings")
    compared = stager.stage(pairs_with_centres(meetings), "centre_pairs")
    sets = stager.stage(full_sets(compared, docs, shingle_words), "full_sets")
    links = stager.stage(confirmed(compared, sets, similarity), "links")
    connected = components(links, stager, "first_groups")
    connected = components(links.union(links_across(compared, connected, sets, similarity)), stager, "groups")
    summary = (
        equal.join(connected, "id", "left").withColumn("component", F.coalesce("component", "id"))
        .where("component <> last").select("set_digest", "component")
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    found = known.withColumn("salt", F.pmod(F.hash("id"), F.lit(SALTS))).join(summary, ["set_digest", "salt"], "left")
    component = F.coalesce("component", "id")
    return found.select(
        F.col("id").alias(id), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
