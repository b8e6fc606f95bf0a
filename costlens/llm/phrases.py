"""Phrases whose words belong together, found by counting all short word sequences with FM-indexes.

The documents of a task form shards of some megabytes. The words of a shard become numbers, and its suffixes
are sorted by their first few words. Each suffix's preceding word is the index's transformed text; sorting that
column once gives the step from a suffix to the one that starts a word earlier. All sequences of one length are
intervals of suffixes, and one such step extends all of them by a word at once, giving the next length.

Counts are summed across shards. Most sequences are rare, and one cannot be frequent if a shorter one in it is
not. So each length has a pass that only sums hashes, extending intervals of sequences found frequent before. The
last pass spells out the frequent ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.bitmaps import bit_map, in_map
from costlens.llm.texts import LOWER, groups, hash_spans, mix, slices, utf8, word_spans
from costlens.plans.staging import Stager

BREAK = np.zeros(256, dtype=bool)
BREAK[[*b".,;:!?", 10, 11, 12, 13]] = True
BETWEEN = BREAK.copy()
BETWEEN[[9, 32]] = True

# Text of one index. Larger shards sum up more before the shuffle and take more memory, some 30 times this.
SHARD_BYTES = 8 << 20

# Text whose phrases of one length are summed in one group, in one task's memory.
GROUP_BYTES = 32 << 20

# A language's phrases are ranked in this many parts before the best of each part are ranked together.
SALTS = 64


class PhraseIndex:
    """FM-index over the words of many texts, its suffixes sorted by their first ``depth`` words.

    ``words`` holds a number above 0 for each word and 0 wherever a piece of text ends.
    """

    def __init__(self, words: np.ndarray, depth: int):
        # Going one word back from suffixes sorted by k words, and sorting by that word, sorts them by k + 1.
        suffixes = np.arange(len(words))
        for _ in range(depth):
            before = suffixes - 1
            suffixes = before[np.argsort(words[before], kind="stable")] % max(1, len(words))
        self.words, self.suffixes = words, suffixes
        self.before = words[suffixes - 1]
        # Row by row of the suffixes sorted by first word: the row of the suffix that starts a word later.
        self.later = np.argsort(self.before, kind="stable")

    def single_words(self) -> np.ndarray:
        """For each suffix the interval of its first word; 0 for ends of pieces."""
        return self._intervals(np.zeros(len(self.words), dtype=np.int64), np.ones(len(self.words), dtype=bool))

    def extended(self, intervals: np.ndarray) -> np.ndarray:
        """All ``intervals`` extended by the word before them: for each suffix its new interval, 0 for none."""
        return self._intervals(intervals[self.later], intervals[self.later] > 0)

    def _intervals(self, rest: np.ndarray, open: np.ndarray) -> np.ndarray:
        first = self.words[self.suffixes]
        open = open & (first > 0)
        new = np.ones(len(first), dtype=bool)
        new[1:] = (first[1:] != first[:-1]) | (rest[1:] != rest[:-1])
        return np.where(open, np.cumsum(new), 0)


def counted(intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each interval, and how many suffixes the interval holds."""
    rows = np.flatnonzero(intervals)
    new = np.flatnonzero(np.diff(intervals[rows], prepend=0))
    return rows[new], np.diff(new, append=len(rows))


def numbered_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of ``text`` in all rows as numbers from 1, with 0 after each piece.

    Also the hash of each number's word and language, the text's bytes, where in them each number's word
    starts and ends, and its row. The same word in two languages has two numbers.
    """
    data, offsets = utf8(batch.column("text"))
    starts, ends, first = word_spans(data, offsets, BETWEEN)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    hashes = mix(hash_spans(data, starts, ends) ^ batch.column("code").to_numpy().view(np.uint64)[row])
    number, distinct = pd.factorize(hashes)
    example = np.full(len(distinct), len(starts), dtype=np.int64)
    np.minimum.at(example, number, np.arange(len(starts)))
    breaks = np.concatenate([[0], np.cumsum(BREAK[data])])
    ended = np.ones(len(starts), dtype=bool)
    ended[:-1] = (row[1:] != row[:-1]) | (breaks[starts[1:]] != breaks[ends[:-1]])
    words = np.zeros(len(starts) + int(ended.sum()), dtype=np.int64)
    words[np.arange(len(starts)) + np.cumsum(ended) - ended] = number + 1
    return words, distinct, data, starts[example], ends[example], row[example]


def phrase_hashes(hashes: np.ndarray, words: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` words from each ``place`` on."""
    found = hashes[words[place] - 1]
    for k in range(1, size):
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + hashes[words[place + k] - 1])
    return found


def likely_phrases(
    words: np.ndarray, hashes: np.ndarray, longest: int, known: np.ndarray | None, known_words: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: where an example of each phrase begins, and how often the phrase occurs.

    ``known`` maps the hashes of frequent phrases of 2 to ``known_words`` words. A phrase of these lengths must be
    among them, and only such phrases are extended.
    """
    index = PhraseIndex(words, longest)
    intervals = index.single_words()
    for size in range(1, longest + 1):
        if size > 1:
            intervals = index.extended(intervals)
        at, counts = counted(intervals)
        # A phrase too long to be known at least begins with a known one. What follows its first word has passed before.
        part = min(size, known_words)
        if part > 1:
            kept = in_map(known, phrase_hashes(hashes, words, index.suffixes[at], part))
            at, counts = at[kept], counts[kept]
        frequent = np.zeros(len(words) + 1, dtype=bool)
        frequent[intervals[at]] = True
        intervals = np.where(frequent[intervals], intervals, 0)
        yield size, index.suffixes[at], counts


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows put together until they hold ``SHARD_BYTES`` of text."""
    held, size = [], 0
    for piece in slices(batches):
        held.append(piece)
        size += piece.nbytes
        if size >= SHARD_BYTES:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def frequent_phrases(rows: DataFrame, size: int, min_count: int, parts: int, known: np.ndarray | None) -> DataFrame:
    """``hash``, to its first five bytes, of every phrase of ``size`` words that occurs ``min_count`` times in a language.

    ``known`` maps the hashes of shorter ones. The phrases are summed in ``parts`` groups.
    """
    announced = rows.sparkSession.sparkContext.broadcast(known)
    count_type = np.min_scalar_type(min_count)

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            words, hashes, *_ = numbered_words(shard)
            *_, (_, place, counts) = likely_phrases(words, hashes, size, announced.value, size - 1)
            found = phrase_hashes(hashes, words, place, size)
            part = (found % np.uint64(parts)).astype(np.int64)
            order = np.lexsort((found, part))
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            counts = np.minimum(counts[order], min_count).astype(count_type)
            # The first five bytes of a hash tell the phrases of a part well enough apart. Sorted, and each byte
            # with its like, they take little room.
            found = found[order].view(np.uint8).reshape(-1, 8)[:, 3:]
            filled = np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(filled),
                    pa.array([found[edges[p] : edges[p + 1]].T.tobytes() for p in filled], pa.binary()),
                    pa.array([counts[edges[p] : edges[p + 1]].tobytes() for p in filled], pa.binary()),
                ],
                ["part", "hashes", "counts"],
            )

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ("part",)):
            pieces = [np.frombuffer(b, dtype=np.uint8).reshape(5, -1) for b in group.column("hashes").to_pylist()]
            counts = np.frombuffer(b"".join(group.column("counts").to_pylist()), dtype=count_type)
            found = np.zeros((len(counts), 8), dtype=np.uint8)
            found[:, 3:] = np.concatenate(pieces, axis=1).T
            hashes, at = np.unique(found.view(np.uint64)[:, 0], return_inverse=True)
            frequent = np.bincount(at, weights=counts) >= min_count
            yield pa.RecordBatch.from_arrays([pa.array(hashes[frequent].view(np.int64))], ["hash"])

    dealt = rows.mapInArrow(sent, "part long, hashes binary, counts binary").repartition("part")
    return dealt.sortWithinPartitions("part").mapInArrow(summed, "hash long")


def phrase_counts(rows: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """``language``, ``phrase``, ``words`` and ``n``: how often each phrase occurs, as found in each shard.

    All words are there, and all phrases of up to ``max_words`` words that may occur ``min_count`` times. A row
    with 0 words gives the number of all words.
    """
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / GROUP_BYTES))
    known = None
    for size in range(2, max_words + 1):
        found = bit_map(frequent_phrases(rows, size, min_count, parts, known))
        known = found if known is None else known | found
    announced = rows.sparkSession.sparkContext.broadcast(known)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            words, hashes, data, starts, ends, row = numbered_words(shard)
            if not len(hashes):
                continue
            language = shard.column("language").take(pa.array(row))
            lowered = LOWER[data]
            spelled = pa.array([lowered[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())
            totals = pa.table({"language": language, "n": np.bincount(words, minlength=len(hashes) + 1)[1:]}).group_by("language").aggregate([("n", "sum")])
            yield rows_of(totals.column("language").combine_chunks(), pa.array([b""] * len(totals), pa.binary()), 0, totals.column("n_sum").to_numpy())
            for size, place, counts in likely_phrases(words, hashes, max_words, announced.value, max_words):
                numbers = [pa.array(words[place + k] - 1) for k in range(size)]
                text = pc.binary_join_element_wise(*(spelled.take(k) for k in numbers), b" ")
                yield rows_of(language.take(numbers[0]), text, size, counts)

    def rows_of(language: pa.Array, phrase: pa.Array, size: int, counts: np.ndarray) -> pa.RecordBatch:
        size = pa.array(np.full(len(counts), size, dtype=np.int32))
        return pa.RecordBatch.from_arrays([language, phrase.cast(pa.string()), size, pa.array(counts.astype(np.int64))], ["language", "phrase", "words", "n"])

    return rows.mapInArrow(phrases, "language string, phrase string, words int, n long")


def scored(counts: DataFrame) -> DataFrame:
    """``a``, ``l``, ``r`` and ``score`` of each phrase of several words at the cut where it holds together least.

    ``counts`` has all frequent phrases and words. A cut scores a million times the share ``a * a / (l * r)``,
    rounded down, ``l`` and ``r`` being the counts of what lies before and after it.
    """
    whole = counts.where("words > 1").select("language", "phrase", "words", F.col("n").alias("a"))
    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "language", "phrase", "a", "k",
        F.expr("substring_index(phrase, ' ', k)").alias("before"), F.expr("substring_index(phrase, ' ', k - words)").alias("after"),
    )
    parts = counts.where("words > 0")
    cuts = cuts.join(parts.select("language", F.col("phrase").alias("before"), F.col("n").alias("l")), ["language", "before"])
    cuts = cuts.join(parts.select("language", F.col("phrase").alias("after"), F.col("n").alias("r")), ["language", "after"])
    # Products may need more than 64 bits.
    share = "1000000BD * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)) div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))"
    least = F.min(F.struct(F.expr(share).alias("score"), "k", "l", "r"))
    return cuts.groupBy("language", "phrase", "a").agg(least.alias("least")).select("language", "phrase", "a", "least.l", "least.r", "least.score")


def absorbed(counts: DataFrame, percent: int) -> DataFrame:
    """Phrases that lie inside a longer one which accounts for ``percent`` of their occurrences."""
    word = F.split("phrase", " ")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: F.array_join(F.slice(word, start, size), " ")),
        )
    )
    longer = counts.where("words > 2").select("language", F.explode(inner).alias("phrase"), "n")
    longer = longer.groupBy("language", "phrase").agg(F.max("n").alias("longer"))
    return counts.where("words > 1").join(longer, ["language", "phrase"]).where(F.col("longer") * 100 >= F.col("n") * percent)


def mine_phrases(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, absorbed_percent: int = 50, top: int = 2000,
    text: str = "text", language: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together more often than apart.

    A phrase is 2 to ``max_words`` neighbouring words that no line end and none of ``.,;:!?`` separates, with A-Z
    as a-z, found at least ``min_count`` times. It scores by its weakest cut into two parts: a million times
    ``a * a / (l * r)``, rounded down, from the counts ``a`` of the phrase and ``l`` and ``r`` of the parts. A
    phrase is left out where a longer one around it has ``absorbed_percent`` of its occurrences.

    Columns: the language, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``. Equal scores rank by ``a``, then by the phrase's bytes.

    Null and empty texts have no words; a null language is ``und``. Repeated rows count each time. Texts may be of any
    length; one task holds all of the text in hand. Other columns are left out; an empty table gives no rows.
    """
    lang = F.coalesce(docs[language], F.lit("und"))
    rows = docs.select(docs[text].alias("text"), lang.alias("language"), F.xxhash64(lang).alias("code"))
    found = phrase_counts(rows, max_words, min_count).groupBy("language", "phrase", "words").agg(F.sum("n").alias("n"))
    counts = Stager(docs.sparkSession).stage(found.where((F.col("words") == 0) | (F.col("n") >= min_count)), "phrase_counts")
    kept = scored(counts).join(absorbed(counts, absorbed_percent), ["language", "phrase"], "left_anti")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = kept.withColumn("salt", F.pmod(F.hash("phrase"), F.lit(SALTS)))
    salted = salted.withColumn("rank", F.row_number().over(Window.partitionBy("language", "salt").orderBy(*best))).where(F.col("rank") <= top)
    ranked = salted.withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy(*best))).where(F.col("rank") <= top)
    # One row a language.
    totals = F.broadcast(counts.where("words = 0").select("language", F.col("n").alias("all_words")))
    return ranked.join(totals, "language").select(
        F.col("language").alias(language), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("all_words").alias("n"), "score"
    )
