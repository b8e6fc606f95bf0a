"""A quality score from gradient-boosted trees over statistics of each document.

Trees are grown on histograms: every statistic is cut into bins once, and a split is chosen from sums of
gradients per bin. All trees are complete and stored in flat arrays, so that a batch of documents walks
down all of them in a few numpy steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from costlens.llm.sampling import labelled_sample
from costlens.llm.texts import SPACE, hash_spans, slices, utf8, word_spans

# Labelled documents that the trees are fitted on, chosen by a hash of their id.
SAMPLE_ROWS = 20_000

STATISTICS = (
    "log_bytes", "log_words", "word_length", "line_length", "upper", "digits", "marks", "bars", "other_scripts",
    "repeated_neighbours", "distinct_words", "marked_words", "upper_words",
)


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in characters]] = True
    return table


_UPPER, _DIGIT, _BAR = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table("0123456789"), _table("|<>{}[]=\\_~^")
_MARK = _table("!#$%&*+/:;?@\"'()-")


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; all 0 for null and empty texts."""
    data, offsets = utf8(texts)
    starts, ends, first = word_spans(data, offsets)
    words = hash_spans(data, starts, ends)
    text = np.repeat(np.arange(len(texts)), np.diff(first))

    def per_text(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return (sums[edges[1:]] - sums[edges[:-1]]).astype(np.float64)

    n_bytes, n_words = np.diff(offsets).astype(np.float64), np.diff(first).astype(np.float64)
    size, count = np.maximum(n_bytes, 1), np.maximum(n_words, 1)
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((words, text))
    new = np.ones(len(words), dtype=bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])

    def share(table: np.ndarray) -> np.ndarray:
        return per_text(table[data], offsets) / size

    return np.column_stack([
        np.log1p(n_bytes), np.log1p(n_words), per_text(~SPACE[data], offsets) / count, size / (per_text(data == 10, offsets) + 1) * (n_bytes > 0),
        share(_UPPER), share(_DIGIT), share(_MARK), share(_BAR), per_text(data > 127, offsets) / size,
        per_text(again, first) / count, per_text(new, first) / count,
        per_text(_MARK[data[ends - 1]], first) / count, per_text(_UPPER[data[ends - 1]] | _UPPER[data[np.maximum(ends - 3, starts)]], first) / count,
    ])


@dataclass
class BoostedTrees:
    """Complete trees of one depth in flat arrays; node ``n`` leads to ``2n + 1`` and ``2n + 2``."""

    depth: int
    statistic: np.ndarray  # trees x inner nodes
    limit: np.ndarray
    value: np.ndarray  # trees x leaves
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of statistics."""
        trees, each = np.arange(len(self.value)), np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), len(trees)), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (rows[each, self.statistic[trees, node]] > self.limit[trees, node])
        total = self.value[trees, node - (2**self.depth - 1)].sum(axis=1) + self.base
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64) -> BoostedTrees:
    """Boost ``trees`` trees on log loss. With no rows, or one label alone, the score is constant."""
    inner, n_stats = 2**depth - 1, rows.shape[1]
    mean = (labels.sum() + 1) / (len(labels) + 2)
    model = BoostedTrees(depth, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(mean / (1 - mean))))
    if len(np.unique(labels)) < 2:
        return model
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, k], rows[:, k]) for k in range(n_stats)])
    total = np.full(len(rows), model.base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            place = (node - first) * bins
            sums = np.stack([
                np.stack([np.bincount(place + binned[k], weights=w, minlength=width * bins).reshape(width, bins) for w in (slope, bend)])
                for k in range(n_stats)
            ]).cumsum(axis=3)  # statistic, slope or bend, node, bin
            g, h = sums[:, 0], sums[:, 1]
            all_g, all_h = g[..., -1:], h[..., -1:]
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            gain = np.where((h > 1) & (all_h - h > 1), gain, 0)[..., : bins - 1]
            best = gain.transpose(1, 0, 2).reshape(width, -1).argmax(axis=1)
            useful = gain.transpose(1, 0, 2).reshape(width, -1).max(axis=1) > 1e-6
            stat, cut = best // (bins - 1), best % (bins - 1)
            model.statistic[tree, first : first + width] = stat
            model.limit[tree, first : first + width] = np.where(useful, edges[cut, stat], np.inf)
            at = node - first
            node = 2 * node + 1 + (useful[at] & (binned[stat[at], np.arange(len(rows))] > cut[at]))
        leaf = node - inner
        value = rate * np.bincount(leaf, weights=slope, minlength=inner + 1) / (np.bincount(leaf, weights=bend, minlength=inner + 1) + 1)
        model.value[tree] = value
        total += value[leaf]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id: str = "doc_id", text: str = "text", label: str = "quality") -> BoostedTrees:
    """Fit on at most ``sample_rows`` documents that ``labels`` marks 0 or 1, chosen by a hash of the id.

    Rows with a null id or label are left out. Only statistics of the sample reach the driver.
    """
    chosen = labelled_sample(
        docs.select(docs[id].alias("id"), docs[text].alias("text")), labels.select(labels[id].alias("id"), labels[label].cast("double").alias("label")), sample_rows
    )

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = [pa.array(c) for c in statistics(batch.column("text")).T]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *columns], ["label", *STATISTICS])

    rows = chosen.mapInArrow(measured, ", ".join(f"{s} double" for s in ("label", *STATISTICS))).toArrow()
    table = np.column_stack([rows.column(s).to_numpy() for s in ("label", *STATISTICS)])
    table = table[np.lexsort(table.T)]  # rows arrive in any order; sums of floats should not depend on it
    return fit_trees(table[:, 1:], table[:, 0])


def score_quality(docs: DataFrame, model: BoostedTrees, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``score`` (0 to 1) of each row's whole text, null counting as empty; other columns are left out."""
    kind = docs.schema[id].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(statistics(batch.column("text"))))], ["id", "score"])

    rows = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    return rows.mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id)
