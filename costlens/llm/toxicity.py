"""Severity of toxic language by cumulative-link ordinal regression on sparse text features.

Features are the words of a text and their beginnings, which catch inflected forms. One weight per feature
serves all grades: the chance that a text reaches a grade is a logistic function of the summed weights less
that grade's threshold, and thresholds rise with the grade. The expected severity is the sum of these chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from costlens.llm.sampling import labelled_sample
from costlens.llm.texts import hash_spans, slices, utf8, word_spans

# Labelled documents that the weights are fitted on, chosen by a hash of their id.
SAMPLE_ROWS = 8_000

# Features are told apart by this many bits of their hash.
FEATURE_BITS = 22
# Beginnings of words that count as features, in bytes; longer ones tell inflected words apart.
BEGINNINGS = (4, 6)
# Only features of at least this many sampled documents, and so many of them at most, get a weight.
FEATURE_DOCUMENTS = 5
FEATURES = 4_096
# Grades that toxic documents are divided into where labels only say yes or no.
GRADES = 3

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of each distinct feature of each text, of the ``wanted`` ones if given.

    Marks at the end of a word do not belong to it.
    """
    data, offsets = utf8(texts)
    starts, ends, first = word_spans(data, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    ends = ends.copy()
    for _ in range(4):
        ends[(ends > starts + 1) & ~_LETTERS[data[ends - 1]]] -= 1
    pairs = []
    for length in (0, *BEGINNINGS):
        long = np.flatnonzero(ends - starts >= length) if length else np.arange(len(starts))
        hashes = hash_spans(data, starts[long], starts[long] + length if length else ends[long])
        feature = ((hashes + np.uint64(length)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        if wanted is not None:
            hit = wanted[feature]
            feature, long = feature[hit], long[hit]
        pairs.append(text[long] << FEATURE_BITS | feature)
    pairs = np.unique(np.concatenate(pairs))
    return pairs >> FEATURE_BITS, pairs & (1 << FEATURE_BITS) - 1


@dataclass
class OrdinalModel:
    """One weight per feature and a rising threshold per grade."""

    weight: np.ndarray
    threshold: np.ndarray

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Chance of each text to reach each grade from 1 on."""
        text, feature = features(texts, self.weight != 0)
        total = np.bincount(text, weights=self.weight[feature], minlength=len(texts))
        return 1 / (1 + np.exp(self.threshold - total[:, None]))


def severity_grades(toxic: np.ndarray, text: np.ndarray, feature: np.ndarray, grades: int = GRADES) -> np.ndarray:
    """Divide documents marked toxic into ``grades`` equal parts by how many telling features they have.

    Telling features are those at least ten times as frequent in toxic documents as in others.
    """
    there = np.bincount(feature[toxic[text] > 0], minlength=1 << FEATURE_BITS)
    elsewhere = np.bincount(feature[toxic[text] == 0], minlength=1 << FEATURE_BITS)
    rate = (elsewhere + 0.5) / max(1, (toxic == 0).sum()) * max(1, (toxic > 0).sum())
    telling = (there >= FEATURE_DOCUMENTS) & (there >= 10 * rate)
    count = np.bincount(text, weights=telling[feature], minlength=len(toxic))
    marked = np.flatnonzero(toxic > 0)
    limits = np.quantile(count[marked], np.arange(1, grades) / grades) if len(marked) else []
    result = np.zeros(len(toxic), dtype=np.int64)
    result[marked] = 1 + np.searchsorted(limits, count[marked])
    return result


def fit_ordinal(grade: np.ndarray, text: np.ndarray, feature: np.ndarray, steps: int = 300, decay: float = 1e-3) -> OrdinalModel:
    """Fit weights and thresholds to integer grades from 0 on, by gradient steps on the log loss of all thresholds."""
    top, n = int(grade.max(initial=0)), max(1, len(grade))
    weight = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    reached = grade[:, None] >= np.arange(1, top + 1)
    share = (reached.sum(axis=0) + 0.5) / (n + 1)
    threshold = np.log((1 - share) / share)
    if top == 0:
        return OrdinalModel(weight, np.array([np.inf]))
    documents = np.bincount(feature, minlength=1 << FEATURE_BITS)
    positive = np.bincount(feature, weights=grade[text] > 0, minlength=1 << FEATURE_BITS)
    expected = documents * (grade > 0).mean()
    # The features whose share of toxic documents is furthest from chance.
    surprise = np.where(documents >= FEATURE_DOCUMENTS, (positive - expected) ** 2 / np.maximum(expected, 1e-9), 0)
    chosen = np.argsort(-surprise, kind="stable")[:FEATURES]
    chosen = chosen[surprise[chosen] > 0]
    column = np.full(1 << FEATURE_BITS, -1)
    column[chosen] = np.arange(len(chosen))
    held = column[feature] >= 0
    text, feature = text[held], column[feature[held]]
    # Rare grades count as much as common ones.
    importance = np.where(grade > 0, 0.5 / max(1, (grade > 0).sum()), 0.5 / max(1, (grade == 0).sum()))[:, None]
    values = np.concatenate([np.zeros(len(chosen)), threshold])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        total = np.bincount(text, weights=values[feature], minlength=len(grade))
        wrong = (1 / (1 + np.exp(values[len(chosen) :] - total[:, None])) - reached) * importance
        slope = np.concatenate([np.bincount(feature, weights=wrong.sum(axis=1)[text], minlength=len(chosen)) + decay * values[: len(chosen)], -wrong.sum(axis=0)])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        values[len(chosen) :] = np.maximum.accumulate(values[len(chosen) :])
    weight[chosen] = values[: len(chosen)]
    return OrdinalModel(weight, values[len(chosen) :])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, graded: bool = False,
    id: str = "doc_id", text: str = "text", label: str = "toxic",
) -> OrdinalModel:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of the id.

    With ``graded`` labels are integer grades from 0 (harmless) on; otherwise any label above 0 means toxic, and
    ``severity_grades`` divides these documents. Rows with a null id or label are left out; without toxic
    documents every text gets severity 0. Only feature numbers of the sample reach the driver.
    """
    chosen = labelled_sample(
        docs.select(docs[id].alias("id"), docs[text].alias("text")), labels.select(labels[id].alias("id"), labels[label].cast("long").alias("label")), sample_rows
    )

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, feature = features(batch.column("text"))
            edges = np.searchsorted(row, np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(feature, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), lists], ["id", "label", "features"])

    kind = chosen.schema["id"].dataType.simpleString()
    rows = chosen.mapInArrow(listed, f"id {kind}, label long, features array<int>").toArrow().sort_by("id").combine_chunks()
    grade = rows.column("label").to_numpy()
    lists = rows.column("features").combine_chunks()
    feature = lists.flatten().to_numpy()
    text_number = np.repeat(np.arange(len(grade), dtype=np.int32), lists.value_lengths().to_numpy())
    # Most features are words of one document: without them little is left to hold in memory.
    common = np.bincount(feature, minlength=1 << FEATURE_BITS)[feature] >= FEATURE_DOCUMENTS
    feature, text_number = feature[common], text_number[common]
    return fit_ordinal(grade if graded else severity_grades(grade, text_number, feature), text_number, feature)


def score_toxicity(docs: DataFrame, model: OrdinalModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``severity`` expected of each row's whole text, the chance ``p_toxic`` of any, and ``toxic`` where that is 0.5 or more.

    Null and empty texts have no features and are not toxic unless most labelled documents were. Other columns
    are left out; null ids come back as null, and an empty table gives no rows.
    """
    kind = docs.schema[id].dataType.simpleString()
    announced = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            chances = announced.value.chances(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(chances.sum(axis=1)), pa.array(chances[:, 0]), pa.array(chances[:, 0] >= 0.5)], ["id", "severity", "p_toxic", "toxic"]
            )

    rows = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    return rows.mapInArrow(scored, f"id {kind}, severity double, p_toxic double, toxic boolean").withColumnRenamed("id", id)


def without_toxic(docs: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is not ``toxic`` by ``score_toxicity``."""
    announced = docs.sparkSession.sparkContext.broadcast(model)

    def harmless(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield batch.filter(pa.array(announced.value.chances(batch.column(text))[:, 0] < 0.5))

    return docs.mapInArrow(harmless, docs.schema)
