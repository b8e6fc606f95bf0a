"""Language identification against code lengths worked out byte by byte, and texts longer than a block."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from costlens.llm import languages
from costlens.llm.sampling import labelled_sample

# Invented training texts of two invented languages.
TEXTS = [
    ("a", "the cat and the dog and the bird sat there then that other thing " * 3), ("a", "then the other"), ("a", ""),
    ("b", "el gato y el perro y el ave del elefante él es elegante " * 4), ("b", "El ELEFANTE\nel"), (None, "the el"), ("b", None),
]
PROBES = ["the thing", "El gato", "", None, "zebra # é ü", "t", "then el gato and the perro " * 9]


def steps(text: str):
    """Each byte of a text with the three before it; before a text stand line ends."""
    data = b"\n\n\n" + "".join(c.lower() if c.isascii() else c for c in text or "").encode()
    return [(data[i - 3 : i], data[i]) for i in range(3, len(data))]


def brute_force_bits(text: str, language: str) -> float:
    follows, nodes = defaultdict(Counter), Counter()
    for spoken, known in TEXTS:
        for context, byte in steps(known) if spoken else []:
            nodes[context] += 1
            for order in range(4):
                if spoken == language:
                    follows[context[3 - order :]][byte] += 1
    bits = 0.0
    for context, byte in steps(text):
        for order in (3, 2, 1, 0):
            if order == 3 and nodes[context] < languages.NODE_OCCURRENCES:
                continue
            seen = follows[context[3 - order :]]
            whole = sum(seen.values()) + len(seen)
            if seen[byte]:
                bits -= math.log2(seen[byte] / whole)
                break
            # Looking a byte up has added it with a count of nothing.
            del seen[byte]
            bits -= math.log2(len(seen) / whole) if seen else 0
        else:
            bits += 8
    return bits


@pytest.mark.parametrize("block", [3, 7, 64, 1 << 20])
def test_code_lengths_equal_brute_force_whatever_the_block(spark, monkeypatch, block):
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(TEXTS)], "doc_id long, text string, lang string")
    trees = languages.fit_languages(docs)
    monkeypatch.setattr(languages, "BLOCK_BYTES", block)
    want = [[brute_force_bits(text, name) for name in "ab"] for text in PROBES]
    assert trees.languages == ["a", "b"]
    assert np.allclose(trees.score(pa.array(PROBES)), want, rtol=1e-5)


def test_a_text_of_many_blocks(spark):
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(TEXTS)], "doc_id long, text string, lang string")
    probes = spark.createDataFrame([(1, "el gato "), (2, "the cat "), (3, "12 . ")], "doc_id long, text string")
    found = languages.identify_languages(probes.withColumn("text", F.repeat("text", F.lit(1_000_000))), languages.fit_languages(docs)).collect()
    assert {r.doc_id: r.language for r in found} == {1: "b", 2: "a", 3: "und"}


def test_sample_of_a_label_that_most_documents_have(spark):
    docs = spark.range(60_000).select("id", F.lit("x").alias("text"))
    labels = docs.select("id", F.when(F.col("id") % 50 == 0, "rare").when(F.col("id") % 5000 == 1, "rarest").otherwise("common").alias("label"))
    got = labelled_sample(docs, labels.union(labels.where("id < 30000")), 200, per_label=True).collect()
    want = defaultdict(list)
    for row in labels.select("label", "id", F.xxhash64("id").alias("h")).orderBy("h").collect():
        want[row.label].append(row.id)
    assert len(want["rarest"]) == 12
    for label, ids in want.items():
        assert sorted(r.id for r in got if r.label == label) == sorted(ids[:200])
