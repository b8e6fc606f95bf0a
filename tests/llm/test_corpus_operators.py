"""Corpus operators against brute force on small rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import remove_benchmark_leaks, remove_near_copies, with_row_numbers
from costlens.llm.benchmark_leaks import find_benchmark_leaks, fingerprint_radius, fingerprints, hashed_words, weighted_similarity
from costlens.llm.exact_copies import find_exact_copies
from costlens.llm.languages import fit_languages, identify_languages
from costlens.llm.licences import RULES, SENTENCES, find_licences
from costlens.llm.near_copies import link_near_copies
from costlens.llm.packing import pack_documents
from costlens.llm.quality import fit_quality, score_quality
from costlens.llm.repeated_lines import drop_repeated_lines, with_clean_texts
from costlens.llm.texts import shingle_hashes
from costlens.llm.token_counts import count_tokens
from costlens.llm.toxicity import fit_toxicity, score_toxicity, without_toxic
from costlens.plans.staging import Stager

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, size int, keys string, component string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeimnorst", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented documents: copies, near copies, shared lines, empty, null and long texts."""
    rng = random.Random(7)
    notice = "This invented notice is repeated in very many of the documents."
    texts = [None, "", " \n\t", "One", "two words", "x" * 70_000, "é  Ünï\r\ncode <|endoftext|>!", words(rng, 30_000), words(rng, 30_000)]
    for _ in range(12):
        base = words(rng, 90).split(" ")
        for copy in range(rng.choice([1, 2, 9])):
            changed = list(base)
            for _ in range(copy):
                changed[rng.randrange(90)] = words(rng, 1)
            texts.append(" ".join(changed))
    texts += [f"{words(rng, 5)}\n  {notice.upper() if k % 2 else notice}\t\n{words(rng, 6)}" for k in range(8)]
    texts += [texts[10].upper(), texts[10], texts[7]]
    return [(k, t, "en", 1, "k", "c") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def lowered(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for id, text, *_ in rows:
        groups[lowered(text)].append(id)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t).digest()) for t, g in groups.items() for i in g}
    assert {(*r[:4], bytes(r[4])) for r in find_exact_copies(docs).collect()} == want


def near_groups(rows, size, similarity):
    sets = {}
    for id, text, *_ in rows:
        found = re.findall(rb"[^\x20\x09-\x0D]+", lowered(text))
        sets[id] = {tuple(found[k : k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 100 * similarity * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {(i, len(s), find(i), find(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize(("size", "similarity"), [(3, 0.85), (5, 0.8)])
def test_near_copies(docs, rows, size, similarity):
    assert set(map(tuple, link_near_copies(docs, size, similarity).collect())) == near_groups(rows, size, similarity)


def test_repeated_lines(docs, rows):
    holders = defaultdict(set)
    for id, text, *_ in rows:
        for line in (text or "").encode().split(b"\n"):
            if len((key := line.strip(b" \t\n\v\f\r").lower()).decode()) >= 40:
                holders[key].add(id)
    want = set()
    for id, text, *_ in rows:
        lines = (text or "").encode().split(b"\n")
        kept = [x for x in lines if len(h := holders.get(x.strip(b" \t\n\v\f\r").lower(), ())) < 5 or id == max(h)]
        want.add((id, len(lines), len(lines) - len(kept), b"\n".join(kept).decode()))
    assert sum(r[2] for r in want) == 7
    assert set(map(tuple, drop_repeated_lines(docs).collect())) == want
    cleaned = with_clean_texts(docs)
    assert cleaned.columns == docs.columns
    assert {(r.doc_id, r.text, r.keys) for r in cleaned.collect()} == {(i, t, "k") for i, _, _, t in want}


def test_tokens_and_packing(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {id: tokenizer.encode(text or "", add_special_tokens=False).ids for id, text, *_ in rows}
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, TOKENIZER).collect()}
    assert counts == {id: (len((text or "").encode()), len(ids[id])) for id, text, *_ in rows}

    document, sequence = defaultdict(dict), defaultdict(dict)
    for piece in pack_documents(docs, TOKENIZER, room=256).collect():
        tokens = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(tokens) == piece.length and piece.doc_tokens == len(ids[piece.doc_id]) + 1
        document[piece.doc_id][piece.start] = tokens
        sequence[piece.sequence_id][piece.offset] = tokens
    assert {id: sum((p[k] for k in sorted(p)), []) for id, p in document.items()} == {id: [*x, 1] for id, x in ids.items()}
    for pieces in sequence.values():
        filled = 0
        for offset in sorted(pieces):
            assert offset == filled
            filled += len(pieces[offset])
        assert filled <= 256


def test_benchmark_leaks(spark, docs):
    rng = random.Random(3)
    items = [(k, words(rng, n)) for k, n in enumerate((15, 24, 41, 60, 3))] + [(9, None), (10, "")]
    changed = items[3][1].split(" ")
    changed[2] = "other"
    held = [
        (100, f"{words(rng, 40)} {items[0][1].upper()}. {words(rng, 9)}"), (101, items[1][1]), (102, f"{words(rng, 3)} {items[2][1]}"),
        (103, f"{words(rng, 50)}\n{' '.join(changed)} {words(rng, 20)}"), (104, f"{' '.join(items[3][1].split(' ')[:30])} {words(rng, 30)}"),
    ]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(held, "doc_id long, text string"))
    found = find_benchmark_leaks(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100, 0), (101, 1), (102, 2), (103, 3)}
    assert {r.doc_id: r.first_word for r in found}[102] == 3


def test_altered_passages_with_distant_fingerprints(spark):
    rng = random.Random(11)
    items, held = [], []
    for k in range(1500):
        item = words(rng, 60).split(" ")
        changed = [*item[:30], "other", "words", *item[32:]]
        x, y = (shingle_hashes(hashed_words(pa.array([" ".join(t)]))[0], 5) for t in (item, changed))
        a, b = (int(fingerprints(s, np.array([0]), len(s))[0]) for s in (x, y))
        if weighted_similarity(x, y) >= 0.8 and 15 < (a ^ b).bit_count() <= fingerprint_radius(0.8):
            items.append((k, " ".join(item)))
            held.append((k, " ".join(changed)))
    assert len(items) > 5
    found = find_benchmark_leaks(spark.createDataFrame(held, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k, _ in items}


@pytest.mark.parametrize("lengths", [range(15, 131), (15, 24, 39, 51, 79, 112)])
def test_altered_passages_of_every_length(spark, lengths):
    rng = random.Random(13)
    items, held = [], []
    # Few lengths far apart must do as well as many, where an item's neighbours help out.
    for k, length in zip(range(350), itertools.cycle(lengths)):
        item = words(rng, length).split(" ")
        # Another word in this place costs as many shingles as a similarity of 0.8 allows, five at most.
        changed = list(item)
        changed[min(5, (length - 4) // 9) - 1] = "other"
        items.append((k, " ".join(item)))
        held.append((k, f"{words(rng, 30)} {' '.join(changed)} {words(rng, 30)}"))
    found = find_benchmark_leaks(spark.createDataFrame(held, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    rows = found.collect()
    assert {(r.doc_id, r.item_id) for r in rows} <= {(k, k) for k, _ in items}
    assert len(rows) >= 0.99 * len(items)


@pytest.mark.parametrize("length", [44, 120])
def test_documents_that_are_all_or_most_of_an_item(spark, length):
    item = words(random.Random(length), length).split(" ")
    held = [(1, " ".join(item)), (2, " ".join(item[3:])), (3, " ".join(item[: length // 2]))]
    found = find_benchmark_leaks(spark.createDataFrame(held, "doc_id long, text string"), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {(r.doc_id, r.first_word, r.words) for r in found.collect()} == {(1, 0, length), (2, 0, length - 3)}


def test_rows_without_an_id_of_their_own_are_removed_singly(spark, tmp_path):
    rng = random.Random(5)
    copied, clean, other, item = (words(rng, 40) for _ in range(4))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [
        (None, copied), (None, copied), (3, copied), (2, copied), (2, clean), (5, other), (5, other), (None, item), (6, item), (6, words(rng, 30)),
        (7, ""), (7, ""), (8, ""), (None, None), (None, None),
    ]
    docs = Stager(spark).stage(with_row_numbers(spark.createDataFrame(rows, "doc_id long, text string")), "docs")
    single = Stager(spark).stage(remove_near_copies(spark, docs, str(tmp_path)), "single")
    want = Counter([(2, copied), (2, clean), (5, other), (6, item), rows[9], (7, ""), (8, ""), (None, None)])
    assert Counter((r.doc_id, r.text) for r in single.collect()) == want
    left = Counter((r.doc_id, r.text) for r in remove_benchmark_leaks(spark, single, str(tmp_path)).collect())
    assert left == want - Counter([(6, item)])
    assert (None, item) not in {(r.doc_id, r.text) for r in remove_benchmark_leaks(spark, docs, str(tmp_path)).collect()}


def test_licences(spark):
    mit = (
        "Copyright (c) Nobody.\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and associated\n"
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,\n'
        "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software\n"
        "is furnished to do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be\n"
        "included in all copies or substantial portions of the Software."
    )
    rows = [
        (1, mit), (2, "Some text.\nReleased under the MIT License."), (3, "released under the mit licence"), (4, None), (5, ""),
        (6, "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0."), (6, "Licensed under CC BY 4.0."), (None, "Licensed under CC BY 4.0"),
    ]
    found = Counter((r.doc_id, r.licence, r.n_sentences) for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == Counter(
        [(1, "MIT", 2), (2, "MIT", 1), (6, "CC-BY-NC-4.0", 1), (6, "Apache-2.0", 1), (6, "CC-BY-4.0", 1), (None, "CC-BY-4.0", 1)]
    )


def test_every_licence_is_found_wrapped_and_in_comments(spark):
    rows, want = [], set()
    for n, (licence, rule) in enumerate(RULES):
        for k, (mark, width) in enumerate([("", 2000), ("", 40), ("# ", 60), (" * ", 72), ("// ", 31), ("-- ", 50)]):
            lines = [x for name in rule for x in [*textwrap.wrap(f"{SENTENCES[name]}.", width, break_long_words=False, break_on_hyphens=False), ""]]
            rows.append((10 * n + k, "\n".join(f"{mark}{x}" for x in ["Some heading", *lines, "Other text"])))
            want.add((10 * n + k, licence, len(rule)))
    # An identifier that is not known, and a known one further on that does not belong to it.
    rows += [(-1, "SPDX-License-Identifier: Other\nMIT"), (-2, "This is not released under the MIT License.")]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence, r.n_sentences) for r in found} == want and len(found) == len(want)
    assert {name for _, rule in RULES for name in rule} == set(SENTENCES)


def test_place_of_a_licence(spark):
    rows = [(1, "\nOne. Two: three;\n\nFour\nMIT\n# Released under the\n# MIT License\nLicensed under CC BY 4.0"), (2, "a) Licensed under CC BY 4.0"), (3, "\n\n\x01Licensed under CC BY 4.0")]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence, r.first_sentence) for r in found} == {(1, "MIT", 6), (1, "CC-BY-4.0", 8), (2, "CC-BY-4.0", 0), (3, "CC-BY-4.0", 1)}


def test_classifiers_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    fitted = labels.where("doc_id % 4 <> 2")
    truth = {r.doc_id: r for r in labels.where("doc_id % 4 = 2").collect()}
    quality = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, fitted)).collect()}
    assert np.mean([(quality[i] >= 0.5) == r.quality for i, r in truth.items()]) > 0.98
    model = fit_toxicity(docs, fitted)
    toxic = {r.doc_id: r.toxic for r in score_toxicity(docs, model).collect()}
    assert np.mean([toxic[i] == r.toxic for i, r in truth.items()]) > 0.98
    assert {r.doc_id for r in without_toxic(docs, model).select("doc_id").collect()} == {i for i, t in toxic.items() if not t}
    found = identify_languages(docs, fit_languages(docs.where("doc_id % 5 <> 0"))).join(docs, "doc_id").where("doc_id % 5 = 0").collect()
    assert np.mean([r.language == r.lang for r in found]) > 0.99


def test_odd_and_empty_tables(spark, docs):
    odd = spark.createDataFrame(
        [(None, None, None, None, None, None), (None, "ab cd ef gh", "en", 1, None, None), (1, "ab cd ef gh", None, 1, "k", "c"), (1, "ab cd ef gh", None, 1, "k", "c"),
         (1, "", "fr", 0, "k", "c"), (2, "12 34 !", "en", 2, "k", "c")], SCHEMA,
    )
    labels = spark.createDataFrame([(1, 0, 1), (2, 1, 0), (None, 1, 1), (2, None, None)], "doc_id long, quality int, toxic int")
    items = docs.select(docs["doc_id"].alias("item_id"), "text")
    for table, n in ((odd, 6), (odd.limit(0), 0)):
        assert find_exact_copies(table).count() == n
        assert link_near_copies(table).count() == n
        assert drop_repeated_lines(table).count() == n
        assert with_clean_texts(table).count() == n
        assert count_tokens(table, TOKENIZER).count() == n
        assert pack_documents(table, TOKENIZER).count() == n
        assert score_quality(table, fit_quality(table, labels)).where("score between 0 and 1").count() == n
        assert score_toxicity(table, fit_toxicity(table, labels)).count() == n
        named = identify_languages(table, fit_languages(table)).collect()
        assert len(named) == n and sum(r.language == "und" for r in named) == (3 if n else 0)
        assert find_licences(table).count() == 0
        assert find_benchmark_leaks(table, items.limit(0)).count() == 0
