"""Shards, periodic runs and phrases against brute force on small rows made up here, odd ones included."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from costlens.llm import phrases
from costlens.llm.periodic_runs import find_periodic_runs
from costlens.llm.phrases import mine_phrases
from costlens.llm.queries import collocations, even_shards, periodic_run_digests
from costlens.llm.sharding import cut, divide, least_capacity, shard_documents

SCHEMA = "doc_id long, text string, lang string, shard int, slot string, row string, runs int, language int, words int"
EXTRA = (7, "s", "r", 1, 2, 3)


def table(spark, texts, langs=("en",)):
    return spark.createDataFrame([(k, t, lang, *EXTRA) for k, (t, lang) in enumerate(zip(texts, itertools.cycle(langs)))], SCHEMA)


@pytest.mark.parametrize("seed", range(30))
def test_capacity_is_the_least_that_any_division_needs(seed):
    rng = random.Random(seed)
    sizes = np.array([rng.choice([1, 2, 3, 5, 40]) for _ in range(rng.randint(1, 9))])
    shards = rng.randint(1, 4)
    divisions = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
    best = min(max(sizes[a:b].sum() for a, b in zip((0, *ends), (*ends, len(sizes)))) for ends in divisions)
    found = cut(sizes, shards)
    assert least_capacity(sizes, shards) == best == np.bincount(found, weights=sizes).max()
    assert (np.diff(found) >= 0).all() and 0 <= found.min() and found.max() < shards


def test_a_huge_group_leaves_the_other_shards_even():
    sizes = np.array([10] * 50 + [500] + [10] * 50)
    filled = np.bincount(divide(sizes, 11), weights=sizes, minlength=11)
    assert sorted(filled) == [100] * 10 + [500]


def test_shards_hold_equal_texts_together(spark):
    rng = random.Random(1)
    texts = ["x" * rng.randint(0, 300) + str(k) for k in range(400)] + ["copied text " * 9] * 300 + ["", None, None, "é" * 50]
    docs = table(spark, texts)
    rows = shard_documents(docs.union(docs.where("doc_id < 3")), 8).collect()
    assert set(rows[0].asDict()) == set(docs.columns) and Counter(r.doc_id for r in rows)[1] == 2 and len(rows) == len(texts) + 3
    shards, slots, sizes = defaultdict(set), defaultdict(list), Counter()
    for r in rows:
        shards[r.text or ""].add(r.shard)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len((r.text or "").encode()) + 16
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    copies = sizes.pop(next(iter(shards["copied text " * 9])))
    assert copies == 300 * 124 and len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) < 700
    assert shard_documents(docs.limit(0), 8).count() == 0


def brute_runs(words, least=6):
    found = []
    for p in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + p] for i in range(len(words) - p)]
        for equal, places in itertools.groupby(range(len(same)), key=same.__getitem__):
            places = list(places)
            start, length = places[0], len(places) + p
            inside = words[start : start + length]
            if equal and length >= max(least, 4 * p) and not any(inside[q:] == inside[:-q] for q in range(1, p)):
                found.append((start, length, p))
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs(spark):
    rng = random.Random(2)
    texts = [None, "", " \n ", "a", "a " * 5, "a " * 6, "a\tA " * 8, "ab  ab\nab ab ab ab", " x y x y x y x y", ("é ü " * 4 + "é").strip()]
    for _ in range(700):
        few = [f"w{k}" for k in range(rng.choice([1, 2, 3, 40]))]
        words = rng.choices(few, k=rng.randint(1, 70))
        begin = rng.randrange(len(words))
        words += words[begin:] * rng.choice([0, 3, 4, 9]) + rng.choices(few, k=rng.randint(0, 5))
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    long = [f"w{rng.randrange(9999)}" for _ in range(40_000)]
    texts += [" ".join(long * 5), "same " * 300_000]
    rows = {r.doc_id: r for r in find_periodic_runs(table(spark, texts)).collect()}
    for k, text in enumerate(texts[:-2]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_runs(words)
        repeated = {i for start, length, p in runs for i in range(start + p, start + length)}
        assert [tuple(r) for r in rows[k].runs] == runs, text
        assert rows[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert [tuple(r) for r in rows[len(texts) - 2].runs] == [(0, 200_000, 40_000)] and rows[len(texts) - 2].collapsed == " ".join(long)
    assert [tuple(r) for r in rows[len(texts) - 1].runs] == [(0, 300_000, 1)] and rows[len(texts) - 1].collapsed == "same"
    assert find_periodic_runs(table(spark, texts).limit(0)).count() == 0


def test_the_longest_run_is_the_first_of_equal_ones(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c c c c c c"), (2, "a b")], "doc_id long, text string")
    one, none = sorted(periodic_run_digests(docs).collect())
    assert tuple(one)[:6] == (1, 2, 0, 6, 1, 6000) and tuple(none)[:6] == (2, 0, None, None, None, None)
    lines, text = docs.sparkSession.range(1).select(F.sha2(F.lit("0,6,1\n7,6,1\n"), 256), F.sha2(F.lit("a b c"), 256)).first()
    assert tuple(one)[6:] == (lines, text)


def brute_phrases(rows, max_words, min_count, percent, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
    often = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    inner = {(p[0], *p[i:j]) for p, a in often.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
             if j - i < len(p) - 1 and 100 * a >= percent * counts[(p[0], *p[i:j])]}
    found = defaultdict(list)
    for p, a in often.items():
        if p not in inner:
            cuts = [(10**6 * a * a // (counts[p[:k]] * counts[(p[0], *p[k:])]), k) for k in range(2, len(p))]
            score, k = min(cuts)
            found[p[0]].append((-score, -a, " ".join(p[1:]).encode(), counts[p[:k]], counts[(p[0], *p[k:])]))
    return {(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
            for lang, best in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], start=1)}


@pytest.mark.parametrize("max_words", [2, 3, 5])
def test_phrases(spark, monkeypatch, max_words):
    monkeypatch.setattr(phrases, "GROUP_BYTES", 4000)
    rng = random.Random(3)
    words = ["the", "The", "of", "new", "york", "city", "hall", "é", "ü-x", "a b", *(f"w{k}" for k in range(25))]
    texts = [None, "", " .,; ", "york"]
    for _ in range(300):
        said = rng.choices(words, k=rng.randint(1, 40)) + rng.choice([[], ["New", "York", "City"], ["in", "new", "york", "city", "hall", "again"]])
        texts.append("".join(w + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "! "]) for w in said))
    texts += texts[-20:]
    langs = ("en", None, "fr", "en", "en")
    docs = table(spark, texts, langs)
    want = brute_phrases(list(zip(texts, itertools.cycle(langs))), max_words, 4, 50, 30)
    assert len(want) > 40
    found = mine_phrases(docs, max_words=max_words, min_count=4, top=30)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert set(map(tuple, found.collect())) == want
    assert mine_phrases(docs.limit(0)).count() == 0


def test_queries_over_a_folder_of_tables(spark, tmp_path):
    table(spark, ["one two three"] * 12 + [None, "four"]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = even_shards(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert len(rows) == 14 and tuple(rows[12])[:4] == (12, 16, 0, "bytes") and rows[12].grown_shard is None
    assert {tuple(r) for r in collocations(spark, str(tmp_path)).collect()} == {("en", 1, "one two three", 12, 12, 12, 37, 1_000_000)}
