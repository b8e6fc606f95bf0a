"""Token ids stay those of the library when a batch has more distinct pieces than a worker remembers."""

from __future__ import annotations

import os
import random

import pyarrow as pa
from tokenizers import Tokenizer

from costlens.llm import tokenizing
from costlens.llm.texts import utf8


def test_more_pieces_than_are_remembered(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_PIECES", 50)
    monkeypatch.setattr(tokenizing, "ENCODED_PIECES", 7)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids, library, rng = tokenizing.TokenIds(path), Tokenizer.from_file(path), random.Random(3)
    for size in (5, 40, 200, 200, 10):
        texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(size)), "", None]
        found, at = ids(*utf8(pa.array(texts)))
        for k, text in enumerate(texts):
            assert found[at[k] : at[k + 1]].tolist() == library.encode(text or "", add_special_tokens=False).ids
