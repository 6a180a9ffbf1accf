"""Packed sequences against plain tokenizing; texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from ledgerloom.llm.packing import OpenSequences, WordIds, pack_sequences

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizers")
ODD = ["", " \n\t", "don't we'll I'M", "Élève STRASSE Straße,", "a <|endoftext|> b<|startoftext|>c", "<|EndOfText|> X",
       "J̌ É x y   z\x1c\x85w", "1234 5,678.90!?...", "ǅ K İx ΑΣ", "漢字 текст 🙂", "\x0b\x0c a,, b."]


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_ids_of_words_are_the_texts_ids(tokenizer_json):
    known = WordIds(tokenizer_json)
    assert known.plain
    draw = random.Random(1)
    letters = "abcdeEéÉßJ̌́'’.,;-_ \n\t0<|>ﬁǰ"
    texts = ODD + ["".join(draw.choices(letters, k=40)) for _ in range(500)]
    for text in texts:
        want = known.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(known.of_text(text.encode()), "<u4").tolist() == want, repr(text)


def test_open_sequences_stay_bounded_and_lose_nothing():
    draw, windows, pieces = random.Random(2), OpenSequences(64, 4), []
    docs = {n: np.arange(draw.choice([1, 5, 40, 63, 64, 65, 300]), dtype="<u4") for n in range(300)}
    for n, ids in docs.items():
        for full in windows.add(n, ids.tobytes()):
            assert sum(p[2] for p in full) == 64
            pieces += full
        assert len(windows.open) <= 4
    *full, last = windows.close()
    assert all(sum(p[2] for p in s) == 64 for s in full)
    for s in [*full, last]:
        pieces += s
    for n, ids in docs.items():
        own = sorted((p[1], p[4]) for p in pieces if p[0] == n)
        assert b"".join(x for _, x in own) == ids.tobytes()


@pytest.mark.parametrize("tasks", [1, 7])
def test_every_id_lies_in_one_gapless_place(spark, tokenizer_json, tasks):
    draw = random.Random(3)
    texts = ODD + [None, None] + [" ".join(draw.choices(["the", "of", "river", "Über", "x1"], k=k)) for k in (1, 31, 32, 33, 500, 900) * 4]
    rows = [(None if n == 3 else n % 30, t, n) for n, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long").repartition(tasks)
    found = pack_sequences(docs, tokenizer_json, size=32, open_sequences=3).collect()
    known, want = WordIds(tokenizer_json), defaultdict(list)
    for doc, text, _ in rows:
        want[doc].append([*np.frombuffer(known.of_text((text or "").encode()), "<u4").tolist(), 2])
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in found:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]] += [(r["doc_tokens"], r["start"] + i, x) for i, x in enumerate(ids)]
    for doc, texts_ids in want.items():
        assert sorted(pieces[doc]) == sorted((len(ids), i, x) for ids in texts_ids for i, x in enumerate(ids))
    sizes = []
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        sizes.append(at)
    assert sorted(sizes)[1:] == [32] * (len(sizes) - 1)


def test_an_empty_table_has_no_pieces(spark, tokenizer_json):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_sequences(docs, tokenizer_json).count() == 0
