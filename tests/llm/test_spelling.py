"""Spelling variants against a plain comparison of all words; texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from ledgerloom.llm import spelling
from ledgerloom.llm.spelling import count_runs, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int], ratio: int = 5) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_counts(n: int, letters: str, lengths: range) -> dict[str, int]:
    draw = random.Random(n)
    words = {"".join(draw.choices(letters, k=draw.choice(lengths))) for _ in range(n)}
    return {w: draw.choice([1, 2, 5, 10, 25, 100, 625, 4000]) for w in words}


@pytest.mark.parametrize("together", [4096, 40])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, together):
    monkeypatch.setattr(spelling, "MOST_TOGETHER", together)
    monkeypatch.setattr(spelling, "BLOCK", 16)
    counts = made_up_counts(500, "abé", range(6, 9)) | made_up_counts(150, "ab", range(3, 6)) | {"x" * 300: 7, "x" * 299: 70}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    assert {tuple(r) for r in spelling_variants(words).collect()} == expected(counts)


def test_no_pair_is_found_twice(spark):
    counts = made_up_counts(400, "ab", range(6, 10))
    pairs = near_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(pairs) == len({(r["word"], r["other"]) for r in pairs}) == sum(
        one_edit(a, b) for a in counts for b in counts)


def test_runs_and_planted_typing_errors(spark):
    texts = ["Élan ÉLANÉ elanéx, Straßen-Straßen\nabcdef1abcdefg", None, "", "short", "ABCDEF×÷abc " * 40, "漢字 abcdefgh"]
    rows = [(n if n != 4 else None, t) for n, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for every in (0, 3):
        want = Counter()
        for doc, text in rows:
            for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
                w = re.sub("[A-Z]", lambda m: m[0].lower(), w)
                h = crc32(f"{'' if doc is None else doc}:{w}".encode())
                want[w[:h % len(w)] + w[h % len(w) + 1:] if every and h % every == 0 else w] += 1
        got = {r["word"]: r["n"] for r in count_runs(docs, typo_every=every).collect()}
        assert got == {w: n for w, n in want.items() if len(w) >= 6}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
