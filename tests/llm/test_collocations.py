"""Collocations against plain counting of all phrases; texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerloom.llm.collocations import collocations


def expected(rows, longest=4, least=30, top=2000) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        replaced = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                    if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        scored = []
        for p, a in phrases.items():
            if p not in replaced:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def made_up_texts(n: int) -> list[tuple]:
    draw = random.Random(n)
    common = ["the", "of", "New", "york", "city", "hall", "Ünder", "étage", "x", "漢字"]
    rows = []
    for i in range(n):
        words = draw.choices(common, weights=range(1, 11), k=draw.choice([0, 1, 3, 60]))
        if i % 3 == 0:
            words += ["United", "states", "of", "america", draw.choice(["today", "now"])]
        if i % 7 == 0:
            words += ["alpha"] * 5
        text = "".join(w + draw.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "\x0b", " "]) for w in words)
        rows.append((draw.choice(["en", "en", "de", None]), text))
    return rows + [("fr", None), ("fr", ""), ("en", " .,!"), ("en", "one")]


@pytest.mark.parametrize("top", [2000, 25, 3])
def test_phrases_equal_plain_counting(spark, top):
    rows = made_up_texts(600)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    want = expected(rows, top=top)
    assert len(want) > 3
    assert sorted(tuple(r) for r in collocations(docs, top=top).collect()) == want


def test_no_documents_and_no_frequent_words(spark):
    schema = "lang string, text string, n long, key string"
    for rows in ([], [("en", "a few words only", 1, "x")]):
        assert collocations(spark.createDataFrame(rows, schema)).count() == 0
