"""Quotes of benchmark items against a comparison of every window with every item."""

from __future__ import annotations

import random
import re
from collections import Counter

from ledgerloom.llm.decontamination import drop_quoting, find_quotes

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id string"


def shingles(words: list[str]) -> Counter:
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def best(text: str | None, item: str) -> float:
    split = lambda t: re.findall(r"[a-z0-9é]+", t.lower())
    words, goal = split(text or ""), split(item)
    size, want = len(goal), shingles(goal)
    if size < 5:
        return 0.0
    scores = [0.0]
    for i in range(len(words) - size + 1):
        have = shingles(words[i:i + size])
        scores.append((have & want).total() / (have | want).total())
    return max(scores)


def test_quotes_equal_a_search_over_all_windows(spark):
    rng = random.Random(12)
    prose = lambda n: " ".join(rng.choice(["ka", "to", "mé", "ru", "si"]) + str(rng.randrange(400)) for _ in range(n))
    items = [(i, prose(rng.randint(5, 60)), "clash") for i in range(25)]
    items += [(90, "too short", ""), (91, None, ""), (92, "la " * 30, ""), items[3]]
    rows = []
    for i in range(110):        # made-up documents, some quoting an item with a few changed words
        text = prose(rng.randint(0, 150)).split()
        if rng.random() < 0.6:
            quote = rng.choice(items[:25])[1].split()
            for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
                quote[rng.randrange(len(quote))] = "other"
            at = rng.randint(0, len(text))
            text[at:at] = quote
        joined = " ".join(text)
        rows.append((i, joined.upper() if i % 7 == 0 else joined.replace(" ", ", ") if i % 7 == 1 else joined, "clash"))
    rows += [(300, None, ""), (301, "", ""), (302, "la " * 400, ""), (None, items[0][1], ""), (None, "clean", ""), rows[0]]
    docs, benchmark = spark.createDataFrame(rows, DOCS).repartition(4), spark.createDataFrame(items, ITEMS)
    got = {(r["doc_id"], r["item_id"]): round(r["similarity"], 6) for r in find_quotes(docs, benchmark).collect()}
    want = {(d, i): s for d, t, _ in rows for i, q, _ in items if q and (s := round(best(t, q), 6)) >= 0.8}
    assert len(want) > 30 and got == want
    clean = drop_quoting(docs, benchmark)
    assert clean.columns == docs.columns
    quoting = {d for d, _ in want}
    assert sorted(map(str, (r["doc_id"] for r in clean.collect()))) == sorted(
        str(d) for d, t, _ in rows if d not in quoting or t == "clean")


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c d e f", "")], DOCS), spark.createDataFrame([], ITEMS)
    assert find_quotes(docs, items).count() == 0 and drop_quoting(docs, items).count() == 1
    assert find_quotes(docs.limit(0), spark.createDataFrame([(1, "a b c d e f", "")], ITEMS)).count() == 0


def test_document_shorter_than_the_item(spark):
    words = [f"w{i}" for i in range(100)]
    docs = spark.createDataFrame([(1, " ".join(words[:85]), ""), (2, " ".join(words[:70]), "")], DOCS)
    got = find_quotes(docs, spark.createDataFrame([(7, " ".join(words), "")], ITEMS)).collect()
    assert [(r["doc_id"], round(r["similarity"], 4)) for r in got] == [(1, round(81 / 96, 4))]


def test_quotes_that_are_just_similar_enough(spark):
    items, rows = [], []
    for size, changed in [(22, 2), (40, 4), (59, 5), (100, 9)]:
        for k in range(60):         # made-up items whose last words differ in the quote
            words = [f"a{size}b{k}c{i}" for i in range(size)]
            items.append((len(items), " ".join(words), ""))
            rows.append((len(rows), " ".join(["before"] * 9 + words[:-changed] + [f"other{k}d{i}" for i in range(changed)]), ""))
    got = find_quotes(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(i, i) for i in range(len(items))]
    assert all(0.8 <= r["similarity"] < 0.86 for r in got)
