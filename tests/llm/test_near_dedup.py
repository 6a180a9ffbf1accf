"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerloom.llm import near_dedup
from ledgerloom.llm.near_dedup import differing_parities, near_duplicates, parities, sketch
from ledgerloom.llm.words import mix

SCHEMA = "doc_id long, text string, component_id string"


def shingle_set(text: str | None, size: int) -> frozenset:
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1))


def expected(rows, size: int, percent: int) -> dict:
    sets = [(i, shingle_set(t, size)) for i, t, *_ in rows]
    parent = {i: i for i, _ in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for n, (a, x) in enumerate(sets):
        for b, y in sets[:n]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_components_equal_all_pairs(spark, size):
    rng = random.Random(size)
    rows, texts = [], []
    for i in range(240):
        if texts and rng.random() < 0.6:  # made-up near copies at many distances, and exact ones
            words = rng.choice(texts).split(" ")
            for _ in range(rng.choice([0, 0, 1, 2, 4, 8, 16])):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        else:
            words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([1, 2, 5, 30, 120, 400]))]
        texts.append(" ".join(words))
        rows.append((i * 7 + 3, texts[-1].upper() if i % 5 == 0 else texts[-1], "clash"))
    rows += [(5000, None, None), (5001, "", None), (5002, " \n\t", None), (5003, "a b c", None),
             (5004, "A b\x0bC", None), (5005, "y " * 40_000, None)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), shingle_words=size)
    got = {r["id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()}
    assert got == expected(rows, size, 80)


def test_empty_table_repeated_rows_and_missing_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(4, "one two three", None), (4, "one two three", None), (None, "one two three", None),
            (2, "one two three", None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["id"] or -1, r["component_id"] or -1) for r in got) == [(-1, -1), (2, 2), (4, 2), (4, 2)]


@pytest.mark.parametrize("sizes", [(1, 1, 0), (20, 20, 5), (300, 300, 100)])
def test_sketches_agree_as_often_as_sets_overlap(sizes):
    only_a, common, only_b = sizes
    values = mix(np.arange(1, only_a + common + only_b + 1, dtype=np.uint64))
    shares = []
    for seed in range(40):
        hashed = mix(values ^ np.uint64(seed))
        a, b = hashed[:only_a + common], hashed[only_a:]
        out = sketch(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), 160)
        assert (out != np.iinfo(np.uint64).max).all()
        shares.append((out[0] == out[1]).mean())
    assert abs(np.mean(shares) - common / sum(sizes)) < 0.03


def test_parities_differ_in_no_more_bits_than_sets_in_shingles(spark):
    rows, values = [], mix(np.arange(1, 20_001, dtype=np.uint64))
    for apart, common in ((0, 50), (3, 10), (40, 60), (500, 300), (9000, 2000)):
        for seed in range(10):
            hashed = mix(values[:2 * apart + common] ^ np.uint64(seed))
            rows.append((2 * apart, parities(hashed[:apart + common]).tolist(), parities(hashed[apart:]).tolist()))
    found = spark.createDataFrame(rows, "apart int, a array<long>, b array<long>").select(
        "apart", differing_parities("a", "b").alias("n")).collect()
    assert all(r["n"] <= r["apart"] and (r["n"] >= 0.9 * r["apart"] or r["apart"] > 80) for r in found)


def test_a_large_group_below_the_limit_compares_few_sets(spark, monkeypatch):
    draw = random.Random(5)
    base = [f"w{i}" for i in range(100)]
    texts = []
    for _ in range(2000):                    # made-up copies, each with four other words: similarity 0.73 and less
        words = list(base)
        for at in draw.sample(range(0, 100, 2), 4):
            words[at] = f"x{draw.random()}"
        texts.append(" ".join(words))
    compared, similar = spark.sparkContext.accumulator(0), near_dedup._similar

    def counting(percent):
        def run(batches):
            def counted():
                for batch in batches:
                    compared.add(batch.num_rows)
                    yield batch
            yield from similar(percent)(counted())
        return run
    monkeypatch.setattr(near_dedup, "_similar", counting)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = near_duplicates(docs, shingle_words=2).groupBy("component_id").count().collect()
    want = [shingle_set(t, 2) for t in texts[:200]]
    links = sum(len(a & b) >= 0.8 * len(a | b) for i, a in enumerate(want) for b in want[:i])
    assert len(groups) > 1000 or links > 0
    assert compared.value < 40 * len(texts)          # all pairs would be 2 million


def test_a_large_group_of_near_copies_has_few_links(spark, monkeypatch):
    draw, base, sizes = random.Random(9), [f"w{i}" for i in range(200)], []
    rows = []
    for i in range(600):                     # made-up copies, each with three other words
        words = list(base)
        for at in draw.sample(range(200), 3):
            words[at] = f"x{draw.random()}"
        rows.append((i, " ".join(words)))
    labels = near_dedup.component_labels
    monkeypatch.setattr(near_dedup, "component_labels",
                        lambda links, *ends: sizes.append(links.count()) or labels(links, *ends))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2)
    assert {r["component_id"] for r in found.collect()} == {0}
    assert max(sizes) < 8 * len(rows)
