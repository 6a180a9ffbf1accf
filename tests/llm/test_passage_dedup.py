"""Shared passages planted in random texts, exact and with changed words."""

from __future__ import annotations

import random
from collections import Counter
from difflib import SequenceMatcher
from time import process_time

import numpy as np
import pyarrow as pa

from ledgerloom.llm.passage_dedup import (
    GAP_COST, SEED_WORDS, _matching_blocks, aligned, chains, common_words, shared_passages)


def test_planted_passages_are_found_and_others_not(spark):
    rng = random.Random(13)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passages = [prose(rng.randint(60, 120)) for _ in range(8)] + [prose(30) for _ in range(4)]
    rows, holds = [], {}
    for i in range(120):            # made-up documents; every third holds no passage
        words, holds[i] = prose(rng.randint(0, 300)), None
        if i % 3:
            which = rng.randrange(len(passages))
            copy = list(passages[which])
            for _ in range(rng.choice([0, 0, 1, 2])):
                copy[rng.randrange(len(copy))] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = copy
            holds[i] = which, at
        rows.append((i, " ".join(words), "clash"))
    rows += [(500, None, ""), (501, "", ""), (502, "x " * 30_000, ""), (None, rows[1][1], ""), rows[1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(5)
    got = shared_passages(docs).collect()
    first = {}
    for i, held in holds.items():
        if held and held[0] < 8:
            first.setdefault(held[0], i)
    want = {i for i, held in holds.items() if held and held[0] < 8 and first[held[0]] != i}
    assert {r["id"] for r in got} == want and len(want) > 30
    for r in got:
        which, at = holds[r["id"]]
        assert holds[r["other_id"]][0] == which and r["other_id"] < r["id"]
        assert abs(r["start_word"] - at) <= 12 and abs(r["end_word"] - at - len(passages[which])) <= 12
    assert shared_passages(docs.limit(0)).count() == 0


def test_best_chain_equals_a_search_over_all_predecessors():
    rng = np.random.default_rng(3)
    for _ in range(60):
        n = int(rng.integers(1, 40))
        a, b = rng.integers(0, 60, n), rng.integers(0, 60, n)
        points = sorted(set(zip(a.tolist(), b.tolist())))
        score = {}
        for p in points:
            score[p] = SEED_WORDS + max([0.0, *(score[q] - GAP_COST * (p[0] + p[1] - q[0] - q[1])
                                                for q in score if q[0] < p[0] and q[1] < p[1])])
        x, y = (np.array(c) for c in zip(*points))
        found = chains(x, y)
        top = max(score.values())
        assert any(abs(score[end] - top) < 1e-9 for end in [(found[0][1], found[0][3])])
        assert all(s <= e and t <= f for s, e, t, f in found)


def test_alignment_stops_where_texts_differ():
    x = np.arange(100, dtype=np.uint32)
    y = np.concatenate([np.arange(500, 520), np.arange(20, 50), [7], np.arange(51, 80), np.arange(900, 930)]).astype(np.uint32)
    assert aligned(x, y, 80) == (20, 80, 20, 80, 59)
    assert aligned(x, x, 80) == (0, 100, 0, 100, 100)
    assert aligned(x, x + 1000, 80)[4] == 0


def test_passages_with_many_changed_words_are_found(spark):
    rng = random.Random(5)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    rows, want = [], set()
    for i in range(0, 400, 2):      # made-up pairs that share a passage with 5 to 15 % changed words
        size = rng.choice([62, 80, 120])
        passage = prose(size)
        copy = list(passage)
        for k in rng.sample(range(size), round(size * rng.choice([0.05, 0.1, 0.15]))):
            copy[k] = "changed"
        rows += [(i, " ".join(prose(80) + passage + prose(30))), (i + 1, " ".join(prose(20) + copy + prose(90)))]
        want.add((i + 1, i))
    got = {(r["id"], r["other_id"]) for r in shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got <= want and len(got) >= 0.99 * len(want)


def test_passage_whose_parts_stand_in_earlier_documents(spark):
    rng = random.Random(8)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage = prose(90)
    texts = [passage[:45] + prose(50), prose(50) + passage[45:], prose(40) + passage, passage + prose(40)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = [(r["id"], r["other_id"], r["n_equal"]) for r in shared_passages(docs).collect()]
    assert got == [(3, 2, 90)]


def test_passage_whose_parts_stand_in_many_documents_before_and_between(spark):
    rng = random.Random(21)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    rows, want = [], set()
    for i in range(0, 1500, 5):     # made-up texts: three hold parts only, before and between the two with all 100 words
        passage = prose(100)
        parts = [passage[:45], passage, passage[50:95], passage[35:65], passage]
        rows += [(i + k, " ".join(prose(60) + part + prose(60))) for k, part in enumerate(parts)]
        want.add((i + 4, i + 1))
    got = {(r["id"], r["other_id"]) for r in shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got <= want and len(got) >= 0.95 * len(want)


def test_few_documents_with_a_passage_are_all_linked(spark):
    rng = random.Random(31)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage = prose(70)
    docs = spark.createDataFrame([(i, " ".join(prose(50) + passage + prose(50))) for i in range(6)], "doc_id long, text string")
    got = shared_passages(docs).collect()
    assert sorted((r["id"], r["other_id"]) for r in got) == [(i, k) for i in range(6) for k in range(i)]
    assert {r["class_id"] for r in got} == {0} and all(abs(r["class_start"] - 50) <= 12 for r in got)


def test_passage_in_many_documents_is_one_class_though_as_many_hold_parts(spark):
    rng = random.Random(32)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    rows, first = [], {}
    for k in range(5):              # made-up texts: two with a part stand before and between any two with all 70 words
        passage = prose(70)
        for i in range(120):
            part = (passage[:40], passage[30:], passage)[i % 3]
            rows.append((1000 * k + i, " ".join(prose(40) + part + prose(40))))
        first[k] = 1000 * k + 2
    got = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["id"] for r in got} == {1000 * k + i for k in range(5) for i in range(5, 120, 3)}
    assert all(r["class_id"] == first[r["id"] // 1000] and r["other_id"] % 1000 % 3 == 2 for r in got)


def test_blocks_equal_those_of_a_plain_search():
    rng = np.random.default_rng(4)
    for _ in range(300):
        words = int(rng.integers(2, 200))
        x, y = (rng.integers(0, words, int(rng.integers(1, 150))).astype(np.uint32) for _ in range(2))
        if len(x) > 60:
            y = np.concatenate([y, x[20:50], y[:9], x[40:60]])
        want = SequenceMatcher(None, x.tolist(), y.tolist(), autojunk=False).get_matching_blocks()[:-1]
        assert _matching_blocks(x, y) == [tuple(m) for m in want]


def test_many_single_equal_words_are_matched_in_one_pass():
    x = np.arange(40_000, dtype=np.uint32)
    y = np.stack([x, x + len(x)], axis=1).ravel()       # another word after each
    start = process_time()
    assert _matching_blocks(x, y) == [(i, 2 * i, 1) for i in range(len(x))]
    assert process_time() - start < 4


def test_long_texts_of_few_words_are_matched_as_by_a_plain_search():
    rng = np.random.default_rng(8)
    for words, size in ((2, 700), (5, 1200), (12, 1500)):
        x = np.tile(rng.integers(0, words, 40), size // 40).astype(np.uint32)     # made-up texts that repeat themselves
        y = np.concatenate([x[100:], x[:300]])
        y[rng.integers(0, len(y), 25)] = words
        want = SequenceMatcher(None, x.tolist(), y.tolist(), autojunk=False).get_matching_blocks()[:-1]
        assert _matching_blocks(x, y) == [tuple(m) for m in want]


def test_common_words_count_repeats():
    rng = np.random.default_rng(6)
    texts = [[rng.integers(0, 40, int(rng.integers(0, 60))).astype(np.uint16) for _ in range(50)] for _ in range(2)]
    got = common_words(*(pa.array([t.tobytes() for t in side], pa.binary()).slice(3) for side in texts))
    assert got.tolist() == [(Counter(x.tolist()) & Counter(y.tolist())).total() for x, y in zip(*texts)][3:]
