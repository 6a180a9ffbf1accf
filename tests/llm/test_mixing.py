"""Source mixes: targets by hand, words taken near them, and equal reruns."""

from __future__ import annotations

import random

from ledgerloom.llm.mixing import mix_sources


def test_words_taken_come_near_the_targets(spark):
    rng = random.Random(7)
    rows = [(i, "w " * rng.randint(1, 60), rng.choice(["big"] * 6 + ["mid", "mid", None]), 0) for i in range(900)]
    rows += [(2000, None, "big", 0), (2001, "", "tiny", 0), (2002, "w w w", "tiny", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    weights = spark.createDataFrame([("big", 1), ("mid", 2), ("tiny", 3), (None, 1)], "source string, weight int")
    got = mix_sources(docs, weights).collect()
    assert len(got) == len(rows) and sorted(got, key=str) == sorted(mix_sources(docs, weights).collect(), key=str)
    total, taken, targets, sizes = sum(r["size"] for r in got), {}, {}, {}
    for r in got:
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] = taken.get(r["source"], 0) + r["copies"] * r["size"]
        targets[r["source"]], sizes[r["source"]] = r["target"], r["source_size"]
    assert targets["tiny"] == 9 and abs(sum(targets.values()) - total) < 1e-6
    assert all(targets[s] <= 3 * sizes[s] + 1e-6 for s in sizes)
    free = {s: targets[s] / w for s, w in {"big": 1, "mid": 2, None: 1}.items() if targets[s] < 3 * sizes[s] - 1e-6}
    assert max(free.values()) - min(free.values()) < 1e-6
    assert all(abs(taken[s] - targets[s]) <= 0.05 * targets[s] + 60 for s in targets)
    assert mix_sources(docs.limit(0), weights).count() == 0
