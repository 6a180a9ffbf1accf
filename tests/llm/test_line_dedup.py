"""Line dedup against a plain search for repeated lines, and runs that shift inside a text."""

from __future__ import annotations

import random

import pytest

from ledgerloom.llm.line_dedup import dedup_lines

SCHEMA = "doc_id long, text string, n_removed string"


def test_removals_equal_a_plain_search(spark):
    rng = random.Random(6)
    runs = [[f"run {r} line {i}" for i in range(rng.randint(2, 14))] for r in range(12)]
    rows = []
    for i in range(150):
        lines = [f"own {i} {k}" for k in range(rng.randint(0, 9))]
        for run in rng.sample(runs, rng.randint(0, 3)):
            at = rng.randint(0, len(lines))
            lines[at:at] = run
        rows.append((i, "\n".join(lines), "clash"))
    rows += [(500, None, ""), (501, "", ""), (502, "\n\n\n\n", ""), (503, "\n\n\n\n", ""), (None, rows[0][1], ""), rows[7]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    # every two lines that follow each other; some have no chunk, none is removed unless it was seen before
    seen, repeats = set(), {}
    for i, text, _ in sorted(set(r for r in rows if r[0] is not None and r[1])):
        lines = text.split("\n")
        pairs = [(a, b) for a, b in zip(lines, lines[1:]) if a.strip() and b.strip()]
        again = {k for k, p in enumerate(zip(lines, lines[1:])) if p in seen}
        repeats[i] = again | {k + 1 for k in again}
        seen.update(pairs)
    got = dedup_lines(docs).collect()
    assert len(got) == len(rows) and got[0].__fields__ == ["doc_id", "text", "n_lines", "n_removed"]
    texts = {i: t for i, t, _ in rows}
    removed = 0
    for r in got:
        lines, left = (texts[r["doc_id"]] or "").split("\n"), (r["text"] or "").split("\n")
        kept = [k for k in range(len(lines)) if k not in repeats.get(r["doc_id"], ())]
        assert r["n_removed"] == len(lines) - len(left) or r["n_removed"] == len(lines)
        remaining = iter(left)
        assert all(any(lines[k] == x for x in remaining) for k in kept)      # in order
        assert r["doc_id"] is not None or r["n_removed"] == 0
        assert (r["text"] is None) == (texts[r["doc_id"]] is None)
        removed += r["n_removed"]
    assert removed > 0.9 * sum(map(len, repeats.values()))
    # whatever was removed still stands somewhere
    left = {pair for r in got if r["text"] for pair in zip(r["text"].split("\n"), r["text"].split("\n")[1:])}
    assert {p for run in runs for p in zip(run, run[1:])} & seen <= left


@pytest.mark.parametrize("length", [3, 4, 6, 10])
def test_short_runs_go_almost_whole(spark, length):
    rows = []
    for n in range(300):                     # two texts for each run, with other lines around it
        run = [f"notice {n} line {k}" for k in range(length)]
        rows += [(2 * n + side, "\n".join([f"own {n} {side} {k}" for k in range(4)] + run + [f"end {n} {side}"]), "") for side in (0, 1)]
    removed = {r["doc_id"]: r["n_removed"] for r in dedup_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(removed[2 * n] for n in range(300)) == 0
    assert sum(removed.values()) >= 0.9 * 300 * length


def test_a_common_notice_goes_though_near_copies_stay(spark):
    notice = "\n".join(f"notice {k}" for k in range(6))
    texts = ["\n".join(f"own {n} {k}" for k in range(6)) + "\n" + notice for n in range(300)]
    texts += [texts[5] + "\nmore"]
    got = dedup_lines(spark.createDataFrame([(n, t, "") for n, t in enumerate(texts)], SCHEMA), keep_near_copies=True)
    removed = {r["doc_id"]: r["n_removed"] for r in got.collect()}
    assert removed[0] == removed[300] == 0 and all(removed[n] >= 4 for n in range(1, 300))


def test_near_copies_can_be_left_whole(spark):
    text = "\n".join(f"line {i}" for i in range(40))
    docs = spark.createDataFrame([(1, text, ""), (2, text, ""), (3, text + "\n" + "\n".join(map(str, range(90))), "")], SCHEMA)
    got = {r["doc_id"]: r["n_removed"] for r in dedup_lines(docs, keep_near_copies=True).collect()}
    assert got[1] == got[2] == 0 and 35 < got[3] <= 40
    everything = {r["doc_id"]: r["text"] for r in dedup_lines(docs).collect()}
    assert everything[1] == text and len(everything[2]) < 40
    assert dedup_lines(docs.limit(0)).count() == 0
