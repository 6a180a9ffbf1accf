"""The additive quality model on held-out rows whose label depends on known features."""

from __future__ import annotations

import random

import numpy as np

from ledgerloom.llm.quality_model import FEATURES, fit, score_quality, train_quality_model


def area(score: np.ndarray, label: np.ndarray) -> float:
    good, bad = score[label == 1], score[label == 0]
    return float((good[:, None] > bad[None]).mean() + 0.5 * (good[:, None] == bad[None]).mean())


def test_pair_tables_learn_what_single_features_cannot():
    rng = np.random.default_rng(2)
    features = rng.random((4000, len(FEATURES)))
    label = ((features[:, 3] > 0.5) ^ (features[:, 7] > 0.5)).astype(float)
    alone = fit(features[:3000], label[:3000], rounds=30, pairs=0)
    paired = fit(features[:3000], label[:3000], rounds=30, pairs=2)
    assert (3, 7) in paired.pairs
    assert area(alone.score(features[3000:]), label[3000:]) < 0.7
    assert area(paired.score(features[3000:]), label[3000:]) > 0.95


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(4)

    def made_up(good: bool) -> str:
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randint(20, 200))]
        return " ".join(words if good else [w + "%%" for w in words])

    rows = [(i, made_up(i % 3 > 0), "clash") for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None, ""), (901, "", ""), (None, "a", ""), (902, "x" * 300_000, "")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([*((i, int(i % 3 > 0)) for i in range(400)), (None, 1), (401, None), (3, 0)],
                                   "doc_id long, quality int")
    model = train_quality_model(docs, labels)
    got = score_quality(docs, model).collect()
    assert len(got) == 604 and all(0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["doc_id"] is not None and 400 <= r["doc_id"] < 600]
    assert area(np.array([r["score"] for r in held]), np.array([r["doc_id"] % 3 > 0 for r in held])) > 0.98


def test_without_labels_the_score_is_constant(spark):
    docs = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    model = train_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r["score"] for r in score_quality(docs, model).collect()] == [0.5]
