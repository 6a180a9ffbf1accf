"""Language identification on texts made up from small vocabularies."""

from __future__ import annotations

import random

import numpy as np

from ledgerloom.llm.language_id import codewords, identify_language, train_language_model

SYLLABLES = {"aa": ["ka", "to", "mi"], "bb": ["schu", "gen", "berg"], "cc": ["é", "eau", "oux"], "dd": ["ñor", "cion", "llo"]}


def made_up(lang: str, rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(5)
    rows = [(i, made_up(lang, rng, rng.randint(3, 60)), lang)
            for i, lang in enumerate(sorted(SYLLABLES) * 60)]
    train = spark.createDataFrame([*rows[:160], (None, "x", "zz"), (900, None, "zz"), (901, "x", None)],
                                  "doc_id long, text string, lang string")
    model = train_language_model(train, per_language=30)
    assert model.languages == sorted(SYLLABLES)
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 % 7", None), (1003, "ka " * 100_000, "aa")]
    docs = spark.createDataFrame(rows[160:] + odd + rows[160:161], "doc_id long, text string, score string")
    got = identify_language(docs, model).collect()
    assert len(got) == 85 and got[0].__fields__ == ["doc_id", "text", "lang_pred", "score", "ambiguous"]
    truth = {i: lang for i, _, lang in rows[160:]} | {1000: "und", 1001: "und", 1002: "und", 1003: "aa"}
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in got]) > 0.97
    assert all(r["score"] == 0 for r in got if r["lang_pred"] == "und")
    assert all(0 <= r["score"] <= 1 for r in got)


def test_without_labels_every_text_is_unknown(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    model = train_language_model(docs)
    assert [r["lang_pred"] for r in identify_language(docs, model).collect()] == ["und"]
    assert identify_language(docs.limit(0), model).count() == 0


def test_codewords_differ_in_many_bits():
    for languages in (2, 3, 4, 5, 12, 60):
        words = codewords(languages)
        apart = (words[:, None] != words[None]).sum(axis=2)[~np.eye(languages, dtype=bool)]
        assert apart.min() >= (1 if languages == 2 else 0.25 * words.shape[1])
