"""The whole corpus pipeline on a few made-up documents."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def test_junk_copies_and_quotes_go_and_the_rest_stays(spark):
    rng = random.Random(11)
    prose = lambda n: "\n".join(" ".join(f"ka{rng.randrange(3000)}x" for _ in range(12)) for _ in range(n))
    texts = {i: prose(rng.randint(4, 12)) for i in range(40)}
    item = " ".join(f"item{i}" for i in range(20))
    texts |= {100: texts[3], 101: texts[3].replace("x", "X", 1), 102: prose(3) + "\n" + item, 103: None, 104: "12 %", 105: ""}
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    folder = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert {r["doc_id"] for r in docs.select("doc_id").collect()} == set(range(40))
    mix = corpus_pipeline.run(spark, folder)
    assert mix.columns == [*docs.columns, "copy"]
    assert {r["doc_id"] for r in mix.collect()} <= set(range(40))


def write(spark, rows, schema: str, benchmark: str = "an item that no text holds, made up for this test") -> str:
    folder = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_odd_columns_missing_labels_and_shared_ids(spark):
    odd = ("copy", "copies", "_id", "_source", "id", "row", "print", "n_removed", "n_lines", "score", "lang_pred", "key", "size", "_print")
    words = lambda seed: " ".join(f"ka{random.Random(seed * 100 + k).randrange(9999)}x" for k in range(40))
    texts = [(1, words(1)), (2, words(2)), (3, words(1)), (3, words(3)), (4, "12 %"), (5, None), (2, words(2))]
    rows = [(i, t, None, "s", len(t or ""), *odd) for i, t in texts]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in odd)
    folder = write(spark, rows, schema)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, step(spark, docs, folder)
        assert docs.columns == columns, name
    left = docs.collect()
    assert sorted(r["doc_id"] for r in left) == [1, 2, 3, 3]          # without labels, lettered texts stay
    assert all(r[c] == c for r in left for c in odd)
    mix = corpus_pipeline.run(spark, folder)
    assert [*mix.columns] == [*(c for c in docs.columns if c != "copy"), "copy"] and mix.count() > 0


def test_no_documents_make_no_mix(spark):
    folder = write(spark, [], "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_clean_texts_fit_their_languages(spark):
    draw = random.Random(4)
    text = lambda letters: " ".join("".join(draw.choices(letters, k=6)) for _ in range(60))
    rows = [(n, text("abcdefgh" if n % 2 else "stuvwxyz"), "en" if n % 2 else "de", "s", 1) for n in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.count() == 80
