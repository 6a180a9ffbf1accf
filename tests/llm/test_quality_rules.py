"""Text counts against plain Python, and verdicts that do not depend on the rules' order."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ledgerloom.llm.quality_rules import apply_quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_counts_equal_plain_python(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\t", "a", "one two three four", "é𝄞 #x\x0b|y\n\n\n#x", "a " * 3000]
    for _ in range(120):
        texts.append("".join(rng.choice("abc") + rng.choice([" ", " ", "\n", "  ", "%", "\r\n", "é "])
                             for _ in range(rng.randint(1, 90))))
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "a b", "clash"), (3, "a", "clash")]
    got = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, kept string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[2:8] == expected(r["text"]), r["text"]
        assert not (r["kept"] and r["base_failed"])


def test_made_up_junk_goes_and_prose_stays(spark):
    rng = random.Random(9)
    prose = [" ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(80)) + "." for _ in range(20)]
    junk = [" | ".join(p.split()) for p in prose] + [p.upper().replace(" ", "!! ") for p in prose]
    docs = spark.createDataFrame([(p, True) for p in prose] + [(p, False) for p in junk], "text string, good boolean")
    assert apply_quality_rules(docs).where("kept != good").count() == 0
    rules = {"b": F.col("text").contains("!"), "a": F.length("text") > 10**6, "null": F.lit(None).cast("boolean")}
    assert apply_quality_rules(docs, rules=rules).where(F.col("kept") == F.col("text").contains("!")).count() == 0
    assert apply_quality_rules(docs.limit(0)).count() == 0
