"""Document quality rules as a cascade that asks the cheapest telling rule first.

A document is kept if no rule rejects it, so the order of the rules changes the
cost and never the verdict.  On a sample, each rule's running time and share of
rejected rows are measured; the rules are then chained by rejections per second,
and a document that one rule rejects is not shown to the next.

All counts are taken over whole texts.
"""

from __future__ import annotations

from collections.abc import Mapping
from time import perf_counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import let, shingle_hashes, word_list

WINDOW = 5                      # words in a window that counts as repeated
SYMBOL = "[#*$%&|<>]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """Number of words inside windows of ``size`` words that occur twice or more in the array."""
    def places(found: Column) -> Column:
        # neighbours with the same hash; the later one names the earlier one's place too
        pairs = F.transform(found, lambda x, i: F.when(
            x["h"] == F.get(found, i - 1)["h"], F.array(F.get(found, i - 1)["at"], x["at"])))
        return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))

    def covered(at: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(at, start, lambda s, x: F.struct(
            (x + size).alias("end"), (s["n"] + x + size - F.greatest(s["end"], x)).alias("n")), lambda s: s["n"])

    def count(hashes: Column) -> Column:
        numbered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(numbered, lambda found: let(places(found), covered)))

    return let(shingle_hashes(words, size), count)


def text_counts(text: Column) -> Column:
    """A struct of the ``COUNTS`` of a text, all 0 for a null one.

    ``word_chars`` is the number of characters in words, ``n_dup_lines`` the
    lines with a word that equal an earlier line.
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    per_words = let(word_list(text), lambda words: F.struct(
        F.size(words).alias("n"), repeated_words(words).alias("repeated")))
    return let(per_words, lambda w: F.struct(
        w["n"].cast("long").alias("n_words"),
        F.length(F.regexp_replace(whole, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.regexp_count(whole, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        w["repeated"].cast("long").alias("n_repeat_words")))


def default_rules(text: Column) -> dict[str, Column]:
    """Conditions that reject a text; they may also name the ``COUNTS``."""
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    words = F.col("n_words")
    return {
        "symbols": 10 * F.col("n_symbols") > words,
        "odd word length": (F.col("word_chars") > 20 * words) | (F.col("word_chars") < 2 * words),
        "exclamations": 4 * count("!") > words,
        "capitals": 2 * count(r"\p{Lu}") > F.col("word_chars"),
        "digits": 2 * count("[0-9]") > F.col("word_chars"),
    }


def order_rules(sample: DataFrame, rules: Mapping[str, Column]) -> list[str]:
    """Names of the rules by rejected sample rows per second, most first."""
    worth = {}
    for name, rejects in rules.items():
        began = perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        worth[name] = rejected / (perf_counter() - began)
    return sorted(rules, key=lambda name: (-worth[name], name))


def apply_quality_rules(docs: DataFrame, text_col: str = "text", rules: Mapping[str, Column] | None = None,
                        sample_rows: int = 2000) -> DataFrame:
    """``docs`` with the ``COUNTS``, ``base_failed`` and ``kept`` in place of any such columns.

    ``base_failed`` marks texts of fewer than 10 words (null and empty ones too)
    or with over 20 % repeated words.  ``kept`` is false for them and for every
    text that one of ``rules`` rejects.  Only the order of the rules is taken
    from the first ``sample_rows`` rows.
    """
    text = F.col(text_col)
    rules = default_rules(text) if rules is None else rules
    counted = (docs.drop(*COUNTS, "base_failed", "kept").withColumn("_counts", text_counts(text))
               .withColumns({name: F.col("_counts")[name] for name in COUNTS}).drop("_counts"))
    sample = counted.select(text_col, *COUNTS).limit(sample_rows).persist()
    sample.count()
    order = order_rules(sample, rules)
    sample.unpersist()
    passes = F.lit(True)
    for name in reversed(order):        # a later rule is asked only if the earlier ones accept
        passes = F.when(F.coalesce(rules[name], F.lit(False)), False).otherwise(passes)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(passes)))
