"""Finds each language's strongest collocations: phrases whose parts occur together more than alone.

A phrase of a words, cut into a first part found l times and a rest found r times, scores
2a / (l + r) at that cut; its lowest cut counts.  Phrases grow from the left, a word
at a time, by passes over the corpus:

* a phrase can't be frequent unless the phrases without its last and its first word are,
  so a pass counts only runs of which both are;
* every phrase that begins with a prefix found f times, whose first word is found w times,
  scores 2f / (w + f) at most.  This bound falls as phrases grow.

A phrase is settled when the phrases one word longer are counted, as only these can
replace it.  The settled phrases that remain give a language a lowest score of interest,
and the last pass, which has by far the most phrases to offer, expands only the prefixes
whose bound reaches it.  What is left out can neither be listed nor replace a phrase that is.

Tasks know the phrases worth expanding from a table of bits of a fixed size: hash collisions
cost some more counting, and a corpus of any size costs no more memory.  Words and phrases are
told apart by 64-bit hashes; text is compared when words are counted.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.words import WordHasher, byte_set, byte_slices, mix
from ledgerloom.operators.staging import Staging

BREAKS = b".,;:!?\n\v\f\r"
SCALE = 2_000_000                # scores are whole numbers
TABLE_BITS = 27                  # a table of 2**27 bits takes 16 MB
MOST_HELD = 4_000_000            # runs a task gathers before it adds them up


def _add_up(keys: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """How often each key occurs, and the columns' values where it occurs first."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return np.diff(np.append(first, len(keys))), [c[order[first]] for c in columns]


def _spoken(batch: pa.RecordBatch) -> Iterator[tuple]:
    """``(raw, starts, stops, words, pieces, owner)`` for slices of a batch of texts and the hashes of their languages."""
    hasher, breaks = WordHasher(separators=b" \t" + BREAKS), byte_set(BREAKS)
    languages = batch.column(0).to_numpy().view(np.uint64)
    for first, _, raw, ends in byte_slices(batch.column(1)):
        starts, stops, words = hasher.spans(raw, ends)
        owner = np.searchsorted(ends, starts, "right") - 1 + first
        # numbers that change at a break and at a text's end
        pieces = np.cumsum(breaks[raw])[starts] + owner if len(starts) else owner
        yield raw, starts, stops, mix(words ^ languages[owner]), pieces, owner


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column(2)
        for raw, starts, stops, words, _, owner in _spoken(batch):
            n, (key, start, stop, text) = _add_up(words, [words, starts, stops, owner])
            lower = raw.tobytes().lower()
            spelled = [lower[a:b] for a, b in zip(start.tolist(), stop.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), names.take(pa.array(text)), pa.array(spelled, pa.binary()), pa.array(n)],
                ["key", "lang", "word", "n"])


def _marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the table holds a bit for each key."""
    at = keys >> np.uint64(64 - TABLE_BITS)
    return (table[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def phrase_columns(size: int) -> list[str]:
    """Names for the hashes of a phrase, its words and its parts: ``p_1_3`` has words 1 to 3."""
    return [f"p_{a}_{b}" for a in range(1, size + 1) for b in range(a, size + 1) if a == 1 or b == size or a == b]


def _count_phrases(size: int, frequent: Callable, wanted: Callable | None):
    """Counts runs of ``size`` words whose two shorter runs are frequent and, if asked, one of them wanted."""
    names = phrase_columns(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, worth = frequent(), wanted and wanted()
        held: list[list[np.ndarray]] = []

        def added() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*held)]
            n, found = _add_up(columns[names.index(f"p_1_{size}")], columns)
            return pa.RecordBatch.from_arrays([*(pa.array(c.view(np.int64)) for c in found), pa.array(n)], [*names, "n"])

        for batch in batches:
            for _, _, _, words, pieces, _ in _spoken(batch):
                if len(words) < size:
                    continue
                runs = [words]                  # runs[k][i]: the k + 1 words from place i on
                for k in range(1, size):
                    runs.append(mix(runs[-1][:-1] * np.uint64(3) + words[k:] + np.uint64(k)))
                left, right = runs[size - 2][:-1], runs[size - 2][1:]
                good = (pieces[size - 1:] == pieces[:len(pieces) - size + 1]) & _marked(often, left)
                at = np.flatnonzero(good)
                at = at[_marked(often, right[at])]
                if worth is not None:
                    at = at[_marked(worth, left[at]) | _marked(worth, right[at])]
                held.append([runs[b - a][at + a - 1] for a, b in (map(int, c.split("_")[1:]) for c in names)])
                if sum(len(h[0]) for h in held) > MOST_HELD:
                    yield added()
                    held.clear()
        if held:
            yield added()
    return run


def _bit_table(keys: DataFrame) -> Callable[[], np.ndarray]:
    """A table of bits, 16 MB at most, with the bit of every ``key`` set, sent to all executors once."""
    at = F.shiftrightunsigned("key", 64 - TABLE_BITS)
    longs = keys.groupBy(F.shiftright(at, 6).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(at, F.lit(64)).cast("int"))).alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[longs.column("at").to_numpy()] = longs.column("bits").to_numpy()
    shared = keys.sparkSession.sparkContext.broadcast(table.view(np.uint64))
    return lambda: shared.value


def _with_scores(phrases: DataFrame, counts: DataFrame, size: int) -> DataFrame:
    """Adds the lowest cut's ``k``, ``l``, ``r`` and ``score``."""
    whole = f"p_1_{size}"
    cuts = phrases.select(whole, "n", F.explode(F.array(*(
        F.struct(F.lit(k).alias("k"), F.col(f"p_1_{k}").alias("first"), F.col(f"p_{k + 1}_{size}").alias("rest"))
        for k in range(1, size)))).alias("cut")).select(whole, "n", "cut.*")
    found = (cuts.join(counts.select(F.col("key").alias("first"), F.col("n").alias("l")), "first")
             .join(counts.select(F.col("key").alias("rest"), F.col("n").alias("r")), "rest"))
    lowest = found.withColumn("score", _score(F.col("n"), F.col("l") + F.col("r"))).groupBy(whole).agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return phrases.join(lowest, whole).select(*phrases.columns, "cut.*")


def _score(together: Column, apart: Column) -> Column:
    """``SCALE * together / apart`` rounded down; the product may exceed 64 bits."""
    return F.call_function("div", together.cast("decimal(20,0)") * F.lit(SCALE), apart.cast("decimal(20,0)"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 4,
                 least: int = 30, top: int = 2000, same_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    Texts are cut at the marks ``.,;:!?`` and line ends; words are what blanks and tabs
    separate, A-Z lower-cased.  Phrases have 2 to ``longest`` words (3 at least) and occur
    ``a >= least`` times, overlaps included.  One that a longer phrase contains is left out if
    that occurs at least ``same_percent`` hundredths as often.  ``l`` and ``r`` are the counts
    of both parts at the lowest-scoring cut (the first of equals), ``n`` all words of the language.
    Equal scores rank by ``a``, then by the phrase.  A null language is ``und``, a null
    text is empty, repeated rows count as often as they occur, other columns are ignored.
    """
    stage = Staging(docs.sparkSession, "collocations")
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(F.xxhash64(lang).alias("_language"), F.col(text_col).cast("string").alias("_text"), lang.alias("_lang"))
    spoken = texts.select("_language", "_text")

    words = stage.keep(texts.mapInArrow(_count_words, "key long, lang string, word binary, n long")
                       .groupBy("key", "lang", "word").agg(F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    counts = words.where(F.col("n") >= least).select("key", "n", "key", "lang").toDF("key", "n", "p_1_1", "lang")
    counts = stage.keep(counts)
    clash = words.join(counts.select("key"), "key").groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    if not clash.isEmpty():
        raise ValueError("two words have the same 64-bit hash")
    languages = counts.select(F.col("key").alias("p_1_1"), "lang", F.col("n").alias("first_n"))

    shorter, all_counts = counts, counts.select("key", "n")
    remaining, settled = None, None          # phrases no longer one replaces; their lowest score of interest
    for size in range(2, longest + 1):
        whole = f"p_1_{size}"
        worth = None
        if settled is not None and size == longest:
            prefixes = shorter.join(languages, "p_1_1").join(settled, "lang", "left")
            bound = _score(F.col("n"), F.col("first_n") + F.col("n"))
            worth = _bit_table(prefixes.where(bound >= F.coalesce("enough", F.lit(0))).select("key"))
        names = phrase_columns(size)
        schema = ", ".join(f"{c} long" for c in [*names, "n"])
        grown = stage.keep(
            spoken.mapInArrow(_count_phrases(size, _bit_table(shorter.select("key")), worth), schema)
            .groupBy(whole).agg(*(F.min(c).alias(c) for c in names if c != whole), F.sum("n").alias("n"))
            .where(F.col("n") >= least).withColumn("key", F.col(whole)))
        if size > 2:                         # the shorter phrases are settled now
            inside = grown.select(F.explode(F.array(f"p_1_{size - 1}", f"p_2_{size}")).alias("key"), F.col("n").alias("_n"))
            replaced = inside.groupBy("key").agg(F.max("_n").alias("_n"))
            kept = (scored.join(replaced, "key", "left")
                    .where(F.col("_n").isNull() | (100 * F.col("_n") < same_percent * F.col("n"))).drop("_n"))
            remaining = _common(kept) if remaining is None else remaining.unionByName(_common(kept), allowMissingColumns=True)
            remaining = stage.keep(remaining)
            settled = _lowest_of_interest(remaining, top)
        scored = stage.keep(_with_scores(grown, all_counts, size).join(languages.drop("first_n"), "p_1_1"))
        all_counts = all_counts.unionByName(grown.select("key", "n"))
        shorter = grown
    remaining = remaining.unionByName(_common(scored), allowMissingColumns=True)

    listed = remaining.join(F.broadcast(_lowest_of_interest(remaining, top)), "lang").where("score >= enough")
    spelled = words.select("key", F.col("word").cast("string").alias("_word"))
    for k in range(1, longest + 1):
        listed = listed.join(spelled.toDF(f"p_{k}_{k}", f"_word_{k}"), f"p_{k}_{k}", "left")
    phrase = F.concat_ws(" ", *(f"_word_{k}" for k in range(1, longest + 1)))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("n").desc(), "phrase")
    ranked = (listed.withColumn("phrase", phrase).withColumn("rank", F.row_number().over(order).cast("long"))
              .where(F.col("rank") <= top))
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")


def _common(phrases: DataFrame) -> DataFrame:
    """The columns that phrases of every length have, and their words."""
    words = [c for c in phrases.columns if c.startswith("p_") and reduce(operator.eq, c.split("_")[1:])]
    return phrases.select("lang", "n", "l", "r", "score", *words)


def _lowest_of_interest(phrases: DataFrame, top: int) -> DataFrame:
    """For each language with ``top`` phrases or more, the score of the last of them; for others 0."""
    best = Window.partitionBy("lang").orderBy(F.col("score").desc())
    return (phrases.select("lang", "score").withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= top)
            .groupBy("lang").agg(F.when(F.max("_rank") == top, F.min("score")).otherwise(F.lit(0)).alias("enough")))
