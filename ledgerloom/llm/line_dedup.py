"""Remove runs of lines that other documents hold as well.

Hashes of a text's lines choose where chunks start.  Under one rule a chunk starts at a
line whose salted hash is smaller than that of the next line, and holds both.  So
whether a chunk starts there depends on its own lines alone, not on what surrounds
them, and a repeated run is cut alike wherever it stands.  Four rules together start
a chunk at 15 of 16 lines, and what they find is united: most of a repeated run goes
even if it has only two or three lines.

Chunks are compared by hash across all documents; those found again are then
compared byte by byte, and each is kept only where it occurs first.  A line that
belongs to a chunk that is kept stays too.

Only hashes and places are shuffled to find repeats.  The texts move twice: once
to the documents that hold repeats, and never as pairs of documents.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import let
from ledgerloom.operators.staging import Staging

KEY = ["id", "print"]
RULES = 4
WITH_WORD = r"[^\x20\x09-\x0D]"


def chunk_places(text: Column, with_lines: bool = False) -> Column:
    """``(start, stop, hash)`` of the chunks of a text, ``stop`` excluded.

    Lines without a word start no chunk; those between a chunk's two lines belong to it.
    With ``with_lines``, every line with a word is also listed by itself.
    """
    def run(lines: Column, start: Column, stop: Column) -> Column:
        return F.struct(start.alias("start"), stop.alias("stop"), F.xxhash64(F.slice(lines, start + 1, stop - start)).alias("hash"))

    def chunks(lines: Column, places: Column) -> Column:
        hashes = F.transform(places, lambda i: F.xxhash64(F.get(lines, i)))

        def starts(h: Column, k: Column) -> Column:
            rules = (F.xxhash64(F.get(h, k), F.lit(rule)) < F.xxhash64(F.get(h, k + 1), F.lit(rule)) for rule in range(RULES))
            return reduce(operator.or_, rules)
        chosen = let(hashes, lambda h: F.filter(F.sequence(F.lit(0), F.size(h) - 2), lambda k: starts(h, k)))
        found = F.when(F.size(places) > 1, F.transform(chosen, lambda k: let(F.get(places, k), lambda start: let(
            F.get(places, k + 1) + 1, lambda stop: run(lines, start, stop)))))
        return F.concat(found, F.transform(places, lambda i: run(lines, i, i + 1))) if with_lines else found
    return let(F.split(text, "\n"), lambda lines: let(
        F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.get(lines, i).rlike(WITH_WORD)),
        lambda places: chunks(lines, places)))


def _covered(spans: Column) -> Column:
    """The different places of all lines in some chunks."""
    return F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["stop"] - 1))))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep_near_copies: bool = False) -> DataFrame:
    """``docs`` without repeated chunks, plus ``n_lines`` and ``n_removed`` (lines).

    The first occurrence of a chunk, by id and then place, stays.  Texts of one
    line and chunks of blank lines are never removed.  With ``keep_near_copies``, a
    document is left as it is if more than half of its lines are repeats first held by one
    earlier document, and are more than half of that one's lines as well: an operator
    that decides over whole documents can then still see that it is a copy.

    A null text stays null with 0 lines.  A row without an id is never changed.
    Rows with the same id and text count as one document and stay alike.
    Columns named ``n_lines`` or ``n_removed`` are replaced.
    """
    spark = docs.sparkSession
    stage = Staging(spark, "line-dedup")
    docs = docs.drop("n_lines", "n_removed")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"), F.xxhash64(text_col).alias("print"))
    chunks = stage.keep(rows.where("id IS NOT NULL AND text IS NOT NULL")
                        .select(*KEY, F.size(F.split("text", "\n")).alias("n_lines"), F.explode(chunk_places(F.col("text"), keep_near_copies)).alias("c"))
                        .select(*KEY, "n_lines", "c.*"))
    place = F.struct("id", "print", "start", "n_lines")
    repeated = (chunks.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where("first != last").select("hash", "first"))

    def spans(repeats: DataFrame) -> DataFrame:
        """The repeated chunks of each document, and whether it is a near copy."""
        stays = place == F.col("first")
        by_source = (chunks.join(repeats, "hash").repartition(*KEY)
                     .groupBy(*KEY, "n_lines", F.col("first.id").alias("source"), F.col("first.print").alias("source_print"))
                     .agg(F.collect_set(F.struct("start", "stop", "hash", stays.alias("stays"))).alias("spans"),
                          F.max("first.n_lines").alias("source_lines")))
        copied = (2 * F.size(_covered(F.col("spans"))) > F.greatest("n_lines", "source_lines")) & (
            F.struct("source", "source_print") != F.struct(*KEY))
        runs = F.filter("spans", lambda s: s["stop"] - s["start"] > 1)       # a line alone shows copies, but is never cut
        return by_source.groupBy(*KEY).agg(F.flatten(F.collect_list(runs)).alias("spans"), F.max(copied).alias("copied"))

    marked = stage.keep(rows.join(spans(repeated), KEY, "left").select("row", "spans", "copied"))

    # equal hashes must mean equal bytes; chunks for which they don't are left alone
    text = F.col("row")[text_col]
    found = (marked.where("spans IS NOT NULL").select(F.split(text, "\n").alias("lines"), F.explode("spans").alias("s"))
             .select("s.hash", F.array_join(F.slice("lines", F.col("s.start") + 1, F.col("s.stop") - F.col("s.start")), "\n").alias("chunk")))
    unlike = (found.groupBy("hash").agg(F.min("chunk").alias("a"), F.max("chunk").alias("b"))
              .where("a != b").select("hash"))
    unlike = stage.keep(unlike)
    if not unlike.isEmpty():
        marked = rows.join(spans(repeated.join(unlike, "hash", "left_anti")), KEY, "left").select("row", "spans", "copied")

    gone = F.array_except(_covered(F.filter("spans", lambda s: ~s["stays"])), _covered(F.filter("spans", lambda s: s["stays"])))
    if keep_near_copies:
        gone = F.when(~F.col("copied"), gone)
    n_lines = F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n")))
    counted = marked.select("row", gone.alias("gone"), n_lines.alias("n_lines"))
    left = let(F.split(text, "\n"), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone"), lambda i: F.get(lines, i)))
    new_text = F.when(F.size("gone") > 0, F.array_join(left, "\n")).otherwise(text)
    return counted.select(
        *(new_text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns),
        F.col("n_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"))
