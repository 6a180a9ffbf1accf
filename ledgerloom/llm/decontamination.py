"""Find benchmark items quoted in documents.

A quote is a window of a document, as long as the item, whose word shingles are
nearly the item's.  Such a window shares at least one shingle with the item, so
windows are laid only where a shingle of an item occurs, aligned with its place in
the item.  If a share of the item's shingles must be in the window, only the others can
be missing; so of any shingles that are one more than may be missing, the window holds
at least one.  Each item is therefore looked up by that many of its shingles, those that
the fewest items have, and no similar pair is lost.
The pairs found are then compared exactly, by the weighted Jaccard similarity of their shingles (a shingle
weighs as often as it occurs).

Words are runs of ASCII letters, digits and characters beyond ASCII, in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import let, shingle_hashes
from ledgerloom.operators.staging import Staging


def plain_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[^\x00-/:-@\[-`{-\x7F]+"), F.lit(0))


def weighted_shingles(words: Column, size: int) -> Column:
    """Shingles as text, each with the number of equal ones before it, so that a set keeps the weights."""
    all_ = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - size),
                                    lambda i: F.array_join(F.slice(words, i + 1, F.lit(size)), " ")))
    return let(all_, lambda s: F.transform(s, lambda x, i: F.struct(
        x.alias("shingle"), (i + 1 - F.array_position(s, x)).alias("earlier"))))


def _quotes(docs: DataFrame, items: DataFrame, id_col: str, text_col: str, item_col: str, item_text_col: str,
            shingle_words: int, percent: int) -> DataFrame:
    """``find_quotes`` with the hash of each document's text, which tells rows without an id apart."""
    stage = Staging(docs.sparkSession, "decontamination")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"), F.col(text_col).alias("text"))
    listed = stage.keep(items.select(F.col(item_col).alias("item"), plain_words(F.col(item_text_col)).alias("words"))
                        .where(F.size("words") >= shingle_words)
                        .withColumn("size", F.size("words")))
    anchors = stage.keep(listed.select("size", F.posexplode(shingle_hashes(F.col("words"), shingle_words)).alias("offset", "hash"))
                         .distinct())

    found = (texts.select("id", "print", plain_words(F.col("text")).alias("words"))
             .select("id", "print", F.size("words").alias("n"),
                     F.posexplode(shingle_hashes(F.col("words"), shingle_words)).alias("at", "hash"))
             .join(anchors, "hash"))
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.col("n") - F.col("size")))
    places = stage.keep(found.groupBy("id", "print").agg(F.collect_set(F.struct(start.alias("start"), "size")).alias("places"))
                        .withColumnsRenamed({"id": "_id", "print": "_print"}))
    windows = (texts.join(places, F.col("id").eqNullSafe(F.col("_id")) & (F.col("print") == F.col("_print")))
               .select("id", "print", plain_words(F.col("text")).alias("words"), F.explode("places").alias("p"))
               .select("id", "print", F.col("p.start").alias("start"), F.col("p.size").alias("size"),
                       F.slice("words", F.col("p.start") + 1, F.col("p.size")).alias("window")))
    windows = stage.keep(windows.withColumn("hashes", F.array_distinct(shingle_hashes(F.col("window"), shingle_words))))

    # the rarest shingles of each item, one more than a similar window may lack
    held = listed.select("item", "words", "size", F.explode(F.array_distinct(shingle_hashes(F.col("words"), shingle_words))).alias("hash"))
    spread = held.groupBy("hash").agg(F.count("*").alias("n_items"))
    lacking = F.floor((F.col("size") - shingle_words + 1) * (100 - percent) / 100).cast("int")
    rare = (held.join(spread, "hash").groupBy("item", "words", "size")
            .agg(F.sort_array(F.collect_set(F.struct("n_items", "hash"))).alias("all"))
            .withColumn("rare", F.slice(F.col("all.hash"), F.lit(1), lacking + 1)).drop("all"))
    # a pair that shares several of them is compared once, at the first
    near = (windows.select("*", F.explode("hashes").alias("hash"))
            .join(rare.select("*", F.explode("rare").alias("hash")), ["size", "hash"])
            .where(F.get(F.array_intersect("rare", "hashes"), F.lit(0)) == F.col("hash")))
    common = F.size(F.array_intersect(weighted_shingles(F.col("window"), shingle_words),
                                      weighted_shingles(F.col("words"), shingle_words)))
    # a document shorter than the item has a shorter window
    total = F.size("window") + F.size("words") - 2 * (shingle_words - 1)
    return stage.keep(
        near.select("id", "print", "item", "start", "size", common.alias("common"), total.alias("total"))
        .where(100 * F.col("common") >= percent * (F.col("total") - F.col("common")))
        .groupBy("id", "print", "item", "size").agg(F.max(F.struct("common", -F.col("start"), "total")).alias("best"))
        .select("id", "print", "item", (-F.col("best.col2")).alias("start"), "size",
                (F.col("best.common") / (F.col("best.total") - F.col("best.common"))).alias("similarity")))


def find_quotes(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                item_col: str = "item_id", item_text_col: str = "text",
                shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(id_col, item_col, start_word, n_words, similarity)``, one row per document and item quoted.

    The place is that of the most similar window, the first one if several are
    equal.  Null texts quote nothing.  Items with fewer than ``shingle_words``
    words are too short to tell a quote from chance and are not looked for.
    Repeated rows are reported once; a document without an id is reported with a
    null one.
    """
    found = _quotes(docs, items, id_col, text_col, item_col, item_text_col, shingle_words, percent)
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), F.col("start").alias("start_word"),
                        F.col("size").alias("n_words"), "similarity")


def drop_quoting(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text",
                 shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that quote an item."""
    found = _quotes(docs, items, id_col, text_col, item_col, item_text_col, shingle_words, percent)
    quoting = found.select(F.col("id").alias("_quoting_id"), F.col("print").alias("_quoting_print")).distinct()
    same = F.col(id_col).eqNullSafe(F.col("_quoting_id")) & (F.xxhash64(text_col) == F.col("_quoting_print"))
    return docs.join(quoting, same, "left_anti")
