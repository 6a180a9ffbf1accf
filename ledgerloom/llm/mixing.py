"""Mix sources to target weights by copying or leaving out whole documents.

Each source gets a target number of words; a document of the source should then
occur ``target / source size`` times, which is rarely a whole number.  The whole
part is taken as it is.  The fractions are rounded by pivotal sampling: two
documents meet, and chance moves probability from one to the other until one of
them is settled at 0 or 1; the other carries the rest into the next meeting.
Documents of similar length meet first, so the words taken stay close to the
target, while each document keeps its own probability.

The meetings form a reduction tree.  Small blocks settle all but one of their
documents in a single task each; the ones left over form the blocks of the next
level, until one document per source remains.  No block grows with the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.words import count_words
from ledgerloom.operators.staging import Staging

BLOCK = 64


def source_targets(sizes: DataFrame, weights: DataFrame, most_copies: int) -> DataFrame:
    """``(source, source_size, target)``: all words shared out by weight.

    ``sizes`` has ``source`` and ``size``, ``weights`` has ``source`` and
    ``weight`` (above 0; 0 or no row takes nothing).  No target exceeds
    ``most_copies`` times the source's size; what is cut off goes to the other
    sources by weight.  The windows run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"))
    named = weights.select(F.col("source").alias("_name"), F.col("weight").cast("double").alias("weight"))
    listed = (per_source.join(named, F.col("source").eqNullSafe(F.col("_name")), "left").drop("_name")
              .fillna(0.0, ["weight"]).withColumn("cap", most_copies * F.col("source_size")))
    # capped sources come first when ordered by the level at which they reach their cap
    order = Window.orderBy(F.col("fills_at"), F.col("source"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    usable = listed.where("weight > 0").withColumn("fills_at", F.col("cap") / F.col("weight"))
    total = listed.agg(F.sum("source_size").alias("total"))
    levels = (usable.crossJoin(F.broadcast(total))     # the total is one row
              .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                          / F.sum("weight").over(after))
              .withColumn("level", F.max(F.when(F.col("fills_at") >= F.col("level"), F.col("level")))
                          .over(everything)))
    shared = levels.select(F.col("source").alias("_name"), F.least(
        "cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("_target"))
    return (listed.join(shared, F.col("source").eqNullSafe(F.col("_name")), "left")
            .select("source", F.col("source_size").cast("long").alias("source_size"),
                    F.coalesce("_target", F.lit(0.0)).alias("target")))


def _meet(state: Column, other: Column, seed: int) -> Column:
    """One meeting: ``state`` holds the document still open and the ids settled at 1."""
    a, b = state["open"]["p"], other["p"]
    both = a + b
    draw = F.pmod(F.xxhash64(state["open"]["id"], other["id"], F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    # below 1 together: one takes all; otherwise one is settled at 1 and the other keeps the rest
    first_goes_on = F.when(both < 1, draw * both < a).otherwise(draw * (2 - both) >= 1 - b)
    rest = F.when(both < 1, both).otherwise(both - 1)
    on = F.when(first_goes_on, state["open"]).otherwise(other)
    done = F.when(first_goes_on, other["id"]).otherwise(state["open"]["id"])
    return F.struct(
        F.struct(on["size"].alias("size"), on["id"].alias("id"), rest.alias("p")).alias("open"),
        F.when(both < 1, state["taken"]).otherwise(F.concat(state["taken"], F.array(done))).alias("taken"))


def settle_fractions(units: DataFrame, seed: int = 0) -> DataFrame:
    """Ids taken out of ``units`` (``source``, ``id``, ``size``, ``p`` between 0 and 1).

    ``id`` is unique.  Each id is taken with probability ``p``, and each
    source's number of ids taken is its sum of ``p`` rounded up or down.
    """
    stage = Staging(units.sparkSession, "mixing")
    taken, level = [], 0
    while True:
        # lengths in the same class meet first: a quarter of an octave, then wider classes
        size_class = F.floor(F.log2(F.col("size") + 1) * 4 / 4**level) if level < 4 else F.lit(0)
        classed = units.withColumn("class", size_class.cast("int"))
        counts = classed.groupBy("source", "class").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
        counts = counts.withColumnsRenamed({"source": "_source", "class": "_class"})
        blocks = (classed.join(counts, F.col("source").eqNullSafe(F.col("_source"))
                               & (F.col("class") == F.col("_class")))
                  .withColumn("block", F.pmod(F.xxhash64("id", F.lit(seed + level)), "blocks"))
                  .groupBy("source", "class", "block")
                  .agg(F.array_sort(F.collect_list(F.struct("size", "id", "p"))).alias("members")))
        start = F.struct(F.col("members")[0].alias("open"), F.array().cast("array<long>").alias("taken"))
        settled = stage.keep(blocks.select("source", F.aggregate(
            F.slice("members", F.lit(2), F.size("members")), start,
            lambda state, other: _meet(state, other, seed + level)).alias("end")))
        taken.append(settled.select(F.explode("end.taken").alias("id")))
        units = settled.select("source", "end.open.*")
        if level >= 4 and not units.groupBy("source").count().where("count > 1").limit(1).count():
            break
        if level < 4 and units.count() <= units.select("source").distinct().count():
            break
        level += 1
    draw = F.pmod(F.xxhash64("id", F.lit(seed - 1)), F.lit(1 << 52)) / float(1 << 52)
    taken.append(units.where(draw < F.col("p")).select("id"))
    out = taken[0]
    for more in taken[1:]:
        out = out.unionByName(more)
    return out


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", most_copies: int = 3, seed: int = 0) -> DataFrame:
    """How often to take each document: ``(id, source, size, source_size, target, copies)``.

    ``size`` is the number of words, 0 for a null text.  ``weights`` gives the
    sources' weights (see ``source_targets``).  A null source is a source of its
    own.  Rows that share an id and a source stand for one document: they get the
    same number of copies, and each is returned.  The same input and seed give the
    same mix on every run.
    """
    stage = Staging(docs.sparkSession, "mixing-sizes")
    sizes = stage.keep(docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"),
                                   count_words(F.col(text_col)).alias("size")))
    targets = stage.keep(source_targets(sizes, weights, most_copies))
    per_source = (targets.withColumn("times", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                                     .otherwise(F.lit(0.0)))
                  .withColumn("whole", F.floor(F.col("times") + 1e-9))
                  .withColumn("p", F.greatest(F.lit(0.0), F.col("times") - F.col("whole")))
                  .withColumnRenamed("source", "_source"))
    rows = sizes.join(per_source, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    # one key for an id in a source, so that the same id in two sources is two documents
    keyed = rows.withColumn("key", F.xxhash64("id", F.coalesce("source", F.lit("")), F.col("source").isNull()))
    units = (keyed.where("p > 0 AND size > 0").groupBy(F.col("key").alias("id"))
             .agg(F.first("source").alias("source"), F.sum("size").alias("size"), F.first("p").alias("p")))
    extra = settle_fractions(units, seed).select(F.col("id").alias("key"), F.lit(1).alias("extra"))
    return keyed.join(extra, "key", "left").select(
        "id", "source", "size", "source_size", "target",
        (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies"))
