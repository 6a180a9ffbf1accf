"""Near-duplicate documents by similarity sketches, banding and exact checks.

A document is the set of its word shingles.  Its sketch has a fixed number of
coordinates: in each round every shingle is hashed into one coordinate, the
earliest and then smallest value wins it, and rounds go on until no coordinate
is empty.  A last series of rounds offers every shingle to each coordinate in
turn, so even a one-word text gets a full sketch.  Two sketches agree in a
coordinate with a probability equal to the Jaccard similarity of their sets.

Coordinates are joined into bands.  Sets that share a band are candidates, and
a candidate pair counts as a link only when its whole sets pass the threshold.
Groups are never expanded into all pairs:

* equal sets are first reduced to one representative;
* every member of a shared band is compared with one member, drawn by a hash of its id, so
  that the bands of a large group mostly draw the same few;
* members that are then in another component than most of their band are compared
  with a few more of its members;
* only members still apart are compared with all members outside their component.

So no candidate link between two components stays unchecked, while the members
of a large group cost one or a few comparisons each.  Documents that only quote the
same passage can share a band too, and so do the members of a large group that are
all a little less similar than a link asks for.  The last two steps therefore first
compare the parities of both sets: one bit for each of 2,048 buckets, set if an odd
number of shingles falls there.  Every bit in which they differ stands for a shingle that
only one of both sets has, so a pair that differs in more bits than linked sets have
such shingles is left out, and no link is lost.

With 32 bands of 5 coordinates, two sets of similarity 0.8 share no band with a
probability of 3 in a million.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import distinct_per_text, hashed_words, mix, shingles
from ledgerloom.operators.graph import component_labels
from ledgerloom.operators.staging import Staging

BANDS = 32
BAND_SIZE = 5
SAMPLED_MEMBERS = 16
PARITY_LONGS = 32                          # 2,048 buckets
SET_SCHEMA = "id long, shingle_set binary, parity array<long>"
SKETCH_SCHEMA = "id long, n_shingles long, digest_a long, digest_b long, bands array<long>"
_ROUND_SHIFT = np.uint64(54)               # up to 1,023 rounds
_VALUE_MASK = np.uint64((1 << 54) - 1)


def sketch(values: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each non-empty set of hashes."""
    sets = len(bounds) - 1
    out = np.full(sets * size, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    for turn in range(2 * size):
        hashed = mix(values ^ mix(np.full(1, turn + 1, np.uint64)))
        value = (np.uint64(turn) << _ROUND_SHIFT) | (hashed & _VALUE_MASK)
        if turn < size:
            place = ((hashed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
            value = (np.uint64(turn) << _ROUND_SHIFT) | (mix(hashed) & _VALUE_MASK)
        else:
            place = turn - size
        np.minimum.at(out, owner * size + place, value)
        empty = (out.reshape(sets, size) == np.iinfo(np.uint64).max).any(axis=1)
        if not empty.any():
            break
        left = empty[owner]
        values, owner = values[left], owner[left]
    return out.reshape(sets, size)


def parities(shingle_set: np.ndarray) -> np.ndarray:
    """For each of 64 * ``PARITY_LONGS`` buckets a bit: whether an odd number of the hashes falls there."""
    buckets = 64 * PARITY_LONGS
    odd = np.bincount((shingle_set % np.uint64(buckets)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def differing_parities(a: str, b: str) -> Column:
    """In how many buckets two columns of parities differ."""
    return reduce(operator.add, (F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(PARITY_LONGS)))


def _sketch_batches(shingle_words: int, bands: int, band_size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, last, bounds, words in hashed_words(batch.column(1)):
                values, ends = distinct_per_text(*shingles(words, bounds, shingle_words))
                sizes = np.diff(ends)
                full = sizes > 0
                digests = np.zeros((2, len(sizes)), np.uint64)
                keys = np.zeros((int(full.sum()), bands), np.uint64)
                if len(keys):
                    starts = ends[:-1][full]
                    for row, salt in zip(digests, (0x5BD1E995, 0xC2B2AE35)):
                        row[full] = np.add.reduceat(mix(values ^ np.uint64(salt)), starts)
                    coords = sketch(values, np.append(starts, len(values)), bands * band_size)
                    for k in range(band_size):
                        keys = mix(keys * np.uint64(3) + coords[:, k::band_size])
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(full) * bands).astype(np.int32), keys.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, last - first), pa.array(sizes),
                     *(pa.array(d.view(np.int64)) for d in digests), lists],
                    ["id", "n_shingles", "digest_a", "digest_b", "bands"])
    return run


def _set_batches(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, bounds, words in hashed_words(batch.column(1)):
                values, ends = distinct_per_text(*shingles(words, bounds, shingle_words))
                sets = [values[a:b] for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array([s.tobytes() for s in sets], pa.binary()),
                     pa.array([parities(s) for s in sets], pa.list_(pa.int64()))],
                    ["id", "shingle_set", "parity"])
    return run


def _similar(percent: int):
    """Keeps the pairs whose sets reach the similarity; both sets are sorted and distinct."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("set_a"), batch.column("set_b")
            linked = np.zeros(len(batch), bool)
            for i in range(len(batch)):
                x = np.frombuffer(a[i].as_buffer(), np.uint64)
                y = np.frombuffer(b[i].as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked[i] = 100 * common >= percent * (len(both) - common)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked))
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80,
                    bands: int = BANDS, band_size: int = BAND_SIZE) -> DataFrame:
    """``(id, n_shingles, component_id)`` for each row of ``docs``.

    ``docs`` needs a long id column and a text column; others are ignored.
    Letters A-Z are lower-cased.  Two documents are linked when their sets'
    intersection is at least ``percent`` hundredths of their union;
    ``component_id`` is the smallest id reachable over links, the document's
    own if it has none.  A null, empty or blank text has 0 shingles and no
    links.  Repeated rows are returned as often as they occur.  A row without
    an id has no links and a null ``component_id``.
    """
    spark = docs.sparkSession
    stage = Staging(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stage.keep(texts.mapInArrow(
        _sketch_batches(shingle_words, bands, band_size), SKETCH_SCHEMA))
    named = sketches.where("id IS NOT NULL AND n_shingles > 0")

    same = ["n_shingles", "digest_a", "digest_b"]
    classes = stage.keep(named.groupBy(*same).agg(
        F.min("id").alias("rep"), F.min_by("bands", "id").alias("bands")))
    copies = (named.select("id", *same).join(classes.select(*same, "rep"), same)
              .where("id != rep").select("id", "rep"))

    # a band is one key: its number and its hash in one long
    band_keys = F.transform("bands", lambda value, band: F.xxhash64(band, value))
    members = classes.select("rep", "n_shingles", F.explode(band_keys).alias("key"))
    shared = (members.groupBy("key").agg(F.min_by("rep", F.xxhash64("rep")).alias("pivot"),
                                        F.min("rep").alias("least"), F.max("rep").alias("last"))
              .where("least != last"))
    buckets = stage.keep(members.join(shared.select("key", "pivot"), "key"))
    involved = buckets.select(F.col("rep").alias("id")).distinct()
    sets = stage.keep(texts.join(involved, "id", "left_semi")
                      .mapInArrow(_set_batches(shingle_words), SET_SCHEMA))

    def confirmed(pairs: DataFrame) -> DataFrame:
        a = sets.select(F.col("id").alias("a"), F.col("shingle_set").alias("set_a"))
        b = sets.select(F.col("id").alias("b"), F.col("shingle_set").alias("set_b"))
        return stage.keep(pairs.join(a, "a").join(b, "b").select("a", "b", "set_a", "set_b")
                          .mapInArrow(_similar(percent), "a long, b long"))

    def unsettled(labels: DataFrame) -> DataFrame:
        """Bands whose members are not all joined yet; ``main`` is the largest part of each."""
        placed = (buckets.join(labels, buckets["rep"] == labels["node"], "left")
                  .select("key", "rep", "n_shingles", F.coalesce("component", "rep").alias("part")))
        parts = placed.groupBy("key", "part").agg(F.count(F.lit(1)).alias("n"))
        largest = parts.groupBy("key").agg(
            F.max_by("part", F.struct("n", "part")).alias("main"), F.count(F.lit(1)).alias("parts"))
        split = placed.join(largest.where("parts > 1").select("key", "main"), "key")
        return stage.keep(split.join(classes.select("rep", band_keys.alias("keys")), "rep")
                          .join(sets.select(F.col("id").alias("rep"), "parity"), "rep"))

    # linked sets have at most (100 - percent) / (100 + percent) of both sizes together apart
    alike = (100 + percent) * differing_parities("parity_a", "parity") <= (100 - percent) * (F.col("n_a") + F.col("n_shingles"))

    def apart(split: DataFrame, others: DataFrame, once: Column) -> DataFrame:
        """Pairs of a member outside the main part and one of ``others`` in another part."""
        rest = split.where("part != main").select("key", F.col("rep").alias("a"), F.col("part").alias("part_a"),
                                                  F.col("n_shingles").alias("n_a"), F.col("parity").alias("parity_a"),
                                                  F.col("keys").alias("keys_a"))
        return (rest.join(others, "key")
                .where((F.col("part_a") != F.col("part"))
                       & ((F.col("part") == F.col("main")) | (F.col("a") < F.col("rep")))
                       & (100 * F.least("n_a", "n_shingles") >= percent * F.greatest("n_a", "n_shingles"))
                       & alike & once)
                .select("a", F.col("rep").alias("b")).distinct())

    near = buckets.withColumnRenamed("rep", "a").withColumnRenamed("pivot", "b")
    labels = component_labels(confirmed(near.where("a != b").select("a", "b").distinct()), "a", "b")
    # first a few members of the main part, then whatever is still apart
    split = unsettled(labels)
    slot = F.pmod(F.xxhash64("rep", "key"), F.lit(SAMPLED_MEMBERS))
    few = split.where("part = main").groupBy("key", "main", "part", slot.alias("slot")).agg(
        *(F.min_by(c, F.xxhash64("key", "rep")).alias(c) for c in ("rep", "n_shingles", "parity")))
    # members that share several bands are paired in the first of them only
    first_shared = F.array_min(F.array_intersect("keys_a", "keys")) == F.col("key")
    for everyone in (False, True):
        if everyone:
            split = unsettled(labels)
        more = confirmed(apart(split, split, first_shared) if everyone else apart(split, few, F.lit(True)))
        if not more.isEmpty():
            # the components so far stand for their links: one row for each member
            labels = component_labels(labels.toDF("a", "b").unionByName(more), "a", "b")

    joined = classes.select("rep").join(labels, F.col("rep") == F.col("node"), "left").select(
        F.col("rep").alias("_rep"), F.coalesce("component", "rep").alias("_component"))
    own = copies.unionByName(classes.select(F.col("rep").alias("id"), "rep"))
    found = own.join(joined, own["rep"] == joined["_rep"]).groupBy("id").agg(
        F.min("_component").alias("component_id"))
    return (sketches.select("id", "n_shingles").join(found, "id", "left")
            .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
