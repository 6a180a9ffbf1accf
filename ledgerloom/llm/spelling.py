"""Groups spelling variants: words that differ by one inserted, deleted or replaced character.

The word list of a corpus is compared with itself in dense tiles.  Words stand in
matrices of code points, once from their start and once from their end; a tile holds
the common prefix and the common suffix length of every pair of two small blocks.
Two words are one edit apart if these lengths together reach the longer word's length
minus one.

Most blocks can have no such pair.  One edit leaves two of three parts of a word as
they are, so each word is listed under every two of its parts, for its own length and
for that of a word one character longer, and only neighbours in that sorted list are
compared.  A pair counts in the part that holds its edit alone, so none is found
twice.  Words that too many others share a listing with are dealt to pairs of blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.staging import Staging

PARTS = 3
BLOCK = 128                  # rows of a tile
MOST_TOGETHER = 4096         # words of one listing that one task compares
MOST_COUNTED = 400_000       # different words a task counts before it hands them on
LETTERS = "A-Za-zÀ-ÿ"


def count_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_length: int = 6,
               typo_every: int = 0) -> DataFrame:
    """``(word, n)``: the runs of Latin letters of all texts, A-Z lower-cased, with their number.

    Runs shorter than ``least_length`` are left out.  With ``typo_every`` = m, a run loses
    its character ``h % length`` if m divides h, the CRC-32 of ``<id>:<run>``: typing
    errors that every run of the job makes in the same places, for measuring what the
    grouping finds.  A null text has no runs; a null id counts as an empty one.
    """
    letters = re.compile(f"[{LETTERS}]{{{least_length},}}")
    texts = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary").alias("_id"),
                        F.col(text_col).cast("binary").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                runs = letters.findall((text or b"").lower().decode(errors="replace"))
                if typo_every:
                    start = crc32(doc + b":")
                    for i, h in enumerate([crc32(w.encode(), start) for w in runs]):
                        if not h % typo_every:
                            at = h % len(runs[i])
                            runs[i] = runs[i][:at] + runs[i][at + 1:]
                counts.update(runs)
                if len(counts) > MOST_COUNTED:
                    yield as_batch(counts)
                    counts.clear()
        yield as_batch(counts)

    def as_batch(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          ["word", "n"])

    return (texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.length("word") >= least_length))


def _listings(words: DataFrame) -> DataFrame:
    """Each word under what is left of it without one of its parts: ``(longer, part, rest, word, n)``."""
    rows = words.withColumn("longer", F.explode(F.array(F.length("word"), F.length("word") + 1))).withColumn(
        "part", F.explode(F.array(*map(F.lit, range(PARTS)))))
    first = F.floor(F.col("longer") * F.col("part") / PARTS).cast("int")
    after = F.floor(F.col("longer") * (F.col("part") + 1) / PARTS).cast("int")
    tail = F.col("longer") - after
    rest = F.concat(F.substring("word", F.lit(1), first), F.lit("\t"),
                    F.substring("word", F.length("word") - tail + 1, tail))
    return rows.select("longer", "part", rest.alias("rest"), "word", "n")


def _points(words: list[str]) -> np.ndarray:
    """One row of code points for each word, padded with zeros."""
    width = max(map(len, words))
    points = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
    return points.astype(np.uint8) if points.max() < 256 else points


def common_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of every row of ``a`` with every row of ``b``: the number of equal values before the first other one."""
    same = np.ones((len(a), len(b)), bool)
    length = np.zeros(same.shape, np.int32)
    for k in range(min(a.shape[1], b.shape[1])):
        same &= a[:, k, None] == b[None, :, k]
        if not same.any():
            break
        length += same
    return length


def _near_in(groups: np.ndarray, blocks: np.ndarray, crossing: np.ndarray, longer: np.ndarray, part: np.ndarray,
             words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs one edit apart among rows sorted by their group."""
    from_start, from_end = _points(words), _points([w[::-1] for w in words])
    length = np.fromiter(map(len, words), np.int32, len(words))
    found = []
    for i in range(0, len(words), BLOCK):
        a = slice(i, i + BLOCK)
        for j in range(i, len(words), BLOCK):
            if groups[j] > groups[a][-1]:
                break
            b = slice(j, j + BLOCK)
            low, high = np.minimum.outer(length[a], length[b]), np.maximum.outer(length[a], length[b])
            prefix = np.minimum(common_lengths(from_start[a], from_start[b]), low)
            suffix = np.minimum(common_lengths(from_end[a], from_end[b]), low)
            near = (prefix + suffix >= high - 1) & (high == longer[a][:, None]) & (high - low <= 1)
            near &= groups[a][:, None] == groups[b][None, :]
            near &= ~crossing[a][:, None] | (blocks[a][:, None] != blocks[b][None, :])
            # the edit stands after the common prefix
            near &= ((prefix + 1) * PARTS - 1) // longer[a][:, None] == part[a][:, None]
            x, y = np.nonzero(near)
            x, y = x + i, y + j
            found.append((x[x < y], y[x < y]))
    return tuple(np.concatenate(side) for side in zip(*found))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, other, other_n)`` for both directions of each pair of ``(word, n)`` rows one edit apart.

    Words are distinct and have at least three characters.
    """
    stage = Staging(words.sparkSession, "near-words")
    listed = stage.keep(_listings(words))
    key = ["longer", "part", "rest"]
    shared = listed.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    rows = listed.join(shared, key)
    blocks = F.ceil(F.col("size") / MOST_TOGETHER).cast("int")
    block = F.pmod(F.xxhash64("word"), blocks).cast("int")
    # a crowded listing is compared block by block: within each, and for every two of them
    meeting = F.when(F.col("size") <= MOST_TOGETHER, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), blocks - 1))
    dealt = (rows.select(*key, "word", "n", block.alias("block"), F.explode(meeting).alias("other_block"))
             .select(*key, "word", "n", "block", F.least("block", "other_block").alias("low"),
                     F.greatest("block", "other_block").alias("high")))
    tile = [*key, "low", "high"]
    sorted_rows = dealt.repartition(*tile).sortWithinPartitions(*tile)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if kept is not None:
                table = pa.concat_tables([kept, table])
            starts = _group_starts(table)
            last = int(starts[-1])           # the last group may go on in the next batch
            kept = table.slice(last)
            if last:
                yield from pairs(table.slice(0, last), starts[:-1])
        if kept is not None:
            yield from pairs(kept, np.zeros(1, np.int64))

    def _group_starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(len(table), bool)
        new[0] = True
        for c in tile:
            column = table.column(c).combine_chunks()
            new[1:] |= pa.compute.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        return np.flatnonzero(new)

    def pairs(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        groups = np.zeros(len(table), np.int64)
        groups[starts] = 1
        number = {c: table.column(c).to_numpy() for c in ("longer", "part", "block", "low", "high", "n")}
        words = table.column("word").to_pylist()
        x, y = _near_in(np.cumsum(groups), number["block"], number["low"] != number["high"],
                        number["longer"], number["part"], words)
        if len(x):
            both, others = np.concatenate([x, y]), np.concatenate([y, x])
            word = table.column("word").combine_chunks()
            yield pa.RecordBatch.from_arrays([word.take(pa.array(both)), word.take(pa.array(others)),
                                              pa.array(number["n"][others])], ["word", "other", "other_n"])

    return sorted_rows.mapInArrow(run, "word string, other string, other_n long")


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each of the distinct words of ``(word, n)``.

    A word's ``form`` is the most frequent word one edit away (the first in code point
    order among equals) if it is at least ``ratio`` times as frequent as the word, else
    null; ``root`` is the word reached by following forms, ``n_near`` the number of words
    one edit away.  Words have at least three characters; ``ratio`` is 2 or more.
    """
    stage = Staging(words.sparkSession, "spelling")
    words = stage.keep(words.select("word", "n"))
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    chosen: Column = -F.col("best.n") >= ratio * F.col("n")
    found = stage.keep(words.join(best, "word", "left").select(
        "word", F.when(chosen, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, -F.col("best.n")).alias("form_n")))

    # each round doubles the steps a word has taken; counts grow on every step, so chains end
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        roots = stage.keep(roots)
        further = roots.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        moved = roots.join(further, F.col("root") == F.col("_at"), "left")
        if moved.where("_next IS NOT NULL").isEmpty():
            break
        roots = moved.select("word", F.coalesce("_next", "root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
