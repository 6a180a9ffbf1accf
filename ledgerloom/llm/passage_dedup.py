"""Find fuzzy passages that a document shares with another one.

Seeds are hashes of word runs.  Of every few runs in a row the smallest hash is
taken, so two texts that share a stretch of words share seeds, wherever it stands.
All documents that hold a seed are linked with each other, unless they are many.  Then each is
linked to the first one and to the one before it, which may hold mere parts of a passage.  So
frequent seeds are also joined with one that stands nearly a passage further on.  Few documents
hold both by chance or with a part, and they are linked in the same way.  What still is frequent
is a passage in many documents, and all of them come out as one class: a passage in a thousand
documents costs a few thousand links and not a million.

For each linked pair, seeds that follow each other in both texts are chained.  A
chain's score falls with the words it skips; a Fenwick tree over the places in the
other text gives the best chain to continue.  Around each chain, be it a single seed,
the words of both texts are aligned, and the stretches with enough equal words and the
best balance of equal and differing ones are the passages.  Passages that lead to each other
over such links, or that overlap in a document, are a class.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.words import hashed_words, mix, shingles
from ledgerloom.operators.graph import component_labels
from ledgerloom.operators.staging import Staging

SEED_WORDS = 5
PICK_FROM = 4               # runs in a row of which one is picked
EDGE = 16                   # a passage this close to where the texts were cut may go on beyond
BOX = ["id", "at", "size", "other", "other_at", "other_size"]
BOX_SCHEMA = "id long, at int, size int, other long, other_at int, other_size int"
WHOLE = 1 << 28             # more words than a text has
MANY = 8                    # documents with a seed beyond which it is joined with others,
JOINED_FROM, JOINED_TO = 30, 41     # at most so many words further on; any 50 equal words hold such two
SMALL_GAP = 8_000           # pairs of words, and
FEW_STRETCHES = 100         # stretches of equal ones, up to which plain lists are faster than arrays
MOST_EQUAL_PAIRS = 1 << 17  # pairs of equal words beyond which they are not listed
GAP_COST = 0.05             # score per skipped word; where four of five words are equal, seeds can be 40 words apart


def pick_seeds(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, place, hash)`` of the seeds of texts given by their word hashes."""
    runs, ends = shingles(words, bounds, SEED_WORDS)
    if len(runs) < PICK_FROM:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    inside = text[:len(runs) - PICK_FROM + 1] == text[PICK_FROM - 1:]
    picked = np.lib.stride_tricks.sliding_window_view(runs, PICK_FROM).argmin(axis=1) + np.arange(len(inside))
    at = picked[inside]         # never falls
    at = at[np.append(True, at[1:] != at[:-1])[:len(at)]]
    # of equal runs close together, as in an echoed word, the first is enough
    again = np.zeros(len(at), bool)
    again[1:] = (runs[at[1:]] == runs[at[:-1]]) & (at[1:] - at[:-1] < PICK_FROM) & (text[at[1:]] == text[at[:-1]])
    at = at[~again]
    return text[at], at - ends[text[at]], runs[at]


def _seed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, bounds, words in hashed_words(batch.column(1)):
            text, place, seeds = pick_seeds(words, bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first).take(pa.array(text)), pa.array(place.astype(np.int32)),
                 pa.array(seeds.view(np.int64))], ["id", "at", "seed"])


def _pair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs of documents with the same seed, from rows sorted by ``seed, id, at``.

    Rows of seeds that many documents hold come back with their ``seed`` and without a pair, and so
    do those of a partition's first and last seed, which other partitions may hold too.
    """
    def rows(doc, at, other=None, other_at=None, seed=None) -> pa.RecordBatch:
        columns = zip((doc, at, other, other_at, seed), (pa.int64(), pa.int32()) * 2 + (pa.int64(),))
        return pa.RecordBatch.from_arrays(
            [pa.nulls(len(doc), kind) if c is None else pa.array(c).cast(kind) for c, kind in columns],
            ["id", "at", "other", "other_at", "seed"])

    passed = None                           # the seed whose rows are not paired here
    kept = [np.zeros(0, np.int64)] * 3      # rows of the latest seed
    for batch in batches:
        if not batch.num_rows:
            continue
        seed, doc, at = (np.concatenate([k, batch.column(n).to_numpy()]) for k, n in zip(kept, ("seed", "id", "at")))
        passed = seed[0] if passed is None else passed
        begin = int(np.searchsorted(seed, passed, "right"))
        end = max(begin, int(np.searchsorted(seed, seed[-1])))
        yield rows(doc[:begin], at[:begin], seed=seed[:begin])
        kept = [c[end:] for c in (seed, doc, at)]
        if len(kept[0]) and len(np.unique(kept[1])) > MANY:
            yield rows(kept[1], kept[2], seed=kept[0])
            passed, kept = seed[-1], [c[:0] for c in kept]
        seed, doc, at = (c[begin:end] for c in (seed, doc, at))
        if not len(seed):
            continue
        new_seed = np.append(True, seed[1:] != seed[:-1])
        new_doc = new_seed | np.append(True, doc[1:] != doc[:-1])
        starts, holder = np.flatnonzero(new_doc), np.cumsum(new_doc) - 1
        group, first = np.cumsum(new_seed) - 1, holder[new_seed]
        many = (np.diff(np.append(first, len(starts))) > MANY)[group]
        yield rows(doc[many], at[many], seed=seed[many])
        earlier = np.where(many, 0, holder - first[group])
        one = np.repeat(np.arange(len(seed)), earlier)
        other = starts[first[group[one]] + np.arange(len(one)) - np.repeat(np.cumsum(earlier) - earlier, earlier)]
        yield rows(doc[one], at[one], doc[other], at[other])
    yield rows(kept[1], kept[2], seed=kept[0])


def _pairs(seeds: DataFrame, stage: Staging) -> tuple[DataFrame, DataFrame]:
    """``(id, at, other, other_at)`` for all earlier documents with the same seed, and the seeds that many hold."""
    found = stage.keep(seeds.repartitionByRange("seed", "id").sortWithinPartitions("seed", "id", "at").mapInArrow(
        _pair_batches, "id long, at int, other long, other_at int, seed long"))
    left = found.where("seed IS NOT NULL").select("id", "at", "seed")
    # at most two seeds of a partition
    few = F.broadcast(stage.keep(left.groupBy("seed").agg(F.count_distinct("id").alias("n")).where(F.col("n") <= MANY)
                                 .select("seed")))
    split = left.join(few, "seed")
    others = split.groupBy("seed", F.col("id").alias("other")).agg(F.min("at").alias("other_at"))
    pairs = split.join(others, "seed").where("other < id").select("id", "at", "other", "other_at")
    return (found.where("other IS NOT NULL").select("id", "at", "other", "other_at").unionByName(pairs),
            left.join(few, "seed", "left_anti"))


def _joined_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each seed joined with the last one less than a passage further on; rows are sorted by ``id, at``."""
    def joined(doc: np.ndarray, at: np.ndarray, seed: np.ndarray, n: int) -> pa.RecordBatch:
        place = np.cumsum(np.append(False, doc[1:] != doc[:-1])).astype(np.int64) * (1 << 32) + at
        other = np.searchsorted(place, place[:n] + JOINED_TO, "right") - 1
        one = np.flatnonzero(place[other] - place[:n] >= JOINED_FROM)
        both = mix(seed[one].view(np.uint64) ^ mix(seed[other[one]].view(np.uint64)))
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[one]), pa.array(at[one].astype(np.int32)), pa.array(both.view(np.int64))], ["id", "at", "seed"])

    kept = [np.zeros(0, np.int64)] * 3      # rows whose later seeds may be in the next batch
    for batch in batches:
        if batch.num_rows:
            doc, at, seed = (np.concatenate([k, batch.column(n).to_numpy()]) for k, n in zip(kept, ("id", "at", "seed")))
            n = int(((doc != doc[-1]) | (at + JOINED_TO < at[-1])).sum())
            yield joined(doc, at, seed, n)
            kept = [c[n:] for c in (doc, at, seed)]
    if len(kept[0]):
        yield joined(*kept, len(kept[0]))


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of seeds sorted by ``seed, id, at`` to the first document with the seed and the one before.

    A partition's first seed may have begun in an earlier partition, so its rows carry the
    partition's number in ``part``.  A last row with a ``seed`` tells how the partition begins and
    ends: its first seed (as ``id``), its last seed, and the first and last document of that.
    """
    part, head = TaskContext.get().partitionId(), None
    names = ["id", "at", "first", "first_at", "before", "before_at", "part", "seed"]
    kinds = [pa.int64(), pa.int32()] * 3 + [pa.int32(), pa.int64()]
    kept = [np.zeros(0, np.int64)] * 3      # first, previous and latest document of the latest seed
    for batch in batches:
        if not batch.num_rows:
            continue
        old = len(kept[0])
        seed, doc, at = (np.concatenate([k, batch.column(n).to_numpy()]) for k, n in zip(kept, ("seed", "id", "at")))
        head = seed[0] if head is None else head
        rows = np.arange(len(seed))
        new_seed = np.append(True, seed[1:] != seed[:-1])
        new_doc = new_seed | np.append(True, doc[1:] != doc[:-1])
        first = np.maximum.accumulate(np.where(new_seed, rows, 0))
        starts, group = np.flatnonzero(new_doc), np.cumsum(new_doc) - 1
        before = np.maximum(starts[np.maximum(group - 1, 0)], first)
        linked = doc[first] != doc
        out = np.flatnonzero((linked | (seed == head)) & (rows >= old))
        none = ~linked[out]
        columns = [doc[out], at[out], *(pa.array(c[i[out]], mask=none) for i in (first, before) for c in (doc, at)),
                   pa.array(np.full(len(out), part), mask=seed[out] != head), pa.nulls(len(out), pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c).cast(k) for c, k in zip(columns, kinds)], names)
        last = np.unique([first[-1], before[-1], starts[-1]])
        kept = [seed[last], doc[last], at[last]]
    if head is not None:
        seed, doc, at = (k.tolist() for k in kept)
        row = [int(head), 0, doc[0], at[0], doc[-1], at[-1], part, seed[0]]
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)


def _links(seeds: DataFrame, stage: Staging) -> DataFrame:
    """``(id, at, other, other_at)``: each seed of a document with the first and the previous one that hold it."""
    # all seeds of a document that are equal share a partition, and a frequent seed spreads over many
    found = stage.keep(seeds.repartitionByRange("seed", "id").sortWithinPartitions("seed", "id", "at").mapInArrow(
        _link_batches, "id long, at int, first long, first_at int, before long, before_at int, part int, seed long"))
    earlier, seed, first, last = [], None, None, None
    for p in sorted(found.where("seed IS NOT NULL").collect(), key=lambda p: p["part"]):
        if p["id"] == seed:
            earlier.append((p["part"], *first, *last))
        if p["seed"] != seed:
            seed, first = p["seed"], (p["first"], p["first_at"])
        last = p["before"], p["before_at"]
    begun = seeds.sparkSession.createDataFrame(
        earlier, "part int, begun long, begun_at int, reached long, reached_at int")
    pair = lambda other, at: F.struct(F.col(other).alias("other"), F.col(at).alias("other_at"))
    first = F.when(F.col("begun").isNotNull(), pair("begun", "begun_at")).otherwise(pair("first", "first_at"))
    before = F.when(F.col("before").isNull(), pair("reached", "reached_at")).otherwise(pair("before", "before_at"))
    return (found.where("seed IS NULL").join(F.broadcast(begun), "part", "left")
            .select("id", "at", F.inline(F.array_distinct(F.array(first, before)))).where("other IS NOT NULL"))


def _word_batches(size: int):
    """The words of each text as hashes of ``size`` bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, bounds, words in hashed_words(batch.column(1)):
                short = (words >> np.uint64(64 - 8 * size)).astype(f"u{size}")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first),
                     pa.array([short[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())], ["id", "words"])
    return run


def chains(places: np.ndarray, others: np.ndarray) -> list[tuple[int, int, int, int]]:
    """``(first, last, other first, other last)`` places of the best chains that share no seed."""
    order = np.lexsort((-others, places))
    a, b = places[order], others[order]
    reaches = GAP_COST * (a + b)
    if (b[1:] > b[:-1]).all() and (reaches[1:] - reaches[:-1] < SEED_WORDS - GAP_COST / 2).all():
        # in the same order in both texts, and each seed is worth more than the words skipped before it
        return [(int(a[0]), int(a[-1]), int(b[0]), int(b[-1]))]
    ranks = np.searchsorted(np.unique(b), b) + 1
    size = int(ranks.max())
    tree: list[tuple[float, int]] = [(0.0, -1)] * (size + 1)    # best score so far up to a place in the other text
    scores, before = [], []
    for i, (rank, reach) in enumerate(zip(ranks.tolist(), reaches.tolist())):
        best, k = (reach, -1), rank - 1     # a chain that starts here
        while k:
            if tree[k] > best:
                best = tree[k]
            k &= k - 1
        scores.append(best[0] - reach + SEED_WORDS)
        before.append(best[1])
        entry, k = (scores[i] + reach, i), rank
        while k <= size:
            if entry > tree[k]:
                tree[k] = entry
            k += k & -k
    a, b = a.tolist(), b.tolist()
    used, found = [False] * len(a), []
    for i in sorted(range(len(a)), key=scores.__getitem__, reverse=True):
        if not used[i]:
            start = i
            used[i] = True
            while before[start] >= 0 and not used[before[start]]:
                start = before[start]
                used[start] = True
            found.append((a[start], a[i], b[start], b[i]))
    return found


def _chain_batches(least_words: int, percent: int):
    margin = 100 * least_words // percent + SEED_WORDS     # a passage of the least size may have one seed only

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ones, others, seeds = batch.columns
            at, other_at = (seeds.values.field(i).to_numpy() for i in (0, 1))
            ends = seeds.offsets.to_numpy()
            # most pairs share one seed, which is a chain by itself
            single = np.diff(ends) == 1
            places = [p[ends[:-1][single]] for p in (at, other_at)]
            starts = [np.maximum(0, p - margin) for p in places]
            (a, b), (size, other_size) = starts, (p + margin - start for p, start in zip(places, starts))
            yield pa.RecordBatch.from_arrays(
                [ones.filter(pa.array(single)), pa.array(a, pa.int32()), pa.array(size, pa.int32()),
                 others.filter(pa.array(single)), pa.array(b, pa.int32()), pa.array(other_size, pa.int32())], BOX)
            out = []
            for i in np.flatnonzero(~single).tolist():
                one, other, boxes = ones[i].as_py(), others[i].as_py(), []
                for a, last_a, b, last_b in chains(at[ends[i]:ends[i + 1]], other_at[ends[i]:ends[i + 1]]):
                    # a better chain beside this one covers it
                    if any(p <= a and last_a <= q and r <= b and last_b <= s and abs(a - b - shift) <= SEED_WORDS
                           for p, q, r, s, shift in boxes):
                        continue
                    boxes.append((a, last_a, b, last_b, a - b))
                    a, b = max(0, a - margin), max(0, b - margin)
                    out.append((one, a, last_a + margin - a, other, b, last_b + margin - b))
            columns = list(zip(*out)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if i % 3 else pa.int64()) for i, c in enumerate(columns)], BOX)
    return run


def _rare_runs(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in both texts, by those in the first, of the runs of three words that each of them holds once."""
    both = np.concatenate([x, y]).astype(np.uint64)
    runs = (both[:-2] * np.uint64(0x9E3779B1) + both[1:-1]) * np.uint64(0x85EBCA77) + both[2:]
    runs = np.concatenate([runs[:len(x) - 2], runs[len(x):]])      # without those that reach over the border
    order = runs.argsort(kind="stable")
    runs = runs[order]
    same = np.zeros(len(runs) + 1, bool)
    same[1:-1] = runs[1:] == runs[:-1]
    first = np.flatnonzero(same[1:-1] & ~same[:-2] & ~same[2:])    # exactly two are equal
    at, other_at = order[first], order[first + 1] - (len(x) - 2)
    between = (at < len(x) - 2) & (other_at >= 0)
    at, other_at = at[between], other_at[between]
    order = at.argsort()
    return at[order], other_at[order]


def _longest_rise(places: list[int]) -> list[int]:
    """Indexes of the longest row of places that rises."""
    tops, ends, before = [], [], []
    for n, place in enumerate(places):
        k = bisect_left(tops, place)
        before.append(ends[k - 1] if k else -1)
        tops[k:k + 1], ends[k:k + 1] = [place], [n]
    row, n = [], ends[-1]
    while n >= 0:
        row.append(n)
        n = before[n]
    return row[::-1]


def _longest_first(stretches: list[tuple[int, int, int]], a: int, b: int, c: int, d: int) -> list[tuple[int, int, int]]:
    """Of stretches of equal words, the longest between these places, then the longest before and after it."""
    found, todo = [], [(a, b, c, d, stretches)]
    while todo:
        a, b, c, d, stretches = todo.pop()
        inside, longest = [], 0
        for i, j, size in stretches:
            if i < a or j < c:
                skip = max(a - i, c - j)
                i, j, size = i + skip, j + skip, size - skip
            size = min(size, b - i, d - j)
            if size > 0:
                inside.append((i, j, size))
                longest = max(longest, size)
        if longest == 1:        # the first word, then the first one after it
            for i, j, _ in sorted(inside):
                if i >= a and j >= c:
                    found.append((i, j, 1))
                    a, c = i + 1, j + 1
        elif longest:
            p, q, n = min(m for m in inside if m[2] == longest)
            found.append((p, q, n))
            todo += [(a, p, c, q, inside), (p + n, b, q + n, d, inside)]
    return found


def _stretches(x: list[int], y: list[int]) -> list[tuple[int, int, int]]:
    """All stretches of equal words, wherever they stand."""
    shared = set(x).intersection(y)
    if not shared:
        return []
    places: dict[int, list[int]] = {word: [] for word in shared}
    for j, word in enumerate(y):
        if word in shared:
            places[word].append(j)
    sizes: dict[tuple[int, int], int] = {}      # by the place after each stretch
    for i, word in enumerate(x):
        if word in shared:
            for j in places[word]:
                sizes[i + 1, j + 1] = sizes.pop((i, j), 0) + 1
    return [(i - size, j - size, size) for (i, j), size in sizes.items()]


def _blocks_by_runs(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int]]:
    """``_matching_blocks`` of texts that repeat few words: whether they share a run of some size is looked up."""
    n, base = len(x), len(x) + len(y)
    numbers = [np.unique(np.concatenate([x, y]), return_inverse=True)[1].astype(np.int64)]     # of runs of 1, 2, 4... words
    while 2 << len(numbers) - 1 <= min(n, len(y)):
        half = 1 << len(numbers) - 1
        numbers.append(np.unique(numbers[-1][:-half] * base + numbers[-1][half:], return_inverse=True)[1])

    def runs(start: int, stop: int, size: int) -> np.ndarray:
        # two shorter runs that may overlap tell a run of any size
        known = numbers[size.bit_length() - 1]
        rest = size - (1 << size.bit_length() - 1)
        return known[start:stop - size + 1] * base + known[start + rest:stop - size + 1 + rest]

    found, todo = [], [(0, n, 0, len(y), min(n, len(y)))]
    while todo:
        a, b, c, d, most = todo.pop()
        if (b - a) * (d - c) <= MOST_EQUAL_PAIRS:
            found += [(a + i, c + j, size) for i, j, size in _matching_blocks(x[a:b], y[c:d])]
            continue
        least, most = 0, min(most, b - a, d - c)
        while least < most:
            size = (least + most + 1) // 2
            if np.isin(runs(a, b, size), runs(n + c, n + d, size)).any():
                least = size
            else:
                most = size - 1
        if least:
            one, other = runs(a, b, least), runs(n + c, n + d, least)
            i = int(np.isin(one, other).argmax())
            p, q = a + i, c + int((other == one[i]).argmax())
            found.append((p, q, least))
            todo += [(a, p, c, q, least), (p + least, b, q + least, d, least)]
    return sorted(found)


def _matching_blocks(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int]]:
    """The longest stretch of equal words, then those before and after it, as ``SequenceMatcher`` finds them."""
    if len(x) * len(y) < SMALL_GAP:
        return sorted(_longest_first(_stretches(x.tolist(), y.tolist()), 0, len(x), 0, len(y)))
    order = np.argsort(y, kind="stable")
    low, high = (np.searchsorted(y[order], x, side) for side in ("left", "right"))
    counts = high - low
    total = int(counts.sum())
    if not total:
        return []
    if total > MOST_EQUAL_PAIRS:
        return _blocks_by_runs(x, y)
    # all places with equal words, joined to stretches
    i = np.repeat(np.arange(len(x)), counts)
    j = order[np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts) + low[i]]
    key = np.sort((j - i + len(x)) * (len(x) + 1) + i)
    first = np.flatnonzero(np.append(True, np.diff(key) != 1))
    size = np.diff(np.append(first, total))
    i = key[first] % (len(x) + 1)
    j = key[first] // (len(x) + 1) - len(x) + i
    found, todo = [], [(0, len(x), 0, len(y), i, j, size)]
    while todo:
        a, b, c, d, i, j, size = todo.pop()
        if len(i) < FEW_STRETCHES:
            found += _longest_first(list(zip(i.tolist(), j.tolist(), size.tolist())), a, b, c, d)
            continue
        skip = np.maximum(0, np.maximum(a - i, c - j))
        size = np.minimum(size, np.minimum(b - i, d - j)) - skip
        inside = size > 0
        if inside.any():
            i, j, size = (i + skip)[inside], (j + skip)[inside], size[inside]
            longest = np.flatnonzero(size == size.max())
            best = longest[np.lexsort((j[longest], i[longest]))[0]]
            p, q, n = int(i[best]), int(j[best]), int(size[best])
            if n == 1:
                found += _longest_first(list(zip(i.tolist(), j.tolist(), size.tolist())), a, b, c, d)
                continue
            found.append((p, q, n))
            todo += [(a, p, c, q, i, j, size), (p + n, b, q + n, d, i, j, size)]
    return sorted(found)


def equal_blocks(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int]]:
    """``(place, other place, size)`` of stretches of equal words, in the order of both texts.

    Runs that occur once in each text are matched first, which leaves only short gaps to search word by word.
    """
    anchors: list[tuple[int, int, int]] = []
    if min(len(x), len(y)) > 2:
        a, b = _rare_runs(x, y)
        if (b[1:] < b[:-1]).any():
            rising = _longest_rise(b.tolist())
            a, b = a[rising], b[rising]
        if len(a):
            # anchors that follow each other in both texts are one stretch
            starts = np.append(0, np.flatnonzero((a[1:] - a[:-1] != 1) | (b[1:] - b[:-1] != 1)) + 1)
            sizes = np.append(starts[1:], len(a)) - starts + 2
            anchors = list(zip(a[starts].tolist(), b[starts].tolist(), sizes.tolist()))
    blocks, last_a, last_b = [], 0, 0
    for a, b, size in [*anchors, (len(x), len(y), 0)]:
        if a < last_a or b < last_b:        # overlaps the anchor before
            skip = max(last_a - a, last_b - b)
            a, b, size = a + skip, b + skip, size - skip
        if a > last_a and b > last_b:
            left, right = x[last_a:a], y[last_b:b]
            gap = _matching_blocks(left, right)
            if gap and len(left) == len(right):     # words replaced one by one
                same = np.flatnonzero(left == right).tolist()
                gap = [(k, k, 1) for k in same] if len(same) >= sum(m[2] for m in gap) else gap
            blocks += [(last_a + i, last_b + j, size_) for i, j, size_ in gap]
        if size > 0:
            blocks.append((a, b, size))
            last_a, last_b = a + size, b + size
    return blocks


def aligned(x: np.ndarray, y: np.ndarray, percent: int, least_words: int = 1) -> tuple[int, int, int, int, int]:
    """``(start, stop, other start, other stop, equal words)`` of the best stretch with ``percent`` equal words.

    It has at least ``least_words`` equal words; all numbers are 0 if there is none.
    """
    if len(x) == len(y) and (x == y).all():
        return (0, len(x), 0, len(y), len(x)) if len(x) >= least_words else (0,) * 5
    blocks = equal_blocks(x, y)
    best, found = -1, (0,) * 5
    score = equal = i = 0
    last = (0, 0)
    starts: list[tuple[int, int]] = []      # score and equal words before each block
    low = None                              # the start with the lowest score that is far enough back
    for a, b, size in blocks:
        score -= percent * max(a - last[0], b - last[1])
        starts.append((score, equal))
        score, equal = score + (100 - percent) * size, equal + size
        last = a + size, b + size
        while i < len(starts) and equal - starts[i][1] >= least_words:
            low = i if low is None or starts[i][0] <= starts[low][0] else low
            i += 1
        if low is not None and score - starts[low][0] > best:
            best = score - starts[low][0]
            found = blocks[low][0], last[0], blocks[low][1], last[1], equal - starts[low][1]
    return found


def most_equal(x: np.ndarray, y: np.ndarray) -> int:
    """At least as many words as both texts have in common; words are counted in 4,096 buckets."""
    return int(np.minimum(*(np.bincount(words & 4095, minlength=4096) for words in (x, y))).sum())


def passages(x: np.ndarray, y: np.ndarray, percent: int, least_words: int) -> Iterator[tuple[int, int, int, int, int]]:
    """The best stretch as ``aligned`` gives it, and those before and after it."""
    todo = [(0, len(x), 0, len(y))]
    while todo:
        a, b, c, d = todo.pop()
        # most boxes around a chance seed have too few words in common to be aligned
        if min(b - a, d - c) < least_words or most_equal(x[a:b], y[c:d]) < least_words:
            continue
        start, stop, other_start, other_stop, equal = aligned(x[a:b], y[c:d], percent, least_words)
        if equal:
            yield a + start, a + stop, c + other_start, c + other_stop, equal
            todo += [(a, a + start, c, c + other_start), (a + stop, b, c + other_stop, d)]


def common_words(one: pa.Array, other: pa.Array) -> np.ndarray:
    """How many words each two texts have in common, repeats counted; a word is a hash of two bytes."""
    keys = []
    for side, column in enumerate((one, other)):
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] // 2
        words = np.frombuffer(data, np.uint16, ends[-1])[ends[0]:] if ends[-1] else np.zeros(0, np.uint16)
        text = np.repeat(np.arange(len(column), dtype=np.uint32), np.diff(ends))
        keys.append(text << 17 | words.astype(np.uint32) << 1 | np.uint32(side))
    both = np.sort(np.concatenate(keys))
    if not len(both):
        return np.zeros(len(one), np.int64)
    first = np.flatnonzero(np.append(True, both[1:] >> 1 != both[:-1] >> 1))
    in_other = np.add.reduceat((both & 1).astype(np.int64), first)
    shared = np.minimum(in_other, np.diff(np.append(first, len(both))) - in_other)
    return np.bincount(both[first] >> 17, shared, len(one)).astype(np.int64)


def _alike_batches(least_words: int):
    """Keeps the boxes whose texts may have enough words in common; their words are hashes of two bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                alike = common_words(part.column("words"), part.column("other_words")) >= least_words
                yield part.select(BOX).filter(pa.array(alike))
    return run


def _align_batches(least_words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keep = [], []
            at, size, other_at, other_size = (batch.column(n).to_numpy() for n in ("at", "size", "other_at", "other_size"))
            for i, (x, y) in enumerate(zip(batch.column("words"), batch.column("other_words"))):
                x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
                for a, b, c, d, equal in passages(x, y, percent, least_words):
                    cut = (at[i] and a < EDGE or other_at[i] and c < EDGE
                           or len(x) == size[i] and len(x) - b < EDGE or len(y) == other_size[i] and len(y) - d < EDGE)
                    keep.append(i)
                    rows.append((at[i] + a, at[i] + b, other_at[i] + c, other_at[i] + d, equal, cut))
            kept = pa.array(keep, pa.int64())
            *places, cut = list(zip(*rows)) or [[]] * 6
            start, stop, other_start, other_stop, equal = (pa.array(c, pa.int32()) for c in places)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(kept), start, stop, batch.column("other").take(kept), other_start, other_stop, equal,
                 pa.array([bool(c) for c in cut], pa.bool_())],
                ["id", "start_word", "end_word", "other_id", "other_start", "other_end", "n_equal", "cut"])
    return run


def _with_classes(found: DataFrame) -> DataFrame:
    """Adds the first document of each passage's class, and where the passage starts there."""
    sides = [("id", "start_word", "end_word"), ("other_id", "other_start", "other_end")]
    stretches = found.select(F.inline(F.array(*(
        F.struct(*(F.col(c).alias(n) for c, n in zip(side, ("doc", "start", "stop")))) for side in sides)))).distinct()
    # stretches of a document that overlap are one passage
    so_far = Window.partitionBy("doc").orderBy("start", "stop")
    reached = F.max("stop").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    placed = (stretches.withColumn("reached", reached)
              .withColumn("begin", F.max(F.when(F.col("reached").isNull() | (F.col("start") > F.col("reached") - EDGE),
                                                F.col("start"))).over(so_far))
              .select("doc", "start", "stop", F.struct("doc", "begin").alias("passage")))
    for side, name in zip(sides, ("passage", "other_passage")):
        found = found.join(placed.toDF(*side, name), list(side))
    labels = component_labels(found, "passage", "other_passage").toDF("passage", "class")
    first = F.coalesce("class", "passage")
    return found.join(labels, "passage", "left").select(
        "id", "start_word", "end_word", "other_id", "other_start", "other_end", "n_equal",
        first["doc"].alias("class_id"), first["begin"].alias("class_start"))


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    least_words: int = 50, percent: int = 80) -> DataFrame:
    """Passages that a document shares with an earlier one (of a smaller id).

    Returns ``id, start_word, end_word, other_id, other_start, other_end, n_equal, class_id,
    class_start`` (ends excluded).  A passage has at least ``least_words`` equal words, and they
    are ``percent`` hundredths of it or more.  Letters A-Z compare in lower case.
    Every later document that holds a passage is returned with all earlier ones, or, where
    many hold it, with the first one and the one before.  All documents with a passage have
    the same class, named by its first document and the word where it starts there.

    Null, empty and short texts share nothing, and neither do rows without an id.
    Rows that share an id count as one document; if their texts differ, any of them
    may be aligned.
    """
    stage = Staging(docs.sparkSession, "passages")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(
        "id IS NOT NULL AND text IS NOT NULL")
    seeds = stage.keep(texts.mapInArrow(_seed_batches, "id long, at int, seed long"))
    links, frequent = _pairs(seeds, stage)
    stage.drop(seeds)
    frequent = stage.keep(frequent)
    joined = stage.keep(frequent.repartition("id").sortWithinPartitions("id", "at").mapInArrow(
        _joined_batches, "id long, at int, seed long"))
    joined_links, still_frequent = _pairs(joined, stage)
    links = (links.unionByName(joined_links).unionByName(_links(frequent, stage))
             .unionByName(_links(stage.keep(still_frequent), stage)))
    # a pair has at most as many seeds as its document
    linked = links.groupBy("id", "other").agg(F.collect_set(F.struct("at", "other_at")).alias("seeds"))
    chained = stage.keep(linked.mapInArrow(_chain_batches(least_words, percent), BOX_SCHEMA))
    stage.drop_before_last()

    def words_of(boxes: DataFrame, size: int) -> DataFrame:
        involved = boxes.select(F.explode(F.array("id", "other")).alias("id")).distinct()
        return stage.keep(texts.join(involved, "id", "left_semi").dropDuplicates(["id"])
                          .mapInArrow(_word_batches(size), "id long, words binary"))

    def with_words(boxes: DataFrame, words: DataFrame, size: int) -> DataFrame:
        cut = lambda at, n: F.substring("all_words", size * F.col(at) + 1, size * F.col(n))
        one, other = words.toDF("id", "all_words"), words.toDF("other", "all_words")
        # many boxes may name one other document, but few the same later one: what follows is dealt by that
        return (boxes.join(other, "other").withColumn("other_words", cut("other_at", "other_size")).drop("all_words")
                .join(one, "id").withColumn("words", cut("at", "size")).drop("all_words"))

    # most boxes surround a chance seed; short hashes tell, at half the size, which are worth aligning
    short = words_of(chained, 2)
    boxes = stage.keep(with_words(chained, short, 2).mapInArrow(_alike_batches(least_words), BOX_SCHEMA))
    stage.drop(chained, short)
    words = words_of(boxes, 4)

    def align(boxes: DataFrame) -> DataFrame:
        return with_words(boxes, words, 4).mapInArrow(
            _align_batches(least_words, percent), "id long, start_word int, end_word int, other_id long, "
            "other_start int, other_end int, n_equal int, cut boolean")

    near = stage.keep(align(boxes))
    again = near.where("cut").select("id", F.col("other_id").alias("other")).distinct().select(
        "*", *(F.lit(v).alias(c) for c, v in (("at", 0), ("size", WHOLE), ("other_at", 0), ("other_size", WHOLE))))
    found = near.where("NOT cut").unionByName(align(again))
    # chains beside each other may lead to the same passage or to a part of it
    ends = ["start_word", "end_word", "other_start", "other_end", "n_equal"]
    within = lambda p, q: ((q["start_word"] <= p["start_word"]) & (p["end_word"] <= q["end_word"])
                           & (q["other_start"] <= p["other_start"]) & (p["other_end"] <= q["other_end"]) & (p != q))
    whole = (found.groupBy("id", "other_id").agg(F.collect_set(F.struct(*ends)).alias("all"))
             .select("id", "other_id", F.inline(F.filter("all", lambda p: ~F.exists("all", lambda q: within(p, q))))))
    return _with_classes(stage.keep(whole.select("id", "start_word", "end_word", "other_id", "other_start", "other_end",
                                                 "n_equal")))
