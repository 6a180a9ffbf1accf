"""Document quality as a generalised additive model with pairwise interactions.

The score of a text is a sum of lookups: one table per feature and one small
table per chosen pair of features.  The tables are learned by cyclic boosting:
in turn, each feature gets a shallow tree fitted to what the others leave
unexplained, and the tree's values are added to its table.  Afterwards the pairs
that explain most of the rest are boosted the same way.  Scoring bins each
feature and adds up table entries, whole batches at a time.

The model is fitted on a bounded sample of labelled texts; scoring reads every
text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.words import WordHasher, byte_slices, distinct_per_text, shingles

FEATURES = ("log_words", "bytes_per_word", "upper_share", "digits_per_word", "symbols_per_word",
            "exclamations_per_word", "other_marks_per_word", "lines_per_word", "distinct_words",
            "distinct_pairs", "echoed_words", "accented_share")
BINS = 32
PAIR_BINS = 8

# byte kinds: 0 blank, 1 lower case, 2 upper case, 3 digit, 4 symbol, 5 "!", 6 other marks, 7 beyond ASCII, 8 line feed
_KIND = np.full(256, 6, np.int64)
_KIND[[9, 11, 12, 13, 32]], _KIND[10], _KIND[128:] = 0, 8, 7
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[33] = 1, 2, 3, 5
_KIND[[ord(c) for c in "#*$%&|<>"]] = 4


def text_features(raw: np.ndarray, ends: np.ndarray, hasher: WordHasher) -> np.ndarray:
    """One row of ``FEATURES`` per text; a text without words has zeros."""
    texts = len(ends) - 1
    owner = np.repeat(np.arange(texts), np.diff(ends))
    kinds = np.bincount(owner * 9 + _KIND[raw], minlength=texts * 9).reshape(texts, 9).astype(float)
    bounds, words = hasher(raw, ends)
    pairs, pair_bounds = shingles(words, bounds, 2)
    count = np.diff(bounds)
    some, some_pairs = np.maximum(count, 1), np.maximum(np.diff(pair_bounds), 1)
    echoed = np.zeros(len(words) + 1)
    if len(words) > 1:
        echoed[2:] = np.cumsum(words[1:] == words[:-1])
    letters = np.maximum(kinds[:, [1, 2, 7]].sum(axis=1), 1)
    out = np.stack([
        np.log1p(count), kinds[:, 1:8].sum(axis=1) / some, kinds[:, 2] / letters, kinds[:, 3] / some,
        kinds[:, 4] / some, kinds[:, 5] / some, kinds[:, 6] / some, kinds[:, 8] / some,
        np.diff(distinct_per_text(words, bounds)[1]) / some,
        np.diff(distinct_per_text(pairs, pair_bounds)[1]) / some_pairs,
        (echoed[bounds[1:]] - echoed[np.minimum(bounds[:-1] + 1, bounds[1:])]) / some,
        kinds[:, 7] / letters], axis=1)
    out[count == 0] = 0
    return out


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """Values of a regression tree over ordered bins, grown by the best split ``leaves - 1`` times."""
    edges = [0, len(gradient)]
    g, h = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1)
    for _ in range(leaves - 1):
        best = max(((gain(a, c) + gain(c, b) - gain(a, b), c) for a, b in zip(edges, edges[1:])
                    for c in range(a + 1, b)), default=(0, 0))
        if best[0] <= 1e-9:
            break
        edges = sorted([*edges, best[1]])
    return np.concatenate([np.full(b - a, (g[b] - g[a]) / (h[b] - h[a] + 1)) for a, b in zip(edges, edges[1:])])


@dataclass
class QualityModel:
    """Bin edges, a lookup table per feature and one per pair of features."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: np.ndarray = field(default_factory=lambda: np.zeros((0, BINS)))
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: np.ndarray = field(default_factory=lambda: np.zeros((0, PAIR_BINS * PAIR_BINS)))

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, i], "right")
                         for i, e in enumerate(self.edges)], axis=1)

    def pair_bins(self, bins: np.ndarray, pair: tuple[int, int]) -> np.ndarray:
        step = BINS // PAIR_BINS
        return bins[:, pair[0]] // step * PAIR_BINS + bins[:, pair[1]] // step

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row."""
        total = np.full(len(features), self.base)
        if self.edges:
            bins = self.bins(features)
            total += self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
            for pair, table in zip(self.pairs, self.pair_tables):
                total += table[self.pair_bins(bins, pair)]
        return 1 / (1 + np.exp(-total))


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 6,
        pair_rounds: int = 60, rate: float = 0.2, leaves: int = 4) -> QualityModel:
    """Learn the tables; with one label only (or no rows) the score is a constant."""
    ones, rows = labels.sum(), len(labels)
    model = QualityModel(base=float(np.log((ones + 1) / (rows - ones + 1))))
    if ones in (0, rows):
        return model
    cuts = np.linspace(0, 1, BINS + 1)[1:-1]
    model.edges = [np.unique(np.quantile(column, cuts)) for column in features.T]
    bins = model.bins(features)
    model.tables = np.zeros((bins.shape[1], BINS))
    total = np.full(rows, model.base)

    def boost(cells: np.ndarray, size: int, value) -> np.ndarray:
        chance = 1 / (1 + np.exp(-total))
        step = rate * value(np.bincount(cells, labels - chance, size),
                            np.bincount(cells, chance * (1 - chance), size))
        total[:] += step[cells]
        return step

    def grid_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
        """Split one feature once, then the other inside each half."""
        g, h = g.reshape(PAIR_BINS, PAIR_BINS), h.reshape(PAIR_BINS, PAIR_BINS)
        options = []
        for a, b, turn in ((g, h, False), (g.T, h.T, True)):
            for cut in range(1, PAIR_BINS):
                halves = [_tree(a[part].sum(axis=0), b[part].sum(axis=0), 2)
                          for part in (slice(cut), slice(cut, None))]
                value = np.concatenate([np.tile(halves[0], (cut, 1)), np.tile(halves[1], (PAIR_BINS - cut, 1))])
                options.append(((value * a).sum(), len(options), value.T if turn else value))
        return max(options, key=lambda o: o[:2])[2].ravel()

    for _ in range(rounds):
        for i in range(bins.shape[1]):
            model.tables[i] += boost(bins[:, i], BINS, lambda g, h: _tree(g, h, leaves))
    left = labels - 1 / (1 + np.exp(-total))
    spread = np.abs(left) * (1 - np.abs(left))

    def explains(pair: tuple[int, int]) -> float:
        cells = model.pair_bins(bins, pair)
        g, h = (np.bincount(cells, x, PAIR_BINS**2) for x in (left, spread))
        return float((g * g / (h + 1)).sum())

    model.pairs = sorted(combinations(range(bins.shape[1]), 2), key=explains, reverse=True)[:pairs]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS**2))
    cells = [model.pair_bins(bins, pair) for pair in model.pairs]
    for _ in range(pair_rounds):
        for i, own in enumerate(cells):
            model.pair_tables[i] += boost(own, PAIR_BINS**2, grid_tree)
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", sample_rows: int = 20_000) -> QualityModel:
    """Fit on the texts of at most ``sample_rows`` labelled ids, chosen by a hash of the id.

    Rows with a null id or label are not used; a null text counts as empty.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for first, last, raw, ends in byte_slices(batch.column(0)):
                rows = text_features(raw, ends, hasher)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(rows), pa.list_(pa.float64())), batch.column(1).slice(first, last - first)],
                    ["features", "label"])

    # the sample is bounded by sample_rows, so its ids and labels may go to every task
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(F.broadcast(chosen), "id").select("text", "label")
              .mapInArrow(run, "features array<double>, label int").collect())
    sample.sort()
    return fit(np.array([r["features"] for r in sample]).reshape(-1, len(FEATURES)),
               np.array([r["label"] for r in sample], float))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1 in place of any such column.

    Null and empty texts are scored like a text without words.
    """
    kept = docs.drop("score")
    schema = StructType(list(kept.schema.fields)).add("score", "double")
    at = kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for first, last, raw, ends in byte_slices(batch.column(at)):
                score = model.score(text_features(raw, ends, hasher))
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, last - first) for c in batch.columns), pa.array(score)],
                    [*batch.schema.names, "score"])

    return kept.mapInArrow(run, schema)
