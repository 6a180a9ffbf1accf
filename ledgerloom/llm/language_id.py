"""Language identification by error-correcting output codes.

Every language gets a codeword of bits.  For each bit a linear classifier over
hashed character n-grams learns to tell the languages with a 1 from those with a
0.  A text is scored by all bit classifiers, and the language whose codeword fits
the scores with the least weighted loss wins, so a single wrong bit does not
decide.  When the two best languages fit almost equally well, the text is
flagged as ambiguous.

The classifiers are fitted on a bounded sample of labelled texts
(``per_language`` each); scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.words import byte_slices

UNKNOWN = "und"
FEATURES = 4096
# A text counts as ambiguous when the best language's share of the two best is below this.
CLEAR_SHARE = 0.6

# ASCII letters without case are 1-26, every other ASCII byte ends a word (0),
# bytes of other characters stand for themselves.
_CLASSES = np.arange(256, dtype=np.uint32)
_CLASSES[:128] = 0
_CLASSES[97:123] = _CLASSES[65:91] = np.arange(1, 27)


@dataclass
class LanguageModel:
    """Codewords (languages x bits, +1/-1) and the linear classifier of each bit."""

    languages: list[str] = field(default_factory=list)
    codewords: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    weights: np.ndarray = field(default_factory=lambda: np.zeros((FEATURES, 0), np.float32))
    bias: np.ndarray = field(default_factory=lambda: np.zeros(0))
    trust: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def decode(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language index, its share among all and among the two best."""
        margins = features @ self.weights + self.bias
        loss = np.logaddexp(0, -margins[:, None, :] * self.codewords[None]) @ self.trust
        fit = np.exp(loss.min(axis=1, keepdims=True) - loss)
        best = loss.argmin(axis=1)
        two = np.sort(fit, axis=1)[:, -2:].sum(axis=1)
        return best, 1 / fit.sum(axis=1), 1 / two


def ngram_features(raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row per text: square-rooted, normalised counts of hashed 1- to 3-grams."""
    texts = len(ends) - 1
    code = _CLASSES[raw]
    owner = np.repeat(np.arange(texts, dtype=np.int64) * FEATURES, np.diff(ends))
    counts = np.zeros(texts * FEATURES)
    gram = np.zeros(len(code), np.uint32)
    for n in range(min(3, len(code))):
        gram = gram[:len(code) - n] * np.uint32(257) + code[n:]
        inside = (owner[n:] == owner[:len(code) - n]) & (gram > 0)
        place = ((gram + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(20)
        counts += np.bincount((owner[:len(code) - n] + place)[inside], minlength=len(counts))
    rows = np.sqrt(counts.reshape(texts, FEATURES)).astype(np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def codewords(languages: int, seed: int = 11) -> np.ndarray:
    """Rows far apart in Hamming distance: all splits for few languages, the best random code else."""
    if languages < 2:
        return np.ones((languages, languages))
    if languages <= 5:
        bits = [[1 if split >> i & 1 else -1 for i in range(languages)]
                for split in range(1, 2 ** (languages - 1))]
        return np.array(bits, float).T
    rng, length = np.random.default_rng(seed), int(np.ceil(10 * np.log2(languages)))
    tries = [rng.choice([-1.0, 1.0], (languages, length)) for _ in range(200)]
    return max(tries, key=lambda m: -(m @ m.T - 2 * length * np.eye(languages)).max())


def fit_bits(features: np.ndarray, labels: np.ndarray, languages: list[str],
             steps: int = 300, penalty: float = 1e-4) -> LanguageModel:
    """Logistic regression for every bit at once by accelerated gradient steps."""
    words = codewords(len(languages))
    target = words[labels]
    share = np.bincount(labels, minlength=len(languages))[labels][:, None]
    weight = 1 / (share * len(languages))           # every language counts the same
    w = np.zeros((features.shape[1], words.shape[1]), np.float32)
    b = np.zeros(words.shape[1])
    last_w, last_b = w, b
    for step in range(steps):
        ahead = step / (step + 3)
        at_w, at_b = w + ahead * (w - last_w), b + ahead * (b - last_b)
        pull = target * weight / (1 + np.exp(np.clip(target * (features @ at_w + at_b), -30, 30)))
        last_w, last_b = w, b
        w = at_w + 2 * (features.T @ pull.astype(np.float32) - penalty * at_w)
        b = at_b + 2 * pull.sum(axis=0)
    right = ((features @ w + b) * target > 0).mean(axis=0)
    return LanguageModel(languages, words, w, b, right / right.sum())


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         lang_col: str = "lang", per_language: int = 400) -> LanguageModel:
    """Fit on at most ``per_language`` texts of each language, chosen by a hash of their id.

    Rows with a null id, text or language are not used.  Without any usable
    row the model knows no language.
    """
    rows = labelled.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()
                          & F.col(lang_col).isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    ids = rows.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    # twice the texts needed pass by their hash alone, so few rows of a large language are ranked
    sizes = ids.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    place_of_hash = F.xxhash64("id") / F.lit(2.0 ** 64) + 0.5
    chosen = (ids.join(sizes, "lang").where(place_of_hash * F.col("texts") <= 2 * per_language + 100)
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
              .select("id").distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, raw, ends in byte_slices(batch.column(0), 512):
                packed = [row.tobytes() for row in ngram_features(raw, ends).astype(np.float16)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(packed, pa.binary()), batch.column(1).slice(first, last - first)],
                    ["features", "lang"])

    # the sample is bounded by per_language, so its ids may go to every task
    sample = (rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                          F.col(lang_col).alias("lang"))
              .join(F.broadcast(chosen), "id").select("text", "lang")
              .mapInArrow(run, "features binary, lang string").collect())
    if not sample:
        return LanguageModel()
    languages = sorted({r["lang"] for r in sample})
    place = {lang: i for i, lang in enumerate(languages)}
    features = np.stack([np.frombuffer(r["features"], np.float16) for r in sample]).astype(np.float32)
    return fit_bits(features, np.array([place[r["lang"]] for r in sample]), languages)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous`` in place of any such columns.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model knows no language.  ``score`` is the winner's share
    of the fit of all languages, from 0 to 1.
    """
    found = ["lang_pred", "score", "ambiguous"]
    kept = docs.drop(*found)
    schema = (StructType(list(kept.schema.fields))
              .add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean"))
    at = kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            texts = batch.column(at)
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
            known = lettered.to_numpy(zero_copy_only=False) & bool(model.languages)
            for first, last, raw, ends in byte_slices(texts, 512):
                best, share, clear = (model.decode(ngram_features(raw, ends)) if model.languages
                                      else np.zeros((3, last - first)))
                known_here = known[first:last]
                pred = names[np.where(known_here, best, len(names) - 1).astype(int)]
                columns = [batch.column(i).slice(first, last - first) for i in range(batch.num_columns)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(pred, pa.string()), pa.array(np.where(known_here, share, 0.0)),
                     pa.array(known_here & (clear < CLEAR_SHARE))],
                    [*batch.schema.names, *found])

    return kept.mapInArrow(run, schema)
