"""From raw documents to a training mix: languages, repeated lines, near copies, benchmark quotes, sources.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, source_dir)`` and
returns the documents that go on, with the columns of ``documents``; the last adds
the number of each copy (in place of any column ``copy``).  ``run`` applies them all, writing every step's result to
the shared folder, so a lost executor costs one step's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import drop_quoting
from ledgerloom.llm.jobs import read, source_weights
from ledgerloom.llm.language_id import UNKNOWN, identify_language, train_language_model
from ledgerloom.llm.line_dedup import dedup_lines
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.near_dedup import near_duplicates
from ledgerloom.operators.staging import Staging

# How far the share of the best language's fit must lie on the way from an equal share of
# all languages to the whole.  Held-out texts reach 0.05 even with a handful of letters.
LEAST_LEAD = 0.03


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops texts without a letter and texts that fit no language among the documents' labels.

    Without labels there is no language to fit, and every text with a letter stays.
    """
    model = train_language_model(docs)
    rows = docs.select("text", F.struct(*_but(docs, "text")).alias("row"))
    if model.languages:
        found = identify_language(rows, model)
        equal = 1 / len(model.languages)
        fits = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= equal + LEAST_LEAD * (1 - equal))
    else:
        found, fits = rows, F.col("text").rlike(r"\p{L}")
    return found.where(fits).select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cuts runs of lines that an earlier document holds.

    Texts that share more than half of their lines with one earlier document go on
    whole, so that the next stage can see that they are copies.
    """
    rows = docs.select("doc_id", "text", F.struct(*_but(docs, "text")).alias("row"))
    shorter = dedup_lines(rows, keep_near_copies=True)
    columns = {c: F.col("row")[c] for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(columns["n_chars"])
    return shorter.select(*(columns[c].cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies, and one of repeated rows.

    Groups name documents by id, so texts that share an id with a different text all stay.
    """
    prints = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("print"))
    several = prints.groupBy("id").agg(F.min("print").alias("a"), F.max("print").alias("b")).where("a != b")
    extra = near_duplicates(docs).where("id != component_id").select("id").distinct().join(several, "id", "left_anti")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("print"))
    return rows.join(extra, "id", "left_anti").dropDuplicates(["id", "print"]).select("row.*")


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that quote a benchmark item."""
    return drop_quoting(docs, read(spark, source_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources meet their weights; ``copy`` counts from 1."""
    mix = mix_sources(docs, source_weights(docs)).where("copies > 0").select("id", "source", "copies").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & F.col("row.source").eqNullSafe(F.col("source"))
    return rows.join(mix, same).select(*(F.col("row")[c].alias(c) for c in _but(docs, "copy")),
                                       F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))


def _but(docs: DataFrame, column: str) -> list[str]:
    return [c for c in docs.columns if c != column]


STAGES = [
    ("languages", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark quotes", drop_benchmark_quotes),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training mix made from the folder's ``documents``."""
    stage = Staging(spark, "corpus")
    docs = read(spark, source_dir, "documents")
    for _, step in STAGES:
        docs = stage.keep(step(spark, docs, source_dir))
    return docs
