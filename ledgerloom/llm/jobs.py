"""Corpus jobs: each applies one operator to a whole table of a folder.

The folder holds ``documents`` (doc_id, text, lang, source), ``pages`` (page_id,
url), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality), one Parquet
file or folder each, named ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.collocations import collocations
from ledgerloom.llm.decontamination import find_quotes
from ledgerloom.llm.language_id import identify_language, train_language_model
from ledgerloom.llm.line_dedup import dedup_lines
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.near_dedup import near_duplicates
from ledgerloom.llm.packing import pack_sequences
from ledgerloom.llm.passage_dedup import shared_passages
from ledgerloom.llm.quality_model import score_quality, train_quality_model
from ledgerloom.llm.quality_rules import apply_quality_rules
from ledgerloom.llm.spelling import count_runs, spelling_variants
from ledgerloom.llm.token_counts import count_tokens, piece_scores
from ledgerloom.llm.url_filter import filter_urls

ALLOWED = ("org/", "com/fr/")
BLOCKED = ("example.org/es/", "example.org/en/1", "com/de/")
GOOD_SCORE = 0.7
LEAST_SPELLED = 5                # occurrences of a word that counts as a spelling
TYPO_EVERY = 199                 # one run in so many loses a character


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part kept for evaluation, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's group of near copies, on shingles of two words; the smallest id is kept."""
    found = near_duplicates(read(spark, source_dir, "documents"), shingle_words=2)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Texts without the runs of lines that an earlier document holds, with the lines removed."""
    return dedup_lines(read(spark, source_dir, "documents").select("doc_id", "text"))


def passages_shared_by_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one, with their classes."""
    return shared_passages(read(spark, source_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document; a third of them is held out from learning."""
    docs = read(spark, source_dir, "documents")
    model = train_language_model(docs.where(~held_out(3, 1)))
    return (identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "ambiguous"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that decides."""
    return filter_urls(read(spark, source_dir, "pages").select("page_id", "url"), ALLOWED, BLOCKED).drop("url")


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in order, a null source last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())     # over one row per source
    return docs.select("source").distinct().select(
        "source", ((F.row_number().over(order) - 1) % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words to take from each document so that the sources meet their weights."""
    docs = read(spark, source_dir, "documents")
    return mix_sources(docs, source_weights(docs)).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that quote benchmark items, and where."""
    return find_quotes(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def document_tokens(spark: SparkSession, source_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Words and tokens of each document under a SentencePiece vocabulary.

    The vocabulary file is read on the submitting machine, from ``TOKENIZER_DIR`` by default.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read(spark, source_dir, "documents"), piece_scores(f"{folder}/piece_bpe_32k.model"))


def document_rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and the quality rules' verdict for each document."""
    return apply_quality_rules(read(spark, source_dir, "documents").select("doc_id", "text")).drop("text")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for each document; a quarter of the labels is held out from learning."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read(spark, source_dir, "labels").where(~held_out(4, 2)))
    return score_quality(docs, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def language_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations(read(spark, source_dir, "documents"))


def word_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of the documents with their usual spelling; some occurrences lose a character first.

    The lost characters are typing errors in known places, so the result shows how many are put right.
    """
    runs = count_runs(read(spark, source_dir, "documents"), typo_every=TYPO_EVERY)
    return spelling_variants(runs.where(F.col("n") >= LEAST_SPELLED))


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of a document lies in training sequences of 4,096 tokens, with a checksum of its ids.

    The tokenizer file is read on the submitting machine, from ``TOKENIZER_DIR`` by default.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/word_bpe_49k.json", encoding="utf-8") as file:
        pieces = pack_sequences(read(spark, source_dir, "documents"), file.read())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
