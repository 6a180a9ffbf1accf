"""Allow and block rules for URLs, looked up in a Bloom filter cascade.

A rule is a host and a path prefix written as one key (``example.org/es/``).  It
fits its host and every subdomain when the URL's path starts with the rule's
path; the longest fitting rule decides.

The lookup needs no join.  A first Bloom filter holds the listed keys.  The
corpus's own keys (every host suffix and path prefix that occurs) are the only
ones ever asked for, so its false positives can be found in advance; a second
filter holds those, a third the listed keys that the second one also accepts,
and so on until a level has no false positive left.  Asked level by level, the
cascade is exact for every key of the corpus, and its size follows the list, not
the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil, log, log2

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.staging import Staging


def _positions(key: Column, bits: int, hashes: int, level: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * 64 + i)), F.lit(bits).cast("long")) for i in range(hashes)]


def _bloom_filter(keys: DataFrame, count: int, wrong: float, level: int) -> Callable[[Column], Column]:
    """A test that accepts all ``keys`` and a share ``wrong`` of others."""
    bits = 64 * ceil(max(1, count) * 1.4427 * log2(1 / wrong) / 64)
    hashes = max(1, round(bits / max(1, count) * log(2)))
    hashes = min(hashes, 20)
    spots = keys.select(F.explode(F.array(*_positions(F.col("key"), bits, hashes, level))).alias("at"))
    filled = spots.groupBy(F.expr("at div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits")).collect()
    words = np.zeros(bits // 64, np.int64)
    for row in filled:
        words[row["word"]] = row["bits"]
    table = F.lit(words)

    def accepts(key: Column) -> Column:
        test = F.lit(True)
        for at in _positions(key, bits, hashes, level):
            word = F.get(table, F.floor(at / 64).cast("int"))
            test = test & (F.getbit(word, F.pmod(at, F.lit(64)).cast("int")) == 1)
        return test
    return accepts


def bloom_cascade(listed: DataFrame, universe: DataFrame) -> Callable[[Column], Column]:
    """An exact membership test in ``listed`` for every key of ``universe``.

    Both have a column ``key``.  The filters are collected to the driver: they
    take a few bytes for each listed key, whatever the size of the universe.
    """
    inside = listed.where("key IS NOT NULL").distinct()
    count = inside.count()
    if not count:
        return lambda key: F.lit(False)
    known = universe.agg(F.approx_count_distinct("key")).first()[0]
    levels = [_bloom_filter(inside, count, min(0.5, max(1e-6, count / (2 * max(1, known)))), 0)]
    outside = (universe.where(levels[0](F.col("key"))).select("key").distinct()
               .join(inside, "key", "left_anti"))
    while wrong := outside.count():
        levels.append(_bloom_filter(outside, wrong, 0.5, len(levels)))
        inside, outside = outside, inside.where(levels[-1](F.col("key")))

    def contains(key: Column) -> Column:
        found = F.lit(len(levels) % 2 == 1)
        for level, accepts in reversed(list(enumerate(levels))):
            found = F.when(accepts(key), found).otherwise(F.lit(level % 2 == 1))
        return found
    return contains


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, both empty without ``://``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(part(1), upper, lower), part(2)


def filter_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` in place of any such columns.

    ``rule`` is the longest fitting rule or null, and ``verdict`` says ``allow``
    or ``block``.  A URL that fits no rule is on no list and is allowed, and so
    is a null URL or one without ``://``.  A key on both lists blocks.  Repeated
    rows are returned as often as they occur.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url_col))
    split = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    lengths = sorted({len(rule[rule.find("/"):]) for rule in [*allow, *block]}, reverse=True)
    labels = F.split("host", r"\.")
    # "a.b.c" gives the suffixes "a.b.c", "b.c" and "c"
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    keys = F.flatten(F.transform(suffixes, lambda suffix: F.filter(
        F.array(*(F.when(F.length("path") >= n, F.concat(suffix, F.substring("path", 1, n))) for n in lengths)),
        lambda key: key.isNotNull())))
    keyed = split.withColumn("_keys", keys if lengths else F.array().cast("array<string>"))
    universe = Staging(spark, "url-keys").keep(keyed.select(F.explode("_keys").alias("key")).distinct())

    def members(rules: Sequence[str]) -> Callable[[Column], Column]:
        return bloom_cascade(spark.createDataFrame([(r,) for r in rules], "key string"), universe)

    allowed, blocked = members(allow), members(block)
    # the longest key first; of equally long ones a blocking one
    hits = F.filter(F.transform("_keys", lambda key: F.struct(
        F.length(key).alias("length"), blocked(key).alias("blocks"), allowed(key).alias("allows"), key.alias("key"))),
        lambda hit: hit["blocks"] | hit["allows"])
    return (keyed.withColumn("_hit", F.array_max(hits)).withColumns({
        "rule": F.col("_hit.key"),
        "verdict": F.when(F.col("_hit.blocks"), "block").otherwise("allow")})
        .drop("_keys", "_hit"))
