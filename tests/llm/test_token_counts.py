"""Token counts against a search over every possible split."""

from __future__ import annotations

import random

from ledgerloom.llm.token_counts import BYTE_SCORE, WORD_MARK, PieceTrie, count_tokens

# sums of eighths are exact, so equal splits tie exactly
SCORES = {WORD_MARK: -3.0, WORD_MARK + "a": -2.0, "a": -2.5, "b": -2.625, "ab": -3.125, "ba": -3.25, "aba": -4.375,
          "bb": -5.0, WORD_MARK + "bab": -5.125, "é": -4.0}


def all_splits(text: str):
    if not text:
        yield 0.0, 0
    for n in range(1, len(text) + 1):
        options = [(SCORES[text[:n]], 1)] if text[:n] in SCORES else []
        if n == 1:
            size = len(text[0].encode())
            options.append((size * BYTE_SCORE, size))
        for score, tokens in options:
            for rest, more in all_splits(text[n:]):
                yield score + rest, tokens + more


def best_count(word: str) -> int:
    top = max(score for score, _ in all_splits(WORD_MARK + word))
    return min(n for score, n in all_splits(WORD_MARK + word) if abs(score - top) < 1e-9)


def test_counts_equal_the_best_of_all_splits():
    rng = random.Random(3)
    words = ["".join(rng.choice("aabbé€") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    for most_nodes in (10**6, 5):       # the second starts a new trie all the time
        trie = PieceTrie(SCORES, most_nodes)
        assert [trie[w.encode()] for w in words] == [best_count(w) for w in words]


def test_long_words_count_like_short_ones():
    trie = PieceTrie({WORD_MARK: -1.0, "ab": -1.0, "a": -5.0, "b": -5.0})
    assert trie[b"ab" * 5000] == 5001
    assert len(trie.children) == 1


def test_no_ending_is_looked_up_beyond_the_pieces():
    class Counting(dict):
        asked = 0

        def get(self, *args):
            self.asked += 1
            return super().get(*args)

    trie = PieceTrie({WORD_MARK: -1.0, "b": -0.0, "a" * 16: -1.0})
    trie.endings = Counting(trie.endings)
    assert trie[b"b" * 40] == 41
    assert trie.endings.asked <= 2 * 41


def test_rows_and_odd_texts(spark):
    rows = [(1, "ab  ab\nbab", 1), (2, None, 1), (3, "", 1), (4, " \t", 1), (1, "ab  ab\nbab", 1), (None, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(tuple(-1 if v is None else v for v in r) for r in count_tokens(docs, SCORES).collect())
    each = 2 * best_count("ab") + best_count("bab")
    assert got == [(-1, 1, 1), (1, 3, each), (1, 3, each), (2, 0, 0), (3, 0, 0), (4, 0, 0)]
    assert count_tokens(docs.limit(0), SCORES).count() == 0
