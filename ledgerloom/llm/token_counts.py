"""Token counts of whole texts under a unigram tokenizer, shared over a prefix trie.

A pre-token (a word with a leading word mark) is split into the vocabulary
pieces with the best total score.  The best score of a prefix depends on the
prefix alone, so pre-tokens are inserted into a trie and each node stores its
best score and token count once; all pre-tokens that start the same way reuse
it, and a word's count is read off its last node.

Every task keeps its own trie and starts a new one when it has grown to a fixed
number of nodes, so memory stays bounded on any text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_MARK = "▁"
MOST_NODES = 400_000
LONGEST_SHARED = 64        # longer pre-tokens are counted without storing their prefixes
BYTE_SCORE = -25.0         # a character outside the vocabulary costs one token per UTF-8 byte


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probabilities for the pieces of a SentencePiece vocabulary file.

    The pieces of a merge vocabulary are listed by falling frequency without
    probabilities, so they get those of Zipf's law for their place in the list.
    """
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=model_file)
    usual = [vocabulary.id_to_piece(i) for i in range(len(vocabulary))
             if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
    total = log(sum(1 / (place + 2) for place in range(len(usual))))
    return {piece: -log(place + 2) - total for place, piece in enumerate(usual)}


class PieceTrie(dict):
    """Maps a UTF-8 word to its number of tokens; unseen words are counted when first asked for."""

    def __init__(self, scores: Mapping[str, float], most_nodes: int = MOST_NODES):
        super().__init__()
        self.most_nodes = most_nodes
        self.longest = max(map(len, scores), default=1)
        # every ending of a piece, with the score of those that are pieces themselves
        self.endings: dict[str, float | None] = dict.fromkeys(
            piece[start:] for piece in scores for start in range(len(piece)))
        self.endings.update(scores)
        self._restart()

    def _restart(self) -> None:
        self.clear()
        # the trie's nodes by their prefix: best score, and tokens as a negative number
        self.children: dict[str, tuple[float, int]] = {"": (0.0, 0)}

    def _forward(self, text: str, end: int, before: list[tuple[float, int]]) -> tuple[float, int]:
        """Best way to split the first ``end`` characters; ``before[-n]`` is that of ``n`` characters less."""
        letter = text[end - 1]
        size = 1 if letter < "\x80" else len(letter.encode())
        top, most = before[-1]
        top, most = top + size * BYTE_SCORE, most - size
        score_of = self.endings.get
        for n in range(1, end + 1):
            piece = score_of(text[end - n:end], False)
            if piece is None:
                continue
            if piece is False:          # no longer piece ends like this either
                break
            score, tokens = before[-n]
            score += piece
            if score > top or score == top and tokens > most + 1:
                top, most = score, tokens - 1
        return top, most

    def __missing__(self, word: bytes) -> int:
        text = WORD_MARK + word.decode(errors="replace")
        if len(text) > LONGEST_SHARED:
            path = [(0.0, 0)]
            for end in range(1, len(text) + 1):
                path.append(self._forward(text, end, path))
                if len(path) > 4 * self.longest:
                    del path[:-self.longest]
            return -path[-1][1]
        if len(self.children) > self.most_nodes:
            self._restart()
        nodes, known = self.children, len(text)
        while text[:known] not in nodes:
            known -= 1
        path = [nodes[text[:end]] for end in range(max(0, known + 1 - self.longest), known + 1)]
        for end in range(known + 1, len(text) + 1):
            best = nodes[text[:end]] = self._forward(text, end, path)
            path.append(best)
        self[word] = -path[-1][1]
        return self[word]


def count_tokens(docs: DataFrame, scores: Mapping[str, float], id_col: str = "doc_id",
                 text_col: str = "text", most_nodes: int = MOST_NODES) -> DataFrame:
    """``(id_col, n_words, n_tokens)`` for each row; 0 for a null, empty or blank text.

    Words are separated by ASCII white space.  Rows are returned as often as
    they occur, null ids included; other columns are ignored.
    """
    kept = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text"))
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_words long, n_tokens long"
    scores = dict(scores)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PieceTrie(scores, most_nodes)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                split = (text.as_py() or b"").split()
                words.append(len(split))
                tokens.append(sum(map(trie.__getitem__, split)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                [id_col, "n_words", "n_tokens"])

    return kept.mapInArrow(run, schema)
