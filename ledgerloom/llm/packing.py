"""Packs the token ids of documents into training sequences of a fixed length.

Every task keeps a fixed number of open sequences.  A document goes into the
fullest one that still has room for all of it.  If none has, the fullest is
completed with the document's first ids and given out, and the rest of the
document looks for a place again.  So memory stays bounded, documents are cut
only where a sequence ends, and sequences given out have no padding.

At its end a task joins its open sequences and has at most one left that isn't
full.  These leftovers are laid end to end over all tasks and cut again, so the
whole corpus has one sequence that needs padding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.staging import Staging

OPEN_SEQUENCES = 16
ID_BYTES = 4                     # ids are little-endian unsigned 32-bit numbers
MOST_CACHED = 1_000_000           # words whose ids a Python worker remembers
BATCH_BYTES = 8 << 20
FIRST_JOINED = 1 << 62           # ids of sequences made from leftovers start here
PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+([.,]?)")


class WordIds(dict):
    """The token ids of a blank-separated word (UTF-8), computed when first asked for.

    For tokenizers that drop white space, so that a text's ids are those of its words.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content.encode() for t in special.values()]
        self.ids = [i.to_bytes(ID_BYTES, "little") for i in range(max([self.tokenizer.get_vocab_size() - 1, *special]) + 1)]
        self.letters = _Letters(self.tokenizer.pre_tokenizer)
        self.folds_case = self.encode("Aß.É") == self.encode("aß.é")
        # one run of letters is one pre-token, which the merge model takes as it is
        self.plain = self.folds_case and all(self._merged(w) == self.encode(w) for w in ("straße", "élève", "the"))
        self.marks = {}
        if self.plain and self.encode("the.") == self.encode("the") + self.encode("."):
            self.marks = {mark[0]: self.encode(mark.decode()) for mark in (b".", b",")}

    def encode(self, text: str) -> bytes:
        return b"".join([self.ids[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def _merged(self, word: str) -> bytes:
        return b"".join([self.ids[t.id] for t in self.tokenizer.model.tokenize(word.translate(self.letters))])

    def __missing__(self, word: bytes) -> bytes:
        if word[-1] in self.marks and word[:-1].isalpha():
            return self[word[:-1]] + self.marks[word[-1]]       # quicker than remembering more words
        if len(self) >= MOST_CACHED:
            self.clear()
        text = word.decode(errors="replace")
        plain = PLAIN_WORD.fullmatch(text) if self.plain else None
        if plain and plain[1] and self.marks:
            return self[word[:-1]] + self.marks[word[-1]]
        ids = self[word] = self._merged(text.lower()) if plain and not plain[1] else self.encode(text)
        return ids

    def of_text(self, text: bytes) -> bytes:
        if self.folds_case and text.isascii():
            lower = text.lower()         # fewer different words to remember
            if not any(s in lower for s in self.special):
                text = lower
        return b"".join(map(self.__getitem__, text.split()))


class _Letters(dict):
    """How the tokenizer writes a character before it merges, by code point."""

    def __init__(self, pre_tokenizer):
        super().__init__()
        self.pre_tokenizer = pre_tokenizer

    def __missing__(self, point: int) -> str:
        self[point] = "".join(piece for piece, _ in self.pre_tokenizer.pre_tokenize_str(chr(point)))
        return self[point]


@lru_cache(1)
def word_ids(tokenizer_json: str) -> WordIds:
    """The words known to this Python worker, kept from task to task."""
    return WordIds(tokenizer_json)


class OpenSequences:
    """A fixed number of sequences that still have room, each a list of pieces and its length."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.open: list[tuple[int, list]] = []

    def add(self, doc, ids: bytes) -> Iterator[list]:
        """Places a document and yields the sequences that became full, as lists of pieces."""
        total, start = len(ids) // ID_BYTES, 0
        while start < total:
            left = total - start
            fits = [i for i, (used, _) in enumerate(self.open) if used + left <= self.size]
            if fits:
                at = max(fits, key=lambda i: self.open[i][0])
            elif len(self.open) < self.most and left < self.size:
                at = len(self.open)
                self.open.append((0, []))
            elif left >= self.size:
                yield [(doc, start, self.size, total, ids[ID_BYTES * start:ID_BYTES * (start + self.size)], 0)]
                start += self.size
                continue
            else:
                at = max(range(len(self.open)), key=lambda i: self.open[i][0])
            used, pieces = self.open[at]
            taken = min(left, self.size - used)
            pieces.append((doc, start, taken, total, ids[ID_BYTES * start:ID_BYTES * (start + taken)], used))
            start += taken
            self.open[at] = used + taken, pieces
            if used + taken == self.size:
                yield self.open.pop(at)[1]

    def close(self) -> Iterator[list]:
        """Joins what is open, the fullest first; the last list may be short."""
        pieces = [p for _, own in sorted(self.open, key=lambda s: -s[0]) for p in own]
        self.open, filled, used = [], [], 0
        for doc, start, length, total, ids, _ in pieces:
            while length:
                taken = min(length, self.size - used)
                filled.append((doc, start, taken, total, ids[:ID_BYTES * taken], used))
                start, length, used, ids = start + taken, length - taken, used + taken, ids[ID_BYTES * taken:]
                if used == self.size:
                    yield filled
                    filled, used = [], 0
        if filled:
            yield filled


def pack_sequences(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                   size: int = 4096, end_id: int = 2, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """One row for each piece of a document: ``(id_col, start, length, ids, doc_tokens, sequence_id, offset)``.

    ``tokenizer_json`` is the text of a ``tokenizers`` file whose tokenizer drops white
    space.  A document's ids are those of its text and then ``end_id``; a null or empty
    text has that one id only.  ``ids`` holds the piece's ids as little-endian unsigned
    32-bit numbers, ``start`` its place in the document's ``doc_tokens`` ids, ``offset``
    its place in the sequence.  Each row of ``docs`` is packed on its own, repeated rows
    and null ids included; other columns are ignored.
    """
    stage = Staging(docs.sparkSession, "packing")
    texts = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text"))
    names = [id_col, "start", "length", "doc_tokens", "ids", "offset", "sequence_id", "leftover"]
    schema = (f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, start long, length long, doc_tokens long, "
              "ids binary, offset long, sequence_id long, leftover int")
    end = end_id.to_bytes(ID_BYTES, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, windows = word_ids(tokenizer_json), OpenSequences(size, open_sequences)
        task = TaskContext.get().partitionId()
        sequence, rows, held, kind = task << 32, [], 0, pa.null()

        def filled(sequences: Iterator[list]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, rows, held
            for pieces in sequences:
                full = pieces[-1][2] + pieces[-1][5] == size
                rows += [(*p, sequence if full else None, None if full else task) for p in pieces]
                sequence += 1
                held += size * ID_BYTES
                if held > BATCH_BYTES:
                    yield batch_of(rows)
                    rows, held = [], 0

        def batch_of(rows: list) -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int32()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            kind = batch.column(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield from filled(windows.add(doc, known.of_text(text.as_py() or b"") + end))
        yield from filled(windows.close())
        if rows:
            yield batch_of(rows)

    pieces = stage.keep(texts.mapInArrow(run, schema))
    columns = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    left = pieces.where("leftover IS NOT NULL")
    # one row for each task, so one task can lay them end to end
    ends = left.groupBy("leftover").agg(F.sum("length").alias("_size")).select(
        F.col("leftover").alias("_leftover"),
        (F.sum("_size").over(Window.orderBy("leftover")) - F.col("_size")).alias("_before"))
    placed = left.join(ends, F.col("leftover") == F.col("_leftover")).withColumn("_at", F.col("_before") + F.col("offset"))
    last = F.col("_at") + F.col("length") - 1
    cut = placed.withColumn("_nth", F.explode(F.sequence(F.floor(F.col("_at") / size), F.floor(last / size))))
    first = F.greatest("_at", F.col("_nth") * size)
    taken = F.least(last + 1, (F.col("_nth") + 1) * size) - first
    skipped = first - F.col("_at")
    joined = cut.select(
        id_col, (F.col("start") + skipped).alias("start"), taken.alias("length"),
        F.substring("ids", (ID_BYTES * skipped + 1).cast("int"), (ID_BYTES * taken).cast("int")).alias("ids"),
        "doc_tokens", (F.lit(FIRST_JOINED) + F.col("_nth")).alias("sequence_id"),
        (first - F.col("_nth") * size).alias("offset"))
    return pieces.where("leftover IS NULL").select(*columns).unionByName(joined)
