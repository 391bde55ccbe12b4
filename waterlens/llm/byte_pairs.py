"""Byte-level BPE: texts to token ids and back, exactly as repeated lowest-rank merges would give them.

Merging a long run of letters pair by pair is quadratic. Here one pass of an Aho-Corasick automaton finds the longest
token that starts at every byte, and the ids are chosen from left to right. Two neighbours are right if merging their
bytes never joins something across the border between them; this depends on the two tokens alone, so the answer is
remembered. Where no token fits, the last choice is taken back and a shorter token tried. A byte offset found to lead
nowhere is never entered again, which keeps the work linear.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import islice
from operator import methodcaller

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Contractions, letters, digits and other signs (each with one space before it), and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Remembered answers per task; full memories start again.
MEMORY = 1 << 18
#: Letters, or pieces of a longer text, that are handled together.
LONG_TEXT = 1 << 18
#: Longer pieces of text are encoded each time they occur.
REMEMBERED_LETTERS = 48
#: Rows decoded at a time.
DECODED_ROWS = 256
#: Bytes of ids that are gathered before a task hands them on.
BATCH_BYTES = 1 << 22


class BytePairVocabulary:
    """Tokens by rank, with the last merge of each.

    ``halves`` of a token are the two that merge into it. A single byte, or a token that merging never produces, has none;
    the latter is used only where it is a whole piece of text.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.halves = {rank: self._last_merge(token, rank) for token, rank in ranks.items() if len(token) > 1}

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int] | None:
        parts = [token[k:k + 1] for k in range(len(token))]
        while len(parts) > 2:
            lowest, place = min((self.ranks.get(a + b, rank), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if lowest >= rank:
                return None
            parts[place:place + 2] = [parts[place] + parts[place + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def __getstate__(self) -> dict:
        return {name: self.__dict__[name] for name in ("ranks", "tokens", "halves")}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """All tokens that merging can produce; bytes are Latin-1 letters there."""
        found = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            if len(token) == 1 or self.halves[rank]:
                found.add_word(token.decode("latin-1"), (rank, len(token)))
        found.make_automaton()
        return found

    @cached_property
    def _shorter(self) -> dict[int, tuple[int | None, int]]:
        return {}

    @cached_property
    def _together(self) -> dict[tuple[int, int], bool]:
        return {}

    @cached_property
    def _pieces(self) -> tuple[dict[str, bytes], dict[str, bytes]]:
        return {}, {}

    @cached_property
    def reach(self) -> int:
        """Length of the longest token."""
        return max(map(len, self.ranks))

    def shorter(self, rank: int) -> tuple[int | None, int]:
        """The longest other token that this one begins with, and its length."""
        if rank not in self._shorter:
            token = self.tokens[rank]
            starts = ((self.ranks.get(token[:k]), k) for k in range(len(token) - 1, 0, -1))
            self._shorter[rank] = next(((r, k) for r, k in starts if r is not None and (k == 1 or self.halves[r])), (None, 0))
        return self._shorter[rank]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens ends with just these two.

        Undoes the merges of both, latest first, and looks at the pair that touched at the border before each of them:
        had that pair a lower rank than what was merged next, it would have been joined. Of equal ranks the left merge
        comes first.
        """
        key, limit, apart = (left, right), (float("inf"), 0), self._together.get((left, right))
        if apart is not None:
            return apart
        apart = True
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right])
            if joined is not None and (joined, 1) < limit:
                apart = False
                break
            halves_left, halves_right = self.halves.get(left), self.halves.get(right)
            if halves_left is None and halves_right is None:
                break
            if halves_right is None or (halves_left is not None and left > right):
                limit, left = (left, 0), halves_left[1]
            else:
                limit, right = (right, 2), halves_right[0]
        if len(self._together) >= MEMORY:
            self._together.clear()
        self._together[key] = apart
        return apart

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one piece of the split text."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return (whole,)
        letters, fit, longest = piece.decode("latin-1"), self._together.get, self.automaton.iter_long
        ids, starts, at, lost = [], [], 0, set()
        while at < len(letters):
            token, length = next(longest(letters[at:at + self.reach]))[1]
            while at + length in lost or ids and not (fit((ids[-1], token)) or self.stay_apart(ids[-1], token)):
                token, length = self.shorter(token)
                while token is None:  # nothing fits here: take the last choice back
                    lost.add(at)
                    at = starts.pop()
                    token, length = self.shorter(ids.pop())
            ids.append(token)
            starts.append(at)
            at += length
        return tuple(ids)

    def encode(self, text: str, split: regex.Pattern) -> bytes:
        """Ids of a whole text, four bytes each."""
        return b"".join(self._encoded(pieces) for pieces in _split(text, split))

    def _encoded(self, pieces: list[str]) -> bytes:
        known, older = self._pieces
        found = list(map(known.get, pieces))
        if None in found:
            for k, piece in enumerate(pieces):
                if found[k] is None:
                    found[k] = known.get(piece) or older.get(piece) or array("i", self.encode_piece(piece.encode())).tobytes()
                    if len(piece) <= REMEMBERED_LETTERS:
                        known[piece] = found[k]
            if len(known) > MEMORY:  # forget what was not met for long
                older.clear()
                older.update(known)
                known.clear()
        return b"".join(found)


def _split(text: str, split: regex.Pattern) -> Iterator[list[str]]:
    """The pieces of a text in order; those of a very long text in several lists."""
    if len(text) <= LONG_TEXT:
        yield split.findall(text)
        return
    matches = map(methodcaller("group"), split.finditer(text))
    while pieces := list(islice(matches, LONG_TEXT)):
        yield pieces


def read_vocabulary(spark: SparkSession, path: str | None = None) -> BytePairVocabulary:
    """A rank file: one token a line, Base64 and rank.

    ``path`` is any path that Spark can read; without one it is byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR
    names, a local file of the driver.
    """
    if path is None:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
            lines = file.read().splitlines()
    else:
        lines = [row.value.encode() for row in spark.read.text(path).collect()]
    pairs = (line.split() for line in lines if line.strip())
    return BytePairVocabulary({base64.b64decode(token): int(rank) for token, rank in pairs})


def encode_texts(documents: DataFrame, vocabulary: BytePairVocabulary, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every whole text of ``documents`` (doc_id, text): doc_id and ids.

    A null or empty text has no ids. Every row gives one row, also where doc_id is null or repeated; other columns are
    left out. The vocabulary is sent to every executor; its size is that of its file, whatever the corpus.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, split = shared.value, regex.compile(pattern)
        for batch in batches:
            texts, ids = batch.column("text"), batch.column("doc_id")
            first, found, size = 0, [], 0
            for row in range(len(batch)):
                found.append(known.encode(texts[row].as_py() or "", split))
                size += len(found[-1])
                if size >= BATCH_BYTES or row == len(batch) - 1:
                    ends = np.cumsum([0, *map(len, found)]) // 4
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                    yield pa.RecordBatch.from_arrays([ids.slice(first, row + 1 - first), lists], ["doc_id", "ids"])
                    first, found, size = row + 1, [], 0

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decoded_text(ids: str | Column, vocabulary: BytePairVocabulary) -> Column:
    """The UTF-8 bytes that a column of token ids stands for; unknown ids stand for none."""
    last = max(vocabulary.tokens)
    tokens = pa.array([vocabulary.tokens.get(k, b"") for k in range(last + 2)], pa.binary())

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        found = []
        for first in range(0, len(lists), DECODED_ROWS):
            part = lists.slice(first, DECODED_ROWS)
            known = pc.and_(pc.greater_equal(part.flatten(), 0), pc.less_equal(part.flatten(), last))
            words = tokens.take(pc.if_else(pc.fill_null(known, False), part.flatten(), last + 1))
            lengths = pc.fill_null(pc.list_value_length(part), 0).to_numpy()
            ends = pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32())
            joined = pc.binary_join(pa.ListArray.from_arrays(ends, words), b"")
            found.append(pc.if_else(part.is_valid(), joined, None))
        return pa.concat_arrays(found) if found else pa.array([], pa.binary())

    return decode(ids)
