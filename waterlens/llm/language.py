"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Shifting the vectors by their place and multiplying them binds
three letters into one vector; adding up those of a text bundles it into its profile. A language's prototype is
the sum of its documents' profiles, and a text has the language whose prototype makes the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterlens.llm.sampling import hashed_sample

DIMENSIONS = 1024
#: Documents that the prototypes are learned from.
TRAINING_ROWS = 8192
#: Texts are profiled in pieces of about so many characters, n-grams in blocks of so many.
PIECE_CHARS, BLOCK_GRAMS = 1 << 19, 8192

UNKNOWN = "und"


class LetterGrams:
    """Profiles of texts over three-letter sequences; anything but a letter is a gap."""

    def __init__(self):
        self.number = np.full(0x110000, -1, np.int32)
        self.vectors = self._vector(0)[None]

    @staticmethod
    def _vector(letter: int) -> np.ndarray:
        return np.random.default_rng([7, letter]).choice(np.array([-1, 1], np.int8), DIMENSIONS)

    def _numbers(self, codes: np.ndarray) -> np.ndarray:
        numbers = self.number[codes]
        if numbers.min(initial=0) < 0:
            for code in np.unique(codes[numbers < 0]).tolist():
                letter = chr(code).isalpha()
                self.number[code] = len(self.vectors) if letter else 0
                if letter:
                    self.vectors = np.vstack((self.vectors, self._vector(code)))
            numbers = self.number[codes]
        return numbers

    def profiles(self, texts: list[str]) -> np.ndarray:
        """One unit vector per text; zero for a text without letters."""
        texts = [text.lower() for text in texts]
        codes = np.frombuffer("".join(f" {text} " for text in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = self._numbers(codes).astype(np.int64)
        row = np.repeat(np.arange(len(texts)), [len(text) + 2 for text in texts])[1:-1]
        size = len(self.vectors)
        grams = (letters[:-2] * size + letters[1:-1]) * size + letters[2:]
        kept = letters[1:-1] > 0
        grams, row = grams[kept], row[kept]
        if size ** 3 <= 1 << 22:
            present = np.flatnonzero(np.bincount(grams, minlength=1))
            place = np.zeros(size ** 3, np.int64)
            place[present] = np.arange(len(present))
            at = place[grams]
        else:
            present, at = np.unique(grams, return_inverse=True)
        result = np.zeros((len(texts), DIMENSIONS), np.float32)
        for first in range(0, len(present), BLOCK_GRAMS):
            block = present[first:first + BLOCK_GRAMS]
            a, b, c = (self.vectors[x] for x in (block // size ** 2, block // size % size, block % size))
            bound = (np.roll(a, 2, 1) * np.roll(b, 1, 1) * c).astype(np.float32)
            inside = (at >= first) & (at < first + len(block)) if len(present) > BLOCK_GRAMS else slice(None)
            counts = np.bincount(row[inside] * len(block) + at[inside] - first, minlength=len(texts) * len(block))
            result += counts.reshape(len(texts), -1).astype(np.float32) @ bound
        return result / np.maximum(np.linalg.norm(result, axis=1, keepdims=True), 1e-9)


def _pieces(texts: list) -> Iterator[list[str]]:
    piece, chars = [], 0
    for text in texts:
        piece.append(text or "")
        chars += len(piece[-1])
        if chars >= PIECE_CHARS:
            yield piece
            piece, chars = [], 0
    if piece:
        yield piece


def learn_prototypes(docs: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and their prototypes, from at most about ``rows`` documents of ``docs`` (doc_id, text, lang)."""
    def bundle(batches):
        grams, sums = LetterGrams(), {}
        for batch in batches:
            langs, at = np.array(batch.column("lang").to_pylist(), object), 0
            for piece in _pieces(batch.column("text").to_pylist()):
                found = grams.profiles(piece)
                for lang in set(langs[at:at + len(piece)]):
                    sums[lang] = sums.get(lang, 0) + found[langs[at:at + len(piece)] == lang].sum(0, dtype=np.float64)
                at += len(piece)
        yield pa.RecordBatch.from_pydict({"lang": list(sums), "bundle": [v.tolist() for v in sums.values()]},
                                         pa.schema([("lang", pa.string()), ("bundle", pa.list_(pa.float64()))]))

    labelled = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    sums = {}
    for lang, values in hashed_sample(labelled, "doc_id", rows).select("text", "lang").mapInArrow(
            bundle, "lang string, bundle array<double>").collect():
        sums[lang] = sums.get(lang, 0) + np.array(values)
    names = sorted(sums)
    if not names:
        return [], np.zeros((0, DIMENSIONS), np.float32)
    prototypes = np.array([sums[name] for name in names])
    return names, (prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def identify_languages(docs: DataFrame, held_out: Column, rows: int = TRAINING_ROWS) -> DataFrame:
    """Predict the language of every whole text of ``docs`` (doc_id, text, lang).

    Rows where ``held_out`` holds are never learned from. Returns doc_id, held_out, lang_pred and score, the cosine
    with the language's prototype (0 to 1). A text that is null or has no letter is 'und' with score 0, as is every
    text when nothing could be learned. Repeated rows are each predicted.
    """
    docs = docs.select("doc_id", F.col("text").cast("string"), "lang", held_out.alias("held_out"))
    names, prototypes = learn_prototypes(docs.where("not held_out"), rows)

    def predict(batches):
        grams = LetterGrams()
        for batch in batches:
            langs, scores = [], []
            for piece in _pieces(batch.column("text").to_pylist()):
                found = grams.profiles(piece)
                cosines = found @ prototypes.T if names else np.zeros((len(piece), 1))
                best = cosines.argmax(1)
                known = np.abs(found).max(1) > 0 if names else np.zeros(len(piece), bool)
                langs += [names[k] if sure else UNKNOWN for k, sure in zip(best, known)]
                scores += np.where(known, np.clip(cosines.max(1), 0, 1), 0).astype(float).tolist()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(langs, pa.string()),
                                              pa.array(scores, pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "held_out").mapInArrow(
        predict, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
