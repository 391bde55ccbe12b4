"""Personal data in texts: patterns, and a skip-chain conditional random field for what they miss.

Patterns find e-mail addresses, IP addresses, card and phone numbers in their usual form. The same number often
comes again in another form, without its plus sign or cut short. The field labels every number-like or
address-like mention of a document together: neighbouring mentions share a potential, and so do distant ones with
the same last digits or letters. Passing messages along these links gives a document consistent labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterlens.llm.sampling import hashed_sample

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)

#: Documents with mentions that the field is learned from, and how sure it must be of a mention.
TRAINING_ROWS, SURE = 2048, 0.9
#: Weights of equal labels along chain and skip links before anything is learned, and of no label for a mention on
#: its own: without other evidence a repeat has its partner's label, and any other mention has none.
EXPECTED, ALONE = np.array([0.0, 8.0]), 4.0
#: Mentions are repeats when so many of their last letters and digits agree.
SAME_END = 7

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MENTION = re.compile(r"(?<![A-Za-z0-9+.])\+?[0-9][0-9 ().-]*+|(?<![^\s])[^\s@]*+@[^\s@]++")
_NUMERIC = re.compile(r"[0-9@]")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_patterns(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything in the usual form, in order of start, then kind.

    Each kind is matched from the left without overlaps; a match that fails its check is passed over whole.
    """
    found, done = [], 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        if start < match.start():
            found.append((start, 0, match.end()))
            done = match.end()
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                found.append((match.start(), kind, match.end()))
    return sorted(found)


@dataclass
class Mentions:
    """The mentions of one document: spans, features, known labels (-1 where unknown) and links."""

    spans: list[tuple[int, int]]
    features: np.ndarray
    labels: np.ndarray
    chain: np.ndarray
    skips: np.ndarray


def mentions_of(text: str, known: list[tuple[int, int, int]]) -> Mentions:
    """Known spans, and the other number-like or address-like ones that do not touch them."""
    spans = [(start, end, kind) for start, kind, end in known]
    starts, ends = np.array([s for s, _, _ in spans] or [0]), np.maximum.accumulate([e for _, e, _ in spans] or [0])
    for match in _MENTION.finditer(text):
        piece = match[0].rstrip(" ().-")
        before = np.searchsorted(starts, match.start() + len(piece)) - 1
        after = text[match.start() + len(piece):match.start() + len(piece) + 1]
        if (sum(map(str.isdigit, piece)) >= SAME_END or "@" in piece) and not after.isalnum() and (before < 0 or ends[before] <= match.start()):
            spans.append((match.start(), match.start() + len(piece), -1))
    spans.sort()
    last, skips, features = {}, [], np.zeros((len(spans), 12), np.float32)
    for k, (start, end, _) in enumerate(spans):
        piece = text[start:end]
        bare = re.sub(r"[^\w]", "", piece).lower()
        digits = sum(map(str.isdigit, bare))
        features[k] = (1, "@" in piece, "@" in piece and "." in piece.rpartition("@")[2], piece.startswith("+"), piece.count(".") == 3,
                       any(c in piece for c in " ()-"), digits < 10, 10 <= digits <= 12, 13 <= digits <= 15, 16 <= digits <= 19,
                       digits > 19, 14 <= digits <= 19 and bare.isdigit() and bare.isascii() and _luhn(bare))
        if len(bare) >= SAME_END:
            if bare[-SAME_END:] in last:
                skips.append((last[bare[-SAME_END:]], k))
            last[bare[-SAME_END:]] = k
    repeats = set(skips)
    chain = np.array([(k, k + 1) for k in range(len(spans) - 1) if (k, k + 1) not in repeats], int).reshape(-1, 2)
    return Mentions([s[:2] for s in spans], features, np.array([s[2] for s in spans], int), chain, np.array(skips, int).reshape(-1, 2))


@dataclass
class SkipChainField:
    """Weights of the features for each label, and of equal labels along chain and skip links."""

    features: np.ndarray
    chain: float
    skip: float

    @classmethod
    def learn(cls, documents: list[Mentions], rounds: int = 400, rate: float = 0.5, seed: int = 0) -> SkipChainField:
        """Maximise the pseudo-likelihood: every label given its features and its neighbours' labels.

        Spans in the usual form are the positive examples, other mentions without a repeat in that form the
        negative ones. In a second copy of the positive examples all features but the first are hidden, so that
        the links have to carry them.
        """
        x, y, links = [np.zeros((0, 12), np.float32)], [np.zeros(0, int)], [np.zeros((0, 2, NONE + 1))]
        for mentions in documents:
            known = np.where(mentions.labels < 0, NONE, mentions.labels)
            near = np.zeros((len(known), 2, NONE + 1))
            for at, edges in enumerate((mentions.chain, mentions.skips)):
                np.add.at(near, (edges[:, 0], at, known[edges[:, 1]]), 1)
                np.add.at(near, (edges[:, 1], at, known[edges[:, 0]]), 1)
            usable = (mentions.labels >= 0) | (near[:, 1, :NONE].sum(1) == 0)
            repeated = (mentions.labels >= 0) & (near[:, 1, :NONE].sum(1) > 0)
            hidden = mentions.features[repeated] * (np.arange(12) == 0)
            x += [mentions.features[usable], hidden]
            y += [known[usable], known[repeated]]
            links += [near[usable], near[repeated]]
        x, y, links = np.concatenate(x), np.concatenate(y), np.concatenate(links)
        weights, shared, target = np.zeros((12, NONE + 1)), EXPECTED.copy(), np.eye(NONE + 1)[y]
        weights[0, NONE] = ALONE
        for _ in range(rounds if len(y) else 0):
            logits = x @ weights + np.einsum("nkl,k->nl", links, shared)
            chance = np.exp(logits - logits.max(1, keepdims=True))
            error = target - chance / chance.sum(1, keepdims=True)
            weights += rate * (x.T @ error / len(y) - 1e-2 * (weights - ALONE * (np.indices(weights.shape) == [[[0]], [[NONE]]]).all(0)))
            shared += rate * (np.einsum("nkl,nl->k", links, error) / len(y) - 1e-4 * (shared - EXPECTED))
        return cls(weights, float(shared[0]), float(shared[1]))

    def chances(self, mentions: Mentions, rounds: int = 12) -> np.ndarray:
        """Probability of every label of every mention, by loopy message passing; known labels are fixed."""
        scores = mentions.features @ self.features
        known = mentions.labels >= 0
        scores[known] = -50.0
        scores[known, mentions.labels[known]] = 0.0
        edges = np.concatenate((mentions.chain, mentions.skips))
        shared = np.repeat([self.chain, self.skip], [len(mentions.chain), len(mentions.skips)])
        source, target = np.concatenate((edges, edges[:, ::-1])).T
        gain = np.expm1(np.concatenate((shared, shared)))[:, None]
        back = np.concatenate((np.arange(len(edges)) + len(edges), np.arange(len(edges))))
        messages, belief = np.zeros((len(source), NONE + 1)), scores
        for _ in range(rounds if len(source) else 0):
            sent = belief[source] - messages[back]
            sent = np.exp(sent - sent.max(1, keepdims=True))
            messages = np.log1p(np.maximum(gain * sent / sent.sum(1, keepdims=True), -0.999))
            belief = scores.copy()
            np.add.at(belief, target, messages)
        chance = np.exp(belief - belief.max(1, keepdims=True))
        return chance / chance.sum(1, keepdims=True)


def learn_field(docs: DataFrame, rows: int = TRAINING_ROWS) -> SkipChainField:
    """Fit the field on at most about ``rows`` documents that have digits or an at sign."""
    sample = hashed_sample(docs.where(r"text rlike '[0-9@]'"), "doc_id", rows)
    return SkipChainField.learn([mentions_of(text, find_patterns(text)) for text, in sample.select("text").limit(2 * rows).toLocalIterator()])


def find_private_data(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Find personal data in every whole text of ``docs`` (doc_id, text).

    Returns doc_id, spans (an array of start, end, kind and usual, by start and then kind: email, ip, card, phone).
    Offsets count characters, the end exclusive; usual tells spans that a pattern found from those that the field
    added. A null text is empty. Repeated rows are each searched; other columns are ignored.
    """
    docs = docs.select("doc_id", F.col("text").cast("string"))
    field = learn_field(docs, training_rows)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("usual", pa.bool_())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                numeric = _NUMERIC.search(text)
                known = find_patterns(text) if numeric else []
                spans = [(start, kind, end, True) for start, kind, end in known]
                if numeric:
                    mentions = mentions_of(text, known)
                    if (mentions.labels < 0).any():
                        chances = field.chances(mentions)
                        spans += [(*where[:1], int(chance[:NONE].argmax()), where[1], False)
                                  for where, label, chance in zip(mentions.spans, mentions.labels, chances)
                                  if label < 0 and chance[:NONE].max() >= SURE]
                found.append([{"start": s, "end": e, "kind": KINDS[k], "usual": usual} for s, k, e, usual in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(search, f"doc_id {kind}, spans array<struct<start: long, end: long, kind: string, usual: boolean>>")
