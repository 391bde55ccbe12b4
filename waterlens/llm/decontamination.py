"""Benchmark decontamination: find benchmark passages in documents, also when words were changed.

A leaked item may lack only so many of its words. Of any choice of a few more words than that, some must therefore be
in the document, close together. Each item is searched by its rarest words, and where enough of them meet, the longest
common subsequence of words decides, together with a check of whether the item's answer is there. No leak is lost on
the way, however short the item or common its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterlens.llm.latent import summed_rows
from waterlens.llm.text import text_pieces, word_hashes

#: Words that may come in between: a place reaches this much further than the item's length, to both sides.
SLACK_WORDS = 16
#: Benchmark items searched for at a time; each block of items reads the documents once.
ITEM_BLOCK = 4096
#: Words of the items are found through a table of this many slots by hash.
SLOT_BITS = 20
#: Rare words of an item that must meet before its place is compared in full.
MEETING = 3

#: Share of an item's words that must follow each other in the document, and the smaller share that is enough
#: when the answer is there too.
SAME, PARAPHRASE, ANSWER = 0.8, 0.6, 0.8


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _hashes(texts: list[str | None]) -> list[np.ndarray]:
    found = []
    for _, offsets, data in text_pieces(pa.array(texts, pa.string())):
        hashes, rows = word_hashes(data, offsets)
        found += np.split(hashes, rows[1:-1])
    return found


class Items:
    """A block of benchmark items: their words and answers, and the places of both."""

    def __init__(self, ids: list, texts: list, answers: list):
        self.ids, self.words = ids, _hashes(texts)
        last = [words[-max(1, len(words) // 4):] for words in self.words]
        self.answers = [own if len(own) else end for own, end in zip(_hashes(answers), last)]
        self.places, self.answer_places = ([word_places(words) for words in lists] for lists in (self.words, self.answers))
        self.slots = np.unique(_slots(np.concatenate(self.words)))


class RareWords:
    """The items by their rarest words."""

    def __init__(self, items: Items, met: np.ndarray):
        """``met`` says how often the words of each of the items' slots occur in the documents."""
        lengths = np.array([len(words) for words in items.words])
        needed = np.array([next(k for k in range(n + 1) if k / n >= PARAPHRASE) for n in lengths.tolist()])
        self.meeting, self.reach = np.minimum(needed, MEETING), lengths + SLACK_WORDS
        slots, owners = [], []
        for item, words in enumerate(items.words):
            own = np.searchsorted(items.slots, _slots(words))
            rarest = own[np.lexsort((own, met[own]))][:lengths[item] - needed[item] + self.meeting[item]]
            slots.append(np.unique(rarest))
            owners.append(np.full(len(slots[-1]), item))
        slots, owners = np.concatenate(slots), np.concatenate(owners)
        self.owners = owners[np.argsort(slots, kind="stable")]
        self.count = np.zeros(1 << SLOT_BITS, np.int32)
        self.count[items.slots] = np.bincount(slots, minlength=len(items.slots))
        self.first = np.cumsum(self.count) - self.count

    def meetings(self, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, item and word position of every place where enough rare words of an item meet."""
        slots = _slots(hashes)
        at = np.flatnonzero(self.count[slots])
        count = self.count[slots[at]]
        inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        item, at = self.owners[np.repeat(self.first[slots[at]], count) + inside], np.repeat(at, count)
        order = np.argsort(item, kind="stable")
        item, at = item[order], at[order]
        row = np.searchsorted(rows, at, "right") - 1
        last = np.arange(len(at)) + self.meeting[item] - 1
        begin = np.flatnonzero(last < len(at))
        last = last[begin]
        begin = begin[(item[begin] == item[last]) & (row[begin] == row[last]) & (at[last] - at[begin] < self.reach[item[begin]])]
        return row[begin], item[begin], at[begin]


def word_places(words: np.ndarray) -> dict[int, int]:
    """The places of every word as bits."""
    places = {}
    for k, word in enumerate(words.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    return places


def common_subsequence(places: dict[int, int], length: int, other: np.ndarray) -> int:
    """Length of the longest common subsequence of ``length`` words, given by their places, with ``other``."""
    full = (1 << length) - 1
    free = full
    for hit in filter(None, map(places.get, other.tolist())):
        free = (free + (free & hit) | free & ~hit) & full
    return length - free.bit_count()


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents of ``docs`` (doc_id, text) that hold items of ``benchmark`` (item_id, text, optionally answer).

    Returns doc_id, item_id, overlap (the largest share of the item's words that follow each other in one place of
    the document, other words in between allowed) and answer_found (the item's answer, or without one its last
    quarter, is there). A pair is returned from an overlap of 0.8, or of 0.6 with the answer. Case of A-Z and white
    space do not matter. Null and wordless texts hold nothing and null or wordless items are never found; of rows
    that repeat a document or an item, each pair is returned once.
    """
    spark = docs.sparkSession
    if "answer" not in benchmark.columns:
        benchmark = benchmark.withColumn("answer", F.lit(None).cast("string"))
    benchmark = benchmark.select("item_id", F.col("text").cast("string"), F.col("answer").cast("string")).where(r"text rlike '[^\\x20\\x09-\\x0D]'")
    docs = docs.select("doc_id", F.col("text").cast("string"))
    kinds = [frame.schema[name].dataType.simpleString() for frame, name in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, overlap double, answer_found boolean"
    blocks, found = -(-benchmark.count() // ITEM_BLOCK), spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        if rows:
            found = found.union(_find(docs, Items(*map(list, zip(*rows))), schema))
    return found.groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"), F.max("answer_found").alias("answer_found"))


def _find(docs: DataFrame, items: Items, schema: str) -> DataFrame:
    context = docs.sparkSession.sparkContext
    slots = context.broadcast(items.slots)

    def count(batches):
        met = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for _, offsets, data in text_pieces(batch.column("text")):
                met += np.bincount(_slots(word_hashes(data, offsets)[0]), minlength=len(met))
        return met[slots.value][:, None]

    met = summed_rows(docs.select("text"), count, len(items.slots), 1)[:, 0]
    shipped = context.broadcast((items, RareWords(items, met)))

    def search(batches):
        items, rare = shipped.value
        names = schema.replace(",", "").split()[::2]
        for batch in batches:
            ids, out = batch.column("doc_id"), []
            for first, offsets, data in text_pieces(batch.column("text")):
                hashes, rows = word_hashes(data, offsets)
                seen = {}
                for row, item, at in zip(*(found.tolist() for found in rare.meetings(hashes, rows))):
                    best = seen.get((row, item), (0, False))
                    if best == (1, True):
                        continue
                    length, reach = len(items.words[item]), int(rare.reach[item])
                    window = hashes[max(rows[row], at - reach):min(rows[row + 1], at + reach)]
                    overlap = common_subsequence(items.places[item], length, window) / length
                    if overlap >= PARAPHRASE:
                        answer = len(items.answers[item])
                        found = common_subsequence(items.answer_places[item], answer, window) >= ANSWER * answer
                        if overlap >= SAME or found:
                            seen[row, item] = max(best, (overlap, found))
                out += [(ids[first + row].as_py(), items.ids[item], *best) for (row, item), best in seen.items()]
            columns = list(zip(*out)) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], ids.type), pa.array(columns[1], item_type),
                                              pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.bool_())], names)

    item_type = pa.array(items.ids).type
    return docs.mapInArrow(search, schema)
