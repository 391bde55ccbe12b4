"""Removal of byte strings that repeat earlier text, in the same document or in an earlier one.

Two equal strings of 100 bytes choose the same anchor in themselves, the 32 bytes with the smallest hash, so only
places with equal anchors are compared. Most of them also agree in all bytes that a string through the anchor can
reach, and are settled by a hash of these bytes. Around the ends of repeats they differ; there every 100-byte string
gets a name by doubling, as in the construction of a suffix array, and equal names tell which were seen before.
The only error left is a collision of 64-bit hashes at equal anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterlens.llm.store import stored
from waterlens.llm.text import eight_bytes, mix, text_pieces

LENGTH, GRAM = 100, 32
#: Offsets of an anchor inside a string that contains it.
PLACES = LENGTH - GRAM + 1
#: Bytes around anchors that are named at a time; all places of one anchor stay together.
NAMED_BYTES = 1 << 20

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _slide(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``width`` values in a row."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = choose(values[:-step], values[step:])
        reach += step
    return values


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of every 100-byte string of each row.

    Returns row, position in the row, hash of the anchor, begin and end (in the row) of the bytes that strings
    through it can reach, and a hash of these bytes.
    """
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    eights, size = eight_bytes(data), len(data) - GRAM + 1
    grams = eights[:size] * _FACTORS[0]
    for k in range(1, 4):
        grams += eights[8 * k:8 * k + size] * _FACTORS[k]
    keys = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.zeros(size + PLACES - 1, np.uint32)
    least[PLACES - 1:size] = _slide(keys, PLACES, np.minimum)
    at = np.flatnonzero(_slide(least, PLACES, np.maximum) == keys)
    row = np.searchsorted(offsets, at, "right") - 1
    start, end = offsets[row], offsets[row + 1]
    low, high = np.maximum(at - PLACES + 1, start), np.minimum(at + LENGTH, end)
    kept = (at + GRAM <= end) & (high - low >= LENGTH)
    row, at, start, low, high = (x[kept] for x in (row, at, start, low, high))
    around = ((high - low) << 8 | (at - low)).astype(np.uint64)
    for k in range(0, PLACES + LENGTH - 1, GRAM):
        around = mix(around + grams[np.minimum(low + k, high - GRAM)])
    return row, at - start, mix(grams[at]), low - start, high - start, around


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for first, offsets, data in text_pieces(batch.column("text")):
            row, at, anchor, low, high, around = anchors(data, offsets)
            place = at << 16 | (at - low) << 8 | high - low
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64)),
                                              pa.array(ids[first + row]), pa.array(place)], ["anchor", "around", "doc_id", "place"])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one partition by anchor: bytes seen before as a whole, and first sights that other text only partly repeats."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    anchor, around, doc, place = (table.column(c).to_numpy() for c in ("anchor", "around", "doc_id", "place"))
    del batches, table
    order = np.argsort(anchor, kind="stable")
    same = anchor[order[1:]] == anchor[order[:-1]]
    order = order[np.append(same, False) | np.insert(same, 0, False)]  # anchors met once repeat nothing
    order = order[np.lexsort((place[order], doc[order], around[order], anchor[order]))]
    if not len(order):
        return
    anchor, around, doc, place = anchor[order], around[order], doc[order], place[order]
    new_anchor = np.insert(anchor[1:] != anchor[:-1], 0, True)
    first = new_anchor | np.insert(around[1:] != around[:-1], 0, True)
    kinds = np.add.reduceat(first, np.flatnonzero(new_anchor), dtype=np.int64)[np.cumsum(new_anchor) - 1]
    kept = ~first | (kinds > 1)
    begin = (place >> 16) - (place >> 8 & 255)
    yield from pa.table([doc[kept], begin[kept], (begin + (place & 255))[kept], pa.array(anchor[kept], mask=~first[kept])],
                        ["doc_id", "begin", "end", "anchor"]).to_batches(1 << 16)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the places that are still open."""
    for batch in batches:
        rows = []
        for doc, text, places in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("places").to_pylist()):
            text = text.as_buffer().to_pybytes()
            rows += [(place["anchor"], doc, place["begin"], text[place["begin"]:place["end"]]) for place in places]
        columns = list(zip(*rows)) or [[]] * 4
        yield from pa.table([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                            ["anchor", "doc_id", "begin", "bytes"]).to_batches(1 << 14)


def window_names(data: np.ndarray) -> np.ndarray:
    """A 64-bit name of the ``LENGTH`` bytes from every position on, built by doubling: equal strings, equal names."""
    names, reach = eight_bytes(data)[:-1].copy(), 8
    while reach < LENGTH:
        step = min(reach, LENGTH - reach)
        names = mix(names[:-step] * _FACTORS[0] + names[step:])
        reach += step
    return names


def _partly_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one partition by anchor: the strings around each anchor that were seen earlier around it."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    anchor, doc, begin = (table.column(c).to_numpy() for c in ("anchor", "doc_id", "begin"))
    order = np.lexsort((begin, doc, anchor))
    anchor, doc, begin = anchor[order], doc[order], begin[order]
    number = np.unique(doc, return_inverse=True)[1]
    texts = table.column("bytes").take(order).to_pylist()
    ends = np.cumsum([len(text) for text in texts])
    groups = np.append(np.flatnonzero(np.insert(anchor[1:] != anchor[:-1], 0, True)), len(anchor))
    first = 0
    while first < len(anchor):
        done = ends[first - 1] if first else 0
        last = groups[np.searchsorted(groups, first, "right")]
        last = max(last, groups[np.searchsorted(groups, np.searchsorted(ends, done + NAMED_BYTES), "right") - 1])
        data = np.frombuffer(b"".join(texts[first:last]), np.uint8)
        stops = ends[first:last] - done
        place = np.repeat(np.arange(first, last), np.diff(stops, prepend=0))
        at = np.flatnonzero(np.arange(len(data)) + LENGTH <= stops[place - first])
        start = at + (begin[first:last] - np.insert(stops[:-1], 0, 0))[place[at] - first]
        # Places may overlap, so a string can stand here twice; where it stands in the documents tells.
        stand = number[place[at]] << 32 | start
        names = mix(window_names(data)[at] + anchor[place[at]].view(np.uint64))
        by_name = np.argsort(names)
        names, stand = names[by_name], stand[by_name]
        new = np.insert(names[1:] != names[:-1], 0, True)[:len(at)]
        seen = np.zeros(len(at), bool)
        if len(at):
            seen[by_name] = stand > np.minimum.reduceat(stand, np.flatnonzero(new))[np.cumsum(new) - 1]
        at = at[seen]
        if len(at):
            breaks = np.flatnonzero(np.insert((at[1:] != at[:-1] + 1) | (place[at[1:]] != place[at[:-1]]), 0, True))
            low, high = at[breaks], at[np.append(breaks[1:], len(at)) - 1] + LENGTH
            where = place[low]
            shift = begin[where] - np.insert(stops[:-1], 0, 0)[where - first]
            yield pa.RecordBatch.from_arrays([pa.array(doc[where]), pa.array(low + shift), pa.array(high + shift)], ["doc_id", "begin", "end"])
        first = last


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            text = text.as_buffer().to_pybytes() if text.is_valid else b""
            runs, kept, done = 0, [], 0
            if spans.is_valid:
                spans = np.sort(spans.values.to_numpy())
                begins, ends = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
                new = np.insert(begins[1:] > ends[:-1], 0, True)
                for begin, end in zip(begins[new].tolist(), ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)].tolist()):
                    kept.append(text[done:begin])
                    done, runs = end, runs + 1
            kept = b"".join([*kept, text[done:]])
            rows.append((len(text), len(text) - len(kept), runs, kept))
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(),) * 3 + (pa.binary(),))]
        if rows:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) every byte of a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further to the front of the same one; overlapping strings
    count, and all are judged on the texts as given. Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and
    kept, the remaining UTF-8 bytes, which may begin or end inside a character. A null text is empty. doc_id is an
    integer that identifies a text: repeated rows count as one document and are each returned; rows with a null
    doc_id are left out. Texts are shorter than 2 GB.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    places = docs.mapInArrow(_anchor_rows, "anchor long, around long, doc_id long, place long").repartition("anchor")
    found = stored(places.mapInArrow(_settle, "doc_id long, begin long, end long, anchor long"), "repeats")

    open_ = found.where("anchor is not null").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "begin", "end")).alias("places"))
    open_ = docs.dropDuplicates(["doc_id"]).join(open_, "doc_id").mapInArrow(
        _extract, "anchor long, doc_id long, begin long, bytes binary")
    partly = open_.repartition("anchor").mapInArrow(_partly_seen, "doc_id long, begin long, end long")

    spans = found.where("anchor is null").select("doc_id", "begin", "end").union(partly).distinct()
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.shiftleft("begin", 32).bitwiseOR(F.col("end"))).alias("spans"))
    return docs.join(spans, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
