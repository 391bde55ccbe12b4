"""Whole texts as NumPy arrays: bytes, words and word shingles of an Arrow string column.

Texts are handled in pieces of a quarter of a megabyte, so a task's memory does not depend on the number of rows in
a batch; only a single text longer than that makes a longer piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18

#: Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
#: A-Z as a-z; every other byte stays.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
#: Masks of the first 0 to 8 bytes of a little-endian number.
_FIRST = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)

_BASE = 0x9E3779B97F4A7C15


def text_pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first row, row offsets, bytes) for consecutive rows; a null text is empty."""
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number; zeros follow the end."""
    return np.ndarray(len(data) + 1, "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word, and the number of words before each row's start."""
    inside = IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    turns = inside[1:] != inside[:-1]
    turns |= edge[1:-1]
    begins[1:] &= turns
    ends[:-1] &= turns
    begin = np.flatnonzero(begins)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word without regard to the case of A-Z, and the word offsets of the rows."""
    begin, end, rows = word_spans(data, offsets)
    eights = eight_bytes(FOLDED[data])
    length = end - begin
    hashes = mix((eights[begin] & _FIRST[np.minimum(length, 8)]) + length.astype(np.uint64))
    longer = np.flatnonzero(length > 8)
    done = 8
    while len(longer):
        rest = length[longer] - done
        hashes[longer] = mix(hashes[longer] * np.uint64(_BASE) + (eights[begin[longer] + done] & _FIRST[np.minimum(rest, 8)]))
        longer = longer[rest > 8]
        done += 8
    return hashes, rows


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; on short arrays much faster than np.unique."""
    if len(values) < 2:
        return values
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int, order: Callable | None = None) -> list[np.ndarray]:
    """Each row's distinct shingles of ``words`` words as sorted hashes.

    A text with fewer words has one shingle, its whole word sequence; a text without words has none.
    ``order`` may turn the hashes of the shingles, given with those of the words, into others that sort by choice.
    """
    hashes, rows = word_hashes(data, offsets)
    joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words if len(joined) else 0):
        joined = mix(joined + hashes[k:len(joined) + k])
    if order and len(joined):
        joined = order(joined, hashes)
    sets = []
    for first, last in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if last - first >= words:
            sets.append(distinct(joined[first:last - words + 1]))
        elif last > first:
            whole = np.array([last - first], np.uint64)
            for value in hashes[first:last]:
                whole = mix(whole + value)
            sets.append(whole)
        else:
            sets.append(joined[:0])
    return sets
