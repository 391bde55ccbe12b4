"""N-gram Jaccard join: documents whose sets of word shingles are nearly equal.

Two sets can only reach the similarity if their rarest tokens agree somewhere. Each set therefore indexes a
prefix of its tokens, rarest first. A rare token is indexed alone. Frequent tokens, such as those of a passage
that many documents share, are divided into classes and indexed as pairs within a class, and the prefix is
extended until no allowed number of differences can break every single and every pair. Sets that meet in the
index are verified exactly.

Links are wanted for grouping, so copies are never paired with each other: equal sets are one vertex; the sets
that meet under one key are first compared with one of them, and only pairs that are then still in different
groups are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterlens.llm.components import connected_components
from waterlens.llm.store import briefly_stored, stored
from waterlens.llm.text import mix, shingle_sets, text_pieces

#: Words and shingles are counted in this many slots by hash. The counts only order the tokens, so tokens that
#: share a slot cost a little time and never a link. The tables sent to the tasks have this size for any corpus.
SLOT_BITS = 20
#: Ranges of the hash (as a power of two) that tell unlike sets apart before their tokens are compared.
SET_BITS = 13
#: Documents whose texts are needed are marked in a table of so many bits (as a power of two) for any corpus.
MARK_BITS = 24
#: A shingle is frequent when its slot is met in more than this share of the documents.
FREQUENT_SHARE = 0.002
#: Words below this share of all words (as a power of two) count as rare.
RARE_WORD_BITS = 16

#: What the lowest bits of a key say: the side of a pair that it counts for, and that it stands for one token.
SIDE_LARGER, SIDE_SMALLER, SINGLE = 1, 2, 4
_KEY = ~np.uint64(7)
FREQUENT = np.uint64(1 << 63)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links of Jaccard similarity ``percent`` / 100 or more between their shingle sets.

    ``docs`` has doc_id and text; other columns are ignored. Texts are lower-cased (A-Z) and cut into words at
    ASCII white space. A text shorter than ``words`` words is one shingle; a null text or one without words has
    an empty set and is linked with nothing. Rows with a null doc_id are left out. Returns one row per doc_id
    and set: doc_id, n_shingles, component_id (the smallest doc_id reachable by links). The largest token error
    is a 64-bit hash collision. ``percent`` is 60 to 100.
    """
    if not 60 <= percent <= 100:
        raise ValueError("percent must be between 60 and 100")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")

    scanned = stored(docs.mapInArrow(
        lambda batches: _scan(batches, words),
        "doc_id long, n_shingles long, set_a long, set_b long, spread binary, kind int, slot int, met long"), "shingle-sets")
    sets = scanned.where("doc_id is not null").select("doc_id", "n_shingles", "set_a", "set_b")
    classes = sets.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("leader"))

    order = docs.sparkSession.sparkContext.broadcast(RareFirst(*_slot_tables(scanned)))
    keys = docs.mapInArrow(
        lambda batches: _index(batches, words, percent, order.value),
        "doc_id long, size int, rare int, keys array<long>")
    keys = keys.join(classes.select(F.col("leader").alias("doc_id")).distinct(), "doc_id", "left_semi")
    keys = keys.dropDuplicates(["doc_id", "size", "rare"]).select("doc_id", "size", "rare", F.posexplode("keys").alias("place", "key"))
    keys = keys.select("doc_id", "size", "rare", "place", F.shiftright("key", 3).alias("key"), F.expr("cast(key & 7 as int)").alias("sides"))

    met = stored(keys.repartition("key").mapInArrow(
        _meet, "key long, doc_id long, size int, rare int, place int, sides int, hub long, hub_size int, hub_sides int"), "index")
    spreads = scanned.where("n_shingles > 0").select("doc_id", "spread").join(
        met.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    spreads = stored(spreads, "spreads")

    def texts_of(pairs: DataFrame) -> DataFrame:
        """The texts of all documents in the pairs (a, b), each with its set as bits; a few other documents may be there too."""
        return _marked(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))).mapInArrow(
            lambda batches: _with_bits(batches, words), "doc_id long, bits binary, text string").dropDuplicates(["doc_id"])

    def possible(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """The pairs whose bits allow the similarity."""
        return _joined(pairs, texts, "bits").mapInArrow(lambda batches: _may_reach(batches, percent), "a long, b long")

    def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """The pairs that reach the similarity."""
        pairs = _joined(pairs, texts, "text").mapInArrow(lambda batches: _reach(batches, words, percent), "a long, b long")
        return stored(pairs, "links")

    with_hub = met.where("doc_id != hub").where(_may_link("", "hub_", percent))
    pairs = stored(with_hub.select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct(), "candidates")
    with briefly_stored(texts_of(pairs), "texts") as texts:
        links = linked(possible(pairs, texts), texts)
    groups = stored(connected_components(links), "groups")

    # Documents that share a key have both indexed every single token that sorts before it. Those of them that met no
    # other document are therefore missing in the partner; of later tokens that is not known.
    before = Window.partitionBy("doc_id", "size", "rare").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    singles_met = F.coalesce(F.sum(F.expr(f"(sides & {SINGLE}) div {SINGLE}")).over(before), F.lit(0))
    labelled = met.withColumn("alone", F.least("place", "rare") - singles_met)
    labelled = labelled.join(groups, F.col("doc_id") == F.col("vertex"), "left").select(
        "key", "doc_id", "size", "sides", "alone", F.coalesce("component", "doc_id").alias("component"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    labelled = labelled.join(mixed.where("low < high").select("key"), "key").join(spreads, "doc_id")
    apart = labelled.repartition("key").mapInArrow(lambda batches: _apart(batches, percent), "a long, b long")

    # One link joins two groups. The other pairs of the same two groups are only verified where the first one fails.
    pairs = stored(apart.distinct(), "candidates")
    with briefly_stored(texts_of(pairs), "texts") as texts:
        between = possible(pairs, texts)
        for side in "ab":
            group = groups.select(F.col("vertex").alias(side), F.col("component").alias(f"group_{side}"))
            between = between.join(group, side, "left").withColumn(f"group_{side}", F.coalesce(f"group_{side}", side))
        low, high = F.least("group_a", "group_b"), F.greatest("group_a", "group_b")
        between = stored(between.select("a", "b", low.alias("low"), high.alias("high")), "between")
        first = between.groupBy("low", "high").agg(F.min(F.struct("a", "b")).alias("pair")).select("pair.*", "low", "high")
        more = linked(first.select("a", "b"), texts)
        joined = first.join(more, ["a", "b"]).select("low", "high")
        rest = between.join(joined, ["low", "high"], "left_anti").join(first, ["a", "b"], "left_anti")
        more = more.union(linked(rest.select("a", "b"), texts))

    groups = connected_components(links.union(more))
    classes = classes.join(groups, F.col("leader") == F.col("vertex"), "left").select(
        "n_shingles", "set_a", "set_b", F.coalesce("component", "leader").alias("component_id"))
    return sets.join(classes, ["n_shingles", "set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``, and a few more: ids are compared by a hash.

    The marks are small enough to be sent to every task, so no text is shuffled to find out whether it is needed.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - MARK_BITS)
    mark = F.expr("shiftleft(1L, cast(place & 63 as int))")
    marks = ids.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("range")).agg(F.bit_or(mark).alias("marks"))
    placed = docs.withColumn("place", place).withColumn("range", F.shiftright("place", 6))
    return placed.join(F.broadcast(marks), "range").where(F.col("marks").bitwiseAND(mark) != 0).select(docs.columns)


def _joined(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Add ``column`` of both documents of each pair."""
    for side in "ab":
        pairs = pairs.join(table.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs.select("a", "b", f"{column}_a", f"{column}_b")


def _may_link(x: str, y: str, percent: int) -> str:
    """The smaller set must have the key on its smaller side, the larger one on its larger side."""
    fits = "({0}size <= {1}size and {0}size * 100 >= {1}size * {2} and {0}sides & 2 != 0 and {1}sides & 1 != 0)"
    return f"{fits.format(x, y, percent)} or {fits.format(y, x, percent)}"


def _may_reach(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep pairs that could still overlap enough: every bit that only one set has is a token that the other lacks."""
    for batch in batches:
        x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(len(batch), -1) for c in ("bits_a", "bits_b"))
        missing, sizes = np.bitwise_count((x ^ y)[:, 1:]).sum(1, dtype=np.int64), (x[:, 0] + y[:, 0]).astype(np.int64)
        yield batch.select(["a", "b"]).filter(pa.array(missing * (100 + percent) <= sizes * (100 - percent)))


def _apart(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Of one partition by key: pairs of different groups that share a key and could still be similar."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches).sort_by("key")
    key, doc, size, sides, component, alone = (
        table.column(c).to_numpy().astype(np.int64) for c in ("key", "doc_id", "size", "sides", "component", "alone"))
    spread = np.frombuffer(b"".join(table.column("spread").to_pylist()), np.uint32).reshape(-1, 64)
    starts = np.append(np.flatnonzero(np.insert(key[1:] != key[:-1], 0, True)), len(key))
    for start, end in zip(starts[:-1], starts[1:]):
        rows = max(1, (1 << 20) // (end - start))
        for first in range(start, end, rows):
            x, y = np.ogrid[first:min(first + rows, end), start:end]
            fits = (component[x] != component[y]) & ((size[x] < size[y]) | (size[x] == size[y]) & (doc[x] < doc[y]))
            fits &= (sides[x] & SIDE_SMALLER > 0) & (sides[y] & SIDE_LARGER > 0) & (size[x] * 100 >= size[y] * percent)
            fits &= (alone[x] + alone[y]) * (100 + percent) <= (size[x] + size[y]) * (100 - percent)
            x, y = np.nonzero(fits)
            x, y = x + first, y + start
            shared = np.minimum(spread[x], spread[y]).sum(1, dtype=np.int64)
            reach = (100 + percent) * shared >= percent * (size[x] + size[y])
            if reach.any():
                x, y = doc[x[reach]], doc[y[reach]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])


def _reach(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose sets reach the similarity."""
    for batch in batches:
        keep = []
        for x, y in zip(_sets(batch.column("text_a"), words), _sets(batch.column("text_b"), words)):
            both = np.sort(np.concatenate((x, y)))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * shared >= percent * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    for _, offsets, data in text_pieces(texts):
        yield from shingle_sets(data, offsets, words)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one partition by key, the rows whose key several documents have, each with the key's hub.

    The hub is the document with the fewest rare tokens: in a family of edited copies, that is the original.
    """
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    key, doc, size, rare, place, sides = (
        table.column(c).to_numpy() for c in ("key", "doc_id", "size", "rare", "place", "sides"))
    order = np.lexsort((doc, rare, key))
    key = key[order]
    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    lengths = np.diff(np.append(starts, len(key)))
    hub, several = np.repeat(order[starts], lengths), np.repeat(lengths > 1, lengths)
    order, hub, key = order[several], hub[several], key[several]
    columns = [key, doc[order], size[order], rare[order], place[order], sides[order], doc[hub], size[hub], sides[hub]]
    yield from pa.table(columns, ["key", "doc_id", "size", "rare", "place", "sides", "hub", "hub_size", "hub_sides"]).to_batches(1 << 16)


def _scan(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Size and 128-bit identity of every set, then the slots that are often met in this partition."""
    names = ["doc_id", "n_shingles", "set_a", "set_b", "spread", "kind", "slot", "met"]
    slots = 1 << SLOT_BITS
    word_counts, shingle_counts, documents = np.zeros(slots, np.int64), np.zeros(slots, np.int64), 0

    def count(joined, hashes):
        np.add.at(word_counts, _slot(hashes), 1)
        return joined

    for batch in batches:
        for first, offsets, data in text_pieces(batch.column("text")):
            sets = shingle_sets(data, offsets, words, count)
            identity = np.array([[len(s), np.bitwise_xor.reduce(mix(s)), s.sum(dtype=np.uint64)] for s in sets],
                                np.uint64).view(np.int64).T.copy()
            np.add.at(shingle_counts, _slot(np.concatenate(sets)), 1)
            spread = pa.array([np.bincount(s >> np.uint64(58), minlength=64).astype(np.uint32).tobytes() for s in sets])
            documents += len(sets)
            none = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(sets)), *map(pa.array, identity),
                                              spread, none.cast(pa.int32()), none.cast(pa.int32()), none], names)
    total = int(word_counts.sum())
    for kind, counts, least in ((WORDS, word_counts, total >> RARE_WORD_BITS),
                                (SHINGLES, shingle_counts, documents * FREQUENT_SHARE / 2)):
        often = np.flatnonzero(counts > max(1, least))
        slot = np.append(often, -1).astype(np.int32)
        met = np.append(counts[often], total if kind == WORDS else documents)
        none = pa.nulls(len(slot), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, none, pa.nulls(len(slot), pa.binary()), pa.array(np.full(len(slot), kind, np.int32)),
                                          pa.array(slot), pa.array(met)], names)


WORDS, SHINGLES = 0, 1


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _slot_tables(scanned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Weight of each word slot (0 is rare), and whether each shingle slot is frequent."""
    sums = scanned.where("slot is not null").groupBy("kind", "slot").agg(F.sum("met").alias("met"))
    totals = dict(sums.where("slot < 0").select("kind", "met").collect())
    least = {WORDS: max(1, totals.get(WORDS, 0) >> RARE_WORD_BITS), SHINGLES: max(8, totals.get(SHINGLES, 0) * FREQUENT_SHARE)}
    often = sums.where("slot >= 0").where(
        f"kind = {WORDS} and met >= {least[WORDS]} or kind = {SHINGLES} and met >= {least[SHINGLES]}").toArrow()
    kind, slot, met = (often.column(c).to_numpy() for c in ("kind", "slot", "met"))
    weights, frequent = np.zeros(1 << SLOT_BITS, np.uint8), np.zeros(1 << SLOT_BITS, bool)
    weights[slot[kind == WORDS]] = np.clip(np.log2(met[kind == WORDS] / max(1, totals.get(WORDS, 0))) + RARE_WORD_BITS, 0, RARE_WORD_BITS - 1)
    frequent[slot[kind == SHINGLES]] = True
    return weights, frequent


@dataclass
class RareFirst:
    """Sorts shingles: rare ones by how common their words are, then the frequent ones, marked by the top bit."""

    weights: np.ndarray
    frequent: np.ndarray

    def __call__(self, joined: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        weights = self.weights[_slot(hashes)].astype(np.uint64)
        words = len(hashes) - len(joined) + 1
        rank = sum(weights[k:len(joined) + k] for k in range(words)) * np.uint64(31) // np.uint64(words * (RARE_WORD_BITS - 1))
        return self.frequent[_slot(joined)].astype(np.uint64) << np.uint64(63) | rank << np.uint64(58) | joined >> np.uint64(6)


def _with_bits(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Every text with its set as bits: the size, then one bit for each range of the hash that it meets."""
    for batch in batches:
        bits = []
        for tokens in _sets(batch.column("text"), words):
            met = np.zeros(1 << SET_BITS, bool)
            met[tokens >> np.uint64(64 - SET_BITS)] = True
            bits.append(np.int64(len(tokens)).tobytes() + np.packbits(met).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits, pa.binary()), batch.column("text")], ["doc_id", "bits", "text"])


def _index(batches: Iterator[pa.RecordBatch], words: int, percent: int, order: RareFirst) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, offsets, data in text_pieces(batch.column("text")):
            sets = shingle_sets(data, offsets, words, order)
            sizes = np.array([len(s) for s in sets])
            rare = [int(np.searchsorted(s, FREQUENT)) for s in sets]
            keys = [index_keys(s[:n], s[n:], percent) for s, n in zip(sets, rare)]
            ends = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(sets)), pa.array(sizes.astype(np.int32)),
                 pa.array(np.array(rare, np.int32)), lists], ["doc_id", "size", "rare", "keys"])


def index_keys(rare: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Index keys of one set, single tokens first and in order; the three lowest bits are the marks above.

    As the smaller set of a pair it may lack fewer tokens than as the larger one, so its prefix is shorter.
    Classes of frequent tokens follow the size of the larger set, rounded down to a power of two; a smaller set
    that can meet the next size up also indexes by that one.
    """
    size = len(rare) + len(frequent)
    if not size:
        return np.zeros(0, np.uint64)
    as_larger = size + (-percent * size // 100)
    as_smaller = size + (-2 * percent * size // (100 + percent))
    singles = rare[:as_larger + 1] & _KEY | np.uint64(SIDE_LARGER | SINGLE)
    singles[:as_smaller + 1] |= np.uint64(SIDE_SMALLER)
    keys = [singles]
    if len(frequent) and len(rare) <= as_larger:
        level = size.bit_length()
        larger = _pairs(frequent, as_larger + 1 - len(rare), level, percent) | np.uint64(SIDE_LARGER)
        if len(rare) <= as_smaller:
            smaller = _pairs(frequent, as_smaller + 1 - len(rare), level, percent)
            larger[np.isin(larger & _KEY, smaller)] |= np.uint64(SIDE_SMALLER)
            top = (100 * size // percent).bit_length()
            if top != level:
                keys.append(_pairs(frequent, as_smaller + 1 - len(rare), top, percent) | np.uint64(SIDE_SMALLER))
        keys.append(larger)
    return np.concatenate(keys)


def _pairs(frequent: np.ndarray, needed: int, level: int, percent: int) -> np.ndarray:
    """Keys of the token pairs within each class, over the shortest prefix that ``needed`` losses cannot break."""
    classes = max(1, (1 << level - 1) * (100 - percent) // 100)
    group = (frequent >> np.uint64(8)) % np.uint64(classes)
    order = np.argsort(group, kind="stable")
    repeats = np.zeros(len(frequent), bool)
    repeats[order[1:]] = group[order[1:]] == group[order[:-1]]
    length = int(np.searchsorted(np.cumsum(repeats), needed)) + 1
    order = order[order < length]
    tokens, group = frequent[order], group[order]
    keys, step = [np.zeros(0, np.uint64)], 1
    while step < len(tokens) and (same := group[step:] == group[:-step]).any():
        keys.append(mix(mix(tokens[:-step][same] + np.uint64(level)) + tokens[step:][same]))
        step += 1
    return np.concatenate(keys) & _KEY
