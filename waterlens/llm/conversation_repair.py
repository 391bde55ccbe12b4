"""Repair of damaged chats: the cheapest edits that give every conversation a legal order of roles.

Roles are legal as an optional system message, then turns of user and assistant in pairs; an empty conversation is legal
too. Which edits are cheapest depends on all later messages, so the costs are worked out from the end backwards, one
cost for each of four states (the Viterbi recursion). A long conversation is cut into chunks that many tasks work on at
once: each chunk starts from a guess of the costs behind it. Costs that differ by a constant lead to the same edits, and
after a few messages most guesses do. Chunks for which the true costs behind them differ otherwise run again, until
none is left. A last pass goes forward and writes the edits down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterlens.llm.store import stored

#: Messages that one chunk holds.
CHUNK_ROWS = 4096

# What came last: nothing yet, a system, a user or an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a kept message, by the state before it and the initial of its role.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The one message that can be put in or made of another one in each state.
PUT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
RENAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: What is still to be paid behind the last message.
AT_END = (0, 2 * INSERT, INSERT, 0)

INITIALS = "sua?"
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
LEGAL_PAIRS = {"su", "ua", "au"}


@dataclass
class Repair:
    """``summary`` has one row per conversation, ``messages`` the repaired conversations in the order of part and position."""

    summary: DataFrame
    messages: DataFrame


def _edits(state: int, message: int) -> Iterator[tuple[str, int, int]]:
    """Ways to treat a message, in the order of their letters: letter, cost and state behind it."""
    initial, fault = INITIALS[message >> 2], message & 3
    yield "D", DELETE, state
    if fault <= TRUNCATED:
        price = CUT_OFF if fault == TRUNCATED else 0
        if (state, initial) in KEPT:
            yield "K", price, KEPT[state, initial]
        yield "R", price + RENAME, PUT[state]


def _costs(message: int, behind: tuple) -> list[int]:
    """Least cost from before a message to the end, for every state."""
    costs = [min(cost + behind[after] for _, cost, after in _edits(state, message)) for state in range(4)]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[PUT[state]]) for state, cost in enumerate(costs)]
    return costs


@lru_cache(maxsize=1 << 16)
def costs_before(message: int, behind: tuple) -> tuple:
    """``_costs`` less their least."""
    costs = _costs(message, behind)
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=1 << 16)
def first_edits(state: int, message: int, behind: tuple) -> tuple[str, int, tuple, int]:
    """The cheapest edits up to and with a message, least by their letters: letters, cost, states of the messages left, last state."""
    costs, letters, spent, left = _costs(message, behind), "", 0, ()
    while True:
        for letter, cost, after in sorted([*_edits(state, message), ("I", INSERT, PUT[state])]):
            if costs[state] == cost + (costs if letter == "I" else behind)[after]:
                break
        letters, spent, state = letters + letter, spent + cost, after
        if letter != "D":
            left += ((letter, after),)
        if letter != "I":
            return letters, spent, left, state


def _messages(turns: DataFrame) -> DataFrame:
    """Each distinct message once: its place, its digest, its copies and what is wrong with the first of them."""
    seen = F.rtrim("text", F.lit(" \t\n\u000b\f\r"))
    first = F.substring("role", 1, 1)
    initial = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)
    rows = _digested(turns).select(
        "conv_id", "turn", "hash_1", "hash_2", initial.alias("initial"),
        F.when(seen == "", BLANK).when(F.right(seen, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED).alias("fault"))
    rows = rows.groupBy("conv_id", "turn", "initial", "hash_1", "hash_2", "fault").agg(F.count("*").alias("copies"))
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn"))
    repeated = rows.groupBy("conv_id", "hash_1", "hash_2").agg(F.min(place).alias("first"), F.count("*").alias("turns")).where("turns > 1")
    rows, repeated = rows.alias("m"), repeated.alias("r")
    rows = rows.join(repeated, F.col("m.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("m.hash_1") == F.col("r.hash_1"))
                     & (F.col("m.hash_2") == F.col("r.hash_2")), "left")
    here = F.struct(F.col("m.turn").isNotNull().alias("numbered"), F.col("m.turn"))
    again = (F.col("m.fault") != BLANK) & (here > F.col("r.first"))
    return rows.select("m.*", F.when(again, DUPLICATE).otherwise(F.col("m.fault")).alias("judged")).drop("fault")


def _digested(turns: DataFrame) -> DataFrame:
    """Messages with a digest of role and text; a null is one space."""
    said = [F.coalesce(name, F.lit(" ")) for name in ("role", "text")]
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), said[0].alias("role"), said[1].alias("text"),
                        *(F.xxhash64(F.lit(k), *said).alias(f"hash_{k}") for k in (1, 2)))


def _chunks(messages: DataFrame, most: int) -> DataFrame:
    """Conversations in order, cut into chunks: one number per message for role and fault, with its turn and digest."""
    kind = messages.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", F.col("turn").asc_nulls_first(), "initial", "hash_1", "hash_2"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, chunk = TaskContext.get().partitionId() << 32, 0
        conversation, codes, places = None, bytearray(), []

        def full() -> pa.RecordBatch:
            columns = list(zip(*places))
            return pa.RecordBatch.from_pylist([{
                "conv_id": conversation, "chunk": part + chunk, "codes": bytes(codes),
                "turns": columns[0], "hashes_1": columns[1], "hashes_2": columns[2]}], chunk_schema)

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "turn", "hash_1", "hash_2", "initial", "judged", "copies"))
            for conv_id, turn, hash_1, hash_2, initial, fault, copies in zip(*columns):
                code = initial << 2 | fault
                while copies:
                    if codes and (conv_id != conversation or len(codes) >= most):
                        yield full()
                        chunk, codes, places = chunk + 1, bytearray(), []
                    conversation = conv_id
                    codes.append(code)
                    places.append((turn, hash_1, hash_2))
                    code, copies = initial << 2 | (BLANK if fault == BLANK else DUPLICATE), copies - 1
        if codes:
            yield full()

    numbers = pa.list_(pa.int64())
    chunk_schema = pa.schema([("conv_id", _arrow_type(messages, "conv_id")), ("chunk", pa.int64()), ("codes", pa.binary()),
                              ("turns", numbers), ("hashes_1", numbers), ("hashes_2", numbers)])
    sorted_rows = messages.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_rows.mapInArrow(cut, f"conv_id {kind}, chunk long, codes binary, turns array<long>, hashes_1 array<long>, hashes_2 array<long>")


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.schema[column].dataType)


def _per_row(df: DataFrame, work: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of every partition as they stream by."""
    wanted = df.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, out = to_arrow_schema(wanted), []
        for row in work(row for batch in batches for row in batch.to_pylist()):
            out.append(row)
            if len(out) >= 1024:
                yield pa.RecordBatch.from_pylist(out, arrow)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, arrow)

    return df.mapInArrow(run, wanted)


def _run(rows: Iterator[dict]) -> Iterator[dict]:
    """The costs before every chunk from those assumed behind it."""
    for row in rows:
        costs = given = tuple(row["given"] or AT_END)
        for message in reversed(row["codes"]):
            costs = costs_before(message, costs)
        yield {"conv_id": row["conv_id"], "chunk": row["chunk"], "first": row["codes"][0] >> 2, "given": given, "costs": costs}


def _stitch(rows: Iterator[dict]) -> Iterator[dict]:
    """Hand the costs from chunk to chunk, last chunk first, and tell which chunks have not run from theirs."""
    last, costs, initial, runs = None, AT_END, -1, {}

    def settle() -> dict:
        nonlocal costs, initial
        row = {"conv_id": last[0], "chunk": last[1], "given": costs, "known": costs in runs, "next_initial": initial}
        costs, initial = runs.get(costs, runs[next(iter(runs))]), last[2]
        return row

    for row in rows:
        chunk = row["conv_id"], row["chunk"], row["first"]
        if last and chunk != last:
            yield settle()
            runs = {}
            if chunk[0] != last[0]:
                costs, initial = AT_END, -1
        last = chunk
        runs[tuple(row["given"])] = tuple(row["costs"])
    if last:
        yield settle()


def _leave(rows: Iterator[dict]) -> Iterator[dict]:
    """The state behind every chunk for each state before it."""
    for row in rows:
        behind = _behind(row)
        states = list(range(4))
        for message, costs in zip(row["codes"], behind):
            states = [first_edits(state, message, costs)[3] for state in states]
        yield {"conv_id": row["conv_id"], "chunk": row["chunk"], "states": states}


def _enter(rows: Iterator[dict]) -> Iterator[dict]:
    """The state before every chunk, first chunk first."""
    conversation, state = None, START
    for row in rows:
        if not conversation or row["conv_id"] != conversation[0]:
            conversation, state = (row["conv_id"],), START
        yield {"conv_id": row["conv_id"], "chunk": row["chunk"], "state": state}
        state = row["states"][state]


def _behind(row: dict) -> list[tuple]:
    """The costs behind each message of a chunk."""
    costs = [tuple(row["given"])]
    for message in reversed(row["codes"][1:]):
        costs.append(costs_before(message, costs[-1]))
    return costs[::-1]


def _trace(rows: Iterator[dict]) -> Iterator[dict]:
    """Write the cheapest edits of every chunk down, with the messages that stay."""
    for row in rows:
        state, letters, cost, left = row["state"] or START, [], 0, []
        for k, (message, costs) in enumerate(zip(row["codes"], _behind(row))):
            edits, spent, stay, state = first_edits(state, message, costs)
            letters.append(edits)
            cost += spent
            place = {"turn": row["turns"][k], "hash_1": row["hashes_1"][k], "hash_2": row["hashes_2"][k]}
            left += [{"role": None if letter == "K" else ROLES[after]} | ({} if letter == "I" else place) for letter, after in stay]
        initials = [INITIALS[message >> 2] for message in row["codes"]]
        if row["next_initial"] >= 0:
            initials.append(INITIALS[row["next_initial"]])
        else:
            while AT_END[state]:
                state = PUT[state]
                letters.append("I")
                cost += INSERT
                left.append({"role": ROLES[state]})
        faults = [message & 3 for message in row["codes"]]
        yield {"conv_id": row["conv_id"], "chunk": row["chunk"], "audit": "".join(letters), "cost": cost, "left": left,
               "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
               "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:]))}


def repair_conversations(turns: DataFrame, chunk_rows: int = CHUNK_ROWS) -> Repair:
    """Repair the conversations of ``turns`` (conv_id, turn, role, text).

    Messages count in the order of their turns, null first; those of one turn by role and a digest of their text. A null
    role or text is one space. The first fault of a message counts: blank (no letter or sign), duplicate (role and text
    were there before) or truncated (the last sign is not one of ``.!?``).

    Keeping a message costs nothing, giving it the role user or assistant 1, deleting it 2 and inserting an empty one 5;
    truncated messages that stay cost 5 more, and blank or duplicate ones must go. The edits' initials in order (K, R,
    D, I) are the audit; of equally cheap ones, the least as text is chosen.

    ``summary`` has conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate, truncated,
    illegal (neighbouring roles that may not follow each other), cost and audit. ``messages`` has conv_id, part,
    position, role and text. A null conv_id is a conversation of its own; other columns are left out.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    key, messages = f"conv_id {kind}, chunk long", stored(_messages(turns), "messages")
    chunks = stored(_chunks(messages, chunk_rows), "chunks")
    schema = f"{key}, first int, given array<int>, costs array<int>"
    runs = stored(_per_row(chunks.select("conv_id", "chunk", "codes", F.lit(None).cast("array<int>").alias("given")), _run, schema), "runs")
    while True:
        by_end = runs.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("chunk"))
        needs = stored(_per_row(by_end, _stitch, f"{key}, given array<int>, known boolean, next_initial int"), "needs")
        unknown = needs.where("not known")
        if unknown.isEmpty():
            break
        again = chunks.select("chunk", "codes").join(unknown, "chunk")
        runs = runs.union(stored(_per_row(again, _run, schema), "runs"))

    several = needs.groupBy("conv_id").agg(F.count("*").alias("chunks"), F.max("chunk").alias("last")).where("chunks > 1")
    long = needs.alias("n").join(several.alias("s"), F.col("n.conv_id").eqNullSafe(F.col("s.conv_id"))).select("n.chunk", "n.given")
    left = _per_row(chunks.select("conv_id", "chunk", "codes").join(long, "chunk"), _leave, f"{key}, states array<int>")
    by_start = left.repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
    entered = _per_row(by_start, _enter, f"{key}, state int").select("chunk", "state")
    ready = chunks.join(needs.select("chunk", "given", "next_initial"), "chunk").join(entered, "chunk", "left")
    stay = "left array<struct<role: string, turn: long, hash_1: long, hash_2: long>>"
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    traced = stored(_per_row(ready, _trace, f"{key}, audit string, {stay}, " + ", ".join(f"{c} long" for c in counts)), "edits")

    spans = messages.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps")).alias("g")
    audits = F.array_sort(F.collect_list(F.struct("chunk", "audit")))["audit"]
    sums = traced.groupBy("conv_id").agg(*(F.sum(c).alias(c) for c in counts), F.array_join(audits, "").alias("audit")).alias("s")
    summary = spans.join(sums, F.col("g.conv_id").eqNullSafe(F.col("s.conv_id"))).select("g.conv_id", "gaps", *counts[:4], "cost", "audit")
    return Repair(summary, _repaired(turns, traced))


def _repaired(turns: DataFrame, traced: DataFrame) -> DataFrame:
    """The messages that stay, with their texts, and the empty ones put in."""
    kept = traced.select("conv_id", F.col("chunk").alias("part"), F.posexplode("left").alias("position", "m")).select(
        "conv_id", "part", "position", F.col("m.role").alias("new_role"), "m.turn", "m.hash_1", "m.hash_2")
    texts = _digested(turns).dropDuplicates(["conv_id", "turn", "hash_1", "hash_2"]).alias("t")
    same = [F.col(f"k.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ("conv_id", "turn", "hash_1", "hash_2")]
    found = kept.where("hash_1 is not null").alias("k").join(texts, same[0] & same[1] & same[2] & same[3]).select(
        "k.conv_id", "part", "position", F.coalesce("new_role", "t.role").alias("role"), "t.text")
    return found.union(kept.where("hash_1 is null").select("conv_id", "part", "position", "new_role", F.lit("")))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of every conversation as ``role:text`` lines: conv_id and sha256.

    The messages stream by in order, so even a very long conversation takes no more memory than one batch.
    """
    kind = messages.schema["conv_id"].dataType.simpleString()

    def digest(rows: Iterator[dict]) -> Iterator[dict]:
        last, state = None, None
        for row in rows:
            if last is None or row["conv_id"] != last[0]:
                if last is not None:
                    yield {"conv_id": last[0], "sha256": state.hexdigest()}
                last, state = (row["conv_id"],), hashlib.sha256()
            else:
                state.update(b"\n")
            state.update(f"{row['role']}:{row['text']}".encode())
        if last is not None:
            yield {"conv_id": last[0], "sha256": state.hexdigest()}

    ordered = messages.repartition("conv_id").sortWithinPartitions("conv_id", "part", "position")
    return _per_row(ordered, digest, f"conv_id {kind}, sha256 string")
