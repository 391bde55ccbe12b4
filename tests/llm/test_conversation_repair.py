"""Chat repair against a plain search over all edits. The chats are made up and damaged on purpose for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from waterlens.llm.conversation_repair import _digested, conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, part string, cost int"
PUT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def with_inserts(states: dict) -> dict:
    states = dict(states)
    for _ in range(3):
        for state, (cost, audit, out) in list(states.items()):
            role, found = PUT[state], (cost + 5, audit + "I", out + [(ROLES[PUT[state]], "")])
            states[role] = min(states.get(role, found), found, key=lambda s: s[:2])
    return states


def expected(rows: list) -> tuple:
    """Faults, cost, audit and digest of one conversation, keeping the best way to every state."""
    rows = sorted(rows, key=lambda r: (r.turn is not None, r.turn or 0, "sua".find(r.role[:1] or "?") % 4, r.hash_1, r.hash_2))
    turns = {r.turn for r in rows if r.turn is not None}
    seen, faults, states = set(), [], {"": (0, "", [])}
    for row in rows:
        said = row.text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if (row.role, row.text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((row.role, row.text))
        options = defaultdict(list)
        for state, (cost, audit, out) in with_inserts(states).items():
            options[state].append((cost + 2, audit + "D", out))
            if faults[-1] in ("", "truncated"):
                price, initial = cost + 5 * bool(faults[-1]), row.role[:1]
                if initial == PUT[state] or not state and initial == "s":
                    options[initial].append((price, audit + "K", out + [(row.role, row.text)]))
                options[PUT[state]].append((price + 1, audit + "R", out + [(ROLES[PUT[state]], row.text)]))
        states = {state: min(ways, key=lambda w: w[:2]) for state, ways in options.items()}
    states = with_inserts(states)
    cost, audit, out = min((states[s] for s in ("", "a") if s in states), key=lambda w: w[:2])
    initials = [r.role[:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


def chats() -> list[tuple]:
    rng, rows = random.Random(4), []
    for conv_id in range(80):
        roles = rng.choice([["user", "assistant"], ["user"], ["assistant", "assistant", "user"], ["system", "user", "tool", "", None]])
        for turn in range(rng.randint(1, 25)):
            text = rng.choice([f"Turn {turn}.", f"Turn {turn}!", f"turn {turn}", "Yes.", "", " \n", None])
            rows.append((conv_id, None if rng.random() < 0.05 else turn + rng.randint(0, 2), roles[turn % len(roles)], text, "x", 1))
    rows += [(None, k, "user", f"{k}.", "x", 1) for k in range(9)] + [rows[5]] * 7
    return rows + [(999, k, "user", f"{k}.", "x", 1) for k in range(300)] + [(998, 0, "user", "again.", "x", 1)] * 50


@pytest.mark.parametrize("chunk_rows", [3, 4096])
def test_equal_plain_search(spark, chunk_rows):
    turns = spark.createDataFrame(chats(), SCHEMA)
    repair = repair_conversations(turns, chunk_rows)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repair.messages).collect()}
    got = {r.conv_id: (*r[1:], digests.get(r.conv_id, hashlib.sha256().hexdigest())) for r in repair.summary.collect()}
    groups = defaultdict(list)
    for row in _digested(turns).collect():
        groups[row.conv_id].append(row)
    assert got == {conv_id: expected(rows) for conv_id, rows in groups.items()}


def test_empty_table(spark):
    repair = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repair.summary.count() == repair.messages.count() == conversation_digests(repair.messages).count() == 0
