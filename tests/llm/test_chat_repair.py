"""Conversation repair against a search through all edits, on invented chat turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from starloom.llm.chat_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults(rows: list[tuple[str, str]]) -> str:
    found, seen = "", set()
    for role, text in rows:
        last = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        found += "b" if not last else "d" if (role, text) in seen else "." if last in ".!?" else "t"
        seen.add((role, text))
    return found


def cheapest(rows: list[tuple[str, str]], fault: str) -> tuple[int, str, str]:
    """Cost, edits and repaired text; the queue gives out edits by cost and then in ASCII order."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, out = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest()
        if (at, last) in done:
            continue
        done.add((at, last))
        follows = [name for name in ("user", "assistant") if name[0] in FOLLOWS[last]]
        steps = [(5, "I", at, name[0], (f"{name}:",)) for name in follows]
        if at < len(rows):
            role, text = rows[at]
            steps.append((2, "D", at + 1, last, ()))
            if fault[at] not in "bd":
                extra = 5 * (fault[at] == "t")
                steps += [(extra + 1, "R", at + 1, name[0], (f"{name}:{text}",)) for name in follows]
                if role[:1] and role[:1] in FOLLOWS[last]:
                    steps.append((extra, "K", at + 1, role[0], (f"{role}:{text}",)))
        for extra, edit, after, now, said in steps:
            heapq.heappush(queue, (cost + extra, edits + edit, after, now, out + said))


def expected(turns: list[tuple]) -> tuple:
    filled = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in turns]
    filled.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1].encode(), x[2].encode()))
    rows = [x[1:] for x in filled]
    numbers = {x[0] for x in filled if x[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    found = faults(rows)
    return gaps, *map(found.count, "bdt"), illegal, *cheapest(rows, found)


def made_up_turns() -> list[tuple]:
    """Invented conversations: in order, in disorder, only of unknown roles, all alike; some long, some with nulls."""
    draw, rows = random.Random(2), []
    for conv in range(24):
        for i in range(draw.choice([1, 4, 30, 150])):
            role = [["user", "assistant"][i % 2], draw.choice(["user", "assistant", "system", "", None]), "tool", "user"][conv % 4]
            text = draw.choice(["same.", None, ""]) if conv % 4 == 3 or draw.random() < 0.1 else f"text {i}" + draw.choice([".", "! \n", ""])
            rows.append((conv or None, draw.choice([i, i, i + 1, None]), role, text, "x"))
    return rows


@pytest.mark.parametrize("chunk_bits", [16, 3, 1])
def test_repairs_are_the_cheapest(spark, chunk_bits):
    rows, conversations = made_up_turns(), {}
    for conv, *turn, _ in rows:
        conversations.setdefault(conv, []).append(tuple(turn))
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4), chunk_bits=chunk_bits).collect()
    assert {row[0]: tuple(row[1:]) for row in found} == {conv: expected(turns) for conv, turns in conversations.items()}


def test_conversations_without_turns_are_reported_empty(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Is it?", "x"), (1, 1, "assistant", "Yes.", "x")], SCHEMA)
    every = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    found = {row.conv_id: row for row in repair_conversations(turns, every).collect()}
    assert found.keys() == {1, 2, None} and found[1].audit == "KK"
    assert tuple(found[2])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert repair_conversations(turns.limit(0)).count() == 0
