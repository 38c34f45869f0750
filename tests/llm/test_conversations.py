"""Conversation repair against trying every edit sequence up to a cost.  All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from leaseline.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault string"
SOUND = re.compile("(s?(ua)+)?")


def fault(row, before):
    _, role, text = row
    visible = re.sub(r"[\x20\x09-\x0D]", "", text)
    if not visible:
        return "blank"
    if (role, text) in before:
        return "duplicate"
    return None if visible[-1] in ".!?" else "truncated"


def repaired(rows):
    """The cheapest edits, the first in the alphabet of equally cheap ones, by searching edit sequences in order."""
    faults = [fault(r, {x[1:] for x in rows[:i]}) for i, r in enumerate(rows)]
    queue, seen = [(0, "", 0, ())], set()
    while queue:
        cost, audit, at, turns = heapq.heappop(queue)
        roles = "".join(role[:1] for role, _ in turns)
        if at == len(rows) and SOUND.fullmatch(roles):
            return faults, cost, audit, "\n".join(f"{role}:{text}" for role, text in turns)
        if not (SOUND.fullmatch(roles) or SOUND.fullmatch(roles + "a") or SOUND.fullmatch(roles + "ua")) or (at, roles[-1:], len(roles) == 0) in seen:
            continue
        seen.add((at, roles[-1:], len(roles) == 0))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, (*turns, (role, ""))))
        if at < len(rows):
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, turns))
            if faults[at] not in ("blank", "duplicate"):
                own = cost + 3 * (faults[at] == "truncated")
                heapq.heappush(queue, (own, audit + "K", at + 1, (*turns, rows[at][1:])))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (own + 3, audit + "R", at + 1, (*turns, (role, rows[at][2]))))
    raise AssertionError("no way to the end")


def test_repairs_match_a_search_of_all_edits(spark):
    rng = random.Random(4)
    texts = ["Hello.", "Why?", "cut off", "", " \n", "Yes! ", "No.\n"]
    conversations = {
        c: sorted((rng.randrange(12), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", " "]), rng.choice(texts) + rng.choice(["", "", f" {rng.random()}."])) for _ in range(rng.randrange(1, 9)))
        for c in range(250)
    }
    table = [(c, *row, "x", "y") for c, rows in conversations.items() for row in rows]
    rng.shuffle(table)
    out = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(table, SCHEMA)).collect()}
    assert len(out) == 250
    for c, rows in conversations.items():
        faults, cost, audit, text = repaired(rows)
        numbers = {r[0] for r in rows}
        illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        expected = (max(numbers) - min(numbers) + 1 - len(numbers), *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())
        assert tuple(out[c])[1:] == expected, rows


def test_odd_conversations(spark):
    rows = [(None, None, None, None), (1, None, "user", "Hi."), (1, 0, "user", "Hi."), (1, 2, "assistant", "Hello."), (2, 0, "user", "Hi.")]
    turns = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    wanted = spark.createDataFrame([(None,), (1,), (1,), (3,)], "conv_id long")
    out = {r.conv_id: tuple(r)[1:-1] for r in repair_conversations(turns, wanted).collect()}
    assert out == {None: (0, 1, 0, 0, 0, 4, "D"), 1: (1, 0, 1, 0, 1, 4, "KDK"), 3: (0, 0, 0, 0, 0, 0, "")}
    assert repair_conversations(turns.limit(0)).count() == 0


def test_long_conversations_stream_through(spark):
    n = 30_000
    turns = spark.range(n).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Line ', id, if(id % 10 = 3, '', '.')) as text")
    (row,) = repair_conversations(turns).collect()
    assert (row.cost, row.truncated, row.audit) == (n // 10 * 3, n // 10, "K" * n)
