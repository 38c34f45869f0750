"""Repair of conversation structure at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Each row is kept, given another role or deleted,
and empty turns may be inserted.  The rows of a conversation and the states of
the role pattern make a lattice whose arcs are these edits, with small whole
costs.  The cheapest way to the end is found by an auction: nodes hold prices,
a path grows along the best arc and shrinks wherever a price is too low, until
it reaches nodes whose price is settled.  The settled prices show which arcs
lie on cheapest ways, and the first letters of these are followed.

Prices are settled from the last row to the first.  Only their differences
matter, and these take few values, so each kind of step is auctioned once and
remembered.  Rows stream through in sorted order, twice within one task, and
none is held: a conversation may be longer than memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: States of the role pattern: at the start, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a turn leads to, by the state before it and its role's initial.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The role that an inserted or renamed turn gets in each state.
WANTED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
#: Costs of edits; a truncated turn that stays costs more.
DELETE, RENAME, INSERT, TRUNCATED = 4, 3, 3, 3
FAULTS = ("blank", "duplicate", "truncated")
LEGAL = {"su", "ua", "au"}

Arc = tuple[str, int, tuple[int, int]]  # letter, cost, and the node: 1 if the row is done, and the state


def _arcs(state: int, initial: str, fault: str | None) -> list[Arc]:
    """All edits in a state before a row, in alphabetical order; without a row only insertions are left."""
    wanted = WANTED[state]
    insert = ("I", INSERT, (0, NEXT[state, wanted[0]]))
    if fault == "end":
        return [insert]
    arcs = [("D", DELETE, (1, state)), insert]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        if (state, initial) in NEXT:
            arcs.append(("K", extra, (1, NEXT[state, initial])))
        arcs.append(("R", RENAME + extra, (1, NEXT[state, wanted[0]])))
    return arcs


def auction(arcs: dict[tuple[int, int], list[Arc]], settled: dict[tuple[int, int], int]) -> dict[tuple[int, int], int]:
    """Prices of all nodes: the least cost from each to the end, given those of the ``settled`` ones."""
    prices = dict.fromkeys(arcs, 0) | settled
    done = set(settled)
    for origin in arcs:
        path = [origin]
        while path[-1] not in done:
            node = path[-1]
            least, best = min((cost + prices[to], to) for _, cost, to in arcs[node])
            if prices[node] < least:
                prices[node] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best)
        done.update(path)
    return prices


@lru_cache(maxsize=1 << 16)
def cheapest(initial: str, fault: str | None, later: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """For each state before a row: the least cost to the end, and the edits up to the row's own with the state after it.

    ``later`` holds the least costs from each state after the row.
    """
    arcs = {(0, state): _arcs(state, initial, fault) for state in range(4)}
    prices = auction(arcs, {(1, state): cost for state, cost in enumerate(later)})
    ways = []
    for state in range(4):
        node, letters = (0, state), ""
        while not node[0]:
            letter, _, node = next(arc for arc in arcs[node] if prices[node] == arc[1] + prices[arc[2]])
            letters += letter
        ways.append((letters, node[1]))
    return tuple(prices[0, state] for state in range(4)), tuple(ways)


@lru_cache(maxsize=1)
def at_end() -> tuple[tuple[int, ...], tuple[str, ...]]:
    """After the last row, for each state: the least cost and the insertions that complete the pattern."""
    settled = {(0, START): 0, (0, ASSISTANT): 0}
    prices = auction({(0, state): _arcs(state, "", "end") for state in (SYSTEM, USER)}, settled)
    letters = []
    for state in range(4):
        inserted = ""
        while (0, state) not in settled:
            inserted, state = inserted + "I", NEXT[state, WANTED[state][0]]
        letters.append(inserted)
    return tuple(prices[0, state] for state in range(4)), tuple(letters)


def _price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the least costs after each row; the rows of a conversation come last one first."""
    conversation, later = None, ()
    for batch in batches:
        costs, totals = [], []
        for key, last, initial, fault in zip(*(batch[c].to_pylist() for c in ("conversation", "last", "initial", "fault"))):
            if last or key != conversation:
                conversation, later, total = key, at_end()[0], 0
            costs.append(later)
            now, _ = cheapest(initial, fault, later)
            least = min(now)
            total += least
            totals.append(total + now[START] - least)
            later = tuple(cost - least for cost in now)
        yield batch.append_column("later", pa.array(costs, pa.list_(pa.int64()))).append_column("cost", pa.array(totals, pa.int64()))


class _Report:
    """What is known of a conversation while its rows pass by in order."""

    def __init__(self, row: dict):
        self.key, self.cost, self.state = row["conversation"], row["cost"], START
        self.counts = dict.fromkeys((*FAULTS, "illegal"), 0)
        self.first = self.turn = None
        self.turns = 0
        self.initial: str | None = None
        self.audit: list[str] = []
        self.digest, self.lines = hashlib.sha256(), 0

    def write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
        self.lines += 1

    def insert(self, letters: str) -> None:
        for _ in letters:
            role = WANTED[self.state]
            self.write(role, "")
            self.state = NEXT[self.state, role[0]]

    def add(self, row: dict) -> None:
        if row["fault"]:
            self.counts[row["fault"]] += 1
        if self.initial is not None and self.initial + row["initial"] not in LEGAL:
            self.counts["illegal"] += 1
        self.initial = row["initial"]
        if row["turn"] is not None and row["turn"] != self.turn:
            self.first = row["turn"] if self.first is None else self.first
            self.turn, self.turns = row["turn"], self.turns + 1
        letters, state = cheapest(row["initial"], row["fault"], tuple(row["later"]))[1][self.state]
        self.audit.append(letters)
        self.insert(letters[:-1])
        if letters[-1] != "D":
            self.write(row["role"] if letters[-1] == "K" else WANTED[self.state], row["text"])
        self.state = state

    def result(self) -> dict:
        ending = at_end()[1][self.state]
        self.insert(ending)
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.turns
        return {"conversation": self.key, "gaps": gaps, **self.counts, "cost": self.cost, "audit": "".join(self.audit) + ending, "repaired_sha256": self.digest.hexdigest()}


def _trace(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["first"]:
                    done += [report.result()] if report else []
                    report = _Report(row)
                report.add(row)
            yield pa.RecordBatch.from_pylist(done, schema)
        if report:
            yield pa.RecordBatch.from_pylist([report.result()], schema)

    return run


def fault_of(text: Column, seen_before: Column) -> Column:
    """The first fault of a turn: nothing but white space, seen before, or without an end mark."""
    return (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(seen_before, "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """One row for each conversation: its faults, and the cheapest edits that mend it.

    ``turns`` has the conversation's id, ``turn``, ``role`` and ``text``.
    Rows count in the order of ``turn``, nulls first, then of role and text;
    repeated rows are duplicates.  Null roles and texts count as one blank.  A
    null id is a conversation of its own.  ``conversations`` names all that are
    wanted; those without a row get zeros, an empty audit and the hash of nothing.

    Columns: the id, ``gaps`` (missing turn numbers), the number of rows by first
    fault (``blank``, ``duplicate``, ``truncated``), ``illegal`` (neighbouring
    roles that can't follow each other), ``cost``, ``audit`` (an initial for
    each edit: delete, insert, keep, rename) and ``repaired_sha256`` (of the mended
    ``role:text`` lines).  The hash needs one task to read a conversation in order.
    """
    blank = F.lit(" ")
    rows = turns.select(F.col(id_col).alias("conversation"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    rows = rows.repartition("conversation")
    same = Window.partitionBy("conversation", "role", F.sha2(F.col("text").cast("binary"), 256)).orderBy("turn")
    rows = rows.withColumn("seen", F.row_number().over(same) > 1)
    place = F.row_number().over(Window.partitionBy("conversation").orderBy("turn", "role", "text", "seen"))
    rows = rows.withColumn("place", place)
    next_place = F.lead("place").over(Window.partitionBy("conversation").orderBy("place"))
    rows = rows.select("conversation", "turn", "role", "text", "place", (F.col("place") == 1).alias("first"), next_place.isNull().alias("last"), F.substring("role", 1, 1).alias("initial"), fault_of(F.col("text"), F.col("seen")).alias("fault"))
    priced = rows.sortWithinPartitions("conversation", F.desc("place")).mapInArrow(_price, _with(rows, "later array<long>, cost long"))
    kind = rows.schema["conversation"].dataType.simpleString()
    result = f"conversation {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    empty = turns.sparkSession.createDataFrame([], result)
    repaired = priced.sortWithinPartitions("conversation", "place").mapInArrow(_trace(empty.toArrow().schema), result)
    if conversations is not None:
        wanted = conversations.select(F.col(id_col).alias("wanted")).distinct()
        joined = wanted.join(repaired, F.col("wanted").eqNullSafe(F.col("conversation")), "left")
        nothing = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
        repaired = joined.select(F.col("wanted").alias("conversation"), *[F.coalesce(c, nothing.get(c, F.lit(0))).alias(c) for c in empty.columns[1:]])
    return repaired.withColumnRenamed("conversation", id_col)


def _with(rows: DataFrame, more: str) -> str:
    return ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema), more])
