"""Repair of conversations: the cheapest edits that leave well-formed turns in a legal order.

A legal conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Blank turns and turns that say what the same role said before must go. Edits are
**K**\\ eep (free), **R**\\ erole to user or assistant, **D**\\ elete and **I**\\ nsert of an empty
turn; a turn that ends in the middle of a sentence costs extra unless deleted. Among the cheapest
repairs the one whose edit letters come first in ASCII order is taken.

Places between turns and the role before them form a lattice, edits are its edges. Two heaps search
it from both ends until no cheaper or equally cheap meeting is possible; all meetings of least cost
are compared by their letters. Two different audits of equal cost never begin with one another, so
the least parts make the least whole. That also lets long conversations be searched in segments of
``SEGMENT`` turns: the least way to each role before a segment starts the search of the next.

The search needs roles, faults and order only; texts are read once more to write the result. Turns
arrive sorted from the shuffle and are read as a stream, so a conversation of any length takes
little memory, but the order makes it the work of one task.

Turns are ordered by ``turn``, nulls first, then role and text digest. Null and empty roles can't be
kept. Null texts are blank. Rows without a conversation id form one conversation. An empty table
gives no rows. Other columns are not read.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SEGMENT = 256
WRITTEN_AT_ONCE = 1_000

START, SYSTEM, USER, ASSISTANT = range(4)  # the role before a place, or none
#: Roles by initial: where each may follow, and what it leaves.
FOLLOWS = {"s": ((START, SYSTEM),), "u": ((START, USER), (SYSTEM, USER), (ASSISTANT, USER)), "a": ((USER, ASSISTANT),)}
COMPLETE = (START, ASSISTANT)
BLANK, DUPLICATE, CUT, SOUND = "blank", "duplicate", "truncated", "sound"
WHITE_SPACE = " \t\n\x0b\x0c\r"

_PLAN = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


@cache
def _edges(initial: str | None, fault: str, back: bool) -> dict[int, list[tuple[str, int, int]]]:
    """Edits of a turn (of none: insertions), by the role before it, or after it if ``back``."""
    if initial is None:
        moves = [("I", INSERT, *ends) for role in "ua" for ends in FOLLOWS[role]]
    else:
        moves = [("D", DELETE, state, state) for state in range(4)]
        if fault in (CUT, SOUND):
            extra = TRUNCATED if fault == CUT else 0
            moves += [("K", extra, *ends) for ends in FOLLOWS.get(initial, ())]
            moves += [("R", extra + REROLE, *ends) for role in "ua" for ends in FOLLOWS[role]]
    by_end: dict[int, list[tuple[str, int, int]]] = {state: [] for state in range(4)}
    for letter, cost, before, after in moves:
        by_end[after if back else before].append((letter, cost, before if back else after))
    return by_end


def cheapest_edits(turns: list[tuple[str, str]], entries: dict[int, tuple[int, str]],
                   exits: tuple[int, ...]) -> tuple[int, str] | None:
    """Least (cost, audit) from any of ``entries`` over ``turns`` (initial, fault) to any of ``exits``.

    ``entries`` gives, by role before the first turn, the cost and letters spent so far.
    """
    last = len(turns)
    heaps: tuple[list, list] = ([], [])
    for state, (cost, audit) in entries.items():
        heappush(heaps[0], (cost, 0, audit, state))
    for state in exits:
        heappush(heaps[1], (0, 0, "", state))
    settled: tuple[dict, dict] = ({}, {})
    best: tuple[int, str] | None = None
    while heaps[0] or heaps[1]:
        if best and sum(heap[0][0] for heap in heaps if heap) > best[0]:
            break
        ends_left = heaps[1] and heaps[1][0][:2] == (0, 0)
        back = bool(ends_left or not heaps[0] or heaps[1] and len(settled[1]) < len(settled[0]))
        # Free edits pass a turn, so by cost, then turns passed, every label is complete when taken.
        cost, passed, audit, state = heappop(heaps[back])
        if (passed, state) in settled[back]:
            continue
        settled[back][passed, state] = cost, audit
        reached = [(cost, passed, audit, state)]
        if passed < last:
            turn = turns[last - 1 - passed if back else passed]
            reached += [(cost + price, passed + 1, letter + audit if back else audit + letter, to)
                        for letter, price, to in _edges(*turn, back)[state]]
        reached += [(cost + price, passed, letter + audit if back else audit + letter, to)
                    for letter, price, to in _edges(None, "", back)[state]]
        for label in reached:
            met = settled[not back].get((last - label[1], label[3]))
            if met:
                whole = label[0] + met[0], met[1] + label[2] if back else label[2] + met[1]
                best = min(best, whole) if best else whole
            if (label[1], label[3]) not in settled[back]:
                heappush(heaps[back], label)
    return best


class _Search:
    """Counts and cheapest edits of one conversation, whose turns come in order."""

    def __init__(self):
        self.settled: list[str] = []  # letters that all ways so far share
        self.ways: dict[int, tuple[int, str]] = {START: (0, "")}
        self.segment: list[tuple[str, str]] = []
        self.faults = {BLANK: 0, DUPLICATE: 0, CUT: 0, SOUND: 0}
        self.illegal = self.distinct = 0
        self.first = self.latest = self.initial = None

    def add(self, turn: int | None, initial: str, fault: str) -> None:
        if len(self.segment) == SEGMENT:
            ways = {state: cheapest_edits(self.segment, self.ways, (state,)) for state in range(4)}
            self.ways = {state: way for state, way in ways.items() if way}
            shared = os.path.commonprefix([audit for _, audit in self.ways.values()])
            self.settled.append(shared)
            self.ways = {state: (cost, audit[len(shared):]) for state, (cost, audit) in self.ways.items()}
            self.segment = []
        self.segment.append((initial, fault))
        self.faults[fault] += 1
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if turn is not None and turn != self.latest:
            self.first = turn if self.first is None else self.first
            self.latest = turn
            self.distinct += 1

    def result(self) -> tuple:
        cost, audit = cheapest_edits(self.segment, self.ways, COMPLETE)
        gaps = 0 if self.first is None else self.latest - self.first + 1 - self.distinct
        return (gaps, self.faults[BLANK], self.faults[DUPLICATE], self.faults[CUT], self.illegal, cost,
                "".join([*self.settled, audit]))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its sorted turns."""
    schema = pa.schema([])
    done: list[tuple] = []
    conversation = search = None

    def written() -> pa.RecordBatch:
        return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*done), schema)], schema=schema)
    for batch in batches:
        schema = pa.schema([batch.schema.field(0), *(pa.field(part.split()[0], pa.string() if part.endswith("string") else pa.int64())
                                                     for part in _PLAN.split(", "))])
        for key, turn, initial, fault in zip(*(column.to_pylist() for column in batch.columns)):
            if search is None or key != conversation:
                if search:
                    done.append((conversation, *search.result()))
                if len(done) >= WRITTEN_AT_ONCE:
                    yield written()
                    done = []
                conversation, search = key, _Search()
            search.add(turn, initial, fault)
    if search:
        done.append((conversation, *search.result()))
        yield written()


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with the digest that, after turn and role, decides their order."""
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.md5("text"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns with
    that first fault, ``illegal`` neighbouring roles out of order; then ``cost`` and ``audit``.
    """
    said = F.btrim("text", F.lit(WHITE_SPACE))
    repeated = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    rows = _ordered(turns).select("conv_id", "turn", "role", "digest", (said == "").alias("blank"),
                                  F.right(said, F.lit(1)).isin(".", "!", "?").alias("ended")).select(
        "conv_id", "turn", "role", "digest", F.when(F.col("blank"), BLANK).when(repeated, DUPLICATE).when(
            ~F.col("ended"), CUT).otherwise(SOUND).alias("fault"))
    found_later = F.col("fault") == DUPLICATE
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", found_later)
    compact = ordered.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
    return compact.mapInArrow(_plan, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {_PLAN}")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns; before a conversation's turns comes its audit."""
    audit, at, place, before = "", 0, 0, START

    def step(initial: str) -> int:
        return next(after for start, after in FOLLOWS[initial] if start == before)

    def inserted(key) -> Iterator[tuple]:
        nonlocal at, place, before
        while at < len(audit) and audit[at] == "I":
            role = "assistant" if before == USER else "user"
            before = step(role[0])
            yield key, place, "I", None, role, ""
            at, place = at + 1, place + 1
    conversation = None
    for batch in batches:
        out = []
        for key, letters, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if letters is not None:
                out += inserted(conversation)
                conversation, audit, at, place, before = key, letters, 0, 0, START
                continue
            out += inserted(key)
            edit, at = audit[at], at + 1
            if edit != "D":
                if edit == "R":
                    role = "assistant" if before == USER else "user"
                before = step(role[0])
                out.append((key, place, edit, turn, role, text))
                place += 1
        yield _turns(out, batch.schema.field(0).type)
    out = list(inserted(conversation))
    if out:
        yield _turns(out, batch.schema.field(0).type)


def _turns(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    schema = pa.schema([("conv_id", id_type), ("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()),
                        ("role", pa.string()), ("text", pa.string())])
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [[]] * 6, schema)], schema=schema)


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns ``(conv_id, place, edit, turn, role, text)``, places counted from 0.

    ``plans`` is the result of :func:`plan_repairs` for the same turns. Rows of a conversation lie
    together in one partition and in order; inserted turns have no number and an empty text.
    """
    audits = plans.select("conv_id", "audit")
    rows = audits.unionByName(_ordered(turns), allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), "turn", "role", "digest")
    return rows.select("conv_id", "audit", "turn", "role", "text").mapInArrow(
        _apply, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, edit string, turn long, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    running = conversation = None
    for batch in batches:
        keys, digests = [], []
        for key, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if place == 0:
                if running:
                    keys.append(conversation)
                    digests.append(running.hexdigest())
                conversation, running = key, hashlib.sha256()
            running.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield pa.record_batch([pa.array(keys, batch.schema.field(0).type), pa.array(digests, pa.string())], ["conv_id", "sha256"])
    if running:
        yield pa.record_batch([pa.array([conversation], batch.schema.field(0).type), pa.array([running.hexdigest()])],
                              ["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of the lines ``role:text`` of each conversation that :func:`apply_repairs` returned."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "place", "role", "text").mapInArrow(_digest, f"conv_id {id_type}, sha256 string")
