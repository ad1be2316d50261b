"""Repair of broken conversations by the cheapest edits.

A sound conversation is empty, or has pairs of a user's and an assistant's turn,
after at most one system turn.  All ways to edit a conversation form a lattice: a
node says how many of its turns are read and which role came last, and edges keep,
re-role or delete the next turn or insert one.  Two searches, from the start and
from the end, meet at the cheapest path.

Long conversations are cut into sections of ``SECTION`` turns.  Each section is
searched for every role before and after it, and the results are the edges of a
lattice of sections, searched in the same way.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settleflow.llm.storage import prepared, stored
from settleflow.operators.running import running

SECTION = 512
BLANKS = " \t\n\x0b\f\r"
RECAST, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1  # keeping a turn is free; a turn cut short costs more unless deleted
# States: the role of the last turn.
NONE, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (NONE, ASSISTANT)
KEPT = {"s": {NONE: SYSTEM}, "u": {NONE: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEXT = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
SOUND = {"su", "ua", "au"}
ROLES = {USER: "u", ASSISTANT: "a"}

Node = tuple[int, int]
Label = tuple[int, str, str]  # cost, edits, and what becomes of the roles
Edges = Callable[[Node], Iterable[tuple[Node, Label]]]


def cheapest(ahead: Edges, back: Edges, start: Node, goals: list[Node]) -> Label | None:
    """The least label of all paths from ``start`` to a goal, by bidirectional Dijkstra search.

    Nodes are (place, state); edges that cost nothing lead to a later place.
    Both searches go on until no further meeting can be as cheap as the best one.
    Of all meetings at that cost, the one with the smallest sequence of edits wins.
    """
    best = [{start: (0, "", "")}, {g: (0, "", "") for g in goals}]
    heaps = [[(0, start)], [(0, (-g[0], g[1])) for g in goals]]
    heapq.heapify(heaps[1])
    done, least = [set(), set()], float("inf")
    if start in best[1]:
        least = 0
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= least:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, (place, state) = heapq.heappop(heaps[side])
        node = (abs(place), state)
        if node in done[side]:
            continue
        done[side].add(node)
        _, edits, roles = best[side][node]
        for other, (price, edit, role) in (back if side else ahead)(node):
            found = (cost + price, edit + edits, role + roles) if side else (cost + price, edits + edit, roles + role)
            known = best[side].get(other)
            if known is None or found < known:
                best[side][other] = found
                if known is None or found[0] < known[0]:
                    heapq.heappush(heaps[side], (found[0], (-other[0], other[1]) if side else other))
                if other in best[1 - side]:
                    least = min(least, found[0] + best[1 - side][other][0])
    pairs = ((a, best[1][node]) for node, a in best[0].items() if node in best[1])
    return min((tuple(x + y for x, y in zip(a, b, strict=True)) for a, b in pairs if a[0] + b[0] == least), default=None)


def _turn_edges(turns: list[tuple[str, str]]) -> tuple[Edges, Edges]:
    """Edges of the lattice over ``turns`` (initial of the role, fault), forwards and backwards."""

    def steps(turn: tuple[str, str]) -> Iterator[tuple[int, int, Label]]:
        initial, fault = turn
        for state in range(4):
            yield state, state, (DELETE, "D", "-")
        if fault not in ("blank", "duplicate"):
            extra = CUT_SHORT * (fault == "truncated")
            for state, then in KEPT.get(initial, {}).items():
                yield state, then, (extra, "K", "=")
            for state, then in NEXT.items():
                yield state, then, (RECAST + extra, "R", ROLES[then])

    every = {turn: list(steps(turn)) for turn in set(turns)}
    added = [(state, then, (INSERT, "I", ROLES[then])) for state, then in NEXT.items()]

    def ahead(node):
        place, state = node
        yield from (((place, b), label) for a, b, label in added if a == state)
        if place < len(turns):
            yield from (((place + 1, b), label) for a, b, label in every[turns[place]] if a == state)

    def back(node):
        place, state = node
        yield from (((place, a), label) for a, b, label in added if b == state)
        if place:
            yield from (((place - 1, a), label) for a, b, label in every[turns[place - 1]] if b == state)

    return ahead, back


def _section_paths(turns: list[tuple[str, str]], section: int) -> Iterator[tuple[int, int, Label]]:
    """Cheapest edits of a section for each state before and after it; for a lone section, those that count."""
    edges = _turn_edges(turns)
    if section == 0 and len(turns) < SECTION:
        yield NONE, NONE, cheapest(*edges, (0, NONE), [(len(turns), s) for s in ENDS])
        return
    for before in range(4) if section else (NONE,):
        for after in range(4):
            found = cheapest(*edges, (0, before), [(len(turns), after)])
            if found:
                yield before, after, found


def _joined_sections(paths: list[tuple[int, int, int, Label]]) -> Label:
    """Cheapest edits of a conversation from those of its sections (section, state before, state after, label)."""
    ahead, back = {}, {}
    for section, before, after, label in paths:
        ahead.setdefault((section, before), []).append(((section + 1, after), label))
        back.setdefault((section + 1, after), []).append(((section, before), label))
    goals = [(paths[-1][0] + 1, s) for s in ENDS]
    return cheapest(lambda n: ahead.get(n, ()), lambda n: back.get(n, ()), (0, NONE), goals)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterable[tuple], schema: pa.Schema, most: int = 5000) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == most:
            yield _batch(waiting, schema)
            waiting = []
    if waiting:
        yield _batch(waiting, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


def _schema(text: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.schema([(n, types[t]) for n, t in (c.split() for c in text.split(", "))])


PATHS = "conv_id long, section long, before int, after int, cost long, edits string, roles string, first string, last string, illegal long"
AUDITS = "conv_id long, illegal long, cost long, edits string, roles string"
STEPS = "conv_id long, step long, position long, new_role string"


def _search_sections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for (conv, section), members in groupby(_rows(batches), lambda r: r[:2]):
            turns = [(initial, fault) for _, _, _, initial, fault in members]
            illegal = sum(a[0] + b[0] not in SOUND for a, b in zip(turns, turns[1:], strict=False))
            for before, after, label in _section_paths(turns, section):
                yield conv, section, before, after, *label, turns[0][0], turns[-1][0], illegal

    return _batches(rows(), _schema(PATHS))


def _search_conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for conv, members in groupby(_rows(batches), lambda r: r[0]):
            paths, illegal, seen, last = [], 0, -1, None
            for _, section, before, after, cost, edits, roles, first, end, inside in members:
                if section != seen:
                    illegal += inside + (last is not None and last + first not in SOUND)
                    seen, last = section, end
                paths.append((section, before, after, (cost, edits, roles)))
            yield conv, illegal, *_joined_sections(paths)

    return _batches(rows(), _schema(AUDITS), 500)


def _spell_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = {"u": "user", "a": "assistant"}

    def rows():
        for conv, roles, edits in _rows(batches):
            position = 0
            for step, (edit, role) in enumerate(zip(edits, roles, strict=True)):
                position += edit != "I"
                if edit != "D":
                    yield conv, step, -1 - step if edit == "I" else position, names.get(role)

    return _batches(rows(), _schema(STEPS))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of each conversation in ``turns`` (conv_id, turn, role, text), and repair it.

    The first result has a row for every conversation: gaps (turn numbers missing
    between its first and last), blank, duplicate and truncated (turns by their
    first fault in this order: without text, like an earlier turn, not ending in
    ``.``, ``!`` or ``?``), illegal (neighbouring roles that may not follow each
    other), the cost of the repair, and its edits as initials: Keep, Rerole,
    Delete and Insert.  Of equally cheap repairs, the one with the smallest string
    of initials is taken.  Blank and duplicate turns are always deleted.  The
    second result holds the repaired turns (conv_id, step, role, text) in the order
    of ``step``; inserted ones have no text.

    Turns are ordered by ``turn``, nulls first, and rows that tie by role and
    text.  Null roles and texts are empty; rows without a conv_id are left out.
    """
    prepared(turns.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    # Ties follow the text; its start and a hash of all of it stand for it, since sort keys are sampled.
    rows = rows.withColumns({"head": F.left("text", F.lit(64)), "hash": F.xxhash64("text"), "more": F.xxhash64(F.lit("second"), "text")})
    rows = stored(running(rows, ["conv_id"], ["turn", "role", "head", "hash"]), "numbered-turns")

    earliest = rows.groupBy("conv_id", "role", "hash", "more").agg(F.min("position").alias("position")).select("conv_id", "position", F.lit(True).alias("new"))
    trimmed = F.rtrim("text", F.lit(BLANKS))
    ending = F.when(trimmed == "", "blank").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    marks = rows.select("conv_id", "turn", "position", F.left("role", F.lit(1)).alias("initial"), ending.alias("ending")).join(earliest, ["conv_id", "position"], "left")
    fault = F.when((F.col("ending") != "blank") & F.col("new").isNull(), "duplicate").otherwise(F.col("ending"))
    marks = stored(marks.select("conv_id", "turn", F.floor((F.col("position") - 1) / SECTION).alias("section"), "position", "initial", fault.alias("fault")), "turn-faults")
    counts = marks.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
    )
    paths = marks.drop("turn").repartition("conv_id", "section").sortWithinPartitions("conv_id", "section", "position").mapInArrow(_search_sections, PATHS)
    found = stored(paths.repartition("conv_id").sortWithinPartitions("conv_id", "section").mapInArrow(_search_conversations, AUDITS), "repairs")

    steps = found.select("conv_id", "roles", "edits").mapInArrow(_spell_out, STEPS)
    repaired = steps.join(rows.select("conv_id", "position", "role", "text"), ["conv_id", "position"], "left").select(
        "conv_id", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    audits = counts.join(found, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.col("edits").alias("audit"))
    return audits, repaired
