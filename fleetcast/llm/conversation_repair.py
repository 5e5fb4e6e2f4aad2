"""Repair the turn structure of conversations with the fewest edits.

A repaired conversation is empty, or it alternates user and assistant, from a user to
an assistant, with an optional system turn in front.  The cheapest edits are a shortest
path through the roles (Viterbi): costs are added up from the last turn to the first, and
then the edits are traced from the first to the last.

Conversations of any length are cut into stretches that work in parallel.  A stretch does
not know the costs behind it, so it starts from guessed ones.  Only differences between
costs matter, and after a few turns they no longer depend on the start (rank
convergence).  Where they still do, fix-up passes run the stretch again with its
neighbour's costs until these differ from the ones it used only by a constant.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetcast.session import cut_lineage

#: What the last turn was: none yet, system, user, assistant.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
#: Where an inserted or renamed turn leads, which is a user's or an assistant's.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_LEGAL = {"su", "ua", "au"}
_SPACE = " \t\n\v\f\r"

DELETE, INSERT, RENAME, TRUNCATED = 3, 2, 2, 1
#: Cost of ending after each kind of turn: what is still to be inserted.
_END = (0, 2 * INSERT, INSERT, 0)

#: Turns and text of one stretch.
STRETCH_TURNS, STRETCH_CHARS = 4096, 4_000_000


def _arrow(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _kept(role: str, last: int) -> int | None:
    """Where a kept turn leads, None if it may not stand here."""
    if role == "s":
        return _SYSTEM if last == _NONE else None
    if role == "u":
        return None if last == _USER else _USER
    return _ASSISTANT if role == "a" and last == _USER else None


@lru_cache(maxsize=100_000)
def _edits(turn: str, after: tuple[int, ...], last: int) -> tuple[int, str, int]:
    """Cheapest edits at one turn: their cost to the end, their initials, and the last turn after them.

    ``turn`` is the role's initial and the turn's fault.  Turns may be inserted before
    it.  Of equal costs the first initials in the alphabet win.
    """
    role, fault = turn[:-1], turn[-1]
    found = []
    inserted = 0
    while inserted < 4:
        before = "I" * inserted
        found.append((INSERT * inserted + DELETE + after[last], before + "D", last))
        if fault not in "bd":
            cost = INSERT * inserted + TRUNCATED * (fault == "t")
            kept = _kept(role, last)
            if kept is not None:
                found.append((cost + after[kept], before + "K", kept))
            found.append((cost + RENAME + after[_NEXT[last]], before + "R", _NEXT[last]))
        inserted, last = inserted + 1, _NEXT[last]
    return min(found)


@lru_cache(maxsize=100_000)
def _costs_before(turn: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end from before a turn, less a constant."""
    costs = [_edits(turn, after, last)[0] for last in range(4)]
    return tuple(cost - min(costs) for cost in costs)


def _costs(turns: list[str], end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Costs before each turn and after the last one."""
    costs = [end]
    for turn in reversed(turns):
        costs.append(_costs_before(turn, costs[-1]))
    return costs[::-1]


def _trace(turns: list[str], costs: list[tuple[int, ...]], last: int) -> Iterator[tuple[str, int]]:
    """Edits at each turn, with the kind of turn that stood before them."""
    for turn, after in zip(turns, costs[1:]):
        _, edits, then = _edits(turn, after, last)
        yield edits, last
        last = then
    yield "", last


def _key(role: str, text: str) -> bytes:
    return hashlib.blake2b(f"{role}\0{text}".encode(), digest_size=16).digest()


def _turns(roles: list[str], texts: list[str], seen: set[bytes]) -> list[str]:
    """Initial and first fault of each turn: blank, duplicate, truncated or none (``-``)."""
    found = []
    for role, text in zip(roles, texts):
        said = text.strip(_SPACE)
        key = _key(role, text)
        fault = "b" if not said else "d" if key in seen else "t" if said[-1] not in ".!?" else "-"
        seen.add(key)
        found.append((role[:1] if role[:1] in _AFTER else "") + fault)
    return found


def _stretches(turns: DataFrame, most_turns: int) -> DataFrame:
    """Conversations in order, each as one row or, if long or cut by a partition, several.

    ``whole`` tells rows that surely hold all of a conversation.
    """
    conv = turns.schema["conv"].dataType.simpleString()
    schema = f"conv {conv}, part int, number long, whole boolean, turns array<long>, roles array<string>, texts array<string>"
    made = _arrow(schema)
    order = ["conv", "turn", "role", F.xxhash64("text")]
    ordered = turns.repartitionByRange(*order).sortWithinPartitions(*order)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, chars = TaskContext.get().partitionId(), 0, 0
        held: list[tuple] = []
        at_edge = True  # the first conversation may have begun in another partition

        def row(whole: bool) -> pa.RecordBatch:
            conv, *columns = zip(*held)
            values = [[conv[0]], [part], [number], [whole], *([list(column)] for column in columns)]
            return pa.RecordBatch.from_arrays([pa.array(value, field.type) for value, field in zip(values, made)], schema=made)

        for batch in batches:
            for said in zip(*(column.to_pylist() for column in batch.columns)):
                if held and said[0] != held[0][0]:
                    yield row(not at_edge)
                    held, chars, number, at_edge = [], 0, number + 1, False
                elif len(held) >= most_turns or chars >= STRETCH_CHARS:
                    at_edge = True
                    yield row(False)
                    held, chars, number = [], 0, number + 1
                held.append(said)
                chars += len(said[3])
        if held:
            yield row(False)

    return cut_lineage(ordered.mapInArrow(gather, schema))


_SETTLED = "conv {}, part int, number long, at long, turns array<string>, end array<long>, given array<long>, passed array<long>"


def _settled(stretches: DataFrame, backward: bool, edge: tuple[int, ...], step: Callable[[dict, list[int]], list[int]]) -> DataFrame:
    """What each stretch of a conversation is given by its neighbour, once all agree.

    ``step`` turns what a stretch is given into what it passes on.  Every pass takes what
    the last one passed on, at first guesses.  Stretches that run on from each other double
    with every pass, so that a conversation without convergence also ends soon.
    """
    order = F.desc("at") if backward else F.asc("at")
    edge_value = F.array(*(F.lit(value).cast("long") for value in edge))
    neighbour = F.lag("passed").over(Window.partitionBy("conv").orderBy(order))
    first = F.row_number().over(Window.partitionBy("conv").orderBy(order)) == 1

    schema = _SETTLED.format(stretches.schema["conv"].dataType.simpleString())
    made = _arrow(schema)

    def run(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: row["at"], reverse=backward)
        given = rows[0]["given"]
        for row in rows:
            row["given"] = given
            row["passed"] = given = step(row, given)
        return pa.Table.from_pylist([{name: row[name] for name in made.names} for row in rows], schema=made)

    span = 1
    while True:
        offered = stretches.withColumn("offered", F.when(first, edge_value).otherwise(neighbour))
        if span > 1 and offered.where("offered <> given").isEmpty():
            return stretches
        spans = offered.withColumn("given", F.col("offered")).select(made.names).groupBy("conv", F.floor(F.col("at") / span))
        stretches = cut_lineage(spans.applyInArrow(lambda key, table: run(table), schema))
        span *= 2


def _linked(stretches: DataFrame) -> DataFrame:
    """For stretches of cut conversations: texts seen earlier, role before, costs behind, and last turn before."""
    conv = stretches.schema["conv"].dataType.simpleString()
    order = Window.partitionBy("conv").orderBy("part", "number")
    cut = stretches.where("not whole")
    places = cut.select("conv", "part", "number", F.row_number().over(order).alias("at"), F.lag(F.element_at("roles", -1)).over(order).alias("role_before"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = list({_key(*said) for said in zip(row["roles"], row["texts"])})
                same = [pa.array([row[name]] * len(found), batch.schema.field(name).type) for name in ("conv", "part", "number")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(found, pa.binary())], names=["conv", "part", "number", "key"])

    said = cut.mapInArrow(keys, f"conv {conv}, part int, number long, key binary")
    place = F.struct("part", "number")
    earlier = said.withColumn("first", F.min(place).over(Window.partitionBy("conv", "key"))).where(F.col("first") < place)
    seen = earlier.groupBy("part", "number").agg(F.collect_list("key").alias("seen"))
    placed = cut_lineage(places.join(seen, ["part", "number"], "left"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [_turns(row["roles"], row["texts"], set(row["seen"] or ())) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(turns, pa.list_(pa.string()))], names=[*batch.schema.names[:4], "turns"])

    judged = (
        cut.select("part", "number", "roles", "texts").join(placed, ["part", "number"])
        .select("conv", "part", "number", F.col("at").cast("long").alias("at"), "roles", "texts", "seen")
        .mapInArrow(judge, f"conv {conv}, part int, number long, at long, turns array<string>")
    )
    guess = F.array(*[F.lit(0).cast("long")] * 4)
    start = judged.select("*", guess.alias("end"), guess.alias("given"), guess.alias("passed"))
    costs = _settled(cut_lineage(start), True, _END, lambda row, given: list(_costs(row["turns"], tuple(given))[0]))
    guess = F.array(F.lit(_ASSISTANT).cast("long"))
    start = costs.withColumn("end", F.col("given")).withColumns({"given": guess, "passed": guess})

    def last_turn(row: dict, given: list[int]) -> list[int]:
        *_, (_, last) = _trace(row["turns"], _costs(row["turns"], tuple(row["end"])), given[0])
        return [last]

    traced = _settled(start, False, (_NONE,), last_turn)
    final = F.row_number().over(Window.partitionBy("conv").orderBy(F.desc("at"))) == 1
    known = traced.select("part", "number", "end", F.element_at("given", 1).cast("int").alias("last"), final.alias("final"))
    return placed.select("part", "number", "role_before", "seen").join(known, ["part", "number"])


_REPAIRED = (
    "conv {}, part int, number long, whole boolean, first_turn long, last_turn long, turns long, blank long, duplicate long, "
    "truncated long, illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>"
)


def _repaired(row: dict) -> dict:
    """One stretch with its edits applied."""
    roles, texts = row["roles"], row["texts"]
    turns = _turns(roles, texts, set(row["seen"] or ()))
    last = row["last"] or _NONE
    audit, repaired, cost = [], [], 0
    costs = _costs(turns, tuple(row["end"] or _END))
    for at, (edits, last) in enumerate(_trace(turns, costs, last)):
        if at == len(turns) and row["final"] is not False:
            edits = "I" * (_END[last] // INSERT)
        for edit in edits:
            cost += {"D": DELETE, "I": INSERT, "K": 0, "R": RENAME}[edit] + TRUNCATED * (edit in "KR" and turns[at][-1] == "t")
            if edit == "K":
                last = _AFTER[roles[at][0]]
                repaired.append({"role": roles[at], "text": texts[at]})
            elif edit != "D":
                last = _NEXT[last]
                repaired.append({"role": _NAMES[last], "text": texts[at] if edit == "R" else ""})
        audit.append(edits)
    faults = [turn[-1] for turn in turns]
    before = [] if row["role_before"] is None else [row["role_before"]]
    numbers = [turn for turn in row["turns"] if turn is not None]
    return {
        **{name: row[name] for name in ("conv", "part", "number", "whole")},
        "first_turn": numbers[0] if numbers else None, "last_turn": numbers[-1] if numbers else None, "turns": len(set(numbers)),
        "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
        "illegal": sum(a[:1] + b[:1] not in _LEGAL for a, b in pairwise(before + roles)),
        "cost": cost, "audit": "".join(audit), "repaired": repaired,
    }


def repair_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    stretch_turns: int = STRETCH_TURNS,
) -> DataFrame:
    """Delete, insert and rename turns so that roles alternate, at the least cost.

    Turns are taken in order of their number, nulls first, then role and a hash of the
    text.  Keeping one costs 0, renaming its role 2, deleting it 3, inserting an empty
    one 2, and not deleting a truncated one 1 more.  Blank turns and repeats of an
    earlier turn have to go.  Null roles and texts are single spaces, null ids are one
    conversation, other columns are ignored, and an empty table gives no rows.

    Returns each conversation (``conv``) as one row or, if it is long, several in order
    of ``part`` and ``number``: counts of faults, ``cost``, the initials of the edits in
    ``audit``, and the ``repaired`` turns.
    """
    blank = F.lit(" ")
    said = turns.select(
        F.col(id_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), F.coalesce(role_col, blank).alias("role"), F.coalesce(text_col, blank).alias("text")
    )
    stretches = _stretches(said, stretch_turns)
    linked = stretches.join(_linked(stretches), ["part", "number"], "left")
    schema = _REPAIRED.format(said.schema["conv"].dataType.simpleString())
    made = _arrow(schema)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                yield pa.RecordBatch.from_pylist([_repaired(row) for row in batch.slice(start, 256).to_pylist()], schema=made)

    return linked.mapInArrow(repair, schema)


def report_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation: missing turn numbers (``gaps``), faults, edits and a checksum.

    The checksum is the SHA-256 of the repaired turns as lines of ``role:text``.
    """
    conv = repaired.schema["conv"].dataType.simpleString()
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    schema = f"conv {conv}, gaps long, {', '.join(f'{name} long' for name in counts)}, audit string, repaired_sha256 string"
    made = _arrow(schema)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_row: dict | None = None
        digest, begun = hashlib.sha256(), False

        def closed(rows: list[dict]) -> pa.RecordBatch:
            for row in rows:
                row["audit"] = "".join(row["audit"])
                row["gaps"] = row["last_turn"] - row["first_turn"] + 1 - row["turns"] if row["turns"] else 0
            return pa.RecordBatch.from_pylist([{name: row[name] for name in made.names} for row in rows], schema=made)

        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                lines = "\n".join(f"{said['role']}:{said['text']}" for said in row["repaired"]).encode()
                if open_row is None or open_row["conv"] != row["conv"]:
                    if open_row:
                        rows.append(open_row)
                    open_row, digest, begun = row | {"audit": [row["audit"]]}, hashlib.sha256(), False
                else:
                    shared = row["turns"] and row["first_turn"] == open_row["last_turn"]
                    open_row["turns"] += row["turns"] - bool(shared)
                    open_row["first_turn"] = row["first_turn"] if open_row["first_turn"] is None else open_row["first_turn"]
                    open_row["last_turn"] = open_row["last_turn"] if row["last_turn"] is None else row["last_turn"]
                    open_row["audit"].append(row["audit"])
                    for name in counts:
                        open_row[name] += row[name]
                if row["repaired"]:
                    digest.update(b"\n" * begun + lines)
                    begun = True
                open_row["repaired_sha256"] = digest.hexdigest()
            yield closed(rows)
        if open_row:
            yield closed([open_row])

    order = ["conv", "part", "number"]
    cut = repaired.where("not whole").repartition("conv").sortWithinPartitions(*order)
    return repaired.where("whole").mapInArrow(add_up, schema).union(cut.mapInArrow(add_up, schema))
