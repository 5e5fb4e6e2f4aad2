from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import lru_cache

import pytest

from fleetcast.llm.conversation_repair import repair_conversations, report_repairs


def brute_force(rows):
    """Report on one conversation; its rows come in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))

    def may_follow(last, role):
        return role in {"": "su", "s": "u", "u": "a", "a": "u"}[last] if role else False

    @lru_cache(maxsize=None)
    def best(at, last, inserts):
        """Cost, audit and repaired turns from row ``at`` on."""
        found = []
        if at == len(rows) and last in ("", "a"):
            found.append((0, "", ()))
        if at < len(rows):
            cost, audit, rest = best(at + 1, last, 0)
            found.append((cost + 3, "D" + audit, rest))
            if faults[at] not in ("blank", "duplicate"):
                _, role, text = rows[at]
                more = faults[at] == "truncated"
                for edit, new, price in (("K", role, 0), ("R", "user", 2), ("R", "assistant", 2)):
                    if may_follow(last, new[:1]):
                        cost, audit, rest = best(at + 1, new[0], 0)
                        found.append((cost + price + more, edit + audit, ((new, text), *rest)))
        for new in ("user", "assistant") if inserts < 3 else ():
            if may_follow(last, new[0]):
                cost, audit, rest = best(at, new[0], inserts + 1)
                found.append((cost + 2, "I" + audit, ((new, ""), *rest)))
        return min(found) if found else (10**9, "", ())

    cost, audit, repaired = best(0, "", 0)
    turns = {turn for turn, _, _ in rows if turn is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    text = "\n".join(f"{role}:{text}" for role, text in repaired)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(name) for name in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest(),
    )


@pytest.mark.parametrize("stretch_turns", [4096, 3])
def test_repairs_equal_brute_force(spark, stretch_turns):
    rng = random.Random(6)
    # made-up chat turns; conversation 1 has users only, 2 nothing to keep, 3 unknown roles
    rows = []
    for conv in [None, *range(40)]:
        for turn in range(rng.randint(1, 60 if conv in (1, 2, 3) else 9)):
            role = {1: "user", 3: "tool"}.get(conv) or rng.choice(["system", "user", "assistant", "user", "assistant", "tool", " "])
            text = " " if conv == 2 else rng.choice([f"Yes {rng.random()}.", f"Why {turn}?", "same!", "cut off", "", "\t", "é…"])
            rows.append((conv, None if turn == 0 and rng.random() < 0.2 else turn + turn // 3, role, text))
    columns = "conv_id long, turn long, role string, text string, part int"
    table = spark.createDataFrame([(*row, 7) for row in rows] + [(99, None, None, None, 7)], columns).repartition(3)
    by_conv = defaultdict(list)
    for conv, *row in rows + [(99, None, " ", " ")]:
        by_conv[conv].append(tuple(row))
    got = {row.conv: tuple(row)[1:] for row in report_repairs(repair_conversations(table, stretch_turns=stretch_turns)).collect()}
    assert got == {conv: brute_force(said) for conv, said in by_conv.items()}


def test_turns_of_equal_number_and_empty_tables(spark):
    columns = "conv_id string, turn int, role string, text string"
    # made-up chat turns: a turn sent twice, and one number used by both sides
    table = spark.createDataFrame([("a", 1, "user", "Hi."), ("a", 1, "user", "Hi."), ("a", 1, "assistant", "Hello.")], columns)
    (row,) = repair_conversations(table).collect()
    assert (row.duplicate, row.turns, len(row.repaired) % 2) == (1, 1, 0)
    assert report_repairs(repair_conversations(table.limit(0))).count() == 0
