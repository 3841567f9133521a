"""Repair the turn structure of conversations by the cheapest edits that make their roles alternate."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import groups

BLANKS = " \t\n\v\f\r"
ENDS = (".", "!", "?")
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: LR table of the role grammar: conversation -> nothing | pairs | system pairs; pairs -> user assistant | pairs user assistant.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 4}
#: An assistant turn completes a pair: so many symbols below it are taken off the stack and PAIRS goes on.
REDUCE = {(2, "a"): 1, (4, "a"): 2}
PAIRS = 3
ACCEPTED = (0, PAIRS)
LEGAL = {"su", "ua", "au"}


def advance(stack: tuple, role: str) -> tuple | None:
    """The stack after a turn of this role; None if the grammar has no such turn here. Stacks share what lies below their tops."""
    at = stack[0], role[:1]
    if at in SHIFT:
        return SHIFT[at], stack
    if at in REDUCE:
        for _ in range(REDUCE[at]):
            stack = stack[1]
        return PAIRS, stack
    return None


def with_inserts(tops: dict) -> list[tuple]:
    """Every stack top, also after one or two inserted turns; more lead to no new state."""
    found = []
    for cost, order, stack, trail in tops.values():
        found.append((cost, (order, ""), stack, trail))
        for count in (1, 2):
            role, stack = next((r, s) for r in ("user", "assistant") if (s := advance(stack, r)))
            trail = ("I", role, "", trail)
            found.append((cost + INSERT * count, (order, "I" * count), stack, trail))
    return found


def repair(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, audit and turns of the cheapest repair of (role, text, fault) turns.

    All parses advance together, one turn at a time. Of those with the same
    top state only the least by (cost, audit) goes on. Audits are compared by
    rank: two that have used up the same turns end in an edit of the last one,
    so neither starts with the other and later edits can't change their order.
    """
    tops = {0: (0, 0, (0, None), None)}
    for role, text, fault in turns:
        after: dict[int, tuple] = {}
        for cost, (order, inserts), stack, trail in with_inserts(tops):
            tries = [("D", cost + DELETE, stack, role, text)]
            if fault not in ("blank", "duplicate"):
                cost += TRUNCATED if fault == "truncated" else 0
                tries.append(("K", cost, advance(stack, role), role, text))
                tries += [("R", cost + REROLE, advance(stack, new), new, text) for new in ("user", "assistant")]
            for edit, total, top, new, said in tries:
                if top and (top[0] not in after or (total, (order, inserts + edit)) < after[top[0]][:2]):
                    after[top[0]] = total, (order, inserts + edit), top, (edit, new, said, trail)
        ranks = {key: i for i, key in enumerate(sorted({a[1] for a in after.values()}))}
        tops = {state: (cost, ranks[key], stack, trail) for state, (cost, key, stack, trail) in after.items()}
    cost, _, _, trail = min((t for t in with_inserts(tops) if t[2][0] in ACCEPTED), key=lambda t: t[:2])
    audit, kept = [], []
    while trail:
        edit, role, text, trail = trail
        audit.append(edit)
        if edit != "D":
            kept.append((role, text))
    return cost, "".join(reversed(audit)), kept[::-1]


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text) turn: blank, duplicate of an earlier turn, truncated, or none."""
    seen: set[tuple[str, str]] = set()
    found = []
    for turn in turns:
        text = turn[1].rstrip(BLANKS)
        found.append("blank" if not text else "duplicate" if turn in seen else "" if text.endswith(ENDS) else "truncated")
        seen.add(turn)
    return found


def repair_conversations(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    A repaired conversation may start with a system turn and then alternates
    between user and assistant, ending with the assistant; it may be empty.
    Keeping a turn is free, giving it the role of user or assistant costs 1,
    deleting it 2, inserting an empty turn 5, and leaving a truncated turn in 5.
    Blank and repeated turns must go. ``audit`` has the first letter of every
    edit in order (Keep, Rerole, Delete, Insert); of equally cheap repairs the one
    whose audit comes first in ASCII is taken.

    Turns are ordered by number, NULL first, then role and text, so the row order
    of the table doesn't matter. A NULL role or text counts as one space. ``gaps``
    counts turn numbers missing between the first and the last. Repeated rows are
    repeated turns; an empty table gives no rows; other columns are ignored.

    A conversation is read as a stream of turns in one task and becomes one row,
    so it must fit in memory, and nothing else must.
    """
    fields = F.col(conversation).alias("id"), F.col(turn).cast("long").alias("turn")
    said = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text")))
    ordered = rows.select(*fields, *said).repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    message = pa.struct([("role", pa.string()), ("text", pa.string())])
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def run(batches):
        for group in groups(batches, 1):
            turns = list(zip(group["role"].to_pylist(), group["text"].to_pylist(), strict=True))
            found = faults(turns)
            numbers = {n for n in group["turn"].to_pylist() if n is not None}
            cost, audit, kept = repair([(*t, f) for t, f in zip(turns, found, strict=True)])
            values = {
                "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                **{f: found.count(f) for f in ("blank", "duplicate", "truncated")},
                "illegal": sum(a[0][:1] + b[0][:1] not in LEGAL for a, b in zip(turns, turns[1:])),
                "cost": cost,
            }
            yield pa.RecordBatch.from_arrays(
                [group["id"].combine_chunks().slice(0, 1), *(pa.array([values[c]], pa.int64()) for c in counts), pa.array([audit]),
                 pa.array([[{"role": r, "text": t} for r, t in kept]], pa.list_(message))],
                ["id", *counts, "audit", "messages"],
            )

    kind = ordered.schema["id"].dataType.simpleString()
    schema = f"id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, messages array<struct<role: string, text: string>>"
    return ordered.mapInArrow(run, schema).withColumnRenamed("id", conversation)
