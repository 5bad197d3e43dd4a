"""Repair of conversations whose turns no longer alternate: the cheapest edits that restore their structure."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from meterpulse.llm.common import prepare, sorted_groups

DELETE, INSERT, REROLE, UNFINISHED = 4, 3, 3, 3

#: A sound conversation is ``(s?(ua)+)?`` by the first letters of its roles. States are what came last.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The role that a state needs next, for inserted and changed turns.
NEEDED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
#: What it takes to end after each state: cost and edits.
ENDINGS = {START: (0, ""), SYSTEM: (6, "II"), USER: (3, "I"), ASSISTANT: (0, "")}
SOUND_PAIRS = {"su", "ua", "au"}

#: Turns searched at a time. Longer conversations are searched in such runs, from their end.
RUN = 32

VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
BLANKS = " \t\n\r\x0b\x0c"

REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired array<struct<role:string,text:string>>")


def search(turns: tuple[tuple[str, str], ...], starts: list[int], after: dict[int, int]) -> dict[int, tuple[int, str, int]]:
    """The cheapest edits of ``turns`` from each starting state, the least in ASCII order if several cost the same.

    Each turn is its role's first letter and its fault (``"must go"``, ``"unfinished"`` or ``""``).
    ``after`` is the cost of what follows, by the state it starts from. Returns per start the
    cost including that, the edits' letters and the state reached.

    Iterative-deepening A*: a depth-first search tries delete, insert, keep and rerole in this order and
    turns back where the rest is known to cost more than the bound leaves. The bound rises to
    the least cost that was beyond it until a path gets through. States that failed are
    remembered with the least that they need, and not tried again with less.
    """
    least = [min(after.values())]
    for _, fault in reversed(turns):
        least.append(least[-1] + (DELETE if fault == "must go" else UNFINISHED if fault else 0))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}

    def dive(i: int, state: int, left: int) -> tuple[str, int] | int:
        """Edits and final state within ``left``, or else the least that it takes."""
        need = after[state] if i == len(turns) else failed.get((i, state), least[i])
        if need > left:
            return need
        if i == len(turns):
            return "", state
        letter, fault = turns[i]
        extra = UNFINISHED if fault else 0
        follow = NEXT[state, NEEDED[state][0]]
        moves = [("D", i + 1, state, DELETE), ("I", i, follow, INSERT)]
        if fault != "must go":
            if (state, letter) in NEXT:
                moves.append(("K", i + 1, NEXT[state, letter], extra))
            moves.append(("R", i + 1, follow, REROLE + extra))
        needs = []
        for edit, to, reached, cost in moves:
            found = dive(to, reached, left - cost)
            if isinstance(found, tuple):
                return edit + found[0], found[1]
            needs.append(cost + found)
        failed[i, state] = min(needs)
        return min(needs)

    best = {}
    for start in starts:
        bound, found = 0, 0
        while not isinstance(found, tuple):
            bound = found
            found = dive(0, start, bound)
        best[start] = (bound, *found)
    return best


def cheapest_edits(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a whole conversation."""
    after = {state: cost for state, (cost, _) in ENDINGS.items()}
    runs = []
    for at in reversed(range(0, len(turns), RUN)):
        part = turns[at:at + RUN]
        runs.append(search(part, [START, SYSTEM, USER, ASSISTANT] if at else [START], after))
        after = {state: found[0] for state, found in runs[-1].items()}
    edits, state = [], START
    for run in reversed(runs):
        _, letters, state = run[state]
        edits.append(letters)
    return after[START], "".join(edits) + ENDINGS[state][1]


_known_edits = lru_cache(100_000)(cheapest_edits)


def apply_edits(turns: list[tuple[str | None, str | None]], edits: str) -> list[dict]:
    """The turns that the edits leave, as ``role`` and ``text``."""
    state, at, out = START, 0, []
    for edit in edits:
        if edit == "D":
            at += 1
            continue
        role, text = (NEEDED[state], "") if edit == "I" else turns[at]
        if edit == "R":
            role = NEEDED[state]
        at += edit != "I"
        state = NEXT[state, role[0]]
        out.append({"role": role, "text": text})
    return out


def _repair(conv_id: int | None, numbers: list[int | None], turns: list[tuple[str | None, str | None]]) -> dict:
    faults, seen = [], set()
    for role, text in turns:
        body = (text or "").rstrip(BLANKS)
        faults.append("blank" if not VISIBLE.search(body) else "duplicate" if (role, text) in seen
                      else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    letters = [(role or " ")[:1] for role, _ in turns]
    known = {x for x in numbers if x is not None}
    codes = tuple((letter, "must go" if fault in ("blank", "duplicate") else "unfinished" if fault else "")
                  for letter, fault in zip(letters, faults))
    cost, audit = (_known_edits if len(codes) <= RUN else cheapest_edits)(codes)
    return {"conv_id": conv_id, "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in SOUND_PAIRS for a, b in zip(letters, letters[1:])),
            "cost": cost, "audit": audit, "repaired": apply_edits(turns, audit)}


def repair_conversations(rows: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Find the faults of each conversation and repair it with the cheapest edits.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. A turn's first fault counts: ``blank``
    (nothing visible), ``duplicate`` (role and text occurred earlier) or ``truncated`` (the last
    visible character ends no sentence). ``gaps`` counts missing turn numbers, ``illegal``
    neighbours whose roles don't follow each other. Edits are Keep (free), Delete (4),
    Insert an empty turn (3) and Rerole to user or assistant (3). Blank and duplicate turns must be
    deleted, truncated ones cost 3 more if they stay. ``audit`` has the edits' first letters, and
    ``repaired`` the turns they leave: at most one system turn, then users and assistants by turns.

    Turns go by number, nulls first, then by role and text. Null texts are blank, null roles fit
    nowhere. Rows with a null ``conv_id`` are one conversation. ``expected`` lists conversations
    (``conv_id``) that get a row even if none of their turns is left; an empty table gives no
    others. Other columns are ignored.

    A conversation is held by one task, as its result is one text.
    """
    prepare(rows.sparkSession)
    rows = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text", F.lit(True).alias("present"))
    if expected is not None:
        empty = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "text")]
        rows = rows.union(expected.select(F.col("conv_id").cast("long")).distinct().select("*", *empty, F.lit(False)))
    rows = rows.withColumns({"known": F.col("conv_id").isNotNull(), "key": F.coalesce("conv_id", F.lit(0))})
    arrow_schema = to_arrow_schema(T.StructType.fromDDL(REPORT))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, ["known", "key"]):
            groups: dict = {}
            columns = (table.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "present"))
            for conv, turn, role, text, present in zip(*columns):
                numbers, turns = groups.setdefault(conv, ([], []))
                if present:
                    numbers.append(turn)
                    turns.append((role, text))
            yield pa.RecordBatch.from_pylist([_repair(conv, *found) for conv, found in groups.items()], arrow_schema)

    return (rows.repartition("known", "key").sortWithinPartitions("known", "key", "turn", "role", "text")
            .mapInArrow(repair, REPORT))
