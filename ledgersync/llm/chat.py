"""Repair of conversation roles at the least cost, and rendering as chat text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import checkpointed, read_table

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = {number: name for name, number in ROLES.items()}
UNKNOWN = 0
#: Which role may follow which. A conversation ends after the assistant.
LEGAL = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
#: Costs of a repair: joining a turn to the one before, an empty turn put in, another role.
MERGE, INSERT, RELABEL, NAME_UNKNOWN = 1.0, 2.0, 3.0, 0.5
REPAIRED = "conv_id long, turn long, place long, role string, action string, rendered string"


class Step(NamedTuple):
    """How a turn is rendered: empty turns before it, its role, and whether it joins the turn before."""

    cost: float
    inserted: tuple[int, ...]
    role: int
    merged: bool


def _ways(state: int, most: int = 2) -> Iterator[tuple[tuple[int, ...], int]]:
    """Legal empty turns after a state, with the state they lead to."""
    yield (), state
    if most:
        for role in LEGAL[state]:
            for more, last in _ways(role, most - 1):
                yield (role, *more), last


def _steps() -> dict[int, dict[tuple[int, int], Step]]:
    """For each role read, the cheapest step from one automaton state to another."""
    best: dict[int, dict[tuple[int, int], Step]] = {role: {} for role in (UNKNOWN, *NAMES)}
    for read, state, role in product(best, LEGAL, NAMES):
        naming = 0 if read == role else NAME_UNKNOWN if read == UNKNOWN else RELABEL
        options = [Step(naming + INSERT * len(i), i, role, False) for i, last in _ways(state) if role in LEGAL[last]]
        if state == role:
            options.append(Step(naming + MERGE, (), role, True))
        best[read][state, role] = min(options) if options else Step(np.inf, (), role, False)
    return best


STEPS = _steps()
COSTS = np.full((4, 4, 4), np.inf)
for _read, _moves in STEPS.items():
    for (_from, _to), _step in _moves.items():
        COSTS[_read, _from, _to] = _step.cost
#: Empty turns that end a conversation after each state, and their cost.
ENDINGS = {s: min((i for i, last in _ways(s) if last == ASSISTANT), key=len, default=()) for s in LEGAL}
END_COSTS = np.array([INSERT * len(ENDINGS[s]) for s in LEGAL])


def across(roles: list[int]) -> np.ndarray:
    """Least cost from each state before a run of turns to each state after it."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + COSTS[role][None]).min(axis=1)
    return total


def cheapest_path(roles: list[int], first: int, last: int | None) -> list[int]:
    """States before, between and after the turns, from ``first`` to ``last``, or to the cheapest ending."""
    costs, back = np.where(np.arange(4) == first, 0.0, np.inf), []
    for role in roles:
        options = costs[:, None] + COSTS[role]
        back.append(options.argmin(axis=0))
        costs = options.min(axis=0)
    path = [int((costs + END_COSTS).argmin()) if last is None else last]
    for pointers in reversed(back):
        path.append(int(pointers[path[-1]]))
    return path[::-1]


def _empty(role: int) -> str:
    return f"<|im_start|>{NAMES[role]}\n<|im_end|>\n"


def render(roles: list[int], texts: list[str | None], first: int, last: int | None, ends: bool) -> Iterator[tuple[str, str, str]]:
    """Role, action and chat text of each turn; the texts of a conversation's turns, joined, are the chat."""
    path = cheapest_path(roles, first, last)
    for i, (read, text) in enumerate(zip(roles, texts, strict=True)):
        step = STEPS[read][path[i], path[i + 1]]
        body = (text or "").replace("<|im_", "<| im_")
        done = [name for name, did in (("insert", step.inserted), ("merge", step.merged), ("relabel", read != step.role)) if did]
        if step.merged:
            out = f"\n{body}"
        else:
            close = "<|im_end|>\n" if path[i] != START else ""
            out = close + "".join(map(_empty, step.inserted)) + f"<|im_start|>{NAMES[step.role]}\n{body}"
        if ends and i == len(roles) - 1:
            out += "<|im_end|>\n" + "".join(map(_empty, ENDINGS[path[-1]]))
            done += ["append"] if ENDINGS[path[-1]] else []
        yield NAMES[step.role], "+".join(done) or "keep", out


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int | None, list[tuple]]]:
    """Part, conversation and rows of each run of turns in a sorted partition."""
    key, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if rows and row[:2] != key:
                yield *key, rows
                rows = []
            key = row[:2]
            rows.append(row[2:])
    if rows:
        yield *key, rows


def _edge_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs across the first and the last run of a partition; only these can go on elsewhere."""
    first = last = None
    for part, conv, rows in _runs(batches):
        last = (part, conv, [r[0] for r in rows])
        first = first or last
    found = [first, last] if last is not first else [first] if first else []
    costs = [across(roles).ravel().tolist() for _, _, roles in found]
    yield pa.RecordBatch.from_arrays(
        [pa.array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], pa.int64()), pa.array(costs, pa.list_(pa.float64()))],
        ["part", "conv_id", "costs"],
    )


def _meeting_states(edges: list[tuple[int, int | None, list[float]]]) -> dict[tuple[int, int | None], tuple[int, int, bool]]:
    """For each part of a conversation: the states around it on the cheapest path, and whether it is the last part."""
    parts: dict[int | None, list[tuple[int, list[float]]]] = {}
    for part, conv, costs in sorted(edges, key=lambda e: e[0]):
        parts.setdefault(conv, []).append((part, costs))
    found = {}
    for conv, pieces in parts.items():
        costs, back = np.where(np.arange(4) == START, 0.0, np.inf), []
        for _, piece in pieces:
            options = costs[:, None] + np.array(piece).reshape(4, 4)
            back.append(options.argmin(axis=0))
            costs = options.min(axis=0)
        state = int((costs + END_COSTS).argmin())
        for i in range(len(pieces) - 1, -1, -1):
            before = int(back[i][state])
            found[pieces[i][0], conv] = (before, state, i == len(pieces) - 1)
            state = before
    return found


def _render(meetings: dict[tuple[int, int | None], tuple[int, int, bool]]):
    names = [c.split()[0] for c in REPAIRED.split(", ")]
    kinds = [pa.int64()] * 3 + [pa.string()] * 3

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for part, conv, rows in _runs(batches):
            first, last, ends = meetings.get((part, conv), (START, None, True))
            shown = render([r[0] for r in rows], [r[3] for r in rows], first, last, ends)
            out += [(conv, row[1], row[2], *piece) for row, piece in zip(rows, shown, strict=True)]
            if len(out) >= 5000:
                yield batch(out)
                out = []
        yield batch(out)

    return run


def repair_roles(turns: DataFrame) -> DataFrame:
    """Make every conversation a legal chat at the least cost, and render it.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken by number,
    then role and text, those without a number last. Legal are an optional system
    turn, then user and assistant by turns, the assistant last. A turn keeps its
    role, joins the one before, gets another role, or follows an empty turn put in.
    Null and unknown roles are free to name. Rows without a conv_id are one
    conversation. No text is dropped; a null text is empty.

    Returns one row per input row: its ``place`` in order, role, action and
    rendered text. Joined in that order they are the conversation's chat.

    Rows are sorted across partitions, so one conversation may span many. Costs
    between automaton states are combined over its parts first; each part is then
    repaired on its own between the states where it meets its neighbours.
    """
    order = [F.col("conv_id").asc_nulls_last(), F.col("turn").asc_nulls_last(), "role", "text"]
    number = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))[F.lower(F.trim("role"))]
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = checkpointed(
        rows.select(
            F.spark_partition_id().alias("part"),
            "conv_id",
            F.coalesce(number, F.lit(UNKNOWN)).alias("read"),
            "turn",
            F.monotonically_increasing_id().alias("place"),
            "text",
        )
    )
    edges = rows.select("part", "conv_id", "read").mapInArrow(_edge_costs, "part int, conv_id long, costs array<double>")
    # Two rows for each partition, as few as the range bounds that the sort itself gathers.
    meetings = _meeting_states([tuple(e) for e in edges.collect()])
    return rows.mapInArrow(_render(meetings), REPAIRED)


def repaired_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation with its roles repaired, as rendered turns."""
    return repair_roles(read_table(spark, base_dir, "conversations"))
