"""Repairing the structure of conversations at the least cost, by branch and bound.

A well-formed conversation is empty, or has an optional system turn and then pairs of a user and an
assistant turn. Turns are told by the first letter of their role. Each turn is kept, given another role
(R) or deleted, and empty turns may be inserted anywhere. Blank turns, and turns equal to an earlier one
in role and text, must go; a turn whose text doesn't end a sentence costs extra if it stays.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANKS = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, RENAME = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, RENAME: 2}
#: What stands last so far: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}
MUST_GO, CUT_OFF = 4, 8


def _choices(turn: int, last: int) -> Iterator[tuple[str, int, int]]:
    """The edits that a turn allows after ``last``: letter, cost and what stands last then."""
    yield DELETE, COSTS[DELETE], last
    if not turn & MUST_GO:
        extra, role = bool(turn & CUT_OFF), turn & 3
        if role == FOLLOWING[last] or (role == SYSTEM and last == START):
            yield KEEP, COSTS[KEEP] + extra, role
        yield RENAME, COSTS[RENAME] + extra, FOLLOWING[last]


def _least_costs(turns: bytes) -> array:
    """For every suffix and what stands before it, a cost that no completion undercuts."""
    least = array("q", [0]) * (4 * (len(turns) + 1))
    for i in range(len(turns), -1, -1):
        if i == len(turns):
            now = [0, 2 * COSTS[INSERT], COSTS[INSERT], 0]
        else:
            now = [min(cost + least[4 * (i + 1) + then] for _, cost, then in _choices(turns[i], last)) for last in range(4)]
            for last in (USER, ASSISTANT, USER, SYSTEM, START):
                now[last] = min(now[last], COSTS[INSERT] + now[FOLLOWING[last]])
        least[4 * i : 4 * i + 4] = array("q", now)
    return least


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The cost and letters of the cheapest edits; of equally cheap ones, the first in ASCII order.

    A turn is its role's number, plus ``MUST_GO`` or ``CUT_OFF``. The search goes depth first through the
    edits, from the most promising on. A branch ends where its bound can't beat the best plan so far,
    or where another one came to the same place as cheaply before.
    """
    least = _least_costs(turns)
    best, plan = COSTS[DELETE] * len(turns), DELETE * len(turns)  # always allowed, and first among its equals
    reached = array("q", [-1]) * len(least)
    path, stack = [], [(0, START, 0, 0, "")]
    while stack:
        i, last, cost, depth, letter = stack.pop()
        place = 4 * i + last
        if cost + least[place] >= best or -1 < reached[place] <= cost:
            continue
        reached[place] = cost
        del path[max(depth - 1, 0) :]
        path.append(letter)
        if i == len(turns) and last in (START, ASSISTANT):
            best, plan = cost, "".join(path)
            continue
        edits = [(INSERT, i, COSTS[INSERT], FOLLOWING[last])]
        if i < len(turns):
            edits += [(edit, i + 1, price, then) for edit, price, then in _choices(turns[i], last)]
        edits = sorted((cost + price + least[4 * at + then], edit, at, then, cost + price) for edit, at, price, then in edits)
        stack += [(at, then, total, depth + 1, edit) for _, edit, at, then, total in reversed(edits)]
    return best, plan


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _mapped(frame: DataFrame, run, fields: list[T.StructField]) -> DataFrame:
    """Run a function over the rows of each partition in their order, one conversation after another."""
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = T.StructType(fields)
    arrow = to_arrow_schema(schema)
    return frame.mapInArrow(lambda batches: _batches(run(_rows(batches)), arrow), schema)


def _turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The columns by fixed names. Turns of one number are ordered by role and text."""
    words = F.coalesce(F.col(text), F.lit(""))
    return turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), words.alias("text"), F.md5(words).alias("digest")
    )


ORDER = ["turn", "role", "digest"]


def plan_repairs(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, and the cheapest edits that make it well-formed.

    ``gaps`` counts missing numbers between the first and last turn. ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault in this order, and ``illegal`` neighbouring turns whose
    roles may not follow each other. ``cost`` and ``audit`` tell the edits, one letter each: D, I, K or R.
    A null role or text counts as empty, and turns without a number come first. An empty table gives an
    empty one.

    Texts stay where they are: a few bytes of each turn meet by conversation, since the cheapest edits
    depend on all turns, as the audit does.
    """
    rows = _turns(turns, conversation, turn, role, text)
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    letter = F.left("role", F.lit(1))
    kind = F.when(letter == "s", SYSTEM).when(letter == "u", USER).when(letter == "a", ASSISTANT).otherwise(START)
    rows = rows.select("conversation", *ORDER, kind.alias("kind"), (end == "").alias("blank"), (~end.isin(".", "!", "?")).alias("cut"))
    alike = Window.partitionBy("conversation", "role", "digest").orderBy("turn")
    rows = rows.repartition("conversation").withColumn("again", F.row_number().over(alike) > 1)
    rows = rows.sortWithinPartitions("conversation", *ORDER).select("conversation", "turn", "kind", "blank", "again", "cut")

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for name, own in groupby(rows, key=lambda row: row[0]):
            codes, faults, numbers, before, first = bytearray(), [0, 0, 0], 0, None, None
            for _, number, kind, *fault in own:
                worst = fault.index(True) if True in fault else 3
                if worst < 3:
                    faults[worst] += 1
                codes.append(kind + (MUST_GO if worst < 2 else CUT_OFF if worst == 2 else 0))
                if number is not None:
                    first = number if first is None else first
                    numbers += number != before
                    before = number
            roles = bytes(c & 3 for c in codes)
            illegal = sum(b != (FOLLOWING[a] if a else None) for a, b in zip(roles, roles[1:]))
            yield name, before - first + 1 - numbers if numbers else 0, *faults, illegal, *cheapest_edits(bytes(codes))

    counts = [T.StructField(n, T.LongType()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    found = _mapped(rows, run, [T.StructField("conversation", rows.schema["conversation"].dataType), *counts, T.StructField("audit", T.StringType())])
    return found.withColumnRenamed("conversation", conversation)


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Role and text of each turn that an audit leaves. The first row brings the audit; the others are read as it asks for them."""
    last = START
    for edit in next(rows)[-1]:
        role, text = next(rows)[-2:] if edit != INSERT else ("", "")
        if edit != DELETE:
            last = FOLLOWING[last] if edit != KEEP or role[:1] != "s" else SYSTEM
            yield edit, role if edit == KEEP else ROLES[last], text


def _with_audits(turns: DataFrame, plans: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns by conversation in their order, each conversation led by its audit."""
    rows = _turns(turns, conversation, turn, role, text).withColumn("led", F.lit(1))
    audits = plans.select(F.col(conversation).alias("conversation"), F.lit(0).alias("led"), F.col("audit").alias("text"))
    rows = audits.unionByName(rows, allowMissingColumns=True).repartition("conversation")
    return rows.sortWithinPartitions("conversation", "led", *ORDER).select("conversation", "role", "text")


def repaired_turns(turns: DataFrame, plans: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns that the ``plans`` of these ``turns`` leave, numbered from 0, with the edit that each went through."""
    rows = _with_audits(turns, plans, conversation, turn, role, text)

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for name, own in groupby(rows, key=lambda row: row[0]):
            yield from ((name, i, *turn) for i, turn in enumerate(_repaired(own)))

    kind = rows.schema["conversation"].dataType
    words = [T.StructField(n, T.StringType()) for n in ("edit", role, text)]
    return _mapped(rows, run, [T.StructField(conversation, kind), T.StructField(turn, T.LongType()), *words])


def repaired_digests(turns: DataFrame, plans: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``repaired_sha256`` of each repaired conversation: its turns as ``role:text``, joined by newlines, read one at a time."""
    rows = _with_audits(turns, plans, conversation, turn, role, text)

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for name, own in groupby(rows, key=lambda row: row[0]):
            digest = sha256()
            for i, (_, role, text) in enumerate(_repaired(own)):
                digest.update(f"{chr(10) * (i > 0)}{role}:{text}".encode())
            yield name, digest.hexdigest()

    return _mapped(rows, run, [T.StructField(conversation, rows.schema["conversation"].dataType), T.StructField("repaired_sha256", T.StringType())])
