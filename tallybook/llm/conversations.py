"""Repairing the structure of conversations at the least cost.

A sound conversation may open with a system turn; after it, user and assistant turns
alternate and the assistant has the last word. Turns can be kept, given another role,
deleted, or inserted without text. The cheapest edits are found by depth-first
branch-and-bound over (turn, state), where the state is the role that came last:

- the lower bound of a prefix is its cost and the cheapest way through the turns that
  follow, whatever role they end on;
- any end can be completed with two insertions, which bounds the answer from the start;
- edits are tried in alphabetical order, so a later prefix that reaches a turn and state
  at no lower cost is worse, and a table of costs by turn and state drops it.

The gap between the bounds is fixed, so the search takes time in proportion to the length.
It reads two letters a turn; texts only pass by once the edits are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tallybook.llm.words import WHITESPACE

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; keeping is free
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}  # neighbouring roles

# States: nothing yet, or the initial of the last role.
_STATES = ["", "s", "u", "a"]
_WANTED = {"": "u", "s": "u", "u": "a", "a": "u"}  # role that an edited turn takes
_COMPLETE = {"", "a"}
_FAULTS = ["blank", "duplicate", "truncated"]

_REPAIR = ("conversation {}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
           "illegal bigint, cost bigint, audit string")


def _moves(state: str, role: str, fault: str) -> list[tuple[str, str, int]]:
    """Edits of a turn in alphabetical order, as (letter, next state, cost)."""
    moves = [("D", state, DELETE)]
    if fault in ("b", "d"):
        return moves
    more = TRUNCATED if fault == "t" else 0
    if role == _WANTED[state] or (role == "s" and state == ""):
        moves.append(("K", role, more))
    return [*moves, ("R", _WANTED[state], REROLE + more)]


_MOVES = {(state, role + fault): _moves(state, role, fault)
          for state in _STATES for role in "sua-" for fault in "bdt-"}


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """(cost, audit) of the cheapest repair, the alphabetically first of several.

    `turns` has two characters a turn: the role's initial (`s`, `u`, `a`, or `-`) and the
    fault (`b`lank, `d`uplicate, `t`runcated, or `-`). The audit has a letter per edit:
    Delete, Insert, Keep, Rerole.
    """
    codes = [turns[i:i + 2] for i in range(0, len(turns), 2)]
    bounds = [dict.fromkeys(_STATES, 0)]  # from the end backwards
    for code in reversed(codes):
        after = bounds[-1]
        straight = {s: min(cost + after[to] for _, to, cost in _MOVES[s, code]) for s in _STATES}
        bounds.append({s: min(straight[s], INSERT + straight[_WANTED[s]]) for s in _STATES})
    bounds.reverse()

    limit, best = bounds[0][""] + 2 * INSERT + 1, None  # the incumbent's cost and edits
    reached: dict[tuple[int, str], int] = {}
    stack = [(0, "", 0, None)]
    while stack:
        at, state, cost, edits = stack.pop()
        if cost + bounds[at][state] >= limit or reached.get((at, state), limit) <= cost:
            continue
        reached[at, state] = cost
        if at == len(codes) and state in _COMPLETE:
            limit, best = cost, edits
            continue
        moves = [(letter, at + 1, to, more)
                 for letter, to, more in (_MOVES[state, codes[at]] if at < len(codes) else [])]
        moves.append(("I", at, _WANTED[state], INSERT))
        for letter, place, to, more in sorted(moves, reverse=True):  # the last is tried first
            stack.append((place, to, cost + more, (edits, letter)))
    audit = []
    while best:
        best, letter = best
        audit.append(letter)
    return limit, "".join(reversed(audit))


def _find_repairs(kind: pa.DataType):
    """One row per conversation from its turns, which come together and in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun, here, turns, numbers, last = False, None, [], [0, None], None

        def repair() -> tuple:
            cost, audit = cheapest_edits("".join(turns))
            faults = [sum(t[1] == name[0] for t in turns) for name in _FAULTS]
            illegal = sum(a[0] + b[0] not in LEGAL for a, b in zip(turns, turns[1:], strict=False))
            gaps = last - numbers[1] + 1 - numbers[0] if numbers[0] else 0
            return here, gaps, *faults, illegal, cost, audit

        def as_batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            types = [kind, *[pa.int64()] * 6, pa.string()]
            names = ["conversation", "gaps", *_FAULTS, "illegal", "cost", "audit"]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        for batch in batches:
            found = []
            columns = [batch.column(c).to_pylist() for c in ("conversation", "turn", "code")]
            for conversation, turn, code in zip(*columns, strict=True):
                if not begun or conversation != here:
                    if begun:
                        found.append(repair())
                    begun, here, turns, numbers, last = True, conversation, [], [0, None], None
                turns.append(code)
                if turn is not None and turn != last:
                    numbers = [numbers[0] + 1, turn if last is None else numbers[1]]
                    last = turn
            if found:
                yield as_batch(found)
        if begun:
            yield as_batch([repair()])
    return run


def _own_columns(turns: DataFrame, id_column: str) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return turns.select(F.col(id_column).alias("conversation"), F.col("turn").cast("long"),
                        role.alias("role"), text.alias("text"))


def _order() -> list[Column]:
    """The order of a conversation's turns. Equal turn numbers go by role and text."""
    return [F.asc_nulls_first("turn"), F.col("role"), F.col("key")]


def find_repairs(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """(conversation, gaps, blank, duplicate, truncated, illegal, cost, audit) of every
    conversation in (id, turn, role, text).

    Turns go by number, nulls first. `gaps` counts the numbers missing between the first and
    the last. Each turn counts for its first fault: blank (no visible character), duplicate
    (role and text stood earlier), truncated (the last visible character ends no sentence).
    `illegal` counts neighbours whose roles may not follow each other. Blank and duplicate
    turns must go; a truncated one that stays costs extra. Null roles and texts count as one
    space, a null id as one more conversation. An empty table gives no rows.
    """
    key = F.sha1("text")
    earlier = Window.partitionBy("conversation", "role", "key").orderBy(F.asc_nulls_first("turn"))
    end = F.substring(F.rtrim("text", F.lit(WHITESPACE)), -1, 1)
    initial = F.substring("role", 1, 1)
    coded = (_own_columns(turns, id_column)
             .select("conversation", "turn", "role", key.alias("key"), end.alias("end"))
             .withColumn("copy", F.row_number().over(earlier)))
    fault = (F.when(F.col("end") == "", "b").when(F.col("copy") > 1, "d")
             .when(~F.col("end").isin(".", "!", "?"), "t").otherwise("-"))
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), fault)
    kind = turns.select(id_column).schema[0].dataType
    return (coded.withColumn("code", code).repartition("conversation")
            .sortWithinPartitions("conversation", *_order(), "copy")
            .select("conversation", "turn", "code")
            .mapInArrow(_find_repairs(to_arrow_type(kind)), _REPAIR.format(kind.simpleString())))


_EDITS, _TURN, _END = range(3)  # the steps in which a conversation's rows pass


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns. A conversation's edits come before its turns, and a row that marks
    the end after them."""
    edits, state, place = iter(""), "", 0
    for batch in batches:
        at, rows = [], []

        def insert_until_next(i: int) -> str:
            nonlocal state, place
            while (letter := next(edits, "")) == "I":
                state, place = _WANTED[state], place + 1
                at.append(i)
                rows.append((place, letter, None, ROLES[state], ""))
            return letter

        columns = [batch.column(c).to_pylist() for c in ("step", "turn", "role", "text")]
        for i, (step, turn, role, text) in enumerate(zip(*columns, strict=True)):
            if step == _EDITS:
                edits, state, place = iter(text), "", 0
            elif (letter := insert_until_next(i)) in ("K", "R"):
                state, place = role[0] if letter == "K" else _WANTED[state], place + 1
                at.append(i)
                rows.append((place, letter, turn, role if letter == "K" else ROLES[state], text))
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()]
        columns = zip(*rows, strict=True) if rows else [[]] * len(types)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conversation").take(pa.array(at, pa.int64())),
             *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
            names=["conversation", "place", "edit", "turn", "role", "text"])


def repaired_turns(turns: DataFrame, repairs: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """(conversation, place, edit, turn, role, text): the turns after the edits that
    `find_repairs` found for them, numbered from 1 in each conversation.

    `edit` is K (kept), R (another role) or I (inserted, with an empty text and no number).
    The turns of a conversation lie together and in order within a partition. They pass
    one by one, so a conversation of any length needs little memory.
    """
    own = _own_columns(turns, id_column).withColumns({"step": F.lit(_TURN), "key": F.sha1("text")})
    frame = repairs.select("conversation", F.col("audit").alias("text"),
                           F.explode(F.array(F.lit(_EDITS), F.lit(_END))).alias("step"))
    kind = turns.select(id_column).schema[0].dataType.simpleString()
    return (own.unionByName(frame, allowMissingColumns=True).repartition("conversation")
            .sortWithinPartitions("conversation", "step", *_order())
            .mapInArrow(_apply_edits, f"conversation {kind}, place bigint, edit string, "
                                      "turn bigint, role string, text string"))
