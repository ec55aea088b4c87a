"""Conversation repair against a search over all edits, on made-up turns."""

from __future__ import annotations

import heapq
import random
import re
from itertools import product

import pytest

from tallybook.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit int, key string"
SOUND = re.compile(r"(s?(ua)+)?")
VISIBLE = re.compile(r"[^\x20\x09-\x0D]")


def plain_edits(turns):
    """Cheapest sound outcome as (cost, audit, roles), by trying edits in order of cost."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit, roles
        if (audit, at, roles) in done or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        done.add((audit, at, roles))
        for role in "ua":
            heapq.heappush(heap, (cost + 5, audit + "I", at, roles + role))
        if at < len(turns):
            own, fault = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles))
            if fault in "t-":
                more = 5 * (fault == "t")
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, roles + own))
                for role in "ua":
                    heapq.heappush(heap, (cost + 1 + more, audit + "R", at + 1, roles + role))


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_edits_of_all_short_conversations(length):
    kinds = [role + fault for role in "sua-" for fault in "bt-"]
    for turns in product(kinds, repeat=length):
        assert conversations.cheapest_edits("".join(turns)) == plain_edits(turns)[:2]


def test_edits_of_longer_conversations():
    rng = random.Random(4)
    for _ in range(60):
        turns = [rng.choice("uuaas-") + rng.choice("bdt----") for _ in range(rng.randrange(4, 8))]
        assert conversations.cheapest_edits("".join(turns)) == plain_edits(turns)[:2]


@pytest.fixture(scope="module")
def rows():
    """Made-up conversations with lost, empty, cut off, repeated and misattributed turns."""
    rng = random.Random(9)
    out = [(0, None, None, None), (1, 0, "user", ""), (2, 5, "user", "Hello there."),
           (2, 6, "assistant", "z" * 100_000 + "!"), (None, 1, "user", "Who?"),
           (None, 2, "assistant", "Me."), (3, 1, "assistant", "Alone."), (3, 1, "assistant", "Alone.")]
    for conv in range(4, 60):
        for turn in range(rng.randrange(1, 8)):
            role = rng.choice(["user", "assistant"][turn % 2:] + ["user", "system", None, "Bot"])
            text = rng.choice(["A full sentence. ", "Is it\n?", "cut off", " \t", None, "Fine!"])
            out.append((conv, rng.choice([turn, turn, turn + 1, None]), role, text))
    return out


def test_repairs_match_a_plain_version(spark, rows):
    expected, outcome = {}, {}
    for conv in {row[0] for row in rows}:
        own = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conv]
        # Turns with equal numbers have no order of their own, so the search sees one number each.
        own = [(t, r, x) for t, r, x in sorted(own, key=lambda o: (o[0] is not None, o[0] or 0))]
        seen, codes = set(), []
        for _, role, text in own:
            visible = VISIBLE.findall(text)
            fault = ("b" if not visible else "d" if (role, text) in seen
                     else "t" if visible[-1] not in ".!?" else "-")
            seen.add((role, text))
            codes.append((role[:1] if role[:1] in list("sua") else "-") + fault)
        numbers = {t for t, *_ in own if t is not None}
        if len(numbers) + any(t is None for t, *_ in own) < len(own) and conv != 3:
            continue
        cost, audit, roles = plain_edits(codes)
        expected[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                          *[sum(c[1] == f for c in codes) for f in "bdt"],
                          sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:])),
                          cost, audit)
        turns, place = iter(own), iter(roles)
        lines = []
        for edit in audit:
            role, text = ("", "") if edit == "I" else next(turns)[1:]
            if edit != "D":
                name = {"s": "system", "u": "user", "a": "assistant"}[next(place)]
                lines.append((role if edit == "K" else name, text))
        outcome[conv] = lines
    assert len(expected) > 15

    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA).repartition(5)
    repairs = conversations.find_repairs(docs)
    found = {r[0]: tuple(r)[1:] for r in repairs.collect()}
    assert len(found) == len({row[0] for row in rows})
    assert {c: found[c] for c in expected} == expected
    turns = conversations.repaired_turns(docs, repairs).orderBy("conversation", "place").collect()
    assert {c: [(t.role, t.text) for t in turns if t.conversation == c] for c in outcome} == outcome


def test_long_conversations_are_repaired(spark):
    turns = [(1, i, "user" if i % 2 == 0 or i % 50 == 1 else "assistant", f"Turn {i}.", 0, "")
             for i in range(5000)]
    docs = spark.createDataFrame(turns, SCHEMA)
    repairs = conversations.find_repairs(docs)
    assert repairs.first().cost == 100
    roles = [t.role for t in conversations.repaired_turns(docs, repairs).orderBy("place").collect()]
    assert roles == ["user", "assistant"] * (len(roles) // 2)


def test_no_turns(spark):
    docs = spark.createDataFrame([], SCHEMA)
    repairs = conversations.find_repairs(docs)
    assert repairs.collect() == []
    assert conversations.repaired_turns(docs, repairs).collect() == []
