"""Repairs of made-up conversations against all possible edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import groupby, product

from shoplens.llm.conversations import repair_plans, repaired_turns, transcript_digests
from shoplens.llm.turn_edits import CUT_OFF, SOUND, USELESS, cheapest_edits, symbol

VALID = re.compile(r"(s?(ua)+)?")


def by_trying_everything(turns):
    """The cheapest, then ASCII-least edits, searched in the order of their cost over role sequences."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and VALID.fullmatch(roles):
            return cost, edits
        if (edits, roles) in seen or len(roles) > len(turns) + 3:
            continue
        seen.add((edits, roles))
        for role in "ua":
            heapq.heappush(heap, (cost + 5, edits + "I", at, roles + role))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, roles))
            if fault != USELESS:
                more = 5 * (fault == CUT_OFF)
                heapq.heappush(heap, (cost + more, edits + "K", at + 1, roles + role))
                for new in "ua":
                    heapq.heappush(heap, (cost + more + 1, edits + "R", at + 1, roles + new))


def test_edits_equal_those_of_a_full_search():
    kinds = [*product("sua", (SOUND,)), ("x", SOUND), ("u", CUT_OFF), ("s", CUT_OFF), ("a", USELESS)]
    cases = [turns for size in range(4) for turns in product(kinds, repeat=size)]
    pick = random.Random(1)
    cases += [[pick.choice(kinds) for _ in range(pick.randrange(4, 6))] for _ in range(60)]
    for turns in cases:
        found = cheapest_edits(bytes(symbol(role, fault) for role, fault in turns))
        assert found == by_trying_everything(turns), turns


def test_a_very_long_run_is_cheap():
    cost, edits = cheapest_edits(bytes([symbol("u", SOUND)]) * 100_001)
    assert cost == 50_000 + 2 and len(edits) == 100_001 and edits.count("D") == 1


SCHEMA = "conv_id long, turn long, role string, text string, fault int, edits int"


def test_faults_and_repaired_text(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi?"),
        (1, 3, "user", "Hi?"),  # said before
        (1, 4, "assistant", "Hello!\n "),
        (1, 5, "user", "And"),
        (2, None, "user", "Late."),
        (2, None, None, " \t"),
        (3, 7, "robot", "Beep.\u0085"),
        (None, 1, "user", "Who?"),
        (None, 1, "user", "Who?"),
        (None, 2, "assistant", None),
        (None, 2, "assistant", "Me."),
    ]
    docs = spark.createDataFrame([(*turn, 1, 2) for turn in turns], SCHEMA)
    plans = repair_plans(docs)
    assert {tuple(row) for row in plans.collect()} == {
        (1, 1, 0, 1, 1, 1, 4, "KKDKD"),
        (2, 0, 1, 0, 0, 1, 4, "DD"),
        (3, 0, 0, 0, 1, 0, 2, "D"),
        (None, 0, 1, 1, 0, 2, 4, "KDDK"),
    }
    repaired = repaired_turns(docs, plans)
    rows = [tuple(row) for row in repaired.collect()]
    texts = {conv: "\n".join(f"{role}:{text}" for _, _, role, text in of) for conv, of in groupby(rows, key=lambda row: row[0])}
    assert texts == {1: "system:Be brief.\nuser:Hi?\nassistant:Hello!\n ", None: "user:Who?\nassistant:Me."}
    digests = {row["conv_id"]: row["sha256"] for row in transcript_digests(repaired).collect()}
    assert digests == {conv: hashlib.sha256(text.encode()).hexdigest() for conv, text in texts.items()}


def test_inserted_and_changed_turns(spark):
    said = [f"Number {i}." for i in range(8)]
    docs = spark.createDataFrame([(1, i, "user", text, 1, 2) for i, text in enumerate(said)], SCHEMA)
    rows = repaired_turns(docs, repair_plans(docs)).collect()
    assert [row["text"] for row in rows] == said
    assert [row["role"] for row in rows] == ["user", "assistant"] * 4
    assert [row["position"] for row in rows] == list(range(1, 9))


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert repair_plans(docs).collect() == [] and repaired_turns(docs, repair_plans(docs)).collect() == []
