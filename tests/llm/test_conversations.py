"""Conversation repair against Dijkstra's algorithm, and against turns written out by hand. All turns are made up."""

import heapq
import random
from hashlib import sha256

import pytest

from quill.llm import conversations as ops

SCHEMA = "conv_id long, turn long, role string, text string"


def first_cheapest(turns):
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, place, said = heapq.heappop(queue)
        if place == len(turns) and (said == "" or said[-1] == "a"):
            return cost, edits
        if (place, said[-1:]) in done:
            continue
        done.add((place, said[-1:]))
        due = "a" if said[-1:] == "u" else "u"
        heapq.heappush(queue, (cost + 3, edits + "I", place, said + due))
        if place < len(turns):
            turn = turns[place]
            heapq.heappush(queue, (cost + 4, edits + "D", place + 1, said))
            if turn != "-":
                extra = 3 * turn.isupper()
                if turn.lower() == due or (turn.lower() == "s" and not said):
                    heapq.heappush(queue, (cost + extra, edits + "K", place + 1, said + turn.lower()))
                heapq.heappush(queue, (cost + extra + 3, edits + "R", place + 1, said + due))
    raise AssertionError


@pytest.mark.parametrize("length", [0, 1, 2, 5, 9, 47, 48, 49, 200])
def test_edits_are_the_first_of_the_cheapest(length):
    draw = random.Random(length)
    for letters in ("uaUA-sx", "ua", "-", "S-", "u", "suaX"):
        for _ in range(40 if length < 48 else 4):
            turns = "".join(draw.choices(letters, k=length))
            assert ops.cheapest_edits(turns) == first_cheapest(turns), turns


@pytest.mark.parametrize("end", ["--", "-u-", "u--a", "-UU-a"])
def test_edits_of_long_conversations_are_the_first_by_letter(end):
    for length in range(2 * ops.SPAN - 4, 2 * ops.SPAN):
        turns = ("ua" * ops.SPAN)[:length] + end
        assert ops.cheapest_edits(turns) == first_cheapest(turns), turns


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi!"), (1, 3, "assistant", "Hi!"),
        (2, 5, "user", " \t\n"), (2, 7, "user", "And now"),
        (3, None, None, None), (3, None, "user", "Yes."),
        (None, 1, "tool", "42."),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as audit", "1 as one")
    repairs = ops.find_repairs(turns).cache()
    found = {r[0]: tuple(r)[1:] for r in repairs.collect()}
    assert found[1] == (1, 0, 1, 0, 1, 4, "KKKD")
    assert found[2] == (1, 1, 0, 1, 1, 8, "DD")
    assert found[3] == (0, 1, 0, 0, 1, 7, "DKI")
    assert found[None] == (0, 0, 0, 0, 0, 4, "D")
    mended = ops.repaired_turns(turns, repairs).collect()
    texts = {}
    for conv, number, role, text in mended:
        texts.setdefault(conv, []).append(f"{role}:{text}")
        assert number == len(texts[conv]) - 1
    assert texts == {1: ["system:Be brief.", "user:Hello?", "assistant:Hi!"], 3: ["user:Yes.", "assistant:"]}
    digests = {r[0]: r[1] for r in ops.repaired_digests(turns, repairs).collect()}
    assert digests == {conv: sha256("\n".join(texts.get(conv, [])).encode()).hexdigest() for conv in (1, 2, 3, None)}


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    repairs = ops.find_repairs(empty)
    assert repairs.count() == 0 and ops.repaired_turns(empty, repairs).count() == 0 and ops.repaired_digests(empty, repairs).count() == 0
