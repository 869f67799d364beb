"""Repair of conversations at the least cost.

A conversation should be turns of user and assistant in alternation, after one
system turn at most. Each turn can be kept, given another role or deleted, and
empty turns can be inserted. The choices form a lattice: a node says how many
turns are done and whose turn it is next.

The auction algorithm finds the cheapest way through. A path grows from the
first node along arcs that its nodes' prices make tight. Where none is tight,
the last node's price rises and the path gives it up. In the end all arcs of
every cheapest path are tight; of these, the walk takes the first by letter.

Only a few bytes of each turn are needed for this. They meet by conversation,
so that no task holds a conversation's texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
#: Nobody has spoken, or the last turn was the system's, the user's or the assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Whose turn an inserted or corrected turn becomes.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Turns that can be kept as they are, by the state before them and their role's initial.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, REROLE, CUT_SHORT = 4, 3, 3, 3
NEVER = 1 << 40
#: What is left to pay after the last turn: a conversation ends with the assistant or is empty.
ENDS = (0, NEVER, NEVER, 0)
#: Turns that one lattice spans; longer conversations get a chain of lattices.
SPAN = 48


def arcs(turns: str, place: int, state: int) -> list[tuple[str, int, int, int]]:
    """Edits open to a node, by letter: edit, cost, and the place and state after it.

    A turn is written as its role's initial, as a capital if it was cut short, or as ``-`` if it has to go.
    """
    insert = ("I", INSERT, place, NEXT[state])
    if place == len(turns):
        return [insert]
    turn = turns[place]
    found = [("D", DELETE, place + 1, state), insert]
    if turn != "-":
        extra = CUT_SHORT if turn.isupper() else 0
        kept = KEPT.get((state, turn.lower()))
        if kept is not None:
            found.append(("K", extra, place + 1, kept))
        found.append(("R", REROLE + extra, place + 1, NEXT[state]))
    return found


class Lattice:
    """The edits of up to :data:`SPAN` turns, with node prices that an auction has brought to convergence.

    ``ends`` holds what is left to pay in each state after the last turn. ``prices`` never exceed what is left to
    pay from a node, and equal it at the four nodes before the first turn. Where another lattice follows, turns
    inserted between the two are that one's, so that it can weigh them against its other edits by letter.
    """

    def __init__(self, turns: str, ends: tuple[int, ...]):
        self.turns, self.ends = turns, ends
        self.open = [[arcs(turns, place, state) for state in range(4)] for place in range(len(turns) + 1)]
        if ends != ENDS:
            self.open[-1] = [[]] * 4
        self.prices = [[0] * 4 for _ in self.open]
        for state in range(4):
            self.auction(state)

    def auction(self, origin: int) -> None:
        last, path = len(self.turns), [(0, origin)]
        while True:
            place, state = path[-1]
            least, best = (self.ends[state], None) if place == last else (NEVER, None)
            for _, cost, to, after in self.open[place][state]:
                if cost + self.prices[to][after] < least:
                    least, best = cost + self.prices[to][after], (to, after)
            if self.prices[place][state] < least:
                self.prices[place][state] = least
                if len(path) > 1:
                    path.pop()
            elif best is None:
                return
            else:
                path.append(best)

    def walk(self, state: int) -> tuple[str, int]:
        """The first of the cheapest ways by letter from a state before the first turn, and the state it ends in."""
        path, dead = [(0, state, "")], set()
        while True:
            place, state, _ = path[-1]
            price = self.prices[place][state]
            for edit, cost, to, after in self.open[place][state]:
                if cost + self.prices[to][after] == price and (to, after) not in dead:
                    path.append((to, after, edit))
                    break
            else:
                if place == len(self.turns) and self.ends[state] == price:
                    return "".join(edit for *_, edit in path), state
                dead.add((place, state))
                path.pop()


def cheapest_edits(turns: str, lattice: Callable[..., Lattice] = Lattice) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, ties to the first by letter: Delete, Insert, Keep, Rerole.

    ``lattice`` may be a cache around :class:`Lattice`.
    """
    blocks = [turns[i : i + SPAN] for i in range(0, len(turns), SPAN)] or [""]
    ends, later = [ENDS], 0
    for block in reversed(blocks[1:]):
        prices = lattice(block, ends[-1]).prices[0]
        # prices are stored without what all ways have in common, so that like blocks share a lattice
        least = min(prices)
        ends.append(tuple(p - least for p in prices))
        later += least
    state, edits = START, []
    for block, left in zip(blocks, reversed(ends)):
        own = lattice(block, left)
        if not edits:
            later += own.prices[0][START]
        found, state = own.walk(state)
        edits.append(found)
    return later, "".join(edits)


def readable(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role and text without nulls, and two hashes that tell turns of one role apart by text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumn("one", F.xxhash64("role", "text")).withColumn("two", F.xxhash64(F.lit(1), "text", "role"))


#: Null turns come first, as Spark sorts them.
ORDER = ["turn", "role", "one", "two"]
FINDINGS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def find_repairs(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the edits that mend it at the least cost.

    Returns conv_id, gaps (turn numbers left out between the first and the last), the turns that are ``blank``,
    ``duplicate`` (role and text came before) or ``truncated`` (no sentence end), each turn counted once and in this
    order, ``illegal`` (neighbouring turns that may not follow each other), and cost and letters of the edits.

    Turns go by ``turn``, nulls first; ties go by role and then in a fixed order. Null roles and texts count as one
    space. Rows with a null ``conv_id`` are one conversation. Other columns are ignored.
    """
    trimmed = F.rtrim("text", F.lit(SPACES))
    again = F.row_number().over(Window.partitionBy("conv_id", "one", "two").orderBy("turn")) > 1
    marks = readable(conversations).select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("role"), "one", "two",
        F.when(trimmed == "", "b").when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "w").otherwise("t").alias("fault"),
    )
    marks = marks.withColumn("fault", F.when((F.col("fault") != "b") & again, "d").otherwise(F.col("fault")))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(conv) -> tuple:
            roles, faults = "".join(initials), "".join(found)
            turns = "".join("-" if f in "bd" else r.upper() if f == "t" else r for r, f in zip(roles, faults))
            gaps = last - first + 1 - distinct if distinct else 0
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            return conv, gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, *cheapest_edits(turns, lattice)

        # many conversations are alike in roles and faults
        lattice = lru_cache(maxsize=20_000)(Lattice)
        conv, initials, found, first, last, distinct = None, [], [], None, None, 0
        for batch in batches:
            out = []
            for own, turn, role, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if found and own != conv:
                    out.append(result(conv))
                    initials, found, first, last, distinct = [], [], None, None, 0
                conv = own
                # capitals mark turns cut short, so other roles are written as a letter that none has
                initials.append(role if role in ("s", "u", "a") else "x")
                found.append(fault)
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(result(conv), types)], names=names)

    names = ["conv_id", *(column.split()[0] for column in FINDINGS.split(", "))]
    types = [pa.int64()] * 7 + [pa.string()]
    ordered = marks.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    return ordered.select(F.col("conv_id").cast("long"), "turn", "role", "fault").mapInArrow(judge, f"conv_id long, {FINDINGS}")


def edited(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """Each conversation's edits, then its turns in order, all in one partition."""
    turns = readable(conversations).select(F.col("conv_id").cast("long"), F.lit(1).alias("kind"), "turn", "role", "text", "one", "two")
    edits = repairs.selectExpr("conv_id", "0", "null", "null", "audit", "null", "null")
    return edits.toDF(*turns.columns).unionByName(turns).repartition("conv_id").sortWithinPartitions("conv_id", "kind", *ORDER)


def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str | None, str | None]]:
    """Repaired turns as conversation, role and text; each conversation begins with a row without a role."""
    edits, place, state = "", 0, START

    def inserted() -> Iterator[tuple[int, str, str]]:
        nonlocal place, state
        while edits[place : place + 1] == "I":
            place, state = place + 1, NEXT[state]
            yield conv, ROLES[state], ""

    for batch in batches:
        # few rows at a time, as texts may be long
        for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            for conv, kind, role, text in zip(*(part.column(c).to_pylist() for c in ("conv_id", "kind", "role", "text"))):
                if kind == 0:
                    edits, place, state = text, 0, START
                    yield conv, None, None
                else:
                    edit, place = edits[place], place + 1
                    if edit == "K":
                        state = KEPT[state, role[0]]
                        yield conv, role, text
                    elif edit == "R":
                        state = NEXT[state]
                        yield conv, ROLES[state], text
                yield from inserted()


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, turn (from 0), role, text.

    ``repairs`` comes from :func:`find_repairs` for the same conversations.
    """
    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, number = [], 0
        for conv, role, text in replay(batches):
            if role is None:
                number = 0
                continue
            rows.append((conv, number, role, text))
            number += 1
            if len(rows) == 500:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names, types = ["conv_id", "turn", "role", "text"], [pa.int64(), pa.int64(), pa.string(), pa.string()]
    return edited(conversations, repairs).mapInArrow(turns, "conv_id long, turn long, role string, text string")


def repaired_digests(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """conv_id and SHA-256 of each repaired conversation, written as ``role:text`` lines.

    A digest has to read a conversation from start to end, so one task does, a turn at a time.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, digest, begun = [], None, False
        for conv, role, text in replay(batches):
            if role is None:
                if digest:
                    done[-1] = (*done[-1], digest.hexdigest())
                if len(done) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
                    done = []
                done.append((conv,))
                digest, begun = sha256(), False
            else:
                digest.update(f"{chr(10) if begun else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
                begun = True
        if done:
            done[-1] = (*done[-1], digest.hexdigest())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)

    names, types = ["conv_id", "repaired_sha256"], [pa.int64(), pa.string()]
    return edited(conversations, repairs).mapInArrow(digests, "conv_id long, repaired_sha256 string")
