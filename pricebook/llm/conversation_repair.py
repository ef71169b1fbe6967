"""Conversations put back into the order that training formats ask for, with the fewest edits.

A conversation may open with a system turn; after it, user and assistant take
turns, and the assistant has the last word. An empty conversation is in order too.
Turns with a fault:

* blank: no character but white space. It has to go.
* duplicate: role and text stand earlier in the conversation. It has to go.
* truncated: the last character that is no white space is none of ``.!?``. It may stay at a price.

The first fault that applies counts. Edits and their costs: ``K``\\ eep 0, ``R``\\ erole a
turn to user or assistant 2, ``D``\\ elete it 3, ``I``\\ nsert an empty user or assistant turn 2;
a truncated turn that stays adds 1. Of the cheapest ways, the one whose edits come first in ASCII order is taken.

The costs from a turn to the end depend only on what the turns kept before it end
with, so four numbers describe them. They are worked out backward and stored at
every square root of the number of turns. On the way forward, one block at a time is
worked out again, and each step takes the first edit that costs no more than the
cheapest way. A conversation holds one byte a turn in memory; its texts stream past.

Turns come in the order of ``turn`` (null first), then of role and text. A null role
or text counts as an empty one, and a turn whose role starts with none of ``sua`` has to get another role.
Rows without a conversation id are one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.text_batches import pieces

SPACES = " \t\n\x0b\f\r"
DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1

# Kinds of roles, also used for what the turns kept so far end with.
OTHER, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
WANTED = (USER, USER, ASSISTANT, USER)  # after nothing, a system, a user and an assistant turn
LEGAL = {(OTHER, SYSTEM), (OTHER, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
WHOLE, CUT_OFF, BLANK, DUPLICATE = range(4)

Costs = tuple[int, ...]


def _with_inserts(costs: list[int]) -> Costs:
    for _ in range(2):
        costs = [min(c, INSERT + costs[WANTED[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


END = _with_inserts([0, 1 << 30, 1 << 30, 0])


def _edits(code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """What may become of a turn: letter, cost and what the kept turns end with then."""
    kind, fault = divmod(code, 4)
    yield "D", DELETE, state
    if fault <= CUT_OFF:
        if kind and (state, kind) in LEGAL:
            yield "K", fault * TRUNCATED, kind
        yield "R", REROLE + fault * TRUNCATED, WANTED[state]


@lru_cache(maxsize=1 << 14)
def _before(code: int, after: Costs) -> tuple[int, Costs]:
    """Costs from a turn to the end: the least of them, and what each state costs beyond it."""
    costs = _with_inserts([min(cost + after[to] for _, cost, to in _edits(code, state)) for state in range(4)])
    return min(costs), tuple(c - min(costs) for c in costs)


def _next_edit(code: int, state: int, after: Costs) -> tuple[str, int]:
    """The first letter, in ASCII order, that starts a cheapest way on from before this turn."""
    least, costs = _before(code, after)
    ways = [(letter, to) for letter, cost, to in _edits(code, state) if cost + after[to] == least + costs[state]]
    if INSERT + costs[WANTED[state]] == costs[state]:
        ways.append(("I", WANTED[state]))
    return min(ways)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; a turn's code is four times its kind of role plus its fault."""
    n, step = len(codes), isqrt(len(codes)) + 1
    costs, total, stored = END, 0, {}
    for at in range(n - 1, -1, -1):
        if at == n - 1 or (at + 1) % step == 0:
            stored[at // step] = costs
        least, costs = _before(codes[at], costs)
        total += least
    total += costs[OTHER]

    state, edits = OTHER, []
    for block in range(len(stored)):
        turns = codes[block * step : (block + 1) * step]
        after = [stored[block]]
        for code in reversed(turns[1:]):
            after.append(_before(code, after[-1])[1])
        for code in turns:
            letter = "I"
            while letter == "I":
                letter, state = _next_edit(code, state, after[-1])
                edits.append(letter)
            after.pop()
    while END[state]:
        edits.append("I")
        state = WANTED[state]
    return total, "".join(edits)


PLAN = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")
REPAIRED = "conv_id bigint, place bigint, edit string, role string, text string"


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in PLAN.split(", ")]

    def planned() -> tuple:
        cost, audit = cheapest_edits(codes)
        gaps = last - first + 1 - different if different else 0
        kinds = [c // 4 for c in codes]
        illegal = sum(a == OTHER or b == OTHER or (a, b) not in LEGAL for a, b in zip(kinds, kinds[1:]))
        faults = [sum(c % 4 == fault for c in codes) for fault in (BLANK, DUPLICATE, CUT_OFF)]
        return (conversation, gaps, *faults, illegal, cost, audit)

    conversation, codes = None, bytearray()
    first = last = None
    different = 0
    for batch in batches:
        out = []
        for conv_id, turn, code in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "code"))):
            if codes and conv_id != conversation:
                out.append(planned())
                codes, first, last, different = bytearray(), None, None, 0
            conversation = conv_id
            codes.append(code)
            if turn is not None and turn != last:
                first, last, different = turn if first is None else first, turn, different + 1
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], _arrow(PLAN))
    if codes:
        yield pa.RecordBatch.from_pylist([dict(zip(names, planned()))], _arrow(PLAN))


def _arrow(schema: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with what orders them, also where their whole texts are not at hand."""
    text = F.coalesce("text", F.lit(""))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                        F.left(text, F.lit(64)).alias("_head"), F.md5(text.cast("binary")).alias("_mark"))


ORDER = ("turn", "role", "_head", "_mark")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns (conv_id, turn, role, text)``: its faults and its cheapest edits.

    ``gaps`` counts the numbers missing between its least and greatest turn, ``blank``,
    ``duplicate`` and ``truncated`` the turns with such a fault, ``illegal`` the
    neighbours whose roles may not follow each other. Only hashes and the first
    characters of texts are shuffled.
    """
    solid = F.rtrim("text", F.lit(SPACES))
    initial = F.left("role", F.lit(1))
    kind = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    fault = F.when(solid == "", BLANK).when(F.right(solid, F.lit(1)).isin(".", "!", "?"), WHOLE).otherwise(CUT_OFF)
    narrow = _ordered(turns).withColumn("_code", kind * 4 + fault).drop("text").repartition("conv_id")
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "_mark").orderBy("turn"))
    again = (nth > 1) & (F.col("_code") % 4 != BLANK)
    code = F.when(again, F.col("_code") - F.col("_code") % 4 + DUPLICATE).otherwise(F.col("_code"))
    return narrow.withColumn("code", code).sortWithinPartitions("conv_id", *ORDER, "code").select(
        "conv_id", "turn", "code").mapInArrow(_plan, PLAN)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, audit, at, place, state = None, "", 0, 0, OTHER
    out: list[tuple] = []

    def put(edit: str, role: str | None, text: str) -> None:
        nonlocal place, state
        state = WANTED[state] if role is None else {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
        out.append((conversation, place, edit, NAMES[state] if role is None else role, text))
        place += 1

    def insert() -> None:
        nonlocal at
        while audit[at : at + 1] == "I":
            put("I", None, "")
            at += 1

    def flushed() -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 5
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _arrow(REPAIRED))], schema=_arrow(REPAIRED))

    for batch in pieces(batches, "text"):
        for conv_id, role, text, edits in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit"))):
            if edits is not None:
                insert()
                conversation, audit, at, place, state = conv_id, edits, 0, 0, OTHER
                continue
            insert()
            edit = audit[at]
            at += 1
            if edit != "D":
                put(edit, role if edit == "K" else None, text)
        yield flushed()
    insert()
    yield flushed()


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, place, edit, role, text``: the turns that ``plans`` leaves, mended, and those it inserts.

    Each conversation's rows come together and in order, in one partition. A
    conversation of which nothing stays has no row.
    """
    rows = _ordered(turns).withColumn("audit", F.lit(None).cast("string"))
    return plans.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), *ORDER).select("conv_id", "role", "text", "audit").mapInArrow(_apply, REPAIRED)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, for rows laid out as ``repair_conversations`` leaves them."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest = None, None
        for batch in batches:
            ended = []
            for conv_id, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    if digest:
                        ended.append((conversation, digest.hexdigest()))
                    conversation, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist([{"conv_id": c, "sha256": d} for c, d in ended], _arrow("conv_id bigint, sha256 string"))
        if digest:
            yield pa.RecordBatch.from_pylist([{"conv_id": conversation, "sha256": digest.hexdigest()}], _arrow("conv_id bigint, sha256 string"))

    return repaired.mapInArrow(of, "conv_id bigint, sha256 string")
