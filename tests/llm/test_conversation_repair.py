"""Cheapest edits against a search in order of cost, and turns that are hard to read."""

from __future__ import annotations

import hashlib
import heapq
import random

from pricebook.llm.conversation_repair import cheapest_edits, conversation_digests, plan_repairs, repair_conversations


def searched(codes):
    """Roles are 1 system, 2 user, 3 assistant; a state is the role that came last, or 0."""
    heap, seen = [(0, "", 0, 0)], set()
    while heap:
        cost, audit, at, last = heapq.heappop(heap)
        if at == len(codes) and last in (0, 3):
            return cost, audit
        if (at, last) in seen:
            continue
        seen.add((at, last))
        wanted = 3 if last == 2 else 2
        heapq.heappush(heap, (cost + 2, audit + "I", at, wanted))
        if at < len(codes):
            role, fault = divmod(codes[at], 4)
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last))
            if fault < 2:
                heapq.heappush(heap, (cost + 2 + fault, audit + "R", at + 1, wanted))
                if role == wanted or (role, last) == (1, 0):
                    heapq.heappush(heap, (cost + fault, audit + "K", at + 1, role))


def test_edits_are_cheapest_and_first_in_order():
    rng = random.Random(4)
    for _ in range(1500):
        codes = bytes(rng.choice([0, 4, 8, 12]) + rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(rng.randrange(14)))
        assert cheapest_edits(codes) == searched(codes)


def test_a_long_conversation():
    cost, audit = cheapest_edits(bytes([8, 12]) * 50_000 + bytes([8]))
    assert (cost, audit) == (2, "K" * 100_001 + "I")


def test_odd_turns(spark):
    """Made-up turns with nulls, a repeated row, ties and a long text."""
    long = "word " * 300_000 + "end."
    rows = [
        (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."),
        (2, None, None, None), (2, 5, "user", "One."), (2, 5, "system", "Rules."),
        (3, 1, "user", long), (3, 4, "assistant", "Cut"), (None, 1, "user", "Whose?"), (4, 1, "user", " \t\n"),
    ]
    turns = spark.createDataFrame([(*r, 7, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, cost int, audit string")
    plans = plan_repairs(turns).checkpoint()
    assert {r.conv_id: tuple(r)[1:] for r in plans.collect()} == {
        1: (0, 0, 1, 0, 1, 3, "KKD"), 2: (0, 1, 0, 0, 1, 5, "DKKI"), 3: (2, 0, 0, 1, 0, 1, "KK"),
        None: (0, 0, 0, 0, 0, 2, "KI"), 4: (0, 1, 0, 0, 0, 3, "D")}
    repaired = repair_conversations(turns, plans)
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts == {1: ["user:Hello.", "assistant:Hi."], 2: ["system:Rules.", "user:One.", "assistant:"],
                     3: [f"user:{long}", "assistant:Cut"], None: ["user:Whose?", "assistant:"]}
    assert {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()} == {
        c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}
    assert plan_repairs(turns.limit(0)).count() == 0
