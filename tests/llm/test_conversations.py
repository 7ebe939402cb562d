"""Conversation repair against trying all edits (all turns are made up)."""

import hashlib
import re
from functools import lru_cache

import numpy as np
import pytest

from esgcredit.llm.conversations import cheapest_edits, find_repairs, repair_report, repair_conversations


def plain(turns):
    """Report of one conversation, by search over all edit strings that can be cheapest."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, (t[1] is not None, t[1] or ""), (t[2] is not None, t[2] or "")))
    seen, faults = set(), []
    for _, role, text in turns:
        body = re.sub(r"[\x20\x09-\x0D]+\Z", "", text or "")
        fault = 1 if not re.search(r"[^\x20\x09-\x0D]", body) else 2 if (role, text) in seen else 3 if body[-1] not in ".!?" else 0
        seen.add((role, text))
        faults.append(fault)

    @lru_cache(None)
    def best(k, last):
        """(cost, audit, rest) from turn k on; last: '', s, u or a."""
        found = [(0, "", ())] if k == len(turns) and last in ("", "a") else []
        after = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        if k < len(turns):
            _, role, text = turns[k]
            more = 3 if faults[k] == 3 else 0
            moves = [("D", 4, last, None)]
            if faults[k] not in (1, 2):
                if role and role[0] in after:
                    moves.append(("K", more, role[0], (role, text)))
                moves += [("R", 3 + more, r[0], (r, text)) for r in ("user", "assistant") if r[0] in after]
            for letter, cost, state, kept in moves:
                rest = best(k + 1, state)
                found.append((cost + rest[0], letter + rest[1], ((kept,) if kept else ()) + rest[2]))
        for r in ("user", "assistant"):
            if r[0] in after:
                rest = inserted(k, r[0])
                found.append((3 + rest[0], "I" + rest[1], ((r, ""),) + rest[2]))
        return min(found)

    depth = [0]

    def inserted(k, state):
        if depth[0] == 2:
            return 10**6, "", ()
        depth[0] += 1
        try:
            return best.__wrapped__(k, state)
        finally:
            depth[0] -= 1

    cost, audit, rest = best(0, "")
    numbers = {t[0] for t in turns if t[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [(t[1] or "")[:1] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in rest).encode()).hexdigest()
    return gaps, faults.count(1), faults.count(2), faults.count(3), illegal, cost, audit, digest


@pytest.fixture(scope="module")
def conversations():
    rng = np.random.default_rng(2)
    roles, said = ["user", "assistant", "system", "tool", None, ""], ["Yes.", "No!", "Why", " ", "", None, "So? \n", "a. b"]
    odd = [[(None if rng.random() < 0.1 else int(rng.integers(0, 9)), roles[rng.choice(6, p=[.35, .3, .15, .1, .05, .05])], said[rng.integers(8)])
            for _ in range(rng.integers(1, 9))] for _ in range(250)]
    usual = [[(k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(n)] for n in range(1, 7)]
    return dict(enumerate(odd + usual))


def test_reports_equal_a_full_search(spark, conversations):
    rows = [(c, *t, "x") for c, turns in conversations.items() for t in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, code string").repartition(6)
    got = {r[0]: tuple(r[1:]) for r in repair_report(frame).collect()}
    assert got == {c: plain(turns) for c, turns in conversations.items()}


def test_checkpoints_change_nothing():
    """Two halves that are sound on their own cost what they cost together."""
    rng = np.random.default_rng(4)
    sound = bytes([2, 3])
    for n in (1, 2, 3, 50, 997):
        turns = bytes(rng.choice([1, 2, 3, 0, 14, 6, 10], n).astype(np.uint8))
        cost, audit = cheapest_edits(turns)
        longer, more = cheapest_edits(turns + sound * 500)
        assert longer <= cost and len(more.replace("I", "")) == n + 1000
        assert len(audit.replace("I", "")) == n


def test_one_long_conversation_is_repaired(spark):
    turns = spark.range(60_000).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Number ', id, '.') as text").where("turn <> 30001")
    repairs, repaired = repair_conversations(turns)
    found = repairs.first()
    assert (found.gaps, found.illegal, found.cost) == (1, 1, 3) and found.audit.count("K") == 59_999
    assert repaired.count() == 60_000
    assert find_repairs(turns.limit(0)).count() == repair_report(turns.limit(0)).count() == 0
