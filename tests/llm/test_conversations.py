"""Conversation repair against a search of all edits, on turns made up for these tests."""

from __future__ import annotations

import re
from functools import cache
from hashlib import sha256

import numpy as np

from trellis.llm import conversations
from trellis.llm.workspace import Workspace

_RNG = np.random.default_rng(5)
_ROLES = ["system", "user", "assistant", "user", "assistant", "tool", None]
_TEXTS = ["Yes.", "No!", "Why", "", " \n", None, *[f"Made up {i}." for i in range(30)]]
SCHEMA = "conv_id long, turn int, role string, text string, place int"


def _cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost and audit of (role initial, fault) turns, by trying every edit."""
    whole = "(s?(ua)+)?"

    @cache
    def rest(i: int, said: str, inserted: int) -> tuple[int, str] | None:
        if inserted > 3 or not any(re.fullmatch(whole, said + more) for more in ("", "a", "ua")):
            return None
        options = [(0, "", (0, ""))] if i == len(turns) and re.fullmatch(whole, said) else []
        if i < len(turns):
            role, fault = turns[i]
            options.append((4, "D", rest(i + 1, said, inserted)))
            if fault in ("", "truncated"):
                more = 3 if fault else 0
                options.append((more, "K", rest(i + 1, said + role, inserted)))
                options += [(3 + more, "R", rest(i + 1, said + x, inserted)) for x in "ua"]
        options += [(3, "I", rest(i, said + x, inserted + 1)) for x in "ua"]
        return min(((cost + after[0], letter + after[1]) for cost, letter, after in options if after), default=None)

    return rest(0, "", 0)


def _repaired(spark, rows, segment):
    workspace = Workspace(spark, "test")
    marked = workspace.save(conversations.marked(spark.createDataFrame(rows, SCHEMA), workspace), "marked")
    audits, after = conversations.repaired(marked, workspace, segment)
    texts = {}
    for r in after.orderBy("segment", "position").collect():
        texts.setdefault(r.group_id, []).append((r.role, r.text))
    return marked.collect(), {r.conv_id: (r.illegal, r.cost, r.audit, texts.get(r.group_id, [])) for r in audits.collect()}


def test_repairs_are_the_cheapest_wherever_a_conversation_is_cut(spark):
    rows = [(None if i == 9 else i, int(k) if k else None, str(_RNG.choice(_ROLES)), str(_RNG.choice(_TEXTS)), 7) for i in range(60) for k in range(_RNG.integers(1, 7))]
    rows = [(a, b, None if c == "None" else c, None if d == "None" else d, e) for a, b, c, d, e in rows]
    marked, found = _repaired(spark, rows, 1000)
    assert {k: v[:3] for k, v in _repaired(spark, rows, 2)[1].items()} == {k: v[:3] for k, v in found.items()}
    by_conversation = {}
    for r in sorted(marked, key=lambda r: r.place):
        by_conversation.setdefault(r.conv_id, []).append(r)
    assert len(found) == len(by_conversation) == 60
    for name, turns in by_conversation.items():
        faults = ["gone" if r.fault in ("blank", "duplicate") else r.fault or "" for r in turns]
        initials = [r.role[:1] if r.role[:1] in ("s", "u", "a") else "x" for r in turns]
        illegal, cost, audit, after = found[name]
        assert (cost, audit) == _cheapest(list(zip(initials, faults, strict=True)))
        assert illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in after))
        kept = iter([r for r, letter in zip(turns, audit.replace("I", ""), strict=True) if letter != "D"])
        assert [text for _, text in after] == [next(kept).text if letter != "I" else "" for letter in audit.replace("D", "")]


def test_faults_and_order(spark):
    rows = [(1, 2, "assistant", "So it is.", 0), (1, None, "user", "Is it", 0), (1, 3, "assistant", "So it is.", 0), (1, 4, "user", "\t", 0), (1, 5, "user", None, 0)]
    marked, found = _repaired(spark, rows, 1000)
    assert [r.fault for r in sorted(marked, key=lambda r: r.place)] == ["truncated", None, "duplicate", "blank", "blank"]
    assert found == {1: (2, 15, "KKDDD", [("user", "Is it"), ("assistant", "So it is.")])}
    assert _repaired(spark, [], 1000) == ([], {})


def test_digests_follow_the_order_of_turns(spark):
    turns = spark.createDataFrame([(1, 0, 1, "assistant", "b"), (1, 0, 0, "user", "a"), (2, 0, 0, "user", ""), (1, 1, 0, "user", "c")], "group_id long, segment long, position int, role string, text string")
    want = {1: "user:a\nassistant:b\nuser:c", 2: "user:"}
    assert {r.group_id: r.sha256 for r in conversations.digests(turns).collect()} == {k: sha256(v.encode()).hexdigest() for k, v in want.items()}
