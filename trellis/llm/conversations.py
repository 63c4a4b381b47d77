"""Repair of conversation structure: cheapest edits that make user and assistant take turns.

A conversation may open with one system turn; then user and assistant alternate, and the
assistant speaks last. A turn is kept (free), given the role that is due (3) or deleted (4);
an empty turn of the role that is due can be inserted (3). Blank and repeated turns must go,
and a truncated turn that stays costs 3 more. The audit names the edits by their initials;
of equally cheap audits the first in ASCII order counts.

What came before a turn matters only as one of four states: nothing yet, or the last speaker.
So the edits are found by divide and conquer in linear space: costs from the start and costs
to the end, one per state, meet in the middle; the best crossing splits the conversation, and
both halves are solved alike. A long conversation is cut into segments first. Each segment
tells what it costs from every state to every other, these tables settle the states at the
cuts, and then all segments are repaired at the same time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.llm.ordering import placed
from trellis.llm.workspace import Workspace

WHITE = "[\x20\x09-\x0d]"
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: State after a turn of the role that is due.
_DUE = (_USER, _USER, _ASSISTANT, _USER)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_KEEPS = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
#: A turn is one character: its role's initial and its fault.
_ROLES, _FAULTS = "suax", ("", "truncated", "gone")
_TURNS = {chr(ord("A") + i + 4 * k): (role, fault) for k, fault in enumerate(_FAULTS) for i, role in enumerate(_ROLES)}
#: Stands after the last turn.
_END = "."
_COSTLY = 1 << 60

Edit = tuple[int, str]


def _edits(turn: str) -> list[dict[int, Edit]]:
    """For every state before a turn, the states that edits can lead to, each with its best edit."""
    found: list[dict[int, Edit]] = [{} for _ in range(4)]
    for before, ends in enumerate(found):
        state = before
        for inserted in range(3):
            cost, letters = 3 * inserted, "I" * inserted
            options = []
            if turn == _END:
                if state in (_START, _ASSISTANT):
                    options.append((_START, cost, letters))
            else:
                role, fault = _TURNS[turn]
                options.append((state, cost + 4, letters + "D"))
                if fault != "gone":
                    more = 3 * (fault == "truncated")
                    options.append((_DUE[state], cost + 3 + more, letters + "R"))
                    if state in _KEEPS.get(role, ()):
                        options.append((_KEEPS[role][state], cost + more, letters + "K"))
            for end, *edit in options:
                ends[end] = min(ends.get(end, (_COSTLY, "")), tuple(edit))
            state = _DUE[state]
    return found


_EDITS = {turn: _edits(turn) for turn in (*_TURNS, _END)}
#: Per state: the least cost to reach it and the place of its audit in ASCII order.
Front = dict[int, tuple[int, int]]


def _ordered(found: dict[int, tuple]) -> Front:
    """Costs by state, with the audits' order told by the rest of each entry.

    Each audit ends with the edit of the same turn, so none is the beginning of another.
    """
    order = sorted(found, key=lambda state: found[state][1:])
    return {state: (found[state][0], order.index(state)) for state in found}


def _forward(turns: str, front: Front) -> Front:
    for turn in turns:
        found: dict[int, tuple] = {}
        for before, (cost, order) in front.items():
            for state, (more, letters) in _EDITS[turn][before].items():
                option = (cost + more, order, letters)
                if state not in found or option < found[state]:
                    found[state] = option
        front = _ordered(found)
    return front


def _backward(turns: str, costs: list[int]) -> list[int]:
    for turn in reversed(turns):
        costs = [min((more + costs[state] for state, (more, _) in ends.items()), default=_COSTLY) for ends in _EDITS[turn]]
    return costs


@lru_cache(1 << 16)
def audit(turns: str, start: int = _START, end: int = _START) -> str:
    """The cheapest edits from one state to another; they must exist."""
    if len(turns) == 1:
        return _EDITS[turns][start][end][1]
    middle = len(turns) // 2
    ahead = _backward(turns[middle:], [0 if state == end else _COSTLY for state in range(4)])
    front = _forward(turns[:middle], {start: (0, 0)})
    crossing = min(front, key=lambda state: (front[state][0] + ahead[state], front[state][1]))
    return audit(turns[:middle], start, crossing) + audit(turns[middle:], crossing, end)


@lru_cache(1 << 16)
def _crossings(turns: str) -> list[list[int]]:
    """Per pair of states: start, end, cost and the audit's order among those from that start."""
    return [[start, end, *told] for start in range(4) for end, told in _forward(turns, {start: (0, 0)}).items()]


def _settled(segments: list) -> tuple[int, list[int]]:
    """Cost of a conversation, and the states before, between and after its segments."""
    front, came = {_START: (0, 0)}, []
    for crossings in segments:
        found: dict[int, tuple] = {}
        for start, end, more, place in crossings:
            if start in front:
                cost, order = front[start]
                found[end] = min(found.get(end, (_COSTLY,)), (cost + more, order, place, start))
        came.append({end: best[-1] for end, best in found.items()})
        front = _ordered(found)
    states = [_START]
    for before in reversed(came):
        states.append(before[states[-1]])
    return front[_START][0], states[::-1]


@lru_cache(1 << 16)
def _outcome(turns: str, start: int, end: int) -> tuple[str, list]:
    """A segment's audit and the turns it leaves: their place (none if inserted) and new role (none if kept)."""
    letters, state, place, left = audit(turns, start, end), start, 0, []
    for letter in letters:
        if letter == "K":
            state = _KEEPS[_TURNS[turns[place]][0]][state]
            left.append((place, None))
        elif letter != "D":
            state = _DUE[state]
            left.append((place if letter == "R" else None, _NAMES[state]))
        place += letter != "I"
    return letters, left


def marked(turns: DataFrame, workspace: Workspace) -> DataFrame:
    """Every turn with its place in the conversation and its first ``fault``, if any.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text reads as one
    space. A conversation runs by ``turn``, nulls first, then by role and text. A turn is
    ``blank`` without a visible character, ``duplicate`` if its role and text came before, and
    ``truncated`` if its last visible character is none of ``.!?``. Other columns are left out.
    """
    whole = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = placed(whole, ["conv_id"], ["turn", "role", "text"], workspace, "turns")
    # Two hashes together tell texts apart without moving them.
    rows = rows.withColumns({"__a": F.xxhash64("role", "text"), "__b": F.xxhash64(F.lit("b"), "text", "role")})
    first = rows.groupBy("group_id", "__a", "__b").agg(F.min("place").alias("__first"))
    first = first.select(F.col("group_id").alias("__group"), "__first")
    rows = rows.join(first, (F.col("group_id") == F.col("__group")) & (F.col("place") == F.col("__first")), "left")
    fault = (
        F.when(~F.col("text").rlike(f"[^{WHITE[1:]}"), "blank")
        .when(F.col("__first").isNull(), "duplicate")
        .when(~F.col("text").rlike(f"[.!?]{WHITE}*\\z"), "truncated")
    )
    return rows.select("conv_id", "turn", "role", "text", "group_id", "place", "group_size", fault.alias("fault"))


def _symbol() -> Column:
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    fault = F.when(F.col("fault") == "truncated", "truncated").when(F.col("fault").isNotNull(), "gone").otherwise("")
    names = F.create_map(*[F.lit(x) for turn, (r, f) in _TURNS.items() for x in (r + f, turn)])
    return names[F.concat(role, fault)]


def repaired(rows: DataFrame, workspace: Workspace, segment: int = 1 << 15) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations of ``marked`` rows.

    Returns one row per conversation (``conv_id``, ``group_id``, ``illegal``: neighbours that
    may not follow each other, ``cost``, ``audit``), and the repaired turns (``group_id``,
    ``segment``, ``position``, ``role``, ``text``), which follow each other by segment and position.
    """
    last = F.when(F.col("place") == F.col("group_size") - 1, F.lit(_END)).otherwise("")
    symbols = rows.select("conv_id", "group_id", "place", F.floor(F.col("place") / segment).alias("segment"), F.concat(_symbol(), last).alias("symbol"))
    cuts = symbols.groupBy("conv_id", "group_id", "segment").agg(F.sort_array(F.collect_list(F.struct("place", "symbol"))).alias("turns"))
    cuts = workspace.save(cuts.withColumn("turns", F.array_join(F.col("turns.symbol"), "")), "segments")

    @F.pandas_udf("array<array<long>>")
    def crossings(turns: pd.Series) -> pd.Series:
        return turns.map(_crossings)

    @F.pandas_udf("cost long, illegal long, states array<int>")
    def settled(segments: pd.Series, edges: pd.Series) -> pd.DataFrame:
        rows = []
        for tables, ends in zip(segments, edges, strict=True):
            cost, states = _settled(list(tables))
            between = zip(ends, ends[1:], strict=False)
            rows.append((cost, sum(e["illegal"] for e in ends) + sum(_illegal(a["last"] + b["first"]) for a, b in between), states))
        return pd.DataFrame(rows, columns=["cost", "illegal", "states"])

    @F.pandas_udf("first string, last string, illegal long")
    def edges(turns: pd.Series) -> pd.DataFrame:
        bare = turns.str.removesuffix(_END)
        return pd.DataFrame({"first": bare.str[:1], "last": bare.str[-1:], "illegal": bare.map(_illegal)})

    @F.pandas_udf("audit string, turns array<struct<place:int,role:string>>")
    def outcome(turns: pd.Series, start: pd.Series, end: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_outcome(*x) for x in zip(turns, start, end, strict=True)], columns=["audit", "turns"])

    told = cuts.select("group_id", F.struct("segment", crossings("turns").alias("costs"), edges("turns").alias("edges")).alias("told"))
    states = told.groupBy("group_id").agg(F.sort_array(F.collect_list("told")).alias("told")).select("group_id", settled("told.costs", "told.edges").alias("found"))
    states = workspace.save(states.select("group_id", "found.*"), "states")
    solved = cuts.join(states, "group_id")
    ahead = F.get("states", F.col("segment").cast("int")), F.get("states", F.col("segment").cast("int") + 1)
    solved = workspace.save(solved.select("conv_id", "group_id", "segment", "illegal", "cost", outcome("turns", *ahead).alias("done")), "outcomes")
    audits = solved.groupBy("conv_id", "group_id", "illegal", "cost").agg(F.sort_array(F.collect_list(F.struct("segment", "done.audit"))).alias("audit"))
    audits = audits.withColumn("audit", F.array_join(F.col("audit.audit"), ""))

    left = solved.select("group_id", "segment", F.posexplode("done.turns").alias("position", "now"))
    left = left.select(F.col("group_id").alias("__group"), "segment", "position", (F.col("now.place") + F.col("segment") * segment).alias("__place"), F.col("now.role").alias("__role"))
    stay = left.where("__place is not null").join(rows, (F.col("__group") == F.col("group_id")) & (F.col("__place") == F.col("place")))
    stay = stay.select("group_id", "segment", "position", F.coalesce("__role", "role").alias("role"), "text")
    new = left.where("__place is null").select(F.col("__group").alias("group_id"), "segment", "position", F.col("__role").alias("role"), F.lit("").alias("text"))
    return audits, stay.unionByName(new)


def _illegal(turns: str) -> int:
    """Neighbours other than system-user, user-assistant and assistant-user."""
    roles = "".join(_TURNS[turn][0] for turn in turns)
    return sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 per ``group_id`` of its ``role:text`` turns, joined by line ends.

    A digest needs its input in order, so each conversation streams through one task, which
    holds one batch of turns at a time.
    """

    def stream(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, digest, done = None, None, []
        for frame in frames:
            for number, role, text in zip(frame["group_id"], frame["role"], frame["text"], strict=True):
                if number != group:
                    if group is not None:
                        done.append((group, digest.hexdigest()))
                    group, digest = number, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["group_id", "sha256"])
            done = []
        if group is not None:
            yield pd.DataFrame([(group, digest.hexdigest())], columns=["group_id", "sha256"])

    ordered = turns.repartition("group_id").sortWithinPartitions("group_id", "segment", "position")
    return ordered.select("group_id", "role", "text").mapInPandas(stream, "group_id long, sha256 string")
