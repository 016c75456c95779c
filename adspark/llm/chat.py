"""Chat transcripts repaired at least cost and written in a chat template.

A legal conversation may open with a system turn; then user and assistant
alternate, beginning with the user. Each turn of a transcript may be kept,
joined to the turn before, given another role, or preceded by an empty turn.
Each of these has a cost, and dynamic programming over the role of the last
turn finds the cheapest repair of the whole conversation.

Turns are sorted across partitions, so one conversation may span several. The
cheapest way through a stretch of turns, for each role before and after it, is
a 4 x 4 table, and such tables combine. So only the tables of conversations cut
by a partition's edge are gathered: at most two for each partition.

Of repairs of equal cost the one whose roles come first in order wins, compared
from the beginning. Tables keep that order too, so it doesn't matter where a
conversation is cut.
"""

from __future__ import annotations

import math
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.session import checkpoint_root, ship_package

ROLES = ("start", "system", "user", "assistant")
#: Roles that may follow each role.
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
#: Costs of joining a turn to the one before, of changing a role and of an empty turn.
JOIN, RELABEL, INSERT = 2, 5, 7
#: Cost of ending after each role: nothing was said after a system turn alone, so an empty user turn is added.
LAST = (0, INSERT, 0, 0)


def _steps(role: int) -> list[list[tuple[float, int]]]:
    """Cheapest cost and way to get from each role to each by a turn of ``role`` (0: unknown).

    A way is -1 for joining, 0 for a new turn, or the role of an empty turn before it.
    """
    table = [[(math.inf, 0)] * 4 for _ in ROLES]
    for before in range(4):
        ways = [(after, 0, 0) for after in NEXT[before]]
        ways += [(after, empty, INSERT) for empty in NEXT[before] for after in NEXT[empty]]
        ways += [(before, -1, JOIN)] if before else []
        for after, way, cost in ways:
            table[before][after] = min(table[before][after], (cost + RELABEL * (after != role), way))
    return table


STEPS = [_steps(role) for role in range(4)]


#: A way to each role: its cost, and its place in order among the ways to all roles.
Ways = list[tuple[float, int]]


def _forward(ways: Ways, table: list[Ways]) -> tuple[Ways, list[int]]:
    """The best way to each role through one more ``table``, and the role before it."""
    best = [min((ways[a][0] + table[a][b][0], ways[a][1], table[a][b][1], a) for a in range(4)) for b in range(4)]
    order = sorted(range(4), key=lambda b: (best[b][0] == math.inf, best[b][1:3], b))
    return [(best[b][0], order.index(b)) for b in range(4)], [way[3] for way in best]


#: The same for a single turn: a way goes on in order of the role that it takes.
_TURN = [[[(STEPS[role][a][b][0], b) for b in range(4)] for a in range(4)] for role in range(4)]


def _from(before: int) -> Ways:
    return [(0.0 if a == before else math.inf, 0) for a in range(4)]


def _last(ways: Ways) -> int:
    """The role to end with."""
    return min(range(4), key=lambda b: (ways[b][0] + LAST[b], ways[b][1]))


def through(roles: list[int]) -> list[Ways]:
    """The table of a stretch of turns: the best way from each role before it to each role at its end."""
    table = []
    for a in range(4):
        ways = _from(a)
        for role in roles:
            ways, _ = _forward(ways, _TURN[role])
        table.append(ways)
    return table


def repair(roles: list[int], before: int = 0, after: int | None = None) -> list[tuple[int, int, int]]:
    """(role before, way, role) of each turn on the cheapest path; ``after`` fixes the last role."""
    ways, back = _from(before), []
    for role in roles:
        ways, came = _forward(ways, _TURN[role])
        back.append(came)
    state = _last(ways) if after is None else after
    path = []
    for role, came in zip(reversed(roles), reversed(back), strict=True):
        path.append((came[state], STEPS[role][came[state]][state][1], state))
        state = came[state]
    return path[::-1]


def join_stretches(stretches: list[tuple[int, int | None, list[Ways]]]) -> dict[int, tuple[int, int | None, bool]]:
    """Of each cut stretch ``(key, conversation, table)`` in order: the role before, the role at its end, and whether it is the last."""
    found = {}
    for _, group in groupby(stretches, key=lambda s: s[1]):
        group, ways, back = list(group), _from(0), []
        for _, _, table in group:
            ways, came = _forward(ways, table)
            back.append(came)
        state = _last(ways)
        for i in range(len(group) - 1, -1, -1):
            found[group[i][0]] = (back[i][state], state, i == len(group) - 1)
            state = back[i][state]
    return found


def _conversations(batches):
    """(number in the partition, conversation, turns) one after the other; a turn is (place, turn, role, text)."""
    held, number, current = [], -1, None
    for batch in batches:
        for conv, *turn in zip(*(batch[c].to_pylist() for c in ("conv", "place", "turn", "role", "text")), strict=True):
            if number < 0 or conv != current:
                if number >= 0:
                    yield number, current, held
                held, number, current = [], number + 1, conv
            held.append(turn)
    if number >= 0:
        yield number, current, held


def _role(role: str | None) -> int:
    role = (role or "").strip().lower()
    return ROLES.index(role) if role in ROLES[1:] else 0


def format_chats(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    opening: str = "<|im_start|>{role}\n", closing: str = "<|im_end|>\n",
) -> DataFrame:
    """``(conversation, place, turn, role, action, piece)``: a row for each turn.

    The pieces of a conversation in order of ``place`` make up its whole text,
    which stays in rows because a conversation may be of any length. ``role``
    is the repaired one; ``action`` is kept, relabelled, joined or inserted
    (an empty turn before this one). Unknown and null roles are relabelled or
    joined, null texts are empty, turns with the same number stand in order of
    role and text, and turns without a conversation form one.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    keys = ["conv", "turn", "role", "text"]
    rows = turns.select(*(F.col(c).cast(t).alias(k) for c, t, k in zip((conv_col, turn_col, role_col, text_col), ("bigint", "bigint", "string", "string"), keys, strict=True)))
    placed = rows.repartitionByRange("conv", "turn").sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()).checkpoint()

    def edges(batches):
        first = last = None
        for number, conv, held in _conversations(batches):
            last = (held[0][0], conv, through([_role(t[2]) for t in held])) if number == 0 else (held[0][0], conv, [t[2] for t in held])
            first = first or last
        if first:
            if last is not first:
                last = (*last[:2], through([_role(r) for r in last[2]]))
            ends = [first] if last is first else [first, last]
            columns = [pa.array([e[0] for e in ends]), pa.array([e[1] for e in ends], pa.int64()), pa.array([[x for ways in e[2] for way in ways for x in way] for e in ends], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["place", "conv", "costs"])

    cut = placed.mapInArrow(edges, "place bigint, conv bigint, costs array<double>").collect()
    pairs = lambda numbers: list(zip(numbers[::2], numbers[1::2], strict=True))
    cut = sorted(((r["place"], r["conv"], [pairs(r["costs"][i : i + 8]) for i in range(0, 32, 8)]) for r in cut), key=lambda c: c[0])
    known = spark.sparkContext.broadcast(join_stretches(cut))

    def write(batches):
        out = []
        for _, conv, held in _conversations(batches):
            before, after, ends = known.value.get(held[0][0], (0, None, True))
            path = repair([_role(t[2]) for t in held], before, after)
            for i, ((place, turn, role, text), (came, way, state)) in enumerate(zip(held, path, strict=True)):
                if way < 0:
                    piece, action = "\n" + (text or ""), "joined"
                else:
                    piece = closing if came else ""
                    piece += opening.format(role=ROLES[way]) + closing if way else ""
                    piece += opening.format(role=ROLES[state]) + (text or "")
                    action = "inserted" if way else "kept" if _role(role) == state else "relabelled"
                if ends and i == len(held) - 1:
                    piece += closing + (opening.format(role="user") + closing if state == 1 else "")
                out.append((conv, place, turn, ROLES[state], action, piece))
                if len(out) == 5000:
                    yield _rows(out)
                    out = []
        if out:
            yield _rows(out)

    found = placed.mapInArrow(write, "conv bigint, place bigint, turn bigint, role string, action string, piece string")
    return found.withColumnsRenamed({"conv": conv_col, "turn": turn_col})


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["conv", "place", "turn", "role", "action", "piece"]
    )
