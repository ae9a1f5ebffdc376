"""Repair of chat conversations whose turns are damaged.

A conversation is well formed if its roles are an optional system turn and
then pairs of a user and an assistant turn, or if it has no turns.  Turns are
kept (free), given another role (3), deleted (4) or inserted without text (3);
a cut-off turn that stays costs 3 more.  Blank and repeated turns must go.

The audit of a repair is the string of its edits' initials, ``D``, ``I``,
``K`` and ``R``.  Of all cheapest repairs the one with the least audit is
taken.  First the least cost from every place and state to the end is found,
going backwards.  The edits that lie on a cheapest repair then form a graph of
places and states.  Its nodes are ranked by the first 1, 2, 4, ... letters of
their least audits, each rank made of two of half the length, and the ranks
say which edit to follow.  The path itself is read off by pointers that double
their reach in every round.  All conversations of an Arrow batch are worked on
at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneqc.llm.simhash import NO_ID, whole_groups

STOP, DELETE, INSERT, KEEP, REROLE = range(5)
LETTERS = np.frombuffer(b".DIKR", np.uint8)
#: States by the last role of the repaired turns: none, system, user, assistant.  Only these may come next:
FOLLOWS = (2, 2, 3, 2)
ROLES = "sua"
#: Kinds of turn: twice the number of the role (3 for any other), plus 1 if cut off; then turns that must go, and the end.
MUST_GO, END = 8, 9
NEVER = 1 << 20


@cache
def settle(after: tuple[int, ...], kind: int) -> tuple[tuple[int, ...], list[list[int]]]:
    """Least costs to the end from each state before a turn, and the optimal edits.

    ``after`` has the costs from behind the turn, less the least of them.  An
    edit is given by the state it leads to, plus 4 if it takes the turn; -1
    marks edits that are not optimal.
    """
    options = []
    for state in range(4):
        found = {}
        if kind == END:
            if state in (0, 3):
                found[STOP] = (0, 0)
        else:
            found[DELETE] = (4 + after[state], 4 + state)
            if kind != MUST_GO:
                role, extra = kind // 2 + 1, 3 * (kind % 2)
                if role == FOLLOWS[state] or role == 1 and state == 0:
                    found[KEEP] = (extra + after[role], 4 + role)
                found[REROLE] = (3 + extra + after[FOLLOWS[state]], 4 + FOLLOWS[state])
        options.append(found)
    costs = [min((cost for cost, _ in found.values()), default=NEVER) for found in options]
    for _ in range(3):
        costs = [min(cost, 3 + costs[FOLLOWS[state]]) for state, cost in enumerate(costs)]
    for state, found in enumerate(options):
        found[INSERT] = (3 + costs[FOLLOWS[state]], FOLLOWS[state])
    edits = [
        [found[e][1] if e in found and found[e][0] == costs[state] else -1 for e in range(5)] for state, found in enumerate(options)
    ]
    return tuple(cost - min(costs) for cost in costs), edits


def least_audits(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least audits of conversations whose ``kinds`` of turns follow each other, each closed by ``END``.

    Returns the letters of all audits in order, and for each the place it stands at.
    """
    known: dict[tuple, tuple] = {}
    tables, table, after = [], np.zeros(len(kinds), np.int64), (0, 0, 0, 0)
    for i, kind in zip(range(len(kinds) - 1, -1, -1), kinds[::-1].tolist(), strict=True):
        step = known.get((after, kind))
        if step is None:
            costs, edits = settle(after, kind)
            step = known[after, kind] = (costs, len(tables))
            tables.append(edits)
        after, table[i] = step
    target = np.array(tables, np.int64).reshape(-1, 4, 5)[table]
    last = 4 * len(kinds)  # the node behind every end
    nodes = np.where(target < 0, -1, target + 4 * np.arange(len(kinds))[:, None, None])
    nodes[..., STOP] = np.where(target[..., STOP] < 0, -1, last)
    nodes = np.concatenate([nodes.reshape(-1, 5), [[last, -1, -1, -1, -1]]])

    letter = np.argmax(nodes >= 0, axis=1)
    rank, jump = letter, nodes[np.arange(last + 1), letter]
    while np.any(jump != last):
        rank = np.unique(rank * (last + 5) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
    order = np.where(nodes < 0, np.iinfo(np.int64).max, np.arange(5) * (last + 5) + rank[nodes])
    letter = np.argmin(order, axis=1)
    jump = nodes[np.arange(last + 1), letter]

    ends = np.flatnonzero(kinds == END)
    path = 4 * np.append(0, ends[:-1] + 1)
    owner, place, reach = np.arange(len(ends)), np.zeros(len(ends), np.int64), 1
    while True:
        ahead = jump[path]
        on = ahead != last
        if not on.any():
            break
        path, owner, place = (
            np.concatenate(x) for x in ((path, ahead[on]), (owner, owner[on]), (place, place[on] + reach))
        )
        jump, reach = jump[jump], 2 * reach
    path = path[np.lexsort((place, owner))]
    path = path[letter[path] != STOP]
    return LETTERS[letter[path]], path // 4


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[bounds])


def repeats(owner: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Which turns have the content of an earlier one of the same owner."""
    order = np.lexsort((np.arange(len(owner)), content, owner))
    out = np.zeros(len(owner), bool)
    out[order[1:]] = (content[order[1:]] == content[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    return out


def audits(conversations: DataFrame) -> DataFrame:
    """Per conversation: its faults, and the cost and the least audit of its cheapest repair.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Turns count in the
    order of ``turn``, those without a number first, ties by role and text.  A
    null role or text is one space.  Rows without ``conv_id`` form one
    conversation.  ``gaps`` counts missing turn numbers; ``blank``,
    ``duplicate`` and ``truncated`` turns by the first fault that each has;
    ``illegal`` neighbours whose roles do not belong together.  An audit has a
    letter for every turn, so the task of a conversation holds some bytes for
    each of its turns, but never their texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv, turn, numbered, role, kind, content), bounds in whole_groups(batches, 1):
            if not len(conv):
                continue
            bounds = np.append(bounds[bounds < len(conv)], len(conv))
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            blank = kind == MUST_GO
            repeated = repeats(owner, content) & ~blank
            kind = np.where(repeated, MUST_GO, kind)
            cut_off = (kind < MUST_GO) & (kind % 2 == 1)
            same = owner[1:] == owner[:-1]
            pair = 4 * role[:-1].astype(np.int64) + role[1:]
            illegal = np.append(same & ~np.isin(pair, [1, 6, 9]), False)
            new = numbered & np.append(True, ~same | (turn[1:] != turn[:-1]) | ~numbered[:-1])
            steps = np.append(0, np.where(new[1:] & same & numbered[:-1], turn[1:] - turn[:-1] - 1, 0))
            closed = np.insert(kind, bounds[1:], END)
            letters, place = least_audits(closed)
            whose = np.searchsorted(np.flatnonzero(closed == END), place)
            cost = 4 * (letters == ord("D")) + 3 * (letters == ord("I")) + 3 * (letters == ord("R"))
            stays = np.isin(letters, np.frombuffer(b"KR", np.uint8))
            cost += 3 * (stays & (closed[place] % 2 == 1))
            ends = np.searchsorted(whose, np.arange(len(bounds)))
            text = letters.tobytes().decode()
            audit = [text[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist(), strict=False)]
            counts = [sums(x, bounds) for x in (steps, blank, repeated, cut_off, illegal)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(conv[bounds[:-1]]), *(pa.array(c.astype(np.int64)) for c in (*counts, sums(cost, ends))), pa.array(audit)],
                AUDIT_COLUMNS)

    words = "trim(TRAILING concat(' \\t\\n\\r', chr(11), chr(12)) FROM text)"
    role = F.expr("cast(instr('sua', if(role = '', '?', left(role, 1))) as int)")
    rows = turns(conversations).select(
        "conv", F.coalesce("turn", F.lit(0)).alias("number"), F.col("turn").isNotNull().alias("numbered"),
        F.when(role > 0, role - 1).otherwise(3).alias("first"), F.expr(words).alias("words"), "turn", "role", "content",
    )
    kind = F.when(F.col("words") == "", MUST_GO).otherwise(
        2 * F.col("first") + F.when(F.right("words", F.lit(1)).isin(".", "!", "?"), 0).otherwise(1))
    rows = rows.withColumn("kind", kind.cast("int")).drop("words").repartition("conv").sortWithinPartitions(*ORDER)
    rows = rows.select("conv", "number", "numbered", "first", "kind", "content")
    return rows.mapInArrow(run, ", ".join(f"{c} {'string' if c == 'audit' else 'long'}" for c in AUDIT_COLUMNS))


AUDIT_COLUMNS = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
#: Turns without a number come first, as Spark sorts nulls.
ORDER = ["conv", "turn", "role", "content"]


def turns(conversations: DataFrame) -> DataFrame:
    """The turns with nulls replaced, and a hash of role and text."""
    return conversations.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).withColumn("content", F.xxhash64("role", "text"))


def repaired_turns(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """The turns ``(conv, place, role, text)`` of the repaired conversations, as the audits in ``found`` say.

    All turns of a conversation come from one partition, in order.  They pass
    through it as a stream behind their audit, so a long conversation needs no
    more memory than a short one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, edits, last, place = None, iter(""), "", 0
        out: list[tuple] = []

        def put(role: str | None, text: str) -> None:
            nonlocal last, place
            role = role or ("assistant" if last == "u" else "user")
            out.append((conv, place, role, text))
            last, place = role[0], place + 1

        for batch in batches:
            for owner, audit, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if audit is not None:
                    for _ in edits:
                        put(None, "")
                    conv, edits, last, place = owner, iter(audit), "", 0
                    continue
                while (edit := next(edits)) == "I":
                    put(None, "")
                if edit != "D":
                    put(role if edit == "K" else None, text)
            yield table(out)
            out.clear()
        for _ in edits:
            put(None, "")
        yield table(out)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv", "place", "role", "text"])

    no = lambda kind: F.lit(None).cast(kind)
    scripts = found.select("conv", "audit", no("long").alias("turn"), no("string").alias("role"), no("string").alias("text"),
                           no("long").alias("content"))
    rows = turns(conversations).withColumn("audit", no("string")).unionByName(scripts)
    first = F.col("audit").isNull()  # the audit comes before the turns
    rows = rows.repartition("conv").sortWithinPartitions("conv", first, *ORDER[1:])
    return rows.select("conv", "audit", "role", "text").mapInArrow(run, "conv long, place long, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as lines ``role:text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for conv, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conv != current:
                    if current is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv, hashlib.sha256()
                state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist([{"conv": c, "repaired_sha256": d} for c, d in done], schema)
        if current is not None:
            yield pa.RecordBatch.from_pylist([{"conv": current, "repaired_sha256": state.hexdigest()}], schema)

    schema = pa.schema([("conv", pa.int64()), ("repaired_sha256", pa.string())])
    return repaired.mapInArrow(run, "conv long, repaired_sha256 string")


def repair_summary(conversations: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost and audit of its repair, and the digest of the repaired turns."""
    found = audits(conversations)
    nothing = hashlib.sha256().hexdigest()
    out = found.join(digests(repaired_turns(conversations, found)), "conv", "left")
    return out.select(
        F.when(F.col("conv") != NO_ID, F.col("conv")).alias("conv_id"), *AUDIT_COLUMNS[1:],
        F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256"),
    )
