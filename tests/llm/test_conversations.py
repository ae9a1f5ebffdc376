"""Repairs of conversations against a search through all of them, on invented turns with odd rows."""

import hashlib
import heapq
import random
import re

from laneqc.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, conv string"


def cheapest(rows: list[tuple]) -> tuple[int, str, str]:
    """Least cost, least audit and repaired text, by a search that takes partial repairs in that order."""
    open_, done = [(0, "", 0, "", ())], set()
    while open_:
        cost, audit, i, last, turns = heapq.heappop(open_)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()
        if (i, last) in done:
            continue
        done.add((i, last))
        role = "assistant" if last == "u" else "user"
        heapq.heappush(open_, (cost + 3, audit + "I", i, role[0], (*turns, (role, ""))))
        if i < len(rows):
            own, text, fault = rows[i]
            heapq.heappush(open_, (cost + 4, audit + "D", i + 1, last, turns))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(open_, (cost + 3 + extra, audit + "R", i + 1, role[0], (*turns, (role, text))))
                if own[:1] == role[0] or own[:1] == "s" and not last:
                    heapq.heappush(open_, (cost + extra, audit + "K", i + 1, own[0], (*turns, (own, text))))


def plain(conv: int, rows: list[tuple]) -> tuple:
    rows = [(t, " " if r is None else r, " " if x is None else x) for _, t, r, x, _ in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0))
    seen, turns = set(), []
    for _, role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, *_ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    counts = [sum(f == kind for *_, f in turns) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    return conv, gaps, *counts, illegal, *cheapest(turns)


def made_up() -> list[tuple]:
    """Conversations of random turns, some with equal roles in a row, repeats, cut-off and blank texts and nulls."""
    rng, out = random.Random(3), []
    for conv in range(250):
        for turn in range(rng.choice([1, 2, 3, 5, 8, 13])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Hi.", "Well?\n", "so", "é!", f"No {turn}.", f"No {turn}.", "", " \t", None])
            out.append((conv, rng.choice([turn, turn, 2 * turn]) * 100 + turn, role, text, "x"))
        if conv % 9 == 0:
            out.append((conv, None, "system", "Be brief.", "x"))
    rng.shuffle(out)
    return out


def test_repairs_equal_a_search_through_all(spark):
    rows = made_up()
    found = conversations.repair_summary(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    want = [plain(conv, [r for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}]
    assert sorted(tuple(r) for r in found) == sorted(want)


def test_long_conversation_and_rows_without_id(spark):
    rows = [(None, i, ("user", "assistant")[i % 2], f"{i}.", None) for i in range(5001)]
    (found,) = conversations.repair_summary(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (found.conv_id, found.cost, found.audit) == (None, 3, "I" * 0 + "K" * 5001 + "I")


def test_empty_table(spark):
    assert conversations.repair_summary(spark.createDataFrame([], SCHEMA)).collect() == []
