"""Conversation repair against a search over all edits and a plain replay of them."""

from __future__ import annotations

import hashlib
import re
from functools import cache
from itertools import groupby

import numpy as np
from cargolake.llm.conversation_repair import repair_conversations
from cargolake.llm.turn_edits import BLANK, DUPLICATE, FINE, TRUNCATED, cheapest_edits, symbol

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def by_search(turns: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    """Cost and letters of the best of all edits of (first letter of the role, fault)."""

    @cache
    def best(at: int, last: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if at == len(turns) and last in ("", "a") else []

        def then(letter: str, cost: int, rest: tuple[int, str]) -> None:
            found.append((cost + rest[0], letter + rest[1]))

        if inserted < 4:
            then("I", 2, best(at, FOLLOWS[last], inserted + 1))
        if at < len(turns):
            role, fault = turns[at]
            then("D", 3, best(at + 1, last, 0))
            if fault in (FINE, TRUNCATED):
                more = int(fault == TRUNCATED)
                if role == FOLLOWS[last] or (role == "s" and last == ""):
                    then("K", more, best(at + 1, role, 0))
                then("R", 2 + more, best(at + 1, FOLLOWS[last], 0))
        return min(found, default=(1 << 40, ""))

    for at in range(len(turns), -1, -1):  # From the end, so that long conversations don't recurse deeply.
        for last in FOLLOWS:
            best(at, last, 0)
    return best(0, "", 0)


def test_edits_match_a_search_over_all():
    random = np.random.default_rng(3)
    for _ in range(3000):
        turns: list[tuple[str, int]] = []
        while random.random() < 0.8 and len(turns) < 12:
            turn = "suauax"[random.integers(6)], int(random.choice([FINE, FINE, FINE, TRUNCATED, DUPLICATE, BLANK]))
            turns += [turn] * int(random.choice([1, 1, 2, 5]))
        runs = [(code, len(list(run))) for code, run in groupby(symbol(*turn) for turn in turns)]
        assert cheapest_edits(runs) == by_search(tuple(turns))


def test_a_run_of_a_million_turns_is_planned_from_powers():
    cost, audit = cheapest_edits([(symbol("user", FINE), 1_000_001)])
    assert cost == 1_000_002 and len(audit) == 1_000_002


def expected(conv_id: int | None, turns: list[tuple]) -> tuple:
    seen, faults = set(), []
    for _, role, text in turns:
        shown = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append(BLANK if not shown else DUPLICATE if (role, text) in seen else FINE if shown[-1] in ".!?" else TRUNCATED)
        seen.add((role, text))
    roles = [role[:1] for _, role, _ in turns]
    numbers = [n for n, _, _ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, audit = by_search(tuple(zip(roles, faults)))
    repaired: list[str] = []
    left = iter(turns)
    for letter in audit:
        follows = "assistant" if repaired and repaired[-1][0] == "u" else "user"
        _, role, text = (None, "", "") if letter == "I" else next(left)
        if letter != "D":
            repaired.append(f"{role if letter == 'K' else follows}:{text}")
    counts = [faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)]
    return conv_id, gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(repaired).encode()).hexdigest()


def made_up_turns() -> dict[int | None, list[tuple]]:
    """Conversations made up for the test, turns in order; two have many more turns than the rest."""
    random = np.random.default_rng(8)
    roles, texts = ["system", "user", "assistant", "tool", " "], ["Yes.", "No", " \t", "", "Why? ", "So."]
    found: dict[int | None, list[tuple]] = {}
    for conv_id in [None, *range(60)]:
        turns = []
        for number in range(400 if conv_id in (None, 5) else random.integers(1, 9)):
            text = f"{texts[random.integers(6)]}{random.integers(3) or ''}" if random.random() < 0.5 else f"Turn {number}."
            turn = (None if number == 0 and conv_id == 7 else int(number * 2), roles[min(random.integers(9) % 5, 4)], text)
            turns += [turn] * int(random.choice([1, 1, 1, 2]))
        found[conv_id] = turns
    return found


def test_repair_matches_brute_force(spark):
    conversations = made_up_turns()
    # A null role or text is one space.
    rows = [(c, n, None if r == " " else r, t, "clash") for c, turns in conversations.items() for n, r, t in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    conv_ids = spark.createDataFrame([(5,), (99,), (99,)], "conv_id long")
    got = sorted(map(tuple, repair_conversations(turns, conv_ids).collect()), key=str)
    wanted = [expected(c, t) for c, t in conversations.items()]
    assert got == sorted([*wanted, (99, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())], key=str)


def test_no_turns_give_no_rows(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(turns).collect() == []
