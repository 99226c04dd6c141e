"""Conversation repair against an exhaustive search, on made-up chat turns."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import md5, sha256

import pytest

from serieslake.llm import conversation_repair
from serieslake.llm.conversation_repair import AFTER, SYMBOLS, Costs, Repairs, repair_conversations, summarise_repairs

ROWS = "conv_id long, turn long, role string, text string, id int, part int, symbol string"
COSTS = [Costs(), Costs(1, 2, 1, 3), Costs(3, 4, 1, 1), Costs(2, 2, 2, 2)]


def cheapest(symbols: str, costs: Costs) -> tuple[int, str]:
    """Least cost and edits over all ways to read the rows, kept per state."""

    def inserted(ways: dict[int, tuple[int, str]]) -> dict[int, tuple[int, str]]:
        for _ in range(3):
            for state, (cost, edits) in list(ways.items()):
                for letter in "ua":
                    if (to := AFTER.get((state, letter))) is not None:
                        ways[to] = min(ways.get(to, (10**9, "")), (cost + costs.insert, edits + "I"))
        return ways

    ways = inserted({0: (0, "")})
    for symbol in symbols:
        after = defaultdict(lambda: (10**9, ""))
        for state, (cost, edits) in ways.items():
            after[state] = min(after[state], (cost + costs.delete, edits + "D"))
            if symbol == "x":
                continue
            stays = cost + costs.cut_off * symbol.isupper()
            for letter in "sua":
                if (to := AFTER.get((state, letter))) is not None:
                    if letter == symbol.lower():
                        after[to] = min(after[to], (stays, edits + "K"))
                    if letter != "s":
                        after[to] = min(after[to], (stays + costs.rerole, edits + "R"))
        ways = inserted(dict(after))
    return min(ways[state] for state in (0, 3) if state in ways)


@pytest.mark.parametrize("costs", COSTS)
def test_block_tables_find_the_first_cheapest_edits(costs):
    table, rng = Repairs(costs), random.Random(3)
    for _ in range(800):
        symbols = "".join(rng.choices(SYMBOLS, k=rng.randint(0, 13)))
        edits, state = table.trace(symbols)
        edits += table.closing(state)
        assert edits == cheapest(symbols, costs)[1]
        cut = rng.randint(0, len(symbols))
        first, state = table.trace(symbols[:cut], after=table.all_moves(symbols[cut:])[table.END])
        second, state = table.trace(symbols[cut:], state)
        assert first + second + table.closing(state) == edits


def plain_summary(rows: list[tuple], costs: Costs) -> tuple:
    """All results for the sorted rows (turn, role, text) of a conversation."""
    seen, symbols, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        symbol = role[:1] if role[:1] in ("s", "u", "a") else "o"
        symbols += "x" if fault in ("blank", "duplicate") else symbol.upper() if fault else symbol
    cost, audit = cheapest(symbols, costs)
    lines, last, left = [], None, iter(rows)
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (None, None, "")
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == "u" else "user"
        last = role[0]
        lines.append(f"{role}:{text}")
    turns = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, *faults.values(), illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest()


def made_up(rng: random.Random, size: int, repeats: bool) -> list[tuple]:
    """Turns of an invented chat with all kinds of faults."""
    texts = ["Yes.", "No!", "Why?", "cut", "", " \n", "wörds and words. ", "x. y", None, *(f"{i}." for i in range(size))]
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", None]
    turns = [rng.choice([None, i - i % 2]) if repeats else i + 3 * (i > 5) for i in range(size)]
    return [(turn, rng.choice(roles), rng.choice(texts)) for turn in turns]


@pytest.mark.parametrize(("part_turns", "costs"), [(4096, Costs()), (3, Costs()), (5, Costs(3, 4, 1, 1))])
def test_conversations(spark, monkeypatch, part_turns, costs):
    monkeypatch.setattr(conversation_repair, "PART_TURNS", part_turns)
    rng = random.Random(part_turns)
    chats = {i: made_up(rng, rng.choice([1, 2, 5, 8, 40]), i % 4 == 0) for i in range(60)}
    rows = [(i, *row, 0, 0, "z") for i, chat in chats.items() for row in chat]
    rng.shuffle(rows)
    edits = repair_conversations(spark.createDataFrame(rows, ROWS), costs)
    found = {row.id: tuple(row)[1:] for row in summarise_repairs(edits).collect()}
    for i, chat in chats.items():
        filled = [(turn, role or "", text or "") for turn, role, text in chat]
        filled.sort(key=lambda row: (row[0] is not None, row[0] or 0, md5(f"{len(row[1])} {row[1]}{row[2]}".encode()).hexdigest()))
        assert found[i] == plain_summary(filled, costs)


def test_no_conversations(spark):
    assert summarise_repairs(repair_conversations(spark.createDataFrame([], ROWS))).count() == 0
