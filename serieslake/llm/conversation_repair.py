"""Cheapest repair of the turn order of conversations.

A conversation is right if its roles read ``system? (user assistant)+``, or if
it is empty. Rows may be kept, given another role or deleted, and empty turns
may be inserted, each at a cost. The cost of what is left to do, by the role
before it, is a short vector. Few such vectors differ in more than a constant,
so their changes over every block of four rows are worked out beforehand, and
conversations are read block by block from the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from serieslake.session import checkpoint_root

SPACE = " \t\n\x0b\x0c\r"
# A row's symbol: the initial of its role (o: any other), in upper case if its text is cut off, or GONE.
GONE = "x"
SYMBOLS = "suaoSUAO" + GONE
BLOCK = 4
# What was read so far: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}
# Turn numbers to a part of a conversation; parts are repaired in different tasks.
PART_TURNS = 4096
NO_TURN = -(1 << 60)


class Costs(NamedTuple):
    """Costs of the edits; ``cut_off`` is added for each row that stays although its text is cut off."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    cut_off: int = 5


class Repairs:
    """Block tables for one set of costs.

    A vector holds, for each state, the cost of what is left less the least of
    them. ``END`` is the number of the vector after the last row.
    """

    END = 0

    def __init__(self, costs: Costs):
        self.costs = costs
        end = self._inserted([0 if state in (START, ASSISTANT) else np.inf for state in range(4)])
        self.vectors, moves = [end], []
        number = {end: self.END}
        for vector in self.vectors:  # grows while new vectors are found
            row = []
            for symbol in SYMBOLS:
                before = self._before(symbol, vector)
                before = tuple(cost - min(before) for cost in before)
                if before not in number:
                    number[before] = len(self.vectors)
                    self.vectors.append(before)
                row.append(number[before])
            moves.append(row)
        self.moves = np.array(moves)
        self.code = {"".join(block): i for i, block in enumerate(product(SYMBOLS, repeat=BLOCK))}
        table = self.moves
        for _ in range(BLOCK - 1):  # a block's last symbol is read first
            table = table[self.moves].transpose(0, 2, 1).reshape(len(self.vectors), -1)
        self.blocks = table
        self.lookup = table.tolist()
        self.traced: dict[tuple[str, int, int], tuple[str, int]] = {}

    def _edits(self, symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
        """Edits of a row in ASCII order, with cost and next state."""
        yield "D", self.costs.delete, state
        if symbol != GONE:
            kept = self.costs.cut_off * symbol.isupper()
            if (after := AFTER.get((state, symbol.lower()))) is not None:
                yield "K", kept, after
            yield "R", kept + self.costs.rerole, self._turn(state)[1]

    @staticmethod
    def _turn(state: int) -> tuple[str, int]:
        """The one user or assistant turn that may follow a state, and the state after it."""
        letter = "a" if state == USER else "u"
        return letter, AFTER[state, letter]

    def _inserted(self, vector: list[float]) -> tuple[float, ...]:
        for _ in range(3):
            vector = [min(cost, self.costs.insert + vector[self._turn(state)[1]]) for state, cost in enumerate(vector)]
        return tuple(vector)

    def _before(self, symbol: str, vector: tuple[float, ...]) -> tuple[float, ...]:
        """Costs before a row from those after it."""
        return self._inserted([min(cost + vector[after] for _, cost, after in self._edits(symbol, state)) for state in range(4)])

    def _split(self, symbols: str) -> list[str]:
        """Blocks of four from the end; the first may be shorter."""
        short = len(symbols) % BLOCK
        return [symbols[:short]] * bool(short) + [symbols[i : i + BLOCK] for i in range(short, len(symbols), BLOCK)]

    def _over(self, block: str, vector: int) -> int:
        if len(block) == BLOCK:
            return self.lookup[vector][self.code[block]]
        for symbol in reversed(block):
            vector = int(self.moves[vector, SYMBOLS.index(symbol)])
        return vector

    def all_moves(self, symbols: str) -> np.ndarray:
        """For every vector after some rows the one before them."""
        vectors = np.arange(len(self.vectors))
        for block in reversed(self._split(symbols)):
            vectors = self.blocks[vectors, self.code[block]] if len(block) == BLOCK else np.array([self._over(block, v) for v in vectors])
        return vectors

    def trace(self, symbols: str, state: int = START, after: int = END) -> tuple[str, int]:
        """The cheapest edits of some rows, of several the first in ASCII order, and the state after them.

        Inserted turns stand before the edit of the row they precede. Those
        after the last row of a conversation are given by ``closing``.
        """
        blocks, vectors = self._split(symbols), [after]
        for block in reversed(blocks):
            vectors.append(self._over(block, vectors[-1]))
        edits = []
        for block, vector in zip(blocks, vectors[-2::-1], strict=True):
            if (block, vector, state) not in self.traced:
                self.traced[block, vector, state] = self._expand(block, vector, state)
            own, state = self.traced[block, vector, state]
            edits.append(own)
        return "".join(edits), state

    def _expand(self, block: str, vector: int, state: int) -> tuple[str, int]:
        """The edits within a block: costs are worked out from its end, then edits chosen from its start."""
        left = [self.vectors[vector]]
        for symbol in reversed(block):
            left.append(self._before(symbol, left[-1]))
        edits = ""
        for i, symbol in enumerate(block):
            before, after = left[len(block) - i], left[len(block) - i - 1]
            while True:
                choices = {edit: (cost + after[to], to) for edit, cost, to in self._edits(symbol, state)}
                inserted = self._turn(state)[1]
                choices["I"] = (self.costs.insert + before[inserted], inserted)
                edit = min(edit for edit, (cost, _) in choices.items() if cost == before[state])
                edits, state = edits + edit, choices[edit][1]
                if edit != "I":
                    break
        return edits, state

    def closing(self, state: int) -> str:
        return "I" * {START: 0, ASSISTANT: 0, USER: 1, SYSTEM: 2}[state]


@lru_cache(maxsize=4)
def repairs(costs: Costs) -> Repairs:
    return Repairs(costs)


def _faults(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Rows with their part, a digest of role and text, and their symbol."""
    role, text, turn = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit("")), F.col(turn_col).cast("long")
    digest = F.md5(F.concat(F.length(role), F.lit(" "), role, text))
    body = F.btrim(text, F.lit(SPACE))
    initial = F.when(F.left(role, F.lit(1)).isin("s", "u", "a"), F.left(role, F.lit(1))).otherwise("o")
    symbol = F.when(body == "", GONE).when(F.right(body, F.lit(1)).isin(".", "!", "?"), initial).otherwise(F.upper(initial))
    # Rows without a turn number come first, in the order of their digests, in parts of their own.
    no_turn = F.lit(NO_TURN) + F.conv(F.left(digest, F.lit(2)), 16, 10).cast("long")
    part = F.coalesce(F.floor(turn / PART_TURNS), no_turn)
    return rows.select(F.col(id_col).alias("id"), part.alias("part"), turn.alias("turn"), digest.alias("digest"), symbol.alias("symbol"), role.alias("role"), text.alias("text"))


ORDER = ["id", "part", "turn", "digest"]


def _runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows as tables of whole groups with equal keys, and where each group starts."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        starts = _starts(held, keys)
        if len(starts) > 1:  # the last group may go on in the next batch
            yield held.slice(0, starts[-1]), starts[:-1]
            held = held.slice(starts[-1])
    if held is not None and held.num_rows:
        yield held, _starts(held, keys)


def _starts(rows: pa.Table, keys: list[str]) -> np.ndarray:
    if not rows.num_rows:
        return np.empty(0, np.int64)
    columns = [rows[key].to_numpy() for key in keys]
    return np.append(0, 1 + np.flatnonzero(np.any([column[1:] != column[:-1] for column in columns], axis=0)))


def _borders(rows: DataFrame, costs: Costs) -> DataFrame:
    """What the parts of long conversations need to know of each other.

    For each ``id, part``: the state before it, the number of the cost vector
    after it, and the digests of its rows that an earlier part also holds.
    Texts stay out of this. A part is summed up in a table of fixed length, and
    only these tables meet in one task per conversation.
    """
    long = rows.groupBy("id").agg(F.min("part").alias("first_part"), F.max("part").alias("last_part")).where("first_part < last_part").select("id")
    light = rows.select(*ORDER, "symbol").join(long, "id", "left_semi").checkpoint()
    first = light.groupBy("id", "digest").agg(F.min("part").alias("part"), F.max("part").alias("last")).where("part < last")
    seen = light.select("id", "part", "digest").distinct().join(first.withColumnRenamed("part", "first_part"), ["id", "digest"]).where("part > first_part")
    seen = seen.groupBy("id", "part").agg(F.collect_list("digest").alias("seen"))

    def sum_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = repairs(costs)
        for part, starts in _runs(batches, ["id", "part"]):
            for start, symbols in zip(starts.tolist(), _symbols(part, starts), strict=True):
                moves = table.all_moves(symbols).tolist()
                exits = [table.trace(symbols, state, after)[1] for after in range(len(moves)) for state in range(4)]
                keys = part.slice(start, 1)
                yield pa.RecordBatch.from_arrays([*(keys[name].combine_chunks() for name in ("id", "part")), pa.array([moves], pa.list_(pa.int32())), pa.array([exits], pa.list_(pa.int32()))], ["id", "part", "moves", "exits"])

    def chain(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part", ignore_index=True)
        after = [Repairs.END]
        for moves in parts["moves"][:0:-1]:
            after.append(moves[after[-1]])
        after, states = after[::-1], [START]
        for exits, vector in zip(parts["exits"][:-1], after, strict=False):
            states.append(exits[vector * 4 + states[-1]])
        return pd.DataFrame({"id": parts["id"], "part": parts["part"], "state": states, "after": after, "closes": parts.index == len(parts) - 1})

    marked = light.join(seen, ["id", "part"], "left").repartition("id", "part").sortWithinPartitions(*ORDER)
    sums = marked.mapInArrow(sum_up, "id long, part long, moves array<int>, exits array<int>")
    borders = sums.groupBy("id").applyInPandas(chain, "id long, part long, state int, after int, closes boolean")
    return borders.join(seen, ["id", "part"], "left").checkpoint()


def _symbols(rows: pa.Table, starts: np.ndarray) -> list[str]:
    """The symbols of each part, with repeated rows marked as gone."""
    symbols, digests, seen = rows["symbol"].to_pylist(), rows["digest"].to_pylist(), rows["seen"]
    parts = []
    for start, end in pairwise([*starts.tolist(), len(symbols)]):
        known, own = set(seen[start].as_py() or ()), symbols[start:end]
        for i, digest in enumerate(digests[start:end]):
            if digest in known:
                own[i] = GONE
            known.add(digest)
        parts.append("".join(own))
    return parts


EDITS = "id long, part long, step int, turn long, fault string, edit string, cost int, old_role string, role string, text string"


def repair_conversations(rows: DataFrame, costs: Costs = Costs(), id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The cheapest edits that put the turns of each conversation in order.

    Returns one row per edit, in the order ``id, part, step``: ``turn``,
    ``fault``, ``edit``, ``cost``, ``old_role``, and ``role`` and ``text`` as
    repaired. Edits are K (keep), R (other role), D (delete; no role and text)
    and I (an inserted turn without text; no turn, fault and old role). Of
    equally cheap repairs the first in ASCII order is taken.

    A row's fault is the first that holds: ``blank``, ``duplicate`` (role and
    text were seen earlier in the conversation) or ``truncated`` (the text does
    not end in ``.``, ``!`` or ``?``). Blank and duplicate rows are deleted.
    Null texts are blank, null roles are roles of no known kind. Rows without a
    turn number come first; rows with the same one are ordered by a digest of
    role and text. Ids are longs and never null. An empty table gives no rows.

    A conversation is repaired in parts of ``PART_TURNS`` turn numbers, so a
    very long one is spread over tasks.
    """
    checkpoint_root(rows.sparkSession)
    faults = _faults(rows, id_col, turn_col, role_col, text_col)
    borders = _borders(faults, costs)
    ready = faults.join(borders, ["id", "part"], "left").repartition("id", "part").sortWithinPartitions(*ORDER)

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts, starts in _runs(batches, ["id", "part"]):
            yield from _edit_rows(parts, starts, repairs(costs)).to_batches()

    return ready.mapInArrow(repair, EDITS)


def _edit_rows(rows: pa.Table, starts: np.ndarray, table: Repairs) -> pa.Table:
    """The edits of whole parts, one row each."""
    borders = [rows[name].take(starts).to_pylist() for name in ("state", "after", "closes")]
    kinds, edits, place, steps, roles = [], [], [], [], []
    for start, symbols, state, after, closes in zip(starts.tolist(), _symbols(rows, starts), *borders, strict=True):
        state = state or START
        own, last = table.trace(symbols, state, after or Repairs.END)
        if closes is not False:
            own += table.closing(last)
        at = 0
        for edit in own:
            place.append(start + min(at, len(symbols) - 1))
            if edit in "RI":
                letter, state = table._turn(state)
                roles.append(ROLES[letter])
            else:
                roles.append(None)
                if edit == "K":
                    state = AFTER[state, symbols[at].lower()]
            at += edit != "I"
        steps.extend(range(len(own)))
        edits.append(own)
        kinds.append(symbols)
    edit, kind = np.array(list("".join(edits))), np.array(list("".join(kinds)))[place]
    blank = (rows["symbol"].to_numpy() == GONE)[place]
    cut_off, inserted, deleted = np.char.isupper(kind), edit == "I", edit == "D"
    costs = table.costs
    cost = np.select([inserted, deleted], [costs.insert, costs.delete], costs.rerole * (edit == "R") + costs.cut_off * cut_off)
    fault = np.select([inserted, blank, kind == GONE, cut_off], [None, "blank", "duplicate", "truncated"], None)
    old = rows.select(["id", "part", "turn", "role", "text"]).take(place)
    role = pc.if_else(pa.array(deleted), None, pc.coalesce(pa.array(roles, pa.string()), old["role"]))
    text = pc.if_else(pa.array(inserted), "", pc.if_else(pa.array(deleted), None, old["text"]))
    turn, old_role = (pc.if_else(pa.array(inserted), None, old[name]) for name in ("turn", "role"))
    columns = [old["id"], old["part"], pa.array(steps, pa.int32()), turn, pa.array(fault, pa.string()), pa.array(edit.tolist(), pa.string()), pa.array(cost, pa.int32()), old_role, role, text]
    return pa.table(columns, ["id", "part", "step", "turn", "fault", "edit", "cost", "old_role", "role", "text"])


SUMMARY = "id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair_conversations`` gave edits for.

    ``gaps`` counts the turn numbers that are missing between the first and the
    last, ``illegal`` the neighbouring rows whose roles may not follow each
    other; ``blank, duplicate, truncated`` count faults. ``audit`` holds the
    edits in order and ``repaired_sha256`` is the digest of the repaired
    ``role:text`` lines. A digest needs its bytes in order, so one task reads a
    conversation, row by row, and holds no more than its edits.
    """

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, own = [], None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if own is None or row[0] != own.id:
                    if own:
                        done.append(own.row())
                    own = _Summary(row[0])
                own.add(*row[3:])
            if len(done) > 5000:
                yield _summary_rows(done)
                done = []
        if own:
            yield _summary_rows([*done, own.row()])

    return edits.repartition("id").sortWithinPartitions("id", "part", "step").mapInArrow(summarise, SUMMARY)


def _summary_rows(rows: list[tuple]) -> pa.RecordBatch:
    ids, *numbers, audits, digests = zip(*rows, strict=True)
    names = [field.split()[0] for field in SUMMARY.split(", ")]
    return pa.RecordBatch.from_arrays([*(pa.array(column, pa.int64()) for column in (ids, *numbers)), pa.array(audits, pa.string()), pa.array(digests, pa.string())], names)


class _Summary:
    """What is known of a conversation after some of its edits."""

    def __init__(self, id_: int):
        self.id, self.hash, self.joint = id_, hashlib.sha256(), b""
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.audit: list[str] = []

    def add(self, turn: int | None, fault: str | None, edit: str, cost: int, old_role: str | None, role: str | None, text: str | None) -> None:
        if edit != "I":
            self.illegal += self.role is not None and self.role + old_role[:1] not in ("su", "ua", "au")
            self.role = old_role[:1]
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        self.cost += cost
        self.audit.append(edit)
        if edit != "D":
            self.hash.update(self.joint + f"{role}:{text}".encode())
            self.joint = b"\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest()
