"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty or starts with an optional system turn, after which user and
assistant turns alternate, from the first user turn to a last assistant turn. The repair is the
cheapest sequence of edits: keep a turn, give it the role user or assistant, delete it, or insert
an empty turn. Of equally cheap ones it is that whose initials (K, R, D, I) come first in the
alphabet.

The cheapest edits are found by the Four-Russians method. What the rest of a conversation still
costs, by the role of the last turn written, is a vector of four numbers. Less its smallest
number, it takes few different values; so for each of them and each block of four turns, the
vector before the block is looked up in a table that is computed once. The lookups run from the
last block to the first. The edits are then traced from the first block on: within a block, the
vectors are expanded backward from the one kept at its end, so that at each turn all cheapest
edits are known and the first by initial can be taken.

Turns of one conversation come by ``turn``, nulls first, then by role and text. A task reads one
conversation after the other as a stream; while it does, it keeps one byte a turn and one for
each edit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from orderlens.session import store

#: What the edits cost, and a cut-off turn that is not deleted.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Turns that one lookup covers.
BLOCK = 4

#: States, by what was written last, and the state after a further user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Roles of turns, by their initials; any other role is OTHER. KEPT: the state after a turn of a
#: role that is kept, by the state before it.
ROLES = ("s", "u", "a")
OTHER = 3
KEPT = ({START: SYSTEM}, {START: USER, SYSTEM: USER, ASSISTANT: USER}, {USER: ASSISTANT}, {})
#: A turn's symbol: 0 if it must be deleted, else 1 + 2 * role + whether it is cut off.
SYMBOLS = 9
#: What is still to be inserted at the end, by state.
AT_END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, ...]


def row_edits(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """(initial, cost, next state) of the edits that a turn allows, by initial."""
    edits = [("D", DELETE, state)]
    if symbol:
        role, cut_off = divmod(symbol - 1, 2)
        if state in KEPT[role]:
            edits.append(("K", CUT_OFF * cut_off, KEPT[role][state]))
        edits.append(("R", REROLE + CUT_OFF * cut_off, NEXT[state]))
    return edits


def costs_before(symbol: int, after: Costs) -> Costs:
    """What a turn and all that follows it cost, by state, from what follows it costs."""
    found = [min(cost + after[to] for _, cost, to in row_edits(symbol, state)) for state in range(4)]
    for _ in range(2):  # more than two insertions in a row never pay
        found = [min(found[state], INSERT + found[NEXT[state]]) for state in range(4)]
    return tuple(found)


class Tables:
    """``vectors``: all cost vectors that occur, less their smallest number, the one at the end of
    a conversation first. ``step``, ``step_cost``: the vector before a turn, by the vector after
    it and the turn's symbol, and what was taken off it. ``block``, ``block_cost``: the same for a
    block of turns, whose symbols are the digits of its number."""

    def __init__(self) -> None:
        self.vectors: list[Costs] = [AT_END]
        number, rows = {AT_END: 0}, []
        for after in self.vectors:  # grows while it is read
            row = []
            for symbol in range(SYMBOLS):
                costs = costs_before(symbol, after)
                least = min(costs)
                costs = tuple(c - least for c in costs)
                if costs not in number:
                    number[costs] = len(self.vectors)
                    self.vectors.append(costs)
                row.append((number[costs], least))
            rows.append(row)
        self.step, self.step_cost = np.moveaxis(np.array(rows), 2, 0)
        block, cost = self.step, self.step_cost
        for _ in range(BLOCK - 1):
            cost = (cost[:, None, :] + np.swapaxes(self.step_cost[block], 1, 2)).reshape(len(rows), -1)
            block = np.swapaxes(self.step[block], 1, 2).reshape(len(rows), -1)
        self.block, self.block_cost = block.tolist(), cost.tolist()


@lru_cache(1)
def tables() -> Tables:
    return Tables()


@lru_cache(1 << 16)
def traced(symbols: bytes, after: int, state: int) -> tuple[str, int]:
    """The edits of a few turns and the state after them, where ``after`` is the vector there."""
    known, edits = tables(), []
    ends = [after]
    for symbol in reversed(symbols):
        ends.append(known.step[ends[-1], symbol])
    for symbol, after in zip(symbols, ends[-2::-1]):
        costs, then = costs_before(symbol, known.vectors[after]), known.vectors[after]
        while True:
            choices = [(i, to) for i, cost, to in row_edits(symbol, state) if cost + then[to] == costs[state]]
            if INSERT + costs[NEXT[state]] == costs[state]:
                choices.append(("I", NEXT[state]))
            initial, state = min(choices)
            edits.append(initial)
            if initial != "I":
                break
    return "".join(edits), state


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """The cost and the initials of the cheapest edits of a conversation."""
    known = tables()
    first = len(symbols) % BLOCK  # turns before the first whole block
    digits = np.frombuffer(symbols, np.uint8)[first:].reshape(-1, BLOCK)
    numbers = (digits @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)).tolist()
    ends, total = [0], 0
    for number in reversed(numbers):
        total += known.block_cost[ends[-1]][number]
        ends.append(known.block[ends[-1]][number])
    at = ends[-1]
    for symbol in reversed(symbols[:first]):
        total += int(known.step_cost[at, symbol])
        at = known.step[at, symbol]
    edits, state = traced(symbols[:first], ends.pop(), START)
    parts = [edits]
    for i in range(first, len(symbols), BLOCK):
        edits, state = traced(symbols[i : i + BLOCK], ends.pop(), state)
        parts.append(edits)
    parts.append("I" * (AT_END[state] // INSERT))
    return total + known.vectors[at][START], "".join(parts)


def by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """The parts of each conversation in batches sorted by ``conv_id``."""

    def parts() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            at = 0
            for conv_id, rows in groupby(batch["conv_id"].to_pylist()):
                size = sum(1 for _ in rows)
                yield conv_id, batch.slice(at, size)
                at += size

    for conv_id, of in groupby(parts(), lambda part: part[0]):
        yield conv_id, (batch for _, batch in of)


def in_batches(
    rows: Iterable[tuple], columns: list[tuple[str, pa.DataType]], size: Callable[[tuple], int] = lambda row: 1000
) -> Iterator[pa.RecordBatch]:
    """Record batches of ``rows``, which hold a conversation's id and ``columns``. Each ends when
    the sum of ``size`` reaches four million."""
    held, total = [], 0

    def batch() -> pa.RecordBatch:
        ids, *values = zip(*held)
        arrays = [pa.array(ids), *(pa.array(v, kind) for v, (_, kind) in zip(values, columns))]
        return pa.RecordBatch.from_arrays(arrays, ["conv_id", *(name for name, _ in columns)])

    for row in rows:
        held.append(row)
        total += size(row)
        if total >= 4_000_000:
            yield batch()
            held, total = [], 0
    if held:
        yield batch()


def _text_order() -> list[Column]:
    """What turns of equal number and role are sorted by: their text. Its first characters and a
    digest stand for it, which also tells whether texts are equal."""
    return [F.substring("text", 1, 40).alias("head"), F.unhex(F.sha2("text", 256)).alias("digest")]


def _id_type(table: DataFrame) -> str:
    """Ids of conversations are whole numbers or text."""
    return "long" if isinstance(table.schema["conv_id"].dataType, IntegralType) else "string"


def _plain(turns: DataFrame) -> DataFrame:
    """Only the columns that count, with one space for a missing role or text."""
    space = F.lit(" ")
    conv_id = F.col("conv_id").cast(_id_type(turns))
    return turns.select(conv_id, "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))


def found_edits(turns: DataFrame) -> DataFrame:
    """For each conversation in ``turns`` (conv_id, turn, role, text): ``gaps`` in the numbers of
    its turns; how many turns are ``blank``, else ``duplicate`` (role and text of an earlier turn),
    else ``truncated`` (no full stop, exclamation or question mark at the end); ``illegal`` pairs
    of roles in a row; the ``cost`` of the cheapest edits and their initials, ``audit``. A null role
    or text is one space. Other columns are left out."""
    trimmed = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r"))
    role = F.coalesce(*(F.when(F.left("role", F.lit(1)) == r, i) for i, r in enumerate(ROLES)), F.lit(OTHER))
    # Equal turns of one number are one row from here on, with how many there are.
    rows = (
        _plain(turns)
        .select("conv_id", "turn", "role", *_text_order(), (trimmed == "").alias("blank"),
                (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("cut_off"), role.alias("kind"))
        .groupBy("conv_id", "turn", "role", "head", "digest", "blank", "cut_off", "kind")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    # False sorts before true, so a missing number comes first.
    place = F.struct(F.col("turn").isNotNull(), "turn")
    said = ("conv_id", "role", "digest")
    firsts = rows.groupBy(*(F.col(c).alias(f"_{c}") for c in said)).agg(F.min(place).alias("first"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in said]
    sorted_rows = (
        rows.join(firsts, same)
        .select("conv_id", "turn", "role", "head", "digest", "blank", "cut_off", "kind", "copies",
                (place == F.col("first")).alias("new"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "head", "digest")
        .select("conv_id", F.col("turn").cast("long"), "blank", "cut_off", "kind", "copies", "new")
    )
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        legal = np.zeros((4, 4), bool)
        legal[[0, 1, 2], [1, 2, 1]] = True

        def conversations() -> Iterator[tuple]:
            for conv_id, parts in by_conversation(batches):
                symbols, last, low, high, numbers = [], None, None, None, 0
                blank = duplicate = truncated = illegal = 0
                for part in parts:
                    for turn in part["turn"].to_pylist():
                        if turn is not None and turn != high:
                            low, high, numbers = turn if low is None else low, turn, numbers + 1
                    columns = (part[c].to_numpy(zero_copy_only=False) for c in ("blank", "cut_off", "kind", "copies", "new"))
                    is_blank, cut_off, role, copies, new = columns
                    kept = new & ~is_blank
                    symbol = np.zeros(copies.sum(), np.uint8)  # further copies must be deleted
                    symbol[np.cumsum(copies) - copies] = np.where(kept, 1 + 2 * role + cut_off, 0)
                    symbols.append(symbol.tobytes())
                    blank += int(copies[is_blank].sum())
                    duplicate += int((copies - kept)[~is_blank].sum())
                    truncated += int((kept & cut_off).sum())
                    roles = np.repeat(role, copies)
                    if last is not None:
                        roles = np.r_[last, roles]
                    illegal += int((~legal[roles[:-1], roles[1:]]).sum())
                    last = roles[-1]
                gaps = 0 if low is None else high - low + 1 - numbers
                yield conv_id, gaps, blank, duplicate, truncated, illegal, *cheapest_edits(b"".join(symbols))

        yield from in_batches(conversations(), [*((c, pa.int64()) for c in counts), ("audit", pa.string())])

    return sorted_rows.mapInArrow(repair, f"conv_id {_id_type(turns)}, {', '.join(f'{c} long' for c in counts)}, audit string")


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` counted from 0, ``turn`` (null
    for inserted ones), ``role`` and ``text``. ``edits`` are those found for the same turns. Each
    conversation stands in one task's part of the result, in order."""
    nothing = {c: F.lit(None).cast("string") for c in ("role", "text", "head")}
    audits = edits.select("conv_id", "audit").withColumns({"turn": F.lit(None).cast("long"), "digest": F.lit(None).cast("binary"), **nothing})
    rows = _plain(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), F.col("turn").cast("long"), "role", "text", *_text_order())
    # Each conversation's edits come first, then its turns.
    sorted_rows = (
        rows.unionByName(audits)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "head", "digest")
        .select("conv_id", "audit", "turn", "role", "text")
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def written() -> Iterator[tuple]:
            for conv_id, parts in by_conversation(batches):
                edits, at, place, state = "", 0, 0, START

                def inserted() -> Iterator[tuple]:
                    nonlocal at, place, state
                    while edits[at : at + 1] == "I":
                        at, state = at + 1, NEXT[state]
                        yield conv_id, place, None, NAMES[state], ""
                        place += 1

                for part in parts:
                    for audit, turn, role, text in zip(*(part[c].to_pylist() for c in ("audit", "turn", "role", "text"))):
                        if audit is not None:
                            edits = audit
                            continue
                        yield from inserted()
                        edit, at = edits[at], at + 1
                        if edit == "D":
                            continue
                        if edit == "R":
                            state = NEXT[state]
                            role = NAMES[state]
                        else:
                            state = KEPT[ROLES.index(role[0])][state]
                        yield conv_id, place, turn, role, text
                        place += 1
                yield from inserted()

        columns = [("place", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]
        yield from in_batches(written(), columns, lambda row: 1000 + len(row[4]))

    return sorted_rows.mapInArrow(apply, f"conv_id {_id_type(turns)}, place long, turn long, role string, text string")


def text_digests(repaired: DataFrame) -> DataFrame:
    """``repaired_sha256`` of each conversation in the result of :func:`repaired_turns`: of its turns
    as ``role:text``, joined by line feeds."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, parts in by_conversation(batches):
                found, gap = hashlib.sha256(), ""
                for part in parts:
                    for role, text in zip(part["role"].to_pylist(), part["text"].to_pylist()):
                        found.update(f"{gap}{role}:{text}".encode())
                        gap = "\n"
                yield conv_id, found.hexdigest()

        yield from in_batches(digests(), [("repaired_sha256", pa.string())])

    return repaired.mapInArrow(digest, f"conv_id {_id_type(repaired)}, repaired_sha256 string")


def repair_report(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The faults, the cheapest edits and the digest of the repaired text of every conversation in
    ``conv_ids``. One without turns has no faults and an empty repaired text."""
    edits = store(found_edits(turns))
    digests = text_digests(repaired_turns(turns, edits))
    found = conv_ids.select("conv_id").distinct()
    for i, table in enumerate((edits, digests)):
        table = table.withColumnRenamed("conv_id", f"_id{i}")
        found = found.join(table, F.col("conv_id").eqNullSafe(F.col(f"_id{i}")), "left").drop(f"_id{i}")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in edits.columns[1:-1]]
    empty = F.lit(hashlib.sha256().hexdigest())
    return found.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", empty).alias("repaired_sha256"))
