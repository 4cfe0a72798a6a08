"""Repair of conversations, so that each reads as an optional system turn and then
pairs of a user and an assistant turn.

Every row is kept (K), given the role that fits (R) or deleted (D), and empty turns
are inserted (I), at the least total cost. What the rest of a conversation costs from
each place in the pattern is a vector of four numbers. Less their minimum, only a few
such vectors exist. So tables made once hold what each possible block of four rows
turns each vector into (the method of the Four Russians), and a conversation is
costed a block at a time, from its end. Then the blocks are expanded from their end
again, in order, to read off the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwatch.llm.common import pick, text_or_empty

RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; the last of a truncated row that stays
WHITE_SPACE = " \t\n\x0b\f\r"
BLOCK = 4

# Places in the pattern: nothing yet, after the system turn, after a user turn, after an
# assistant turn. Each but the first entry is a role's initial and the place it leads to.
TURNS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
FITTING = [("user", 2), ("user", 2), ("assistant", 3), ("user", 2)]  # for R and I
FINISH = (0, 2 * INSERT, INSERT, 0)  # what completes the pattern at the end

# A row's symbol is its initial's place here plus 4 for each fault before its own.
INITIALS = "sua"  # any other is 3
CLEAN, CUT, BLANK, REPEATED = range(4)
SYMBOLS = 16


def _step(rest: tuple[int, ...], symbol: int) -> tuple[list[int], list[tuple[str, int]]]:
    """Costs from each place when a row precedes what costs ``rest``, and the edits up to
    and with that row, the least in ASCII order of the cheapest, with the place they lead to."""
    fault, initial = symbol // 4, (INITIALS + " ")[symbol % 4]
    stay = TRUNCATED if fault == CUT else 0
    options = []
    for place, (_, fitting) in enumerate(FITTING):
        found = {"D": (DELETE + rest[place], place)}
        if fault in (CLEAN, CUT):
            found["R"] = (RETYPE + stay + rest[fitting], fitting)
            if initial in TURNS[place]:
                found["K"] = (stay + rest[TURNS[place][initial]], TURNS[place][initial])
        options.append(found)
    costs = [min(cost for cost, _ in found.values()) for found in options]
    for _ in FITTING:
        costs = [min(cost, INSERT + costs[to]) for cost, (_, to) in zip(costs, FITTING)]
    moves = []
    for place in range(len(FITTING)):
        edits, target = "", None
        while target is None:
            inserted = {"I": (INSERT + costs[FITTING[place][1]], None)}
            letter, target = min((letter, to) for letter, (cost, to) in (options[place] | inserted).items()
                                 if cost == costs[place])
            edits += letter
            place = FITTING[place][1] if letter == "I" else place
        moves.append((edits, target))
    return costs, moves


@cache
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list]:
    """For each vector and symbol, then for each vector and block of symbols: the
    vector before it and the cost that it adds to all places. Last, the edits."""
    vectors, after, added, moves = [FINISH], [], [], []
    for rest in vectors:  # grows while it is read
        steps = [_step(rest, symbol) for symbol in range(SYMBOLS)]
        lower = [tuple(cost - min(costs) for cost in costs) for costs, _ in steps]
        vectors += [v for v in dict.fromkeys(lower) if v not in vectors]
        after.append([vectors.index(v) for v in lower])
        added.append([min(costs) for costs, _ in steps])
        moves.append([found for _, found in steps])
    after, added = np.array(after), np.array(added)
    block, cost = after, added
    for _ in range(BLOCK - 1):  # one more symbol in front
        cost = (added[block] + cost[:, :, None]).transpose(0, 2, 1).reshape(len(after), -1)
        block = after[block].transpose(0, 2, 1).reshape(len(after), -1)
    return after, added, block, cost, [vectors, moves]


def cheapest_edits(symbols: np.ndarray) -> tuple[str, int]:
    """The edits of a conversation's rows and their total cost. Of equally cheap ones,
    the least in ASCII order."""
    after, added, block_after, block_added, (vectors, moves) = tables()
    head = len(symbols) % BLOCK
    blocks = symbols[head:].reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK)[::-1]
    borders, total = [0], 0
    for block in blocks[::-1].tolist():
        total += int(block_added[borders[-1], block])
        borders.append(int(block_after[borders[-1], block]))

    edits, place = [], 0
    starts = [0] * (head > 0) + list(range(head, len(symbols), BLOCK))
    if head:
        borders.append(-1)  # the rows before the first whole block have no table
    for start in starts:
        borders.pop()
        part = symbols[start:head if start < head else start + BLOCK].tolist()
        inner = [borders[-1]]
        for symbol in part[::-1]:
            inner.append(int(after[inner[-1], symbol]))
            total += int(added[inner[-2], symbol]) if start < head else 0
        if start == 0:
            total += vectors[inner[-1]][0]
        for symbol, rest in zip(part, inner[-2::-1]):
            letters, place = moves[rest][symbol][place]
            edits.append(letters)
    return "".join(edits) + "I" * (FINISH[place] // INSERT), total


PLAN = ("edits string, cost long, gaps long, blank long, duplicate long, truncated long, "
        "illegal long")


def _legal_pairs() -> np.ndarray:
    legal = np.zeros((4, 4), bool)
    for pair in ("su", "ua", "au"):
        legal[INITIALS.index(pair[0]), INITIALS.index(pair[1])] = True
    return legal


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Batches cut where the column ``id`` changes."""
    for batch in batches:
        if batch.num_rows:
            runs, start = pc.run_end_encode(batch.column("id")), 0
            for end, value in zip(runs.run_ends.to_pylist(), runs.values.to_pylist()):
                yield value, batch.slice(start, end - start)
                start = end


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plans of conversations whose rows come in order, a byte held for each row."""
    legal = _legal_pairs()
    names = ["id", *[column.split()[0] for column in PLAN.split(", ")]]

    def finished(value, symbols: bytearray, turns: tuple) -> tuple:
        codes = np.frombuffer(bytes(symbols), np.uint8).astype(np.int64)
        faults = np.bincount(codes // 4, minlength=4)
        edits, cost = cheapest_edits(codes)
        lowest, highest, distinct = turns
        gaps = highest - lowest + 1 - distinct if distinct else 0
        illegal = (~legal[codes[:-1] % 4, codes[1:] % 4]).sum()
        return (value, edits, cost, gaps, int(faults[BLANK]), int(faults[REPEATED]), int(faults[CUT]),
                int(illegal))

    def plans() -> Iterator[tuple]:
        current, symbols, turns, last = object(), None, None, None
        for value, rows in _runs(batches):
            if symbols is None or value != current:
                if symbols is not None:
                    yield finished(current, symbols, turns)
                current, symbols, turns, last = value, bytearray(), (0, 0, 0), None
            for turn, role, digest, symbol, later in zip(*[c.to_pylist() for c in rows.columns[1:]]):
                if symbol // 4 != BLANK and (later or last == (turn, role, digest)):
                    symbol = symbol % 4 + 4 * REPEATED
                symbols.append(symbol)
                last = (turn, role, digest)
                if turn is not None and (not turns[2] or turn != turns[1]):
                    turns = (turns[0] if turns[2] else turn, turn, turns[2] + 1)
        if symbols is not None:
            yield finished(current, symbols, turns)

    yield from _batches(plans(), names)


def _batches(rows: Iterator[tuple], names: list[str], size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``size`` characters of text."""
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += 100 + sum(len(value) for value in row if isinstance(value, str))
        if length > size:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], names=names)
            held, length = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], names=names)


def _turns(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The columns ``id``, ``turn``, ``role``, ``digest`` and ``text``."""
    return pick(rows, id=id_col, turn=turn_col, role=role_col, text=text_col).select(
        "id", F.col("turn").cast("long").alias("turn"), text_or_empty("role").alias("role"),
        F.md5(text_or_empty("text").cast("binary")).alias("digest"), text_or_empty("text").alias("text"))


ORDER = ["turn", "role", "digest"]


def plan_repairs(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each conversation: ``id``, the ``edits`` that repair it (see the module),
    their ``cost``, and its faults.

    ``gaps`` counts turn numbers missing between the first and the last. Each row counts
    under its first fault: ``blank`` (nothing but white space), ``duplicate`` (role and text
    were there before) or ``truncated`` (the last character isn't one of ``.!?``). ``illegal``
    counts neighbours whose roles don't follow each other.

    Rows are taken by turn, null first; those of one turn by role, then in a fixed order. A
    null role or text counts as empty. Rows without an id form one conversation. An empty
    table gives no rows. A conversation passes through one task, which holds a byte for each
    row of it, as its edits do.
    """
    visible = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = (F.when(visible == "", BLANK)
             .when(F.substring(visible, -1, 1).isin(".", "!", "?"), CLEAN).otherwise(CUT))
    initial = F.substring("role", 1, 1)
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    marked = (_turns(rows, id_col, turn_col, role_col, text_col)
              .select("id", *ORDER, (place + 4 * fault).alias("symbol")))
    when = F.struct(F.col("turn").isNotNull(), "turn")
    first = marked.groupBy(F.col("id").alias("of"), F.col("role").alias("by"),
                           F.col("digest").alias("says")).agg(F.min(when).alias("first"))
    same = (F.col("id").eqNullSafe(F.col("of")) & (F.col("role") == F.col("by"))
            & (F.col("digest") == F.col("says")))
    ordered = (marked.join(first, same).select("id", *ORDER, "symbol", (when > F.col("first")).alias("later"))
               .repartition("id").sortWithinPartitions("id", *ORDER))
    id_type = marked.schema["id"].dataType.simpleString()
    return ordered.mapInArrow(_plan, f"id {id_type}, {PLAN}")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns of conversations whose plan comes first, then their rows in order."""

    def repaired() -> Iterator[tuple]:
        edits, at, place, number, current = "", 0, 0, 0, None

        def inserted() -> Iterator[tuple]:
            nonlocal at, place, number
            while edits[at:at + 1] == "I":
                role, place = FITTING[place]
                at, number = at + 1, number + 1
                yield current, number, "I", role, ""

        for value, rows in _runs(batches):
            for plan, role, text in zip(*[rows.column(c).to_pylist() for c in ("edits", "role", "text")]):
                if plan is not None:
                    yield from inserted()  # those that end the conversation before
                    edits, at, place, number, current = plan, 0, 0, 0, value
                    continue
                yield from inserted()
                edit, at = edits[at], at + 1
                if edit != "D":
                    if edit == "R":
                        role, place = FITTING[place]
                    else:
                        place = TURNS[place][role[0]]
                    number += 1
                    yield current, number, edit, role, text
        yield from inserted()

    yield from _batches(repaired(), ["id", "number", "edit", "role", "text"])


def repaired_turns(rows: DataFrame, plans: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The conversations after the edits of ``plan_repairs``: ``id``, ``number`` from 1 on,
    ``edit``, ``role`` and ``text``. Each conversation lies in order in one partition."""
    turns = _turns(rows, id_col, turn_col, role_col, text_col).withColumn("edits", F.lit(None).cast("string"))
    both = turns.unionByName(plans.select("id", "edits"), allowMissingColumns=True)
    ordered = both.repartition("id").sortWithinPartitions("id", F.desc_nulls_last("edits"), *ORDER)
    id_type = turns.schema["id"].dataType.simpleString()
    return ordered.mapInArrow(_repair, f"id {id_type}, number long, edit string, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        current, state = None, None
        for value, rows in _runs(batches):
            for number, role, text in zip(*[rows.column(c).to_pylist() for c in ("number", "role", "text")]):
                if number == 1:
                    if state:
                        yield current, state.hexdigest()
                    current, state = value, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
        if state:
            yield current, state.hexdigest()

    yield from _batches(digests(), ["id", "sha256"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text`` as ``repaired_turns`` gives them,
    read in one pass. Conversations without turns have no row."""
    id_type = turns.schema["id"].dataType.simpleString()
    return turns.mapInArrow(_digest, f"id {id_type}, sha256 string")
