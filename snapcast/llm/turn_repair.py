"""Repairing conversations with the cheapest edits, so that user and assistant take turns.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Turns can be kept, given the other role, deleted or inserted. Blank turns
and repeats of an earlier turn are always deleted; a turn that breaks off costs a little to keep.

The edits are found by divide and conquer: costs of the four states a conversation can be in
(nothing yet, system, user or assistant spoke last) run forwards through the first half and
backwards through the second, and meet at the cheapest state between them. Each half is then
solved alike. That takes one byte a turn in memory, so conversations may be long.

- Null roles and texts count as empty; a null conv_id is a conversation of its own.
- Turns are taken by number, nulls first, then by role and text.
- A role without a first letter can't be kept, as no place fits it.
- Repeated rows are repeats of a turn. Empty tables give no rows; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF = 1  # for leaving in a turn that breaks off

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or assistant turn is added where one fits.
ADDED = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}

#: One letter stands for each turn: the first of its role, upper case if it breaks off, or one of these.
OTHER, BLANK, REPEAT, END = "xbd$"

SPACE = r"\x20\x09-\x0D"
ORDER = ["turn", "role", "head", "digest"]


def _moves(letter: str) -> list[tuple[int, int, int, str]]:
    """(from, to, cost, edits) for each way from state to state over one turn: up to two
    insertions before it, then its own edit. At the end only insertions remain."""
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state, cost, edits = start, 0, ""
        for _ in range(3):
            if letter == END:
                options = [(NOTHING, 0, "")] if state in (NOTHING, ASSISTANT) else []
            else:
                options = [(state, COST[DELETE], DELETE)]
                if letter not in (BLANK, REPEAT):
                    more = CUT_OFF if letter.isupper() else 0
                    options.append((ADDED[state], COST[REROLE] + more, REROLE))
                    if (state, letter.lower()) in KEPT:
                        options.append((KEPT[state, letter.lower()], COST[KEEP] + more, KEEP))
            for to, more, edit in options:
                way = (cost + more, edits + edit)
                found[start, to] = min(found.get((start, to), way), way)
            state, cost, edits = ADDED[state], cost + COST[INSERT], edits + INSERT
    return [(a, b, cost, edits) for (a, b), (cost, edits) in found.items()]


MOVES = {letter: _moves(letter) for letter in "suaxSUAXbd$"}


def _forwards(letters: str, start: int) -> dict[int, tuple[int, int]]:
    """For each state reached: the lowest cost, and the rank of its edits among those of all
    states in the order of letters. No turn's edits are the start of another's, so ranks carry over."""
    best = {start: (0, 0)}
    for letter in letters:
        reached: dict[int, tuple[int, int, str]] = {}
        for a, b, cost, edits in MOVES[letter]:
            if a in best:
                way = (best[a][0] + cost, best[a][1], edits)
                if b not in reached or way < reached[b]:
                    reached[b] = way
        best = {s: (reached[s][0], rank) for rank, s in enumerate(sorted(reached, key=lambda s: reached[s][1:]))}
    return best


def _backwards(letters: str, end: int) -> dict[int, int]:
    """The lowest cost from each state to ``end``."""
    best = {end: 0}
    for letter in reversed(letters):
        reached: dict[int, int] = {}
        for a, b, cost, _ in MOVES[letter]:
            if b in best:
                reached[a] = min(reached.get(a, best[b] + cost), best[b] + cost)
        best = reached
    return best


@lru_cache(maxsize=4096)
def _edits(letters: str, start: int, end: int) -> str:
    if len(letters) == 1:
        return next(edits for a, b, _, edits in MOVES[letters] if (a, b) == (start, end))
    half = len(letters) // 2
    left, right = _forwards(letters[:half], start), _backwards(letters[half:], end)
    meet = min((s for s in left if s in right), key=lambda s: (left[s][0] + right[s], left[s][1]))
    return _edits(letters[:half], start, meet) + _edits(letters[half:], meet, end)


def cheapest_edits(letters: str) -> str:
    """The cheapest edits of a conversation; of equally cheap ones, the first in the alphabet."""
    return _edits(letters + END, NOTHING, NOTHING)


def cost_of(letters: str, edits: str) -> int:
    kept = zip(letters, edits.replace(INSERT, ""))
    return sum(COST[e] for e in edits) + sum(CUT_OFF for letter, e in kept if letter.isupper() and e != DELETE)


def _plain(turns: DataFrame) -> DataFrame:
    """The turns with what they are ordered by. Long texts are ordered by their beginnings, then a hash."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return rows.withColumns({"head": F.substring("text", 1, 32), "digest": F.unhex(F.sha2("text", 256))})


def _together(rows: DataFrame, order: list[str]) -> DataFrame:
    """Each conversation's rows in one partition, in order."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _stream(rows: DataFrame, run: Callable, schema: str) -> DataFrame:
    """``run`` over the rows of each conversation, which stand together. Rows are read and
    written as a stream, as tuples; conv_id is put before what ``run`` yields."""
    out_schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(schema)])
    columns = to_arrow_schema(out_schema)

    def pack(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), columns)], schema=columns)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out, size = [], 0
        for conv, group in groupby(given, itemgetter(0)):
            for row in run(group):
                out.append((conv, *row))
                size += 100 + sum(len(v) for v in row if isinstance(v, str))
                if size > 4_000_000:
                    yield pack(out)
                    out, size = [], 0
        if out:
            yield pack(out)

    return rows.mapInArrow(task, out_schema)


def _audit(turns: Iterable[tuple]) -> Iterator[tuple]:
    letters, roles, before = [], [], None
    first = last = turn_before = None
    distinct = 0
    for _, turn, role, _, digest, letter, initial in turns:
        if (turn, role, digest) == before and letter != BLANK:
            letter = REPEAT
        before = (turn, role, digest)
        letters.append(letter)
        roles.append(initial)
        if turn is not None and turn != turn_before:
            first, last, turn_before, distinct = turn if first is None else first, turn, turn, distinct + 1
    letters, roles = "".join(letters), "".join(roles)
    edits = cheapest_edits(letters)
    yield (last - first + 1 - distinct if distinct else 0, letters.count(BLANK), letters.count(REPEAT),
           sum(map(letters.count, "SUAX")), sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
           cost_of(letters, edits), edits)


def audits(turns: DataFrame) -> DataFrame:
    """Each conversation's faults and the cheapest edits that repair it.

    ``turns`` has conv_id, turn, role and text. Returns conv_id, gaps (missing turn numbers),
    blank, duplicate, truncated (turns by their first fault), illegal (neighbours that can't
    follow each other), cost, and audit: the edits in order, a letter each.
    """
    text, initial = F.col("text"), F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    rows = _plain(turns).select(
        "conv_id", *ORDER, initial.alias("initial"), (~text.rlike(f"[^{SPACE}]")).alias("blank"),
        (~text.rlike(rf"[.!?][{SPACE}]*\z")).alias("cut"))
    # Only where a text came first is kept for each conversation, so a phrase said all the time is no burden.
    firsts = rows.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d")).agg(
        F.min(F.struct("turn")).alias("first"))
    again = F.struct("turn") > F.col("first")
    rows = rows.join(firsts, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d")))
    letter = F.when(F.col("blank"), BLANK).when(again, REPEAT).when(F.col("cut"), F.upper("initial")).otherwise(F.col("initial"))
    return _stream(
        _together(rows.select("conv_id", *ORDER, letter.alias("letter"), "initial"), ORDER), _audit,
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _apply(rows: Iterable[tuple]) -> Iterator[tuple]:
    rows = iter(rows)
    edits = next(rows)[-1]
    step, state = 0, NOTHING
    for edit in edits:
        role, text = (None, "") if edit == INSERT else itemgetter(3, 6)(next(rows))
        if edit == DELETE:
            continue
        if edit == KEEP:
            state = KEPT[state, role[0]]
        else:
            state = ADDED[state]
            role = "user" if state == USER else "assistant"
        step += 1
        yield step, edit, role, text


def repaired(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, step (from 1), edit, role, text.

    ``found`` is what ``audits`` returned for the same turns. The turns of a conversation
    come together and in order, within one partition.
    """
    rows = _plain(turns).select("conv_id", F.lit(1).alias("kind"), *ORDER, "text")
    # The edits of a conversation come ahead of its turns.
    first = found.select("conv_id", F.lit(0).alias("kind"), *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ORDER],
                         F.col("audit").alias("text"))
    return _stream(_together(rows.union(first), ["kind", *ORDER]), _apply, "step long, edit string, role string, text string")


def _digest(rows: Iterable[tuple]) -> Iterator[tuple]:
    whole = hashlib.sha256()
    for _, step, _, role, text in rows:
        whole.update(f"{chr(10) if step > 1 else ''}{role}:{text}".encode())
    yield (whole.hexdigest(),)


def repair_report(turns: DataFrame) -> DataFrame:
    """``audits`` with repaired_sha256, the hash of each repaired conversation's ``role:text`` lines."""
    found = audits(turns).checkpoint()
    hashes = _stream(repaired(turns, found), _digest, "repaired_sha256 string").withColumnRenamed("conv_id", "c")
    return found.join(hashes, F.col("conv_id").eqNullSafe(F.col("c")), "left").drop("c").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
