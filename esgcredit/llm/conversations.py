"""Repairs the structure of chat conversations at the least cost.

A sound conversation is empty or has an optional system turn and then user and
assistant turns in pairs.  Blank and repeated turns must go; other turns may stay,
change their role or go, and empty turns may be added.  Among the cheapest repairs
the one whose edits read first in ASCII order is taken.

Turns are brought in order by one distributed sort, so a huge conversation spans many
tasks.  To choose its edits, a task reads one byte for each of its turns.  It keeps the
least remaining costs only at every square-root-th turn, and computes those in
between again while it walks forward.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from esgcredit.llm.store import stored

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLANK, DUPLICATE, CUT = 1, 2, 3  # faults of a turn

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_NEXT = (2, 2, 3, 2)
_KEEP = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
_END = (0, math.inf, math.inf, 0)
_INITIALS = "?sua"


def _insert(costs: list[float]) -> list[float]:
    """Costs if turns may be added first; two more turns never pay."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[_NEXT[q]]) for q, c in enumerate(costs)]
    return costs


def _edits(turn: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of the edits of one turn."""
    fault, initial = turn >> 2 & 3, _INITIALS[turn & 3]
    yield "D", DELETE, state
    if fault not in (BLANK, DUPLICATE):
        more = TRUNCATED if fault == CUT else 0
        if (initial, state) in _KEEP:
            yield "K", more, _KEEP[initial, state]
        yield "R", REROLE + more, _NEXT[state]


_STEPS = {turn: [[*_edits(turn, state)] for state in range(4)] for turn in range(16)}


def _before(turn: int, after: list[float]) -> list[float]:
    return _insert([min(cost + after[q] for _, cost, q in edits) for edits in _STEPS[turn & 15]])


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters (Delete, Insert, Keep, Rerole) of the best repair; see ``_coded`` for ``turns``."""
    n = len(turns)
    block = max(1, math.isqrt(n))
    costs = _insert(list(_END))
    checkpoints = {n: costs}
    for k in range(n - 1, -1, -1):
        costs = _before(turns[k], costs)
        if k % block == 0:
            checkpoints[k] = costs
    total, state, letters = int(costs[0]), 0, []
    for start in range(0, n + 1, block):
        end = min(start + block, n)
        part = [checkpoints[end]]
        for k in range(end - 1, start, -1):
            part.append(_before(turns[k], part[-1]))
        part = [checkpoints[start], *part[::-1]] if end > start else part
        for k in range(start, end + (end == n)):
            left = part[k - start]
            while True:
                options = [(letter, q) for letter, cost, q in (_STEPS[turns[k] & 15][state] if k < n else ())
                           if cost + part[k - start + 1][q] == left[state]]
                if INSERT + left[_NEXT[state]] == left[state]:
                    options.append(("I", _NEXT[state]))
                if not options:  # only at the end of a sound conversation
                    break
                letter, state = min(options)
                letters.append(letter)
                if letter != "I":
                    break
        if end == n:
            break
    return total, "".join(letters)


def _ordered(turns: DataFrame) -> DataFrame:
    """Stored turns with ``pos``, which grows by conversation, turn (null first), role and text."""
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    return stored(turns.select("conv_id", "turn", "role", "text").orderBy(*order).withColumn("pos", F.monotonically_increasing_id()), "turns")


def _coded(turns: DataFrame) -> DataFrame:
    """``conv_id, pos, turn, code``: the role's initial (2 bits), the fault (2 bits), whether the
    roles of this turn and the last don't follow each other, and whether the turn number is new."""
    text = F.coalesce("text", F.lit(""))
    same = F.md5(F.concat_ws(":", F.octet_length(F.coalesce("role", F.lit(""))), F.col("role").isNull().cast("string"), "role", F.col("text").isNull().cast("string"), "text"))
    light = turns.select("conv_id", "pos", "turn", F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("initial"), same.alias("same"),
                         text.rlike(r"[^\x20\x09-\x0D]").alias("filled"), text.rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("ended"))
    # The first of equal turns is found by partial aggregation, so a much repeated one loads no task.
    firsts = light.groupBy("conv_id", "same").agg(F.min("pos").alias("pos")).select("pos", F.lit(True).alias("first"))
    light = light.join(firsts, "pos", "left")
    fault = F.when(~F.col("filled"), BLANK).when(F.col("first").isNull(), DUPLICATE).when(~F.col("ended"), CUT).otherwise(0)
    order = Window.partitionBy("conv_id").orderBy("pos")
    pair = F.concat(F.lag("initial").over(order), "initial")
    last = F.lag("turn").over(order)
    number = F.greatest(F.instr(F.lit("sua"), F.col("initial")), F.lit(0)) * (F.col("initial") != "").cast("int")
    return light.select("conv_id", "pos", "turn", (
        number + 4 * fault + 16 * F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).cast("int")
        + 32 * (F.col("turn").isNotNull() & (last.isNull() | (last != F.col("turn")))).cast("int")).cast("int").alias("code"))


def _changes(column: pa.Array) -> np.ndarray:
    """Rows at which a new value starts."""
    codes = column.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.diff(codes, prepend=codes[0] - 1))


def find_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation with turns: its faults and the cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Columns: ``gaps`` (missing
    turn numbers), ``blank``, ``duplicate``, ``truncated`` (turns by their first fault),
    ``illegal`` (neighbours whose roles don't follow each other), ``cost`` and ``audit``
    (letters of the edits in order).  Null turn numbers come first and count in no gap;
    null texts are blank; turns with equal numbers go by role and text.  Rows without
    ``conv_id`` form one conversation; other columns are ignored.
    """
    return _repairs(_ordered(turns))


def _repairs(ordered: DataFrame) -> DataFrame:
    kind = ordered.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def summary(conv: pa.Scalar, codes: bytearray, low: int | None, high: int | None) -> tuple:
        flags = np.frombuffer(codes, np.uint8)
        fault = np.bincount(flags >> 2 & 3, minlength=4)
        gaps = 0 if low is None else int(high - low + 1 - np.count_nonzero(flags & 32))
        return conv, gaps, *map(int, fault[1:]), int(np.count_nonzero(flags & 16)), *cheapest_edits(bytes(codes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            done, codes, numbers = [], batch["code"].to_numpy().astype(np.uint8), batch["turn"]
            starts = _changes(batch["conv_id"])
            for a, b in zip(starts, [*starts[1:], batch.num_rows]):
                conv, known = batch["conv_id"][int(a)].as_py(), numbers.slice(a, b - a).drop_null()
                if held is None or held[0] != conv:
                    if held:
                        done.append(summary(*held))
                    held = [conv, bytearray(), None, None]
                held[1] += codes[a:b].tobytes()
                if len(known):
                    held[2] = known[0].as_py() if held[2] is None else held[2]
                    held[3] = known[-1].as_py()
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), kinds(batch))], names)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(summary(*held), kinds(batch))], names)

    def kinds(batch: pa.RecordBatch) -> list[pa.DataType]:
        return [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string()]

    # The window above has brought each conversation's turns together and in order.
    return _coded(ordered).select("conv_id", "turn", "code").mapInArrow(
        run, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``find_repairs`` and the repaired turns: ``conv_id, place, role, text``.

    ``place`` counts the turns of a conversation from 0.  The rows of a conversation
    follow each other in one partition.
    """
    ordered = _ordered(turns)
    repairs = stored(_repairs(ordered), "repairs")
    kind = ordered.schema["conv_id"].dataType.simpleString()
    heads = repairs.select("conv_id", F.lit(-1).cast("long").alias("pos"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    rows = heads.union(ordered.select("conv_id", "pos", "role", "text")).repartition("conv_id").sortWithinPartitions("conv_id", "pos")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, state, conv = "", 0, 0, 0, None
        for batch in batches:
            out = []

            def add(role: str | None, text: str | None) -> None:
                nonlocal place
                out.append((conv, place, role, text))
                place += 1

            for key, pos, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "pos", "role", "text"))):
                if pos < 0:
                    audit, at, place, state, conv = text, 0, 0, 0, key
                else:
                    if audit[at] == "K":
                        state = _KEEP[role[0], state]
                        add(role, text)
                    elif audit[at] == "R":
                        state = _NEXT[state]
                        add("user" if state == 2 else "assistant", text)
                    at += 1
                while at < len(audit) and audit[at] == "I":
                    state, at = _NEXT[state], at + 1
                    add("user" if state == 2 else "assistant", "")
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()])],
                                             ["conv_id", "place", "role", "text"])

    return repairs, rows.mapInArrow(run, f"conv_id {kind}, place long, role string, text string")


def text_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of the lines ``role:text`` of repaired turns.

    The lines are hashed as they come, so no conversation is held as a whole.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest, id_type = None, None, None
        for batch in batches:
            done, id_type = [], batch.schema.field("conv_id").type
            for key, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = key, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role or ''}:{text or ''}".encode())
            if done:
                yield _pairs(done, id_type)
        if digest:
            yield _pairs([(conv, digest.hexdigest())], id_type)

    def _pairs(done: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        ids, digests = zip(*done)
        return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired texts for each conversation."""
    repairs, repaired = repair_conversations(turns)
    digests = text_digests(repaired)
    nothing = F.sha2(F.lit(""), 256)
    return repairs.join(digests, repairs.conv_id.eqNullSafe(digests.conv_id), "left").select(
        *[repairs[c] for c in repairs.columns], F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))
