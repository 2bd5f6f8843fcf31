"""Repair of conversations whose turns are missing, repeated, empty or out of order.

A sound conversation is an optional system turn and then user and assistant turns in pairs.
Turns can be kept, given the other role or deleted, and missing turns inserted, at the least
total cost. The dynamic program runs over each conversation's rows as they stream by, and never
holds a conversation in memory:

* Rows are dealt out by conversation and read last turn first. For every point that the repaired
  conversation may have reached, the program notes the best next edit. These backpointers take
  one byte a row, and Spark sorts and spills them with their rows.
* Read first turn first, the rows then only follow their backpointers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RETYPE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
"""Costs of a changed role, a deleted turn, an inserted turn, and a kept turn that breaks off."""
FAULTS = ["blank", "duplicate", "truncated"]
EDITS = "DIKR"
"""Delete, insert (before this row), keep, change the role: first come, first served among equals."""

_WHITE = " \t\n\v\f\r"
# Points of a repaired conversation: nothing yet, after system, after user, after assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_POINTS = range(4)
_WANTED = [_USER, _USER, _ASSISTANT, _USER]
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_CLOSING = [(), (_USER, _ASSISTANT), (_ASSISTANT,), ()]


def _after(point: int, initial: str) -> int | None:
    """The point reached by a turn whose role starts with ``initial``, if one may follow."""
    if initial == "s":
        return _SYSTEM if point == _START else None
    return _WANTED[point] if initial == "ua"[_WANTED[point] - _USER] else None


@lru_cache(maxsize=1 << 16)
def _best_edits(initial: str, fault: str | None, later: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """Best edits at a row, two bits per point, and the cost from each point to the end.

    ``later`` has the costs after the row. Costs are relative to the smallest one, so few
    different arguments occur.
    """
    broken = UNFINISHED * (fault == "truncated")
    options = []
    for point in _POINTS:
        costs = {"D": DELETE + later[point]}
        if fault not in ("blank", "duplicate"):
            after = _after(point, initial)
            if after is not None:
                costs["K"] = broken + later[after]
            costs["R"] = RETYPE + broken + later[_WANTED[point]]
        options.append(costs)
    for _ in range(2):  # a row needs at most two turns in front of it
        best = [min(costs.values()) for costs in options]
        for point, costs in enumerate(options):
            costs["I"] = INSERT + best[_WANTED[point]]
    code = 0
    for point, costs in enumerate(options):
        code |= EDITS.index(min(EDITS, key=lambda e: costs.get(e, 1 << 30))) << 2 * point
    best = [min(costs.values()) for costs in options]
    return code, tuple(b - min(best) for b in best)


def _backward(batches: Iterator[pa.RecordBatch]):
    """Add ``edits`` and ``last`` to rows that arrive last turn first."""
    conversation, later = object(), ()
    for batch in batches:
        codes, last = bytearray(), []
        for key, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("id", "initial", "fault"))):
            last.append(key != conversation)
            if last[-1]:
                conversation, later = key, tuple(INSERT * len(turns) for turns in _CLOSING)
            code, later = _best_edits(initial, fault, later)
            codes.append(code)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(codes, pa.int32()), pa.array(last, pa.bool_())],
            names=[*batch.schema.names, "edits", "last"])


def _forward(batches: Iterator[pa.RecordBatch]):
    """Follow the backpointers of rows that arrive first turn first."""
    point = _START
    for batch in batches:
        source, edits, roles, costs, inserted = [], [], [], [], []

        def add(row: int, edit: str, role: str | None, cost: int):
            source.append(row)
            edits.append(edit)
            roles.append(role)
            costs.append(cost)
            inserted.append(edit == "I")

        columns = (batch.column(c).to_pylist() for c in ("initial", "fault", "role", "edits", "last"))
        for row, (initial, fault, role, code, last) in enumerate(zip(*columns)):
            while (edit := EDITS[code >> 2 * point & 3]) == "I":
                point = _WANTED[point]
                add(row, "I", _ROLES[point], INSERT)
            if edit == "D":
                add(row, "D", role, DELETE)
            else:
                point = _after(point, initial) if edit == "K" else _WANTED[point]
                add(row, edit, role if edit == "K" else _ROLES[point],
                    RETYPE * (edit == "R") + UNFINISHED * (fault == "truncated"))
            if last:
                for point in _CLOSING[point]:
                    add(row, "I", _ROLES[point], INSERT)
                point = _START
        taken = pa.array(source, pa.int64())
        own = pa.array([None if new else row for row, new in zip(source, inserted)], pa.int64())
        text = batch.column("text").take(own)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(taken), batch.column("turn").take(own), batch.column("role").take(own),
             batch.column("fault").take(own), pa.array(edits, pa.string()), pa.array(costs, pa.int32()),
             pa.array(roles, pa.string()), text.fill_null("")],
            names=["id", "turn", "old_role", "fault", "edit", "cost", "role", "text"])


def _marked(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Rows dealt out by conversation, each with its first fault and its role's initial."""
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).repartition("id")
    copy = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn"))
    content = F.rtrim("text", F.lit(_WHITE))
    fault = (F.when(content == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(content, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return rows.withColumn("copy", copy).withColumn("fault", fault).withColumn("initial", F.substring("role", 1, 1))


def _planned(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Rows in order, with the best edits from every point."""
    rows = _marked(turns, id_col, turn_col, role_col, text_col)
    order = ["id", "turn", "role", "text", "copy"]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    rows = rows.sortWithinPartitions(*[F.desc_nulls_last(c) for c in order])
    return rows.mapInArrow(_backward, f"{columns}, edits int, last boolean").sortWithinPartitions(*order)


def _schema(turns: DataFrame, id_col: str, turn_col: str) -> tuple[str, str]:
    return tuple(turns.select(F.col(c)).schema[0].dataType.simpleString() for c in (id_col, turn_col))


def repair_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Every turn of the repaired conversations, and every deleted one, in order within a task.

    Columns: ``id``, ``turn`` (null if inserted), ``old_role``, ``fault`` (null, blank, duplicate or
    truncated), ``edit`` (K kept, R role changed, D deleted, I inserted), ``cost``, ``role`` and ``text``.
    The repaired conversations are the rows whose ``edit`` isn't D.

    Rows are taken in the order of ``turn_col`` (nulls first), ties by role and text. A null role or
    text counts as an empty one; no turn may keep a role other than system, user and assistant, told
    by its first letter. Rows without an id form one conversation. Other columns are ignored.
    """
    id_type, turn_type = _schema(turns, id_col, turn_col)
    return _planned(turns, id_col, turn_col, role_col, text_col).mapInArrow(
        _forward, f"id {id_type}, turn {turn_type}, old_role string, fault string, edit string, cost int, "
        "role string, text string")


class _Report:
    """Running totals of one conversation."""

    def __init__(self, key):
        self.key = key
        self.faults = dict.fromkeys(FAULTS, 0)
        self.turns: list = []  # smallest, largest
        self.distinct = self.illegal = self.cost = 0
        self.before: str | None = None
        self.edits = bytearray()
        self.text = hashlib.sha256()
        self.kept = False

    def add(self, turn, old_role, fault, edit, cost, role, text):
        self.cost += cost
        self.edits += edit.encode()
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn not in self.turns[1:]:
                self.distinct += 1
                self.turns = [*self.turns[:1], turn] if self.turns else [turn, turn]
            self.illegal += self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au")
            self.before = old_role[:1]
        if edit != "D":
            self.text.update(f"{chr(10) * self.kept}{role}:{text}".encode())
            self.kept = True

    def row(self) -> tuple:
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return (self.key, gaps, *self.faults.values(), self.illegal, self.cost, self.edits.decode(), self.text.hexdigest())


def _report_batches(batches: Iterator[pa.RecordBatch], id_type: pa.DataType | None = None):
    report = None
    for batch in _forward(batches):
        done = []
        columns = (batch.column(c).to_pylist() for c in ("turn", "old_role", "fault", "edit", "cost", "role", "text"))
        for key, *values in zip(batch.column("id").to_pylist(), *columns):
            if report is None or key != report.key:
                done += [report.row()] if report else []
                report = _Report(key)
            report.add(*values)
        id_type = batch.schema.field("id").type
        yield _report_batch(done, id_type)
    if report:
        yield _report_batch([report.row()], id_type)


def _report_batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
    names = ["id", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"]
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def repair_reports(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """One row per conversation: what was wrong with it and how ``repair_turns`` mends it.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` the rows by their
    first fault; ``illegal`` the neighbours that may not follow each other; ``cost`` is that of all edits,
    ``audit`` their letters in order, and ``repaired_sha256`` the hash of the repaired ``role:text`` lines.
    """
    id_type, _ = _schema(turns, id_col, turn_col)
    counts = ", ".join(f"{c} long" for c in ["gaps", *FAULTS, "illegal", "cost"])
    return (_planned(turns, id_col, turn_col, role_col, text_col)
            .mapInArrow(_report_batches, f"id {id_type}, {counts}, audit string, repaired_sha256 string")
            .withColumnRenamed("id", id_col))
