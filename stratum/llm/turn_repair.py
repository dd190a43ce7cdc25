"""Conversation structure: the cheapest edits that turn damaged conversations into proper ones.

A proper conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. The edits come from a Viterbi search over the role of the last turn. Its paths
share a tree in which every step counts the steps that continue it; once all of them go through
one step, the edits up to there are certain and leave memory, however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Costs of the edits, and of leaving a truncated turn in.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Edits by their initials, which also order equally cheap repairs.
EDITS = {"D": "delete", "I": "insert", "K": "keep", "R": "rerole"}

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The place after one more turn of a user or an assistant, and the role of that turn.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
#: Inserts that lead from each place to a proper end.
_CLOSING = ("", "II", "I", "")
#: Two inserts and a deletion take any path to where another one can go on, so a path that costs
#: more than this beyond the cheapest has lost.
_HOPELESS = 2 * INSERT + DELETE
#: Rows and characters of one batch of results.
_ROWS, _CHARS = 10_000, 4 << 20


def _kept(place: int, initial: str) -> int | None:
    """The place after keeping a turn with this initial of its role, if it may stand there."""
    if initial == "s":
        return _SYSTEM if place == _START else None
    return _NEXT[place] if initial == _ROLE[_NEXT[place]][0] else None


class _Step:
    """The edits of one turn on some path: inserts before it, and what becomes of the turn."""

    __slots__ = ("before", "edits", "after")

    def __init__(self, before: _Step | None, edits: str) -> None:
        self.before, self.edits, self.after = before, edits, []
        if before is not None:
            before.after.append(self)


def _comes_first(a: _Step, a_edits: str, b: _Step, b_edits: str) -> bool:
    """Whether the path over ``a`` has the lesser edits; both are as long, so only what follows
    their last common step is compared."""
    left, right = [a_edits], [b_edits]
    while a is not b:
        left.append(a.edits)
        right.append(b.edits)
        a, b = a.before, b.before
    return "".join(reversed(left)) < "".join(reversed(right))


class EditSearch:
    """The cheapest edits of one conversation, turn by turn; ties go to the ASCII-least initials."""

    def __init__(self) -> None:
        self.root = _Step(None, "")
        self.paths = {_START: (0, self.root)}

    def add(self, initial: str, fault: str | None) -> Iterator[str]:
        """Take the next turn; yields the edits of turns that have become certain, in order."""
        best: dict[int, tuple[int, _Step, str]] = {}
        penalty = TRUNCATED if fault == "truncated" else 0
        for place, (cost, step) in self.paths.items():
            for inserts in ("", "I", "II"):
                ways = [("D", place, DELETE)]
                if fault not in ("blank", "duplicate"):
                    ways.append(("R", _NEXT[place], REROLE + penalty))
                    kept = _kept(place, initial)
                    if kept is not None:
                        ways.append(("K", kept, penalty))
                for edit, to, price in ways:
                    total, edits = cost + INSERT * len(inserts) + price, inserts + edit
                    known = best.get(to)
                    if known is None or total < known[0] or total == known[0] and _comes_first(step, edits, *known[1:]):
                        best[to] = total, step, edits
                place = _NEXT[place]
        limit = min(total for total, *_ in best.values()) + _HOPELESS
        old = [step for _, step in self.paths.values()]
        self.paths = {to: (total, _Step(step, edits)) for to, (total, step, edits) in best.items() if total <= limit}
        for step in old:
            while not step.after and step.before is not None:
                step.before.after.remove(step)
                step = step.before
        while len(self.root.after) == 1:
            self.root = self.root.after[0]
            self.root.before = None
            yield self.root.edits

    def finish(self) -> Iterator[str]:
        """The edits of the turns left, then the inserts after the last turn."""
        ends = []
        for place, (cost, step) in self.paths.items():
            edits = []
            while step is not self.root:
                edits.append(step.edits)
                step = step.before
            ends.append((cost + INSERT * len(_CLOSING[place]), "".join(reversed(edits)) + _CLOSING[place], edits[::-1], _CLOSING[place]))
        _, _, edits, closing = min(ends)
        yield from edits
        yield closing


class _Editor:
    """Applies the certain edits to the turns that wait for them."""

    def __init__(self, conversation) -> None:
        self.conversation, self.place = conversation, _START
        self.search, self.waiting = EditSearch(), deque()

    def _apply(self, edits: str) -> Iterator[tuple]:
        for edit in edits:
            turn, was, text, fault = (None, None, "", None) if edit == "I" else self.waiting.popleft()
            role = None
            if edit == "K":
                role, self.place = was, _kept(self.place, was[:1])
            elif edit != "D":
                self.place = _NEXT[self.place]
                role = _ROLE[self.place]
            cost = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            yield self.conversation, turn, was, fault, EDITS[edit], cost, role, None if edit == "D" else text

    def add(self, turn, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        # Blank and repeated turns are deleted in any case, so their texts needn't wait.
        self.waiting.append((turn, role, None if fault in ("blank", "duplicate") else text, fault))
        for edits in self.search.add(role[:1], fault):
            yield from self._apply(edits)

    def finish(self) -> Iterator[tuple]:
        for edits in self.search.finish():
            yield from self._apply(edits)


def with_faults(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``id, turn, role, text, fault``: each conversation in one partition, its turns in order.

    One shuffle by conversation serves both the search for repeated turns and the final order.
    """
    rows = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
    ).repartition("id")
    same = Window.partitionBy("id", "hash", "role", "text").orderBy("turn")
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(end == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return (
        rows.withColumn("hash", F.xxhash64("role", "text"))
        .withColumn("copy", F.row_number().over(same))
        .sortWithinPartitions("id", "turn", "role", "text", "copy")
        .select("id", "turn", "role", "text", fault.alias("fault"))
    )


def repair_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """``id, turn, was, fault, edit, cost, role, text``: one row per turn and per inserted turn.

    ``was`` is the role before and ``role`` that after the repair. ``fault`` is the first that
    applies: ``blank`` (nothing but ASCII white space), ``duplicate`` (role and text seen earlier
    in the conversation) or ``truncated`` (the last character isn't one of ``.!?``). ``edit`` is
    ``keep``, ``rerole`` (to user or assistant), ``delete``, which blank and repeated turns always
    are, or ``insert`` (an empty turn of a user or an assistant). The edits of a conversation cost
    as little as possible in all; of equally cheap ones the initials that come first in ASCII win.
    Deleted turns have no role and text afterwards, and inserted ones no turn number.

    Turns go by number, null ones first, then by role and text. Null roles and texts count as
    empty, and rows without a conversation id form one conversation. The rows of a conversation
    follow each other within one partition, in the order of the repaired turns. A task reads them
    as a stream, so that a long conversation takes time but no memory.
    """
    rows = with_faults(turns, id_col, turn_col, role_col, text_col)
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    ddl = f"id {types['id']}, turn {types['turn']}, was string, fault string, edit string, cost long, role string, text string"

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        editor, done, chars, schema = None, [], 0, None

        def batch() -> pa.RecordBatch:
            columns = zip(*done)
            return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)

        for part in batches:
            if schema is None:
                text = [pa.field(n, pa.string()) for n in ("was", "fault", "edit")]
                schema = pa.schema([
                    part.schema.field(0), part.schema.field(1), *text, pa.field("cost", pa.int64()),
                    pa.field("role", pa.string()), pa.field("text", pa.string()),
                ])
            for conversation, *row in zip(*(c.to_pylist() for c in part.columns)):
                if editor is None or editor.conversation != conversation:
                    done += editor.finish() if editor else ()
                    editor = _Editor(conversation)
                done += editor.add(*row)
                chars += len(row[2])
                if done and (len(done) >= _ROWS or chars >= _CHARS):
                    yield batch()
                    done, chars = [], 0
        if editor is not None:
            done += editor.finish()
        if done:
            yield batch()

    return rows.mapInArrow(repair, ddl).withColumnRenamed("id", id_col)


def repair_reports(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation from the rows of :func:`repair_turns`, as they come from there.

    ``gaps`` counts turn numbers missing between the first and the last, ``blank``, ``duplicate``
    and ``truncated`` the faults, and ``illegal`` the neighbours whose roles didn't follow each
    other properly. ``cost`` is that of all edits, ``audit`` their initials in order, and
    ``repaired_sha256`` the digest of the repaired turns, written ``role:text`` on a line each.
    """
    columns = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    rows = repaired.withColumnRenamed(id_col, "id").select("id", "turn", "was", "fault", "edit", "cost", "role", "text")
    id_type = rows.schema["id"].dataType.simpleString()
    ddl = f"id {id_type}, " + ", ".join(f"{c} long" for c in columns[1:7]) + ", audit string, repaired_sha256 string"

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = None
        for batch in batches:
            done = []
            for conversation, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if one is None or one.conversation != conversation:
                    done += [one.row()] if one else []
                    one = _Report(conversation)
                one.add(*row)
            id_type = batch.schema.field(0).type
            if done:
                yield _reports(done, id_type, columns)
        if one is not None:
            yield _reports([one.row()], id_type, columns)

    return rows.mapInArrow(report, ddl).withColumnRenamed("id", id_col)


class _Report:
    """What is known of one conversation while its rows pass by."""

    def __init__(self, conversation) -> None:
        self.conversation, self.faults, self.illegal, self.cost = conversation, Counter(), 0, 0
        self.first = self.last = self.was = None
        self.numbers, self.audit, self.digest, self.turns = 0, [], hashlib.sha256(), 0

    def add(self, turn, was: str | None, fault: str | None, edit: str, cost: int, role: str | None, text: str | None) -> None:
        self.audit.append(edit[0].upper())
        self.cost += cost
        if edit != "insert":
            self.faults[fault] += 1
            self.illegal += self.was is not None and self.was[:1] + was[:1] not in ("su", "ua", "au")
            self.was = was
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.numbers = turn, self.numbers + 1
        if edit != "delete":
            self.digest.update(f"{chr(10) if self.turns else ''}{role}:{text}".encode())
            self.turns += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        faults = [self.faults[f] for f in ("blank", "duplicate", "truncated")]
        return self.conversation, gaps, *faults, self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _reports(rows: list[tuple], id_type: pa.DataType, names: list[str]) -> pa.RecordBatch:
    types = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), types)], names=names)
