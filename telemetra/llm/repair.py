"""Cheapest repair of the structure of conversations, as an audit of edits.

A sound conversation is empty, or an optional system message followed by pairs
of a user's and an assistant's message, none of them blank or repeated. Each
message is kept (``K``), given the role that is due (``R``) or deleted
(``D``), and empty messages may be inserted (``I``). Of the cheapest audits
the least in ASCII order is taken.

The search goes message by message and keeps one audit for each role that the
last message may have. Audits share their beginnings: an :class:`Edit` points to
the one before it, to those 2, 4, 8, ... before it, and holds a rolling hash of
all initials up to itself. Where two audits cost the same, the longest beginning
that they have in common is found by halving jumps, and the initials after it
decide. Equal hashes are checked letter by letter until the audits meet.

Conversations are streamed through the workers, in order. Once all audits
still open agree on a beginning, it is passed on, so that a conversation of any
length needs little memory beyond a short hash of each distinct message.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Further cost of a message that is not deleted although it breaks off.
TRUNCATED_COST = 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: Messages after which settled edits are passed on, and rows of a batch passed on.
SETTLE_EVERY, BATCH_ROWS = 256, 2000

#: Initials of the last message's role, "" at the start, and those that may follow.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
_SPACE = " \t\n\x0b\f\r"
_MASK = (1 << 61) - 1


class Edit:
    """The last edit of an audit, linked to those before it."""

    __slots__ = ("letter", "message", "role", "depth", "hash", "up")

    def __init__(self, before: Edit | None, letter: str, message: int, role: str | None):
        """``message`` is the number of messages read so far; ``role`` is a new role, if any."""
        self.letter, self.message, self.role = letter, message, role
        self.up: list[Edit] = []
        if before is None:
            self.depth = self.hash = 0
            return
        self.depth = before.depth + 1
        self.hash = (before.hash * 1_000_003 + ord(letter)) % _MASK
        up, jump = before, 0
        while up is not None:
            self.up.append(up)
            up = up.up[jump] if jump < len(up.up) else None
            jump += 1

    def at(self, depth: int) -> Edit:
        """The edit of this audit at ``depth``."""
        edit = self
        while edit.depth > depth:
            edit = edit.up[(edit.depth - depth).bit_length() - 1]
        return edit


def _equal(a: Edit, b: Edit) -> bool:
    """Whether two audits of one length have the same letters; compared until they meet."""
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.up[0], b.up[0]
    return True


def _letters(edit: Edit) -> str:
    found = []
    while edit.up:
        found.append(edit.letter)
        edit = edit.up[0]
    return "".join(reversed(found))


def precedes(a: Edit, b: Edit) -> bool:
    """Whether the letters of audit ``a`` come before those of ``b`` in ASCII order."""
    depth = min(a.depth, b.depth)
    x, y = a.at(depth), b.at(depth)
    if x.hash == y.hash:
        if _equal(x, y):
            return a.depth < b.depth
        return _letters(a) < _letters(b)
    for jump in range(len(x.up) - 1, -1, -1):
        if jump < len(x.up) and x.up[jump].hash != y.up[jump].hash:
            x, y = x.up[jump], y.up[jump]
    if x.up[0] is not y.up[0] and not _equal(x.up[0], y.up[0]):
        return _letters(a) < _letters(b)
    return x.letter < y.letter


class Repair:
    """The search for one conversation's cheapest audit."""

    def __init__(self):
        self.read = 0
        self.best: dict[str, tuple[int, Edit]] = {"": (0, Edit(None, "", 0, None))}
        self._insert(self.best)

    def _offer(self, best: dict, state: str, cost: int, before: Edit, letter: str, role: str | None) -> bool:
        known = best.get(state)
        if known and known[0] < cost:
            return False
        edit = Edit(before, letter, self.read, role)
        if known and known[0] == cost and not precedes(edit, known[1]):
            return False
        best[state] = cost, edit
        return True

    def _insert(self, best: dict) -> None:
        """Lets empty messages follow, as long as that is cheaper than what is known."""
        waiting = sorted(best, key=lambda state: best[state][0])
        while waiting:
            state = waiting.pop(0)
            cost, edit = best[state]
            new = "a" if state == "u" else "u"
            if self._offer(best, new, cost + COST[INSERT], edit, INSERT, _ROLES[new]):
                waiting.append(new)

    def add(self, initial: str, fault: str | None) -> None:
        """Reads a message, given by its role's initial and its fault."""
        self.read += 1
        best: dict[str, tuple[int, Edit]] = {}
        more = TRUNCATED_COST if fault == TRUNCATED else 0
        for state, (cost, edit) in self.best.items():
            self._offer(best, state, cost + COST[DELETE], edit, DELETE, None)
            if fault in (BLANK, DUPLICATE):
                continue
            if initial and initial in _FOLLOWS[state]:
                self._offer(best, initial, cost + more, edit, KEEP, None)
            new = "a" if state == "u" else "u"
            self._offer(best, new, cost + more + COST[REROLE], edit, REROLE, _ROLES[new])
        self._insert(best)
        # From any state, a deletion and an insertion at most lead to any other that matters.
        limit = min(cost for cost, _ in best.values()) + COST[DELETE] + 2 * COST[INSERT]
        self.best = {state: found for state, found in best.items() if found[0] <= limit}

    def settled(self, end: bool = False) -> list[Edit]:
        """Edits, in order, that no later message can change; at the ``end``, all others."""
        if end:
            last = None
            for state in ("", "a"):
                found = self.best.get(state)
                if found and (last is None or found[0] < last[0] or (
                        found[0] == last[0] and precedes(found[1], last[1]))):
                    last = found
            shared = last[1]
        else:
            audits = [edit for _, edit in self.best.values()]
            shared = audits[0]
            for other in audits[1:]:
                shared, other = shared.at(min(shared.depth, other.depth)), other.at(min(shared.depth, other.depth))
                while shared is not other:
                    shared, other = shared.up[0], other.up[0]
        passed, edit = [], shared
        while edit.up:
            passed.append(edit)
            edit = edit.up[0]
        if passed and not end:
            self._restart(shared)
        return passed[::-1]

    def _restart(self, root: Edit) -> None:
        """Makes ``root`` the beginning of all audits, so that earlier edits can be forgotten."""
        anew = {root: Edit(None, "", root.message, None)}
        for state, (cost, edit) in self.best.items():
            chain = []
            while edit not in anew:
                chain.append(edit)
                edit = edit.up[0]
            new = anew[edit]
            for old in reversed(chain):
                new = anew[old] = Edit(new, old.letter, old.message, old.role)
            self.best[state] = cost, new


_STEPS = pa.schema([("turn", pa.int64()), ("role", pa.string()), ("fault", pa.string()), ("edit", pa.string()),
                    ("cost", pa.int64()), ("new_role", pa.string()), ("text", pa.string())])


class _Conversation:
    """Turns one conversation's messages into rows of ``_STEPS``."""

    def __init__(self):
        self.search, self.seen, self.held, self.passed = Repair(), set(), {}, 0

    def add(self, turn: int | None, role: str, text: str) -> None:
        last = text.rstrip(_SPACE)[-1:]
        fault = None
        mark = xxhash.xxh3_128_digest(f"{len(role)} {role}{text}".encode())
        if not last:
            fault = BLANK
        elif mark in self.seen:
            fault = DUPLICATE
        elif last not in ".!?":
            fault = TRUNCATED
        self.seen.add(mark)
        self.search.add(role[:1], fault)
        # A message that must go needs no text.
        self.held[self.search.read] = turn, role, fault, None if fault in (BLANK, DUPLICATE) else text

    def steps(self, end: bool) -> Iterator[tuple]:
        for edit in self.search.settled(end):
            if edit.letter == INSERT:
                yield None, None, None, INSERT, COST[INSERT], edit.role, ""
                continue
            turn, role, fault, text = self.held.pop(edit.message)
            deleted = edit.letter == DELETE
            cost = COST[edit.letter] + (TRUNCATED_COST if fault == TRUNCATED and not deleted else 0)
            yield turn, role, fault, edit.letter, cost, None if deleted else edit.role or role, None if deleted else text


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, held, ids, rows = None, None, [], []
    id_type = None

    def batch() -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * len(_STEPS)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, id_type)] + [pa.array(c, t) for c, t in zip(columns, _STEPS.types, strict=True)],
            ["conv_id", *_STEPS.names])

    def settle(end: bool) -> None:
        for step in held.steps(end):
            ids.append(key)
            rows.append(step)

    for messages in batches:
        id_type = messages.schema.field(0).type
        for conv_id, turn, role, text in zip(*(c.to_pylist() for c in messages.columns), strict=True):
            if held is None or conv_id != key:
                if held:
                    settle(True)
                key, held = conv_id, _Conversation()
            held.add(turn, role, text)
            if held.search.read % SETTLE_EVERY == 0:
                settle(False)
            if len(rows) >= BATCH_ROWS:
                yield batch()
                ids, rows = [], []
    if held:
        settle(True)
        yield batch()


def repair_conversations(messages: DataFrame) -> DataFrame:
    """One row per edit: ``conv_id, turn, role, fault, edit, cost, new_role, text``.

    ``messages`` has ``conv_id``, ``turn`` (integer), ``role`` and ``text``;
    other columns are ignored. Messages are taken by turn, nulls first, then by
    role and text. Null roles and texts count as one space. ``turn``, ``role``
    and ``fault`` are the message's own, ``new_role`` and ``text`` those after
    the repair, null where the message is deleted; an inserted message has only
    the latter two. The first of these faults is named: ``blank`` (only white
    space), ``duplicate`` (an earlier message of the conversation has the same role
    and text), ``truncated`` (the last character is not one of ``.!?``). Messages
    without a conversation's id form one conversation.

    Each conversation's rows lie together in one partition, in the order of the
    repaired conversation; :func:`audits` relies on it.
    """
    space = F.lit(" ")
    rows = messages.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                           F.coalesce(F.col("role").cast("string"), space).alias("role"),
                           F.coalesce(F.col("text").cast("string"), space).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions(
        F.col("conv_id"), F.col("turn").asc_nulls_first(), "role", "text")
    kind = dict(messages.dtypes)["conv_id"]
    return ordered.mapInArrow(_repaired, f"conv_id {kind}, turn bigint, role string, fault string, edit string, "
                                         "cost bigint, new_role string, text string")


_COUNTED = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
_AUDITS = pa.schema([*[(name, pa.int64()) for name in _COUNTED], ("audit", pa.string()),
                     ("repaired_sha256", pa.string())])
EMPTY_SHA256 = hashlib.sha256().hexdigest()


class _Summary:
    """Sums up the edits of one conversation."""

    def __init__(self):
        self.counts = dict.fromkeys(_COUNTED, 0)
        self.letters, self.digest, self.messages = [], hashlib.sha256(), 0
        self.turn, self.initial = None, None

    def add(self, turn: int | None, role: str | None, fault: str | None, edit: str, cost: int,
            new_role: str | None, text: str | None) -> None:
        self.letters.append(edit)
        self.counts["cost"] += cost
        if fault:
            self.counts[fault] += 1
        if role is not None:
            if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
                self.counts["illegal"] += 1
            self.initial = role[:1]
        if turn is not None and turn != self.turn:
            # Turns come in order, so each step leaves out those in between.
            self.counts["gaps"] += turn - self.turn - 1 if self.turn is not None else 0
            self.turn = turn
        if new_role is not None:
            self.digest.update(f"{chr(10) if self.messages else ''}{new_role}:{text}".encode())
            self.messages += 1

    def row(self) -> list:
        return [*self.counts.values(), "".join(self.letters), self.digest.hexdigest()]


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, held = None, None

    def batch(ids: list, rows: list, id_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * len(_AUDITS)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, id_type)] + [pa.array(c, t) for c, t in zip(columns, _AUDITS.types, strict=True)],
            ["conv_id", *_AUDITS.names])

    for steps in batches:
        id_type = steps.schema.field(0).type
        ids, rows = [], []
        for conv_id, *step in zip(*(c.to_pylist() for c in steps.columns), strict=True):
            if held is None or conv_id != key:
                if held:
                    ids.append(key)
                    rows.append(held.row())
                key, held = conv_id, _Summary()
            held.add(*step)
        yield batch(ids, rows, id_type)
    if held:
        yield batch([key], [held.row()], id_type)


def audits(repaired: DataFrame) -> DataFrame:
    """One row per conversation of what :func:`repair_conversations` returned, unchanged and in its order.

    ``conv_id``; ``gaps`` (turns left out between the first and the last); the
    number of ``blank``, ``duplicate`` and ``truncated`` messages; ``illegal``
    (neighbouring roles that may not follow each other); the audit's ``cost``; its
    edits' initials as ``audit``; and the SHA-256 of the repaired conversation
    as lines of ``role:text``.
    """
    kind = dict(repaired.dtypes)["conv_id"]
    return repaired.mapInArrow(_summed, f"conv_id {kind}, gaps bigint, blank bigint, duplicate bigint, "
                                        "truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string")
