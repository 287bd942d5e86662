"""Repair of conversations whose turns were lost, repeated, cut short or given a wrong role.

A repaired conversation has the roles ``(system? (user assistant)+)?``.  The cheapest edits that
give such roles are found by dynamic programming over the turns.  They are written as one letter
each, the audit: ``K`` keeps a turn, ``R`` sets its role, ``D`` deletes it and ``I`` inserts an
empty turn.  Of equally cheap audits, the one that sorts first is taken.

For each role that the repaired turns may end with, the programme holds the best audit so far.
Audits are linked nodes that share their beginnings.  A node knows its ancestors at distances that
are powers of two and a rolling hash of its letters, so two audits are compared by a search for
their longest common beginning; letters that only the hash calls equal are read again.

Where all audits that can still win begin alike, that beginning is settled, and the repaired turns
before it are given out.  A task therefore reads a conversation of any length in one pass, and
holds only the turns whose edits are still open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits; a truncated turn that stays costs ``TRUNCATED`` more.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: Turns after which beginnings are settled.
SETTLE_TURNS = 4_096

#: The roles that repaired turns end with so far (none yet, system, user or assistant), and the
#: ones that a next turn may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
BEFORE = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

#: No set of roles takes more than this to reach from another, so dearer audits cannot win.
MOST_BEHIND = 2 * INSERT

MODULUS, BASE = (1 << 61) - 1, 911_382_323_712_345_677

BLANK, REPEATED, CUT = "blank", "duplicate", "truncated"

SPACE = r"\x20\x09-\x0D"


class Edit:
    """The last letter of an audit, linked to the audit before it.

    Audits whose letters were found equal share one object as ``letters``.
    """

    __slots__ = ("letter", "state", "depth", "hash", "above", "letters")

    def __init__(self, letter: str, state: int, before: Edit | None):
        self.letter, self.state, self.letters = letter, state, object()
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * BASE + ord(letter)) % MODULUS if before else 0
        self.above = [before] if before else []
        while before and len(before.above) >= len(self.above):
            before = before.above[len(self.above) - 1]
            self.above.append(before)

    def at_depth(self, depth: int) -> Edit:
        node = self
        while node.depth > depth:
            node = node.above[(node.depth - depth).bit_length() - 1]
        return node


def sorts_before(one: Edit, other: Edit) -> bool:
    """Whether one audit sorts before another."""
    depth = min(one.depth, other.depth)
    a, b = one.at_depth(depth), other.at_depth(depth)
    first = None
    if a.hash != b.hash:
        # Go up as long as the letters still differ somewhere above.
        for step in reversed(range(len(a.above))):
            if step < len(a.above) and a.above[step].hash != b.above[step].hash:
                a, b = a.above[step], b.above[step]
        first = a.letter, b.letter
        a, b = a.above[0], b.above[0]
    # Equal hashes may hide a difference, so the letters are read up to where they are known to be equal.
    up, down, hidden = a, b, None
    while up.letters is not down.letters:
        if up.letter != down.letter:
            hidden = up.letter, down.letter
        up, down = up.above[0], down.above[0]
    if hidden is None:
        b.letters = a.letters
    first = hidden or first
    return first[0] < first[1] if first else one.depth < other.depth


class Repair:
    """The cheapest edits of one conversation, turn by turn; ``give`` gets the repaired turns in order."""

    def __init__(self):
        self.root = Edit("", START, None)
        self.best = {START: (0, self.root)}
        self.open: list[tuple[int, str, str]] = []
        self.deleted = self.deleted_cost = 0
        self.settle_at = SETTLE_TURNS
        self.audit: list[str] = []

    def give(self, role: str, text: str) -> None:
        raise NotImplementedError

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if fault in (BLANK, REPEATED):
            # Every audit deletes this turn, so it changes nothing in their order.
            self.deleted += 1
            self.deleted_cost += DELETE
            return
        self.open.append((self.deleted, role, text))
        self.deleted = 0
        extra = TRUNCATED if fault == CUT else 0
        before, after = self._with_inserts(), {}
        for state, (cost, last) in before.items():
            self._offer(after, cost + DELETE, "D", state, last)
        own = INITIALS.get(role[:1])
        for state, allowed in BEFORE.items():
            for cost, last in (before[s] for s in allowed if s in before):
                if state == own:
                    self._offer(after, cost + extra, "K", state, last)
                elif state in ROLES:
                    self._offer(after, cost + extra + REROLE, "R", state, last)
        least = min(cost for cost, _ in after.values())
        self.best = {s: found for s, found in after.items() if found[0] <= least + MOST_BEHIND}
        if len(self.open) >= self.settle_at:
            self._settle()

    def finish(self) -> tuple[int, str]:
        """The cost of all edits and the audit."""
        ends = [end for state, end in self._with_inserts().items() if state in (START, ASSISTANT)]
        cost, last = ends[0]
        for other in ends[1:]:
            if other[0] < cost or other[0] == cost and sorts_before(other[1], last):
                cost, last = other
        self._give_out(last)
        self.audit.append("D" * self.deleted)
        return cost + self.deleted_cost, "".join(self.audit)

    @staticmethod
    def _offer(best: dict, cost: int, letter: str, state: int, before: Edit) -> None:
        known = best.get(state)
        if known is None or cost <= known[0]:
            edit = Edit(letter, state, before)
            if known is None or cost < known[0] or sorts_before(edit, known[1]):
                best[state] = cost, edit

    def _with_inserts(self) -> dict:
        """The best audits when up to two turns are inserted here."""
        best = dict(self.best)
        for state in (USER, ASSISTANT):
            for cost, last in [best[s] for s in BEFORE[state] if s in best]:
                self._offer(best, cost + INSERT, "I", state, last)
        return best

    def _settle(self) -> None:
        """Give out the turns on which all audits agree."""
        ends = [last for _, last in self.best.values()]
        depth = min(end.depth for end in ends)
        shared = {end.at_depth(depth) for end in ends}
        while len(shared) > 1:
            shared = {edit.above[0] for edit in shared}
        settled = shared.pop()
        self._give_out(settled)
        # Link what is open anew, so that settled edits can be freed.
        self.root = Edit("", settled.state, None)
        copies = {settled: self.root}

        def copy(end: Edit) -> Edit:
            path = []
            while end not in copies:
                path.append(end)
                end = end.above[0]
            new = copies[end]
            for edit in reversed(path):
                new = copies[edit] = Edit(edit.letter, edit.state, new)
            return new

        self.best = {state: (cost, copy(last)) for state, (cost, last) in self.best.items()}
        self.settle_at = max(SETTLE_TURNS, 2 * len(self.open))

    def _give_out(self, last: Edit) -> None:
        edits = []
        while last is not self.root:
            edits.append(last)
            last = last.above[0]
        turn = 0
        for edit in reversed(edits):
            if edit.letter == "I":
                # Deleted turns come first where both stand between the same turns.
                if turn < len(self.open):
                    deleted, role, text = self.open[turn]
                    self.audit.append("D" * deleted)
                    self.open[turn] = 0, role, text
                else:
                    self.audit.append("D" * self.deleted)
                    self.deleted = 0
                self.audit.append("I")
                self.give(ROLES[edit.state], "")
                continue
            deleted, role, text = self.open[turn]
            self.audit.append("D" * deleted + edit.letter)
            if edit.letter != "D":
                self.give(role if edit.letter == "K" else ROLES[edit.state], text)
            turn += 1
        del self.open[:turn]


class RepairedTurns(Repair):
    """Puts the repaired turns of a conversation into ``rows``."""

    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def __init__(self, conv_id: int | None, rows: list[dict]):
        super().__init__()
        self.conv_id, self.rows, self.position = conv_id, rows, 0

    def give(self, role: str, text: str) -> None:
        self.rows.append({"conv_id": self.conv_id, "position": self.position, "role": role, "text": text})
        self.position += 1


class Audit(Repair):
    """Puts one row about a conversation into ``rows``: its faults, the edits and a digest of the repaired turns."""

    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", BLANK, REPEATED, CUT, "illegal", "cost")),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def __init__(self, conv_id: int | None, rows: list[dict]):
        super().__init__()
        self.conv_id, self.rows = conv_id, rows
        self.digest, self.between = hashlib.sha256(), ""
        self.faults = {BLANK: 0, REPEATED: 0, CUT: 0}
        self.first = self.last = self.role = None
        self.numbers = self.illegal = 0

    def give(self, role: str, text: str) -> None:
        self.digest.update(f"{self.between}{role}:{text}".encode())
        self.between = "\n"

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if fault:
            self.faults[fault] += 1
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.numbers += turn != self.last
            self.last = turn
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role
        super().add(turn, role, text, fault)

    def finish(self) -> tuple[int, str]:
        cost, audit = super().finish()
        gaps = 0 if self.first is None else min(self.last - self.first + 1 - self.numbers, 2**63 - 1)
        self.rows.append({"conv_id": self.conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": cost,
                          "audit": audit, "repaired_sha256": self.digest.hexdigest()})
        return cost, audit


def first_fault(earlier: Column) -> Column:
    """A turn's first fault: no text, a repeat of an ``earlier`` turn, or no mark at the end of its last sentence."""
    return (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), BLANK).when(earlier, REPEATED)
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), CUT)
    )


def _in_order(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.lit(True).alias("real"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        rows = rows.unionByName(ids.withColumn("real", F.lit(False)), allowMissingColumns=True)
    # Dealt by conversation once; both sorts stay within the partitions.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("earlier", F.row_number().over(same) > 1)
    rows = rows.withColumn("fault", F.when(F.col("real"), first_fault(F.col("earlier"))))
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text", "earlier").drop("earlier")


def _each_conversation(kind: type[RepairedTurns] | type[Audit]):
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, current = [], None
        for batch in batches:
            for conv_id, turn, role, text, real, fault in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "turn", "role", "text", "real", "fault"))):
                if current is None or conv_id != current.conv_id:
                    if current is not None:
                        current.finish()
                    current = kind(conv_id, rows)
                if real:
                    current.add(turn, role, text, fault)
            yield pa.RecordBatch.from_pylist(rows, kind.schema)
            rows.clear()
        if current is not None:
            current.finish()
            yield pa.RecordBatch.from_pylist(rows, kind.schema)

    return walk


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row a conversation: its faults, the cheapest edits that repair it and a digest of the result.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are read in order, null ones first;
    equal turn numbers go by role and text.  Null roles and texts count as empty.  ``gaps`` are turn
    numbers that are missing between the first and the last, ``illegal`` counts neighbours whose roles
    cannot follow each other, and each turn counts with its first fault.  ``repaired_sha256`` is the
    digest of the repaired ``role:text`` lines.  Rows of a null ``conv_id`` form one conversation.

    ``conversations`` may name further ``conv_id`` values; those without turns have zeros, an empty
    audit and the digest of an empty text.  An empty table gives no rows; other columns are ignored.
    """
    return _in_order(turns, conversations).mapInArrow(
        _each_conversation(Audit), "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                                   "illegal bigint, cost bigint, audit string, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, position, role, text)``: the turns of every conversation after the cheapest edits.

    Positions count from 0.  Turns are read as by :func:`audit_conversations`.
    """
    return _in_order(turns, None).mapInArrow(_each_conversation(RepairedTurns), "conv_id bigint, position bigint, role string, text string")
