"""Repair of conversation structure by the cheapest edits, found in one pass with bounded memory.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn.  Turns can be kept, given another role or
deleted, and empty ones inserted; blank and repeated turns must go.

A Viterbi search keeps the cheapest edits that lead to each possible last role
(the survivors).  They are the leaves of a tree of backpointers that count how
many edits lead on from them.  As soon as all survivors descend from one edit,
everything up to it is settled, is handed out and leaves memory; turns that wait
for that are spilled to disk beyond a few megabytes.  Of equally cheap edits the
ones whose initials sort first are taken.  That compares the complete edits since
the survivors parted; their order is carried along, so a comparison takes no
longer in a long conversation.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
#: Costs of edits; a truncated turn that stays costs ``TRUNCATED`` more.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Initial of the last role so far ("" before any), and the turn that an inserted or changed one becomes next.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Bytes of waiting turns held in memory.
HELD_BYTES = 8 << 20

SUMMARY = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, repaired_sha256 string"
)
TURNS = "conv_id bigint, place bigint, role string, text string, edit string"


def _insertions(last: str) -> Iterator[tuple[str, str]]:
    """The last role after no, one or two insertions, and their initials."""
    for edits in ("", "I", "II"):
        yield last, edits
        last = NEXT[last]


def _moves(role: str, forced: bool) -> list[tuple[str, str, str, int]]:
    """All ways to treat a turn: last role before and after, initials of the edits, and their cost without truncation.

    Insertions before a deletion are left to the next turn: they cost the same there and sort first.
    """
    moves = [(last, last, "D", DELETE) for last in NEXT]
    for last in () if forced else NEXT:
        for before, edits in _insertions(last):
            cost = INSERT * len(edits)
            if role == NEXT[before] or role == "s" and before == "" and not edits:
                moves.append((last, role, edits + "K", cost))
            moves.append((last, NEXT[before], edits + "R", cost + REROLE))
    return moves


MOVES = {(role, forced): _moves(role, forced) for role in ("s", "u", "a", "") for forced in (False, True)}


class Edits:
    """A node of the tree: the edits of one turn, what they follow, and how many nodes and survivors follow them."""

    __slots__ = ("before", "edits", "followers")

    def __init__(self, before: Edits | None, edits: str):
        self.before, self.edits, self.followers = before, edits, 0
        if before:
            before.followers += 1

    def drop(self) -> None:
        """Forget a node that nothing follows, and those before it that led only here."""
        node = self
        while node and not node.followers:
            node.before, node = None, node.before
            if node:
                node.followers -= 1


class Repair:
    """The search over one conversation; ``settled`` hands out edits and their turns in order."""

    def __init__(self):
        root = Edits(None, "")
        root.followers = 1
        #: By last role: cost, place in the order of the survivors' edits, and leaf.
        self.survivors: dict[str, tuple[int, int, Edits]] = {"": (0, 0, root)}
        self.turns = tempfile.SpooledTemporaryFile(max_size=HELD_BYTES)
        self.read_to = self.written_to = 0
        self.waiting, self.patience = 0, 64

    def add(self, role: str, text: str, forced: bool, truncated: bool) -> None:
        """Take the next turn; ``forced`` ones must be deleted."""
        self.turns.seek(self.written_to)
        pickle.dump((role, text), self.turns)
        self.written_to = self.turns.tell()
        best: dict[str, tuple[int, int, str, Edits]] = {}
        for last, role_after, edits, cost in MOVES[role[:1] if role[:1] in ("s", "u", "a") else "", forced]:
            if last in self.survivors:
                so_far, place, leaf = self.survivors[last]
                cost += so_far + (TRUNCATED if truncated and edits != "D" else 0)
                if role_after not in best or (cost, place, edits) < best[role_after][:3]:
                    best[role_after] = cost, place, edits, leaf
        self._survive(best)
        self.waiting += 1

    def _survive(self, best: dict[str, tuple[int, int, str, Edits]]) -> None:
        before = [leaf for _, _, leaf in self.survivors.values()]
        order = sorted(best, key=lambda role: best[role][1:3])
        leaves = {role: Edits(best[role][3], best[role][2]) for role in order}
        self.survivors = {role: (best[role][0], place, leaves[role]) for place, role in enumerate(order)}
        for leaf in leaves.values():
            leaf.followers += 1
        for leaf in before:
            leaf.followers -= 1
            leaf.drop()

    def settled(self, end: bool = False) -> Iterator[tuple[str, str, str]]:
        """Edits on which all survivors agree, as initial, role and text after it, once enough turns wait; at the end, all."""
        if end:
            closing = [
                (cost + INSERT * len(edits), place, edits, leaf)
                for last, (cost, place, leaf) in self.survivors.items()
                for after, edits in _insertions(last) if after == "a" or last == "" and not edits
            ]
            self._survive({"": min(closing, key=lambda c: c[:3])})
        elif self.waiting < self.patience:
            return
        path = []
        node = next(iter(self.survivors.values()))[2]
        while node:
            path.append(node)
            node = node.before
        path.reverse()
        shared = next((i for i, node in enumerate(path) if node.followers != 1), len(path) - 1)
        last = ""  # the root holds the role that the settled edits end with
        for i, node in enumerate(path[: shared + 1]):
            if i == 0:
                last = node.edits
                continue
            for edit in node.edits:
                role, text = (ROLES[NEXT[last]], "") if edit == "I" else self._next_turn()
                role = ROLES[NEXT[last]] if edit == "R" else role
                last = last if edit == "D" else role[:1]
                yield edit, role, text
            self.waiting -= node.edits[-1:] not in ("", "I")
        path[shared].before, path[shared].edits = None, last
        self.patience = max(64, 2 * self.waiting)  # so that looking back costs no more than a fixed time for each turn

    def _next_turn(self) -> tuple[str, str]:
        self.turns.seek(self.read_to)
        turn = pickle.load(self.turns)
        self.read_to = self.turns.tell()
        if self.read_to == self.written_to:
            self.turns.seek(0)
            self.turns.truncate()
            self.read_to = self.written_to = 0
        return turn

    def cost(self) -> int:
        return min(cost for cost, _, _ in self.survivors.values())


@dataclass
class Conversation:
    """Faults and repair of one conversation, whose turns come in order."""

    conv_id: int | None
    repair: Repair = field(default_factory=Repair)
    faults: dict[str, int] = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0))
    first: int | None = None
    last: int | None = None
    different: int = 0
    role: str | None = None

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        end = text.rstrip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if repeated else "truncated" if end not in ".!?" else None
        if fault:
            self.faults[fault] += 1
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.faults["illegal"] += 1
        self.role = role
        if turn is not None and turn != self.last:
            self.first, self.last = turn if self.first is None else self.first, turn
            self.different += 1
        self.repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.different


def in_order(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """All turns by conversation and turn, each marked if its role and text stood there before.

    Both orders need the rows of a conversation in one task; they are sorted
    there, on disk if need be, and never held.  ``conversations`` adds a row
    that is no turn for every ``conv_id`` in it.
    """
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    known = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")), F.lit(True).alias("is_turn"))
    if conversations is not None:
        none = conversations.select("conv_id", *(F.lit(None).cast(t).alias(c) for c, t in (("turn", "bigint"), ("role", "string"), ("text", "string"))), F.lit(False).alias("is_turn"))
        known = known.union(none.distinct())
    same = Window.partitionBy("conv_id", "is_turn", "role", F.sha2("text", 256)).orderBy(F.col("turn").asc_nulls_first())
    marked = known.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
    return marked.sortWithinPartitions(F.col("conv_id").asc_nulls_first(), *order, "repeated").select("conv_id", "turn", "role", "text", "repeated", "is_turn")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, Iterator[tuple[str, str, str]]]]:
    """Every conversation together with edits that have been settled; once more with the last ones."""
    current = None
    for batch in batches:
        for conv_id, turn, role, text, repeated, is_turn in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or conv_id != current.conv_id:
                if current:
                    yield current, current.repair.settled(end=True), True
                current = Conversation(conv_id)
            if is_turn:
                current.add(turn, role, text, repeated)
                yield current, current.repair.settled(), False
    if current:
        yield current, current.repair.settled(end=True), True


def repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns, for every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are taken by ``turn``, those without one first, and equal
    ones by role and text.  A null role or text counts as one space.
    Conversations of ``conversations`` without turns get zeros and an empty text.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, audit, digest, empty = [], [], hashlib.sha256(), True
        names = [f.split()[0] for f in SUMMARY.split(", ")]
        kinds = pa.schema([(n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64()) for n in names])
        for found, edits, end in _conversations(batches):
            for edit, role, text in edits:
                audit.append(edit)
                if edit != "D":
                    digest.update((("" if empty else "\n") + f"{role}:{text}").encode())
                    empty = False
            if end:
                values = found.conv_id, found.gaps(), *found.faults.values(), found.repair.cost(), "".join(audit), digest.hexdigest()
                rows.append(dict(zip(names, values)))
                audit, digest, empty = [], hashlib.sha256(), True
                if len(rows) == 10_000:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, kinds)

    return in_order(turns, conversations).mapInArrow(summarise, SUMMARY)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after its repair: ``place`` from 0, ``role``, ``text``, and the ``edit`` that each took."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, place = [], 0
        kinds = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
        for found, edits, end in _conversations(batches):
            for edit, role, text in edits:
                if edit != "D":
                    rows.append({"conv_id": found.conv_id, "place": place, "role": role, "text": text, "edit": edit})
                    place += 1
            if end:
                place = 0
            if len(rows) >= 1000:
                yield pa.RecordBatch.from_pylist(rows, kinds)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, kinds)

    return in_order(turns, None).mapInArrow(rewrite, TURNS)
