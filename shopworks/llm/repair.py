"""Repair of conversations that lost, repeated or mixed up turns.

A whole conversation has an optional system turn and then pairs of a user and
an assistant turn. The cheapest edits that restore this are found by a Viterbi
search over the turns: for each role that may stand last, one path of edits
survives. The paths form a tree of back pointers that count their heirs. As
soon as all survivors descend from one node, everything up to it is settled and
leaves the task, so that memory holds only the turns still in question,
however long the conversation.

The search reads one letter per turn, never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopworks.llm.common import bound_batches, stage
from shopworks.operators.sequence import sequence_within

ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: Roles that may follow the last one; a conversation may end with nothing said or with the assistant.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: What is missing when the turns end after this role.
MISSING = {"": "", "s": "ua", "u": "a", "a": ""}
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
#: Two missing turns put in and one taken out lead from any path to where another one goes, so a path that
#: costs more than this beyond the cheapest can never win.
SPREAD = 2 * COST[INSERT] + COST[DELETE]
WHITE = " \t\n\x0b\x0c\r"
#: Turns whose letters travel together.
PIECE = 10_000


def steps(letter: str) -> list[tuple[str, str, int, str, tuple]]:
    """All useful ways to treat a turn: role last before and after it, cost, edits and the roles they give.

    The letter is the initial of the turn's role, ``o`` for any other role, in
    upper case if the text is truncated, or ``x`` for a turn that must go.
    Up to two missing turns may be inserted before it.
    """
    found = []
    for before in FOLLOWS:
        found.append((before, before, COST[DELETE], DELETE, (None,)))
        for inserted in ("", "u", "a", "ua", "au"):
            path = before
            for role in inserted:
                path = role if path is not None and role in FOLLOWS[path] else None
            if path is None or letter == "x":
                continue
            extra = COST[INSERT] * len(inserted) + TRUNCATED_COST * letter.isupper()
            for role in FOLLOWS[path]:
                if role == letter.lower():
                    found.append((before, role, extra, INSERT * len(inserted) + KEEP, (*inserted, None)))
                elif role != "s":
                    found.append((before, role, extra + COST[REROLE], INSERT * len(inserted) + REROLE, (*inserted, role)))
    return found


STEPS = {letter: steps(letter) for letter in "suaoSUAOx"}


class Node:
    """The edits of one turn on some path; ``heirs`` counts the paths that go on from here."""

    __slots__ = ("edits", "heirs", "parent")

    def __init__(self, parent: Node | None, edits: tuple[str, tuple]):
        self.parent, self.edits, self.heirs = parent, edits, 0


class Search:
    """Edits of one conversation, handed out as soon as they are certain.

    Of equally cheap paths the one whose edits come first in ASCII order
    survives. Two paths that treated the same turns differ before either ends,
    so their ``rank`` settles the order of their whole open parts, and only the
    edits of the next turn need comparing.
    """

    def __init__(self) -> None:
        self.root = Node(None, ("", ()))
        #: last role -> (cost, rank, node)
        self.survivors = {"": (0, 0, self.root)}
        self.open = self.look_at = 0

    def read(self, letter: str) -> Iterator[tuple[str, tuple]]:
        best = {}
        for before, after, cost, edits, roles in STEPS[letter]:
            if before in self.survivors:
                so_far, rank, _ = self.survivors[before]
                way = (so_far + cost, rank, edits, before, roles)
                if after not in best or way < best[after]:
                    best[after] = way
        limit = min(way[0] for way in best.values()) + SPREAD
        best = {after: way for after, way in best.items() if way[0] <= limit}
        old = [node for _, _, node in self.survivors.values()]
        order = sorted(best, key=lambda after: best[after][1:3])
        survivors = {}
        for after, (cost, _, edits, before, roles) in best.items():
            parent = self.survivors[before][2]
            parent.heirs += 1
            survivors[after] = (cost, order.index(after), Node(parent, (edits, roles)))
        self.survivors = survivors
        for node in old:
            while not node.heirs and node.parent:
                node = node.parent
                node.heirs -= 1
        self.open += 1
        if self.open > self.look_at:
            yield from self.settled(next(iter(survivors.values()))[2])
            self.look_at = 2 * self.open + 16

    def settled(self, node: Node) -> Iterator[tuple[str, tuple]]:
        """The edits that all survivors share, given one of them; they leave the tree."""
        path = []
        while node is not self.root:
            path.append(node)
            node = node.parent
        while path and self.root.heirs == 1:
            self.root = path.pop()
            self.root.parent = None
            self.open -= 1
            yield self.root.edits

    def finish(self) -> Iterator[tuple[str, tuple]]:
        """What remains of the best path, and the turns missing at the end."""
        ends = [(cost + COST[INSERT] * len(MISSING[last]), rank, last) for last, (cost, rank, _) in self.survivors.items()]
        last = min(ends)[2]
        path, node = [], self.survivors[last][2]
        while node is not self.root:
            path.append(node.edits)
            node = node.parent
        yield from reversed(path)
        yield INSERT * len(MISSING[last]), tuple(MISSING[last])


def search_edits(letters: DataFrame) -> DataFrame:
    """Edits (conv_id, step, number, edit, new_role) from pieces (conv_id, piece, letters) of conversations.

    ``number`` is the turn that an edit treats, null for inserted ones.
    """
    conv_kind = letters.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "step", "number", "edit", "new_role"]

    def run(batches):
        search, current, number, step = None, None, 0, 0

        def rows(found):
            nonlocal number, step
            for edits, roles in found:
                for edit, role in zip(edits, roles, strict=True):
                    step += 1
                    number += edit != INSERT
                    yield current, step, None if edit == INSERT else number, edit, ROLES.get(role)

        def table(found):
            types = (conv_type, pa.int64(), pa.int64(), pa.string(), pa.string())
            columns = zip(*found, strict=True) if found else [()] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            conv_type = batch.column("conv_id").type
            for conv, text in zip(batch.column("conv_id").to_pylist(), batch.column("letters").to_pylist(), strict=True):
                if search is None or conv != current:
                    if search is not None:
                        yield table(list(rows(search.finish())))
                    search, current, number, step = Search(), conv, 0, 0
                yield table(list(rows(chain.from_iterable(map(search.read, text)))))
        if search is not None:
            yield table(list(rows(search.finish())))

    return letters.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(
        run, f"conv_id {conv_kind}, step bigint, number bigint, edit string, new_role string")


def find_faults(turns: DataFrame) -> DataFrame:
    """``turns`` in order: ``number`` from 1, ``fault`` (blank, duplicate, truncated or null), and ``illegal`` successions."""
    said = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    said = said.withColumns({"timed": F.col("turn").isNotNull(), "initial": F.substring("role", 1, 1)})
    placed = stage(sequence_within(said, ["conv_id"], ["timed", "turn", "role", "text"], number="number",
                                   lag=("initial", "previous")), "conversation-turns")
    first = (placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("number").alias("_number"))
             .select(F.col("conv_id").alias("_conv"), "_number"))
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = (F.when(last == "", "blank").when(F.col("_number").isNull(), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    pair = F.concat("previous", "initial")
    return (placed.join(first, placed.conv_id.eqNullSafe(first["_conv"]) & (placed.number == first["_number"]), "left")
            .select("conv_id", "turn", "role", "text", "number", fault.alias("fault"),
                    (F.col("previous").isNotNull() & ~pair.isin("su", "ua", "au")).alias("illegal")))


def letter(role: Column, fault: Column) -> Column:
    initial = F.substring(role, 1, 1)
    initial = F.when(initial.isin(*ROLES), initial).otherwise("o")
    return F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", F.upper(initial)).otherwise(initial)


def repair_conversations(faults: DataFrame) -> DataFrame:
    """The cheapest edits that make whole conversations of turns from ``find_faults``.

    One row per edit in order (``step``): ``edit`` is ``K`` (keep), ``R`` (give
    another role), ``D`` (delete) or ``I`` (insert an empty turn), with the
    ``role`` and ``text`` that result, null where the turn goes, and ``cost``.
    Blank and duplicate turns always go; a truncated turn costs more to keep.
    Equally cheap repairs are decided by the ASCII order of their edits.

    Turns without ``conv_id`` form one conversation. A conversation of which
    nothing is worth keeping consists of deletions only.
    """
    letters = (faults.groupBy("conv_id", F.expr(f"(number - 1) div {PIECE}").alias("piece"))
               .agg(F.array_join(F.sort_array(F.collect_list(F.struct("number", letter(F.col("role"), F.col("fault")).alias("l"))))["l"], "")
                    .alias("letters")))
    edits = stage(search_edits(letters), "conversation-edits").withColumnsRenamed({"conv_id": "_conv", "number": "_number"})
    turns = faults.select("conv_id", "number", "role", "text", "fault")
    price = F.create_map(*[F.lit(x) for x in chain.from_iterable(COST.items())])[F.col("edit")]
    stays = F.col("edit") != DELETE
    return (edits.join(turns, turns.conv_id.eqNullSafe(edits["_conv"]) & (turns.number == edits["_number"]), "left")
            .select(F.col("_conv").alias("conv_id"), "step", F.col("_number").alias("number"), "edit",
                    F.when(stays, F.coalesce("new_role", "role")).alias("role"),
                    F.when(stays, F.coalesce("text", F.lit(""))).alias("text"),
                    (price + F.when(stays & (F.col("fault") == "truncated"), TRUNCATED_COST).otherwise(0)).alias("cost")))


def sum_up(edits: DataFrame) -> DataFrame:
    """Per conversation: the letters of its edits (``audit``) and the SHA-256 of the repaired turns (``sha256``).

    Turns are hashed as ``role:text``, one line each, while they pass by in
    order; no task holds a conversation's texts together.
    """
    bound_batches(edits.sparkSession)
    conv_kind = edits.schema["conv_id"].dataType.simpleString()

    def run(batches):
        current, audit, digest, lines = None, None, None, 0

        def row():
            return pa.RecordBatch.from_arrays([pa.array([current], conv_type), pa.array(["".join(audit)]),
                                               pa.array([digest.hexdigest()])], ["conv_id", "audit", "sha256"])

        for batch in batches:
            conv_type = batch.column("conv_id").type
            for conv, edit, role, text in zip(*[batch.column(c) for c in ("conv_id", "edit", "role", "text")], strict=True):
                if audit is None or conv.as_py() != current:
                    if audit is not None:
                        yield row()
                    current, audit, digest, lines = conv.as_py(), [], hashlib.sha256(), 0
                audit.append(edit.as_py())
                if text.is_valid:
                    digest.update(f"{chr(10) if lines else ''}{role.as_py()}:{text.as_py()}".encode())
                    lines += 1
        if audit is not None:
            yield row()

    return (edits.select("conv_id", "step", "edit", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "step").mapInArrow(run, f"conv_id {conv_kind}, audit string, sha256 string"))
