"""Repair the order of roles in conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn. Its turns and the role that came last span a lattice whose arcs are edits with whole-number
costs. An auction finds the cheapest way through it: every node has a price, a path grows to
the neighbour that makes the best offer and shrinks, raising the price, where no offer matches.
Prices then equal the cost that remains, so arcs that lose nothing show all cheapest repairs.

Conversations lie in blocks of rows of bounded size. For one that spans several blocks, the
cost of each block between any two roles is worked out first, which tells every block what
lies behind it; no task ever holds a whole long conversation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omniwh.operators.numbering import number_rows

START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an inserted or changed turn takes after each of the four.
_NEXT = (USER, USER, ASSISTANT, USER)
_NAMES = (None, None, "user", "assistant")
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_ENDS = [0, None, None, 0]
_STRETCH = 16
DELETE_COST, CHANGE_COST = 4, 3


class Lattice:
    """Edits of a stretch of turns and their remaining costs.

    ``turns`` are (role, truncated, copies); copies other than 0 must all be deleted. ``ends``
    gives the cost that remains after the stretch for each last role, None where it cannot end.
    """

    def __init__(self, turns: list[tuple[int, bool, int]], ends: list[int | None]):
        self.turns, self.ends = turns, ends
        size = 4 * (len(turns) + 1)
        self.price, self.exact = [0] * size + [0], [False] * size + [True]  # the last node is the end
        level = len(turns)
        low = min(e for e in ends if e is not None)
        while True:  # from the back, so that prices start close to what they become
            first = max(level - _STRETCH, 0)
            self.price[4 * first:4 * (level if level < len(turns) else level + 1)] = [low] * 4 * (
                level - first + (level == len(turns)))
            for node in range(4 * first, 4 * first + 4):
                self.settle(node)
            low = min(self.price[4 * first:4 * first + 4])
            if not first:
                break
            level = first

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """(edit, cost, next node) in alphabetical order of the edits."""
        place, last = divmod(node, 4)
        out = []
        if place == len(self.turns):
            if self.ends[last] is not None:
                out.append(("", self.ends[last], len(self.price) - 1))
            out.append(("I", CHANGE_COST, node - last + _NEXT[last]))
            return out
        role, truncated, copies = self.turns[place]
        out.append(("D", DELETE_COST * max(copies, 1), node + 4))
        out.append(("I", CHANGE_COST, node - last + _NEXT[last]))
        if not copies:
            stays = CHANGE_COST * truncated
            if role == _NEXT[last] or role == SYSTEM and last == START:
                out.append(("K", stays, node + 4 - last + role))
            out.append(("R", CHANGE_COST + stays, node + 4 - last + _NEXT[last]))
        return out

    def settle(self, node: int) -> None:
        """Raise prices until a path from ``node`` reaches nodes whose price is exact."""
        path = [node]
        while not self.exact[path[-1]]:
            at = path[-1]
            best, to = min((cost + self.price[to], to) for _, cost, to in self.arcs(at))
            if self.price[at] < best:
                self.price[at] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)
        for at in path:
            self.exact[at] = True

    def trace(self, last: int) -> tuple[list[tuple[str, int, int]], int]:
        """The first of the cheapest repairs in alphabetical order: (edit, place, role after it), and its last role."""
        node, out = last, []
        while True:
            for edit, cost, to in self.arcs(node):
                if cost + self.price[to] == self.price[node]:
                    self.settle(to)
                    if cost + self.price[to] == self.price[node]:
                        break
            if not edit:
                return out, node % 4
            out.append((edit, node // 4, to % 4))
            node = to


def _crossings(turns: list[tuple[int, bool, int]]) -> list[int | None]:
    """Cost of a stretch from each of the four last roles before it to each after it."""
    gone = DELETE_COST * sum(max(copies, 1) for _, _, copies in turns)
    system = [DELETE_COST - CHANGE_COST * cut for role, cut, copies in turns if role == SYSTEM and not copies]
    to_user, to_assistant = (Lattice(turns, [0 if k == end else None for k in range(4)]).price[:4] for end in (USER, ASSISTANT))
    only = [gone, None, None, None], [gone - max(system) if system else None, gone, None, None]
    return [x for row in zip(*only, to_user, to_assistant) for x in row]


def _segments(table: pa.Table) -> Iterator[tuple[int, int, list[tuple[int, bool, int]], list[int]]]:
    """(first row, end, turns, row of each turn) of every conversation in a sorted block."""
    conv = table["conv_id"].to_pylist()
    roles = [_INITIALS.get(r, -1) for r in table["initial"].to_pylist()]
    rows = list(zip(roles, table["truncated"].to_pylist(), table["fresh"].to_pylist(), table["copies"].to_pylist()))
    begin = 0
    while begin < len(conv):
        end = begin
        turns, owner = [], []
        while end < len(conv) and conv[end] == conv[begin]:
            role, cut, fresh, copies = rows[end]
            if fresh:
                turns.append((role, cut, 0))
                owner.append(end)
            if copies > fresh:
                turns.append((role, False, copies - fresh))
                owner.append(end)
            end += 1
        yield begin, end, turns, owner
        begin = end


def _block_costs(table: pa.Table) -> pa.Table:
    table = table.sort_by("nth")
    found = [(begin, _crossings(turns)) for begin, _, turns, _ in _segments(table)]
    return table.select(["conv_id", "block"]).take([begin for begin, _ in found]).append_column(
        "costs", pa.array([costs for _, costs in found], pa.list_(pa.int64())))


def _costs_behind(table: pa.Table) -> pa.Table:
    """What remains after each block of one conversation, from its last block to its first."""
    table, behind, out = table.sort_by("block"), _ENDS, []
    for costs in reversed(table["costs"].to_pylist()):
        out.append(behind)
        ways = [[c + b for c, b in zip(costs[4 * k:4 * k + 4], behind) if c is not None and b is not None] for k in range(4)]
        behind = [min(w) if w else None for w in ways]
    return table.select(["conv_id", "block"]).append_column("ends", pa.array(out[::-1], pa.list_(pa.int64())))


def _last_roles(table: pa.Table) -> pa.Table:
    """The last role after a block for each one before it."""
    table, begins, roles = table.sort_by("nth"), [], []
    for begin, _, turns, _ in _segments(table):
        lattice = Lattice(turns, table["ends"][begin].as_py())
        begins.append(begin)
        roles.append([lattice.trace(last)[1] for last in range(4)])
    return table.select(["conv_id", "block"]).take(begins).append_column("roles", pa.array(roles, pa.list_(pa.int64())))


def _roles_before(table: pa.Table) -> pa.Table:
    table, last, out = table.sort_by("block"), START, []
    for roles in table["roles"].to_pylist():
        out.append(last)
        last = roles[last]
    return table.select(["conv_id", "block"]).append_column("before", pa.array(out, pa.int64()))


_EDITS = "conv_id long, nth long, step long, edit string, copies long, cost long, turn long, role string, text string"


def _edits(table: pa.Table) -> pa.Table:
    table = table.sort_by("nth")
    rows, texts, out = [], [], {name: [] for name in ("conv_id", "nth", "step", "edit", "copies", "cost", "role")}
    conv, nth, own = (table[c].to_pylist() for c in ("conv_id", "nth", "role"))
    for begin, end, turns, owner in _segments(table):
        ends, before = table["ends"][begin].as_py() or _ENDS, table["before"][begin].as_py() or START
        for step, (edit, place, role) in enumerate(Lattice(turns, ends).trace(before)[0]):
            at = owner[min(place, len(owner) - 1)]
            _, cut, copies = turns[place] if edit != "I" else (None, False, 1)
            cost = {"D": DELETE_COST * max(copies, 1), "K": 0}.get(edit, CHANGE_COST) + CHANGE_COST * (cut and edit != "D")
            rows.append(None if edit == "I" else at)
            for name, value in zip(out, (conv[at], nth[at], step, edit, max(copies, 1), cost, own[at] if edit in "DK" else _NAMES[role])):
                out[name].append(value)
    at = pa.array(rows, pa.int64())
    kinds = {"edit": pa.string(), "role": pa.string()}
    made = {name: pa.array(values, kinds.get(name, pa.int64())) for name, values in out.items()}
    role = made.pop("role")
    return pa.table({**made, "turn": table["turn"].take(at), "role": role, "text": table["text"].take(at)})


def checked_turns(turns: DataFrame, rows_per_block: int = 4096) -> DataFrame:
    """Distinct turns in order with their faults, numbered without gaps over all conversations.

    Equal rows of a turn are one row with ``copies``. A row is ``blank`` without a character that
    is not ASCII white space; else all copies of a role and text but the first in the
    conversation are duplicates, and ``fresh`` is 1 where that first one is among the row's
    copies; a fresh row that does not end in one of ``.!?`` is ``truncated``.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         text("role").alias("role"), text("text").alias("text"))
                 .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")))
    said = rows.groupBy("conv_id", "role", "text").agg(F.min(F.struct("turn"))["turn"].alias("first"))
    rows = rows.join(said, ["conv_id", "role", "text"]).withColumn("blank", ~F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    fresh = ~F.col("blank") & F.col("turn").eqNullSafe(F.col("first"))
    rows = rows.select("conv_id", "turn", "role", "text", F.left("role", F.lit(1)).alias("initial"), "copies", "blank",
                       fresh.cast("long").alias("fresh"), (fresh & ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"))
    return number_rows(rows, ["conv_id", "turn", "role", "text"], "nth", 0).withColumn(
        "block", F.floor(F.col("nth") / rows_per_block))


def repair_edits(checked: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation of :func:`checked_turns`, by (nth, step) in order.

    ``edit`` is K for a turn that stays (cost 0), R for one that becomes a user or assistant turn
    (3), D for ``copies`` turns that go (4 each; blank ones and duplicates must) and I for an
    empty turn that comes in (3, null turn and text). A truncated turn that stays costs 3 more. Of equally
    cheap repairs the one whose edits come first in the alphabet is taken. ``role`` is the
    role after the edit.
    """
    rows = checked.select("conv_id", "turn", "role", "text", "initial", "copies", "fresh", "truncated", "nth", "block")
    # conversations that go on in another block: those at both sides of a block's edge
    long = (rows.select("conv_id", "block").distinct().groupBy("conv_id").agg(F.count("*").alias("blocks"))
                .where("blocks > 1").select("conv_id"))
    spread = rows.drop("text", "role", "turn").join(long, "conv_id", "left_semi")
    keys = "conv_id long, block long, "
    ends = (spread.groupBy("block").applyInArrow(_block_costs, keys + "costs array<long>")
                  .groupBy("conv_id").applyInArrow(_costs_behind, keys + "ends array<long>"))
    before = (spread.join(ends, ["conv_id", "block"]).groupBy("block").applyInArrow(_last_roles, keys + "roles array<long>")
                    .groupBy("conv_id").applyInArrow(_roles_before, keys + "before long"))
    return (rows.join(ends, ["conv_id", "block"], "left").join(before, ["conv_id", "block"], "left")
                .groupBy("block").applyInArrow(_edits, _EDITS))


def repair_conversations(turns: DataFrame, rows_per_block: int = 4096) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its edits, and its repaired turns.

    ``turns`` has conv_id, turn, role and text; rows are taken by turn (null first), role and text.
    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbours whose
    roles may not follow each other. ``repaired`` is an array of (role, text). Null roles and texts
    count as empty, other columns are not read, and a table without rows gives none.
    """
    checked = checked_turns(turns, rows_per_block)
    follows = checked.select("conv_id", (F.col("nth") + 1).alias("nth"), F.col("initial").alias("previous"))
    legal = F.concat("previous", "initial").isin("su", "ua", "au")
    faults = checked.join(follows, ["conv_id", "nth"], "left").groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).otherwise(F.col("copies") - F.col("fresh"))).alias("duplicate"),
        F.sum(F.col("truncated").cast("long")).alias("truncated"),
        F.sum(F.col("copies") - 1 + (F.col("previous").isNotNull() & ~legal).cast("long")).alias("illegal"))
    steps = F.array_sort(F.collect_list(F.struct("nth", "step", "edit", "copies", "role", F.coalesce("text", F.lit("")).alias("text"))))
    repairs = repair_edits(checked).groupBy("conv_id").agg(F.sum("cost").alias("cost"), steps.alias("steps"))
    return faults.join(repairs, "conv_id").select(
        *faults.columns, "cost",
        F.array_join(F.transform("steps", lambda s: F.repeat(s["edit"], s["copies"].cast("int"))), "").alias("audit"),
        F.transform(F.filter("steps", lambda s: s["edit"] != "D"), lambda s: F.struct(s["role"].alias("role"), s["text"].alias("text"))).alias("repaired"))
