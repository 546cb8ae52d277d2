"""Finds faults in conversations and repairs them by the cheapest sequence of edits.

A repaired conversation is empty, or has at most one system turn followed by pairs
of a user and an assistant turn.  Turns can be kept, given another role or deleted,
and empty ones inserted.  The audit of a repair is the row of its edits' initials;
among repairs of equal cost the one whose audit comes first counts.

The search goes through the turns once and holds the best audit for each role the
next turn could need.  Audits share their beginnings as linked nodes, so each edit
adds one node, whatever the length of the conversation.  Nodes know their ancestors
at distances of powers of two and a rolling hash of their audit; two audits are
compared by searching for the end of their common beginning over these.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# What a conversation so far lets follow: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT_ROLE = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
_PRIME = (1 << 61) - 1

_HAS_TEXT = r"[^\x20\x09-\x0D]"
_ENDED = r"[.!?][\x20\x09-\x0D]*\z"


class Audits:
    """Rows of edits as nodes of a tree: node 0 is the empty one, every other adds a letter to its parent's."""

    def __init__(self) -> None:
        self.letter = [""]
        self.length = [0]
        self.hash = [0]
        self.above: list[list[int]] = [[]]  # ancestors at distances 1, 2, 4, ...
        self._known: dict[tuple[int, str], int] = {}

    def add(self, parent: int, letter: str) -> int:
        """The node of ``parent``'s audit with ``letter`` added; equal audits are one node."""
        node = self._known.setdefault((parent, letter), len(self.letter))
        if node == len(self.letter):
            above = [parent]
            while above[-1]:
                far = self._up(above[-1], len(above) - 1)
                above.append(far)
            self.letter.append(letter)
            self.length.append(self.length[parent] + 1)
            self.hash.append((self.hash[parent] * 1_000_003 + ord(letter)) % _PRIME)
            self.above.append(above)
        return node

    def _up(self, node: int, k: int) -> int:
        above = self.above[node]
        return above[k] if k < len(above) else 0

    def _lift(self, node: int, length: int) -> int:
        while self.length[node] > length:
            node = self._up(node, (self.length[node] - length).bit_length() - 1)
        return node

    def _part(self, a: int, b: int, name: list[int] | range) -> tuple[int, int]:
        """The first nodes at which two audits of one length differ by ``name``."""
        for k in reversed(range(len(self.above[a]))):
            up_a, up_b = self._up(a, k), self._up(b, k)
            if name[up_a] != name[up_b]:
                a, b = up_a, up_b
        return a, b

    def before(self, a: int, b: int) -> bool:
        """Whether audit ``a`` comes before ``b``."""
        length = min(self.length[a], self.length[b])
        x, y = self._lift(a, length), self._lift(b, length)
        if x == y:
            return self.length[a] < self.length[b]
        x, y = self._part(x, y, self.hash)
        if self._up(x, 0) != self._up(y, 0):  # the hashes of different beginnings collide: search by the nodes themselves
            x, y = self._part(self._lift(a, length), self._lift(b, length), range(len(self.letter)))
        return self.letter[x] < self.letter[y]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.above[node][0]
        return "".join(reversed(letters))


@lru_cache(maxsize=50_000)
def cheapest_repair(roles: str, faults: str) -> tuple[int, str]:
    """Cost and audit (of K keep, R new role, D delete, I insert) for turns given by role initials and faults.

    A fault is ``b`` blank or ``d`` duplicate (the turn must go), ``t`` truncated, or another sign for none.
    """
    audits = Audits()
    best: dict[int, tuple[int, int]] = {START: (0, 0)}

    def offer(found: dict[int, tuple[int, int]], state: int, cost: int, parent: int, letter: str) -> None:
        if state in found and found[state][0] < cost:
            return
        node = audits.add(parent, letter)
        if state not in found or cost < found[state][0] or audits.before(node, found[state][1]):
            found[state] = cost, node

    def with_inserts(found: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int]]:
        for state in (START, SYSTEM, ASSISTANT, USER):
            if state in found:
                cost, node = found[state]
                offer(found, _NEXT_ROLE[state][1], cost + INSERT_COST, node, "I")
        return found

    for role, fault in zip(roles, faults, strict=True):
        after: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in with_inserts(best).items():
            offer(after, state, cost + DELETE_COST, node, "D")
            if fault in "bd":
                continue
            stays = cost + (TRUNCATED_COST if fault == "t" else 0)
            wanted, then = _NEXT_ROLE[state]
            offer(after, then, stays + ROLE_COST, node, "R")
            if role == wanted[0]:
                offer(after, then, stays, node, "K")
            elif role == "s" and state == START:
                offer(after, SYSTEM, stays, node, "K")
        best = after
    ends = [v for state, v in with_inserts(best).items() if state in (START, ASSISTANT)]
    cost = min(c for c, _ in ends)
    least = None
    for c, node in ends:
        if c == cost and (least is None or audits.before(node, least)):
            least = node
    return cost, audits.text(least)


def repaired_turns(roles: str, audit: str) -> tuple[list[int], list[str | None]]:
    """For each turn after the repair, the one it comes from (-1: none) and its new role (None: as it was)."""
    sources: list[int] = []
    new_roles: list[str | None] = []
    at, state = 0, START
    for edit in audit:
        if edit != "D":
            keeps_system = edit == "K" and roles[at] == "s"
            wanted, state = ("", SYSTEM) if keeps_system else _NEXT_ROLE[state]
            sources.append(-1 if edit == "I" else at)
            new_roles.append(None if edit == "K" else wanted)
        at += edit != "I"
    return sources, new_roles


def _repairs(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
    found = [(*cheapest_repair(r, f), r) for r, f in zip(roles, faults, strict=True)]
    return pd.DataFrame([(cost, audit, *repaired_turns(r, audit)) for cost, audit, r in found], columns=["cost", "audit", "sources", "roles"])


def _count(faults: str, sign: str) -> Column:
    return F.length(F.regexp_replace(faults, f"[^{sign}]", "")).cast("long")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and repair of each conversation in ``turns`` (conv_id, turn, role, text; other columns are ignored).

    Turns go by ``turn``, nulls first; equal ones by role and text.  Null roles and texts count as one space.
    A turn's first fault counts: ``blank``, ``duplicate`` (an earlier one has its role and text) or ``truncated``
    (ends in none of ``.!?``).  ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours whose roles
    can't follow each other.  Also returned: ``cost``, ``audit`` and ``repaired``, the turns (role, text) after
    the repair.  Rows without conv_id are left out; an empty table gives an empty result.  A conversation
    becomes one row, so its turns must fit into one.
    """
    blank = F.lit(" ")
    turns = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    # One shuffle by conversation serves both the search for duplicates and the grouping.
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    seen = turns.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    fault = F.when(~F.col("text").rlike(_HAS_TEXT), "b").when(F.col("copy") > 1, "d").when(~F.col("text").rlike(_ENDED), "t").otherwise("-")
    initial = F.when(F.col("role").startswith("s"), "s").when(F.col("role").startswith("u"), "u").when(F.col("role").startswith("a"), "a").otherwise("-")
    rows = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "copy", fault.alias("fault"), initial.alias("initial")))).alias("rows")
    numbers = F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))
    grouped = seen.groupBy("conv_id").agg(rows, F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"))
    coded = grouped.select("*", F.array_join("rows.initial", "").alias("initials"), F.array_join("rows.fault", "").alias("faults"))
    # Look-ahead keeps each turn available as the first of the next pair.
    illegal = F.length("initials") - 1 - F.regexp_count("initials", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    find = F.pandas_udf(_repairs, "cost long, audit string, sources array<int>, roles array<string>")
    made = coded.withColumn("repair", find("initials", "faults"))
    edited = F.transform(
        F.arrays_zip(F.col("repair.sources").alias("source"), F.col("repair.roles").alias("role")),
        lambda t: F.struct(
            F.coalesce(t["role"], F.get("rows", t["source"])["role"]).alias("role"),
            F.when(t["source"] < 0, "").otherwise(F.get("rows", t["source"])["text"]).alias("text"),
        ),
    )
    return made.select(
        "conv_id",
        "gaps",
        _count("faults", "b").alias("blank"),
        _count("faults", "d").alias("duplicate"),
        _count("faults", "t").alias("truncated"),
        illegal.cast("long").alias("illegal"),
        "repair.cost",
        "repair.audit",
        edited.alias("repaired"),
    )
