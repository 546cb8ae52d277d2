"""Operators on conversations, against brute force over small made-up ones that hold odd cases."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from claimtide.llm.turn_repair import Audits, cheapest_repair, repair_conversations
from claimtide.llm.turn_tree import ends_digests, name_prefixes, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int, fault string"


def conversations() -> dict[int, list[tuple]]:
    """Made-up turns (turn, role, text) with shared beginnings, ties, nulls, repeats and one very long conversation."""
    rng = random.Random(7)
    made = {}
    for c in range(60):
        turns = [(k, "user" if k % 2 == 0 else "assistant", rng.choice(["Yes.", "No", "é ok!"])) for k in range(rng.choice([1, 1, 2, 3, 5, 8]))]
        made[c * 3] = turns
    made[500] = [(None, None, None), (None, "user", "Hi."), (4, "system", ""), (4, "system", ""), (9, "tool", " \t")]
    made[501] = [(None, None, None), (None, "user", "Hi."), (4, "system", "")]
    made[502] = [(k, ("user", "assistant")[k % 2], "Same.") for k in range(70)]
    made[503] = [*made[502][:40], (50, "user", "Other.")]
    return made


def rows_of(made: dict[int, list[tuple]]) -> list[tuple]:
    return [(c, *t, "x", 1, "y") for c, turns in made.items() for t in turns] + [(None, 1, "user", "no conversation", "x", 1, "y")]


def in_order(turns: list[tuple], null: str) -> list[tuple[str, str]]:
    filled = [(t is not None, t or 0, null if r is None else r, null if x is None else x) for t, r, x in turns]
    return [(r, x) for _, _, r, x in sorted(filled)]


def expected_tree(made: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in made.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for p, convs in members.items():
        under = [q for q in members if q[: len(p)] == p]
        kids = [q for q in under if len(q) == len(p) + 1]
        leaves = sum(not any(len(r) == len(q) + 1 and r[: len(q)] == q for r in under) for q in under)
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in under if q)
        out.add((min(convs), len(p), min(members[p[:-1]]) if p else None, len(convs), len(kids), leaves, saved))
    return out


def test_prefix_tree_matches_brute_force(spark):
    made = conversations()
    turns = spark.createDataFrame(rows_of(made), SCHEMA).repartition(3)
    silent = spark.createDataFrame([(900,), (0,), (None,)], "conv_id long")
    prefixes = name_prefixes(turns, silent)
    ordered = {c: in_order(t, "") for c, t in made.items()} | {900: []}
    found = prefix_tree(prefixes).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == expected_tree(ordered)
    ends: dict[tuple, list[int]] = {}
    for c, t in ordered.items():
        ends.setdefault(tuple(t), []).append(c)
    names = {(min(c for c, o in ordered.items() if tuple(o[: len(t)]) == t), len(t)): ids for t, ids in ends.items()}
    digests = {k: hashlib.sha256(",".join(map(str, sorted(v))).encode()).hexdigest() for k, v in names.items()}
    assert {(r.conv_id, r.depth): r.ends_sha256 for r in ends_digests(prefixes).collect()} == digests


def test_no_conversations_have_no_tree_and_no_repair(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    prefixes = name_prefixes(nothing)
    assert prefix_tree(prefixes).isEmpty() and ends_digests(prefixes).isEmpty() and repair_conversations(nothing).isEmpty()
    silent = prefix_tree(name_prefixes(nothing, spark.createDataFrame([(2,), (1,)], "conv_id long"))).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in silent] == [(1, 0, 2, 1)]


def brute_repair(roles: str, faults: str) -> tuple[int, str]:
    """Try edits from the cheapest and first on until an allowed conversation comes out."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, left = heapq.heappop(heap)
        if at == len(roles) and re.fullmatch("(s?(ua)+)?", left):
            return cost, audit
        state = at, left if len(left) < 2 else left[-1] + "+", audit
        if state in seen or not re.fullmatch("(s?(ua)*u?)?", left):
            continue
        seen.add(state)
        steps = [(3, "I", at, left + r) for r in "ua"]
        if at < len(roles):
            steps.append((4, "D", at + 1, left))
            if faults[at] not in "bd":
                more = 3 * (faults[at] == "t")
                steps += [(more, "K", at + 1, left + roles[at])] + [(3 + more, "R", at + 1, left + r) for r in "ua"]
        for price, edit, then, new in steps:
            heapq.heappush(heap, (cost + price, audit + edit, then, new))
    raise AssertionError


@pytest.mark.parametrize("seed", range(4))
def test_cheapest_repair_matches_brute_force(seed):
    rng = random.Random(seed)
    for _ in range(60):
        n = rng.randrange(8)
        roles, faults = "".join(rng.choice("suuaa-") for _ in range(n)), "".join(rng.choice("----tbd") for _ in range(n))
        assert cheapest_repair(roles, faults) == brute_repair(roles, faults), (roles, faults)


def test_audits_are_compared_rightly_when_all_hashes_collide():
    rng = random.Random(1)
    texts = ["".join(rng.choice("DIK") for _ in range(rng.randrange(12))) for _ in range(60)]
    for collide in (False, True):
        audits = Audits()
        nodes = []
        for text in texts:
            node = 0
            for letter in text:
                node = audits.add(node, letter)
                if collide:
                    audits.hash[node] = 0
            nodes.append(node)
        assert [audits.text(n) for n in nodes] == texts
        assert all(audits.before(a, b) == (s < t) for a, s in zip(nodes, texts) for b, t in zip(nodes, texts))


def test_faults_and_repairs_of_whole_conversations(spark):
    made = conversations()
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows_of(made), SCHEMA).repartition(3)).collect()}
    assert set(found) == set(made)
    for c, turns in made.items():
        ordered, r = in_order(turns, " "), found[c]
        faults = ""
        for k, (role, text) in enumerate(ordered):
            said = re.sub(r"[\x20\x09-\x0D]", "", text)
            faults += "b" if not said else "d" if (role, text) in ordered[:k] else "t" if said[-1] not in ".!?" else "-"
        roles = "".join(role[:1] if role[:1] in "sua" else "-" for role, _ in ordered)
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(x) for x in "bdt")
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        numbers = [t for t, _, _ in turns if t is not None]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        if len(turns) < 9:
            assert (r.cost, r.audit) == brute_repair(roles, faults)
        assert re.fullmatch("(s?(ua)+)?", "".join(t.role[0] for t in r.repaired))
        kept = [t for t, edit in zip(ordered, r.audit.replace("I", "")) if edit != "D"]
        written = [t for t, edit in zip(r.repaired, r.audit.replace("D", "")) if edit != "I"]
        assert [t.text for t in written] == [x for _, x in kept]
