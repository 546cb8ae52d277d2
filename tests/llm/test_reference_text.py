"""Removal of text that earlier documents hold, against brute force."""

from __future__ import annotations

import random
import re

import pytest

from claimtide.llm.jobs import documents_without_earlier_text
from claimtide.llm.reference_text import SuffixAutomaton, without_earlier_text
from claimtide.sources.tables import read_table

SCHEMA = "doc_id long, text string, spans string, piece int, n_words string"


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute(texts: dict[int, str | None], size: int) -> dict[int, tuple[int, int, str]]:
    seen: set[tuple] = set()
    out = {}
    for d in sorted(texts):
        words = split(texts[d])
        windows = [tuple(words[k : k + size]) for k in range(len(words) - size + 1)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(size)}
        seen.update(windows)
        out[d] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    return out


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(n)]


def texts() -> dict[int, str | None]:
    """Made-up texts: copies, edited copies, passages in other surroundings, text that repeats itself, and odd ones."""
    rng = random.Random(5)
    base, line, passage = words(rng, 300), words(rng, 30), words(rng, 55)
    out: list[str | None] = [" ".join(base), None, "", " \n\t", "one", " ".join(base), "  ".join(base).upper()]
    for k in range(12):
        edited = list(base)
        edited[rng.randrange(300)] = "Edited"
        out.append("\n".join(edited))
        out.append(" ".join([*words(rng, 40 + k), *line, *words(rng, 60)]))
        out.append(" ".join([*words(rng, 20 + k), *passage, *words(rng, 35), *passage[: 49 + k % 2], *words(rng, 9)]))
    out += ["same " * 500, "same " * 77, "Same " * 60, "a b " * 90, " ".join(words(rng, 9000)), "  é " + " ".join(base[100:170])]
    return dict(zip(rng.sample(range(1000), len(out)), out))


@pytest.mark.parametrize("shard_pieces", [500, 3])
def test_matches_brute_force(spark, shard_pieces):
    made = texts()
    docs = spark.createDataFrame([(d, t, "x", 1, "y") for d, t in made.items()], SCHEMA).repartition(3)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in without_earlier_text(docs, shard_pieces=shard_pieces).collect()}
    assert found == brute(made, 50)


def test_whole_documents_match_brute_force(spark, sf001):
    made = {r.doc_id: r.text for r in read_table(spark, sf001, "documents").collect()}
    found = {r.doc_id: (r.n_words, r.n_removed) for r in documents_without_earlier_text(spark, sf001).collect()}
    assert found == {d: v[:2] for d, v in brute(made, 50).items()}


def test_repeated_ids_missing_ids_and_empty_tables(spark):
    long = " ".join(words(random.Random(1), 80))
    rows = [(None, long), (None, long), (4, long), (4, long), (4, "other " * 60), (9, long + " end")]
    found = sorted((r.doc_id or 0, r.n_removed, r.n_words) for r in without_earlier_text(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(0, 0, 80), (0, 0, 80), (4, 0, 60), (4, 0, 80), (4, 0, 80), (9, 80, 81)]
    assert without_earlier_text(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_automaton_finds_the_longest_matches():
    rng = random.Random(3)
    for _ in range(200):
        held = [[rng.randrange(3) for _ in range(rng.randrange(12))] for _ in range(3)]
        automaton = SuffixAutomaton()
        for h in held:
            automaton.add(h)
        text = [rng.randrange(3) for _ in range(15)]
        runs = {tuple(h[a : a + 3]) for h in held for a in range(len(h) - 2)}
        covered = {k + j for k in range(13) if tuple(text[k : k + 3]) in runs for j in range(3)}
        assert {k for a, b in automaton.spans(text, 3) for k in range(a, b)} == covered
