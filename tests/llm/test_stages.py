"""Stages of the corpus pipeline on odd rows, and the parts of operators that only large or unlucky inputs reach."""

from __future__ import annotations

import itertools
import random

import corpus_pipeline
from claimtide.llm import near_text
from claimtide.llm.packing import complete_bin
from claimtide.llm.repeats import repeated_passages
from tests.llm.test_text_operators import words

SCHEMA = "doc_id long, text string, source string, n_chars long, times int, copy string, cut_spans int, toxicity double, suffixes string"


def odd_documents(spark):
    """Made-up rows: no id, one id with two texts, a repeated row, no text, a shared passage, and columns named like the stages' own."""
    shared = words(1, 60)
    texts = [(None, "a text without an id"), (None, None), (1, " ".join([*words(2, 30), *shared])), (1, " ".join(words(3, 90))), (2, ""), (2, "")]
    texts += [(3 + k, " ".join([*words(10 + k, 60 + k), *shared])) for k in range(3)]
    rows = [(i, t, ("c", "b", None)[n] if n < 3 else "ab"[n % 2], len(t or ""), 7, "kept", 8, 0.25, "kept") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def own_columns(rows) -> set[tuple]:
    return {(r.times, r.copy, r.cut_spans, r.toxicity, r.suffixes) for r in rows}


def test_passages_are_cut_from_the_text_that_holds_them(spark):
    docs = odd_documents(spark)
    rows = corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    assert own_columns(rows) == {(7, "kept", 8, 0.25, "kept")}
    shared, before = " ".join(words(1, 60)), {(r.doc_id, r.text) for r in docs.collect()}
    assert {(r.doc_id, (r.text or "").rstrip()) for r in rows} == {(i, (t or "").replace(shared, "").rstrip() if i not in (None, 1) else t or "") for i, t in before}
    assert all(r.n_chars == len(r.text or "") for r in rows)


def test_mix_keeps_rows_without_id_and_tells_equal_ids_apart(spark):
    docs = odd_documents(spark)
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert own_columns(rows) == {(7, "kept", 8, 0.25, "kept")}
    assert {tuple(r) for r in rows} <= {tuple(r) for r in docs.collect()}
    taken = corpus_pipeline.mix_sources(docs).where("times > 0").collect()
    assert {(r.doc_id, r.source) for r in rows} == {(r.doc_id, r.source) for r in taken}
    assert [r.doc_id for r in rows if r.source == "c"] == [None, None]  # a small source is taken twice


def test_stages_return_nothing_for_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages, corpus_pipeline.mix, corpus_pipeline.pack):
        assert stage(spark, docs, "").isEmpty()


def test_passages_of_crowded_seeds_are_the_same(spark):
    """A line of twelve words stands in many surroundings, some of which recur."""
    line = words(50, 12)
    texts = [[*words(100 + k % 40, 45), *line, *words(200 + k % 30, 45)] for k in range(90)]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = sorted(map(tuple, repeated_passages(docs).collect()))
    assert found and found == sorted(map(tuple, repeated_passages(docs, group_suffixes=3).collect()))


def test_groups_dealt_to_many_blocks_are_the_same(spark, monkeypatch):
    """Short texts from one template; half of them have a near copy."""
    texts = [" ".join([*words(1, 40), *words(100 + k // 2, 30), *(["more"] * (k % 2))]) for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(near_text, "BLOCK_DOCUMENTS", 4)
    assert {r.doc_id: r.component_id for r in near_text.near_duplicates(docs).collect()} == {k: k - k % 2 for k in range(60)}


def test_fillings_waste_as_little_as_any():
    for seed in range(200):
        rng = random.Random(seed)
        lengths = [rng.randint(1, 60) for _ in range(9)]
        free = rng.randint(10, 150)
        most = max(s for n in range(10) for c in itertools.combinations(lengths, n) if (s := sum(c)) <= free)
        filling = complete_bin(free, sorted(set(lengths), reverse=True), {x: lengths.count(x) for x in lengths})
        assert sum(filling) == most
        assert all(filling.count(x) <= lengths.count(x) for x in filling)
