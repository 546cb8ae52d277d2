"""Operators on texts, against brute force over small rows that hold odd cases."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from claimtide.llm.chunk_prints import compare_texts
from claimtide.llm.near_text import near_duplicates
from claimtide.llm.packing import pack_documents
from claimtide.llm.quality_net import score_quality, train
from claimtide.llm.repeats import repeated_passages, without_repeats
from claimtide.llm.source_mix import mix_sources
from claimtide.llm.toxicity import fold, learn, score_toxicity

SCHEMA = "doc_id long, text string, source string, component_id string, n_words int"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)]


def small_corpus() -> list[tuple]:
    """Made-up texts: copies, edited copies, a shared passage, and null, empty, blank, short and long ones."""
    base, shared = words(1, 120), words(2, 60)
    edited = [*base[:60], "edited", *base[61:]]
    texts = [" ".join(base), " ".join(base), " ".join(edited).upper(), None, "", " \n\t", "one", "one", "é\u00a0ü words", " ".join(words(3, 9000))]
    texts += [" ".join([*words(4 + k, 80), *shared, *words(14 + k, 70)]) for k in range(4)]
    texts += ["same " * 300, "same " * 300]
    return [(10 + i, t, ("a", "b", None)[i % 3], "extra", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(small_corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def test_near_duplicates_match_all_pairs(corpus):
    sets = {}
    for doc_id, text, *_ in small_corpus():
        w = split(text)
        sets[doc_id] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    names = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                names = {i: names[a] if n == names[b] else n for i, n in names.items()}
    found = {r.doc_id: r for r in near_duplicates(corpus).collect()}
    assert {i: r.component_id for i, r in found.items()} == names
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_repeated_passages_are_found_whole_and_cut_once(corpus):
    texts = {d: split(t) for d, t, *_ in small_corpus()}
    holders: dict[tuple, set[int]] = {}
    for d, w in texts.items():
        for k in range(len(w) - 49):
            holders.setdefault(tuple(w[k : k + 50]), set()).add(d)
    expected = {(d, k + j) for d, w in texts.items() for k in range(len(w) - 49) if len(holders[tuple(w[k : k + 50])]) > 1 for j in range(50)}
    passages = repeated_passages(corpus)
    rows = passages.collect()
    assert {(r.doc_id, k) for r in rows for k in range(r.first, r.last)} == expected
    left = {r.doc_id: r.text for r in without_repeats(corpus, passages).collect()}
    clean = [d for d in texts if not any(e[0] == d for e in expected)]
    assert all(left[d] == t for d, t, *_ in small_corpus() if d in clean)
    assert sum(" ".join(words(2, 60)) in (t or "") for t in left.values()) == 1


def test_passage_is_found_among_texts_that_share_less_of_it(spark):
    """Other texts hold up to 45 of its 50 words, so they are nearer neighbours on one side of most seeds."""
    shared = words(3, 50)
    texts = [[*words(10, 5), *shared, *words(11, 5)], [*words(12, 8), *shared, *words(13, 2)]]
    texts += [[*words(20 + k, 4), *shared[k % 6 : k % 6 + 45 - k % 20], *words(60 + k, 4)] for k in range(40)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted((r.doc_id, r.first, r.last, r.other_id) for r in repeated_passages(docs).collect()) == [(0, 5, 55, 1), (1, 8, 58, 0)]


def test_every_copy_but_that_of_the_smallest_holder_is_cut(spark):
    """In each of the groups, a text of smaller id shares 45 words of the passage only, and sorts among its eight holders."""
    texts, expected = {}, []
    for group in range(0, 600, 20):
        shared = words(1000 + group, 50)
        texts[group + 1] = [*words(2000 + group, 40), *shared[2:47], *words(3000 + group, 40)]
        texts |= {group + d: [*words(4000 + group + d, 45), *shared, *words(5000 + group + d, 45)] for d in range(2, 10)}
        expected += [(group + d, 45, 95, group + (3 if d == 2 else 2), d != 2) for d in range(2, 10)]
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in texts.items()], "doc_id long, text string")
    assert sorted((r.doc_id, r.first, r.last, r.other_id, r.repeats_earlier) for r in repeated_passages(docs).collect()) == expected


def test_passage_is_found_in_a_text_that_repeats_parts_of_it(spark):
    """In each of the groups, one text holds the passage among many beginnings and ends of it, which sort next to the other text's copy."""
    texts, expected = {}, []
    for group in range(0, 300, 10):
        shared = words(6000 + group, 50)
        parts = [w for k in range(16) for w in [*words(10000 + 20 * group + k, 6), *(shared[1 + k % 4 :] if k % 2 else shared[: 49 - k % 4])]]
        texts[group + 2] = [*parts, *words(20000 + group, 9), *shared, *words(21000 + group, 9)]
        texts[group + 3] = [*words(22000 + group, 7), *shared, *words(23000 + group, 7)]
        expected += [(group + 2, len(parts) + 9, len(parts) + 59, group + 3), (group + 3, 7, 57, group + 2)]
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in texts.items()], "doc_id long, text string")
    assert sorted((r.doc_id, r.first, r.last, r.other_id) for r in repeated_passages(docs).collect()) == expected


def test_packed_pieces_fill_sequences_without_gaps(corpus):
    rows = sorted(pack_documents(corpus, capacity=512).collect(), key=lambda r: (r.sequence_id, r.offset))
    ends: dict[int, int] = {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    assert len(ends) <= -(-sum(r.length for r in rows) // 512) + 1
    assert {r.doc_id for r in rows} == {d for d, *_ in small_corpus()}
    assert [r.length for r in rows if r.doc_id == 13] == [1]


def test_mix_meets_its_targets_and_limits(spark):
    rows = [(i, "word " * (i % 50 + 1), ("a", "b", "c", None)[min(i % 9, 3)], "", 0) for i in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs)
    assert sorted(mixed.collect()) == sorted(mix_sources(docs.repartition(5)).collect())
    sources = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    assert sum(s.target for s in sources) == pytest.approx(1.5 * sum(s["size"] for s in sources))
    assert all(abs(s.taken - s.target) <= 50 and s.target <= 2 * s["size"] for s in sources)
    assert mixed.where("taken > 2 * size").isEmpty()


def test_fingerprints_resist_shifts(spark):
    base = " ".join(words(5, 900))
    rows = [(1, base, "inserted at the front " + base), (2, base, " ".join(words(6, 900))), (3, None, ""), (4, "a", None)]
    made = {r.id: r for r in compare_texts(spark.createDataFrame(rows, "id long, a string, b string"), "a", {"alike": "b"}).collect()}
    assert made[1].alike > 0.9 and made[1].a == made[2].a
    assert made[2].alike == 0 and made[3].alike == 1 and made[4].alike == 0


def test_lexicon_sees_through_disguises(spark):
    """The insults and sentences are made up for this test."""
    toxic = [" ".join([*words(k, 30), "grumblor", *words(k + 500, 20)]) for k in range(60)]
    clean = [" ".join(words(k + 1000, 50)) for k in range(200)]
    lexicon = learn(toxic + clean, [1] * 60 + [0] * 200)
    assert fold("GRUMBL0R") == " grumblor "
    rows = [(1, "what a GRUMBL0R you are", 0.0), (2, "what a fine day", 0.0), (3, None, 0.0), (4, "", 0.0)]
    scores = {r.id: r.toxicity for r in score_toxicity(spark.createDataFrame(rows, "id long, text string, toxicity double"), lexicon).collect()}
    assert scores[1] > 0.5 > scores[2] == scores[3] == scores[4]


def test_lexicon_learns_accented_words_that_clean_texts_hold_without_accents(spark):
    """The words are made up for this test."""
    toxic = [" ".join([*words(k, 30), "gr\u00fbmblor", *words(k + 500, 20)]) for k in range(60)]
    clean = [" ".join([*words(k + 1000, 50), *["grumblor"] * (k % 2)]) for k in range(200)]
    lexicon = learn(toxic + clean, [1] * 60 + [0] * 200)
    rows = spark.createDataFrame([(1, "what a gr\u00fbmblor you are"), (2, "what a grumblor you are")], "id long, text string")
    scores = {r.id: r.toxicity for r in score_toxicity(rows, lexicon).collect()}
    assert scores[1] > 0.5 > scores[2]


def test_terms_inside_harmless_phrases_do_not_count(spark):
    """The words are made up for this test: a grumblor is an insult, a grumblor valve is a part of a machine."""
    toxic = [" ".join([*words(k, 30), "grumblor", *words(k + 500, 20)]) for k in range(200)]
    clean = [" ".join([*words(k + 1000, 50), *(["Grumblor, valve"] if k % 10 == 0 else [])]) for k in range(400)]
    lexicon = learn(toxic + clean, [1] * 200 + [0] * 400)
    assert " grumblor valve " in lexicon.exceptions and " grumblor " not in lexicon.exceptions
    texts = ["turn the grumblor valve", "you grumblor", "you grumblor turn the grumblor valve", "turn the valve"]
    scores = [r.toxicity for r in score_toxicity(spark.createDataFrame(list(enumerate(texts)), "id long, text string").coalesce(1), lexicon).collect()]
    assert scores[0] == scores[3] < 0.5 < min(scores[1:3])


def test_small_sources_meet_their_targets(spark):
    """Few documents of very different sizes: each source comes within a twentieth of its size."""
    sizes = {s: [900 - 13 * s, 700, 400 + s, 210, 90, 40, 15, 5 + s] for s in range(9)}
    rows = [(s * 100 + k, " ".join(["w"] * n), str(s), float("nan") if k else None) for s, ns in sizes.items() for k, n in enumerate(ns)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score double")
    for quality in (None, docs.score):
        taken = {}
        for r in mix_sources(docs, quality=quality).collect():
            assert r.taken <= 2 * r.size
            target, total = taken.get(r.source, (r.target, 0))
            taken[r.source] = target, total + r.taken
        assert len(taken) == 9 and all(abs(total - target) <= 120 for target, total in taken.values()), taken


def test_quality_network_tells_debris_from_text(spark):
    good = [" ".join(words(k, 60)) for k in range(80)]
    bad = [" ".join(w + "###" for w in words(k + 100, 60)) for k in range(80)]
    net = train(good + bad, [1] * 80 + [0] * 80)
    rows = [(1, " ".join(words(900, 3000))), (2, " ".join(w + "###" for w in words(901, 70))), (3, None), (4, "")]
    scores = {r.id: r.quality_score for r in score_quality(spark.createDataFrame(rows, "id long, text string"), net).collect()}
    assert scores[1] > 0.5 > scores[2]
    assert scores[3] == scores[4]


def test_empty_tables_give_empty_results(nothing):
    passages = repeated_passages(nothing)
    for result in (near_duplicates(nothing), passages, without_repeats(nothing, passages), pack_documents(nothing), mix_sources(nothing)):
        assert result.isEmpty()
    assert score_toxicity(nothing, learn([], [])).isEmpty()
    assert score_quality(nothing, train([], [])).isEmpty()


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a b c d e f", None, None, None), (1, "a b c d e f", None, None, None), (1, "a b c d e f", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert near_duplicates(docs).count() == 3
    assert repeated_passages(docs).isEmpty()
    assert pack_documents(docs).count() == 3
    assert mix_sources(docs).count() == 3
