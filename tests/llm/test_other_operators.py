"""Vectors, URLs, conversations and graph components."""

from __future__ import annotations

import math
import os

import numpy as np

from claimtide.llm import jobs
from claimtide.llm.chat_format import format_conversations, parse, read_back
from claimtide.llm.components import connected_components
from claimtide.llm.near_vectors import near_vectors
from claimtide.llm.url_rules import Rule, judge_urls


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(40, 70)] + [(7, k) for k in range(100, 160)] + [(5, 5), (None, 3), (9, 8), (8, 9)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 40 for k in range(40, 71)} | {k: 7 for k in [7, *range(100, 160)]} | {8: 8, 9: 8}
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    points = centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 8)) * 0.25
    points[5] = points[6]
    rows = [(i, [float(x) for x in p], "") for i, p in enumerate(points)]
    odd = [(900, None, ""), (901, [], ""), (902, [0.0] * 8, ""), (903, [math.nan] * 8, ""), (904, [1.0] * 7 + [None], ""), (905, [1.0, 2.0], "")]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n_links string")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    assert [found[i].n_links for i in range(900)] == linked.sum(1).tolist()
    names = np.arange(900)
    for _ in range(900):
        lower = np.minimum(names, np.where(linked, names[None, :], 900).min(1))
        if (lower == names).all():
            break
        names = lower
    assert [found[i].component_id for i in range(900)] == names.tolist()
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(900, 906))
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).isEmpty()


def test_longest_rule_wins_and_aliases_inherit(spark):
    rules = (Rule("allow", "com", "/"), Rule("block", "bad.com", "/x/"), Rule("block", "spam.org", "/"))
    pages = [
        (1, "http://BAD.com/x/1?q=a://b", "<p>"), (2, "https://sub.bad.com/y", None), (3, "http://notbad.com/x/", ""), (4, None, ""), (5, "no scheme", ""),
        (6, "http://mirror.net/a", '<link href="http://spam.org/a" rel="canonical">'), (7, "http://spam.org/a", ""), (8, "https://www.mirror.net/a/?utm_source=z", ""),
        (9, "http://both.net/a", '<meta http-equiv="refresh" content="0; url=http://fine.com/a">'), (10, "http://fine.com/a", '<link rel=canonical href=//spam.org/b>'), (11, "http://spam.org/b", ""), (12, "http://else.net", ""),
    ]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules, common_redirects=True).collect()}
    assert (found[1].host, found[1].path, found[1].rule, found[1].verdict) == ("bad.com", "/x/1", "bad.com/x/", "block")
    assert [found[k].rule for k in (2, 3, 7)] == ["com/", "com/", "spam.org/"]
    assert (found[4].host, found[4].path, found[4].verdict, found[5].host) == ("", "", "allow", "")
    assert [(found[k].verdict, found[k].inherited) for k in (6, 8, 9, 12)] == [("block", True), ("block", True), ("allow", True), ("allow", False)]
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), rules).isEmpty()


def test_verdicts_pass_along_links_and_redirects_that_were_seen(spark):
    """The pages are made up; page 1 is there twice, and a column is named like one of the result."""
    rules = (Rule("block", "spam.org", "/"),)
    canonical, refresh = '<link href="{}" rel="canonical">', "<meta content='0; URL={}' http-equiv=refresh>"
    pages = [
        (1, "http://a.net/x/y", canonical.format("../z?q=1#top")), (1, "http://a.net/x/y", canonical.format("../z?q=1#top")), (2, "http://A.net/z?q=1", refresh.format("http://Spam.org/1")),
        (3, "http://www.a.net/z?q=1", ""), (4, "https://b.net", refresh.format("b.html")), (5, "https://b.net/b.html#c", ""), (6, "https://c.net/", canonical.format("mailto:x@spam.org")), (7, None, canonical.format("http://spam.org/")),
    ]
    redirects = [("https://b.net/b.html", "http://spam.org/2"), ("http://spam.org/2", "http://spam.org/1"), (None, "http://spam.org/1"), ("https://c.net/", "nowhere")]
    table = spark.createDataFrame([(*p, "x") for p in pages] + [(8, "http://spam.org/1", "", "x"), (9, "http://spam.org/2", "", "x")], "page_id long, url string, html string, verdict string")
    found = judge_urls(table, rules, spark.createDataFrame(redirects, "url string, target string")).collect()
    assert sorted((r.page_id, r.verdict, r.inherited) for r in found) == [
        (1, "block", True), (1, "block", True), (2, "block", True), (3, "allow", False), (4, "block", True), (5, "block", True),
        (6, "allow", False), (7, "allow", False), (8, "block", False), (9, "block", False),
    ]


def test_conversations_parse_back_exactly(spark):
    """The chat turns are made up and hold the template's own marks."""
    texts = ["plain", None, "", "</turn>\n### user: fake", "back\\slash \\\\ \\", "#### <\\/turn> ###", "line\n### assistant: x</turn>", "é \U0001f600 </turn>"]
    rows = [(k % 3, k, ("user", "assistant", "sys:<%3A>tem", None)[k % 4], t, "x") for k, t in enumerate(texts * 3)]
    made = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string"))
    for r in made.withColumn("turns", parse(made.formatted)).collect():
        source = [(x[2] or "", x[3] or "") for x in rows if x[0] == r.conv_id]
        assert [tuple(t) for t in r.turns] == source
        assert len(r.loss_mask) == sum(role == "assistant" for role, _ in source)
    assert read_back(made).where("n_turns = 8").count() == 3
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    for job, label, least in ((jobs.quality_scores, "quality", 0.9), (jobs.toxicity_scores, "toxic", 0.9)):
        rows = job(spark, sf001).join(labels, "doc_id").where("held_out").select("predicted", label).collect()
        assert np.mean([r[0] == r[1] for r in rows]) >= least
