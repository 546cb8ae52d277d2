"""A row's result does not depend on which rows lie beside it."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from claimtide.llm.near_vectors import near_vectors
from claimtide.llm.quality_net import QualityNet, probabilities


def test_equal_texts_score_equally_beside_any_other():
    rng = random.Random(2)
    text = lambda n: "".join(rng.choice("abc é#") for _ in range(n))
    net = QualityNet(out=np.random.default_rng(4).normal(size=25))
    for size in (1, 2, 4, 127, 128, 130, 700):
        one = text(size)
        alone = probabilities(net, pa.array([one]))[0]
        for other in ("", "z", text(3), text(400)):
            scores = probabilities(net, pa.array([other, one, other, one, None]))
            assert scores[1] == scores[3] == alone


def test_vectors_of_each_length_are_linked_among_themselves(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(50)]
    rows += [(100, [1.0, 2.0]), (101, [2.0, 4.0]), (102, [-1.0, 5.0]), (103, [1.0, 2.0, 3.0]), (104, [0.0] * 3)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [found[k] for k in range(100, 105)] == [(1, 100), (1, 100), (0, 102), (0, 103), (0, 104)]


def test_rows_that_repeat_one_id_meet_once(spark):
    """So many of them that they fill several blocks by number, but share one by id."""
    rows = [(7, [1.0, 2.0, 3.0])] * 2500
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).distinct().collect()
    assert [(r.n_links, r.component_id) for r in found] == [(2500 * 2499, 7)]
