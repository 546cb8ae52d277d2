"""Tables that jobs write on the way to a result."""

from __future__ import annotations

import os

from claimtide.sources.tables import materialize, materialize_result


def test_only_the_result_stays(spark):
    before = materialize(spark.range(3), "before")
    inner = []

    def build():
        inner.append(materialize(before.selectExpr("id * 2 AS id"), "inner"))
        return inner[0].where("id > 0")

    result = materialize_result(build, "result")
    folder = lambda df: os.path.dirname(df.inputFiles()[0].removeprefix("file://"))
    assert sorted(r.id for r in result.collect()) == [2, 4]
    assert os.path.isdir(folder(before)) and os.path.isdir(folder(result))
    assert not os.path.exists(folder(inner[0]))
