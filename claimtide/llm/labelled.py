"""A bounded, repeatable sample of labelled texts to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of at most ``per_class`` documents of either class, first by a hash of doc_id.

    The choice is made on ids alone, so at most 2 * ``per_class`` ids are
    broadcast to the scan of ``docs`` and as many texts come back.  Null labels,
    ids and texts are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null").dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id")
    chosen = known.where("label = 0").orderBy(order, "doc_id").limit(per_class).unionByName(known.where("label = 1").orderBy(order, "doc_id").limit(per_class))
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return [r.text for r in rows], [r.label for r in rows]
