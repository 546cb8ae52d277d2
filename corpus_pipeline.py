"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the columns of ``documents``; the last returns where each piece of
each document lies in the training sequences.  ``run`` writes every stage's
result to shared storage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.llm.jobs import held_out
from claimtide.llm.near_text import near_duplicates
from claimtide.llm.packing import pack_documents
from claimtide.llm.repeats import repeated_passages, without_repeats
from claimtide.llm.source_mix import mix_sources
from claimtide.llm.toxicity import fit_toxicity, score_toxicity
from claimtide.sources.tables import materialize_result, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity below 0.5; null and empty texts stay."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    lexicon = fit_toxicity(read_table(spark, tables_dir, "documents"), labels)
    return score_toxicity(docs, lexicon).where("toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; texts without words all stay."""
    others = materialize_result(lambda: near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct(), "pipeline-duplicates")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has too; those of which nothing is left go."""
    cut = without_repeats(docs, materialize_result(lambda: repeated_passages(docs), "pipeline-passages"))
    return cut.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; a document taken twice is two rows.

    Rows without a doc_id take part; rows alike in doc_id, text and source are taken equally often.
    """
    decided = lambda: mix_sources(docs).groupBy("doc_id", "text_id", "source").agg(F.max("times").alias("times")).where("times > 0")
    times = materialize_result(decided, "pipeline-times").select(F.struct("*").alias("mixed"))
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"))
    same = [F.col(f"row.{c}").eqNullSafe(F.col(f"mixed.{c}")) for c in ("doc_id", "source")]
    taken = rows.join(times, [*same, F.xxhash64("row.text") == F.col("mixed.text_id")])
    return taken.select("row", F.explode(F.sequence(F.lit(1), "mixed.times"))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of the documents' pieces in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(lambda stage=stage, docs=docs: stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
