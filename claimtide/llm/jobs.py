"""Jobs on the tables of a text corpus: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.llm.near_text import near_duplicates
from claimtide.llm.near_vectors import near_vectors
from claimtide.llm.packing import pack_documents
from claimtide.llm.quality_net import fit_quality, score_quality
from claimtide.llm.reference_text import without_earlier_text
from claimtide.llm.repeats import repeated_passages
from claimtide.llm.source_mix import mix_sources
from claimtide.llm.toxicity import fit_toxicity, score_toxicity
from claimtide.llm.url_rules import Rule, judge_urls
from claimtide.sources.tables import read_table


def held_out() -> Column:
    """A fifth of the documents, by a checksum of their id, that no model is fitted on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates, on shingles of four words and a similarity of 0.8 or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, from labels of documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    net = fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    scored = score_quality(docs.select("doc_id", "text"), net)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score, from labels of documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    lexicon = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    scored = score_toxicity(docs.select("doc_id", "text"), lexicon)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, with sources weighing 5, 2, 1 in turn."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "times")


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, with the documents that hold them."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))


#: Rules of the crawl: an allowed top-level domain, with parts of sites that are blocked or allowed after all.
CRAWL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by the crawl's rules and the verdicts on its aliases."""
    judged = judge_urls(read_table(spark, tables_dir, "pages"), CRAWL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "inherited")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's links with a cosine of 0.9 or more, and its component."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))


def documents_without_earlier_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document, how many of them lie in 50 words that an earlier document has too, and a digest of the rest."""
    cut = without_earlier_text(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
