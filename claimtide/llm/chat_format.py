"""Conversations as training text with a loss mask, in a template that can be parsed back.

A turn is written ``### role: text</turn>`` and a line break.  Each text is first
rendered as it is and parsed again; where the parser would not return the same
text, its control strings are escaped with backslashes.  The finished conversation is parsed
once more and must give back its turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAD, END = "### ", "</turn>"


def escape(text: Column) -> Column:
    """Put backslashes into control strings, and double those that are there."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit(END), F.lit("<\\/turn>")), F.lit("##"), F.lit("#\\#"))


def unescape(text: Column) -> Column:
    return F.when(F.contains(text, F.lit("\\")), F.regexp_replace(text, r"(?s)\\(.)", "$1")).otherwise(text)


def _escaped_role(role: Column) -> Column:
    for sign, code in (("%", "%25"), (":", "%3A"), ("<", "%3C")):
        role = F.replace(role, F.lit(sign), F.lit(code))
    return role


def _role(role: Column) -> Column:
    for sign, code in (("<", "%3C"), (":", "%3A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(sign))
    return role


def parse(formatted: Column) -> Column:
    """Turns (role, text) of a formatted conversation."""
    turns = F.split(formatted, f"{END}\n")
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)

    def turn(x: Column) -> Column:
        role = F.substring_index(x, ":", 1)
        text = F.substring(x, F.length(role) + 3, F.length(x))
        return F.struct(_role(F.substring(role, F.lit(len(HEAD) + 1), F.length(role))).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, turn)


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text; other columns are ignored), one row per conversation.

    Returns ``conv_id``, ``formatted`` and ``loss_mask``: start (from 0) and length, in
    characters of ``formatted``, of each text of ``learned_role``.  Turns go by
    ``turn`` with null first, ties by role and text, and repeated rows are
    repeated turns.  Null roles and texts are empty.  A null conv_id is a conversation of its own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    marked = F.contains("text", F.lit(END)) | F.contains("text", F.lit(HEAD.strip()))
    faithful = ~marked & (unescape(F.col("text")) == F.col("text"))
    rows = rows.withColumn("body", F.when(faithful, F.col("text")).otherwise(escape(F.col("text"))))
    rows = rows.withColumn("head", F.concat(F.lit(HEAD), _escaped_role(F.col("role")), F.lit(": ")))
    rows = rows.withColumn("line", F.concat("head", "body", F.lit(f"{END}\n")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.coalesce(F.sum(F.length("line")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumns({"place": F.row_number().over(order), "start": before + F.length("head")})
    gathered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "line", "start", F.length("body").alias("length"), "role", "text"))).alias("turns"))
    learned = F.filter("turns", lambda x: x["role"] == learned_role)
    made = gathered.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda x: x["line"]), "").alias("formatted"),
        F.transform(learned, lambda x: F.struct(x["start"].alias("start"), x["length"].cast("long").alias("length"))).alias("loss_mask"),
        F.transform("turns", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("source"),
    )
    checked = F.when(parse(F.col("formatted")) == F.col("source"), F.col("formatted")).otherwise(F.raise_error(F.lit("a formatted conversation does not parse back to its turns")))
    return made.select("conv_id", checked.alias("formatted"), "loss_mask")


def read_back(conversations: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say: their turns, and the text under the loss mask."""
    turns = F.array_join(F.transform(parse(F.col("formatted")), lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    learned = F.transform("loss_mask", lambda x: unescape(F.substring(F.col("formatted"), (x["start"] + 1).cast("int"), x["length"].cast("int"))))
    read = conversations.select("conv_id", F.size(parse(F.col("formatted"))).cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"), F.array_join(learned, "").alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
    return read.select("conv_id", "n_turns", "turns_sha256", F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
