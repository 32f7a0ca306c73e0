"""Exact duplicates of whole texts, in DataFrame operations only.

Copies are merged in three steps, each of which compares the full text beside its
digest: within the rows a task has read, then within salted groups, so that a text
that makes up much of the corpus is spread over many tasks, and last among the few
winners that the salts leave. What goes back to the documents is only the digest
and the id of the copy to keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 32


def normal_text(text: str = "text") -> Column:
    """The text with each run of ASCII white space as one space; NULL as the empty text."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every document.

    Of equal texts the row with the least doc_id is kept. NULL and empty texts are equal.
    A repeated doc_id in a group marks each of its rows as kept; a NULL doc_id is kept
    only where the whole group has none.
    """
    texts = docs.select("doc_id", normal_text().alias("_text")).withColumn("text_sha256", F.sha2("_text", 256))
    # Spark's partial aggregation is the merge within a task; the salt then deals equal texts to many tasks.
    salted = (
        texts.withColumn("_salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
        .groupBy("text_sha256", "_salt", "_text")
        .agg(F.min("doc_id").alias("_keep"), F.count(F.lit(1)).alias("_n"))
    )
    winners = salted.groupBy("text_sha256", "_text").agg(F.min("_keep").alias("keep_id"), F.sum("_n").alias("group_size"))
    # Different texts with one digest stay apart by their length and a second hash.
    second = [F.length("_text").alias("_length"), F.xxhash64("_text").alias("_hash")]
    found = winners.select("text_sha256", *second, "keep_id", "group_size")
    return (
        texts.select("doc_id", "text_sha256", *second)
        .join(found, ["text_sha256", "_length", "_hash"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )
