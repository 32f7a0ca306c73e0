"""From raw documents to packed training sequences, one stored stage after the other.

Each stage takes (spark, docs, root), works on all documents that the one before kept,
and returns the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import exact_dedup, language, packing, repeats, simhash
from eventmart.session import new_workspace, shared_dir


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without any language: no text, or no letter in it. The language found fills ``lang`` where it is NULL.

    If no document has a label to learn from, none is filled.
    """
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    model = language.fit_languages(written)
    if not model.languages:
        return written
    found = language.identify_languages(set_apart(written), model, keep=["_rest", "text"])
    return put_back(found, docs, text=F.col("text"), lang=F.coalesce("_rest.lang", "lang_pred"))


def set_apart(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, and all other columns as one, so that none of them is taken for an operator's own."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", F.struct(*rest).alias("_rest"))


def put_back(found: DataFrame, docs: DataFrame, **new: Column) -> DataFrame:
    """The columns of ``docs`` again, with the ``new`` ones in their place."""
    return found.select(*(new.get(c, F.col(f"_rest.`{c}`")).alias(c) for c in docs.columns))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``_row_key``, a number of each row of a stored table that sorts by doc_id, with NULL last.

    Its last 18 digits are the row's place: a hash of the file, and the row in it. They
    stay the same however often and in whatever parts the table is read.
    """
    number = "decimal(38,0)"
    first = F.coalesce(F.col("doc_id").cast("decimal(19,0)"), F.lit("9" * 19).cast("decimal(19,0)"))
    place = F.pmod(F.xxhash64("_metadata.file_path"), F.lit(10**9)) * 10**9 + F.col("_metadata.row_index")
    return docs.withColumn("_row_key", (first * F.lit(10**18).cast("decimal(19,0)") + place.cast("decimal(18,0)")).cast(number))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each text, that with the least doc_id."""
    keyed = with_row_key(docs)
    copies = exact_dedup.exact_duplicates(keyed.select(F.col("_row_key").alias("doc_id"), "text"))
    dropped = copies.where(~F.col("kept")).select(F.col("doc_id").alias("_row_key"))
    return keyed.join(dropped, "_row_key", "left_anti").drop("_row_key")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the least doc_id."""
    shared_dir(spark)
    keyed = with_row_key(docs)
    groups = simhash.near_duplicate_groups(keyed.select(F.col("_row_key").alias("doc_id"), "text"))
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_row_key"))
    return keyed.join(dropped, "_row_key", "left_anti").drop("_row_key")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take passages of earlier documents out of every text; documents with nothing left go.

    Line breaks and other white space stay, and ``n_chars`` follows the text where there is such a column.
    """
    shared_dir(spark)
    left = repeats.remove_repeats(set_apart(docs), keep=["_rest", "text"], keep_spaces=True).where(F.col("text") != "")
    length = F.length("text").cast(dict(docs.dtypes).get("n_chars", "long"))
    return put_back(left, docs, text=F.col("text"), n_chars=length)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise and pack what is left into sequences of 4096 tokens."""
    shared_dir(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, path, with_ids=False).checkpoint())


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared folder and read again."""
    folder = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
