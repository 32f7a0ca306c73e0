"""The corpus operators applied to whole tables: each takes a session and the folder that holds them.

Tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names, unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import (
    byte_bpe,
    exact_dedup,
    html_text,
    language,
    licenses,
    packing,
    quality,
    repeats,
    simhash,
    token_counts,
    toxicity,
    vector_codes,
)
from eventmart.session import new_workspace, shared_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    shared_dir(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def _remainder(n: int) -> Column:
    """A stable split of documents into ``n`` parts."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def _tokenizer_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels; ``held_out`` marks the rest."""
    docs = _table(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, root, "labels").where(_remainder(4) != 2))
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(_table(spark, root, "pages"), keep=["page_id", "url"])


def token_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    path = _tokenizer_file(tokenizers, "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(_table(spark, root, "documents"), path, keep=["doc_id"])
    return byte_bpe.decode_documents(encoded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document after passages of earlier documents are taken out, as counts and a digest."""
    left = repeats.remove_repeats(_table(spark, root, "documents"), keep=["doc_id", "text"])
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The copy that stays for every document, and how many share its text."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every document piece in training sequences of 4096 tokens."""
    path = _tokenizer_file(tokenizers, "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(_table(spark, root, "documents"), path, with_ids=False).checkpoint())


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the least document of its group of near copies."""
    groups = simhash.near_duplicate_groups(_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices found in every document."""
    return licenses.scan_licenses(_table(spark, root, "documents"), keep=["doc_id"])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them; ``held_out`` marks the rest."""
    docs = _table(spark, root, "documents")
    model = language.fit_languages(docs.where(_remainder(3) != 1))
    found = language.identify_languages(docs, model, keep=["doc_id"])
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document and whether it is kept."""
    return quality.judge(_table(spark, root, "documents"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as four codebook numbers, with its error and the summed error of its label."""
    vectors = _table(spark, root, "embeddings")
    codebooks = vector_codes.fit_codebooks(vectors)
    path = new_workspace(spark, "vector-codes")
    vector_codes.encode_vectors(vectors, codebooks, keep=["vec_id", "label"]).write.parquet(path)
    coded = vector_codes.with_group_total(spark.read.parquet(path), "label", "error", "label_error")
    return coded.select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence."""
    path = _tokenizer_file(tokenizers, "piece_bpe_32k.model")
    return token_counts.count_tokens(_table(spark, root, "documents"), path, keep=["doc_id"])
