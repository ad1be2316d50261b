"""The corpus operators over a folder of tables: each query takes (spark, folder)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.llm import (
    language_id,
    language_model,
    line_dedup,
    mixing,
    near_documents,
    packing,
    pseudonyms,
    simhash,
    spots,
    vector_search,
)

END_ID = 2


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _remainder(divisor: int):
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def word_tokenizer() -> str:
    """Path of the word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def private_values(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal numbers and dates replaced.

    The key is the setting settleflow.pseudonymKey.  Without one, a random key
    is used and forgotten: values stay linked within this result only, and
    nobody can undo them.
    """
    key = spark.conf.get("settleflow.pseudonymKey", None) or secrets.token_hex(16)
    return pseudonyms.pseudonymise(_documents(spark, folder), key)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model of six sevenths of them."""
    return language_model.score_texts(_documents(spark, folder), _remainder(7) == 2)


def lines_once(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that repeat earlier ones."""
    return line_dedup.drop_repeated_lines(_documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, of an edited copy, and how alike they are."""
    return spots.fingerprint_edits(_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the largest inner product, for one embedding in fifty."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(finite).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return vector_search.nearest(vectors, vectors.where("id % 50 = 0"), 5)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with set shares of the sources takes."""
    return mixing.mix_sources(_documents(spark, folder))


def near_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-equal documents that each document belongs to."""
    return near_documents.near_documents(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of each document stand in the training sequences."""
    return packing.pack_documents(_documents(spark, folder), word_tokenizer(), END_ID)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from two thirds of them."""
    return language_id.identify(_documents(spark, folder), _remainder(3) != 1)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, and the group of documents whose fingerprints almost agree."""
    return simhash.near_copies(_documents(spark, folder))
