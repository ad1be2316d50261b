"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), where ``docs`` holds what the stage
before it kept: doc_id, text, lang, source and n_chars.  ``run`` writes each
result to the shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.llm import language_id, line_dedup, mixing, near_documents, packing
from settleflow.llm.queries import END_ID, word_tokenizer
from settleflow.llm.storage import passing_tables, stored

LEAST_SHARE = 0.5  # of a document's words in its main language


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without words, and those mostly in no one language."""
    found = language_id.identify(docs, F.lit(True)).where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SHARE))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that repeat earlier ones, and documents of which nothing is left."""
    return line_dedup.drop_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-equal ones."""
    first = near_documents.near_documents(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of the words."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents' tokens out in training sequences."""
    return packing.pack_documents(docs, word_tokenizer(), END_ID)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near documents", keep_one_of_each_group),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        with passing_tables(spark):
            docs = stored(stage(spark, docs, folder), name.replace(" ", "-"), keep=True)
    return docs
