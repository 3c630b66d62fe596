"""From raw documents to packed training sequences.

Documents that break quality rules go, one of each group of near duplicates stays, secrets are
masked, sources are mixed to their weights, and the result is tokenized and packed. Each stage is
written as Parquet and read by the next, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.jobs import TOKENIZER
from quarry.llm.ngram_join import join_similar
from quarry.llm.packing import pack_documents
from quarry.llm.quality_rules import apply_rules
from quarry.llm.secret_scan import redact, scan_secrets
from quarry.llm.source_mix import mixed_documents
from quarry.llm.text import stored
from quarry.sources.tables import read_table


def _with_text(rows: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The given columns of ``rows`` with a new text and its length."""
    new = {"text": text.alias("text"), "n_chars": F.length(text).cast("long").alias("n_chars")}
    return rows.select(*[new.get(c, F.col(c)) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without their source's boilerplate lines."""
    # Written before the filter: Spark would move the filter down and compute the measures again for it.
    rated = stored(apply_rules(docs).drop("text").withColumn("quality", F.struct("quality.kept", "quality.text")), "rated")
    return _with_text(rated.filter("quality.kept"), docs.columns, F.col("quality.text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents that share four fifths of their five-word sequences, the first by id."""
    groups = join_similar(docs, words=5, percent=80)
    first = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_code") == F.col("first_code"))).select(
        F.col("doc_id").alias("_id"), F.col("text_code").alias("_code")
    )
    code = F.xxhash64(F.coalesce("text", F.lit("")))
    kept = docs.withColumn("_text_code", code).join(
        first.distinct(), (F.col("_text_code") == F.col("_code")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    )
    return kept.dropDuplicates(["_text_code", "doc_id"]).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of passwords, keys and tokens."""
    return _with_text(scan_secrets(docs), docs.columns, redact(F.col("text"), F.col("secrets")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, so that sources have their shares of all words."""
    mixed = mixed_documents(docs, block_words=512)
    return _with_text(mixed, docs.columns, F.col("text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids with their place in sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("secret scan", mask_secrets),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
