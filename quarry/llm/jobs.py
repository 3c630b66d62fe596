"""Jobs that prepare training data from the tables of a folder; each takes ``(spark, root)``.

An operator returns its own columns (cleaned texts, spans, files); a job names its operator's
parameters for production and returns compact columns that are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.centroids import cluster_vectors
from quarry.llm.language_id import fit_filters, identify_language
from quarry.llm.manifest import build_manifest, prove, row_digest
from quarry.llm.ngram_join import join_similar
from quarry.llm.packing import pack_documents
from quarry.llm.passage_dedup import repeated_passages
from quarry.llm.quality_rules import apply_rules
from quarry.llm.related_packing import pack_related
from quarry.llm.secret_scan import scan_secrets
from quarry.llm.source_mix import mix_sources
from quarry.llm.text import lower_ascii
from quarry.llm.url_filter import judge_urls
from quarry.llm.vector_search import nearest_vectors
from quarry.llm.warc import read_archives, write_archives
from quarry.sources.storage import fresh_dir
from quarry.sources.tables import read_table

#: Sites and folders by host, path and verdict: one site's English pages are blocked except on its
#: main host, and .net pages in two languages are blocked.
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


#: A vocabulary of word pieces in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"


def find_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every paragraph that occurs in several documents, exactly or nearly, and which occurrences to remove."""
    return repeated_passages(read_table(spark, root, "documents"))


def near_equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word sequences."""
    docs = read_table(spark, root, "documents")
    return join_similar(docs, words=3, percent=90).select("doc_id", "n_shingles", "component_id")


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of each 20th vector, by inner product."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the rest are marked held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    filters = fit_filters(docs.filter(part != 0))
    named = docs.select("doc_id", F.coalesce(part == 0, F.lit(False)).alias("held_out"), identify_language(F.col("text"), filters).alias("found"))
    return named.select("doc_id", "held_out", "found.*")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted.

    Blocks are short, so that small sources come near their targets too.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    placed, pieces = mix_sources(docs, block_words=64)
    taken = pieces.groupBy("row").agg(F.sum("length").alias("words"))
    return placed.join(taken, F.col("mix.row") == F.col("row"), "left").select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", F.coalesce("words", F.lit(0)).alias("taken")
    )


def pack_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 4096 tokens."""
    docs = read_table(spark, root, "documents")
    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(docs, file, keep_ids=False, group_tokens=64 << 20)


def filter_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL under ``SITE_RULES``."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    judged = judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "url_verdict.*")


def rate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts of repetition and symbols for every document, and whether the quality rules keep it."""
    rated = apply_rules(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return rated.select("doc_id", *[F.col(f"quality.{n}").alias(n) for n in names])


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets every document holds, and where."""
    found = scan_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    base = ("assign", "access", "hex")
    spans = F.col("secrets")

    def joined(which: Column) -> Column:
        return F.array_join(
            F.transform(which, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
            ",",
        )

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(k) for k in base],
        F.sha2(joined(F.filter(spans, lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        joined(spans).alias("spans"),
    )


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back: its payload, and which record repeats which."""
    path = fresh_dir(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path, "page_id", "url", "html", date="2024-01-01T00:00:00Z")

    def page(record_id: str) -> Column:
        return F.expr(f"try_cast(regexp_extract({record_id}, '([0-9-]+)>$', 1) as long)")

    return read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def prove_documents(spark: SparkSession, root: str) -> DataFrame:
    """A proof that every document belongs to the dataset, and whether it still holds after a change.

    A third of the documents claim to be their own text in lower case; those that this changes fail.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    text = F.when(changed, lower_ascii(F.col("text"))).otherwise(F.col("text"))
    rows = docs.select("doc_id", "lang", row_digest(*others, F.col("text")).alias("leaf"), row_digest(*others, text).alias("claimed"))
    manifest = build_manifest(rows, "lang", "doc_id", "leaf")
    return prove(manifest, "claimed").select(
        "row.doc_id",
        "row.leaf",
        "subroot",
        F.lit(manifest.root).alias("root"),
        F.sha2(F.lower(F.hex("proof")), 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"),
        (F.col("folded") == F.lit(manifest.root)).alias("verified"),
    )


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every vector, out of 40, and how far it lies from its centroid."""
    assigned, clusters = cluster_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
    own = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(clusters.agg(F.sum("inertia")).first()[0]).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
    # A row per cluster.
    return assigned.join(F.broadcast(own), "cluster").select("vec_id", *[c for c in (assigned.columns + own.columns[1:]) if c != "vec_id"])


def pack_related_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in sequences that hold related documents."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_related(read_table(spark, root, "documents"), file, keep_ids=False)
