"""Analyzer steps as DataFrame transformations.

Every step keeps one output row per input row and works on any table with an ``id`` column
and a text or token column, so the same code analyzes documents, dump pages and queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import text as T
from quarry.functions.columns import let

QUERY_TERMS_SCHEMA = "term string, qtf bigint"


def clean_texts(docs: DataFrame, content: str = "content") -> DataFrame:
    """``(id, content)`` -> ``(id, text)`` with only ASCII letters and white space, lower-cased."""
    return docs.select(F.col("id"), T.clean_text(content).alias("text"))


def tokenize_texts(cleaned: DataFrame, text: str = "text") -> DataFrame:
    """``(id, text)`` -> ``(id, words)``."""
    return cleaned.select(F.col("id"), T.tokenize(text).alias("words"))


def remove_stop_words(tokenized: DataFrame, words: str = "words") -> DataFrame:
    """``(id, words)`` -> ``(id, words_clean)``."""
    return tokenized.select(F.col("id"), T.remove_stop_words(words).alias("words_clean"))


def analyze_corpus(docs: DataFrame, content: str = "content") -> DataFrame:
    """``(id, content, ...)`` -> the token table ``(id, words_clean)``; one row per input row."""
    return docs.select(F.col("id").cast("long").alias("id"), T.analyze(content).alias("words_clean"))


def term_counts(words: Column) -> Column:
    """An array of ``struct(term, qtf)``: each distinct token of ``words`` with its repeats.

    Computed inside the row, so analyzing many queries needs no shuffle. ``words`` is bound first: Spark
    would analyze the text again for every term.
    """
    return let(
        words,
        lambda bound: F.transform(
            F.array_distinct(bound),
            lambda t: F.struct(
                t.alias("term"), F.size(F.filter(bound, lambda x: x == t)).cast("long").alias("qtf")
            ),
        ),
    )


def request_terms(requests: DataFrame, key: str = "request_id", text: str = "query_text") -> DataFrame:
    """One row per request and distinct query term: ``(key, term, qtf)``.

    Null texts and texts with no tokens give no rows; ``""`` gives the empty term once.
    """
    analyzed = requests.select(F.col(key), T.analyze(text).alias("_w"))
    return analyzed.select(F.col(key), F.inline(term_counts(F.col("_w"))))


def analyze_query(spark: SparkSession, query: str | None) -> DataFrame:
    """The analyzed query as a small table ``(term, qtf)``, one row per distinct term."""
    one = spark.range(1).select(F.lit(query).cast("string").alias("content"))
    return one.select(F.inline(term_counts(T.analyze("content")))).select("term", "qtf")


def query_terms(spark: SparkSession, query: str | None) -> list[tuple[str, int]]:
    """The analyzed query on the driver, sorted by term: the only data a search collects.

    Its size is bounded by the query text, not by the corpus.
    """
    rows = analyze_query(spark, query).collect()
    return sorted((r["term"], int(r["qtf"])) for r in rows)
