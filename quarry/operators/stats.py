"""Term and corpus statistics for one analyzed query over a token table ``(id, words_clean)``.

The plan follows one rule: token arrays are read once into a narrow projection
``(id, doc_len, tfs)`` that holds one count per distinct query term, and every statistic is a
single global aggregate over that projection (partial per partition, one tiny final row). No
token is ever shuffled.

Rows that share an id are separate corpus rows: each counts in ``N`` and in ``df``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import let
from quarry.functions.scoring import idf_additive, idf_okapi, term_count

QueryTerms = Sequence[tuple[str, int]]


def doc_lengths(tokens: DataFrame, words: str = "words_clean") -> DataFrame:
    """``(id, doc_len)``: tokens per row, empty tokens and repeats included."""
    return tokens.select("id", F.size(words).cast("int").alias("doc_len"))


MATCHED_FIRST = 8  # from this many distinct terms on, count within the matched tokens only


def query_tf(tokens: DataFrame, terms: QueryTerms, words: str = "words_clean") -> DataFrame:
    """``(id, doc_len, tfs)``: the narrow projection; ``tfs[i]`` counts the i-th query term.

    For long queries each row's tokens are first cut down to those equal to some query term
    (one pass with a hash-set lookup), and the per-term counts run over that short array.
    """
    w = F.col(words)
    names = [t for t, _ in terms]
    if not terms:
        tfs = F.array().cast("array<int>")
    elif len(terms) < MATCHED_FIRST:
        tfs = F.array(*[term_count(w, t) for t in names])
    else:
        tfs = let(F.filter(w, lambda x: x.isin(names)), lambda m: F.array(*[term_count(m, t) for t in names]))
    return tokens.select(F.col("id"), F.size(w).cast("int").alias("doc_len"), tfs.alias("tfs"))


def term_frequency(tokens: DataFrame, terms: QueryTerms, words: str = "words_clean") -> DataFrame:
    """Dense ``(id, doc_len, term, tf)``: every row against every distinct term, zeros kept."""
    narrow = query_tf(tokens, terms, words)
    names = F.array(*[F.lit(t) for t, _ in terms]) if terms else F.array().cast("array<string>")
    zipped = F.arrays_zip(names.alias("term"), F.col("tfs").alias("tf"))
    return narrow.select("id", "doc_len", F.inline(zipped)).select("id", "doc_len", "term", "tf")


def query_stats(narrow: DataFrame, terms: QueryTerms) -> DataFrame:
    """One row from one aggregate: ``n_rows, total_len, avg_len, m, dfs, qtfs, idf_add, idf_ok``.

    ``avg_len`` is null for an empty corpus. ``m`` counts query tokens with repeats.
    """
    m = sum(q for _, q in terms)
    u = len(terms)
    agg = narrow.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(F.col("doc_len").cast("long")), F.lit(0)).cast("long").alias("total_len"),
        *[F.count_if(F.col("tfs")[i] > 0).alias(f"_df{i}") for i in range(u)],
    )
    dfs = F.array(*[F.col(f"_df{i}") for i in range(u)]) if u else F.array().cast("array<bigint>")
    qtfs = F.array(*[F.lit(q).cast("long") for _, q in terms]) if u else F.array().cast("array<bigint>")
    out = agg.select(
        "n_rows",
        "total_len",
        F.when(F.col("n_rows") > 0, F.col("total_len") / F.col("n_rows")).alias("avg_len"),
        F.lit(m).cast("long").alias("m"),
        dfs.alias("dfs"),
        qtfs.alias("qtfs"),
    )
    idf_add = F.transform(
        F.arrays_zip(F.col("dfs").alias("df"), F.col("qtfs").alias("qtf")),
        lambda z: idf_additive(F.col("n_rows"), F.col("m"), z["qtf"], z["df"]),
    )
    idf_ok = F.transform(F.col("dfs"), lambda d: idf_okapi(F.col("n_rows"), d))
    return out.withColumn("idf_add", idf_add).withColumn("idf_ok", idf_ok)


def corpus_stats(tokens: DataFrame, terms: QueryTerms, words: str = "words_clean") -> DataFrame:
    """``(n_docs, m, collection_size, total_len, avg_len)`` as scoring uses them."""
    narrow = query_tf(tokens, [], words)
    s = query_stats(narrow, [])
    m = sum(q for _, q in terms)
    return s.select(
        F.col("n_rows").alias("n_docs"),
        F.lit(m).cast("long").alias("m"),
        (F.col("n_rows") * F.lit(m)).cast("long").alias("collection_size"),
        "total_len",
        "avg_len",
    )


def _per_term(stats: DataFrame, terms: QueryTerms) -> DataFrame:
    names = F.array(*[F.lit(t) for t, _ in terms]) if terms else F.array().cast("array<string>")
    zipped = F.arrays_zip(
        names.alias("term"),
        F.col("qtfs").alias("qtf"),
        F.col("dfs").alias("df"),
        F.col("idf_add").alias("idf_additive"),
        F.col("idf_ok").alias("idf_okapi"),
    )
    return stats.select(F.inline(zipped))


def document_frequency(tokens: DataFrame, terms: QueryTerms, words: str = "words_clean") -> DataFrame:
    """``(term, qtf, df, df_additive)`` per distinct query term; ``df_additive = qtf * df``."""
    stats = query_stats(query_tf(tokens, terms, words), terms)
    return _per_term(stats, terms).select(
        "term", "qtf", "df", (F.col("qtf") * F.col("df")).cast("long").alias("df_additive")
    )


def query_idf(tokens: DataFrame, terms: QueryTerms, words: str = "words_clean") -> DataFrame:
    """``(term, idf_additive, idf_okapi)`` per distinct query term."""
    stats = query_stats(query_tf(tokens, terms, words), terms)
    return _per_term(stats, terms).select("term", "idf_additive", "idf_okapi")


def word_count_columns(tokens: DataFrame, words_to_count: Sequence[str], words: str = "words_clean") -> DataFrame:
    """``(id, cnt_<w>...)``: one count column per chosen word, matched in lower case."""
    w = F.col(words)
    return tokens.select(
        "id", *[term_count(w, x.lower()).alias(f"cnt_{x.lower()}") for x in words_to_count]
    )
