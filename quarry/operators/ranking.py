"""Scoring, top-k and result fetch for one analyzed query over a token table.

Plan shape (``explain`` shows it): a scan of ``(id, words_clean)`` projected to the narrow
``(id, doc_len, tfs)``, checkpointed so the token arrays are read once; a global aggregate of
that projection for ``N``, ``avg`` and every ``df`` (partial then one final row); that row
broadcast back (its size is fixed by the query);
column arithmetic for the score; a sum by id only when ids may repeat; and a
``TakeOrderedAndProject`` for the top k, which keeps k rows per partition and never sorts the
corpus. Titles and texts are joined last, to the k winners only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.scoring import DEFAULT_B, DEFAULT_K1, SCORING_MODES, round_score, saturation
from quarry.operators.stats import QueryTerms, query_stats, query_tf
from quarry.sources import storage

TOP_SCHEMA = "rank int, id bigint, score double"


def _check_mode(scoring: str) -> None:
    if scoring not in SCORING_MODES:
        raise ValueError(f"scoring must be one of {SCORING_MODES}, got {scoring!r}")


def _scored_narrow(tokens: DataFrame, terms: QueryTerms, words: str) -> DataFrame:
    # The narrow rows feed both the statistics and the scores. A reliable checkpoint of them
    # (a few integers per row, in the session's checkpoint folder) lets the token arrays be
    # read and counted once instead of once per branch, and survives lost executors.
    storage.work_root(tokens.sparkSession)
    narrow = query_tf(tokens, terms, words).checkpoint(eager=True)
    stats = query_stats(narrow, terms)
    # One row whose width is fixed by the query: safe to broadcast at any corpus size.
    return narrow.crossJoin(F.broadcast(stats))


def row_scores(
    tokens: DataFrame,
    terms: QueryTerms,
    scoring: str = "additive",
    k1: float = DEFAULT_K1,
    b: float = DEFAULT_B,
    words: str = "words_clean",
) -> DataFrame:
    """``(id, score)`` for every corpus row, matching or not; unrounded."""
    _check_mode(scoring)
    j = _scored_narrow(tokens, terms, words)
    parts = []
    for i, (_, q) in enumerate(terms):
        sat = saturation(F.col("tfs")[i], F.col("doc_len"), F.col("avg_len"), k1, b)
        if scoring == "additive":
            parts.append(F.lit(float(q)) * (F.col("idf_add")[i] + sat))
        else:
            parts.append(F.lit(float(q)) * F.col("idf_ok")[i] * sat)
    score = parts[0] if parts else F.lit(0.0)
    for p in parts[1:]:
        score = score + p
    out = j.select("id", score.alias("score"))
    return out if terms else out.where(F.lit(False))


def document_scores(
    tokens: DataFrame,
    terms: QueryTerms,
    scoring: str = "additive",
    k1: float = DEFAULT_K1,
    b: float = DEFAULT_B,
    ids_unique: bool = False,
    words: str = "words_clean",
) -> DataFrame:
    """``(id, score)``: one row per distinct id, its rows' scores summed, rounded to 6 places.

    Set ``ids_unique`` only when the source guarantees one row per id; the sum by id, and
    its shuffle, are then skipped.
    """
    rows = row_scores(tokens, terms, scoring, k1, b, words)
    if ids_unique:
        return rows.select("id", round_score(F.col("score")).alias("score"))
    return rows.groupBy("id").agg(round_score(F.sum("score")).alias("score"))


def top_k(scores: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, id, score)``: the k best scores, ties by ascending id, rank from 1.

    Planned as ``TakeOrderedAndProject``; the rank window then runs over at most k rows.
    """
    if k <= 0:
        return scores.where(F.lit(False)).select(
            F.lit(0).alias("rank"), F.col("id").cast("long"), F.col("score")
        )
    best = scores.orderBy(F.desc("score"), F.asc("id")).limit(k)
    w = Window.orderBy(F.desc("score"), F.asc("id"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "id", "score")


def term_scores(
    tokens: DataFrame,
    terms: QueryTerms,
    k1: float = DEFAULT_K1,
    b: float = DEFAULT_B,
    words: str = "words_clean",
) -> DataFrame:
    """``(id, term, tf, sat, additive, okapi)`` per corpus row and distinct query term."""
    j = _scored_narrow(tokens, terms, words)
    names = F.array(*[F.lit(t) for t, _ in terms]) if terms else F.array().cast("array<string>")
    zipped = F.arrays_zip(
        names.alias("term"),
        F.col("tfs").alias("tf"),
        F.col("qtfs").alias("qtf"),
        F.col("idf_add").alias("ia"),
        F.col("idf_ok").alias("io"),
    )
    long = j.select("id", "doc_len", "avg_len", F.inline(zipped))
    sat = saturation(F.col("tf"), F.col("doc_len"), F.col("avg_len"), k1, b)
    return long.select(
        "id",
        "term",
        "tf",
        sat.alias("sat"),
        (F.col("qtf") * (F.col("ia") + sat)).alias("additive"),
        (F.col("qtf") * F.col("io") * sat).alias("okapi"),
    )


def fetch_documents(docs: DataFrame, top: DataFrame) -> DataFrame:
    """Every document row whose id is among ``top``'s ids; no score, no order.

    ``top`` holds at most k rows, so it is broadcast and the documents are never shuffled.
    """
    return docs.join(F.broadcast(top.select("id")), "id", "left_semi").select("id", "title", "content")


def scored_results(docs: DataFrame, top: DataFrame) -> DataFrame:
    """``(rank, id, score, title, content)``, best first; rows of a repeated id share a rank."""
    joined = docs.join(F.broadcast(top.select("rank", "id", "score")), "id")
    return joined.select("rank", "id", "score", "title", "content").orderBy("rank", "id")


def search(
    tokens: DataFrame,
    terms: QueryTerms,
    k: int = 10,
    scoring: str = "additive",
    k1: float = DEFAULT_K1,
    b: float = DEFAULT_B,
    ids_unique: bool = False,
) -> DataFrame:
    """Top-k ``(rank, id, score)`` for one analyzed query."""
    return top_k(document_scores(tokens, terms, scoring, k1, b, ids_unique), k)
