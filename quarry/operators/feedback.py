"""Pseudo-relevance feedback: expand a query from its own best documents until the ranking settles.

Each round searches with the current query, takes the best ``feedback_docs`` rows as relevant,
and adds to the original query the terms that best separate them from the corpus: weight =
occurrences in the feedback rows x ln((N + 1) / (df + 1)). As only those rows decide the next
query, the ranking has settled when a query comes up again: one more round would change nothing,
or start a cycle over. There are finitely many queries, so a round limit isn't needed.

Every round is a few Spark jobs over the whole corpus; only the k winning ids and the few
expansion terms reach the driver, so what the driver holds is bounded by the parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.scoring import DEFAULT_B, DEFAULT_K1, idf_okapi
from quarry.operators import ranking
from quarry.operators.stats import QueryTerms


def expansion_terms(
    tokens: DataFrame, feedback_ids: list[int], exclude: set[str], n_terms: int
) -> list[tuple[str, float]]:
    """The ``n_terms`` best expansion terms of the feedback rows, best first."""
    spark = tokens.sparkSession
    if not feedback_ids or n_terms <= 0:
        return []
    ids = spark.createDataFrame([(int(i),) for i in feedback_ids], "id bigint")
    fb = tokens.join(F.broadcast(ids), "id", "left_semi")
    counts = fb.select(F.explode("words_clean").alias("term")).where(
        (F.col("term") != "") & ~F.col("term").isin(list(exclude))
    ).groupBy("term").agg(F.count(F.lit(1)).alias("cnt"))
    # df only for the candidate terms: a semi-join of the corpus with the feedback vocabulary.
    cand = counts.select("term")
    df = (
        tokens.select(F.explode(F.array_distinct("words_clean")).alias("term"))
        .join(F.broadcast(cand), "term", "left_semi")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    n = tokens.agg(F.count(F.lit(1)).alias("n_rows"))
    weighted = counts.join(df, "term").crossJoin(F.broadcast(n)).select(
        "term", (F.col("cnt") * idf_okapi(F.col("n_rows"), F.col("df"))).alias("w")
    )
    best = weighted.orderBy(F.desc("w"), F.asc("term")).limit(n_terms).collect()
    return [(r["term"], float(r["w"])) for r in best]


def relevance_feedback_search(
    tokens: DataFrame,
    terms: QueryTerms,
    k: int = 10,
    scoring: str = "additive",
    feedback_docs: int = 5,
    n_expansion: int = 5,
    k1: float = DEFAULT_K1,
    b: float = DEFAULT_B,
    ids_unique: bool = False,
) -> DataFrame:
    """``(rank, id, score, round, query)`` of the settled ranking; ``query`` lists its terms."""
    original = dict(terms)
    query, seen, rounds = original, set(), 0
    while True:
        rounds += 1
        seen.add(tuple(sorted(query.items())))
        top = ranking.search(tokens, sorted(query.items()), k, scoring, k1, b, ids_unique)
        ids = [r["id"] for r in top.collect()]
        added = expansion_terms(tokens, ids[:feedback_docs], set(original), n_expansion)
        following = original | {term: 1 for term, _ in added}
        if tuple(sorted(following.items())) in seen:
            break
        query = following
    label = " ".join(sorted(query))
    return top.select("rank", "id", "score", F.lit(rounds).alias("round"), F.lit(label).alias("query"))
