import pytest
from pyspark.sql import functions as F

from quarry.operators import analysis, batch, ranking

CORPUS = [
    ("a", 1, ["java", "spark", "spark"]),
    ("a", 2, ["java", "x"]),
    ("a", 2, ["nothing"]),
    ("a", 3, ["y", ""]),
    ("a", 4, ["z"]),
    ("a", 5, ["z", "z"]),
    ("a", 5, ["w"]),
    ("a", 6, ["spark"]),
    ("b", 1, ["java"]),
    ("b", 9, ["q"]),
]
REQUESTS = [
    (1, "java spark", "a", None, None),
    (2, "Java", "a", 3, "okapi"),
    (3, "spark spark zzz", "a", 20, "additive"),
    (4, None, "a", 5, None),
    (5, "java", "a", 0, None),
    (6, "the of", "a", 5, None),
    (7, "java", "b", 10, None),
    (8, "unknownword", "a", 4, "okapi"),
    (9, "java spark", "a", 2, None),
    (10, "", "a", 10, None),
]


def test_batch_equals_one_search_per_request(spark):
    tokens = spark.createDataFrame(CORPUS, "corpus string, id long, words_clean array<string>")
    reqs = spark.createDataFrame(REQUESTS, "request_id long, query_text string, corpus string, k int, scoring string")
    got = {}
    for r in batch.batch_search(reqs, tokens).collect():
        got.setdefault(r["request_id"], []).append((r["rank"], r["id"], r["score"]))
    for rid, text, corpus, k, scoring in REQUESTS:
        kk = 10 if k is None else k
        terms = analysis.query_terms(spark, text)
        one = tokens.where(tokens.corpus == corpus).select("id", "words_clean")
        want = [tuple(x) for x in ranking.search(one, terms, k=kk, scoring=scoring or "additive").collect()]
        assert sorted(got.get(rid, [])) == want, rid
    assert 4 not in got and 5 not in got and 6 not in got
    assert len(got[8]) == 4  # no term matches: unmatched rows still fill the answer


def test_plan_limits_each_query_before_the_shuffle(spark):
    tokens = spark.createDataFrame(CORPUS, "corpus string, id long, words_clean array<string>")
    reqs = spark.createDataFrame(REQUESTS, "request_id long, query_text string, corpus string, k int, scoring string")
    plan = batch.batch_search(reqs, tokens)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_a_query_text_is_analyzed_once(spark):
    texts = spark.createDataFrame([("a b a",)], "query_text string")
    plan = texts.select(batch.query_terms_column(F.col("query_text")).alias("terms"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1
