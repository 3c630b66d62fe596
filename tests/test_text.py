import time

import pytest
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from quarry.functions import text as T
from quarry.operators import analysis
from quarry.sources.tables import read_documents

CASES = [
    ("Victorian era", ["victorian", "era"]),
    ("Spark spark SPARK", ["spark", "spark", "spark"]),
    ("Hello,  World!", ["hello", "", "world"]),
    ("world war 2 history", ["world", "war", "", "history"]),
    (" lead", ["", "lead"]),
    ("trail  ", ["trail"]),
    ("", [""]),
    ("123", [""]),
    ("   ", []),
    ("1 2", []),
    ("x\r\ny", ["x", "", "y"]),
    ("x\u000by", ["x", "y"]),
    ("x y", ["xy"]),
    ("well-known e-mail", ["wellknown", "email"]),
    ("café Über", ["caf", "ber"]),
    ("don't stop", ["dont", "stop"]),
    ("the of and", []),
    (None, []),
]


def test_stop_list_is_sparks_default(spark):
    assert list(T.ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_analyzer_edge_cases(spark):
    rows = [(i, c) for i, (c, _) in enumerate(CASES)]
    docs = spark.createDataFrame(rows, "id long, content string")
    got = {r["id"]: r["words_clean"] for r in analysis.analyze_corpus(docs).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i] == want, CASES[i]


def test_clean_text_keeps_white_space_and_is_idempotent(spark):
    docs = spark.createDataFrame([(1, " A-b\tc 9\n"), (2, None)], "id long, content string")
    once = analysis.clean_texts(docs)
    twice = once.select("id", T.clean_text("text").alias("text"))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert dict(once.collect())[1] == " ab\tc \n"
    assert dict(once.collect())[2] is None


def test_upper_casing_gives_same_tokens(spark, data_dir):
    # Only ASCII letters survive cleaning, so case is ASCII case. Full Unicode upper-casing
    # can create ASCII letters (German sharp s becomes "SS") and is not a no-op.
    lower = "abcdefghijklmnopqrstuvwxyz"
    docs = read_documents(spark, f"{data_dir}/sf0.001")
    a = analysis.analyze_corpus(docs)
    b = analysis.analyze_corpus(docs.withColumn("content", F.translate("content", lower, lower.upper())))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_matches_spark_ml_transformers(spark, data_dir, sf):
    docs = read_documents(spark, f"{data_dir}/{sf}")
    cleaned = analysis.clean_texts(docs)
    ml = StopWordsRemover(inputCol="words", outputCol="words_clean").transform(
        Tokenizer(inputCol="text", outputCol="words").transform(cleaned)
    ).select("id", "words_clean")
    ours = analysis.analyze_corpus(docs)
    assert ours.exceptAll(ml).count() == 0 and ml.exceptAll(ours).count() == 0


def test_request_terms_counts_repeats(spark):
    reqs = spark.createDataFrame(
        [(1, "java Java spark"), (2, None), (3, ""), (4, "the of"), (5, "java java")],
        "request_id long, query_text string",
    )
    got = sorted(tuple(r) for r in analysis.request_terms(reqs).collect())
    assert got == [(1, "java", 2), (1, "spark", 1), (3, "", 1), (5, "java", 2)]


def test_query_terms_on_driver_are_sorted(spark):
    assert analysis.query_terms(spark, "Tion, the thanedble oution!") == [("oution", 1), ("thanedble", 1), ("tion", 1)]
    assert analysis.query_terms(spark, None) == []


def test_long_inner_white_space_takes_linear_time(spark):
    text = "a" + " " * 200_000 + "b"
    started = time.monotonic()
    row = spark.createDataFrame([(text,)], "t string").select(F.size(T.tokenize("t")).alias("n")).first()
    assert row["n"] == 200_001 and time.monotonic() - started < 20
