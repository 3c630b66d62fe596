import math

import pytest
from pyspark.sql import functions as F

from quarry.operators import analysis, ranking, stats

# Made up: each row has a word of its own, and all share one. The mean length is 3.
TREES = [
    (1, ["amber", "amber", "oak"]),
    (2, ["oak", "birch"]),
    (3, ["oak", "cedar", "cedar", "cedar"]),
]
F4 = [
    (1, ["common", "common", "common"]),
    (2, ["rare", "x", "y"]),
    (3, ["common", "x", "y"]),
    (4, ["common", "y", "z"]),
]


@pytest.fixture()
def trees(spark):
    return spark.createDataFrame(TREES, "id long, words_clean array<string>")


def scores(spark, tokens, query, mode="additive", ids_unique=False):
    terms = analysis.query_terms(spark, query)
    return {r["id"]: r["score"] for r in ranking.document_scores(tokens, terms, mode, ids_unique=ids_unique).collect()}


@pytest.mark.parametrize(
    "query, additive, okapi",
    [
        ("amber oak zinc", [4.9543, 3.702199, 3.395294], [0.99021, 0.0, 0.0]),
        ("cedar", [0.693147, 0.693147, 2.231609], [0.0, 0.0, 1.06638]),
        ("cedar zinc", [1.252763, 1.252763, 2.791225], [0.0, 0.0, 1.06638]),
        ("cedar cedar", [1.694596, 1.694596, 4.771519], [0.0, 0.0, 2.132761]),
        ("zinc", [0, 0, 0], [0.0, 0.0, 0.0]),
        ("oak", [1.0, 1.176471, 0.869565], [0.0, 0.0, 0.0]),
    ],
)
def test_three_token_arrays(spark, trees, query, additive, okapi):
    a = scores(spark, trees, query)
    o = scores(spark, trees, query, "okapi")
    assert [a[i] for i in (1, 2, 3)] == pytest.approx(additive, abs=1e-6)
    assert [o[i] for i in (1, 2, 3)] == pytest.approx(okapi, abs=1e-6)


def test_query_idf_of_one_row_in_three_is_ln2(spark, trees):
    idf = {r["term"]: r["idf_additive"] for r in stats.query_idf(trees, [("cedar", 1)]).collect()}
    assert idf["cedar"] == pytest.approx(math.log(2))


def test_modes_disagree_on_common_rare(spark):
    t = spark.createDataFrame(F4, "id long, words_clean array<string>")
    terms = analysis.query_terms(spark, "common rare")
    add = [tuple(r) for r in ranking.search(t, terms).collect()]
    ok = [tuple(r) for r in ranking.search(t, terms, scoring="okapi").collect()]
    assert add[0] == (1, 1, 3.981674)
    assert ok[0] == (1, 2, 0.916291) and ok[1] == (2, 1, 0.371906)


def test_empty_query_and_empty_corpus_give_typed_empty_results(spark, trees):
    for q in ["the of and", None]:
        out = ranking.search(trees, analysis.query_terms(spark, q))
        assert out.count() == 0 and out.schema.simpleString() == "struct<rank:int,id:bigint,score:double>"
    empty = trees.where(F.lit(False))
    assert ranking.search(empty, [("cedar", 1)]).count() == 0


def test_null_content_counts_in_n_and_big_ids_stay_apart(spark):
    docs = spark.createDataFrame(
        [(1, "common common common"), (4294967297, "common common common"), (5, None)], "id long, content string"
    )
    tokens = analysis.analyze_corpus(docs)
    st = stats.corpus_stats(tokens, [("common", 1)]).first()
    assert st["n_docs"] == 3
    s = scores(spark, tokens, "common")
    assert set(s) == {1, 4294967297, 5} and s[1] == s[4294967297]


def test_repeated_ids_sum_and_are_all_fetched(spark):
    t = spark.createDataFrame(F4 + [(1, ["rare"])], "id long, words_clean array<string>")
    s = scores(spark, t, "common rare")
    rows = [tuple(r) for r in ranking.row_scores(t, analysis.query_terms(spark, "common rare")).collect()]
    assert s[1] == pytest.approx(round(sum(v for i, v in rows if i == 1), 6))
    docs = spark.createDataFrame([(1, "a", "x"), (1, "b", "y"), (2, "c", "z")], "id long, title string, content string")
    top = spark.createDataFrame([(1, 1, 9.0)], "rank int, id long, score double")
    assert ranking.fetch_documents(docs, top).count() == 2


def test_all_empty_token_arrays_score_zero(spark):
    t = spark.createDataFrame([(1, []), (2, [])], "id long, words_clean array<string>")
    assert set(scores(spark, t, "cedar").values()) == {0.0}


def test_top_k_prefix_word_order_and_partitions(spark, data_dir):
    from quarry.sources.tables import read_documents

    tokens = analysis.analyze_corpus(read_documents(spark, f"{data_dir}/sf0.001"))
    terms = analysis.query_terms(spark, "Tion, the thanedble oution!")
    t10 = [tuple(r) for r in ranking.search(tokens, terms, k=10).collect()]
    t11 = [tuple(r) for r in ranking.search(tokens, terms, k=11).collect()]
    assert t11[:10] == t10
    rev = analysis.query_terms(spark, "oution thanedble tion")
    assert [tuple(r) for r in ranking.search(tokens, rev, k=10).collect()] == t10
    assert [tuple(r) for r in ranking.search(tokens.repartition(3), terms, k=10).collect()] == t10
    assert t10[0] == (1, 37, 12.26357) and t10[5][1:] == (2, 11.37135) and t10[6][1:] == (120, 11.37135)


def test_term_frequency_is_dense(spark, trees):
    tf = stats.term_frequency(trees, [("amber", 1), ("zinc", 1)])
    assert tf.count() == 6
    got = {(r["id"], r["term"]): (r["doc_len"], r["tf"]) for r in tf.collect()}
    assert got[(1, "amber")] == (3, 2) and got[(3, "zinc")] == (4, 0)


def test_relevance_feedback_settles_and_starts_from_plain_search(spark):
    from quarry.operators import feedback

    rows = [
        (1, "spark cluster shuffle spark".split()),
        (2, "spark cluster executor".split()),
        (3, "cluster executor shuffle memory".split()),
        (4, "cooking pasta tomato".split()),
        (5, "pasta tomato basil".split()),
        (6, "memory executor".split()),
    ]
    t = spark.createDataFrame(rows, "id long, words_clean array<string>")
    out = feedback.relevance_feedback_search(t, [("spark", 1)], k=3, feedback_docs=2, n_expansion=2).collect()
    query = out[0]["query"].split()
    assert len(out) == 3 and "spark" in query and len(query) > 1
    # One more round: the same feedback rows give the same query, and so the same ranking.
    again = ranking.search(t, [(w, 1) for w in query], k=3).collect()
    more = feedback.expansion_terms(t, [r["id"] for r in again][:2], {"spark"}, 2)
    assert [r["id"] for r in again] == [r["id"] for r in out]
    assert sorted({"spark"} | {w for w, _ in more}) == query


def test_long_queries_count_the_same_way(spark, data_dir):
    from quarry.sources.tables import read_documents

    tokens = analysis.analyze_corpus(read_documents(spark, f"{data_dir}/sf0.001"))
    words = "tion thanedble oution tha de la der und le et des ist die les".split()
    terms = [(w, 1 + i % 2) for i, w in enumerate(words)]
    assert len(terms) >= stats.MATCHED_FIRST
    long = {r["id"]: r["tfs"] for r in stats.query_tf(tokens, terms).collect()}
    for i, (t, _) in enumerate(terms):
        short = {r["id"]: r["tfs"][0] for r in stats.query_tf(tokens, [(t, 1)]).collect()}
        assert all(long[k][i] == short[k] for k in short)
