"""Searching postings by blocks equals scoring every row, and leaves out blocks that can't matter."""

import math

import pytest

from quarry.functions.text import token_counts
from quarry.operators import analysis, blocks, ranking


@pytest.fixture(scope="module")
def tokens(spark, tmp_path_factory):
    # Made up: short and long rows, a rare term, repeated and null ids, rows without tokens.
    rows = [(i, ["common"] * (1 + i % 3) + [f"w{i % 7}"] * (i % 40)) for i in range(600)]
    rows += [(i, ["rare", "common"]) for i in (17, 601, 602)] + [(603, []), (5, ["common", "rare"]), (604, [""])]
    rows += [(None, ["common", "rare"]), (None, ["x"])]
    path = str(tmp_path_factory.mktemp("blocks") / "tokens")
    spark.createDataFrame(rows, "id long, words_clean array<string>").write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def index(tokens, tmp_path_factory):
    return blocks.write_block_index(tokens, str(tmp_path_factory.mktemp("blocks") / "index"), ids_per_bucket=16)


@pytest.mark.parametrize("query", ["common", "rare common", "rare rare wa", "", "unknown", "the of"])
@pytest.mark.parametrize("scoring, k", [("additive", 10), ("okapi", 10), ("okapi", 1200), ("additive", 0)])
def test_equals_scoring_every_row(spark, tokens, index, query, scoring, k):
    terms = analysis.query_terms(spark, query)
    got = blocks.search_blocks(index, terms, k, scoring).collect()
    assert got == ranking.search(tokens, terms, k, scoring).collect()


def test_hopeless_blocks_are_not_read(index):
    stats, df = index.stats.first(), dict(index.terms.where("term = 'common'").collect())
    weight = {"common": math.log((stats["n_rows"] + 1) / (df["common"] + 1))}
    _, read = blocks.promising_blocks(index, weight, 0.0, 3, stats["avg_len"], 1.5, 0.75)
    assert 0 < read.count() < index.blocks.where("term = 'common'").count() / 2


def test_an_empty_index_has_no_answers(spark, tokens, tmp_path):
    empty = blocks.write_block_index(tokens.limit(0), str(tmp_path))
    assert blocks.search_blocks(empty, [("x", 1)]).count() == 0


def test_token_counts(spark):
    rows = [(["b", "a", "b", ""],), ([],), (["x"] * 3,)]
    df = spark.createDataFrame(rows, "w array<string>")
    got = [[tuple(x) for x in r[0]] for r in df.select(token_counts("w")).collect()]
    assert got == [[("", 1), ("a", 1), ("b", 2)], [], [("x", 3)]]
