"""Suggestions equal measuring every pair of terms."""

import random

from quarry.operators.corrections import suggest_corrections


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _changed(draw, term):
    for _ in range(draw.randrange(4)):
        at = draw.randrange(len(term) + 1)
        term = term[:at] + draw.choice(["", "a", "b"]) + term[at + draw.randrange(2):]
    return term


def test_equals_comparing_all_terms(spark):
    # Made-up terms of few letters, short and long, so that many are near each other.
    draw = random.Random(3)
    known = {"".join(draw.choice("abc") for _ in range(n)) for n in [*range(1, 26)] * 6 + [60, 61]}
    vocab = [(c, t, draw.randrange(1, 4)) for t in sorted(known) for c in "xy" if draw.random() < 0.8] + [("x", "", 9)]
    asked = {(c, _changed(draw, t)) for c, t, _ in vocab} - {(c, t) for c, t, _ in vocab} | {("x", ""), ("z", "abc")}
    got = suggest_corrections(
        spark.createDataFrame(sorted(asked), "corpus string, term string"),
        spark.createDataFrame(vocab, "corpus string, term string, df long"),
    )
    want = set()
    for corpus, term in asked:
        near = [(_distance(term, t), -df, t) for c, t, df in vocab if c == corpus and t and term and abs(len(t) - len(term)) < 3]
        if near and min(near)[0] <= 2:
            d, df, t = min(near)
            want.add((corpus, term, t, d, -df))
    assert {tuple(r) for r in got.collect()} == want and len(want) > 100


def test_keys_of_a_vocabulary_are_not_sent_to_every_task(spark, tmp_root):
    spark.createDataFrame([("x", "word", 2)], "corpus string, term string, df long").write.parquet(f"{tmp_root}/vocab")
    vocab = spark.read.parquet(f"{tmp_root}/vocab")
    found = suggest_corrections(spark.createDataFrame([("x", "wrd")], "corpus string, term string"), vocab)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("x", "wrd", "word", 1, 2)]
