"""The near-copy join against plain Python, on texts made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.jobs import near_equal_documents
from quarry.llm.ngram_join import join_similar
from quarry.llm.similarity import _open_pairs, families, may_match, sketch


def made_up(rng, n, words=5000):
    return [f"w{i}" for i in rng.integers(0, words, n)]


def shingles(text, k):
    words = (text or "").lower().split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def components(rows, k, percent):
    """The smallest id that links reach, for each row, by comparing all pairs."""
    sets = [shingles(t, k) for _, t in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root = [root[j] if r == root[i] else r for r in root]
    lowest = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in set(root)}
    return [(rows[i][0], len(sets[i]), lowest[root[i]]) for i in range(len(rows))]


def near_copies(seed):
    """Groups of edited copies, of which many lie close to the limit, among texts that quote the same passages."""
    rng = np.random.default_rng(seed)
    quotes = [made_up(rng, 40) for _ in range(3)]
    texts = ["", None, " \n", "one", "One", "one two", "A b c d", "a B c d"]
    for _ in range(12):
        base = made_up(rng, int(rng.integers(20, 300)))
        for _ in range(int(rng.integers(1, 9))):
            copy = list(base)
            for at in rng.integers(0, len(base), int(rng.integers(0, max(2, len(base) // 30)))):
                copy[at] = "new"
            texts.append(" ".join(copy[int(rng.integers(0, 4)) :]))
    texts += [" ".join([*made_up(rng, 30), *quotes[i % 3], *made_up(rng, 30)]) for i in range(30)]
    return [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts, strict=True)]


@pytest.mark.parametrize(("k", "percent"), [(3, 90), (5, 80)])
def test_components_equal_a_comparison_of_all_pairs(spark, k, percent):
    rows = near_copies(k)
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = join_similar(frame, words=k, percent=percent).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == sorted(components(rows, k, percent))


def test_documents_of_a_folder(spark, tmp_root):
    rows = near_copies(1)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_root}/near/documents.parquet")
    assert sorted(map(tuple, near_equal_documents(spark, f"{tmp_root}/near").collect())) == sorted(components(rows, 3, 90))


def test_sketches_never_rule_out_a_match():
    rng = np.random.default_rng(4)
    for size in (1, 3, 60, 65, 700, 5000):
        codes = rng.integers(0, 1 << 62, 2 * size)
        for shared in range(0, size + 1, max(1, size // 20)):
            a, b = codes[:size], codes[size - shared : 2 * size - shared]
            similar = 100 * shared >= 80 * (2 * size - shared)
            assert may_match(size, sketch(a), size, sketch(b), 80) or not similar
    a, b = codes[:5000], codes[:4050]  # sketches of different lengths
    assert may_match(5000, sketch(a), 4050, sketch(b), 80) and not may_match(5000, sketch(a), 5000, sketch(codes[5000:]), 80)


def test_quotations_join_no_families(spark):
    # Each text shares a passage with the next, and none is a copy of another.
    rng = np.random.default_rng(6)
    sets, last = [], rng.integers(0, 1 << 62, 30)
    for i in range(300):
        quoted, last = last, rng.integers(0, 1 << 62, 30)
        own = np.concatenate([quoted, last, rng.integers(0, 1 << 62, 60)])
        sets.append((i, len(own), own.tolist(), sketch(own)))
    frame = spark.createDataFrame(sets, "code long, size long, keys array<long>, sketch binary")
    assert families(frame, 80, ranked=False).count() == 0


def test_a_group_of_copies_is_compared_through_few_pairs(spark):
    rng = np.random.default_rng(8)
    base, sets = rng.integers(0, 1 << 62, 400), []
    for i in range(300):
        own = np.concatenate([base, rng.integers(0, 1 << 62, 10)])
        sets.append((i, len(own), own[::20].tolist(), sketch(own)))
    frame = spark.createDataFrame(sets, "code long, size long, keys array<long>, sketch binary")
    compared = []

    def compare(pairs):
        compared.append(pairs.count())
        return pairs

    assert {r["root"] for r in families(frame, 80, ranked=False, compare=compare).collect()} == {0}
    assert 299 <= sum(compared) < 600


def test_rows_without_a_key_or_with_a_repeated_one(spark):
    base = made_up(np.random.default_rng(7), 100)
    copies = [" ".join([*base[:i], "new", *base[i + 1 :]]) for i in (20, 50, 80)]
    for ids in ([None] * 3, [5, 5, 5], [None, 5, None]):
        frame = spark.createDataFrame(list(zip(ids, copies, strict=True)), "doc_id long, text string")
        out = join_similar(frame.withColumn("code", F.lit(1)))
        rows = out.collect()
        assert {r["component_id"] for r in rows} == {max((i for i in ids if i), default=None)}
        assert len({r["first_code"] for r in rows}) == 1


def test_pairs_left_open_come_up_once_and_only_for_near_sizes(spark):
    # Made-up sets with ten common keys: 40 of one size and 40 of three times that size, all on their own.
    rows = [(key, i, i, 100 + 200 * (i % 2), key) for i in range(80) for key in range(10)]
    frame = spark.createDataFrame(rows, "key long, root long, lead long, size long, place int")
    found = [frozenset((r["lead_a"], r["lead_b"])) for r in _open_pairs(frame, 80, ranked=True).collect()]
    assert len(found) == len(set(found)) == 2 * 40 * 39 // 2
    assert all(sum(pair) % 2 == 0 for pair in found)
