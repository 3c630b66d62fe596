"""The manifest and its proofs against hashing the trees in plain Python."""

import hashlib

from pyspark.sql import functions as F

from quarry.llm.manifest import build_manifest, prove, row_digest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        levels.append(nodes)
    return levels


def _climb(levels, at, digest):
    siblings = []
    for nodes in levels[:-1]:
        run, place = nodes[at // 8 * 8 : at // 8 * 8 + 8], at % 8
        siblings += run[:place] + run[place + 1 :]
        digest, at = _hash(*run[:place], digest, *run[place + 1 :]), at // 8
    return siblings, digest


def _check(spark, rows):
    # Further columns whose names the operator uses inside.
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumns({"tree": F.lit(1), "at": F.lit("x")})
    leaf, changed = row_digest(F.col("doc_id"), F.col("text")), row_digest(F.col("doc_id"), F.lower("text"))
    manifest = build_manifest(docs.select("*", leaf.alias("leaf"), changed.alias("claimed")), "lang", "doc_id", "leaf")
    got = sorted((r["row"]["leaf"], r["row"]["claimed"], r["subroot"], r["proof"].hex(), r["folded"]) for r in prove(manifest, "claimed").collect())

    def own(i, text):
        return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)])

    groups = {}
    for i, lang, text in rows:
        groups.setdefault(lang, []).append(((i is not None, i or 0), own(i, text), own(i, text and text.lower())))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_levels([leaf for _, leaf, _ in sorted(groups[g])]) for g in names]
    top = _levels([t[-1][0] for t in trees])
    want = []
    for g, (name, tree) in enumerate(zip(names, trees, strict=True)):
        for at, (_, leaf, claim) in enumerate(sorted(groups[name])):
            low, digest = _climb(tree, at, claim)
            high, digest = _climb(top, g, digest)
            want.append((leaf, claim, tree[-1][0], "".join(low + high), digest))
    assert manifest.root == top[-1][0] and got == sorted(want)


def test_equals_plain_hashing(spark):
    rows = [(i, "en", f"Text {i}") for i in range(70)] + [(i, None, "low") for i in range(9)] + [(5, "", None), (None, "de", "É A"), (3, "de", "")]
    _check(spark, rows + [(7, "fr", "same")] * 3 + [(i, f"l{i}", "X") for i in range(6)])


def test_few_rows(spark):
    _check(spark, [(1, "en", "Alone")])
    empty = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    manifest = build_manifest(empty, "lang", "doc_id", "leaf")
    assert manifest.root is None and prove(manifest, "leaf").count() == 0
