"""Operators for training data on small rows made up here, against plain Python."""

import os
import re
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import vector_search, warc
from quarry.llm.language_id import fit_filters, identify_language
from quarry.llm.ngram_join import join_similar
from quarry.llm.packing import best_fit, pack_documents
from quarry.llm.passage_dedup import repeated_passages
from quarry.llm.quality_rules import apply_rules
from quarry.llm.secret_scan import redact, scan_secrets, trigram_query
from quarry.llm.similarity import connected
from quarry.llm.source_mix import mix_sources, permute, shard_counts, target_words
from quarry.llm.url_filter import judge_urls
from quarry.llm.vector_search import nearest_vectors

WORDS = [f"w{a}{b}" for a in "bcdfghjk" for b in "aeiouxyz"]
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def made_up(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] for i in rng.integers(0, len(WORDS), n))


def docs_frame(spark, rows):
    # Further columns whose names the operators use inside.
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string")
    return frame.withColumns({"code": F.lit("c"), "n": F.lit(1), "row": F.lit(2), "host": F.lit("h")})


ODD = [(1, "a", None), (2, None, ""), (None, "a", " \n\t"), (3, "a", "x"), (3, "a", "x")]


def test_quality_rules(spark):
    shared = made_up(0, 9)
    rows = ODD + [(i, "s", made_up(i, 40) + "\n" + shared) for i in range(10, 60)]
    rows += [(70, "s", made_up(1, 10) + " " + " ".join([made_up(2, 8)] * 5))]
    out = {r["doc_id"]: r["quality"] for r in apply_rules(docs_frame(spark, rows)).collect()}
    assert all(not out[i]["kept"] for i in (1, 2, 3, 70, None)) and out[70]["n_repeat_words"] == 40
    assert all(out[i]["kept"] and out[i]["text"] == made_up(i, 40) for i in range(10, 60))
    assert apply_rules(docs_frame(spark, [])).count() == 0


def test_boilerplate_of_a_large_host(spark):
    shared = made_up(0, 9)
    rows = [(i, None if i % 2 else "s", made_up(i, 40) + ("\n" + shared + "\nhome" if i < 50 else "")) for i in range(400)]
    rows += [(1000 + i, "t", made_up(i, 40) + "\n" + shared) for i in range(20)] + [(2000, "s", made_up(1, 20) + "\n" + shared)] * 30
    out = {r["doc_id"]: r["quality"] for r in apply_rules(docs_frame(spark, rows)).collect()}
    assert all(out[i]["text"] == made_up(i, 40) + "\nhome" * (i < 50) for i in range(400))
    assert all(shared in out[1000 + i]["text"] for i in range(20)) and out[2000]["text"] == made_up(1, 20)


def test_near_copies_are_one_component(spark):
    base = made_up(5, 200).split()
    edited = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(20, 60, 10)]
    rows = ODD + [(100 - i, "s", t) for i, t in enumerate(edited)] + [(50, "s", made_up(6, 200)), (51, "s", edited[0])]
    out = {r["doc_id"]: r for r in join_similar(docs_frame(spark, rows)).collect()}
    assert {out[i]["component_id"] for i in (97, 98, 99, 100, 51)} == {51}
    assert out[50]["component_id"] == 50 and out[1]["n_shingles"] == 0 and out[3]["n_shingles"] == 1
    assert join_similar(docs_frame(spark, rows)).count() == len(rows)
    assert join_similar(docs_frame(spark, [])).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 200)] + [(500, 501), (7, 7)], "a long, b long")
    assert {(r["node"], r["root"]) for r in connected(links).collect()} == {(i, 0) for i in range(1, 201)} | {(501, 500)}


def test_repeated_passages(spark):
    passage = made_up(8, 60)
    near = passage.replace(passage.split()[30], "other", 1)
    rows = ODD + [(i, "s", made_up(i, 50) + "\n" + (passage if i % 2 else near)) for i in range(10, 14)]
    rows += [(20, "s", made_up(99, 50)), (21, "s", "\n".join([made_up(98, 50)] * 2))]
    out = repeated_passages(docs_frame(spark, rows)).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["removed"]) for r in out) == [(i, 1, i > 10) for i in range(10, 14)]
    assert repeated_passages(docs_frame(spark, [])).count() == 0


def test_repeated_passages_across_and_inside_lines(spark):
    passage = made_up(8, 50).split()
    verse = "\n".join(" ".join(passage[i : i + 5]) for i in range(0, 50, 5))
    rows = [(1, "s", f"{made_up(1, 70)} a {' '.join(passage)} b {made_up(2, 70)}"), (2, "s", f"x {made_up(3, 90)} c\n{verse}\nd")]
    rows += [(3, "s", f"{made_up(4, 9)} e {verse.upper()}"), (4, "s", made_up(9, 200)), (5, "s", " ".join(["f", *passage[:31], "g"]))]
    out = sorted(repeated_passages(docs_frame(spark, [*ODD, *rows])).collect(), key=lambda r: r["doc_id"])
    assert [(r["doc_id"], r["start"], r["words"], r["removed"]) for r in out] == [(1, 71, 50, False), (2, 92, 50, True), (3, 10, 50, True)]
    assert len({r["component_id"] for r in out}) == 1 and {r["first_doc_id"] for r in out} == {1}


def test_secrets(spark):
    # Made-up credentials.
    text = "é password: hunter2hunter2 and token = abc then AKIA" + "Q" * 16 + " " + "0f" * 12
    assert trigram_query("[0-9a-f]{24,}") == [] and trigram_query("AKIA[A-Z]+") == [[frozenset({"aki", "kia"})]]
    found = scan_secrets(docs_frame(spark, [*ODD, (9, "s", text)]))
    rows = {r["doc_id"]: r for r in found.select("doc_id", "secrets", redact(F.col("text"), F.col("secrets")).alias("t")).collect()}
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in rows[9]["secrets"]] == [
        ("assign", "password: hunter2hunter2"), ("access", "AKIA" + "Q" * 16), ("hex", "0f" * 12)
    ]
    assert rows[9]["t"] == "é [secret] and token = abc then [secret] [secret]"
    assert rows[1]["secrets"] == [] and rows[1]["t"] is None


def test_private_keys_are_masked_whole(spark):
    # Made-up keys: whole, encrypted, cut off, and only named.
    begin, end, line = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "MIIEab+/" * 8
    texts = {
        f"a\n{begin}\n{line}\n{line}\nab==\n{end}\nb c": "a\n[secret]\nb c",
        f"{begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,AB\n\n{line}\n{end} x": "[secret] x",
        f"{begin}\n{line}\n{line}\nQk9=\nand so on\n{begin}\n{line}\n{end}": "[secret]\nand so on\n[secret]",
        f"{begin}\nDEK-Info: AB\n\n{line}\r\n{line[:9]}": "[secret]",
        f"the line {begin} comes first": "the line [secret] comes first",
        f"{begin}\n{(line + chr(10)) * 20000}{end}.": "[secret].",
        f"{begin}\n{(line + chr(10)) * 20000}is all": "[secret]\nis all",
    }
    found = scan_secrets(docs_frame(spark, [(i, "s", t) for i, t in enumerate(texts)]))
    out = found.select("doc_id", redact(F.col("text"), F.col("secrets")).alias("t")).orderBy("doc_id").collect()
    assert [r["t"] for r in out] == list(texts.values())


def test_mix_meets_targets(spark):
    assert target_words([100, 100, 10], [1, 2, 3], 3) == [60.0, 120.0, 30.0]
    assert sorted(permute(np.arange(1000), 1000, 3)) == list(range(1000))
    quota = np.array([9000, 1, 5000])
    assert sum(shard_counts(quota, i, 4, 1)[1] for i in range(4)).tolist() == quota.tolist()
    rows = ODD + [(i, "ab"[i % 2], made_up(i, 50 + i)) for i in range(10, 80)]
    placed, pieces = mix_sources(docs_frame(spark, rows), block_words=16)
    taken = {r[0]: r[1] for r in pieces.groupBy("row").agg(F.sum("length")).collect()}
    found = placed.select("source", "mix").collect()
    assert len(found) == len(rows) and all(taken.get(r["mix"]["row"], 0) <= 3 * r["mix"]["size"] for r in found)
    for source in "ab":
        own = [r["mix"] for r in found if r["source"] == source]
        assert abs(sum(taken.get(m["row"], 0) for m in own) - own[0]["target"]) <= 32
    assert mix_sources(docs_frame(spark, []))[1].count() == 0


def test_slots_of_a_mix_are_not_sent_to_every_task(spark):
    rows = [(i, "one two three", "ab"[i % 2]) for i in range(50)]
    _, pieces = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_words=16)
    assert "Broadcast" not in pieces._jdf.queryExecution().executedPlan().toString()


def test_packing(spark):
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 101, 500)
    bins, offsets = best_fit(lengths, 100)
    room: list[int] = []
    for n in sorted(lengths, reverse=True):  # best fit decreasing, by trying every bin
        fits = [r for r in room if r >= n]
        room.append(100 - n if not fits else room.pop(room.index(min(fits))) - n)
    assert len(set(bins)) == len(room) and (offsets + lengths <= 100).all()
    texts = [None, "", "Don't STOP, à l'ÉTÉ... <|endoftext|> 12ab", made_up(1, 3000)]
    rows = [(i, "s", t) for i, t in enumerate(texts)]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    out = pack_documents(docs_frame(spark, rows), TOKENIZER).orderBy("doc_id", "piece").collect()
    for i, t in enumerate(texts):
        own = [r for r in out if r["doc_id"] == i]
        ids = [x for r in own for x in r["ids"]]
        assert ids == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        assert own[0]["ids_crc32"] == zlib.crc32(np.array(own[0]["ids"], "<u4").tobytes())
    assert pack_documents(docs_frame(spark, []), TOKENIZER).count() == 0


def test_archives_with_records_inside_payloads(spark, tmp_root):
    # A made-up record that a payload quotes in full.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    rows = [(i, f"http://a/{i}\r\nx", "é" * (i * 37 % 300) + fake * (i % 3)) for i in range(1, 60)] + [(100, None, None), (101, "u", "")]
    pages = spark.createDataFrame(rows, "id long, url string, html string")
    warc.write_archives(pages.repartition(3), f"{tmp_root}/w", "id", "url", "html", "2024-01-01T00:00:00Z")
    out = {int(re.search(r"\d+", r["record_id"])[0]): r for r in warc.read_archives(spark, f"{tmp_root}/w").collect()}
    assert {i: r["payload_bytes"] for i, r in out.items()} == {i: len((h or "").encode()) for i, _, h in rows}
    assert (out[100]["record_type"], out[100]["refers_to"], out[101]["record_type"]) == ("revisit", "<urn:page:101>", "response")


def test_urls(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("b.com", "/en/", "block"), ("x.b.com", "/en/", "allow")], "host string, path string, verdict string")
    urls = {"http://B.com/en/1?q": "block", "https://y.b.com/en/": "block", "http://x.b.com/en/#a": "allow", "http://ab.com/en/": "allow",
            "http://b.com/EN/": "allow", "b.com/en/": "allow", None: "allow", "": "allow"}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    out = {r["url"]: r["url_verdict"] for r in judge_urls(pages, rules).collect()}
    assert {u: v["verdict"] for u, v in out.items()} == urls and out["http://ab.com/en/"]["rule"] == "com/" and out[None]["rule"] is None
    assert judge_urls(pages, rules.limit(0)).filter("url_verdict.rule is not null").count() == 0


def test_languages(spark):
    rng = np.random.default_rng(1)
    parts = {"aa": ["ba", "do", "ki"], "bb": ["zu", "ret", "mo"]}
    rows = [(lang, " ".join("".join(rng.choice(p, 3)) for _ in range(30))) for _ in range(60) for lang, p in parts.items()]
    labelled = spark.createDataFrame(rows, "lang string, text string")
    texts = spark.createDataFrame([*rows[:20], ("und", None), ("und", ""), ("und", "12 !")], "want string, text string")
    for row in texts.select("want", identify_language(F.col("text"), fit_filters(labelled)).alias("got")).collect():
        assert row["got"]["lang_pred"] == row["want"] and 0 <= row["got"]["score"] <= 1
    nothing = fit_filters(labelled.limit(0))
    assert texts.filter(identify_language(F.col("text"), nothing)["lang_pred"] != "und").count() == 0


def test_vectors(spark):
    rng = np.random.default_rng(2)
    table = rng.standard_normal((600, 24))
    table[100:300] = table[100]
    rows = [(i, v.tolist()) for i, v in enumerate(table)]
    bad = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24), (None, [1.0] * 24)]
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    out = nearest_vectors(frame, frame.filter("vec_id % 50 = 0"), k=10).collect()
    hits = 0
    for q in range(0, 600, 50):
        scores = table @ table[q]
        want = [i for i in np.lexsort((np.arange(600), -scores.round(9))) if i != q][:10]
        got = [r["vec_id"] for r in sorted((r for r in out if r["query_id"] == q), key=lambda r: r["rank"])]
        assert len(got) == 10
        hits += len(set(want) & set(got))
    assert hits >= 0.9 * 120
    assert nearest_vectors(frame.filter("vec_id > 999"), frame).count() == 0


def test_a_query_is_held_once_for_all_its_lists(spark, monkeypatch):
    rng, tables = np.random.default_rng(3), {}
    rows = [(i, rng.standard_normal(8).tolist()) for i in range(400)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    write = vector_search.stored
    monkeypatch.setattr(vector_search, "stored", lambda df, name: tables.setdefault(name, write(df, name)))
    found = nearest_vectors(frame, frame.filter("vec_id % 20 = 0"), k=5)
    assert found.count() == 100 and tables["vector-queries"].count() == 20


def test_kept_words_give_the_tokenizers_ids():
    from quarry.llm.packing import WordEncoder

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    # Made-up texts: marks after letters, contractions, accents composed and not, other scripts, control characters.
    texts = ["", "naïve!! naïve... It's don't, X'S", "e\u0301t\u00e9 \u00c9T\u00c9 à\u00a0la 12.5km", "日本語。 ß$$$ a\x00b q\u0085r", "$$$ naïve"]
    for _ in range(2):  # the second time from the words kept
        found = encoder.encode([t.encode() for t in texts])
        assert [list(ids) for ids in found] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
