import json
import os

from quarry.plans import index as I
from quarry.sources import dumps as D

# Made-up dump bodies for the tests, in the layouts the readers accept.


def page(i, title, text):
    return {"id": i, "title": title, "revision": {"text": {"content": text}}}


# Made up: one id twice with different texts, and a page without text.
SAMPLE = {"mediawiki": {"page": [page(4, "Harbour", "Boats at the quay"), page(6, "Mill", None), page(4, "Walls", "Stone quay, quay steps")]}}
LEGACY = {"mediawiki": {"page": [{"id": 7, "title": "Old", "revision": {"text": {"__text": "old text", "content": "x"}}}]}}


def files_df(spark, bodies):
    rows = [(i, p, b) for i, (p, b) in enumerate(bodies, start=1)]
    return spark.createDataFrame(rows, "file_id long, path string, body string")


def test_sample_dump_flattens(spark):
    files = files_df(spark, [("input/a", json.dumps(SAMPLE, indent=2))])
    pages = [tuple(r) for r in D.json_pages(files, "input").orderBy("pos").collect()]
    assert pages == [
        (1, 0, 4, "Harbour", "Boats at the quay"),
        (1, 1, 6, "Mill", None),
        (1, 2, 4, "Walls", "Stone quay, quay steps"),
    ]


def test_reasons_and_good_edge_files(spark):
    bodies = [
        ("input/ok", json.dumps(SAMPLE)),
        ("input/cut", json.dumps(SAMPLE)[:40]),
        ("input/obj", json.dumps({"mediawiki": {"page": {"id": 1}}})),
        ("input/mwstr", json.dumps({"mediawiki": "x"})),
        ("input/scalars", json.dumps({"mediawiki": {"page": [1, 2]}})),
        ("input/strid", json.dumps({"mediawiki": {"page": [{"id": "12"}]}})),
        ("input/floatid", json.dumps({"mediawiki": {"page": [{"id": 1.5}]}})),
        ("input/array", "[1, 2]"),
        ("input/trailing", json.dumps(SAMPLE) + " junk"),
        ("input/spaced", "\n\t " + json.dumps(SAMPLE) + " \r\n"),
        ("input/empty", json.dumps({"mediawiki": {"page": []}})),
        ("input/nopage", json.dumps({"mediawiki": {}})),
        ("input/nullpage", json.dumps({"mediawiki": {"page": None}})),
        ("input/revstr", json.dumps({"mediawiki": {"page": [{"id": 3, "title": "t", "revision": "plain"}]}})),
        ("input/escaped", '{"mediawiki": {"page": [{"id": 9, "title": "\\u00e9t\\u00e9", "revision": {"text": {"content": "caf\\u00e9"}}}]}}'),
    ]
    files = files_df(spark, bodies)
    got = {r["path"]: r["reason"] for r in D.json_quarantine(files).collect()}
    assert got == {
        "input/cut": "not_json",
        "input/obj": "page_not_array",
        "input/mwstr": "page_not_array",
        "input/scalars": "page_not_array",
        "input/strid": "bad_page",
        "input/floatid": "bad_page",
        "input/array": "not_json",
        "input/trailing": "not_json",
    }
    pages = {r["id"]: (r["title"], r["content"]) for r in D.json_pages(files, "input").collect()}
    assert pages[3] == ("t", None)
    assert pages[9] == ("été", "café")
    assert set(pages) == {4, 6, 3, 9}


def test_legacy_layout_reads_old_text_field(spark):
    files = files_df(spark, [("legacy/a", json.dumps(LEGACY))])
    got = [tuple(r) for r in D.json_pages(files, "legacy", D.LEGACY).collect()]
    assert got == [(1, 0, 7, "Old", "old text")]


XML = """<mediawiki version="0.10">
  <page><title>A</title><ns>0</ns><id>5</id>
    <revision><id>99</id><text xml:space="preserve">  hi &amp; there\r\n x  </text></revision></page>
  <page><id>6</id><revision><id>100</id><text xml:space="preserve"/></revision></page>
  <page><id>7</id><title>T</title><revision><text><![CDATA[ a <b> c ]]></text></revision></page>
</mediawiki>"""


def test_xml_pages_keep_white_space_and_decode(spark):
    files = files_df(spark, [("xml/a.xml", XML), ("xml/b.xml", XML[:60])])
    got = {r["id"]: (r["pos"], r["title"], r["content"]) for r in D.xml_pages(files).collect()}
    assert got == {5: (0, "A", "  hi & there\n x  "), 6: (1, None, None), 7: (2, "T", " a <b> c ")}
    bad = [tuple(r) for r in D.xml_quarantine(files).collect()]
    assert bad == [("xml", 2, "xml/b.xml", "not_xml")]


def test_dump_folder_on_disk(spark, tmp_root):
    folder = os.path.join(tmp_root, "input")
    os.makedirs(folder)
    with open(os.path.join(folder, "dump-1"), "w") as f:
        f.write(json.dumps(SAMPLE, indent=4))
    with open(os.path.join(folder, "dump-2.json"), "w") as f:
        f.write(json.dumps(SAMPLE)[:30])
    files = D.read_dump_folder(spark, folder)
    assert files.count() == 2
    assert D.json_pages(files).count() == 3
    assert D.json_quarantine(files).count() == 1


def test_build_search_stored_json_and_parquet(spark, tmp_root):
    bodies = [("input/a", json.dumps(SAMPLE)), ("input/b", json.dumps(SAMPLE)[:10]), ("input2/c", json.dumps(LEGACY))]
    files = files_df(spark, bodies)
    for fmt in ("parquet", "json"):
        root = os.path.join(tmp_root, fmt)
        tokens = I.build_index(files, root, "input", fmt=fmt)
        assert sorted(tuple(r) for r in tokens.collect()) == [
            (4, ["boats", "quay"]), (4, ["stone", "quay", "quay", "steps"]), (6, [])
        ]
        q = [r.asDict() for r in spark.read.schema(D.QUARANTINE_SCHEMA).format(fmt).load(f"{root}/quarantine").collect()]
        assert q == [{"source": "json", "file_id": 2, "path": "input/b", "reason": "not_json"}]
        top = [tuple(r) for r in I.search_stored_index(spark, root, "quay", fmt=fmt).collect()]
        # ln(4/3) for each row, and 1 + 5/4.625 for the two that match.
        assert top == [(1, 4, 2.656445), (2, 6, 0.287682)]
        scores = open([os.path.join(f"{root}/scores", n) for n in os.listdir(f"{root}/scores") if n.endswith(".json")][0]).read()
        assert [json.loads(x) for x in scores.splitlines()] == [{"id": 4, "score": 2.656445}, {"id": 6, "score": 0.287682}]
        none = [tuple(r) for r in I.search_stored_index(spark, root, "lantern", fmt=fmt).collect()]
        assert none == [(1, 4, 0.0), (2, 6, 0.0)]


def test_missing_index_fails(spark, tmp_root):
    import pytest
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        I.search_stored_index(spark, os.path.join(tmp_root, "nothing"), "quay").collect()


def test_duplicate_ids_and_truncation_collisions(spark):
    from quarry.plans.dump_jobs import duplicate_ids, truncation_collisions

    two32 = 1 << 32
    pages = spark.createDataFrame(
        [
            (1, 0, 5, "t", "x"), (2, 0, 5, "t", "x"),          # same text in two files
            (1, 1, 6, "t", None), (1, 2, 6, "t", "y"),         # null against text: differ
            (3, 0, 7, None, None), (3, 1, 7, None, None),      # nulls equal nulls
            (4, 0, 5 + two32, "u", "z"), (4, 1, 5 + 2 * two32, "u", "z"),
            (5, 0, -1, "n", "n"), (5, 1, two32 - 1, "n", "n"),
            (6, 0, None, "a", "b"), (6, 1, None, "a", "b"),
        ],
        "file_id long, pos int, id long, title string, content string",
    )
    dups = {r["id"]: (r["n_entries"], r["n_files"], r["same_text"]) for r in duplicate_ids(pages).collect()}
    assert dups == {5: (2, 2, True), 6: (2, 1, False), 7: (2, 1, True)}
    coll = {r["low"]: (r["n_ids"], r["min_id"], r["max_id"]) for r in truncation_collisions(pages).collect()}
    assert coll == {5: (3, 5, 5 + 2 * two32), two32 - 1: (2, -1, two32 - 1)}


def test_only_one_strict_json_object_is_read(spark):
    # Deliberately broken bodies.
    good = json.dumps(SAMPLE)
    bodies = [good, good + good, good + ", " + good, good + " junk }", good + "}", good + "]", good + "]}", "{'mediawiki': {}}",
              '{"mediawiki": {"page": [{"id": 1, "x": NaN}]}}', '{"mediawiki": {"page": [null]}}']
    files = files_df(spark, [(f"input/{i}", b) for i, b in enumerate(bodies)])
    got = {r["path"]: r["reason"] for r in D.json_quarantine(files).collect()}
    assert got == {f"input/{i}": "not_json" for i in range(1, 9)} | {"input/9": "page_not_array"}


def test_xml_needs_one_root_and_keeps_odd_ids(spark):
    # Deliberately broken bodies.
    page = "<page><title>t</title><id>{}</id><revision><text>x</text></revision></page>"
    root = "<mediawiki>" + page + "</mediawiki>"
    bodies = [root.format(1), root.format("abc"), root.format(2) + " tail", root.format(3) + "<more/>", root.format(4) + root.format(5),
              root.format(6) + "\n<!-- end -->\n",
              # The root's name again inside, and at the start of another one.
              root.format(7).replace("<page>", "<mediawiki-info a='>'/><mediawiki/><page><mediawiki>i</mediawiki>"),
              "<!DOCTYPE mediawiki>\n" + root.format(8)]
    files = files_df(spark, [(f"xml/{i}", b) for i, b in enumerate(bodies)])
    assert {r["path"] for r in D.xml_quarantine(files).collect()} == {"xml/2", "xml/3", "xml/4"}
    assert sorted((r["file_id"], r["id"]) for r in D.xml_pages(files).collect()) == [(1, 1), (2, None), (6, 6), (7, 7), (8, 8)]


def test_a_rebuild_without_search_tables_forgets_the_old_ones(spark, tmp_root):
    def dump(i, text):
        return json.dumps({"mediawiki": {"page": [{"id": i, "title": "t", "revision": {"text": {"content": text}}}]}})

    I.build_index(files_df(spark, [("input/a", dump(1, "beta"))]), tmp_root)
    I.build_index(files_df(spark, [("input/b", dump(2, "beta"))]), tmp_root, search_tables=False)
    assert [r["id"] for r in I.search_stored_index(spark, tmp_root, "beta").collect()] == [2]


def test_quarantine_keeps_the_partitions_of_its_input(spark):
    files = files_df(spark, [(f"input/{i}", "x") for i in range(8)]).repartition(8)
    assert D.json_quarantine(files).rdd.getNumPartitions() == 8
