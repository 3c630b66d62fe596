import datetime as dt

from quarry.operators import revisions as R

COLS = "rev_id long, page_id long, action string, title string, content string, editor string, comment string, rev_ts timestamp, ingest_ts timestamp"


def ts(day, sec=0):
    return dt.datetime(2024, 1, day, 0, 0, sec)


def feed(spark):
    # Made-up revision rows: a re-delivery, a late winner, a tie on rev_ts, a delete then an edit.
    rows = [
        (1, 10, "create", "A", "alpha", "ann", None, ts(1), ts(1)),
        (2, 10, "edit", "A2", "alpha two", None, "", ts(2), ts(2)),
        (2, 10, "edit", "A2", "alpha two", None, "", ts(2), ts(2)),
        (3, 10, "edit", "A3", "late but newest", "bob", "c", ts(3), ts(20)),
        (4, 20, "create", "B", "beta", "ann", None, ts(1), ts(1)),
        (5, 20, "edit", "B tie low", "low", "ann", None, ts(5), ts(5)),
        (6, 20, "edit", "B tie high", "high", "Ann", None, ts(5), ts(5)),
        (7, 30, "delete", "C", None, "cat", None, ts(2), ts(2)),
        (8, 40, "delete", "D", None, None, None, ts(2), ts(2)),
        (9, 40, "edit", "D back", "delta", None, None, ts(4), ts(4)),
    ]
    return spark.createDataFrame(rows, COLS)


def test_latest_and_dedup(spark):
    revs = feed(spark)
    assert R.dedup_revisions(revs).count() == 9
    latest = {r["page_id"]: (r["rev_id"], r["action"]) for r in R.latest_revisions(revs).collect()}
    assert latest == {10: (3, "edit"), 20: (6, "edit"), 30: (7, "delete"), 40: (9, "edit")}


def test_late_and_history(spark):
    revs = feed(spark)
    late = [(r["rev_id"], r["delay_s"]) for r in R.late_revisions(revs).collect()]
    assert late == [(3, 17 * 86400.0)]
    h = {r["page_id"]: r for r in R.page_history_stats(revs).collect()}
    assert (h[10]["n_revisions"], h[10]["n_editors"], h[10]["n_anonymous"]) == (3, 2, 1)
    assert h[20]["n_editors"] == 2 and h[40]["n_deletes"] == 1


def test_merge_replaces_deletes_and_is_idempotent(spark):
    docs = spark.createDataFrame(
        [(10, "old", "x"), (10, "old copy", "y"), (30, "c", "z"), (50, "e", "kept"), (50, "e", "kept")],
        "id long, title string, content string",
    )
    revs = feed(spark)
    once = R.merge_documents(docs, revs)
    got = sorted(tuple(r) for r in once.collect())
    assert got == [
        (10, "A3", "late but newest"), (20, "B tie high", "high"), (40, "D back", "delta"),
        (50, "e", "kept"), (50, "e", "kept"),
    ]
    twice = R.merge_documents(once, revs)
    assert sorted(tuple(r) for r in twice.collect()) == got


def test_as_of_before_everything_keeps_dumps(spark):
    docs = spark.createDataFrame([(10, "old", "x")], "id long, title string, content string")
    early = R.merge_documents(docs, R.revisions_as_of(feed(spark), "2023-01-01 00:00:00"))
    assert [tuple(r) for r in early.collect()] == [(10, "old", "x")]
