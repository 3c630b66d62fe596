"""The page revision feed: de-duplication, latest state, delays, history, and index merges.

Revision rows ``(rev_id, page_id, action, title, content, editor, comment, rev_ts, ingest_ts)``
arrive in any order and some are delivered twice; copies of a ``rev_id`` are identical. A
page's deciding revision is its latest by ``rev_ts``, ties going to the larger ``rev_id``;
arrival time plays no part, so a late row still wins if it is the newest.

One page may hold a large share of the feed. Every per-page step is therefore an aggregate
whose partial form runs map-side (``max`` of a struct, counts, min and max), so a hot page is
reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.analysis import analyze_corpus

REVISION_COLUMNS = ("rev_id", "page_id", "action", "title", "content", "editor", "comment", "rev_ts", "ingest_ts")
DAY_SECONDS = 24 * 3600


def dedup_revisions(revs: DataFrame) -> DataFrame:
    """One row per ``rev_id``, all columns unchanged."""
    return revs.dropDuplicates(["rev_id"]).select(*REVISION_COLUMNS)


def _newest(cols: list[str]) -> Column:
    # Struct order compares rev_ts first, then rev_id: the deciding revision is the max.
    return F.max(F.struct(F.col("rev_ts"), F.col("rev_id"), *[F.col(c) for c in cols]))


def latest_revisions(revs: DataFrame) -> DataFrame:
    """``(page_id, rev_id, action, title, content, rev_ts)`` of each page's deciding revision.

    Identical copies cannot change a maximum, so no de-duplication pass is needed.
    """
    best = revs.groupBy("page_id").agg(_newest(["action", "title", "content"]).alias("_r"))
    return best.select(
        "page_id",
        F.col("_r.rev_id").alias("rev_id"),
        F.col("_r.action").alias("action"),
        F.col("_r.title").alias("title"),
        F.col("_r.content").alias("content"),
        F.col("_r.rev_ts").alias("rev_ts"),
    )


def late_revisions(revs: DataFrame, max_delay_s: int = DAY_SECONDS) -> DataFrame:
    """Revisions that arrived more than ``max_delay_s`` after they were made, with the delay.

    The filter is row-local and copies are identical, so it runs before the de-duplication.
    """
    delay = (F.unix_micros("ingest_ts") - F.unix_micros("rev_ts")) / F.lit(1e6)
    late = revs.select("rev_id", "page_id", "rev_ts", "ingest_ts", delay.alias("delay_s"))
    return late.where(F.col("delay_s") > max_delay_s).dropDuplicates(["rev_id"])


def page_history_stats(revs: DataFrame) -> DataFrame:
    """Per page: revisions, distinct editors, anonymous edits, deletes, first and last time."""
    once = dedup_revisions(revs)
    return once.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.count_distinct("editor").alias("n_editors"),
        F.count_if(F.col("editor").isNull()).alias("n_anonymous"),
        F.count_if(F.col("action") == "delete").alias("n_deletes"),
        F.min("rev_ts").alias("first_ts"),
        F.max("rev_ts").alias("last_ts"),
    )


def revisions_as_of(revs: DataFrame, as_of) -> DataFrame:
    """The revisions made at or before ``as_of`` (a timestamp or a string castable to one)."""
    return revs.where(F.col("rev_ts") <= F.lit(as_of).cast("timestamp"))


def merge_documents(docs: DataFrame, revs: DataFrame) -> DataFrame:
    """Apply the feed to ``(id, title, content)`` rows.

    Pages without revisions keep their rows, repeats included. A page whose deciding
    revision is a create or an edit becomes exactly one row with that revision's title and
    content; a deciding delete removes the page. Applying the same feed twice changes nothing.
    """
    latest = latest_revisions(revs)
    kept = docs.join(latest.select(F.col("page_id").alias("id")), "id", "left_anti")
    changed = latest.where(F.col("action") != "delete").select(
        F.col("page_id").alias("id"), "title", "content"
    )
    return kept.select("id", "title", "content").unionByName(changed)


def merge_tokens(tokens: DataFrame, revs: DataFrame) -> DataFrame:
    """The token-table side of ``merge_documents``: kept rows keep their stored tokens."""
    latest = latest_revisions(revs)
    kept = tokens.join(latest.select(F.col("page_id").alias("id")), "id", "left_anti")
    changed = latest.where(F.col("action") != "delete").select(F.col("page_id").alias("id"), "content")
    return kept.select("id", "words_clean").unionByName(analyze_corpus(changed))
