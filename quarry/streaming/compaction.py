"""One index table kept up to date from the batches that streams leave behind.

Streams write each micro-batch of page rows or revisions to a folder of its own, ``<root>/pages/batch=N``
or ``<root>/revisions/batch=N``. A compaction folds all batches since the last one into a new version of
the table, and then writes one manifest row that names this version and the batches in it. That row is a
single file, so readers see the old version or the new one, never a mixture; a compaction that stops
before it has changed nothing, and the next one folds the same batches.

A page's deciding revision stays in the table, also if it deleted the page. So neither an older revision
nor a dump file that arrives later can bring back what it replaced.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import analyze
from quarry.plans.request_jobs import corpus_pages
from quarry.sources import storage

PAGES_SCHEMA = "corpus string, file_id bigint, pos int, id bigint, title string, content string"
REVISIONS_SCHEMA = "rev_id bigint, page_id bigint, action string, title string, content string, rev_ts timestamp"
TABLE_SCHEMA = (
    "corpus string, id bigint, title string, content string, words_clean array<string>, "
    "rev_ts timestamp, rev_id bigint, deleted boolean"
)
MANIFEST_SCHEMA = "version bigint, path string, pages bigint, revisions bigint"
#: The folder that the revision feed changes.
FEED_CORPUS = "input"


def start_page_batches(files: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Store the page rows of dump files, batch by batch; bad files have none."""
    return _start(files.select("file_id", "path", "body"), corpus_pages, f"{root}/pages", checkpoint, None)


def start_revision_batches(revisions: DataFrame, root: str, checkpoint: str, merge: bool = False) -> StreamingQuery:
    """Store revisions batch by batch; with ``merge`` each batch is in the table before the next one starts."""
    return _start(revisions.select(*_names(REVISIONS_SCHEMA)), lambda df: df, f"{root}/revisions", checkpoint, root if merge else None)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _start(stream: DataFrame, rows, folder: str, checkpoint: str, merged: str | None) -> StreamingQuery:
    def run(df: DataFrame, batch_id: int) -> None:
        # A batch that runs again replaces its own folder; the manifest knows whether it was folded before.
        storage.write_table(rows(df), f"{folder}/batch={batch_id}")
        if merged:
            compact(df.sparkSession, merged)

    return stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All batches in a folder with their number ``batch``; none if the folder is missing."""
    schema = f"{schema}, batch bigint"
    try:
        return spark.read.schema(schema).option("basePath", folder).parquet(f"{folder}/batch=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _manifest(spark: SparkSession, root: str) -> tuple[int, str | None, int, int]:
    """The latest version: its number, its path, and the last batch of either kind in it."""
    rows = _read(spark, f"{root}/manifest", MANIFEST_SCHEMA).orderBy(F.desc("version")).limit(1).collect()
    return tuple(rows[0])[:4] if rows else (-1, None, -1, -1)


def _table(spark: SparkSession, path: str | None) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(path) if path else spark.createDataFrame([], TABLE_SCHEMA)


def current_index(spark: SparkSession, root: str) -> DataFrame:
    """``(corpus, id, title, content, words_clean)`` of the latest version."""
    table = _table(spark, _manifest(spark, root)[1])
    return table.where("not deleted").select("corpus", "id", "title", "content", "words_clean")


def fold(table: DataFrame, pages: DataFrame, revisions: DataFrame) -> DataFrame:
    """``table`` with page rows and revisions merged in; only rows that are new are analyzed.

    The deciding revisions are found on their times alone, and texts move once.
    """
    none = F.lit(None).cast("array<string>")
    fresh = revisions.select(
        F.lit(FEED_CORPUS).alias("corpus"), F.col("page_id").alias("id"), "title", "content", none.alias("words_clean"),
        "rev_ts", "rev_id", (F.col("action") == "delete").alias("deleted"),
    )
    feed = table.where("rev_id is not null").union(fresh)
    best = feed.groupBy("corpus", "id").agg(F.max(F.struct("rev_ts", "rev_id"))["rev_id"].alias("rev_id"))
    decided = feed.join(best, ["corpus", "id", "rev_id"], "left_semi").dropDuplicates(["corpus", "id"])
    dumped = pages.select(
        "corpus", "id", "title", "content", none.alias("words_clean"), F.lit(None).cast("timestamp").alias("rev_ts"),
        F.lit(None).cast("bigint").alias("rev_id"), F.lit(False).alias("deleted"),
    )
    left = table.where("rev_id is null").union(dumped).join(best, ["corpus", "id"], "left_anti")
    words = F.when(~F.col("deleted"), F.coalesce("words_clean", analyze("content")))
    return left.unionByName(decided).withColumn("words_clean", words).select(*_names(TABLE_SCHEMA))


def compact(spark: SparkSession, root: str) -> int:
    """Fold all batches since the last compaction into a new version; returns the current version's number.

    Without new batches nothing is written. Run one compaction at a time, and not while a stream without
    ``merge`` is writing a batch. Older versions stay until removed, for readers that still use them.
    """
    version, path, *folded = _manifest(spark, root)
    pages = _read(spark, f"{root}/pages", PAGES_SCHEMA).where(F.col("batch") > folded[0])
    revisions = _read(spark, f"{root}/revisions", REVISIONS_SCHEMA).where(F.col("batch") > folded[1])
    last = [df.agg(F.max("batch")).first()[0] for df in (pages, revisions)]
    if last == [None, None]:
        return version
    version += 1
    target = f"{root}/table/version={version}"
    storage.write_table(fold(_table(spark, path), pages, revisions), target)
    row = (version, target, *[old if new is None else new for old, new in zip(folded, last, strict=True)])
    storage.write_table(spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1), f"{root}/manifest/batch={version}")
    return version
