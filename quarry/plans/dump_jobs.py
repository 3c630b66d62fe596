"""Jobs over uploaded dump files and the revision feed, given the folder of input tables.

Each job takes ``(spark, root)``; ``root`` holds ``dump_files``, ``xml_dump_files`` and
``revisions``. Jobs that write tables write under a fresh folder of the session's work root
(``spark.checkpoint.dir``) unless a folder is passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import analyze
from quarry.operators import revisions as R
from quarry.plans import index as I
DEFAULT_QUERY = "lohal tin mivin"  # a default keyword query for dump corpora
from quarry.plans import sql_fragments as S
from quarry.sources import dumps as D
from quarry.sources import storage
from quarry.sources.tables import read_dump_files, read_revisions, read_xml_dump_files

CURRENT_FOLDERS = ("input", "input2", "input3")
LEGACY_FOLDER = "legacy"


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_dump_files(spark, root).select("file_id", "path", "body")


def _current_pages(spark: SparkSession, root: str) -> DataFrame:
    files = _files(spark, root).where(D.folder_of(F.col("path")).isin(*CURRENT_FOLDERS))
    return D.json_pages(files)


# --- reading dumps ---------------------------------------------------------------------------

def dump_pages(spark: SparkSession, root: str, folder: str = "input") -> DataFrame:
    return D.json_pages(_files(spark, root), folder)


def legacy_dump_pages(spark: SparkSession, root: str) -> DataFrame:
    return D.json_pages(_files(spark, root), LEGACY_FOLDER, D.LEGACY)


def xml_dump_pages(spark: SparkSession, root: str) -> DataFrame:
    return D.xml_pages(read_xml_dump_files(spark, root).select("file_id", "path", "body"))


def quarantine_bad_dumps(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every unreadable dump file with its reason, written as a table and read back."""
    bad = D.quarantine(_files(spark, root), read_xml_dump_files(spark, root).select("file_id", "path", "body"))
    path = out_dir or storage.fresh_dir(spark, "quarantine")
    storage.write_table(bad, path)
    return spark.read.schema(D.QUARANTINE_SCHEMA).parquet(path)


def dump_count(spark: SparkSession, root: str) -> DataFrame:
    """Files per folder, counted before any page is unnested."""
    files = read_dump_files(spark, root).select(D.folder_of(F.col("path")).alias("folder"))
    return files.groupBy("folder").agg(F.count(F.lit(1)).alias("n_files"))


def duplicate_ids(pages: DataFrame) -> DataFrame:
    """``(id, n_entries, n_files, same_text)`` for ids held by two or more page rows."""
    pages = pages.where(F.col("id").isNotNull())
    tc = F.struct("title", "content")
    # Two-level aggregate: per (id, file) first, so a hot id is reduced map-side and the
    # distinct file count needs no distinct aggregate.
    per_file = pages.groupBy("id", "file_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(tc).alias("lo"), F.max(tc).alias("hi")
    )
    per_id = per_file.groupBy("id").agg(
        F.sum("n").alias("n_entries"),
        F.count(F.lit(1)).alias("n_files"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    return per_id.where(F.col("n_entries") >= 2).select(
        "id", "n_entries", "n_files", F.col("lo").eqNullSafe(F.col("hi")).alias("same_text")
    )


def truncation_collisions(pages: DataFrame) -> DataFrame:
    """``(low, n_ids, min_id, max_id)``: remainders modulo 2^32 shared by distinct ids."""
    ids = pages.where(F.col("id").isNotNull()).select("id").distinct()
    low = F.pmod(F.col("id"), F.lit(1 << 32)).alias("low")
    grouped = ids.groupBy(low).agg(
        F.count(F.lit(1)).alias("n_ids"), F.min("id").alias("min_id"), F.max("id").alias("max_id")
    )
    return grouped.where(F.col("n_ids") >= 2)


def duplicate_page_ids(spark: SparkSession, root: str) -> DataFrame:
    """Page ids held by two or more page rows of the current-layout folders."""
    return duplicate_ids(_current_pages(spark, root))


def id_truncation_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Remainders modulo 2^32 shared by two or more distinct page ids."""
    return truncation_collisions(_current_pages(spark, root))


def corpus_profile(spark: SparkSession, root: str) -> DataFrame:
    """Files, bad files, pages, ids, missing texts and tokens per dump folder."""
    files = _files(spark, root).withColumn("folder", D.folder_of(F.col("path")))
    parsed = D.parse_json_dumps(files.select("file_id", "path", "body")).withColumn(
        "folder", D.folder_of(F.col("path"))
    )
    per_file = parsed.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"), F.count_if(F.col("reason").isNotNull()).alias("n_bad")
    )
    good = parsed.where(F.col("reason").isNull())
    pages = good.select("folder", F.explode("pages").alias("p")).select(
        "folder",
        F.col("p.id").alias("id"),
        F.when(F.col("folder") == LEGACY_FOLDER, F.col(f"p.revision.text.{D.LEGACY}"))
        .otherwise(F.col(f"p.revision.text.{D.CURRENT}"))
        .alias("content"),
    )
    toks = pages.select("folder", "id", "content", F.size(analyze("content")).alias("n"))
    per_page = toks.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_distinct("id").alias("n_ids"),
        F.count_if(F.col("content").isNull()).alias("n_null_text"),
        F.count_if(F.col("n") == 0).alias("n_no_tokens"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_tokens"),
    )
    out = per_file.join(per_page, "folder", "left")
    return out.select(
        "folder",
        "n_files",
        "n_bad",
        F.coalesce("n_pages", F.lit(0)).cast("long").alias("n_pages"),
        F.coalesce("n_ids", F.lit(0)).cast("long").alias("n_ids"),
        F.coalesce("n_null_text", F.lit(0)).cast("long").alias("n_null_text"),
        F.coalesce("n_no_tokens", F.lit(0)).cast("long").alias("n_no_tokens"),
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
        F.when(F.coalesce("n_pages", F.lit(0)) > 0, F.col("n_tokens") / F.col("n_pages")).alias("avg_len"),
    )


# --- building and searching an index ---------------------------------------------------------

def build_index(spark: SparkSession, root: str, folder: str = "input", out_dir: str | None = None) -> DataFrame:
    return I.build_index(_files(spark, root), out_dir or storage.fresh_dir(spark, "index"), folder)


def legacy_build_index(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return I.build_index(_files(spark, root), out_dir or storage.fresh_dir(spark, "index"), LEGACY_FOLDER, D.LEGACY)


def xml_build_index(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    files = read_xml_dump_files(spark, root).select("file_id", "path", "body")
    return I.build_xml_index(files, out_dir or storage.fresh_dir(spark, "index"))


def stored_documents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Documents of folder input through Parquet and then JSON lines, each read with its declared schema."""
    base = out_dir or storage.fresh_dir(spark, "stored_documents")
    docs = D.pages_as_documents(dump_pages(spark, root))
    storage.write_table(docs, f"{base}/parquet", "parquet")
    parquet = storage.read_stored(spark, f"{base}/parquet", storage.DOCUMENTS_SCHEMA, "parquet")
    storage.write_table(parquet, f"{base}/json", "json")
    return storage.read_stored(spark, f"{base}/json", storage.DOCUMENTS_SCHEMA, "json")


def stored_tokens(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The token table of folder input through Parquet and then JSON lines, each read with its declared schema."""
    base = out_dir or storage.fresh_dir(spark, "stored_tokens")
    tokens = I.build_index(_files(spark, root), f"{base}/index", "input", search_tables=False)
    storage.write_table(tokens, f"{base}/parquet", "parquet")
    parquet = storage.read_stored(spark, f"{base}/parquet", storage.TOKENS_SCHEMA, "parquet")
    storage.write_table(parquet, f"{base}/json", "json")
    return storage.read_stored(spark, f"{base}/json", storage.TOKENS_SCHEMA, "json")


def build_and_search(
    spark: SparkSession, root: str, query: str = DEFAULT_QUERY, folder: str = "input", k: int = 10,
    scoring: str = "additive", out_dir: str | None = None,
) -> DataFrame:
    index_root = out_dir or storage.fresh_dir(spark, "index")
    return I.build_and_search(_files(spark, root), index_root, query, folder, k, scoring)


def search_stored_index(
    spark: SparkSession, root: str, query: str = DEFAULT_QUERY, folder: str = "input", k: int = 10,
    scoring: str = "additive", out_dir: str | None = None,
) -> DataFrame:
    """Build the folder's index once, then answer from the stored tables alone."""
    index_root = out_dir or storage.fresh_dir(spark, "index")
    I.build_index(_files(spark, root), index_root, folder)
    return I.search_stored_index(spark, index_root, query, k, scoring)


# --- the revision feed -----------------------------------------------------------------------

def dedup_revisions(spark: SparkSession, root: str) -> DataFrame:
    return R.dedup_revisions(read_revisions(spark, root))


def latest_revisions(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_revisions(read_revisions(spark, root))


def late_revisions(spark: SparkSession, root: str) -> DataFrame:
    return R.late_revisions(read_revisions(spark, root))


def page_history_stats(spark: SparkSession, root: str) -> DataFrame:
    return R.page_history_stats(read_revisions(spark, root))


def upsert_index(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed into the stored index of folder input; the merged rows with tokens."""
    base = out_dir or storage.fresh_dir(spark, "upsert")
    I.build_index(_files(spark, root), f"{base}/index", "input", search_tables=False)
    docs, _ = I.upsert_stored_index(
        spark, f"{base}/index", read_revisions(spark, root), f"{base}/merged", search_tables=False
    )
    return docs.select("id", "title", "content", analyze("content").alias("words_clean"))


def search_updated_index(
    spark: SparkSession, root: str, query: str = DEFAULT_QUERY, k: int = 10, scoring: str = "additive",
    out_dir: str | None = None,
) -> DataFrame:
    base = out_dir or storage.fresh_dir(spark, "upsert")
    I.build_index(_files(spark, root), f"{base}/index", "input", search_tables=False)
    I.upsert_stored_index(spark, f"{base}/index", read_revisions(spark, root), f"{base}/merged")
    return I.search_stored_index(spark, f"{base}/merged", query, k, scoring)


DEFAULT_AS_OF = "2025-01-01 00:00:00"


def index_snapshot_as_of(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Documents of folder input as they stood at ``as_of``, by revision time."""
    docs = D.pages_as_documents(dump_pages(spark, root))
    return R.merge_documents(docs, R.revisions_as_of(read_revisions(spark, root), as_of))


# --- DuckDB statements of the results --------------------------------------------------------

_INPUT = S.json_pages_sql(("input",))
_CURRENT = S.json_pages_sql(CURRENT_FOLDERS)
DUMP_PAGES_SQL = f"WITH {_INPUT}\nSELECT file_id, pos, id, title, content FROM pages"
LEGACY_DUMP_PAGES_SQL = f"WITH {S.json_pages_sql((LEGACY_FOLDER,), D.LEGACY)}\nSELECT file_id, pos, id, title, content FROM pages"
DUMP_COUNT_SQL = "SELECT split_part(path, '/', 1) AS folder, count(*)::BIGINT AS n_files FROM dump_files GROUP BY 1"
DUPLICATE_PAGE_IDS_SQL = f"""WITH {_CURRENT}
SELECT id, count(*)::BIGINT AS n_entries, count(DISTINCT file_id)::BIGINT AS n_files,
  count(DISTINCT (coalesce(title, chr(0)) || chr(1) || coalesce(content, chr(0)))) = 1
    AND count(DISTINCT title IS NULL) = 1 AND count(DISTINCT content IS NULL) = 1 AS same_text
FROM pages WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2"""
ID_TRUNCATION_COLLISIONS_SQL = f"""WITH {_CURRENT}, ids AS (SELECT DISTINCT id FROM pages WHERE id IS NOT NULL)
SELECT (id % 4294967296 + 4294967296) % 4294967296 AS low, count(*)::BIGINT AS n_ids, min(id) AS min_id, max(id) AS max_id
FROM ids GROUP BY 1 HAVING count(*) >= 2"""
_ALL_CURRENT = S.json_pages_sql(CURRENT_FOLDERS + (LEGACY_FOLDER,))
CORPUS_PROFILE_SQL = f"""WITH {_ALL_CURRENT},
lp AS (
  SELECT folder, id, CASE WHEN folder = 'legacy' THEN pg->>'$.revision.text.__text'
                     ELSE pg->>'$.revision.text.content' END AS content
  FROM raw_pages JOIN pages USING (file_id, folder, pos)
),
toks AS (SELECT folder, id, content, len({S.analyze_sql('content')}) AS n FROM lp),
per_file AS (SELECT folder, count(*)::BIGINT AS n_files, count(reason)::BIGINT AS n_bad FROM cls GROUP BY folder),
per_page AS (
  SELECT folder, count(*) AS n_pages, count(DISTINCT id) AS n_ids, count(*) FILTER (WHERE content IS NULL) AS n_null_text,
         count(*) FILTER (WHERE n = 0) AS n_no_tokens, sum(n) AS n_tokens
  FROM toks GROUP BY folder
)
SELECT folder, n_files, n_bad, coalesce(n_pages, 0)::BIGINT AS n_pages, coalesce(n_ids, 0)::BIGINT AS n_ids,
  coalesce(n_null_text, 0)::BIGINT AS n_null_text, coalesce(n_no_tokens, 0)::BIGINT AS n_no_tokens,
  coalesce(n_tokens, 0)::BIGINT AS n_tokens,
  CASE WHEN coalesce(n_pages, 0) > 0 THEN n_tokens::DOUBLE / n_pages END AS avg_len
FROM per_file LEFT JOIN per_page USING (folder)"""
BUILD_INDEX_SQL = f"WITH {_INPUT}\nSELECT id, {S.analyze_sql('content')} AS words_clean FROM pages"
STORED_TOKENS_SQL = BUILD_INDEX_SQL
LEGACY_BUILD_INDEX_SQL = f"WITH {S.json_pages_sql((LEGACY_FOLDER,), D.LEGACY)}\nSELECT id, {S.analyze_sql('content')} AS words_clean FROM pages"
STORED_DOCUMENTS_SQL = f"WITH {_INPUT}\nSELECT id, title, content FROM pages"
BUILD_AND_SEARCH_SQL = S.top_k_sql(DEFAULT_QUERY, 10, "additive", S.pages_rows_sql(("input",)))
SEARCH_STORED_INDEX_SQL = BUILD_AND_SEARCH_SQL

_DEDUP = "revs AS (SELECT DISTINCT * FROM revisions)"
_LATEST = f"""{_DEDUP},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY rev_ts DESC, rev_id DESC) AS rn FROM revs
  ) WHERE rn = 1
)"""
DEDUP_REVISIONS_SQL = f"""WITH {_DEDUP}
SELECT rev_id, page_id, action, title, content, editor, comment, rev_ts::TIMESTAMP AS rev_ts, ingest_ts::TIMESTAMP AS ingest_ts FROM revs"""
LATEST_REVISIONS_SQL = f"""WITH {_LATEST}
SELECT page_id, rev_id, action, title, content, rev_ts::TIMESTAMP AS rev_ts FROM latest"""
LATE_REVISIONS_SQL = f"""WITH {_DEDUP}
SELECT rev_id, page_id, rev_ts::TIMESTAMP AS rev_ts, ingest_ts::TIMESTAMP AS ingest_ts,
  (epoch_us(ingest_ts) - epoch_us(rev_ts)) / 1e6 AS delay_s
FROM revs WHERE epoch_us(ingest_ts) - epoch_us(rev_ts) > 86400000000"""
PAGE_HISTORY_STATS_SQL = f"""WITH {_DEDUP}
SELECT page_id, count(*)::BIGINT AS n_revisions, count(DISTINCT editor)::BIGINT AS n_editors,
  count(*) FILTER (WHERE editor IS NULL)::BIGINT AS n_anonymous,
  count(*) FILTER (WHERE action = 'delete')::BIGINT AS n_deletes,
  min(rev_ts)::TIMESTAMP AS first_ts, max(rev_ts)::TIMESTAMP AS last_ts
FROM revs GROUP BY page_id"""


def _merged_sql(where: str = "TRUE") -> str:
    return f"""WITH {_INPUT},
revs AS (SELECT DISTINCT * FROM revisions WHERE {where}),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY rev_ts DESC, rev_id DESC) AS rn FROM revs
  ) WHERE rn = 1
),
merged AS (
  SELECT id, title, content FROM pages WHERE id NOT IN (SELECT page_id FROM latest) OR id IS NULL
  UNION ALL
  SELECT page_id AS id, title, content FROM latest WHERE action <> 'delete'
)"""


UPSERT_INDEX_SQL = f"{_merged_sql()}\nSELECT id, title, content, {S.analyze_sql('content')} AS words_clean FROM merged"
INDEX_SNAPSHOT_AS_OF_SQL = f"""{_merged_sql(f"rev_ts <= TIMESTAMPTZ '{DEFAULT_AS_OF}+00'")}
SELECT id, title, content FROM merged"""
_MERGED_ROWS = _merged_sql()[len("WITH "):] + f""",
doc_rows AS (SELECT row_number() OVER () AS rid, id, {S.analyze_sql('content')} AS w FROM merged)"""
SEARCH_UPDATED_INDEX_SQL = S.top_k_sql(DEFAULT_QUERY, 10, "additive", _MERGED_ROWS)
