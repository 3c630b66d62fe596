"""Build, store, load and search an index of dump pages.

An index lives under one folder of its own::

    <index>/documents    id, title, content          one row per page row, text unchanged
    <index>/tokens       id, words_clean             the forward index, same rows
    <index>/quarantine   source, file_id, path, reason
    <index>/scores       the last search's top scores, one JSON-lines file
    <index>/results      the last search's result documents
    <index>/search       postings and other search tables, if asked for
    <index>/state        whether the search tables belong to the stored tokens

Builds overwrite their own folder through Spark's commit protocol and are deterministic, so
a build that is stopped and started again leaves the same tables, with nothing lost or doubled.
Dumps are parsed once per build, into a table in the session's work folder that the build's other
tables are made from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scoring import DEFAULT_B, DEFAULT_K1
from pyspark.errors import AnalysisException

from quarry.operators import analysis, batch, ranking
from quarry.sources import dumps, storage


@dataclass(frozen=True)
class IndexPaths:
    root: str
    fmt: str = "parquet"

    @property
    def documents(self) -> str:
        return f"{self.root}/documents"

    @property
    def tokens(self) -> str:
        return f"{self.root}/tokens"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def scores(self) -> str:
        return f"{self.root}/scores"

    @property
    def results(self) -> str:
        return f"{self.root}/results"

    @property
    def search(self) -> str:
        return f"{self.root}/search"

    @property
    def state(self) -> str:
        return f"{self.root}/state"


INDEX_CORPUS = "index"  # the corpus name of a single-folder index inside its search tables


def _spread(pages: DataFrame, num_partitions: int | None) -> DataFrame:
    # Pages of one file arrive in one task; spread them by (file_id, pos), which is
    # deterministic under task retries and cannot skew, whatever the ids are.
    n = num_partitions or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pages.repartition(n, "file_id", "pos")


def _mark_searchable(spark: SparkSession, paths: IndexPaths, searchable: bool) -> None:
    """Search tables are used only while marked: a build clears the mark first and sets it last."""
    storage.write_table(spark.createDataFrame([(searchable,)], "searchable boolean"), paths.state)


def write_index(
    parsed_pages: DataFrame,
    bad_files: DataFrame,
    paths: IndexPaths,
    num_partitions: int | None = None,
    search_tables: bool = True,
) -> DataFrame:
    """Write documents, tokens and quarantine (and the search tables); return the tokens."""
    spark = parsed_pages.sparkSession
    _mark_searchable(spark, paths, False)
    docs = _spread(parsed_pages, num_partitions).select("id", "title", "content")
    storage.write_table(docs, paths.documents, paths.fmt)
    stored_docs = storage.read_stored(spark, paths.documents, storage.DOCUMENTS_SCHEMA, paths.fmt)
    storage.write_table(analysis.analyze_corpus(stored_docs), paths.tokens, paths.fmt)
    storage.write_table(bad_files, paths.quarantine, paths.fmt)
    tokens = storage.read_stored(spark, paths.tokens, storage.TOKENS_SCHEMA, paths.fmt)
    if search_tables:
        write_search_tables(tokens, paths)
    return tokens


def write_search_tables(tokens: DataFrame, paths: IndexPaths) -> None:
    """Postings, df, rows per id, statistics and unmatched prefixes, stored beside the index."""
    batch.write_search_index(tokens.select(F.lit(INDEX_CORPUS).alias("corpus"), "id", "words_clean"), paths.search)
    _mark_searchable(tokens.sparkSession, paths, True)


def _parsed(files: DataFrame) -> DataFrame:
    path = storage.fresh_dir(files.sparkSession, "parsed_dumps")
    storage.write_table(files, path)
    return files.sparkSession.read.schema(files.schema).parquet(path)


def _bad_files(parsed: DataFrame, source: str) -> DataFrame:
    bad = parsed.where(F.col("reason").isNotNull())
    return bad.select(F.lit(source).alias("source"), F.col("file_id").cast("long"), "path", "reason")


def build_index(
    files: DataFrame,
    index_root: str,
    folder: str | None = "input",
    layout: str = dumps.CURRENT,
    fmt: str = "parquet",
    num_partitions: int | None = None,
    search_tables: bool = True,
) -> DataFrame:
    """Build the index of the JSON dumps of one folder; returns the stored ``(id, words_clean)``.

    ``search_tables`` also stores the postings-based search tables; leave it on for an index
    that will be searched, off for one that is only merged or exported.
    """
    paths = IndexPaths(index_root, fmt)
    parsed = _parsed(dumps.parse_json_dumps(dumps.in_folder(files, folder)))
    return write_index(dumps.unnest_json(parsed, layout), _bad_files(parsed, "json"), paths, num_partitions, search_tables)


def build_xml_index(files: DataFrame, index_root: str, fmt: str = "parquet", num_partitions: int | None = None) -> DataFrame:
    """Build the index of XML dumps, one document per page element."""
    paths = IndexPaths(index_root, fmt)
    parsed = _parsed(dumps.parse_xml_dumps(files))
    return write_index(dumps.xml_pages_of(parsed), _bad_files(parsed, "xml"), paths, num_partitions)


def load_index(spark: SparkSession, index_root: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """The stored ``(documents, tokens)`` with declared schemas; fails if nothing is stored there."""
    paths = IndexPaths(index_root, fmt)
    docs = storage.read_stored(spark, paths.documents, storage.DOCUMENTS_SCHEMA, fmt)
    tokens = storage.read_stored(spark, paths.tokens, storage.TOKENS_SCHEMA, fmt)
    return docs, tokens


def search_index(
    spark: SparkSession,
    docs: DataFrame,
    tokens: DataFrame,
    query: str | None,
    paths: IndexPaths,
    k: int = 10,
    scoring: str = "additive",
    k1: float = DEFAULT_K1,
    b: float = DEFAULT_B,
) -> DataFrame:
    """Search, write the scores file and the result documents, return ``(rank, id, score)``.

    With stored search tables only the postings of the query's terms are read; otherwise
    every token row is scored. Page ids may repeat across files, so scores are summed by id.
    """
    try:
        searchable = spark.read.schema("searchable boolean").parquet(paths.state).first()[0]
    except AnalysisException:
        searchable = False
    if searchable:
        top = batch.search_one(batch.read_search_index(spark, paths.search), query, INDEX_CORPUS, k, scoring, k1, b)
    else:
        terms = analysis.query_terms(spark, query)
        top = ranking.search(tokens, terms, k=k, scoring=scoring, k1=k1, b=b, ids_unique=False)
    top_path = f"{paths.root}/_top"
    storage.write_table(top, top_path, "parquet")
    stored_top = spark.read.schema("rank int, id bigint, score double").parquet(top_path)
    storage.write_scores(stored_top, paths.scores)
    storage.write_table(ranking.fetch_documents(docs, stored_top), paths.results, "json")
    return stored_top.orderBy("rank")


def build_and_search(
    files: DataFrame,
    index_root: str,
    query: str | None,
    folder: str = "input",
    k: int = 10,
    scoring: str = "additive",
    k1: float = DEFAULT_K1,
    b: float = DEFAULT_B,
    fmt: str = "parquet",
) -> DataFrame:
    """Build the index of a folder, then search the stored tables just written."""
    spark = files.sparkSession
    build_index(files, index_root, folder, fmt=fmt)
    docs, tokens = load_index(spark, index_root, fmt)
    return search_index(spark, docs, tokens, query, IndexPaths(index_root, fmt), k, scoring, k1, b)


def search_stored_index(
    spark: SparkSession,
    index_root: str,
    query: str | None,
    k: int = 10,
    scoring: str = "additive",
    k1: float = DEFAULT_K1,
    b: float = DEFAULT_B,
    fmt: str = "parquet",
) -> DataFrame:
    """Search an index stored by an earlier build, without reading any dump."""
    docs, tokens = load_index(spark, index_root, fmt)
    return search_index(spark, docs, tokens, query, IndexPaths(index_root, fmt), k, scoring, k1, b)


def upsert_stored_index(
    spark: SparkSession,
    src_root: str,
    revisions: DataFrame,
    dst_root: str,
    fmt: str = "parquet",
    search_tables: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Merge the revision feed into a stored index, writing the merged index to ``dst_root``.

    The source index is read, never rewritten in place, so a stopped merge leaves it intact
    and a rerun writes the same merged tables. Rows of pages the feed does not touch keep their
    stored tokens; only changed pages are analyzed again. Merging the merged index with the same
    feed again gives the same tables.
    """
    from quarry.operators import revisions as R

    docs, tokens = load_index(spark, src_root, fmt)
    dst = IndexPaths(dst_root, fmt)
    _mark_searchable(spark, dst, False)
    storage.write_table(R.merge_documents(docs, revisions), dst.documents, fmt)
    storage.write_table(R.merge_tokens(tokens, revisions), dst.tokens, fmt)
    merged_docs, merged_tokens = load_index(spark, dst_root, fmt)
    if search_tables:
        write_search_tables(merged_tokens, dst)
    return merged_docs, merged_tokens
