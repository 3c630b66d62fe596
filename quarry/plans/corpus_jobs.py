"""Jobs over a table of texts (``documents``: doc_id, text, source, ...), given its folder.

Each job takes ``(spark, root)``, where ``root`` is the folder holding ``documents.parquet``,
and returns a DataFrame. Documents become ``(id = doc_id, title = source/doc_id,
content = text)``. The table guarantees one row per ``doc_id``, so scoring jobs skip the sum
by id and its shuffle; every job is still correct for repeated ids when called through the
operators with ``ids_unique=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import analysis, blocks, feedback, ranking, related, stats, vocabulary
from quarry.plans import sql_fragments as S
from quarry.sources import storage
from quarry.sources.tables import read_documents

DEFAULT_QUERY = "Tion, the thanedble oution!"
DEFAULT_WORDS = ("tion", "thanedble", "oution")


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_documents(spark, root)


def _tokens(spark: SparkSession, root: str) -> DataFrame:
    return analysis.analyze_corpus(_docs(spark, root))


# --- analyzer stages -------------------------------------------------------------------------

def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text with only ASCII letters and white space, lower-cased."""
    return analysis.clean_texts(_docs(spark, root))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned texts split at every white-space character."""
    return analysis.tokenize_texts(analysis.clean_texts(_docs(spark, root)))


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Token lists without English stop words."""
    return analysis.remove_stop_words(analysis.tokenize_texts(analysis.clean_texts(_docs(spark, root))))


def analyze_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The token table ``(id, words_clean)``."""
    return _tokens(spark, root)


def doc_lengths(spark: SparkSession, root: str) -> DataFrame:
    return stats.doc_lengths(_tokens(spark, root))


def word_count_columns(spark: SparkSession, root: str, words=DEFAULT_WORDS) -> DataFrame:
    return stats.word_count_columns(_tokens(spark, root), words)


CLEAN_TEXT_SQL = f"SELECT doc_id::BIGINT AS id, {S.clean_sql('text')} AS text FROM documents"
TOKENIZE_SQL = f"SELECT doc_id::BIGINT AS id, {S.tokenize_sql(S.clean_sql('text'))} AS words FROM documents"
REMOVE_STOP_WORDS_SQL = f"SELECT doc_id::BIGINT AS id, {S.analyze_sql('text')} AS words_clean FROM documents"
ANALYZE_CORPUS_SQL = REMOVE_STOP_WORDS_SQL
DOC_LENGTHS_SQL = f"SELECT doc_id::BIGINT AS id, len({S.analyze_sql('text')})::INTEGER AS doc_len FROM documents"
WORD_COUNT_COLUMNS_SQL = f"""SELECT id, {", ".join(
    f"len(list_filter(w, lambda x: x = {S.sql_str(t)}))::INTEGER AS cnt_{t}" for t in DEFAULT_WORDS)}
FROM (SELECT doc_id::BIGINT AS id, {S.analyze_sql('text')} AS w FROM documents)"""


# --- query statistics ------------------------------------------------------------------------

def term_frequency(spark: SparkSession, root: str, query: str = DEFAULT_QUERY) -> DataFrame:
    terms = analysis.query_terms(spark, query)
    return stats.term_frequency(_tokens(spark, root), terms)


def document_frequency(spark: SparkSession, root: str, query: str = DEFAULT_QUERY) -> DataFrame:
    terms = analysis.query_terms(spark, query)
    return stats.document_frequency(_tokens(spark, root), terms)


def corpus_stats(spark: SparkSession, root: str, query: str = DEFAULT_QUERY) -> DataFrame:
    terms = analysis.query_terms(spark, query)
    return stats.corpus_stats(_tokens(spark, root), terms)


def query_idf(spark: SparkSession, root: str, query: str = DEFAULT_QUERY) -> DataFrame:
    terms = analysis.query_terms(spark, query)
    return stats.query_idf(_tokens(spark, root), terms)


_GRID = S.dense_grid_sql(DEFAULT_QUERY)
TERM_FREQUENCY_SQL = f"{_GRID}\nSELECT id, doc_len::INTEGER AS doc_len, term, tf FROM grid"
DOCUMENT_FREQUENCY_SQL = f"{_GRID}\nSELECT term, q.qtf, df::BIGINT AS df, (q.qtf * df)::BIGINT AS df_additive FROM dfs JOIN q USING (term)"
CORPUS_STATS_SQL = f"""{_GRID}
SELECT n_rows::BIGINT AS n_docs, m::BIGINT AS m, (n_rows * m)::BIGINT AS collection_size,
  (SELECT coalesce(sum(len(w)), 0) FROM doc_rows)::BIGINT AS total_len, avg_len::DOUBLE AS avg_len FROM stats"""
QUERY_IDF_SQL = f"{_GRID}\nSELECT DISTINCT term, idf_add::DOUBLE AS idf_additive, idf_ok::DOUBLE AS idf_okapi FROM scored"


# --- scoring and ranking ---------------------------------------------------------------------

def term_scores(spark: SparkSession, root: str, query: str = DEFAULT_QUERY) -> DataFrame:
    terms = analysis.query_terms(spark, query)
    return ranking.term_scores(_tokens(spark, root), terms)


def document_scores(spark: SparkSession, root: str, query: str = DEFAULT_QUERY) -> DataFrame:
    terms = analysis.query_terms(spark, query)
    return ranking.document_scores(_tokens(spark, root), terms, ids_unique=True)


def top_k_scores(spark: SparkSession, root: str, query: str = DEFAULT_QUERY, k: int = 10) -> DataFrame:
    terms = analysis.query_terms(spark, query)
    return ranking.search(_tokens(spark, root), terms, k=k, ids_unique=True)


def search_postings_latency(
    spark: SparkSession, root: str, query: str = DEFAULT_QUERY, k: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Store the documents' block index, then answer one query from it alone; equal to ``top_k_scores``."""
    base = out_dir or storage.fresh_dir(spark, "block_index")
    storage.write_table(_tokens(spark, root), f"{base}/tokens")
    blocks.write_block_index(storage.read_stored(spark, f"{base}/tokens", storage.TOKENS_SCHEMA), base)
    return blocks.search_blocks(blocks.read_block_index(spark, base), analysis.query_terms(spark, query), k)


def related_documents(spark: SparkSession, root: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """For every document, the ``k`` others most like it: "see also" lists."""
    base = out_dir or storage.fresh_dir(spark, "related")
    storage.write_table(_tokens(spark, root), f"{base}/tokens")
    return related.related_documents(storage.read_stored(spark, f"{base}/tokens", storage.TOKENS_SCHEMA), base, k)


def flagship_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten best additive scores for the fixed query 'Tion, the thanedble oution!'."""
    return top_k_scores(spark, root, DEFAULT_QUERY, 10)


def search_okapi(spark: SparkSession, root: str, query: str = DEFAULT_QUERY, k: int = 10) -> DataFrame:
    terms = analysis.query_terms(spark, query)
    return ranking.search(_tokens(spark, root), terms, k=k, scoring="okapi", ids_unique=True)


def relevance_feedback_search(spark: SparkSession, root: str, query: str = DEFAULT_QUERY, k: int = 10) -> DataFrame:
    """Top ten after expanding the query from its best documents until the ranking settles."""
    terms = analysis.query_terms(spark, query)
    # Every round reads the tokens again: analyze once and keep them in the checkpoint folder.
    storage.work_root(spark)
    tokens = _tokens(spark, root).checkpoint()
    return feedback.relevance_feedback_search(tokens, terms, k=k, ids_unique=True)


def fetch_documents(spark: SparkSession, root: str, query: str = DEFAULT_QUERY, k: int = 10) -> DataFrame:
    top = top_k_scores(spark, root, query, k)
    return ranking.fetch_documents(_docs(spark, root), top)


def scored_results(spark: SparkSession, root: str, query: str = DEFAULT_QUERY, k: int = 10) -> DataFrame:
    top = top_k_scores(spark, root, query, k)
    return ranking.scored_results(_docs(spark, root), top)


def saved_scores(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the top ten scores as one JSON-lines file, best first, and read it back."""
    path = out_dir or storage.fresh_dir(spark, "scores")
    storage.write_scores(top_k_scores(spark, root), path)
    return storage.read_scores(spark, path)


def saved_results(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the top ten documents as JSON lines and read them back with a declared schema."""
    path = out_dir or storage.fresh_dir(spark, "results")
    storage.write_table(fetch_documents(spark, root), path, "json")
    return storage.read_stored(spark, path, storage.DOCUMENTS_SCHEMA, "json")


TERM_SCORES_SQL = f"""{_GRID}
SELECT id, term, tf, sat::DOUBLE AS sat, (qtf * (idf_add + sat))::DOUBLE AS additive,
  (qtf * idf_ok * sat)::DOUBLE AS okapi FROM scored"""
DOCUMENT_SCORES_SQL = f"{S.id_scores_sql(DEFAULT_QUERY)}\nSELECT id, score FROM id_scores"
TOP_K_SCORES_SQL = S.top_k_sql(DEFAULT_QUERY, 10)
SEARCH_POSTINGS_LATENCY_SQL = TOP_K_SCORES_SQL
FLAGSHIP_SEARCH_SQL = TOP_K_SCORES_SQL
SEARCH_OKAPI_SQL = S.top_k_sql(DEFAULT_QUERY, 10, "okapi")
FETCH_DOCUMENTS_SQL = f"""WITH top AS ({S.top_k_sql(DEFAULT_QUERY, 10)})
SELECT doc_id::BIGINT AS id, concat_ws('/', source, doc_id::VARCHAR) AS title, text AS content
FROM documents WHERE doc_id IN (SELECT id FROM top)"""
SAVED_RESULTS_SQL = FETCH_DOCUMENTS_SQL
SAVED_SCORES_SQL = f"SELECT rank AS line, id, score FROM ({S.top_k_sql(DEFAULT_QUERY, 10)})"
SCORED_RESULTS_SQL = f"""WITH top AS ({S.top_k_sql(DEFAULT_QUERY, 10)})
SELECT t.rank, t.id, t.score, concat_ws('/', d.source, d.doc_id::VARCHAR) AS title, d.text AS content
FROM top t JOIN documents d ON d.doc_id = t.id ORDER BY t.rank"""


# --- vocabulary ------------------------------------------------------------------------------

def vocabulary_df(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary.vocabulary_df(_tokens(spark, root), ids_unique=True)


def vocabulary_idf(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary.vocabulary_idf(_tokens(spark, root), ids_unique=True)


def term_collection_frequency(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary.term_collection_frequency(_tokens(spark, root))


def top_terms(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return vocabulary.top_terms(_tokens(spark, root), k)


def inverted_index(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the postings table, store it, and return the stored table."""
    path = out_dir or storage.fresh_dir(spark, "postings")
    vocabulary.write_postings(vocabulary.inverted_index(_tokens(spark, root)), path)
    return vocabulary.read_postings(spark, path)


def approx_vocabulary_df(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary.approx_vocabulary_df(_tokens(spark, root))


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary.approx_vocabulary_size(_tokens(spark, root))


def approx_doc_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary.approx_length_quantiles(_tokens(spark, root))


def approx_top_terms(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return vocabulary.approx_top_terms(_tokens(spark, root), k)


_TOKENS = f"""WITH doc_rows AS (
  SELECT row_number() OVER () AS rid, doc_id::BIGINT AS id, {S.analyze_sql('text')} AS w FROM documents
), tok AS (SELECT rid, id, unnest(w) AS term FROM doc_rows)"""
VOCABULARY_DF_SQL = f"{_TOKENS}\nSELECT term, count(DISTINCT id)::BIGINT AS df FROM tok GROUP BY term"
VOCABULARY_IDF_SQL = f"""{_TOKENS}
SELECT term, count(DISTINCT id)::BIGINT AS df,
  ln(((SELECT count(*) FROM doc_rows) + 1.0) / (count(DISTINCT id) + 1.0))::DOUBLE AS idf
FROM tok GROUP BY term"""
TERM_COLLECTION_FREQUENCY_SQL = f"""{_TOKENS}
SELECT term, count(*)::BIGINT AS cf, count(DISTINCT rid)::BIGINT AS df FROM tok GROUP BY term"""
TOP_TERMS_SQL = f"""{_TOKENS},
cf AS (SELECT term, count(*)::BIGINT AS cf, count(DISTINCT rid)::BIGINT AS df FROM tok GROUP BY term)
SELECT rank::INTEGER AS rank, term, cf, df FROM (
  SELECT row_number() OVER (ORDER BY cf DESC, term COLLATE "C" ASC) AS rank, term, cf, df FROM cf
) WHERE rank <= 100 ORDER BY rank"""
INVERTED_INDEX_SQL = f"""{_TOKENS}
SELECT term, t.id, count(*)::INTEGER AS tf, len(any_value(d.w))::INTEGER AS doc_len
FROM tok t JOIN doc_rows d USING (rid) GROUP BY term, t.id, rid"""
APPROX_VOCABULARY_SIZE_SQL = f"{_TOKENS}\nSELECT count(DISTINCT term)::DOUBLE AS n_terms_est FROM tok"

