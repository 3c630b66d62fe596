"""Many keyword queries at once, as joins against postings instead of one scan per query.

Input: a ``SearchIndex`` (or a corpus table ``(corpus, id, words_clean)`` to derive one from)
holding any number of corpora, and a request table. Requests whose analyzed terms, corpus, scoring mode and parameters agree are
answered once: a popular query costs the same as a rare one.

Plan:

1. Postings ``(corpus, term, id, tf, doc_len)``, ``df`` per (corpus, term), rows per id
   and ``N``/``avg`` per corpus are built once from the token tables and stored; postings are
   sorted by term, so only the row groups of query terms are read.
2. Query terms look up their ``df`` and the corpus statistics: small joins.
3. Every posting of a query's term contributes ``qtf * sat`` (additive) or ``qtf * idf * sat``
   (okapi), and every document ``n_rows(id) * C`` with ``C = sum qtf * idf`` (additive) or 0 (okapi).
   ``dense`` adds them up by blocks of documents and keeps the ``k`` best of each block, so pairs of
   queries and matches are never rows.
4. Top k per query is a ``row_number`` window with a literal bound; Spark plans it with a
   partial ``WindowGroupLimit`` before the shuffle.

A single query joins its few postings instead (``candidate_scores``). Documents that match nothing are the
first ids of one fixed order per corpus, so the first ``2 * k`` ids of that order are added as candidates.
That is enough: if fewer than ``k`` of them are unmatched, more than ``k`` matched ids already rank above
every id past that prefix. The prefix size is bounded by ``k``, not by the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.scoring import DEFAULT_B, DEFAULT_K1, round_score
from quarry.functions.text import analyze, token_counts
from quarry.operators import dense
from quarry.operators.analysis import term_counts
from quarry.sources import storage

DEFAULT_K = 10
ANSWER_COLUMNS = ("request_id", "rank", "id", "score")


def query_terms_column(text: Column) -> Column:
    """Sorted ``array<struct<term, qtf>>`` of a query text; equal analyses give equal arrays."""
    return F.array_sort(term_counts(analyze(text)))


def normalize_requests(
    requests: DataFrame,
    default_k: int = DEFAULT_K,
    k1: float = DEFAULT_K1,
    b: float = DEFAULT_B,
) -> DataFrame:
    """``(request_id, corpus, mode, k, k1, b, terms)`` for the requests that can return rows."""
    out = requests.select(
        F.col("request_id"),
        F.col("corpus"),
        F.coalesce(F.col("scoring"), F.lit("additive")).alias("mode"),
        F.coalesce(F.col("k"), F.lit(default_k)).cast("int").alias("k"),
        F.lit(float(k1)).alias("k1"),
        F.lit(float(b)).alias("b"),
        query_terms_column(F.col("query_text")).alias("terms"),
    )
    return out.where((F.size("terms") > 0) & (F.col("k") > 0) & F.col("mode").isin("additive", "okapi"))


def query_key(*cols: str) -> Column:
    """A collision-safe key of a query's identity."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def distinct_queries(normalized: DataFrame, extra_key: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct (corpus, mode, k1, b, terms, *extra): ``qkey`` and the largest k."""
    key_cols = ("corpus", "mode", "k1", "b", "terms", *extra_key)
    with_key = normalized.withColumn("qkey", query_key(*key_cols))
    return with_key.groupBy("qkey", *key_cols).agg(F.max("k").alias("kmax"))


def keyed(normalized: DataFrame) -> DataFrame:
    """Requests with the key of their query, ``qkey``, kept so that their texts are analyzed once."""
    storage.work_root(normalized.sparkSession)
    return normalized.withColumn("qkey", query_key("corpus", "mode", "k1", "b", "terms")).checkpoint()


@dataclass(frozen=True)
class SearchIndex:
    """The tables queries are answered from, one set per corpus.

    ``postings``  (corpus, term, id, tf, doc_len, n_rows)  one row per distinct token
                  of a corpus row; ``n_rows`` counts the rows of its id (repeated ids all score)
    ``vocab``     (corpus, term, df)                rows holding the term
    ``ids``       (corpus, id, n_rows)              rows per id
    ``stats``     (corpus, n_rows, avg_len)
    ``fill``      (corpus, order, pos, id, n_rows)  the first ids of the two orders unmatched
                  ids are ranked in: by rows per id then id (``count``), and by id (``id``)
    """

    postings: DataFrame
    vocab: DataFrame
    ids: DataFrame
    stats: DataFrame
    fill: DataFrame
    fill_depth: int


POSTINGS_SCHEMA = "corpus string, term string, id bigint, tf int, doc_len int, n_rows bigint"
VOCAB_SCHEMA = "corpus string, term string, df bigint"
IDS_SCHEMA = "corpus string, id bigint, n_rows bigint"
STATS_SCHEMA = "corpus string, n_rows bigint, avg_len double"
FILL_SCHEMA = "corpus string, order string, pos int, id bigint, n_rows bigint"
STORED_FILL_DEPTH = 2000


def corpus_postings(corpus_tokens: DataFrame) -> DataFrame:
    """``(corpus, term, id, tf, doc_len)``: one posting per distinct token of each row."""
    counted = corpus_tokens.select(
        "corpus", "id", F.size("words_clean").cast("int").alias("doc_len"), token_counts("words_clean").alias("counts")
    )
    # The outer form: Spark would compute the counts twice to leave out empty lists beforehand.
    postings = counted.select("corpus", "id", "doc_len", F.inline_outer("counts")).where(F.col("term").isNotNull())
    return postings.select("corpus", "term", "id", "tf", "doc_len")


def corpus_statistics(corpus_tokens: DataFrame) -> DataFrame:
    """``(corpus, n_rows, avg_len)`` per corpus."""
    return corpus_tokens.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.size("words_clean").cast("double")).alias("avg_len")
    )


def id_counts(corpus_tokens: DataFrame) -> DataFrame:
    """``(corpus, id, n_rows)``: rows per id; rows sharing an id all count and all score."""
    return corpus_tokens.groupBy("corpus", "id").agg(F.count(F.lit(1)).alias("n_rows"))


def fill_orders(ids: DataFrame, depth: int) -> DataFrame:
    """The first ``depth`` ids per corpus of both unmatched orders.

    ``row_number() <= depth`` is planned with a partial ``WindowGroupLimit``: each partition
    keeps its best ``depth`` ids per corpus before the shuffle.
    """
    by_count = Window.partitionBy("corpus").orderBy(F.desc("n_rows"), F.asc("id"))
    by_id = Window.partitionBy("corpus").orderBy(F.asc("id"))
    a = ids.select("corpus", F.lit("count").alias("order"), F.row_number().over(by_count).alias("pos"), "id", "n_rows")
    b = ids.select("corpus", F.lit("id").alias("order"), F.row_number().over(by_id).alias("pos"), "id", "n_rows")
    return a.where(F.col("pos") <= depth).unionByName(b.where(F.col("pos") <= depth)).select(
        "corpus", "order", F.col("pos").cast("int"), "id", "n_rows"
    )


def _with_id_rows(postings: DataFrame, ids: DataFrame) -> DataFrame:
    # Null ids are one id too, so the join must match them.
    counted = ids.select(F.col("corpus").alias("_corpus"), F.col("id").alias("_id"), "n_rows")
    same = (F.col("corpus") == F.col("_corpus")) & F.col("id").eqNullSafe(F.col("_id"))
    return postings.join(counted, same).select("corpus", "term", "id", "tf", "doc_len", "n_rows")


def index_from_tokens(corpus_tokens: DataFrame, fill_depth: int = 0) -> SearchIndex:
    """A lazily computed index; every use recomputes it, so store it for repeated searches."""
    ids = id_counts(corpus_tokens)
    postings = _with_id_rows(corpus_postings(corpus_tokens), ids)
    vocab = postings.groupBy("corpus", "term").agg(F.count(F.lit(1)).alias("df"))
    return SearchIndex(postings, vocab, ids, corpus_statistics(corpus_tokens), fill_orders(ids, fill_depth), fill_depth)


def write_search_index(corpus_tokens: DataFrame, base: str, fill_depth: int = STORED_FILL_DEPTH) -> SearchIndex:
    """Compute the index once and store it.

    Postings and the vocabulary are range-partitioned and sorted by (corpus, term), so a scan
    filtered to a query's terms skips nearly every row group.
    """
    spark = corpus_tokens.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    id_counts(corpus_tokens).write.mode("overwrite").parquet(f"{base}/ids")
    ids = spark.read.schema(IDS_SCHEMA).parquet(f"{base}/ids")
    postings = _with_id_rows(corpus_postings(corpus_tokens), ids)
    # Ranges end inside a frequent term too, so its postings are no single task's work.
    order = ("corpus", "term", "id")
    postings.repartitionByRange(n, *order).sortWithinPartitions(*order).write.mode("overwrite").parquet(f"{base}/postings")
    stored = spark.read.schema(POSTINGS_SCHEMA).parquet(f"{base}/postings")
    vocab = stored.groupBy("corpus", "term").agg(F.count(F.lit(1)).alias("df"))
    vocab.repartitionByRange(n, "corpus", "term").sortWithinPartitions("corpus", "term").write.mode(
        "overwrite"
    ).parquet(f"{base}/vocab")
    corpus_statistics(corpus_tokens).coalesce(1).write.mode("overwrite").parquet(f"{base}/stats")
    fill_orders(ids, fill_depth).coalesce(1).write.mode("overwrite").parquet(f"{base}/fill")
    spark.createDataFrame([(fill_depth,)], "fill_depth int").coalesce(1).write.mode("overwrite").parquet(f"{base}/meta")
    return read_search_index(spark, base)


def read_search_index(spark, base: str) -> SearchIndex:
    """The stored search tables; fails if none are stored at ``base``."""
    depth = spark.read.schema("fill_depth int").parquet(f"{base}/meta").first()[0]
    return SearchIndex(
        spark.read.schema(POSTINGS_SCHEMA).parquet(f"{base}/postings"),
        spark.read.schema(VOCAB_SCHEMA).parquet(f"{base}/vocab"),
        spark.read.schema(IDS_SCHEMA).parquet(f"{base}/ids"),
        spark.read.schema(STATS_SCHEMA).parquet(f"{base}/stats"),
        spark.read.schema(FILL_SCHEMA).parquet(f"{base}/fill"),
        int(depth),
    )


def _sat(tf: Column, doc_len: Column, avg: Column, k1: Column, b: Column) -> Column:
    tfd = tf.cast("double")
    return F.when(
        tf > 0, tfd * (k1 + 1.0) / (tfd + k1 * ((F.lit(1.0) - b) + b * doc_len.cast("double") / avg))
    ).otherwise(F.lit(0.0))


def _weighed_terms(queries: DataFrame, vocab: DataFrame, stats: DataFrame) -> DataFrame:
    """One row per query and term with both idf forms, ``avg_len`` and the other columns of ``vocab``."""
    qt = queries.select(
        "qid", "corpus", "mode", "k1", "b", "kmax",
        F.aggregate("terms", F.lit(0).cast("long"), lambda acc, t: acc + t["qtf"]).alias("m"),
        F.inline("terms"),
    )
    qt = qt.join(vocab, ["corpus", "term"], "left").join(F.broadcast(stats), "corpus", "left")
    df = F.coalesce(F.col("df"), F.lit(0))
    n = F.col("n_rows").cast("double")
    idf_add = F.when(df > 0, F.ln((n * F.col("m") + 1.0) / (F.col("qtf") * df + 1.0))).otherwise(0.0)
    idf_ok = F.ln((n + 1.0) / (df + 1.0))
    return qt.withColumns({"idf_add": idf_add, "idf_ok": idf_ok})


def _base() -> Column:
    """The score of a row without any match: a sum over the query's terms."""
    return F.sum(F.when(F.col("mode") == "additive", F.col("qtf") * F.col("idf_add")).otherwise(0.0)).alias("base")


def block_scores(queries: DataFrame, index: SearchIndex) -> DataFrame:
    """``(qid, id, score)`` of documents that hold the ``kmax`` best of every query, a few per query."""
    spark = queries.sparkSession
    path = storage.fresh_dir(spark, "asked_terms")
    terms = queries.select("corpus", F.explode("terms.term").alias("term")).distinct()
    numbered = terms.join(index.vocab, ["corpus", "term"]).withColumn("number", F.monotonically_increasing_id())
    storage.write_table(numbered, path)
    asked = spark.read.schema(f"{VOCAB_SCHEMA}, number bigint").parquet(path)
    weight = F.col("qtf") * F.when(F.col("mode") == "additive", 1.0).otherwise(F.col("idf_ok"))
    known = F.when(F.col("number").isNotNull(), F.struct("number", weight.alias("weight")))
    weighed = _weighed_terms(queries, asked, index.stats).groupBy("qid", "corpus", "kmax", "k1", "b").agg(
        _base(), F.collect_list(known).alias("terms")
    )
    postings = index.postings.join(asked, ["corpus", "term"]).select("corpus", "number", "id", "tf", "doc_len")
    best = dense.best_in_blocks(weighed, postings, index.ids, index.stats)
    return best.select("qid", "id", round_score(F.col("score")).alias("score"))


def candidate_scores(
    queries: DataFrame, index: SearchIndex, fill_limit: int, terms: list[str]
) -> DataFrame:
    """``(qid, id, score)`` for matched ids and the bounded prefix of unmatched ones.

    ``terms``, the few distinct query terms, is pushed into the postings and vocabulary scans as an
    ``IN`` filter, so only their row groups are read.
    """
    postings = index.postings.where(F.col("term").isin(terms))
    vocab = index.vocab.where(F.col("term").isin(terms))
    qt = _weighed_terms(queries, vocab, index.stats).select(
        "qid", "corpus", "mode", "k1", "b", "term", "qtf", "avg_len", "idf_add", "idf_ok"
    )
    base = qt.groupBy("qid").agg(_base())

    # Matched ids: every (query, posting) pair of a shared term.
    pairs = qt.join(postings, ["corpus", "term"])
    sat = _sat(F.col("tf"), F.col("doc_len"), F.col("avg_len"), F.col("k1"), F.col("b"))
    contrib = F.when(F.col("mode") == "additive", F.col("qtf") * sat).otherwise(F.col("qtf") * F.col("idf_ok") * sat)
    matched = pairs.groupBy("qid", "corpus", "id").agg(F.sum(contrib).alias("s"), F.max("n_rows").alias("n_rows"))
    matched = matched.join(base, "qid")
    matched_scores = matched.select("qid", "id", (F.col("n_rows") * F.col("base") + F.col("s")).alias("score"))

    # Unmatched ids: the first ids of the corpus's order by base score, then id.
    fill = index.fill if fill_limit <= index.fill_depth else fill_orders(index.ids, fill_limit)
    qfill = queries.select("qid", "corpus", "kmax").join(base, "qid").withColumn(
        "order", F.when(F.col("base") > 0, F.lit("count")).otherwise(F.lit("id"))
    )
    filled = qfill.join(fill, ["corpus", "order"]).where(F.col("pos") <= 2 * F.col("kmax"))
    fill_scores = filled.select("qid", "id", (F.col("n_rows") * F.col("base")).alias("score"))

    both = matched_scores.unionByName(fill_scores)
    return both.groupBy("qid", "id").agg(round_score(F.max("score")).alias("score"))


def top_per_query(candidates: DataFrame, queries: DataFrame, k_bound: int) -> DataFrame:
    """``(qid, rank, id, score)``: each query's best ``kmax`` ids, ties by ascending id."""
    w = Window.partitionBy("qid").orderBy(F.desc("score"), F.asc("id"))
    ranked = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k_bound)
    kq = queries.select("qid", "kmax")
    return ranked.join(kq, "qid").where(F.col("rank") <= F.col("kmax")).select(
        "qid", F.col("rank").cast("int").alias("rank"), "id", "score"
    )


def answer_queries(
    queries: DataFrame, index: SearchIndex | DataFrame, terms: list[str] | None = None
) -> DataFrame:
    """``(qkey, rank, id, score)`` for a table of distinct queries.

    The queries are checkpointed once with a compact ``qid``, so every later join and group
    uses a long key, and the analysis of the query texts is not repeated per consumer. ``terms`` are
    the distinct terms of all queries, if they are few.
    """
    if isinstance(index, DataFrame):
        index = index_from_tokens(index)
    spark = queries.sparkSession
    storage.work_root(spark)
    q = queries.withColumn("qid", F.monotonically_increasing_id()).checkpoint()
    k_bound = q.agg(F.max("kmax")).first()[0] or 0
    if k_bound <= 0:
        return q.select("qkey", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("id"),
                        F.lit(0.0).alias("score")).where(F.lit(False))
    cands = block_scores(q, index) if terms is None else candidate_scores(q, index, 2 * int(k_bound), terms)
    top = top_per_query(cands, q, int(k_bound))
    return top.join(q.select("qid", "qkey"), "qid").select("qkey", "rank", "id", "score")


def batch_search(
    requests: DataFrame,
    index: SearchIndex | DataFrame,
    default_k: int = DEFAULT_K,
    k1: float = DEFAULT_K1,
    b: float = DEFAULT_B,
) -> DataFrame:
    """``(request_id, rank, id, score)``: every request answered against its own corpus."""
    reqs = keyed(normalize_requests(requests, default_k, k1, b))
    queries = distinct_queries(reqs)
    answers = answer_queries(queries, index)
    joined = reqs.select("request_id", "qkey", "k").join(answers, "qkey")
    return joined.where(F.col("rank") <= F.col("k")).select(*ANSWER_COLUMNS)


def search_one(
    index: SearchIndex,
    query: str | None,
    corpus: str,
    k: int = DEFAULT_K,
    scoring: str = "additive",
    k1: float = DEFAULT_K1,
    b: float = DEFAULT_B,
    max_filter_terms: int = 1000,
) -> DataFrame:
    """``(rank, id, score)`` for one query, read from the stored postings of its terms only.

    The analyzed terms (bounded by the query text) are pushed into the scans as an ``IN``
    filter; equal to scoring every row of the corpus.
    """
    spark = index.stats.sparkSession
    from quarry.operators.analysis import query_terms

    terms = [t for t, _ in query_terms(spark, query)]
    req = spark.createDataFrame(
        [(0, query, corpus, int(k), scoring)], "request_id long, query_text string, corpus string, k int, scoring string"
    )
    reqs = normalize_requests(req, k1=k1, b=b).withColumn("qkey", query_key("corpus", "mode", "k1", "b", "terms"))
    answers = answer_queries(distinct_queries(reqs), index, terms if len(terms) <= max_filter_terms else None)
    return answers.select("rank", "id", "score")
