"""One query against postings in blocks, each with a bound on the scores inside it.

Documents are put into buckets of similar length. The postings of a term in one bucket are a block,
stored with its largest term frequency and its shortest document; no document of the block can score
more than these two together. A search first scores the few most promising buckets. Their k-th best
score is a threshold, and only buckets whose blocks can reach it together are read at all.

The index knows nothing about queries or scoring parameters, so it serves them all.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scoring import DEFAULT_B, DEFAULT_K1, SCORE_DIGITS, SCORING_MODES, round_score, saturation
from quarry.functions.text import token_counts
from quarry.operators import batch
from quarry.operators.ranking import top_k
from quarry.sources import storage

BLOCKS_SCHEMA = (
    "term string, bucket bigint, max_tf int, min_len int, "
    "entries array<struct<id: bigint, tf: int, doc_len: int, n_rows: bigint>>"
)
TERMS_SCHEMA = "term string, df bigint"
STATS_SCHEMA = "n_rows bigint, avg_len double"
IDS_PER_BUCKET = 1024
#: Ids with several rows lie in negative buckets, which are always read: their rows' scores add up.
REPEATED = -1
FIRST_BUCKETS = 8
#: A list of buckets up to this long also goes into the scan, which then skips the pages of others.
MOST_LISTED = 1000
_CORPUS = "index"


@dataclass(frozen=True)
class BlockIndex:
    """``blocks`` of postings, ``terms`` with their df, corpus ``stats``, and what unmatched documents need."""

    blocks: DataFrame
    terms: DataFrame
    stats: DataFrame
    ids: DataFrame
    fill: DataFrame


def _bucketed(tokens: DataFrame, ids: DataFrame, ids_per_bucket: int) -> DataFrame:
    """``(bucket, id, n_rows, doc_len, words_clean)``: documents of similar length share a bucket."""
    repeats = ids.where(F.col("n_rows") > 1).select(F.col("id").alias("_id"), "n_rows")
    rows = tokens.join(repeats, F.col("id").eqNullSafe(F.col("_id")), "left")
    rows = rows.select("id", F.coalesce("n_rows", F.lit(1)).alias("n_rows"), F.size("words_clean").alias("doc_len"), "words_clean")
    # Quarters of a power of two: at most 125 lengths.
    length = F.floor(F.log2(F.col("doc_len") + F.lit(1.0)) * 4).cast("int")
    counts = dict(tokens.select(F.size("words_clean").alias("doc_len")).groupBy(length.alias("l")).count().collect())
    parts = F.array(*[F.lit(-(-counts.get(i, 0) // ids_per_bucket)) for i in range(max(counts, default=0) + 1)])
    single = length.cast("long") * (1 << 32) + F.pmod(F.xxhash64("id"), F.get(parts, length))
    several = REPEATED - F.pmod(F.monotonically_increasing_id(), F.get(parts, length))
    return rows.withColumn("bucket", F.when(F.col("n_rows") > 1, several).otherwise(single))


def write_block_index(tokens: DataFrame, base: str, ids_per_bucket: int = IDS_PER_BUCKET) -> BlockIndex:
    """Store the block index of a stored token table ``(id, words_clean)`` under ``base``.

    Blocks are sorted over the files by term and bucket, so a frequent term's postings are spread over
    many tasks and files, and a search reads only the pages of its terms.
    """
    spark = tokens.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    corpus = tokens.select(F.lit(_CORPUS).alias("corpus"), "id", "words_clean")
    storage.write_table(batch.id_counts(corpus), f"{base}/ids")
    ids = spark.read.schema(batch.IDS_SCHEMA).parquet(f"{base}/ids")
    storage.write_table(batch.fill_orders(ids, batch.STORED_FILL_DEPTH), f"{base}/fill")
    storage.write_table(batch.corpus_statistics(corpus).select("n_rows", "avg_len"), f"{base}/stats")
    counted = _bucketed(tokens, ids, ids_per_bucket).select(
        "bucket", "id", "n_rows", "doc_len", token_counts("words_clean").alias("counts")
    )
    postings = counted.select("bucket", "id", "n_rows", "doc_len", F.inline_outer("counts")).where(F.col("term").isNotNull())
    # The range partitioning also serves the grouping: one shuffle.
    blocks = postings.repartitionByRange(n, "term", "bucket").groupBy("term", "bucket").agg(
        F.max("tf").alias("max_tf"),
        F.min("doc_len").alias("min_len"),
        F.collect_list(F.struct("id", "tf", "doc_len", "n_rows")).alias("entries"),
    )
    storage.write_table(blocks.sortWithinPartitions("term", "bucket"), f"{base}/blocks")
    stored = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{base}/blocks")
    terms = stored.groupBy("term").agg(F.sum(F.size("entries")).alias("df"))
    storage.write_table(terms.repartitionByRange(n, "term").sortWithinPartitions("term"), f"{base}/terms")
    return read_block_index(spark, base)


def read_block_index(spark: SparkSession, base: str) -> BlockIndex:
    """The stored index; fails if none is stored at ``base``."""

    def table(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{base}/{name}")

    return BlockIndex(
        table("blocks", BLOCKS_SCHEMA),
        table("terms", TERMS_SCHEMA),
        table("stats", STATS_SCHEMA),
        table("ids", batch.IDS_SCHEMA),
        table("fill", batch.FILL_SCHEMA),
    )


def _only(hits: DataFrame, buckets: DataFrame) -> DataFrame:
    """The blocks of some buckets."""
    listed = [row[0] for row in buckets.select("bucket").limit(MOST_LISTED + 1).collect()]
    if len(listed) <= MOST_LISTED:
        return hits.where(F.col("bucket").isin(listed))
    return hits.join(buckets.select("bucket"), "bucket", "left_semi")


def promising_blocks(
    index: BlockIndex, weight: dict[str, float], base: float, k: int, avg_len: float, k1: float, b: float
) -> tuple[DataFrame, DataFrame]:
    """``(bucket, bound)`` of the buckets that may hold one of the k best, and the query's blocks in them.

    ``weight`` says what a term's saturated frequency counts, ``base`` is the score of a document without
    any of the terms.
    """
    weights = index.blocks.sparkSession.createDataFrame(list(weight.items()), "term string, weight double")
    hits = index.blocks.where(F.col("term").isin(*weight)).join(F.broadcast(weights), "term")
    most = saturation("max_tf", "min_len", avg_len, k1, b)
    bounds = hits.groupBy("bucket").agg((F.sum(F.col("weight") * most) + base).alias("bound"))
    first = bounds.where("bucket >= 0").orderBy(F.desc("bound"), "bucket").limit(FIRST_BUCKETS)
    sample = matched_scores(_only(hits, first), base, avg_len, k1, b).orderBy(F.desc("score")).limit(k)
    found, least = sample.agg(F.count("*"), F.min("score")).first()
    if found == k:
        bounds = bounds.where((F.col("bucket") < 0) | (F.col("bound") >= least - 10.0**-SCORE_DIGITS))
    return bounds, _only(hits, bounds)


def matched_scores(hits: DataFrame, base: float, avg_len: float, k1: float, b: float) -> DataFrame:
    """``(id, score)`` of every document in the given blocks; rows that share an id add up."""
    entries = hits.select("weight", F.inline("entries"))
    part = F.col("weight") * saturation("tf", "doc_len", avg_len, k1, b)
    return entries.groupBy("id").agg(round_score(F.max("n_rows") * base + F.sum(part)).alias("score"))


def search_blocks(
    index: BlockIndex,
    terms: Sequence[tuple[str, int]],
    k: int = 10,
    scoring: str = "additive",
    k1: float = DEFAULT_K1,
    b: float = DEFAULT_B,
) -> DataFrame:
    """``(rank, id, score)``: the k best documents for an analyzed query, as if every row had been scored.

    Documents without any of the terms can be among them. A query without terms, ``k`` of 0 or less and
    an empty index give no rows.
    """
    if scoring not in SCORING_MODES:
        raise ValueError(f"scoring must be one of {SCORING_MODES}, got {scoring!r}")
    spark = index.blocks.sparkSession
    stats = index.stats.first()
    if not terms or k <= 0 or stats is None:
        return spark.createDataFrame([], "rank int, id bigint, score double")
    df = dict(index.terms.where(F.col("term").isin([t for t, _ in terms])).collect())
    n, tokens = stats["n_rows"], sum(q for _, q in terms)
    if scoring == "additive":
        base = sum(q * math.log((n * tokens + 1) / (q * df[t] + 1)) for t, q in terms if t in df)
        weight = {t: float(q) for t, q in terms if t in df}
    else:
        base = 0.0
        weight = {t: q * math.log((n + 1) / (df[t] + 1)) for t, q in terms if t in df}
    ids, fill = index.ids, index.fill
    if k > batch.STORED_FILL_DEPTH // 2:
        fill = batch.fill_orders(ids, 2 * k)
    # Unmatched documents all score the same per row: if k of these are matched, that many matched ones beat the rest.
    unmatched = fill.where((F.col("order") == ("count" if base > 0 else "id")) & (F.col("pos") <= 2 * k))
    scores = unmatched.select("id", round_score(F.col("n_rows") * base).alias("score"))
    if weight:
        _, hits = promising_blocks(index, weight, base, k, stats["avg_len"], k1, b)
        scores = scores.union(matched_scores(hits, base, stats["avg_len"], k1, b))
    return top_k(scores.groupBy("id").agg(F.max("score").alias("score")), k)
