"""Mixing sources to target weights, in blocks of equal length.

The words of each source, laid end to end, are cut into blocks. The mix is a row of slots, dealt
into output shards. A shard's number of slots per source is a multinomial draw, conditioned on
the totals: the draw is made down a binary tree of shards with a seed for each node, so every
task finds its shard's counts, and how many slots of a source went before, by itself. A slot's
number within its source goes through a pseudorandom permutation of the source's blocks, a new
one for each pass. So no block is taken again before all of its source were, without a shuffle
of the corpus and alike on every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.text import split_words, stored

#: Above this total, a node of the tree is split in proportion: chance no longer matters.
EXACT_DRAW = 1_000_000_000
SLOTS_PER_SHARD = 4096
ROWS_PER_CHUNK = 50_000


def target_words(sizes: list[int], weights: list[float], max_passes: float) -> list[float]:
    """Words wanted of each source: shares by weight of all words, none above ``max_passes`` times its size.

    What a full source can't give is shared among the others by weight, until none is above.
    """
    total, full = float(sum(sizes)), set()
    while True:
        open_weight = sum(w for i, w in enumerate(weights) if i not in full)
        left = total - sum(max_passes * sizes[i] for i in full)
        wanted = [
            float(max_passes * sizes[i]) if i in full else left * w / open_weight if open_weight else 0.0
            for i, w in enumerate(weights)
        ]
        over = {i for i, w in enumerate(wanted) if i not in full and w > max_passes * sizes[i]}
        if not over:
            return wanted
        full |= over


def _split(counts: np.ndarray, take: int, seed: tuple[int, ...]) -> np.ndarray:
    """How many of each source fall into the first ``take`` of ``sum(counts)`` shuffled slots."""
    total = int(counts.sum())
    if total < EXACT_DRAW:
        return np.random.default_rng(seed).multivariate_hypergeometric(counts, take, method="marginals")
    part = np.array([int(c) * take // total for c in counts])
    rest = np.argsort(part - counts * (take / total))[: take - int(part.sum())]
    part[rest] += 1
    return part


def shard_counts(quota: np.ndarray, shard: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """For one shard: slots of each source in the shards before it, and in it."""
    total, low, high = int(quota.sum()), 0, shards
    before, counts = np.zeros_like(quota), quota
    while high - low > 1:
        middle = (low + high) // 2
        left = _split(counts, (middle - low) * SLOTS_PER_SHARD, (seed, low, high))
        if shard < middle:
            counts, high = left, middle
        else:
            before, counts, low = before + left, counts - left, middle
    assert counts.sum() == min(SLOTS_PER_SHARD, total - shard * SLOTS_PER_SHARD)
    return before, counts


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of ``0 .. size - 1``: a Feistel network, walked until inside."""
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        a, b = out[todo] >> np.uint64(half), out[todo] & low
        for turn in range(4):
            mixed = (b + np.uint64((key * 4 + turn) & 0xFFFFFFFF)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            a, b = b, a ^ ((mixed >> np.uint64(32)) & low)
        out[todo] = (a << np.uint64(half)) | b
        todo &= out >= np.uint64(size)
    return out.astype(np.int64)


def draw_slots(spark, quota: list[int], blocks: list[int], seed: int) -> DataFrame:
    """``(shard, slot, source_no, pass_no, block)`` for every slot of the mix, made on the executors."""
    wanted, shards = np.array(quota, dtype=np.int64), -(-sum(quota) // SLOTS_PER_SHARD)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                before, counts = shard_counts(wanted, int(shard), shards, seed)
                sources = np.repeat(np.arange(len(counts)), counts)
                number = np.concatenate([np.arange(b, b + c) for b, c in zip(before, counts, strict=True)])
                passes, block = np.zeros_like(number), np.zeros_like(number)
                for s in np.flatnonzero(counts):
                    own = sources == s
                    passes[own] = number[own] // blocks[s]
                    for p in np.unique(passes[own]):
                        at = own & (passes == p)
                        block[at] = permute(number[at] % blocks[s], blocks[s], hash((seed, int(s), int(p))))
                order = np.random.default_rng((seed, int(shard), shards, 1)).permutation(len(number))
                yield pd.DataFrame(
                    {"shard": shard, "slot": order, "source_no": sources, "pass_no": passes, "block": block}
                )

    schema = "shard long, slot long, source_no long, pass_no long, block long"
    return spark.range(max(shards, 0)).mapInPandas(fill, schema)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    source: str = "source",
    text: str = "text",
    block_words: int = 512,
    max_passes: int = 3,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """The documents with their place, and the pieces of them that make up the mix.

    ``weights`` go to the sources by code point, a missing source last, repeating. The mix has as
    many words as the input. The first table has the columns of ``docs`` and the struct ``mix``:
    ``row`` (names the row), ``size``, ``source_size`` and ``target`` in words, ``source_no`` and
    ``at`` (words of its source before it). The second has ``row, shard, slot, pass_no, start,
    length``: in that slot, ``length`` words of the row from word ``start`` on. Null and blank
    texts have no words and no pieces; repeated rows each have their own. An empty table gives
    two empty ones. The number of sources must fit the Spark driver, as their weights do.
    """
    spark = docs.sparkSession
    sized = docs.withColumn(
        "mix",
        F.struct(
            F.monotonically_increasing_id().alias("row"),
            F.size(split_words(F.coalesce(F.col(text), F.lit("")))).cast("long").alias("size"),
            F.col(source).cast("string").alias("source"),
        ),
    )
    rows = stored(sized, "mix-rows")
    totals = {r[0]: (r[1], r[2]) for r in rows.groupBy("mix.source").agg(F.sum("mix.size"), F.count("*")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s))
    sizes = [totals[s][0] for s in names]
    targets = target_words(sizes, [weights[i % len(weights)] for i in range(len(names))], max_passes)
    blocks = [-(-n // block_words) for n in sizes]
    quota = [round(t * b / n) if n else 0 for t, b, n in zip(targets, blocks, sizes, strict=True)]

    plan = spark.createDataFrame(
        [(s, i, sizes[i], targets[i]) for i, s in enumerate(names)],
        "source string, source_no long, source_size long, target double",
    )
    chunks = max(1, sum(n for _, n in totals.values()) // ROWS_PER_CHUNK)
    m = F.col("mix")
    narrow = rows.select(m["row"].alias("row"), m["size"].alias("size"), m["source"].alias("source"))
    narrow = narrow.withColumn("chunk", F.pmod(F.xxhash64("row"), F.lit(chunks)))
    by_chunk = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        narrow.groupBy("source", "chunk")
        .agg(F.sum("size").alias("words"))
        .select("source", "chunk", F.coalesce(F.sum("words").over(by_chunk), F.lit(0)).alias("chunk_at"))
        .join(plan.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .select(F.col("source").alias("of"), F.col("chunk").alias("part"), "chunk_at", "source_no", "source_size", "target")
    )
    in_chunk = Window.partitionBy("source", "chunk").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    places = stored(
        narrow.withColumn("inner_at", F.coalesce(F.sum("size").over(in_chunk), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("part")))
        .select("row", "size", "source_no", "source_size", "target", (F.col("chunk_at") + F.col("inner_at")).alias("at")),
        "mix-places",
    )

    first, last = F.floor(F.col("at") / block_words), F.floor((F.col("at") + F.col("size") - 1) / block_words)
    parts = (
        places.filter("size > 0")
        .select("row", "size", "source_no", "at", F.explode(F.sequence(first, last)).alias("block"))
        .withColumn("start", F.greatest(F.lit(0), F.col("block") * block_words - F.col("at")))
        .withColumn("length", F.least("size", (F.col("block") + 1) * block_words - F.col("at")) - F.col("start"))
    )
    # Spark takes the slots for as few as the shards they come from, and would send them all to every task.
    pieces = (
        draw_slots(spark, quota, blocks, seed)
        .hint("merge")
        .join(parts, ["source_no", "block"])
        .select("row", "shard", "slot", "pass_no", "start", "length")
    )
    placed = rows.join(places.select(F.struct(F.col("*")).alias("_place")), F.col("mix.row") == F.col("_place.row"))
    return placed.withColumn("mix", F.col("_place")).drop("_place"), pieces


def mixed_documents(docs: DataFrame, text: str = "text", **options: object) -> DataFrame:
    """The mix as rows like those of ``docs``, in its columns: each piece is a document of its own.

    A piece's text is the original between its first and last word; a row that a block takes
    whole keeps its text as it is. ``options`` are those of ``mix_sources``.
    """
    placed, pieces = mix_sources(docs, text=text, **options)
    joined = placed.join(pieces.withColumnRenamed("row", "_row"), F.col("mix.row") == F.col("_row"))
    words = F.regexp_extract_all(F.col(text), F.lit("[^\\x20\\x09-\\x0D]+[\\x20\\x09-\\x0D]*"), F.lit(0))
    part = F.array_join(F.slice(words, F.col("start").cast("int") + 1, F.col("length").cast("int")), "")
    whole = F.col("length") == F.col("mix.size")
    return joined.withColumn(text, F.when(whole, F.col(text)).otherwise(part)).select(*docs.columns)
