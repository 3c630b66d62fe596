"""N-gram Jaccard join: documents whose sets of word n-grams are nearly equal.

Two sets that are similar enough must share one of their few rarest n-grams, their prefixes.
Documents with the same prefix and size are one group. Pairs of groups that share a prefix n-gram
are filtered by size and by the n-gram's place, then expanded to their texts. Pairs of texts that
short sketches of the whole sets can't rule out are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import byte_slices
from quarry.llm.shingles import shingle_codes, word_codes
from quarry.llm.similarity import compare_texts, families, sketch
from quarry.llm.text import stored

#: How often n-grams occur is kept in this many counters, shared by those with equal hash bits.
CELL_BITS = 22
CHUNK = 1 << 16
#: A count becomes one of 256 levels, so many for each doubling.
LEVELS_PER_DOUBLING = 12


def ngram_levels(texts: DataFrame, k: int) -> np.ndarray:
    """How frequent n-grams are over all of ``text``: a level for each of ``2 ** CELL_BITS`` counters, whatever the input."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.int32)
        for batch in batches:
            for _, _, data, ends in byte_slices(batch.column(0)):
                codes, _ = shingle_codes(*word_codes(data, ends), k)
                np.add.at(cells, (codes >> np.uint64(64 - CELL_BITS)).astype(np.int64), 1)
        # More in one partition is frequent anyway.
        chunks = [part.tobytes() for part in np.minimum(cells, 255).astype(np.uint8).reshape(-1, CHUNK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(chunks)), pa.int64()), pa.array(chunks)], ["chunk", "counts"])

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(CHUNK, np.int64)
        for counts in rows["counts"]:
            total += np.frombuffer(counts, np.uint8)
        levels = np.minimum(LEVELS_PER_DOUBLING * np.log2(1 + total), 255).astype(np.uint8)
        return pd.DataFrame({"chunk": [key[0]], "counts": [levels.tobytes()]})

    form = "chunk long, counts binary"
    found = texts.select("text").mapInArrow(count, form).groupBy("chunk").applyInPandas(add, form).toPandas()
    levels = np.zeros(((1 << CELL_BITS) // CHUNK, CHUNK), np.uint8)
    for chunk, counts in zip(found["chunk"], found["counts"], strict=True):
        levels[chunk] = np.frombuffer(counts, np.uint8)
    return levels.ravel()


def prefixes(texts: DataFrame, k: int, percent: int) -> DataFrame:
    """``(at, code, size, prefix, sketch)`` per row: the size of its set, its rarest n-grams, and all in brief.

    The order, by frequency and then by code, is the same for all texts; how rare an n-gram
    really is only matters for speed, so the shared counters will do.
    """
    levels = ngram_levels(texts, k)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, ends in byte_slices(batch.column(2)):
                codes, at = shingle_codes(*word_codes(data, ends), k)
                cell = (codes >> np.uint64(64 - CELL_BITS)).astype(np.int64)
                # The level comes first, then the code without its last bits.
                order = (levels[cell].astype(np.uint64) << np.uint64(55) | codes >> np.uint64(9)).astype(np.int64)
                sizes, rare, brief = [], [], []
                for a, b in zip(at[:-1], at[1:], strict=True):
                    own = np.unique(order[a:b])
                    sizes.append(len(own))
                    rare.append(own[: len(own) - -(-percent * len(own) // 100) + 1])
                    brief.append(sketch(own))
                lists = pa.ListArray.from_arrays(
                    np.cumsum([0, *map(len, rare)]).astype(np.int32), np.concatenate(rare) if rare else np.zeros(0, np.int64)
                )
                part = batch.slice(first, last - first)
                columns = [part.column(0), part.column(1), pa.array(sizes, pa.int64()), lists, pa.array(brief, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["at", "code", "size", "prefix", "sketch"])

    form = "at long, code long, size long, prefix array<long>, sketch binary"
    return texts.select("at", "code", "text").mapInArrow(sign, form)


def join_similar(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``(key, text_code, n_shingles, component_id, first_code)`` for every row of ``docs``.

    Texts are lower-cased (A-Z) and compared by their sets of ``words`` words in a row; a text
    with fewer is one n-gram. Two are linked if the sets' Jaccard similarity is at least
    ``percent`` / 100. ``component_id`` is the smallest key that links reach, its own included, and
    ``first_code`` the ``text_code`` of one text with that key. Null and blank texts have an empty
    set and are linked with nothing. Equal texts are one node, however many there are. Keys may
    repeat; a row without a key has its component's smallest, if there is one. An empty table
    gives an empty one.
    """
    full = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(key).cast("long").alias("at"), F.xxhash64(full).alias("code"), full.alias("text"))
    signed = stored(prefixes(texts, words, percent), "ngram-prefixes")
    # One row per text; copies without a key count only if no other has one.
    whole = signed.filter("size > 0").groupBy("code").agg(
        F.min("at").alias("at"), *[F.first(c).alias(c) for c in ("size", "prefix", "sketch")]
    )
    whole = stored(whole.withColumnRenamed("prefix", "keys"), "ngram-sets")
    # Any number will do for texts whose rows all lack a key.
    keyed = [rows.withColumn("at", F.coalesce("at", F.lit(-1))) for rows in (texts, whole.select("code", "at"))]
    linked = families(whole, percent, ranked=True, compare=compare_texts(*keyed, words, percent))
    roots = whole.select("code", "at").join(linked.withColumnRenamed("node", "code"), "code", "left")
    roots = stored(roots.select("code", "at", F.coalesce("root", "code").alias("root")), "ngram-roots")
    first = roots.groupBy("root").agg(F.min(F.struct(F.col("at").isNull(), "at", "code")).alias("first"))
    named = roots.join(first, "root").select("code", F.col("first.at").alias("component_id"), F.col("first.code").alias("first_code"))
    return signed.join(named, "code", "left").select(
        F.col("at").alias(key),
        F.col("code").alias("text_code"),
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "at").alias("component_id"),
        F.coalesce("first_code", "code").alias("first_code"),
    )
