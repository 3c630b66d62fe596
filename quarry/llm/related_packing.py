"""Packing related documents into the same training sequences.

Documents are dealt to shards of bounded size, those with similar words to the same one. Each shard
gets an inverted index of its own. A seed document opens a sequence, and the index names its
nearest neighbours by BM25 among the documents not used yet, which fill the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.functions.scoring import DEFAULT_B, DEFAULT_K1
from quarry.llm.arrays import byte_slices, ranges
from quarry.llm.packing import WordEncoder
from quarry.llm.shingles import mix
from quarry.llm.text import stored

#: Neighbours that are ranked at a time; further ones are ranked when these don't fill the sequence.
RANKED = 64
NO_TOPIC = (1 << 63) - 1


class TermIndex:
    """An inverted index of one shard: for each document, the others' BM25 scores with its terms as the query."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray) -> None:
        self.n, lengths = len(ends) - 1, np.diff(ends)
        number = np.min_scalar_type(self.n)  # small numbers sort much faster
        of = np.repeat(np.arange(self.n), lengths)
        pairs = ids.astype(np.int64) * self.n + of
        pairs, tf = np.unique(pairs.astype(np.min_scalar_type(int(pairs.max(initial=0)))), return_counts=True)
        term, self.doc = np.divmod(pairs.astype(np.int64), self.n)
        first = np.flatnonzero(np.append(True, term[1:] != term[:-1])) if len(term) else np.zeros(0, np.int64)
        df = np.diff(np.append(first, len(term)))
        idf = np.log((self.n - df + 0.5) / (df + 0.5))
        norm = DEFAULT_K1 * (1 - DEFAULT_B + DEFAULT_B * lengths / max(lengths.mean(), 1))
        self.weight = np.repeat(idf, df) * tf * (DEFAULT_K1 + 1) / (tf + norm[self.doc])
        # Terms of half the documents or more tell nothing, and those of one lead to no other.
        telling = (idf > 0) & (df > 1)
        self.first, self.df = first[telling], df[telling]
        held = np.repeat(telling, df)
        order = np.argsort(self.doc[held].astype(number), kind="stable")
        self.terms = np.repeat(np.arange(len(self.df)), self.df)[order]
        self.bounds = np.cumsum(np.append(0, np.bincount(self.doc[held], minlength=self.n)))

    def scores(self, doc: int) -> np.ndarray:
        own = self.terms[self.bounds[doc] : self.bounds[doc + 1]]
        found = ranges(self.first[own], self.df[own])
        return np.bincount(self.doc[found], self.weight[found], self.n)


def related_order(ids: np.ndarray, ends: np.ndarray, limit: int) -> np.ndarray:
    """The documents of a shard in the order in which they fill sequences of ``limit`` tokens.

    The document that a full sequence cuts goes on in the next one and is its seed.
    """
    lengths, index = np.diff(ends) + 1, TermIndex(ids, ends)  # one more for the end of the document
    free, order, filled, next_free = np.ones(index.n, bool), [], 0, 0
    seed = None
    while len(order) < index.n:
        if seed is None:
            while not free[next_free]:
                next_free += 1
            seed = next_free
            free[seed] = False
            order.append(seed)
            filled += lengths[seed]
        full = -(-filled // limit) * limit
        if filled < full:
            scores = np.where(free, index.scores(seed), 0)
            left = np.flatnonzero(scores)
            while len(left) and filled < full:
                best = left if len(left) <= RANKED else left[np.argpartition(-scores[left], RANKED)[:RANKED]]
                best = best[np.argsort(-scores[best], kind="stable")]
                taken = best[: np.searchsorted(filled + np.cumsum(lengths[best]), full) + 1]
                free[taken] = False
                order.extend(taken)
                filled += int(lengths[taken].sum())
                left = left[free[left]]
        seed = order[-1] if filled > full else None
    return np.array(order, np.int64)


def sequence_bounds(tokens: int, limit: int) -> np.ndarray:
    """Where sequences begin and end: all are full, and the rest is cut into powers of two, which need no padding."""
    rest = tokens % limit
    parts = [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]
    return np.concatenate([np.arange(0, tokens - rest, limit), tokens - rest + np.cumsum([0, *parts])])


@lru_cache(maxsize=1)
def _encoder(spec: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    return WordEncoder(spec)


def id_bytes(size: int) -> str:
    """How ids below ``size`` are stored: little-endian, in two bytes if they fit."""
    return "<u2" if size <= 1 << 16 else "<u4"


def document_tokens(docs: DataFrame, spec: str, key: str, text: str, end_id: int, size: int) -> DataFrame:
    """``(key, doc_tokens, topic, ids)``: each document's token ids, below ``size``, and ``end_id``, as bytes.

    ``topic`` is the smallest hash of its tokens: the more tokens two documents share, the likelier
    it is the same. Documents without tokens share one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec)
        hashes = (mix(np.arange(1, size + 1, dtype=np.uint64)) >> np.uint64(1)).astype(np.int64)
        for batch in batches:
            for first, last, data, ends in byte_slices(batch.column(1)):
                raw = data.tobytes()
                found = encoder.encode([raw[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)])
                topics = [int(hashes[ids].min(initial=NO_TOPIC)) for ids in found]
                rows = [np.append(ids, np.uint32(end_id)).astype(id_bytes(size)).tobytes() for ids in found]
                columns = [[len(ids) + 1 for ids in found], topics]
                columns = [batch.column(0).slice(first, last - first), *[pa.array(c, pa.int64()) for c in columns]]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(rows, pa.binary())], ["key", "doc_tokens", "topic", "ids"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(encode, f"key {rows.schema['key'].dataType.simpleString()}, doc_tokens long, topic long, ids binary")


def pack_related(
    docs: DataFrame,
    tokenizer_file: str,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = 2,
    limit: int = 4096,
    keep_ids: bool = True,
    shard_tokens: int = 1 << 20,
) -> DataFrame:
    """``(key, start, length, ids_crc32, doc_tokens, sequence_id, offset[, ids])``: one row per piece of a document.

    Each document is its token ids and ``end_id``; a null or empty text is that id alone. The pieces of
    a sequence lie end to end from offset 0. Sequences have ``limit`` tokens; only a shard's last ones are
    shorter, each a power of two, so that nothing is padded. A document is cut where its sequence is full.
    Keys may repeat or be null; every row is packed. An empty table gives no rows.

    A shard has about ``shard_tokens`` tokens, which bounds the memory of a task; it grows beyond them
    only by the last document.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    size = max(end_id + 1, Tokenizer.from_str(spec).get_vocab_size())
    tokens = stored(document_tokens(docs, spec, key, text, end_id, size), "document-tokens")
    # One row per token of the vocabulary at most.
    topics = tokens.groupBy("topic").agg(F.sum("doc_tokens").alias("tokens")).orderBy("topic").collect()
    placed, shard, room = [], -1, 0
    for topic, size in topics:
        if size <= room:  # a small topic joins the one before
            room -= size
            placed.append((topic, shard, 1))
            continue
        parts = -(-size // shard_tokens)
        placed.append((topic, shard + 1, parts))
        shard, room = shard + parts, shard_tokens - size if parts == 1 else 0
    spark = docs.sparkSession
    homes = F.broadcast(spark.createDataFrame(placed, "topic long, first long, parts long"))
    row = F.monotonically_increasing_id()
    dealt = tokens.withColumn("row", row).join(homes, "topic").select(
        "key", "doc_tokens", "ids", "row", (F.col("first") + F.pmod("row", "parts")).alias("shard")
    )
    schema = f"key {dealt.schema['key'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    schema += ", ids array<int>" * keep_ids

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by("row").combine_chunks()
        ids = np.frombuffer(b"".join(table.column("ids").to_pylist()), id_bytes(size))
        ends = np.cumsum(np.append(0, table.column("doc_tokens").to_numpy()))
        inner = np.ones(len(ids), bool)
        inner[ends[1:] - 1] = False
        order = related_order(ids[inner], ends - np.arange(len(ends)), limit)
        starts = np.cumsum([0, *np.diff(ends)[order]])
        bounds = sequence_bounds(len(ids), limit)
        cuts = np.union1d(starts, bounds)
        begin, length = cuts[:-1], np.diff(cuts)
        place = np.searchsorted(starts, begin, "right") - 1
        sequence = np.searchsorted(bounds, begin, "right") - 1
        doc, start = order[place], begin - starts[place]
        laid = ids[ranges(ends[order], np.diff(ends)[order])].astype("<u4")
        columns = {
            "key": table.column("key").take(pa.array(doc)),
            "start": start,
            "length": length,
            "ids_crc32": np.array([zlib.crc32(laid[a : a + n].tobytes()) for a, n in zip(begin, length, strict=True)], np.int64),
            "doc_tokens": np.diff(ends)[doc].astype(np.int64),
            "sequence_id": (table.column("shard")[0].as_py() << 32) + sequence,
            "offset": begin - bounds[sequence],
        }
        if keep_ids:
            columns["ids"] = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(laid.astype(np.int32)))
        return pa.table(columns)

    return dealt.groupBy("shard").applyInArrow(fill, schema).withColumnRenamed("key", key)
