"""Packing tokenized documents into training sequences of one length, with little padding.

Documents are placed longest first, each into the open sequence it fills best. The pieces are
dealt evenly into groups of bounded size that are packed independently, each in one task; a
group leaves about one sequence part-filled.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.arrays import byte_slices, ranges
from quarry.llm.text import stored


#: Latin letters in lower case, then marks other than an apostrophe: the tokenizer always splits between the two.
LETTERS_AND_MARKS = re.compile(rb"((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])*)([!-&(-/:-@\[-`{-~]*)")
#: Byte-level models name a byte by the character of that number, but for unprintable ones; these occur in such letters.
BYTE_NAMES = {0x9F: 0x141, 0xA0: 0x142, 0xAD: 0x143}


class WordEncoder(dict):
    """Token ids of texts, with those of words seen before kept.

    It serves byte-level BPE tokenizers that lower-case, and never join letters with other
    characters or across white space. A word's value is its number; the ids of word ``n`` are
    ``ids[begin[n] : begin[n] + length[n]]``. New words get their number at once and their ids
    from ``learn``, all together.
    """

    MOST_WORDS = 1_000_000

    def __init__(self, spec: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[bytes] = []
        self.ids, self.begin, self.length = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def learn(self) -> None:
        """The ids of new words; letters and the marks behind them are looked up once each, not in every combination."""
        ids: list[int] = []
        length: list[int] = []
        joined: list[int] = []
        halves: list[int] = []
        for word in self.new:  # grows by the halves of its words
            before, found = len(ids), LETTERS_AND_MARKS.fullmatch(word)
            if not found:
                ids += self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            elif found[1] and found[2]:
                joined.append(len(self.begin) + len(length))
                halves += self[found[1]], self[found[2]]
            else:
                ids += [token.id for token in self.model.tokenize(word.decode("latin-1").translate(BYTE_NAMES))]
            length.append(len(ids) - before)
        self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum([0, *length[:-1]])])
        self.length = np.concatenate([self.length, length])
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])
        if joined:
            part = self.length[halves]
            copied = self.ids[ranges(self.begin[halves], part)]
            self.length[joined] = both = part.reshape(-1, 2).sum(axis=1)
            self.begin[joined] = len(self.ids) + np.cumsum(both) - both
            self.ids = np.concatenate([self.ids, copied])
        self.new = []

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self) > self.MOST_WORDS:
            self.forget()
        words = [t.lower().split() for t in texts]
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64, sum(map(len, words)))
        if self.new:
            self.learn()
        length = self.length[numbers]
        found = self.ids[ranges(self.begin[numbers], length)]
        ends = np.concatenate([[0], np.cumsum(length)])[np.cumsum([0, *map(len, words)])]
        out = [found[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        for i, t in enumerate(texts):
            if b"<|" in t:  # may hold the name of a special token, which is case-sensitive
                out[i] = np.array(self.tokenizer.encode(t.decode(), add_special_tokens=False).ids, np.uint32)
        return out


@lru_cache(maxsize=1)
def _encoder(spec: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    return WordEncoder(spec)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, key: str, text: str, end_id: int, limit: int, keep_ids: bool
) -> DataFrame:
    """``(key, piece, start, length, ids_crc32[, ids])``: documents as ids, cut only if longer than ``limit``.

    Each document ends with ``end_id``; an empty or null text is that id alone. The file is read
    once, on the Spark driver.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    types = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    types |= {"ids": pa.list_(pa.int32())} if keep_ids else {}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec)
        for batch in batches:
            keys = batch.column(0)
            for first, last, data, ends in byte_slices(batch.column(1)):
                raw = data.tobytes()
                texts = [raw[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
                rows: dict[str, list] = {"of": [], **{name: [] for name in types}}
                for i, ids in enumerate(encoder.encode(texts)):
                    full = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(full), limit)):
                        part = full[start : start + limit]
                        found = (first + i, piece, start, len(part), zlib.crc32(part.tobytes()), part.astype(np.int32))
                        for name, value in zip(rows, found, strict=False):
                            rows[name].append(value)
                columns = [keys.take(pa.array(rows["of"], pa.int64()))]
                columns += [pa.array(rows[name], kind) for name, kind in types.items()]
                yield pa.RecordBatch.from_arrays(columns, ["key", *types])

    kind = source.schema["key"].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return source.mapInArrow(cut, schema).withColumnRenamed("key", key)


def best_fit(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length, its bin and its offset there: longest first, each into the tightest bin with room.

    The leaves of a segment tree are the possible remaining capacities; a node counts the open
    bins below it. The tightest bin is the first leaf with a bin at or right of the length.
    """
    leaves = 1 << limit.bit_length()
    tree = [0] * (2 * leaves)
    open_bins: list[list[int]] = [[] for _ in range(limit + 1)]
    bins, offsets, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0

    def count(room: int, change: int) -> None:
        node = leaves + room
        while node:
            tree[node] += change
            node >>= 1

    for i in np.argsort(-lengths, kind="stable"):
        need = int(lengths[i])
        node = leaves + need
        while node > 1 and not tree[node]:
            while node & 1:  # a right child: go up until there is something to the right
                node >>= 1
            node = node + 1 if node else 0
        while 1 < node < leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        if node > 1:
            room = node - leaves
            at = open_bins[room].pop()
            count(room, -1)
        else:
            room, at, made = limit, made, made + 1
        bins[i], offsets[i] = at, limit - room
        if room > need:
            open_bins[room - need].append(at)
            count(room - need, 1)
    return bins, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = 1,
    limit: int = 4096,
    keep_ids: bool = True,
    group_tokens: int = 4 << 20,
) -> DataFrame:
    """One row per piece of a document: ``token_pieces`` with ``sequence_id`` and ``offset``.

    The pieces of a sequence lie end to end from offset 0 and have at most ``limit`` tokens
    together. Keys may repeat or be null; every row of ``docs`` is packed. An empty table gives
    no rows. ``group_tokens`` bounds what one task packs at once.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, key, text, end_id, limit, keep_ids), "token-pieces")
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(tokens / group_tokens))
    dealt = pieces.withColumn("sequence_id", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    schema = dealt.withColumn("offset", F.lit(0).cast("long")).schema

    def place(table: pa.Table) -> pa.Table:
        bins, offsets = best_fit(table.column("length").to_numpy(), limit)
        group = table.column("sequence_id")[0].as_py()
        at = table.schema.get_field_index("sequence_id")
        numbered = table.set_column(at, "sequence_id", pa.array(bins + (group << 32)))
        return numbered.append_column("offset", pa.array(offsets))

    return dealt.groupBy("sequence_id").applyInArrow(place, schema)
