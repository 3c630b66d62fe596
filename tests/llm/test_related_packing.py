"""Related packing: an exact round trip of all tokens, full sequences, and neighbours that share words."""

import os
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.related_packing import pack_related, related_order

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_round_trip(spark):
    # Made-up texts: null, empty, repeated, without words, and longer than several sequences.
    texts = [None, "", " \n", "A b c", "A b c", "word " * 700, "Ünï <|endoftext|> x"] + [f"topic{i % 3} says {i} " * (i + 1) for i in range(40)]
    rows = list(enumerate(texts)) + [(None, "no key"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"row": F.lit(1), "shard": F.lit("s"), "topic": F.lit(2)})
    pieces = pack_related(docs, FILE, limit=256, shard_tokens=3000).collect()
    tokenizer = Tokenizer.from_file(FILE)
    want = Counter((i, *tokenizer.encode(t or "", add_special_tokens=False).ids, 2) for i, t in rows)

    sequences, whole, got = {}, {}, Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == sequences.get(p["sequence_id"], 0) and len(p["ids"]) == p["length"]
        assert p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4").tobytes())
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
        key = (p["doc_id"], p["doc_tokens"])
        whole.setdefault(key, []).append((p["start"], p["ids"]))
    for (key, _), parts in whole.items():
        got[(key, *[x for _, part in sorted(parts, key=lambda x: x[0]) for x in part])] += 1
    assert got == want
    assert all(n == 256 or n & (n - 1) == 0 for n in sequences.values())
    assert pack_related(docs.limit(0), FILE).count() == 0


def test_neighbours_share_words():
    # Three kinds of documents in turn, each with words of its own.
    draw = np.random.default_rng(0)
    docs = [draw.integers(100 * (i % 3), 100 * (i % 3) + 60, 50) for i in range(30)]
    order = related_order(np.concatenate(docs), np.cumsum([0, *map(len, docs)]), 510)
    assert sorted(order) == list(range(30)) and [len({i % 3 for i in order[a : a + 10]}) for a in (0, 10, 20)] == [1, 1, 1]
