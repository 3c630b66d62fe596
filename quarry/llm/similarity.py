"""Groups of similar texts: connected components, and exact comparison of candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.arrays import byte_slices
from quarry.llm.shingles import shingle_codes, word_codes
from quarry.llm.text import stored

#: So many of a set's keys before the one at hand tell whether a pair was found by an earlier key.
EARLIER_KEYS = 16


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a partition, each replaced by one to the smallest node that the partition joins it to."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            x, y = top(a), top(b)
            if x != y:
                parent[max(x, y)] = min(x, y)
    nodes = list(parent)
    tops = [top(x) for x in nodes]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(tops, pa.int64())], ["node", "root"])


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that ``(a, b)`` links to a smaller one; the root is the smallest reachable.

    All links of a node meet in one partition, which points it to one smaller node and links the
    others to that. Once no node has two, the paths left are halved until they are flat.
    """
    form = "node long, root long"
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node != root")
    more = True
    while more:
        links = stored(links.repartition("node").mapInArrow(_stars, form).distinct(), "links")
        more = not links.groupBy("node").count().filter("count > 1").isEmpty()
    while True:
        up = links.select(F.col("node").alias("root"), F.col("root").alias("top"))
        jumped = stored(links.join(up, "root", "left").select("node", F.coalesce("top", "root").alias("root"), "top"), "links")
        if jumped.filter("top is not null").isEmpty():
            return links
        links = jumped.select("node", "root")


def sketch(codes: np.ndarray) -> bytes:
    """A set's codes in about one bit each: for every place, whether an odd number of codes falls there."""
    bits = 1 << min(16, max(6, (len(codes) - 1).bit_length()))
    return np.packbits(np.bincount(codes & (bits - 1), minlength=bits).astype(np.uint8) & 1).tobytes()


def may_match(size_a: int, sketch_a: bytes, size_b: int, sketch_b: bytes, percent: int) -> bool:
    """False only if the sketches prove that two sets are less similar than ``percent`` / 100.

    Each bit in which they differ stands for at least one code that only one set has.
    """
    while len(sketch_a) != len(sketch_b):
        if len(sketch_a) < len(sketch_b):
            sketch_a, sketch_b = sketch_b, sketch_a
        half = len(sketch_a) // 2
        folded = int.from_bytes(sketch_a[:half]) ^ int.from_bytes(sketch_a[half:])
        sketch_a = folded.to_bytes(half)
    apart = (int.from_bytes(sketch_a) ^ int.from_bytes(sketch_b)).bit_count()
    both = size_a + size_b
    return (100 + percent) * (both - apart) >= 2 * percent * both


def _matching(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of ``code`` whose sizes and sketches allow a match."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*[batch.column(i).to_pylist() for i in range(2, 6)], strict=True)
            yield batch.select([0, 1]).filter(pa.array([may_match(*row, percent) for row in rows], pa.bool_()))

    first, second = (sets.select(F.col("code").alias(c), F.col("size").alias(f"size_{c}"), F.col("sketch").alias(f"sketch_{c}")) for c in "ab")
    sized = pairs.join(first, "a").join(second, "b").select("a", "b", "size_a", "sketch_a", "size_b", "sketch_b")
    return sized.mapInArrow(check, "a long, b long")


def _shared_postings(groups: DataFrame, percent: int) -> DataFrame:
    """``(key, size, place, lead, first)``: the postings of keys that several groups have.

    ``first`` is the smallest ``lead`` among the postings next to it that have its key and a size
    near its own. Postings are sorted over the cluster, so a frequent key spreads over many tasks;
    a few single ones, at the ends of batches, stay in.
    """
    order = ["key", "size", "lead"]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            key, size, lead = (batch.column(i).to_numpy() for i in range(3))
            near = (key[1:] == key[:-1]) & (100 * size[:-1] >= percent * size[1:])
            starts = np.flatnonzero(np.append(True, ~near))
            lowest = np.repeat(np.minimum.reduceat(lead, starts), np.diff(np.append(starts, len(lead))))
            same = key[1:] == key[:-1]
            shared = np.append(True, same) | np.append(same, True)
            marked = pa.RecordBatch.from_arrays([*batch.columns, pa.array(lowest)], [*batch.schema.names, "first"])
            yield marked.filter(pa.array(shared))

    postings = groups.select("size", "lead", F.posexplode("keys").alias("place", "key")).select(*order, "place")
    spread = postings.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(spread.mapInArrow(mark, "key long, size long, lead long, place int, first long"), "shared-postings")


def _open_pairs(postings: DataFrame, percent: int, ranked: bool) -> DataFrame:
    """``(lead_a, root_a, lead_b, root_b)``: groups in different components that share a key and may match.

    Only sizes in the same band or the next can match, so others never meet. A pair with several common
    keys comes from the first one, and seldom from another.
    """
    width = math.log(100 / percent) + 1e-6
    before = Window.partitionBy("lead", "root").orderBy("place").rowsBetween(-EARLIER_KEYS, -1)
    banded = postings.select(
        "key", "root", "lead", "size", "place", F.floor(F.ln("size") / width).alias("band"),
        F.collect_list("key").over(before).alias("earlier"),
    )
    banded = stored(banded, "open-postings")
    one, two = (banded.select("key", *[F.col(c).alias(f"{c}_{e}") for c in banded.columns[1:]]) for e in "ab")
    one = one.withColumn("band", F.explode(F.array(F.col("band_a"), F.col("band_a") + 1)))
    left = [F.col(f"size_{e}") - (F.col(f"place_{e}") if ranked else 0) for e in "ab"]
    enough = (100 + percent) * F.least(*left, "size_a", "size_b") >= percent * (F.col("size_a") + F.col("size_b"))
    once = (F.col("root_a") < F.col("root_b")) | ((F.col("band_a") < F.col("band")) & (F.col("root_a") != F.col("root_b")))
    met = one.join(two.withColumnRenamed("band_b", "band"), ["key", "band"])
    met = met.filter(once & enough & ~F.arrays_overlap("earlier_a", "earlier_b"))
    return met.select("lead_a", "root_a", "lead_b", "root_b")


def families(
    sets: DataFrame, percent: int, ranked: bool, compare: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """``(node, root)``: sets that match by ``percent`` / 100, as connected components.

    ``sets`` has a row per ``code``, with its ``size``, ``keys`` and ``sketch``. Sets that match have a key in common. If
    ``ranked``, keys are the first codes of a set in an order that all sets share, so a key's place
    bounds what two sets can have in common.

    Only pairs that sketches can't rule out are links, so a chain of quotations joins nothing.
    ``compare`` gets such pairs ``(a, b)`` and returns those that do match; without it, all count as matches.
    Each set is first tried with one set per key, which joins most copies. What is left are pairs
    with a common key in different components, so a large group of copies never makes all its pairs.
    """
    compare = compare or (lambda pairs: pairs)
    # Sets of equal size and keys are one group, which goes by the smallest code in it.
    sets = sets.withColumn("group", F.xxhash64("size", "keys"))
    lead = F.min("code").alias("lead")
    groups = sets.groupBy("group").agg(lead, F.first("size").alias("size"), F.first("keys").alias("keys"))
    postings = _shared_postings(groups, percent)
    leads = sets.groupBy("group").agg(lead)
    sets = stored(sets.select("code", "size", "sketch", "group").join(leads, "group").drop("group"), "candidate-groups")
    firsts = postings.select("key", "first").distinct()
    lowest = firsts.groupBy("key").agg(F.min("first").alias("a"))
    tries = (
        sets.select(F.col("lead").alias("a"), F.col("code").alias("b"))
        .union(postings.select(F.col("first").alias("a"), F.col("lead").alias("b")))
        .union(firsts.join(lowest, "key").select("a", F.col("first").alias("b")))
    )
    codes = sets.select("code", "size", "sketch")
    tries = tries.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    tried = _matching(tries, codes, percent)
    # One partner is enough for most; the others are left to the second pass.
    joined = connected(compare(tried.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")))

    member = sets.select("code", "lead").join(joined.withColumnRenamed("node", "code"), "code", "left")
    member = stored(member.select("code", "lead", F.coalesce("root", "code").alias("root")), "set-roots")
    placed = postings.join(member.select("lead", "root").distinct(), "lead")
    several = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    pairs = _open_pairs(placed.join(several.select("key"), "key"), percent, ranked)
    # Sets with equal keys may also be in different components.
    apart = member.select("lead", F.col("root").alias("root_a")).distinct().join(
        member.select("lead", F.col("root").alias("root_b")).distinct(), "lead"
    )
    apart = apart.filter("root_a < root_b").select(F.col("lead").alias("lead_a"), "root_a", F.col("lead").alias("lead_b"), "root_b")
    pairs = pairs.union(apart).distinct()
    for end in "ab":
        own = member.select(F.col("lead").alias(f"lead_{end}"), F.col("root").alias(f"root_{end}"), F.col("code").alias(end))
        pairs = pairs.join(own, [f"lead_{end}", f"root_{end}"])
    late = _matching(pairs.select("a", "b"), codes, percent)
    return connected(joined.select(F.col("root").alias("a"), F.col("node").alias("b")).union(compare(late)))


def compare_texts(texts: DataFrame, chosen: DataFrame, k: int, percent: int) -> Callable[[DataFrame], DataFrame]:
    """A function that keeps those pairs ``(a, b)`` of ``code`` whose texts' shingle sets are similar enough.

    ``texts`` has ``code`` (names a text), ``at`` (any number that spreads its copies) and
    ``text``; ``chosen`` has the ``code`` and ``at`` of one copy of each.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets: list[list[np.ndarray]] = [[], []]
            for own, column in zip(sets, (2, 3), strict=True):
                for _, _, data, ends in byte_slices(batch.column(column)):
                    codes, last = shingle_codes(*word_codes(data, ends), k)
                    own += [np.unique(codes[a:b]) for a, b in zip(last[:-1], last[1:], strict=True)]
            keep = []
            for a, b in zip(*sets, strict=True):
                both = np.sort(np.concatenate([a, b]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    def compare(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "text-pairs")
        codes = pairs.select(F.explode(F.array("a", "b")).alias("code")).distinct()
        # Only texts with a likely partner are moved, one copy of each.
        paired = stored(texts.join(codes.join(chosen, "code"), ["code", "at"]).dropDuplicates(["code", "at"]), "paired-texts")
        for end in "ba":
            pairs = pairs.join(paired.select(F.col("code").alias(end), F.col("text").alias(f"text_{end}")), end)
        return pairs.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")

    return compare
