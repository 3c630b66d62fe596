"""Substring de-duplication: paragraphs that occur in several documents, exactly or with small changes.

Each paragraph gets a MinHash signature, cut into bands. Paragraphs that agree on a band are
candidates; their Jaccard similarity is then computed exactly, and one occurrence of each group
of similar paragraphs stays.

Passages inside longer lines, or over several short ones, are found as runs of words that texts
share exactly. A few marks of each text, chosen by the words around them, tell which places to
look at; there every run of ``RUN`` words is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.arrays import byte_slices
from quarry.llm.shingles import mix, shingle_codes, word_codes
from quarry.llm.similarity import compare_texts, families, sketch
from quarry.llm.text import stored

#: Twelve bands of four values find 99.8% of pairs with a similarity of 0.8, and nearly all above.
BANDS, ROWS = 12, 4
#: Words in the shortest run that is found wherever it lies, and in a mark.
RUN, MARK = 32, 16
NO_MARK = ~np.uint64(0)


def band_keys(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A key per text and band; every text has at least one shingle."""
    factors = np.random.default_rng(5).integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
    keys = np.zeros((len(ends) - 1, BANDS), np.uint64)
    for band in range(BANDS):
        for factor in factors[band]:
            keys[:, band] = mix(keys[:, band] + np.minimum.reduceat(shingles * factor, ends[:-1]) + np.uint64(band))
    return keys.view(np.int64)


def _signatures(paragraphs: DataFrame, words: int, min_words: int) -> DataFrame:
    """``(doc, paragraph, at, code, size, keys, sketch)`` for paragraphs of at least ``min_words`` words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, ends in byte_slices(batch.column(4)):
                codes, last = word_codes(data, ends)
                long = np.flatnonzero(np.diff(last) >= min_words)
                if not len(long):
                    continue
                shingles, at = shingle_codes(codes, last, words)
                keys = band_keys(shingles, at[np.append(np.diff(at) > 0, True)])
                keys = keys[np.cumsum(np.diff(at) > 0)[long] - 1]
                sets = [np.unique(shingles[at[i] : at[i + 1]].view(np.int64)) for i in long]
                sizes, brief = pa.array(map(len, sets), pa.int64()), pa.array(map(sketch, sets), pa.binary())
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())
                rows = [batch.column(i).take(pa.array(first + long)) for i in range(4)]
                names = ["doc", "paragraph", "at", "code", "size", "keys", "sketch"]
                yield pa.RecordBatch.from_arrays([*rows, sizes, lists, brief], names)

    form = "doc long, paragraph int, at long, code long, size long, keys array<long>, sketch binary"
    return paragraphs.mapInArrow(sign, form)


def _doubled(codes: np.ndarray, length: int) -> np.ndarray:
    """From codes of ``length`` words in a row, those of twice as many, by their first word."""
    return mix(codes * np.uint64(0x9E3779B97F4A7C15) + np.append(codes[length:], np.zeros(min(length, len(codes)), np.uint64)))


def _highest(values: np.ndarray) -> np.ndarray:
    """The highest of each value and the ``RUN - MARK`` after it."""
    for step in (1, 2, 4, 8, 1):
        values = np.maximum(values, np.append(values[step:], np.zeros(min(step, len(values)), values.dtype)))
    return values


def _tops(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For the ``RUN`` words from each word on, their mark: the highest code of ``MARK`` words in a row.

    It depends on these words alone, so it is the same in every text. All bits are set where the text ends before.
    """
    codes = words
    for length in (1, 2, 4, 8):
        codes = _doubled(codes, length)
    whole = np.arange(len(words)) + RUN <= np.repeat(ends[1:], np.diff(ends))
    return np.where(whole, _highest(codes), NO_MARK)


def _shared_runs(docs: DataFrame) -> DataFrame:
    """``(doc, line, start, words, component_id, first_doc, removed)`` for runs of words that several documents hold.

    ``docs`` has ``doc, code, text``, the code naming the text. ``line`` is null if the run lies in several.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, ends in byte_slices(batch.column(2)):
                words, last = word_codes(data, ends)
                tops = _tops(words, last)
                at = np.flatnonzero((tops != NO_MARK) & (tops != np.append(NO_MARK, tops[:-1])))
                rows = pa.array(first + np.searchsorted(last, at, "right") - 1)
                columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(tops[at].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "code", "mark"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, ends in byte_slices(batch.column(2)):
                lines = np.union1d(ends, np.flatnonzero(data == 10) + 1)
                words, last = word_codes(data, lines)
                starts = np.searchsorted(lines, ends)
                line, last = np.repeat(np.arange(len(lines) - 1), np.diff(last)), last[starts]
                wanted = batch.column(3).slice(first, end - first).flatten().to_numpy().view(np.uint64)
                at = np.flatnonzero(np.isin(_tops(words, last), wanted))
                text = np.searchsorted(last, at, "right") - 1
                one = np.where(line[at] == line[at + RUN - 1], line[at] - starts[text], -1)
                columns = [batch.column(i).take(pa.array(first + text)) for i in range(2)]
                columns += [pa.array(x.astype(np.int32)) for x in (at - last[text], one)]
                codes = words
                for length in (1, 2, 4, 8, 16):
                    codes = _doubled(codes, length)
                runs = pa.array(codes[at].view(np.int64))
                yield pa.RecordBatch.from_arrays([*columns, runs], ["doc", "code", "start", "line", "run"])

    marks = stored(docs.select("doc", "code", "text").mapInArrow(mark, "doc long, code long, mark long"), "text-marks")
    common = marks.groupBy("mark").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).filter("a != b").select("mark")
    listed = marks.join(common, "mark").groupBy("doc", "code").agg(F.collect_set("mark").alias("marks"))
    near = docs.join(listed, ["doc", "code"]).select("doc", "code", "text", "marks")
    runs = stored(near.mapInArrow(spell, "doc long, code long, start int, line int, run long"), "word-runs")

    # The first place of a run names it; runs that begin at neighbouring words there are one passage.
    place = F.struct("doc", "code", "start")
    firsts = runs.groupBy("run").agg(F.min(place).alias("first"), F.max("doc").alias("last_doc"))
    firsts = firsts.filter(F.col("first.doc") != F.col("last_doc")).select("run", "first")
    along = Window.partitionBy("first.doc", "first.code").orderBy("first.start")
    firsts = firsts.withColumn("component_id", F.xxhash64("first.doc", "first.code", F.col("first.start") - F.row_number().over(along)))
    found = runs.join(firsts, "run").withColumn("removed", place != F.col("first"))
    group = ["doc", "code", "component_id", "removed"]
    found = found.withColumn("block", F.col("start") - F.dense_rank().over(Window.partitionBy(*group).orderBy("start")))
    return found.groupBy(*group, "block").agg(
        F.min("start").alias("start"),
        (F.max("start") - F.min("start") + RUN).alias("words"),
        F.when(F.min("line") >= 0, F.min("line")).alias("line"),
        F.min("first.doc").alias("first_doc"),
    )


def repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80, min_words: int = 20
) -> DataFrame:
    """``(key, paragraph, component_id, first_<key>, removed, start, words)`` for passages that several documents hold.

    A paragraph is a line, numbered from 0, of at least ``min_words`` words. Two are similar if
    their sets of ``words`` words in a row, A-Z lower-cased, have a Jaccard similarity of at least
    ``percent`` / 100; a component is what such links connect. The occurrence with the smallest
    key and number stays, the others are to be removed. Repeats within one document alone don't
    count. Null texts and rows without a key take no part; rows that repeat a key are one document.

    Besides, each run of ``RUN`` or more words that another document holds too, A-Z lower-cased and
    whatever the white space, has a row without a ``paragraph``: ``words`` words from word ``start``
    of the text on, counted from 0. Runs in a line whose own row says the same are left out.
    """
    lines = docs.select(F.col(key).cast("long").alias("doc"), F.posexplode(F.split(F.col(text), "\n")).alias("paragraph", "text"))
    paragraphs = lines.filter("doc is not null").select(
        "doc", "paragraph", F.xxhash64("doc", "paragraph").alias("at"), F.xxhash64("text").alias("code"), "text"
    )
    signed = stored(_signatures(paragraphs, words, min_words), "passage-signatures")
    whole = signed.groupBy("code").agg(F.min("at").alias("at"), *[F.first(c).alias(c) for c in ("size", "keys", "sketch")])
    whole = stored(whole, "passage-sets")
    compare = compare_texts(paragraphs.select("code", "at", "text"), whole.select("code", "at"), words, percent)
    linked = families(whole, percent, ranked=False, compare=compare)
    placed = signed.select("doc", "paragraph", "code").join(linked.withColumnRenamed("node", "code"), "code", "left")
    placed = stored(placed.select("doc", "paragraph", F.coalesce("root", "code").alias("component_id")), "passages")
    spread = placed.groupBy("component_id").agg(
        F.min(F.struct("doc", "paragraph")).alias("first"), F.max("doc").alias("last_doc")
    )
    several = spread.filter(F.col("first.doc") != F.col("last_doc")).drop("last_doc")
    whole = placed.join(several, "component_id").select(
        "doc",
        "paragraph",
        "component_id",
        F.col("first.doc").alias("first_doc"),
        (F.struct("doc", "paragraph") != F.col("first")).alias("removed"),
        F.lit(None).cast("int").alias("start"),
        F.lit(None).cast("int").alias("words"),
    )
    whole = stored(whole, "repeated-lines")
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.xxhash64(text).alias("code"), F.col(text).alias("text"))
    runs = _shared_runs(texts.dropna()).alias("r")
    said = whole.select("doc", "paragraph", F.col("removed").alias("gone")).alias("w")
    same = (F.col("r.doc") == F.col("w.doc")) & (F.col("r.line") == F.col("w.paragraph")) & (F.col("gone") | ~F.col("r.removed"))
    runs = runs.join(said, same, "left_anti").withColumn("paragraph", F.lit(None).cast("int"))
    return whole.union(runs.select(*whole.columns)).withColumnsRenamed({"doc": key, "first_doc": f"first_{key}"})


def without_paragraphs(text: Column, numbers: Column) -> Column:
    """``text`` without the lines of these numbers."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(numbers, i)), "\n")
