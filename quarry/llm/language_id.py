"""Language identification by n-gram filters that answer for all languages at once.

Every language has a set of frequent n-grams of four bytes. The sets share one bit-sliced Bloom
filter: its cells are bit masks with a bit per language, so looking up an n-gram, whatever the
number of languages, is an AND of a few cells. A text's hits are counted per language, corrected
for the share of false ones that the filter's fill predicts, and the highest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import byte_slices

GRAM = 4
#: Odd multipliers, one per hash function.
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
MAX_LANGUAGES = 64
UNKNOWN = "und"


def _grams(data: np.ndarray) -> np.ndarray:
    """The four bytes from each position on, as one number."""
    wide = np.concatenate([data, np.zeros(GRAM - 1, np.uint8)]).astype(np.uint32)
    n = len(data)
    return wide[:n] | wide[1 : n + 1] << 8 | wide[2 : n + 2] << 16 | wide[3 : n + 3] << 24


def _whole(ends: np.ndarray) -> np.ndarray:
    """Whether the n-gram at each position lies in one text."""
    inside = np.ones(int(ends[-1]), bool)
    for back in range(1, GRAM):
        at = ends[1:] - back
        inside[at[at >= ends[:-1]]] = False
    return inside


@dataclass(frozen=True)
class LanguageFilters:
    languages: tuple[str, ...]
    cells: np.ndarray
    false_share: np.ndarray

    def look_up(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram, the mask of languages that hold it."""
        shift = np.uint32(33 - len(self.cells).bit_length())
        mask = self.cells[(grams * np.uint32(MULTIPLIERS[0])) >> shift]
        for m in MULTIPLIERS[1:]:
            mask = mask & self.cells[(grams * np.uint32(m)) >> shift]
        return mask

    def decide(self, texts: pa.Array) -> tuple[list[str | None], list[float]]:
        """The best language of each text and the share of its n-grams that speak for it."""
        names: list[str | None] = []
        scores: list[float] = []
        for _, _, data, ends in byte_slices(texts):
            inside = _whole(ends)
            mask = self.look_up(_grams(data))
            total = np.diff(np.concatenate([[0], np.cumsum(inside)])[ends])
            counts = []
            for i in range(len(self.languages)):
                hit = (mask >> mask.dtype.type(i)).astype(np.uint8) & inside.view(np.uint8) & 1
                found = np.diff(np.concatenate([[0], np.cumsum(hit, dtype=np.int64)])[ends])
                counts.append((found - total * self.false_share[i]) / (1 - self.false_share[i]))
            table = np.array(counts)
            best = table.argmax(axis=0)
            names += [self.languages[i] for i in best]
            scores += list(np.clip(table.max(axis=0) / np.maximum(total, 1), 0, 1))
        return names, scores


def fit_filters(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    sample_per_language: int = 2000,
    min_share: float = 0.01,
    bits: int = 20,
) -> LanguageFilters:
    """Filters from texts of known language; rows without a language or text are left out.

    About ``sample_per_language`` texts of each language are read, picked by a hash of the text.
    A language's n-grams are those in at least ``min_share`` of its texts; their number is
    bounded by the mean number of n-grams in a text divided by that share. The filter has
    ``2 ** bits`` cells.
    """
    rows = labelled.select(F.lower(F.col(text)).alias("text"), F.col(language).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()}
    names = tuple(sorted(sizes))
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    width = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if np.dtype(t).itemsize * 8 >= len(names))
    cells = np.zeros(1 << bits, width)
    if not names:
        return LanguageFilters((), cells, np.zeros(0))
    parts = 1_000_000
    keep = F.lit(False)
    number = F.lit(-1)
    for i, name in enumerate(names):
        part = int(min(1.0, sample_per_language / sizes[name]) * parts)
        keep = keep | ((F.col("lang") == name) & (F.pmod(F.xxhash64("text"), F.lit(parts)) < part))
        number = F.when(F.col("lang") == name, F.lit(i)).otherwise(number)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = batch.column(1).to_numpy()
            for first, _, data, ends in byte_slices(batch.column(0)):
                inside = _whole(ends)
                rows = np.repeat(np.arange(len(ends) - 1, dtype=np.uint64), np.diff(ends))
                once = np.unique((rows << np.uint64(32) | _grams(data))[inside])
                langs = of[first + (once >> np.uint64(32)).astype(np.int64)].astype(np.uint64)
                pairs, docs = np.unique(langs << np.uint64(32) | (once & np.uint64(0xFFFFFFFF)), return_counts=True)
                found = {"pair": pairs.astype(np.int64), "docs": docs, "texts": np.zeros(len(docs), np.int64)}
                yield pa.RecordBatch.from_pandas(pd.DataFrame(found), preserve_index=False)
            seen, n = np.unique(of, return_counts=True)  # the number of texts read, under a pair no n-gram has
            found = {"pair": -1 - seen.astype(np.int64), "docs": n * 0, "texts": n}
            yield pa.RecordBatch.from_pandas(pd.DataFrame(found), preserve_index=False)

    counts = rows.filter(keep).select("text", number.alias("of")).mapInArrow(count, "pair long, docs long, texts long")
    summed = counts.groupBy("pair").agg(F.sum("docs").alias("docs"), F.sum("texts").alias("texts"))
    # An n-gram below the share in the smallest sample is below it in all.
    floor = min_share * min(min(sample_per_language, n) for n in sizes.values()) * 0.5
    table = summed.filter((F.col("pair") < 0) | (F.col("docs") >= floor)).toPandas()
    texts = {-1 - p: n for p, n in zip(table["pair"], table["texts"], strict=True) if p < 0}
    pair, docs = table["pair"].to_numpy(), table["docs"].to_numpy()
    shift = np.uint32(32 - bits)
    for i in range(len(names)):
        own = (pair >= 0) & (pair >> 32 == i) & (docs >= min_share * texts.get(i, 0))
        grams = (pair[own] & 0xFFFFFFFF).astype(np.uint32)
        for m in MULTIPLIERS:
            np.bitwise_or.at(cells, (grams * np.uint32(m)) >> shift, width(1 << i))
    fill = np.array([float(((cells >> width(i)) & width(1)).mean()) for i in range(len(names))])
    return LanguageFilters(names, cells, fill ** len(MULTIPLIERS))


def identify_language(text: Column, filters: LanguageFilters) -> Column:
    """A struct ``lang_pred, score``: the best language, and the share of n-grams behind it (0 to 1).

    Null texts, texts without a letter, and every text if nothing was learned, are ``und`` with
    score 0. Ties go to the first language by name. Texts are read whole.
    """
    kind = "struct<lang_pred:string,score:double>"

    @F.arrow_udf(kind)
    def best(texts: pa.Array) -> pa.Array:
        names, scores = filters.decide(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    none = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not filters.languages:
        return none
    readable = F.coalesce(F.regexp_like(text, F.lit("\\p{L}")), F.lit(False))
    return F.when(readable, best(F.lower(text))).otherwise(none)
