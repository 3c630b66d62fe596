"""Spelling suggestions: for terms that a vocabulary lacks, the closest term that it holds.

Two terms within two changes of each other become equal once up to two letters are removed from each,
so terms meet on what is left of them. That makes too many strings for long terms; a long term is cut
into three parts instead, one of which two changes leave whole, moved by two places at most. Each
candidate's distance is then measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import let

MAX_DISTANCE = 2
#: Vocabulary terms up to this length meet by removed letters, longer ones by their parts.
SHORT = 16
PARTS = MAX_DISTANCE + 1


def shortened(term: Column) -> Column:
    """The term itself and every string that is left after removing one or two of its letters."""

    def without(text: Column, start: Column) -> Column:
        ends = F.when(start <= F.length(text), F.sequence(start, F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(
            ends,
            lambda i: F.struct(
                F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))).alias("text"), i.alias("at")
            ),
        )

    def both(once: Column) -> Column:
        twice = F.flatten(F.transform(once, lambda x: without(x["text"], x["at"])))
        return F.array_distinct(F.concat(F.array(term), once["text"], twice["text"]))

    return let(without(term, F.lit(1)), both)


def _part_bounds(length: Column, part: int) -> tuple[Column, Column]:
    """First letter and size of one of the parts of a term of this length."""
    first = F.floor(length * part / PARTS)
    return (first + 1).cast("int"), (F.floor(length * (part + 1) / PARTS) - first).cast("int")


def _part_key(length: Column, part: int, text: Column) -> Column:
    return F.concat_ws(" ", length.cast("string"), F.lit(str(part)), text)


def vocabulary_keys(term: Column) -> Column:
    """The strings on which a vocabulary term can be met."""
    size = F.length(term)
    parts = [_part_key(size, i, F.substring(term, *_part_bounds(size, i))) for i in range(PARTS)]
    return F.when(size <= SHORT, shortened(term)).otherwise(F.array(*parts))


def search_keys(term: Column) -> Column:
    """The strings on which a term meets all vocabulary terms within ``MAX_DISTANCE``."""
    moves = range(-MAX_DISTANCE, MAX_DISTANCE + 1)
    keys = []
    for change in moves:
        size = F.length(term) + change
        for i in range(PARTS):
            first, length = _part_bounds(size, i)
            keys += [F.when((size > SHORT) & (first + m > 0), _part_key(size, i, F.substring(term, first + m, length))) for m in moves]
    short = F.when(F.length(term) <= SHORT + MAX_DISTANCE, shortened(term)).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(short, F.array_compact(F.array(*keys))))


def suggest_corrections(missing: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(corpus, term, suggestion, distance, df)`` for terms with a neighbour in their corpus's vocabulary.

    ``missing`` has ``(corpus, term)``, ``vocabulary`` has ``(corpus, term, df)``. The suggestion is the
    closest term, then the most frequent, then the first in code-point order. Empty terms take no part.
    """
    known = vocabulary.where("term != ''").select("corpus", F.col("term").alias("suggestion"), "df")
    known = known.withColumn("key", F.explode_outer(vocabulary_keys(F.col("suggestion"))))
    asked = missing.where("term != ''").select("corpus", "term").distinct()
    asked = asked.withColumn("key", F.explode_outer(search_keys(F.col("term"))))
    distance = F.levenshtein("term", "suggestion", MAX_DISTANCE)
    # A term has a hundred keys and more, so the small vocabulary that Spark sees is no table to send around.
    met = asked.join(known.hint("merge"), ["corpus", "key"]).withColumn("distance", distance).where("distance >= 0")
    best = F.min(F.struct("distance", (-F.col("df")).alias("rare"), "suggestion")).alias("best")
    return met.groupBy("corpus", "term").agg(best).select(
        "corpus", "term", "best.suggestion", F.col("best.distance").cast("int").alias("distance"), (-F.col("best.rare")).alias("df")
    )
