"""Quality rules: repetition inside a text, and lines that many documents of a host share.

Boilerplate (menus, licence notes, banners) is found across documents: every line is normalised
and hashed, distinct documents are counted per host and line, and lines above the limit are
removed. A document that keeps too few of its words is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import let
from quarry.llm.text import SPACE, lower_ascii, split_words, stored

WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: Words in a line that is boilerplate by the number of its documents alone.
LONG_LINE = 3
#: Bits that mark the texts with frequent lines. Others that fall on the same bit are joined for nothing.
MARKS = 1 << 26


def repeated_window_words(words: Column, k: int = WINDOW) -> Column:
    """Words that lie in a window of ``k`` words found twice or more in the same text.

    Windows are compared by a 64-bit hash. Texts without a repeat, which are most, stop after
    the comparison of the number of distinct windows; the rest sort ``(hash, position)``.
    """

    def covered(positions: Column) -> Column:
        steps = F.transform(
            positions, lambda p, i: F.least(F.lit(k), F.coalesce(F.get(positions, i + 1) - p, F.lit(k)))
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    def repeats(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(
            pairs,
            lambda s: let(
                F.sort_array(
                    F.transform(
                        F.filter(
                            s,
                            lambda e, i: (F.get(s, i - 1)["h"].eqNullSafe(e["h"]))
                            | (F.get(s, i + 1)["h"].eqNullSafe(e["h"])),
                        ),
                        lambda e: e["i"],
                    )
                ),
                covered,
            ),
        )

    def windows(codes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(codes) - k), lambda i: F.xxhash64(*[F.get(codes, i + j) for j in range(k)])
        )

    found = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda codes: let(
            windows(codes),
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(repeats(h)),
        ),
    )
    return F.when(F.size(words) >= k, found).otherwise(F.lit(0).cast("long"))


def _lines(text: Column) -> Column:
    """The lines that hold a word, as written."""
    return F.filter(F.split(text, "\n"), lambda x: F.length(F.trim(x, F.lit(SPACE))) > 0)


def _line_code(host: Column, line: Column) -> Column:
    """A line's identity across a host's documents: white space around it and the case of A-Z don't count."""
    return F.xxhash64(host, lower_ascii(F.trim(line, F.lit(SPACE))))


def frequent_lines(docs: DataFrame, host: str, text: str, min_docs: int, max_share: float) -> DataFrame:
    """``(doc, lines)``: for each host and text, by their common hash, the codes of its lines in too many documents.

    A line of ``LONG_LINE`` words or more may be in ``min_docs`` documents of a host, however large
    that is. Shorter ones recur in good texts too, so they may also be in ``max_share`` of them.
    Equal texts count as one document, so copies of a page don't turn its content into boilerplate.
    """
    of = F.col(host)
    rows = docs.select(
        of.alias("host"),
        F.xxhash64(of, F.coalesce(F.col(text), F.lit(""))).alias("doc"),
        F.array_distinct(
            F.transform(
                _lines(F.col(text)),
                lambda x: F.struct(_line_code(of, x).alias("line"), (F.size(split_words(x)) >= LONG_LINE).alias("long")),
            )
        ).alias("codes"),
    )
    rows = stored(rows.dropDuplicates(["doc"]), "line-codes")
    totals = rows.groupBy("host").agg(F.count("*").alias("docs")).withColumnRenamed("host", "of")
    lines = rows.select("host", "doc", F.explode("codes").alias("code")).select("host", "doc", "code.*")
    counts = lines.groupBy("host", "line", "long").agg(F.count("*").alias("n")).filter(F.col("n") > min_docs)
    over = counts.join(totals, F.col("host").eqNullSafe(F.col("of")))
    frequent = stored(over.filter(F.col("long") | (F.col("n") > F.col("docs") * max_share)).select("line", "n"), "frequent-lines")
    # Lines with a thousandth of all occurrences are less than a thousand, so they go to every task; the others spread well.
    hot = F.col("n") * 1000 > (frequent.agg(F.sum("n")).first()[0] or 0)
    places = lines.select("doc", "line").join(F.broadcast(frequent.filter(hot)), "line", "left")
    found = places.filter("n is not null").select("doc", "line").union(
        places.filter("n is null").select("doc", "line").join(frequent.filter(~hot).select("line"), "line")
    )
    return stored(found.groupBy("doc").agg(F.collect_set("line").alias("lines")), "frequent-lines-of-texts")


def marked_codes(codes: DataFrame) -> DataFrame:
    """``(bucket, bits)``: one bit of ``MARKS`` for each code of the column ``doc``, at most 8 MB whatever the input."""
    place = F.pmod("doc", F.lit(MARKS)) + 1
    places = codes.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
    return places.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))


def apply_rules(
    docs: DataFrame,
    host: str = "source",
    text: str = "text",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_docs: int = 20,
    max_share: float = 0.2,
    min_left: float = 0.3,
) -> DataFrame:
    """Every row of ``docs`` with one more column, the struct ``quality``.

    Its fields are ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed``,
    ``kept`` and ``text`` (without the host's frequent lines). A null text has no words and fails.
    Rows without a host form one host of their own. Repeated rows each get their own result, and
    further columns pass through, whatever their names (but for ``quality``, which is replaced).
    """
    listed = frequent_lines(docs, host, text, min_docs, max_share).select(
        F.struct("doc", "lines").alias("_frequent")
    )
    full = F.coalesce(F.col(text), F.lit(""))

    def measures(words: Column, frequent: Column) -> Column:
        cut = F.filter(
            F.split(full, "\n"),
            lambda x: (F.length(F.trim(x, F.lit(SPACE))) == 0) | ~F.array_contains(frequent, _line_code(F.col(host), x)),
        )
        left = F.when(F.size(frequent) > 0, F.array_join(cut, "\n")).otherwise(full)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.translate(full, SPACE, "")).cast("long").alias("word_chars"),
            (F.length(full) - F.length(F.translate(full, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(_lines(full), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_window_words(words).alias("n_repeat_words"),
            F.when(F.size(frequent) > 0, F.size(split_words(left))).otherwise(F.size(words)).alias("n_left"),
            left.alias("text"),
        )

    none = F.array().cast("array<bigint>")
    # The text's code stands in the column of the result until that replaces it.
    coded = docs.withColumn("quality", F.xxhash64(F.col(host), full))
    marks = F.broadcast(marked_codes(listed.select("_frequent.doc")).select(F.struct("bucket", "bits").alias("_marks")))
    place = F.pmod("quality", F.lit(MARKS)) + 1
    tested = coded.join(marks, F.bitmap_bucket_number(place) == F.col("_marks.bucket"), "left")
    byte = F.substring(F.col("_marks.bits"), (F.bitmap_bit_position(place) / 8).cast("int") + 1, F.lit(1))
    bit = F.call_function("shiftleft", F.lit(1), (F.bitmap_bit_position(place) % 8).cast("int"))
    hit = F.coalesce(F.conv(F.hex(byte), 16, 10).cast("int").bitwiseAND(bit) != 0, F.lit(False))
    # Only texts that may hold such lines are joined; always by a shuffle, so that the plan is one at every size.
    some = tested.filter(hit).drop("_marks").join(listed.hint("merge"), F.col("quality") == F.col("_frequent.doc"), "left")
    rest = tested.filter(~hit).drop("_marks").withColumn("_frequent", F.lit(None).cast(listed.schema["_frequent"].dataType))
    rows = some.union(rest).withColumn(
        "quality",
        let(F.coalesce(F.col("_frequent.lines"), none), lambda f: let(split_words(full), lambda w: measures(w, f))),
    ).drop("_frequent")
    q = F.col("quality")
    failed = (q["n_words"] < min_words) | (100 * q["n_repeat_words"] > max_repeat_percent * q["n_words"])
    return rows.withColumn(
        "quality",
        q.withField("base_failed", failed).withField("kept", ~failed & (q["n_left"] >= min_left * q["n_words"])),
    )
