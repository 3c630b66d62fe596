"""Column expressions shared by the text operators, and the shared intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.storage import fresh_dir

#: The white space that separates words: space, and tab to carriage return.
SPACE = " \t\n\x0b\f\r"
WORD_GAP = "[\\x20\\x09-\\x0D]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_words(text: Column) -> Column:
    """The words of a text, in order; none for null, empty and blank texts."""
    trimmed = F.trim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, WORD_GAP)).otherwise(F.array().cast("array<string>"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the files, so a lost executor never makes them repeat what is above, and
    Spark knows the true size when it plans joins.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
