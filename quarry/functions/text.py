"""Text analysis as built-in column expressions.

The analyzer has three stages, applied in order, with no stemming:

1. ``clean_text``: delete every character that is not an ASCII letter or white space, then
   lower-case. Characters are deleted, not replaced, so ``e-mail`` becomes ``email`` and a
   number between two words leaves two adjacent separators behind.
2. ``tokenize``: split at every single white-space character. Empty tokens from leading or
   repeated white space are kept; trailing white space is dropped first. This is the rule of
   Spark ML's ``Tokenizer`` (Java's ``String.split``), re-expressed with built-in SQL functions
   so it runs in the JVM, composes with other expressions and is null-safe.
3. ``remove_stop_words``: drop tokens that equal an entry of Spark's default English stop list,
   keeping order, repeats and empty tokens.

White space here is Java's ``\\s``: space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.columns import let

# Java regex classes; \s is [ \t\n\x0B\f\r].
_NOT_LETTER_OR_SPACE = r"[^a-zA-Z\s]"
_SPACES = " \t\n\x0b\f\r"
_SPACE = r"\s"

# Spark ML's default English stop-word list (StopWordsRemover.loadDefaultStopWords("english")),
# 181 entries in the order Spark ships them. Cleaning removes apostrophes before this list is
# applied, so the contracted forms can never match; they stay in the list to keep it equal to
# Spark's.
ENGLISH_STOP_WORDS: tuple[str, ...] = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Keep ASCII letters and white space, then lower-case. Null stays null."""
    return F.lower(F.regexp_replace(_col(c), _NOT_LETTER_OR_SPACE, ""))


def tokenize(c: Column | str) -> Column:
    """Split lower-cased text at each white-space character, as Spark ML's Tokenizer does.

    ``""`` gives ``[""]``, a non-empty text of only white space gives ``[]``, trailing white
    space is dropped, and inner or leading empty tokens are kept. Null gives ``[]``.
    """
    empty: Column = F.array().cast("array<string>")

    def on_text(text: Column) -> Column:
        def on_trimmed(trimmed: Column) -> Column:
            return (
                F.when(text.isNull(), empty)
                .when((F.length(trimmed) == 0) & (F.length(text) > 0), empty)
                .otherwise(F.split(trimmed, _SPACE, -1))
            )

        return let(F.rtrim(text, F.lit(_SPACES)), on_trimmed)

    return let(F.lower(_col(c)), on_text)


def remove_stop_words(c: Column | str, stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS) -> Column:
    """Drop tokens equal to a stop word; order, repeats and empty tokens are kept."""
    stop = list(stop_words)
    return F.filter(_col(c), lambda w: ~w.isin(stop))


def analyze(c: Column | str) -> Column:
    """The whole analyzer: clean, tokenize, remove stop words. Null content gives ``[]``."""
    return remove_stop_words(tokenize(clean_text(c)))


def token_counts(c: Column | str) -> Column:
    """``array<struct<term, tf>>``: each distinct token of a list with its number of occurrences.

    The list is sorted and equal neighbours are counted, so long texts take hardly more than linear
    time, and counting needs no shuffle.
    """

    def runs(words: Column) -> Column:
        placed = F.transform(words, lambda w, i: F.struct(w.alias("term"), i.alias("at")))
        first = F.filter(placed, lambda e: ~e["term"].eqNullSafe(F.get(words, e["at"] - 1)) | (e["at"] == 0))
        return let(
            first,
            lambda starts: F.transform(
                starts,
                lambda e, i: F.struct(
                    e["term"].alias("term"), (F.coalesce(F.get(starts, i + 1)["at"], F.size(words)) - e["at"]).alias("tf")
                ),
            ),
        )

    return let(F.sort_array(_col(c)), runs)
